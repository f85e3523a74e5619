"""Reports that bring the messages of a log together with a ledger or with another log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, hour_start, millis_between, utf8_text
from streamland.functions.payload import DEVICE_STATUS, RECORD, is_json_object, of_fields
from streamland.operators.broadcast import join_small
from streamland.operators.ranges import least_covering
from streamland.operators.records import decode_records
from streamland.operators.windows import fill_forward, running_sum, with_previous
from streamland.sinks.tables import stable
from streamland.sources.tables import (MESSAGE_ID, distinct_messages, read_ledger, read_log, read_status_log)

# ------------------------------------------------------------- status as of


def status_as_of(readings: DataFrame, statuses: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """``readings`` with the ``status_time``, ``state`` and ``battery`` their device had at that moment.

    Both have the message id, ``key`` and ``time``.  The latest status that is
    not after the reading counts; of several at that time, the one with the
    highest partition, then offset.  Readings without a key, a time or an
    earlier status get nulls.  Each key's rows are ordered within an hour at a
    time, and the last status of earlier hours is carried over, so a device
    that sends a third of all messages is spread over many tasks.
    """
    order = ["_kind", "partition", "offset"]
    status = F.struct(F.col("time").alias("status_time"), "state", "battery")
    placed = F.col("key").isNotNull() & F.col("time").isNotNull()
    events = (statuses.where(placed).select("key", "time", F.lit(0).alias("_kind"), *MESSAGE_ID, status.alias("_status"))
              .unionByName(readings.where(placed).select("key", "time", F.lit(1).alias("_kind"), *MESSAGE_ID),
                           allowMissingColumns=True))
    found = fill_forward(stable(events), ["key"], "time", order, "_status", "_known", bucket_micros).where("_kind = 1")
    columns = [*MESSAGE_ID, "time"]
    none = readings.where(~placed).select(*columns, *[F.lit(None).cast(t).alias(c) for c, t in [
        ("status_time", "timestamp"), ("state", "string"), ("battery", "int")]])
    return found.select(*columns, "_known.status_time", "_known.state", "_known.battery").unionByName(none)


def readings_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed reading with the status its device was in."""
    readings = decode_records(read_log(spark, data_dir), ["key"], of_fields(RECORD, "time"))
    statuses = decode_records(read_status_log(spark, data_dir).where("topic = 'device_status'"), ["key"],
                              of_fields(DEVICE_STATUS, "time", "state", "battery"))
    return status_as_of(readings, statuses.where(F.col("state").isNotNull()))


# ------------------------------------------------------------ status history


def periods(statuses: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``device, state, valid_from, valid_to, reports`` from one row ``device, time, state`` per device and time.

    Neighbouring equal states form one period, which lasts until the device's
    next one.  Rows are numbered and compared with the one before within a day
    at a time and stitched across days, so no task sorts all rows of a device.
    """
    timed = stable(statuses.select("device", "state", F.unix_micros("time").alias("_at")))
    numbered = running_sum(with_previous(timed, ["device"], "_at", ["state"], bucket_size=bucket_micros),
                           ["device"], "_at", {"_number": F.lit(1)}, bucket_size=bucket_micros)
    begins = numbered.where(~F.col("state").eqNullSafe(F.col("prev_state"))).withColumn("_back", -F.col("_at"))
    followed = with_previous(begins, ["device"], "_back", ["_at", "_number"], "next", bucket_size=bucket_micros)
    totals = timed.groupBy("device").agg(F.count("*").alias("_rows"))
    return followed.join(totals, "device").select(
        "device", "state", F.timestamp_micros("_at").alias("valid_from"), F.timestamp_micros("next_at").alias("valid_to"),
        (F.coalesce("next_number", F.col("_rows") + 1) - F.col("_number")).cast("long").alias("reports"))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods that each device spent in each state."""
    statuses = decode_records(read_status_log(spark, data_dir).where("topic = 'device_status'"), ["key"],
                              of_fields(DEVICE_STATUS, "time", "state"))
    counted = (statuses.where("key IS NOT NULL AND time IS NOT NULL AND state IS NOT NULL")
               .groupBy(utf8_text("key").alias("device"), "time")
               .agg(F.max_by("state", F.struct("partition", "offset")).alias("state")))
    return periods(counted)


# ---------------------------------------------------------------- freshness


def landing_delays(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """``messages(topic, partition, offset, timestamp)`` once for each app that reads their topic, with ``delay_ms``.

    The delay ends with the earliest completion of a range that holds the
    message; it is null while none does.
    """
    apps = ledger.select("app_name", F.col("topic_name").alias("topic")).distinct()
    read = stable(join_small(messages, apps, ["topic"]).select("app_name", *MESSAGE_ID, "timestamp"))
    done = ledger.where(F.col("completion_time").isNotNull()).withColumnRenamed("topic_name", "topic")
    landed = least_covering(read, done, ["app_name", "topic", "partition"], "completion_time")
    return landed.withColumn("delay_ms", millis_between("completion_time", "timestamp"))


def delay_summary(delays: DataFrame, groups: list[str], shares: dict[str, int]) -> DataFrame:
    """Per group: messages, how many landed, exact quantiles of their delay, and the longest one.

    ``shares`` names each quantile and its percentage.  Equal delays are counted
    first, and their running sum is split into buckets, so no task sorts a
    whole group.
    """
    counts = stable(delays.groupBy(*groups, "delay_ms").agg(F.count("*").alias("_n")))
    totals = counts.groupBy(*groups).agg(
        F.sum("_n").alias("messages"), F.coalesce(F.sum(F.when(F.col("delay_ms").isNotNull(), F.col("_n"))), F.lit(0)).alias("landed"),
        F.max("delay_ms").alias("max_ms"))
    summed = running_sum(counts.where(F.col("delay_ms").isNotNull()), groups, "delay_ms", {"_upto": F.col("_n")})
    reached = summed.join(totals.select(*groups, "landed"), groups).groupBy(*groups).agg(
        *[F.min(F.when(F.col("_upto") * 100 >= F.col("landed") * share, F.col("delay_ms"))).alias(name)
          for name, share in shares.items()])
    return totals.join(reached, groups, "left").select(*groups, "messages", "landed", *shares, "max_ms")


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, topic and log hour: how long messages waited to be landed, and how many still wait."""
    log = read_log(spark, data_dir).where(is_json_object(utf8_text("value")))
    messages = distinct_messages(log.select(*MESSAGE_ID, "timestamp"))
    delays = landing_delays(messages, read_ledger(spark, data_dir)).withColumn("hour", hour_start("timestamp"))
    return delay_summary(delays, ["app_name", "topic", "hour"], {"median_ms": 50, "p95_ms": 95})
