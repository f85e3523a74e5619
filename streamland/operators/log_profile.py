"""Profiles of the topic log: offsets, activity, keys, sizes and repeats.

Each function takes the raw log DataFrame and returns a result DataFrame.
Copies of one log position count once wherever a result speaks of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamland.functions.columns import MICROS_PER_HOUR, day_key, is_valid_utf8, utf8_text
from streamland.operators.windows import hour_grid, top_k_per_group, with_previous
from streamland.sources.tables import MESSAGE_ID, distinct_messages

HOUR_MS = 3_600_000


def offset_bounds(log: DataFrame) -> DataFrame:
    """Earliest offset and the next offset after the latest, per log partition."""
    return (log.groupBy("topic", "partition")
            .agg(F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("latest")))


def _batch_id(ts_col: str = "timestamp"):
    return F.call_function("div", F.unix_millis(F.col(ts_col)), F.lit(HOUR_MS))


def _scalar_range(df: DataFrame, expr) -> tuple[int | None, int | None]:
    """Lowest and highest value of ``expr`` over ``df``: two numbers to the driver."""
    row = df.agg(F.min(expr).alias("lo"), F.max(expr).alias("hi")).first()
    return row["lo"], row["hi"]


def batch_offset_ranges(log: DataFrame) -> DataFrame:
    """Half-open offset range of every partition in every hourly batch.

    A message's batch is its log time in epoch ms div 3,600,000.  Batches run
    over every hour between the table's first and last, and a partition with no
    message in a batch gets an empty range at its current position.
    """
    keyed = log.select("topic", "partition", "offset", _batch_id().alias("batch_id"))
    lo, hi = _scalar_range(keyed, F.col("batch_id"))
    per_batch = keyed.groupBy("topic", "partition", "batch_id").agg(F.max("offset").alias("_top"))
    lowest = keyed.groupBy("topic", "partition").agg(F.min("offset").alias("_lowest"))
    if lo is None:
        return log.sparkSession.createDataFrame(
            [], "topic string, partition int, batch_id bigint, start_offset bigint, end_offset bigint")
    grid = hour_grid(lowest, lo, hi, "batch_id").withColumn("batch_id", F.col("batch_id").cast("long"))
    w = Window.partitionBy("topic", "partition").orderBy("batch_id")
    ranges = (grid.join(per_batch, ["topic", "partition", "batch_id"], "left")
              .withColumn("end_offset", F.coalesce(
                  F.max("_top").over(w.rowsBetween(Window.unboundedPreceding, 0)) + 1, F.col("_lowest")))
              .withColumn("start_offset", F.coalesce(F.lag("end_offset").over(w), F.col("_lowest"))))
    return ranges.select("topic", "partition", "batch_id", "start_offset", "end_offset")


def partition_hourly_activity(log: DataFrame) -> DataFrame:
    """Messages and value bytes per partition and UTC log hour, idle hours as zero."""
    hour_idx = F.floor(F.unix_micros("timestamp") / MICROS_PER_HOUR).cast("long")
    msgs = distinct_messages(log.select(*MESSAGE_ID, "timestamp", F.octet_length("value").alias("_len")))
    per_hour = (msgs.groupBy("topic", "partition", hour_idx.alias("_hour"))
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.sum(F.coalesce("_len", F.lit(0))).cast("long").alias("bytes")))
    lo, hi = _scalar_range(log, hour_idx)
    if lo is None:
        return log.sparkSession.createDataFrame(
            [], "topic string, partition int, hour timestamp, messages bigint, bytes bigint")
    parts = log.select("topic", "partition").distinct()
    grid = hour_grid(parts, lo, hi, "_hour").withColumn("_hour", F.col("_hour").cast("long"))
    return (grid.join(per_hour, ["topic", "partition", "_hour"], "left")
            .select("topic", "partition",
                    F.timestamp_micros(F.col("_hour") * MICROS_PER_HOUR).alias("hour"),
                    F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                    F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))


def log_offset_gaps(log: DataFrame) -> DataFrame:
    """Stretches of missing offsets between neighbouring offsets of a partition.

    The neighbour of each offset is found in bounded slices of the partition
    (see ``with_previous``), so a partition holding most of the log still
    spreads over many tasks.
    """
    offsets = log.select("topic", "partition", "offset").distinct()
    paired = with_previous(offsets, ["topic", "partition"], "offset", ["offset"], prefix="_prev_") \
        .withColumnRenamed("_prev_offset", "_prev")
    return (paired.where(F.col("offset") - F.col("_prev") > 1)
            .select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"),
                    F.col("offset").alias("gap_end"),
                    (F.col("offset") - F.col("_prev") - 1).alias("size")))


def key_activity(log: DataFrame) -> DataFrame:
    """Per topic and key: messages, partitions and first and last log time."""
    msgs = distinct_messages(log.where(F.col("key").isNotNull()).select(*MESSAGE_ID, "timestamp", "key"))
    return (msgs.withColumn("key", utf8_text("key"))
            .groupBy("topic", "key")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("partition").alias("partitions"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def key_partition_moves(log: DataFrame) -> DataFrame:
    """Keys seen in more than one partition of a topic, with those partitions.

    A keyed producer sends a key to one partition; a key in several means the
    partitioner or the partition count changed.  Keys compare as UTF-8 text
    (invalid bytes as U+FFFD).  The partition set per key is bounded by the
    topic's partition count.
    """
    msgs = distinct_messages(log.where(F.col("key").isNotNull()).select(*MESSAGE_ID, "key"))
    per_key = (msgs.groupBy("topic", utf8_text("key").alias("key"))
               .agg(F.array_sort(F.collect_set("partition")).alias("partitions"),
                    F.count(F.lit(1)).alias("messages")))
    return (per_key.where(F.size("partitions") > 1)
            .select("topic", "key", F.size("partitions").cast("long").alias("partition_count"),
                    "partitions", "messages"))


def message_size_profile(log: DataFrame) -> DataFrame:
    """Value sizes per topic: count, nulls, mean, max and exact 99th percentile.

    The percentile comes from a histogram of lengths (a partial aggregate),
    not from sorting every value of a topic in one task.
    """
    msgs = distinct_messages(log.select(*MESSAGE_ID, F.octet_length("value").alias("len")))
    hist = msgs.groupBy("topic", "len").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("topic").orderBy("len")
    nonnull = hist.where(F.col("len").isNotNull())
    cum = (nonnull.withColumn("_cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_tot", F.sum("n").over(Window.partitionBy("topic"))))
    p99 = (cum.where(F.col("_cum") * 100 >= F.col("_tot") * 99)
           .groupBy("topic").agg(F.min("len").alias("p99_bytes")))
    stats = hist.groupBy("topic").agg(
        F.sum("n").cast("long").alias("messages"),
        F.sum(F.when(F.col("len").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_values"),
        (F.sum(F.col("len") * F.col("n")) / F.sum(F.when(F.col("len").isNotNull(), F.col("n")))).cast("double")
        .alias("avg_bytes"),
        F.max("len").cast("int").alias("max_bytes"))
    return stats.join(p99, "topic", "left").select(
        "topic", "messages", "null_values", "avg_bytes", "max_bytes", F.col("p99_bytes").cast("int"))


def invalid_utf8_messages(log: DataFrame) -> DataFrame:
    """Messages whose key or value bytes are not well-formed UTF-8."""
    bad_key = F.coalesce(~is_valid_utf8("key"), F.lit(False))
    bad_value = F.coalesce(~is_valid_utf8("value"), F.lit(False))
    flagged = log.select(*MESSAGE_ID, bad_key.alias("bad_key"), bad_value.alias("bad_value")) \
        .where(F.col("bad_key") | F.col("bad_value"))
    return distinct_messages(flagged)


def hot_keys_topk(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with most messages per topic, with their share of the topic."""
    msgs = distinct_messages(log.select(*MESSAGE_ID, "key"))
    counts = msgs.groupBy("topic", utf8_text("key").alias("key")).agg(F.count(F.lit(1)).alias("messages"))
    totals = counts.groupBy("topic").agg(F.sum("messages").alias("_total"))
    ranked = top_k_per_group(counts.where(F.col("key").isNotNull()), ["topic"],
                             [F.col("messages").desc(), F.col("key").asc()], k, spread_col=F.col("key"))
    return (ranked.join(totals, "topic")
            .select("topic", F.col("rank").cast("int"), "key", "messages",
                    (F.col("messages") / F.col("_total")).cast("double").alias("share")))


def producer_retries(log: DataFrame) -> DataFrame:
    """Same key and value bytes at two or more offsets of one partition."""
    msgs = distinct_messages(log.where(F.col("value").isNotNull()).select(*MESSAGE_ID, "key", "value"))
    groups = (msgs.groupBy("topic", "partition", "key", "value")
              .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                   F.count(F.lit(1)).alias("copies")))
    return (groups.where(F.col("copies") >= 2)
            .select("topic", "partition", "first_offset", "last_offset", "copies",
                    utf8_text("key").alias("key"), F.octet_length("value").alias("value_bytes")))


def log_row_duplicates(log: DataFrame) -> DataFrame:
    """Log positions held by two or more rows of the export."""
    return (log.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def partition_skew(log: DataFrame) -> DataFrame:
    """How unevenly each topic's messages fall over its partitions."""
    per_part = distinct_messages(log.select(*MESSAGE_ID)).groupBy("topic", "partition") \
        .agg(F.count(F.lit(1)).alias("n"))
    return (per_part.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("n").alias("messages"),
                 F.max("n").alias("max_partition"), F.min("n").alias("min_partition"))
            .withColumn("skew", (F.col("max_partition") / (F.col("messages") / F.col("partitions")))
                        .cast("double")))


def distinct_keys_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact messages and estimated distinct keys (HyperLogLog++) per topic and UTC log day."""
    msgs = distinct_messages(log.where(F.col("key").isNotNull()).select(*MESSAGE_ID, "timestamp", "key"))
    return (msgs.groupBy("topic", day_key("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("key", rsd).alias("approx_keys")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views by name), used by
# the tests to check the jobs above on the same data.

OFFSET_BOUNDS_SQL = """
SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS latest
FROM message_log GROUP BY topic, "partition"
"""

BATCH_OFFSET_RANGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset",
                  (epoch_us("timestamp") // 1000) // 3600000 AS batch_id FROM message_log),
lim AS (SELECT min(batch_id) AS lo, max(batch_id) AS hi FROM m),
parts AS (SELECT topic, "partition", min("offset") AS lowest FROM m GROUP BY 1, 2),
grid AS (SELECT topic, "partition", lowest, unnest(generate_series(lo, hi)) AS batch_id FROM parts, lim),
per AS (SELECT topic, "partition", batch_id, max("offset") AS top FROM m GROUP BY 1, 2, 3),
e AS (SELECT g.topic, g."partition", g.batch_id, g.lowest,
             coalesce(max(p.top) OVER (PARTITION BY g.topic, g."partition" ORDER BY g.batch_id
                                       ROWS UNBOUNDED PRECEDING) + 1, g.lowest) AS end_offset
      FROM grid g LEFT JOIN per p ON p.topic = g.topic AND p."partition" = g."partition"
                                 AND p.batch_id = g.batch_id)
SELECT topic, "partition", batch_id,
       coalesce(lag(end_offset) OVER (PARTITION BY topic, "partition" ORDER BY batch_id), lowest) AS start_offset,
       end_offset
FROM e
"""

PARTITION_HOURLY_ACTIVITY_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") // 3600000000 AS h,
                  octet_length(value) AS len FROM message_log),
lim AS (SELECT min(h) AS lo, max(h) AS hi FROM m),
parts AS (SELECT DISTINCT topic, "partition" FROM m),
grid AS (SELECT topic, "partition", unnest(generate_series(lo, hi)) AS h FROM parts, lim),
agg AS (SELECT topic, "partition", h, count(*) AS messages, sum(coalesce(len, 0)) AS bytes FROM m GROUP BY 1, 2, 3)
SELECT g.topic, g."partition", to_timestamp(g.h * 3600) AS hour,
       coalesce(a.messages, 0)::BIGINT AS messages, coalesce(a.bytes, 0)::BIGINT AS bytes
FROM grid g LEFT JOIN agg a ON a.topic = g.topic AND a."partition" = g."partition" AND a.h = g.h
"""

LOG_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
n AS (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" AS gap_end, "offset" - prev - 1 AS size
FROM n WHERE "offset" - prev > 1
"""

MESSAGE_SIZE_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", octet_length(value) AS len FROM message_log),
nn AS (SELECT topic, len,
              count(*) OVER (PARTITION BY topic ORDER BY len RANGE UNBOUNDED PRECEDING) AS cum,
              count(*) OVER (PARTITION BY topic) AS tot
       FROM m WHERE len IS NOT NULL),
p AS (SELECT topic, min(len) AS p99 FROM nn WHERE cum * 100 >= tot * 99 GROUP BY topic)
SELECT m.topic, count(*) AS messages, count(*) FILTER (WHERE len IS NULL) AS null_values,
       avg(len)::DOUBLE AS avg_bytes, max(len)::INTEGER AS max_bytes, any_value(p.p99)::INTEGER AS p99_bytes
FROM m LEFT JOIN p ON p.topic = m.topic GROUP BY m.topic
"""

LOG_ROW_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM message_log
GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""

PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, "partition", count(DISTINCT "offset") AS n FROM message_log GROUP BY 1, 2)
SELECT topic, count(*) AS partitions, sum(n)::BIGINT AS messages, max(n) AS max_partition,
       min(n) AS min_partition, (max(n) / (sum(n) / count(*)))::DOUBLE AS skew
FROM p GROUP BY topic
"""

INVALID_UTF8_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       coalesce(key IS NOT NULL AND try(decode(key)) IS NULL, false) AS bad_key,
       coalesce(value IS NOT NULL AND try(decode(value)) IS NULL, false) AS bad_value
FROM message_log
WHERE (key IS NOT NULL AND try(decode(key)) IS NULL) OR (value IS NOT NULL AND try(decode(value)) IS NULL)
"""
