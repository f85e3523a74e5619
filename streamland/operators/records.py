"""Decoded payload records and the reports built on them.

``decode_records`` is the shared base: one row per distinct message whose
value is a JSON object, with its typed fields.  Copies of a log row are
identical, so they decode to the same record: decoding runs before the
de-duplicating shuffle (a hash aggregate over the decoded columns), which then
moves compact typed rows instead of JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamland.functions.columns import (MICROS_PER_DAY, day_key, hour_start, millis_between,
                                          next_utc_midnight, utf8_text)
from streamland.functions.payload import (RECORD, RECORD_FIELDS, decode_values, field_kinds, is_json_object, parse_wire,
                                          reject_reason, typed_fields)
from streamland.sources.tables import MESSAGE_ID, distinct_messages

RECORD_COLUMNS = [*MESSAGE_ID, *RECORD_FIELDS]


REJECT_REASONS = ["empty", "not_object", "malformed"]


def decode_records(log: DataFrame, keep: list[str] | None = None, record: StructType = RECORD) -> DataFrame:
    """One row per distinct message whose value is kept: id, extra ``keep`` columns, the record's fields."""
    keep = [c for c in (keep or []) if c not in MESSAGE_ID]
    return distinct_messages(decode_values(log, record, [*MESSAGE_ID, *keep]))


def classify_messages(messages: DataFrame, record: StructType = RECORD, keep: list[str] | None = None) -> DataFrame:
    """Every row's message id, ``keep`` columns, reject reason (null when kept), text of rejects only, and the
    record's fields."""
    kept, ident = F.col("reason").isNull(), [*MESSAGE_ID, *(keep or [])]
    return (messages.select(*ident, utf8_text("value").alias("_text"))
            .withColumn("_parsed", parse_wire("_text", record))
            .withColumn("reason", reject_reason("_text", "_parsed"))
            .withColumn("_wire", F.when(kept, F.col("_parsed")))
            .select(*ident, "reason", F.when(~kept, F.col("_text")).alias("message"),
                    *typed_fields("_wire", "_text", record)))


def rejected_messages(log: DataFrame) -> DataFrame:
    """Distinct messages that cannot become records, with text and reason."""
    text = utf8_text("value")
    return (log.select(*MESSAGE_ID, text.alias("message"))
            .withColumn("reason", reject_reason(F.col("message")))
            .where(F.col("reason").isNotNull())
            .distinct())


def summarize_rejects(rejects: DataFrame) -> DataFrame:
    """Reject counts and offset span per topic, partition and reason."""
    return (rejects.groupBy("topic", "partition", "reason")
            .agg(F.count(F.lit(1)).alias("rejects"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def quarantine_trend(log: DataFrame) -> DataFrame:
    """Rejects per topic, log hour and reason, against all messages of that topic and hour."""
    messages = distinct_messages(log.select(*MESSAGE_ID, hour_start("timestamp").alias("hour"),
                                            reject_reason(utf8_text("value")).alias("reason")))
    counts = messages.groupBy("topic", "hour").agg(
        F.count("*").alias("messages"),
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in REJECT_REASONS])
    per_reason = F.explode(F.array(*[F.struct(F.lit(reason).alias("reason"), F.col(reason).alias("rejects"))
                                     for reason in REJECT_REASONS])).alias("_r")
    return (counts.select("topic", "hour", "messages", per_reason)
            .select("topic", "hour", "_r.reason", "messages", "_r.rejects",
                    (F.col("_r.rejects") / F.col("messages")).alias("share")))


def daily_record_counts(records: DataFrame) -> DataFrame:
    """Records per topic and UTC event day (null day for records without time)."""
    return records.groupBy("topic", day_key("time").alias("date")).agg(F.count(F.lit(1)).alias("records"))


def day_completeness(records: DataFrame) -> DataFrame:
    """Per topic and event day: records, those that arrived after the day ended, last arrival.

    ``records`` must carry the log ``timestamp``.
    """
    timed = records.where(F.col("time").isNotNull())
    late = F.col("timestamp") >= next_utc_midnight("time")
    return (timed.groupBy("topic", day_key("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(late).alias("arrived_later"),
                 F.max("timestamp").alias("last_arrival")))


def _day_number(c: str):
    return F.floor(F.unix_micros(c) / MICROS_PER_DAY)


def late_records(records: DataFrame) -> DataFrame:
    """Records whose UTC event day is before the UTC day the log received them."""
    return (records.where(F.col("time").isNotNull() & (_day_number("time") < _day_number("timestamp")))
            .select(*MESSAGE_ID, "time", F.col("timestamp").alias("log_time"),
                    millis_between("timestamp", "time").alias("lateness_ms"),
                    day_key("time").alias("event_date")))


# Lateness classes in milliseconds: (label, lower bound inclusive), ascending.
LATENESS_BUCKETS = [("0-10s", 0), ("10s-1h", 10_000), ("1h-1d", 3_600_000),
                    ("1d-7d", 86_400_000), ("7d+", 604_800_000)]


def lateness_bucket(lateness_ms):
    expr = F.when(lateness_ms < 0, F.lit("future"))
    for (label, lo), (_, hi) in zip(LATENESS_BUCKETS, LATENESS_BUCKETS[1:]):
        expr = expr.when(lateness_ms < hi, F.lit(label))
    return expr.otherwise(F.lit(LATENESS_BUCKETS[-1][0]))


def lateness_histogram(records: DataFrame) -> DataFrame:
    """Per topic, how records spread over lateness classes, with their share."""
    timed = records.where(F.col("time").isNotNull())
    counts = timed.groupBy("topic", lateness_bucket(millis_between("timestamp", "time")).alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    return (counts.join(totals, "topic")
            .select("topic", "bucket", "records",
                    (F.col("records") / F.col("_total")).cast("double").alias("share")))


def payload_value_stats(records: DataFrame) -> DataFrame:
    """Daily statistics of the decoded values per topic."""
    return (records.groupBy("topic", day_key("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count("int").alias("int_count"),
                 F.sum(F.col("int").cast("long")).alias("int_sum"),
                 F.min("int").alias("int_min"), F.max("int").alias("int_max"),
                 F.count_if(F.col("bool")).alias("true_count"),
                 F.count_if(~F.col("bool")).alias("false_count")))


def field_null_profile(records: DataFrame) -> DataFrame:
    """Per topic, how often each decoded field is null."""
    nulls = {f: F.col(f).isNull() for f in RECORD_FIELDS}
    all_null = nulls["string"] & nulls["time"] & nulls["int"] & nulls["bool"]
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(nulls[f]).alias(f"null_{f}") for f in RECORD_FIELDS],
        F.count_if(all_null).alias("all_null"))


def schema_drift(log: DataFrame, declared: list[str] = RECORD_FIELDS) -> DataFrame:
    """Top-level field names outside the declared record, per topic."""
    text = utf8_text("value")
    keys = F.array_distinct(F.json_object_keys(F.col("_text")))
    fields = (log.select(*MESSAGE_ID, "timestamp", text.alias("_text"))
              .select(*MESSAGE_ID, "timestamp", F.explode(keys).alias("field"))
              .where(~F.col("field").isin(declared))
              .distinct())
    return (fields.groupBy("topic", "field")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen")))


# Types that a field can have, simplest first, with the kinds of JSON values that fit each.
FIELD_TYPES = {"BOOLEAN": ["boolean"], "BIGINT": ["integer"], "DOUBLE": ["integer", "number"],
               "STRING": ["boolean", "integer", "number", "other"]}
MISFIT_SHARE = 20  # one value in so many may fail to fit


def propose_record_schema(log: DataFrame) -> DataFrame:
    """Per topic and top-level field name: the simplest type that fits nearly all values, and how many it doesn't.

    Values are counted by kind within each message first, so only field names
    and kinds are shuffled.  A field that is always null has no type.
    """
    text = F.col("_text")
    messages = distinct_messages(log.select(*MESSAGE_ID, utf8_text("value").alias("_text")).where(is_json_object(text))
                                 .select(*MESSAGE_ID, field_kinds(text).alias("_fields")))
    counts = messages.select("topic", F.inline("_fields")).groupBy("topic", "field").agg(
        F.count("kind").alias("present"),
        *[F.count_if(F.col("kind").isNotNull() & ~F.col("kind").isin(kinds)).alias(name) for name, kinds in FIELD_TYPES.items()])
    fits = [F.when(F.col(name) * MISFIT_SHARE <= F.col("present"),
                   F.struct(F.lit(name).alias("type"), F.col(name).alias("misfits"))) for name in FIELD_TYPES]
    chosen = F.when(F.col("present") > 0, F.coalesce(*fits))
    return counts.select("topic", "field", chosen["type"].alias("type"), "present",
                         F.coalesce(chosen["misfits"], F.lit(0)).alias("misfits"))
