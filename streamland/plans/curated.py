"""A clean table of readings: one row per device and event time, the last message sent for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from streamland.functions.columns import day_key, utf8_text
from streamland.functions.payload import RECORD
from streamland.operators.records import decode_records
from streamland.plans.landing import app_messages, load_route
from streamland.session import run_folder
from streamland.sinks import days
from streamland.sinks.files import path_exists
from streamland.sources.tables import LOG_SCHEMA

KEY = ["topic", "device", "time"]
SENT = ["timestamp", "partition", "offset"]  # decides between readings of one device and time
SCHEMA = StructType([LOG_SCHEMA["topic"], StructField("device", StringType()), LOG_SCHEMA["timestamp"], LOG_SCHEMA["partition"],
                     LOG_SCHEMA["offset"], *RECORD.fields, StructField("date", StringType())])


def last_sent(readings: DataFrame) -> DataFrame:
    """One reading per topic, device and time."""
    values = [c for c in SCHEMA.names if c not in KEY]
    rows = readings.groupBy(*KEY).agg(F.max_by(F.struct(*values), F.struct(*SENT)).alias("_row"))
    return rows.select(*KEY, *[F.col("_row")[c].alias(c) for c in values])


def merge_readings(spark: SparkSession, messages: DataFrame, table: str) -> list[str]:
    """Merge messages into the table, and return the days that this changed.

    Readings without a key or a time are left out.  Only days that get a new or
    a later reading are rewritten, so merging the same messages again changes
    nothing, and neither their split into runs nor their order matters.
    """
    kept = decode_records(messages, ["key", "timestamp"]).where("key IS NOT NULL AND time IS NOT NULL")
    new = last_sent(kept.withColumns({"device": utf8_text("key"), "date": day_key("time")}))
    if not path_exists(spark, table):
        return days.replace_days(new, table, SCHEMA)
    days.finish_replacements(spark, table, SCHEMA)
    stored = spark.read.schema(SCHEMA).parquet(table)
    held = stored.select("date", *KEY, F.struct(*SENT).alias("_held"))
    later = (new.join(held, ["date", *KEY], "left").where(F.col("_held").isNull() | (F.struct(*SENT) > F.col("_held")))
             .select("date").distinct())
    changed = [row.date for row in later.collect()]  # a row a day
    if changed:
        of_these = F.col("date").isin(changed)
        days.replace_days(last_sent(stored.where(of_these).unionByName(new.where(of_these).select(*SCHEMA.names))), table, SCHEMA)
    return changed


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    return days.read_days(spark, table, SCHEMA).select("topic", "device", "time", "partition", "offset", "string", "int", "bool", "date")


def curated_readings(spark: SparkSession, data_dir: str, table: str, app: str = "lander_a") -> DataFrame:
    """Merge an app's messages into its clean table and return it."""
    merge_readings(spark, app_messages(spark, data_dir, load_route(spark, data_dir, app)), table)
    return read_curated(spark, table)


def curated_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a new table in two runs: the messages of the log's first week, then all."""
    table = f"{run_folder(spark, 'curated_readings')}/readings"
    messages = app_messages(spark, data_dir, load_route(spark, data_dir, "lander_a"))
    merge_readings(spark, messages.where("timestamp < TIMESTAMP '2026-03-09 00:00:00Z'"), table)
    return curated_readings(spark, data_dir, table)
