"""The current record of every message key, kept while the log streams in.

Each micro-batch adds the newest message of every key it holds.  Of a key's
messages the last one in the log decides, whatever order they arrive in, so
deleted keys leave a mark in the stored table.  The marks never show in the table
that readers get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.functions.columns import utf8_text
from streamland.functions.payload import RECORD_FIELDS
from streamland.operators.records import classify_messages
from streamland.session import run_folder
from streamland.sources import tables as T
from streamland.streaming.jobs import read_table_stream, run_to_end
from streamland.streaming.layers import LAYERS, LayeredTable

KEY = ["topic", "key"]
PLACE = ["updated_at", "partition", "offset"]  # in the log, which decides between a key's messages
STATE_SCHEMA = ("topic string, key string, updated_at timestamp, partition int, offset bigint, deleted boolean, "
                "string string, time timestamp, int int, bool boolean")


def key_changes(log: DataFrame) -> DataFrame:
    """What each message means for its key: a record, or its deletion by a null value.

    Messages without a key, and those with a value that is no record, change nothing.
    """
    kept = log.where(F.col("key").isNotNull()).withColumn("deleted", F.col("value").isNull())
    decoded = classify_messages(kept, keep=["timestamp", "key", "deleted"])
    return (decoded.where(F.col("reason").isNull() | F.col("deleted"))
            .select("topic", utf8_text("key").alias("key"), F.col("timestamp").alias("updated_at"), "partition", "offset",
                    "deleted", *RECORD_FIELDS))


def newest(changes: DataFrame) -> DataFrame:
    """The last change of each key; partial aggregates keep a frequent key from gathering in one task."""
    values = [c for c in changes.columns if c not in KEY]
    row = changes.groupBy(*KEY).agg(F.max_by(F.struct(*values), F.struct(*PLACE)).alias("_row"))
    return row.select(*KEY, *[F.col("_row")[c].alias(c) for c in values])


def stream_topic_state(spark: SparkSession, data_dir: str, target: str, max_files_per_trigger: int | None = None,
                       layers: int = LAYERS) -> DataFrame:
    """Keep the table under ``target`` current until all of the log is read, and return it.

    The table has one row per key that its last message did not delete.
    Repeated messages change nothing, so no other state is kept.
    """
    table = LayeredTable(spark, f"{target}/topic_state", STATE_SCHEMA, newest, layers)
    log = read_table_stream(spark, data_dir, "message_log", T.LOG_SCHEMA, max_files_per_trigger)
    query = (key_changes(log).writeStream.foreachBatch(table.add)
             .option("checkpointLocation", f"{target}/_checkpoints/topic_state").start())
    run_to_end(query)
    return table.rows().where(~F.col("deleted")).select(*KEY, "partition", "offset", "updated_at", *RECORD_FIELDS)


def stream_topic_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_topic_state(spark, data_dir, run_folder(spark, "stream_topic_state"))
