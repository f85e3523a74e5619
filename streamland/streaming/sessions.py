"""Sessions of device readings, kept while the log streams in.

A session is a run of readings with no silence longer than a gap between them.
What is stored are sessions as far as they are known: a late reading may extend
one or join two, so sessions from different micro-batches are joined wherever
they come within the gap of each other.  The table therefore depends neither on
the order of arrival nor on the split into micro-batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamland.functions.columns import utf8_text
from streamland.functions.payload import RECORD, decode_values, of_fields
from streamland.session import run_folder
from streamland.sources import tables as T
from streamland.streaming.jobs import read_table_stream, run_to_end
from streamland.streaming.layers import LAYERS, LayeredTable
from streamland.streaming.positions import PositionsRead

GAP_SECONDS = 3600
DEVICE = ["topic", "device"]
SCHEMA = "topic string, device string, session_start timestamp, session_end timestamp, readings bigint"


def join_sessions(sessions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Join sessions of a device that overlap or lie at most ``gap_seconds`` apart.

    Those that start within the same span of ``gap_seconds`` belong together in
    any case.  They are added up first, before any shuffle, so a device with a
    third of all readings brings one row per span and task to be ordered.
    """
    gap = gap_seconds * 1_000_000
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    spans = (sessions.groupBy(*DEVICE, F.floor(start / gap).alias("_span"))
             .agg(F.min(start).alias("_start"), F.max(end).alias("_end"), F.sum("readings").alias("readings")))
    in_order = Window.partitionBy(*DEVICE).orderBy("_span")
    reached = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("_start") > reached + gap), F.col("_span"))
    numbered = (spans.withColumn("_begins", begins)
                .withColumn("_session", F.last("_begins", ignorenulls=True).over(in_order)))
    return (numbered.groupBy(*DEVICE, "_session")
            .agg(F.timestamp_micros(F.min("_start")).alias("session_start"), F.timestamp_micros(F.max("_end")).alias("session_end"),
                 F.sum("readings").alias("readings")).drop("_session"))


def stream_device_sessions(spark: SparkSession, data_dir: str, target: str, gap_seconds: int = GAP_SECONDS,
                           max_files_per_trigger: int | None = None, layers: int = LAYERS) -> DataFrame:
    """Keep the session table under ``target`` current until all of the log is read, and return it.

    Readings without a key or a time belong to no session.
    """
    table = LayeredTable(spark, f"{target}/device_sessions", SCHEMA, partial(join_sessions, gap_seconds=gap_seconds), layers)
    log = read_table_stream(spark, data_dir, "message_log", T.LOG_SCHEMA, max_files_per_trigger)
    readings = decode_values(log.where(F.col("key").isNotNull()), of_fields(RECORD, "time"),
                             [*T.MESSAGE_ID, "key"]).where(F.col("time").isNotNull())
    checkpoint = f"{target}/_checkpoints/device_sessions"

    def add(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.select("topic", utf8_text("key").alias("device"), F.col("time").alias("session_start"),
                               F.col("time").alias("session_end"), F.lit(1).cast("long").alias("readings")), batch_id)

    query = (readings.writeStream.foreachBatch(PositionsRead(spark, checkpoint).each_once(add))
             .option("checkpointLocation", checkpoint).start())
    run_to_end(query)
    return table.rows()


def stream_device_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_device_sessions(spark, data_dir, run_folder(spark, "stream_device_sessions"))
