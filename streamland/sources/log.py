"""Reading the topic log: envelopes and topic scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamland.functions.columns import utf8_text
from streamland.operators.broadcast import join_small

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "message"]


def message_envelope(log: DataFrame) -> DataFrame:
    """Raw log rows as envelopes: text key and text message.

    Bytes are read as UTF-8 with each invalid sequence replaced by U+FFFD;
    null stays null.  No row is dropped and nothing is parsed, so the plan is
    a single narrow projection over the scan.
    """
    return log.select("topic", "partition", "offset", "timestamp",
                      utf8_text("key").alias("key"), utf8_text("value").alias("message"))


def split_topics(topics: str) -> list[str]:
    """A comma-separated topic list; names are matched exactly, so no trimming."""
    return topics.split(",")


def topic_scan(log: DataFrame, bounds: DataFrame, topics: list[str]) -> DataFrame:
    """Every message of ``topics`` from each partition's earliest retained offset.

    ``bounds`` gives the broker's earliest offset per partition; a partition
    it does not list is read from its lowest offset.  The topic filter reaches
    the Parquet scan; the start offsets are a per-partition table joined by
    broadcast when it is small (it has one row per partition).
    """
    scoped = log.where(F.col("topic").isin(topics))
    starts = (bounds.where(F.col("topic").isin(topics))
              .groupBy("topic", "partition").agg(F.min("earliest").alias("_start")))
    joined = join_small(scoped, starts, ["topic", "partition"], "left")
    return (joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
            .select(*log.columns))


# Reference SQL (DuckDB) for the default topic list, used by the tests.
TOPIC_SCAN_SQL = """
SELECT l.topic, l."partition", l."offset", l."timestamp", l.key, l.value
FROM message_log l
LEFT JOIN (SELECT topic, "partition", min(earliest) AS s FROM partition_bounds GROUP BY 1, 2) b
       ON b.topic = l.topic AND b."partition" = l."partition"
WHERE l.topic IN ('readings_a', 'readings_b') AND (b.s IS NULL OR l."offset" >= b.s)
"""
