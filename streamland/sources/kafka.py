"""Reading the topic log straight from Kafka with Spark's Kafka source.

The Kafka source yields the same six columns the Parquet log has, so every
landing plan runs on it unchanged.  Start positions come from the reconciled
start-up plan (``operators.offsets.startup_offsets``): one offset per topic
partition, passed to the source as ``startingOffsets``.  They apply only when
a query starts without a Spark checkpoint; afterwards the checkpoint is
authoritative.  The connector is not bundled with this library.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.sources.tables import LOG_SCHEMA

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def starting_offsets(plan: DataFrame) -> dict[str, dict[str, int]]:
    """``{topic: {partition: start_offset}}`` from a start-up plan.

    The plan has one row per topic partition of one app -- a bounded list the
    broker itself keeps on its controller -- so it is brought to the driver,
    which is where the source needs it.
    """
    rows = plan.select("topic", "partition", "start_offset").distinct().collect()
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return out


def kafka_log_stream(spark: SparkSession, brokers: str, topics: list[str],
                     start: dict[str, dict[str, int]] | None = None,
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topics as a stream with the log's columns; ``start`` as from ``starting_offsets``."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topics)))
    reader = reader.option("startingOffsets", json.dumps(start) if start else "earliest")
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[F.col(c) for c in LOG_COLUMNS])
