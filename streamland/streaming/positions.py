"""Micro-batches as files, and each position of an exported log once.

An export can repeat a row of the log in any later file.  Which positions a
stream has taken in is kept as bitmaps, one for 32,768 neighbouring offsets, so
what is remembered stays small however long the log grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.operators.marks import BLOCK, PLACE, bit, is_set
from streamland.sinks.files import remove_own
from streamland.sources.tables import MESSAGE_ID
from streamland.streaming.layers import LayeredTable

SCHEMA = "topic string, partition int, block bigint, bits binary"

BatchUse = Callable[[DataFrame, int], None]


def staged(spark: SparkSession, folder: str, use: BatchUse, copies_by: list[str] | None = None) -> BatchUse:
    """A ``foreachBatch`` function that hands each micro-batch to ``use`` as a table of ``spark``.

    Streams are planned without adaptive execution, and so ``use`` could neither
    rebalance what it writes nor read a batch twice without computing it twice.
    Rows that agree in ``copies_by`` are copies of each other, and one of them is kept.
    """
    def stage(batch: DataFrame, batch_id: int) -> None:
        path = f"{folder}/{uuid.uuid4().hex}"
        rows = batch.repartition(*copies_by).distinct() if copies_by else batch
        rows.write.parquet(path)
        use(spark.read.schema(batch.schema).parquet(path), batch_id)
        remove_own(spark, path)
    return stage


def united(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*PLACE).agg(F.bitmap_or_agg("bits").alias("bits"))


class PositionsRead:
    """The positions that a stream's micro-batches have taken in, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.table = LayeredTable(spark, f"{path}/positions", SCHEMA, united)

    def unread(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The messages at positions that no micro-batch before ``batch_id`` took in."""
        read = self.table.rows(before=batch_id).select(*[F.col(c).alias(f"_{c}") for c in PLACE], "bits")
        rows = messages.withColumn("block", F.floor(F.col("offset") / BLOCK))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE]
        return rows.join(read, same, "left").where(F.col("bits").isNull() | ~is_set("bits")).select(*messages.columns)

    def each_once(self, use: BatchUse) -> BatchUse:
        """A ``foreachBatch`` function that hands ``use`` only messages at new positions.

        A micro-batch replayed after a crash is handed over again as it was.
        """
        def take(messages: DataFrame, batch_id: int) -> None:
            use(self.unread(messages, batch_id) if batch_id else messages, batch_id)
            bits = messages.groupBy("topic", "partition", F.floor(F.col("offset") / BLOCK).alias("block")).agg(
                F.bitmap_construct_agg(bit()).alias("bits"))
            self.table.add(bits, batch_id)
        return staged(self.spark, f"{self.path}/batches", take, MESSAGE_ID)
