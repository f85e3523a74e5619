"""A table that a stream keeps current by adding layers, merged from time to time.

Each micro-batch writes its combined rows as a layer of its own; after some
layers a merged table is written, from which readers and later merges start.
A micro-batch replayed after a crash writes its own layer again, so it counts
once.  ``combine`` must give the same rows whatever order and portions it gets
them in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.sinks.files import path_exists
from streamland.sinks.tables import overwrite_partitions

LAYERS = 16  # micro-batches between merges
LAST = 2**63 - 1


class LayeredTable:
    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame],
                 layers: int = LAYERS):
        self.spark, self.path, self.schema, self.combine, self.layers = spark, path, schema, combine, layers

    def _merged_upto(self, before: int = LAST) -> int:
        merges = f"{self.path}/merges"
        if not path_exists(self.spark, merges):
            return -1
        upto = self.spark.read.schema("upto bigint").parquet(merges).where(F.col("upto") < before).agg(F.max("upto")).first()[0]
        return -1 if upto is None else upto

    def rows(self, before: int = LAST) -> DataFrame:
        """The last merged table, if there is one, combined with the layers added since.

        Only micro-batches before ``before`` count.
        """
        if not path_exists(self.spark, f"{self.path}/layers"):
            return self.spark.createDataFrame([], self.schema)
        upto = self._merged_upto(before)
        rows = (self.spark.read.schema(self.schema + ", batch_id bigint").parquet(f"{self.path}/layers")
                .where((F.col("batch_id") > upto) & (F.col("batch_id") < before)).drop("batch_id"))
        if upto >= 0:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(f"{self.path}/merged/{upto}"))
        return self.combine(rows)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; made for ``foreachBatch``."""
        overwrite_partitions(self.combine(batch).withColumn("batch_id", F.lit(batch_id)), f"{self.path}/layers", ["batch_id"])
        if batch_id % self.layers == self.layers - 1 and batch_id > self._merged_upto():
            self.rows().write.mode("overwrite").parquet(f"{self.path}/merged/{batch_id}")
            self.spark.createDataFrame([(batch_id,)], "upto bigint").coalesce(1) \
                .write.mode("append").parquet(f"{self.path}/merges")
