"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamland.llm.working import WorkingTables, boxed, running_offsets, unboxed
from streamland.sources.tables import read_table


def byte_balanced_shards(rows: DataFrame, work: WorkingTables, shards: int,
                         key: str = "doc_id", size: str = "size") -> DataFrame:
    """Cut ``rows`` in the order of ``key`` into shards of equal total ``size``.

    Rows are range-partitioned by ``key`` and written once, each with its part
    and its running sum inside the part.  The parts' totals, one row a part,
    give what lies before each part, and so every row's place in the whole
    table.  A row goes to the shard that holds the middle of its bytes, so a
    shard misses the equal share by less than one row at either end.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its
    shard, without gaps from 0.  All other columns stay.  ``key`` must not be
    null; ties in it are ordered by size; null and negative sizes count as 0.
    An empty table gives an empty result.
    """
    weight = F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long")
    ranged = work.save(boxed(rows, key=key, weight=weight).repartitionByRange("key", "weight")
                       .withColumn("part", F.spark_partition_id()))
    totals = ranged.groupBy("part").agg(F.sum("weight").alias("bytes"), F.count("*").alias("rows"))
    parts = (running_offsets(totals, ["part"], {"bytes": "bytes_before", "rows": "rows_before"})
             .withColumn("total", F.sum("bytes").over(Window.partitionBy(F.lit(0)))).drop("bytes", "rows"))

    inside = Window.partitionBy("part").orderBy("key", "weight")
    through = F.sum("weight").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = ranged.withColumns({"through": through, "inner_row": F.row_number().over(inside) - 1})
    placed = (placed.join(parts, "part")
              .withColumn("middle", F.expr("bytes_before + through - weight + weight div 2"))
              .withColumn("shard", F.expr(f"CAST(least({shards - 1}, CAST(middle AS DECIMAL(38, 0)) * {shards} "
                                          "div greatest(total, 1)) AS INT)"))
              .withColumn("place", F.col("rows_before") + F.col("inner_row")))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    placed = placed.join(F.broadcast(firsts), "shard")  # one row a shard
    return unboxed(placed.withColumn("slot", (F.col("place") - F.col("first")).cast("long")), "shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, by the bytes of its text plus 8."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    placed = byte_balanced_shards(documents, WorkingTables(spark, "shards"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
