"""Vectors gathered into blocks of bounded size, for matrix work inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    bound = F.lit(float("inf"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < bound)
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def in_blocks(rows: DataFrame, keys: list[str], size: int, name: str) -> DataFrame:
    """Rows ``(*keys, id, vector, ...)`` as blocks of about ``size`` with equal ``keys``.

    Each block is one row with the arrays ``<name>_<column>``; vectors follow
    each other in one array and must have equal lengths.  However many rows
    share their keys, a block stays small.
    """
    values = [c for c in rows.columns if c not in keys]
    counts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    gathered = [(F.flatten(F.collect_list(c)) if rows.schema[c].dataType.typeName() == "array"
                 else F.collect_list(c)).alias(f"{name}_{c}") for c in values]
    return rows.join(counts, keys).withColumn("block", block).groupBy(*keys, "block").agg(*gathered).drop("block")


def array_at(batch: pa.RecordBatch, column: str, row: int) -> np.ndarray:
    """One array cell as a numpy array, without copying."""
    return batch.column(column)[row].values.to_numpy(zero_copy_only=False)
