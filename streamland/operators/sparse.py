"""Sparse keyed writes: later non-null values win, omitted columns keep theirs.

A partial write supplies some columns of a keyed row.  Every column of the
stored row keeps, next to its value, the order stamp of the write that gave
it, so merging is associative and commutative: merging all writes at once,
or in any number of successive merges in any grouping, gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAMP_PREFIX = "_at_"


def omit_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Columns equal to their declared default (compared by value) become null, i.e. omitted."""
    return df.select(*[F.nullif(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                       for c in df.columns])


def as_sparse(writes: DataFrame, key_cols: list[str], value_cols: list[str], stamp: Column) -> DataFrame:
    """Partial writes in stored form: each supplied value carries the write's stamp."""
    return writes.select(*key_cols, *value_cols,
                         *[F.when(F.col(c).isNotNull(), stamp).alias(STAMP_PREFIX + c) for c in value_cols])


def merge_sparse(rows: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key: each column's value with the greatest stamp (a partial aggregate)."""
    aggs = []
    for c in value_cols:
        aggs.append(F.max_by(F.col(c), F.col(STAMP_PREFIX + c)).alias(c))
        aggs.append(F.max(STAMP_PREFIX + c).alias(STAMP_PREFIX + c))
    return rows.groupBy(*key_cols).agg(*aggs)
