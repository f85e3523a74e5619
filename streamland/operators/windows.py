"""Window patterns that stay balanced when one group holds a third of the rows.

A plain ``Window.partitionBy(g)`` sorts every row of a group in one task.
The helpers here split a big group first and stitch the pieces afterwards,
so that no task ever holds more than a bounded slice of a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one ordered group handled by one window task.
DEFAULT_BUCKET = 1 << 20
# Hash buckets used to pre-rank a group before its final top-k.
DEFAULT_SPREAD = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", spread: int = DEFAULT_SPREAD,
                    spread_col: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    Exact: the top k of a group is contained in the union of the top k of any
    split of it.  Rows are first ranked within (group, hash bucket), so no task
    sorts more than a slice of a large group; the final ranking sees at most
    ``k * spread`` rows per group.
    """
    spread_col = spread_col if spread_col is not None else F.lit(0)
    bucket = F.pmod(F.hash(spread_col), F.lit(spread))
    pre = (df.withColumn("_bucket", bucket)
           .withColumn("_pre", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order)))
           .where(F.col("_pre") <= k)
           .drop("_bucket", "_pre"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _bucket(order_col: str, bucket_size: int):
    return F.floor(F.col(order_col) / F.lit(bucket_size))


def with_previous(df: DataFrame, group_cols: list[str], order_col: str, carry: list[str],
                  prefix: str = "prev_", bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by the integral ``order_col``, whose values must be
    distinct within a group.  The window runs within (group, order_col div
    bucket_size), so a task sorts at most ``bucket_size`` rows however big the
    group; the first row of a bucket takes the last row of the nearest
    non-empty bucket before it, found by a second window over one row per
    bucket.
    """
    d = df.withColumn("_b", _bucket(order_col, bucket_size))
    row = F.struct(*[F.col(c) for c in carry])
    within = d.withColumn("_prev", F.lag(row).over(Window.partitionBy(*group_cols, "_b").orderBy(order_col)))
    last_per_bucket = (d.groupBy(*group_cols, "_b").agg(F.max_by(row, F.col(order_col)).alias("_last"))
                       .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*group_cols).orderBy("_b")))
                       .select(*group_cols, "_b", "_carry"))
    joined = within.join(last_per_bucket, [*group_cols, "_b"], "left") \
        .withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_carry")))
    return joined.select(*df.columns, *[F.col("_prev")[c].alias(prefix + c) for c in carry])


def running_sum(df: DataFrame, group_cols: list[str], order_col: str, sums: dict[str, object],
                bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Adds inclusive running sums ``{name: column}`` in ``order_col`` order per group.

    ``order_col`` is integral and distinct within a group.  Sums are taken
    within (group, bucket), then each bucket adds the total of all buckets
    before it, so no task sorts more than ``bucket_size`` rows of a group.
    Nulls add nothing.
    """
    return running_agg(df, group_cols, order_col, sums, "sum", bucket_size=bucket_size)


def running_agg(df: DataFrame, group_cols: list[str], order_col: str, values: dict[str, object],
                agg: str = "sum", descending: bool = False, inclusive: bool = True,
                bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Running ``agg`` ('sum' or 'min') of each ``{name: column}`` along ``order_col``.

    With ``descending`` the run goes from the highest ``order_col`` down; with
    ``inclusive=False`` a row's own value is left out.  Bucketed as in
    ``running_sum``.  For 'sum' nulls add 0; for 'min' they are skipped.
    """
    fn = {"sum": F.sum, "min": F.min}[agg]
    d = df.withColumn("_b", _bucket(order_col, bucket_size))
    for name, expr in values.items():
        v = F.coalesce(expr, F.lit(0)) if agg == "sum" else expr
        d = d.withColumn("_v_" + name, v)
    o = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ob = F.col("_b").desc() if descending else F.col("_b").asc()
    w = Window.partitionBy(*group_cols, "_b").orderBy(o).rowsBetween(Window.unboundedPreceding,
                                                                    0 if inclusive else -1)
    for name in values:
        d = d.withColumn(name, fn("_v_" + name).over(w))
    totals = d.groupBy(*group_cols, "_b").agg(*[fn("_v_" + n).alias("_t_" + n) for n in values])
    before = Window.partitionBy(*group_cols).orderBy(ob).rowsBetween(Window.unboundedPreceding, -1)
    for name in values:
        prior = fn("_t_" + name).over(before)
        totals = totals.withColumn("_p_" + name, F.coalesce(prior, F.lit(0)) if agg == "sum" else prior)
    totals = totals.select(*group_cols, "_b", *["_p_" + n for n in values])
    out = d.join(totals, [*group_cols, "_b"], "left")
    for name in values:
        combined = F.col(name) + F.col("_p_" + name) if agg == "sum" else F.least(name, "_p_" + name)
        out = out.withColumn(name, combined)
    return out.select(*df.columns, *values.keys())


def fill_forward(df: DataFrame, group_cols: list[str], time_col: str, tie_cols: list[str],
                 value_col: str, out_col: str, bucket_micros: int = 86_400_000_000) -> DataFrame:
    """Adds ``out_col``: the last non-null ``value_col`` at or before each row.

    Rows are ordered by the timestamp ``time_col`` and then ``tie_cols``.
    The window runs within (group, time bucket) -- a day by default -- and a
    bucket's first rows take the last value of the nearest earlier bucket that
    has one, so a group of any size spreads over many tasks.
    """
    b = F.floor(F.unix_micros(time_col) / F.lit(bucket_micros))
    d = df.withColumn("_b", b)
    order = [F.col(time_col), *[F.col(c) for c in tie_cols]]
    w = Window.partitionBy(*group_cols, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = d.withColumn(out_col, F.last(value_col, ignorenulls=True).over(w))
    stamp = F.struct(*order)
    last_per_bucket = (d.where(F.col(value_col).isNotNull())
                       .groupBy(*group_cols, "_b")
                       .agg(F.max_by(F.col(value_col), stamp).alias("_last")))
    # A bucket with no value of its own still needs the carry, so the carry is
    # resolved for every bucket of the group, valued or not.
    buckets = d.select(*group_cols, "_b").distinct().join(last_per_bucket, [*group_cols, "_b"], "left")
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.withColumn("_carry", F.last("_last", ignorenulls=True).over(before)) \
        .select(*group_cols, "_b", "_carry")
    out = within.join(carry, [*group_cols, "_b"], "left") \
        .withColumn(out_col, F.coalesce(F.col(out_col), F.col("_carry")))
    return out.select(*df.columns, out_col)


def hour_grid(groups: DataFrame, first_hour: int, last_hour: int, hour_col: str = "_hour") -> DataFrame:
    """Every group row repeated for each hour index in [first_hour, last_hour].

    A generator over a per-group sequence, not a join: the output is exactly
    groups x hours, which is the size of the result that needs it.
    """
    return groups.withColumn(hour_col, F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour))))
