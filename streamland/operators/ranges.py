"""Range joins between log messages and offset ranges, by block decomposition.

Ledger ranges, lag windows and replay rounds all ask "how many distinct
offsets of this partition lie in [start, end)?".  Spark has no range join
and a join on the partition alone would pair every range with every offset
of its partition, so each range is decomposed into aligned blocks:

* blocks of ``base**k`` offsets for k = 1..levels, at most ``2 * (base - 1)``
  per level, each answered from a table of per-block counts;
* at most two edge pieces shorter than ``base`` offsets, each inside one
  finest block, answered by an equi-join on (partition, finest block) and a
  filter -- at most ``base`` offsets per piece.

Ranges are first clipped to their partition's offset span.  Work grows with
the number of ranges times ``levels * base`` (plus the clipped width over
``base**levels``), never with a partition's size, and no task sees a
partition whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BASE = 64
BLOCK_LEVELS = 5


def _floor_to(x: Column, size: int) -> Column:
    return x - F.pmod(x, F.lit(size))


def _ceil_to(x: Column, size: int) -> Column:
    return _floor_to(x + F.lit(size - 1), size)


def _decompose(s: Column, e: Column, base: int, levels: int) -> tuple[Column, Column]:
    """(block runs, edge pieces) of the range [s, e) as arrays of structs."""
    sizes = [base ** k for k in range(1, levels + 1)]
    lo = [_ceil_to(s, b) for b in sizes]
    hi = [_floor_to(e, b) for b in sizes]
    runs = []
    for k, size in enumerate(sizes):
        if k + 1 < levels:
            has_next = lo[k + 1] < hi[k + 1]
            left_end = F.when(has_next, lo[k + 1]).otherwise(hi[k])
            right_start = F.when(has_next, hi[k + 1]).otherwise(hi[k])
        else:
            left_end, right_start = hi[k], hi[k]
        for a, b in [(lo[k], left_end), (right_start, hi[k])]:
            runs.append(F.struct(F.lit(k + 1).alias("level"), F.call_function("div", a, F.lit(size)).alias("first"),
                                 F.call_function("div", b, F.lit(size)).alias("stop")))
    has_blocks = lo[0] < hi[0]
    # Left piece up to the first finest boundary, right piece from the last one;
    # each lies inside one finest block (they meet when no whole block fits).
    edges = [F.struct(s.alias("lo"), F.least(lo[0], e).alias("hi")),
             F.struct(F.greatest(hi[0], lo[0]).alias("lo"), e.alias("hi"))]
    keep_runs = F.filter(F.array(*runs), lambda r: (r["stop"] > r["first"]) & has_blocks)
    keep_edges = F.filter(F.array(*edges), lambda p: p["hi"] > p["lo"])
    return keep_runs, keep_edges


def _block_of(offset: str, size: int) -> Column:
    return F.call_function("div", F.col(offset), F.lit(size))


def _at_every_level(fine: DataFrame, base: int, levels: int) -> DataFrame:
    """Rows of finest blocks ``_fine``, once for each ``_level`` with the ``_block`` that holds them there."""
    every = F.array(*[F.struct(F.lit(k).alias("level"), _block_of("_fine", base ** (k - 1)).alias("block"))
                      for k in range(1, levels + 1)])
    return fine.withColumn("_at", F.explode(every)).withColumns(
        {"_level": F.col("_at.level"), "_block": F.col("_at.block")}).drop("_at")


def count_in_ranges(offsets: DataFrame, ranges: DataFrame, part_cols: list[str], range_id: list[str],
                    start_col: str = "start_offset", end_col: str = "end_offset",
                    out_col: str = "messages", base: int = BLOCK_BASE, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``ranges`` with ``out_col`` = distinct ``offsets.offset`` in [start, end).

    ``offsets`` has ``part_cols`` and ``offset`` (non-negative), and must be
    distinct; rows of ``ranges`` are identified by ``range_id`` (which includes
    ``part_cols``).  Empty or inverted ranges count 0.
    """
    pts = offsets.select(*part_cols, "offset")
    # The finest blocks are counted first; the coarser ones only add these up.
    fine_counts = pts.groupBy(*part_cols, _block_of("offset", base).alias("_fine")).agg(F.count(F.lit(1)).alias("_n"))
    block_counts = (_at_every_level(fine_counts, base, levels)
                    .groupBy(*part_cols, "_level", "_block").agg(F.sum("_n").alias("_n")))

    # Clip each range to its partition's offset span: nothing lies outside it,
    # and the clipped width bounds the number of top-level blocks.
    span = pts.groupBy(*part_cols).agg(F.min("offset").alias("_pmin"), (F.max("offset") + 1).alias("_pend"))
    r = (ranges.select(*range_id, F.col(start_col).cast("long").alias("_s"), F.col(end_col).cast("long").alias("_e"))
         .distinct().join(span, part_cols)
         .select(*range_id, F.greatest("_s", "_pmin").alias("_s"), F.least("_e", "_pend").alias("_e"))
         .where(F.col("_e") > F.col("_s")))
    runs, edges = _decompose(F.col("_s"), F.col("_e"), base, levels)
    parts = r.select(*range_id, runs.alias("_runs"), edges.alias("_edges"))

    blocks = (parts.select(*range_id, F.explode("_runs").alias("_run"))
              .select(*range_id, F.col("_run.level").alias("_level"),
                      F.explode(F.sequence(F.col("_run.first"), F.col("_run.stop") - 1)).alias("_block")))
    whole = (blocks.join(block_counts, [*part_cols, "_level", "_block"])
             .groupBy(*range_id).agg(F.sum("_n").alias("_whole")))

    pieces = (parts.select(*range_id, F.explode("_edges").alias("_p"))
              .select(*range_id, F.col("_p.lo").alias("_lo"), F.col("_p.hi").alias("_hi"),
                      F.call_function("div", F.col("_p.lo"), F.lit(base)).alias("_block")))
    fine = pts.withColumn("_block", F.call_function("div", F.col("offset"), F.lit(base)))
    edge = (pieces.join(fine, [*part_cols, "_block"])
            .where((F.col("offset") >= F.col("_lo")) & (F.col("offset") < F.col("_hi")))
            .groupBy(*range_id).agg(F.count(F.lit(1)).alias("_edge")))

    counted = (r.select(*range_id).join(whole, range_id, "left").join(edge, range_id, "left")
               .select(*range_id, (F.coalesce("_whole", F.lit(0)) + F.coalesce("_edge", F.lit(0)))
                       .cast("long").alias(out_col)))
    return (ranges.join(counted, range_id, "left")
            .withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0)).cast("long")))


def least_covering(points: DataFrame, ranges: DataFrame, part_cols: list[str], value: str, start_col: str = "start_offset",
                   end_col: str = "end_offset", base: int = BLOCK_BASE, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``points`` with the smallest ``value`` of all ranges that hold their ``offset``; null where none does.

    A range counts for its whole blocks at once and for the offsets of its two
    edge pieces one by one, so a point meets one row for its block and one for
    itself, however many ranges overlap there.
    """
    span = points.groupBy(*part_cols).agg(F.min("offset").alias("_pmin"), (F.max("offset") + 1).alias("_pend"))
    clipped = (ranges.join(span, part_cols)
               .select(*part_cols, value, F.greatest(start_col, "_pmin").alias("_s"), F.least(end_col, "_pend").alias("_e"))
               .where(F.col("_e") > F.col("_s"))
               .groupBy(*part_cols, "_s", "_e").agg(F.min(value).alias(value)))
    runs, edges = _decompose(F.col("_s"), F.col("_e"), base, levels)
    parts = clipped.select(*part_cols, value, runs.alias("_runs"), edges.alias("_edges"))
    blocks = (parts.select(*part_cols, value, F.explode("_runs").alias("_run"))
              .select(*part_cols, value, F.col("_run.level").alias("_level"),
                      F.explode(F.sequence(F.col("_run.first"), F.col("_run.stop") - 1)).alias("_block"))
              .groupBy(*part_cols, "_level", "_block").agg(F.min(value).alias("_in_block")))
    singles = (parts.select(*part_cols, value, F.explode("_edges").alias("_p"))
               .select(*part_cols, value, F.explode(F.sequence(F.col("_p.lo"), F.col("_p.hi") - 1)).alias("offset"))
               .groupBy(*part_cols, "offset").agg(F.min(value).alias("_alone")))
    fine = points.select(*part_cols, _block_of("offset", base).alias("_fine")).distinct()
    covered = (_at_every_level(fine, base, levels).join(blocks, [*part_cols, "_level", "_block"])
               .groupBy(*part_cols, "_fine").agg(F.min("_in_block").alias("_in_block")))
    return (points.withColumn("_fine", _block_of("offset", base)).join(covered, [*part_cols, "_fine"], "left")
            .join(singles, [*part_cols, "offset"], "left")
            .select(*points.columns, F.least("_in_block", "_alone").alias(value)))
