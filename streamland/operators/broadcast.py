"""Joins against small per-partition tables, broadcast only behind a size check.

The tables joined this way (start offsets, broker bounds, ranges of one
batch) hold one row per topic partition, which the broker bounds in the
thousands.  Before hinting a broadcast the small side is counted with a
limit, so the hint is given only when the bound really holds; beyond it the
join is left to the planner (sort-merge, or AQE's runtime switch to a
broadcast once the real size is known).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is broadcast by hint.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return small.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``big.join(small)``, broadcasting ``small`` only when its size is proven small."""
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti") \
            and fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)
