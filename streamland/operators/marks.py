"""Sets of messages as bitmaps, so that other tables are compared with a set without being shuffled.

A bitmap stands for 32,768 neighbouring offsets of a partition, so a set stays
small however many messages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamland.operators.broadcast import join_small
from streamland.sources.tables import deal_by_size

BLOCK = 32768  # offsets in a bitmap
PLACE = ["topic", "partition", "block"]
BROADCAST_BITMAPS = 16_384  # of 4 KB each


def bit() -> Column:
    """The place of a message in its bitmap."""
    return F.coalesce(F.pmod("offset", F.lit(BLOCK)), F.lit(0))


def is_set(bits: str) -> Column:
    """Whether a message's bit is set in the bitmap beside it."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(bit() / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.call_function("getbit", byte, (bit() % 8).cast("int")) == 1


def message_set(messages: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """The bitmaps of the given messages, which may be named more than once; ``source`` as in :func:`deal_by_size`.

    They are dealt first, so a task sorts the messages of a few blocks and not all that it reads.
    """
    placed = messages.select("topic", "partition", F.floor(F.col("offset") / BLOCK).alias("block"), bit().alias("_bit"))
    return deal_by_size(placed, PLACE, source).groupBy(*PLACE).agg(F.bitmap_construct_agg("_bit").alias("bits"))


def marked(rows: DataFrame, messages: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column that says whether their message is in a :func:`message_set`."""
    bitmaps = messages.select(*[F.col(c).alias(f"_{c}") for c in PLACE], F.col("bits").alias("_bits"))
    same = [F.col(c).eqNullSafe(F.col(f"_{place}")) for c, place in zip(["topic", "partition", "_at"], PLACE)]
    beside = join_small(rows.withColumn("_at", F.floor(F.col("offset") / BLOCK)), bitmaps, same, "left", BROADCAST_BITMAPS)
    return beside.select(*rows.columns, F.coalesce(is_set("_bits"), F.lit(False)).alias(name))
