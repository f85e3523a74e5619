"""Column expressions shared by every job: text decoding, day and hour keys,
sentinels and the delay arithmetic of the metric tables.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Range of epoch milliseconds a TIMESTAMP can hold: 0001-01-01T00:00:00.000Z
# to 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# The 'not known yet' sentinel of the metric events.
UNSET = -1


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: str | Column) -> Column:
    """Bytes read as UTF-8; every invalid byte sequence becomes U+FFFD.

    Null stays null and empty bytes give the empty string.
    """
    return F.make_valid_utf8(col_(c).cast("string"))


def is_valid_utf8(c: str | Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null bytes)."""
    return F.is_valid_utf8(col_(c).cast("string"))


def epoch_ms_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to TIMESTAMP; null outside the years 0001-9999."""
    ms = col_(c)
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def epoch_ms(c: str | Column) -> Column:
    """TIMESTAMP to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(col_(c))


def millis_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in whole milliseconds."""
    return epoch_ms(later) - epoch_ms(earlier)


def day_key(c: str | Column) -> Column:
    """UTC calendar day of a timestamp as 'yyyyMMdd'; null for null.

    Computed from the instant itself, so the session time zone cannot shift it.
    """
    days = F.floor(F.unix_micros(col_(c)) / MICROS_PER_DAY).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def floor_to(c: str | Column, micros_step: int) -> Column:
    """Timestamp floored to a multiple of ``micros_step`` since the epoch (UTC)."""
    micros = F.unix_micros(col_(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(micros_step)))


def hour_start(c: str | Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return floor_to(c, MICROS_PER_HOUR)


def next_utc_midnight(c: str | Column) -> Column:
    """The first UTC midnight strictly after the day of ``c``."""
    micros = F.unix_micros(col_(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)) + MICROS_PER_DAY)


def unset_to_null(c: str | Column, sentinel: int = UNSET) -> Column:
    """The 'not known yet' sentinel becomes null, compared by value."""
    return F.nullif(col_(c), F.lit(sentinel))


def div_or_one(num: str | Column, den: str | Column) -> Column:
    """Integral division truncated toward zero, where a zero divisor counts as 1.

    Null when either side is null, like the stored metric columns.
    """
    d = col_(den)
    return F.call_function("div", col_(num), F.when(d == 0, F.lit(1)).otherwise(d))
