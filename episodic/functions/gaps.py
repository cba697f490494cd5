"""Day gaps between two times and fixed-horizon outcome flags.

A gap is measured exactly in microseconds and only turned into (fractional)
days for reporting, so horizon tests never suffer from rounding: a gap of 30
days and one second is outside a 30-day horizon even though it reports as 30
whole days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def gap_micros(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from ``start`` to ``end``; null if either is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional days from ``start`` to ``end``."""
    return gap_micros(start, end) / F.lit(float(MICROS_PER_DAY))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Fractional days rounded half to even, as a nullable long."""
    return F.bround(days_between(start, end), 0).cast("bigint")


def within_horizon(start: Column | str, end: Column | str, days: int = 30) -> Column:
    """1 iff ``end`` is after ``start`` by more than zero and at most ``days`` days.

    A null time gives 0, like a gap outside the horizon.
    """
    g = gap_micros(start, end)
    inside = (g > 0) & (g <= F.lit(days * MICROS_PER_DAY))
    return F.when(inside, F.lit(1)).otherwise(F.lit(0)).cast("int")
