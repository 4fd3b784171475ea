"""Time arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds, NULL when either side is NULL."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds (timestamps here carry whole seconds)."""
    return F.floor(micros_between(start, end) / MICROS_PER_SECOND).cast("bigint")


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp's calendar date, without any time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c.cast("date"), "yyyy-MM")
