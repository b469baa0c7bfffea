"""Day filters on the integer partition columns ``year, month, day``.

Plain comparisons on partition columns reach the file scan as partition
and pushed filters, so a one-day report reads one day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(day: str | dt.date) -> dt.date:
    """A 'YYYY-MM-DD' string or date as a ``datetime.date``."""
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(day)


def on_day(day: str | dt.date) -> Column:
    """Equality filter on the partition columns; prunes partitions and row groups."""
    d = parse_day(day)
    return (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)


def day_key() -> Column:
    """The partition day as an int yyyymmdd, cheap to compare per row."""
    return F.col("year") * 10000 + F.col("month") * 100 + F.col("day")


def in_day_range(from_day: str | dt.date, to_day: str | dt.date) -> Column:
    """Inclusive day range on the partition columns.

    The coarse bounds on ``year`` are plain comparisons that reach the scan
    as pushed filters; the int key makes the range exact.
    """
    lo, hi = parse_day(from_day), parse_day(to_day)
    key_lo = lo.year * 10000 + lo.month * 100 + lo.day
    key_hi = hi.year * 10000 + hi.month * 100 + hi.day
    return ((F.col("year") >= lo.year) & (F.col("year") <= hi.year)
            & day_key().between(key_lo, key_hi))
