"""Predicates on trips: time windows, days, closed ranges, lists.

They are plain column expressions, so Spark pushes them into the Parquet scan
(row-group skipping) and, on partitioned tables, prunes partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import col


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d") + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def in_window(c: str | Column, start, end) -> Column:
    """Half-open ``start <= c < end``."""
    c = col(c)
    return (c >= _ts(start)) & (c < _ts(end))


def between_closed(c: str | Column, low, high) -> Column:
    """Closed ``low <= c <= high``; a date bound means its midnight."""
    return col(c).between(_ts(low), _ts(high))


def on_day(c: str | Column, day) -> Column:
    """Rows whose timestamp falls on calendar ``day``.

    Written as a half-open range rather than ``to_date(c) = day`` so the scan
    can skip row groups by their min/max statistics.
    """
    d = dt.date.fromisoformat(str(day)) if not isinstance(day, dt.date) else day
    return in_window(c, d, d + dt.timedelta(days=1))


def in_month(c: str | Column, year: int, month: int) -> Column:
    """Rows whose timestamp falls in the calendar month."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return in_window(c, start, end)


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    return start, dt.date(year + (month == 12), month % 12 + 1, 1)


def in_list(c: str | Column, values) -> Column:
    return col(c).isin(list(values))
