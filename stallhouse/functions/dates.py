"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    lit,
    month,
    substring,
    trunc,
    year,
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; plain ``lit`` would interpret the value in the system time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_start(column: str) -> Column:
    """Return the first day of the month."""
    return trunc(col(column).cast("date"), "month")


def month_label(column: str) -> Column:
    """Format the month as ``YYYY-MM``."""
    return substring(col(column).cast("date").cast("string"), 1, 7)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def week_start(column: str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(col(column).cast("date"), "week")


def week_offset_dates(start_date: Column | str, offsets: range) -> Column:
    """Return an array with one date per week offset from ``start_date``."""
    return array(*[date_add(start_date, 7 * offset) for offset in offsets])


def seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, with microsecond precision."""
    return (col(end) - col(start)).cast("decimal(18,6)")
