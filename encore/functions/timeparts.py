"""Epoch-millisecond conversions and calendar parts, independent of time zone.

Event times are epoch milliseconds.  All conversions go through
``TIMESTAMP_NTZ`` arithmetic, so the session time zone never changes a result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_ms_to_second(col) -> Column:
    """Whole-second timestamp: ms divided by 1000 toward zero, added to the epoch.

    ``%`` keeps the sign of the dividend, so ``ms - ms % 1000`` drops the
    remainder toward zero (-1500 ms gives 1969-12-31 23:59:59).
    """
    ms = _c(col)
    seconds = ((ms - ms % 1000) / 1000).cast("long")
    return F.timestamp_add("SECOND", seconds, _epoch())


def epoch_ms_to_timestamp(col) -> Column:
    """Timestamp without zone that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", _c(col), _epoch())


def utc_date(col) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_timestamp(col))


def month_start(col) -> Column:
    """First day of the UTC month of an epoch-millisecond value."""
    return F.trunc(utc_date(col), "month")


def weekday_sunday0(ts) -> Column:
    """Day of week counting Sunday as 0 up to Saturday as 6."""
    return (F.dayofweek(_c(ts)) - 1).cast("int")


def calendar_parts(ts) -> list:
    """hour, day, ISO week, month, year and weekday of a timestamp, as ints."""
    t = _c(ts)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        weekday_sunday0(t).alias("weekday"),
    ]
