"""Time expressions over zone-less timestamps (``timestamp_ntz``).

All of them are independent of the session time zone: wall-clock values are
never converted to instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a wall-clock time (fraction dropped)."""
    return F.unix_timestamp(ts)


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in minutes, counting second boundaries; null if either is null."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)


def pickup_date(ts: Column) -> Column:
    return ts.cast("date")


def hour_start(ts: Column) -> Column:
    """The wall-clock time truncated to its hour, still ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def iso_weekday(ts: Column) -> Column:
    """ISO weekday: 1 Monday .. 7 Sunday."""
    return (F.weekday(ts) + F.lit(1)).cast("int")


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("int")
