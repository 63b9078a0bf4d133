"""Column expressions shared by every job (all JVM-side built-ins)."""

from ridelake.functions.columns import lenient_cast, optional_column
from ridelake.functions.joins import checked_broadcast
from ridelake.functions.numeric import mean_minutes, pct, ratio, round_half_away, sum_minutes
from ridelake.functions.temporal import (
    epoch_seconds,
    hour_of,
    hour_start,
    iso_weekday,
    minutes_between,
    month_start,
    pickup_date,
)

__all__ = [
    "checked_broadcast",
    "epoch_seconds",
    "hour_of",
    "hour_start",
    "iso_weekday",
    "lenient_cast",
    "mean_minutes",
    "minutes_between",
    "sum_minutes",
    "month_start",
    "optional_column",
    "pct",
    "pickup_date",
    "ratio",
    "round_half_away",
]
