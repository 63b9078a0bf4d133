"""The scope every analysis shares: services, an inclusive pickup date range
and a pickup borough."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.schema import BOROUGHS, SERVICES


def parse_day(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as e:
        raise ValueError(f"not a date: {value!r}") from e


def check_services(services) -> tuple[str, ...]:
    services = tuple(services)
    if not services:
        raise ValueError("at least one service is required")
    unknown = [s for s in services if s not in SERVICES]
    if unknown:
        raise ValueError(f"unknown services: {unknown}")
    if len(set(services)) != len(services):
        raise ValueError("services repeat")
    return services


def check_borough(borough: str | None) -> str | None:
    if borough is not None and borough not in BOROUGHS:
        raise ValueError(f"unknown borough: {borough!r}")
    return borough


@dataclass(frozen=True)
class Scope:
    """Which trips an analysis looks at. Invalid values raise at construction."""

    services: tuple[str, ...] = SERVICES
    start: dt.date | str | None = None
    end: dt.date | str | None = None
    borough: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "services", check_services(self.services))
        object.__setattr__(self, "start", parse_day(self.start))
        object.__setattr__(self, "end", parse_day(self.end))
        check_borough(self.borough)


def _wall_clock(day: dt.date):
    """Midnight of ``day`` as a zone-less timestamp literal."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def apply_scope(trips: DataFrame, zones: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Trips in ``scope``.

    Since every trip's pickup lies in its ``source_month``, the date range is
    also stated on ``source_month``: lossless, and on the stored table it
    prunes whole month directories before any file is opened.
    """
    out = trips
    if set(scope.services) != set(SERVICES):
        out = out.filter(F.col("service").isin(*scope.services))
    if scope.start is not None:
        out = out.filter(F.col("pickup_at") >= _wall_clock(scope.start))
        out = out.filter(F.col("source_month") >= F.lit(scope.start.replace(day=1)))
    if scope.end is not None:
        out = out.filter(F.col("pickup_at") < _wall_clock(scope.end + dt.timedelta(days=1)))
        out = out.filter(F.col("source_month") <= F.lit(scope.end.replace(day=1)))
    if scope.borough is not None:
        ids = zones.filter(F.col("borough") == F.lit(scope.borough)).select(
            F.col("location_id").alias("__scope_zone")
        )
        out = out.join(ids, out["pu_location_id"] == ids["__scope_zone"], "left_semi")
    return out
