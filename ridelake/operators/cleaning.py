"""Which normalised rows are trips.

A row is kept iff its pickup lies in the file's month, the dropoff follows the
pickup by less than the maximum duration, both zone ids are known ids, and the
distance and total are in range (a null distance or total passes). A null in
any other tested value drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.schema import CleaningRules

# Reject reasons, in the order rows are tested against them.
RULES = ("outside_month", "bad_duration", "too_long", "bad_zone", "bad_miles", "negative_total")


def _checks(rules: CleaningRules) -> list[tuple[str, Column]]:
    """(rule, passes) pairs; ``passes`` is null or false for a failing row."""
    month_lo = F.col("source_month").cast("timestamp_ntz")
    month_hi = F.add_months(F.col("source_month"), 1).cast("timestamp_ntz")
    pickup, dropoff = F.col("pickup_at"), F.col("dropoff_at")
    limit = pickup + F.expr(f"INTERVAL {int(rules.max_hours)} HOURS")

    def zone_ok(c: str) -> Column:
        return F.col(c).between(rules.min_zone, rules.max_zone)

    return [
        ("outside_month", (pickup >= month_lo) & (pickup < month_hi)),
        ("bad_duration", dropoff > pickup),
        ("too_long", dropoff < limit),
        ("bad_zone", zone_ok("pu_location_id") & zone_ok("do_location_id")),
        ("bad_miles", F.coalesce(F.col("trip_miles"), F.lit(0.0)).between(F.lit(0.0), F.lit(float(rules.max_miles)))),
        ("negative_total", F.coalesce(F.col("total"), F.lit(0.0)) >= F.lit(0.0)),
    ]


def is_trip(rules: CleaningRules = CleaningRules()) -> Column:
    """True iff a normalised row passes every rule (null counts as failing)."""
    cond = None
    for _, ok in _checks(rules):
        ok = F.coalesce(ok, F.lit(False))
        cond = ok if cond is None else cond & ok
    return cond


def reject_rule(rules: CleaningRules = CleaningRules()) -> Column:
    """The first rule a row fails, or null for a kept row."""
    expr = None
    for name, ok in _checks(rules):
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def clean(df: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    return df.filter(is_trip(rules))
