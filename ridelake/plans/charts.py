"""Chart-ready shapes and worked examples over trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import hour_of, iso_weekday, pct, pickup_date, round_half_away as R
from ridelake.operators.zones import zone_names
from ridelake.plans.analyses import airports, distance_hist, market_share, speed_by_hour, wait_times
from ridelake.schema import SERVICES


def hourly_company_share(trips: DataFrame) -> DataFrame:
    """Trips per (hour of day, company) and the company's share of the hour."""
    counts = trips.groupBy(hour_of(F.col("pickup_at")).alias("h"), "company").agg(F.count("*").alias("trips"))
    return counts.select("h", "company", "trips", R(pct(F.col("trips"), F.sum("trips").over(Window.partitionBy("h"))), 1).alias("pct"))


def cbd_fee_daily(trips: DataFrame) -> DataFrame:
    """Per pickup day: trips that paid the congestion-pricing fee, all trips, share."""
    return (
        trips.groupBy(pickup_date(F.col("pickup_at")).alias("day"))
        .agg(F.count_if(F.col("cbd_fee") > F.lit(0.0)).alias("cbd_trips"), F.count("*").alias("trips"))
        .withColumn("pct", R(pct(F.col("cbd_trips"), F.col("trips")), 1))
    )


def cross_borough_commute(trips: DataFrame, zones: DataFrame, top: int = 20) -> DataFrame:
    """Busiest weekday 7-9 h zone-to-zone flows crossing a borough line.

    Trips reduce to counts per id pair first; names are joined to those counts.
    """
    morning = trips.filter(
        (iso_weekday(F.col("pickup_at")) <= F.lit(5)) & hour_of(F.col("pickup_at")).between(7, 9)
    )
    pairs = morning.groupBy("pu_location_id", "do_location_id").agg(F.count("*").alias("n"))
    o, d = zone_names(zones, "o"), zone_names(zones, "d")
    return (
        pairs.join(o, pairs["pu_location_id"] == o["o_id"])
        .join(d, pairs["do_location_id"] == d["d_id"])
        .filter(F.col("o_borough") != F.col("d_borough"))
        .groupBy(F.col("o_zone").alias("origin"), F.col("d_zone").alias("dest"))
        .agg(F.sum("n").cast("bigint").alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("origin").asc_nulls_last(), F.col("dest").asc_nulls_last())
        .limit(top)
    )


def daily_pivot(daily: DataFrame, services=SERVICES) -> DataFrame:
    """Daily trips wide: one column per service, null where it has no row."""
    return daily.groupBy("day").pivot("service", list(services)).agg(F.first("trips"))


def daily_total_ma7(daily: DataFrame) -> DataFrame:
    """Sum of the services' seven-row moving averages per day (missing adds 0)."""
    return daily.groupBy("day").agg(F.sum("ma7").alias("ma7_total"))


def chart_rows(chart: str, rows: DataFrame, x: str | Column, series: str | Column, value: str) -> DataFrame:
    """Rows of an analysis as points of a chart; `x` is a number or a text that sorts as it should."""
    x = F.col(x) if isinstance(x, str) else x
    return rows.select(
        F.lit(chart).alias("chart"), x.try_cast("int").alias("number"), x.cast("string").alias("x"),
        (F.col(series) if isinstance(series, str) else series).alias("series"), F.col(value).cast("double").alias("value"),
    )


def complete_series(points: DataFrame) -> DataFrame:
    """Every series of a chart at every place of the chart's axis, null where it has no point.

    Points are aggregated figures, at most one per chart, place and series.
    """
    return (
        points.groupBy("chart")
        .agg(
            F.array_sort(F.collect_set(F.struct("number", "x"))).alias("axis"),
            F.collect_set("series").alias("all_series"),
            F.map_from_entries(F.collect_list(F.struct(F.struct("x", "series"), "value"))).alias("found"),
        )
        .select("chart", "all_series", "found", F.posexplode("axis").alias("pos", "place"))
        .select("chart", "found", "pos", F.col("place.x").alias("x"), F.explode("all_series").alias("series"))
        .select("chart", "series", "pos", "x", F.try_element_at("found", F.struct("x", "series")).alias("value"))
    )


def dashboard_series(trips: DataFrame) -> DataFrame:
    """Series of the dashboard's charts: shares, distances, speeds, waits and airport trips.

    Airport trips have all 24 hours and 0 where there were none.
    """
    waits, legs = wait_times(trips), airports(trips)
    leg = F.concat_ws(" ", "airport", "direction")
    hours = legs.select("airport", "direction").distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    every_hour = hours.join(legs, ["airport", "direction", "hour"], "left").fillna(0, ["trips"])
    return complete_series(reduce(DataFrame.unionByName, [
        chart_rows("market_share", market_share(trips), F.date_format("month", "yyyy-MM"), "company", "share_pct"),
        chart_rows("distance_hist", distance_hist(trips), "miles", "service", "trips"),
        chart_rows("speed_by_hour", speed_by_hour(trips), "hour", "day_type", "mph"),
        chart_rows("wait_p50", waits, "hour", "company", "p50_wait"),
        chart_rows("wait_p90", waits, "hour", "company", "p90_wait"),
        chart_rows("airports", every_hour, "hour", leg, "trips"),
    ]))
