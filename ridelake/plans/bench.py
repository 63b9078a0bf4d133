"""The benchmark queries, exact and approximate, and their timing harness."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import hour_of, pickup_date
from ridelake.plans.analyses import fhv_waits

QUANTILES = [0.5, 0.9, 0.99]


def filtered_count(trips: DataFrame, miles: float = 10.0) -> DataFrame:
    """Trips longer than ``miles`` (a null distance does not count)."""
    return trips.agg(F.count_if(F.col("trip_miles") > F.lit(float(miles))).alias("n"))


def hourly(trips: DataFrame) -> DataFrame:
    return trips.groupBy(hour_of(F.col("pickup_at")).alias("h")).agg(
        F.count("*").alias("n"), F.avg("trip_miles").alias("avg_miles")
    )


def zone_day(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pu_location_id", pickup_date(F.col("pickup_at")).alias("d")).agg(F.count("*").alias("n"))


def duration_quantiles(trips: DataFrame) -> DataFrame:
    """Exact interpolated quantiles of duration per service.

    Exact percentiles keep a value -> count map per group; durations are whole
    seconds below the six-hour limit, so a map holds < 21,600 entries however
    many trips a service has.
    """
    q = F.percentile(F.col("duration_min"), QUANTILES)
    return trips.groupBy("service").agg(q.alias("q")).select(
        "service", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def od_distinct(trips: DataFrame) -> DataFrame:
    """Distinct (pickup, dropoff) pairs as row values: a pair with a null part counts."""
    return trips.agg(F.count_distinct(F.struct("pu_location_id", "do_location_id")).alias("n"))


# Relative standard deviation of the approximate distinct count (5 % allowed).
OD_RSD = 0.01


def duration_counts(trips: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """Trips per service and duration in whole seconds; these are fewer than 21,600, however many trips there are.

    Counts of parts of the trips add up to those of all, so each load can keep its own.
    """
    second = F.rint(F.col("duration_min") * 60).cast("int").alias("second")
    return trips.groupBy(*further, "service", second).agg(F.count("*").alias("trips"))


def quantiles_of_counts(counts: DataFrame) -> DataFrame:
    """Quantiles of duration per service from `duration_counts`, which may hold a duration more than once."""
    q = F.percentile(F.col("second") / 60, QUANTILES, F.col("trips"))
    return counts.groupBy("service", "second").agg(F.sum("trips").alias("trips")).groupBy("service").agg(q.alias("q")).select(
        "service", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Quantiles of duration per service from counts of whole seconds: small groups stay exact."""
    return quantiles_of_counts(duration_counts(trips))


def approx_od_distinct(trips: DataFrame, rsd: float = OD_RSD) -> DataFrame:
    """HyperLogLog++ count of distinct (pickup, dropoff) pairs."""
    return trips.agg(F.approx_count_distinct(F.struct("pu_location_id", "do_location_id"), rsd).cast("bigint").alias("n"))


def approx_wait_quantiles(trips: DataFrame) -> DataFrame:
    """As the exact wait quantiles but from a histogram of whole seconds, unrounded; counts exact."""
    second = (F.rint(F.col("wait_min") * 60) / 60).alias("value")
    q = F.percentile(F.col("value"), [0.5, 0.9], F.col("n"))
    return (
        fhv_waits(trips)
        .groupBy(hour_of(F.col("pickup_at")).alias("hour"), "company", second)
        .agg(F.count("*").alias("n"))
        .groupBy("hour", "company")
        .agg(q.alias("q"), F.sum("n").alias("trips"))
        .select("hour", "company", F.col("q")[0].alias("p50_wait"), F.col("q")[1].alias("p90_wait"), "trips")
    )


BENCHMARKS = {
    "filtered_count": filtered_count,
    "hourly": hourly,
    "zone_day": zone_day,
    "duration_quantiles": duration_quantiles,
    "od_distinct": od_distinct,
}


def run_timed(df: DataFrame) -> float:
    """Run df to completion without collecting it (no-op sink); seconds taken."""
    t0 = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - t0


def raw_vs_table(spark: SparkSession, table: DataFrame, raw: DataFrame, rows: int) -> DataFrame:
    """Run the five benchmark queries over the loaded table and over the raw
    relation; seconds and rows per second of each run."""
    out = []
    for name, q in BENCHMARKS.items():
        for source, trips in (("table", table), ("raw", raw)):
            secs = run_timed(q(trips))
            out.append((name, source, rows, float(secs), float(rows / secs) if secs > 0 else None))
    return spark.createDataFrame(out, "query string, source string, rows bigint, seconds double, rows_per_sec double")
