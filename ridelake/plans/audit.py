"""Load audit and status summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import pct, pickup_date, ratio, round_half_away as R
from ridelake.operators.cleaning import is_trip


def load_audit(landings: DataFrame, current_rows: DataFrame) -> DataFrame:
    """Raw, loaded and dropped rows per (service, source_month) that has a current
    landing, from one pass over their normalised rows; a landing may be empty."""
    counts = current_rows.groupBy("service", "source_month").agg(F.count("*").alias("raw"), F.count_if(is_trip()).alias("kept"))
    return (
        landings.select("service", F.col("file_month").alias("source_month")).distinct()
        .join(counts, ["service", "source_month"], "left")
        .select("service", "source_month", *(F.coalesce(a, F.lit(0)).alias(b) for a, b in (("raw", "raw_rows"), ("kept", "loaded_rows"))))
        .withColumn("dropped", F.col("raw_rows") - F.col("loaded_rows"))
        .withColumn("excluded_pct", R(pct(F.col("dropped"), F.col("raw_rows")), 2))
    )


def import_throughput(manifest: DataFrame) -> DataFrame:
    """Per loaded unit: kept and dropped rows, and kept rows per second of its load."""
    return manifest.select(
        "service",
        "month",
        "chunk",
        "loaded_rows",
        (F.col("raw_rows") - F.col("loaded_rows")).alias("dropped"),
        R(ratio(F.col("loaded_rows"), F.col("seconds")), 0).alias("rows_per_sec"),
    )


def dataset_status(trips: DataFrame, zones: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row: trips, first and last pickup day, zones, loaded units, megabytes."""
    t = trips.agg(
        F.count("*").alias("trips"),
        F.min(pickup_date(F.col("pickup_at"))).alias("first_day"),
        F.max(pickup_date(F.col("pickup_at"))).alias("last_day"),
    )
    z = zones.agg(F.count("*").alias("zones"))
    m = manifest.agg(
        F.count("*").alias("files"),
        F.coalesce(R(F.sum("file_bytes") / F.lit(1_000_000.0), 1), F.lit(0.0)).alias("mb"),
    )
    k = F.lit(1)
    return (
        t.withColumn("_k", k).join(z.withColumn("_k", k), "_k").join(m.withColumn("_k", k), "_k")
        .select("trips", "first_day", "last_day", "zones", "files", "mb")
    )
