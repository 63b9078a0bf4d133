"""The landing log: which delivery of each load unit counts, and file sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.schema import SERVICES
from ridelake.sources.tables import LandedData

UNIT = ["service", "file_month", "chunk"]


def known_landings(landed_files: DataFrame) -> DataFrame:
    """Landings of a service some loader knows (exact names, case and blanks count)."""
    return landed_files.filter(F.col("service").isin(*SERVICES))


def current_landings(landed_files: DataFrame) -> DataFrame:
    """One row per load unit (service, file_month, chunk) with the landing that
    counts: the latest ``landed_at``, ties to the larger ``delivery_id``.

    The landing log has one row per delivered file, so the window's shuffle is
    over file metadata, never over trip rows.
    """
    by_unit = Window.partitionBy(*UNIT)
    latest = by_unit.orderBy(F.col("landed_at").desc(), F.col("delivery_id").desc())
    return (
        known_landings(landed_files)
        .withColumn("landings", F.count(F.lit(1)).over(by_unit))
        .withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .select(*UNIT, "delivery_id", "file_name", "landings", "file_bytes", "landed_at")
    )


def raw_counts(data: LandedData) -> DataFrame:
    """Raw rows per delivery_id over the three raw tables (repeats counted).

    Only the delivery_id column is read; partial aggregation collapses each
    file's rows map-side before the small shuffle.
    """
    parts = [
        df.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("raw_rows")).withColumn("service", F.lit(svc))
        for svc, df in data.raw.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def file_stats(data: LandedData) -> DataFrame:
    """One row per landed file: its size as landed and the raw rows carrying its
    delivery_id in its own service's raw table (0 when none or unknown service)."""
    counts = raw_counts(data)
    lf = data.landed_files
    return (
        lf.join(counts, on=["delivery_id", "service"], how="left")
        .select(
            "delivery_id",
            "file_name",
            "file_bytes",
            F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        )
    )
