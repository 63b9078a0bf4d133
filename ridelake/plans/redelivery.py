"""What a month file that landed again changed against the delivery before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import checked_broadcast, round_half_away
from ridelake.plans.trips import normalised_rows
from ridelake.schema import TRIP_COLUMNS
from ridelake.sources.landings import UNIT, known_landings, raw_counts
from ridelake.sources.tables import LandedData


def redelivered_units(landed_files: DataFrame) -> DataFrame:
    """Units that landed more than once, with their current landing and the one just before."""
    arrivals = Window.partitionBy(*UNIT).orderBy("landed_at", "delivery_id")
    return (
        known_landings(landed_files)
        .withColumn("previous_delivery_id", F.lag("delivery_id").over(arrivals))
        .withColumn("_later", F.lead("delivery_id").over(arrivals))
        .where("previous_delivery_id is not null and _later is null")
        .select(*UNIT, "previous_delivery_id", "delivery_id")
    )


def changed_rows(data: LandedData, units: DataFrame) -> DataFrame:
    """Rows that only one of the two landings holds, or holds more often: marked `removed` or `added`, with the number of `copies`.

    Rows are compared as normalised, before cleaning. Equal rows meet in one aggregation
    that first counts within each task, so repeats never gather.
    """
    sides = units.select("service", "file_month", "chunk", F.explode(F.array(
        F.struct(F.col("previous_delivery_id").alias("delivery_id"), F.lit(-1).alias("side")),
        F.struct("delivery_id", F.lit(1).alias("side")),
    )).alias("s")).select("service", "file_month", "chunk", "s.*")
    values = [c for c in TRIP_COLUMNS if c != "delivery_id"]
    return (
        normalised_rows(data, sides)
        .join(checked_broadcast(sides.select("delivery_id", "chunk", "side")), "delivery_id")
        .groupBy("chunk", *values).agg(F.sum("side").alias("difference"))
        .where("difference <> 0")
        .select(
            F.when(F.col("difference") > 0, "added").otherwise("removed").alias("change"),
            F.abs("difference").alias("copies"), "chunk", *values,
        )
    )


def redelivery_changes(data: LandedData, units: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per unit that landed again: unchanged, removed and added rows, and the change of the total amount."""
    def copies(kind: str):
        return F.sum(F.when(F.col("change") == kind, F.col("copies")).otherwise(0))

    amount = F.coalesce("total", F.lit(0.0)) * F.col("copies")
    per_unit = changes.groupBy("service", F.col("source_month").alias("file_month"), "chunk").agg(
        copies("removed").alias("removed"), copies("added").alias("added"),
        F.sum(F.when(F.col("change") == "added", amount).otherwise(-amount)).alias("total_change"),
    )
    none = F.lit(0).cast("bigint")
    return (
        units.join(per_unit, UNIT, "left").join(raw_counts(data), ["service", "delivery_id"], "left")
        .select(
            *UNIT, "previous_delivery_id", "delivery_id",
            (F.coalesce("raw_rows", none) - F.coalesce("added", none)).alias("unchanged"),
            F.coalesce("removed", none).alias("removed"), F.coalesce("added", none).alias("added"),
            round_half_away(F.coalesce("total_change", F.lit(0.0)), 2).alias("total_change"),
        )
    )
