"""The zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import optional_column
from ridelake.schema import ZONES


def zones_from_lookup(lookup: DataFrame) -> DataFrame:
    """Zone lookup rows -> (location_id smallint, borough, zone, service_zone).

    Strings stay as they are: no trimming, no case change, 'N/A' and 'Unknown'
    stay strings and a null stays null. Two ids with the same name stay two rows.
    """
    return lookup.select(
        *[optional_column(lookup, src, f.dataType).alias(f.name)
          for src, f in zip(("LocationID", "Borough", "Zone", "service_zone"), ZONES.fields)]
    )


def zone_names(zones: DataFrame, prefix: str) -> DataFrame:
    """Zones with columns renamed ``{prefix}_id``, ``{prefix}_borough``, ``{prefix}_zone``
    for joining the same dimension twice (origin and destination). Spark broadcasts
    it as long as its files are small enough."""
    return zones.select(
        F.col("location_id").alias(f"{prefix}_id"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone").alias(f"{prefix}_zone"),
    )
