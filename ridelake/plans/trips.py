"""From landed raw rows to trips.

The bulk path joins each service's raw table with the landings that count
(a small, size-checked broadcast of file metadata), so every raw row is read
once, normalised with its own table's schema, and cleaned in the same stage:
no shuffle of trip rows at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import checked_broadcast
from ridelake.operators.cleaning import clean, reject_rule
from ridelake.operators.normalise import normalise
from ridelake.schema import SERVICES, TRIPS, CleaningRules
from ridelake.sources.landings import current_landings, known_landings
from ridelake.sources.tables import LandedData

_DID, _MONTH = "__landing_delivery_id", "__landing_month"


def _rows_of_landings(data: LandedData, service: str, landings: DataFrame) -> DataFrame:
    """Normalised (uncleaned) rows of ``service`` whose delivery is in ``landings``."""
    raw = data.raw[service]
    keys = landings.filter(F.col("service") == F.lit(service)).select(
        F.col("delivery_id").alias(_DID), F.col("file_month").alias(_MONTH)
    )
    joined = raw.join(keys, raw["delivery_id"] == keys[_DID], "inner")
    return normalise(joined, service, F.col(_MONTH), F.col(_DID))


def normalised_rows(data: LandedData, landings: DataFrame, services=SERVICES) -> DataFrame:
    """Normalised, uncleaned rows of the given landings (any of the services)."""
    landings = checked_broadcast(landings.select("service", "delivery_id", "file_month"))
    parts = [_rows_of_landings(data, svc, landings) for svc in services]
    return reduce(DataFrame.unionByName, parts)


def normalise_taxi_landings(data: LandedData) -> DataFrame:
    """Every landing of yellow and green, normalised but not cleaned."""
    return normalised_rows(data, known_landings(data.landed_files), services=("yellow", "green"))


def normalise_fhvhv_landings(data: LandedData) -> DataFrame:
    """Every landing of fhvhv, normalised but not cleaned."""
    return normalised_rows(data, known_landings(data.landed_files), services=("fhvhv",))


def current_rows(data: LandedData) -> DataFrame:
    """Normalised, uncleaned rows of the landing that counts for each unit."""
    return normalised_rows(data, current_landings(data.landed_files))


def raw_relation(data: LandedData, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Trips computed at query time from the raw tables; nothing is written.

    Same columns and the same multiset of rows as the loaded trip table.
    """
    return clean(current_rows(data), rules)


def rejected_rows(data: LandedData, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Rows of the current landings that cleaning drops, with the first rule failed."""
    return current_rows(data).withColumn("rule", reject_rule(rules)).filter(F.col("rule").isNotNull())


def rejects_by_rule(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per (service, source_month, rule)."""
    return (
        quarantine.groupBy("service", "source_month", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def empty_trips(spark) -> DataFrame:
    return spark.createDataFrame([], TRIPS)


def landing_counts(data: LandedData, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Per landing of a known service: raw rows and rows cleaning keeps, in one
    scan of the raw tables (partial aggregation per delivery before the shuffle)."""
    from ridelake.operators.cleaning import is_trip

    rows = normalised_rows(data, known_landings(data.landed_files))
    return rows.groupBy("delivery_id").agg(
        F.count("*").alias("raw_rows"), F.count_if(is_trip(rules)).alias("loaded_rows")
    )


def expected_manifest(data: LandedData, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The manifest a complete load of the current landings records: one row per
    unit with its current landing and its raw and kept row counts. (The load
    time is only known to an actual load and is null here.)"""
    cur = current_landings(data.landed_files)
    counts = landing_counts(data, rules)
    return cur.join(counts, "delivery_id", "left").select(
        "service",
        F.col("file_month").alias("month"),
        "chunk",
        "file_name",
        "delivery_id",
        "file_bytes",
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint").alias("loaded_rows"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )
