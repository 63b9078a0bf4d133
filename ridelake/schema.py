"""Schemas of the trip table, the zone dimension and the load manifest, and the
fixed parameters of the analyses."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SERVICES = ("yellow", "green", "fhvhv")

# Known pickup boroughs (the zone lookup's own names).
BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR")

# Airport name -> zone id of the city's zone lookup.
AIRPORTS = {"JFK": 132, "LGA": 138, "EWR": 1}

# Licence code of a high-volume for-hire company -> company name.
HV_COMPANIES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}
OTHER_HV_COMPANY = "Other HVFHV"

# Six-hour bands of the pickup clock, band number -> label.
TIME_BANDS = ("00:00-05:59", "06:00-11:59", "12:00-17:59", "18:00-23:59")

TRIP_FIELDS = [
    StructField("service", StringType(), False),
    StructField("company", StringType(), False),
    StructField("source_month", DateType(), False),
    StructField("pickup_at", TimestampNTZType(), True),
    StructField("dropoff_at", TimestampNTZType(), True),
    StructField("pu_location_id", ShortType(), True),
    StructField("do_location_id", ShortType(), True),
    StructField("passenger_count", ByteType(), True),
    StructField("trip_miles", DoubleType(), True),
    StructField("duration_min", DoubleType(), True),
    StructField("fare", DoubleType(), True),
    StructField("tip", DoubleType(), True),
    StructField("tolls", DoubleType(), True),
    StructField("total", DoubleType(), True),
    StructField("congestion_fee", DoubleType(), True),
    StructField("airport_fee", DoubleType(), True),
    StructField("cbd_fee", DoubleType(), True),
    StructField("payment_type", ByteType(), True),
    StructField("wait_min", DoubleType(), True),
    StructField("driver_pay", DoubleType(), True),
    StructField("shared", BooleanType(), True),
    StructField("delivery_id", LongType(), True),
]
TRIPS = StructType(TRIP_FIELDS)
TRIP_COLUMNS = [f.name for f in TRIP_FIELDS]

ZONES = StructType(
    [
        StructField("location_id", ShortType(), True),
        StructField("borough", StringType(), True),
        StructField("zone", StringType(), True),
        StructField("service_zone", StringType(), True),
    ]
)

# The zone lookup file as published: one row per zone id.
ZONE_LOOKUP = StructType(
    [
        StructField("LocationID", IntegerType(), True),
        StructField("Borough", StringType(), True),
        StructField("Zone", StringType(), True),
        StructField("service_zone", StringType(), True),
    ]
)

MANIFEST = StructType(
    [
        StructField("service", StringType(), False),
        StructField("month", DateType(), False),
        StructField("chunk", IntegerType(), False),
        StructField("file_name", StringType(), True),
        StructField("delivery_id", LongType(), False),
        StructField("file_bytes", LongType(), True),
        StructField("raw_rows", LongType(), False),
        StructField("loaded_rows", LongType(), False),
        StructField("seconds", DoubleType(), True),
        StructField("sequence", LongType(), True),
        StructField("load_id", StringType(), False),
        StructField("loaded_at", TimestampType(), False),
        StructField("job", StringType(), False),
        StructField("landed_at", TimestampNTZType(), True),
        StructField("landed_id", LongType(), True),
    ]
)
MANIFEST_COLUMNS = [
    "service", "month", "chunk", "file_name", "delivery_id", "file_bytes",
    "raw_rows", "loaded_rows", "loaded_at",
]


@dataclass(frozen=True)
class CleaningRules:
    """Bounds a raw row must satisfy to become a trip."""

    max_hours: int = 6
    max_miles: float = 200.0
    min_zone: int = 1
    max_zone: int = 265


@dataclass(frozen=True)
class AnomalyParams:
    min_slots: int = 4
    min_expected: float = 10.0
    per_day: int = 3
    limit: int = 20


@dataclass(frozen=True)
class EvidenceParams:
    """Scope of the evidence report; its rankings compare the last three months."""

    end_month: str = "2025-03"
    months: int = 3
    services: tuple[str, ...] = SERVICES
    borough: str | None = None
    min_trips: int = 100
    top: int = 10
    max_known_zone: int = 263
    known_boroughs: tuple[str, ...] = field(default=BOROUGHS)
