"""Map raw rows of one month file onto the common trip schema.

Every raw file is projected with its own schema: column names are matched
without regard to case, a missing column becomes a typed null, and values are
cast leniently (an unparsable or out-of-range value becomes null). Nothing is
dropped here; cleaning is a separate filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from ridelake.functions import minutes_between, optional_column
from ridelake.schema import HV_COMPANIES, OTHER_HV_COMPANY, TRIPS

_TAXI_PREFIX = {"yellow": "tpep", "green": "lpep"}
_TAXI_COMPANY = {"yellow": "Yellow", "green": "Green"}

# Parts of the passenger total of a high-volume for-hire trip, summed in this order.
FHV_TOTAL_PARTS = (
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "cbd_congestion_fee",
)


def _null(dtype) -> Column:
    return F.lit(None).cast(dtype)


def _project(cols: dict[str, Column]) -> list[Column]:
    return [cols[f.name].cast(f.dataType).alias(f.name) for f in TRIPS.fields]


def normalise_taxi(df: DataFrame, service: str, source_month: Column, delivery_id: Column) -> DataFrame:
    """Yellow or green rows -> trip schema (no cleaning)."""
    if service not in _TAXI_PREFIX:
        raise ValueError(f"not a taxi service: {service!r}")
    p = _TAXI_PREFIX[service]

    def col(name, dtype=DoubleType()):
        return optional_column(df, name, dtype)

    pickup = col(f"{p}_pickup_datetime", TimestampNTZType())
    dropoff = col(f"{p}_dropoff_datetime", TimestampNTZType())
    cols = {
        "service": F.lit(service),
        "company": F.lit(_TAXI_COMPANY[service]),
        "source_month": source_month,
        "pickup_at": pickup,
        "dropoff_at": dropoff,
        "pu_location_id": col("PULocationID", ShortType()),
        "do_location_id": col("DOLocationID", ShortType()),
        "passenger_count": col("passenger_count", ByteType()),
        "trip_miles": col("trip_distance"),
        "duration_min": minutes_between(pickup, dropoff),
        "fare": col("fare_amount"),
        "tip": col("tip_amount"),
        "tolls": col("tolls_amount"),
        "total": col("total_amount"),
        "congestion_fee": col("congestion_surcharge"),
        "airport_fee": col("airport_fee"),
        "cbd_fee": col("cbd_congestion_fee"),
        "payment_type": col("payment_type", ByteType()),
        "wait_min": _null(DoubleType()),
        "driver_pay": _null(DoubleType()),
        "shared": _null(BooleanType()),
        "delivery_id": delivery_id,
    }
    return df.select(*_project(cols))


def company_of_licence(licence: Column) -> Column:
    """Company name of a high-volume licence code (exact match), else 'Other HVFHV'."""
    mapped = F
    for code, name in HV_COMPANIES.items():
        mapped = mapped.when(licence == F.lit(code), F.lit(name))
    return mapped.otherwise(F.lit(OTHER_HV_COMPANY))


def normalise_fhvhv(df: DataFrame, source_month: Column, delivery_id: Column) -> DataFrame:
    """High-volume for-hire rows -> trip schema with company, total, wait and
    shared derived (no cleaning)."""

    def col(name, dtype=DoubleType()):
        return optional_column(df, name, dtype)

    pickup = col("pickup_datetime", TimestampNTZType())
    dropoff = col("dropoff_datetime", TimestampNTZType())
    total = reduce(lambda a, b: a + b, [F.coalesce(col(c), F.lit(0.0)) for c in FHV_TOTAL_PARTS])
    cols = {
        "service": F.lit("fhvhv"),
        "company": company_of_licence(col("hvfhs_license_num", StringType())),
        "source_month": source_month,
        "pickup_at": pickup,
        "dropoff_at": dropoff,
        "pu_location_id": col("PULocationID", ShortType()),
        "do_location_id": col("DOLocationID", ShortType()),
        "passenger_count": _null(ByteType()),
        "trip_miles": col("trip_miles"),
        "duration_min": minutes_between(pickup, dropoff),
        "fare": col("base_passenger_fare"),
        "tip": col("tips"),
        "tolls": col("tolls"),
        "total": total,
        "congestion_fee": col("congestion_surcharge"),
        "airport_fee": col("airport_fee"),
        "cbd_fee": col("cbd_congestion_fee"),
        "payment_type": _null(ByteType()),
        "wait_min": minutes_between(col("request_datetime", TimestampNTZType()), pickup),
        "driver_pay": col("driver_pay"),
        "shared": col("shared_match_flag", StringType()) == F.lit("Y"),
        "delivery_id": delivery_id,
    }
    return df.select(*_project(cols))


def normalise(df: DataFrame, service: str, source_month: Column, delivery_id: Column) -> DataFrame:
    """Normalise raw rows of ``service``; an unknown service is an error.

    ``source_month`` and ``delivery_id`` describe the landing the rows came in
    (the file's month, not the pickup's).
    """
    if service in _TAXI_PREFIX:
        return normalise_taxi(df, service, source_month, delivery_id)
    if service == "fhvhv":
        return normalise_fhvhv(df, source_month, delivery_id)
    raise ValueError(f"no loader for service {service!r}")
