"""Normalisation and cleaning on small made-up rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from ridelake.functions import round_half_away
from ridelake.operators.cleaning import clean, reject_rule
from ridelake.operators.normalise import normalise


def ts(s):
    return dt.datetime.fromisoformat(s)


def _yellow(spark, rows):
    schema = (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
        "trip_distance double, PULocationID int, DOLocationID int, total_amount double, payment_type bigint"
    )
    return spark.createDataFrame(rows, schema)


def _norm(df, service="yellow", month=dt.date(2025, 1, 1)):
    return normalise(df, service, F.lit(month), F.lit(1).cast("bigint"))


def test_passenger_counts_round_half_to_even_and_nan_is_null(spark):
    p = ts("2025-01-02 10:00:00")
    d = ts("2025-01-02 10:10:00")
    rows = [(p, d, v, 1.0, 1, 2, 5.0, 1) for v in (2.5, 3.5, 2.7, float("nan"), 300.0, -1.5)]
    got = [r["passenger_count"] for r in _norm(_yellow(spark, rows)).collect()]
    assert got == [2, 4, 3, None, None, -2]


def test_duration_counts_second_boundaries(spark):
    rows = [(ts("2025-01-02 10:00:00.900000"), ts("2025-01-02 10:00:01.100000"), 1.0, 1.0, 1, 2, 5.0, 1)]
    assert _norm(_yellow(spark, rows)).first()["duration_min"] == 1 / 60


def test_missing_and_recased_columns(spark):
    df = spark.createDataFrame(
        [(ts("2025-01-02 10:00:00"), ts("2025-01-02 10:10:00"), 3, 4, 2)],
        "TPEP_PICKUP_DATETIME timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pulocationid int, DOLOCATIONID int, passenger_count bigint",
    )
    r = _norm(df).first()
    assert r["pickup_at"] == ts("2025-01-02 10:00:00") and r["pu_location_id"] == 3 and r["passenger_count"] == 2
    assert r["airport_fee"] is None and r["cbd_fee"] is None and r["total"] is None


def test_cleaning_rules_and_first_failed_rule(spark):
    p = ts("2025-01-31 20:00:00")
    rows = [
        (p, ts("2025-02-01 01:59:59"), 1.0, 1.0, 1, 2, 5.0, 1),  # kept: 1 s under six hours
        (p, ts("2025-02-01 02:00:00"), 1.0, 1.0, 1, 2, 5.0, 1),  # exactly six hours
        (p, p, 1.0, 1.0, 1, 2, 5.0, 1),  # no duration
        (ts("2025-02-01 00:00:00"), ts("2025-02-01 00:10:00"), 1.0, 1.0, 1, 2, 5.0, 1),  # next month
        (p, ts("2025-01-31 20:10:00"), 1.0, None, 1, 2, None, 1),  # null miles and total kept
        (p, ts("2025-01-31 20:10:00"), 1.0, 200.0, 1, 2, 0.0, 1),  # 200 miles kept
        (p, ts("2025-01-31 20:10:00"), 1.0, 200.1, 1, 2, 5.0, 1),
        (p, ts("2025-01-31 20:10:00"), 1.0, 1.0, 999, 2, 5.0, 1),
        (p, ts("2025-01-31 20:10:00"), 1.0, 1.0, 1, 2, -0.01, 1),
        (None, ts("2025-01-31 20:10:00"), 1.0, 1.0, 1, 2, 5.0, 1),
    ]
    n = _norm(_yellow(spark, rows))
    rules = [r["rule"] for r in n.select(reject_rule().alias("rule")).collect()]
    assert rules == [None, "too_long", "bad_duration", "outside_month", None, None, "bad_miles", "bad_zone",
                     "negative_total", "outside_month"]
    assert clean(n).count() == 3


def test_rounding_matches_binary_value_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (2.5,), (-2.5,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert got == [1.0, 2.68, 2.5, -2.5, 0.13]
    got0 = [r[0] for r in df.select(round_half_away(F.col("x"), 0)).collect()]
    assert got0 == [1.0, 3.0, 3.0, -3.0, 0.0]


def test_fhvhv_company_total_wait_shared(spark):
    schema = (
        "hvfhs_license_num string, request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, "
        "dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, base_passenger_fare double, "
        "tolls double, bcf double, tips double, shared_match_flag string"
    )
    p = ts("2025-01-02 10:00:00")
    rows = [
        ("HV0003", ts("2025-01-02 09:55:00"), p, ts("2025-01-02 10:10:00"), 1, 2, 10.0, None, 1.0, 2.0, "Y"),
        ("HV0099", ts("2025-01-02 10:01:00"), p, ts("2025-01-02 10:10:00"), 1, 2, None, None, None, None, None),
        (None, None, p, ts("2025-01-02 10:10:00"), 1, 2, 3.0, 0.0, 0.0, 0.0, "N"),
    ]
    got = normalise(spark.createDataFrame(rows, schema), "fhvhv", F.lit(dt.date(2025, 1, 1)), F.lit(7).cast("bigint")).collect()
    assert [r["company"] for r in got] == ["Uber", "Other HVFHV", "Other HVFHV"]
    assert [r["total"] for r in got] == [13.0, 0.0, 3.0]
    assert [r["wait_min"] for r in got] == [5.0, -1.0, None]
    assert [r["shared"] for r in got] == [True, None, False]
