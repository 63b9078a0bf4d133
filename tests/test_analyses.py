import pytest

from ridelake import jobs
from ridelake.plans.sql import reference_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

ANALYSES = [
    "top_zones", "od_matrix",
    "distance_hist", "zone_hour_counts", "normalised_trips",
]


MORE = [
    "hourly_company_share", "cbd_fee_daily", "daily_total_ma7", "daily_pivot",
    "bench_filtered_count", "bench_hourly", "bench_zone_day", "bench_quantiles", "bench_od_distinct",
    "current_landings", "file_stats", "load_audit", "rejects_by_rule",
]


@pytest.mark.parametrize("name", MORE)
def test_more_queries_match_reference_sql(spark, sf001, duck_sf001, name):
    got = rows_of_spark(getattr(jobs, name)(spark, sf001))
    want = rows_of_duck(duck_sf001, reference_sql(name))
    assert_same_rows(got, want)


def test_approximations_stay_within_their_bounds(spark, sf001):
    exact = {r["service"]: r for r in jobs.bench_quantiles(spark, sf001).collect()}
    approx = {r["service"]: r for r in jobs.approx_duration_quantiles(spark, sf001).collect()}
    trips = jobs.raw_relation(spark, sf001)
    from pyspark.sql import functions as F

    for svc, row in approx.items():
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo, hi = (
                trips.filter(F.col("service") == svc)
                .agg(F.percentile("duration_min", [max(q - 0.01, 0.0), min(q + 0.01, 1.0)]).alias("b"))
                .first()["b"]
            )
            assert lo <= row[col] <= hi, (svc, col)
        assert svc in exact
    n = jobs.bench_od_distinct(spark, sf001).first()["n"]
    m = jobs.approx_od_distinct(spark, sf001).first()["n"]
    assert abs(m - n) <= 0.05 * n


def test_scope_narrowing_never_adds_rows(spark, sf001):
    from ridelake.operators.scope import Scope

    everything = jobs.filtered_trips(spark, sf001).count()
    some = jobs.filtered_trips(spark, sf001, Scope(services=("yellow", "fhvhv"), start="2025-01-10", end="2025-02-20")).count()
    fewer = jobs.filtered_trips(
        spark, sf001, Scope(services=("yellow",), start="2025-01-10", end="2025-02-20", borough="Manhattan")
    ).count()
    assert everything >= some >= fewer > 0
    with pytest.raises(ValueError):
        Scope(services=("yellow", "yellow"))
    with pytest.raises(ValueError):
        Scope(borough="Gotham")
