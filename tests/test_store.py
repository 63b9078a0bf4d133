"""Loading: the stored table equals the raw relation, reloads are idempotent,
a stopped load leaves nothing visible."""

from dataclasses import replace

from pyspark.sql import functions as F

from ridelake import jobs
from ridelake.functions import pct, round_half_away
from ridelake.plans import trips as T
from ridelake.plans.audit import load_audit
from ridelake.plans.bench import duration_quantiles
from ridelake.sources.landings import current_landings
from tests.compare import assert_same_rows, rows_of_spark


def _store(spark, purpose):
    return jobs.new_store(spark, purpose)


def test_percentages_round_halves_up(spark):
    row = spark.range(1).select(round_half_away(pct(F.lit(23), F.lit(80)), 1).alias("x")).first()
    assert row["x"] == 28.8


def _merged(store, **hooks):
    """Compacts and returns trips seen and trips on disk."""
    store.compact(**hooks)
    return store.trips().count(), store.stored_rows().agg(F.sum("stored_rows")).first()[0]


def test_imports_that_run_together_load_each_landing_once(spark, sf001):
    data = jobs.landed(spark, sf001)
    histories = []
    for workers in (1, 3):
        store = _store(spark, "t-together")
        histories.append(rows_of_spark(jobs.parallel_imports(spark, sf001, workers, store)))
        known = data.landed_files.where(F.col("service").isin("yellow", "green", "fhvhv")).count()
        assert store.manifest_log().count() == known
        assert_same_rows(rows_of_spark(store.trips()), rows_of_spark(T.raw_relation(data)))
    assert_same_rows(*histories)
    assert_same_rows(rows_of_spark(jobs.parallel_imports(spark, sf001, 2, store)), histories[0])
    current = {r["delivery_id"] for r in current_landings(data.landed_files).collect()}
    assert {r[0] for r in histories[0] if r[4] == "current"} == current
    assert all((r[4] == "error") == (r[1] not in ("yellow", "green", "fhvhv")) for r in histories[0])
