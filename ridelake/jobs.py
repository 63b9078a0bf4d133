"""Ready-to-run jobs: each takes a Spark session and the folder holding the
landed tables (``landed_files``, ``yellow_raw``, ``green_raw``, ``hvfhv_raw``,
``zone_lookup`` as Parquet) and returns the job's DataFrame.

Analyses read trips straight from the landed tables (the landing that counts
per unit, normalised and cleaned in one scan); jobs that load, export or stream
write below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.scope import Scope, apply_scope
from ridelake.operators.zones import zones_from_lookup
from ridelake.plans import analyses as A
from ridelake.plans import trips as T
from ridelake.sources.tables import LandedData
from ridelake.plans import evidence as E
from ridelake.schema import EvidenceParams
from ridelake.plans import adhoc as Q
from ridelake.plans import bench as B
from ridelake.plans import charts as C
from ridelake.plans import redelivery as R
from ridelake.schema import MANIFEST_COLUMNS
from ridelake.session import new_work_folder
from ridelake.sources.landings import current_landings as current_landing_log
from ridelake.store.ingest import IngestStopped, arrival_order, import_history, import_together, landing_rows
from ridelake.store.ingest import ingest_months as _ingest
from ridelake.store.tripstore import TripStore


def landed(spark: SparkSession, root: str) -> LandedData:
    return LandedData.from_dir(spark, root)


def _trips_and_zones(spark: SparkSession, root: str, scope: Scope | None = None):
    data = landed(spark, root)
    zones = zones_from_lookup(data.zone_lookup)
    trips = T.raw_relation(data)
    if scope is not None:
        trips = apply_scope(trips, zones, scope)
    return trips, zones


def filtered_trips(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    trips, _ = _trips_and_zones(spark, root, scope)
    return trips


def overview(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.overview(_trips_and_zones(spark, root, scope)[0])


def monthly_overview(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_overview(_trips_and_zones(spark, root)[0])


def daily(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.daily(_trips_and_zones(spark, root, scope)[0])


def heatmap(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.heatmap(_trips_and_zones(spark, root, scope)[0])


def top_zones(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.top_zones(*_trips_and_zones(spark, root, scope))


def od_pairs(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.od_pairs(*_trips_and_zones(spark, root, scope))


def od_matrix(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.od_matrix(*_trips_and_zones(spark, root, scope))


def borough_flows(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.borough_flows(*_trips_and_zones(spark, root, scope))


def market_share(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.market_share(_trips_and_zones(spark, root, scope)[0])


def airports(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.airports(_trips_and_zones(spark, root, scope)[0])


def speed_by_hour(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.speed_by_hour(_trips_and_zones(spark, root, scope)[0])


def distance_hist(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.distance_hist(_trips_and_zones(spark, root, scope)[0])


def economics(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.economics(_trips_and_zones(spark, root, scope)[0])


def wait_times(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.wait_times(_trips_and_zones(spark, root, scope)[0])


def zone_hour_counts(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.zone_hour_counts(_trips_and_zones(spark, root, scope)[0])


def anomalies(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return A.anomalies(*_trips_and_zones(spark, root, scope))


def current_landings(spark: SparkSession, root: str) -> DataFrame:
    from ridelake.sources.landings import current_landings as cur

    return cur(landed(spark, root).landed_files).drop("file_bytes", "landed_at")


def file_stats(spark: SparkSession, root: str) -> DataFrame:
    from ridelake.sources.landings import file_stats as stats

    return stats(landed(spark, root))


def normalise_taxi_file(spark: SparkSession, root: str) -> DataFrame:
    return T.normalise_taxi_landings(landed(spark, root))


def normalise_fhvhv_file(spark: SparkSession, root: str) -> DataFrame:
    return T.normalise_fhvhv_landings(landed(spark, root))


def raw_relation(spark: SparkSession, root: str) -> DataFrame:
    return T.raw_relation(landed(spark, root))


def rejects_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Load the landings, which keeps dropped rows in the quarantine, and count these."""
    return T.rejects_by_rule(loaded_store(spark, root).quarantine())


# ---------------------------------------------------------------- evidence



def _evidence(spark: SparkSession, root: str, params: EvidenceParams = EvidenceParams(), whole_span: bool = False):
    params = E.validated(params)
    data = landed(spark, root)
    zones = zones_from_lookup(data.zone_lookup)
    trips = T.raw_relation(data)
    months = None if whole_span else E.window_months(params)
    return E.EvidenceInputs.build(trips, zones, T.expected_manifest(data), months=months), params


def import_manifest(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.import_manifest(*_evidence(spark, root, params))


def coverage_observed(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.coverage_observed(*_evidence(spark, root, params))


def zone_band_evidence(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.zone_band_evidence(*_evidence(spark, root, params))


def coverage(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.coverage(*_evidence(spark, root, params))


def readiness(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.readiness(*_evidence(spark, root, params))


def quality_flags(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.quality_flags(*_evidence(spark, root, params))


def monthly(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.monthly(*_evidence(spark, root, params))


def candidates(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.candidates(*_evidence(spark, root, params))


def opportunities(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.opportunities(*_evidence(spark, root, params))


def declines(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.declines(*_evidence(spark, root, params))


def brief_facts(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.brief_facts(*_evidence(spark, root, params))


def latest_month_kpis(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.latest_month_kpis(*_evidence(spark, root, params))


def evidence_by_borough(spark, root, params: EvidenceParams = EvidenceParams()):
    return E.evidence_by_borough(*_evidence(spark, root, params))


def evidence_report(spark, root, params: EvidenceParams = EvidenceParams()):
    inputs, params = _evidence(spark, root, params)
    return E.evidence_report(inputs.persist(), params)


def readiness_by_window(spark, root, params: EvidenceParams = EvidenceParams()):
    inputs, params = _evidence(spark, root, params, whole_span=True)
    return E.readiness_by_window(inputs.persist(), params)


def catalog(spark, root):
    return E.catalog(T.expected_manifest(landed(spark, root)))


# ---------------------------------------------------------------- charts, benchmarks, ad hoc



def hourly_company_share(spark, root):
    return C.hourly_company_share(_trips_and_zones(spark, root)[0])


def cbd_fee_daily(spark, root):
    return C.cbd_fee_daily(_trips_and_zones(spark, root)[0])


def cross_borough_commute(spark, root):
    return C.cross_borough_commute(*_trips_and_zones(spark, root))


def daily_pivot(spark, root, scope: Scope = Scope()):
    return C.daily_pivot(daily(spark, root, scope))


def daily_total_ma7(spark, root, scope: Scope = Scope()):
    return C.daily_total_ma7(daily(spark, root, scope))


def dashboard_series(spark, root, scope: Scope = Scope()):
    return C.dashboard_series(_trips_and_zones(spark, root, scope)[0])


def bench_filtered_count(spark, root):
    return B.filtered_count(_trips_and_zones(spark, root)[0])


def bench_hourly(spark, root):
    return B.hourly(_trips_and_zones(spark, root)[0])


def bench_zone_day(spark, root):
    return B.zone_day(_trips_and_zones(spark, root)[0])


def bench_quantiles(spark, root):
    return B.duration_quantiles(_trips_and_zones(spark, root)[0])


def bench_od_distinct(spark, root):
    return B.od_distinct(_trips_and_zones(spark, root)[0])


def approx_duration_quantiles(spark, root):
    return B.approx_duration_quantiles(_trips_and_zones(spark, root)[0])


def approx_od_distinct(spark, root):
    return B.approx_od_distinct(_trips_and_zones(spark, root)[0])


def approx_wait_quantiles(spark, root, scope: Scope = Scope()):
    return B.approx_wait_quantiles(_trips_and_zones(spark, root, scope)[0])


# An example question: how trips split by service and company.
EXAMPLE_SQL = """
SELECT t.service, t.company, count(*) AS trips, round(avg(t.total), 2) AS avg_total
FROM trips t JOIN zones z ON t.pu_location_id = z.location_id
GROUP BY t.service, t.company ORDER BY trips DESC
"""


def adhoc_sql(spark, root, sql: str = EXAMPLE_SQL):
    data = landed(spark, root)
    zones = zones_from_lookup(data.zone_lookup)
    return Q.adhoc_sql(spark, sql, T.raw_relation(data), zones, T.expected_manifest(data))


# Every trip with the names of its zones.
EXPORT_SQL = """
SELECT t.company, t.pickup_at, p.zone AS origin, p.service_zone, d.zone AS destination, t.total, t.wait_min
FROM trips t JOIN zones p ON p.location_id = t.pu_location_id JOIN zones d ON d.location_id = t.do_location_id
"""


def export_query_result(spark, root, sql: str = EXPORT_SQL, folder: str | None = None):
    """Write the whole result of a query as CSV and Parquet to ``folder`` (default: a fresh one); its rows, read from the CSV files."""
    data = landed(spark, root)
    zones = zones_from_lookup(data.zone_lookup)
    return Q.export_query(spark, sql, T.raw_relation(data), zones, T.expected_manifest(data), folder or new_work_folder(spark, "export"))


# ---------------------------------------------------------------- loading



def new_store(spark: SparkSession, purpose: str) -> TripStore:
    """An empty store in a fresh folder below the session's shared folder."""
    return TripStore(spark, new_work_folder(spark, purpose))


def ingest_months(spark, root, store: TripStore | None = None):
    """Load every landing into a trip table; one outcome row per landing."""
    store = store or new_store(spark, "ingest")
    return _ingest(store, landed(spark, root))


def loaded_store(spark, root) -> TripStore:
    store = new_store(spark, "table")
    _ingest(store, landed(spark, root)).collect()
    return store


def parallel_imports(spark, root, workers: int = 2, store: TripStore | None = None):
    """Import all landings by several jobs that start together on one store, and write down what became of each landing."""
    store, data = store or new_store(spark, "imports"), landed(spark, root)
    with ThreadPoolExecutor(workers) as pool:
        for run in [pool.submit(import_together, TripStore(spark, store.root), data) for _ in range(workers)]:
            run.result()
    folder = new_work_folder(spark, "import-history")
    import_history(store, data.landed_files).write.parquet(folder)
    return spark.read.parquet(folder)


def compact_store(spark, root):
    """Load all landings, merge the store's files and remove those of superseded loads; trips that readers see and trips on disk, per service and month."""
    store, data = loaded_store(spark, root), landed(spark, root)
    store.compact()
    months = current_landing_log(data.landed_files).select("service", F.col("file_month").alias("source_month")).distinct()
    seen = store.trips().groupBy("service", "source_month").agg(F.count("*").alias("trips"))
    keys = ["service", "source_month"]
    found = months.join(seen, keys, "left").join(store.stored_rows(), keys, "left")
    return found.select(*keys, *(F.coalesce(x, F.lit(0)).alias(x) for x in ("trips", "stored_rows")))


def normalised_trips(spark, root):
    """The cleaned trip table, written partitioned by service and source month, read back."""
    return loaded_store(spark, root).trips()


def load_manifest(spark, root):
    return loaded_store(spark, root).manifest().select(*MANIFEST_COLUMNS)


def load_zones(spark, root):
    store = new_store(spark, "zones")
    return store.load_zones(landed(spark, root).zone_lookup)


def replace_slice(spark, root, delivery_id: int | None = None):
    """Load landing ``delivery_id`` again over a loaded table (default: the
    smallest delivery of a unit landed more than once) and return its unit's rows."""
    from ridelake.sources.landings import current_landings as cur

    data = landed(spark, root)
    store = loaded_store(spark, root)
    order = arrival_order(data.landed_files)
    if delivery_id is None:
        multi = cur(data.landed_files).filter(F.col("landings") > 1).select("service", "file_month", "chunk").collect()
        units = {(r["service"], r["file_month"], r["chunk"]) for r in multi}
        ids = [x.delivery_id for x in order if (x.service, x.file_month, x.chunk) in units]
        if not ids:
            raise ValueError("no unit was landed more than once")
        delivery_id = min(ids)
    landing = next(x for x in order if x.delivery_id == delivery_id)
    return store.trips([store.replace_unit(landing, landing_rows(data, landing))])


def redelivery_changes(spark, root, folder: str | None = None):
    """Write the rows that re-deliveries removed or added to ``folder`` (default: a fresh one) and sum them up per unit."""
    data = landed(spark, root)
    units = R.redelivered_units(data.landed_files)
    folder = folder or new_work_folder(spark, "redelivery-changes")
    R.changed_rows(data, units).write.parquet(folder)
    return R.redelivery_changes(data, units, spark.read.parquet(folder))


def ingest_restart(spark, root, k: int | None = None):
    """Stop an ingest after its k-th commit while the next load is being
    written, run it again, and return the manifest."""
    data = landed(spark, root)
    store = new_store(spark, "restart")
    k = len(arrival_order(data.landed_files)) // 2 if k is None else k
    calls = {"n": 0}

    def stop_after_k(_landing):
        calls["n"] += 1
        if calls["n"] > k:
            raise IngestStopped(f"stopped after {k} commits")

    try:
        _ingest(store, data, before_commit=stop_after_k).collect()
    except IngestStopped:
        pass
    _ingest(store, data).collect()
    return store.manifest().select(*MANIFEST_COLUMNS)


def import_throughput(spark, root):
    from ridelake.plans.audit import import_throughput as throughput

    return throughput(loaded_store(spark, root).manifest())


def dataset_status(spark, root):
    from ridelake.plans.audit import dataset_status as status

    store = loaded_store(spark, root)
    return status(store.trips(), store.zones(), store.manifest())


def load_audit(spark, root):
    from ridelake.plans.audit import load_audit as audit

    data = landed(spark, root)
    return audit(current_landing_log(data.landed_files), T.current_rows(data))


def bench_raw_vs_table(spark, root):
    data = landed(spark, root)
    store = loaded_store(spark, root)
    table = store.trips()
    rows = table.count()
    return B.raw_vs_table(spark, table, T.raw_relation(data), rows)


def export_evidence_json(spark, root, folder: str | None = None, params: EvidenceParams = EvidenceParams()):
    """Write the coverage, monthly, opportunities and declines sections as JSON
    lines to ``folder`` (default: a fresh folder) and return the lines read back."""
    inputs, params = _evidence(spark, root, params)
    folder = folder or new_work_folder(spark, "evidence-json")
    E.write_json_lines(E.sections(inputs.persist(), params), folder)
    return E.read_json_lines(spark, folder)
