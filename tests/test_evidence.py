"""Evidence report on made-up trips with known counts.

90 days (2025-01-01..03-31) x 3 services x 2 zones, all picked up 18:00-19:00:
100 trips per day, service and zone, except yellow in March with 200 at zone
161 and 50 at zone 61.
"""

import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ridelake.plans import evidence as E
from ridelake.schema import TRIPS, ZONES, EvidenceParams


@pytest.fixture(scope="module")
def seeded(spark):
    days = spark.range(90).select(F.date_add(F.lit(dt.date(2025, 1, 1)), F.col("id").cast("int")).alias("day"))
    combos = spark.createDataFrame(
        [(s, z) for s in ("yellow", "green", "fhvhv") for z in (161, 61)], "service string, zone smallint"
    )
    per_day = days.join(combos.hint("broadcast"), how="cross")  # 540 rows, a fixed test grid
    n = (
        F.when((F.col("service") == "yellow") & (F.month("day") == 3) & (F.col("zone") == 161), 200)
        .when((F.col("service") == "yellow") & (F.month("day") == 3) & (F.col("zone") == 61), 50)
        .otherwise(100)
    )
    rows = per_day.withColumn("n", n).select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
    pickup = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.lit(18), F.col("i") % 60, F.lit(0))
    cols = {
        "service": F.col("service"), "company": F.initcap("service"), "source_month": F.trunc("day", "month"),
        "pickup_at": pickup, "dropoff_at": pickup + F.expr("INTERVAL 10 MINUTES"),
        "pu_location_id": F.col("zone"), "do_location_id": F.lit(161), "total": F.lit(20.0),
        "wait_min": F.when(F.col("service") == "fhvhv", F.lit(4.0)),
    }
    trips = rows.select(*[(cols[f.name] if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name) for f in TRIPS.fields]).persist()
    zones = spark.createDataFrame([(161, "Manhattan", "Midtown Center", "Yellow Zone"), (61, "Brooklyn", "Crown Heights", "Boro Zone")], ZONES)
    counts = trips.groupBy("service", F.col("source_month").alias("month")).count().collect()
    manifest = spark.createDataFrame(
        [(r["service"], r["month"], 0, None, 1, None, r["count"] + 10, r["count"], None) for r in counts],
        "service string, month date, chunk int, file_name string, delivery_id bigint, file_bytes bigint, "
        "raw_rows bigint, loaded_rows bigint, loaded_at timestamp",
    )
    return trips, zones, manifest


def _inputs(seeded, trips=None):
    t, z, m = seeded
    return E.EvidenceInputs.build(trips if trips is not None else t, z, m)


def test_ready_with_nine_complete_coverage_rows(seeded):
    p = EvidenceParams()
    cov = E.coverage(_inputs(seeded), p).collect()
    assert len(cov) == 9 and all(r["complete"] for r in cov)
    assert E.readiness(_inputs(seeded), p).first()["ready"] is True


def test_monthly_rates_are_calendar_normalised(seeded):
    rows = {(r["service"], r["month"]): r for r in E.monthly(_inputs(seeded), EvidenceParams()).collect()}
    for m in ("2025-01", "2025-02", "2025-03"):
        assert rows[("green", m)]["trips_per_day"] == 200.0
    assert rows[("green", "2025-02")]["daily_change_pct"] == 0.0
    assert rows[("green", "2025-01")]["daily_change_pct"] is None
    assert rows[("yellow", "2025-03")]["trips_per_day"] == 250.0


def test_rankings_find_the_rise_and_the_fall(seeded):
    p = EvidenceParams()
    opp = E.opportunities(_inputs(seeded), p).collect()
    dec = E.declines(_inputs(seeded), p).collect()
    # one segment per day type; equal rises list the weekday segment first
    assert [(r["rank"], r["service"], r["zone_id"], r["day_type"], r["change_pct"]) for r in opp] == [
        (1, "yellow", 161, "weekday", 100.0), (2, "yellow", 161, "weekend", 100.0)]
    assert [(r["rank"], r["service"], r["zone_id"], r["day_type"], r["change_pct"]) for r in dec] == [
        (1, "yellow", 61, "weekday", -50.0), (2, "yellow", 61, "weekend", -50.0)]
    assert opp[0]["time_band"] == "18:00-23:59" and opp[0]["daily_delta"] == 100.0


def test_weekend_days_of_february_2025():
    assert E._days(dt.date(2025, 2, 1)) == (28, 20, 8)


def test_missing_month_is_not_ready_and_ranks_nothing(seeded):
    p = EvidenceParams(end_month="2025-04")
    inputs = _inputs(seeded)
    assert E.readiness(inputs, p).first()["ready"] is False
    assert E.opportunities(inputs, p).count() == 0 and E.declines(inputs, p).count() == 0
    facts = E.brief_facts(inputs, p).collect()
    assert {r["section"] for r in facts} == {"incomplete"}


def test_a_missing_day_blocks_readiness(seeded):
    t, _, _ = seeded
    gap = t.filter(~((F.col("service") == "green") & (F.to_date("pickup_at") == F.lit(dt.date(2025, 2, 10)))))
    inputs = _inputs(seeded, gap)
    p = EvidenceParams()
    cov = {(r["service"], r["month"]): r for r in E.coverage(inputs, p).collect()}
    assert cov[("green", "2025-02")]["observed_days"] == 27 and not cov[("green", "2025-02")]["complete"]
    assert E.readiness(inputs, p).first()["ready"] is False


def test_borough_restricts_trends_but_not_coverage(seeded):
    p = replace(EvidenceParams(), borough="Manhattan")
    inputs = _inputs(seeded)
    assert E.readiness(inputs, p).first()["ready"] is True
    rows = {(r["service"], r["month"]): r for r in E.monthly(inputs, p).collect()}
    assert rows[("yellow", "2025-03")]["trips_per_day"] == 200.0
    assert E.declines(inputs, p).count() == 0


def test_all_windows_are_judged_in_one_plan(seeded):
    trips, zones, manifest = seeded
    later = manifest.where("month = '2025-03-01'").withColumn("month", F.lit(dt.date(2025, 4, 1)))
    inputs = E.EvidenceInputs.build(trips, zones, manifest.union(later))
    got = [tuple(r) for r in E.readiness_by_window(inputs, EvidenceParams()).orderBy("end_month").collect()]
    assert got == [("2025-03", True, 9, 2, 2), ("2025-04", False, 6, 0, 0)]

    def plan_size(months):
        more = [manifest.where("month = '2025-03-01'").withColumn("month", F.lit(E.add_months(dt.date(2025, 4, 1), k))) for k in range(months)]
        together = manifest.sparkSession.createDataFrame([r for x in more for r in x.collect()], manifest.schema)
        result = E.readiness_by_window(E.EvidenceInputs.build(trips, zones, together), EvidenceParams())
        return result._jdf.queryExecution().sparkPlan().toString().count("\n")

    assert plan_size(3) == plan_size(12)


def test_summaries_of_the_window(seeded):
    inputs, p = _inputs(seeded), EvidenceParams()
    assert tuple(E.quality_flags(inputs, p).first()) == (False, False)
    _, _, manifest = seeded
    heavy = replace(inputs, manifest=manifest.withColumn("raw_rows", F.when(F.col("service") == "green", F.col("loaded_rows") * 2).otherwise(F.col("raw_rows"))))
    assert tuple(E.quality_flags(heavy, p).first()) == (False, True)
    # March: 31 days with 200 trips of each service, 250 of yellow.
    assert tuple(E.latest_month_kpis(inputs, p).first()) == ("2025-03", 31 * 650, True, 2, 2)
    loaded = {(r["month"], r["service"]): r for r in E.catalog(manifest).collect()}
    assert len(loaded) == 9 and {r["default_month"] for r in loaded.values()} == {"2025-03"}
    assert loaded["2025-03", "yellow"]["loaded_rows"] == 31 * 250
    assert {(r["service"], r["month"]): (r["files"], r["raw_rows"], r["loaded_rows"]) for r in E.import_manifest(inputs, p).collect()}["green", dt.date(2025, 2, 1)] == (1, 5610, 5600)


def test_each_borough_has_its_own_trends(seeded):
    rows = {(r["borough"], r["service"], r["month"]): r["trips_per_day"] for r in E.evidence_by_borough(_inputs(seeded), EvidenceParams()).collect()}
    assert len(rows) == 6 * 9
    assert [rows[b, "yellow", "2025-03"] for b in ("Manhattan", "Brooklyn", "Queens")] == [200.0, 50.0, 0.0]


def test_the_report_has_every_section_as_json(seeded, tmp_path):
    inputs, p = _inputs(seeded), EvidenceParams()
    report = E.evidence_report(inputs, p).collect()
    lines = {x: [json.loads(r["row_json"]) for r in report if r["section"] == x] for x in ("scope", "coverage", "monthly", "opportunities", "declines", "warnings")}
    assert {x: len(rows) for x, rows in lines.items()} == {"scope": 1, "coverage": 9, "monthly": 9, "opportunities": 2, "declines": 2, "warnings": 1}
    assert lines["opportunities"][0]["zone"] == "Midtown Center" and lines["declines"][0]["avg_wait_min"] is None
    E.write_json_lines(E.sections(inputs, p), f"{tmp_path}/out")
    back = {tuple(r) for r in E.read_json_lines(inputs.cells.sparkSession, f"{tmp_path}/out").collect()}
    assert back == {tuple(r) for r in report if r["section"] not in ("scope", "warnings")}


@pytest.mark.parametrize(
    "params",
    [EvidenceParams(services=()), EvidenceParams(services=("taxi",)), EvidenceParams(services=("green", "green")),
     EvidenceParams(borough="Atlantis"), EvidenceParams(end_month="2999-01")],
)
def test_invalid_parameters_raise(params):
    with pytest.raises(ValueError):
        E.validated(params)
