"""Analyses of trips made up for the test, with nulls, ties and exact halves, against plain Python."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelake.plans import analyses as A
from ridelake.plans import bench as B
from ridelake.plans import charts as C
from ridelake.plans.audit import dataset_status, import_throughput
from ridelake.schema import MANIFEST, TRIPS, ZONES, AnomalyParams
from tests.compare import assert_same_rows, rows_of_spark

ZONE_ROWS = [
    (1, "EWR", "Newark Airport", "EWR"), (2, "Queens", "Same Name", "Boro Zone"), (3, "Bronx", "Same Name", "Boro Zone"), (4, "Queens", "Park ", None),
    (132, "Queens", "JFK Airport", "Airports"), (138, "Queens", "LaGuardia Airport", "Airports"), (264, "Unknown", "N/A", "N/A"), (265, "N/A", "Outside", "N/A"),
]
COMPANIES = {"yellow": ["Yellow Taxi"], "green": ["Green Taxi"], "fhvhv": ["Uber", "Lyft"]}


def _trips():
    draw, rows = random.Random(5), []
    for k in range(600):
        service = draw.choice([*COMPANIES, "fhvhv"])
        at = dt.datetime(2025, draw.choice([1, 2]), draw.randrange(1, 15), draw.choice([7, 8, 9, 18]), draw.randrange(60))
        minutes, fare, hv = draw.choice([0.5, 7.5, 10.0, 12.25, 30.0]), draw.choice([0.0, 8.0, 10.5, 20.25, None]), service == "fhvhv"
        rows.append({
            "service": service, "company": draw.choice(COMPANIES[service]), "source_month": at.date().replace(day=1), "pickup_at": at, "duration_min": minutes,
            "pu_location_id": draw.choice([1, 2, 3, 4, 132, 138, 264, 265, 200]), "do_location_id": draw.choice([2, 3, 4, 132, 138, 265]),
            "trip_miles": draw.choice([0.0, 1.25, 2.5, 7.0]), "fare": fare, "tip": draw.choice([0.0, 1.25, 2.0, None]), "total": draw.choice([9.25, 15.5, 40.0, None]),
            "payment_type": draw.choice([1, 2, None]), "wait_min": draw.choice([-2.0, 0.0, 3.25, 60.0, 90.0, None]) if hv else None,
            "driver_pay": fare and fare / 2 if hv else None, "cbd_fee": draw.choice([0.0, 1.5, None]), "shared": draw.choice([True, False, None]) if hv else None,
        })
    # 23 of 80 is exactly 28.75 %, which rounds up.
    half = {"service": "green", "company": "Exact", "source_month": dt.date(2025, 3, 1), "pickup_at": dt.datetime(2025, 3, 1, 5), "duration_min": 4.0, "pu_location_id": 2, "do_location_id": 2}
    return [*rows, *({**half, "cbd_fee": float(k < 23), "shared": k < 23} for k in range(80))]


@pytest.fixture(scope="module")
def rows():
    return _trips()


@pytest.fixture(scope="module")
def trips(spark, rows):
    return spark.createDataFrame([tuple(r.get(x) for x in TRIPS.names) for r in rows], _nullable(TRIPS)).repartition(3).cache()


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(ZONE_ROWS, ZONES)


def _nullable(schema):
    return ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in schema)


def _r(x, places):
    return None if x is None else math.copysign(math.floor(abs(x) * 10**places + 0.5) / 10**places, x)


def _div(a, b):
    return a / b if b else None


def _of(rows, name):
    return [r[name] for r in rows if r.get(name) is not None]


def _mean(values):
    return sum(values) / len(values) if values else None


def _quantile(values, q):
    return float(np.percentile(values, 100 * q)) if values else None


def _grouped(rows, key):
    found = defaultdict(list)
    for r in rows:
        found[key(r)].append(r)
    return found


def _tip_pct(rows):
    tipped = [r for r in rows if r.get("payment_type") == 1 or r["service"] == "fhvhv"]
    return _r(_div(100 * sum(_of(tipped, "tip")), sum(_of(tipped, "fare"))), 1)


def _mph(rows, places):
    return _r(_div(sum(_of(rows, "trip_miles")) * 60, sum(_of(rows, "duration_min"))), places)


def _overview(rows):
    days, minutes = {r["pickup_at"].date() for r in rows}, _of(rows, "duration_min")
    return (
        len(rows), _r(sum(_of(rows, "total")) if _of(rows, "total") else None, 0), _r(_mean(_of(rows, "trip_miles")), 2), _r(_mean(minutes), 1), _r(_quantile(minutes, 0.5), 1), _r(_quantile(minutes, 0.9), 1),
        _mph(rows, 1) if _of(rows, "trip_miles") else None, len(days), _r(len(rows) / len(days), 0), _tip_pct(rows),
    )


def test_overview_of_all_trips_and_of_each_month(trips, rows):
    days = [r["pickup_at"].date() for r in rows]
    assert_same_rows(rows_of_spark(A.overview(trips)), [(*_overview(rows), min(days), max(days))])
    groups = _grouped(rows, lambda r: (r["service"], r["source_month"]))
    assert_same_rows(rows_of_spark(A.monthly_overview(trips)), [(*k, *_overview(v)) for k, v in groups.items()])
    assert rows_of_spark(A.overview(trips.limit(0)))[0][:2] == (0, None)


def test_heatmap_means_hours_that_have_trips(trips, rows):
    hours = Counter(r["pickup_at"].replace(minute=0) for r in rows)
    slots = _grouped([{"at": at, "n": n} for at, n in hours.items()], lambda r: (r["at"].isoweekday(), r["at"].hour))
    assert_same_rows(rows_of_spark(A.heatmap(trips)), [(*k, _r(_mean(_of(v, "n")), 0)) for k, v in slots.items()])


def test_pairs_of_zones(trips, zones, rows):
    names = {z[0]: z[2] for z in ZONE_ROWS}
    pairs = _grouped([r for r in rows if r["pu_location_id"] != r["do_location_id"]], lambda r: (r["pu_location_id"], r["do_location_id"]))
    top = sorted(pairs.items(), key=lambda x: (-len(x[1]), x[0]))[:20]
    want = [
        (names[a], names[b], len(v), _r(_quantile(_of(v, "duration_min"), 0.5), 1), _r(_mean(_of(v, "trip_miles")), 2), _mph(v, 1), _r(_mean(_of(v, "total")), 2))
        for (a, b), v in top if a in names and b in names
    ]
    assert_same_rows(rows_of_spark(A.od_pairs(trips, zones)), want)


def test_flows_between_boroughs(trips, zones, rows):
    borough = {z[0]: z[1] for z in ZONE_ROWS if z[1] not in ("Unknown", "N/A")}
    flows = Counter((borough.get(r["pu_location_id"]), borough.get(r["do_location_id"])) for r in rows)
    assert_same_rows(rows_of_spark(A.borough_flows(trips, zones)), [(*k, n) for k, n in flows.items() if None not in k])
    named = {z[0]: z for z in ZONE_ROWS}
    morning = [(named.get(r["pu_location_id"]), named.get(r["do_location_id"])) for r in rows if r["pickup_at"].isoweekday() <= 5 and 7 <= r["pickup_at"].hour <= 9]
    commute = Counter((a[2], b[2]) for a, b in morning if a and b and a[1] != b[1])
    want = [(*k, n) for k, n in sorted(commute.items(), key=lambda x: (-x[1], x[0]))[:20]]
    assert_same_rows(rows_of_spark(C.cross_borough_commute(trips, zones)), want, ordered=True)


def test_shares_and_speeds(trips, rows):
    months = Counter(r["pickup_at"].date().replace(day=1) for r in rows)
    shares = Counter((r["pickup_at"].date().replace(day=1), r["company"]) for r in rows)
    assert_same_rows(rows_of_spark(A.market_share(trips)), [(*k, n, _r(100 * n / months[k[0]], 2)) for k, n in shares.items()])
    moving = [r for r in rows if r.get("trip_miles") and r["duration_min"] >= 1]
    speeds = _grouped(moving, lambda r: (r["pickup_at"].hour, "weekday" if r["pickup_at"].isoweekday() <= 5 else "weekend"))
    assert_same_rows(rows_of_spark(A.speed_by_hour(trips)), [(*k, _mph(v, 2), _r(_mean(_of(v, "duration_min")), 1)) for k, v in speeds.items()])


def test_airport_legs_count_on_both_sides(trips, rows):
    names = {132: "JFK", 138: "LGA", 1: "EWR"}
    legs = [(names[r[side]], direction, r) for r in rows for side, direction in (("pu_location_id", "from_airport"), ("do_location_id", "to_airport")) if r[side] in names]
    groups = _grouped([{"leg": (a, d, r["pickup_at"].hour), **r} for a, d, r in legs], lambda r: r["leg"])
    assert_same_rows(rows_of_spark(A.airports(trips)), [(*k, len(v), _r(_mean(_of(v, "total")), 2), _r(_mean(_of(v, "duration_min")), 1)) for k, v in groups.items()])


def test_economics_round_exact_halves_up(trips, rows):
    want = []
    for company, own in _grouped(rows, lambda r: r["company"]).items():
        fare, waits, fees, shared = sum(_of(own, "fare")), _of(own, "wait_min"), _of(own, "cbd_fee"), _of(own, "shared")
        pay = _of(own, "driver_pay")
        want.append((
            company, len(own), _r(_mean(_of(own, "fare")), 2), _r(_div(fare, sum(_of(own, "trip_miles"))), 2), _r(fare / sum(_of(own, "duration_min")), 2) if _of(own, "fare") else None, _tip_pct(own),
            _r(_div(100 * sum(pay), fare), 1) if pay else None, _r(_mean(waits), 1), _r(_quantile(waits, 0.9), 1),
            _r(_div(100 * sum(x > 0 for x in fees), len(fees)), 1), _r(_div(100 * sum(shared), len(shared)), 2),
        ))
    got = rows_of_spark(A.economics(trips))
    assert_same_rows(got, want)
    assert next(r for r in got if r[0] == "Exact")[-2:] == (28.8, 28.75)


def test_waits_exact_and_approximate(trips, rows):
    groups = _grouped([r for r in rows if r["service"] == "fhvhv" and 0 <= (-1 if r["wait_min"] is None else r["wait_min"]) <= 60], lambda r: (r["pickup_at"].hour, r["company"]))
    want = {k: (_of(v, "wait_min"), len(v)) for k, v in groups.items()}
    assert_same_rows(rows_of_spark(A.wait_times(trips)), [(*k, _r(_quantile(v, 0.5), 2), _r(_quantile(v, 0.9), 2), n) for k, (v, n) in want.items()])
    for r in B.approx_wait_quantiles(trips).collect():
        values, n = want[r["hour"], r["company"]]
        assert r["trips"] == n
        assert all(_quantile(values, q - 0.01) <= r[x] <= _quantile(values, q + 0.01) for x, q in (("p50_wait", 0.5), ("p90_wait", 0.9)))


def test_anomalies_take_the_highest_hour_of_each_zone(spark, zones):
    def hour(zone, week, n, at=dt.datetime(2025, 1, 6, 8)):
        return [{"service": "green", "company": "x", "source_month": dt.date(2025, 1, 1), "pickup_at": at + dt.timedelta(weeks=week), "pu_location_id": zone}] * n

    made = [x for zone in (2, 3, 4, 132, 200) for week, n in enumerate((10, 12, 14, 100 + (zone == 4))) for x in hour(zone, week, n)]
    made += [x for week in range(4) for x in hour(138, week, 11)]
    frame = spark.createDataFrame([tuple(r.get(x) for x in TRIPS.names) for r in made], _nullable(TRIPS))
    spike = dt.datetime(2025, 1, 27, 8)
    # The other hours have mean 12 and deviation 2. Of equal scores on a day the smaller zone ids stay; zone 200 has no name.
    want = [(spike, "Park ", "Queens", 101, 12.0, 8.4, 44.5), (spike, "Same Name", "Queens", 100, 12.0, 8.3, 44.0), (spike, "Same Name", "Bronx", 100, 12.0, 8.3, 44.0)]
    assert_same_rows(rows_of_spark(A.anomalies(frame, zones)), want, ordered=True)
    assert A.anomalies(frame, zones, AnomalyParams(min_slots=5)).count() == 0


def test_status_and_speed_of_loads(spark, trips, zones, rows):
    load = {"service": "green", "month": dt.date(2025, 1, 1), "delivery_id": 1, "load_id": "a", "job": "a", "loaded_at": dt.datetime(2025, 5, 1)}
    loads = [load | {"chunk": 0, "file_bytes": 1_250_000, "raw_rows": 12, "loaded_rows": 9, "seconds": 2.0}, load | {"chunk": 1, "file_bytes": None, "raw_rows": 0, "loaded_rows": 0, "seconds": 0.0}]
    manifest = spark.createDataFrame([tuple(r.get(x) for x in MANIFEST.names) for r in loads], MANIFEST)
    assert rows_of_spark(import_throughput(manifest)) == [("green", load["month"], 0, 9, 3, 5.0), ("green", load["month"], 1, 0, 0, None)]
    days = [r["pickup_at"].date() for r in rows]
    assert rows_of_spark(dataset_status(trips, zones, manifest)) == [(len(rows), min(days), max(days), 8, 2, 1.3)]
    assert rows_of_spark(dataset_status(trips.limit(0), zones, manifest.limit(0))) == [(0, None, None, 8, 0, 0.0)]
