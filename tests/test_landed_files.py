"""Re-deliveries, folders of month files and chart series on small rows whose results are worked out by hand."""

import datetime as dt

from ridelake.plans.charts import chart_rows, complete_series, dashboard_series
from ridelake.plans.redelivery import changed_rows, redelivered_units, redelivery_changes
from ridelake.plans.trips import raw_relation
from ridelake.sources.month_files import import_month_folder
from ridelake.sources.tables import LandedData

LOG = "delivery_id long, service string, file_month date, chunk int, file_name string, file_bytes long, landed_at timestamp_ntz"
GREEN = "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double, total_amount double, delivery_id long"
JANUARY = dt.date(2025, 1, 1)


def landing(delivery, chunk, day, service="green"):
    return (delivery, service, JANUARY, chunk, "f", 1, dt.datetime(2025, 2, day))


def trip(total, delivery, minute=0):
    start = dt.datetime(2025, 1, 5, 8, minute)
    return (start, start + dt.timedelta(minutes=9), 7, 8, 1.5, total, delivery)


def landed(spark, log, green):
    raw = {"green": spark.createDataFrame(green, GREEN)} | {s: spark.createDataFrame([], "delivery_id long") for s in ("yellow", "fhvhv")}
    return LandedData(spark.createDataFrame(log, LOG), raw, lambda: None)


def test_redelivery_counts_repeats_nulls_and_corrections(spark):
    log = [landing(1, 1, 1), landing(2, 1, 2), landing(3, 1, 3), landing(4, 2, 1), landing(5, 3, 2), landing(6, 3, 2), landing(7, 4, 1), landing(8, 4, 2), landing(9, 1, 9, "other")]
    green = [trip(99.0, 1)]  # of a landing replaced twice
    green += [trip(5.0, 2)] * 3 + [trip(None, 2), trip(7.25, 2, 1)]
    green += [trip(5.0, 3)] * 2 + [trip(None, 3), trip(8.5, 3, 1)]
    green += [trip(5.0, 4), trip(1.0, 5), trip(1.0, 6)]
    data = landed(spark, log, green)
    units = redelivered_units(data.landed_files)
    changes = changed_rows(data, units)
    assert sorted((r.change, r.copies, r.total) for r in changes.collect()) == [("added", 1, 8.5), ("removed", 1, 5.0), ("removed", 1, 7.25)]
    assert sorted(tuple(r)[2:] for r in redelivery_changes(data, units, changes).collect()) == [
        (1, 2, 3, 3, 2, 1, -3.75),
        (3, 5, 6, 1, 0, 0, 0.0),
        (4, 7, 8, 0, 0, 0, 0.0),
    ]


def test_month_files_with_other_names_types_and_columns_give_the_same_trips(spark, tmp_path):
    log = [landing(1, 1, 1), landing(2, 2, 1), landing(3, 3, 1, "other")]
    data = landed(spark, log, [trip(5.0, 1), trip(5.0, 1), trip(6.0, 2), trip(None, 2)])
    rows, files = data.raw["green"], tmp_path / "files"
    rows.where("delivery_id = 1").drop("delivery_id").write.parquet(f"{files}/1.parquet")
    other = rows.where("delivery_id = 2").drop("delivery_id").withColumn("PULocationID", rows.PULocationID.cast("double")).withColumn("unknown", rows.total_amount)
    other.select([other[c].alias(c.lower()) for c in reversed(other.columns)]).write.parquet(f"{files}/2.parquet")
    rows.write.parquet(f"{files}/3.parquet")
    (files / "4.parquet").write_text("no month file")
    found, report = import_month_folder(spark, str(files), data.landed_files, str(tmp_path / "tables"))
    assert sorted(map(repr, raw_relation(found).collect())) == sorted(map(repr, raw_relation(data).collect()))
    assert {(r.delivery_id, r.status) for r in report.collect()} == {(1, "imported"), (2, "imported"), (3, "unknown"), (4, "unreadable")}


def test_series_cover_the_whole_axis_in_order(spark):
    rows = spark.createDataFrame([(10, "a", 1.0), (2, "b", None), (2, "a", 3.0)], "x int, s string, v double")
    got = complete_series(chart_rows("c", rows, "x", "s", "v")).orderBy("series", "pos").collect()
    assert [tuple(r) for r in got] == [("c", "a", 0, "2", 3.0), ("c", "a", 1, "10", 1.0), ("c", "b", 0, "2", None), ("c", "b", 1, "10", None)]


def test_airport_series_have_every_hour(spark):
    green = [trip(5.0, 1), trip(5.0, 1)[:2] + (132, 8, 1.5, 5.0, 1)]
    trips = raw_relation(landed(spark, [landing(1, 1, 1)], green))
    got = [r for r in dashboard_series(trips).collect() if r.chart == "airports"]
    assert {r.series for r in got} == {"JFK from_airport"}
    assert {r.x: r.value for r in got} == {str(h): float(h == 8) for h in range(24)}
    assert dashboard_series(trips.limit(0)).collect() == []
