"""Streaming jobs over trips made up for the test."""

import datetime as dt
import random

from ridelake.plans.analyses import anomaly_scores, zone_hour_counts
from ridelake.schema import AnomalyParams
from ridelake.streaming.alerts import ALERT_SCHEMA, alerts, start_alerts
from tests.compare import assert_same_rows, rows_of_spark

SCHEMA = "pu_location_id smallint, pickup_at timestamp_ntz"
MONDAY = dt.datetime(2025, 1, 6, 8)


def _week(draw, week, zone=7, n=None):
    return [(zone, MONDAY + dt.timedelta(weeks=week, minutes=draw.randrange(60))) for _ in range(n or draw.randrange(18, 23))]


def test_a_spike_is_reported_by_the_batch_that_completes_it(spark, tmp_path):
    draw, trips = random.Random(2), []
    files = [
        [*(x for w in range(5) for x in _week(draw, w)), *_week(draw, 5, n=30), *_week(draw, 0, zone=8, n=500)],
        [*_week(draw, 5, n=90), (None, MONDAY), (7, None)],
        _week(draw, 6),
        _week(draw, 1, n=3),
    ]
    reported = []
    for k, rows in enumerate(files):  # the stream stops after each file and goes on from its checkpoint
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in")
        start_alerts(stream, str(tmp_path), f"{tmp_path}/checkpoint", min_z=20.0).awaitTermination()
        trips += rows
        new = [r for r in rows_of_spark(alerts(spark, str(tmp_path))) if r not in reported]
        reported += new
        now = anomaly_scores(zone_hour_counts(spark.createDataFrame(trips, SCHEMA)), AnomalyParams())
        touched = {(zone, at.replace(minute=0)) for zone, at in rows if at}
        want = [(r["pu_location_id"], r["hour_start"], r["trips"], r["mu"], r["z"]) for r in now.where("z >= 20").collect() if (r["pu_location_id"], r["hour_start"]) in touched]
        assert_same_rows([r[:5] for r in new], want)
        assert [r[:3] for r in new] == ([(7, MONDAY + dt.timedelta(weeks=5), 120)] if k == 1 else [])


def test_there_are_no_alerts_before_the_first_batch(spark, tmp_path):
    found = alerts(spark, str(tmp_path))
    assert found.count() == 0 and found.columns == spark.createDataFrame([], ALERT_SCHEMA).columns
