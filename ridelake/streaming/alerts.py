"""Demand-spike alerts while trips stream in.

Each slot (zone, weekday, hour of day) keeps the counts of its hours as streaming state. A
micro-batch adds its trips to the hours it touches and scores these against the other hours of the
slot; those above the threshold are alerts of that batch. Nothing that was written is read again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridelake.functions import hour_of, hour_start, iso_weekday
from ridelake.schema import AnomalyParams
from ridelake.sources.tables import parquet_if_any

ALERT_SCHEMA = "pu_location_id smallint, hour_start timestamp_ntz, trips bigint, expected double, z_score double, batch_id bigint"
_SCORES = "pu_location_id smallint, hour_start timestamp_ntz, trips bigint, expected double, z_score double"
_HOURS = "pu_location_id smallint, hour_start timestamp_ntz, trips bigint"
_STATE = "hours array<timestamp_ntz>, trips array<bigint>"


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trips per zone and hour of each batch of rows, so that few rows are shuffled."""
    for rows in batches:
        yield rows.groupby(["pu_location_id", "hour_start"]).size().rename("trips").reset_index()


def _scored(params: AnomalyParams, min_z: float) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def update(slot: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        counts, touched = Counter(dict(zip(*state.get, strict=True)) if state.exists else {}), set()
        for rows in batches:
            for hour, n in zip(rows["hour_start"], rows["trips"], strict=True):
                counts[hour.to_pydatetime()] += int(n)
                touched.add(hour.to_pydatetime())
        state.update((list(counts), list(counts.values())))
        if len(counts) < max(params.min_slots, 3):
            return
        hours = sorted(touched)
        n, every = np.array([counts[x] for x in hours], dtype=float), np.array(list(counts.values()), dtype=float)
        others = len(counts) - 1
        rest, squares = every.sum() - n, (every**2).sum() - n**2
        expected = rest / others
        deviation = np.sqrt(np.maximum((squares - rest**2 / others) / (others - 1), 0))
        score = np.divide(n - expected, deviation, out=np.zeros_like(n), where=deviation > 0)
        found = pd.DataFrame({"pu_location_id": slot[0], "hour_start": hours, "trips": n.astype(int), "expected": expected, "z_score": score})
        yield found[(expected >= params.min_expected) & (deviation > 0) & (score >= min_z)]

    return update


def scores(trips: DataFrame, params: AnomalyParams = AnomalyParams(), min_z: float = 3.0) -> DataFrame:
    """Zone-hours that a micro-batch touched and that exceed the other hours of their slot by ``min_z`` deviations."""
    hours = trips.select("pu_location_id", hour_start(F.col("pickup_at")).alias("hour_start")).where("pu_location_id is not null and hour_start is not null")
    counts = hours.mapInPandas(_counted, _HOURS).withColumns({"weekday": iso_weekday(F.col("hour_start")), "hour": hour_of(F.col("hour_start"))})
    slots = counts.groupBy("pu_location_id", "weekday", "hour")
    return slots.applyInPandasWithState(_scored(params, min_z), _SCORES, _STATE, "update", GroupStateTimeout.NoTimeout)


def start_alerts(
    trips: DataFrame,
    folder: str,
    checkpoint: str,
    params: AnomalyParams = AnomalyParams(),
    min_z: float = 3.0,
    available_now: bool = True,
) -> StreamingQuery:
    """Write the alerts of each micro-batch to a folder of its own, which a repeated batch writes again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch_id}")

    writer = scores(trips, params, min_z).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far; none before the first batch."""
    found = parquet_if_any(spark, ALERT_SCHEMA, f"{folder}/alerts")
    return found.drop("batch") if found is not None else spark.createDataFrame([], ALERT_SCHEMA)
