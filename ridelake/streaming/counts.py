"""Running counts over trips read as a stream.

The aggregation is Spark's stateful streaming aggregation in update mode: each
micro-batch emits the keys it changed with their running totals. No watermark
is set, so a late trip still updates its key; state holds one row per key
(zone-hours or service-days), which grows with the calendar, not with trips.
Each micro-batch's updates are written to ``out/batch_id=N`` with overwrite, so
a batch replayed after a failure rewrites the same folder (exactly-once
output); the current value of a key is its row in the highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions import hour_start, pickup_date
from ridelake.sources.tables import parquet_if_any


def zone_hour_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pu_location_id", hour_start(F.col("pickup_at")).alias("hour_start")).agg(
        F.count("*").alias("trips")
    )


def daily_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(pickup_date(F.col("pickup_at")).alias("day"), "service").agg(F.count("*").alias("trips"))


def write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def start_updates(agg: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation, writing each batch's updated keys below ``out``."""
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch(out))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_values(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """Latest value of every key over the written batches."""
    log = parquet_if_any(spark, f"{schema}, batch_id bigint", out)
    if log is None:
        return spark.createDataFrame([], schema)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1).drop("_r", "batch_id")
