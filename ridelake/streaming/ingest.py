"""Continuous ingest: landing-log rows arrive as a stream; each micro-batch
loads its landings into the trip table in arrival order.

Progress is the streaming checkpoint: a restart resumes after the last
committed micro-batch. A replayed micro-batch loads the same landings again,
which leaves the same trip table (the latest load of a unit wins), and the
batch ingest already skips landings whose load is committed and current.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.sources.tables import LandedData
from ridelake.store.ingest import ingest_months
from ridelake.store.tripstore import TripStore


def start_ingest(
    landings: DataFrame,
    data: LandedData,
    store: TripStore,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Load every micro-batch of the ``landings`` stream into ``store``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_months(store, replace(data, landed_files=batch)).collect()

    writer = landings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
