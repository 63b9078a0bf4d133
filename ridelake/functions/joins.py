"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension and landing-log tables are broadcast only up to this many rows; a
# larger side is left to the planner (sort-merge or shuffled hash join).
MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` if it has at most ``max_rows`` rows, else return it as is.

    The check reads at most max_rows + 1 rows, so it stays cheap for the small
    tables it is meant for and bounded for a big one.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
