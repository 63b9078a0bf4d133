"""Joins on keys of which some may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if it holds more than one in so many rows, so there are never more common keys.
COMMON = 10_000


def with_facts(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of many rows with facts, of which each key has one.

    Facts of common keys go to the rows by broadcast; only the other rows are shuffled, so no task
    gets much more than one in COMMON of them for a key. `rows` are read three times and should be
    written or checkpointed before.
    """
    common = rows.groupBy(*keys).count().where(F.col("count") > rows.count() / COMMON).select(*keys)
    common = F.broadcast(facts.join(F.broadcast(common), keys, "left_semi").checkpoint())
    return rows.join(common, keys).unionByName(rows.join(common, keys, "left_anti").join(facts, keys))
