"""Samples that depend on the rows alone, not on how they are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, key: str, n: int, total: int) -> DataFrame:
    """The n rows of `total` whose keys have the smallest hashes.

    Only about 2n rows are sorted and sent on, however many there are: the others' hashes are too large.
    """
    share = min(1.0, (2 * n + 64) / max(total, 1))
    order = F.xxhash64(key)
    return rows.where(order <= min(int(share * 2**64) - 2**63, 2**63 - 1)).orderBy(order, key).limit(n)
