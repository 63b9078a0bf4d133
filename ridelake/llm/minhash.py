"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

Two permutations of the 32-bit integers make the whole signature: the first scatters a text's
shingles, the second is read at positions shifted by one more place for each coordinate.
Texts that agree in all rows of a band share a bucket, and every pair of different texts in a
bucket is compared on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.words import in_slices, mix, shingle_sets

#: Signature coordinates in a band.
ROWS = 5
#: The chance to miss a pair that is just similar enough.
MISS = 1e-4
#: A bucket is compared in parts of so many texts and shingles at most; every pair of parts is one task's work.
PART_TEXTS, PART_SHINGLES = 1024, 1 << 20


def _permuted(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit integers, given by two odd factors; overwrites x."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, n: int) -> np.ndarray:
    """n coordinates of the circulant MinHash of a set of 64-bit hashes that isn't empty."""
    places = _permuted((shingles >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    shifts, least = np.arange(n, dtype=np.uint32)[:, None], np.full(n, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(places), 4096):
        np.minimum(least, _permuted(places[i : i + 4096] + shifts, 0x9E3779B1, 0x85EBCA77).min(axis=1), out=least)
    return least


def bands_for(percent: int) -> int:
    """Bands that leave a pair of `percent` similarity unseen with a chance of MISS at most."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS)) if percent < 100 else 1


def _signed(width: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sums, mixed, buckets = [], [], [], []
            for own in shingle_sets(batch.column(1), width):
                n.append(len(own))
                sums.append(own.sum(dtype=np.uint64))
                mixed.append(mix(own).sum(dtype=np.uint64))
                if len(own):
                    rows, key = signature(own, bands * ROWS).reshape(bands, ROWS).astype(np.uint64), np.arange(bands, dtype=np.uint64)
                    for k in range(ROWS):
                        key = mix(key * np.uint64(0x100000001B3) + rows[:, k])
                    buckets.append(key.view(np.int64))
                else:
                    buckets.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(sums, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(mixed, dtype=np.uint64).view(np.int64)),
                    pa.array(buckets, pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "key_a", "key_b", "buckets"],
            )

    return run


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = pa.array([own.tobytes() for own in shingle_sets(batch.column(1), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])

    return run


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect what the matrix connects, one for each row but the first of a component."""
    a, b, left = [], [], np.ones(len(ids), dtype=bool)
    for k in range(len(ids)):
        if left[k]:
            left[k], reached = False, [k]
            while reached:
                new = np.flatnonzero(linked[reached.pop()] & left)
                left[new] = False
                reached += new.tolist()
                a += [int(ids[k])] * len(new)
                b += ids[new].tolist()
    return a, b


def _compared(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in group["shingles"]]
        sizes = np.array([len(x) for x in sets])
        values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.cumsum(counts > 1) - 1
        keep, owner = counts[places] > 1, np.repeat(np.arange(len(sets)), sizes)
        places, owner = shared[places[keep]], owner[keep]
        order = np.argsort(places, kind="stable")
        places, owner, common = places[order], owner[order], np.zeros((len(sets), len(sets)), dtype=np.float32)
        for low in range(0, int(places[-1]) + 1 if len(places) else 0, 4096):
            a, b = np.searchsorted(places, [low, low + 4096])
            has = np.zeros((len(sets), 4096), dtype=np.float32)
            has[owner[a:b], places[a:b] - low] = 1
            common += has @ has.T
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        a, b = spanning_links(ids, linked)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links of at least `percent` Jaccard similarity of their word shingles connect.

    Returns a row (id_col, n_shingles, component_id, kept) for every row: the size of its set of
    `width`-word shingles (A-Z in either case are equal), the smallest id of its group, and
    whether the row is the one to keep. A text of fewer words is one shingle. An empty or null
    text has no shingles and is its own group. Repeated ids share their group. A row without an
    id has no component of its own, and is kept only if it has no text to compare.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(
        _signed(width, bands_for(percent)), "id long, n_shingles long, key_a long, key_b long, buckets array<long>"
    ).checkpoint()
    keys = ["key_a", "key_b", "n_shingles"]
    # Equal sets are one text from here on, so that copies cost nothing more.
    sets = signed.where("n_shingles > 0 and id is not null").groupBy(*keys).agg(F.min_by("buckets", "id").alias("buckets"), F.min("id").alias("first")).checkpoint()
    placed = sets.select("first", "n_shingles", F.explode("buckets").alias("bucket"))
    buckets = (
        placed.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.sum(F.xxhash64("first").cast("decimal(20,0)")).alias("who"))
        .where("n > 1")
        # Two bands often hold the same texts; one of them is enough.
        .groupBy("n", "size", "who")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.greatest(F.col("n") / PART_TEXTS, F.col("size") / PART_SHINGLES)).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("first", F.lit(1)), F.col("parts")).cast("int")
    cells = (
        placed.join(buckets, "bucket")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.expr("if(parts = 1, array(0), filter(sequence(0, parts - 1), x -> x <> part))")))
        .select(F.col("first").alias("id"), "bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
        .checkpoint()
    )
    wanted = texts.join(cells.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    links = (
        cells.join(wanted.mapInArrow(_sets(width), "id long, shingles binary"), "id")
        .groupBy("bucket", "i", "j")
        .applyInArrow(_compared(percent), "a long, b long")
    )
    groups = connected_components(links)
    firsts = sets.join(groups, F.col("first") == F.col("node"), "left").select(*keys, F.coalesce("component", "first").alias("group"))
    component = F.coalesce("group", "id")
    return signed.join(firsts, keys, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.col("n_shingles") == 0).alias("kept")
    )
