"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by the reference vectors nearest to it, in order. Inverted lists by
reference vector bring together vectors that share enough of them, and those pairs are verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.minhash import spanning_links
from ridelake.llm.samples import first_by_hash

#: The index has as many pivots as the root of the number of vectors, within these limits.
LEAST_PIVOTS, MOST_PIVOTS = 16, 8192
#: Pivots that describe a vector, and how many two vectors share before they are compared.
NEAREST, SHARED = 8, 2
#: A list is compared in parts of so many vectors; every pair of parts is one task's work.
PART_ROWS = 1024


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _described(pivots: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the numbers of the nearest pivots, nearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = batch["size"].to_numpy(), np.full((len(batch), NEAREST), -1, dtype=np.int32)
            for size in np.unique(sizes).tolist():
                rows, own = np.flatnonzero(sizes == size), pivots.get(size)
                for at in range(0, len(rows) if own is not None else 0, 1024):
                    some = rows[at : at + 1024]
                    order = np.argsort(-(_matrix(batch["vector"].take(pa.array(some)), size) @ own.T), axis=1, kind="stable")[:, :NEAREST]
                    found[some, : order.shape[1]] = order
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, NEAREST, dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "near"])

    return run


def _compared(cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Links of one pair of parts. A pair counts in the list of the first pivot that it shares, and in no other."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, copies, part = (group[x].to_numpy() for x in ("id", "copies", "part"))
        near = group["near"].chunk(0).flatten().to_numpy().reshape(-1, NEAREST)
        pivot, crossing = group["pivot"][0].as_py(), group["i"][0].as_py() != group["j"][0].as_py()
        names, codes = np.unique(near, return_inverse=True)
        has = np.zeros((len(ids), len(names)), dtype=np.float32)
        has[np.arange(len(ids))[:, None], codes.reshape(near.shape)] = 1
        has[:, names < 0] = 0
        earlier = has[:, names < pivot]
        x = _matrix(group["vector"].chunk(0), group["size"][0].as_py())
        linked = (x @ x.T >= cosine) & (has @ has.T >= min(SHARED, (names >= 0).sum())) & (earlier @ earlier.T == 0)
        linked &= (part[:, None] != part[None, :]) if crossing else ~np.eye(len(ids), dtype=bool)
        a, b = spanning_links(ids, linked)
        counts = linked @ copies
        some = np.flatnonzero(counts)
        rows = pa.array([*ids[some].tolist(), *a], pa.int64()), pa.array([*counts[some].tolist(), *([0] * len(a))], pa.int64())
        return pa.table({"id": rows[0], "n_links": rows[1], "to": pa.array([None] * len(some) + b, pa.int64())})

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label", cosine: float = 0.93) -> DataFrame:
    """Links between vectors of one group whose cosine is at least `cosine`.

    Returns a row (id_col, n_links, component_id, kept) for every row: how many other vectors it is
    linked with, the smallest id that links reach, and whether that is its own. A vector that is
    null, empty, zero or not finite, or has no group or id, is linked with nothing. Vectors of
    different lengths aren't compared. Equal vectors are linked without the index.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("group"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("id").isNotNull() & F.col("group").isNotNull() & F.coalesce(finite, F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector"))).checkpoint()
    keys = ["group", "vector"]
    texts = rows.where("vector is not null").groupBy(*keys).agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    total = texts.count()
    wanted = int(min(max(total**0.5, LEAST_PIVOTS), MOST_PIVOTS))
    chosen: dict[int, list[list[float]]] = {}
    for row in first_by_hash(texts, "first", wanted, total).select("vector").collect():
        chosen.setdefault(len(row["vector"]), []).append(row["vector"])
    pivots = {size: (x := np.array(some)) / np.linalg.norm(x, axis=1, keepdims=True) for size, some in chosen.items()}
    described = (
        texts.select(F.col("first").alias("id"), "group", "copies", F.size("vector").alias("size"), "vector")
        .mapInArrow(_described(pivots), f"id long, group {texts.schema['group'].dataType.simpleString()}, copies long, size int, vector array<double>, near array<int>")
        .checkpoint()
    )
    # Lengths without a pivot form one list each, as pivot -1.
    listed = described.withColumn("pivot", F.explode(F.array_distinct("near"))).where("pivot >= 0 or near[0] = -1")
    lists = ["group", "size", "pivot"]
    parts = listed.groupBy(*lists).count().where("count > 1").select(*lists, F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int")
    cells = (
        listed.join(parts, lists)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})
    )
    links = cells.groupBy(*lists, "i", "j").applyInArrow(_compared(cosine), "id long, n_links long, to long").checkpoint()
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.where("to is not null").select(F.col("id").alias("a"), F.col("to").alias("b")))
    merged = (
        texts.join(counts, F.col("first") == F.col("id"), "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select(*keys, (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    return rows.join(merged, keys, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
    )
