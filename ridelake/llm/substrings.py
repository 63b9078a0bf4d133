"""Removal of passages that repeat anywhere in a corpus, by seed and extend.

Seeds are winnowed: of every `length` consecutive words, the run of SEED_WORDS words with the
least hash is an anchor, so two copies of a passage choose the same anchors. An anchor is
extended both ways over all windows of `length` words that chose it. Occurrences are then
joined on their anchors: where a whole extension repeats, all of its windows do; where copies
of an anchor differ further out, the windows themselves are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.words import hashed_words, in_slices, mix, runs_of

SEED_WORDS = 6

_OCCURRENCES = "anchor long, extension long, id long, start int, windows int"


def _extensions(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of one text: anchor hash, hash of the extension, first window and number of windows, by anchor."""
    seeds = runs_of(words, SEED_WORDS)
    span = length - SEED_WORDS + 1
    chosen = np.lib.stride_tricks.sliding_window_view(seeds, span).argmin(axis=1) + np.arange(len(words) - length + 1)
    starts = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    windows = np.diff(np.append(starts, len(chosen)))
    # The two runs of `length` words at the ends cover the extension, as it is shorter than both together.
    runs = runs_of(words, length)
    extension = mix(runs[starts] + mix(runs[starts + windows - 1] + windows.astype(np.uint64)))
    return seeds[chosen[starts]], extension, starts, windows


def _seeded(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(zero_copy_only=False), []
            for block in hashed_words(batch.column(1)):
                for k, (a, b) in enumerate(itertools.pairwise(block.bounds.tolist())):
                    if b - a >= length:
                        found = _extensions(block.hashes[a:b], length)
                        parts.append((*found, np.full(len(found[0]), ids[block.first + k], dtype=np.int64)))
            if parts:
                anchor, extension, start, windows, owner = map(np.concatenate, zip(*parts, strict=True))
                # Repeats inside the batch are settled here, so that a passage in very many documents leaves few rows.
                order = np.lexsort((start, owner, extension, anchor))
                anchor, extension, start, windows, owner = (x[order] for x in (anchor, extension, start, windows, owner))
                new = np.append(True, (anchor[1:] != anchor[:-1]) | (extension[1:] != extension[:-1]))
                first = np.flatnonzero(new)[np.cumsum(new) - 1]
                late = (owner != owner[first]) | (start != start[first])
                # Settled rows need no other rows; a key of their own spreads them.
                anchor[late] = mix(mix(extension[late] + owner[late].view(np.uint64)) + start[late].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(extension.view(np.int64), mask=late),
                        pa.array(owner),
                        pa.array(start.astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                    ],
                    ["anchor", "extension", "id", "start", "windows"],
                )

    return run


def _windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of the listed windows of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            spans = batch["spans"]
            for block in hashed_words(batch.column(1)):
                hashes, ids, starts = [], [], []
                for k, (a, b) in enumerate(itertools.pairwise(block.bounds.tolist())):
                    runs = runs_of(block.hashes[a:b], length)
                    for start, windows in (x.values() for x in spans[block.first + k].as_py()):
                        hashes.append(runs[start : start + windows])
                        starts.append(np.arange(start, start + windows, dtype=np.int32))
                        ids.append(np.full(windows, batch.column(0)[block.first + k].as_py(), dtype=np.int64))
                if hashes:
                    columns = [np.concatenate(hashes).view(np.int64), np.concatenate(ids), np.concatenate(starts)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["window", "id", "start"])

    return run


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Takes the words of repeated windows, with the space before them, out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts, totals, gone = [], [], []
            for block in hashed_words(batch.column(1)):
                for k, (a, b) in enumerate(itertools.pairwise(block.bounds.tolist())):
                    spans = batch["spans"][block.first + k].as_py()
                    depth = np.zeros(b - a + 1, dtype=np.int64)
                    for start, windows in (x.values() for x in spans or ()):
                        depth[start] += 1
                        depth[start + windows + length - 1] -= 1
                    covered = np.cumsum(depth[:-1]) > 0
                    totals.append(b - a)
                    gone.append(int(covered.sum()))
                    if not gone[-1]:
                        texts.append(batch.column(1)[block.first + k].as_py())
                        continue
                    # A kept run of words goes from the end of the word before it to its own last word.
                    edges = np.flatnonzero(np.diff(np.concatenate(([True], covered, [True])).astype(np.int8)))
                    pieces = [
                        block.data[(block.ends[a + i - 1] if i else block.starts[a]) : block.ends[a + j - 1]].tobytes()
                        for i, j in edges.reshape(-1, 2).tolist()
                    ]
                    texts.append(b"".join(pieces).decode().lstrip(" \t\n\v\f\r"))
            columns = [pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", "text", "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """Texts without the words that a repeated window of `length` words covers.

    A window repeats if the same words, case included, also start earlier: in a text with a
    smaller id, or before it in the same text. Windows are judged on the texts as given, so the
    first copy of a passage always stays. Returns all columns of every row, with text_col changed
    and n_words and n_removed added or replaced. What stays keeps its spacing. A null text stays
    null and has no words; a text of fewer words, or without an id, stays as it is. Rows that share
    an id count as the same place: none of them repeats another.
    """
    others = [F.col(x) for x in docs.columns if x not in (text_col, "n_words", "n_removed")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"), F.struct(*others).alias("row"))
    texts = rows.where("id is not null")
    at = F.struct("id", "start")
    same_anchor, same_extension = Window.partitionBy("anchor"), Window.partitionBy("anchor", "extension")
    places = (
        texts.select("id", "body")
        .mapInArrow(_seeded(length), _OCCURRENCES)
        .withColumn("differ", F.min("extension").over(same_anchor) != F.max("extension").over(same_anchor))
        .withColumn("late", F.isnull("extension") | (at > F.first(at).over(same_extension.orderBy("id", "start"))))
        .where("late or differ")
        .select("id", "start", "windows", "late")
        .checkpoint()
    )
    # The first copies of an anchor whose copies differ further out: their windows are compared one by one.
    unsure = places.where("not late").groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    # Both joins of texts are in one plan and need the same columns, so Spark shuffles the texts once.
    windows = texts.join(unsure, "id").mapInArrow(_windows(length), "window long, id long, start int")
    earliest = windows.groupBy("window").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    late = windows.join(earliest, "window").where(at > F.col("first")).select("id", "start", F.lit(1).alias("windows"))
    repeats = (
        places.where("late").select("id", "start", "windows")
        .union(late)
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    )
    spans = repeats.schema["spans"].dataType
    cut = texts.join(repeats, "id", "left").union(rows.where("id is null").withColumn("spans", F.lit(None).cast(spans)))
    schema = T.StructType([rows.schema["row"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    kept = [F.col("text").alias(text_col) if x == text_col else F.col("row")[x].alias(x) for x in docs.columns if x not in ("n_words", "n_removed")]
    return cut.mapInArrow(_cut(length), schema).select(*kept, "n_words", "n_removed")
