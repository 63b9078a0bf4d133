"""Language identification by the nearest centroid of normalised TF-IDF vectors of character n-grams.

Each language has several centroids, since its texts differ in kind. A text is rejected if it is
less like its nearest centroid than nearly all texts of that language and length are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.words import in_slices, text_bytes

#: N-grams are hashed to so many dimensions.
DIMENSIONS = 4096
#: Centroids are fitted on about so many different texts of each language, chosen by a hash of the text.
FIT_TEXTS = 2000
CENTROIDS = 4
#: Longer texts are more like their centroid, so each power of two of bytes has a floor, from 2 ** SHORTEST on.
SHORTEST, LENGTHS = 3, 32
#: A floor needs so many texts of its language and length.
LEAST_TEXTS = 20
#: Of a language's texts, so many may be labelled wrongly; a centroid of fewer texts is left out.
MISLABELLED = 0.01
#: A floor lies midway between foreign and own texts but for these shares of them, or where they overlap, above this share of own texts.
FOREIGN_ABOVE, OWN_BELOW, OVERLAP_BELOW = 0.01, 0.02, 0.005

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[:128] = 32
_FOLDED[65:91] = _FOLDED[97:123] = np.arange(97, 123)


def _counts(texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """How often each text has the byte pairs and triples that fall on each dimension. Only letters count, in either case."""
    for text in texts:
        own = np.concatenate(([32], _FOLDED[text], [32])).astype(np.uint32)
        pairs = own[:-1] * np.uint32(0x9E3779B1) + own[1:] * np.uint32(0x85EBCA77)
        triples = (pairs[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(31) + own[2:] * np.uint32(0xC2B2AE3D)
        yield np.bincount(np.concatenate((pairs, triples)) >> np.uint32(20), minlength=DIMENSIONS)


def _vectors(texts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for row, counts in zip(out, _counts(texts), strict=True):
        row[:] = np.sqrt(counts) * idf
        row /= max(np.sqrt(row @ row), 1e-12)
    return out


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, found = 0, np.zeros(DIMENSIONS, dtype=np.int64)
    for batch in batches:
        texts += len(batch)
        for counts in _counts(text_bytes(batch.column(0))):
            found += counts > 0
    rows = np.append(np.arange(DIMENSIONS, dtype=np.int32), np.int32(-1)), np.append(found, texts)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["dimension", "texts"])


def _clustered(idf: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Spherical k-means over the sampled texts of one language, begun at texts far from each other."""

    def run(group: pa.Table) -> pa.Table:
        x = _vectors(list(text_bytes(group["text"].combine_chunks())), idf)
        centres = x.mean(axis=0, keepdims=True)
        while len(centres) < min(CENTROIDS, len(x)):
            centres = np.vstack((centres, x[(x @ centres.T).max(axis=1).argmin()]))
        for _ in range(10):
            near = (x @ centres.T).argmax(axis=1)
            sums = np.stack([x[near == k].sum(axis=0) if (near == k).any() else centres[k] for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        weights = np.linalg.norm(sums, axis=1)
        kept = [k for k in range(len(centres)) if (near == k).sum() > MISLABELLED * len(x)]
        return pa.table(
            {
                "lang": pa.array([group["lang"][0].as_py()] * len(kept), pa.string()),
                "centroid": pa.array([centres[k].tolist() for k in kept], pa.list_(pa.float32())),
                "weight": pa.array([float(weights[k]) for k in kept], pa.float64()),
            }
        )

    return run


def _compared(languages: np.ndarray, centroids: np.ndarray, weights: np.ndarray, idf: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How like the nearest centroid of its own language, and of the others, pieces of every length of each text are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"].to_pylist(), text_bytes(batch["text"]), strict=True):
                sizes = range(SHORTEST, min(len(text).bit_length(), LENGTHS))
                x = _vectors([text, *(text[(len(text) - (1 << k)) // 2 :][: 1 << k] for k in sizes)], idf)
                likeness, own = x @ centroids.T, languages == lang
                # The text is part of one centroid; new texts have no such advantage.
                k = int(np.where(own, likeness[0], -1).argmax())
                rest = weights[k] * centroids[k] - x[0]
                norm = np.sqrt(rest @ rest)
                likeness[:, k] = x @ rest / norm if norm > 1e-3 else -1
                for is_own in (True, False):
                    some = np.where(own == is_own, likeness[1:], -1)
                    rows += [(int(near), size, is_own, float(row[near])) for size, near, row in zip(sizes, some.argmax(axis=1), some, strict=True) if row[near] >= 0]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int32(), pa.int32(), pa.bool_(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["centroid", "size", "own", "likeness"])

    return run


def _floors(compared: DataFrame, languages: np.ndarray) -> np.ndarray:
    """The least likeness of a text to each centroid, by length: below nearly all own texts and, where it can be, above the foreign ones.

    A centroid with few texts has the lowest floor of its language, a length with few texts that of the next shorter one.
    """
    ends = F.percentile("likeness", F.array(*map(F.lit, (OVERLAP_BELOW, OWN_BELOW, 1 - FOREIGN_ABOVE))))
    found = {(r["centroid"], r["size"], r["own"]): (r["n"], *r["ends"]) for r in compared.groupBy("centroid", "size", "own").agg(F.count("*").alias("n"), ends.alias("ends")).collect()}
    floors = np.full((len(languages), LENGTHS), np.nan)
    for (k, size, is_own), (n, least, low, _) in found.items():
        if is_own and n >= LEAST_TEXTS:
            foreign = found[k, size, False][3] if (k, size, False) in found else low
            floors[k, size] = max(least, (low + foreign) / 2) if foreign < low else least
    for size in range(LENGTHS):
        for lang in set(languages):
            own = np.flatnonzero(languages == lang)
            known = floors[own, size][~np.isnan(floors[own, size])]
            missing = own[np.isnan(floors[own, size])]
            floors[missing, size] = np.maximum(floors[missing, size - 1], known.min() if len(known) else 0) if size else 0
    return floors


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray  # centroid, power of two of bytes
    idf: np.ndarray


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from texts with a language. Rows without either are left out; without any rows all texts are rejected.

    How common each n-gram is comes from all texts, the centroids from about FIT_TEXTS different texts a language, or all if it has fewer.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    frequency = {r["dimension"]: r["texts"] for r in known.select("text").mapInArrow(_document_frequency, "dimension int, texts long").groupBy("dimension").agg(F.sum("texts").alias("texts")).collect()}
    total = frequency.get(-1, 0)
    idf = np.log((1 + total) / (1 + np.array([frequency.get(k, 0) for k in range(DIMENSIONS)]))).astype(np.float32) + np.float32(0.1)
    # Copies of a text are chosen together or not at all and fitted as one, so they count once in the share too.
    kinds = known.select("lang", F.xxhash64("text").alias("text")).distinct()
    share = kinds.groupBy("lang").count().select(F.col("lang").alias("of"), (F.lit(FIT_TEXTS) / F.col("count")).alias("share"))
    chosen = known.join(F.broadcast(share), F.col("lang") == F.col("of")).where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30) < F.col("share"))
    texts = chosen.select("lang", "text").distinct().checkpoint()
    rows = texts.groupBy("lang").applyInArrow(_clustered(idf), "lang string, centroid array<float>, weight double").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    languages, weights = np.array([r["lang"] for r in rows], dtype=object), np.array([r["weight"] for r in rows])
    centroids = np.array([r["centroid"] for r in rows], dtype=np.float32).reshape(-1, DIMENSIONS)
    compared = texts.mapInArrow(_compared(languages, centroids, weights, idf), "centroid int, size int, own boolean, likeness double")
    return LanguageModel(languages.tolist(), centroids, _floors(compared, languages), idf)


def _predicted(model: LanguageModel, text_at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the model's columns to batches whose last column says whether the text, in column text_at, has a letter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            has_letter = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            if model.languages:
                texts = list(text_bytes(batch.column(text_at)))
                likeness = _vectors(texts, model.idf) @ model.centroids.T
                size = np.array([min(max(len(x).bit_length() - 1, 0), LENGTHS - 1) for x in texts])
                near = likeness.argmax(axis=1)
                score = np.clip(likeness[np.arange(len(near)), near], 0, 1).astype(float) * has_letter
                rejected = ~has_letter | (score < model.floors[near, size])
                names = [model.languages[k] if letter else "und" for k, letter in zip(near, has_letter, strict=True)]
            else:
                score, rejected, names = np.zeros(len(batch)), np.ones(len(batch), dtype=bool), ["und"] * len(batch)
            new = [pa.array(names, pa.string()), pa.array(score), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], [*batch.schema.names[:-1], "lang_pred", "lang_score", "lang_rejected"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds lang_pred, lang_score (0 to 1) and lang_rejected to every row; other columns of these names are replaced.

    The language is that of the nearest centroid, also for a text rejected for its distance. It is
    `und`, with score 0 and rejected, if the text is null or has no letter.
    """
    new = {"lang_pred": T.StringType(), "lang_score": T.DoubleType(), "lang_rejected": T.BooleanType()}
    kept = [field for field in docs.schema if field.name not in new]
    letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has a letter")
    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in new.items())])
    text_at = [field.name for field in kept].index(text_col)
    return docs.select(*(docs[field.name] for field in kept), letter).mapInArrow(_predicted(model, text_at), schema)
