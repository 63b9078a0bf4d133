"""Alignment of two tokenizers over the same bytes, by merge-path partitioning.

Where a token of each tokenizer ends at the same byte, the tokens up to there form a group. To find
these places the ascending token ends of both are merged. Binary searches on the diagonals of the
merge divide it into pieces of equal work, however long the texts are; each piece finds its common
ends alone, and an end that two pieces share is stitched from both.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.words import in_slices

#: Token ends in one piece of the merge.
WORK = 1 << 16
#: Texts are tokenised, and groups written out, so many at a time.
AT_ONCE = 256
#: How a byte-level tokenizer parts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that the fast splitter can't hold on its stack.
_LONG_SPACE = re.compile(r"\s{1000}")

_TOKENS = "id long, a binary, b binary, a_last binary, b_last binary"


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: visible ones for themselves, the others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in visible]
    return {chr(x): x for x in visible} | {chr(256 + k): x for k, x in enumerate(hidden)}


class _ByteLevel:
    """Ids of a byte-level tokenizer, whose vocabulary lists merges by rank; special tokens are plain text."""

    def __init__(self, content: str) -> None:
        import tiktoken

        description, alphabet = json.loads(content), _byte_alphabet()
        special = {x["content"]: x["id"] for x in description["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, x)): k for x, k in description["model"]["vocab"].items() if x not in special}
        self.bytes = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, k in ranks.items():
            self.bytes[k] = token
        self.content, self.exact = content, None
        self.fast = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if not _LONG_SPACE.search(text):
            return self.fast.encode_ordinary(text)
        if self.exact is None:
            from tokenizers import Tokenizer

            self.exact = Tokenizer.from_str(self.content)
            self.exact.encode_special_tokens = True
        return self.exact.encode(text, add_special_tokens=False).ids


class _Pieces:
    """Ids of a sentence-piece model, which puts a space before the text."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=content)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.bytes = [bytes([int(x[3:5], 16)]) if self.model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


@cache
def _byte_level(content: str) -> _ByteLevel:
    return _ByteLevel(content)


@cache
def _pieces(content: bytes) -> _Pieces:
    return _Pieces(content)


def _merged_before(a: np.ndarray, b: np.ndarray, diagonal: int) -> int:
    """How many of the first `diagonal` ends in the merge of a and b are a's. Of equal ends, a's comes first."""
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[diagonal - middle - 1]:
            low = middle + 1
        else:
            high = middle
    return low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Places in a and in b of the values that both have. Both ascend and repeat no value."""
    found, i, j = [], 0, 0
    for diagonal in range(work, len(a) + len(b) + work, work):
        until = _merged_before(a, b, min(diagonal, len(a) + len(b)))
        to = min(diagonal, len(a) + len(b)) - until
        if i and j < to and a[i - 1] == b[j]:  # the piece before ended between two equal ends
            found.append((np.array([i - 1]), np.array([j])))
        own, other = a[i:until], b[j:to]
        at = np.searchsorted(other, own)
        same = np.flatnonzero(np.append(other, -1)[at] == own)
        found.append((i + same, j + at[same]))
        i, j = until, to
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, dtype=int), np.zeros(0, dtype=int))


def _marked(ends: np.ndarray, n: int) -> np.ndarray:
    marks = np.zeros(n, dtype=bool)
    marks[ends] = True
    return marks


def _tokenised(byte_level: str, pieces: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ids of both tokenizers for each text, and bits that mark the last token of each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _byte_level(byte_level), _pieces(pieces)
        sizes = [np.array([len(x) for x in side.bytes]) for side in (first, second)]
        for batch in in_slices(batches, AT_ONCE):
            ids: tuple[list, list] = ([], [])
            for text in batch.column(1).to_pylist():
                spaced = f" {text}" if text else ""
                a, b = (first.encode(spaced), second.encode(text)) if text else ([], [])
                if not b"".join(map(first.bytes.__getitem__, a)) == b"".join(map(second.bytes.__getitem__, b)) == spaced.encode():
                    a, b = [], []
                ids[0].append(np.array(a, dtype="<u4"))
                ids[1].append(np.array(b, dtype="<u4"))
            every = [np.concatenate(x) for x in ids]
            # The texts lie one after the other, so both lists of ends ascend, and a text's last end is common.
            ends = common_ends(*(np.cumsum(size[x]) for size, x in zip(sizes, every, strict=True)))
            columns = [batch.column(0)]
            for side, own in zip((first, second), ids, strict=True):
                kind = np.min_scalar_type(len(side.bytes) - 1)
                columns.append(pa.array([x.astype(kind).tobytes() for x in own], pa.binary()))
            for x, own, last in zip(every, ids, ends, strict=True):
                bounds = np.cumsum([len(x) for x in own])[:-1]
                columns.append(pa.array([np.packbits(m).tobytes() for m in np.split(_marked(last, len(x)), bounds)], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "a", "b", "a_last", "b_last"])

    return run


def _read(batch: pa.RecordBatch, kinds: tuple[np.dtype, np.dtype]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text the ids of both tokenizers and which of them end a group."""
    for a, b, a_last, b_last in zip(*(batch[x].to_pylist() for x in ("a", "b", "a_last", "b_last")), strict=True):
        ids = np.frombuffer(a, kinds[0]), np.frombuffer(b, kinds[1])
        yield *ids, *(np.unpackbits(np.frombuffer(x, np.uint8), count=len(own)).astype(bool) for x, own in zip((a_last, b_last), ids, strict=True))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << 32) | b


def _counted(kinds: tuple[np.dtype, np.dtype]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each pair of ids ends together in a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            new, n = np.unique(np.concatenate([_pair(a[x], b[y]) for a, b, x, y in _read(batch, kinds)]), return_counts=True)
            pairs, place = np.unique(np.concatenate((pairs, new)), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, n)), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return run


def _grouped(pairs: np.ndarray, counts: np.ndarray, kinds: tuple[np.dtype, np.dtype], sizes: tuple[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    second = (pairs & 0xFFFFFFFF).astype(int)
    most = np.zeros(sizes[1], dtype=np.int64)
    np.maximum.at(most, second, counts)
    best = counts == most[second]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each id as text, with the sign that follows it inside a group, and with the one at the end.
        names = [[np.array([f"{k}{sign}" for k in range(size)], dtype=object) for sign in (",", end)] for size, end in zip(sizes, "|;", strict=True)]
        for batch in in_slices(batches, AT_ONCE):
            rows = []
            for a, b, a_last, b_last in _read(batch, kinds):
                links = np.searchsorted(pairs, _pair(a[a_last], b[b_last]))
                written = np.empty(len(a) + len(b), dtype=object)
                # A token stands after all tokens of the groups before, and b's after a's of the same group.
                a_ends, b_ends = (np.append(0, np.flatnonzero(x) + 1) for x in (a_last, b_last))
                for ids, last, (inner, end), others in ((a, a_last, names[0], b_ends), (b, b_last, names[1], a_ends[1:])):
                    group = np.cumsum(last) - last
                    written[np.arange(len(ids)) + others[group]] = np.where(last, end[ids], inner[ids])
                rows.append((len(a), len(b), len(links), int(best[links].sum()), int(counts[links].sum()), "".join(written.tolist())[:-1]))
            numbers = [pa.array(x, pa.int64()) for x in list(zip(*rows, strict=True))[:5]]
            n_a, n_b, n_groups, n_best, count_sum = numbers
            columns = [batch["id"], n_a, n_b, n_groups, n_groups, n_best, count_sum, pa.array([x[5] for x in rows], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return run


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The smallest groups of tokens in which a byte-level tokenizer (A) and a sentence-piece model (B) cover the same bytes.

    Both encode each text with a space before it; names of special tokens inside are plain text.
    Returns a row (id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row:
    tokens of A and of B, groups, and links, which are the pairs of tokens that end together. The
    count of two ids is how many links of all texts hold them; count_sum adds it up over the text's
    links, and n_best says for how many of them no id of A has a higher count with that id of B.
    `groups` has the ids in order, as in `a1,a2|b1;a3|b2,b3`. A text that is null or empty, or
    that a tokenizer changes, has no tokens: all figures are 0, groups is empty. Repeated and
    null ids are rows like others.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    byte_level, pieces = Path(byte_level_path).read_text(encoding="utf-8"), Path(pieces_path).read_bytes()
    sizes = len(_byte_level(byte_level).bytes), len(_pieces(pieces).bytes)
    kinds = tuple(np.dtype(np.min_scalar_type(x - 1)) for x in sizes)
    tokens = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_tokenised(byte_level, pieces), _TOKENS).checkpoint()
    # Of two tokens that end together one is the end of the other. So there are no more pairs than the tokens of
    # both vocabularies have bytes, whatever the texts hold: the counts fit the driver and each task.
    found = tokens.mapInArrow(_counted(kinds), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").toArrow()
    pairs, counts = (found[x].to_numpy() for x in ("pair", "n"))
    out = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return tokens.mapInArrow(_grouped(pairs, counts, kinds, sizes), out).withColumnRenamed("id", id_col)
