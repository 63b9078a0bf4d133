"""Word hashes of whole Arrow text columns, computed with numpy instead of Python strings.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Its 64-bit hash depends on its bytes only, so it is the same in every
task, on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed together until they hold so many bytes; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20

_SPACES = np.array([9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit integers whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWERED_VALUES = _BYTE_VALUES.copy()
_LOWERED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 1)


@dataclass
class Words:
    """Words of the texts at positions `first` .. `first + len(bounds) - 2` of a column.

    Text i has the words `bounds[i]:bounds[i + 1]`; a word is the bytes `starts:ends` of `data`.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work whose memory grows with the batch."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return ends, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)


def hashed_words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of every text, in blocks of whole texts. `lower` ignores the case of A-Z; a null has no words."""
    global _UP, _DOWN
    offsets, buffer = _buffers(column)
    values, i = _LOWERED_VALUES if lower else _BYTE_VALUES, 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, side="right")) - 1)
        data, cuts = buffer[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        up, down = _UP, _DOWN
        if len(data) >= len(up):
            up, down = _powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
        is_word = np.zeros(len(data) + 1, dtype=bool)
        is_word[:-1] = _IS_WORD[data]
        begins, inner = is_word.copy(), cuts[cuts < len(data)]
        begins[1:] &= ~is_word[:-1]
        begins[inner] = is_word[inner]
        stops = is_word[:-1] & ~is_word[1:]
        inner = cuts[(cuts > 0) & (cuts <= len(data))] - 1
        stops[inner] = is_word[inner]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=sums[1:])
        yield Words(i, np.searchsorted(starts, cuts), mix((sums[ends] - sums[starts]) * down[starts]), starts, ends, data)
        i = j


def shingled(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words; fewer words are one run, none have none."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + words[k : k + n])
    return out


def runs_of(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words of one text that has so many, at a cost that doesn't depend on `width`."""
    up, down = _UP, _DOWN
    if len(words) >= len(up):
        up, down = _powers(_BASE, len(words) + 1), _powers(pow(_BASE, -1, 1 << 64), len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[: len(words) - width + 1])


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For every text the sorted distinct hashes of its runs of `width` words, the case of A-Z ignored."""
    for block in hashed_words(column, lower=True):
        runs = shingled(block.hashes, width)
        for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
            own = np.sort(runs[a : b - width + 1] if b - a >= width else shingled(block.hashes[a:b], width))
            keep = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            yield own[keep]


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every text; a null has none."""
    offsets, data = _buffers(column)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield data[a:b]
