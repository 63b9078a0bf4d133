"""Packing of tokenised documents into as few training sequences as possible, by bin completion.

Only the number of pieces of each length matters for the packing, and there are no more lengths
than places in a sequence. So Spark counts the lengths, the search runs over the counts and
yields fillings with the number of times each is used, and Spark deals the pieces out to them.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.words import in_slices

#: Words whose ids a task remembers: more save time, fewer save memory.
CACHED_WORDS = 1 << 19
#: Words that go to the tokenizer together; what it returns for each takes far more memory than the ids.
AT_ONCE = 4096
#: Pieces of one length are numbered in groups of about so many.
GROUP_ROWS = 100_000
#: Fillings that the greedy tries may choose in all, and steps of the search that follows them.
CHOICES = 20_000

Filling = tuple[int, dict[int, int]]

#: Punctuation at the end of a lower-case word, which the tokenizer always parts from it.
_ENDING = re.compile(rb"[.,:;!?](?<=[a-z0-9].)[.,:;!?]*(?!\S)")


class _Encoder:
    """Ids of texts as bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: str, cached_words: int) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model, self.words, self.cached_words = Tokenizer.from_str(tokenizer), {}, cached_words
        self.vocabulary = self.model.model

    def encoded(self, text: bytes) -> bytes:
        if b"<|" not in text:  # else it may name a special token, whose case counts
            text = _ENDING.sub(rb" \g<0>", text.lower())
        words = text.split()
        if new := set(words).difference(self.words):
            if len(self.words) + len(new) > self.cached_words:
                new, self.words = set(words), {}
            # The tokenizer takes a lower-case word as it is, so its vocabulary alone gives the ids.
            plain = {x for x in new if x.isalpha() and x.islower()}
            for word in plain:
                ids = [x.id for x in self.vocabulary.tokenize(word.decode())]
                self.words[word] = struct.pack(f"<{len(ids)}I", *ids)
            new = list(new - plain)
            for i in range(0, len(new), AT_ONCE):
                some = new[i : i + AT_ONCE]
                for word, found in zip(some, self.model.encode_batch_fast([x.decode() for x in some], add_special_tokens=False), strict=True):
                    self.words[word] = struct.pack(f"<{len(found)}I", *found.ids)
        return b"".join(map(self.words.__getitem__, words))


def _tokenised(tokenizer: str, end_id: int, size: int, with_ids: bool, cached_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pieces of each text. Words between ASCII white space are encoded once and remembered: no token crosses it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _Encoder(tokenizer, cached_words), np.array([end_id], dtype="<u4").tobytes()
        for batch in in_slices(batches):
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encoded((text.as_py() or "").encode()) + end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[start : start + 4 * size]
                    rows.append((key, piece, start // 4, len(own) // 4, zlib.crc32(own), own if with_ids else None))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "ids"])

    return run


def _completion(counts: np.ndarray, room: int, breadth: int = 8) -> list[int]:
    """Lengths that are there and fill `room` best: one that fills it, else the best two, else larger sets around the longest ones."""
    there = np.flatnonzero(counts[: room + 1])
    if not len(there):
        return []
    below = np.zeros(room + 1, dtype=np.int64)  # the largest length there up to each room
    below[there] = there
    below = np.maximum.accumulate(below)
    if below[room] == room:
        return [room]
    second = below[room - there]
    second = np.where((second == there) & (counts[there] == 1), below[there - 1], second)
    at = len(there) - 1 - int((there + second)[::-1].argmax())
    best = [int(x) for x in (there[at], second[at]) if x]
    if there[0] * 3 > room:
        return best
    for x in there[::-1][:breadth].tolist():
        if sum(best) == room:
            break
        n = max(1, min(int(counts[x]), room // x - 2))
        counts[x] -= n
        found = [x] * n + _completion(counts, room - n * x, 1 + breadth // 4)
        counts[x] += n
        best = max(best, found, key=sum)
    return best


def _packed(counts: np.ndarray, size: int, most: float, other: int) -> tuple[int, list[Filling]]:
    """One packing, largest piece first. It breaks off once its waste shows that it needs `most` sequences or more.

    Step `other` does without the length that its best filling begins with.
    """
    counts, done, used, waste = counts.copy(), [], 0, 0
    total, largest = int((np.arange(size + 1) * counts).sum()), size
    while -(-(total + waste) // size) < most:
        while largest and not counts[largest]:
            largest -= 1
        if not largest:
            break
        counts[largest] -= 1
        found = _completion(counts, size - largest)
        if found and len(done) == other:
            first, hidden = found[0], int(counts[found[0]])
            counts[first] = 0
            found = _completion(counts, size - largest)
            counts[first] = hidden
        counts[largest] += 1
        filling = Counter([largest, *found])
        times = min(int(counts[x]) // n for x, n in filling.items())
        for x, n in filling.items():
            counts[x] -= times * n
        used += times
        waste += times * (size - sum(x * n for x, n in filling.items()))
        done.append((times, dict(filling)))
    return used if not counts.any() else size * most, done


def _filled(counts: np.ndarray, total: int, longest: int, chosen: list[int], work: list[int]) -> Iterator[list[int]]:
    """`chosen` with further lengths, none above `longest`, that add up to `total`.

    A piece that does so alone stands for all sets of smaller ones: these fit wherever it does.
    """
    if total == 0 or counts[total] > chosen.count(total):
        if total <= longest:
            yield [*chosen, total] if total else chosen
        return
    work[0] -= 1
    there = np.flatnonzero(counts[: min(longest, total) + 1]).astype(np.int32)
    if len(there) and there[0] * 3 > total:  # two pieces at most
        there = there[(there * 2 >= total) & (counts[total - there] > 0)]
    for x in there[::-1]:
        if work[0] <= 0 or x * int(counts[: x + 1].sum()) < total:
            return
        if counts[x] > chosen.count(x):
            yield from _filled(counts, total - int(x), int(x), [*chosen, int(x)], work)


def _dominated(counts: np.ndarray, chosen: list[int], waste: int) -> bool:
    """Whether a piece left over could take the place of some chosen ones, or a free place, and fill the sequence better."""
    sums = {0}
    for x in chosen[1:]:
        sums |= {x + y for y in sums}
    left = counts > 0
    for x, n in Counter(chosen).items():
        left[x] = counts[x] > n
    return any(left[x + 1 : x + waste + 1].any() for x in sums)


def _choices(counts: np.ndarray, size: int, waste: int, work: list[int]) -> Iterator[tuple[int, Filling]]:
    """Undominated fillings around the largest piece, those with the least waste first, as often as they can be used and once."""
    largest = int(np.flatnonzero(counts)[-1])
    for empty in range(min(waste, size - largest) + 1):
        for chosen in _filled(counts, size - largest - empty, size, [largest], work):
            if empty and _dominated(counts, chosen, empty):
                continue
            filling = Counter(chosen)
            times = min(int(counts[x]) // n for x, n in filling.items())
            times = min(times, waste // empty) if empty else times
            for some in sorted({times, 1}, reverse=True):
                yield some * empty, (some, dict(filling))


def _within(counts: np.ndarray, size: int, waste: int, work: list[int]) -> list[Filling] | None:
    """A packing that leaves no more than `waste` places empty, by branching over the fillings of one sequence after the other."""
    counts, path = counts.copy(), []
    open_ = [_choices(counts, size, waste, work)]
    while open_ and work[0] > 0:
        if step := next(open_[-1], None):
            path.append(step)
            waste, (times, filling) = waste - step[0], step[1]
            for x, n in filling.items():
                counts[x] -= times * n
            if not counts.any():
                return [filling for _, filling in path]
            work[0] -= 1
            open_.append(_choices(counts, size, waste, work))
        else:
            open_.pop()
            if path:
                empty, (times, filling) = path.pop()
                waste += empty
                for x, n in filling.items():
                    counts[x] += times * n
    return None


def _best_fit(counts: np.ndarray, size: int) -> tuple[int, list[Filling]]:
    """Best-fit decreasing over counts: each length goes to the fullest sequences that still have room for it."""
    open_: dict[int, list[Filling]] = {size: [(int(counts.sum()), {})]}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(x for x in open_ if x >= length):
            fit, waiting = room // length, open_.pop(room)
            while left and waiting:
                times, filling = waiting.pop()
                for pieces, some in ((fit, min(times, left // fit)), (left % fit, 1)):
                    if pieces and some and times and left:
                        open_.setdefault(room - pieces * length, []).append((some, filling | {length: pieces}))
                        times, left = times - some, left - some * pieces
                if times:
                    waiting.append((times, filling))
            if waiting:
                open_.setdefault(room, []).extend(waiting)
            if not left:
                break
    fillings = [x for some in open_.values() for x in some if x[1]]
    return sum(times for times, _ in fillings), fillings


def fillings_for(lengths: dict[int, int], size: int) -> list[Filling]:
    """Fillings (times, {length: pieces}) that hold `lengths[x]` pieces of each length x in sequences of `size`.

    The best-fit packing is the first incumbent. Greedy tries then look for one with fewer
    sequences: around the largest piece left they put the filling with the least waste, give up
    as soon as the waste shows that the incumbent stays better, and each takes the next filling at
    one place. Last, bin completion branches over all undominated fillings whose waste still allows
    a smaller packing. With few pieces it goes through all of them, so the result is the best
    there is; with many it ends after CHOICES steps. No step is taken once no packing can be smaller.
    """
    counts = np.zeros(size + 1, dtype=np.int64)
    for x, n in lengths.items():
        counts[x] = n
    total = int((np.arange(size + 1) * counts).sum())
    least = -(-total // size)
    used, best = _best_fit(counts, size)
    choices, other = CHOICES, -1
    while used > least and choices > 0 and other < len(best):
        found, fillings = _packed(counts, size, used, other)
        choices, other = choices - len(fillings), other + 1
        if found < used:
            used, best = found, fillings
    work = [CHOICES]
    while used > least and (smaller := _within(counts, size, (used - 1) * size - total, work)):
        used, best = sum(times for times, _ in smaller), smaller
    return best


def _dealt(slots: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sequence and offset of the piece with each number among those of its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            sequence, offset = np.zeros_like(length), np.zeros_like(length)
            for x in np.unique(length).tolist():
                own, (low, times, first, base) = length == x, slots[x].T
                at = np.searchsorted(low, number[own], side="right") - 1
                # Pieces of one length in a filling: all sequences get their first one, then their second one.
                turn, place = np.divmod(number[own] - low[at], times[at])
                sequence[own], offset[own] = first[at] + place, base[at] + turn * x
            kept = ["id", "piece", "start", "length", "ids_crc32", "row"]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = 4096, end_id: int = 1, with_ids: bool = False, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Every document's tokens, ended by `end_id`, placed in as few sequences of `size` tokens as the search finds.

    Only longer documents are cut, into pieces of `size` tokens and a rest. Returns a row
    (id_col, piece, start, length, ids_crc32, sequence_id, offset) for each piece: its tokens are
    `start` to `start + length` of the document's, and lie from `offset` on in the sequence,
    without gaps. The checksum is that of the ids as little-endian unsigned 32-bit integers; `with_ids`
    returns these bytes too. The tokenizer must ignore case and white space. A null or empty text is the end token alone. Rows with repeated or null ids are packed like others.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    pieces = (
        docs.select(F.col(id_col).cast("long"), text_col)
        .mapInArrow(_tokenised(tokenizer, end_id, size, with_ids, cached_words), "id long, piece int, start long, length long, ids_crc32 long, ids binary")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots: dict[int, list[tuple[int, int, int, int]]] = {x: [] for x in lengths}
    given, sequences = Counter(), 0
    for times, filling in fillings_for(lengths, size):
        base = 0
        for x, n in filling.items():
            slots[x].append((given[x], times, sequences, base))
            given[x] += n * times
            base += n * x
        sequences += times
    group = F.pmod(F.xxhash64("id", "piece"), F.ceil(F.col("count") / GROUP_ROWS)).cast("int")
    # A length is at most that of a sequence, so its counts are few. The ids stay where they are until all places are known.
    grouped = pieces.drop("ids").join(F.broadcast(pieces.groupBy("length").count()), "length").withColumn("group", group)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")
    starts = grouped.groupBy("length", "group").agg(F.count("*").alias("count")).select("length", "group", before.alias("before"))
    number = F.col("before") + F.row_number().over(Window.partitionBy("length", "group").orderBy("id", "piece")) - 1
    dealt = grouped.drop("count").join(starts, ["length", "group"]).withColumn("number", number.cast("long"))
    out = "id long, piece int, start long, length long, ids_crc32 long, row long, sequence_id long, offset long"
    arrays = {x: np.array(rows, dtype=np.int64) for x, rows in slots.items()}
    placed = dealt.mapInArrow(_dealt(arrays), out).withColumnRenamed("id", id_col)
    return (placed.join(pieces.select("row", "ids"), "row") if with_ids else placed).drop("row")
