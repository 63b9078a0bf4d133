"""Language-model scores by a hidden Markov model over words.

Latent states emit the FREQUENT most common words one by one, the end of a text, and all other
words together; such a word then has its share of the rest by its count. Baum-Welch learns the
states: tasks add up expected counts, and the driver turns their sum, whose size doesn't depend
on the corpus, into the next model. The scaled forward recursion gives the exact likelihood of a
whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.samples import first_by_hash
from ridelake.llm.words import hashed_words

STATES = 8
FREQUENT = 32_000
PASSES = 3
#: Texts whose word counts seed the states.
SEED_TEXTS = 512
#: In training, longer texts are cut into sequences of so many tokens, which are worked on side by side.
SEQUENCE = 128
#: Products of so many chances are still far from the smallest number.
STEPS = 16
#: Tokens that a task works on at a time.
BLOCK_TOKENS = 1 << 18
SMOOTHING = 0.1


@dataclass
class Hmm:
    start: np.ndarray  # state
    moves: np.ndarray  # from state, to state
    emits: np.ndarray  # symbol, state


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.concatenate([np.zeros(0, np.uint64), *(block.hashes for block in hashed_words(batch.column(0), lower=True))])
        words, n = np.unique(hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


def _encoded(words: np.ndarray, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text as symbols: the place of a frequent word among `words`, then one for all others, then one for the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.append(np.log10(counts + SMOOTHING), 0.0)
        for batch in batches:
            symbols, rare, sums = [], [], []
            for block in hashed_words(batch.column(2), lower=True):
                at = np.minimum(np.searchsorted(words, block.hashes), max(len(words) - 1, 0))
                at = np.where(words[at] == block.hashes, at, len(words)) if len(words) else np.zeros(len(block.hashes), dtype=np.int64)
                for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
                    own = at[a:b]
                    symbols.append(np.append(own, len(words) + 1).astype(np.uint16).tobytes())
                    rare.append(block.hashes[a:b][own == len(words)].view(np.int64))
                    sums.append(float(logs[own].sum()))
            columns = [pa.array(symbols, pa.binary()), pa.array(rare, pa.list_(pa.int64())), pa.array(sums, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["id", "held_out", "symbols", "rare", "log_counts"])

    return run


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Texts as symbols, some BLOCK_TOKENS tokens at a time."""
    for batch in batches:
        some, tokens = [], 0
        for value in batch["symbols"]:
            some.append(np.frombuffer(value.as_py(), dtype=np.uint16))
            tokens += len(some[-1])
            if tokens >= BLOCK_TOKENS:
                yield some
                some, tokens = [], 0
        if some:
            yield some


def _by_length(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order from the longest, the symbols of all sequences place by place, and how many sequences have each place."""
    lengths = np.array([len(x) for x in sequences])
    order = np.argsort(-lengths, kind="stable")
    alive = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
    joined, lengths = np.concatenate([sequences[k] for k in order]), lengths[order]
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(joined)) - np.repeat(begins, lengths)
    return order, joined[np.argsort(place, kind="stable")], alive


def _shares(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _neighbours(model: Hmm, seen: np.ndarray, alive: np.ndarray, rank: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the sequences of a text tell each other: chances of the states before each one, and of all that follows it.

    `nth` numbers the sequences of each text and `rank` gives their places in the order of
    `alive`, as for the results. What follows the last sequence of a text is all zero.
    """
    before, after = np.tile(model.start, (len(nth), 1)), np.zeros((len(nth), STATES))
    inner = np.append(nth[1:] > 0, False)  # another sequence of the same text follows
    several = np.sort(rank[inner | (nth > 0)])
    # For each state before a sequence, the chances of its tokens together with each state after it.
    through, end = np.tile(np.eye(STATES), (len(several), 1, 1)), 0
    for step, n in enumerate(alive.tolist()):
        m = int(np.searchsorted(several, n))
        if not m:
            break
        own = through[:m] * seen[end + several[:m], None]
        through[:m] = (own.reshape(-1, STATES) @ model.moves).reshape(own.shape)
        if step % STEPS == STEPS - 1:
            through[:m] /= through[:m].max(axis=(1, 2), keepdims=True)
        end += n
    place = np.searchsorted(several, rank)
    numbered = np.argsort(nth, kind="stable")
    rows = np.split(numbered, np.cumsum(np.bincount(nth))[:-1])
    for some in rows[1:]:
        before[rank[some]] = _shares(np.einsum("ns,nst->nt", before[rank[some - 1]], through[place[some - 1]]))
    for some in rows[:0:-1]:
        later = np.where(inner[some, None], after[rank[some]], 1.0)
        after[rank[some - 1]] = _shares(np.einsum("nst,nt->ns", through[place[some]], later))
    return before, after


def _expected(model: Hmm) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Expected counts of one task: rows for symbols, then at -1 - k moves from state k, then at -1 - STATES first states.

    Counts are those of whole texts, also where these are cut into sequences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emitted, moved, begun = np.zeros_like(model.emits), np.zeros_like(model.moves), np.zeros_like(model.start)
        for texts in _texts(batches):
            order, symbols, alive = _by_length([x[k : k + SEQUENCE] for x in texts for k in range(0, len(x), SEQUENCE)])
            nth, rank = np.concatenate([np.arange(-(-len(x) // SEQUENCE)) for x in texts]), np.argsort(order)
            ends = np.cumsum(alive)
            seen, ahead = model.emits[symbols], np.empty((len(symbols), STATES))
            before, after = _neighbours(model, seen, alive, rank, nth)
            prior = before
            for n, end in zip(alive, ends, strict=True):
                ahead[end - n : end] = own = _shares(prior[:n] * seen[end - n : end])
                prior = own @ model.moves
            # By state of the token at hand: the chance of all that follows. `after` has it by state of the next token.
            behind = np.where(after.any(axis=1, keepdims=True), after @ model.moves.T, 1.0)
            for n, end in zip(alive[::-1], ends[::-1], strict=True):
                state = ahead[end - n : end] * behind[:n]
                total = state.sum(axis=1, keepdims=True)
                moved += (ahead[end - n : end] / total).T @ after[:n]
                ahead[end - n : end] = state / total
                after[:n] = _shares(seen[end - n : end] * behind[:n])
                behind[:n] = after[:n] @ model.moves.T
            begun += ahead[rank[nth == 0]].sum(axis=0)
            for k in range(STATES):
                emitted[:, k] += np.bincount(symbols, weights=ahead[:, k], minlength=len(emitted))
        some = np.flatnonzero(emitted.sum(axis=1))
        keys = np.concatenate((some, -1 - np.arange(STATES), [-1 - STATES])).astype(np.int32)
        values = np.vstack((emitted[some], moved * model.moves, begun))
        yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(values[:, k].copy()) for k in range(STATES))], ["key", *(f"s{k}" for k in range(STATES))])

    return run


def _model(emitted: np.ndarray, moved: np.ndarray, begun: np.ndarray) -> Hmm:
    """Relative frequencies; every symbol keeps a little of its overall frequency in every state."""
    overall = emitted.sum(axis=1) + SMOOTHING
    emitted = emitted + overall[:, None] / overall.sum() * 100
    moved, begun = moved + 1 / STATES, begun + 1 / STATES
    return Hmm(begun / begun.sum(), moved / moved.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))


def _seeded(texts: list[np.ndarray], symbols: int) -> Hmm:
    """States that begin as clusters of the seed texts by their words."""
    counts = np.stack([np.bincount(x, minlength=symbols) for x in texts] or [np.zeros(symbols)]).astype(np.float64)
    x = np.sqrt(counts) / np.maximum(np.sqrt(counts.sum(axis=1, keepdims=True)), 1e-12)
    centres = x[np.argmax(counts.sum(axis=1))][None]
    while len(centres) < STATES:
        centres = np.vstack((centres, x[(x @ centres.T).max(axis=1).argmin()]))
    for _ in range(5):
        near = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[near == k].sum(axis=0) if (near == k).any() else centres[k] for k in range(STATES)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    emitted = np.stack([counts[near == k].sum(axis=0) for k in range(STATES)], axis=1)
    return _model(emitted, 100 * np.eye(STATES), np.bincount(near, minlength=STATES).astype(np.float64))


def train(encoded: DataFrame, symbols: int, texts: int) -> Hmm:
    """Baum-Welch over all encoded texts that aren't held out; `texts` is their number."""
    known = encoded.where("not held_out").select("id", "symbols")
    seeds = first_by_hash(known, "id", SEED_TEXTS, texts).collect()
    model = _seeded([np.frombuffer(r["symbols"], dtype=np.uint16) for r in seeds], symbols)
    names = [f"s{k}" for k in range(STATES)]
    for _ in range(PASSES):
        found = known.select("symbols").mapInArrow(_expected(model), "key int, " + ", ".join(f"{x} double" for x in names))
        table = found.groupBy("key").agg(*(F.sum(x).alias(x) for x in names)).toArrow()
        values = np.zeros((symbols + STATES + 1, STATES))
        values[table["key"].to_numpy()] = np.stack([table[x].to_numpy() for x in names], axis=1)
        model = _model(values[:symbols], values[: -1 - STATES - 1 : -1][:STATES], values[-1 - STATES])
    return model


def _scored(model: Hmm) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The log10 likelihood of each text's symbols, by the scaled forward recursion."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(x.as_py(), dtype=np.uint16) for x in batch["symbols"]]
            if not texts:
                continue
            order, symbols, alive = _by_length(texts)
            logs, prior, end = np.zeros(len(texts)), np.broadcast_to(model.start, (len(texts), STATES)), 0
            for n in alive.tolist():
                own = prior[:n] * model.emits[symbols[end : end + n]]
                total = own.sum(axis=1)
                logs[:n] += np.log10(total)
                prior, end = (own / total[:, None]) @ model.moves, end + n
            score = np.empty(len(texts))
            score[order] = logs
            lengths = pa.array([len(x) for x in texts], pa.int64())
            kept = ["id", "held_out", "log_counts"]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), lengths, pa.array(score)], [*kept, "n_tokens", "hmm_score"])

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of whole texts under a hidden Markov model and a unigram model, both learned from texts not held out.

    Tokens are words with A-Z in lower case, and one end a text. Returns a row (id_col, held_out,
    n_tokens, n_known, train_tokens, base_score, score) for every row. A null text is empty and
    has its end only. A word never seen in training counts as the one unknown word. Rows that
    share an id need the same text. Without training texts both scores rest on smoothing alone.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    known = texts.where("not held_out")
    counts = known.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total, ends = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first(), known.count()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    encoded = (
        texts.select("id", "held_out", "text")
        .mapInArrow(_encoded(words, n), "id long, held_out boolean, symbols binary, rare array<long>, log_counts double")
        .checkpoint()
    )
    model = train(encoded, len(words) + 2, ends)
    scored = encoded.select("id", "held_out", "symbols", "log_counts").mapInArrow(_scored(model), "id long, held_out boolean, log_counts double, n_tokens long, hmm_score double")
    count = F.coalesce("n", F.lit(0))
    rare = (
        encoded.dropDuplicates(["id"]).select("id", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("id")
        .agg(F.sum(F.log10(count + SMOOTHING)).alias("rare_logs"), F.count("*").alias("n_rare"), F.count("n").alias("n_rare_known"))
    )
    tokens, kinds = total["n"] + ends, total["words"] + bool(ends)
    everything = float(np.log10(tokens + SMOOTHING * (kinds + 1)))
    others = float(np.log10(total["n"] - int(n.sum()) + SMOOTHING * (total["words"] - len(n) + 1)))
    end = float(np.log10(ends + SMOOTHING))
    logs, n_rare = F.coalesce("rare_logs", F.lit(0.0)), F.coalesce("n_rare", F.lit(0))
    return scored.join(rare, "id", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - n_rare + F.coalesce("n_rare_known", F.lit(0)) - (0 if ends else 1)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + logs + end - F.col("n_tokens") * everything).alias("base_score"),
        (F.col("hmm_score") + logs - n_rare * others).alias("score"),
    )
