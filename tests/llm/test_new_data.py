"""Token alignment, the digest index and the manifest against plain Python over small made-up rows."""

import hashlib
import os
import random
import re
import uuid
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm.alignment import align_tokens, common_ends
from ridelake.llm.digests import deduplicate_load
from ridelake.llm.joins import with_facts
from ridelake.llm.manifest import folded_root, merkle_manifest, row_digest, siblings

SCHEMA = "doc_id long, text string, source string, id string, digest string, place string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _frame(spark, rows, parts=3):
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(parts)


# ---------------------------------------------------------------- token alignment

TEXTS = [
    "The naïve café can't re-open, it's 12,345 o'clock!", "plain words only", "plain words only", " two  spaces\tand\n\nlines ", "日本語と emoji 🙂🙂",
    "<|endoftext|> is plain text </s>", "ﬁ ligature ½", "a", " ", "", None, "x" * 5000, "wide" + " " * 3000 + "gap", "long text, " * 9000,
]


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_find_all_common_ends(work):
    draw = random.Random(work)
    for _ in range(50):
        a, b = (np.array(sorted(draw.sample(range(60), draw.randrange(40)))) for _ in range(2))
        i, j = common_ends(a, b, work)
        assert a[i].tolist() == b[j].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def _aligned(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found, pairs = [], Counter()
    for text in texts:
        spaced = f" {text or ''}"
        encoded = first.encode(spaced, add_special_tokens=False)
        b = second.encode(text or "")
        pieces = [second.id_to_piece(x) for x in b]
        parts = [bytes([int(x[3:5], 16)]) if re.fullmatch("<0x..>", x) else x.replace("▁", " ").encode() for x in pieces]
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in visible]
        byte_of = {chr(x): x for x in visible} | {chr(256 + k): x for k, x in enumerate(hidden)}
        a_parts = [bytes(byte_of[c] for c in t) for t in encoded.tokens]
        if not text or b"".join(parts) != spaced.encode():
            found.append(None)
            continue
        a_ends, b_ends = (dict(zip(accumulate(map(len, x)), ids, strict=True)) for x, ids in ((a_parts, encoded.ids), (parts, b)))
        common = sorted(a_ends.keys() & b_ends.keys())
        groups, low = [], 0
        for end in common:
            groups.append("|".join(",".join(str(k) for at, k in ends.items() if low < at <= end) for ends in (a_ends, b_ends)))
            low = end
        links = [(a_ends[x], b_ends[x]) for x in common]
        pairs.update(links)
        found.append((len(encoded.ids), len(b), links, ";".join(groups)))
    most = defaultdict(int)
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    return [
        (*x[:2], len(x[2]), len(x[2]), sum(pairs[p] == most[p[1]] for p in x[2]), sum(pairs[p] for p in x[2]), x[3]) if x else (0,) * 6 + ("",) for x in found
    ]


def test_tokens_are_grouped_where_both_tokenizers_end(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = _frame(spark, [(k, x, None) for k, x in enumerate(TEXTS)])
    found = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert [tuple(r)[1:] for r in sorted(found.collect())] == _aligned(TEXTS)
    assert align_tokens(docs.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


# ---------------------------------------------------------------- digest index


def test_copies_in_a_load_and_of_earlier_loads_are_dropped(spark, tmp_path):
    index = f"digests_{uuid.uuid4().hex}"
    first = [(1, "a", None), (5, "a", None), (3, "a", None), (4, "b", None), (6, "", None), (7, None, None), (None, "b", None), (None, "c", None), (8, "A", None), (9, "d" * 100_000, None)]
    found = deduplicate_load(_frame(spark, first), index, str(tmp_path / "index"), buckets=4)
    got = {(r["doc_id"], r["digest"].hex()): (r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()}
    want = {1: (5, 3, False), 5: (5, 3, True), 3: (5, 3, False), 4: (4, 2, True), 6: (7, 2, False), 7: (7, 2, True), 8: (8, 1, True), 9: (9, 1, True)}
    texts = {r[0]: r[1] or "" for r in first if r[0]}
    assert got == {(k, _sha(texts[k])): x for k, x in want.items()} | {(None, _sha("b")): (4, 2, False), (None, _sha("c")): (None, 1, True)}
    assert deduplicate_load(_frame(spark, []), index, str(tmp_path / "index"), buckets=4).count() == 0
    later = deduplicate_load(_frame(spark, [(20, "a", None), (21, "new", None), (21, "new", None)]), index, str(tmp_path / "index"), buckets=4).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["kept"]) for r in later) == [(20, 5, False), (21, 21, False), (21, 21, True)]
    assert spark.table(index).count() == 7
    plan = spark.table(index).join(found.select("digest").hint("merge"), "digest")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Bucketed: true") >= 1


def test_common_and_rare_keys_meet_their_facts(spark):
    rows = spark.createDataFrame([(k % 7 if k % 3 else 100, k) for k in range(300)], "key int, n int")
    facts = spark.createDataFrame([(k, str(k)) for k in [*range(7), 100, 200]], "key int, name string")
    assert sorted((r["n"], r["name"]) for r in with_facts(rows, facts, ["key"]).collect()) == [(k, str(k % 7 if k % 3 else 100)) for k in range(300)]


# ---------------------------------------------------------------- manifest


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _climbed(nodes):
    """The top of a tree, and each node's siblings as (before, after) per level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            low = place - place % 16
            paths[leaf].append(("".join(nodes[low:place]), "".join(nodes[place + 1 : low + 16])))
            at[leaf] = place // 16
        nodes = [_sha("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def _manifest(rows):
    sources = defaultdict(list)
    for doc_id, text, source in rows:
        sources[source].append((doc_id, _sha("".join(map(_field, (doc_id, source, text))))))
    order = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for source, own in sources.items():
        own.sort(key=lambda x: (x[0] is not None, x))
        trees[source] = _climbed([x[1] for x in own])
    root, upper = _climbed([trees[x][0] for x in order])
    return sorted(
        (leaf, trees[source][0], root, _sha("".join(a + b for a, b in path + upper[order.index(source)])))
        for source in order
        for (_, leaf), path in zip(sources[source], trees[source][1], strict=True)
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1, "": 16, "ä": 33, "Z": 2}, {"hot": 1100, **{f"s{k}": 1 for k in range(20)}}])
def test_every_row_has_its_proof(spark, sizes):
    draw = random.Random(3)
    ids = draw.sample(range(10**6), sum(sizes.values()))
    rows = [(ids.pop(), draw.choice(["", None, "text é", "Text"]), source) for source, n in sizes.items() for _ in range(n)]
    docs = _frame(spark, rows)
    found = merkle_manifest(docs, row_digest(F.col("doc_id"), F.col("source"), F.col("text")), changed=row_digest(F.lit("other")))
    found = found.withColumns({"proof": F.sha2(siblings(F.col("path")), 256), "folded": folded_root(F.col("leaf"), F.col("path")), "wrong": folded_root(F.col("changed"), F.col("path"))})
    got = found.collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got) == _manifest(rows)
    assert all(r["folded"] == r["root"] != r["wrong"] for r in got)


def test_odd_rows_have_places_in_the_manifest(spark):
    rows = [(None, "a", None), (None, "b", None), (7, "same", "s"), (7, "same", "s"), (7, "other", "s")]
    digest = row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    roots = {r["root"] for parts in (1, 4) for r in merkle_manifest(_frame(spark, rows, parts), digest).collect()}
    assert len(roots) == 1
    assert merkle_manifest(_frame(spark, []), digest).count() == 0
