"""Text operators against plain Python over small made-up rows, with nulls, empty texts, ties and copies among them."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import hmm
from ridelake.llm.components import connected_components
from ridelake.llm.language import fit_languages, identify_languages
from ridelake.llm.minhash import near_duplicates
from ridelake.llm.mixing import mix_sources
from ridelake.llm.packing import fillings_for, pack_documents
from ridelake.llm.pivots import near_vectors
from ridelake.llm.rules import fit_quality, statistics
from ridelake.llm.spotsigs import fingerprint, likeness, signatures
from ridelake.llm.substrings import remove_repeats
from ridelake.llm.urls import Rule, filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _texts(n=60, seed=1):
    """Invented words; copies with a few changes; odd rows at the end."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(n)]
    for _ in range(n // 2):
        copy = draw.choice(texts).split()
        copy[draw.randrange(len(copy))] = "changed"
        texts.append("\n ".join(copy))
    passage = " ".join(draw.choices(words, k=30))
    texts += [f"x {passage} y", f"{passage} {passage}", passage.upper(), "same " * 50, "same " * 50, "", None, " \t\n", "é", "!!"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", f"s{k % 3}" if k % 7 else None, "clash") for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def _components(ids, linked):
    smallest = {k: k for k in ids}
    for _ in ids:
        for a, b in linked:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7), (101, 100)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {101: 100}


def test_near_duplicates(docs, empty):
    found = _by_id(near_duplicates(docs, width=3, percent=85))
    sets = {}
    for k, text in enumerate(_texts()):
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = _components(sets, linked)
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in found.items()} == {k: (len(sets[k]), want[k], want[k] == k) for k in sets}
    assert near_duplicates(empty).count() == 0


def test_repeated_passages(docs, empty):
    found, seen = _by_id(remove_repeats(docs)), set()
    assert set(found[0].asDict()) == {*docs.columns, "n_removed"}
    for k, text in enumerate(_texts()):
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        assert (found[k]["n_words"], found[k]["n_removed"]) == (len(words), sum(gone))
        assert (found[k]["text"] or "").split() == [w for w, x in zip(words, gone, strict=True) if not x]
        assert sum(gone) or found[k]["text"] == text
    assert remove_repeats(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    rows = mix_sources(docs, weights=(1, 5), most=3).collect()
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5), weights=(1, 5), most=3).collect())
    taken, total = Counter(), sum(r["size"] for r in rows)
    for r in rows:
        taken[r["source"]] += r["copies"] * r["size"]
        assert 0 <= r["copies"] <= 3
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[k] - x) <= 0.05 * x + 3 for k, x in targets.items())
    assert mix_sources(empty).count() == 0


def test_mix_passes_over_a_document_too_large_for_the_rest(spark):
    sizes = [5000] + [10] * 500
    rows = [(k, "w " * n, "a") for k, n in enumerate(sizes)] + [(k, "w " * 100, "b") for k in range(1000, 1100)]
    for seed in range(3):
        found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 3), seed=seed).where("source = 'a'").collect()
        assert found[0]["target"] == pytest.approx(5000)
        assert sum(r["copies"] * r["size"] for r in found) == 5000


def test_mix_prefers_documents_by_their_odds(spark):
    """Of equally long documents, those with nine times the odds are taken more often; odd preferences count as the least."""
    liked = [1.0, 9.0, None, float("nan"), -1.0]
    rows = [(k, "w " * 10, "a", liked[k % 5]) for k in range(2000)] + [(k, "w " * 10, "b", 1.0) for k in range(2000, 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    taken = Counter(r["doc_id"] % 5 for r in mix_sources(docs, weights=(1, 3), preference=F.col("liked")).where("source = 'a' and copies > 0").collect())
    assert sum(taken.values()) == 1000
    assert taken[0] > 390 and taken[1] > 390
    plain = spark.createDataFrame([r for r in rows if r[0] % 5 < 2], docs.schema)
    taken = Counter(r["doc_id"] % 5 for r in mix_sources(plain, weights=(1, 3), preference=F.col("liked")).where("source = 'a' and copies > 0").collect())
    assert sum(taken.values()) == 400 and taken[1] > 2 * taken[0] > 0


def test_fillings_reach_the_least_number_of_sequences():
    assert sum(times for times, _ in fillings_for({6: 2, 4: 2, 5: 2, 3: 2, 2: 1}, 10)) == 4
    assert fillings_for({}, 10) == []


def test_small_packings_are_the_best_there_are():
    draw = random.Random(11)
    for _ in range(150):
        size = draw.randint(8, 40)
        pieces = [draw.randint(1 + size // 8, size) for _ in range(draw.randint(1, 9))]
        best = {0: (0, 0)}  # for each set of pieces: sequences begun, and places taken in the last one
        for chosen in range(1, 1 << len(pieces)):
            ways = []
            for k, x in enumerate(pieces):
                if chosen >> k & 1:
                    used, end = best[chosen ^ 1 << k]
                    ways.append((used, end + x) if used and end + x <= size else (used + 1, x))
            best[chosen] = min(ways)
        found = fillings_for(Counter(pieces), size)
        held = Counter()
        for times, filling in found:
            assert sum(x * n for x, n in filling.items()) <= size
            held.update({x: n * times for x, n in filling.items()})
        assert held == Counter(pieces)
        assert sum(times for times, _ in found) == best[(1 << len(pieces)) - 1][0]


def test_packing_is_a_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(docs, path, size=32, with_ids=True).collect()
    model, texts = Tokenizer.from_file(path), _texts()
    pieces, places = {}, {}
    for r in rows:
        own = np.frombuffer(r["ids"], dtype="<u4")
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(own) == r["length"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], own.tolist()))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for k, text in enumerate(texts):
        assert sum((x for _, x in sorted(pieces[k])), []) == [*model.encode(text or "", add_special_tokens=False).ids, 1]
    for spans in places.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(spans))]
        assert [offset for offset, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 32
    assert pack_documents(empty, path).count() == 0


def test_languages(spark, empty):
    draw = random.Random(3)
    kinds = {"aa": "the of and with water stone", "bb": "über straße nicht jetzt zwölf"}
    rows = [(k, " ".join(draw.choices(kinds[lang].split(), k=12)), lang) for k, lang in enumerate(["aa", "bb"] * 30)]
    known = spark.createDataFrame([*rows, (90, None, "aa"), (91, "water", None)], "doc_id long, text string, lang string")
    model = fit_languages(known)
    asked = spark.createDataFrame([(1, "stone and water"), (2, "nicht über zwölf"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["lang_rejected"]) for r in identify_languages(asked, model).collect()}
    assert found == {1: ("aa", False), 2: ("bb", False), 3: ("und", True), 4: ("und", True), 5: ("und", True)}
    assert {r["lang_pred"] for r in identify_languages(asked, fit_languages(empty)).collect()} == {"und"}


def test_a_language_of_many_copies_is_learned_from_its_other_texts(spark):
    draw = random.Random(8)
    rows = [("the of and with", "aa")] * 100 + [(" ".join(draw.choices(["über", "jetzt", "nicht", "zwölf"], k=9)), "bb") for _ in range(50)]
    known = spark.createDataFrame(rows, "text string, lang string")
    copies = spark.range(400_000).select(F.lit("straße").alias("text"), F.lit("bb").alias("lang"))
    assert set(fit_languages(known.union(copies)).languages) == {"aa", "bb"}


def test_texts_of_a_language_not_learned_are_rejected(spark):
    """Invented words of three languages, the third from syllables that the others have too."""
    draw = random.Random(9)
    common = ["re", "an", "ti", "es"]
    syllables = {"aa": ["tho", "ing", "wh", "ly", "ed"], "bb": ["sch", "ung", "ei", "ge", "zu"], "cc": ["ing", "ly", "ei", "ge", "um"]}
    words = {lang: ["".join(draw.choices(own + common, k=draw.randint(1, 4))) for _ in range(400)] for lang, own in syllables.items()}
    text = lambda lang, n: " ".join(draw.choices(words[lang], k=n))
    known = spark.createDataFrame([(text(lang, draw.randint(5, 300)), lang) for lang in ("aa", "bb") for _ in range(200)], "text string, lang string")
    asked = [(lang, n, text(lang, n)) for lang in words for n in (4, 200) for _ in range(50)]
    found = identify_languages(spark.createDataFrame(asked, "lang string, n int, text string"), fit_languages(known)).collect()
    rejected = Counter((r["lang"], r["n"]) for r in found if r["lang_rejected"])
    assert rejected["cc", 200] >= 48
    assert all(rejected[lang, n] <= 2 for lang in ("aa", "bb") for n in (4, 200))


def test_near_vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 8))
    vectors = np.concatenate((base, base[:20] + draw.normal(scale=0.1, size=(20, 8)), base[:3]))
    rows = [(k, x.tolist(), k % 2) for k, x in enumerate(vectors)]
    odd = [(90, None, 0), (91, [0.0] * 8, 0), (92, [float("nan")] * 8, 0), (93, base[0].tolist(), None), (94, [], 0), (95, [1.0, None], 0)]
    found = _by_id(near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")), "vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = [(a, b) for a, b in itertools.combinations(range(len(unit)), 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    counts, want = Counter(itertools.chain(*linked)), _components(range(len(unit)), linked)
    assert sum(found[k]["n_links"] for k in want) >= 0.9 * sum(counts.values())
    assert all(found[k]["n_links"] <= counts[k] for k in want)
    assert all((found[k]["n_links"], found[k]["component_id"], found[k]["kept"]) == (0, k, True) for k, *_ in odd)


def test_forward_recursion_is_the_sum_over_all_paths():
    draw = np.random.default_rng(5)
    shares = lambda *shape: (x := draw.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = hmm.Hmm(shares(hmm.STATES), shares(hmm.STATES, hmm.STATES), shares(hmm.STATES, 5).T)
    symbols = [np.array([0, 3, 4], dtype=np.uint16), np.array([4], dtype=np.uint16)]
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "held_out": [False, True], "log_counts": [0.0, 0.0], "symbols": [x.tobytes() for x in symbols]})
    (scored,) = hmm._scored(model)(iter([batch]))
    for got, own in zip(scored["hmm_score"].to_pylist(), symbols, strict=True):
        total = 0.0
        for path in itertools.product(range(hmm.STATES), repeat=len(own)):
            chance = model.start[path[0]]
            for k, (state, symbol) in enumerate(zip(path, own, strict=True)):
                chance *= model.emits[symbol, state] * (model.moves[path[k - 1], state] if k else 1)
            total += chance
        assert got == pytest.approx(np.log10(total))


def test_training_counts_are_those_of_whole_texts(monkeypatch):
    """Texts cut into short sequences give the expected counts that a sum over all paths of the whole text gives."""
    import pyarrow as pa

    draw = np.random.default_rng(7)
    monkeypatch.setattr(hmm, "STATES", 2)
    monkeypatch.setattr(hmm, "SEQUENCE", 3)
    shares = lambda *shape: (x := draw.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = hmm.Hmm(shares(2), shares(2, 2), shares(2, 4).T)
    texts = [draw.integers(0, 4, n).astype(np.uint16) for n in (1, 3, 4, 6, 11, 8, 2)]
    want = np.zeros((4 + 2 + 1, 2))
    for own in texts:
        counts, total = np.zeros_like(want), 0.0
        for path in itertools.product(range(2), repeat=len(own)):
            chance = model.start[path[0]] * np.prod([model.moves[a, b] for a, b in itertools.pairwise(path)])
            chance *= np.prod([model.emits[x, state] for x, state in zip(own, path, strict=True)])
            total += chance
            counts[-3, path[0]] += chance
            for x, state in zip(own, path, strict=True):
                counts[x, state] += chance
            for a, b in itertools.pairwise(path):
                counts[-1 - a, b] += chance
        want += counts / total
    (found,) = hmm._expected(model)(iter([pa.RecordBatch.from_pydict({"symbols": [x.tobytes() for x in texts]})]))
    got = np.zeros_like(want)
    got[found["key"].to_numpy()] = np.stack([found["s0"].to_numpy(), found["s1"].to_numpy()], axis=1)
    assert got == pytest.approx(want)


def test_language_model_scores(docs, empty):
    found = _by_id(hmm.score_texts(docs, F.col("doc_id") % 10 == 0))
    tokens = {k: [*(text or "").lower().split(), None] for k, text in enumerate(_texts())}
    counts = Counter(x for k, own in tokens.items() if k % 10 for x in own)
    total = sum(counts.values())
    for k, own in tokens.items():
        want = sum(np.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in own)
        assert found[k]["base_score"] == pytest.approx(want) and found[k]["score"] < 0
        assert (found[k]["n_tokens"], found[k]["n_known"]) == (len(own), sum(counts[x] > 0 for x in own))
    assert hmm.score_texts(empty, F.lit(False)).count() == 0


def test_quality_rules(spark, empty):
    draw = random.Random(6)
    words = [x for x in " ".join(t or "" for t in _texts()).split() if x.isalpha()]
    good = [" ".join(draw.choices(words, k=40)) for _ in range(60)]
    rows = [(x, 1) for x in good] + [(x.replace(" ", "!! ").upper(), 0) for x in good] + [(None, None), ("", 1)]
    figures = statistics(F.col("text"))
    data = spark.createDataFrame(rows, "text string, label int").select("label", *(c.alias(x) for x, c in figures.items()))
    scored = data.withColumn("score", fit_quality(data, list(figures))).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert sum((r["score"] >= 0.5) == r["label"] for r in scored[:120]) >= 115
    assert data.withColumn("score", fit_quality(data.limit(0), list(figures))).first()["score"] == 0.5


def test_fingerprints(spark):
    texts = ["the old mill is by the river", "the old mill is by a river", "gone fishing", "|| --", "", None]
    rows = spark.createDataFrame([(x,) for x in texts], "text string").select(signatures(F.col("text")).alias("own")).select("own", fingerprint(F.col("own")).alias("print"))
    found = [r["print"] for r in rows.collect()]
    assert len(set(found[:5])) == 5 and found[4] == found[5] == ""
    pairs = rows.alias("a").join(rows.alias("b"), F.lit(True)).select(likeness(F.col("a.own"), F.col("b.own")).alias("x")).collect()
    assert all(0 <= r["x"] <= 1 for r in pairs) and 0 < pairs[1]["x"] < 1 == pairs[0]["x"]


def test_url_rules(spark):
    rules = [Rule("org", "/", "allow"), Rule("a-b.org", "/x/1", "block"), Rule("org", "/x", "block")]
    urls = {"http://A-B.org/x/12?q": "a-b.org/x/1", "s://c.org/x": "org/x", "s://c.org": None, "s://xa-b.org/y#/x": "org/", "c.org/x": None, None: None, "": None}
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(urls)], "page_id long, url string")
    found = _by_id(filter_urls(pages, rules), "page_id")
    assert [found[k]["rule"] for k in range(len(urls))] == list(urls.values())
    assert [found[k]["verdict"] for k in range(3)] == ["block", "block", "allow"]
    assert {r["verdict"] for r in filter_urls(pages, []).collect()} == {"allow"}
