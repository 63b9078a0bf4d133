"""The corpus pipeline over small made-up tables."""

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns whose names the operators use themselves.
FURTHER = ("copy", "copies", "n_words", "n_removed", "lang_pred", "lang_rejected", "others", "shared", "row", "id", "col", "size")


def _texts(n, seed=7):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(200)]
    return [" ".join(draw.choices(words, k=30)) for _ in range(n)]


def _written(spark, folder, rows, further=()):
    schema = ", ".join([COLUMNS, *(f"{x} string" for x in further)])
    spark.createDataFrame([(*r, *further) for r in rows], schema).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_documents_without_an_id_are_kept_once(spark, tmp_path):
    texts = _texts(20)
    _written(spark, tmp_path, [(k if k < 10 else None, text, "en", "s", len(text)) for k, text in enumerate([*texts, texts[0], texts[-1]])])
    found = [r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()]
    assert len(found) == len(set(found)) == 20
    assert set(range(10)) <= set(found)


def test_repeated_rows_stay_once_and_other_columns_keep_their_values(spark, tmp_path):
    rows = [(k, text, "en", "s", len(text)) for k, text in enumerate(_texts(20))]
    docs = _written(spark, tmp_path, [*rows, rows[3], rows[3], (5, "another text with the same id " * 9, "en", "s", 1)], FURTHER)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == [*COLUMNS.replace(" long", "").replace(" string", "").split(", "), *FURTHER]
        assert all(r[x] == x for r in docs.collect() for x in FURTHER)
        assert docs.count() == (23 if name == "language" else 21)
        assert docs.select("doc_id").distinct().count() == docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_nulls_and_empty_tables(spark, tmp_path, name, stage):
    texts = _texts(6)
    rows = [*((k, text, "en", "s", len(text)) for k, text in enumerate(texts)), (6, None, None, None, None), (7, "", "en", None, 0), (8, texts[0] * 400, None, "t", None)]
    docs = _written(spark, tmp_path, rows)
    found = stage(spark, docs, str(tmp_path)).select("doc_id").distinct().collect()
    assert {0, 1, 2, 3, 4, 5} <= {r["doc_id"] for r in found}
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
