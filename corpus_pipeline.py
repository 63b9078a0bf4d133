"""From raw documents to training sequences, in stages that each read what the one before wrote."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.language import fit_languages, identify_languages
from ridelake.llm.minhash import near_duplicates
from ridelake.llm.mixing import mix_sources
from ridelake.llm.packing import pack_documents
from ridelake.llm.queries import tokenizer_path
from ridelake.llm.substrings import remove_repeats

#: Documents without an id of their own are numbered from here on, far above ids that count from 0.
FIRST_NUMBER = 1 << 62


def _rows(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on, and the whole of the others in one, where no name clashes."""
    return docs.select(*used, F.struct(*(docs[x] for x in docs.columns if x not in used)).alias("others"))


def _columns(rows: DataFrame, names: list[str], **used: str | Column) -> DataFrame:
    """The documents' columns again."""
    return rows.select(*((F.col(used[x]) if isinstance(used[x], str) else used[x]).alias(x) if x in used else rows["others"][x].alias(x) for x in names))


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """A document without an id, or with one that others have too, gets a number of its own: later stages tell documents apart by their ids."""
    number = F.monotonically_increasing_id() + F.lit(FIRST_NUMBER)
    shared = docs.groupBy(F.col("doc_id").alias("shared")).count().where("shared is not null and count > 1").select("shared")
    if shared.isEmpty():  # without repeats, no text has to be shuffled
        return docs.withColumn("doc_id", F.coalesce("doc_id", number))
    found = docs.join(shared, docs["doc_id"] == shared["shared"], "left")
    own = F.when(shared["shared"].isNull(), docs["doc_id"])
    return found.select(*(F.coalesce(own, number).alias(x) if x == "doc_id" else docs[x] for x in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, labelled with it where they had no label; those without letters or unlike any language go."""
    found = identify_languages(_rows(_with_own_ids(docs), "doc_id", "text", "lang"), fit_languages(docs)).where("not lang_rejected")
    return _columns(found, docs.columns, doc_id="doc_id", text="text", lang=F.coalesce("lang", "lang_pred"))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: 80 % of five-word shingles in common."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that occur earlier; those with nothing left go."""
    done = remove_repeats(_rows(docs, "doc_id", "text"), length=50).where("n_removed = 0 or n_removed < n_words")
    return _columns(done, docs.columns, doc_id="doc_id", text="text", n_chars=F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", F.explode(F.expr("sequence(1, cast(copies as int))")))
    return docs.join(copies, "doc_id").select(*(docs[x] for x in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document with their places in the training sequences."""
    return pack_documents(docs, tokenizer_path(), with_ids=True, cached_words=1 << 17)


STAGES = [
    ("language", known_language),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written below spark.checkpoint.dir for the next."""
    docs, base = spark.read.parquet(f"{folder}/documents.parquet"), f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
