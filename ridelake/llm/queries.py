"""Each text operator applied with production settings to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.alignment import align_tokens
from ridelake.llm.digests import deduplicate_load
from ridelake.llm.hmm import score_texts
from ridelake.llm.language import fit_languages, identify_languages
from ridelake.llm.minhash import near_duplicates
from ridelake.llm.mixing import mix_sources
from ridelake.llm.packing import pack_documents
from ridelake.llm.pivots import near_vectors
from ridelake.llm.rules import fit_quality, statistics
from ridelake.llm.substrings import remove_repeats
from ridelake.llm.urls import Rule, filter_urls
from ridelake.session import new_work_folder

URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(parts: int) -> Column:
    """Whether a document is held out of training: one in `parts`, chosen by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=3, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document when sources weigh 1, 2 and 3 in turn."""
    mix = mix_sources(table(spark, folder, "documents"), weights=(1, 2, 3), most=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 4,096."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document without passages of 20 words or more that occur earlier."""
    done = remove_repeats(table(spark, folder, "documents"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", in_fold(5).alias("held_out"))
    model = fit_languages(docs.where("not held_out").select("text", "lang"))
    found = identify_languages(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be crawled."""
    return filter_urls(table(spark, folder, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under models learned from nine tenths of them."""
    return score_texts(table(spark, folder, "documents"), in_fold(10))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label whose cosine is 0.93 or more."""
    return near_vectors(table(spark, folder, "embeddings"), cosine=0.93)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    figures = statistics(F.col("text"))
    docs = table(spark, folder, "documents").select("doc_id", in_fold(5).alias("held_out"), *(c.alias(x) for x, c in figures.items()))
    docs = docs.checkpoint()
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    score = fit_quality(docs.where("not held_out").join(labels, "doc_id"), list(figures))
    return docs.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentence-piece model cover every document."""
    found = align_tokens(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, found by loading all of them into a new digest index."""
    place = new_work_folder(spark, "digests")
    found = deduplicate_load(table(spark, folder, "documents"), place.rsplit("/", 1)[1].replace("-", "_"), place)
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
