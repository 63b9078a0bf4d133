"""Exact deduplication against a digest index that grows with each load.

The index is a Spark table bucketed and sorted by the SHA-256 digest of the text. A load groups its
own rows by digest, drops the digests that the index has by a sort-merge anti-join, in which the
index is not shuffled, and appends the rest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.joins import with_facts


def deduplicate_load(docs: DataFrame, index: str, folder: str | None = None, buckets: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds a load of documents to the table `index`, and says which of them are new.

    The first load makes the table, in `folder` if one is given. Later ones must name the same
    number of buckets. Returns a row (id_col, keep_id, group_size, kept, digest) for every row:
    keep_id is the document whose text stays, group_size how many rows of its load have that text,
    digest the SHA-256 of the text's UTF-8 bytes. Of equal texts in one load the row with the
    largest id stays, one of them if several share it; texts of earlier loads stay before all
    later ones. A null text counts as empty. A row without an id only stays if no row with an id
    has its text. One load at a time may write to an index; a load that fails leaves it as it was.
    """
    spark, load = docs.sparkSession, uuid.uuid4().hex
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"), F.monotonically_increasing_id().alias("row")).checkpoint()
    last = F.max(F.struct("id", "row"))
    texts = rows.groupBy("digest").agg(last.alias("last"), F.count("*").alias("group_size"))
    new = texts.select("digest", F.col("last.id").alias("keep_id"), F.col("last.row").alias("keep_row"), "group_size", F.lit(load).alias("load"))
    if spark.catalog.tableExists(index):
        new = new.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    writer = new.repartition(buckets, "digest").write.bucketBy(buckets, "digest").sortBy("digest").mode("append")
    (writer.option("path", folder) if folder else writer).saveAsTable(index)
    kept = (F.col("load") == load) & (F.col("row") == F.col("keep_row"))
    return with_facts(rows, spark.table(index), ["digest"]).select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "digest")
