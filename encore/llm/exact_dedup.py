"""Exact deduplication against a lasting index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. A new batch of documents is
reduced to one row per digest, anti-joined with the index and appended to it. The index side of
those joins is read in place, without a shuffle, so a batch costs its own size and one read of the
digests. Every text that the index has seen keeps the document that brought it first; within a
batch that is the one with the largest doc_id.

Defined results: a null text counts as empty, and texts are equal when all their bytes are. Rows
that repeat both doc_id and text are one document. An empty batch leaves the index as it is. Running
a batch again changes nothing, since a document that the index names stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import read_table, stored
from encore.session import work_area

# Buckets of a new index. An index of 10 billion digests then has buckets of about 400 MB.
BUCKETS = 64


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, as 32 bytes."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def create_index(spark: SparkSession, table: str, path: str, buckets: int = BUCKETS) -> str:
    """An empty index, stored at `path` and registered as `table`; an existing one is left alone."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return table


def match_index(docs: DataFrame, index: str, buckets: int = BUCKETS) -> DataFrame:
    """Add the new texts of `docs` to the index and tell for every row which document stays.

    Returns doc_id, keep_id, group_size (rows of `docs` with this text), kept and digest.
    """
    spark = docs.sparkSession
    digests = docs.select("doc_id", text_digest("text").alias("digest"))
    # One row per text, merged before the shuffle, so a text that fills a third of the batch is light.
    batch = stored(
        digests.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("group_size")),
        "exact_dedup",
    )
    new = batch.join(spark.table(index).hint("merge"), "digest", "left_anti")
    (
        new.select("digest", F.col("last_id").alias("keep_id"))
        .repartition(buckets, "digest")
        .write.mode("append")
        .format("parquet")
        .bucketBy(buckets, "digest")
        .sortBy("digest")
        .saveAsTable(index)
    )
    # Stored, so that both sides of the last join are shuffled for it: adaptive execution can then
    # split the partition of a text with very many rows.
    known = stored(batch.join(spark.table(index).hint("merge"), "digest").drop("last_id"), "exact_dedup")
    return digests.join(known, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def new_index(spark: SparkSession) -> str:
    """An empty index of its own for one run, in the shared work area."""
    return create_index(spark, f"text_digests_{uuid.uuid4().hex}", work_area(spark, "text_digests"))


def unique_documents(docs: DataFrame, index: str | None = None) -> DataFrame:
    """The rows of `docs` that stay, with all their columns."""
    found = match_index(docs, index or new_index(docs.sparkSession))
    keep = found.where("kept").select(F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep"))
    marked = docs.withColumn("_digest", text_digest("text"))
    same = (marked["_digest"] == keep["_digest"]) & marked["doc_id"].eqNullSafe(keep["_keep"])
    return marked.join(keep, same, "left_semi").dropDuplicates(["_digest", "doc_id"]).drop("_digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    found = match_index(read_table(spark, data_dir, "documents"), new_index(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


# One row per document: the largest doc_id among equal texts stays.
DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
