"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, so a later batch
meets it in a sort-merge join for which only the batch is shuffled.  Each call
finds the batch's digests that the index lacks by an anti-join and appends
them; a text that the index knows is a copy for ever, but for the document that
it was first seen in.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its ASCII white space; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


class DigestIndex:
    """The digests stored at ``path``, a folder that all executors share.

    The folder may exist already: its rows are then part of the index.  Use the
    same number of ``buckets`` for its whole life."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT)
                      USING PARQUET CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
                      LOCATION '{path}'""")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def drop(self) -> None:
        """Take the table out of the catalog; the folder stays."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def append(self, fresh: DataFrame) -> None:
        """Write new digests, each bucket by one task."""
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        fresh.select("digest", "keep_id").repartition(self.buckets, bucket).write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every row of ``docs`` (``doc_id``, ``text``) whether it stays.

    Of equal new texts the row with the most code points stays, then that with
    the smallest ``doc_id``; of rows repeated in full, one.  A text that the index
    held before stays only in the document that the index names for it, so a
    batch that is taken again, in whole or after a failure, gives the same
    result.  Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of this text in
    this batch), ``kept``, ``digest``, and ``text_hash``, a hash of the text as it
    is that tells rows with one ``doc_id`` apart."""
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).alias("points"),
                       F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row")).checkpoint()
    best = F.max(F.struct("points", F.bitwise_not("doc_id").alias("not_id")))  # the smaller an id, the greater its complement
    groups = rows.groupBy("digest").agg(F.bitwise_not(best["not_id"]).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    fresh = groups.join(index.rows().hint("merge"), "digest", "left_anti").checkpoint()
    index.append(fresh)
    told = rows.join(groups.select("digest", "group_size").join(index.rows().hint("merge"), "digest"), "digest")
    named = told.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("digest")
    first = named.agg((-F.max(F.struct("points", (-F.col("row")).alias("minus_row")))["minus_row"]).alias("first_row"))
    return told.join(first, "digest", "left").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("first_row"), F.lit(False)).alias("kept"), "digest", "text_hash")
