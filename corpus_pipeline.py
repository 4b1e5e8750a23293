"""Documents prepared for training, from raw texts to packed windows.

Each stage reads what the one before it kept, and all but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm import digest_index, language, packing, queries, secret_scan, simhash
from fraudlake.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the predicted one; texts without any
    letters have none and go.  Without labelled documents to learn from, the
    others keep the language they have."""
    trees = queries.learn_languages(docs)
    if trees is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = docs.select(F.struct(*docs.columns).alias("doc"), language.identify(docs, trees).alias("told"))
    kept = told.where(F.col("told.lang_pred") != language.UNKNOWN)
    return kept.select(*[F.col("told.lang_pred").alias(c) if c == "lang" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def _staying(docs: DataFrame, told: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text ``told`` marks as staying (``doc_id``,
    ``text_hash``, ``stays``); rows repeated in full stay once."""
    named = (told.groupBy("doc_id", "text_hash").agg(F.max("stays").alias("stays"), F.count(F.lit(1)).alias("rows"))
             .where("stays").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "rows"))

    def rows(part: DataFrame) -> DataFrame:
        return docs.join(part, docs["doc_id"].eqNullSafe(part["_id"]) & (F.xxhash64(docs["text"]) == part["_hash"]), "left_semi")

    again = rows(named.where("rows > 1"))
    again = again.withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash"]).select(*[again[c] for c in docs.columns])
    return rows(named.where("rows = 1")).unionByName(again)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of all with the same text but for white space."""
    index = digest_index.DigestIndex(spark, run_dir(spark, "digests"))
    told = digest_index.deduplicate(docs, index).withColumnRenamed("kept", "stays").checkpoint()
    index.drop()
    return _staying(docs, told)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return _staying(docs, simhash.near_duplicates(docs, shingle=3, distance=3))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark and keep the documents."""
    masked = docs.withColumn("text", secret_scan.redacted(docs, queries.learn_secrets(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training windows."""
    return queries.piece_checksums(packing.pack(docs, queries.tokenizer_file(queries.BYTE_RANKS)))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("secret masking", mask_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written
    to the shared folder before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
