"""Corpus jobs over stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm import (digest_index, language, lexical_search, lm_scores, packing, perspectives, quality, secret_scan,
                           segmentation, simhash, vector_search, warc)
from fraudlake.session import run_dir
from fraudlake.sources.tables import read_table

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """One of ``folds`` parts of the documents, by a checksum of the id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def held_out() -> Column:
    """Whether a document serves to test predictions of its language, not to learn from."""
    return fold(3) == 1


def unsigned_hex(code: Column) -> Column:
    return F.lower(F.lpad(F.hex(code), 16, "0"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by
    the inner product of their components in steps of 1/256.  Vectors that are
    null or hold null or non-finite components take no part."""
    table = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vectors = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    folder = run_dir(spark, "impact-index")
    vector_search.build_index(vectors).write.parquet(folder)
    return vector_search.top_k(spark.read.parquet(folder), vectors.where(F.col("vec_id") % 50 == 0), k=5)


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered from each speaker's point of view."""
    return perspectives.rotate_perspectives(read_table(spark, root, "conversations"))


def learn_languages(docs: DataFrame) -> language.ContextTrees | None:
    """Context trees from the labelled documents that are not held out."""
    return language.train(docs.where(~held_out()).select("text", "lang", F.col("doc_id").alias("key")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a third of them, chosen by a
    checksum of the id, is held out from training."""
    docs = read_table(spark, root, "documents")
    told = docs.select("doc_id", held_out().alias("held_out"), language.identify(docs, learn_languages(docs)).alias("told"))
    return told.select("doc_id", "held_out", "told.lang_pred", "told.score")


def learn_secrets(docs: DataFrame) -> secret_scan.Forest | None:
    """A forest trained on the findings in ``docs`` whose nature is evident."""
    return secret_scan.train(secret_scan.with_evident_labels(secret_scan.findings(docs)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate secret in the documents with the forest's verdict; the
    value itself is given as a digest only."""
    docs = read_table(spark, root, "documents")
    return secret_scan.scan(docs, learn_secrets(docs)).select(
        "doc_id", "start", "length", F.sha2("value", 256).alias("value_sha256"), "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages into web archives and list the records read back.  A
    record that can't be read has its ``problem`` and no page."""
    records = warc.read_archives(warc.write_archives(read_table(spark, root, "pages"), run_dir(spark, "archives")))

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    stated = F.regexp_extract("payload_digest", "^sha256:(.*)$", 1)
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(stated).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "problem")


def target_likeness(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Cross-entropy difference of every document between the documents
    labelled as good and all documents."""
    ranks, stored = tokenizer_file(BYTE_RANKS, folder), run_dir(spark, "token-ids")
    docs = lm_scores.with_ids(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("in_target")).distinct()
    # A merge join at every size: labels grow with the documents.
    docs.join(good.hint("merge"), "doc_id", "left").write.parquet(stored)
    marked = spark.read.parquet(stored)
    return lm_scores.cross_entropy_difference(marked, lm_scores.train(marked, ranks), ranks)


def exact_copies(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """For every document, the one that stays of all with the same text but
    for white space.  ``index`` is a folder of digests seen before; without it
    a new one is started."""
    known = digest_index.DigestIndex(spark, index or run_dir(spark, "digests"))
    told = digest_index.deduplicate(read_table(spark, root, "documents"), known).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
    if index is None:  # nothing reads this index again
        told = told.checkpoint()
        known.drop()
    return told


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, distance=3).select(
        "doc_id", unsigned_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def piece_segmentations(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The two best segmentations of every document with checksums of
    their ids and of the text these decode to."""
    rows = segmentation.encode(read_table(spark, root, "documents"), tokenizer_file(PIECES, folder), n=2)
    return rows.select("doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("pieces"),
                       F.crc32("ids").alias("ids_crc32"), F.crc32(F.col("decoded").cast("binary")).alias("text_crc32"))


def packed_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All documents packed into windows of 1024 tokens beside similar ones."""
    return piece_checksums(packing.pack(read_table(spark, root, "documents"), tokenizer_file(BYTE_RANKS, folder)))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    return lexical_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=50)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is good.  A fifth of them is held out
    from training, and 0.3 is enough to count as good."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    judged = docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality.score(docs, quality.train(docs, labels)).alias("score"))
    return judged.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
