"""Document and call jobs: text, forms, tables, entities, phrases and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.operators import documents as docs_ops
from fraudlake.session import run_dir
from fraudlake.sources.sinks import write_named_files
from fraudlake.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_analyses")


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "call_results")


def document_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of each document."""
    return docs_ops.document_text(_docs(spark, root))


def form_fields(spark: SparkSession, root: str) -> DataFrame:
    """Key-value pairs of document forms in reading order."""
    return docs_ops.form_fields(_docs(spark, root))


def document_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables of each document as nested lists."""
    return docs_ops.document_tables(_docs(spark, root))


def id_document_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of each identity document analysis."""
    return docs_ops.id_document_summary(_docs(spark, root))


def validate_id_documents(spark: SparkSession, root: str) -> DataFrame:
    """Validity, issues and confidence of identity documents."""
    return docs_ops.validate_id_documents(_docs(spark, root))


def call_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """The transcript text of each call."""
    return docs_ops.call_transcripts(_calls(spark, root))


def text_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of each call transcript."""
    return docs_ops.text_sentiment(docs_ops.call_transcripts(_calls(spark, root)))


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """Document texts and non-NULL call transcripts as (source, source_id, text)."""
    d = document_text(spark, root).select(F.lit("document").alias("source"),
                                          F.col("doc_id").alias("source_id"), "text")
    c = (call_transcripts(spark, root).where(F.col("transcript").isNotNull())
         .select(F.lit("call").alias("source"), F.col("call_id").alias("source_id"),
                 F.col("transcript").alias("text")))
    return d.unionByName(c)


def text_entities(spark: SparkSession, root: str) -> DataFrame:
    """Card, e-mail, amount and date mentions in documents and calls."""
    return docs_ops.text_entities(corpus(spark, root))


def key_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Top five TF-IDF word pairs of each document and call."""
    return docs_ops.key_phrases(corpus(spark, root))


def _entity_lists(entities: DataFrame, source: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("position", F.struct(
        F.col("entity_type").alias("type"), F.col("mention").alias("mention")).alias("e"))))
    return (entities.where(F.col("source") == source).groupBy("source_id")
            .agg(F.transform(ordered, lambda x: x["e"]).alias("entities")))


def _phrase_lists(phrases: DataFrame, source: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("rank", "phrase")))
    return (phrases.where(F.col("source") == source).groupBy("source_id")
            .agg(F.transform(ordered, lambda x: x["phrase"]).alias("key_phrases")))


ENTITY_LIST_TYPE = "array<struct<type:string,mention:string>>"


def document_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One report record per document, also written as one JSON report per
    document."""
    out = out or run_dir(spark, "document_report")
    d = _docs(spark, root)
    texts = corpus(spark, root)
    ents = _entity_lists(docs_ops.text_entities(texts), "document")
    phrases = _phrase_lists(docs_ops.key_phrases(texts), "document")
    base = d.select(
        "doc_id", "doc_key",
        docs_ops.line_text(F.col("blocks")).alias("text"),
        docs_ops.form_pairs(F.col("blocks")).alias("forms"),
        F.coalesce(docs_ops.document_table_lists(F.col("blocks")),
                   F.array().cast("array<array<array<string>>>")).alias("tables"),
        "pages", "size_bytes", F.substring_index("doc_key", "/", -1).alias("report_name"))
    # Sizes guessed from compressed files are far too small: without the hints, these lists would pass through the driver.
    report = (base.join(ents.hint("merge"), base["doc_id"] == ents["source_id"], "left").drop("source_id")
              .join(phrases.hint("merge"), base["doc_id"] == phrases["source_id"], "left").drop("source_id")
              .select("doc_id", "doc_key", "text", "forms", "tables",
                      F.coalesce("entities", F.array().cast(ENTITY_LIST_TYPE)).alias("entities"),
                      F.coalesce("key_phrases", F.array().cast("array<string>")).alias("key_phrases"),
                      "pages", "size_bytes", "report_name"))
    return _write_reports(report, "doc_id", f"{out}/document_reports")


def _write_reports(report: DataFrame, key: str, path: str) -> DataFrame:
    """Store the records once and return them as stored; each also becomes a JSON
    file ``<report_name>.<key>.json``, so that equal names don't meet."""
    report.write.mode("overwrite").parquet(f"{path}_table")
    stored = report.sparkSession.read.parquet(f"{path}_table")
    name = F.concat_ws(".", "report_name", key, F.lit("json"))
    write_named_files(stored.select(name.alias("name"), F.to_json(F.struct("*")).alias("content")), path)
    return stored


def call_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One report record per call, also written as one JSON report per call."""
    out = out or run_dir(spark, "call_report")
    calls = _calls(spark, root)
    tr = docs_ops.call_transcripts(calls)
    texts = tr.where(F.col("transcript").isNotNull()).select(
        F.lit("call").alias("source"), F.col("call_id").alias("source_id"), F.col("transcript").alias("text"))
    ents = _entity_lists(docs_ops.text_entities(texts), "call")
    s = docs_ops.sentiment(F.col("transcript"))
    base = (calls.join(tr.hint("merge"), "call_id").select(
        "call_id", "call_key", "language_code", "duration_seconds", "transcript",
        F.when(F.col("transcript").isNotNull(), s).alias("s")))
    report = (base.join(ents.hint("merge"), base["call_id"] == ents["source_id"], "left").select(
        "call_id", "call_key", "language_code", "duration_seconds", "transcript",
        F.col("s.sentiment").alias("sentiment"), F.col("s.positive_score").alias("positive_score"),
        F.col("s.negative_score").alias("negative_score"),
        F.coalesce("entities", F.array().cast(ENTITY_LIST_TYPE)).alias("entities")))
    named = report.withColumn("report_name", F.substring_index("call_key", "/", -1))
    return _write_reports(named, "call_id", f"{out}/call_reports").select(report.columns)


def mask_card_data(spark: SparkSession, root: str) -> DataFrame:
    """Document and call texts with card numbers and e-mail addresses masked."""
    return docs_ops.mask_card_data(corpus(spark, root))


DOCUMENT_TEXT_SQL = """
SELECT doc_id, coalesce(array_to_string(list_transform(
         list_filter(blocks, lambda b: b.BlockType = 'LINE' AND b.Text IS NOT NULL), lambda b: b.Text), ' '), '') AS text
FROM doc_analyses
"""

ID_DOCUMENT_SUMMARY_SQL = """
SELECT doc_id, doc_key, CAST(len(blocks) AS INTEGER) AS block_count, CAST(coalesce(pages, 0) AS INTEGER) AS page_count,
       CAST(coalesce(len(faces), 0) AS INTEGER) AS face_count,
       coalesce(list_transform(faces, lambda f: f.Confidence), []) AS face_confidences, size_bytes
FROM doc_analyses WHERE doc_type = 'id_card'
"""

VALIDATE_ID_DOCUMENTS_SQL = """
WITH d AS (SELECT doc_id, pages, coalesce(len(blocks), 0) = 0 AS no_text, coalesce(len(faces), 0) = 0 AS no_face,
                  coalesce(list_sum(list_transform(faces, lambda f: coalesce(f.Confidence, 0.0))), 0.0)
                    / greatest(1, coalesce(len(faces), 0)) AS mean_face
           FROM doc_analyses WHERE doc_type = 'id_card')
SELECT doc_id, NOT no_text AND NOT no_face AS is_valid,
       list_filter([CASE WHEN no_text THEN 'No text detected' END, CASE WHEN no_face THEN 'No face detected' END],
                   lambda x: x IS NOT NULL) AS issues,
       (coalesce(pages, 0) + mean_face) / 2 AS confidence_score
FROM d
"""

CALL_TRANSCRIPTS_SQL = """
SELECT call_id, CASE WHEN json_valid(transcript_json)
                     THEN json_extract_string(transcript_json, '$.results.transcripts[0].transcript') END AS transcript
FROM call_results
"""
