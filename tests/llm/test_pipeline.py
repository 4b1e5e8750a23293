"""The corpus pipeline on the smallest tables and on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

from fraudlake.llm import queries


def test_stages_keep_the_columns_and_pack_what_is_left(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, left = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, tiny).checkpoint()
        assert left.columns == columns
    packed = corpus_pipeline.run(spark, tiny)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in left.select("doc_id").collect()}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, tiny, stage):
    rows = [(1, None, None, None, None), (2, "", "en", None, 0), (3, "one two three", None, "s", 13)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert stage(spark, docs, tiny).count() <= 3
    assert stage(spark, docs.limit(0), tiny).count() == 0


def test_documents_without_language_labels_stay(spark, tiny):
    rows = [(1, None, None), (2, "12 !", None), (3, "one two three", None), (4, "quatre", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in corpus_pipeline.identify_language(spark, docs, tiny).collect()) == rows[2:]


@pytest.mark.parametrize("query", [queries.nearest_embeddings, queries.dialogue_perspectives, queries.document_languages, queries.document_secrets,
                                   queries.page_archives, queries.target_likeness, queries.exact_copies, queries.near_copies,
                                   queries.piece_segmentations, queries.packed_documents])
def test_queries_take_odd_tables(spark, data_dir, query):
    assert query(spark, os.path.join(data_dir, "odd")).count() > 0
