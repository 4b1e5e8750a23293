"""Physical plans: filters and columns reach the scan, no Python in batch plans."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fraudlake.plans import analytics, current, documents, features
from fraudlake.sources import sinks
from fraudlake.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_pushes_filter_and_prunes_columns(spark, small):
    text = plan_text(analytics.fraud_by_merchant_category(spark, small))
    assert "GreaterThan(amount,0.0)" in text
    assert "ReadSchema: struct<amount:double,merchant_category:string,is_fraud:int>" in text


@pytest.mark.parametrize("query", [
    analytics.high_risk_cards, analytics.amount_distribution, features.rolling_amount_features,
    features.entity_risk_scores, features.device_network_features, current.dashboard_dataset,
    documents.form_fields, documents.document_tables, documents.text_entities, documents.key_phrases,
])
def test_no_python_in_batch_plans(spark, small, query):
    text = plan_text(query(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_partition_pruning_on_written_dates(spark, small):
    out = tempfile.mkdtemp(prefix="fraudlake-plan-")
    tx = read_table(spark, small, "card_txns").withColumn("txn_date", F.to_date(F.lit("2024-01-01")))
    sinks.write_partitioned(tx.limit(100), os.path.join(out, "t"), ["txn_date"])
    back = spark.read.parquet(os.path.join(out, "t")).where(F.col("txn_date") == F.lit("2024-01-01").cast("date"))
    assert "PartitionFilters: [isnotnull(txn_date" in plan_text(back)
