"""Constraint rejects of the serving loads, cleaning and percentiles, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fraudlake.operators import cleaning
from fraudlake.operators.aggregates import approx_amount_quantiles
from tests.test_jobs import START

ANALYSES = ("analysis_id string, transaction_id string, risk_score double, analysis_timestamp timestamp, "
            "model_version string, features_used string")


def test_full_cleaning_keeps_every_distinct_row_and_the_generic_one_only_usable_rows(spark):
    columns = ("transaction_id string, timestamp string, amount string, merchant_id string, customer_id string, "
               "is_fraud string, source_file string, received_at timestamp")
    records = spark.createDataFrame([
        ("t1", "2024-01-01 10:00:00", "12.5", "m", "c", "1", "f", START), ("t1", "2024-01-01 10:00:00", "12.5", "m", "c", "1", "f", START),
        ("t2", "2024-01-01 10:00:00", "0", "m", None, None, "f", START), ("t3", "never", "x", "m", "c", "0", "f", START),
    ], columns)
    full = {r["transaction_id"]: r for r in cleaning.clean_full(records, START).collect()}
    assert {k: (r["amount"], r["is_fraud"]) for k, r in full.items()} == {"t1": (12.5, 1.0), "t2": (0.0, 0.0), "t3": (0.0, 0.0)}
    assert full["t3"]["ts"] is None
    generic = cleaning.clean_generic(records, START).collect()
    assert [(r["transaction_id"], r["amount"]) for r in generic] == [("t1", 12.5)]
