"""Readers, sinks, merges and the serving load on small made-up rows written here."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fraudlake.plans import current as cur_plans
from fraudlake.sources import sinks, tables

UTC = dt.timezone.utc


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fraudlake-test-")


def test_typed_csv_checks_header_names(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as f:
        f.write("transaction_id,amount\nt1,1.5\n")
    ok = tables.read_csv_typed(spark, path, "transaction_id string, amount double").collect()
    assert ok[0]["amount"] == 1.5
    with pytest.raises(Exception):
        tables.read_csv_typed(spark, path, "amount string, transaction_id double").collect()


def test_json_records_and_binary_documents(spark, scratch):
    # Made-up landed JSON array and a made-up document file.
    with open(os.path.join(scratch, "records.json"), "w") as f:
        json.dump([{"transaction_id": "t1", "amount": "3"}, {"transaction_id": "t2", "amount": "x"}], f)
    recs = tables.read_json_records(spark, os.path.join(scratch, "records.json"),
                                    "transaction_id string, amount string").collect()
    assert [r["transaction_id"] for r in recs] == ["t1", "t2"]
    os.makedirs(os.path.join(scratch, "docs"))
    with open(os.path.join(scratch, "docs", "a.pdf"), "wb") as f:
        f.write(b"%PDF-1.4 test")
    docs = tables.read_binary_documents(spark, os.path.join(scratch, "docs")).collect()
    assert docs[0]["size_bytes"] == len(b"%PDF-1.4 test") and docs[0]["doc_key"].endswith("a.pdf")


def test_snapshot_rerun_replaces_only_its_date(spark, scratch):
    root = os.path.join(scratch, "snap")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    sinks.write_snapshot(a, root, "2024-01-01")
    sinks.write_snapshot(a, root, "2024-01-02")
    sinks.write_snapshot(spark.createDataFrame([(9,)], "x int"), root, "2024-01-01")
    got = {(str(r["run_date"]), r["x"]) for r in spark.read.parquet(root).collect()}
    assert got == {("2024-01-01", 9), ("2024-01-02", 1), ("2024-01-02", 2)}


def test_partitioned_rewrite_keeps_other_partitions(spark, scratch):
    root = os.path.join(scratch, "parts")
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    sinks.write_partitioned(df, root, ["k"])
    sinks.write_partitioned(spark.createDataFrame([("a", 10)], "k string, v int"), root, ["k"])
    got = {(r["k"], r["v"]) for r in spark.read.schema("v int, k string").parquet(root).collect()}
    assert got == {("a", 10), ("b", 2), (None, 3)}


def test_csv_export_round_trip(spark, scratch):
    # Made-up text with commas, quotes, line breaks, blanks, accents, empty and NULL values.
    rows = [("a,b", 'say "hi"', "x\ny", "  padded ", "José", "", None)]
    schema = "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string, c7 string"
    sinks.export_csv(spark.createDataFrame(rows, schema), os.path.join(scratch, "csv"))
    back = sinks.read_export_csv(spark, os.path.join(scratch, "csv"), schema).collect()
    assert tuple(back[0]) == rows[0]


def test_transaction_merge_is_idempotent(spark, small, scratch):
    table = os.path.join(scratch, "current")
    tx = tables.read_table(spark, small, "card_txns")
    first = cur_plans.merge_transactions(spark, table, tx)
    older = tx.where(F.col("ingest_ts") < F.lit(dt.datetime(2024, 2, 1, tzinfo=UTC)))
    second = cur_plans.merge_transactions(spark, table, older)
    assert first.count() == second.count()
    assert second.exceptAll(first).count() == 0


def test_merges_write_only_what_arrives_until_it_adds_up(spark, scratch):
    """Made-up deliveries: a merge adds a small version, and one after many new rows writes the table anew."""
    table = os.path.join(scratch, "merged")
    assert cur_plans.live_versions(spark, table) == [] and not os.path.exists(table)

    def merge(first: int, last: int, value: int) -> dict[int, int]:
        rows = spark.range(first, last).select("id", F.lit(value).alias("value"))
        merged = cur_plans.merge_versioned(spark, table, rows, lambda df: df.groupBy("id").agg(F.max("value").alias("value")))
        return {r["id"]: r["value"] for r in merged.collect()}

    merge(0, 40, 1)
    assert merge(38, 42, 2) == {i: 2 if i >= 38 else 1 for i in range(42)}
    added = cur_plans.live_versions(spark, table)
    assert [spark.read.parquet(v).count() for v in added] == [40, 4]
    assert merge(30, 42, 0) == {i: 2 if i >= 38 else 1 for i in range(42)}
    assert merge(0, 1, 3)[0] == 3
    whole, = cur_plans.live_versions(spark, table)
    assert spark.read.parquet(whole).count() == 42


def test_merchant_merge_is_idempotent(spark, small, scratch):
    table = os.path.join(scratch, "merchants")
    feed = tables.read_table(spark, small, "merchant_feed")
    first = cur_plans.merge_merchants(spark, table, feed)
    second = cur_plans.merge_merchants(spark, table, feed.limit(50))
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0
