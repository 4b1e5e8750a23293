"""Jobs that write: reruns, late rows, expiry, new partitions and complete dimensions (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import glob
import os

from fraudlake.operators import joins
from fraudlake.operators.joins import star_schema
from fraudlake.plans import current as current_plans
from fraudlake.plans import model
from fraudlake.session import run_dir
from fraudlake.sources import catalog, sinks

START = dt.datetime(2024, 1, 1, 12)
FEED = ("merchant_id string, merchant_name string, category string, location string, risk_level string, "
        "registration_date date, updated_at timestamp")


def txn(k, day=0, card="c1", amount=10.0, fraud=0, arrival=None, merchant="m1", **other):
    row = dict(transaction_id=k, ts=START + dt.timedelta(days=day), amount=amount, merchant_id=merchant, merchant_category="food",
               customer_id="u1", card_id=card, is_fraud=fraud, description=None, source_file="f",
               ingest_ts=START + dt.timedelta(days=day if arrival is None else arrival)) | other
    return tuple(row.values())


def test_new_date_folders_join_the_catalog(spark):
    folder, name = run_dir(spark, "dated"), "default.dated_for_discovery"
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 1))], "id string, day date")
    sinks.write_partitioned(rows, folder, ["day"])
    spark.sql(f"CREATE TABLE {name} (id string, day date) USING parquet PARTITIONED BY (day) LOCATION '{folder}'")
    catalog.add_partitions(spark, name)
    more = spark.createDataFrame([("b", 1, dt.date(2024, 1, 2))], "id string, extra int, day date")
    sinks.write_partitioned(more, folder, ["day"])
    changes = {tuple(r) for r in catalog.discover_schema(spark, name, more).collect()}
    assert {("day=2024-01-02", "partition", "added"), ("extra", "int", "added"), ("id", "string", "unchanged")} <= changes
    assert spark.table(name).count() == 2
    spark.sql(f"DROP TABLE {name}")


def test_star_schema_finds_the_current_rows_once(spark, tiny, monkeypatch):
    plans, build = [], joins.star_schema
    monkeypatch.setattr(joins, "star_schema", lambda rows, feed: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or build(rows, feed))
    facts = current_plans.star_schema(spark, tiny)
    assert len(plans) == 1 and "Aggregate" not in plans[0]
    assert facts.count() == facts.select("transaction_id").distinct().count() > 0


def test_partitioned_writes_can_split_a_large_partition(spark):
    rows = spark.range(200_000).selectExpr("sha2(cast(id AS string), 256) AS text", "'one' AS part")
    folder = run_dir(spark, "split")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        sinks.write_partitioned(rows.repartition(8), folder, ["part"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(glob.glob(f"{folder}/part=one/*.parquet")) > 1


def test_batch_scores_are_stored_once_per_transaction(spark, tiny):
    out = run_dir(spark, "scores")
    for _ in range(2):
        scored = model.score_transactions_batch(spark, tiny, out).count()
    stored = spark.read.parquet(f"{out}/fraud_analysis")
    assert stored.count() == stored.select("analysis_id").distinct().count() == scored
    assert {r[0] for r in stored.selectExpr("length(analysis_id)").distinct().collect()} == {50}
