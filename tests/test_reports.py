"""Report jobs: the files they write hold what they return."""

from __future__ import annotations

import glob

import pytest

from fraudlake.plans import documents, model, warehouse
from fraudlake.sources.tables import read_table


@pytest.mark.parametrize("job,table,key,files", [
    (documents.document_report, "doc_analyses", "doc_id", "document_reports"),
    (documents.call_report, "call_results", "call_id", "call_reports"),
])
def test_every_source_row_has_one_report_file_record(spark, data_dir, tmp_path, job, table, key, files):
    root = f"{data_dir}/sf0.001"
    rows = {r[key]: r for r in job(spark, root, str(tmp_path)).collect()}
    written = {r[key]: r for r in spark.read.json(f"{tmp_path}/{files}").collect()}
    assert sorted(rows) == sorted(r[key] for r in read_table(spark, root, table).select(key).collect())
    assert rows.keys() == written.keys() and len(glob.glob(f"{tmp_path}/{files}/*.json")) == len(rows)
    text = "text" if key == "doc_id" else "transcript"
    assert all(written[k][text] == rows[k][text] and len(written[k]["entities"]) == len(rows[k]["entities"]) for k in rows)


@pytest.mark.parametrize("job", [documents.document_report, documents.call_report])
def test_no_list_passes_through_the_driver(spark, tiny, tmp_path, monkeypatch, job):
    plans = []
    monkeypatch.setattr(documents, "_write_reports", lambda report, *_: plans.append(report._jdf.queryExecution().executedPlan().toString()) or report)
    job(spark, tiny, str(tmp_path))
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_model_gate_reports_all_metrics_and_alerts_on_failed_ones(spark, data_dir, tmp_path):
    model.evaluate_model_gate(spark, f"{data_dir}/sf0.001", str(tmp_path))  # a second run repeats no alert
    gate = {r["metric"]: r for r in model.evaluate_model_gate(spark, f"{data_dir}/sf0.001", str(tmp_path)).collect()}
    assert all(r["passed"] == (r["value"] is not None and r["value"] >= r["floor"]) for r in gate.values())
    report = spark.read.option("recursiveFileLookup", "true").json(f"{tmp_path}/reports").collect()
    assert {r["metric"]: r["passed"] for r in report} == {k: r["passed"] for k, r in gate.items()}
    failed = {k for k, r in gate.items() if not r["passed"]}
    alerts = spark.read.schema("event_type string, details struct<failed_metrics: array<string>>").json(f"{tmp_path}/alerts").collect()
    assert [set(a["details"]["failed_metrics"]) for a in alerts] == ([failed] if failed else [])


def test_warehouse_report_keeps_no_set_of_cards(spark, tiny):
    report = warehouse.warehouse_fraud_report(spark, tiny)
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
    assert report.where("grouped_by = ''").first()["card_count"] == read_table(spark, tiny, "card_txns").select("card_id").distinct().dropna().count()
