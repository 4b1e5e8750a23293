"""Operators on small rows built here (all made up for the tests), odd rows included."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
from pyspark.sql import functions as F

from fraudlake.functions import numeric, time as utc
from fraudlake.operators import aggregates as agg
from fraudlake.operators import alerts, cleaning, current, documents, joins, model, windows
from fraudlake.operators.graph import card_device_components

UTC = dt.timezone.utc
TX_SCHEMA = ("transaction_id string, ts timestamp, amount double, merchant_id string, merchant_category string, "
             "customer_id string, card_id string, is_fraud int, description string, source_file string, "
             "ingest_ts timestamp")


def t(day, hour=0, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second, tzinfo=UTC)


def tx_rows(spark, rows):
    full = [(r + (None,) * 11)[:11] for r in rows]
    return spark.createDataFrame(full, TX_SCHEMA)


def test_exact_rounding(spark):
    df = spark.createDataFrame([(1, 8, "0.125"), (3, 8, "0.375"), (1, 3, "2.675"), (-1, 8, "-0.125")],
                               "f long, n long, s string")
    out = df.select(numeric.round_ratio("f", "n", 2, 100).alias("r"),
                    numeric.round_mean(F.col("s").cast("decimal(38,6)"), F.lit(1), 2).alias("m")).collect()
    assert [r["r"] for r in out] == [12.5, 37.5, 33.33, -12.5]
    assert [r["m"] for r in out] == [0.13, 0.38, 2.68, -0.13]


def test_calendar_parts_are_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 30, tzinfo=UTC),), (None,)], "ts timestamp")
    row = utc.calendar_parts(df).collect()
    assert (row[0]["day_of_week"], row[0]["hour"], row[0]["day"]) == (1, 23, 7)  # a Sunday
    assert row[1]["hour"] is None
    week = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    assert [r[0] for r in week.select(utc.week_start("d")).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]


def test_label_and_amount_rules(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.0), (2, -3.0), (None, None), (1, float("nan"))],
                               "is_fraud int, amount double")
    labels = [r[0] for r in cleaning.normalize_label(df).select("is_fraud").collect()]
    assert labels == [1.0, 0.0, 0.0, 0.0, 1.0]
    kept = cleaning.filter_positive_amount(df).collect()
    assert [r["amount"] for r in kept] == [0.5]


def test_card_features_single_row_std_is_null(spark):
    df = tx_rows(spark, [("a", t(1), 10.0, "m", "x", "c", "k1", 0)])
    assert agg.card_features(df).first()["std_amount"] is None


def test_fraud_metrics_counts_legitimate_as_zero(spark):
    df = tx_rows(spark, [("a", t(1), 100.0, "m", "x", "c", "k", 1), ("b", t(1), 10.0, "m", "x", "c", "k", 0),
                         ("c", t(1), 20.0, "m", "x", "c", "k", 0), ("d", t(1), 30.0, "m", "x", "c", "k", 0)])
    r = agg.fraud_metrics(df).first()
    assert (r["total_transactions"], r["fraud_count"], r["avg_fraud_amount"]) == (4, 1, 25.0)


def test_card_totals_join_keeps_null_card(spark):
    df = tx_rows(spark, [("a", t(1), 1.0, "m", "x", "c", None, 0), ("b", t(1), 2.0, "m", "x", "c", "k", 1)])
    out = {r["transaction_id"]: r for r in joins.enrich_with_card_totals(df).collect()}
    assert out["a"]["transaction_count"] is None and out["b"]["fraud_count"] == 1


def test_high_risk_cards_needs_more_than_ten(spark):
    rows = [(f"a{i}", t(1), 1.0, "m", "x", "c", "ten", 1) for i in range(10)]
    rows += [(f"b{i}", t(1), 1.0, "m", "x", "c", "eleven", 1) for i in range(11)]
    cards = [r["card_id"] for r in agg.high_risk_cards(tx_rows(spark, rows)).collect()]
    assert cards == ["eleven"]


def test_latest_delivery_tie_break(spark):
    rows = [("a", t(1), 5.0, "m", "x", "c", "k", 0, None, "f1", t(2)),
            ("a", t(1), 5.0, "m", "x", "c", "k", 1, None, "f2", t(3)),
            ("a", t(1), 7.0, "m", "x", "c", "k", 0, None, "f3", t(3)),
            (None, t(1), 9.0, "m", "x", "c", "k", 0, None, "f4", t(4))]
    cur = current.current_transactions(tx_rows(spark, rows)).collect()
    assert len(cur) == 1 and cur[0]["amount"] == 7.0
    again = current.current_transactions(tx_rows(spark, rows + [tuple(cur[0])])).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in cur]


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(0.0,)] * 8 + [(1.0,)] * 2, "label double")
    w = {r["label"]: r["weight"] for r in model.class_weights(df).collect()}
    assert w == {0.0: 0.625, 1.0: 2.5}


def test_threshold_and_gate_are_inclusive_where_stated(spark):
    scored = spark.createDataFrame([(True, 0.5), (False, 0.2)], "actual boolean, p double")
    m = model.classification_metrics(scored, [], F.col("actual"), F.col("p") > model.THRESHOLD).first()
    assert m["tp"] == 0 and m["fn"] == 1
    metrics = spark.createDataFrame([(0.95, 0.9, 0.9, 0.9)], "accuracy double, precision double, recall double, f1 double")
    assert all(r["passed"] for r in model.quality_gate(metrics, []).collect())


def test_validate_id_documents_examples(spark):
    schema = ("doc_id bigint, doc_type string, pages int, blocks array<struct<Id:string,BlockType:string,Text:string,"
              "Confidence:double,EntityTypes:array<string>,Relationships:array<struct<Type:string,Ids:array<string>>>>>, "
              "faces array<struct<Confidence:double>>")
    block = [("b1", "LINE", "x", 99.0, None, None)]
    df = spark.createDataFrame([(1, "id_card", 1, block, [(99.0,), (97.0,)]), (2, "id_card", 1, [], None)], schema)
    out = {r["doc_id"]: r for r in documents.validate_id_documents(df).collect()}
    assert out[1]["is_valid"] and out[1]["confidence_score"] == 49.5
    assert out[2]["issues"] == ["No text detected", "No face detected"] and out[2]["confidence_score"] == 0.5


def test_components_of_a_chain(spark):
    # Cards linked pairwise through devices along a chain, plus a lone card.
    links = [(f"c{i:02d}", f"d{i}") for i in range(12)] + [(f"c{i + 1:02d}", f"d{i}") for i in range(11)]
    links += [("z", "dz")]
    out = {r["card_id"]: r for r in card_device_components(spark.createDataFrame(links, "card_id string, device_id string")).collect()}
    assert out["c11"]["component_id"] == "c00" and out["c11"]["component_size"] == 12
    assert out["z"]["component_size"] == 1


def test_alert_formatting(spark):
    # Made-up notification envelopes: one readable with two records, one truncated.
    env = ('{"Records": [{"Sns": {"Message": "{\\"event_type\\": \\"MODEL_DRIFT\\", \\"details\\": '
           '{\\"drift_score\\": \\"0.7\\"}}"}}, {"Sns": {"Message": "{\\"event_type\\": \\"OTHER\\"}"}}]}')
    df = spark.createDataFrame([("m1", env), ("m2", '{"Records": [')], "message_id string, envelope string")
    events = alerts.unpack_alert_events(df)
    out = alerts.format_alerts(events, "prod", dt.datetime(2024, 1, 2, 3, 4, 5)).orderBy("record_index").collect()
    assert len(out) == 2
    assert out[0]["message"] == ("[PROD] MODEL_DRIFT - 2024-01-02 03:04:05\n\nModel Drift Detected\n"
                                 "Drift Score: 0.7\nFeature: None\nThreshold: None")
    assert out[1]["message"] == "[PROD] OTHER - 2024-01-02 03:04:05"


def test_threshold_alarm_runs(spark):
    stats = spark.createDataFrame([(p, v) for p, v in [(1, 20.0), (2, 20.0), (3, 1.0), (4, 20.0), (5, 20.0),
                                                       (7, 20.0)]], "period long, value double")
    fired = [r["period_start"] for r in alerts.breach_runs(stats, "x", ">", 10.0, 2, 300).collect()]
    assert len(fired) == 2  # periods 2 and 5; period 7 follows an empty period


def test_running_risk_shuffles_rows_once_per_entity_and_cuts_busy_keys(spark, capsys):
    rng = random.Random(5)
    rows = [(f"t{i:03}", None if i % 50 == 7 else t(1 + rng.randrange(3), rng.randrange(24), rng.randrange(3)), 1.0, rng.choice(["m1", "m1", "m2", None]), "x",
             rng.choice(["c1", "c2", "c3", None]), "k", rng.choice([0, 1, None])) for i in range(300)]
    df = tx_rows(spark, rows)

    def rate(row, place):
        earlier = [r for r in rows if r[place] == row[place] and r[1] and r[1] < row[1]]
        return None if row[place] is None else (sum(r[7] == 1 for r in earlier) + 0.1) / (len(earlier) + 10)

    want = {r[0]: (rate(r, 3), rate(r, 5)) for r in rows if r[1]}
    for busy_rows in (20, 90, 1000):
        got = windows.with_entity_risk(df, busy_rows=busy_rows).collect()
        assert len(got) == len(want)
        assert {r["transaction_id"]: (r["merchant_risk_score"], r["customer_risk_score"]) for r in got} == want
    windows.entity_risk_scores(df).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def shuffled_by(df, key, capsys):
    """The columns that each shuffle by ``key``, alone or with others, carries."""
    df.explain(mode="formatted")
    return re.findall(rf"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\({key}#", capsys.readouterr().out)


def test_busy_merchants_are_found_without_a_shuffle_by_merchant(spark, capsys):
    df = tx_rows(spark, [(f"t{i}", t(1), 1.0, "m1" if i % 3 else f"m{i}", "x", "c1", "k", 0) for i in range(90)])
    # Only the hours of busy merchants, their order and the running totals are dealt out by merchant.
    assert len(shuffled_by(windows.with_entity_risk(df).select("merchant_risk_score"), "merchant_id", capsys)) == 3
    assert [r[0] for r in windows.busy_keys(df, "merchant_id", 50).collect()] == ["m1"]


def test_training_table_leaves_merchants_behind_after_their_totals(spark, capsys):
    df = tx_rows(spark, [("t1", t(1), 1.0, "m1", "x", "c1", "k", 1), ("t2", t(2), 1.0, None, "x", "c1", "k", 0), ("t3", t(3), 2.0, "m1", "x", "c1", "k", 0)])
    table = model.training_table(df).select("transaction_id", *model.FEATURES, "label")
    assert all("merchant_id" not in columns for columns in shuffled_by(table, "customer_id", capsys))
    assert {r["transaction_id"]: (r["merchant_risk_score"], r["customer_risk_score"]) for r in table.collect()} == {
        "t1": (0.01, 0.01), "t3": (1.1 / 11, 1.1 / 12)}


def test_training_fits_the_trees_once(spark, monkeypatch):
    rng, fits, fit = random.Random(3), [], model._gbt
    rows = [(*(rng.random() for _ in range(5)), i % 5 == 0) for i in range(3000)]
    rows = [(*r, float(r[0] * r[3] + 0.3 * rng.random() > 0.4)) for r in rows]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in model.FEATURES) + ", is_validation boolean, label double")
    monkeypatch.setattr(model, "_gbt", lambda rounds, params: fits.append(rounds) or fit(rounds, params))
    monkeypatch.setattr(model, "best_round", lambda aucs, patience: 2)
    trained, rounds = model.train_classifier(table, {"patience": 2})
    assert (len(fits), rounds, trained.stages[-1].getNumTrees) == (1, 2, 2)
    monkeypatch.setattr(model, "first_rounds", lambda _, n: fit(n, model.GBT_PARAMS).fit(model.Pipeline(stages=trained.stages[:-1]).fit(table).transform(
        model.with_weights(table.where("not is_validation")))))
    short, _ = model.train_classifier(table, {"patience": 2})
    a, b = ([r["fraud_probability"] for r in model.score(x, table).collect()] for x in (trained, short))
    assert np.allclose(a, b)
