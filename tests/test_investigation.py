"""Risk spread over devices and stored merchant history, on made-up rows and stored tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from fraudlake.operators.investigation import fraud_cases, impossible_travel, spread_risk
from fraudlake.plans import current
from tests.compare import assert_same_rows

LINKS = [("a", "d1"), ("b", "d1"), ("b", "d2"), ("c", "d2"), ("c", "d2"), ("e", "d3"), ("f", "d3"), ("g", "d4")]


@pytest.mark.parametrize("seeds", [["a"], ["a", "g", "not linked"], []])
def test_risk_spreads_like_a_matrix_power(spark, seeds):
    cards, devices = sorted({c for c, _ in LINKS}), sorted({d for _, d in LINKS})
    linked = np.array([[float((c, d) in LINKS) for d in devices] for c in cards])
    step = (linked / linked.sum(0)) @ (linked / linked.sum(1, keepdims=True)).T
    start = np.array([float(c in seeds) for c in cards])
    start /= max(start.sum(), 1)
    want = start
    for _ in range(20):
        want = 0.15 * start + 0.85 * step @ want
    got = spread_risk(spark.createDataFrame(LINKS, "card_id string, device_id string"),
                      spark.createDataFrame([(s,) for s in seeds], "card_id string")).orderBy("card_id").collect()
    assert [r["card_id"] for r in got] == cards and [r["is_seed"] for r in got] == [c in seeds for c in cards]
    assert np.allclose([r["risk_score"] for r in got], want)


def test_merging_the_merchant_feed_again_changes_nothing(spark, data_dir, tmp_path):
    first = current.merchant_scd2(spark, f"{data_dir}/sf0.001", str(tmp_path)).toPandas()
    again = current.merchant_scd2(spark, f"{data_dir}/sf0.001", str(tmp_path)).toPandas()
    assert len(first) and set(first.columns) == set(again.columns)
    assert_same_rows(again, first)


HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 1, 1, 23)


def test_cases_follow_chains_over_cards_customers_and_devices(spark):
    rows = [("b", START, "c1", None, 5.0), ("a", START + 24 * HOUR, "c1", "u1", float("nan")),  # exactly a day apart
            ("c", START + 30 * HOUR, None, "u1", 2.0), ("d", START + 30 * HOUR, "c2", None, None),
            ("e", START + 50 * HOUR, "c3", None, 1.0), ("f", START + 75 * HOUR, "c3", None, 1.0)]  # over a day apart
    frauds = spark.createDataFrame(rows, "transaction_id string, ts timestamp, card_id string, customer_id string, amount double")
    devices = spark.createDataFrame([("c", "d1"), ("d", "d1"), ("d", "d1"), ("e", None), ("unknown", "d1")], "transaction_id string, device_id string")
    got = {r["transaction_id"]: (r["case_id"], r["case_size"], r["case_amount"]) for r in fraud_cases(frauds, devices).collect()}
    assert got == dict.fromkeys("abcd", ("a", 4, 7.0)) | {"e": ("e", 1, 1.0), "f": ("f", 1, 1.0)}
    assert fraud_cases(frauds.limit(0), devices).count() == 0


def test_travel_counts_where_the_merchant_was_then(spark):
    moved = START + 5 * HOUR
    merchants = spark.createDataFrame(
        [("m1", "Lyon, fr ", START, moved), ("m1", "Turin, IT", moved, None), ("m2", "Nice, FR", START, None), ("m3", "nowhere", START, None)],
        "merchant_id string, location string, valid_from timestamp, valid_to timestamp")
    tx = spark.createDataFrame(
        [("a", "c", START, "m1"), ("b", "c", START + HOUR, "m2"), ("x", "c", moved - HOUR / 2, "m3"), ("d", "c", moved - HOUR / 2, "m2"),
         ("e", "c", moved + 1.5 * HOUR, "m1"), ("f", "c", moved + 4 * HOUR, "m2"), ("g", None, moved + 4 * HOUR, "m1")],
        "transaction_id string, card_id string, ts timestamp, merchant_id string")
    got = [(r["transaction_id"], r["country"], r["previous_transaction_id"], r["previous_country"]) for r in impossible_travel(tx, merchants).collect()]
    assert got == [("e", "IT", "d", "FR")]
