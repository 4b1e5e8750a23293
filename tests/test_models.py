"""Model queries: split, scaling, PCA, training, saved artefact and scores."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import functions as F

from fraudlake.operators import model as m
from fraudlake.plans import model as pm


@pytest.fixture(scope="module")
def table(spark, small):
    return pm.training_split(spark, small)


def test_split_is_stable_and_near_fraction(spark, small, table):
    split = pm.split_train_validation(spark, small)
    share = split.agg(F.avg(F.col("is_validation").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01
    again = split.repartition(7).where("is_validation").select("transaction_id")
    assert again.exceptAll(split.where("is_validation").select("transaction_id")).count() == 0


def test_standardized_training_side(spark, small):
    std = pm.standardize_features(spark, small).where("not is_validation").toPandas()
    assert std[m.FEATURES].mean().abs().max() < 1e-9
    assert np.allclose(std[m.FEATURES].std(ddof=0).values, 1.0)


def test_pca_matches_numpy(spark, small, table):
    pdf = table.select("transaction_id", *m.FEATURES).toPandas().set_index("transaction_id").sort_index()
    x = pdf.values.astype(float)
    sd = x.std(0)
    z = np.where(sd > 0, (x - x.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    values, vectors = np.linalg.eigh(np.cov(z.T, bias=True))
    got = pm.pca_features(spark, small).toPandas().set_index("transaction_id").sort_index()
    for n, idx in enumerate(np.argsort(values)[::-1][:2], start=1):
        v = vectors[:, idx]
        v = -v if v[np.argmax(np.abs(v))] < 0 else v
        assert np.abs(got[f"pc{n}"].values - z @ v).max() < 1e-9


@pytest.mark.parametrize("job", [pm.score_transactions_batch, pm.ensemble_score, pm.evaluate_model_gate, pm.explain_fraud_scores])
def test_training_and_scoring_share_one_table(spark, tiny, tmp_path, monkeypatch, job):
    built, build = [], m.training_table
    monkeypatch.setattr(pm, "artefact_dir", lambda *_: str(tmp_path / "model"))
    monkeypatch.setattr(m, "training_table", lambda current: built.append(1) or build(current))
    monkeypatch.setitem(m.GBT_PARAMS, "max_rounds", 1)
    result = job(spark, tiny)
    assert len(built) == 1
    assert " Join" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_importance_sums_to_one(spark, small):
    imp = pm.feature_importance(spark, small).toPandas()
    assert abs(imp["importance"].sum() - 1.0) < 1e-9 and sorted(imp["rank"]) == [1, 2, 3, 4, 5]


def test_contributions_match_all_orders_of_features(spark):
    """A made-up model of products and thresholds, so that features depend on each other."""
    formula = "(amount * hour / 50 + CASE WHEN day_of_week > 3 THEN merchant_risk_score ELSE customer_risk_score END) / 2"
    stages = [SQLTransformer(statement=f"SELECT *, {formula} AS fraud, 1 - {formula} AS fine FROM __THIS__"),
              VectorAssembler(inputCols=["fine", "fraud"], outputCol="probability")]
    rows = [("a", 2.0, 20, 5, 0.3, 0.1), ("b", 0.5, 3, 1, 0.9, 0.2), ("c", 2.0, 20, 5, 0.3, 0.1)]
    means = dict(zip(m.FEATURES, (1.0, 12.0, 3.5, 0.2, 0.4)))
    table = spark.createDataFrame(rows, "transaction_id string, amount double, hour int, day_of_week int, merchant_risk_score double, customer_risk_score double")
    got = {(r["transaction_id"], r["feature"]): r for r in m.explain_scores(PipelineModel(stages), table, means).collect()}

    def value(x):
        return (x["amount"] * x["hour"] / 50 + (x["merchant_risk_score"] if x["day_of_week"] > 3 else x["customer_risk_score"])) / 2

    for name, *own in rows:
        own, gains = dict(zip(m.FEATURES, own)), dict.fromkeys(m.FEATURES, 0.0)
        for order in permutations(m.FEATURES):
            x = dict(means)
            for f in order:
                before = value(x)
                x[f] = own[f]
                gains[f] += (value(x) - before) / 120
        for f in m.FEATURES:
            r = got[name, f]
            assert np.allclose([r["contribution"], r["feature_value"], r["fraud_probability"], r["base_probability"]],
                               [gains[f], own[f], value(own), value(means)])
    assert len(got) == 15
