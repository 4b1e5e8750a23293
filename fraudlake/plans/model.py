"""Model jobs: training, the saved artefact, batch scoring and evaluation."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.time import date_start, utc_date
from fraudlake.operators import model as m
from fraudlake.operators.current import current_transactions, latest_analyses
from fraudlake.operators.history import point_in_time_table
from fraudlake.operators.ranking import auc, roc_points
from fraudlake.session import run_dir, state_dir
from fraudlake.sources import sinks
from fraudlake.sources.tables import read_if_written, read_table

META_SCHEMA = ("model_version string, rounds int, train_rows bigint, validation_rows bigint, "
               "validation_auc double")
BACKTEST_SCHEMA = "month date, train_rows bigint, test_rows bigint, test_fraud bigint, auc double, precision double, recall double"


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_transactions(read_table(spark, root, "card_txns"),
                                ["ts", "amount", "is_fraud", "merchant_id", "customer_id"])


def stored_current(spark: SparkSession, root: str) -> DataFrame:
    """The current transactions as Parquet, for jobs that use them more than once."""
    return spark.read.parquet(sinks.write_parquet(_current(spark, root), run_dir(spark, "current_transactions"), compression="zstd"))


def training_split(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Id, features, label and validation flag of the training table, stored as
    Parquet so the entity-risk windows are computed once for all uses.  ``current``
    has the current transactions, if the caller has stored them already."""
    out = run_dir(spark, "training_split")
    current = _current(spark, root) if current is None else current
    table = m.split_train_validation(m.training_table(current))
    sinks.write_parquet(table.select("transaction_id", *m.FEATURES, "label", "is_validation"), out, compression="zstd")
    return spark.read.parquet(out)


def point_in_time_training_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The labelled feature table with risk scores from what had arrived before
    each transaction, written as input for training."""
    out = out or run_dir(spark, "point_in_time_training_table")
    sinks.write_parquet(point_in_time_table(read_table(spark, root, "card_txns")), f"{out}/training_table")
    return spark.read.parquet(f"{out}/training_table")


def temporal_model_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How well the classifier would have done month by month.

    For each month with rows a new model learns from the training table as it
    could be built at the month's start, that is, from the deliveries that had
    arrived and the transactions before it, and scores the month's transactions.
    Scored rows go to ``scored/month=...``.  Months before which there was no
    fraud, or nothing but fraud, have no model and no row."""
    out = out or run_dir(spark, "temporal_model_backtest")
    full = point_in_time_training_table(spark, root, out)
    month = F.trunc(utc_date("ts"), "MM")
    results = []
    for first in [r[0] for r in full.select(month.alias("month")).distinct().orderBy("month").collect()]:
        start, day = date_start(F.lit(first)), f"month={first.isoformat()}"
        known = read_table(spark, root, "card_txns").where(F.col("ingest_ts") < start)
        sinks.write_parquet(m.split_train_validation(point_in_time_table(known).where(F.col("ts") < start)), f"{out}/training/{day}")
        table = spark.read.parquet(f"{out}/training/{day}")
        sides = {(r["is_validation"], r["label"]): r["count"] for r in table.groupBy("is_validation", "label").count().collect()}
        if {label for _, label in sides} != {0.0, 1.0} or all(validation for validation, _ in sides):
            continue
        model, _ = m.train_classifier(table)
        sinks.write_parquet(m.score(model, full.where(month == F.lit(first))), f"{out}/scored/{day}")
        results.append((first, sum(sides.values())))
    if not results:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    scored = (spark.read.parquet(f"{out}/scored").withColumn("month", F.col("month").cast("date"))
              .withColumn("fraud", F.col("label") == 1.0))
    quality = m.classification_metrics(scored, ["month"], F.col("fraud"), F.col("is_fraud"))
    trained = spark.createDataFrame(results, "month date, train_rows bigint")
    return (trained.join(quality, "month").join(auc(scored, ["month"], "fraud_probability", "fraud"), "month")
            .select("month", "train_rows", F.col("rows").alias("test_rows"), (F.col("tp") + F.col("fn")).alias("test_fraud"), "auc", "precision", "recall"))


def artefact_dir(spark: SparkSession, root: str, name: str = "fraud_classifier") -> str:
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return state_dir(spark, f"models/{name}-{key}")


def _metadata(spark: SparkSession, path: str) -> dict | None:
    row = read_if_written(spark, f"{path}/metadata", META_SCHEMA).orderBy(F.desc("model_version")).first()
    return row.asDict() if row else None


def train_and_save(spark: SparkSession, table: DataFrame, path: str) -> dict:
    """Train on the training side of ``table``, save the pipeline, then commit
    metadata with the validation AUC recomputed from the reloaded artefact."""
    model, rounds = m.train_classifier(table)
    version = "gbt-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    model.write().overwrite().save(f"{path}/pipeline/{version}")
    reloaded = PipelineModel.load(f"{path}/pipeline/{version}")
    val = m.score(reloaded, table.where(F.col("is_validation")))
    area = auc(val.withColumn("_y", F.col("label") == 1.0), [], "fraud_probability", "_y").first()["auc"]
    counts = table.groupBy("is_validation").count().collect()
    n = {r["is_validation"]: r["count"] for r in counts}
    meta = {"model_version": version, "rounds": rounds, "train_rows": n.get(False, 0),
            "validation_rows": n.get(True, 0), "validation_auc": area}
    spark.createDataFrame([meta], META_SCHEMA).write.mode("append").parquet(f"{path}/metadata")
    return meta


def load_or_train(spark: SparkSession, root: str, table: DataFrame | None = None, current: DataFrame | None = None) -> tuple[PipelineModel, dict]:
    """The saved artefact for these tables, trained first when there is none, on
    ``table`` if the caller has the training split already, else from the
    ``current`` transactions if it has stored those."""
    path = artefact_dir(spark, root)
    meta = _metadata(spark, path)
    if not meta:
        meta = train_and_save(spark, training_split(spark, root, current) if table is None else table, path)
    return PipelineModel.load(f"{path}/pipeline/{meta['model_version']}"), meta


def explain_fraud_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature raised or lowered the probability of every
    transaction that the saved model takes for fraud."""
    table = training_split(spark, root)
    model, _ = load_or_train(spark, root, table)
    means = table.where(~F.col("is_validation")).agg(*[F.avg(c).alias(c) for c in m.FEATURES]).first().asDict()
    flagged = m.score(model, table).where("is_fraud")
    return m.explain_scores(model, flagged.select("transaction_id", *m.FEATURES), means)


def train_fraud_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train, validate and save the classifier; one summary row."""
    meta = train_and_save(spark, training_split(spark, root), artefact_dir(spark, root))
    return spark.createDataFrame([(meta["train_rows"], meta["validation_rows"], meta["rounds"],
                                   meta["validation_auc"])],
                                 "train_rows bigint, validation_rows bigint, rounds int, validation_auc double")


def split_train_validation(spark: SparkSession, root: str) -> DataFrame:
    """Seeded, repeatable 80/20 split of the training table."""
    return m.split_train_validation(m.trainable(_current(spark, root))).select("transaction_id", "is_validation")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """The five features scaled with training-side statistics."""
    return m.standardize(training_split(spark, root)).select("transaction_id", "is_validation", *m.FEATURES)


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class weights that balance fraud and legitimate training rows."""
    return m.class_weights(m.trainable(_current(spark, root)))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The five features ranked by importance in the saved model."""
    model, _ = load_or_train(spark, root)
    pairs = sorted(m.feature_importance(model), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(pairs)],
                                 "feature string, importance double, rank int")


def score_transactions_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the training table with the saved model and add the analyses to
    the fraud analysis table; a rerun with the same model replaces its own."""
    out = out or run_dir(spark, "score_transactions_batch")
    table = training_split(spark, root)
    model, meta = load_or_train(spark, root, table)
    scored = m.score(model, table).select(
        "transaction_id", "fraud_probability", "threshold", "is_fraud",
        F.lit(meta["model_version"]).alias("model_version"), m.features_json().alias("features_used"))
    sinks.write_parquet(scored, f"{out}/scored")
    stored = spark.read.parquet(f"{out}/scored")
    analyses = stored.select(
        F.concat(F.lit("fa_"), F.substring(F.sha2(F.concat_ws("|", "transaction_id", "model_version"), 256), 1, 47))
        .alias("analysis_id"), "transaction_id", F.col("fraud_probability").alias("risk_score"),
        "model_version", "features_used", F.current_timestamp().alias("analysis_timestamp"))
    sinks.write_partitioned(analyses, f"{out}/fraud_analysis", ["model_version"])
    return stored


def evaluate_model_gate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validation metrics of the saved model against the floors; writes a JSON
    report and, when any metric fails, one alert event for the model, however
    often it is evaluated."""
    out = out or run_dir(spark, "evaluate_model_gate")
    table = training_split(spark, root)
    model, meta = load_or_train(spark, root, table)
    val = m.score(model, table.where(F.col("is_validation")))
    metrics = m.classification_metrics(val, [], F.col("label") == 1.0, F.col("is_fraud"))
    gate = m.quality_gate(metrics, []).select("metric", "value", "floor", "passed")
    sinks.write_parquet(gate, f"{out}/gate")
    gate = spark.read.parquet(f"{out}/gate")
    sinks.write_json_report(gate.withColumn("model_version", F.lit(meta["model_version"])),
                            f"{out}/reports", "model_evaluation")
    failed = gate.where(~F.col("passed"))
    alert = failed.agg(F.collect_list("metric").alias("failed_metrics")).where(F.size("failed_metrics") > 0)
    alert.select(F.lit("MODEL_QUALITY_FAILED").alias("event_type"),
                 F.struct(F.lit(meta["model_version"]).alias("model_version"), "failed_metrics").alias("details")) \
        .write.mode("overwrite").json(f"{out}/alerts/model={meta['model_version']}")
    return gate


def scored_analyses(spark: SparkSession, root: str) -> DataFrame:
    """Per current transaction, its latest analysis with a score: actual and
    predicted labels and the model version."""
    cur = current_transactions(read_table(spark, root, "card_txns"), ["is_fraud"])
    latest = latest_analyses(read_table(spark, root, "fraud_analyses"), require_score=True)
    return cur.join(latest, "transaction_id").select(
        "transaction_id", "model_version", "risk_score",
        F.coalesce(F.col("is_fraud") == 1, F.lit(False)).alias("actual"),
        (F.col("risk_score") > m.THRESHOLD).alias("predicted"))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of stored analyses per model version."""
    s = scored_analyses(spark, root)
    return m.classification_metrics(s, ["model_version"], F.col("actual"), F.col("predicted"))


def model_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Stored-analysis metrics of each model version against the floors."""
    metrics = classification_metrics(spark, root)
    return m.quality_gate(metrics, ["model_version"]).select("model_version", "metric", "value", "floor", "passed")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Stored analyses counted by actual and predicted label."""
    return scored_analyses(spark, root).groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("row_count"))


def roc_curve_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of stored risk scores, one per distinct score, with the AUC."""
    return roc_points(scored_analyses(spark, root), "risk_score", "actual")


def pca_features(spark: SparkSession, root: str) -> DataFrame:
    """Projections of the standardised features on their two leading
    principal components."""
    from fraudlake.operators.pca import principal_components
    table = training_split(spark, root)
    return principal_components(table, m.FEATURES, 2).select("transaction_id", "pc1", "pc2")


def ensemble_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean fraud probability of a random forest and the boosted trees."""
    table = training_split(spark, root)
    gbt, _ = load_or_train(spark, root, table)
    rf = m.train_random_forest(table)
    # The second model scores the rows of the first, so no row has to be looked up again.
    g = m.score(gbt, table).select("transaction_id", *m.FEATURES, F.col("fraud_probability").alias("gbt_probability"))
    both = m.score(rf, g).withColumnRenamed("fraud_probability", "rf_probability")
    p = (F.col("rf_probability") + F.col("gbt_probability")) / 2
    return both.select("transaction_id", "rf_probability", "gbt_probability", p.alias("fraud_probability"),
                       (p > m.THRESHOLD).alias("is_fraud"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Daily drift of amount and hour against the January baseline."""
    from fraudlake.operators.drift import daily_drift
    cur = current_transactions(read_table(spark, root, "card_txns"), ["ts", "amount"])
    return daily_drift(cur)


# Latest scored analysis of each current transaction, as SQL.
SCORED_ANALYSES_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC NULLS LAST,
      ts DESC NULLS LAST, amount DESC NULLS LAST, is_fraud DESC NULLS LAST, merchant_id DESC NULLS LAST,
      merchant_category DESC NULLS LAST, customer_id DESC NULLS LAST, card_id DESC NULLS LAST,
      description DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM card_txns WHERE transaction_id IS NOT NULL) WHERE rn = 1),
ana AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY analysis_timestamp DESC, analysis_id DESC) AS rn
    FROM fraud_analyses WHERE risk_score IS NOT NULL) WHERE rn = 1),
s AS (SELECT a.model_version, a.risk_score, coalesce(c.is_fraud = 1, false) AS actual, a.risk_score > 0.5 AS predicted
      FROM cur c JOIN ana a ON a.transaction_id = c.transaction_id)
"""

CLASSIFICATION_METRICS_SQL = "WITH " + SCORED_ANALYSES_CTE + """,
c AS (SELECT model_version, count(*) AS rows, count(*) FILTER (WHERE actual AND predicted) AS tp,
             count(*) FILTER (WHERE NOT actual AND predicted) AS fp, count(*) FILTER (WHERE actual AND NOT predicted) AS fn,
             count(*) FILTER (WHERE NOT actual AND NOT predicted) AS tn FROM s GROUP BY model_version),
r AS (SELECT *, coalesce((tp + tn) / nullif(rows, 0), 0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
             coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM r
"""

MODEL_QUALITY_GATE_SQL = "WITH m AS (" + CLASSIFICATION_METRICS_SQL + """),
u AS (SELECT model_version, 'accuracy' AS metric, accuracy AS value, 0.95 AS floor FROM m
      UNION ALL SELECT model_version, 'precision', precision, 0.90 FROM m
      UNION ALL SELECT model_version, 'recall', recall, 0.90 FROM m
      UNION ALL SELECT model_version, 'f1', f1, 0.90 FROM m)
SELECT model_version, metric, value, CAST(floor AS DOUBLE) AS floor, value >= floor AS passed FROM u
"""

CONFUSION_MATRIX_SQL = "WITH " + SCORED_ANALYSES_CTE + """
SELECT actual, predicted, count(*) AS row_count FROM s GROUP BY actual, predicted
"""

ROC_CURVE_AUC_SQL = "WITH " + SCORED_ANALYSES_CTE + """,
t AS (SELECT count(*) FILTER (WHERE actual) AS p, count(*) FILTER (WHERE NOT actual) AS n FROM s),
d AS (SELECT risk_score, count(*) FILTER (WHERE actual) AS pos, count(*) FILTER (WHERE NOT actual) AS neg
      FROM s GROUP BY risk_score),
c AS (SELECT risk_score, pos, neg,
             coalesce(sum(pos) OVER (ORDER BY risk_score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS tp,
             coalesce(sum(neg) OVER (ORDER BY risk_score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS fp,
             coalesce(sum(neg) OVER (ORDER BY risk_score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM d),
a AS (SELECT CASE WHEN t.p > 0 AND t.n > 0 THEN sum(pos * (below + 0.5 * neg)) / (t.p * t.n) END AS auc
      FROM c, t GROUP BY t.p, t.n)
SELECT risk_score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN t.p > 0 THEN tp / t.p END AS tpr, CASE WHEN t.n > 0 THEN fp / t.n END AS fpr, a.auc
FROM c, t, a
"""

BALANCED_CLASS_WEIGHTS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC NULLS LAST,
      ts DESC NULLS LAST, amount DESC NULLS LAST, is_fraud DESC NULLS LAST, merchant_id DESC NULLS LAST,
      merchant_category DESC NULLS LAST, customer_id DESC NULLS LAST, card_id DESC NULLS LAST,
      description DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM card_txns WHERE transaction_id IS NOT NULL) WHERE rn = 1),
t AS (SELECT CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END AS label FROM cur
      WHERE ts IS NOT NULL AND merchant_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
        AND NOT isnan(amount)),
c AS (SELECT label, count(*) AS row_count FROM t GROUP BY label)
SELECT CAST(label AS DOUBLE) AS label, row_count,
       (SELECT count(*) FROM t) / ((SELECT count(*) FROM c) * row_count) AS weight FROM c
"""

FEATURE_DRIFT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC NULLS LAST,
      ts DESC NULLS LAST, amount DESC NULLS LAST, is_fraud DESC NULLS LAST, merchant_id DESC NULLS LAST,
      merchant_category DESC NULLS LAST, customer_id DESC NULLS LAST, card_id DESC NULLS LAST,
      description DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM card_txns WHERE transaction_id IS NOT NULL) WHERE rn = 1),
b AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, 'amount' AS feature,
         CASE WHEN amount < 0 THEN 0 WHEN amount < 10 THEN 1 WHEN amount < 25 THEN 2 WHEN amount < 50 THEN 3
              WHEN amount < 100 THEN 4 WHEN amount < 250 THEN 5 WHEN amount < 500 THEN 6 WHEN amount < 1000 THEN 7
              ELSE 8 END AS bin
  FROM cur WHERE ts IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
  UNION ALL
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE), 'hour', hour(ts AT TIME ZONE 'UTC') FROM cur WHERE ts IS NOT NULL),
base AS (SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS q FROM b
         WHERE day >= DATE '2024-01-01' AND day < DATE '2024-02-01' GROUP BY feature, bin),
daily AS (SELECT feature, day, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature, day) AS p FROM b
          WHERE day >= DATE '2024-02-01' GROUP BY feature, day, bin),
days AS (SELECT DISTINCT feature, day FROM daily),
grid AS (SELECT d.feature, d.day, x.bin FROM days d JOIN (SELECT feature, bin FROM base UNION SELECT feature, bin FROM daily) x
         ON x.feature = d.feature)
SELECT g.feature, g.day, sum(abs(coalesce(dl.p, 0) - coalesce(bs.q, 0))) / 2 AS drift_score,
       sum(abs(coalesce(dl.p, 0) - coalesce(bs.q, 0))) / 2 > 0.3 AS breached
FROM grid g LEFT JOIN daily dl ON dl.feature = g.feature AND dl.day = g.day AND dl.bin = g.bin
LEFT JOIN base bs ON bs.feature = g.feature AND bs.bin = g.bin
GROUP BY g.feature, g.day
"""

# Every transaction is compared with all states of the others that were known before it.
POINT_IN_TIME_TRAINING_TABLE_SQL = """
WITH d AS (
  SELECT * FROM card_txns WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id, ingest_ts ORDER BY ts DESC NULLS LAST, amount DESC NULLS LAST,
      is_fraud DESC NULLS LAST, merchant_id DESC NULLS LAST, merchant_category DESC NULLS LAST, customer_id DESC NULLS LAST,
      card_id DESC NULLS LAST, description DESC NULLS LAST, source_file DESC NULLS LAST) = 1),
s AS (SELECT *, lead(ingest_ts) OVER (PARTITION BY transaction_id ORDER BY ingest_ts) AS replaced FROM d),
r AS (SELECT * FROM s WHERE replaced IS NULL AND ts IS NOT NULL AND merchant_id IS NOT NULL AND customer_id IS NOT NULL
      AND amount IS NOT NULL AND NOT isnan(amount)),
mr AS (SELECT r.transaction_id, count(*) AS n, count(*) FILTER (WHERE s.is_fraud = 1) AS f FROM r JOIN s ON s.merchant_id = r.merchant_id
       AND s.transaction_id <> r.transaction_id AND s.ingest_ts < r.ts AND (s.replaced IS NULL OR s.replaced >= r.ts) GROUP BY 1),
cr AS (SELECT r.transaction_id, count(*) AS n, count(*) FILTER (WHERE s.is_fraud = 1) AS f FROM r JOIN s ON s.customer_id = r.customer_id
       AND s.transaction_id <> r.transaction_id AND s.ingest_ts < r.ts AND (s.replaced IS NULL OR s.replaced >= r.ts) GROUP BY 1)
SELECT r.transaction_id, r.ts, r.amount, CAST(hour(r.ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(dayofweek(r.ts AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week,
       (coalesce(mr.f, 0) + 0.1::DOUBLE) / (coalesce(mr.n, 0) + 10) AS merchant_risk_score,
       (coalesce(cr.f, 0) + 0.1::DOUBLE) / (coalesce(cr.n, 0) + 10) AS customer_risk_score,
       CASE WHEN r.is_fraud = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label
FROM r LEFT JOIN mr USING (transaction_id) LEFT JOIN cr USING (transaction_id)
"""
