"""Fraud classifier: training table, split, scaling, weights, training,
scoring and evaluation with Spark ML.

The model is one ``PipelineModel``: a SQL scaling stage whose statistics come
from the training side only, a vector assembler and boosted trees.  Saving
and loading the pipeline keeps scaler and trees together, and the same
artefact scores tables and streams.
"""

from __future__ import annotations

import json
from math import factorial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.numeric import is_fraud_flag, usable
from fraudlake.functions.time import utc_day_of_week, utc_hour
from fraudlake.operators.ranking import auc
from fraudlake.operators.windows import with_entity_risk

FEATURES = ["amount", "hour", "day_of_week", "merchant_risk_score", "customer_risk_score"]
THRESHOLD = 0.5

# Quality floors of the fraud class metrics.
FLOORS = {"accuracy": 0.95, "precision": 0.90, "recall": 0.90, "f1": 0.90}

# Boosted-tree settings: rounds, learning rate, depth, patience on validation AUC.
# Spark cannot cap the number of leaves (the model is specified with 31-leaf
# trees), so leaves must hold at least 100 training rows instead; 256 bins per
# feature also makes split finding use every row on small tables, so the model
# does not depend on how the rows happen to be partitioned.
GBT_PARAMS = {"max_rounds": 100, "step_size": 0.1, "max_depth": 7, "patience": 10, "seed": 42,
              "min_leaf_rows": 100, "max_bins": 256}


def is_trainable() -> Column:
    """True for transactions with an id, time, merchant, customer and usable amount."""
    needed = F.lit(True)
    for c in ("transaction_id", "ts", "merchant_id", "customer_id"):
        needed = needed & F.col(c).isNotNull()
    return needed & usable(F.col("amount"))


def trainable(current: DataFrame) -> DataFrame:
    """The trainable current transactions and their ``label`` (1.0 for fraud)."""
    return current.where(is_trainable()).withColumn("label", F.when(is_fraud_flag(), 1.0).otherwise(0.0))


def training_table(current: DataFrame) -> DataFrame:
    """One row per trainable transaction: the five features and the label."""
    # Risk history counts every current transaction, also those not trained on.  These are marked
    # first, so that the ids of merchants and customers needn't be kept for the check.
    marked = current.select("*", is_trainable().alias("_trainable"), F.when(is_fraud_flag(), 1.0).otherwise(0.0).alias("label"))
    return with_entity_risk(marked).where("_trainable").select(
        "transaction_id", "ts", "merchant_id", "customer_id",
        F.col("amount").cast("double").alias("amount"),
        utc_hour("ts").cast("double").alias("hour"),
        utc_day_of_week("ts").cast("double").alias("day_of_week"),
        "merchant_risk_score", "customer_risk_score", "label")


def validation_flag(id_col: Column, fraction: float = 0.2, seed: int = 42) -> Column:
    """True for the validation side.  The side is a hash of the seed and the
    id only, so it does not depend on partitioning or row order and adding
    rows never moves existing ones."""
    h = F.xxhash64(F.lit(seed), id_col)
    u = F.pmod(h, F.lit(1_000_000_007)).cast("double") / 1_000_000_007.0
    return u < fraction


def split_train_validation(table: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return table.withColumn("is_validation", validation_flag(F.col("transaction_id"), fraction, seed))


def training_stats(table: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """One row of mean and population std per feature over training-side rows."""
    train = table.where(~F.col("is_validation"))
    return train.agg(*[F.avg(c).alias(f"{c}_mean") for c in cols],
                     *[F.stddev_pop(c).alias(f"{c}_std") for c in cols])


def scaling_sql(stats: dict[str, float], cols: list[str] = FEATURES) -> str:
    """SQL of the scaling stage: (x - mean) / std, or x - mean when std is 0."""
    parts = []
    for c in cols:
        m, s = stats[f"{c}_mean"], stats[f"{c}_std"]
        expr = f"(`{c}` - ({m!r}D))" + (f" / ({s!r}D)" if s and s > 0 else "")
        parts.append(f"CAST({expr} AS DOUBLE) AS `{c}_scaled`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def standardize(table: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Centre and scale the features with training-side statistics; the
    statistics are scalar subqueries, so no join is needed."""
    stats = training_stats(table, cols)
    out = table
    for c in cols:
        m = stats.select(f"{c}_mean").scalar()
        s = stats.select(f"{c}_std").scalar()
        out = out.withColumn(c, F.when(s > 0, (F.col(c) - m) / s).otherwise(F.col(c) - m))
    return out


def class_weights(table: DataFrame) -> DataFrame:
    """Per label present: row count and weight n / (classes * count)."""
    counts = table.groupBy("label").agg(F.count(F.lit(1)).alias("row_count"))
    n = table.agg(F.count(F.lit(1))).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select("label", "row_count", (n / (k * F.col("row_count"))).alias("weight"))


def with_weights(table: DataFrame) -> DataFrame:
    """Training rows with their class weight; the weight table has one row per
    class, so its broadcast is bounded by the number of classes."""
    return table.join(F.broadcast(class_weights(table).select("label", "weight")), "label")


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{c}_scaled" for c in FEATURES], outputCol="features")


def probability_of_fraud(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability")).getItem(1)


def _per_round_validation_auc(model, val: DataFrame, known: int = 0) -> list[float]:
    """Validation AUC after each boosting round but the first ``known``, from the
    trees' own outputs.

    Each tree adds one prediction column; the weighted running sum over the
    array of predictions gives the margin after every round, so the plan
    grows linearly with the number of rounds."""
    scored = val
    for i, tree in enumerate(model.trees):
        scored = tree.setPredictionCol(f"_tree{i}").transform(scored)
    preds = F.array(*[F.lit(float(w)) * F.col(f"_tree{i}") for i, w in enumerate(model.treeWeights)])
    steps = scored.select((F.col("label") == 1.0).alias("_y"), preds.alias("_p"))
    running = F.aggregate("_p", F.array().cast("array<double>"),
                          lambda acc, x: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + x)))
    # The AUC reads the margins twice; keep them so the trees are applied once.
    margins = steps.select("_y", F.slice(running, known + 1, len(model.trees)).alias("_m")).persist()
    rounds = margins.select("_y", F.posexplode("_m").alias("round", "margin"))
    by_round = auc(rounds, ["round"], "margin", "_y").orderBy("round").collect()
    margins.unpersist()
    return [r["auc"] if r["auc"] is not None else 0.0 for r in by_round]


def best_round(aucs: list[float], patience: int) -> int:
    """1-based round of the best validation AUC, stopping once ``patience``
    rounds pass without improvement."""
    best, best_k = float("-inf"), 0
    for k, a in enumerate(aucs, start=1):
        if a > best:
            best, best_k = a, k
        elif k - best_k >= patience:
            break
    return best_k


def _gbt(rounds: int, params: dict) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                         maxIter=rounds, stepSize=params["step_size"], maxDepth=params["max_depth"],
                         minInstancesPerNode=params["min_leaf_rows"], maxBins=params["max_bins"],
                         seed=params["seed"], subsamplingRate=1.0, featureSubsetStrategy="all")


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model that a fit of only ``rounds`` rounds gives: the first trees of ``model``."""
    java, jvm = model._java_obj, SparkSession.active()._jvm
    trees = JavaWrapper._new_java_array(list(java.trees())[:rounds], jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel)
    weights = JavaWrapper._new_java_array(model.treeWeights[:rounds], jvm.double)
    return GBTClassificationModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.GBTClassificationModel", java.uid(), trees, weights, java.numFeatures(), java.numClasses()))


def train_classifier(table: DataFrame, params: dict | None = None) -> tuple[PipelineModel, int]:
    """Fit scaler and boosted trees on the training side, stopping when the
    validation AUC has not improved for ``patience`` rounds.

    Spark's boosting cannot resume a fit, but without subsampling it is
    deterministic: a fit of r rounds equals the first r rounds of any longer
    fit.  So the trees are fitted for twice ``patience + 1`` rounds, the AUC of
    every round is read from the trees' own outputs, and the fit is doubled
    only while the best round is still within ``patience`` of the end.  The
    final model is the first trees of the last fit, up to the best round.
    """
    params = dict(GBT_PARAMS, **(params or {}))
    stats = training_stats(table).first().asDict()
    scale = SQLTransformer(statement=scaling_sql(stats))
    train = with_weights(table.where(~F.col("is_validation")))
    val = table.where(F.col("is_validation"))
    prep = Pipeline(stages=[scale, _assembler()]).fit(train)
    train_vectors = prep.transform(train).select("features", "label", "weight").cache()
    val_vectors = prep.transform(val).select("features", "label").cache()
    limit, patience = params["max_rounds"], params["patience"]
    rounds, aucs = min(limit, 2 * (patience + 1)), []
    while True:
        fitted = _gbt(rounds, params).fit(train_vectors)
        # The first rounds are those of the fit before, whose AUC is known.
        aucs += _per_round_validation_auc(fitted, val_vectors, len(aucs))
        best = max(1, best_round(aucs, patience))
        if rounds >= limit or len(aucs) - best >= patience:
            break
        rounds = min(limit, rounds * 2)
    trees = first_rounds(fitted, best)
    train_vectors.unpersist()
    val_vectors.unpersist()
    return PipelineModel(stages=[*prep.stages, trees]), best


def train_random_forest(table: DataFrame, trees: int = 50, depth: int = 7, seed: int = 42) -> PipelineModel:
    stats = training_stats(table).first().asDict()
    train = with_weights(table.where(~F.col("is_validation")))
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                numTrees=trees, maxDepth=depth, seed=seed,
                                minInstancesPerNode=GBT_PARAMS["min_leaf_rows"], maxBins=GBT_PARAMS["max_bins"])
    return Pipeline(stages=[SQLTransformer(statement=scaling_sql(stats)), _assembler(), rf]).fit(train)


def score(model: PipelineModel, rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows with ``fraud_probability`` and the decision (strictly above threshold)."""
    scored = model.transform(rows)
    p = probability_of_fraud(scored)
    keep = [c for c in rows.columns]
    return scored.select(*keep, p.alias("fraud_probability")).withColumns({
        "threshold": F.lit(threshold), "is_fraud": F.col("fraud_probability") > threshold})


def explain_scores(model: PipelineModel, rows: DataFrame, means: dict[str, float]) -> DataFrame:
    """How far each feature moved the fraud probability of each row.

    ``rows`` has a unique ``transaction_id`` and the features.  A row is scored
    with every subset of its features, the others at their ``means``.  A
    feature's ``contribution`` is its Shapley value: what it adds to the
    probability, averaged over all orders in which the features can join.  The
    contributions of a row add up to ``fraud_probability - base_probability``,
    the latter being the probability at the means."""
    n = len(FEATURES)
    subset = F.explode(F.sequence(F.lit(0), F.lit(2 ** n - 1))).alias("subset")

    def has(i: int) -> Column:
        return F.col("subset").bitwiseAND(1 << i) != 0

    mixed = rows.select("transaction_id", *[F.col(c).cast("double").alias(f"own_{c}") for c in FEATURES], subset)
    mixed = mixed.withColumns({c: F.when(has(i), F.col(f"own_{c}")).otherwise(F.lit(means[c])) for i, c in enumerate(FEATURES)})
    # The share of orders in which exactly k given features come before another one.
    shares = F.array(*[F.lit(factorial(k) * factorial(n - k - 1) / factorial(n)) for k in range(n)])
    size = F.bit_count("subset")
    joined, absent = F.get(shares, size - 1), F.get(shares, size)
    p = F.col("fraud_probability")
    scored = score(model, mixed).groupBy("transaction_id").agg(
        *[F.first(f"own_{c}").alias(c) for c in FEATURES],
        *[F.sum(F.when(has(i), joined * p).otherwise(-absent * p)).alias(f"gain_{c}") for i, c in enumerate(FEATURES)],
        F.max(F.when(F.col("subset") == 2 ** n - 1, p)).alias("fraud_probability"),
        F.max(F.when(F.col("subset") == 0, p)).alias("base_probability"))
    gains = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("feature_value"), F.col(f"gain_{c}").alias("contribution"))
                               for c in FEATURES]))
    return scored.select("transaction_id", gains, "fraud_probability", "base_probability")


def features_json() -> Column:
    """The five unscaled features as a JSON object, NULLs written out."""
    return F.to_json(F.struct(*FEATURES), {"ignoreNullFields": "false"})


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) pairs of the trees, summing to 1."""
    trees = model.stages[-1]
    imp = trees.featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    return [(f, float(v) / total) for f, v in zip(FEATURES, imp)]


def classification_metrics(scored: DataFrame, groups: list[str], actual: Column, predicted: Column) -> DataFrame:
    """Counts and accuracy, precision, recall, F1 of the fraud class per group;
    each ratio is 0 when its denominator is 0."""
    agg = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(actual & predicted).alias("tp"), F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"), F.count_if(~actual & ~predicted).alias("tn"))

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(*groups, "rows", "tp", "fp", "fn", "tn",
                      ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
                      prec.alias("precision"), rec.alias("recall"),
                      ratio(2 * prec * rec, prec + rec).alias("f1"))


def quality_gate(metrics: DataFrame, groups: list[str], floors: dict[str, float] = FLOORS) -> DataFrame:
    """One row per group and metric with its floor and whether it passes
    (a value equal to the floor passes)."""
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                               F.lit(f).alias("floor")) for m, f in floors.items()])
    out = metrics.select(*groups, F.inline(cells))
    return out.withColumn("passed", F.col("value") >= F.col("floor"))


def model_metadata(version: str, rounds: int, extra: dict | None = None) -> str:
    return json.dumps(dict({"model_version": version, "rounds": rounds}, **(extra or {})))
