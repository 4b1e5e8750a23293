"""Lookups and enrichments of transactions.

Dimension sides (merchants, analyses, identities) are reduced to one row per
key before the join, so every join is many-to-one or one-to-one on an exact
key.  No side is forced into a broadcast: their sizes grow with the data, so
adaptive execution picks a broadcast only when the runtime size is below the
session threshold, and otherwise a sort-merge join whose skewed partitions
it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.numeric import is_fraud_flag, usable_amount
from fraudlake.functions.time import trunc_day, trunc_hour, trunc_month
from fraudlake.operators.aggregates import card_totals
from fraudlake.operators.current import current_merchants, latest_analyses


def enrich_with_card_totals(tx: DataFrame) -> DataFrame:
    """Attach per-card totals to every row; a NULL card gets NULL totals."""
    return tx.join(card_totals(tx), "card_id", "left").select(*tx.columns, "transaction_count",
                                                              "total_amount", "fraud_count")


def join_merchants(tx: DataFrame, feed: DataFrame) -> DataFrame:
    """Every transaction with its merchant's latest record (NULL when absent)."""
    m = current_merchants(feed).select("merchant_id", "merchant_name", "category", "location", "risk_level")
    return tx.join(m, "merchant_id", "left")


def join_fraud_analysis(tx: DataFrame, analyses: DataFrame) -> DataFrame:
    """Every transaction with its latest analysis (latest time, ties to the
    greatest id); NULL when none.  A NULL score of the latest analysis stays
    NULL rather than falling back to an older one."""
    a = latest_analyses(analyses).select("transaction_id", "analysis_id", "risk_score",
                                         "model_version", "analysis_timestamp")
    return tx.join(a, "transaction_id", "left")


def join_identity(tx: DataFrame, identity: DataFrame) -> DataFrame:
    """Transactions with each distinct device row seen on them (left join)."""
    ident = identity.dropDuplicates().select("transaction_id", "device_id", "device_type",
                                             "device_info", "observed_at")
    return tx.join(ident, "transaction_id", "left")


def dashboard_dataset(current: DataFrame, analyses: DataFrame) -> DataFrame:
    """One row per current transaction with its label, latest risk score and
    UTC hour, day and month buckets."""
    scored = join_fraud_analysis(current, analyses)
    return scored.select(
        "transaction_id", "customer_id", F.col("ts").alias("timestamp"), "amount", "merchant_category",
        is_fraud_flag().alias("is_fraud"), "risk_score",
        trunc_hour("ts").alias("hour"), trunc_day("ts").alias("day"), trunc_month("ts").alias("month"))


def merchant_fraud_summary(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Per merchant: volume, fraud count, fraction rate and fraud amount, with
    the current name, category and risk level.  Transactions are aggregated
    per merchant before the join, so a hot merchant joins as one row."""
    fraud = is_fraud_flag()
    per = (current.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("total_transactions"), F.count_if(fraud).alias("fraud_count"),
        F.coalesce(F.sum(F.when(fraud, usable_amount())), F.lit(0.0)).alias("fraud_amount")))
    m = current_merchants(feed).select("merchant_id", "merchant_name", "category", "risk_level")
    return per.join(m, "merchant_id", "left").select(
        "merchant_id", "total_transactions", "fraud_count",
        (F.col("fraud_count") / F.col("total_transactions")).alias("fraud_rate"),
        "fraud_amount", "merchant_name", "category", "risk_level")


def surrogate_key(*cols: str):
    """A stable key from natural key columns (NULL-safe)."""
    return F.md5(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]))


def star_schema(current: DataFrame, feed: DataFrame) -> dict[str, DataFrame]:
    """Transaction facts with card, customer, merchant and date dimensions.

    Surrogate keys are hashes of the natural keys, so facts get their keys
    by projection and need no join back to the dimensions.  Every fact has its
    row in each dimension: missing keys belong to a member without a natural
    key, missing dates to 1900-01-01, and merchants that the feed lacks have a
    row without details.
    """
    from fraudlake.functions.time import utc_date
    facts = current.select(
        "transaction_id", surrogate_key("card_id").alias("card_key"),
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("merchant_id").alias("merchant_key"),
        F.coalesce(utc_date("ts"), F.lit("1900-01-01").cast("date")).alias("date_key"), "ts", "amount", is_fraud_flag().alias("is_fraud"))
    cards = (current.groupBy("card_id").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count_distinct("customer_id").alias("customer_count"))
        .withColumn("card_key", surrogate_key("card_id")))
    customers = (current.groupBy("customer_id").agg(
        F.min("ts").alias("first_seen"), F.count_distinct("card_id").alias("card_count"))
        .withColumn("customer_key", surrogate_key("customer_id")))
    known = current_merchants(feed)
    unlisted = current.select("merchant_id").distinct().join(known, "merchant_id", "left_anti")
    merchants = (known.unionByName(unlisted, allowMissingColumns=True)
                 .withColumn("merchant_key", surrogate_key("merchant_id")))
    dates = (facts.select("date_key").distinct()
             .withColumns({"year": F.year("date_key"), "month": F.month("date_key"),
                           "day": F.dayofmonth("date_key"),
                           "day_of_week": F.dayofweek("date_key")}))
    return {"fact_transactions": facts, "dim_card": cards, "dim_customer": customers,
            "dim_merchant": merchants, "dim_date": dates}
