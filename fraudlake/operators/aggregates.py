"""Fraud analytics aggregates over card transactions.

Every aggregate is one ``groupBy().agg()`` (or a few unioned ones), which Spark
runs as partial aggregation before the shuffle and final aggregation after
it, so the shuffle carries one row per group and partition.  Rates and
means are rounded exactly by ``fraudlake.functions.numeric``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.numeric import (exact_amount, is_fraud_flag, positive_amount_filter,
                                         round_mean, round_ratio, usable_amount)
from fraudlake.functions.time import (trunc_day, trunc_hour, trunc_month, utc_date, utc_day, utc_day_of_week, utc_hour,
                                      utc_month, utc_year, week_start)
from fraudlake.operators.quantiles import exact_quantiles


def _fraud_count() -> Column:
    return F.count_if(is_fraud_flag("is_fraud"))


def _rate_summary(tx: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Rows, fraud rows, percent fraud rate and mean amount per key, rounded."""
    agg = tx.groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        _fraud_count().alias("fraud_count"),
        F.sum(exact_amount()).alias("_amount_sum"),
        F.count(usable_amount()).alias("_amount_n"),
    )
    return agg


def fraud_by_merchant_category(tx: DataFrame) -> DataFrame:
    """Fraud counts, percent fraud rate and mean amount per merchant category
    over transactions with a positive amount, highest rate first."""
    agg = _rate_summary(tx.where(positive_amount_filter()), F.col("merchant_category"), "merchant_category")
    out = agg.select(
        "merchant_category", "total_transactions", "fraud_count",
        round_ratio("fraud_count", "total_transactions", 2, 100).alias("fraud_rate"),
        round_mean("_amount_sum", "_amount_n", 2).alias("avg_amount"),
    )
    return out.orderBy(F.desc("fraud_rate"), F.asc_nulls_last("merchant_category"))


def fraud_rate_by_hour(tx: DataFrame) -> DataFrame:
    """Percent fraud rate per UTC hour of day, in hour order (NULL hour last)."""
    agg = tx.groupBy(utc_hour("ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("total_transactions"), _fraud_count().alias("fraud_count"))
    return (agg.withColumn("fraud_rate", round_ratio("fraud_count", "total_transactions", 2, 100))
            .orderBy(F.asc_nulls_last("hour_of_day")))


def card_rate_summary(tx: DataFrame) -> DataFrame:
    """Per card: rows, fraud rows, percent fraud rate and mean amount."""
    agg = _rate_summary(tx.where(F.col("card_id").isNotNull()), F.col("card_id"), "card_id")
    return agg.select(
        "card_id", F.col("total_transactions").alias("transaction_count"), "fraud_count",
        round_ratio("fraud_count", "total_transactions", 2, 100).alias("fraud_rate"),
        round_mean("_amount_sum", "_amount_n", 2).alias("avg_amount"))


def high_risk_cards(tx: DataFrame, min_count: int = 10, k: int = 100) -> DataFrame:
    """The ``k`` cards with the highest percent fraud rate among cards with
    more than ``min_count`` transactions; ties by card id.  The limit is the
    report itself: Spark plans it as a per-partition top-k, not a full sort."""
    cards = card_rate_summary(tx).where(F.col("transaction_count") > min_count)
    return cards.orderBy(F.desc("fraud_rate"), F.asc("card_id")).limit(k)


def fraud_kpis_daily(tx: DataFrame) -> DataFrame:
    """Daily volume, fraud count, fraud rate (fraction), mean and fraud amount."""
    fraud = is_fraud_flag()
    agg = tx.groupBy(utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(fraud).alias("fraud_count"),
        F.avg(usable_amount()).alias("avg_amount"),
        F.coalesce(F.sum(F.when(fraud, usable_amount())), F.lit(0.0)).alias("fraud_amount"),
    )
    return agg.select("date", "total_transactions", "fraud_count",
                      (F.col("fraud_count") / F.col("total_transactions")).alias("fraud_rate"),
                      "avg_amount", "fraud_amount")


def _period_measures() -> list[Column]:
    fraud = is_fraud_flag()
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(fraud).alias("fraud_transactions"),
        F.sum(usable_amount()).alias("total_amount"),
        F.coalesce(F.sum(F.when(fraud, usable_amount())), F.lit(0.0)).alias("fraud_amount"),
    ]


def daily_metrics(tx: DataFrame) -> DataFrame:
    """Transaction and fraud totals per UTC calendar day (NULL ts its own row)."""
    return tx.groupBy(utc_year("ts").alias("year"), utc_month("ts").alias("month"),
                      utc_day("ts").alias("day")).agg(*_period_measures())


def period_metrics(tx: DataFrame) -> DataFrame:
    """Totals by day, Monday-based week and month in one result.

    One pass aggregates per day; weeks and months roll the small daily table
    up, so the transactions are scanned and shuffled once.
    """
    fraud = is_fraud_flag()
    daily = (tx.where(F.col("ts").isNotNull())
             .groupBy(utc_date("ts").alias("d")).agg(
                 F.count(F.lit(1)).alias("n"), F.count_if(fraud).alias("f"),
                 F.sum(exact_amount()).alias("a"),
                 F.sum(F.when(fraud, exact_amount())).alias("fa")))
    grains = F.explode(F.array(
        F.struct(F.lit("day").alias("grain"), F.col("d").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), week_start("d").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc("d", "month").alias("period_start")),
    )).alias("g")
    rolled = (daily.select(grains, "n", "f", "a", "fa")
              .groupBy(F.col("g.grain").alias("grain"), F.col("g.period_start").alias("period_start"))
              .agg(F.sum("n").alias("total_transactions"), F.sum("f").alias("fraud_transactions"),
                   F.sum("a").alias("a"), F.sum("fa").alias("fa")))
    return rolled.select("grain", "period_start",
                         F.col("total_transactions").cast("long"), F.col("fraud_transactions").cast("long"),
                         F.col("a").cast("double").alias("total_amount"),
                         F.coalesce(F.col("fa").cast("double"), F.lit(0.0)).alias("fraud_amount"))


# Amount bin edges: (-inf, 0), [0, 10), [10, 50), [50, 100), [100, 500), [500, 1000), [1000, inf).
AMOUNT_BIN_EDGES = [0.0, 10.0, 50.0, 100.0, 500.0, 1000.0]


def bin_index(value: Column, edges: list[float]) -> Column:
    """0-based bin of ``value`` for half-open bins split at ``edges``."""
    idx = F.lit(0)
    for e in edges:
        idx = idx + F.when(value >= e, 1).otherwise(0)
    return idx


def amount_distribution(tx: DataFrame) -> DataFrame:
    """Exact quartiles and fixed-bin counts of amounts, fraud versus legitimate."""
    rows = tx.where(usable_amount().isNotNull()).select(
        is_fraud_flag().alias("is_fraud_label"), F.col("amount"))
    nbins = len(AMOUNT_BIN_EDGES) + 1
    bins = (rows.groupBy("is_fraud_label").agg(
        F.count(F.lit(1)).alias("amount_count"),
        *[F.count_if(bin_index(F.col("amount"), AMOUNT_BIN_EDGES) == i).alias(f"_b{i}") for i in range(nbins)]))
    bins = bins.select("is_fraud_label", "amount_count",
                       F.array(*[F.col(f"_b{i}") for i in range(nbins)]).alias("bin_counts"))
    q = exact_quantiles(rows, ["is_fraud_label"], "amount", [0.25, 0.5, 0.75])
    wide = q.groupBy("is_fraud_label").pivot("percentile", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.toDF("is_fraud_label", "p25", "p50", "p75")
    return bins.join(wide, "is_fraud_label").select(
        "is_fraud_label", "amount_count", "p25", "p50", "p75", "bin_counts")


def fraud_heatmap(tx: DataFrame) -> DataFrame:
    """Transactions, fraud count and fraction fraud rate by UTC weekday and hour."""
    agg = tx.where(F.col("ts").isNotNull()).groupBy(
        utc_day_of_week("ts").alias("day_of_week"), utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("total_transactions"), _fraud_count().alias("fraud_count"))
    return agg.withColumn("fraud_rate", F.col("fraud_count") / F.col("total_transactions"))


CORRELATION_VARIABLES = ["amount", "hour", "day_of_week", "fraud"]


def correlation_matrix(tx: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of amount, hour, weekday and
    the fraud label, from one aggregation of co-moments."""
    rows = tx.where(F.col("ts").isNotNull() & usable_amount().isNotNull() & F.col("is_fraud").isNotNull())
    v = rows.select(F.col("amount").cast("double").alias("amount"),
                    utc_hour("ts").cast("double").alias("hour"),
                    utc_day_of_week("ts").cast("double").alias("day_of_week"),
                    F.when(F.col("is_fraud") == 1, 1.0).otherwise(0.0).alias("fraud"))
    names = CORRELATION_VARIABLES
    aggs = [F.var_pop(c).alias(f"var_{c}") for c in names]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs += [F.corr(a, b).alias(f"corr_{a}_{b}") for a, b in pairs]
    stats = v.agg(*aggs)
    corr_of = {frozenset(p): f"corr_{p[0]}_{p[1]}" for p in pairs}
    cells = []
    for a in names:
        for b in names:
            if a == b:
                val = F.when(F.col(f"var_{a}") > 0, F.lit(1.0))
            else:
                val = F.when((F.col(f"var_{a}") > 0) & (F.col(f"var_{b}") > 0),
                             F.col(corr_of[frozenset((a, b))]))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  val.cast("double").alias("correlation")))
    return stats.select(F.inline(F.array(*cells)))


APPROX_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount percentiles per merchant category.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges
    sketches across partitions, so a hot category costs no more memory than a
    small one; the rank error is at most 1 / ``accuracy``.
    """
    rows = tx.where(usable_amount().isNotNull())
    agg = rows.groupBy("merchant_category").agg(
        F.percentile_approx("amount", APPROX_PERCENTILES, accuracy).alias("_q"),
        F.count(F.lit(1)).alias("amount_count"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_PERCENTILES]).alias("percentile"),
                         F.col("_q").alias("amount"))
    return agg.select("merchant_category", F.inline(pairs), "amount_count").select(
        "merchant_category", "percentile", "amount", "amount_count")


def scoring_service_metrics(log: DataFrame) -> DataFrame:
    """Per endpoint: requests, successes (status 200), errors, error rate and
    mean latency of successful calls."""
    ok = F.col("status_code") == 200
    agg = log.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(ok).alias("success_count"),
        F.avg(F.when(ok, F.col("latency_ms"))).alias("avg_latency_ms"))
    return agg.select("endpoint", "request_count", "success_count",
                      (F.col("request_count") - F.col("success_count")).alias("error_count"),
                      ((F.col("request_count") - F.col("success_count")) / F.col("request_count")).alias("error_rate"),
                      "avg_latency_ms")


def run_counts(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows processed and fraud rows among them (label 1 or 1.0)."""
    return df.agg(F.count(F.lit(1)).alias("rows_written"),
                  F.count_if(F.coalesce(F.col(label) == 1, F.lit(False))).alias("fraud_rows"))


def card_features(tx: DataFrame) -> DataFrame:
    """Per-card spending profile (NULL card its own group)."""
    amt = usable_amount()
    return tx.groupBy("card_id").agg(
        F.count("transaction_id").alias("transaction_count"),
        F.avg(amt).alias("avg_amount"), F.max(amt).alias("max_amount"),
        F.min(amt).alias("min_amount"), F.stddev_samp(amt).alias("std_amount"),
        F.count_distinct("merchant_category").alias("unique_merchant_categories"),
        F.count_distinct("merchant_id").alias("unique_merchants"))


def card_hour_features(tx: DataFrame) -> DataFrame:
    """Per card and UTC hour of day: transactions and their mean amount."""
    return tx.groupBy("card_id", utc_hour("ts").alias("hour")).agg(
        F.count("transaction_id").alias("transactions_in_hour"),
        F.avg(usable_amount()).alias("avg_amount_in_hour"))


def card_category_features(tx: DataFrame) -> DataFrame:
    """Per card and merchant category: transactions and total amount."""
    return tx.groupBy("card_id", "merchant_category").agg(
        F.count("transaction_id").alias("category_transaction_count"),
        F.sum(usable_amount()).alias("category_total_amount"))


def card_totals(tx: DataFrame) -> DataFrame:
    """Per non-NULL card: all rows, amount total and fraud rows."""
    return tx.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(usable_amount()).alias("total_amount"),
        _fraud_count().alias("fraud_count"))


def fraud_metrics(tx: DataFrame) -> DataFrame:
    """Daily fraud metrics; the mean fraud amount counts legitimate rows as 0."""
    fraud = is_fraud_flag()
    per_row = F.when(fraud & usable_amount().isNull(), F.lit(None)).otherwise(
        F.when(fraud, F.col("amount")).otherwise(F.lit(0.0)))
    return tx.groupBy(utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        _fraud_count().alias("fraud_count"),
        F.avg(per_row).alias("avg_fraud_amount"))


def dashboard_buckets(ts: str = "ts") -> dict[str, Column]:
    """Hour, day and month starts of ``ts`` in UTC."""
    return {"hour": trunc_hour(ts), "day": trunc_day(ts), "month": trunc_month(ts)}


def arrival_lateness(tx: DataFrame) -> DataFrame:
    """Per UTC day of event time: deliveries, how many arrived more than an hour
    and more than a day after the event, and the exact median, 99th percentile
    and maximum delay in seconds.  It tells how long a stream must wait for
    late rows before closing a window."""
    rows = tx.where(F.col("ts").isNotNull()).select(
        utc_date("ts").alias("day"),
        ((F.unix_micros("ingest_ts") - F.unix_micros("ts")) / 1_000_000).alias("delay_seconds"))
    counts = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("delay_seconds") > 3600).alias("late_over_hour"),
        F.count_if(F.col("delay_seconds") > 86400).alias("late_over_day"),
        F.max("delay_seconds").alias("max_delay_seconds"))
    q = exact_quantiles(rows.where(F.col("delay_seconds").isNotNull()), ["day"], "delay_seconds", [0.5, 0.99])
    wide = q.groupBy("day").agg(F.max(F.when(F.col("percentile") == 0.5, F.col("quantile"))).alias("median_delay_seconds"),
                                F.max(F.when(F.col("percentile") == 0.99, F.col("quantile"))).alias("p99_delay_seconds"))
    return counts.join(wide, "day", "left").select(
        "day", "deliveries", "late_over_hour", "late_over_day", "median_delay_seconds", "p99_delay_seconds",
        "max_delay_seconds")
