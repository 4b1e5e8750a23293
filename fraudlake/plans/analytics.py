"""Analytics queries over the lake's tables.

Each query takes a session and the folder holding the tables and returns a
lazy DataFrame.  Where plain SQL states the same result, the SQL sits beside
the query as a constant named for what it computes; it is written for DuckDB
over views named like the tables and serves as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.operators import aggregates as agg
from fraudlake.sources.tables import read_table


def fraud_by_merchant_category(spark: SparkSession, root: str) -> DataFrame:
    """Fraud counts, percent fraud rate and mean amount per merchant category
    over transactions with a positive amount, highest rate first."""
    return agg.fraud_by_merchant_category(read_table(spark, root, "card_txns"))


FRAUD_BY_MERCHANT_CATEGORY_SQL = """
WITH t AS (
  SELECT merchant_category, count(*) AS n,
         count(*) FILTER (WHERE is_fraud = 1) AS f,
         sum(CAST(amount AS DECIMAL(38,6))) AS s
  FROM card_txns WHERE amount > 0 AND NOT isnan(amount)
  GROUP BY merchant_category)
SELECT merchant_category, n AS total_transactions, f AS fraud_count,
       CAST((20000 * f + n) // (2 * n) AS DOUBLE) / 100 AS fraud_rate,
       CAST((2 * CAST(s * 1000000 AS HUGEINT) + n * 10000) // (2 * n * 10000) AS DOUBLE) / 100 AS avg_amount
FROM t ORDER BY fraud_rate DESC, merchant_category ASC NULLS LAST
"""


def fraud_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Percent fraud rate per UTC hour of day, in hour order."""
    return agg.fraud_rate_by_hour(read_table(spark, root, "card_txns"))


FRAUD_RATE_BY_HOUR_SQL = """
WITH t AS (
  SELECT CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS n,
         count(*) FILTER (WHERE is_fraud = 1) AS f
  FROM card_txns GROUP BY 1)
SELECT hour_of_day, n AS total_transactions, f AS fraud_count,
       CAST((20000 * f + n) // (2 * n) AS DOUBLE) / 100 AS fraud_rate
FROM t ORDER BY hour_of_day NULLS LAST
"""


def high_risk_cards(spark: SparkSession, root: str) -> DataFrame:
    """The 100 cards with the highest percent fraud rate among cards with
    more than ten transactions."""
    return agg.high_risk_cards(read_table(spark, root, "card_txns"))


HIGH_RISK_CARDS_SQL = """
WITH t AS (
  SELECT card_id, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS f,
         sum(CAST(CASE WHEN NOT isnan(amount) THEN amount END AS DECIMAL(38,6))) AS s,
         count(amount) FILTER (WHERE NOT isnan(amount)) AS m
  FROM card_txns WHERE card_id IS NOT NULL GROUP BY card_id),
r AS (
  SELECT card_id, n AS transaction_count, f AS fraud_count,
         CAST((20000 * f + n) // (2 * n) AS DOUBLE) / 100 AS fraud_rate,
         CASE WHEN m > 0 THEN sign(s) * CAST((2 * abs(CAST(s * 1000000 AS HUGEINT)) + m * 10000)
              // (2 * m * 10000) AS DOUBLE) / 100 END AS avg_amount
  FROM t WHERE n > 10)
SELECT * FROM r ORDER BY fraud_rate DESC, card_id ASC LIMIT 100
"""


def scoring_service_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Scoring service health per endpoint."""
    return agg.scoring_service_metrics(read_table(spark, root, "scoring_requests"))


SCORING_SERVICE_METRICS_SQL = """
SELECT endpoint, count(*) AS request_count,
       count(*) FILTER (WHERE status_code = 200) AS success_count,
       count(*) FILTER (WHERE status_code <> 200) AS error_count,
       (count(*) FILTER (WHERE status_code <> 200)) / count(*) AS error_rate,
       avg(latency_ms) FILTER (WHERE status_code = 200) AS avg_latency_ms
FROM scoring_requests GROUP BY endpoint
"""


def fraud_kpis_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily fraud KPIs and timeline."""
    return agg.fraud_kpis_daily(read_table(spark, root, "card_txns"))


FRAUD_KPIS_DAILY_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate,
       avg(amount) FILTER (WHERE NOT isnan(amount)) AS avg_amount,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount) AND is_fraud = 1), 0) AS fraud_amount
FROM card_txns GROUP BY 1
"""


def period_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Transaction and fraud totals by day, Monday week and month."""
    return agg.period_metrics(read_table(spark, root, "card_txns"))


PERIOD_METRICS_SQL = """
WITH t AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS d, is_fraud,
                  CASE WHEN NOT isnan(amount) THEN amount END AS a
           FROM card_txns WHERE ts IS NOT NULL),
g AS (SELECT 'day' AS grain, d AS period_start, is_fraud, a FROM t
      UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), is_fraud, a FROM t
      UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), is_fraud, a FROM t)
SELECT grain, period_start, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_transactions,
       sum(a) AS total_amount, coalesce(sum(a) FILTER (WHERE is_fraud = 1), 0) AS fraud_amount
FROM g GROUP BY grain, period_start
"""


def amount_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles and fixed-bin counts of fraud and legitimate amounts."""
    return agg.amount_distribution(read_table(spark, root, "card_txns"))


AMOUNT_DISTRIBUTION_SQL = """
WITH t AS (SELECT coalesce(is_fraud = 1, false) AS is_fraud_label, amount
           FROM card_txns WHERE amount IS NOT NULL AND NOT isnan(amount))
SELECT is_fraud_label, count(*) AS amount_count,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75,
       [count(*) FILTER (WHERE amount < 0), count(*) FILTER (WHERE amount >= 0 AND amount < 10),
        count(*) FILTER (WHERE amount >= 10 AND amount < 50), count(*) FILTER (WHERE amount >= 50 AND amount < 100),
        count(*) FILTER (WHERE amount >= 100 AND amount < 500), count(*) FILTER (WHERE amount >= 500 AND amount < 1000),
        count(*) FILTER (WHERE amount >= 1000)] AS bin_counts
FROM t GROUP BY is_fraud_label
"""


def fraud_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Fraud by UTC weekday (Sunday 1) and hour."""
    return agg.fraud_heatmap(read_table(spark, root, "card_txns"))


FRAUD_HEATMAP_SQL = """
SELECT CAST(dayofweek(ts AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week,
       CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate
FROM card_txns WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of amount, hour, weekday and the fraud label."""
    return agg.correlation_matrix(read_table(spark, root, "card_txns"))


CORRELATION_MATRIX_SQL = """
WITH v AS (
  SELECT amount, CAST(hour(ts AT TIME ZONE 'UTC') AS DOUBLE) AS hour,
         CAST(dayofweek(ts AT TIME ZONE 'UTC') + 1 AS DOUBLE) AS day_of_week,
         CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END AS fraud
  FROM card_txns WHERE ts IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND is_fraud IS NOT NULL),
p AS (SELECT row_number() OVER () AS rid, * FROM v),
a AS (SELECT rid, col_a, x FROM p UNPIVOT (x FOR col_a IN (amount, hour, day_of_week, fraud))),
b AS (SELECT rid, col_b, y FROM p UNPIVOT (y FOR col_b IN (amount, hour, day_of_week, fraud)))
SELECT col_a, col_b,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN
            CASE WHEN col_a = col_b THEN 1.0 ELSE corr(x, y) END END AS correlation
FROM a JOIN b USING (rid) GROUP BY col_a, col_b
"""


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles per merchant category."""
    return agg.approx_amount_quantiles(read_table(spark, root, "card_txns"))


def card_hour_features(spark: SparkSession, root: str) -> DataFrame:
    """Per card and hour of day: transactions and mean amount."""
    return agg.card_hour_features(read_table(spark, root, "card_txns"))


CARD_HOUR_FEATURES_SQL = """
SELECT card_id, CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(transaction_id) AS transactions_in_hour,
       avg(amount) FILTER (WHERE NOT isnan(amount)) AS avg_amount_in_hour
FROM card_txns GROUP BY 1, 2
"""


def card_category_features(spark: SparkSession, root: str) -> DataFrame:
    """Per card and merchant category: transactions and total amount."""
    return agg.card_category_features(read_table(spark, root, "card_txns"))


CARD_CATEGORY_FEATURES_SQL = """
SELECT card_id, merchant_category, count(transaction_id) AS category_transaction_count,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS category_total_amount
FROM card_txns GROUP BY 1, 2
"""


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily transaction and fraud totals."""
    return agg.daily_metrics(read_table(spark, root, "card_txns"))


DAILY_METRICS_SQL = """
SELECT CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(month(ts AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(ts AT TIME ZONE 'UTC') AS INTEGER) AS day, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_transactions,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS total_amount,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount) AND is_fraud = 1), 0) AS fraud_amount
FROM card_txns GROUP BY 1, 2, 3
"""

CARD_FEATURES_SQL = """
SELECT card_id, count(transaction_id) AS transaction_count,
       avg(amount) FILTER (WHERE NOT isnan(amount)) AS avg_amount,
       max(amount) FILTER (WHERE NOT isnan(amount)) AS max_amount,
       min(amount) FILTER (WHERE NOT isnan(amount)) AS min_amount,
       stddev_samp(amount) FILTER (WHERE NOT isnan(amount)) AS std_amount,
       count(DISTINCT merchant_category) AS unique_merchant_categories,
       count(DISTINCT merchant_id) AS unique_merchants
FROM card_txns GROUP BY card_id
"""

FRAUD_METRICS_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       avg(CASE WHEN is_fraud = 1 THEN (CASE WHEN isnan(amount) THEN NULL ELSE amount END) ELSE 0.0 END)
         AS avg_fraud_amount
FROM card_txns GROUP BY 1
"""


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """How late transactions arrive, per day of event time."""
    return agg.arrival_lateness(read_table(spark, root, "card_txns"))


ARRIVAL_LATENESS_SQL = """
WITH r AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
                  (epoch_us(ingest_ts) - epoch_us(ts)) / 1000000.0 AS d
           FROM card_txns WHERE ts IS NOT NULL)
SELECT day, count(*) AS deliveries, count(*) FILTER (WHERE d > 3600) AS late_over_hour,
       count(*) FILTER (WHERE d > 86400) AS late_over_day, quantile_cont(d, 0.5) AS median_delay_seconds,
       quantile_cont(d, 0.99) AS p99_delay_seconds, max(d) AS max_delay_seconds
FROM r GROUP BY day
"""
