"""Reports in SQL over the published catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.plans.jobs import publish_lake
from fraudlake.sources.catalog import run_sql

# Fraud by month, merchant category and risk level with all subtotals.  Rows are
# first added up per card, so the subtotals expand these sums and not the rows.
# ``gone`` has a bit for each column that a subtotal leaves out.  A card's sums are
# together, so its first one in each group counts it and no task keeps a set of cards.
FRAUD_REPORT = """
WITH deliveries AS (
  SELECT max(struct(ingest_ts, ts, amount, is_fraud, merchant_id, merchant_category, customer_id, card_id)) AS t
  FROM IDENTIFIER(:database || '.transactions') WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
risk AS (
  SELECT merchant_id, max_by(risk_level, updated_at) AS risk_level
  FROM IDENTIFIER(:database || '.merchants') GROUP BY merchant_id),
by_card AS (
  SELECT trunc(date_from_unix_date(CAST(floor(unix_micros(t.ts) / 86400000000) AS INT)), 'MM') AS month,
         t.merchant_category, risk_level, t.card_id, count(*) AS n, count_if(t.is_fraud = 1) AS frauds,
         sum(CASE WHEN t.is_fraud = 1 AND NOT isnan(t.amount) THEN t.amount END) AS amount
  FROM deliveries LEFT JOIN risk ON risk.merchant_id = t.merchant_id
  GROUP BY ALL),
cards AS (
  SELECT card_id, collect_list(struct(month, merchant_category, risk_level, n, frauds, amount)) AS parts
  FROM by_card GROUP BY card_id),
subtotals AS (
  SELECT card_id, parts, gone, transform(parts, p -> struct(
           if(gone & 4 = 0, p.month, NULL) AS month, if(gone & 2 = 0, p.merchant_category, NULL) AS merchant_category,
           if(gone & 1 = 0, p.risk_level, NULL) AS risk_level)) AS groups
  FROM cards LATERAL VIEW explode(sequence(0, 7)) AS gone),
expanded AS (
  SELECT gone, groups[i] AS g, part.n, part.frauds, part.amount,
         card_id IS NOT NULL AND array_position(groups, groups[i]) = i + 1 AS counts_card
  FROM subtotals LATERAL VIEW posexplode(parts) AS i, part)
SELECT concat_ws(',', if(gone & 4 = 0, 'month', NULL), if(gone & 2 = 0, 'merchant_category', NULL),
                 if(gone & 1 = 0, 'risk_level', NULL)) AS grouped_by,
       g.month, g.merchant_category, g.risk_level, sum(n) AS total_transactions, sum(frauds) AS fraud_count,
       coalesce(sum(amount), 0) AS fraud_amount, count_if(counts_card) AS card_count
FROM expanded GROUP BY gone, g.month, g.merchant_category, g.risk_level
"""


def query_warehouse(spark: SparkSession, root: str, query: str, args: dict | None = None) -> DataFrame:
    """Publish the tables of ``root`` that the catalog lacks and run ``query``
    over them.  It names a table by ``IDENTIFIER(:database || '.transactions')``,
    and takes its other parameters from ``args``."""
    return run_sql(spark, query, {"database": publish_lake(spark, root)} | (args or {}))


def warehouse_fraud_report(spark: SparkSession, root: str) -> DataFrame:
    """Fraud by month, merchant category and merchant risk level: one row per
    combination of each subset of the three, which ``grouped_by`` names.  A null
    within the subset is a value, one outside it stands for all values."""
    return query_warehouse(spark, root, FRAUD_REPORT)


WAREHOUSE_FRAUD_REPORT_SQL = """
WITH cur AS (
  SELECT * FROM card_txns WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC NULLS LAST,
      ts DESC NULLS LAST, amount DESC NULLS LAST, is_fraud DESC NULLS LAST, merchant_id DESC NULLS LAST,
      merchant_category DESC NULLS LAST, customer_id DESC NULLS LAST, card_id DESC NULLS LAST,
      description DESC NULLS LAST, source_file DESC NULLS LAST) = 1),
feed AS (SELECT merchant_id, risk_level FROM merchant_feed
         QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY updated_at DESC) = 1),
rows AS (SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, merchant_category, risk_level, card_id, is_fraud, amount
         FROM cur LEFT JOIN feed USING (merchant_id))
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(merchant_category) = 0 THEN 'merchant_category' END,
                 CASE WHEN grouping(risk_level) = 0 THEN 'risk_level' END) AS grouped_by,
       month, merchant_category, risk_level, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       coalesce(sum(amount) FILTER (WHERE is_fraud = 1 AND NOT isnan(amount)), 0) AS fraud_amount, count(DISTINCT card_id) AS card_count
FROM rows GROUP BY CUBE (month, merchant_category, risk_level)
"""
