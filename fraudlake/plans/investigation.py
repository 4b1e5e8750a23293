"""Fraud investigation reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.operators import investigation
from fraudlake.operators.current import current_transactions, merchant_history
from fraudlake.plans.current import commit_version, merge_versioned
from fraudlake.plans.features import CURRENT_TRANSACTIONS_CTE, device_pairs
from fraudlake.session import run_dir
from fraudlake.sources.tables import read_table


def common_point_of_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Merchants where cards were probably compromised."""
    tx = current_transactions(read_table(spark, root, "card_txns"), ["ts", "merchant_id", "card_id", "is_fraud"])
    return investigation.points_of_compromise(tx)


COMMON_POINT_OF_PURCHASE_SQL = "WITH " + CURRENT_TRANSACTIONS_CTE + """,
t AS (SELECT card_id, merchant_id, ts, coalesce(is_fraud = 1, false) AS fraud FROM cur
      WHERE card_id IS NOT NULL AND ts IS NOT NULL),
hit AS (SELECT DISTINCT l.merchant_id, l.card_id FROM t l JOIN t f ON f.card_id = l.card_id
        AND f.merchant_id <> l.merchant_id AND f.ts > l.ts AND f.ts <= l.ts + INTERVAL 720 HOUR
        WHERE f.fraud AND NOT l.fraud),
m AS (SELECT merchant_id, count(*) AS card_count, count(h.card_id) AS compromised_cards
      FROM (SELECT DISTINCT merchant_id, card_id FROM t WHERE NOT fraud) c
      LEFT JOIN hit h USING (merchant_id, card_id) GROUP BY merchant_id)
SELECT merchant_id, card_count, compromised_cards, compromised_cards / card_count AS compromised_rate,
  compromised_cards / card_count
    / nullif((sum(compromised_cards) OVER ()) / (sum(card_count) OVER ()), 0) AS lift
FROM m
"""


def card_risk_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Cards ranked by closeness to fraudulent ones over shared devices."""
    cards = read_table(spark, root, "card_txns")
    tx = current_transactions(cards, ["ts", "card_id", "customer_id"])
    links = device_pairs(tx, read_table(spark, root, "txn_identity")).where("card_id IS NOT NULL")
    seeds = current_transactions(cards, ["card_id", "is_fraud"]).where("is_fraud = 1")
    return investigation.spread_risk(links, seeds.where(F.col("card_id").isNotNull()))


def fraud_detection_delay(spark: SparkSession, root: str) -> DataFrame:
    """Daily report of how much fraud the analyses caught and how fast."""
    tx = current_transactions(read_table(spark, root, "card_txns"), ["ts", "amount", "is_fraud"])
    return investigation.detection_delay(tx, read_table(spark, root, "fraud_analyses"))


FRAUD_DETECTION_DELAY_SQL = "WITH " + CURRENT_TRANSACTIONS_CTE + """,
a AS (SELECT transaction_id, count(*) AS scores, min(analysis_timestamp) FILTER (WHERE risk_score > 0.5) AS flagged_at
      FROM fraud_analyses WHERE risk_score IS NOT NULL AND NOT isnan(risk_score) GROUP BY 1),
r AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, coalesce(is_fraud = 1, false) AS fraud, scores, flagged_at,
        CASE WHEN NOT isnan(amount) THEN amount END AS amount,
        greatest(epoch_us(flagged_at) - epoch_us(ts), 0) / 1e6 AS delay
      FROM cur LEFT JOIN a USING (transaction_id) WHERE ts IS NOT NULL)
SELECT date, count(*) FILTER (WHERE fraud) AS fraud_count,
  count(*) FILTER (WHERE fraud AND scores IS NULL) AS unscored_count,
  count(*) FILTER (WHERE fraud AND flagged_at IS NOT NULL) AS detected_count,
  median(delay) FILTER (WHERE fraud AND flagged_at IS NOT NULL) AS median_delay_seconds,
  coalesce(sum(amount) FILTER (WHERE fraud AND flagged_at IS NULL), 0) AS missed_amount,
  count(*) FILTER (WHERE NOT fraud AND flagged_at IS NOT NULL) AS false_alarm_count
FROM r GROUP BY 1
"""


def fraud_metrics_restatements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """History of the reported daily fraud figures.  The deliveries known at
    the end of each day are merged into a stored table, and the history is
    written anew from it, so the same rows change nothing."""
    out = out or run_dir(spark, "fraud_metrics_restatements")
    tx = read_table(spark, root, "card_txns").select("transaction_id", "ingest_ts", "ts", "amount", "is_fraud")
    daily = merge_versioned(spark, f"{out}/daily_deliveries", tx, investigation.daily_deliveries)
    return commit_version(spark, f"{out}/restatements", investigation.restatements(daily))


FRAUD_METRICS_RESTATEMENTS_SQL = """
WITH d AS (SELECT transaction_id, ts, is_fraud, CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS arrived,
             row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts, ts NULLS FIRST, amount NULLS FIRST,
               is_fraud NULLS FIRST) AS n
           FROM card_txns WHERE transaction_id IS NOT NULL),
days AS (SELECT DISTINCT arrived AS report_date FROM d),
known AS (SELECT report_date, transaction_id, max(n) AS n FROM days JOIN d ON arrived <= report_date GROUP BY 1, 2),
figures AS (SELECT report_date, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS total,
              count(*) FILTER (WHERE is_fraud = 1) AS fraud
            FROM known JOIN d USING (transaction_id, n) WHERE ts IS NOT NULL GROUP BY 1, 2),
every AS (SELECT event_date, report_date, coalesce(total, 0) AS total, coalesce(fraud, 0) AS fraud
          FROM (SELECT DISTINCT event_date FROM figures) CROSS JOIN days LEFT JOIN figures USING (event_date, report_date)),
c AS (SELECT *, total - lag(total, 1, 0) OVER w AS dt, fraud - lag(fraud, 1, 0) OVER w AS df
      FROM every WINDOW w AS (PARTITION BY event_date ORDER BY report_date))
SELECT event_date, report_date, total AS total_transactions, fraud AS fraud_count,
  dt AS transactions_change, df AS fraud_change
FROM c WHERE dt <> 0 OR df <> 0
"""


def fraud_cases(spark: SparkSession, root: str) -> DataFrame:
    """Frauds grouped into investigation cases by card, customer and device."""
    tx = current_transactions(read_table(spark, root, "card_txns"), ["ts", "amount", "is_fraud", "customer_id", "card_id"])
    return investigation.fraud_cases(tx.where("is_fraud = 1 AND ts IS NOT NULL"), read_table(spark, root, "txn_identity"))


FRAUD_CASES_SQL = "WITH RECURSIVE " + CURRENT_TRANSACTIONS_CTE + """,
f AS (SELECT transaction_id, ts, card_id, customer_id, amount FROM cur WHERE is_fraud = 1 AND ts IS NOT NULL),
k AS (SELECT transaction_id, ts, 'card ' || card_id AS k FROM f WHERE card_id IS NOT NULL
      UNION ALL SELECT transaction_id, ts, 'customer ' || customer_id FROM f WHERE customer_id IS NOT NULL
      UNION ALL SELECT transaction_id, ts, 'device ' || device_id FROM f JOIN txn_identity USING (transaction_id) WHERE device_id IS NOT NULL),
e AS (SELECT DISTINCT a.transaction_id AS x, b.transaction_id AS y FROM k a JOIN k b ON a.k = b.k
      AND b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts + INTERVAL 24 HOUR),
reach(x, y) AS (SELECT transaction_id, transaction_id FROM f UNION SELECT reach.x, e.y FROM reach JOIN e ON e.x = reach.y),
c AS (SELECT x AS transaction_id, min(y) AS case_id FROM reach GROUP BY x)
SELECT transaction_id, case_id, count(*) OVER w AS case_size, min(ts) OVER w AS case_start, max(ts) OVER w AS case_end,
  coalesce(sum(CASE WHEN NOT isnan(amount) THEN amount END) OVER w, 0) AS case_amount
FROM f JOIN c USING (transaction_id) WINDOW w AS (PARTITION BY case_id)
"""


def impossible_travel(spark: SparkSession, root: str, max_hours: float = 2) -> DataFrame:
    """Cards used in two countries within ``max_hours``."""
    tx = current_transactions(read_table(spark, root, "card_txns"), ["ts", "merchant_id", "card_id"])
    return investigation.impossible_travel(tx, merchant_history(read_table(spark, root, "merchant_feed")), max_hours)


IMPOSSIBLE_TRAVEL_SQL = "WITH " + CURRENT_TRANSACTIONS_CTE + """,
v AS (SELECT merchant_id, location, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY merchant_id ORDER BY updated_at) AS valid_to
      FROM (SELECT DISTINCT * FROM merchant_feed)),
t AS (SELECT transaction_id, card_id, ts, upper(trim(regexp_extract(location, ',([^,]*)$', 1), ' ')) AS country
      FROM cur JOIN v ON v.merchant_id = cur.merchant_id AND ts >= valid_from AND (valid_to IS NULL OR ts < valid_to)
      WHERE card_id IS NOT NULL AND contains(location, ',')),
p AS (SELECT *, lag(transaction_id) OVER w AS previous_transaction_id, lag(ts) OVER w AS previous_ts, lag(country) OVER w AS previous_country
      FROM t WHERE country <> '' WINDOW w AS (PARTITION BY card_id ORDER BY ts, transaction_id))
SELECT * FROM p WHERE country <> previous_country AND ts <= previous_ts + INTERVAL 2 HOUR
"""
