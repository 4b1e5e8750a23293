"""Feature jobs: trailing card statistics, entity risk, rules and device links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.operators import windows
from fraudlake.operators.current import current_transactions
from fraudlake.operators.graph import card_device_components
from fraudlake.sources.tables import read_table


def _current(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return current_transactions(read_table(spark, root, "card_txns"), columns)


def rolling_amount_features(spark: SparkSession, root: str) -> DataFrame:
    """Per card trailing 1, 3, 7 and 30 day amount statistics."""
    return windows.rolling_amount_features(_current(spark, root, ["card_id", "ts", "amount"]))


def entity_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed merchant and customer fraud rates from strictly earlier rows."""
    return windows.entity_risk_scores(
        _current(spark, root, ["ts", "merchant_id", "customer_id", "is_fraud"]), deliveries=read_table(spark, root, "card_txns"))


def apply_fraud_rules(spark: SparkSession, root: str) -> DataFrame:
    """Amount-limit, velocity and anomaly rule flags per transaction."""
    return windows.apply_fraud_rules(_current(spark, root, ["card_id", "ts", "amount"]))


def device_pairs(current: DataFrame, identity: DataFrame) -> DataFrame:
    """Distinct (transaction, device) pairs of current transactions."""
    ident = identity.where(F.col("device_id").isNotNull()).select("transaction_id", "device_id").distinct()
    return current.select("transaction_id", "ts", "card_id", "customer_id").join(ident, "transaction_id")


def device_network_features(spark: SparkSession, root: str) -> DataFrame:
    """Recent transactions, cards and customers seen on the same device."""
    pairs = device_pairs(_current(spark, root, ["ts", "card_id", "customer_id"]),
                         read_table(spark, root, "txn_identity"))
    return windows.device_network_features(pairs)


def device_card_components(spark: SparkSession, root: str) -> DataFrame:
    """Rings of cards linked through shared devices."""
    pairs = device_pairs(_current(spark, root, ["ts", "card_id", "customer_id"]),
                         read_table(spark, root, "txn_identity"))
    return card_device_components(pairs.where(F.col("card_id").isNotNull()))


# Latest delivery per transaction id, as SQL (used by the SQL statements below).
CURRENT_TRANSACTIONS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC NULLS LAST,
      ts DESC NULLS LAST, amount DESC NULLS LAST, is_fraud DESC NULLS LAST, merchant_id DESC NULLS LAST,
      merchant_category DESC NULLS LAST, customer_id DESC NULLS LAST, card_id DESC NULLS LAST,
      description DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM card_txns WHERE transaction_id IS NOT NULL) WHERE rn = 1)
"""

ROLLING_AMOUNT_FEATURES_SQL = "WITH " + CURRENT_TRANSACTIONS_CTE + """,
r AS (SELECT transaction_id, card_id, ts FROM cur WHERE card_id IS NOT NULL AND ts IS NOT NULL),
h AS (SELECT r.transaction_id, d.d,
             CASE WHEN NOT isnan(c.amount) THEN c.amount END AS a
      FROM r CROSS JOIN (VALUES (1), (3), (7), (30)) d(d)
      LEFT JOIN cur c ON c.card_id = r.card_id AND c.ts < r.ts AND c.ts >= r.ts - d.d * INTERVAL 1 DAY),
s AS (SELECT transaction_id, d, count(a) AS cnt, avg(a) AS av, stddev_samp(a) AS sd, max(a) AS mx
      FROM h GROUP BY transaction_id, d)
SELECT r.transaction_id, r.card_id, r.ts,
  s1.cnt AS cnt_1d, s1.av AS avg_1d, s1.sd AS std_1d, s1.mx AS max_1d,
  s3.cnt AS cnt_3d, s3.av AS avg_3d, s3.sd AS std_3d, s3.mx AS max_3d,
  s7.cnt AS cnt_7d, s7.av AS avg_7d, s7.sd AS std_7d, s7.mx AS max_7d,
  s30.cnt AS cnt_30d, s30.av AS avg_30d, s30.sd AS std_30d, s30.mx AS max_30d
FROM r JOIN s s1 ON s1.transaction_id = r.transaction_id AND s1.d = 1
JOIN s s3 ON s3.transaction_id = r.transaction_id AND s3.d = 3
JOIN s s7 ON s7.transaction_id = r.transaction_id AND s7.d = 7
JOIN s s30 ON s30.transaction_id = r.transaction_id AND s30.d = 30
"""

ENTITY_RISK_SCORES_SQL = "WITH " + CURRENT_TRANSACTIONS_CTE + """,
r AS (SELECT transaction_id, ts, merchant_id, customer_id FROM cur WHERE ts IS NOT NULL)
SELECT r.transaction_id, r.ts, r.merchant_id, r.customer_id,
  CASE WHEN r.merchant_id IS NOT NULL THEN
    ((SELECT count(*) FILTER (WHERE c.is_fraud = 1) FROM cur c WHERE c.merchant_id = r.merchant_id AND c.ts < r.ts) + 0.1)
    / ((SELECT count(*) FROM cur c WHERE c.merchant_id = r.merchant_id AND c.ts < r.ts) + 10) END AS merchant_risk_score,
  CASE WHEN r.customer_id IS NOT NULL THEN
    ((SELECT count(*) FILTER (WHERE c.is_fraud = 1) FROM cur c WHERE c.customer_id = r.customer_id AND c.ts < r.ts) + 0.1)
    / ((SELECT count(*) FROM cur c WHERE c.customer_id = r.customer_id AND c.ts < r.ts) + 10) END AS customer_risk_score
FROM r
"""

APPLY_FRAUD_RULES_SQL = "WITH " + CURRENT_TRANSACTIONS_CTE + """,
r AS (SELECT transaction_id, card_id, ts, amount FROM cur WHERE card_id IS NOT NULL AND ts IS NOT NULL),
f AS (
  SELECT r.transaction_id, r.card_id, r.ts, r.amount,
    coalesce(r.amount > 10000 AND NOT isnan(r.amount), false) AS rule_limit,
    EXISTS (SELECT 1 FROM r o WHERE o.card_id = r.card_id AND o.ts < r.ts
            AND o.ts > r.ts - INTERVAL 60 SECOND) AS rule_velocity,
    (SELECT count(o.amount) FROM r o WHERE o.card_id = r.card_id AND o.ts < r.ts
       AND o.ts >= r.ts - INTERVAL 30 DAY AND NOT isnan(o.amount)) AS n,
    (SELECT avg(o.amount) FROM r o WHERE o.card_id = r.card_id AND o.ts < r.ts
       AND o.ts >= r.ts - INTERVAL 30 DAY AND NOT isnan(o.amount)) AS m,
    (SELECT stddev_samp(o.amount) FROM r o WHERE o.card_id = r.card_id AND o.ts < r.ts
       AND o.ts >= r.ts - INTERVAL 30 DAY AND NOT isnan(o.amount)) AS sd
  FROM r)
SELECT transaction_id, card_id, ts, amount, rule_limit, rule_velocity,
  coalesce(n >= 5 AND sd > 0 AND NOT isnan(amount) AND (amount - m) / sd > 3, false) AS rule_anomaly,
  rule_limit OR rule_velocity OR coalesce(n >= 5 AND sd > 0 AND NOT isnan(amount) AND (amount - m) / sd > 3, false)
    AS flagged
FROM f
"""

DEVICE_NETWORK_FEATURES_SQL = "WITH " + CURRENT_TRANSACTIONS_CTE + """,
p AS (SELECT DISTINCT c.transaction_id, i.device_id, c.ts, c.card_id, c.customer_id
      FROM cur c JOIN txn_identity i ON i.transaction_id = c.transaction_id
      WHERE i.device_id IS NOT NULL AND c.ts IS NOT NULL),
s AS (SELECT p.transaction_id, p.device_id, p.ts,
        count(DISTINCT o.transaction_id) AS n, count(DISTINCT o.card_id) AS cards,
        count(DISTINCT o.customer_id) AS customers
      FROM p LEFT JOIN p o ON o.device_id = p.device_id AND o.ts < p.ts AND o.ts >= p.ts - INTERVAL 30 DAY
      GROUP BY p.transaction_id, p.device_id, p.ts)
SELECT transaction_id, device_id, ts, n AS device_txn_count,
  CASE WHEN n >= 3 THEN cards END AS device_card_count,
  CASE WHEN n >= 3 THEN customers END AS device_customer_count
FROM s
"""

DEVICE_CARD_COMPONENTS_SQL = "WITH RECURSIVE " + CURRENT_TRANSACTIONS_CTE + """,
l AS (SELECT DISTINCT c.card_id, i.device_id FROM cur c JOIN txn_identity i ON i.transaction_id = c.transaction_id
      WHERE c.card_id IS NOT NULL AND i.device_id IS NOT NULL),
e AS (SELECT DISTINCT a.card_id AS x, b.card_id AS y FROM l a JOIN l b ON a.device_id = b.device_id),
reach(x, y) AS (SELECT x, y FROM e UNION SELECT reach.x, e.y FROM reach JOIN e ON e.x = reach.y),
comp AS (SELECT x AS card_id, min(y) AS component_id FROM reach GROUP BY x)
SELECT card_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
