"""Current-state tables and the joins built on them.

Merges keep a stored table current.  A merge writes its own rows, folded to one
per key, as a new version folder beside the earlier ones, and readers fold the
versions together with the same latest-wins rule.  Once the rows added since the
last whole version are a quarter of it, the next merge writes the whole table
anew, so merging costs in proportion to what arrives.  Because the rule is a
maximum, merging the same or older rows again yields the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.operators import joins
from fraudlake.operators.current import (MERCHANT_COLUMNS, TRANSACTION_COLUMNS,
                                         current_merchants, current_transactions, merchant_history)
from fraudlake.session import run_dir
from fraudlake.sources import sinks
from fraudlake.sources.tables import read_if_written, read_table


COMMIT_SCHEMA = "version string, whole boolean"
ADDED_PART = 0.25  # of a whole version's rows; with more added since, a merge writes the table anew


def live_versions(spark: SparkSession, table: str) -> list[str]:
    """Folders that make up a versioned table: its last whole version, then
    those added since.  Its commit log has one small row per version."""
    log = read_if_written(spark, f"{table}/_commits", COMMIT_SCHEMA)
    last = log.where("whole").agg(F.max("version").alias("version")).first()["version"]
    return [f"{table}/v={r['version']}" for r in log.where(F.col("version") >= last).orderBy("version").collect()] if last else []


def merge_versioned(spark: SparkSession, table: str, new_rows: DataFrame, fold: Callable[[DataFrame], DataFrame],
                    whole: bool = False) -> DataFrame:
    """Merge ``new_rows`` into ``table`` and return its rows.

    ``fold`` keeps what counts of any rows, and folding folded rows again must
    give the same as folding all at once.  With ``whole`` the table is written
    anew, for readers that can open only one folder.  A version counts only once
    it is in the commit log, so a crash mid-write leaves the table as it was."""
    live = live_versions(spark, table)
    if live and not whole:
        base, *added = (spark.read.parquet(folder).count() for folder in live)
        whole = sum(added) >= ADDED_PART * base
    if live and whole:
        new_rows = spark.read.parquet(*live).unionByName(new_rows, allowMissingColumns=True)
    written = commit_version(spark, table, fold(new_rows), whole or not live)
    return written if whole or not live else fold(spark.read.parquet(*live_versions(spark, table)))


def commit_version(spark: SparkSession, table: str, rows: DataFrame, whole: bool = True) -> DataFrame:
    """Write ``rows`` as a new version folder of ``table``, then log it."""
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{table}/v={version}"
    sinks.write_parquet(rows, path)
    spark.createDataFrame([(version, whole)], COMMIT_SCHEMA).write.mode("append").parquet(f"{table}/_commits")
    return spark.read.parquet(path)


def merge_transactions(spark: SparkSession, table: str, deliveries: DataFrame, whole: bool = False) -> DataFrame:
    """Merge deliveries into the current-transactions table (latest delivery wins)."""
    return merge_versioned(spark, table, deliveries.select(*TRANSACTION_COLUMNS), current_transactions, whole)


def merge_merchants(spark: SparkSession, table: str, feed: DataFrame) -> DataFrame:
    """Merge merchant versions into the merchant dimension (latest version wins).

    The distinct version keys seen so far are kept in a side table, so
    ``version_count`` stays exact across merges."""
    versions = merge_versioned(spark, table + "_versions", feed.select(*MERCHANT_COLUMNS),
                               lambda df: df.dropDuplicates(["merchant_id", "updated_at"]))
    return commit_version(spark, table, current_merchants(versions))


def transaction_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge all deliveries into a stored current-transactions table."""
    out = out or run_dir(spark, "transaction_upsert")
    return merge_transactions(spark, f"{out}/current_transactions", read_table(spark, root, "card_txns"))


def merchant_dimension_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the merchant change feed into a stored merchant dimension."""
    out = out or run_dir(spark, "merchant_dimension_upsert")
    return merge_merchants(spark, f"{out}/merchants", read_table(spark, root, "merchant_feed"))


def merchant_scd2(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the merchant change feed into a stored history of all versions.  A
    version delivered late takes its place between its neighbours."""
    out = out or run_dir(spark, "merchant_scd2")
    feed = read_table(spark, root, "merchant_feed").select(*MERCHANT_COLUMNS).withColumnRenamed("updated_at", "valid_from")
    return merge_versioned(spark, f"{out}/merchant_history", feed,
                           lambda rows: merchant_history(rows.withColumnRenamed("valid_from", "updated_at")))


MERCHANT_SCD2_SQL = """
SELECT merchant_id, merchant_name, category, location, risk_level, registration_date, updated_at AS valid_from,
  lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM merchant_feed WHERE merchant_id IS NOT NULL)
WINDOW w AS (PARTITION BY merchant_id ORDER BY updated_at)
"""


def join_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its merchant's current record."""
    tx = read_table(spark, root, "card_txns").select("transaction_id", "ingest_ts", "merchant_id")
    return joins.join_merchants(tx, read_table(spark, root, "merchant_feed")).select(
        "transaction_id", "ingest_ts", "merchant_id", "merchant_name", "category", "location", "risk_level")


def latest_fraud_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its latest model analysis."""
    tx = read_table(spark, root, "card_txns").select("transaction_id", "ingest_ts")
    return joins.join_fraud_analysis(tx, read_table(spark, root, "fraud_analyses")).select(
        "transaction_id", "ingest_ts", "analysis_id", "risk_score", "model_version", "analysis_timestamp")


def join_identity(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions with the devices seen on them."""
    cur = current_transactions(read_table(spark, root, "card_txns"), ["card_id", "customer_id", "ts"])
    return joins.join_identity(cur, read_table(spark, root, "txn_identity"))


def dashboard_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard rows: current transactions with label, latest score and buckets."""
    cur = current_transactions(read_table(spark, root, "card_txns"),
                               ["customer_id", "ts", "amount", "merchant_category", "is_fraud"])
    return joins.dashboard_dataset(cur, read_table(spark, root, "fraud_analyses"))


DASHBOARD_SCHEMA = ("transaction_id string, customer_id string, timestamp timestamp, amount double, "
                    "merchant_category string, is_fraud boolean, risk_score double, hour timestamp, "
                    "day timestamp, month timestamp")


def export_dashboard_csv(spark: SparkSession, root: str, start: str = "2024-01-01",
                         end: str = "2024-04-01", out: str | None = None) -> DataFrame:
    """Export the dashboard rows with a timestamp in [start, end) as headered
    CSV and return them as read back."""
    out = out or run_dir(spark, "export_dashboard_csv")
    rows = dashboard_dataset(spark, root)
    lo = F.lit(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc))
    hi = F.lit(dt.datetime.fromisoformat(end).replace(tzinfo=dt.timezone.utc))
    rows = rows.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    sinks.export_csv(rows, f"{out}/dashboard")
    return sinks.read_export_csv(spark, f"{out}/dashboard", DASHBOARD_SCHEMA)


def merchant_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fraud exposure per merchant with its current record."""
    cur = current_transactions(read_table(spark, root, "card_txns"), ["merchant_id", "is_fraud", "amount"])
    return joins.merchant_fraud_summary(cur, read_table(spark, root, "merchant_feed"))


def star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write the star schema; returns the fact table as written."""
    out = out or run_dir(spark, "star_schema")
    cur = current_transactions(read_table(spark, root, "card_txns"),
                               ["card_id", "customer_id", "merchant_id", "ts", "amount", "is_fraud"])
    # Facts and dimensions all read the current rows; find these once.
    current = spark.read.parquet(sinks.write_parquet(cur, f"{out}/current_transactions"))
    tables = joins.star_schema(current, read_table(spark, root, "merchant_feed"))
    for name, df in tables.items():
        sinks.write_parquet(df, f"{out}/{name}")
    return spark.read.parquet(f"{out}/fact_transactions")


# Latest delivery per transaction id, latest merchant version and latest
# analysis per transaction, as SQL (used by the statements below).
CURRENT_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC NULLS LAST,
      ts DESC NULLS LAST, amount DESC NULLS LAST, is_fraud DESC NULLS LAST, merchant_id DESC NULLS LAST,
      merchant_category DESC NULLS LAST, customer_id DESC NULLS LAST, card_id DESC NULLS LAST,
      description DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM card_txns WHERE transaction_id IS NOT NULL) WHERE rn = 1),
mer AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY updated_at DESC) AS rn,
           count(DISTINCT updated_at) OVER (PARTITION BY merchant_id) AS version_count
    FROM merchant_feed WHERE merchant_id IS NOT NULL) WHERE rn = 1),
ana AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY analysis_timestamp DESC, analysis_id DESC) AS rn
    FROM fraud_analyses) WHERE rn = 1)
"""

TRANSACTION_UPSERT_SQL = "WITH " + CURRENT_CTE + "SELECT * FROM cur"

MERCHANT_DIMENSION_UPSERT_SQL = "WITH " + CURRENT_CTE + """
SELECT merchant_id, merchant_name, category, location, risk_level, registration_date, updated_at, version_count FROM mer
"""

JOIN_MERCHANTS_SQL = "WITH " + CURRENT_CTE + """
SELECT t.transaction_id, t.ingest_ts, t.merchant_id, m.merchant_name, m.category, m.location, m.risk_level
FROM card_txns t LEFT JOIN mer m ON m.merchant_id = t.merchant_id
"""

LATEST_FRAUD_ANALYSIS_SQL = "WITH " + CURRENT_CTE + """
SELECT t.transaction_id, t.ingest_ts, a.analysis_id, a.risk_score, a.model_version, a.analysis_timestamp
FROM card_txns t LEFT JOIN ana a ON a.transaction_id = t.transaction_id
"""

JOIN_IDENTITY_SQL = "WITH " + CURRENT_CTE + """
SELECT c.transaction_id, c.card_id, c.customer_id, c.ts, i.device_id, i.device_type, i.device_info, i.observed_at
FROM cur c LEFT JOIN (SELECT DISTINCT * FROM txn_identity) i ON i.transaction_id = c.transaction_id
"""

DASHBOARD_DATASET_SQL = "WITH " + CURRENT_CTE + """
SELECT c.transaction_id, c.customer_id, c.ts AS timestamp, c.amount, c.merchant_category,
       coalesce(c.is_fraud = 1, false) AS is_fraud, a.risk_score,
       date_trunc('hour', c.ts) AS hour, date_trunc('day', c.ts) AS day, date_trunc('month', c.ts) AS month
FROM cur c LEFT JOIN ana a ON a.transaction_id = c.transaction_id
"""

EXPORT_DASHBOARD_CSV_SQL = "SELECT * FROM (" + DASHBOARD_DATASET_SQL + """)
WHERE timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

MERCHANT_FRAUD_SUMMARY_SQL = "WITH " + CURRENT_CTE + """,
s AS (SELECT merchant_id, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
             coalesce(sum(amount) FILTER (WHERE is_fraud = 1 AND NOT isnan(amount)), 0) AS fraud_amount
      FROM cur WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT s.merchant_id, total_transactions, fraud_count, fraud_count / total_transactions AS fraud_rate, fraud_amount,
       m.merchant_name, m.category, m.risk_level
FROM s LEFT JOIN mer m ON m.merchant_id = s.merchant_id
"""
