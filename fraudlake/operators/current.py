"""Current-state views of append-only feeds.

Deliveries, merchant versions and model analyses arrive as append-only logs.
Each "latest per key" view is a hash aggregation of ``max(struct(...))``: the
struct orders by the version columns first and then by the tie-break columns,
NULL lowest.  Unlike a ``row_number`` window this aggregates partially on the
map side, so a hot key is collapsed before the shuffle instead of being sorted
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRANSACTION_COLUMNS = [
    "transaction_id", "ts", "amount", "merchant_id", "merchant_category",
    "customer_id", "card_id", "is_fraud", "description", "source_file", "ingest_ts",
]

# Order in which equal-time deliveries are compared (greatest wins).
DELIVERY_TIE_BREAK = [
    "ts", "amount", "is_fraud", "merchant_id", "merchant_category",
    "customer_id", "card_id", "description", "source_file",
]

MERCHANT_COLUMNS = [
    "merchant_id", "merchant_name", "category", "location", "risk_level",
    "registration_date", "updated_at",
]


def latest_by(df: DataFrame, key: str, order: list[str], carry: list[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the row greatest by ``order`` (NULL lowest),
    with the ``carry`` columns of that row."""
    carry = carry or []
    fields = order + [c for c in carry if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in fields])


def current_transactions(tx: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest delivery of each non-NULL transaction id.

    The latest ``ingest_ts`` wins; distinct deliveries at the same instant are
    ordered by ``DELIVERY_TIE_BREAK``.  Merging the result again with older or
    repeated deliveries gives the same rows, so reruns are idempotent.

    With ``columns``, only those columns are returned and the comparison stops
    at the last ordering column among them: deliveries tied up to there agree
    on every requested column, so the rows are the same, and the scan can skip
    the wide columns further down the order (free text, file names).
    """
    order = ["ingest_ts"] + DELIVERY_TIE_BREAK
    if columns is None:
        out = latest_by(tx, "transaction_id", order)
        return out.select(*TRANSACTION_COLUMNS)
    wanted = [c for c in columns if c != "transaction_id"]
    last = max([order.index(c) for c in wanted if c in order] + [0])
    extra = [c for c in wanted if c not in order]
    if extra:
        last = len(order) - 1
    out = latest_by(tx, "transaction_id", order[: last + 1], extra)
    return out.select("transaction_id", *wanted)


def current_merchants(feed: DataFrame) -> DataFrame:
    """Latest version of each merchant, with the number of distinct versions."""
    best = F.max(F.struct("updated_at", *[c for c in MERCHANT_COLUMNS if c not in ("merchant_id", "updated_at")]))
    out = (feed.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
           .agg(best.alias("_best"), F.count_distinct("updated_at").alias("version_count")))
    return out.select("merchant_id", *[F.col(f"_best.{c}").alias(c) for c in MERCHANT_COLUMNS[1:]],
                      "version_count")


def merchant_history(feed: DataFrame) -> DataFrame:
    """Every version of each merchant with the time it was valid: up to, but not
    including, the start of the next one."""
    ends = F.lead("updated_at").over(Window.partitionBy("merchant_id").orderBy("updated_at"))
    versions = feed.where(F.col("merchant_id").isNotNull()).dropDuplicates(["merchant_id", "updated_at"])
    return (versions.withColumn("valid_to", ends)
            .select(*MERCHANT_COLUMNS[:-1], F.col("updated_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def latest_analyses(analyses: DataFrame, require_score: bool = False) -> DataFrame:
    """Latest model analysis of each transaction (latest ``analysis_timestamp``,
    ties to the greatest ``analysis_id``).  With ``require_score`` only
    analyses that carry a score compete."""
    src = analyses.where(F.col("risk_score").isNotNull()) if require_score else analyses
    return latest_by(src, "transaction_id", ["analysis_timestamp", "analysis_id"],
                     ["risk_score", "model_version", "features_used"])
