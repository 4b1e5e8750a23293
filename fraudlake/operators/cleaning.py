"""Column-level cleaning of transactions and landed records.

All steps are narrow projections and filters (no shuffle) except whole-row
deduplication, which is one hash aggregation over all columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlake.functions.numeric import positive_amount, positive_amount_filter, usable
from fraudlake.functions.parse import label_as_boolean, parse_number, parse_timestamp

LANDING_COLUMNS = ["transaction_id", "timestamp", "amount", "merchant_id", "customer_id",
                   "is_fraud", "source_file", "received_at"]


def normalize_label(df: DataFrame, col: str = "is_fraud") -> DataFrame:
    """Label 1 becomes 1.0; anything else, NULL and 2 included, becomes 0.0."""
    return df.withColumn(col, F.when(F.col(col) == 1, 1.0).otherwise(0.0))


def filter_positive_amount(df: DataFrame, col: str = "amount") -> DataFrame:
    """Drop NULL, NaN, zero and negative amounts."""
    return df.where(positive_amount_filter(col))


def filter_dated(df: DataFrame, col: str = "ts") -> DataFrame:
    """Drop rows with no transaction time."""
    return df.where(F.col(col).isNotNull())


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication; rows that only share an id both stay."""
    return df.dropDuplicates()


def fill_nulls(df: DataFrame, numeric: float | None = 0, string: str | None = "") -> DataFrame:
    """Fill NULLs by column type; booleans and timestamps keep their NULLs."""
    fills: dict[str, object] = {}
    for f in df.schema.fields:
        if string is not None and isinstance(f.dataType, T.StringType):
            fills[f.name] = string
        elif numeric is not None and isinstance(f.dataType, T.NumericType):
            fills[f.name] = numeric
    return df.na.fill(fills) if fills else df


def add_lineage(df: DataFrame, job: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Add ``processed_at`` (one instant for the whole run) and ``processing_job``."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    return df.withColumns({
        "processed_at": F.lit(run_ts).cast("timestamp"),
        "processing_job": F.lit(job),
    })


def select_features(df: DataFrame, label: str = "is_fraud",
                    exclude: tuple[str, ...] = ("transaction_id", "customer_id", "ts", "timestamp")) -> DataFrame:
    """Model inputs: every column except the label, ids and the timestamp."""
    return df.drop(label, *exclude)


def conform_landing_records(records: DataFrame) -> DataFrame:
    """Map landed text records onto the canonical transaction layout.

    Unreadable values become NULL; no row is dropped.  The landed layout has
    no card or category, so those are NULL.
    """
    return records.select(
        "transaction_id",
        parse_timestamp("timestamp").alias("ts"),
        parse_number("amount").alias("amount"),
        "customer_id",
        F.lit(None).cast("string").alias("card_id"),
        "merchant_id",
        F.lit(None).cast("string").alias("merchant_category"),
        label_as_boolean("is_fraud").alias("is_fraud"),
    )


def conform(df: DataFrame, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Rename and cast columns at the edge: ``{canonical: (source column, type)}``;
    values that do not cast become NULL."""
    return df.select(*[F.col(src).try_cast(typ).alias(name) for name, (src, typ) in mapping.items()])


def clean_typed(tx: DataFrame) -> DataFrame:
    """Typed cleaning: keep positive amounts and normalise the label, no dedup."""
    kept = filter_positive_amount(tx)
    return normalize_label(kept).select("transaction_id", "ts", "amount", "merchant_id",
                                        "customer_id", "is_fraud")


def clean_generic(records: DataFrame, run_ts: dt.datetime | None = None,
                  job: str = "clean_generic_transactions") -> DataFrame:
    """Untyped cleaning of landed records: whole-row dedup, type, keep rows
    with a time and a positive amount, fill missing strings, add lineage.

    Dates are parsed before strings are filled, so a missing date can never
    pass as an empty string.
    """
    typed = drop_duplicate_rows(records.select(*LANDING_COLUMNS)).select(
        "transaction_id", parse_timestamp("timestamp").alias("ts"),
        parse_number("amount").alias("amount"), "merchant_id", "customer_id", "is_fraud", "source_file")
    kept = typed.where(F.col("ts").isNotNull() & positive_amount("amount"))
    filled = kept.na.fill("", ["transaction_id", "merchant_id", "customer_id", "is_fraud"])
    return add_lineage(filled, job, run_ts)


def clean_full(records: DataFrame, run_ts: dt.datetime | None = None,
               job: str = "clean_full_dataset") -> DataFrame:
    """Dataset cleaning: whole-row dedup, numbers read and zero-filled, every
    remaining row kept (zero and negative amounts included), lineage added."""
    deduped = drop_duplicate_rows(records.select(*LANDING_COLUMNS))
    typed = deduped.select(
        "transaction_id", parse_timestamp("timestamp").alias("ts"),
        F.coalesce(parse_number("amount"), F.lit(0.0)).alias("amount"),
        "merchant_id", "customer_id",
        F.coalesce(parse_number("is_fraud"), F.lit(0.0)).alias("is_fraud"), "source_file")
    return add_lineage(typed, job, run_ts)


def quartile_fences(values: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """One row with the lower and upper fences Q1 - k*IQR and Q3 + k*IQR of
    ``col`` (exact quartiles, linear interpolation)."""
    from fraudlake.operators.quantiles import exact_quantiles
    q = exact_quantiles(values.select(col), [], col, [0.25, 0.75])
    wide = q.agg(F.max(F.when(F.col("percentile") == 0.25, F.col("quantile"))).alias("q1"),
                 F.max(F.when(F.col("percentile") == 0.75, F.col("quantile"))).alias("q3"))
    return wide.select((F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"),
                       (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper"))


def clip_outliers(df: DataFrame, col: str = "amount", k: float = 1.5) -> DataFrame:
    """Flag values outside the quartile fences and clip them to the fences.

    The fences are two scalar subqueries over a one-row table, evaluated once
    and then applied row by row with no join.
    """
    values = df.where(usable(F.col(col))).select(col)
    fences = quartile_fences(values, col, k)
    lower = fences.select("lower").scalar()
    upper = fences.select("upper").scalar()
    v = F.col(col)
    good = usable(v)
    return df.withColumns({
        f"{col}_clipped": F.when(good, F.least(F.greatest(v, lower), upper)),
        "is_outlier": F.coalesce(good & ((v < lower) | (v > upper)), F.lit(False)),
    })

