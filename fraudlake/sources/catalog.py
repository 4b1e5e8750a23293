"""Catalog publishing: external tables over lake folders and the metrics view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Daily fraud metrics; the mean fraud amount counts legitimate rows as 0.
FRAUD_METRICS_VIEW_SQL = """
SELECT date_from_unix_date(CAST(floor(unix_micros(ts) / 86400000000) AS INT)) AS date,
       count(*) AS total_transactions,
       count_if(is_fraud = 1) AS fraud_count,
       avg(CASE WHEN is_fraud = 1 THEN (CASE WHEN isnan(amount) THEN NULL ELSE amount END) ELSE 0.0 END)
         AS avg_fraud_amount
FROM {transactions}
GROUP BY 1
"""


def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def register_external_table(spark: SparkSession, name: str, path: str, schema: str | None = None) -> None:
    """Idempotent: an existing table of that name is kept as it is."""
    cols = f"({schema}) " if schema else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} {cols}USING parquet LOCATION '{path}'")


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make a table read the files at ``path``, also when it exists already."""
    register_external_table(spark, name, path)
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(quote(name))


def replace_view(spark: SparkSession, name: str, sql: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {sql}")


def register_missing(spark: SparkSession, database: str, tables: dict[str, str]) -> None:
    """Make sure that the database exists and has a table of each name; those it
    has are kept."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    existing = {r.tableName for r in spark.sql(f"SHOW TABLES IN {quote(database)}").collect()}
    for name, path in tables.items():
        if name not in existing:
            register_external_table(spark, f"{database}.{name}", path)


def publish_catalog(spark: SparkSession, database: str, tables: dict[str, str]) -> DataFrame:
    """Register the lake tables that are missing and replace the
    ``fraud_metrics`` view; returns the view's rows."""
    register_missing(spark, database, tables)
    replace_view(spark, f"{database}.fraud_metrics",
                 FRAUD_METRICS_VIEW_SQL.format(transactions=quote(f"{database}.transactions")))
    return spark.table(f"{database}.fraud_metrics")


def run_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Ad hoc or named SQL over the published tables, with bound parameters."""
    return spark.sql(query, args=args)


# Types that a column can grow through while files of the narrower ones stay readable.
WIDENING = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def widens(old: str, new: str) -> bool:
    return any(old in chain and new in chain and chain.index(old) < chain.index(new) for chain in WIDENING)


def redefine_columns(spark: SparkSession, table: str, types: dict[str, str]) -> None:
    """Give columns of an external table new types.  Spark can't alter a type in
    place, so the table's definition is dropped and made again over the same
    files, which are not touched; a query that starts in between fails."""
    columns = spark.catalog.listColumns(table)
    location = next(r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {quote(table)}").collect() if r["col_name"] == "Location")
    defined = ", ".join(f"`{c.name}` {types.get(c.name, c.dataType)}" for c in columns)
    parts = ", ".join(f"`{c.name}`" for c in columns if c.isPartition)
    spark.sql(f"DROP TABLE {quote(table)}")
    spark.sql(f"CREATE TABLE {quote(table)} ({defined}) USING parquet {f'PARTITIONED BY ({parts})' if parts else ''} LOCATION '{location}'")
    add_partitions(spark, table)


def is_external(spark: SparkSession, table: str) -> bool:
    return spark.catalog.getTable(table).tableType == "EXTERNAL"


def discover_schema(spark: SparkSession, table: str, files: DataFrame) -> DataFrame:
    """Bring a catalog table up to date with landed files.

    Columns only in the files are added to the table, and a column whose type is
    wider in the files gets that type for all rows.  Columns only in the table are
    reported as deleted but kept, and a narrower type changes nothing.  Types that
    don't widen into each other, or are wider but in a managed table, are reported
    only.  Partition folders that the catalog lacks are added to a partitioned
    table.  Returns one row per column, and per added partition, with the
    change."""
    current = {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields}
    landed = {f.name: f.dataType.simpleString() for f in files.schema.fields}
    known = set(partition_names(spark, table))
    added = [(c, t) for c, t in landed.items() if c not in current]
    if added:
        cols = ", ".join(f"`{c}` {t}" for c, t in added)
        spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({cols})")
    changed = {c: t for c, t in landed.items() if c in current and current[c] != t}
    widened = {c: t for c, t in changed.items() if widens(current[c], t)} if is_external(spark, table) else {}
    if widened:
        redefine_columns(spark, table, widened)
    kinds = {c: "widened" if c in widened else "narrower_in_files" if widens(t, current[c]) else "type_changed_not_applied"
             for c, t in changed.items()}
    rows = ([(c, t, "added") for c, t in added]
            + [(c, t, "deleted_not_applied") for c, t in current.items() if c not in landed]
            + [(c, t, kinds[c]) for c, t in changed.items()]
            + [(c, t, "unchanged") for c, t in landed.items() if current.get(c) == t])
    add_partitions(spark, table)
    rows += [(p, "partition", "added") for p in sorted(set(partition_names(spark, table)) - known)]
    return spark.createDataFrame(rows, "column_name string, data_type string, change string")


def partition_names(spark: SparkSession, table: str) -> list[str]:
    """Partitions known to the catalog (``column=value``), none for a plain table."""
    if not any(c.isPartition for c in spark.catalog.listColumns(table)):
        return []
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {quote(table)}").collect()]


def add_partitions(spark: SparkSession, table: str) -> None:
    """Add the table's partition folders that the catalog lacks."""
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.sql(f"ALTER TABLE {quote(table)} RECOVER PARTITIONS")


def expire_partitions(spark: SparkSession, table: str, column: str, cutoff: dt.date) -> list[str]:
    """Delete the partitions of a stored table dated before ``cutoff``; no row
    is read or rewritten.  Returns what was deleted."""
    dated = [p for p in partition_names(spark, table) if not p.endswith("=__HIVE_DEFAULT_PARTITION__")]
    expired = [p for p in dated if dt.date.fromisoformat(p.split("=", 1)[1]) < cutoff]
    for p in expired:
        spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION ({column} = DATE'{p.split('=', 1)[1]}')")
    return expired
