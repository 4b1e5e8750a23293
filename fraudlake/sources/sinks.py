"""Sinks: Parquet, partitioned folders, CSV exports, JSON reports, catalog tables.

Partitioned rewrites use dynamic partition overwrite, so a rerun replaces only
the partitions present in the new rows and leaves every other date alone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.time import utc_day, utc_month, utc_year


# CSV settings that round-trip text: RFC 4180 quoting, no trimming of blanks,
# microsecond times, NULL written as the conventional \N marker so that it
# stays apart from the empty string (written quoted, "").
CSV_OPTIONS = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = dict(CSV_OPTIONS, emptyValue='""')


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "snappy") -> str:
    """Compressed Parquet that replaces (``overwrite``) or adds to (``append``) a folder.
    Tables that only later steps read are smaller with ``zstd``."""
    df.write.mode(mode).option("compression", compression).parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> str:
    """Compressed Parquet partitioned by ``by``.  Rows are first clustered by
    the partition columns so each task writes few files; a large partition is
    split between tasks.  Only the partitions present in ``df`` are replaced."""
    (df.hint("rebalance", *by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy(*by).parquet(path))
    return path


def write_snapshot(df: DataFrame, root: str, run_date: str | dt.date) -> str:
    """Write ``df`` under ``run_date=<date>``, replacing only that date."""
    dated = df.withColumn("run_date", F.lit(str(run_date)).cast("date"))
    (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(root))
    return root


def save_table(df: DataFrame, name: str, path: str) -> str:
    """Overwrite a catalog table whose files live at ``path``."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return name


def arrival_parts(df: DataFrame, ts: str) -> DataFrame:
    """Add year, month and day of ``ts`` in UTC (folder names of a landing zone)."""
    return df.withColumns({"year": utc_year(ts), "month": utc_month(ts), "day": utc_day(ts)})


def land_raw(df: DataFrame, root: str, ts: str = "received_at") -> str:
    """Land records as headered CSV under year/month/day folders of their
    arrival time; landing a date again replaces that date's folder only."""
    dated = arrival_parts(df, ts)
    (dated.hint("rebalance", "year", "month", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**CSV_WRITE_OPTIONS)
     .partitionBy("year", "month", "day").csv(root))
    return root


def read_landed(spark, root: str, schema) -> DataFrame:
    """Read back a landing folder written by ``land_raw``."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).csv(root)


def export_csv(df: DataFrame, path: str) -> str:
    """Headered CSV that round-trips commas, quotes, line breaks and
    non-ASCII text (RFC 4180 quoting)."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_export_csv(spark, path: str, schema) -> DataFrame:
    """Read back a folder written by ``export_csv``."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).csv(path)


def report_path(root: str, name: str, run_ts: dt.datetime) -> str:
    return f"{root.rstrip('/')}/{name}/{run_ts.strftime('%Y%m%d_%H%M%S')}"


def write_json_report(df: DataFrame, root: str, name: str, run_ts: dt.datetime | None = None) -> str:
    """A timestamped JSON report: the rows of ``df`` with the run time."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    path = report_path(root, name, run_ts)
    df.withColumn("report_timestamp", F.lit(run_ts).cast("timestamp")).write.mode("overwrite").json(path)
    return path


def write_named_files(files: DataFrame, folder: str) -> int:
    """Write one file per row of ``files`` (``name``, ``content``) into ``folder``
    and return their number.

    The tasks write the files themselves, with no folder per file and nothing for
    the driver to move.  A repeated task writes the same files again; others in
    the folder stay."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                with store.open_output_stream(f"{place}/{name}") as file:
                    file.write(content.encode())
            yield batch[["name"]]

    return files.select("name", "content").mapInPandas(write, "name string").count()


def write_quarantine(rejects: DataFrame, path: str, source: str) -> str:
    """Keep the rejected rows of ``source`` and their reasons as JSON.  A rerun
    on the same source replaces its rejects; those of other sources stay."""
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    rejects.write.mode("overwrite").json(f"{path}/source_key={key}")
    return path
