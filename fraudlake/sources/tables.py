"""Readers for the lake's tables and landed files."""

from __future__ import annotations

import csv
from fnmatch import fnmatch
from urllib.parse import unquote

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the lake, read lazily so filters and column
    pruning reach the scan."""
    return spark.read.parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a Parquet folder that a job adds to; none before it is first written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Parquet scan, with an imposed schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headered CSV bound to a fixed schema; header names must agree with it."""
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", False)
            .option("mode", "PERMISSIVE").csv(path))


def csv_headers(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The different headers of the CSV files under ``path``, each with its files."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line")).where("block = 0")
    first = lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    rows = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [(next(csv.reader([r["header"].removeprefix("\ufeff")])), [unquote(f) for f in r["files"]]) for r in rows]


def read_csv_by_header(spark: SparkSession, path: str, columns: dict[str, str], options: dict[str, str] | None = None) -> DataFrame:
    """The ``columns`` (name: type) of all headered CSV files under ``path``.

    They are known by their names, so each file may have them in an order of its
    own, among others.  Raises ValueError, and reads nothing, if a file lacks one."""
    found = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns.items()))
    headers = csv_headers(spark, path)
    for names, files in headers:
        if lacking := sorted(columns.keys() - set(names)):
            raise ValueError(f"no column {', '.join(lacking)} in {', '.join(files[:10])}")
    for names, files in headers:
        schema = T.StructType([T.StructField(n, T.DataType.fromDDL(columns.get(n, "string"))) for n in names])
        rows = spark.read.schema(schema).options(**(options or {})).option("header", True).csv(files)
        found = found.unionByName(rows.select(*columns))
    return found


def read_csv_untyped(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headered CSV, every column a string; typing happens later with try-casts."""
    return spark.read.option("header", True).option("sep", sep).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with types inferred from the data (exploration only)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Files that each hold one JSON array of records."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def empty_files(path: str, glob: str) -> list[str]:
    """Files of 0 bytes under ``path``, which Spark's file sources pass over."""
    store, place = fs.FileSystem.from_uri(path)
    names = [(f.path, f.base_name) for f in store.get_file_info(fs.FileSelector(place, recursive=True)) if f.is_file and not f.size]
    return [p for p, name in names if fnmatch(name, glob) and name[0] not in "._"]


def read_binary_documents(spark: SparkSession, path: str, glob: str = "*.pdf") -> DataFrame:
    """Document bytes with their key (path), size and modification time (null
    for empty files)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(path)
             .withColumnRenamed("path", "doc_key")
             .withColumnRenamed("length", "size_bytes"))
    empty = [(name, None, 0, b"") for name in empty_files(path, glob)]
    return files.unionByName(spark.createDataFrame(empty, "doc_key string, modificationTime timestamp, size_bytes long, content binary"))
