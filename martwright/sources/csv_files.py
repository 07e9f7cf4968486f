"""Readers for CSV files with one header line, optional double quotes, and quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from martwright.operators.columns import Schema
from martwright.sources.csv_records import split_into_records

CSV_OPTIONS = {"header": True, "escape": '"', "mode": "FAILFAST"}
MAX_SINGLE_TASK_BYTES = 256 * 2**20


def _prepare_multiline_source(
    spark: SparkSession, path: str, one_task_bytes: int
) -> dict:
    """Return reader arguments for multiline CSV. Spark reads each file in one task, so large files are split first."""
    large_files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > one_task_bytes)
    )
    has_partition_columns = bool(
        large_files_df.drop("path", "modificationTime", "length", "content").columns
    )
    if (
        not has_partition_columns
        and not large_files_df.isEmpty()
        and (records_path := split_into_records(spark, path))
    ):
        return CSV_OPTIONS | {
            "path": records_path,
            "multiLine": True,
            "header": False,
            "lineSep": "\n",
        }
    return CSV_OPTIONS | {"path": path, "multiLine": True}


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: Schema,
    multiline: bool = False,
    one_task_bytes: int = MAX_SINGLE_TASK_BYTES,
) -> DataFrame:
    """Read CSV fields by position into a fixed schema, failing on malformed records.

    ``multiline`` allows line breaks inside quotes. Files larger than ``one_task_bytes`` are then split at record
    boundaries first, which changes only the row order. A malformed quoted field falls back to one task per file.
    """
    options = (
        _prepare_multiline_source(spark, path, one_task_bytes)
        if multiline
        else CSV_OPTIONS | {"path": path}
    )
    return spark.read.schema(schema).csv(**options)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    text_columns: Collection[str] = (),
    one_task_bytes: int = MAX_SINGLE_TASK_BYTES,
) -> DataFrame:
    """Read multiline CSV like ``read_csv_typed``, with names from the header and types inferred from all values.

    ``text_columns`` remain strings even if every value looks like a number or a date.
    """
    options = _prepare_multiline_source(spark, path, one_task_bytes)
    inferred_schema = spark.read.csv(inferSchema=True, **options).schema
    names = (
        inferred_schema.names
        if options["header"]
        else spark.read.csv(path, multiLine=True, **CSV_OPTIONS).columns
    )
    types = {
        name: field.dataType
        for name, field in zip(names, inferred_schema)
        if name not in text_columns
    }
    schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )
    return spark.read.schema(schema).csv(**options)


def count_lines(spark: SparkSession, path: str) -> int:
    """Count the lines in landed files, including headers, as a quick check of download completeness."""
    return spark.read.text(path).count()
