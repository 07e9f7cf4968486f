"""Readers for source tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.schemas import SOURCE_TABLES
from martwright.session import allow_duplicate_json_keys


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    allow_duplicate_json_keys(spark)
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables."""
    return [read_table(spark, data_dir, name) for name in names]
