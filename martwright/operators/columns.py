"""Operators for conforming schemas, transforming columns and counting rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_date, isnan, lit, when
from pyspark.sql.types import StructType

Schema = StructType | str


def to_struct_type(schema: Schema) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_columns(
    df: DataFrame, schema: Schema, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null.

    ``aliases`` maps a column to a fallback source column, used only if the column itself is missing.
    """
    existing_names = {name.lower() for name in df.columns}
    columns = []
    for field in to_struct_type(schema):
        candidates = (field.name, (aliases or {}).get(field.name, field.name))
        source_col = next(
            (col(name) for name in candidates if name.lower() in existing_names),
            lit(None),
        )
        columns.append(source_col.cast(field.dataType).alias(field.name))
    return df.select(columns)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return conform_columns(spark.range(1).filter(lit(False)).select(), schema)


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in ``columns``, which defaults to all floating-point columns."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: when(~isnan(name), col(name)) for name in columns})


def add_ingestion_date(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add an ``ingestion_date`` column, defaulting to the current date in the session time zone."""
    return df.withColumn(
        "ingestion_date", current_date() if as_of is None else lit(as_of)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows as ``row_count``, overall or grouped by the ``by`` columns."""
    return df.groupBy(*by).agg(count("*").alias("row_count"))
