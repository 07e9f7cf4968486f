"""Data quality checks. Each returns a DataFrame of results and leaves failure handling to the caller."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from martwright.functions.dates import parse_date, parse_timestamp
from martwright.functions.numbers import null_to_zero, parse_integer
from martwright.operators.columns import union_by_name
from martwright.operators.joins import distinct_keys

_TEXT_PARSERS = {
    "bigint": parse_integer,
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
}


@dataclass(frozen=True)
class ColumnTests:
    """The columns of a model to test for nulls and for uniqueness."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()


@dataclass(frozen=True)
class ColumnRule:
    """A column's type and constraints. ``default`` applies only to a missing column, never to null values."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    default: str | None = None


def _matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in order. Avoids array ``filter``, which lacks codegen support."""
    empty = array().cast("array<string>")
    return concat(
        empty,
        *[
            when(cond, lit([label])).otherwise(empty)
            for label, cond in conditions.items()
        ],
    )


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each failing row once per null in ``columns``, with the column's name in ``column_name``."""
    null_conditions = {name: col(name).isNull() for name in columns}
    failing_df = df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
    return failing_df.withColumn(
        "column_name", explode(_matching_labels(null_conditions))
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicate value as ``unique_field`` with its count in ``n_records``. Nulls are ignored."""
    values_df = df.select(col(column).alias("unique_field")).filter(
        col("unique_field").isNotNull()
    )
    return (
        values_df.groupBy("unique_field")
        .agg(count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )


def check_primary_key(df: DataFrame, key: str, copies: str | None = None) -> DataFrame:
    """Return one row with the most frequent key (``top_key``), its count (``cnt``) and a ``passed`` flag.

    Null counts as a key value, so one null passes and two fail. An empty table passes. ``copies`` names
    an optional weight column holding the number of records each row represents.
    """
    counts_df = df.groupBy(col(key).alias("key")).agg(
        (F.sum(copies) if copies else count("*")).alias("count")
    )
    sort_key = struct(
        (-col("count")).alias("negated"), isnull("key").alias("is_null"), "key"
    )
    top_df = counts_df.agg(F.min(sort_key).alias("top"))
    max_count = null_to_zero(-col("top.negated"))
    return top_df.select(
        col("top.key").alias("top_key"),
        max_count.alias("cnt"),
        (max_count <= 1).alias("passed"),
    )


def check_relationship(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Check referential integrity, returning each non-null key absent from ``parent_df`` as ``missing_key``.

    ``n_records`` is the number of rows an inner join would drop for that key.
    """
    counts_df = (
        df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("n_records"))
    )
    return counts_df.join(
        distinct_keys(parent_df, key), key, "left_anti"
    ).withColumnRenamed(key, "missing_key")


def _count_null_failures(
    df: DataFrame, columns: Sequence[str], copies: str | None
) -> DataFrame:
    def count_sql(condition: str) -> str:
        return (
            f"zeroifnull(sum(`{copies}`) FILTER (WHERE {condition}))"
            if copies
            else f"count_if({condition})"
        )

    tests_sql = ", ".join(
        f"('{name}', 'not_null', {count_sql('true')}, {count_sql(f'`{name}` IS NULL')})"
        for name in columns
    )
    counts_df = df.selectExpr(f"array({tests_sql}) AS tests")
    return counts_df.selectExpr(
        "inline(tests) AS (column_name, test, model_rows, failures)"
    )


def _count_unique_failures(df: DataFrame, column: str, copies: str | None) -> DataFrame:
    counts_df = df.groupBy(col(column).alias("value")).agg(
        (F.sum(copies) if copies else count("*")).alias("count")
    )
    return counts_df.agg(
        lit(column).alias("column_name"),
        lit("unique").alias("test"),
        null_to_zero(F.sum("count")).alias("model_rows"),
        count_if(isnotnull("value") & (col("count") > 1)).alias("failures"),
    )


def run_checks(
    tables: Mapping[str, DataFrame],
    tests_by_model: Mapping[str, ColumnTests],
    copies: str | None = None,
) -> DataFrame:
    """Return one row per declared test, with the model's row count and the number of ``failures``.

    A ``not_null`` test counts failing rows and a ``unique`` test counts duplicated values. All null tests
    for a model share one scan. ``copies`` names an optional weight column holding the number of records
    each row represents, so a join can be tested from each side's counts without materializing it.
    """
    results = []
    for model, tests in tests_by_model.items():
        model_results = [
            _count_unique_failures(tables[model], column, copies)
            for column in tests.unique
        ]
        if tests.not_null:
            model_results.append(
                _count_null_failures(tables[model], tests.not_null, copies)
            )
        results += [
            result_df.withColumn("model", lit(model)) for result_df in model_results
        ]
    has_failures = col("failures") > 0
    status_cols = (
        has_failures.alias("should_warn"),
        has_failures.alias("should_error"),
    )
    return union_by_name(results).select(
        "model", "column_name", "test", "model_rows", "failures", *status_cols
    )


def enforce_contract(df: DataFrame, contract: Sequence[ColumnRule]) -> DataFrame:
    """Apply the contract's column types and defaults, and list each row's ``violations``.

    A violation is the column name followed by ``_null``, ``_invalid`` or ``_too_long``. Values that
    cannot be cast to the declared type become null. No rows are dropped.
    """
    source_types = dict(df.dtypes)
    typed_cols, violations = {}, {}
    for rule in contract:
        raw_col = (
            col(rule.name)
            if rule.name in source_types
            else lit(rule.default).cast("string")
        )
        parser = (
            _TEXT_PARSERS.get(rule.type)
            if source_types.get(rule.name, "string") == "string"
            else None
        )
        typed_cols[rule.name] = (
            parser(raw_col) if parser else raw_col.try_cast(rule.type)
        )
        if rule.required:
            violations[f"{rule.name}_null"] = raw_col.isNull()
        if rule.type != "string":
            violations[f"{rule.name}_invalid"] = (
                raw_col.isNotNull() & typed_cols[rule.name].isNull()
            )
        if rule.max_length is not None:
            violations[f"{rule.name}_too_long"] = length(raw_col) > rule.max_length
    return df.withColumns({**typed_cols, "violations": _matching_labels(violations)})
