"""Atomic single-table writes and view registration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.operators.columns import Schema, conform_columns
from martwright.operators.quality import check_primary_key
from martwright.sinks.layouts import Layout
from martwright.sinks.warehouse import Warehouse


class DuplicateKeyError(ValueError):
    """Raised when a table cannot be published because its primary key has duplicates."""

    def __init__(self, table: str, top_key: object, count: int):
        super().__init__(
            f"{table} was not published: key {top_key!r} occurs {count} times"
        )
        self.table = table
        self.top_key = top_key
        self.count = count


def create_table_if_absent(warehouse: Warehouse, table: str, schema: Schema) -> None:
    """Create an empty table if it does not already exist."""
    if not warehouse.exists(table):
        with warehouse.load(f"create-{table}") as load:
            load.declare(table, schema)


def create_empty_like(warehouse: Warehouse, table: str, source_df: DataFrame) -> None:
    """Create an empty table with the schema of ``source_df`` if it does not already exist."""
    create_table_if_absent(warehouse, table, source_df.schema)


def append_rows(
    warehouse: Warehouse, table: str, df: DataFrame, oldest_first_by: str | None = None
) -> int:
    """Append ``df`` and return its row count. Sorting files by a date lets later range scans skip row groups."""
    with warehouse.load(f"append-{table}") as load:
        load.append(
            table, df.sortWithinPartitions(oldest_first_by) if oldest_first_by else df
        )
    return load.row_counts[table]


def full_refresh(
    warehouse: Warehouse, table: str, df: DataFrame, schema: Schema
) -> int:
    """Overwrite a table with ``df`` conformed to ``schema``, creating it if absent, and return the row count."""
    create_table_if_absent(warehouse, table, schema)
    with warehouse.load(f"refresh-{table}") as load:
        load.replace(table, conform_columns(df, schema))
    return load.row_counts[table]


def materialize_table(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Create or replace a table from ``df`` and return the written rows."""
    with warehouse.load(f"materialize-{table}") as load:
        return load.replace(table, df)


def compact_table(warehouse: Warehouse, table: str) -> None:
    """Compact a table fragmented by appends into one directory of well-sized files, preserving its layout."""
    if len(warehouse.folders(table)) > 1:
        df = warehouse.read(table)
        layout = warehouse.layout(table)
        with warehouse.load(f"compact-{table}") as load:
            load.replace(table, df if layout else df.hint("rebalance"), layout=layout)


def lay_out_table(
    warehouse: Warehouse, table: str, schema: Schema, layout: Layout
) -> None:
    """Create an empty table with ``layout``, or migrate an existing table to it with a one-time rewrite."""
    if warehouse.layout(table) != layout:
        with warehouse.load(f"lay-out-{table}") as load:
            if warehouse.exists(table):
                load.replace(table, warehouse.read(table), layout=layout)
            else:
                load.declare(table, schema, layout=layout)


def require_unique(
    table: str, df: DataFrame, key: str, count_col: str | None = None
) -> None:
    """Raise ``DuplicateKeyError`` if ``key`` has duplicates. Inside a load, this prevents publishing."""
    result = check_primary_key(df, key, count_col).first()
    if not result.passed:
        raise DuplicateKeyError(table, result.top_key, result.cnt)


def publish_checked(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    primary_key: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Stage a table, validate the primary key of the staged rows, then publish it (write-audit-publish).

    A duplicate key raises ``DuplicateKeyError`` and leaves the live table unchanged, or empty if it
    did not exist.
    """
    create_empty_like(warehouse, table, df)
    with warehouse.load(label or f"publish-{table}") as load:
        staged_df = load.replace(table, df)
        if primary_key is not None:
            require_unique(table, staged_df, primary_key)
    return staged_df


def publish_preaggregated(
    warehouse: Warehouse, table: str, agg_df: DataFrame, primary_key: str, label: str
) -> None:
    """Like ``publish_checked``, but each input row represents ``n_records`` rows with the same key.

    The staging table stays small regardless of the underlying row count. If the key is unique, every count
    is 1 and the staged files are published without a rewrite.
    """
    create_empty_like(warehouse, table, agg_df.drop("n_records"))
    with warehouse.load(label) as load:
        require_unique(
            table, load.replace(f"{table}_candidate", agg_df), primary_key, "n_records"
        )
        load.declare(
            table,
            agg_df.drop("n_records").schema,
            rows_at=[load.folder(f"{table}_candidate")],
        )


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return the view. No data is written."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _select_current_rows(warehouse: Warehouse, table: str) -> str:
    """Build SQL for a table's current rows. A new table has no files to infer types from, so it uses explicit casts."""
    schema = warehouse.schema(table)
    typed_nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    columns = ", ".join(f"`{name}`" for name in schema.names)
    selects = [
        f"SELECT {columns} FROM parquet.`{location}`"
        for location in warehouse.locations(table)
    ]
    return " UNION ALL ".join(selects) or f"SELECT {typed_nulls} WHERE false"


def register_in_catalog(warehouse: Warehouse, database: str) -> None:
    """Create a persistent catalog view over each table's current files, for SQL clients and dashboards."""
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table in warehouse.tables():
        query = _select_current_rows(warehouse, table)
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS {query}")
