"""Incremental bulk loads that ingest each file exactly once."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from martwright.operators.columns import Schema
from martwright.sinks.tables import create_table_if_absent
from martwright.sinks.warehouse import Warehouse
from martwright.sources.csv_files import CSV_OPTIONS
from martwright.streaming.runner import make_append_handler, run_stream


def copy_into(
    warehouse: Warehouse,
    table: str,
    path: str,
    schema: Schema,
    every: str | None = None,
) -> StreamingQuery:
    """Append the CSV files in ``path`` that have not been loaded yet. A malformed record fails the run."""
    create_table_if_absent(warehouse, table, schema)
    csv_stream = warehouse.spark.readStream.schema(schema).csv(path, **CSV_OPTIONS)
    return run_stream(
        csv_stream, warehouse, f"copy-into-{table}", make_append_handler(table), every
    )
