"""Views stored in the warehouse as SQL, so that they persist across jobs and reflect later loads."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.sinks.warehouse import Warehouse

_VIEWS_TABLE = "views"


class View(NamedTuple):
    """A SQL query that references one stored table by name."""

    table: str
    sql: str


def publish_views(warehouse: Warehouse, views: Mapping[str, View]) -> None:
    """Replace the warehouse's view definitions. The underlying tables are not modified and need not exist yet."""
    with warehouse.load(_VIEWS_TABLE) as load:
        warehouse.files.write(
            f"{load.folder(_VIEWS_TABLE)}/views.json", json.dumps(views)
        )


def create_read_session(warehouse: Warehouse) -> SparkSession:
    """Create an isolated session with the current table snapshots and their views registered as temp views."""
    reader = Warehouse(warehouse.spark.newSession(), warehouse.root)
    tables = reader.tables()
    for table in tables:
        reader.read(table).createTempView(f"`{table}`")
    if reader.exists(_VIEWS_TABLE):
        for name, (table, sql) in json.loads(
            reader.files.read(f"{reader.folder(_VIEWS_TABLE)}/views.json")
        ).items():
            if table in tables:
                reader.spark.sql(sql).createTempView(f"`{name}`")
    return reader.spark


def query_warehouse(warehouse: Warehouse, sql: str) -> DataFrame:
    """Run SQL over a warehouse's current tables and its published views."""
    return create_read_session(warehouse).sql(sql)
