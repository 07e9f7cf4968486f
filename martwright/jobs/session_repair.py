"""Deduplicate the raw session tables, where one redelivered session would block the nightly jobs indefinitely."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.jobs.sessions import raw_tables, session_buckets, write_summary
from martwright.models.sessions import session_arrivals
from martwright.operators.columns import conform_columns, union_by_name
from martwright.operators.repairs import KEPT, deduplicate_with_rejects
from martwright.session import run_concurrently
from martwright.sinks.bucketed import apply_by_key
from martwright.sinks.layouts import Buckets
from martwright.sinks.warehouse import Load, Warehouse
from martwright.sources.session_files import FILE_KINDS, FileKind

log = logging.getLogger(__name__)

QUARANTINE = "session_rows_quarantined"
QUARANTINE_SCHEMA = (
    "source_table string, outcome string, load_date date, user_id bigint, session_id string, channel string, "
    "ts timestamp_ntz, file_name string"
)


def _to_quarantine_rows(df: DataFrame, kind: FileKind) -> DataFrame:
    return conform_columns(
        df.withColumn("source_table", lit(kind.table)), QUARANTINE_SCHEMA
    )


def _repair_table(load: Load, kind: FileKind, layout: Buckets) -> DataFrame:
    """Deduplicate a raw table and return the rejects. Skip the rewrite if there are none and the layout matches."""
    warehouse = load.warehouse
    value_columns = [rule.name for rule in kind.rules if rule.name != "session_id"]
    deduplicated, rejected = deduplicate_with_rejects(
        warehouse.read(kind.table),
        "session_id",
        ["load_date", *value_columns],
        value_columns,
    )
    if warehouse.layout(kind.table) != layout or not rejected.isEmpty():
        load.replace(kind.table, deduplicated, layout=layout, unique_keys=True)
    return _to_quarantine_rows(rejected, kind)


def repair_session_keys(warehouse: Warehouse) -> dict[tuple[str, str], int]:
    """Deduplicate the raw tables by session ID, publish the summary and return row counts per table and outcome.

    The row with the latest load date is kept, with ties broken by the greatest column values. Duplicates and
    rows without a session ID move to ``QUARANTINE``. The raw tables, quarantine and summary are committed
    atomically, so a failure cannot lose or duplicate rows, and the repair is idempotent.
    """
    layout = session_buckets(warehouse, "load_date")
    with warehouse.load("session-repair") as load:
        rejected_dfs = run_concurrently(
            warehouse.spark,
            [partial(_repair_table, load, kind, layout) for kind in FILE_KINDS],
        )
        quarantine_counts = (
            load.append(QUARANTINE, union_by_name(rejected_dfs))
            .groupBy("source_table", "outcome")
            .count()
            .collect()
        )
        repaired_tables = raw_tables(warehouse, load)
        write_summary(
            load,
            apply_by_key(session_arrivals, *repaired_tables),
            layout=replace(layout, dated_by=None),
        )
    report = {
        (kind.table, KEPT): sum(part.rows for part in raw_table.parts)
        for kind, raw_table in zip(FILE_KINDS, repaired_tables)
    }
    report |= {
        (table, outcome): row_count for table, outcome, row_count in quarantine_counts
    }
    for (table, outcome), row_count in sorted(report.items()):
        log.info("%s: %d rows %s", table, row_count, outcome)
    return report


def read_repair_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the union of both raw tables (with outcome ``kept``) and the quarantine table."""
    retained_dfs = (
        _to_quarantine_rows(warehouse.read(kind.table), kind).fillna({"outcome": KEPT})
        for kind in FILE_KINDS
    )
    return union_by_name(
        [*retained_dfs, warehouse.read(QUARANTINE, if_absent=QUARANTINE_SCHEMA)]
    )
