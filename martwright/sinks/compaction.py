"""Size-tiered compaction for bucketed tables, where every load adds a file to each bucket.

Loads of similar size are merged bucket by bucket, without a shuffle. A row is only rewritten into a part several
times larger than its current one, so both the part count and write amplification grow logarithmically with table
size: a year of equal-sized nightly loads leaves at most 14 parts and rewrites each row at most three times.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql.functions import col, isnull

from martwright.session import overriding, run_concurrently
from martwright.sinks.bucketed import BucketedTable, get_hot_keys
from martwright.sinks.layouts import Buckets
from martwright.sinks.warehouse import Part, Warehouse

LEAST_PARTS = 8
LEAST_GROWTH = 4

# Force one task per bucket. By default, Spark uses a bucketed scan only when a join or aggregation needs it.
_BY_BUCKET = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": False}


def count_parts_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the latest parts to compact, given all part sizes ordered oldest first."""
    counts = range(len(sizes), LEAST_PARTS - 1, -1)
    return next(
        (
            count
            for count in counts
            if LEAST_GROWTH * max(sizes[-count:]) <= sum(sizes[-count:])
        ),
        0,
    )


def _select_parts_to_compact(
    warehouse: Warehouse, table: str, boundary: int
) -> list[Part]:
    if len(warehouse.folders(table)) <= LEAST_PARTS or not isinstance(
        warehouse.layout(table), Buckets
    ):
        return []
    appended_parts = warehouse.parts(table)[1:]
    parts = [
        part for part in appended_parts if part.last_load > boundary
    ] or appended_parts
    return parts[len(parts) - count_parts_to_compact([part.rows for part in parts]) :]


def _rewrite_parts(warehouse: Warehouse, parts: Sequence[Part], folder: str) -> dict:
    """Rewrite ``parts`` with one task per bucket. Rows with hot or null keys are rebalanced across separate tasks."""
    table = BucketedTable(warehouse, parts[-1], [part for part in parts if part.rows])
    hot_key_counts = get_hot_keys(parts)
    hot_keys = [key for key, _ in hot_key_counts]
    df = warehouse.scan(parts[-1], [part.folder for part in parts])
    skewed_df = df.filter(isnull(table.key) | col(table.key).isin(hot_keys)).hint(
        "rebalance"
    )
    table.newest.layout.write_dealt(
        table.rows_by_bucket(but_for=hot_keys).unionByName(skewed_df), folder
    )
    max_date = max((part.last_day for part in parts if part.last_day), default=None)
    return {
        "rows": sum(part.rows for part in parts),
        "last_day": max_date,
        "floods": hot_key_counts,
    }


def compact_small_loads(
    warehouse: Warehouse, tables: Iterable[str], boundary: int = 0
) -> dict[str, int]:
    """Compact the eligible parts of ``tables`` atomically and return the number of rows rewritten per table.

    Compacted rows do not count as newly loaded. Rows loaded after load number ``boundary`` are kept separate from
    earlier ones, so an incremental job at that watermark still reads only new rows. Unbucketed tables are skipped.
    """
    parts_by_table = {
        table: parts
        for table in tables
        if (parts := _select_parts_to_compact(warehouse, table, boundary))
    }
    if not parts_by_table:
        return {}
    with warehouse.load("merge-loads") as load, overriding(warehouse.spark, _BY_BUCKET):
        writers = {
            table: partial(_rewrite_parts, warehouse, parts)
            for table, parts in parts_by_table.items()
        }
        run_concurrently(
            warehouse.spark,
            [
                partial(load.merge, table, parts_by_table[table], writers[table])
                for table in parts_by_table
            ],
        )
    return load.row_counts
