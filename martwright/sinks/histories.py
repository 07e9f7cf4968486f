"""SCD Type 2 history tables whose nightly merge cost scales with change volume rather than table size.

Detecting deleted keys requires the full source. Most of it is compared only through digests, one per key hash
range, which are persisted between runs. Ranges with an unchanged digest are skipped, since the merge is
idempotent.
"""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, broadcast, col, lit, xxhash64

from martwright.operators.joins import IdSet
from martwright.operators.snapshots import (
    find_changed_keys,
    scd2_initial,
    scd2_timestamp,
)
from martwright.session import written_out
from martwright.sinks.layouts import MAX_SHARDS, Shards
from martwright.sinks.sharded import ShardedTable
from martwright.sinks.warehouse import Load, load_number


def _key_range(key: str) -> Column:
    """Return the key's shard at the maximum shard count, so each range maps to a single shard of any table."""
    return Shards(key, MAX_SHARDS).shard()


def compute_range_digests(
    source_df: DataFrame, key: str, *value_cols: str
) -> DataFrame:
    """Compute a 128-bit digest of ``key`` and ``value_cols`` for each ``key_range``. Keys must be unique."""
    digest_cols = [
        bit_xor(xxhash64(lit(half), key, *value_cols)).alias(half)
        for half in ("high", "low")
    ]
    return source_df.groupBy(_key_range(key).alias("key_range")).agg(*digest_cols)


def find_changed_ranges(before: DataFrame, after: DataFrame) -> pa.Table:
    """Return the ranges whose digest differs or exists on only one side (at most ``MAX_SHARDS`` rows)."""
    counts_df = before.union(after).groupBy(before.columns).count()
    return counts_df.filter(col("count") == 1).select("key_range").distinct().toArrow()


def merge_history(
    load: Load,
    table: str,
    source_df: DataFrame,
    key: str,
    updated_at: str,
    deleted_at: date,
) -> None:
    """Apply ``scd2_timestamp`` with deletes to a history table as part of ``load``, creating the table if absent.

    Only changed ranges are compared, only their changed keys are merged, and only shards with existing versions
    of those keys are rewritten. Stored digests are ignored if another writer has since modified the table.
    """
    warehouse = load.warehouse
    history = ShardedTable(load.warehouse, table, key)
    digest_table = f"{table}_digests"
    new_digests_df = load.replace(
        digest_table, compute_range_digests(source_df, key, updated_at)
    )
    if history.layout() is None:
        target_df = warehouse.read(
            table, if_absent=scd2_initial(source_df, key, updated_at).schema
        )
        merged_df = scd2_timestamp(target_df, source_df, key, updated_at, deleted_at)
        history.replace(load, merged_df, max(target_df.count(), source_df.count()))
        return
    if warehouse.exists(digest_table) and load_number(
        warehouse.folder(digest_table)
    ) >= load_number(warehouse.folder(table)):
        ranges = find_changed_ranges(warehouse.read(digest_table), new_digests_df)
        num_shards = history.layout().count
        if not ranges.num_rows:
            return
        ranges_df = broadcast(warehouse.spark.createDataFrame(ranges))
        inputs = (
            history.read(
                {
                    key_range % num_shards
                    for key_range in ranges["key_range"].to_pylist()
                }
            ),
            source_df,
        )
        target_df, source_df = (
            df.join(ranges_df, _key_range(key) == col("key_range"), "left_semi")
            for df in inputs
        )
    else:
        target_df = history.read()
    changed_keys = IdSet.of(
        find_changed_keys(target_df, source_df, key, updated_at), key
    )
    versions_df = written_out(changed_keys.rows_in(target_df))
    merged_df = written_out(
        scd2_timestamp(
            versions_df, changed_keys.rows_in(source_df), key, updated_at, deleted_at
        )
    )
    history.change(load, removed=versions_df, added=merged_df)
