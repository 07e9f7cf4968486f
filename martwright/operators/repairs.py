"""Enforce primary keys by deduplicating, retaining the rejected rows separately."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from martwright.operators.joins import IdSet, join_per_key
from martwright.operators.ordering import dedup_keep_last
from martwright.operators.quality import check_unique
from martwright.session import written_out

KEPT = "kept"


def deduplicate_with_rejects(
    df: DataFrame, key: str, order_by: Sequence[str], compare_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the last row per key, sorted by ``order_by`` with nulls first, and the rejected rows.

    A rejected row's ``outcome`` is ``null_key`` if its key is null, ``copy`` if it matches the retained row on
    ``compare_cols``, and ``superseded`` otherwise. Among exact duplicates, only one row is retained. Only the
    key column and the rows with duplicate or null keys are shuffled.
    """
    invalid_keys = IdSet.of(
        check_unique(df, key).withColumnRenamed("unique_field", key), key
    ).with_null()
    # A row ID distinguishes exact duplicates. Materialize it because a second scan could assign different IDs.
    invalid_df = written_out(
        invalid_keys.rows_in(df).withColumn("_row", monotonically_increasing_id())
    )
    duplicates_df = invalid_df.filter(isnotnull(key))
    latest_df = dedup_keep_last(
        duplicates_df,
        [key],
        [*order_by, *(name for name in duplicates_df.columns if name not in order_by)],
    )
    latest_lookup_df = latest_df.select(
        key, col("_row").alias("_kept_row"), struct(*compare_cols).alias("_kept")
    )
    rejected_df = join_per_key(duplicates_df, latest_lookup_df, [key]).filter(
        "_row <> _kept_row"
    )
    outcome = (
        when(struct(*compare_cols) == col("_kept"), "copy")
        .otherwise("superseded")
        .alias("outcome")
    )
    null_key_df = invalid_df.filter(isnull(key)).select(
        *df.columns, lit("null_key").alias("outcome")
    )
    deduplicated_df = invalid_keys.rows_outside(df.filter(isnotnull(key))).union(
        latest_df.select(df.columns)
    )
    return deduplicated_df, null_key_df.union(rejected_df.select(*df.columns, outcome))
