"""Type 2 slowly changing dimension (SCD2) snapshots.

A history table has the source columns followed by ``scd_id``, ``updated_at``, ``valid_from`` and
``valid_to``. A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is
null for open versions. Every merge is a pure function of the existing history and a source with one
row per key; use ``count_records_per_key`` and ``split_by_key_validity`` to prepare the source. The
existing history may contain duplicate rows or several open versions per key, in which case each row
is evaluated independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.hashing import scd_id
from martwright.operators.columns import union_by_name
from martwright.operators.joins import join_per_key


def count_records_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key with its ``n_records``. Other columns are meaningful only when that count is 1."""
    first_values = [first(name).alias(name) for name in df.columns if name != key]
    return (
        df.groupBy(key)
        .agg(count("*").alias("n_records"), *first_values)
        .select(*df.columns, "n_records")
    )


def split_by_key_validity(
    counts_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``count_records_per_key`` into valid rows and rejected (null or duplicate) keys."""
    is_valid = col(key).isNotNull() & (col("n_records") == 1)
    return counts_df.filter(is_valid).drop("n_records"), counts_df.filter(
        ~is_valid
    ).select(key, "n_records")


def _open_versions(
    source_df: DataFrame, key: str, updated_at: Column, valid_from: Column
) -> DataFrame:
    return source_df.withColumns(
        {
            "scd_id": scd_id(col(key), valid_from),
            "updated_at": updated_at,
            "valid_from": valid_from,
            "valid_to": lit(None).cast("timestamp_ntz"),
        }
    )


def _close_versions(
    history_df: DataFrame,
    source_df: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    valid_to: Column,
) -> DataFrame:
    """Set ``valid_to`` on each open version. The expression can reference the source row as the struct ``_now``."""
    incoming_df = source_df.select(key, struct(key, *compare_cols).alias("_now"))
    joined_df = join_per_key(
        history_df.filter(isnull("valid_to")), incoming_df, [key], "left"
    )
    return history_df.filter(isnotnull("valid_to")).unionByName(
        joined_df.withColumn("valid_to", valid_to).drop("_now")
    )


def scd2_initial(source_df: DataFrame, key: str, updated_at: Column | str) -> DataFrame:
    """Build the initial snapshot with one open version per row, valid from ``updated_at``."""
    updated_at_col = col(updated_at) if isinstance(updated_at, str) else updated_at
    return _open_versions(source_df, key, updated_at_col, updated_at_col)


def scd2_hard_deletes(
    history_df: DataFrame, source_df: DataFrame, key: str, run_ts: date
) -> DataFrame:
    """Close open versions at ``run_ts`` for keys that are no longer in the source."""
    return _close_versions(
        history_df,
        source_df,
        key,
        [],
        when(isnull("_now"), timestamp_ntz_literal(run_ts)),
    )


def scd2_timestamp(
    history_df: DataFrame,
    source_df: DataFrame,
    key: str,
    updated_at: str,
    deleted_at: date | None = None,
) -> DataFrame:
    """Merge using the timestamp strategy.

    A later ``updated_at`` closes the open version at that time and opens a new one. An equal, earlier
    or null timestamp changes nothing. If ``deleted_at`` is given, keys missing from the source are
    closed at that time in the same pass. A key that reappears reopens no earlier than it was closed,
    so its versions never overlap.
    """
    source_updated_at = col("_now")[updated_at]
    valid_to = when(source_updated_at > col("valid_from"), source_updated_at)
    if deleted_at is not None:
        valid_to = valid_to.when(isnull("_now"), timestamp_ntz_literal(deleted_at))
    # Use the existing history to tell whether all of a key's open versions close, so the closing join runs only once.
    is_open = isnull("valid_to")
    all_open_have_valid_from = ~bool_or(is_open & isnull("valid_from"))
    key_state_df = history_df.groupBy(key).agg(
        bool_or(is_open).alias("_was_open"),
        when(all_open_have_valid_from, F.max(when(is_open, col("valid_from")))).alias(
            "_from"
        ),
        F.max("valid_to").alias("_closed_at"),
    )
    needs_new_version = ~col("_was_open").eqNullSafe(True) | (
        col(updated_at) > col("_from")
    )
    changed_df = source_df.join(key_state_df, key, "left").filter(needs_new_version)
    new_versions_df = _open_versions(
        changed_df, key, col(updated_at), greatest(updated_at, "_closed_at")
    )
    return _close_versions(
        history_df, source_df, key, [updated_at], valid_to
    ).unionByName(new_versions_df.select(history_df.columns))


def find_changed_keys(
    history_df: DataFrame, source_df: DataFrame, key: str, updated_at: str
) -> DataFrame:
    """Return the keys for which ``scd2_timestamp`` with hard deletes would close or open a version."""
    open_versions_df = history_df.filter(isnull("valid_to")).select(
        key, "valid_from", lit(False).alias("_is_sent")
    )
    combined_df = union_by_name(
        [
            open_versions_df,
            source_df.select(
                key, col(updated_at).alias("_now"), lit(True).alias("_is_sent")
            ),
        ]
    )
    has_changed = (F.min("_is_sent") == F.max("_is_sent")) | (
        F.max("_now") > F.min("valid_from")
    )
    return (
        combined_df.groupBy(key)
        .agg(has_changed.alias("_has_moved"))
        .filter("_has_moved")
        .select(key)
    )


def scd2_check(
    history_df: DataFrame,
    source_df: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_ts: date,
) -> DataFrame:
    """Merge using the check strategy: a change in any of ``check_cols`` opens a new version at ``run_ts``.

    Comparisons are null-safe. Changes to other columns are ignored, and keys missing from the source stay open.
    """
    run_ts_col = timestamp_ntz_literal(run_ts)
    check_struct = struct(*check_cols)
    is_unchanged = (
        struct(*[col("_now")[name].alias(name) for name in check_cols]) == check_struct
    )
    valid_to = when(isnotnull("_now") & ~is_unchanged, run_ts_col)
    open_versions_df = (
        history_df.filter(isnull("valid_to"))
        .select(key, check_struct.alias("_checked"))
        .distinct()
    )
    changed_df = source_df.withColumn("_checked", check_struct).join(
        open_versions_df, [key, "_checked"], "left_anti"
    )
    # Only versions that end after this run can delay the next one, so avoid shuffling the other closed versions.
    future_ends_df = (
        history_df.filter(col("valid_to") > run_ts_col)
        .groupBy(key)
        .agg(F.max("valid_to").alias("_closed_at"))
    )
    new_versions_df = _open_versions(
        changed_df.join(future_ends_df, key, "left"),
        key,
        run_ts_col,
        greatest(run_ts_col, "_closed_at"),
    )
    return _close_versions(
        history_df, source_df, key, check_cols, valid_to
    ).unionByName(new_versions_df.select(history_df.columns))
