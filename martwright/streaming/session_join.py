"""Build the session summary with a stream-stream join."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    rand,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from martwright.models.sessions import SUMMARY_COLUMNS
from martwright.operators.columns import union_by_name
from martwright.operators.joins import hot_keys
from martwright.session import cached, run_concurrently
from martwright.sinks.tables import create_empty_like
from martwright.sinks.warehouse import Load, Warehouse
from martwright.streaming.backfill import backfill
from martwright.streaming.runner import make_append_handler, run_stream
from martwright.streaming.state import (
    ONE_DAY,
    event_time,
    pin_initial_value,
    state_partitions_for,
    state_settings,
)

JOINED = "session_summary_live"
PENDING = f"{JOINED}_waiting"

_MATCHED_BY = ["session_id", "load_date"]
_CHANNEL = [*_MATCHED_BY, "user_id", "channel"]
_TIMESTAMP = [*_MATCHED_BY, "ts"]
_HOT_SESSION_SALT_BUCKETS = 64


def _salt_bucket_count(hot_sessions: Collection[str]) -> Column:
    return when(
        col("session_id").isin(list(hot_sessions)), _HOT_SESSION_SALT_BUCKETS
    ).otherwise(1)


def _prepare_join_side(
    df: DataFrame, side: str, other_side: str, shares: Mapping[str, Column]
) -> DataFrame:
    """Salt one join side, replicate it across the other side's salt buckets, and watermark it on arrival time."""
    # Use a random salt per row rather than a hash so identical rows are spread too. Task retries get the same salts.
    salted = df.filter(isnotnull("session_id")).withColumn(
        f"{side}_share", (rand() * shares[side]).cast("int")
    )
    new_cols = {
        f"{other_side}_share": explode(sequence(lit(0), shares[other_side] - 1)),
        "arrival": event_time("load_date"),
    }
    renames = {
        name: f"{side}_{name}"
        for name in ("session_id", "load_date", f"{side}_share", *new_cols)
    }
    return (
        salted.withColumns(new_cols)
        .withColumnsRenamed(renames)
        .withWatermark(f"{side}_arrival", ONE_DAY)
    )


def _join_sessions(
    channels: DataFrame,
    timestamps: DataFrame,
    shares: Mapping[str, Column],
    wait_days: int,
) -> DataFrame:
    """Join channels to timestamps by session. Works on both streaming and batch DataFrames."""
    left = _prepare_join_side(channels, "left", "right", shares)
    right = _prepare_join_side(timestamps, "right", "left", shares)
    max_gap = expr(f"INTERVAL {wait_days + 1} SECONDS")
    join_conditions = [
        *[
            col(f"left_{name}") == col(f"right_{name}")
            for name in ("session_id", "left_share", "right_share")
        ],
        col("left_arrival").between(
            col("right_arrival") - max_gap, col("right_arrival") + max_gap
        ),
        F.abs(datediff("left_load_date", "right_load_date")) <= wait_days,
    ]
    joined = left.join(right, join_conditions).withColumnRenamed(
        "left_session_id", "session_id"
    )
    return joined.select(
        *SUMMARY_COLUMNS,
        greatest("left_load_date", "right_load_date").alias("completed_on"),
    )


def _split_join_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter("is_channel").select(*_CHANNEL), df.filter(
        "NOT is_channel"
    ).select(*_TIMESTAMP)


def _filter_pending_rows(df: DataFrame, wait_days: int) -> DataFrame:
    """Keep the rows that the other stream can still match, assuming its load dates never decrease."""
    latest_by_side = dict(
        df.groupBy("is_channel").agg(unix_date(F.max("load_date"))).collect()
    )
    other_latest = (
        when(col("is_channel"), latest_by_side.get(False))
        .otherwise(latest_by_side.get(True))
        .cast("int")
    )
    return df.filter(
        other_latest.isNull() | (other_latest - unix_date("load_date") <= wait_days)
    )


def _join_batch(
    batch: DataFrame, load: Load, pairs: Callable[..., DataFrame], wait_days: int
) -> None:
    """Append the new matches from a micro-batch of both streams, and rewrite the table of pending rows."""
    pending = load.warehouse.read(PENDING, if_absent=batch.schema)
    with cached(batch):
        (channels, timestamps), (old_channels, old_timestamps) = _split_join_sides(
            batch
        ), _split_join_sides(pending)
        new_matches = pairs(channels, timestamps.union(old_timestamps)).union(
            pairs(old_channels, timestamps)
        )
        load.write_all(
            {PENDING: _filter_pending_rows(union_by_name([batch, pending]), wait_days)},
            {JOINED: new_matches},
        )


def join_sessions(
    channels: DataFrame,
    timestamps: DataFrame,
    warehouse: Warehouse,
    wait_days: int = 14,
    hot_sessions: Sequence[Collection[str]] = ((), ()),
    state_partitions: int | None = None,
    every: str | None = None,
    in_bulk: bool = False,
) -> StreamingQuery:
    """Join the channel and timestamp streams by session, matching rows loaded within ``wait_days`` of each other.

    The watermark uses the load date rather than the session timestamp, so rows with old or null timestamps are
    not dropped, and Spark evicts a row from state once it can no longer match. ``hot_sessions`` lists, for each
    stream, the skewed session IDs to salt across tasks. Like ``state_partitions``, it determines the
    state layout, so its value is fixed on the first run.

    ``in_bulk``, also fixed on the first run, buffers pending rows in the ``PENDING`` table instead of the state store.
    Each batch rewrites that table at a far lower cost per row, which suits batches not much smaller than the table.
    """
    hot_ids = pin_initial_value(
        warehouse, f"{JOINED}_hot_sessions", [sorted(ids) for ids in hot_sessions]
    )
    salt_buckets = dict(zip(("left", "right"), map(_salt_bucket_count, hot_ids)))
    join_fn = partial(_join_sessions, shares=salt_buckets, wait_days=wait_days)
    joined = join_fn(channels, timestamps)
    # A join that already committed output without pinning this option continues to use the state store.
    in_bulk = pin_initial_value(
        warehouse, f"{JOINED}_in_bulk", in_bulk and not warehouse.exists(JOINED)
    )
    create_empty_like(warehouse, JOINED, joined)
    spark_conf = state_settings(warehouse.spark, state_partitions)
    if in_bulk:
        sides = (channels.select(*_CHANNEL), True), (
            timestamps.select(*_TIMESTAMP),
            False,
        )
        combined = union_by_name(
            df.withColumn("is_channel", lit(is_channel)) for df, is_channel in sides
        )
        process_batch = partial(_join_batch, pairs=join_fn, wait_days=wait_days)
        return run_stream(
            combined.dropna(subset=_MATCHED_BY),
            warehouse,
            JOINED,
            process_batch,
            every,
            spark_conf,
        )
    return run_stream(
        joined, warehouse, JOINED, make_append_handler(JOINED), every, spark_conf
    )


def backfill_session_join(
    channels: DataFrame,
    timestamps: DataFrame,
    warehouse: Warehouse,
    rows_per_batch: int | None = None,
) -> None:
    """Backfill the join from the raw tables, also using them to size the state partitions and detect hot keys."""
    tables = [channels, timestamps]
    spark = warehouse.spark
    hot_key_tasks = [
        partial(hot_keys, table, "session_id", share=0.0001) for table in tables
    ]
    num_partitions, *hot_ids = run_concurrently(
        spark, [partial(state_partitions_for, channels), *hot_key_tasks]
    )
    job = partial(
        join_sessions,
        warehouse=warehouse,
        hot_sessions=hot_ids,
        state_partitions=num_partitions,
        in_bulk=True,
    )
    backfill(job, tables, "load_date", rows_per_batch)
