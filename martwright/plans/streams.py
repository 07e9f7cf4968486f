"""Queries that backfill a streaming job from all stored data and return its published output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.sessions import read_raw_sessions
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table, read_tables
from martwright.streaming import prices, session_join, sessions, tracks, vectors
from martwright.streaming.backfill import backfill
from martwright.streaming.state import state_partitions_for


def _run_backfill(
    job: Callable[..., object], source_df: DataFrame, order_col: str
) -> Warehouse:
    """Backfill a stateful streaming job from ``source_df`` and return the new warehouse holding its output."""
    warehouse = Warehouse.scratch(source_df.sparkSession)
    backfill(
        partial(
            job, warehouse=warehouse, state_partitions=state_partitions_for(source_df)
        ),
        [source_df],
        order_col,
    )
    return warehouse


def session_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the channel and timestamp streams, waiting up to 14 days for a session's matching row."""
    warehouse = Warehouse.scratch(spark)
    session_join.backfill_session_join(*read_raw_sessions(spark, data_dir), warehouse)
    return warehouse.read(session_join.JOINED)


def session_hourly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per event-time hour, quarantining rows that arrive too late."""
    timestamps_df = read_table(spark, data_dir, "session_timestamp")
    return _run_backfill(
        sessions.count_sessions_hourly, timestamps_df, "load_date"
    ).read(sessions.HOURLY_COUNTS)


def session_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a type-2 history of session times from a stream of changes."""
    warehouse = _run_backfill(
        sessions.track_session_times,
        read_table(spark, data_dir, "session_timestamp"),
        "load_date",
    )
    return sessions.session_time_history(warehouse).read()


def price_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed bars as a stream, using each symbol's high-water mark to drop duplicate, late and corrected bars."""
    warehouse = Warehouse.scratch(spark)
    stored_prices_df = read_table(spark, data_dir, "stock_prices")
    job = partial(
        prices.append_price_bars, stored=stored_prices_df, warehouse=warehouse
    )
    backfill(job, read_tables(spark, data_dir, "price_feed"), "seq")
    return warehouse.read(prices.ACCEPTED_BARS)


def track_popularity_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a track's popularity differs from its last known value."""
    warehouse = Warehouse.scratch(spark)
    tracks.backfill_popularity_changes(read_table(spark, data_dir, "tracks"), warehouse)
    return tracks.popularity_changes(warehouse)


def vector_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the vector collection from a stream of upserts."""
    warehouse = Warehouse.scratch(spark)
    source_dfs = read_tables(spark, data_dir, "vector_requests")
    backfill(
        partial(vectors.maintain_collection, warehouse=warehouse), source_dfs, "seq"
    )
    return vectors.live_collection(warehouse).read()


def vector_query_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process interleaved upserts and queries, running each query against the collection at that point in time."""
    warehouse = Warehouse.scratch(spark)
    source_dfs = read_tables(spark, data_dir, "vector_requests")
    backfill(partial(vectors.serve_queries, warehouse=warehouse), source_dfs, "seq")
    return warehouse.read(vectors.QUERY_RESULTS)
