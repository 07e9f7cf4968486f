"""Queries that maintain, read and audit SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright import schemas
from martwright.functions.dates import timestamp_ntz_literal
from martwright.jobs import catalog
from martwright.jobs import sessions as session_jobs
from martwright.models.catalog_staging import get_latest_load, stg_tracks
from martwright.models.sessions import session_summary_with_counts
from martwright.operators import snapshots
from martwright.operators.histories import audit_history, distinct_counts_by_day
from martwright.plans import RUN_DATE
from martwright.plans.sessions import RUN_DATES, read_raw_sessions
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table, table_path


def _filter_valid_tracks(tracks: DataFrame) -> DataFrame:
    return snapshots.split_by_key_validity(
        snapshots.count_records_per_key(tracks, "track_id"), "track_id"
    )[0]


def track_popularity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the track popularity history from all daily loads."""
    return catalog.backfill_popularity_history(
        read_table(spark, data_dir, "tracks"), Warehouse.scratch(spark)
    )


def track_history_first_snapshot(
    spark: SparkSession, data_dir: str, run_ts: date = RUN_DATE
) -> DataFrame:
    """Return the initial SCD2 snapshot of the current tracks."""
    current_tracks = _filter_valid_tracks(
        stg_tracks(read_table(spark, data_dir, "tracks"))
    )
    return snapshots.scd2_initial(
        current_tracks, "track_id", timestamp_ntz_literal(run_ts)
    )


def track_history_next_snapshot(
    spark: SparkSession, data_dir: str, run_ts: date = RUN_DATE
) -> DataFrame:
    """Initialize the history from the previous load, then merge new tracks and popularity changes from the latest."""
    tracks = read_table(spark, data_dir, "tracks")
    prior_loads = tracks.filter(
        col("ingestion_date") < tracks.select(F.max("ingestion_date")).scalar()
    )
    loaded_at = col("ingestion_date").cast("timestamp_ntz")
    history = snapshots.scd2_initial(
        _filter_valid_tracks(get_latest_load(prior_loads)), "track_id", loaded_at
    ).drop("ingestion_date")
    return snapshots.scd2_check(
        history,
        _filter_valid_tracks(stg_tracks(tracks)),
        "track_id",
        ["track_popularity"],
        run_ts,
    )


def session_snapshot_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the initial snapshot of the session summary."""
    warehouse = Warehouse.scratch(spark)
    session_jobs.start_session_history(*read_raw_sessions(spark, data_dir), warehouse)
    return warehouse.read(session_jobs.HISTORY)


def session_build_test_snapshot(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """On each run date, build and test the summary and merge it into the stored history; return the history."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(
        session_jobs.HISTORY,
        table_path(data_dir, "session_history"),
        schemas.SESSION_HISTORY,
    )
    for run_date in run_dates:
        session_jobs.build_test_snapshot(
            *read_raw_sessions(spark, data_dir), warehouse, run_date
        )
    return warehouse.read(session_jobs.HISTORY)


def session_history_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with new and updated sessions merged in, skipping duplicate keys and ignoring deletes."""
    source, _ = snapshots.split_by_key_validity(
        session_summary_with_counts(*read_raw_sessions(spark, data_dir)), "session_id"
    )
    return snapshots.scd2_timestamp(
        read_table(spark, data_dir, "session_history"), source, "session_id", "ts"
    )


def session_history_with_deletions(
    spark: SparkSession, data_dir: str, run_ts: date = RUN_DATE
) -> DataFrame:
    """Return the history with only hard deletes applied, closing versions of sessions missing from the summary."""
    source = session_summary_with_counts(*read_raw_sessions(spark, data_dir))
    return snapshots.scd2_hard_deletes(
        read_table(spark, data_dir, "session_history"), source, "session_id", run_ts
    )


def session_history_as_of(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 1),
    last_day: date = date(2025, 1, 1),
) -> DataFrame:
    """Count the distinct sessions and users per channel as of the start of each day."""
    count_columns = {"sessions": "session_id", "users": "user_id"}
    history = read_table(spark, data_dir, "session_history")
    return distinct_counts_by_day(
        history, ["channel"], count_columns, first_day, last_day
    )


def session_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with multiple open versions, a null ``valid_from`` or overlapping validity intervals."""
    return audit_history(read_table(spark, data_dir, "session_history"), "session_id")
