"""Queries over web sessions: file loads, the session summary, and audience metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from martwright import schemas
from martwright.forecasting.weekly import forecast_daily_counts
from martwright.jobs import session_repair
from martwright.jobs import sessions as jobs
from martwright.models import sessions as models
from martwright.operators.columns import conform_columns, empty_table, union_by_name
from martwright.operators.incremental import distinct_dates
from martwright.plans import RUN_DATE
from martwright.session import new_scratch_path
from martwright.sinks.tables import materialize_table
from martwright.sinks.warehouse import Warehouse
from martwright.sources import session_files
from martwright.sources.tables import read_table, read_tables, table_path
from martwright.streaming.sessions import load_session_files

RUN_DATES = (date(2025, 4, 1), RUN_DATE)
INCREMENTAL_RUN_DATES = (date(2025, 4, 1), date(2025, 5, 8), RUN_DATE)
HISTORY_CUTOFF_DATE = date(2024, 12, 31)

_NIGHTLY_REPORT_SCHEMA = (
    "run_date date, loaded boolean, bad_lines bigint, channel_rows bigint, timestamp_rows bigint, "
    "summary_rows bigint, repeated_sessions bigint, snapshot_taken boolean, history_rows bigint"
)


def read_raw_sessions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw channel and timestamp tables."""
    return read_tables(spark, data_dir, "user_session_channel", "session_timestamp")


def _build_raw_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    for kind in session_files.FILE_KINDS:
        warehouse.adopt(
            kind.table,
            table_path(data_dir, kind.table),
            schemas.SOURCE_TABLES[kind.table],
        )
    return warehouse


def _prepare_landing_dir(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    session_files.land_session_files(
        read_table(spark, data_dir, "session_csv_lines"), landing_dir
    )
    return landing_dir


def _read_loaded_rows(warehouse: Warehouse) -> DataFrame:
    return union_by_name(
        warehouse.read(kind.table).withColumns(
            {"target_table": lit(kind.table), "file_kind": lit(kind.name)}
        )
        for kind in session_files.FILE_KINDS
    )


def session_csv_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV line that fails its table's validation rules, with the violations."""
    lines_df = read_table(spark, data_dir, "session_csv_lines").filter(
        col("line_no") != 1
    )
    invalid_df = session_files.bad_lines(session_files.parse_session_lines(lines_df))
    return invalid_df.select("file_name", "line_no", "line_text", "violations")


def session_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load each file delivery atomically and return the rows of both raw tables."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_deliveries(_prepare_landing_dir(spark, data_dir), warehouse)
    return _read_loaded_rows(warehouse).select(
        "target_table", "load_date", *models.SUMMARY_COLUMNS
    )


def session_csv_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files as a stream, quarantining invalid lines, and return the rows of both raw tables."""
    warehouse = Warehouse.scratch(spark)
    load_session_files(
        session_files.stream_landing(spark, _prepare_landing_dir(spark, data_dir)),
        warehouse,
    )
    return _read_loaded_rows(warehouse).select(
        "file_name", "file_kind", *models.SUMMARY_COLUMNS
    )


def session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files and publish the summary after validating its key."""
    warehouse = Warehouse.scratch(spark)
    jobs.session_ingest(_prepare_landing_dir(spark, data_dir), warehouse)
    return warehouse.read(jobs.SUMMARY).select(*models.SUMMARY_COLUMNS)


def stg_user_session_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and channel of each loaded session."""
    return models.stg_user_session_channel(
        read_table(spark, data_dir, "user_session_channel")
    )


def stg_session_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each loaded session."""
    return models.stg_session_timestamp(
        read_table(spark, data_dir, "session_timestamp")
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the summary of each session's user, channel and timestamp, before any data quality tests."""
    summary_df = models.session_summary(*read_raw_sessions(spark, data_dir))
    return materialize_table(Warehouse.scratch(spark), jobs.SUMMARY_MODEL, summary_df)


def session_summary_publish(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """On each run date, rebuild the summary in staging and swap it in if its key is unique; return the live table."""
    warehouse = Warehouse.scratch(spark)
    for run_date in run_dates:
        jobs.publish_summary(*read_raw_sessions(spark, data_dir), warehouse, run_date)
    return warehouse.read(jobs.SUMMARY)


def session_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = HISTORY_CUTOFF_DATE,
    run_dates: Sequence[date] = INCREMENTAL_RUN_DATES,
) -> DataFrame:
    """Seed the summary from the history's current versions, append each run's newly matched rows, and return it."""
    warehouse = _build_raw_warehouse(spark, data_dir)
    history_df = read_table(spark, data_dir, "session_history")
    jobs.create_raw_tables(warehouse)
    jobs.init_incremental_summary(
        history_df.filter(isnull("valid_to")), warehouse, cutoff_date
    )
    for run_date in run_dates:
        jobs.extend_summary(*jobs.raw_tables(warehouse), warehouse, run_date)
    return warehouse.read(jobs.GROWING_SUMMARY)


def session_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that violate key constraints and publish the summary; return each row's outcome."""
    warehouse = _build_raw_warehouse(spark, data_dir)
    session_repair.repair_session_keys(warehouse)
    return session_repair.read_repair_outcomes(warehouse).drop("file_name")


def session_refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh per delivery, from two plain files to the history table; return a report row per run."""
    warehouse = Warehouse.scratch(spark)
    lines_df = read_table(spark, data_dir, "session_csv_lines")
    report_dfs = [empty_table(spark, _NIGHTLY_REPORT_SCHEMA)]

    def row_count_col(table: str) -> Column:
        return lit(warehouse.row_count(table))

    for run_date in distinct_dates(lines_df, "delivery_date"):
        landing_dir = new_scratch_path(spark, "night")
        session_files.land_plain_files(
            lines_df.filter(col("delivery_date") == lit(run_date)), landing_dir
        )
        report = jobs.refresh_sessions(landing_dir, warehouse, run_date)
        report_cols = {
            "run_date": lit(run_date),
            **{
                name: lit(getattr(report, name))
                for name in ("loaded", "bad_lines", "snapshot_taken")
            },
            **{
                f"{kind.name}_rows": row_count_col(kind.table)
                for kind in session_files.FILE_KINDS
            },
            "summary_rows": col("model_rows"),
            "repeated_sessions": col("failures"),
            "history_rows": row_count_col(jobs.HISTORY),
        }
        unique_test_df = warehouse.read(jobs.TESTS).filter(col("test") == "unique")
        report_dfs.append(
            conform_columns(
                unique_test_df.withColumns(report_cols), _NIGHTLY_REPORT_SCHEMA
            )
        )
    return union_by_name(report_dfs)


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active users and sessions, per channel and overall."""
    return models.monthly_active_users(*read_raw_sessions(spark, data_dir))


def monthly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active users by first-visit cohort, to distinguish growth from churn."""
    return models.monthly_retention(*read_raw_sessions(spark, data_dir))


def rolling_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day active users."""
    return models.rolling_active_users(*read_raw_sessions(spark, data_dir))


def user_first_last_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first-touch and last-touch channels."""
    return models.first_and_last_touch_attribution(*read_raw_sessions(spark, data_dir))


def channel_sessions_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 1),
    last_day: date = date(2025, 4, 23),
) -> DataFrame:
    """Return forecast and actual daily sessions per channel for the week after the training period."""
    daily_counts_df = models.daily_channel_sessions(*read_raw_sessions(spark, data_dir))
    return forecast_daily_counts(
        daily_counts_df, "channel", "day", "sessions", first_day, last_day
    )
