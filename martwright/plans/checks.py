"""Data quality queries and the builds gated on their results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.jobs import catalog
from martwright.models.catalog_marts import CATALOG_TESTS
from martwright.models.catalog_staging import (
    get_latest_load,
    stg_albums,
    stg_artist,
    stg_tracks,
)
from martwright.models.sessions import SUMMARY_TESTS, session_summary_with_counts
from martwright.models.views import STAGING_VIEWS
from martwright.operators import quality
from martwright.operators.columns import union_by_name
from martwright.plans import RUN_DATE
from martwright.sinks.tables import create_empty_like, materialize_table
from martwright.sinks.views import publish_views, create_read_session
from martwright.sinks.warehouse import Warehouse
from martwright.sources.session_files import CHANNEL_FILES
from martwright.sources.tables import read_table, read_tables

DECLARED_KEYS = {
    "albums": "track_id",
    "tracks": "track_id",
    "artist": "artist_id",
    "user_session_channel": "session_id",
    "session_timestamp": "session_id",
}

# (child, parent) table pairs. The join key is the parent's declared key.
RELATIONSHIPS = (
    ("tracks", "albums"),
    ("albums", "tracks"),
    ("albums", "artist"),
    ("user_session_channel", "session_timestamp"),
    ("session_timestamp", "user_session_channel"),
)


def _read_current_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = {name: read_table(spark, data_dir, name) for name in DECLARED_KEYS}
    return {**tables, "tracks": get_latest_load(tables["tracks"])}


def _check_declared_keys(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    return union_by_name(
        check(df, DECLARED_KEYS[name]).select(lit(name).alias("table_name"), "*")
        for name, df in _read_current_tables(spark, data_dir).items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values of each raw table's declared key."""
    return _check_declared_keys(spark, data_dir, quality.check_unique)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's most frequent key and the result of its pre-publish primary key check."""
    return _check_declared_keys(spark, data_dir, quality.check_primary_key)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row key and column of each not-null violation in the catalog staging models."""
    return union_by_name(
        quality.check_not_null(
            stage_fn(read_table(spark, data_dir, model)), *CATALOG_TESTS[model].not_null
        ).select(
            lit(model).alias("model"),
            "column_name",
            col(DECLARED_KEYS[model]).alias("row_key"),
        )
        for model, stage_fn in (
            ("tracks", stg_tracks),
            ("albums", stg_albums),
            ("artist", stg_artist),
        )
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned keys, whose rows are dropped by the joins in the marts and the session summary."""
    tables = _read_current_tables(spark, data_dir)
    return union_by_name(
        quality.check_relationship(
            tables[child], tables[parent], DECLARED_KEYS[parent]
        ).select(lit(child).alias("table_name"), lit(parent).alias("missing_from"), "*")
        for child, parent in RELATIONSHIPS
    )


def session_summary_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session summary's declared data tests across all loads."""
    summary = session_summary_with_counts(
        *read_tables(spark, data_dir, "user_session_channel", "session_timestamp")
    )
    return quality.run_checks(
        {"session_summary": summary}, SUMMARY_TESTS, copies="n_records"
    )


def session_channel_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored channel row with its data contract violations."""
    return quality.enforce_contract(
        read_table(spark, data_dir, CHANNEL_FILES.table), CHANNEL_FILES.rules
    )


def _build_test_report(result: catalog.CatalogBuildResult) -> DataFrame:
    return result.tests.drop("should_warn").withColumn(
        "snapshot_taken", lit(result.snapshot_taken)
    )


def catalog_build_test_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Build the marts from the stored tables, test them, and snapshot popularity if all tests pass."""
    raw_tables = {
        name: read_table(spark, data_dir, name) for name in catalog.RAW_TABLES
    }
    return _build_test_report(
        catalog.build_test_snapshot(raw_tables, Warehouse.scratch(spark), as_of)
    )


def catalog_refresh_end_to_end(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Run the nightly catalog pipeline and return its test results with the popularity history row count."""
    warehouse = Warehouse.scratch(spark)
    result = catalog.refresh_catalog(
        read_table(spark, data_dir, "api_responses"), warehouse, as_of
    )
    history_row_count = (
        catalog.read_popularity_history(warehouse).count()
        if result.snapshot_taken
        else 0
    )
    return _build_test_report(result).withColumn(
        "history_rows", lit(history_row_count).cast("bigint")
    )


def warehouse_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging views over empty tables, load the tables, then count rows and nulls from a new session."""
    warehouse = Warehouse.scratch(spark)
    raw_tables = {
        view.table: read_table(spark, data_dir, view.table)
        for view in STAGING_VIEWS.values()
    }
    for table, df in raw_tables.items():
        create_empty_like(warehouse, table, df)
    publish_views(warehouse, STAGING_VIEWS)
    with warehouse.load("raw-tables") as load:
        load.write_all(raw_tables)
    read_session = create_read_session(warehouse)
    views = {name: read_session.table(name) for name in STAGING_VIEWS}
    tests = {
        name: quality.ColumnTests(not_null=view.columns) for name, view in views.items()
    }
    counts = quality.run_checks(views, tests).select(
        "model", "column_name", "model_rows", "failures"
    )
    report = counts.toDF("view_name", "column_name", "row_count", "null_count")
    return materialize_table(warehouse, "view_null_counts", report)
