"""Tests that nightly shuffle and write volume scales with new data, not stored data. All sessions are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from martwright import Warehouse, schemas
from martwright.jobs import sessions
from martwright.jobs.session_repair import (
    QUARANTINE,
    repair_session_keys,
    read_repair_outcomes,
)
from martwright.operators.repairs import deduplicate_with_rejects
from martwright.operators.snapshots import scd2_timestamp
from martwright.sinks.histories import merge_history
from martwright.sinks.layouts import BUCKET_DATABASE
from martwright.sinks.tables import append_rows, compact_table
from martwright.sources.session_files import CHANNEL_FILES, FILE_KINDS, TIMESTAMP_FILES
from martwright.sources.tables import table_path
from tests.compare import collect_rows
from tests.costs import NO_BROADCASTS, measured, get_file_scans
from tests.test_session_jobs import write_landing_file, may


@pytest.fixture(autouse=True)
def as_if_huge(configure):
    """Disable broadcast joins and use fewer buckets than shuffle partitions, making Spark more likely to shuffle."""
    configure({**NO_BROADCASTS, sessions.BUCKETS_SETTING: 3})


def load_raw(warehouse: Warehouse, day: int, channel_ids, timestamp_ids=None) -> None:
    """Append one row per input ``id`` to each raw table."""
    common_exprs = [
        "string(id) AS session_id",
        f"DATE '{may(day)}' AS load_date",
        "'file' AS file_name",
    ]
    dfs_by_table = {
        CHANNEL_FILES.table: channel_ids.selectExpr(
            "id AS user_id", "'web' AS channel", *common_exprs
        ),
        TIMESTAMP_FILES.table: (timestamp_ids or channel_ids).selectExpr(
            "TIMESTAMP_NTZ '2025-05-01' AS ts", *common_exprs
        ),
    }
    with warehouse.load() as load:
        load.write_all(append=dfs_by_table)


def test_large_increment_joins_without_shuffling_bucketed_tables(
    spark, warehouse, landing
):
    sessions.create_raw_tables(warehouse)
    load_raw(warehouse, 1, spark.range(2_000), spark.range(1_000))
    sessions.session_ingest(str(landing), warehouse)
    load_raw(warehouse, 2, spark.range(2_000, 1_001_000), spark.range(1_000, 1_001_000))
    incremental_df = sessions.get_incremental_summary_rows(
        *sessions.raw_tables(warehouse), may(1), may(2)
    )
    assert [is_shuffled for _, is_shuffled in get_file_scans(incremental_df)] == [
        False
    ] * 4
    pending_df = sessions.get_pending_sessions(warehouse)
    assert [
        is_shuffled
        for scan, is_shuffled in get_file_scans(pending_df)
        if BUCKET_DATABASE in scan
    ] == [False] * 3
    assert incremental_df.count() == pending_df.count() == 1_000_000


def test_nightly_shuffle_and_write_volume_is_independent_of_table_size(
    spark, tmp_path, landing
):
    def measure_nightly_shuffle(stored_rows: int) -> int:
        warehouse = Warehouse(spark, str(tmp_path / f"it's {stored_rows}"))
        empty_dir = tmp_path / f"nothing {stored_rows}"
        empty_dir.mkdir()
        load_raw(warehouse, 1, spark.range(stored_rows), spark.range(50, stored_rows))
        sessions.session_ingest(str(empty_dir), warehouse)
        sessions.init_incremental_summary(
            warehouse.read(sessions.SUMMARY), warehouse, may(1)
        )
        with measured(spark) as metrics:
            sessions.session_ingest(str(landing), warehouse)
            assert (
                sessions.extend_summary(
                    *sessions.raw_tables(warehouse), warehouse, may(10)
                )
                == 150
            )
        assert [part.rows for part in warehouse.parts(sessions.SUMMARY)] == [
            stored_rows - 50,
            150,
        ]
        return metrics.rows_shuffled

    write_landing_file(landing, 10, "channel", *(f"1,new{n}" for n in range(100)))
    write_landing_file(
        landing,
        10,
        "timestamp",
        *(f"new{n}," for n in range(100)),
        *(f"{n}," for n in range(50)),
    )
    assert (
        measure_nightly_shuffle(100_000)
        <= 1.05 * measure_nightly_shuffle(1_000)
        < 5_000
    )


def test_skewed_session_is_split_across_tasks_without_losing_rows(
    spark, warehouse, configure
):
    sessions.create_raw_tables(warehouse)
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    skewed_ids = spark.range(0, 630_000, 1, 32).selectExpr(
        "if(id < 30000, id, 7) AS id"
    )
    load_raw(warehouse, 1, skewed_ids, spark.range(10, 30_000))
    load_raw(warehouse, 2, spark.range(0), spark.range(10))
    with measured(spark) as metrics:
        duplicates = collect_rows(
            sessions.get_pending_sessions(warehouse).filter("repeats_from IS NOT NULL"),
            "session_id",
        )
    assert duplicates == [("7",)] and metrics.largest_task < 300_000
    assert (
        sessions.get_incremental_summary_rows(
            *sessions.raw_tables(warehouse), may(1), may(2)
        ).count()
        == 600_010
    )


def test_summary_survives_rebucketing_compaction_and_catalog_loss(
    spark, warehouse, landing, configure
):
    disruptions = [
        lambda: None,
        lambda: spark.sql(f"DROP DATABASE {BUCKET_DATABASE} CASCADE"),
        lambda: compact_table(warehouse, sessions.SUMMARY),
        lambda: configure({sessions.BUCKETS_SETTING: 2}),
    ]
    for day, disrupt in enumerate(disruptions, 10):
        disrupt()
        write_landing_file(landing, day, "channel", f"1,s{day}")
        write_landing_file(landing, day, "timestamp", f"s{day - 1},")
        sessions.session_ingest(str(landing), warehouse)
    published = collect_rows(
        warehouse.read(sessions.SUMMARY), "session_id", "published_on"
    )
    assert published == [(f"s{day}", may(day + 1)) for day in (10, 11, 12)]
    assert {
        warehouse.layout(table).count
        for table in (sessions.SUMMARY, *(kind.table for kind in FILE_KINDS))
    } == {2}


def test_bucket_count_grows_with_table_size(spark, warehouse, monkeypatch):
    sessions.create_raw_tables(warehouse)
    spark.conf.unset(sessions.BUCKETS_SETTING)
    monkeypatch.setattr(sessions, "BUCKET_ROWS", 10)
    for day, expected_buckets in ((1, 3), (2, 12)):
        load_raw(warehouse, day, spark.range(20))
        sessions.create_raw_tables(warehouse)
        assert [warehouse.layout(kind.table).count for kind in FILE_KINDS] == [
            expected_buckets
        ] * 2
    assert (
        sessions.get_incremental_summary_rows(
            *sessions.raw_tables(warehouse), may(1), may(2)
        ).count()
        == 60
    )


def test_repair_unblocks_ingestion_and_is_restartable_and_idempotent(
    warehouse, landing, stopping
):
    write_landing_file(landing, 10, "channel", "1,s1,web", "2,s2,web")
    write_landing_file(landing, 10, "timestamp", "s1,", "s2,")
    write_landing_file(
        landing, 11, "channel", "1,s1,web", "1,s2,mail", name="resent.csv"
    )
    assert sessions.session_ingest(str(landing), warehouse).refused_summaries == [
        may(11)
    ]
    with stopping("session-repair"):
        repair_session_keys(warehouse)
    outcomes = {"kept": 2, "copy": 1, "superseded": 1}
    expected = {
        (CHANNEL_FILES.table, outcome): count for outcome, count in outcomes.items()
    }
    assert repair_session_keys(warehouse) == expected | {
        (TIMESTAMP_FILES.table, "kept"): 2
    }
    assert collect_rows(
        warehouse.read(QUARANTINE), "outcome", "user_id", "load_date"
    ) == [
        ("copy", 1, may(10)),
        ("superseded", 2, may(10)),
    ]
    state_before = collect_rows(read_repair_outcomes(warehouse)), warehouse.folders(
        CHANNEL_FILES.table
    )
    assert set(repair_session_keys(warehouse)) == {
        (kind.table, "kept") for kind in FILE_KINDS
    }
    assert (
        collect_rows(read_repair_outcomes(warehouse)),
        warehouse.folders(CHANNEL_FILES.table),
    ) == state_before

    write_landing_file(landing, 12, "channel", "3,s3,web")
    write_landing_file(landing, 12, "timestamp", "s3,")
    assert sessions.session_ingest(str(landing), warehouse).refused_summaries == []
    assert collect_rows(warehouse.read(sessions.SUMMARY), "channel") == [
        ("mail",),
        ("web",),
        ("web",),
    ]
    assert warehouse.newest_part(sessions.SUMMARY).rows == 1


def test_repair_limits_table_scans_and_reports_duplicates_and_null_keys(
    spark, warehouse
):
    spark.conf.unset(sessions.BUCKETS_SETTING)
    ids = (
        spark.range(20_000)
        .union(spark.range(100))
        .union(spark.range(50).selectExpr("bigint(NULL)"))
    )
    load_raw(warehouse, 1, ids)
    with measured(spark) as metrics:
        report = repair_session_keys(warehouse)
    outcomes = {"kept": 20_000, "copy": 100, "null_key": 50}
    assert report == {
        (kind.table, outcome): count
        for kind in FILE_KINDS
        for outcome, count in outcomes.items()
    }
    parts = [
        warehouse.newest_part(table)
        for table in (CHANNEL_FILES.table, sessions.SUMMARY)
    ]
    assert [(part.rows, part.last_day) for part in parts] == [
        (20_000, "2025-05-01"),
        (20_000, None),
    ]
    assert sum(metrics.reads) < 6 * 2 * ids.count()


def test_deduplication_keeps_one_identical_row_for_skewed_key(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "1 AS day", "string(NULL) AS value"
    )
    deduplicated_df, rejected_df = deduplicate_with_rejects(
        df, "key", ["day"], ["value"]
    )
    assert deduplicated_df.count() == deduplicated_df.distinct().count() == 20_001
    assert collect_rows(rejected_df.groupBy("key", "outcome").count()) == [
        (0, "copy", 9_999)
    ]


def merge(warehouse: Warehouse, source_df, day: int) -> dict[str, int]:
    with warehouse.load() as load:
        merge_history(load, "h", source_df, "session_id", "ts", deleted_at=may(day))
    return load.row_counts


def test_small_merge_avoids_full_history_join_and_rewrite(spark, warehouse):
    def make_source(start: int, end: int, updated_below_id: int = 0):
        timestamp = when(col("id") < updated_below_id, datetime(2025, 4, 2)).otherwise(
            datetime(2025, 4, 1)
        )
        return (
            spark.range(start, end, 1, 1)
            .select("id", timestamp.cast("timestamp_ntz"))
            .toDF("session_id", "ts")
        )

    merge(warehouse, make_source(0, 1_000_000), 1)
    with measured(spark) as metrics:
        rows_written = merge(
            warehouse, make_source(3, 1_000_004, updated_below_id=6), 2
        )
    # The shuffled rows are digests, whose count never exceeds this bound.
    assert rows_written["h"] < 15_000 and metrics.rows_shuffled < 3 * 2**16 + 15_000
    history = warehouse.read("h")
    assert (history.count(), history.filter("valid_to IS NOT NULL").count()) == (
        1_000_007,
        6,
    )
    assert "h" not in merge(warehouse, make_source(3, 1_000_004, updated_below_id=6), 3)
    assert merge(warehouse, make_source(3, 1_000_050, updated_below_id=6), 4)["h"] == 46


def test_digest_based_merge_matches_full_scd2_merge(spark, warehouse, awkward_dir):
    warehouse.adopt(
        "h", table_path(awkward_dir, "session_history"), schemas.SESSION_HISTORY
    )
    dirty_df = warehouse.read("h")
    existing_df = dirty_df.groupBy("session_id").agg(
        *(F.max(name).alias(name) for name in ("user_id", "channel", "ts"))
    )
    for day in (1, 2, 3):
        bucket = pmod(xxhash64("session_id", lit(day)), lit(6))
        new_ts = (
            when(bucket == 1, None)
            .when(bucket == 2, lit(date(2025, 4, 3 - day % 2)))
            .otherwise(col("ts"))
        )
        source_df = existing_df.filter(bucket > 0).withColumn("ts", new_ts)
        if day == 3:
            append_rows(warehouse, "h", dirty_df)
        expected = collect_rows(
            scd2_timestamp(
                warehouse.read("h"), source_df, "session_id", "ts", deleted_at=may(day)
            )
        )
        merge(warehouse, source_df, day)
        assert collect_rows(warehouse.read("h")) == expected
