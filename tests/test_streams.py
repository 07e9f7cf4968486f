"""Tests that streaming jobs match their batch SQL equivalents across uneven micro-batches and restarts."""

import os
from datetime import date, datetime
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from martwright.operators.columns import to_struct_type
from martwright.plans import streams_sql
from martwright.schemas import SOURCE_TABLES
from martwright.sources.tables import read_table
from martwright.streaming import prices, session_join, sessions, tracks, vectors
from martwright.streaming.backfill import backfill
from martwright.streaming.runner import read_parquet_stream
from tests.awkward import as_arrow
from tests.compare import assert_matches_sql, collect_rows
from tests.costs import measured


@pytest.fixture
def arriving(spark, awkward_rows, tmp_path):
    """Return a factory that streams a table one file per micro-batch, split by row count so loads span batches."""

    def make_stream(table: str, sort_column: str | None, num_batches: int = 4):
        schema, rows = SOURCE_TABLES[table], awkward_rows[table]
        if sort_column is not None:
            sort_index = to_struct_type(schema).names.index(sort_column)
            rows = sorted(rows, key=lambda row: row[sort_index])
        Path(tmp_path, table).mkdir()
        for batch_id, row_indices in enumerate(
            np.array_split(range(len(rows)), num_batches)
        ):
            path = Path(tmp_path, table, f"{batch_id}.parquet")
            pq.write_table(as_arrow([rows[i] for i in row_indices], schema), path)
            os.utime(path, (1e9 + batch_id, 1e9 + batch_id))
        return read_parquet_stream(
            spark, str(tmp_path / table), schema, files_per_batch=1
        )

    return make_stream


@pytest.fixture
def run_with_stops(stopping):
    """Return a runner that interrupts a job once before a batch is published and once after, forcing a replay."""

    def run(job):
        with stopping("batch-1"):
            job()
        with stopping("batch-2", after=True):
            job()
        return job()

    return run


def test_session_join_emits_matches_once_and_evicts_state(
    arriving, warehouse, awkward_dir, run_with_stops
):
    streams = arriving("user_session_channel", "load_date", 4), arriving(
        "session_timestamp", "load_date", 5
    )
    hot_sessions_per_run = iter(
        [[["s3", "s4"], ["s4", "s5"]], [[], []], [["s1"], ["s2"]]]
    )
    job = partial(session_join.join_sessions, *streams, warehouse, state_partitions=2)
    query = run_with_stops(lambda: job(hot_sessions=next(hot_sessions_per_run)))
    assert_matches_sql(
        warehouse.read(session_join.JOINED),
        awkward_dir,
        streams_sql.SESSION_SUMMARY_STREAM,
    )
    assert (
        sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        )
        > 0
    )


def test_backfill_bounds_batch_and_state_size_for_pre_epoch_dates(spark, warehouse):
    base_df = spark.range(3_000).selectExpr(
        "string(id) AS session_id", "DATE '1969-06-01' + int(id / 10) AS load_date"
    )
    channels = base_df.selectExpr("1L AS user_id", "'web' AS channel", "*")
    timestamps = base_df.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS ts")
    progress = []

    def run_join(*streams):
        progress.extend(
            session_join.join_sessions(
                *streams, warehouse, state_partitions=1
            ).recentProgress
        )

    backfill(run_join, [channels, timestamps], "load_date", rows_per_batch=1_500)
    assert warehouse.read(session_join.JOINED).count() == 3_000
    assert max(batch.numInputRows for batch in progress) < 1_900
    assert (
        max(batch.stateOperators[0].numRowsTotal for batch in progress)
        < 1_900 + 17 * 20
    )


def test_duplicate_hot_key_rows_spread_across_all_salt_buckets(spark):
    duplicates_df = spark.range(5_000).selectExpr(
        "'s' AS session_id", "DATE '2025-05-01' AS load_date"
    )
    bucket_counts = {
        "left": session_join._salt_bucket_count(["s"]),
        "right": session_join._salt_bucket_count([]),
    }
    assert (
        session_join._prepare_join_side(duplicates_df, "left", "right", bucket_counts)
        .select("left_left_share")
        .distinct()
        .count()
        == 64
    )


def test_hourly_counts(arriving, warehouse, awkward_dir, run_with_stops):
    run_with_stops(
        partial(
            sessions.count_sessions_hourly,
            arriving("session_timestamp", "load_date", 6),
            warehouse,
        )
    )
    assert_matches_sql(
        warehouse.read(sessions.HOURLY_COUNTS),
        awkward_dir,
        streams_sql.SESSION_HOURLY_COUNTS_STREAM,
    )
    late_rows_sql = "SELECT * FROM session_timestamp WHERE session_id IS NOT NULL AND load_date - ts::DATE > 3"
    assert_matches_sql(warehouse.read(sessions.LATE_ROWS), awkward_dir, late_rows_sql)


def test_closed_windows_are_evicted_and_future_timestamps_do_not_close_windows(
    spark, frame, warehouse, tmp_path
):
    def run_batch(day: int, *events: tuple[str, datetime]):
        batch_df = frame(
            SOURCE_TABLES["session_timestamp"],
            *[(*event, date(1969, 5, day)) for event in events],
        )
        batch_df.write.parquet(str(tmp_path / "arrivals"), "append")
        stream = read_parquet_stream(spark, str(tmp_path / "arrivals"), batch_df.schema)
        return sessions.count_sessions_hourly(
            stream, warehouse, state_partitions=1
        ).lastProgress

    earlier_ts = datetime(1969, 5, 1, 8)
    later_ts = datetime(1969, 5, 20, 8)
    future_ts = datetime(2999, 1, 1)
    run_batch(1, ("a", earlier_ts), ("f", future_ts))
    run_batch(4, ("a", earlier_ts))
    run_batch(4, ("a", earlier_ts), ("b", earlier_ts))
    run_batch(20, ("c", later_ts))
    assert (
        run_batch(21, ("f", future_ts), ("d", earlier_ts))
        .stateOperators[0]
        .numRowsTotal
        == 2
    )
    assert collect_rows(warehouse.read(sessions.HOURLY_COUNTS)) == [
        (earlier_ts, 2),
        (later_ts, 1),
        (future_ts, 1),
    ]


def test_session_time_history(arriving, warehouse, awkward_dir, run_with_stops):
    run_with_stops(
        partial(
            sessions.track_session_times,
            arriving("session_timestamp", "load_date"),
            warehouse,
        )
    )
    history = sessions.session_time_history(warehouse).read()
    assert_matches_sql(history, awkward_dir, streams_sql.SESSION_SNAPSHOT_STREAM)


def test_price_bars(spark, arriving, warehouse, awkward_dir, run_with_stops):
    existing_prices = read_table(spark, awkward_dir, "stock_prices")
    run_with_stops(
        partial(
            prices.append_price_bars,
            arriving("price_feed", "seq"),
            existing_prices,
            warehouse,
        )
    )
    assert_matches_sql(
        warehouse.read(prices.ACCEPTED_BARS), awkward_dir, streams_sql.PRICE_FEED_STREAM
    )


@pytest.mark.parametrize(
    "groups_at_each_start", [[None] * 3, [3, 5, None]], ids=["per track", "grouped"]
)
def test_popularity_changes(
    arriving, warehouse, awkward_dir, run_with_stops, groups_at_each_start
):
    stream = arriving("tracks", "ingestion_date", 7)
    group_counts = iter(groups_at_each_start)
    run_with_stops(
        lambda: tracks.watch_popularity(
            stream, warehouse, state_partitions=2, groups=next(group_counts)
        )
    )
    assert_matches_sql(
        tracks.popularity_changes(warehouse),
        awkward_dir,
        streams_sql.TRACK_POPULARITY_CHANGES_STREAM,
    )


def test_out_of_order_upserts(arriving, warehouse, awkward_dir, run_with_stops):
    run_with_stops(
        partial(
            vectors.maintain_collection, arriving("vector_requests", None), warehouse
        )
    )
    assert_matches_sql(
        vectors.live_collection(warehouse).read(),
        awkward_dir,
        streams_sql.VECTOR_UPSERT_STREAM,
    )
    accepted_sql = f"SELECT seq FROM ({streams_sql.VALID_UPSERTS})"
    rejected_sql = (
        f"SELECT seq FROM vector_requests WHERE op = 'upsert' EXCEPT {accepted_sql}"
    )
    assert_matches_sql(
        warehouse.read(vectors.REJECTED_UPSERTS).select("seq"),
        awkward_dir,
        rejected_sql,
    )


def test_queries_use_point_in_time_collection_state(
    arriving, warehouse, awkward_dir, run_with_stops
):
    run_with_stops(
        partial(vectors.serve_queries, arriving("vector_requests", "seq"), warehouse)
    )
    assert_matches_sql(
        warehouse.read(vectors.QUERY_RESULTS),
        awkward_dir,
        streams_sql.VECTOR_QUERY_STREAM,
    )


def test_processing_time_trigger_keeps_query_active(arriving, warehouse, awkward_dir):
    query = vectors.maintain_collection(
        arriving("vector_requests", "seq", 2), warehouse, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(
        vectors.live_collection(warehouse).read(),
        awkward_dir,
        streams_sql.VECTOR_UPSERT_STREAM,
    )


def test_restart_fails_when_checkpoint_is_missing(arriving, warehouse):
    with warehouse.load(f"{sessions.HOURLY_COUNTS}-batch-0"):
        pass
    with pytest.raises(RuntimeError, match="is gone"):
        sessions.count_sessions_hourly(
            arriving("session_timestamp", "load_date"), warehouse
        )


SESSION_TIMES = [
    "string(id) AS session_id",
    "CAST(day AS timestamp_ntz) AS ts",
    "day AS load_date",
]
POPULARITY = [
    "string(id) AS track_id",
    "bigint(day(day)) AS track_popularity",
    "day AS ingestion_date",
]
UPSERTS = [
    "id * 9 + day(day) AS seq",
    "'upsert' op",
    "string(id) vector_id",
    "array(1F) embedding",
    "'' metadata",
]


@pytest.mark.parametrize(
    "job, columns, keys",
    [
        (sessions.track_session_times, SESSION_TIMES, 5_000),
        (sessions.count_sessions_hourly, SESSION_TIMES, 5_000),
        (tracks.watch_popularity, POPULARITY, 1_100),
        (partial(vectors.serve_queries, dim=1), UPSERTS, 5_000),
    ],
    ids=["session times", "hourly counts", "popularity", "vectors"],
)
def test_batch_cost_is_independent_of_state_size(
    spark, warehouse, tmp_path, job, columns, keys
):
    def measure_batch(day: int, num_rows: int) -> tuple[int, int]:
        batch_df = (
            spark.range(0, num_rows, 1, 2)
            .selectExpr("id", f"DATE '2025-05-0{day}' AS day")
            .selectExpr(*columns)
        )
        batch_df.write.parquet(str(tmp_path / "arrivals"), "append")
        with measured(spark) as metrics:
            job(
                read_parquet_stream(spark, str(tmp_path / "arrivals"), batch_df.schema),
                warehouse,
            )
        return sum(metrics.reads), metrics.rows_shuffled

    _, small_state_cost, _, _, large_state_cost = map(
        measure_batch, range(1, 6), (keys, keys, 20 * keys, 1, keys)
    )
    assert large_state_cost == pytest.approx(small_state_cost, rel=0.02)
