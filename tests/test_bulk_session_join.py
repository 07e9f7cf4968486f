"""Test the bulk session join, which stores pending rows in a table, and the backfill that feeds it."""

from datetime import date, timedelta

from martwright.plans import streams_sql
from martwright.plans.sessions import read_raw_sessions
from martwright.streaming import backfill, session_join
from tests.compare import assert_matches_sql, collect_rows


def test_bulk_join_recovers_from_interruptions_and_keeps_initial_mode(
    spark, warehouse, awkward_dir, stopping
):
    batch_results = []

    def run_join(*sources):
        options = {
            "hot_sessions": [["s3", "s4"], ["s4", "s5"]],
            "state_partitions": 2,
            "in_bulk": not batch_results,
        }
        if batch_results:
            with stopping(f"batch-{len(batch_results)}", after=len(batch_results) > 1):
                session_join.join_sessions(*sources, warehouse, **options)
        batch_results.append(session_join.join_sessions(*sources, warehouse, **options))

    tables = read_raw_sessions(spark, awkward_dir)
    backfill.backfill(
        run_join, tables, "load_date", sum(table.count() for table in tables) // 3 + 1
    )
    assert len(batch_results) == 3
    assert_matches_sql(
        warehouse.read(session_join.JOINED),
        awkward_dir,
        streams_sql.SESSION_SUMMARY_STREAM,
    )


def test_backfilled_join_evicts_expired_pending_rows(spark, warehouse):
    loads = spark.range(300).selectExpr(
        "id", "string(id) AS session_id", "DATE '1969-06-01' + int(id / 3) load_date"
    )
    channels = loads.selectExpr(
        "1L AS user_id", "session_id", "'web' AS channel", "load_date"
    )
    timestamps = loads.selectExpr(
        "session_id",
        "CAST(NULL AS timestamp_ntz) ts",
        "load_date + 13 + int(id % 3) load_date",
    )
    session_join.backfill_session_join(
        channels, timestamps, warehouse, rows_per_batch=300
    )
    assert collect_rows(warehouse.read(session_join.JOINED), "session_id") == sorted(
        (str(n),) for n in range(300) if n % 3 < 2
    )
    min_load_dates = (
        warehouse.read(session_join.PENDING)
        .groupBy("is_channel")
        .agg({"load_date": "min"})
    )
    assert collect_rows(min_load_dates) == [
        (False, date(1969, 6, 1) + timedelta(days=99 - 14))
    ]


def test_backfill_caps_job_runs_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr(backfill, "ROWS_PER_CORE", 1)
    job_calls = []
    backfill.backfill(
        job_calls.append,
        [spark.range(0, 30 * spark.sparkContext.defaultParallelism, 1, 1)],
        "id",
    )
    assert len(job_calls) == 8
