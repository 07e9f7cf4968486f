"""Tests for the session jobs using synthetic CSV files, some deliberately malformed."""

from datetime import date, datetime
from pathlib import Path

import pytest

from martwright import schemas
from martwright.jobs import sessions
from martwright.sources import session_files
from martwright.sources.tables import read_table
from martwright.streaming.files import copy_into
from martwright.streaming.sessions import QUARANTINE, load_session_files
from tests.compare import collect_rows


def may(day: int) -> date:
    return date(2025, 5, day)


def write_landing_file(
    landing: Path,
    day: int,
    file_kind: str,
    *lines: str,
    name: str = "a b+%.csv",
    line_end: str = "\n",
) -> None:
    partition_dir = landing / f"delivery_date={may(day)}" / f"file_kind={file_kind}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_text(
        "".join(line + line_end for line in ("header", *lines)), newline=""
    )


def test_malformed_line_rejects_entire_delivery_until_fixed(landing, warehouse):
    write_landing_file(
        landing, 10, "channel", '1,s1,"x ""y"", z"', "2,s2", "3,s3,", line_end="\r\n"
    )
    write_landing_file(landing, 11, "channel", "4,s4,web")
    write_landing_file(landing, 11, "timestamp", "s4,2025-05-11 10:00:00", "")
    assert sessions.load_deliveries(str(landing), warehouse) == sessions.DeliveryReport(
        [may(10)], {may(11): 1}
    )
    channels = collect_rows(
        warehouse.read("user_session_channel"), "user_id", "channel", "file_name"
    )
    assert channels == [
        (1, 'x "y", z', "a b+%.csv"),
        (2, "direct", "a b+%.csv"),
        (3, None, "a b+%.csv"),
    ]
    assert warehouse.read("session_timestamp").isEmpty()
    assert collect_rows(
        warehouse.read(sessions.REFUSED_LINES), "line_text", "violations"
    ) == [("", ["malformed"])]

    write_landing_file(landing, 11, "timestamp", "s4,2025-05-11 10:00:00")
    assert sessions.load_deliveries(str(landing), warehouse) == sessions.DeliveryReport(
        [may(11)]
    )
    assert (
        warehouse.read("user_session_channel").count() == 4
        and warehouse.read("session_timestamp").count() == 1
    )


def test_files_are_loaded_exactly_once(landing, warehouse, stopping):
    write_landing_file(landing, 10, "channel", "1,s1")
    for after_publish in (False, True):
        with stopping("deliveries", after_publish):
            sessions.load_deliveries(str(landing), warehouse)
    assert (
        sessions.load_deliveries(str(landing), warehouse) == sessions.DeliveryReport()
    )
    write_landing_file(landing, 10, "channel", "2,s2", name="straggler.csv")
    sessions.load_deliveries(str(landing), warehouse)
    assert collect_rows(warehouse.read("user_session_channel"), "user_id") == [
        (1,),
        (2,),
    ]


def test_only_headers_are_dropped_across_part_files_and_splits(
    spark, awkward_dir, landing, configure
):
    lines = read_table(spark, awkward_dir, "session_csv_lines")
    session_files.land_session_files(lines, str(landing), lines_per_part=25)
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 0}
    )
    columns = (*session_files.FILE_KEY, "line_text")
    scanned_df = session_files.scan_deliveries(
        spark, str(landing), [may(day) for day in range(10, 15)]
    )
    with session_files.parsed_files(scanned_df) as parsed_df:
        assert collect_rows(parsed_df, *columns) == collect_rows(
            lines.filter("line_no > 1"), *columns
        )


@pytest.mark.parametrize("nightly", [True, False])
def test_catch_up_run_matches_nightly_runs(landing, warehouse, nightly):
    lines_by_day = {
        10: ("1,s1", "s1,"),
        11: ("2,s2", "s2,"),
        12: ("3,s3", "s1,"),
        13: ("4,s4", "s4,"),
    }
    for day, (channel_line, timestamp_line) in lines_by_day.items():
        write_landing_file(landing, day, "channel", channel_line)
        write_landing_file(landing, day, "timestamp", timestamp_line)
        if nightly or day == 13:
            report = sessions.session_ingest(str(landing), warehouse)
    assert collect_rows(
        warehouse.read(sessions.SUMMARY), "session_id", "published_on"
    ) == [("s1", may(10)), ("s2", may(11))]
    assert (report.refused_summaries, report.repeated_session) == (
        [may(12), may(13)],
        "s1",
    )


def test_duplicate_session_blocks_summary_only_once_matched(landing, warehouse):
    write_landing_file(landing, 10, "channel", "1,s1", "2,twice", "2,twice")
    write_landing_file(landing, 11, "timestamp", "s1,")
    write_landing_file(landing, 12, "timestamp", "twice,")
    assert sessions.session_ingest(str(landing), warehouse).refused_summaries == [
        may(12)
    ]
    assert collect_rows(
        warehouse.read(sessions.SUMMARY), "session_id", "published_on"
    ) == [("s1", may(11))]


def test_late_delivery_with_duplicate_session_does_not_revert_live_table(
    landing, warehouse
):
    for day in (12, 10):
        write_landing_file(landing, day, "channel", f"{day},s1")
        write_landing_file(landing, day, "timestamp", "s1,")
        sessions.session_ingest(str(landing), warehouse)
    assert collect_rows(
        warehouse.read(sessions.SUMMARY), "user_id", "published_on"
    ) == [(12, may(12))]


def test_rejected_summary_reports_duplicate_key_and_preserves_live_table(
    frame, warehouse, stopping
):
    channels = frame(
        schemas.USER_SESSION_CHANNEL, (1, "s1", None, may(1)), (2, "s2", None, may(2))
    )
    timestamps = frame(
        schemas.SESSION_TIMESTAMP,
        ("s1", None, may(1)),
        *[("s2", None, may(day)) for day in (2, 3, 3)],
    )
    assert sessions.publish_summary(channels, timestamps, warehouse, may(1)) is None
    with stopping(sessions.SUMMARY):
        sessions.publish_summary(channels, timestamps, warehouse, may(2))
    error = sessions.publish_summary(channels, timestamps, warehouse, may(3))
    assert (error.top_key, error.count) == ("s2", 3)
    assert collect_rows(
        warehouse.read(sessions.SUMMARY), "session_id", "published_on"
    ) == [("s1", may(1))]


def test_hot_key_in_both_tables_is_rejected_without_materializing_join(
    spark, warehouse
):
    skewed_df = spark.range(200_000).selectExpr(
        "'s' AS session_id", "DATE '2025-05-01' AS load_date", "id"
    )
    channels = skewed_df.selectExpr("*", "id AS user_id", "'web' AS channel")
    timestamps = skewed_df.selectExpr(
        "*", "CAST(timestamp_seconds(id) AS timestamp_ntz) AS ts"
    )
    error = sessions.publish_summary(channels, timestamps, warehouse, may(1))
    assert (error.top_key, error.count) == ("s", 200_000**2)
    assert warehouse.read(sessions.SUMMARY).isEmpty()


@pytest.mark.parametrize("side", [2, 317])
def test_requested_key_is_reported_regardless_of_join_size(spark, warehouse, side):
    df = spark.range(side).selectExpr(
        "'s' AS session_id", "DATE '2025-05-01' AS load_date", "id AS user_id"
    )
    channels = df.selectExpr("*", "'web' AS channel")
    timestamps = df.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS ts")
    for key, expected in (("user_id", (0, side)), ("ts", (None, side**2))):
        error = sessions.publish_summary(
            channels, timestamps, warehouse, may(1), key=key
        )
        assert (error.top_key, error.count) == expected


def test_landing_preserves_carriage_returns_and_empty_file_names(spark, frame, landing):
    text_by_file = {
        "": "1,s1,web\r\r",
        "~": "2,s2,web\r",
        "__HIVE_DEFAULT_PARTITION__": "3,s3,web",
    }
    lines = frame(
        schemas.SESSION_CSV_LINES,
        *[(name, 2, "channel", may(10), text) for name, text in text_by_file.items()],
    )
    session_files.land_session_files(lines, str(landing))
    with session_files.parsed_files(
        session_files.scan_deliveries(spark, str(landing), [may(10)])
    ) as parsed_df:
        assert dict(collect_rows(parsed_df, "file_name", "line_text")) == text_by_file


def test_unexpected_files_are_reported_and_not_marked_as_loaded(landing, warehouse):
    write_landing_file(landing, 10, "channel", "1,s1")
    write_landing_file(landing, 10, "clicks", "1,s1")
    (landing / "session_timestamp.csv").write_text("header\ns1,\n")
    assert sessions.load_deliveries(str(landing), warehouse) == sessions.DeliveryReport(
        [may(10)], stray_files=2
    )
    assert collect_rows(warehouse.read(sessions.LOADED_FILES), "file_kind") == [
        ("channel",)
    ]
    assert warehouse.read(sessions.STRAY_FILES).count() == 2


def test_nightly_load_of_both_files_is_atomic_and_idempotent(
    landing, warehouse, stopping
):
    def run_nightly(day: int, **files: str) -> sessions.NightlyLoadReport:
        for name, line in files.items():
            (landing / f"{name}.csv").write_text(f"header\n{line}\n")
        return sessions.refresh_sessions(str(landing), warehouse, may(day))

    assert run_nightly(10, user_session_channel="1,s1").missing_files == [
        "session_timestamp.csv"
    ]
    with stopping("plain-files", after=True):
        run_nightly(10, session_timestamp="s1,")
    assert run_nightly(10) == sessions.NightlyLoadReport(0, [], [], snapshot_taken=True)
    assert run_nightly(
        11, user_session_channel="two,s2", notes=""
    ) == sessions.NightlyLoadReport(1, [], ["notes.csv"], True)
    assert [
        warehouse.read(table).count()
        for table in ("session_timestamp", sessions.HISTORY)
    ] == [1, 1]


def test_incremental_summary_logs_runs_and_ignores_failures_and_reruns(
    frame, warehouse, stopping
):
    channels = frame(
        schemas.USER_SESSION_CHANNEL, (1, "s1", None, may(1)), (2, "s2", None, may(2))
    )
    timestamps = frame(
        schemas.SESSION_TIMESTAMP,
        ("s1", None, may(1)),
        ("s1", None, may(2)),
        ("s2", None, may(1)),
    )
    initial_df = frame(
        "user_id bigint, session_id string, channel string, ts timestamp_ntz",
        (1, "s1", None, None),
    )
    sessions.init_incremental_summary(initial_df, warehouse, may(1), "t")
    with stopping("t%40"):
        sessions.extend_summary(channels, timestamps, warehouse, may(2), "t")
    assert [
        sessions.extend_summary(channels, timestamps, warehouse, may(2), "t")
        for _ in range(2)
    ] == [2, 0]
    assert collect_rows(warehouse.read("t_runs")) == [(may(1), 0), (may(2), 2)]
    assert (
        collect_rows(warehouse.read("t_repeats")) == [("s1", 2, may(2))]
        and warehouse.read("t").count() == 3
    )


def test_repeated_stale_and_failed_runs_do_not_modify_history(frame, warehouse):
    channels = frame(
        schemas.USER_SESSION_CHANNEL, (1, "s1", None, may(1)), (2, "s2", None, may(2))
    )
    rows = [
        (session_id, datetime(2025, 4, day), may(day))
        for day, session_id in enumerate(["s1", "s2", "s2"], 1)
    ]
    timestamps = frame(schemas.SESSION_TIMESTAMP, *rows)
    passed = [
        sessions.build_test_snapshot(channels, timestamps, warehouse, may(day))
        for day in (1, 2, 1, 3)
    ]
    assert passed == [True, True, True, False]
    assert warehouse.read(sessions.SUMMARY_MODEL).count() == 3
    assert sessions.build_test_snapshot(
        channels, timestamps, warehouse, datetime(2025, 5, 1, 12)
    )
    assert collect_rows(warehouse.read(sessions.HISTORY), "session_id", "valid_to") == [
        ("s1", None),
        ("s2", None),
    ]
    with pytest.raises(FileExistsError):
        sessions.start_session_history(channels, timestamps, warehouse)


def test_file_stream_quarantines_invalid_lines_and_loads_each_file_once(
    spark, landing, warehouse, stopping
):
    def run_stream():
        load_session_files(
            session_files.stream_landing(spark, str(landing), files_per_batch=1),
            warehouse,
        )

    run_stream()
    write_landing_file(landing, 11, "channel", "1,s1", "one,s2")
    with stopping("batch-0", after=True):
        run_stream()
    write_landing_file(landing, 10, "timestamp", "s1,")
    run_stream()
    assert collect_rows(warehouse.read("user_session_channel"), "session_id") == [
        ("s1",)
    ]
    assert collect_rows(warehouse.read("session_timestamp"), "session_id") == [("s1",)]
    assert collect_rows(warehouse.read(QUARANTINE), "file_name", "line_text") == [
        ("a b+%.csv", "one,s2")
    ]


def test_copy_into_adds_only_new_files(landing, warehouse):
    for name in ("a", "b"):
        (landing / f"{name}.csv").write_text(f'id,n\n"{name} ""q""",1\n')
        copy_into(warehouse, "t", str(landing), "id string, n int")
    assert collect_rows(warehouse.read("t")) == [('a "q"', 1), ('b "q"', 1)]
