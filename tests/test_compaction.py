"""Test that bucketed table compaction preserves rows and shuffles only hot or null keys. All sessions are synthetic."""

import math
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.jobs import sessions
from martwright.sinks import compaction
from martwright.sinks.bucketed import BucketedTable, apply_by_key
from martwright.sinks.compaction import compact_small_loads, count_parts_to_compact
from martwright.sinks.layouts import Buckets
from martwright.sinks.tables import append_rows, lay_out_table
from martwright.sources.session_files import CHANNEL_FILES
from tests.compare import collect_rows
from tests.costs import NO_BROADCASTS, measured
from tests.test_incremental_sessions import load_raw
from tests.test_session_jobs import write_landing_file, may


@pytest.fixture
def in_pairs(monkeypatch, configure):
    """Trigger compaction at two similarly sized parts, so a few loads produce several generations."""
    monkeypatch.setattr(compaction, "LEAST_PARTS", 2)
    monkeypatch.setattr(compaction, "LEAST_GROWTH", 2)
    configure({**NO_BROADCASTS, sessions.BUCKETS_SETTING: 3})


def simulate_compaction(load_sizes: list[int]) -> tuple[int, int]:
    """Return the peak part count after compaction and the maximum number of times any row is rewritten."""
    part_sizes, rewrites, max_parts = [], [], 0
    for row_count in load_sizes:
        part_sizes = [*part_sizes, row_count]
        rewrites = [*rewrites, 0]
        if count := count_parts_to_compact(part_sizes):
            part_sizes[-count:], rewrites[-count:] = [sum(part_sizes[-count:])], [
                max(rewrites[-count:]) + 1
            ]
        max_parts = max(max_parts, len(part_sizes))
    return max_parts, max(rewrites)


def test_part_count_stays_low_over_a_year_of_daily_or_empty_loads():
    assert simulate_compaction([1_000] * 365) == (14, 3)
    assert simulate_compaction([1_000] + [0] * 364)[0] == 8


@given(st.lists(st.integers(1, 10**9), min_size=1, max_size=200))
def test_part_count_and_write_amplification_grow_logarithmically(load_sizes):
    (max_parts, max_rewrites), generations = simulate_compaction(load_sizes), math.log(
        sum(load_sizes) / min(load_sizes), compaction.LEAST_GROWTH
    )
    assert (
        max_rewrites <= generations + 1e-9
        and max_parts <= 4 * compaction.LEAST_PARTS * (generations + 1)
    )


def append_keys(warehouse, start: int, end: int, key_expr: str = "string(id)") -> None:
    lay_out_table(warehouse, "t", "key string, n bigint", Buckets("key", 3))
    append_rows(
        warehouse,
        "t",
        warehouse.spark.range(start, end).selectExpr(f"{key_expr} AS key", "id AS n"),
    )


def test_compaction_avoids_shuffle_and_supports_retry_and_recompaction(
    spark, warehouse, in_pairs, stopping
):
    for start in (0, 500):
        append_keys(warehouse, start, start + 1_000)
    folders = warehouse.folders("t")
    last_load = warehouse.newest_part("t").last_load
    with stopping("merge-loads"):
        compact_small_loads(warehouse, ["t"])
    assert (
        warehouse.folders("t") == folders
        and compact_small_loads(warehouse, ["t"], boundary=last_load - 1) == {}
    )
    with measured(spark) as metrics:
        assert compact_small_loads(warehouse, ["t", "absent"]) == {"t": 2_000}
    assert (
        metrics.rows_shuffled == 0
        and len(list(Path(warehouse.folder("t")).glob("*.parquet"))) == 3
    )
    assert set(folders[1:]) < set(warehouse.superseded("t"))
    assert not BucketedTable.stored(warehouse, "t").after_load(last_load).parts

    append_keys(warehouse, 0, 2_000)
    assert (
        compact_small_loads(warehouse, ["t"]) == {"t": 4_000}
        and compact_small_loads(warehouse, ["t"]) == {}
    )
    append_keys(warehouse, 0, 1)
    assert [(part.rows_before, part.rows) for part in warehouse.parts("t")] == [
        (0, 0),
        (0, 4_000),
        (4_000, 1),
    ]
    expected = Counter(map(str, [*range(1_000), *range(500, 1_500), *range(2_000), 0]))
    for table in (warehouse.read("t"), BucketedTable.stored(warehouse, "t")):
        assert (
            dict(
                collect_rows(apply_by_key(lambda df: df.groupBy("key").count(), table))
            )
            == expected
        )


def test_compaction_preserves_and_redistributes_hot_and_null_key_rows(
    spark, warehouse, in_pairs, configure
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "parquet.page.row.count.limit": 200,
        }
    )
    for start in (0, 90_000):
        append_keys(
            warehouse,
            start,
            start + 90_000,
            "CASE id % 3 WHEN 0 THEN string(id) WHEN 1 THEN 'hot' END",
        )
    sums_before = collect_rows(warehouse.read("t").groupBy("key").sum("n"))
    with measured(spark) as metrics:
        compact_small_loads(warehouse, ["t"])
    assert metrics.rows_shuffled == 120_000 and metrics.largest_task < 60_000
    assert collect_rows(warehouse.read("t").groupBy("key").sum("n")) == sums_before
    assert warehouse.newest_part("t").floods == [["hot", 60_000]]


def test_ingest_after_compaction_appends_only_new_sessions_and_detects_duplicates(
    spark, warehouse, landing, in_pairs
):
    sessions.create_raw_tables(warehouse)
    load_raw(warehouse, 1, spark.range(100), spark.range(1, 101))
    load_raw(warehouse, 2, spark.range(100, 200), spark.range(101, 201))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(compaction, "LEAST_PARTS", 3)
        sessions.session_ingest(str(landing), warehouse)
    write_landing_file(landing, 10, "timestamp", "0,")
    sessions.session_ingest(str(landing), warehouse)
    assert [part.rows for part in warehouse.parts(CHANNEL_FILES.table)] == [0, 200, 0]
    assert [part.rows for part in warehouse.parts(sessions.SUMMARY)] == [199, 1]
    assert (
        sessions.get_incremental_summary_rows(
            *sessions.raw_tables(warehouse), may(1), may(10)
        ).count()
        == 101
    )
    write_landing_file(landing, 11, "channel", "1,7")
    assert sessions.session_ingest(str(landing), warehouse).repeated_session == "7"
    assert collect_rows(sessions.get_pending_sessions(warehouse), "session_id") == [
        ("7",)
    ]
