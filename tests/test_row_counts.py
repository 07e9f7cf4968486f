"""Row counts come from load metadata, without scanning the table. All test data is synthetic."""

from martwright.sinks.compaction import LEAST_PARTS, compact_small_loads
from martwright.sinks.layouts import Buckets, Shards
from martwright.sinks.sharded import ShardedTable
from martwright.sinks.tables import append_rows, lay_out_table
from tests.costs import measured

SCHEMA = "id string"
ROWS = [("a",), ("a",), ("b",), ("",), (None,)]


def assert_size_known(warehouse, expected: int) -> None:
    with measured(warehouse.spark) as metrics:
        row_count = warehouse.row_count("t")
    assert not metrics.tasks
    assert row_count == warehouse.read("t", if_absent=SCHEMA).count() == expected


def test_bucketed_table_row_count_when_missing_empty_appended_and_compacted(
    frame, warehouse
):
    assert_size_known(warehouse, 0)
    lay_out_table(warehouse, "t", SCHEMA, Buckets("id", 2))
    assert_size_known(warehouse, 0)
    df = frame(SCHEMA, *ROWS)
    for _ in range(LEAST_PARTS):
        append_rows(warehouse, "t", df)
    append_rows(warehouse, "t", df.filter("id = 'absent'"))
    assert_size_known(warehouse, LEAST_PARTS * len(ROWS))
    assert compact_small_loads(warehouse, ["t"])
    assert_size_known(warehouse, LEAST_PARTS * len(ROWS))


def test_rewritten_shards_are_not_double_counted(frame, warehouse):
    with warehouse.load() as load:
        load.replace("t", frame(SCHEMA, *ROWS), layout=Shards("id", 2))
    assert_size_known(warehouse, 5)
    with warehouse.load() as load:
        ShardedTable(warehouse, "t", "id").change(
            load, removed=frame(SCHEMA, ("a",)), added=frame(SCHEMA, ("c",))
        )
    assert_size_known(warehouse, 4)


def test_row_count_includes_registered_external_files(frame, warehouse, tmp_path):
    frame(SCHEMA, *ROWS).write.parquet(str(tmp_path / "adopted"))
    warehouse.adopt("t", str(tmp_path / "adopted"), SCHEMA)
    append_rows(warehouse, "t", frame(SCHEMA, ("c",)))
    assert warehouse.row_count("t") == 6
