from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from martwright import Warehouse
from martwright.session import checkpoint, new_scratch_path, get_shared_dir
from martwright.sinks import exports, tables, views
from martwright.sinks.change_log import ChangeLog
from martwright.sources.csv_files import read_csv_inferred, read_csv_typed
from tests.compare import collect_rows
from tests.costs import measured

PAIRS_SCHEMA = "id string, n int"


def test_table_can_be_overwritten_by_self_referencing_query(warehouse, frame):
    original_df = tables.materialize_table(
        warehouse, "t", frame(PAIRS_SCHEMA, ("a", 1))
    )
    tables.materialize_table(
        warehouse, "t", warehouse.read("t").withColumn("n", col("n") + 1)
    )
    assert collect_rows(Warehouse(warehouse.spark, warehouse.root).read("t")) == [
        ("a", 2)
    ]
    assert collect_rows(original_df) == [("a", 1)]
    assert len(warehouse.superseded("t")) == 1


def test_failed_write_leaves_all_tables_in_load_unchanged(warehouse, frame):
    tables.full_refresh(warehouse, "t", frame("id string", ("old",)), PAIRS_SCHEMA)
    failing_df = frame(PAIRS_SCHEMA, ("new", 1)).withColumn(
        "id", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"), warehouse.load() as load:
        load.write_all(
            replace={"t": frame(PAIRS_SCHEMA, ("new", 1))}, append={"other": failing_df}
        )
    assert collect_rows(warehouse.read("t")) == [("old", None)]
    assert warehouse.tables() == ["t"]


def test_create_table_preserves_existing_table(warehouse, frame):
    df = frame(PAIRS_SCHEMA, ("a", 1))
    tables.create_empty_like(warehouse, "t", df)
    assert warehouse.read("t").dtypes == df.dtypes and warehouse.read("t").isEmpty()
    assert tables.append_rows(warehouse, "t", df.select("n", "id")) == 1
    tables.create_table_if_absent(warehouse, "t", "other string")
    assert collect_rows(warehouse.read("t")) == [("a", 1)]


def test_compaction_preserves_all_rows(warehouse, frame):
    for _ in range(3):
        tables.append_rows(warehouse, "t", frame(PAIRS_SCHEMA, ("a", 1)))
    tables.compact_table(warehouse, "t")
    assert len(warehouse.read("t").inputFiles()) == 1
    assert collect_rows(warehouse.read("t")) == [("a", 1)] * 3


def test_append_rejects_schema_mismatch(warehouse, frame):
    tables.create_table_if_absent(warehouse, "t", PAIRS_SCHEMA)
    with pytest.raises(ValueError, match="t holds"):
        tables.append_rows(warehouse, "t", frame("id string, n string", ("a", "1")))


def test_reading_missing_table_raises_unless_schema_is_given(warehouse):
    with pytest.raises(LookupError):
        warehouse.read("t")
    assert warehouse.read("t", if_absent=PAIRS_SCHEMA).columns == ["id", "n"]


def test_external_files_are_never_modified(warehouse, frame, tmp_path):
    frame(PAIRS_SCHEMA, ("a", 1)).write.parquet(str(tmp_path / "theirs"))
    external_files = sorted((tmp_path / "theirs").iterdir())
    warehouse.adopt("t", str(tmp_path / "theirs"), PAIRS_SCHEMA)
    tables.append_rows(warehouse, "t", frame(PAIRS_SCHEMA, ("b", 2)))
    assert collect_rows(warehouse.read("t")) == [("a", 1), ("b", 2)]
    tables.full_refresh(warehouse, "t", frame(PAIRS_SCHEMA), PAIRS_SCHEMA)
    assert sorted((tmp_path / "theirs").iterdir()) == external_files
    assert all(path.startswith(warehouse.root) for path in warehouse.superseded("t"))


def test_duplicate_key_blocks_publish(warehouse, frame):
    duplicates_df = frame(PAIRS_SCHEMA, ("b", 1), ("b", 1), ("c", 1))
    with pytest.raises(tables.DuplicateKeyError):
        tables.publish_checked(warehouse, "t", duplicates_df, "id")
    assert collect_rows(warehouse.read("t")) == []
    tables.publish_checked(warehouse, "t", frame(PAIRS_SCHEMA, ("a", 1)), "id")
    with pytest.raises(tables.DuplicateKeyError) as exc_info:
        tables.publish_checked(warehouse, "t", duplicates_df, "id")
    assert (exc_info.value.top_key, exc_info.value.count) == ("b", 2)
    assert collect_rows(warehouse.read("t")) == [("a", 1)]


def test_tables_and_views_can_be_read_from_sql(spark, warehouse, frame):
    tables.materialize_view(frame(PAIRS_SCHEMA, ("v", 0)), "named_pairs")
    assert collect_rows(spark.sql("SELECT * FROM named_pairs")) == [("v", 0)]
    tables.create_table_if_absent(warehouse, "pairs", PAIRS_SCHEMA)
    tables.register_in_catalog(warehouse, "analytics")
    assert collect_rows(spark.table("analytics.pairs")) == []
    for row in (("a", 1), ("b", 2)):
        tables.append_rows(warehouse, "pairs", frame(PAIRS_SCHEMA, row))
    tables.register_in_catalog(warehouse, "analytics")
    assert collect_rows(spark.table("analytics.pairs")) == [("a", 1), ("b", 2)]


def test_change_log_upserts_by_key_and_compacts(warehouse, frame):
    change_log = ChangeLog(warehouse, "t", PAIRS_SCHEMA, ["id"], min_settling_rows=4)
    for step in range(4):
        with warehouse.load() as load:
            change_log.append(
                load, frame(PAIRS_SCHEMA, ("always", step), (f"only {step}", step))
            )
        assert collect_rows(change_log.read()) == [
            ("always", step),
            *[(f"only {n}", n) for n in range(step + 1)],
        ]
    assert (len(warehouse.folders("t")), len(warehouse.folders("t_recent"))) == (1, 2)


def test_small_batch_does_not_scan_rewrite_or_shuffle_large_table(
    spark, warehouse, frame
):
    change_log = ChangeLog(warehouse, "t", PAIRS_SCHEMA, ["id"], min_settling_rows=0)
    batch_df = frame(PAIRS_SCHEMA, *[(str(n), -1) for n in range(10)])
    for df in (spark.range(2_000_000).selectExpr("id", "1 AS n"), batch_df):
        with measured(spark) as write_metrics, warehouse.load() as load:
            change_log.append(load, df)
    assert load.row_counts == {"t_recent": 10} and sum(write_metrics.reads) == 0
    with measured(spark) as read_metrics:
        assert collect_rows(change_log.read().groupBy("n").count()) == [
            (-1, 10),
            (1, 1_999_990),
        ]
    assert read_metrics.rows_shuffled < 100


def test_table_read_does_not_list_full_load_history(warehouse, frame, monkeypatch):
    tables.materialize_table(warehouse, "t", frame(PAIRS_SCHEMA, ("a", 1)))
    for bucket in range(1, 201):
        (bucket_dir := Path(warehouse.root, "_published", f"{bucket:08d}")).mkdir()
        for offset in range(100):
            (bucket_dir / f"{bucket:08d}{offset:02d}-00000000.other").touch()
    tables.append_rows(warehouse, "t", frame(PAIRS_SCHEMA, ("b", 2)))
    listed_names = []
    list_names = warehouse.files.names
    monkeypatch.setattr(
        warehouse.files,
        "names",
        lambda path: listed_names.extend(names := list_names(path)) or names,
    )
    assert (
        collect_rows(warehouse.read("t")) == [("a", 1), ("b", 2)]
        and len(listed_names) < 20
    )


def test_published_views_reflect_later_loads_and_can_be_replaced(
    spark, warehouse, frame
):
    views.publish_views(
        warehouse, {"large": views.View("t", "SELECT id FROM t WHERE n > 1")}
    )
    reader = Warehouse(spark.newSession(), warehouse.root)
    for rows, expected in (([("a", 1)], []), ([("a", 1), ("b", 2)], [("b",)])):
        tables.full_refresh(warehouse, "t", frame(PAIRS_SCHEMA, *rows), PAIRS_SCHEMA)
        assert (
            collect_rows(views.query_warehouse(reader, "SELECT * FROM large"))
            == expected
        )
    views.publish_views(
        warehouse, {"large": views.View("t", "SELECT id FROM t WHERE n > 0")}
    )
    assert views.query_warehouse(
        reader, "SELECT * FROM large"
    ).count() == 2 and warehouse.tables() == ["t"]


def test_csv_round_trip_preserves_strings_and_timestamps(spark, frame, tmp_path):
    texts = [
        'x "y", z',
        " a ",
        "NA",
        "null",
        "b\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "\n",
        "#c",
        " ",
        '""',
        "007",
        None,
    ]
    schema = "text string, ts timestamp_ntz"
    df = frame(
        schema, *[(text, datetime(2025, 3, 9, 2, 30, 0, 123_456)) for text in texts]
    )
    assert exports.write_csv(df, str(tmp_path / "out")) == len(texts)
    assert collect_rows(
        read_csv_typed(spark, str(tmp_path / "out"), schema, multiline=True)
    ) == collect_rows(df)


def test_schema_inference_skips_specified_string_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text("title,likes,day\n007,3,2025-01-02\n")
    assert collect_rows(read_csv_inferred(spark, str(tmp_path), ["title"])) == [
        ("007", 3, date(2025, 1, 2))
    ]


def test_typed_csv_read_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,n\na,many\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv_typed(spark, str(tmp_path), PAIRS_SCHEMA).collect()


def test_json_export_writes_iso_dates_and_nan_as_null(frame, tmp_path):
    values = (datetime(2025, 1, 2), date(2025, 1, 2), float("nan"), "")
    df = frame("ts timestamp_ntz, day date, x double, s string", values)
    assert exports.write_json(df, str(tmp_path / "out")) == 1
    text = "".join(file.read_text() for file in (tmp_path / "out").glob("part-*"))
    assert text == '{"ts":"2025-01-02T00:00:00","day":"2025-01-02","x":null,"s":""}\n'


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > existing_checkpoints


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
