"""Tests for lookups against ID sets that are too large to broadcast."""

from collections import Counter

import pytest

from martwright.operators import bloom
from martwright.operators.joins import IdSet, lookup_by_ids
from tests.compare import collect_rows
from tests.costs import NO_BROADCASTS, measured, get_file_scans


def test_large_id_set_lookup_shuffles_few_unmatched_rows(spark, configure):
    configure(NO_BROADCASTS)
    details = spark.range(3_000_000).selectExpr("string(id) AS key", "id")
    matched_df = lookup_by_ids(
        details, spark.range(0, 3_000_000, 12).selectExpr("string(id) AS key"), "key"
    )
    with measured(spark) as metrics:
        assert tuple(matched_df.selectExpr("count(*)", "max(id % 12)").first()) == (
            250_000,
            0,
        )
    assert 0 < metrics.rows_shuffled - 2 * 250_000 < 0.006 * 2_750_000


def test_small_id_set_lookup_avoids_shuffle(spark, medium_dir, configure):
    configure(NO_BROADCASTS)
    albums = spark.read.parquet(f"{medium_dir}/albums.parquet")
    assert not any(
        is_shuffled
        for _, is_shuffled in get_file_scans(
            lookup_by_ids(albums, albums.limit(9), "album_id")
        )
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_BLOCKS": 1}, {"MAX_IDS": 1}],
    ids=["filter", "crowded", "no filter"],
)
def test_lookup_results_are_independent_of_bloom_filter_limits(
    frame, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(bloom, name, limit)
    keys = [None, None, 0, 0, 1, *range(600)]
    ids = IdSet.of(
        frame("key bigint", (None,), *[(key,) for key in range(0, 900, 3)] * 2),
        "key",
        broadcast_rows=10,
    )
    for df in (
        frame(f"key {data_type}", *[(key,) for key in keys])
        for data_type in ("bigint", "int")
    ):
        assert collect_rows(ids.rows_in(df)) == collect_rows(df.filter("key % 3 = 0"))
        assert collect_rows(ids.rows_outside(df)) == collect_rows(
            df.filter("key IS NULL OR key % 3 > 0")
        )


def test_with_null_matches_null_keys_for_any_set_size(frame):
    df = frame("key string", *[(key,) for key in (None, None, "", "a", "a", "b", "c")])
    for broadcast_rows in (1, 10):
        ids = IdSet.of(
            frame("key string", ("a",), ("b",)), "key", broadcast_rows
        ).with_null()
        assert Counter(key for (key,) in ids.rows_in(df).collect()) == {
            None: 2,
            "a": 2,
            "b": 1,
        }
        assert Counter(key for (key,) in ids.rows_outside(df).collect()) == {
            "": 1,
            "c": 1,
        }
