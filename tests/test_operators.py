import random
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from martwright.operators import (
    columns,
    graphs,
    histories,
    incremental,
    joins,
    ordering,
    quality,
    snapshots,
)
from tests.compare import collect_rows

NAN = float("nan")
TODAY = date(2025, 5, 9)


def at(hour: int | None) -> datetime | None:
    return None if hour is None else datetime(2025, 1, 1) + timedelta(hours=hour)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


class TestColumns:
    def test_alias_is_used_only_if_column_is_missing(self, frame):
        schema = "track_id string, label string"
        aliases = {"track_id": "id"}
        df = frame("id string, TRACK_ID string, extra int", ("stand-in", "own", 1))
        assert collect_rows(columns.conform_columns(df, schema, aliases)) == [
            ("own", None)
        ]
        assert collect_rows(
            columns.conform_columns(df.drop("TRACK_ID"), schema, aliases)
        ) == [("stand-in", None)]

    def test_nan_becomes_null_in_floating_point_columns_only(self, frame):
        df = frame("a double, b float, c string", (NAN, 1.5, "NaN"))
        assert collect_rows(columns.nan_to_null(df)) == [(None, 1.5, "NaN")]

    def test_adds_ingestion_date_and_counts_rows(self, frame):
        df = columns.add_ingestion_date(frame("a int", (1,), (1,)), TODAY)
        assert collect_rows(columns.count_rows(df, ["ingestion_date"])) == [(TODAY, 2)]
        assert collect_rows(columns.count_rows(df.limit(0))) == [(0,)]


class TestJoins:
    def test_null_keys_never_match_in_lookup_or_anti_join(self, frame):
        details = frame("id string", ("a",), ("a",), ("b",), (None,))
        ids = frame("id string", ("a",), ("a",), (None,))
        assert collect_rows(joins.lookup_by_ids(details, ids, "id")) == [("a",), ("a",)]
        assert collect_rows(joins.anti_join_ids(details, ids, "id")) == [
            (None,),
            ("b",),
        ]

    def test_hot_keys(self, spark):
        df = spark.range(300).select(
            when(col("id") < 100, -1).otherwise(col("id")).alias("key")
        )
        assert joins.hot_keys(df, "key", share=0.1, min_rows=1) == [-1]
        assert joins.hot_keys(df, "key", share=0.1, min_rows=101) == []


class TestOrdering:
    def test_dedup_keeps_first_or_last_row_in_sort_order(self, frame):
        df = frame(
            "k string, seq int", ("a", 2), ("a", None), ("a", 1), (None, 3), (None, 4)
        )
        assert collect_rows(ordering.dedup_keep_first(df, ["k"], ["seq"])) == [
            (None, 3),
            ("a", None),
        ]
        assert collect_rows(ordering.dedup_keep_last(df, ["k"], ["seq"])) == [
            (None, 4),
            ("a", 2),
        ]

    def test_ties_share_a_rank_and_nulls_come_last(self, frame):
        df = frame(
            "year int, score int",
            *[(1, score) for score in (90, 90, 80, None, None)],
            (None, 5),
        )
        ranked = ordering.rank_by_score(df, ["year"], "score")
        assert collect_rows(ranked, "score", "rank") == [
            (None, 4),
            (None, 4),
            (5, 1),
            (80, 3),
            (90, 1),
            (90, 1),
        ]

    @pytest.mark.parametrize("partitions", [1, 7])
    def test_row_ids_are_contiguous_for_skewed_sort_keys(
        self, frame, configure, partitions
    ):
        configure({"spark.sql.shuffle.partitions": partitions})
        sort_keys = [
            -(2**63),
            *range(200),
            *(2**62 + offset for offset in range(50)),
            2**63 - 1,
        ]
        df = frame(
            "seq bigint", *zip(random.Random(0).sample(sort_keys, len(sort_keys)))
        ).repartition(5)
        numbered = ordering.assign_row_ids(df, "seq")
        assert collect_rows(numbered, "seq", "id") == [
            (seq, str(i)) for i, seq in enumerate(sort_keys)
        ]

    def test_prefix_sum_accumulates_across_blocks(self, frame):
        rows = [
            (key, step // 4, step, step % 5)
            for key in ("a", None)
            for step in range(14)
        ]
        df = frame("key string, block int, step int, weight int", *rows)
        result = ordering.add_exclusive_prefix_sum(
            df, col("weight"), ["key"], ["block"], ["step"], "total"
        )
        assert set(collect_rows(result)) == {
            (*row, sum(step % 5 for step in range(row[2]))) for row in rows
        }

    def test_finds_next_value_across_blocks(self, frame):
        df = frame(
            "k string, seq bigint", ("a", -1), ("a", 1), ("a", 2), ("a", 90), ("b", 3)
        )
        result = ordering.add_next_in_group(df, "k", "seq", "next", block_bits=2)
        assert collect_rows(result) == [
            ("a", -1, 1),
            ("a", 1, 2),
            ("a", 2, 90),
            ("a", 90, None),
            ("b", 3, None),
        ]


class TestIncremental:
    SCHEMA = "symbol string, day date"

    def test_appends_only_completed_days_after_high_watermark(self, frame):
        target = frame(self.SCHEMA, ("old", days_ago(300)))
        source = frame(
            self.SCHEMA,
            *[
                (s, days_ago(n))
                for s in ("old", "new")
                for n in (301, 300, 299, 181, 180, 0)
            ],
        )
        appended = incremental.incremental_append(
            target, source, "symbol", "day", TODAY
        )
        expected = [
            ("new", days_ago(180)),
            *[("old", days_ago(n)) for n in (300, 299, 181, 180)],
        ]
        assert collect_rows(appended) == expected
        assert (
            collect_rows(
                incremental.incremental_append(appended, source, "symbol", "day", TODAY)
            )
            == expected
        )

    def test_retention_keeps_180_rows_and_drops_all_ties_across_cutoff(self, frame):
        rows = [
            (str(size), days_ago(n)) for size in (179, 180, 181) for n in range(size)
        ]
        rows += [("straddles", days_ago(n)) for n in (*range(180), 179)] + [
            ("one day", TODAY)
        ] * 181
        retained = incremental.retain_latest_n(
            frame(self.SCHEMA, *rows, ("undated", None)), "symbol", "day"
        )
        counts = dict(collect_rows(retained.groupBy("symbol").count()))
        assert counts == {
            "179": 179,
            "180": 180,
            "181": 180,
            "straddles": 179,
            "undated": 1,
        }


class TestQuality:
    def test_duplicate_nulls_pass_unique_check_but_fail_primary_key_check(self, frame):
        df = frame("id string", (None,), (None,), ("a",))
        assert collect_rows(quality.check_unique(df, "id")) == []
        assert collect_rows(quality.check_primary_key(df, "id")) == [(None, 2, False)]
        assert collect_rows(quality.check_primary_key(df.distinct(), "id")) == [
            ("a", 1, True)
        ]
        assert collect_rows(quality.check_primary_key(df.limit(0), "id")) == [
            (None, 0, True)
        ]

    def test_unique_check_counts_one_failure_per_duplicated_value(self, frame):
        model = frame("id string, name string", ("a", None), ("a", None), ("a", ""))
        results = quality.run_checks(
            {"m": model}, {"m": quality.ColumnTests(["id", "name"], unique=["id"])}
        )
        assert collect_rows(results) == [
            ("m", "id", "not_null", 3, 0, False, False),
            ("m", "id", "unique", 3, 1, True, True),
            ("m", "name", "not_null", 3, 2, True, True),
        ]

    def test_not_null_check_reports_row_once_per_null_column(self, frame):
        failures = quality.check_not_null(
            frame("a int, b int", (None, None), (1, None), (1, 1)), "a", "b"
        )
        assert collect_rows(failures) == [
            (None, None, "a"),
            (None, None, "b"),
            (1, None, "b"),
        ]

    def test_default_fills_missing_column_but_not_null_values(self, frame):
        rules = [
            quality.ColumnRule("id", "bigint", required=True),
            quality.ColumnRule("via", max_length=6, default="direct"),
        ]
        df = frame("id string, via string", ("1", None), ("x", "too long"), (None, ""))
        assert collect_rows(quality.enforce_contract(df, rules)) == [
            (None, "", ["id_null"]),
            (None, "too long", ["id_invalid", "via_too_long"]),
            (1, None, []),
        ]
        assert (
            collect_rows(quality.enforce_contract(df.drop("via"), rules), "via")
            == [("direct",)] * 3
        )


class TestSnapshots:
    SOURCE = "id string, ts timestamp_ntz"

    def test_scd2_closes_version_only_on_newer_timestamp_or_hard_delete(self, frame):
        keys = ("newer", "equal", "older", "null", "gone")
        history = snapshots.scd2_initial(
            frame(self.SOURCE, *[(key, at(5)) for key in keys]), "id", "ts"
        )
        source = frame(
            self.SOURCE, *zip(keys, map(at, (6, 5, 4, None))), ("new", at(1))
        )
        merged = snapshots.scd2_timestamp(history, source, "id", "ts", deleted_at=at(9))
        assert collect_rows(merged, "id", "valid_from", "valid_to") == [
            ("equal", at(5), None),
            ("gone", at(5), at(9)),
            ("new", at(1), None),
            ("newer", at(5), at(6)),
            ("newer", at(6), None),
            ("null", at(5), None),
            ("older", at(5), None),
        ]
        updated = snapshots.scd2_timestamp(history, source, "id", "ts")
        two_step_result = snapshots.scd2_hard_deletes(updated, source, "id", at(9))
        assert collect_rows(two_step_result) == collect_rows(merged)
        assert collect_rows(
            snapshots.scd2_timestamp(merged, source, "id", "ts", deleted_at=at(10))
        ) == collect_rows(merged)

    def test_reinserted_key_starts_at_deletion_time_with_new_scd_id(self, frame):
        source = frame(self.SOURCE, ("back", at(5)))
        closed = snapshots.scd2_hard_deletes(
            snapshots.scd2_initial(source, "id", "ts"), source.limit(0), "id", at(9)
        )
        merged = snapshots.scd2_timestamp(closed, source, "id", "ts")
        assert collect_rows(merged, "updated_at", "valid_from", "valid_to") == [
            (at(5), at(5), at(9)),
            (at(5), at(9), None),
        ]
        assert len(set(collect_rows(merged, "scd_id"))) == 2

    def test_scd2_check_adds_version_only_when_tracked_column_changes(self, frame):
        schema = "id string, popularity int, explicit boolean"
        before = frame(
            schema,
            *[(key, 1, True) for key in ("moved", "flag", "lost", "gone")],
            ("null", None, True),
        )
        after = frame(
            schema,
            ("moved", 2, False),
            ("flag", 1, False),
            ("null", None, True),
            ("lost", None, True),
        )
        history = snapshots.scd2_initial(
            before.withColumn("ts", lit("2025-01-01").cast("timestamp_ntz")), "id", "ts"
        )
        merged = snapshots.scd2_check(
            history.drop("ts"), after, "id", ["popularity"], at(24)
        )
        assert collect_rows(
            merged, "id", "valid_from", "popularity", "explicit", "valid_to"
        ) == [
            ("flag", at(0), 1, True, None),
            ("gone", at(0), 1, True, None),
            ("lost", at(0), 1, True, at(24)),
            ("lost", at(24), None, True, None),
            ("moved", at(0), 1, True, at(24)),
            ("moved", at(24), 2, False, None),
            ("null", at(0), None, True, None),
        ]

    def test_null_and_duplicate_keys_are_rejected(self, frame):
        counted = snapshots.count_records_per_key(
            frame("id string, v int", ("a", None), ("b", 1), ("b", 1), (None, 2)), "id"
        )
        valid, rejected = snapshots.split_by_key_validity(counted, "id")
        assert collect_rows(valid) == [("a", None)]
        assert collect_rows(rejected) == [(None, 1), ("b", 2)]


class TestHistories:
    SCHEMA = "id string, valid_from timestamp_ntz, valid_to timestamp_ntz"

    @pytest.fixture
    def versions(self):
        rng = random.Random(1)
        hours = [
            None,
            *range(0, 4_000, 120),
            *rng.sample(range(-600_000, 4_000), 5),
            1,
            25,
        ]
        return [
            (rng.choice("abc"), at(rng.choice(hours)), at(rng.choice(hours)))
            for _ in range(300)
        ]

    def test_overlap_counts_match_brute_force(self, frame, versions):
        intervals = [
            (key, start, end or datetime.max) for key, start, end in versions if start
        ]
        expected = dict.fromkeys("abc", 0)
        for left, right in combinations(intervals, 2):
            expected[left[0]] += (
                left[0] == right[0] and left[1] < right[2] and right[1] < left[2]
            )
        assert (
            dict(
                collect_rows(
                    histories.count_overlaps(frame(self.SCHEMA, *versions), "id")
                )
            )
            == expected
        )

    def test_dst_gap_in_session_time_zone_causes_no_false_overlap(
        self, frame, configure
    ):
        configure({"spark.sql.session.timeZone": "America/New_York"})
        times = [
            datetime(2025, 3, 9, hour, minute)
            for hour, minute in ((1, 0), (2, 30), (3, 10), (4, 0))
        ]
        disjoint_versions = frame(self.SCHEMA, ("a", *times[:2]), ("a", *times[2:]))
        assert collect_rows(histories.count_overlaps(disjoint_versions, "id")) == [
            ("a", 0)
        ]

    def test_daily_distinct_counts_span_multiple_months(self, frame, versions):
        rows = [
            (f"{key}{i % 40}", start, end)
            for i, (key, start, end) in enumerate(versions)
        ]
        expected = {}
        for midnight in map(at, range(0, 24 * 170, 24)):
            active_keys = {
                key
                for key, start, end in rows
                if start and start <= midnight < (end or datetime.max)
            }
            expected[midnight.date()] = len(active_keys)
        history = frame(self.SCHEMA, *rows)
        counts = histories.distinct_counts_by_day(
            history, [], {"ids": "id"}, min(expected), max(expected)
        )
        assert dict(collect_rows(counts)) == expected
        assert (
            len(set(collect_rows(histories.get_versions_as_of(history, at(240)), "id")))
            == expected[at(240).date()]
        )


def test_connected_components_of_long_chain_star_self_loop_and_pair(frame):
    chain = random.Random(2).sample(range(1_000, 21_000), 20_000)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(300, 400)],
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    actual = dict(
        collect_rows(
            graphs.connected_components(
                frame("a int, b int", *edges).repartition(4), "a", "b"
            )
        )
    )
    assert actual == {7: 7, 8: 8, 9: 8} | dict.fromkeys(chain, 1_000) | dict.fromkeys(
        [*range(300, 400), 999], 300
    )
