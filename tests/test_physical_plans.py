"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martwright.forecasting.evaluation import forecast_evaluate
from martwright.forecasting.series import aggregate_daily_values, forecast_fit
from martwright.jobs.prices import CLOSE_SERIES_COLUMNS
from martwright.models.catalog_marts import build_all_marts, select_album_join_columns
from martwright.models.catalog_staging import track_album_artist_join, track_album_join
from martwright.models.indicators import price_indicators
from martwright.models.prices import training_series
from martwright.models.sessions import session_arrivals
from martwright.operators.blocks import block_nested_loop_join
from martwright.operators.joins import broadcast_if_small, join_per_key
from martwright.operators.snapshots import scd2_check, scd2_timestamp
from martwright.plans import (
    catalog_loads,
    catalog_marts,
    checks,
    histories,
    prices,
    search,
    sessions,
)
from martwright.session import cached
from martwright.sources.prices import scan_price_range
from martwright.sources.session_files import (
    land_session_files,
    parsed_files,
    scan_deliveries,
)
from martwright.sources.tables import read_table
from martwright.vectors.collection import get_logged_queries
from martwright.vectors.index import build_index, find_related_entries
from martwright.vectors.search import vector_top_k

# These settings make a few thousand rows behave like a table that is too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def untruncated_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 2_000, **LARGE_DATA_CONF})


@pytest.mark.parametrize(
    "query",
    [
        catalog_loads.album_search_hits,
        catalog_loads.artist_discography,
        catalog_loads.find_artist,
        catalog_loads.recent_release_counts,
        catalog_loads.track_search_totals,
        catalog_marts.explicit_percent_by_genre,
        catalog_marts.genre_popularity_trend,
        catalog_marts.top_tracks_by_day,
        checks.check_primary_key,
        histories.session_history_as_of,
        histories.session_history_audit,
        histories.session_history_with_updates,
        prices.forecast_evaluate_theta,
        prices.forecast_rolling_backtest,
        prices.price_feed_ignored_bars,
        prices.retained_prices,
        search.article_ids,
        sessions.channel_sessions_forecast,
        sessions.rolling_active_users_approx,
        sessions.session_csv_violations,
        sessions.user_first_last_channel,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_global_window(
    spark, medium_dir, query
):
    plan = get_physical_plan(query(spark, medium_dir))
    assert not re.search("Python|InArrow|CartesianProduct|Broadcast", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        prices.latest_feed_bars,
        catalog_loads.first_album_of_each_track,
        catalog_marts.track_popularity_movers,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, medium_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, medium_dir))
    )


def test_indicators_share_one_shuffle_after_daily_aggregation_and_use_no_python_udf(
    spark, medium_dir
):
    plan = get_physical_plan(
        price_indicators(read_table(spark, medium_dir, "stock_prices"))
    )
    assert plan.partition("HashAggregate")[0].count("Exchange") == 1 and not re.search(
        "Python|Pandas", plan
    )


def test_top_n_avoids_global_sort(spark, medium_dir):
    plan = get_physical_plan(catalog_marts.longest_tracks(spark, medium_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, medium_dir):
    feed = read_table(spark, medium_dir, "price_feed")
    bars = scan_price_range(feed, ["A", "B"], date(2025, 1, 1), date(2025, 2, 1))
    pushed = re.search(r"PushedFilters: (.*), ReadSchema", get_physical_plan(bars))[1]
    assert (
        "In(symbol" in pushed
        and "GreaterThanOrEqual(bar_ts" in pushed
        and "LessThan(bar_ts" in pushed
    )
    plan = get_physical_plan(catalog_marts.track_length_trend(spark, medium_dir))
    assert "ReadSchema: struct<duration_sec:double,release_date:timestamp_ntz>" in plan


def test_session_files_are_parsed_without_shuffle(spark, medium_dir, tmp_path):
    land_session_files(
        read_table(spark, medium_dir, "session_csv_lines"), str(tmp_path)
    )
    with parsed_files(
        scan_deliveries(spark, str(tmp_path), [date(2025, 5, 11)])
    ) as lines:
        assert "hashpartitioning" not in get_physical_plan(lines)


def test_table_is_broadcast_only_within_row_limit(spark):
    for num_rows, join_strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        joined = spark.range(100).join(
            broadcast_if_small(spark.range(num_rows), most_rows=10), "id"
        )
        assert join_strategy in get_physical_plan(joined) and joined.count() == num_rows


def test_join_to_aggregate_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 999)
    )
    joined = join_per_key(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined)


def test_track_album_artist_join_uses_skew_join_for_hot_artist(spark, large_dir):
    staging_queries = (
        catalog_marts.stg_tracks,
        catalog_marts.stg_albums,
        catalog_marts.stg_artist,
    )
    tracks, albums, artist = (query(spark, large_dir) for query in staging_queries)
    skewed_artist_id = when(
        F.hash("track_id") % 3 == 0, artist.first().artist_id
    ).otherwise(col("artist_id"))
    joined = track_album_artist_join(
        tracks, albums.withColumn("artist_id", skewed_artist_id), artist
    )
    joined.collect()
    assert "skew=true" in get_physical_plan(joined)


def test_small_query_set_does_not_shuffle_vector_collection(spark, medium_dir):
    requests = read_table(spark, medium_dir, "vector_requests")
    plan = get_physical_plan(
        vector_top_k(
            requests.select("vector_id", "embedding"),
            get_logged_queries(requests),
            "query_seq",
        )
    )
    assert "Exchange" not in plan.partition("MapInArrow")[2]


def test_related_entries_use_skew_join_for_heavily_duplicated_vector(spark):
    value_sql = "CAST(if(id < 60000, 0, id - 60000) AS float)"
    collection = spark.range(0, 60_200, 1, 8).selectExpr(
        "string(id) vector_id", f"array(999F, {value_sql}) embedding"
    )
    count_df = find_related_entries(build_index(collection)).groupBy().count()
    assert count_df.collect()[0][0] == 5 * 60_200
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[coalesce\(entry", get_physical_plan(count_df)
    )


def test_unmatched_join_keys_are_dropped_before_shuffle(spark):
    left = spark.range(2).selectExpr("id", "id AS key")
    right = spark.range(1_000).selectExpr("id", "id % 100 AS key")
    joined = block_nested_loop_join(
        left,
        right,
        "key",
        ("id", "id"),
        lambda _, block: block.select(["id"]),
        "id bigint",
        4,
    )
    assert joined.count() == 20
    assert (
        get_physical_plan(joined).count("Exchange hashpartitioning")
        == get_physical_plan(joined).count("Inner, BuildRight")
        == 2
    )


def test_session_arrivals_scans_and_shuffles_each_raw_table_once(spark, medium_dir):
    plan = get_physical_plan(
        session_arrivals(*sessions.read_raw_sessions(spark, medium_dir))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


def test_scd2_timestamp_closes_and_opens_versions_with_one_join_each(spark, medium_dir):
    history = read_table(spark, medium_dir, "session_history")
    source = spark.range(9).selectExpr(
        "id user_id", "string(id) session_id", "'' channel", "localtimestamp() ts"
    )
    plan = get_physical_plan(
        scd2_timestamp(history, source, "session_id", "ts", deleted_at=date(2025, 5, 9))
    )
    assert (plan.count("FileScan"), plan.count("Join")) == (3, 2)


def test_scd2_check_closes_versions_once_and_aggregates_only_those_ending_after_run_time(
    spark, medium_dir
):
    history = read_table(spark, medium_dir, "session_history")
    source = spark.range(9).selectExpr(
        "id user_id", "string(id) session_id", "'' channel", "localtimestamp() ts"
    )
    plan = get_physical_plan(
        scd2_check(history, source, "session_id", ["user_id"], date(2025, 5, 9))
    )
    assert len(re.findall(r" AS _now#", plan)) == 1
    assert "GreaterThan(valid_to" in plan and "NestedLoop" not in plan


def get_plan_sources(df: DataFrame) -> set[str]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return {leaves.apply(i).nodeName() for i in range(leaves.size())}


def test_seven_marts_share_one_column_pruned_cached_join(spark, medium_dir):
    staging_queries = (
        catalog_marts.stg_tracks,
        catalog_marts.stg_albums,
        catalog_marts.stg_artist,
    )
    tracks, albums, artist = (query(spark, medium_dir) for query in staging_queries)
    with cached(
        track_album_join(tracks, select_album_join_columns(albums))
    ) as cached_join:
        assert len(cached_join.columns) < len(albums.columns)
        assert (
            sum(
                "InMemoryRelation" in get_plan_sources(mart)
                for mart in build_all_marts(tracks, albums, artist).values()
            )
            == 7
        )


def test_fit_and_evaluation_read_only_cached_daily_values(spark, medium_dir):
    closes = training_series(read_table(spark, medium_dir, "stock_prices"))
    with cached(aggregate_daily_values(closes, **CLOSE_SERIES_COLUMNS)):
        for step in (forecast_fit, forecast_evaluate):
            assert get_plan_sources(step(closes, **CLOSE_SERIES_COLUMNS)) == {
                "InMemoryRelation"
            }
