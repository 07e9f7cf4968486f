"""Tests for trends, forecast backtests and data quality checks on synthetic rows with hand-computed results."""

from datetime import date, timedelta

import pytest

from martwright.forecasting.evaluation import backtest_drift, forecast_with_best_model
from martwright.forecasting.forecasters import Drift, ExponentialSmoothing
from martwright.models.catalog_trends import genre_popularity_trend, popularity_movers
from martwright.models.sessions import SUMMARY_TESTS, session_summary_with_counts
from martwright.operators.quality import ColumnTests, run_checks
from tests.compare import collect_rows

MONDAY = date(2025, 5, 5)
TUESDAY = date(2025, 5, 6)
FRIDAY = date(2025, 5, 9)
# The second load omits track "b" and lists "a" twice. There are no loads between Tuesday and Friday.
LOADS = {
    MONDAY: [("a", 10), ("b", 50), ("c", 30), ("d", 20)],
    TUESDAY: [("a", 12), ("a", 15), ("c", 35), ("d", 11)],
    FRIDAY: [("a", 15), ("b", 91), ("c", 31), ("d", None)],
}


@pytest.fixture(scope="module")
def raw_tracks(frame):
    rows = [
        (track_id, popularity, day)
        for day, load in LOADS.items()
        for track_id, popularity in load
    ]
    return frame("track_id string, track_popularity bigint, ingestion_date date", *rows)


def make_series_df(frame, **series):
    rows = [
        (name, MONDAY + timedelta(offset), float(value))
        for name in series
        for offset, value in enumerate(series[name])
    ]
    return frame("name string, ts date, close double", *rows)


def test_movers_compare_consecutive_loads_and_break_ties_by_id(raw_tracks):
    assert set(collect_rows(popularity_movers(raw_tracks, k=1))) == {
        (TUESDAY, "up", 1, "a", 10, 15, 5),
        (TUESDAY, "down", 1, "d", 20, 11, -9),
        (FRIDAY, "down", 1, "c", 35, 31, -4),
    }


def test_reappearing_track_affects_genre_mean_but_not_popularity_change(
    frame, raw_tracks
):
    albums = frame(
        "track_id string, artist_id string",
        ("a", "x"),
        ("b", "x"),
        ("c", "y"),
        ("d", None),
    )
    artists = frame("artist_id string, genre_0 string", ("x", "pop"), ("y", "jazz"))
    assert set(collect_rows(genre_popularity_trend(raw_tracks, albums, artists))) == {
        (MONDAY, "pop", 2, 30, 0, None),
        (MONDAY, "jazz", 1, 30, 0, None),
        (TUESDAY, "pop", 1, 15, 1, 5),
        (TUESDAY, "jazz", 1, 35, 1, 5),
        (FRIDAY, "pop", 2, 53, 1, 0),
        (FRIDAY, "jazz", 1, 31, 1, -4),
    }


def test_backtest_uses_only_data_up_to_each_origin(frame):
    # At the third point, drift is 2 with zero variance, so the forecasts are 16 and 18.
    # At the fourth, drift is 3, so the forecast is 22 with a prediction interval of +/- 3.9.
    prices = make_series_df(frame, one=[10, 12, 14, 19, 20])
    backtest_df = backtest_drift(
        prices, "name", "ts", "close", horizons=2, first_origin=3
    )
    assert collect_rows(backtest_df) == [
        ("one", 1, 2, 2.5, 3, 0.5),
        ("one", 2, 1, 2, 6, 0),
    ]


def test_selects_lowest_mae_model_per_series_and_breaks_ties_by_order(frame):
    prices = make_series_df(
        frame,
        flat=[5, 5, 5, 5],
        rising=[1, 2, 3, 4],
        short=[1, 2, 3],
        stalled=[1, 4, 7, 8],
    )
    forecasters = {"last": ExponentialSmoothing(weights=(1.0,)), "drift": Drift()}
    forecasts = forecast_with_best_model(
        prices, "name", "ts", "close", forecasters, periods=1
    )
    assert collect_rows(forecasts, "name", "model", "holdout_mae", "forecast") == [
        ("flat", "last", 0, 5),
        ("rising", "drift", 0, 5),
        ("short", "last", None, 3),
        ("stalled", "last", 1, 8),
    ]


def test_checks_weight_preaggregated_rows_by_count(frame):
    counts_df = frame("id string, n bigint", ("a", 3), ("b", 1), (None, 2))
    report = run_checks(
        {"model": counts_df},
        {"model": ColumnTests(not_null=["id"], unique=["id"])},
        copies="n",
    )
    assert collect_rows(report, "test", "model_rows", "failures") == [
        ("not_null", 6, 2),
        ("unique", 6, 1),
    ]


def test_hot_key_in_both_tables_is_checked_without_materializing_join(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "id user_id", "'s' session_id", "'web' channel", "localtimestamp() ts"
    )
    report = run_checks(
        {"session_summary": session_summary_with_counts(skewed_df, skewed_df)},
        SUMMARY_TESTS,
        copies="n_records",
    )
    assert collect_rows(report, "test", "model_rows", "failures") == [
        ("not_null", 200_000**2, 0),
        ("unique", 200_000**2, 1),
    ]
