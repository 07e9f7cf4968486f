from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from martwright.forecasting.evaluation import holdout_forecasts
from martwright.forecasting.forecasters import Drift, ExponentialSmoothing, Theta
from martwright.forecasting.series import forecast_fit, forecast_predict
from martwright.forecasting.weekly import forecast_daily_counts
from martwright.jobs import catalog
from martwright.plans import catalog_marts, prices, sessions
from martwright.plans.sessions_sql import SESSION_SUMMARY
from martwright.sources.tables import read_table
from tests.compare import assert_matches_sql, collect_rows

SERIES_COLUMNS = {"series": "symbol", "ts": "date", "target": "close"}
MONDAY = date(2025, 1, 6)


@pytest.fixture(scope="module")
def series(frame):
    def make_series(**values):
        rows = [
            (name, MONDAY + timedelta(days=n), close)
            for name in values
            for n, close in enumerate(values[name])
        ]
        return frame("symbol string, date date, close double", *rows)

    return make_series


def test_drift_extrapolates_linear_series_with_zero_width_interval(series):
    models = forecast_fit(
        series(line=[1, 2, 3, 4], short=[1, float("nan"), 2]),
        forecaster=Drift(),
        **SERIES_COLUMNS,
    )
    assert collect_rows(models, "symbol", "status", "n_points") == [
        ("line", "fitted", 4),
        ("short", "too_short", 2),
    ]
    assert collect_rows(forecast_predict(models, "symbol", Drift(), periods=2)) == [
        ("line", date(2025, 1, 10), 5, 5, 5),
        ("line", date(2025, 1, 11), 6, 6, 6),
    ]


@pytest.mark.parametrize(
    "forecaster",
    [Drift(), ExponentialSmoothing(), Theta()],
    ids=["drift", "smoothing", "theta"],
)
def test_constant_series_produces_constant_forecast(series, forecaster):
    models = forecast_fit(
        series(flat=[41.3] * 20), forecaster=forecaster, **SERIES_COLUMNS
    )
    forecasts = collect_rows(
        forecast_predict(models, "symbol", forecaster),
        "forecast",
        "lower_bound",
        "upper_bound",
    )
    assert forecasts == [(41.3, 41.3, 41.3)] * 7


def test_weekdays_only_forecast_skips_weekends(series):
    models = forecast_fit(
        series(thursday=[1] * 4, sunday=[1] * 7), forecaster=Drift(), **SERIES_COLUMNS
    )
    rows = collect_rows(
        forecast_predict(models, "symbol", Drift(), weekdays_only=True),
        "symbol",
        "forecast_date",
    )
    assert [day.day for _, day in rows] == [13, 14, 15, 16, 17, 20, 21] + [
        10,
        13,
        14,
        15,
        16,
        17,
        20,
    ]


def test_invalid_inputs_raise_value_error(series):
    with pytest.raises(ValueError, match="too_short"):
        forecast_fit(
            series(short=[1, 2]), forecaster=Drift(), on_error="abort", **SERIES_COLUMNS
        )
    models = forecast_fit(
        series(line=[1, 2, 3]), forecaster=Drift(), on_error="abort", **SERIES_COLUMNS
    )
    for invalid_kwargs in ({"periods": 0}, {"interval": 95}):
        with pytest.raises(ValueError):
            forecast_predict(models, "symbol", Drift(), **invalid_kwargs)


def test_holdout_points_do_not_leak_into_training(series):
    walk = list(np.random.default_rng(0).normal(size=40).cumsum())
    holdout = holdout_forecasts(
        series(calm=walk + [0] * 7, wild=walk + [1e6] * 7),
        forecaster=Theta(),
        **SERIES_COLUMNS,
    )
    assert (
        holdout.select("horizon", "forecast", "lower_bound", "upper_bound")
        .distinct()
        .count()
        == 7
    )


def test_price_forecast_is_calibrated_and_comparable_to_naive_baseline(
    spark, large_dir
):
    holdout = prices.price_forecast_holdout(spark, large_dir).toPandas()
    assert (
        0.85
        <= holdout.actual.between(holdout.lower_bound, holdout.upper_bound).mean()
        <= 0.995
    )
    closes = (
        read_table(spark, large_dir, "stock_prices")
        .toPandas()
        .dropna(subset="close_price")
    )
    last_training_close = (
        closes.sort_values("trade_date")
        .groupby("symbol")
        .nth(-8)
        .set_index("symbol")
        .close_price
    )
    holdout = holdout[holdout.actual != 0]
    naive = holdout.symbol.map(last_training_close)
    assert (
        abs(holdout.forecast / holdout.actual - 1).median()
        <= 1.2 * abs(naive / holdout.actual - 1).median()
    )


def test_one_step_price_forecasts_stay_near_last_close(spark, large_dir):
    forecasts = (
        prices.forecast_predict_theta(spark, large_dir)
        .toPandas()
        .sort_values("forecast_date")
    )
    baseline = (
        prices.forecast_fit_drift(spark, large_dir).toPandas().set_index("symbol")
    )
    joined = forecasts.groupby("symbol").first().join(baseline).query("n_points >= 30")
    is_near = abs(joined.forecast - joined.last_close) <= 3 * joined.sigma
    assert (
        is_near
        & (joined.upper_bound - joined.lower_bound).between(
            2 * joined.sigma, 8 * joined.sigma
        )
    ).mean() >= 0.9


def test_trend_and_weekly_seasonality_are_fitted_on_training_window_only(frame):
    days = [MONDAY + timedelta(days=n) for n in range(63)]
    true_counts = [
        (10 + n - 5 * (day.weekday() > 4)) ** 2 for n, day in enumerate(days)
    ]
    rows = [
        ("steady", day, count if day <= days[55] else 0)
        for day, count in zip(days, true_counts)
    ]
    counts = frame(
        "channel string, day date, n bigint",
        *rows,
        ("once", days[3], 1),
        ("too new", days[60], 9),
    )
    forecast_df = forecast_daily_counts(
        counts, "channel", "day", "n", days[0], days[55]
    )
    forecasts = forecast_df.orderBy("forecast_date").toPandas()
    assert set(forecasts.channel) == {"steady", "once"}
    assert list(forecasts[forecasts.channel == "steady"].forecast) == pytest.approx(
        true_counts[56:]
    )
    assert (
        (forecasts.lower_bound >= 0)
        & forecasts.forecast.between(forecasts.lower_bound, forecasts.upper_bound)
    ).all()


def test_high_volume_channel_forecasts_are_accurate(spark, large_dir):
    forecasts = sessions.channel_sessions_forecast(spark, large_dir).toPandas()
    high_volume = forecasts[forecasts.groupby("channel").actual.transform("sum") >= 500]
    assert (
        abs(high_volume.forecast - high_volume.actual).sum()
        <= 0.18 * high_volume.actual.sum()
    )
    assert (
        forecasts.actual.between(forecasts.lower_bound, forecasts.upper_bound).mean()
        >= 0.8
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_each_known_channel_has_seven_day_forecast_with_actuals(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    forecast_df = sessions.channel_sessions_forecast(spark, data_dir)
    valid_df = forecast_df.where(
        "0 <= lower_bound AND lower_bound <= forecast AND forecast <= upper_bound AND upper_bound < 1e9"
    )
    expected_sql = f"""
        WITH visits AS (SELECT channel, ts::DATE AS day, session_id FROM ({SESSION_SUMMARY}) WHERE channel IS NOT NULL)
        SELECT channel, day AS forecast_date, count(DISTINCT session_id) AS actual
        FROM (SELECT DISTINCT channel, DATE '2025-04-24' + range::INT AS day FROM visits, range(7)
              WHERE visits.day BETWEEN '2024-11-01' AND '2025-04-23')
        LEFT JOIN visits USING (channel, day) GROUP BY ALL"""
    assert_matches_sql(
        valid_df.select("channel", "forecast_date", "actual"), data_dir, expected_sql
    )


def test_new_release_popularity_model_outperforms_mean_baseline(spark, medium_dir):
    predictions = (
        catalog_marts.track_popularity_prediction(spark, medium_dir).toPandas().dropna()
    )
    assert (
        (predictions.predicted - predictions.actual) ** 2
    ).mean() ** 0.5 <= 0.6 * predictions.actual.std()


def test_new_release_popularity_does_not_leak_into_training(
    spark, medium_dir, warehouse
):
    raw = {name: read_table(spark, medium_dir, name) for name in catalog.RAW_TABLES}
    masked = {
        **raw,
        "tracks": raw["tracks"].join(
            raw["albums"].select("track_id", "release_date"), "track_id"
        ),
    }
    masked_popularity = expr("if(year(release_date) < 2023, track_popularity, 0)")
    masked["tracks"] = masked["tracks"].withColumn(
        "track_popularity", masked_popularity
    )
    unmasked_predictions, masked_predictions = (
        dict(
            collect_rows(
                catalog.predict_new_releases(tables, warehouse, date(2023, 1, 1)),
                "track_id",
                "predicted",
            )
        )
        for tables in (raw, masked)
    )
    assert unmasked_predictions == pytest.approx(masked_predictions)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_each_new_release_has_one_prediction_in_valid_range(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = catalog_marts.track_popularity_prediction(spark, data_dir).where(
        "predicted BETWEEN 0 AND 100"
    )
    expected_sql = """
        SELECT track_id, max(track_popularity) AS actual FROM albums
        LEFT JOIN (SELECT * FROM tracks QUALIFY ingestion_date = max(ingestion_date) OVER ()) USING (track_id)
        WHERE release_date >= '2023-01-01' GROUP BY ALL"""
    assert_matches_sql(predictions.drop("predicted"), data_dir, expected_sql)
