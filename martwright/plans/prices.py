"""Queries over daily prices: loads, load planning and forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright import schemas
from martwright.forecasting.conformal import conformal_quantiles, compute_rolling_scores
from martwright.forecasting.evaluation import (
    backtest_drift,
    forecast_evaluate,
    forecast_with_best_model,
)
from martwright.forecasting.forecasters import (
    FORECASTERS,
    Drift,
    ExponentialSmoothing,
    Theta,
)
from martwright.forecasting.series import (
    fit_series_models,
    forecast_fit,
    forecast_predict,
    prepare_series_points,
)
from martwright.functions.numbers import zero_if_tiny
from martwright.jobs import prices as jobs
from martwright.jobs.prices import CLOSE_SERIES_COLUMNS
from martwright.models import prices as models
from martwright.operators import incremental
from martwright.plans import RUN_DATE
from martwright.sinks.tables import append_rows, materialize_table, materialize_view
from martwright.sinks.warehouse import Warehouse
from martwright.sources import prices as sources
from martwright.sources.tables import read_table, table_path


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_prices")


def _read_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_feed")


def _create_price_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(
        jobs.PRICES, table_path(data_dir, "stock_prices"), schemas.STOCK_PRICES
    )
    return warehouse


def quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the daily bars from every valid quote response."""
    return sources.parse_quote_json(read_table(spark, data_dir, "api_responses"))


def quote_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the quote table from each symbol's latest valid response."""
    warehouse = Warehouse.scratch(spark)
    jobs.refresh_quotes(
        read_table(spark, data_dir, "api_responses"), warehouse, "quotes"
    )
    return warehouse.read("quotes")


def normalized_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the feed bars to the price table's schema."""
    return sources.normalize_prices(_read_price_feed(spark, data_dir), "seq")


def latest_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed bar for each symbol and trade date."""
    return models.get_latest_bars(_read_price_feed(spark, data_dir))


def scan_price_range(
    spark: SparkSession, data_dir: str, end: date = RUN_DATE
) -> DataFrame:
    """Return the feed bars for stored symbols in the lookback window ending at ``end`` (exclusive)."""
    start = end - timedelta(days=incremental.LOOKBACK_DAYS)
    return sources.scan_price_range(
        _read_price_feed(spark, data_dir), _read_prices(spark, data_dir), start, end
    )


def stored_price_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored symbol's row count and high-water mark (latest trade date)."""
    return incremental.high_water_mark(
        _read_prices(spark, data_dir), "symbol", "trade_date"
    )


def price_high_water_marks(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Plan the next load: each symbol's high-water mark, fetch start date and pending days."""
    return models.build_load_plan(
        _read_prices(spark, data_dir), _read_price_feed(spark, data_dir), as_of
    )


def price_feed_ignored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving and corrected bars skipped by the high-water mark filter."""
    skipped_bars = models.find_skipped_bars(
        _read_prices(spark, data_dir), _read_price_feed(spark, data_dir)
    )
    return skipped_bars.selectExpr(
        "symbol", "trade_date", "reason", "close_price AS feed_close", "stored_rows"
    )


def price_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's late-arriving and corrected bars into the price table, and return the table."""
    warehouse = _create_price_warehouse(spark, data_dir)
    jobs.apply_corrections(_read_price_feed(spark, data_dir), warehouse)
    return warehouse.read(jobs.PRICES)


def price_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive weekdays missing from each symbol's stored series."""
    return models.find_series_gaps(_read_prices(spark, data_dir))


def prices_with_new_bars(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Preview the price table after an incremental load, before retention is applied."""
    bars = latest_feed_bars(spark, data_dir)
    return incremental.incremental_append(
        _read_prices(spark, data_dir), bars, "symbol", "trade_date", as_of
    )


def new_bars_append(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Append the new bars to the stored price table, keeping all history, and return the table."""
    warehouse = _create_price_warehouse(spark, data_dir)
    bars = latest_feed_bars(spark, data_dir)
    new_bars = incremental.filter_above_high_water_mark(
        warehouse.read(jobs.PRICES), bars, "symbol", "trade_date", as_of
    )
    append_rows(warehouse, jobs.PRICES, new_bars, oldest_first_by="trade_date")
    return warehouse.read(jobs.PRICES)


def retained_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices kept by the retention policy: the latest 180 rows per symbol."""
    return incremental.retain_latest_n(
        _read_prices(spark, data_dir), "symbol", "trade_date"
    )


def daily_price_refresh(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Append each symbol's new bars to the stored table, apply retention, and return the table."""
    warehouse = _create_price_warehouse(spark, data_dir)
    jobs.daily_price_refresh(_read_price_feed(spark, data_dir), warehouse, as_of)
    return warehouse.read(jobs.PRICES)


def watchlist_price_load(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Run the daily load for the symbols whose quotes were requested, and report row counts per symbol."""
    quotes = sources.DAILY_QUOTES.responses(
        read_table(spark, data_dir, "api_responses")
    )
    watchlist = quotes.selectExpr("request AS symbol")
    return jobs.load_watchlist(
        watchlist,
        _read_price_feed(spark, data_dir),
        _create_price_warehouse(spark, data_dir),
        as_of,
    )


def price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each symbol's daily return, moving average, volatility, drawdown and relative strength."""
    return jobs.publish_indicators(
        _read_prices(spark, data_dir), Warehouse.scratch(spark)
    )


def training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast training data: trade date, close price and symbol."""
    return models.training_series(_read_prices(spark, data_dir))


def training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the training data as the SQL view ``price_training``."""
    return materialize_view(training_series(spark, data_dir), "price_training")


def forecast_fit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a drift baseline per symbol, including the reason for any skipped symbol."""
    fitted_models = forecast_fit(
        _read_prices(spark, data_dir), forecaster=Drift(), **CLOSE_SERIES_COLUMNS
    )
    stored_models = materialize_table(
        Warehouse.scratch(spark), jobs.MODELS, fitted_models
    )
    return stored_models.withColumnRenamed("last_value", "last_close")


def _drift_forecast(
    prices: DataFrame, periods: int = 7, interval: float = 0.95
) -> DataFrame:
    return forecast_predict(
        forecast_fit(prices, forecaster=Drift(), **CLOSE_SERIES_COLUMNS),
        "symbol",
        Drift(),
        periods,
        interval,
    )


def forecast_predict_drift(
    spark: SparkSession, data_dir: str, periods: int = 7, interval: float = 0.95
) -> DataFrame:
    """Store the drift baseline's forecasts and prediction intervals for every symbol."""
    forecast = _drift_forecast(_read_prices(spark, data_dir), periods, interval)
    return materialize_table(Warehouse.scratch(spark), "price_forecasts", forecast)


def closes_with_drift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the actual close prices with a seven-day drift forecast."""
    prices = _read_prices(spark, data_dir)
    return models.actuals_with_forecast(prices, _drift_forecast(prices))


def forecast_evaluate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven error metrics for the drift baseline on a holdout of each symbol's last seven closes."""
    return forecast_evaluate(
        _read_prices(spark, data_dir), forecaster=Drift(), **CLOSE_SERIES_COLUMNS
    )


def forecast_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rolling-origin backtest of the drift baseline, reporting error and coverage per symbol and horizon."""
    return backtest_drift(_read_prices(spark, data_dir), **CLOSE_SERIES_COLUMNS)


def forecast_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune simple exponential smoothing for every symbol and forecast its next close."""
    fitted_models = fit_series_models(
        prepare_series_points(_read_prices(spark, data_dir), **CLOSE_SERIES_COLUMNS),
        "symbol",
        ExponentialSmoothing(),
    )
    sse = zero_if_tiny(col("sse")).alias("sse")
    return fitted_models.select(
        "symbol", "n_points", "last_date", "alpha", sse, col("level").alias("forecast")
    )


def forecast_fit_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a theta model per symbol, including the reason for any skipped symbol."""
    return forecast_fit(
        _read_prices(spark, data_dir), forecaster=Theta(), **CLOSE_SERIES_COLUMNS
    )


def forecast_predict_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seven-day theta forecast per symbol, with conformal prediction intervals calibrated on past errors."""
    quantiles = conformal_quantiles(
        compute_rolling_scores(
            _read_prices(spark, data_dir), forecaster=Theta(), **CLOSE_SERIES_COLUMNS
        )
    )
    return forecast_predict(
        forecast_fit_theta(spark, data_dir), "symbol", Theta(), quantiles=quantiles
    )


def forecast_evaluate_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven error metrics for the theta method on a holdout of each symbol's last seven closes."""
    return forecast_evaluate(
        _read_prices(spark, data_dir), forecaster=Theta(), **CLOSE_SERIES_COLUMNS
    )


def forecast_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seven-day forecast per symbol from the model that scored best on that symbol's holdout week."""
    return forecast_with_best_model(
        _read_prices(spark, data_dir), forecasters=FORECASTERS, **CLOSE_SERIES_COLUMNS
    )


def price_forecast(spark: SparkSession, data_dir: str, periods: int = 7) -> DataFrame:
    """Fit and store a theta model per symbol, and publish the union of actual closes and forecasts."""
    return jobs.price_forecast(
        _read_prices(spark, data_dir), Warehouse.scratch(spark), periods, "theta"
    )


def price_forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample theta forecasts for each symbol's last seven closes."""
    return jobs.evaluate_price_forecaster(
        _read_prices(spark, data_dir), Warehouse.scratch(spark), "theta"
    )


def nightly_prices_and_forecast(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Run the nightly price pipeline: load new bars, apply retention, and union the closes with drift forecasts."""
    return jobs.refresh_and_forecast(
        _read_price_feed(spark, data_dir),
        _create_price_warehouse(spark, data_dir),
        as_of,
        "drift",
    )
