"""Daily price jobs: full and incremental loads, model training and forecasting."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, isnotnull, isnull

from martwright import schemas
from martwright.forecasting.conformal import conformal_quantiles, compute_rolling_scores
from martwright.forecasting.evaluation import (
    error_metrics,
    forecast_evaluate,
    holdout_forecasts,
)
from martwright.forecasting.forecasters import FORECASTERS
from martwright.forecasting.series import (
    FITTED,
    aggregate_daily_values,
    forecast_fit,
    forecast_predict,
)
from martwright.functions.numbers import is_finite
from martwright.models.indicators import price_indicators
from martwright.models.prices import (
    actuals_with_forecast,
    find_skipped_bars,
    get_latest_bars,
    build_load_audit,
    training_series,
    upsert_corrections,
)
from martwright.operators.columns import count_rows
from martwright.operators.incremental import (
    LOOKBACK_DAYS,
    RETAINED_ROWS,
    retain_latest_n,
    filter_above_high_water_mark,
)
from martwright.operators.joins import lookup_by_ids
from martwright.operators.ordering import dedup_keep_last
from martwright.session import cached
from martwright.sinks.tables import (
    create_table_if_absent,
    materialize_table,
    materialize_view,
)
from martwright.sinks.warehouse import Warehouse
from martwright.sources.prices import parse_quote_documents

PRICES = "stock_prices"
MODELS = "price_models"
CLOSE_SERIES_COLUMNS = {"series": "symbol", "ts": "trade_date", "target": "close_price"}


def refresh_quotes(
    landed: DataFrame, warehouse: Warehouse, table: str = "quotes"
) -> dict[str, int]:
    """Reload the quote table from each symbol's latest valid response and return row counts per table.

    Invalid responses are recorded in ``<table>_unusable`` with their rejection reason.
    """
    create_table_if_absent(warehouse, table, schemas.QUOTES)
    with cached(parse_quote_documents(landed)) as documents, warehouse.load(
        table
    ) as load:
        latest_valid = dedup_keep_last(
            documents.filter(isnull("fault")), ["symbol"], ["seq"]
        )
        rejected = documents.filter(isnotnull("fault")).select("seq", "symbol", "fault")
        load.write_all(
            {
                table: latest_valid.select("symbol", inline("bars")),
                f"{table}_unusable": rejected,
            }
        )
    return load.row_counts


def daily_price_refresh(
    feed: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    table: str = PRICES,
    lookback_days: int = LOOKBACK_DAYS,
    retained_rows: int = RETAINED_ROWS,
    symbols: Collection[str] | DataFrame | None = None,
) -> DataFrame:
    """Append bars above each symbol's high-water mark, apply retention, and return appended row counts per symbol.

    High-water marks are read from the target table, so rerunning after any failure never duplicates a bar.
    ``symbols`` (a list or a DataFrame with a ``symbol`` column) filters the load; retention applies to all symbols.
    """
    if isinstance(symbols, DataFrame):
        feed = lookup_by_ids(feed, symbols, "symbol")
    elif symbols is not None:
        feed = feed.filter(col("symbol").isin(list(symbols)))
    create_table_if_absent(warehouse, table, schemas.STOCK_PRICES)
    new_bars = filter_above_high_water_mark(
        warehouse.read(table),
        get_latest_bars(feed),
        "symbol",
        "trade_date",
        as_of,
        lookback_days,
    )
    with warehouse.load(f"{table}-append-{as_of}") as load:
        appended_bars = load.append(table, new_bars.sortWithinPartitions("trade_date"))
        appended_counts = load.replace(
            f"{table}_added", count_rows(appended_bars, ["symbol"])
        )
    with warehouse.load(f"{table}-retention-{as_of}") as load:
        load.replace(
            table,
            retain_latest_n(
                warehouse.read(table), "symbol", "trade_date", retained_rows
            ),
        )
    return appended_counts


def load_watchlist(
    watchlist: DataFrame,
    feed: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    table: str = PRICES,
) -> DataFrame:
    """Run the daily load for the watchlist and return a load audit of every watchlist or stored symbol."""
    prices_before = warehouse.read(table, if_absent=schemas.STOCK_PRICES)
    appended_counts = daily_price_refresh(
        feed, warehouse, as_of, table, symbols=watchlist
    )
    return build_load_audit(
        watchlist, prices_before, appended_counts, warehouse.read(table)
    )


def publish_indicators(prices: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the indicator table: returns, averages, volatility, drawdown and relative strength."""
    return materialize_table(warehouse, "price_indicators", price_indicators(prices))


def apply_corrections(
    feed: DataFrame, warehouse: Warehouse, table: str = PRICES
) -> int:
    """Upsert the late-arriving and corrected bars that the daily load skips, and return the count.

    Bars without a finite close price are ignored. Applied corrections are logged in ``<table>_corrections``.
    """
    prices = warehouse.read(table)
    valid_corrections = find_skipped_bars(prices, feed).filter(
        is_finite(col("close_price"))
    )
    with warehouse.load(f"{table}-corrections") as load:
        load.replace(
            table,
            upsert_corrections(
                prices, load.append(f"{table}_corrections", valid_corrections)
            ),
        )
    return load.row_counts[f"{table}_corrections"]


def train_price_models(
    prices: DataFrame, warehouse: Warehouse, model: str, table: str = MODELS
) -> dict[str, int]:
    """Fit one of the ``FORECASTERS`` to each symbol, save the models and return row counts per table.

    ``<table>_skipped`` lists the symbols that could not be fitted, and ``<table>_metrics`` contains
    holdout error metrics for each symbol's last week.
    """
    close_prices = training_series(prices)
    materialize_view(close_prices, f"{table}_training")
    fitted_models = forecast_fit(
        close_prices, forecaster=FORECASTERS[model], **CLOSE_SERIES_COLUMNS
    ).withMetadata("status", {"model": model})
    metrics = forecast_evaluate(
        close_prices, forecaster=FORECASTERS[model], **CLOSE_SERIES_COLUMNS
    )
    # Status checks, fitting and evaluation share this aggregation. Cache it so the prices are scanned only once.
    with cached(
        aggregate_daily_values(close_prices, **CLOSE_SERIES_COLUMNS)
    ), warehouse.load(table) as load:
        written_tables = load.write_all(
            {table: fitted_models, f"{table}_metrics": metrics}
        )
        load.replace(
            f"{table}_skipped",
            written_tables[table]
            .filter(col("status") != FITTED)
            .select("symbol", "status"),
        )
    return load.row_counts


def publish_price_forecast(
    prices: DataFrame,
    warehouse: Warehouse,
    periods: int = 7,
    interval: float = 0.95,
    model_table: str = MODELS,
    conformal: bool = False,
) -> DataFrame:
    """Publish forecasts from the stored models, both alone and combined with actuals, and return the combined table.

    With ``conformal``, prediction intervals are calibrated on the forecaster's rolling backtest errors.
    """
    forecaster = FORECASTERS[warehouse.schema(model_table)["status"].metadata["model"]]
    quantiles = None
    if conformal:
        scores = compute_rolling_scores(
            prices, forecaster=forecaster, horizons=periods, **CLOSE_SERIES_COLUMNS
        )
        quantiles = conformal_quantiles(scores, interval)
    forecast = forecast_predict(
        warehouse.read(model_table),
        "symbol",
        forecaster,
        periods,
        interval,
        quantiles=quantiles,
    )
    with warehouse.load("price-forecast") as load:
        tables = {
            "price_forecasts": forecast,
            "prices_with_forecast": actuals_with_forecast(prices, forecast),
        }
        return load.write_all(tables)["prices_with_forecast"]


def price_forecast(
    prices: DataFrame, warehouse: Warehouse, periods: int = 7, model: str = "theta"
) -> DataFrame:
    """Train the models, publish forecasts and return the combined table of actuals and forecasts.

    If the job fails after the models are saved, resume it by running only ``publish_price_forecast``.
    """
    train_price_models(prices, warehouse, model)
    return publish_price_forecast(prices, warehouse, periods)


def refresh_and_forecast(
    feed: DataFrame, warehouse: Warehouse, as_of: date, model: str = "drift"
) -> DataFrame:
    """Run the nightly pipeline: load new prices, apply retention, then forecast from the stored table."""
    daily_price_refresh(feed, warehouse, as_of)
    return price_forecast(warehouse.read(PRICES), warehouse, model=model)


def evaluate_price_forecaster(
    prices: DataFrame,
    warehouse: Warehouse,
    model: str = "theta",
    min_training: int = 30,
) -> DataFrame:
    """Publish holdout forecasts and error metrics for each symbol's last week, and return the forecasts."""
    forecasts = holdout_forecasts(
        prices,
        forecaster=FORECASTERS[model],
        min_training=min_training,
        **CLOSE_SERIES_COLUMNS,
    )
    with warehouse.load("price-holdout") as load:
        stored_forecasts = load.replace("price_holdout", forecasts)
        load.replace("price_holdout_metrics", error_metrics(stored_forecasts, "symbol"))
    return stored_forecasts.drop("naive_miss")
