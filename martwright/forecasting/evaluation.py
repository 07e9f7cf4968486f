"""Out-of-sample forecast evaluation: holdout metrics, model selection and backtesting."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    first,
    isnotnull,
    lead,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    try_divide,
)

from martwright.forecasting.forecasters import Drift, Forecaster
from martwright.forecasting.series import (
    MIN_POINTS,
    fit_series_models,
    forecast_fit,
    forecast_predict,
    prepare_series_points,
    with_prediction_intervals,
)
from martwright.operators.columns import union_by_name
from martwright.operators.ordering import dedup_keep_first
from martwright.session import run_concurrently, written_out


def _absolute_error() -> Column:
    return F.abs(col("actual") - col("forecast"))


def _coverage() -> Column:
    return avg(
        col("actual").between(col("lower_bound"), col("upper_bound")).cast("double")
    )


def holdout_forecasts(
    df: DataFrame,
    series: str,
    ts: str,
    target: str,
    forecaster: Forecaster,
    holdout: int = 7,
    min_training: int = MIN_POINTS,
    interval: float = 0.95,
) -> DataFrame:
    """Fit each series without its last ``holdout`` points and return forecasts alongside the held-out actuals.

    ``naive_miss`` is the in-sample MAE of the one-step naive forecast, used as the denominator for scaled errors.
    """
    points_df = prepare_series_points(df, series, ts, target, min_training + holdout)
    horizons_df = points_df.withColumn(
        "horizon", (col("place") - col("length") + holdout).cast("int")
    )
    naive_mae = avg(F.abs("change")).alias("naive_miss")
    models_df = fit_series_models(
        horizons_df.filter(col("horizon") <= 0), series, forecaster, naive_mae
    )
    holdout_df = horizons_df.filter(col("horizon") > 0).withColumnsRenamed(
        {"day": ts, "value": "actual"}
    )
    forecasts_df = with_prediction_intervals(
        holdout_df.join(models_df, series), forecaster, interval
    )
    return forecasts_df.select(
        series,
        "horizon",
        ts,
        "actual",
        "forecast",
        "lower_bound",
        "upper_bound",
        "naive_miss",
    )


def error_metrics(forecasts_df: DataFrame, series: str) -> DataFrame:
    """Compute seven metrics from ``holdout_forecasts`` output, with one row per series and metric.

    Ratios are fractions, not percentages. Terms with a zero denominator are excluded, and a metric with no
    remaining terms is null. See Hyndman and Koehler (2006).
    """
    abs_error = _absolute_error()
    metrics = {
        "MAE": avg(abs_error),
        "MSE": avg(abs_error * abs_error),
        "RMSE": sqrt(avg(abs_error * abs_error)),
        "MAPE": avg(try_divide(abs_error, F.abs("actual"))),
        "SMAPE": avg(try_divide(2 * abs_error, F.abs("actual") + F.abs("forecast"))),
        "MASE": try_divide(avg(abs_error), F.max("naive_miss")),
        "COVERAGE": _coverage(),
    }
    wide_df = forecasts_df.groupBy(series).agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    return wide_df.unpivot(series, list(metrics), "metric", "metric_value")


def forecast_evaluate(
    df: DataFrame,
    series: str,
    ts: str,
    target: str,
    forecaster: Forecaster = Drift(),
    holdout: int = 7,
) -> DataFrame:
    """Compute error metrics for each series on its last ``holdout`` points."""
    return error_metrics(
        holdout_forecasts(df, series, ts, target, forecaster, holdout), series
    )


def forecast_with_best_model(
    df: DataFrame,
    series: str,
    ts: str,
    target: str,
    forecasters: Mapping[str, Forecaster],
    periods: int = 7,
) -> DataFrame:
    """Forecast each series using the ``model`` with the lowest holdout MAE, refitted on the full series.

    The holdout is the last ``periods`` points. Ties go to the first forecaster, which is also the fallback for
    series too short for a holdout; their ``holdout_mae`` is null. Each evaluation and each fit runs as a separate
    job that materialises one row per series. In a single plan they would share their partitioning, and one task
    would hold the sorted points for all of them at once.
    """
    error_dfs, model_dfs = [], []
    for preference, forecaster in enumerate(forecasters.values()):
        by_series = holdout_forecasts(
            df, series, ts, target, forecaster, periods
        ).groupBy(series)
        error_dfs.append(
            by_series.agg(avg(_absolute_error()).alias("holdout_mae")).withColumn(
                "preference", lit(preference)
            )
        )
        model_dfs.append(forecast_fit(df, series, ts, target, forecaster))
    stored_dfs = run_concurrently(
        df.sparkSession,
        [partial(written_out, table) for table in (*error_dfs, *model_dfs)],
    )
    error_dfs, model_dfs, forecast_dfs = (
        stored_dfs[: len(error_dfs)],
        stored_dfs[len(error_dfs) :],
        [],
    )
    for preference, (name, forecaster) in enumerate(forecasters.items()):
        forecast_df = forecast_predict(
            model_dfs[preference], series, forecaster, periods
        )
        forecast_dfs.append(
            forecast_df.withColumns({"model": lit(name), "preference": lit(preference)})
        )
    candidates_df = union_by_name(forecast_dfs).join(
        union_by_name(error_dfs), [series, "preference"], "left"
    )
    order_by = [F.round("holdout_mae", 9), "preference"]
    return dedup_keep_first(candidates_df, [series, "forecast_date"], order_by).drop(
        "preference"
    )


def backtest_drift(
    df: DataFrame,
    series: str,
    ts: str,
    target: str,
    horizons: int = 7,
    first_origin: int = 30,
    interval: float = 0.95,
) -> DataFrame:
    """Run a rolling-origin backtest of the drift baseline and return error and coverage per series and horizon.

    Each origin's model is derived from expanding-window statistics, so a series is read once, not once per origin.
    """
    ordered_window = Window.partitionBy(series).orderBy("day")
    expanding_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    models_df = prepare_series_points(df, series, ts, target).select(
        series,
        col("place").alias("n_points"),
        col("value").alias("last_value"),
        try_divide(
            col("value") - first("value").over(expanding_window), col("place") - 1
        ).alias("drift"),
        stddev_samp("change").over(expanding_window).alias("sigma"),
        array(
            *[lead("value", step + 1).over(ordered_window) for step in range(horizons)]
        ).alias("ahead"),
    )
    exploded_df = models_df.filter(
        col("n_points") >= max(first_origin, MIN_POINTS)
    ).select("*", posexplode("ahead").alias("skipped", "actual"))
    backtest_df = exploded_df.filter(isnotnull("actual")).withColumn(
        "horizon", col("skipped") + 1
    )
    return (
        with_prediction_intervals(backtest_df, Drift(), interval)
        .groupBy(series, "horizon")
        .agg(
            count("*").alias("origins"),
            avg(_absolute_error()).alias("mae"),
            avg(F.abs(col("actual") - col("last_value"))).alias("naive_mae"),
            _coverage().alias("coverage"),
        )
    )
