"""Preparation of long-format daily time series, and the fit and predict steps shared by all forecasters.

Each series is aggregated to one row per day before sorting, so its task processes at most one row per
calendar day for that series, however skewed the input is. Rows with a null series key or date are
ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    weekday,
    when,
)

from martwright.forecasting.forecasters import Drift, Forecaster
from martwright.functions.numbers import is_finite

MIN_POINTS = 3
FITTED = "fitted"


def aggregate_daily_values(
    df: DataFrame, series: str, ts: str, target: str
) -> DataFrame:
    """Return the count (``copies``) and maximum (``value``) of the finite values per series and ``day``."""
    finite_value = when(is_finite(col(target)), col(target).cast("double"))
    by_day = df.filter(isnotnull(series) & isnotnull(ts)).groupBy(
        series, col(ts).cast("date").alias("day")
    )
    return by_day.agg(
        count(finite_value).alias("copies"), F.max(finite_value).alias("value")
    )


def get_series_status(df: DataFrame, series: str, ts: str, target: str) -> DataFrame:
    """Return each series' count of finite values (``n_points``) and its ``status``: fitted, or the skip reason."""
    status = when(F.sum("copies") < MIN_POINTS, "too_short").when(
        F.max("copies") > 1, "repeated_date"
    )
    agg_exprs = (
        status.otherwise(FITTED).alias("status"),
        F.sum("copies").alias("n_points"),
    )
    return (
        aggregate_daily_values(df, series, ts, target).groupBy(series).agg(*agg_exprs)
    )


def prepare_series_points(
    df: DataFrame, series: str, ts: str, target: str, min_points: int = MIN_POINTS
) -> DataFrame:
    """Return the finite observations of each series that has at least ``min_points`` of them and at most one per day.

    Each row has its ``day``, ``value``, 1-based position (``place``), first difference (``change``) and the
    series ``length``. Date gaps are ignored: each observation counts as one step.
    """
    series_window = Window.partitionBy(series)
    ordered_window = series_window.orderBy("day")
    points_df = (
        aggregate_daily_values(df, series, ts, target)
        .filter(col("copies") > 0)
        .select(
            series,
            "day",
            "value",
            row_number().over(ordered_window).alias("place"),
            (col("value") - lag("value").over(ordered_window)).alias("change"),
            count("*").over(series_window).alias("length"),
            F.max("copies").over(series_window).alias("most_copies"),
        )
    )
    return points_df.filter(
        (col("length") >= min_points) & (col("most_copies") == 1)
    ).drop("most_copies")


def fit_series_models(
    points_df: DataFrame,
    series: str,
    forecaster: Forecaster,
    *extra_aggs: Column,
    per: Sequence[str] = (),
) -> DataFrame:
    """Fit one model for each combination of series and the additional grouping keys in ``per``.

    Each row holds the point count, last date and value, model parameters, and any ``extra_aggs``.
    """
    models_df = points_df.groupBy(series, *per).agg(
        count("*").alias("n_points"),
        F.max("day").alias("last_date"),
        max_by("value", "place").alias("last_value"),
        *extra_aggs,
        forecaster.parameters().alias("parameters"),
    )
    return models_df.select("*", inline(array("parameters"))).drop("parameters")


def forecast_fit(
    df: DataFrame,
    series: str,
    ts: str,
    target: str,
    forecaster: Forecaster = Drift(),
    on_error: Literal["skip", "abort"] = "skip",
) -> DataFrame:
    """Fit one model per series. A series that cannot be fitted gets a row with a ``status`` and null parameters.

    With ``on_error="abort"`` such a series raises ``ValueError`` instead.
    """
    status_df = get_series_status(df, series, ts, target)
    if on_error == "abort" and (
        invalid_row := status_df.filter(col("status") != FITTED).first()
    ):
        raise ValueError(
            f"series {invalid_row[series]!r} cannot be fitted: {invalid_row.status}"
        )
    models_df = fit_series_models(
        prepare_series_points(df, series, ts, target), series, forecaster
    )
    return status_df.join(models_df.drop("n_points"), series, "left")


def normal_quantile(interval: float) -> float:
    """Return the z-score for a two-sided normal interval with coverage ``interval``."""
    if not 0 < interval < 1:
        raise ValueError(f"the interval must lie between 0 and 1, not {interval}")
    return NormalDist().inv_cdf((1 + interval) / 2)


def with_prediction_intervals(
    models_df: DataFrame,
    forecaster: Forecaster,
    interval: float,
    quantiles: Mapping[int, float] | None = None,
) -> DataFrame:
    """Add ``forecast``, ``lower_bound`` and ``upper_bound`` to model rows that have a ``horizon``.

    ``quantiles``, from ``conformal_quantiles``, override the normal quantile at the horizons they cover.
    """
    horizon = col("horizon")
    quantile_overrides = (
        when(horizon == step, quantile) for step, quantile in (quantiles or {}).items()
    )
    point_forecast = forecaster.forecast(horizon)
    margin = coalesce(
        *quantile_overrides, lit(normal_quantile(interval))
    ) * forecaster.standard_error(horizon)
    bounds = {
        "lower_bound": point_forecast - margin,
        "upper_bound": point_forecast + margin,
    }
    return models_df.withColumns({"forecast": point_forecast, **bounds})


def _add_business_days(day: Column, steps: Column) -> Column:
    weekdays_from_monday = least(weekday(day), lit(4)) + steps
    return date_add(
        day,
        (
            floor(weekdays_from_monday / 5) * 7
            + weekdays_from_monday % 5
            - weekday(day)
        ).cast("int"),
    )


def forecast_predict(
    models_df: DataFrame,
    series: str,
    forecaster: Forecaster = Drift(),
    periods: int = 7,
    interval: float = 0.95,
    weekdays_only: bool = False,
    quantiles: Mapping[int, float] | None = None,
) -> DataFrame:
    """Forecast the ``periods`` days (or weekdays) after the last observation of each fitted series."""
    if periods < 1:
        raise ValueError(f"at least one period must be forecast, not {periods}")
    fitted_df = models_df.filter(col("status") == FITTED)
    horizons_df = fitted_df.withColumn(
        "horizon", explode(sequence(lit(1), lit(periods)))
    )
    forecast_date = (_add_business_days if weekdays_only else date_add)(
        col("last_date"), col("horizon")
    )
    forecasts_df = with_prediction_intervals(
        horizons_df, forecaster, interval, quantiles
    )
    return forecasts_df.select(
        series,
        forecast_date.alias("forecast_date"),
        "forecast",
        "lower_bound",
        "upper_bound",
    )
