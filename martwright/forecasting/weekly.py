"""Forecasting of daily counts with a trend and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    when,
)

from martwright.forecasting.series import normal_quantile
from martwright.functions.numbers import null_to_zero


def forecast_daily_counts(
    counts_df: DataFrame,
    series: str,
    date_col: str,
    target: str,
    train_start: date,
    train_end: date,
    periods: int = 7,
    interval: float = 0.95,
    half_life_days: float = 42,
) -> DataFrame:
    """Fit on ``train_start`` to ``train_end`` and return forecasts and actuals for the next ``periods`` days.

    ``counts_df`` must have at most one row per series and day; missing days are filled with 0. The model is a
    weighted least-squares regression with one intercept per weekday, fitted to the square roots of the counts
    to stabilise their variance. Weights decay exponentially with age, halving every ``half_life_days``.
    """
    if (train_end - train_start).days + 1 < 14:
        raise ValueError("a weekday pattern takes at least two weeks to learn")
    series_df = (
        counts_df.filter(col(date_col).between(lit(train_start), lit(train_end)))
        .select(series)
        .distinct()
    )
    date_spine = sequence(lit(train_start), lit(train_end + timedelta(days=periods)))
    filled_df = series_df.withColumn(date_col, explode(date_spine)).join(
        counts_df, [series, date_col], "left"
    )

    x = col("x")
    y = col("y")
    weight = col("weight")
    daily_df = filled_df.repartition(series).select(
        series,
        col(date_col).alias("forecast_date"),
        null_to_zero(col(target)).alias("actual"),
        datediff(date_col, lit(train_end)).alias("x"),
    )
    daily_df = daily_df.withColumns(
        {"y": sqrt("actual"), "weight": when(x <= 0, F.pow(2, x / half_life_days))}
    )

    def weighted_mean(value: Column, *partition_cols: Column) -> Column:
        ordered_window = Window.partitionBy(series, *partition_cols).orderBy("x")
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(weight * value).over(full_window) / F.sum(weight).over(full_window)

    weekday = F.weekday("forecast_date")
    dx = col("dx")
    level = col("level")
    centred_df = daily_df.withColumns(
        {"dx": x - weighted_mean(x, weekday), "level": weighted_mean(y, weekday)}
    )
    fitted_df = centred_df.withColumn(
        "fit", level + dx * weighted_mean(dx * (y - level)) / weighted_mean(dx * dx)
    )
    margins_df = fitted_df.withColumn(
        "margin", normal_quantile(interval) * sqrt(weighted_mean((y - col("fit")) ** 2))
    )

    def back_transform(margin_sign: int) -> Column:
        return greatest(col("fit") + margin_sign * col("margin"), lit(0.0)) ** 2

    return margins_df.filter(x > 0).select(
        series,
        "forecast_date",
        "actual",
        back_transform(0).alias("forecast"),
        back_transform(-1).alias("lower_bound"),
        back_transform(1).alias("upper_bound"),
    )
