"""Conformal prediction intervals calibrated on historical forecast errors, without assuming normality.

Each series is refitted at several past origins, and each absolute error is scaled by the model's estimated
standard error. These nonconformity scores are pooled across series per horizon, and their conformal quantile
(Vovk, Gammerman and Shafer, 2005) replaces the normal quantile. Pooling lets short series use calibration data
from longer ones. Coverage holds in aggregate across all series, even with heavy-tailed errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exp,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sequence,
    try_divide,
)

from martwright.forecasting.forecasters import Forecaster
from martwright.forecasting.series import (
    MIN_POINTS,
    fit_series_models,
    prepare_series_points,
)

DEFAULT_NUM_ORIGINS = 12

# Scores are rounded up by at most 1% and clamped to a fixed range to bound the histogram's row count.
_BINS_PER_LOG = 100
_LEAST_SCORE, _MOST_SCORE = 1e-9, 1e9
_MIN_ERROR = 1e-9


def compute_rolling_scores(
    df: DataFrame,
    series: str,
    ts: str,
    target: str,
    forecaster: Forecaster,
    horizons: int = 7,
    origins: int = DEFAULT_NUM_ORIGINS,
) -> DataFrame:
    """Return a histogram of nonconformity scores, with a ``count`` per ``horizon`` and ``score``.

    Uses the last ``origins`` forecast origins of each series, spaced ``horizons`` points apart so no point is
    scored twice. Models are only scored out of sample. Forecasts with a near-zero standard error are excluded.
    """
    ordered_window = Window.partitionBy(series).orderBy("day")
    future_values = array(
        *(lead("value", step + 1).over(ordered_window) for step in range(horizons))
    )
    origin = explode(
        sequence(
            col("length") - origins * horizons, col("length") - horizons, lit(horizons)
        )
    )
    points_df = (
        prepare_series_points(df, series, ts, target)
        .withColumn("ahead", future_values)
        .withColumn("origin", origin)
    )
    train_df = points_df.filter(
        (col("origin") >= MIN_POINTS) & (col("place") <= col("origin"))
    )
    models_df = fit_series_models(
        train_df,
        series,
        forecaster,
        max_by("ahead", "place").alias("ahead"),
        per=["origin"],
    )
    backtest_df = models_df.select("*", posexplode("ahead").alias("skipped", "actual"))
    horizon = col("skipped") + 1
    std_error = forecaster.standard_error(horizon)
    score = try_divide(F.abs(col("actual") - forecaster.forecast(horizon)), std_error)
    bin_index = ceil(
        _BINS_PER_LOG * log(least(greatest(score, lit(_LEAST_SCORE)), lit(_MOST_SCORE)))
    )
    group_keys = horizon.alias("horizon"), exp(bin_index / _BINS_PER_LOG).alias("score")
    return backtest_df.filter(std_error > _MIN_ERROR).groupBy(*group_keys).count()


def conformal_quantiles(
    scores_df: DataFrame, interval: float = 0.95
) -> dict[int, float]:
    """Return the standard error multiplier for ``interval`` coverage at each horizon that has enough scores."""
    horizon_window = Window.partitionBy("horizon")
    cum_count = F.sum("count").over(horizon_window.orderBy("score"))
    total = F.sum("count").over(horizon_window)
    upper_tail_df = scores_df.withColumn(
        "is_enough", cum_count >= interval * (total + 1)
    ).filter("is_enough")
    return dict(upper_tail_df.groupBy("horizon").agg(F.min("score")).collect())
