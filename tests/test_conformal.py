"""Test conformal forecast intervals on held-out points from synthetic random walks."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, date_add, lit

from martwright.forecasting.conformal import conformal_quantiles, compute_rolling_scores
from martwright.forecasting.forecasters import Drift, Theta
from martwright.forecasting.series import forecast_fit, forecast_predict
from martwright.session import written_out

START = date(2025, 1, 1)
SERIES = 2_000
POINTS = 120
COLUMNS = {"series": "series", "ts": "forecast_date", "target": "actual"}


@pytest.mark.parametrize(
    "forecaster, degrees", [(Drift(), 1.2), (Theta(), 2)], ids=["drift", "theta"]
)
def test_intervals_achieve_nominal_coverage_on_heavy_tailed_series(
    spark, forecaster, degrees
):
    walks = (
        np.random.default_rng(0)
        .standard_t(degrees, (SERIES, POINTS + 7))
        .cumsum(axis=1)
    )
    series, steps = np.indices(walks.shape).reshape(2, -1)
    points = spark.createDataFrame(
        pd.DataFrame({"series": series, "step": steps, "actual": walks.ravel()})
    )
    points = written_out(
        points.withColumn(
            "forecast_date", date_add(lit(START), col("step").cast("int"))
        )
    )
    train_df = points.where(col("step") < POINTS)
    models = written_out(forecast_fit(train_df, forecaster=forecaster, **COLUMNS))
    scores = written_out(
        compute_rolling_scores(train_df, forecaster=forecaster, origins=4, **COLUMNS)
    )

    def compute_coverage(interval: float, quantiles: dict | None) -> list[float]:
        forecasts = forecast_predict(
            models, "series", forecaster, interval=interval, quantiles=quantiles
        )
        is_covered = (
            col("actual").between(col("lower_bound"), col("upper_bound")).cast("int")
        )
        coverage_by_step = (
            forecasts.join(points, ["series", "forecast_date"])
            .groupBy("step")
            .agg(avg(is_covered))
        )
        return [coverage for _, coverage in sorted(coverage_by_step.collect())]

    assert compute_coverage(0.95, conformal_quantiles(scores, 0.95)) == pytest.approx(
        [0.95] * 7, abs=0.02
    )
    assert compute_coverage(0.8, conformal_quantiles(scores, 0.8)) == pytest.approx(
        [0.8] * 7, abs=0.03
    )
    assert compute_coverage(0.8, None)[0] > 0.85


def test_quantiles_omit_horizons_with_too_few_scores(frame):
    scores = frame(
        "horizon int, score double, count bigint",
        (1, 1.0, 18),
        (1, 5.0, 1),
        (2, 1.0, 18),
    )
    assert conformal_quantiles(scores) == {1: 5.0} and conformal_quantiles(
        scores, 0.9
    ) == {1: 1.0, 2: 1.0}


def test_constant_and_short_series_produce_no_scores(frame):
    rows = [("flat", START + timedelta(day), 5.0) for day in range(40)]
    rows += [("short", START + timedelta(day), float(day**2)) for day in range(9)]
    points = frame("series string, forecast_date date, actual double", *rows)
    assert compute_rolling_scores(points, forecaster=Theta(), **COLUMNS).isEmpty()
