"""Model families for ``forecast_fit``; see Hyndman and Athanasopoulos, "Forecasting: Principles and Practice"."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    regr_slope,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
)

from martwright.functions.nested import let
from martwright.functions.numbers import zero_if_tiny

_COST_TOLERANCE = 1e-9


class Forecaster(Protocol):
    """A model family defined by column expressions, so all series can be fitted in a single aggregation."""

    def parameters(self) -> Column:
        """Return an aggregate expression that computes one series' model parameters as a struct."""

    def forecast(self, step: Column) -> Column:
        """Return the point forecast at horizon ``step``, evaluated on a row of the model table."""

    def standard_error(self, step: Column) -> Column:
        """Return the standard deviation of the forecast error at horizon ``step``."""


@dataclass(frozen=True)
class Drift:
    """Baseline model: a random walk with drift, forecasting the last value plus the mean change per step."""

    def parameters(self) -> Column:
        drift = (max_by("value", "place") - min_by("value", "place")) / (count("*") - 1)
        return struct(
            zero_if_tiny(drift).alias("drift"),
            zero_if_tiny(stddev_samp("change")).alias("sigma"),
        )

    def forecast(self, step: Column) -> Column:
        return col("last_value") + step * col("drift")

    def standard_error(self, step: Column) -> Column:
        return col("sigma") * sqrt(step * (1 + step / (col("n_points") - 1)))


def _smooth_exponentially(values: Column, alpha: Column) -> Column:
    """Exponentially smooth an array and return ``alpha``, the final level and the sum of squared one-step errors."""

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return struct(
            (state["level"] + alpha * error).alias("level"),
            (state["sse"] + error * error).alias("sse"),
        )

    def build_result(state: Column) -> Column:
        return struct(
            alpha.alias("alpha"),
            state["level"].alias("level"),
            state["sse"].alias("sse"),
        )

    return aggregate(
        values,
        struct(values[0].alias("level"), lit(0.0).alias("sse")),
        update_state,
        build_result,
    )


@dataclass(frozen=True)
class ExponentialSmoothing:
    """Simple exponential smoothing, with a grid search over ``weights`` for the lowest squared error.

    Ties go to the smallest weight. The level is computed recursively, so each series is collected into a
    single array, which holds at most one value per calendar day.
    """

    weights: tuple[float, ...] = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)

    def parameters(self) -> Column:
        def fit_candidates(values: Column) -> Column:
            return transform(
                lit(list(self.weights)),
                lambda alpha: _smooth_exponentially(values, alpha),
            )

        def select_best(fits: Column) -> Column:
            return array_min(
                F.filter(
                    fits,
                    lambda fit: fit["sse"] <= array_min(fits["sse"]) + _COST_TOLERANCE,
                )
            )

        return let(
            let(
                sort_array(collect_list(struct("place", "value")))["value"],
                fit_candidates,
            ),
            select_best,
        )

    def forecast(self, step: Column) -> Column:
        return col("level")

    def standard_error(self, step: Column) -> Column:
        return sqrt(
            col("sse") / (col("n_points") - 1) * (1 + (step - 1) * col("alpha") ** 2)
        )


@dataclass(frozen=True)
class Theta(ExponentialSmoothing):
    """The theta method: exponential smoothing with a drift of half the series' linear trend.

    See Hyndman and Billah, "Unmasking the Theta method" (2003).
    """

    def parameters(self) -> Column:
        trend = regr_slope("value", "place")
        return let(
            super().parameters(), lambda params: params.withField("drift", trend / 2)
        )

    def forecast(self, step: Column) -> Column:
        lag = (1 - (1 - col("alpha")) ** col("n_points")) / col("alpha")
        return col("level") + col("drift") * (step - 1 + lag)


FORECASTERS = {"theta": Theta(), "drift": Drift(), "smoothing": ExponentialSmoothing()}
