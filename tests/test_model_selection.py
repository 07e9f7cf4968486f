"""Peak task memory during model selection does not grow with the number of forecasters."""

from martwright.forecasting.evaluation import forecast_with_best_model
from martwright.forecasting.forecasters import Drift
from tests.costs import NO_BROADCASTS, measured


def test_peak_task_memory_does_not_scale_with_forecaster_count(spark, configure):
    configure(NO_BROADCASTS)
    closes = spark.range(8_000).selectExpr(
        "id % 40 AS name", "DATE '2024-01-01' + int(id / 40) AS ts", "sin(id) close"
    )

    def measure_peak_memory(num_models: int) -> int:
        with measured(spark) as metrics:
            forecasts = forecast_with_best_model(
                closes,
                "name",
                "ts",
                "close",
                {str(n): Drift() for n in range(num_models)},
            )
            assert [row.model for row in forecasts.collect()] == ["0"] * 40 * 7
        return max(task["Peak Execution Memory"] for task in metrics.tasks)

    assert measure_peak_memory(4) < 1.5 * measure_peak_memory(1)
