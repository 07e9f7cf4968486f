"""Tests that sketch-based estimates stay within their stated error bounds."""

import numpy as np
import pytest

from martwright.plans import catalog_marts, sessions
from martwright.plans.sessions_sql import SESSION_SUMMARY
from tests.compare import collect_rows, run_sql

pytestmark = pytest.mark.parametrize(
    "tables", ["large_dir", "awkward_dir", "empty_dir"]
)


def test_active_user_estimates(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        WITH visits AS (SELECT DISTINCT user_id, ts::DATE AS day FROM ({SESSION_SUMMARY}) WHERE ts IS NOT NULL)
        SELECT active, count(DISTINCT user_id) FILTER (day = active) AS daily, count(DISTINCT user_id) AS monthly
        FROM (SELECT DISTINCT day AS active FROM visits) JOIN visits ON day BETWEEN active - 29 AND active
        GROUP BY active ORDER BY active"""
    estimates = collect_rows(sessions.rolling_active_users_approx(spark, data_dir))
    for (day, *estimated), expected in zip(
        estimates, run_sql(data_dir, exact_sql).to_pylist(), strict=True
    ):
        assert day == expected["active"]
        assert estimated == pytest.approx(
            [expected["daily"], expected["monthly"]], rel=0.05, abs=2
        )


def test_track_length_quantiles(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """
        SELECT year(release_date) AS year, list(duration_ms ORDER BY duration_ms) AS lengths FROM albums
        WHERE release_date IS NOT NULL AND duration_ms IS NOT NULL GROUP BY ALL ORDER BY year"""
    estimates = collect_rows(
        catalog_marts.track_length_quantiles_approx(spark, data_dir)
    )
    for (year, count, *quantiles), expected in zip(
        estimates, run_sql(data_dir, exact_sql).to_pylist(), strict=True
    ):
        assert (year, count) == (expected["year"], len(expected["lengths"]))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(np.array(expected["lengths"]) == estimate) + 1
            assert abs(ranks - probability * count).min() <= 0.005 * count + 1
