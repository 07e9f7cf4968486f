"""Every query with a SQL equivalent matches that SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from martwright import plans
from tests.compare import assert_matches_sql


def _discover_query_sql_pairs() -> dict[str, tuple]:
    pairs = {}
    for module in pkgutil.iter_modules(plans.__path__):
        if module.name.endswith("_sql"):
            sql_module = importlib.import_module(f"{plans.__name__}.{module.name}")
            query_module = importlib.import_module(
                f"{plans.__name__}.{module.name.removesuffix('_sql')}"
            )
            for name, query in vars(query_module).items():
                if getattr(
                    query, "__module__", None
                ) == query_module.__name__ and hasattr(sql_module, name.upper()):
                    pairs[name] = (query, getattr(sql_module, name.upper()))
    return {name: pair for name, pair in pairs.items() if not name.startswith("_")}


QUERY_SQL_PAIRS = _discover_query_sql_pairs()


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        query, sql = QUERY_SQL_PAIRS[name]
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
