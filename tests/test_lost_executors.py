"""Jobs that cache or iterate return the same results under repeated executor loss."""

import pytest

from martwright.plans import (
    catalog_loads,
    catalog_loads_sql,
    search,
    search_sql,
    sessions,
    sessions_sql,
)
from tests.compare import assert_matches_sql, collect_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (sessions.session_csv_load, sessions_sql.SESSION_CSV_LOAD),
        (search.article_preprocess, search_sql.ARTICLE_PREPROCESS),
        (
            catalog_loads.artist_collaboration_groups,
            catalog_loads_sql.ARTIST_COLLABORATION_GROUPS,
        ),
    ],
    ids=["line order", "row ids", "iteration"],
)
def test_query_matches_sql_under_executor_loss(
    spark, medium_dir, lose_executors, query, sql
):
    lose_executors()
    assert_matches_sql(query(spark, medium_dir), medium_dir, sql)


def test_approximate_search_is_deterministic_under_executor_loss(
    spark, medium_dir, lose_executors
):
    baseline = collect_rows(search.vector_top_k_approx(spark, medium_dir))
    lose_executors()
    assert collect_rows(search.vector_top_k_approx(spark, medium_dir)) == baseline
