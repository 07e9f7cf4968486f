"""Test the exact top-k join against a brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from martwright.llm import integer_vectors as integers
from martwright.llm import queries, queries_sql
from martwright.llm.voronoi_join import (
    QueryCells,
    choose_pivots,
    exact_top_k,
    partition,
)
from martwright.vectors.kernels import normalise_rows
from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpus import create_df
from tests.llm.embeddings import (
    EMBEDDINGS_SCHEMA,
    INVALID_EMBEDDINGS,
    awkward,
    rank_neighbours,
)


def test_query_matches_sql_despite_executor_loss(spark, medium_dir, lose_executors):
    lose_executors()
    assert_matches_sql(
        queries.best_inner_products(spark, medium_dir),
        medium_dir,
        queries_sql.BEST_INNER_PRODUCTS,
    )


def test_top_k_handles_duplicates_large_norms_and_ties_in_small_blocks(spark):
    points = awkward(900)
    embeddings_df = create_df(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(points.tolist()))
    )
    result = exact_top_k(
        embeddings_df.filter("vec_id % 4 = 0"),
        embeddings_df,
        k=4,
        scale=16,
        block_rows=48,
    )
    expected = {
        query: rank_neighbours(points, query, 16)[:4] for query in range(0, 900, 4)
    }
    assert collect_rows(result) == [
        (query, rank, *hit)
        for query in expected
        for rank, hit in enumerate(expected[query], 1)
    ]


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 4), st.sampled_from([2, 9, 10**6]))
def test_pruning_keeps_every_vector_that_meets_score_threshold(
    seed, dimension, max_abs
):
    query_vectors, vectors = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (2, 40, dimension)
    )
    query_vectors = query_vectors[query_vectors.any(axis=1)]
    pivots = choose_pivots(query_vectors.astype(float), 6)
    scores = query_vectors @ vectors.T
    cosines = np.clip(normalise_rows(query_vectors) @ pivots.T, -1, 1)
    thresholds = np.sort(scores)[:, -3]
    cells, cell_indices = np.unique(cosines.argmax(axis=1), return_inverse=True)
    radii = [
        np.arccos(cosines.max(axis=1))[cell_indices == i].max()
        for i in range(len(cells))
    ]
    lower_bounds = [
        (thresholds / integers.row_norms(query_vectors))[cell_indices == i].min()
        for i in range(len(cells))
    ]
    candidate_mask = QueryCells(
        pivots, cells, np.array(radii), np.array(lower_bounds), cells
    ).needs(vectors)
    assert candidate_mask.T[cell_indices][scores >= thresholds[:, None]].all()


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 2**10, 2**11, 2**12, 2**25, 2**27]),
    st.floats(0, 1),
)
def test_top_scores_are_exact_across_precision_boundaries(
    seed, max_abs, allowed_fraction
):
    rng = np.random.default_rng(seed)
    left, right = rng.integers(-max_abs, max_abs + 1, (2, 40, 5))
    scores = integers.inner_products(left, right)
    exact_scores = left @ right.T
    allowed = rng.random((40, 40)) < allowed_fraction
    thresholds = rng.choice([-(2**62), 0, 2**62], (40, 1))
    top_indices = integers.top_k_indices(
        scores, allowed & (scores >= integers.cast_bounds(thresholds, scores)), 1
    )
    eligible = allowed & (exact_scores >= thresholds)
    rankings = [
        sorted(np.flatnonzero(mask), key=lambda i: -row[i])
        for row, mask in zip(exact_scores, eligible)
    ]
    assert (scores == exact_scores).all() and list(zip(*top_indices)) == [
        (row, ranking[0]) for row, ranking in enumerate(rankings) if ranking
    ]


def test_scores_beyond_double_precision_are_exact_or_raise_overflow():
    large = np.array([[2**30 + 1, 2**30 + 3]])
    assert (
        integers.inner_products(large, large).item()
        == (2**30 + 1) ** 2 + (2**30 + 3) ** 2
    )
    with pytest.raises(OverflowError):
        integers.inner_products(4 * large, 4 * large)


def test_top_k_handles_edge_case_vectors_duplicates_column_collisions_and_empty_input(
    spark,
):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [-1.0]),
        (3, []),
        (4, [0.0, 0.0]),
        (4, [0.0, 0.0]),
        (5, [0.5, 1.0, 9.0]),
    ]
    embeddings_df = create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [
            *valid_rows,
            (5, [7.0]),
            *enumerate(INVALID_EMBEDDINGS, 6),
            (None, [1.0, 0.0]),
        ],
    )
    embeddings_df = embeddings_df.withColumns(
        {
            name: lit(name)
            for name in ("score", "vector", "cell", "group", "asker", "query_id")
        }
    )
    result = exact_top_k(embeddings_df.filter("vec_id NOT IN (2, 4, 5)"), embeddings_df)
    nonzero_query_rows = [
        (1, 1, 5, 256 * 128 - 256),
        (1, 2, 3, 0),
        (1, 3, 4, 0),
        (1, 4, 2, -256 * 256),
    ]
    assert collect_rows(result) == nonzero_query_rows + [
        (3, rank, vec_id, 0) for rank, vec_id in enumerate([1, 2, 4, 5], 1)
    ]
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    for empty_result in (
        exact_top_k(embeddings_df.limit(0), embeddings_df),
        exact_top_k(embeddings_df, embeddings_df.limit(0)),
    ):
        assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes
