"""Test hard-negative mining against brute force, and check hyperplane tree pruning."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from martwright.llm.hard_negatives import mine_hard_negatives
from martwright.llm.hyperplane_tree import ROOT, TreeShape, build_tree
from martwright.vectors.kernels import as_lists
from tests.compare import collect_rows
from tests.llm.corpus import create_df
from tests.llm.embeddings import (
    EMBEDDINGS_SCHEMA,
    INVALID_EMBEDDINGS,
    awkward,
    make_clustered_vectors,
    rank_neighbours,
)


def triples_by_brute_force(points, labels, anchors, scale):
    triples = []
    for anchor in anchors:
        ranked = rank_neighbours(points, anchor, scale)
        for positive, pos_score in [
            hit for hit in ranked if labels[hit[0]] == labels[anchor]
        ][:5]:
            negatives = [hit for hit in ranked if labels[hit[0]] != labels[anchor]]
            hard_negatives = [
                (negative, neg_score)
                for negative, neg_score in negatives
                if 50 * pos_score <= 100 * neg_score <= 95 * pos_score
            ][:3]
            triples += [
                (anchor, positive, rank, negative, pos_score, neg_score)
                for rank, (negative, neg_score) in enumerate(hard_negatives, 1)
            ]
    return sorted(triples)


def test_deep_tree_handles_duplicates_and_ties_under_executor_loss(
    spark, lose_executors
):
    points = awkward(900)
    labels = (
        np.random.default_rng(1).choice(4, 900, p=[0.7, 0.2, 0.095, 0.005]).tolist()
    )
    df = create_df(
        spark, EMBEDDINGS_SCHEMA, list(zip(range(900), points.tolist(), labels))
    )
    shape = TreeShape(arity=3, leaf_rows=40, max_sample=120)
    lose_executors()
    triples_df = mine_hard_negatives(
        df.filter("vec_id % 4 = 0"), df, scale=16, shape=shape, block_rows=48
    )
    assert (
        collect_rows(triples_df)
        == triples_by_brute_force(points, labels, range(0, 900, 4), 16)
        != []
    )


def test_single_large_leaf_handles_unclustered_rows_with_many_ties_and_anchors(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, (1100, 8)).astype(float)
    labels = rng.integers(10, size=1100).tolist()
    df = create_df(
        spark, EMBEDDINGS_SCHEMA, list(zip(range(1100), points.tolist(), labels))
    )
    triples_df = mine_hard_negatives(
        df.filter("vec_id % 2 = 0"), df, scale=1, shape=TreeShape(max_sample=1)
    )
    assert (
        collect_rows(triples_df)
        == triples_by_brute_force(points, labels, range(0, 1100, 2), 1)
        != []
    )


@pytest.fixture(scope="module")
def indexed(spark):
    vectors = np.floor(256 * make_clustered_vectors(3000, 30)).astype(np.int64)
    vectors[11] *= 50
    df = create_df(
        spark, "vec_id bigint, vector array<bigint>", list(enumerate(vectors.tolist()))
    )
    tree, assignments_df = build_tree(
        df.repartition(3), 3000, TreeShape(arity=6, leaf_rows=60, max_sample=1000)
    )
    return tree, vectors, np.array(collect_rows(assignments_df, "vec_id", "leaf"))[:, 1]


def test_distance_bounds_cover_all_rows_including_unsampled(indexed):
    tree, vectors, leaves = indexed
    subtree_masks = {node: leaves == node for node in range(len(tree.parents))}
    for node in reversed(range(1, len(tree.parents))):
        subtree_masks[tree.parents[node]] = (
            subtree_masks[tree.parents[node]] | subtree_masks[node]
        )
        pivots = tree.points[[ROOT, *tree.children[tree.parents[node]]]]
        distances = np.linalg.norm(vectors[subtree_masks[node], None] - pivots, axis=2)
        assert tree.nearest[node, : len(pivots)] == pytest.approx(distances.min(axis=0))
        assert tree.farthest[node, : len(pivots)] == pytest.approx(
            distances.max(axis=0)
        )
    assert subtree_masks[ROOT].all() and len(tree.children) > 7


@pytest.mark.parametrize(
    "low, high, most_visited", [(0.9, 1.1, 0.15), (0.55, 0.7, 0.3), (0.5, 0.4, 0)]
)
def test_range_search_keeps_all_matching_leaves_and_prunes_most_others(
    indexed, low, high, most_visited
):
    tree, vectors, leaves = indexed
    anchors = vectors[::30]
    min_scores, max_scores = (
        np.full((len(anchors), 1), int(fraction * 256**2)) for fraction in (low, high)
    )
    fields = [as_lists(matrix, "int64") for matrix in (anchors, min_scores, max_scores)]
    range_queries = pa.StructArray.from_arrays(fields, ["vector", "least", "most"])
    visited = np.array(
        [
            np.isin(leaves, candidate_leaves)
            for candidate_leaves in tree.leaves_in_reach(range_queries).to_pylist()
        ]
    )
    scores = anchors @ vectors.T
    assert (
        visited[(scores >= min_scores) & (scores <= max_scores)].all()
        and visited.mean() <= most_visited
    )
    # The score range also has an upper bound, so leaves that score too high are pruned as well.
    assert high > 1 or visited[scores > 0.95 * 256**2].mean() < 0.3


def test_handles_invalid_rows_score_boundaries_column_collisions_and_empty_input(spark):
    positives = [
        (1, [1.0, 0.0], "a"),
        (2, [20.0], "a"),
        (2, [20.0], "a"),
        (3, [], "a"),
        (4, [-4.0, 0.0], "a"),
    ]
    negatives = [
        (i, [float(score), 1.0], "b")
        for i, score in enumerate([20, 19, 10, 9, 0, -3], 5)
    ]
    invalid_rows = [
        (11, [15.0], None),
        (None, [15.0], "b"),
        *((i, vector, "b") for i, vector in enumerate(INVALID_EMBEDDINGS, 12)),
    ]
    rows = [*positives, *negatives, *invalid_rows, (20, [1], "c")]
    colliding_columns = {
        name: lit(name)
        for name in ("score", "vector", "leaf", "window", "rank", "anchor_id")
    }
    df = create_df(
        spark, "vec_id bigint, embedding array<float>, label string", rows
    ).withColumns(colliding_columns)
    triples_df = mine_hard_negatives(
        df.filter("vec_id = 1 OR vec_id > 10"), df, scale=1
    )
    assert collect_rows(triples_df) == [
        (1, 2, 1, 6, 20, 19),
        (1, 2, 2, 7, 20, 10),
        (1, 3, 1, 9, 0, 0),
    ]
    empty_df = mine_hard_negatives(df, df.limit(0))
    assert empty_df.isEmpty() and empty_df.dtypes == triples_df.dtypes


def test_anchors_without_positives_return_no_rows(spark):
    df = create_df(spark, EMBEDDINGS_SCHEMA, [(0, [1.0], 0), (1, [0.7], 1)])
    assert mine_hard_negatives(df, df).isEmpty()
