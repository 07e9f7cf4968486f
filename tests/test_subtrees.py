"""Tests that subtrees small enough for a single task are fully built in one pass."""

import numpy as np

from martwright.vectors.index import build_index
from martwright.vectors.search import MatchConfig
from tests.compare import collect_rows
from tests.costs import measured
from tests.test_vector_changes import assert_node_stats_match_members


def make_random_collection(frame, num_vectors: int):
    vectors = np.random.default_rng(0).normal(size=(num_vectors, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return frame(
        "vector_id string, embedding array<float>",
        *zip(map(str, range(num_vectors)), vectors),
    )


def test_deep_tree_does_not_rewrite_vectors_per_level(spark, frame):
    with measured(spark) as metrics:
        index = build_index(make_random_collection(frame, 4_000), leaf_size=5)
    records_written = sum(
        task["Output Metrics"]["Records Written"] for task in metrics.tasks
    )
    root_centroid_rows = 2 * 64
    assert records_written == 3 * 4_000 + root_centroid_rows + index.nodes.count()
    assert index.shape[0] >= 4 and max(
        collect_rows(index.entries.groupBy("group").count(), "count")
    ) <= (5,)
    assert_node_stats_match_members(index)


def test_small_and_large_subtrees_form_consistent_index(frame):
    index = build_index(
        make_random_collection(frame, 2_000),
        leaf_size=20,
        how=MatchConfig(block_rows=32),
    )
    assert (
        index.entries.count()
        == index.entries.select("entry").distinct().count()
        == 2_000
    )
    assert max(collect_rows(index.entries.groupBy("group").count(), "count")) <= (20,)
    assert_node_stats_match_members(index)
