"""Finding every entry's nearest neighbours shuffles each vector a few times, not once per probed leaf."""

import numpy as np

from martwright.vectors.index import build_index, find_related_entries
from martwright.vectors.search import MatchConfig
from tests.compare import collect_rows
from tests.costs import measured
from tests.test_vectors import compute_top_k_precision


def test_shuffle_size_is_bounded_when_vectors_probe_every_leaf(spark, frame):
    vectors = np.random.default_rng(0).normal(size=(2_400, 256))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    entries = {f"v{n}": vector.astype(float) for n, vector in enumerate(vectors)}
    index = build_index(
        frame("vector_id string, embedding array<float>", *entries.items())
    )
    with measured(spark) as metrics:
        hits = collect_rows(
            find_related_entries(index, how=MatchConfig(block_rows=1_300))
        )
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in metrics.tasks
        )
        < 8 * vectors.nbytes
    )
    assert compute_top_k_precision(hits, entries, entries, skip_self=True) >= 0.95
