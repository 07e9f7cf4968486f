"""Synthetic embeddings and a brute-force nearest-neighbour search for tests."""

from __future__ import annotations

import math

import numpy as np

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_EMBEDDINGS = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]


def make_clustered_vectors(
    num_rows: int, num_clusters: int, seed: int = 0, spread: float = 0.05
) -> np.ndarray:
    """Generate vectors clustered around random unit-norm centroids, rounded to float32 precision."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, 24))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(num_clusters, size=num_rows)] + rng.normal(
        scale=spread / 5, size=(num_rows, 24)
    )
    return vectors.astype(np.float32).astype(float)


def awkward(num_rows: int) -> np.ndarray:
    """Generate clustered vectors where a third are identical and some others have a large, small or zero norm."""
    vectors = make_clustered_vectors(num_rows, 12, spread=0.4)
    vectors[1::17] *= 16
    vectors[2::19] /= 64
    vectors[5::31] = 0
    vectors[::3] = vectors[0]
    return vectors


def rank_neighbours(
    vectors: np.ndarray, query_id: int, scale: float = 256
) -> list[tuple[int, int]]:
    """Return ``(id, score)`` for all other vectors, by descending quantised dot product. Ids are row indices."""
    quantised = np.floor(vectors * scale).astype(np.int64)
    scores = (quantised @ quantised[query_id]).tolist()
    return sorted(
        ((vec_id, score) for vec_id, score in enumerate(scores) if vec_id != query_id),
        key=lambda hit: -hit[1],
    )
