"""NumPy matrix kernels that operate on one bounded batch of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ROWS_PER_BATCH = 512
_PAIRS_PER_BATCH = 256
_RELATIVE_ERROR = 1e-12


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1)
        .astype(np.float64)
    )


def as_lists(matrix: np.ndarray, dtype: str = "float32") -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(dtype).ravel())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column into parallel arrays of row indices and values."""
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return rows, lists.flatten().to_numpy()


def sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix with ``num_rows`` rows, in coordinate (COO) format, by a dense matrix."""
    sums = [
        np.bincount(rows, values * dense_column[columns], num_rows)
        for dense_column in np.ascontiguousarray(dense.T)
    ]
    return np.array(sums, dtype=np.float64).T


def scatter(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Scatter-add values into a dense matrix, summing those with the same coordinates."""
    return np.bincount(rows * shape[1] + columns, values, shape[0] * shape[1]).reshape(
        shape
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise every row; an all-zero row stays zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def best_pairs(
    queries: np.ndarray,
    vectors: np.ndarray,
    k: int,
    decimals: int | None = None,
    visibility: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
    least: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` dot products as (query row, vector row, score); ties go to the earlier vector.

    A matrix product can give identical vectors scores that differ in the last bit, so it only selects candidates,
    which are then rescored pairwise. ``visibility`` holds the query timestamps and the start (exclusive) and end
    (inclusive) of each vector's visibility interval. Pairs below their query's ``least`` score are dropped.
    """
    results = []
    max_norm = np.linalg.norm(vectors, axis=1).max()
    for start in range(0, len(queries), _ROWS_PER_BATCH):
        block = queries[start : start + _ROWS_PER_BATCH]
        approx_scores = block @ vectors.T
        if visibility is not None:
            query_times = visibility[0][start : start + _ROWS_PER_BATCH, None]
            approx_scores[
                (query_times <= visibility[1]) | (query_times > visibility[2])
            ] = -np.inf
        tolerance = _RELATIVE_ERROR * max_norm * np.linalg.norm(block, axis=1) + (
            0 if decimals is None else 0.1**decimals
        )
        kth = max(len(vectors) - k, 0)
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        if least is not None:
            threshold = np.maximum(
                threshold, least[start : start + _ROWS_PER_BATCH] - tolerance
            )
        rows, columns = np.nonzero(
            (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
        )
        scores = np.empty(len(rows))
        for offset in range(0, len(rows), _PAIRS_PER_BATCH):
            pair_slice = slice(offset, offset + _PAIRS_PER_BATCH)
            scores[pair_slice] = (
                block[rows[pair_slice]] * vectors[columns[pair_slice]]
            ).sum(axis=1) + 0.0
        sort_key = (
            scores
            if decimals is None
            else np.trunc(scores * 10**decimals + np.copysign(0.5, scores))
        )
        order = np.lexsort((columns, -sort_key, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append((rows[top_k] + start, columns[top_k], scores[top_k]))
    return tuple(np.concatenate(part) for part in zip(*results))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from every point to every centroid."""
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1),
        0,
    )


def seed_centres(
    points: np.ndarray, weights: np.ndarray, k: int, num_iterations: int = 8
) -> np.ndarray:
    """Initialise up to ``k`` centroids for a small set of weighted points, using greedy k-means++ and Lloyd iterations."""
    rng = np.random.default_rng(0)
    distances = squared_distances(points, points)
    np.fill_diagonal(distances, 0)
    seeds, min_distances = [0], distances[0]
    while len(seeds) < k and min_distances.sum() > 0:
        candidates = rng.choice(
            len(points), size=8, p=min_distances * weights / (min_distances @ weights)
        )
        seeds.append(
            candidates[
                (np.minimum(distances[candidates], min_distances) @ weights).argmin()
            ]
        )
        min_distances = np.minimum(distances[seeds[-1]], min_distances)
    centroids = points[seeds]
    for _ in range(num_iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.stack(
            [
                np.average(points, 0, weights * (labels == cluster))
                for cluster in np.unique(labels)
            ]
        )
    return centroids
