"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for inner product range queries.

Each internal node has several split points, and every row is assigned to the subtree of the nearest one. Each
split point stores the range of its distances to the rows of every sibling subtree. The origin acts as an extra
pivot that bounds the vector norms in a subtree, which converts a score range into an annulus of distances
around the query vector. A subtree is pruned when one of its distance ranges cannot intersect that annulus.

Split points come from a bounded sample. Distance ranges are computed over all rows, so the search is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.integer_vectors import (
    TOLERANCE,
    to_integer_matrix,
    group_values_by_row,
    make_chunked_udf,
    select_farthest_points,
    sample_vectors,
)
from martwright.session import written_out
from martwright.vectors.kernels import squared_distances

ROOT = 0

_CANDIDATES_PER_SPLIT = 8
_RANGES_SCHEMA = "node bigint, point bigint, nearest double, farthest double"


@dataclass(frozen=True)
class TreeShape:
    """Tree size limits: nodes split at most ``arity`` ways until the expected leaf size is at most ``leaf_rows``.

    Split points are sampled from at most ``max_sample`` rows, which bounds the tree size. Leaves may therefore
    exceed ``leaf_rows``, but they are still scanned in full.
    """

    arity: int = 16
    leaf_rows: int = 2048
    max_sample: int = 32_768


@dataclass(frozen=True)
class HyperplaneTree:
    """A tree stored as each node's split point, parent and children. The root's split point is the origin.

    ``nearest[node, i]`` and ``farthest[node, i]`` bound the distances from the node's rows to the origin
    (``i`` = 0) and to its parent's split points, in order. A node with no rows has an empty range.
    """

    points: np.ndarray
    parents: np.ndarray
    children: dict[int, np.ndarray]
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def from_sample(
        cls, sample: np.ndarray, n_rows: int, shape: TreeShape
    ) -> HyperplaneTree:
        """Build a tree sized for ``n_rows`` rows, with empty distance ranges. Node degree scales with node size."""
        points = [np.zeros(sample.shape[1])]
        parents = [ROOT]
        children = {}
        stack = [(ROOT, sample, shape.arity)]
        samples_per_leaf = max(shape.leaf_rows * len(sample) / n_rows, 1)
        while stack:
            node, members, degree = stack.pop()
            splits = select_farthest_points(
                members[: _CANDIDATES_PER_SPLIT * degree], degree
            )
            children[node] = np.arange(len(splits)) + len(points)
            points += list(splits)
            parents += [node] * len(splits)
            assignments = squared_distances(members, splits).argmin(axis=1)
            for split_index, child in enumerate(children[node].tolist()):
                if (
                    samples_per_leaf
                    < len(subset := members[assignments == split_index])
                    < len(members)
                ):
                    stack.append(
                        (
                            child,
                            subset,
                            min(
                                math.ceil(2 * len(subset) / samples_per_leaf),
                                shape.arity,
                            ),
                        )
                    )
        initial_bounds = np.full((len(points), shape.arity + 1), np.inf)
        return cls(
            np.array(points),
            np.array(parents),
            children,
            initial_bounds,
            -initial_bounds,
        )

    def _distances(self, vectors: np.ndarray, node: int) -> np.ndarray:
        """Return each vector's distance to the origin and to each split point of an internal node."""
        return np.sqrt(
            squared_distances(vectors, self.points[[ROOT, *self.children[node]]])
        )

    def home_leaves(self, column: pa.Array) -> pa.Array:
        """Assign each vector to a leaf by following the nearest split point at every level."""
        vectors = to_integer_matrix(column).astype(np.float64)
        nodes = np.full(len(column), ROOT, np.int32)
        while internal_nodes := self.children.keys() & set(nodes.tolist()):
            for node in internal_nodes:
                rows = np.flatnonzero(nodes == node)
                nodes[rows] = self.children[node][
                    self._distances(vectors[rows], node)[:, 1:].argmin(axis=1)
                ]
        return pa.array(nodes)

    def measure_ranges(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute one partition's distance ranges for every node between each row's ``leaf`` and the root."""
        nearest = self.nearest.copy()
        farthest = self.farthest.copy()
        for batch in filter(len, batches):
            vectors = to_integer_matrix(batch["vector"]).astype(np.float64)
            nodes = batch["leaf"].to_numpy()
            while len(nodes):
                order = np.argsort(nodes, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(nodes[order])) + 1):
                    node = nodes[rows[0]]
                    distances = self._distances(vectors[rows], self.parents[node])
                    index = np.s_[node, : distances.shape[1]]
                    nearest[index] = np.minimum(nearest[index], distances.min(axis=0))
                    farthest[index] = np.maximum(farthest[index], distances.max(axis=0))
                has_non_root_parent = self.parents[nodes] != ROOT
                vectors = vectors[has_non_root_parent]
                nodes = self.parents[nodes[has_non_root_parent]]
        index = np.nonzero(np.isfinite(nearest))
        yield pa.record_batch(
            {
                "node": index[0],
                "point": index[1],
                "nearest": nearest[index],
                "farthest": farthest[index],
            }
        )

    def _survivors(
        self,
        node: int,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> Iterator[tuple]:
        """Return each non-empty child with a mask of the queries for which it cannot be pruned."""
        distances = self._distances(queries, node)[:, None]
        non_empty = self.children[node][
            np.isfinite(self.nearest[self.children[node], 0])
        ]
        nearest, farthest = (
            ranges[non_empty, : distances.shape[2]]
            for ranges in (self.nearest, self.farthest)
        )
        # By the triangle inequality, each range bounds the distance from the query to a subtree's rows.
        min_dist = (
            np.maximum(distances - farthest, nearest - distances)
            .max(axis=2)
            .clip(0)[..., None]
        )
        max_dist = (distances + farthest).min(axis=2)[..., None]
        # Convert score bounds to squared radii: |q - x|^2 = |q|^2 + |x|^2 - 2 * score.
        query_norm_sq = distances[..., :1] ** 2
        inner_sq = query_norm_sq + nearest[:, :1] ** 2 - 2 * max_scores[:, None]
        outer_sq = query_norm_sq + farthest[:, :1] ** 2 - 2 * min_scores[:, None]
        slack = TOLERANCE * (distances + farthest).max(axis=2)[..., None] ** 2
        overlaps = (
            (min_dist**2 <= outer_sq + slack)
            & (max_dist**2 >= inner_sq - slack)
            & (min_scores <= max_scores)[:, None]
        )
        return zip(non_empty.tolist(), overlaps.any(axis=2).T)

    def leaves_in_reach(self, queries: pa.StructArray) -> pa.Array:
        """Return, per query, the leaves that may hold a row scoring ``least`` to ``most`` against ``vector``."""
        vectors, min_scores, max_scores = (
            to_integer_matrix(queries.field(name)).astype(float)
            for name in ("vector", "least", "most")
        )
        stack = [(ROOT, np.arange(len(queries)))]
        candidates = [np.empty((2, 0), np.int64)]
        while stack:
            node, rows = stack.pop()
            if node in self.children:
                child_masks = self._survivors(
                    node, vectors[rows], min_scores[rows], max_scores[rows]
                )
                stack += [
                    (child, rows[mask]) for child, mask in child_masks if mask.any()
                ]
            else:
                candidates.append(np.stack([rows, np.full(len(rows), node)]))
        return group_values_by_row(*np.hstack(candidates), len(queries))


def build_tree(
    entries: DataFrame, n_rows: int, shape: TreeShape = TreeShape()
) -> tuple[HyperplaneTree, DataFrame]:
    """Index ``n_rows`` integer vectors of equal dimension. Return the tree and ``entries`` with a ``leaf`` column."""
    if shape.arity < 2 or shape.leaf_rows < 1 or shape.max_sample < 1:
        raise ValueError(f"{shape} allows no tree")
    tree = HyperplaneTree.from_sample(
        sample_vectors(entries, shape.max_sample), n_rows, shape
    )
    indexed = written_out(
        entries.withColumn("leaf", make_chunked_udf(tree.home_leaves, "int")("vector"))
    )
    partition_ranges = indexed.select("leaf", "vector").mapInArrow(
        tree.measure_ranges, _RANGES_SCHEMA
    )
    ranges = (
        partition_ranges.groupBy("node", "point")
        .agg(F.min("nearest"), F.max("farthest"))
        .toArrow()
    )
    nodes, points, *bounds = (column.to_numpy() for column in ranges.columns)
    nearest = tree.nearest.copy()
    farthest = tree.farthest.copy()
    nearest[nodes, points], farthest[nodes, points] = bounds
    return replace(tree, nearest=nearest, farthest=farthest), indexed
