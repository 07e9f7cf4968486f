"""K-means clustering of a vector collection into Voronoi cells."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc, lit, xxhash64

from martwright.vectors.kernels import (
    as_lists,
    as_matrix,
    seed_centres,
    squared_distances,
)
from martwright.vectors.sums import sum_over_batches

MAX_CELLS = 256

_SEEDING_ROUNDS = 2
_OVERSAMPLING = 6


@dataclass(frozen=True)
class Cells:
    """Voronoi cells: vectors are assigned to the nearest of ``anchors``, and ``centres`` holds each cell's mean."""

    anchors: np.ndarray
    centres: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's ``cell`` and its ``distance`` to that cell's centre."""
        broadcast_cells = vectors.sparkSession.sparkContext.broadcast(
            (self.anchors, self.centres)
        )

        @arrow_udf("struct<cell: int, distance: double>")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            anchors, centres = broadcast_cells.value
            points = as_matrix(embeddings)
            cell_ids = squared_distances(points, anchors).argmin(axis=1)
            distances = np.linalg.norm(points - centres[cell_ids], axis=1)
            return pa.StructArray.from_arrays(
                [cell_ids.astype(np.int32), distances], ["cell", "distance"]
            )

        return vectors.withColumn("_placement", assign_cells("embedding")).select(
            *vectors.columns, "_placement.*"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cell``, with its ``anchor`` and ``centre``."""
        vector_columns = {
            "anchor": as_lists(self.anchors, "float64"),
            "centre": as_lists(self.centres, "float64"),
        }
        cell_ids = np.arange(len(self.centres), dtype=np.int32)
        return spark.createDataFrame(
            pa.table({"cell": cell_ids, **vector_columns})
        ).coalesce(1)


def _compute_cell_stats(
    vectors: DataFrame, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each cell's vector count and its sums of squared distances and residuals from the anchor, in one pass."""
    broadcast_anchors = vectors.sparkSession.sparkContext.broadcast(anchors)

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch["embedding"])
        cell_ids = squared_distances(points, broadcast_anchors.value).argmin(axis=1)
        residuals = points - broadcast_anchors.value[cell_ids]
        membership = cell_ids == np.arange(len(broadcast_anchors.value))[:, None]
        return (
            membership
            @ np.c_[np.ones(len(points)), (residuals**2).sum(axis=1), residuals]
        )

    sums = sum_over_batches(
        vectors, compute_batch_stats, (len(anchors), anchors.shape[1] + 2)
    )
    return sums[:, 0], sums[:, 1], sums[:, 2:]


def _find_farthest_vectors(
    vectors: DataFrame, anchors: np.ndarray, limit: int
) -> np.ndarray:
    """Return up to ``limit`` distinct vectors that are farthest from their nearest anchor."""
    candidates = (
        Cells(anchors, anchors)
        .assign(vectors)
        .filter("distance > 0")
        .dropDuplicates(["digest"])
    )
    farthest = candidates.orderBy(desc("distance"), "digest").limit(limit).toArrow()
    return as_matrix(farthest["embedding"]) if farthest.num_rows else anchors[:0]


def _init_centroids(
    vectors: DataFrame, first_centroid: np.ndarray, k: int
) -> np.ndarray:
    """Choose up to ``k`` initial centroids using k-means|| (Bahmani et al., 2012).

    Each round samples vectors with probability proportional to their squared distance from the nearest
    existing candidate. The candidates are then clustered, weighted by the number of vectors assigned to each.
    """
    candidates = first_centroid
    expected_samples = _OVERSAMPLING * k
    for round_index in range(_SEEDING_ROUNDS):
        cost = _compute_cell_stats(vectors, candidates)[1].sum()
        uniform_draw = xxhash64("digest", lit(round_index)) / 2.0**64 + 0.5
        sampled = (
            Cells(candidates, candidates)
            .assign(vectors)
            .filter(uniform_draw * cost < expected_samples * col("distance") ** 2)
        )
        new_candidates = (
            sampled.dropDuplicates(["digest"])
            .orderBy("digest")
            .limit(2 * expected_samples)
            .toArrow()
        )
        candidates = (
            np.vstack([candidates, as_matrix(new_candidates["embedding"])])
            if new_candidates.num_rows
            else candidates
        )
    weights = _compute_cell_stats(vectors, candidates)[0]
    return seed_centres(candidates[weights > 0], weights[weights > 0], k)


def fit_cells(
    collection: DataFrame, k: int = 16, tolerance: float = 0.002, max_passes: int = 200
) -> Cells:
    """Fit ``k`` cells to the whole collection, iterating until reassignment improves cost by less than ``tolerance``.

    Improvement is the relative decrease in the sum of squared distances. Sampling uses vector hashes, so
    the result does not depend on how the rows are partitioned. Fewer than ``k`` cells are returned only if
    there are fewer than ``k`` distinct vectors. Cache or materialise the collection first.
    """
    if not 0 < k <= MAX_CELLS:
        raise ValueError(f"the number of cells must be from 1 to {MAX_CELLS}, not {k}")
    vectors = collection.select("embedding", xxhash64("embedding").alias("digest"))
    first_row = vectors.orderBy("digest").limit(1).toArrow()
    if not first_row.num_rows:
        return Cells(np.empty((0, 0)), np.empty((0, 0)))
    anchors = _init_centroids(vectors, as_matrix(first_row["embedding"]), k)
    cells = None
    previous_cost = np.inf
    for _ in range(max_passes):
        if len(anchors) < k:
            anchors = np.vstack(
                [anchors, _find_farthest_vectors(vectors, anchors, k - len(anchors))]
            )
        sizes, costs, residual_sums = _compute_cell_stats(vectors, anchors)
        non_empty = sizes > 0
        if costs.sum() >= (1 - tolerance) * previous_cost and non_empty.sum() <= len(
            cells.anchors
        ):
            return cells
        shifts = residual_sums[non_empty] / sizes[non_empty, None]
        cells = Cells(anchors[non_empty], anchors[non_empty] + shifts)
        anchors = cells.centres
        previous_cost = costs.sum() - sizes[non_empty] @ (shifts**2).sum(axis=1)
    raise RuntimeError(f"the cells were still moving after {max_passes} passes")
