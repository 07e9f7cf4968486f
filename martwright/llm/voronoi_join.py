"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Unit-length pivots partition queries and vectors into Voronoi cells by angular distance.

1. Each vector cell is summarised by the few members that score highest against its pivot.
2. Each query cell is summarised by its radius and its floor: a lower bound, derived from the vector summaries,
   on the k-th highest score of every query in the cell.
3. Neighbouring query cells are combined into groups of about one task's size. A vector is replicated only to the
   groups where, given its norm and minimum distance to a cell, it could reach that cell's floor.
4. Each group is searched locally. No cell is scored against more than twice its number of candidate vectors.

Only the pivots and summaries, which are bounded in size, are collected to the driver. On clustered data few
vectors are replicated or scored; on unclustered data the join is slower but still exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    posexplode,
    sort_array,
    struct,
)

from martwright.llm.columns import with_struct_fields
from martwright.llm.integer_vectors import (
    LOWEST,
    CHUNK_ROWS,
    SCALE,
    TOLERANCE,
    SearchTables,
    cast_bounds,
    to_integer_matrix,
    group_values_by_row,
    top_k_indices,
    make_chunked_udf,
    select_farthest_points,
    inner_products,
    row_norms,
    quantise,
    sample_vectors,
    prepare_search_tables,
)
from martwright.operators.blocks import block_nested_loop_join
from martwright.operators.columns import empty_table
from martwright.operators.joins import join_per_key
from martwright.operators.ordering import top_k_per_group
from martwright.session import written_out
from martwright.vectors.kernels import normalise_rows

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
MAX_PIVOTS = 4096
MAX_SUMMARY_ROWS = 32_768
SAMPLE_PER_PIVOT = 8

_REFINEMENT_ITERATIONS = 3
_CELL_ASSIGNMENT_SCHEMA = (
    "struct<cell: int, angle: double, least: bigint, floor: double>"
)


@dataclass(frozen=True)
class QueryCells:
    """The pivots, plus the id, radius, floor (per unit of query norm) and group of each non-empty query cell.

    Zero-vector queries go in a separate cell with id -1, whose distance to every vector is treated as zero.
    """

    pivots: np.ndarray
    cells: np.ndarray
    radii: np.ndarray
    floors: np.ndarray
    groups: np.ndarray

    def needs(
        self, vectors: np.ndarray, cell_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a vector-by-cell mask of whether the vector could reach the cell's floor for any of its queries.

        A vector's distance to a query is at least its distance beyond the query cell's radius, and at least its
        distance to the boundary between their two cells.
        """
        cells = self.cells[cell_indices]
        cosines = _cosine_similarities(vectors, self.pivots)
        radius_bound = np.arccos(cosines[:, cells]) - self.radii[cell_indices]
        chords = np.sqrt(
            np.maximum(
                2 - 2 * self.pivots[cosines.argmax(axis=1)] @ self.pivots[cells].T,
                TOLERANCE,
            )
        )
        hyperplane_bound = np.arcsin(
            np.minimum(
                (cosines.max(axis=1, keepdims=True) - cosines[:, cells]) / chords, 1
            )
        )
        distances = np.where(cells < 0, 0, np.maximum(radius_bound, hyperplane_bound))
        return (
            row_norms(vectors)[:, None] * (np.cos(distances) + TOLERANCE)
            >= self.floors[cell_indices]
        )

    def needing_groups(self, vectors: pa.Array) -> pa.Array:
        """Return the groups that each vector must be replicated to."""
        group_mask = np.zeros((len(vectors), self.groups.max() + 1), bool)
        rows, cells = np.nonzero(self.needs(to_integer_matrix(vectors)))
        group_mask[rows, self.groups[cells]] = True
        return group_values_by_row(*np.nonzero(group_mask), len(vectors))


def _cosine_similarities(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.clip(normalise_rows(vectors.astype(np.float64)) @ pivots.T, -1, 1)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Choose up to ``count`` unit vectors by farthest-point sampling, then refine them with spherical k-means."""
    directions = normalise_rows(sample[sample.any(axis=1)])
    if not len(directions):
        return np.eye(1, sample.shape[1])
    pivots = select_farthest_points(directions, count)
    for _ in range(_REFINEMENT_ITERATIONS):
        sums = np.zeros_like(pivots)
        for chunk in np.array_split(
            directions, math.ceil(len(directions) / CHUNK_ROWS)
        ):
            np.add.at(sums, (chunk @ pivots.T).argmax(axis=1), chunk)
        pivots = np.where(
            row_norms(sums)[:, None] > TOLERANCE, normalise_rows(sums), pivots
        )
    return pivots


def _top_k_vectors_per_cell(
    entries: DataFrame, pivots: np.ndarray, k: int
) -> np.ndarray:
    """Collect the ``k`` vectors in each cell that score highest against its pivot."""

    def assign_cell(column: pa.Array) -> pa.Array:
        scores = to_integer_matrix(column) @ pivots.T
        return pa.StructArray.from_arrays(
            [scores.argmax(axis=1), scores.max(axis=1)], ["cell", "score"]
        )

    assigned = with_struct_fields(
        entries,
        make_chunked_udf(assign_cell, "struct<cell: bigint, score: double>")("vector"),
    )
    top_vectors = top_k_per_group(assigned, ["cell"], [desc("score"), "vec_id"], k)
    return to_integer_matrix(top_vectors.select("vector").toArrow()["vector"])


def _assign_queries_to_cells(
    queries: DataFrame, pivots: np.ndarray, summaries: np.ndarray, k: int
) -> DataFrame:
    """Add each query's ``cell``, ``angle`` to the pivot, and a lower bound on its k-th highest score (``least``)."""

    def assign_cell(column: pa.Array) -> pa.Array:
        vectors = to_integer_matrix(column)
        cosines = _cosine_similarities(vectors, pivots)
        norms = row_norms(vectors)
        top_scores = np.full((len(vectors), k), LOWEST)
        for chunk in np.array_split(summaries, math.ceil(len(summaries) / MAX_PIVOTS)):
            top_scores = np.partition(
                np.hstack([top_scores, inner_products(vectors, chunk)]), -k, axis=1
            )[:, -k:]
        cells = np.where(norms > 0, cosines.argmax(axis=1), -1).astype(np.int32)
        min_scores = top_scores.min(axis=1)
        fields = [
            cells,
            np.arccos(cosines.max(axis=1)),
            min_scores,
            min_scores / np.maximum(norms, 1),
        ]
        return pa.StructArray.from_arrays(fields, ["cell", "angle", "least", "floor"])

    return written_out(
        with_struct_fields(
            queries, make_chunked_udf(assign_cell, _CELL_ASSIGNMENT_SCHEMA)("vector")
        )
    )


def _group_cells(
    centres: np.ndarray, sizes: np.ndarray, max_queries: int
) -> np.ndarray:
    """Bisect the cells along their widest extent until each group has one cell or at most ``max_queries`` queries."""
    groups = np.zeros(len(sizes), np.int32)
    stack = [np.arange(len(sizes))]
    n_groups = 0
    while stack:
        cells = stack.pop()
        if len(cells) == 1 or sizes[cells].sum() <= max_queries:
            groups[cells], n_groups = n_groups, n_groups + 1
            continue
        endpoints = select_farthest_points(centres[cells], 2)
        cells = cells[
            np.argsort(centres[cells] @ (endpoints[-1] - endpoints[0]), kind="stable")
        ]
        split_index = np.searchsorted(sizes[cells].cumsum(), sizes[cells].sum() / 2)
        stack += np.split(cells, [np.clip(split_index, 1, len(cells) - 1)])
    return groups


def _summarise_queries(
    assigned: DataFrame, pivots: np.ndarray, queries_per_group: int
) -> QueryCells:
    summary = (
        assigned.groupBy("cell")
        .agg(F.count("*"), F.max("angle"), F.min("floor"))
        .toArrow()
        .sort_by("cell")
    )
    cells, sizes, radii, floors = (column.to_numpy() for column in summary.columns)
    return QueryCells(
        pivots,
        cells,
        radii,
        floors,
        _group_cells(pivots[cells], sizes, queries_per_group),
    )


def partition(
    tables: SearchTables, k: int, n_pivots: int, queries_per_group: int
) -> tuple[QueryCells, DataFrame, DataFrame]:
    """Return the query cells, the distinct queries with their ``group``, and the candidate vectors per ``group``."""
    pivots = choose_pivots(
        sample_vectors(tables.askers, SAMPLE_PER_PIVOT * n_pivots), n_pivots
    )
    assigned = _assign_queries_to_cells(
        tables.askers, pivots, _top_k_vectors_per_cell(tables.entries, pivots, k), k
    )
    bounds = _summarise_queries(assigned, pivots, queries_per_group)
    cell_groups = assigned.sparkSession.createDataFrame(
        pa.table({"cell": bounds.cells, "group": bounds.groups})
    )
    grouped_queries = assigned.drop("angle", "floor").join(
        broadcast(cell_groups), "cell"
    )
    candidates = written_out(
        tables.entries.withColumn(
            "group", make_chunked_udf(bounds.needing_groups, "array<int>")("vector")
        )
    )
    return bounds, grouped_queries, candidates.withColumn("group", explode("group"))


def _batch_cells_for_scoring(candidate_mask: np.ndarray) -> list[np.ndarray]:
    """Batch cells that need over half of a block's vectors into one matrix product; other cells get one each."""
    density = candidate_mask.mean(axis=0)
    dense = np.flatnonzero(density > 0.5)
    sparse = np.flatnonzero((density > 0) & (density <= 0.5))
    return [cells for cells in (dense, *sparse[:, None]) if len(cells)]


def _compute_block_top_k(
    bounds: QueryCells, queries: pa.Table, entries: pa.Table, k: int
) -> pa.Table:
    """Return each query's top ``k`` entries in one pair of blocks, excluding scores below its ``least`` bound."""
    hits = [np.empty((3, 0), np.int64)]
    entries = entries.sort_by("vec_id")
    if len(queries) and len(entries):
        query_vectors = to_integer_matrix(queries["vector"])
        vectors = to_integer_matrix(entries["vector"])
        cells, inverse = np.unique(queries["cell"].to_numpy(), return_inverse=True)
        min_scores = queries["least"].to_numpy()
        cell_indices = np.searchsorted(bounds.cells, cells)
        starts = range(0, len(vectors), CHUNK_ROWS)
        mask = np.vstack(
            [
                bounds.needs(vectors[start : start + CHUNK_ROWS], cell_indices)
                for start in starts
            ]
        )
        for batch in _batch_cells_for_scoring(mask):
            query_rows = np.flatnonzero(np.isin(inverse, batch))
            candidates = np.flatnonzero(mask[:, batch].any(axis=1))
            for chunk in np.array_split(
                query_rows, math.ceil(len(query_rows) / CHUNK_ROWS)
            ):
                scores = inner_products(query_vectors[chunk], vectors[candidates])
                rows, columns = top_k_indices(
                    scores, scores >= cast_bounds(min_scores[chunk, None], scores), k
                )
                hits.append(
                    np.stack([chunk[rows], candidates[columns], scores[rows, columns]])
                )
    rows, columns, scores = np.hstack(hits)
    return pa.table(
        {
            "asker": queries["asker"].take(rows),
            "vec_id": entries["vec_id"].take(columns),
            "score": scores,
        }
    )


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: float = SCALE,
    pivots: int | None = None,
    block_rows: int = 4096,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer id and a numeric array; other columns are ignored. Components are quantised to
    ``floor(scale * x)``, self-matches are excluded, and ties go to the smaller id. ``pivots`` is the number of
    pivots, by default twice the square root of the query count. They are fitted on ``SAMPLE_PER_PIVOT`` queries
    each and affect only performance. Duplicate vectors are searched once, and groups of any size are searched
    in full, in tasks of about ``block_rows`` rows per side.

    Rows are dropped if the id is null, or if the vector is null or contains a null or non-finite value. Missing
    components count as zeros, so an empty vector always scores 0. Duplicate ids are deduplicated, keeping the
    smallest vector. An empty input returns no rows. The job fails if scores could overflow 64 bits.
    """
    if not 0 < k < MAX_SUMMARY_ROWS:
        raise ValueError(f"k must lie between 1 and {MAX_SUMMARY_ROWS - 1}, not {k}")
    columns = [
        col(vec_id).cast("bigint").alias("vec_id"),
        quantise(vector, scale).alias("vector"),
    ]
    # Fetch one extra match, since a query may match itself.
    search_k = k + 1
    tables = prepare_search_tables(
        queries.select(columns), vectors.select(columns), ["vector"], search_k
    )
    if not tables.n_queries or not tables.n_entries:
        return empty_table(vectors.sparkSession, RESULT_SCHEMA)
    n_pivots = min(
        pivots or math.ceil(2 * math.sqrt(tables.n_queries)),
        MAX_PIVOTS,
        MAX_SUMMARY_ROWS // search_k,
    )
    bounds, grouped_queries, candidates = partition(
        tables, search_k, n_pivots, block_rows
    )

    def search_block(query_block: pa.Table, entry_block: pa.Table) -> pa.Table:
        return _compute_block_top_k(bounds, query_block, entry_block, search_k)

    schema = "asker string, vec_id bigint, score bigint"
    hits = block_nested_loop_join(
        grouped_queries,
        candidates,
        "group",
        ("asker", "vec_id"),
        search_block,
        schema,
        block_rows,
    )
    top_hits = top_k_per_group(hits, ["asker"], [desc("score"), "vec_id"], search_k)
    hit_lists = top_hits.groupBy("asker").agg(
        sort_array(collect_list(struct("place", "vec_id", "score"))).alias("hits")
    )
    neighbours = F.slice(
        F.filter("hits", lambda hit: hit.vec_id != col("query_id")), 1, k
    )
    results = join_per_key(tables.members, hit_lists, ["asker"]).select(
        "query_id", posexplode(neighbours).alias("at", "hit")
    )
    return results.select(
        "query_id", (col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )
