"""Integer-quantised embeddings with exact inner products, so equal scores are true ties."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    concat,
    floor,
    forall,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
)

from martwright.functions.hashing import fingerprint
from martwright.llm.batches import unflatten_lists, flatten_lists, sizes_to_offsets
from martwright.llm.columns import bounded_sample
from martwright.operators.ordering import dedup_keep_first, top_k_per_group
from martwright.session import run_concurrently, written_out

SCALE = 256
LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
# Bounds are computed in floating point and widened by this relative tolerance so rounding never drops a row.
TOLERANCE = 1e-6
CHUNK_ROWS = 512

# Float multiplication is much faster than integer multiplication, and partial sums are exact up to these limits.
_EXACT_FLOATS = ((2**24, np.float32, np.int32), (2**53, np.float64, np.int64))


@dataclass(frozen=True)
class SearchTables:
    """Query and corpus tables for a search, excluding duplicates that cannot affect the result.

    ``entries`` has ``vec_id`` and ``vector`` columns. ``askers`` has one row per distinct query, and ``members``
    maps each ``query_id`` to its ``asker`` fingerprint. All vectors have ``dimension`` components.
    """

    entries: DataFrame
    askers: DataFrame
    members: DataFrame
    dimension: int
    n_entries: int
    n_queries: int


def quantise(vector: Column | str, scale: float = SCALE) -> Column:
    """Apply ``floor(scale * x)`` elementwise; return null if the vector is null or has a null or non-finite value."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return when(
        is_finite, transform(vector, lambda value: floor(value.cast("double") * scale))
    )


def prepare_search_tables(
    queries: DataFrame, vectors: DataFrame, dedup_cols: Sequence[str], max_copies: int
) -> SearchTables:
    """Deduplicate and materialise two tables of ``vec_id`` and ``dedup_cols``, which must include ``vector``.

    Rows containing nulls are dropped, and the smallest row is kept for each duplicate id. Among entries with
    equal ``dedup_cols``, only the ``max_copies`` smallest ids are kept, since ties always resolve to them.
    Shorter vectors are zero-padded.
    """
    query_df, corpus_df = (
        dedup_keep_first(df.dropna(), ["vec_id"], dedup_cols)
        for df in (queries, vectors)
    )
    query_df = query_df.withColumn("asker", fingerprint(struct(*dedup_cols)))
    corpus_df = top_k_per_group(corpus_df, dedup_cols, ["vec_id"], max_copies).drop(
        "place"
    )

    def materialise(df: DataFrame) -> tuple[DataFrame, int, int]:
        df = written_out(df)
        return (
            df,
            *df.agg(F.count("*"), greatest(F.max(size("vector")), lit(1))).first(),
        )

    results = run_concurrently(
        vectors.sparkSession,
        [partial(materialise, query_df), partial(materialise, corpus_df)],
    )
    tables, (n_queries, n_entries), dimensions = zip(*results)
    padded = concat(
        "vector", array_repeat(lit(0).cast("bigint"), max(dimensions) - size("vector"))
    )
    query_df, entries = (table.withColumn("vector", padded) for table in tables)
    distinct_queries = query_df.drop("vec_id").distinct()
    query_mapping = query_df.selectExpr("vec_id AS query_id", "asker")
    return SearchTables(
        entries, distinct_queries, query_mapping, max(dimensions), n_entries, n_queries
    )


def to_integer_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    return flatten_lists(vectors)[0].reshape(len(vectors), -1)


def sample_vectors(df: DataFrame, max_rows: int) -> np.ndarray:
    """Sample up to ``max_rows`` distinct vectors from a non-empty DataFrame. Order depends only on their values."""
    return to_integer_matrix(
        bounded_sample(df.select("vector"), max_rows).toArrow()["vector"]
    ).astype(np.float64)


def make_chunked_udf(
    function: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``function`` on up to ``CHUNK_ROWS`` rows at a time to bound matrix sizes."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                yield function(batch[start : start + CHUNK_ROWS])

    apply.__name__ = function.__name__
    return arrow_udf(apply, data_type)


def group_values_by_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    """Group values by row index, returning one list for each of ``n_rows`` rows."""
    order = np.argsort(rows, kind="stable")
    return unflatten_lists(
        values[order].astype(np.int32),
        sizes_to_offsets(np.bincount(rows, minlength=n_rows)),
    )


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    values = vectors.astype(np.float64, copy=False)
    return np.sqrt(np.einsum("ij,ij->i", values, values))


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of left and right rows, using 32 bits when the norms allow it."""
    score_bound = (
        row_norms(left).max(initial=0)
        * row_norms(right).max(initial=0)
        * (1 + TOLERANCE)
    )
    if score_bound >= HIGHEST:
        raise OverflowError(
            "these vectors are too long for 64-bit scores; use a smaller scale"
        )
    for exact_limit, float_dtype, int_dtype in _EXACT_FLOATS:
        if score_bound < exact_limit:
            return (left.astype(float_dtype) @ right.astype(float_dtype).T).astype(
                int_dtype
            )
    return left @ right.T


def cast_bounds(bounds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Clip and cast bounds to the dtype of ``scores`` so comparisons do not upcast the whole score matrix."""
    limits = np.iinfo(scores.dtype)
    return bounds.clip(limits.min, limits.max).astype(scores.dtype)


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, several times faster on a sparse matrix."""
    return np.divmod(np.flatnonzero(mask), max(mask.shape[1], 1))


def top_k_indices(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores within ``mask``; ties go to the lower column."""
    if np.count_nonzero(mask) > 8 * k * len(mask):
        masked_scores = np.where(mask, scores, np.iinfo(scores.dtype).min)
        mask = mask & (
            masked_scores >= np.partition(masked_scores, -k, axis=1)[:, [-k]]
        )
    rows, columns = nonzero_indices(mask)
    order = np.lexsort((-scores[rows, columns], rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k]


def select_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct points by farthest-first traversal (Gonzalez, 1985)."""
    selected = [0]
    min_distances = row_norms(points - points[0])
    while len(selected) < count and min_distances.max() > 0:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, row_norms(points - points[selected[-1]])
        )
    return points[selected]
