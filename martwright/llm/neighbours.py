"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

See Datar et al. (2004) and Lv et al. (2007). Each vector is hashed to one bucket per table. A query first
probes its home buckets. The k-th best score from those buckets bounds the distance to a true neighbour, and
the query then probes perturbed buckets in descending order of probability until the target recall is reached.
Clustered data therefore needs few probes, while unstructured data increases runtime rather than reducing
recall. Candidates from all tables are merged and reranked by exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    size,
)

from martwright.llm.batches import make_sliced_udf, unflatten_lists, sizes_to_offsets
from martwright.operators.blocks import block_nested_loop_join
from martwright.operators.ordering import top_k_per_group
from martwright.session import written_out
from martwright.vectors.kernels import as_matrix, best_pairs, normalise_rows

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MIN_HASHES = 4
_PROBE_OFFSETS = np.arange(-2, 3)


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erfc)(-z / math.sqrt(2)) / 2


def _normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(vectors)
    return normalise_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


@dataclass(frozen=True)
class PStableHashFamily:
    """LSH family of ``tables`` tables, each keyed by ``hashes`` Gaussian projections quantised to ``width``."""

    tables: int
    hashes: int
    width: float
    seed: int

    @classmethod
    def for_size(
        cls, num_buckets: float, tables: int, width: float, seed: int
    ) -> PStableHashFamily:
        """Create a family where unrelated unit vectors collide at a rate of at most ``1 / num_buckets`` per table."""
        ratio = width / math.sqrt(2)
        collision_prob = (
            math.erf(ratio / math.sqrt(2))
            + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
        )
        return cls(
            tables,
            max(
                math.ceil(math.log(max(num_buckets, 1), 1 / collision_prob)),
                _MIN_HASHES,
            ),
            width,
            seed,
        )

    def _family(self, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate the projections, their offsets and the coefficients that combine a table's slots into one key."""
        rng = np.random.default_rng([self.seed, dimension])
        shape = (self.tables, self.hashes)
        coeffs = rng.integers(-(2**63), 2**63, (self.tables, self.hashes + 1))
        return (
            rng.normal(size=(*shape, dimension)),
            rng.uniform(0, self.width, shape),
            coeffs,
        )

    def home_buckets(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket key in every table. Vectors of different dimensions do not share buckets."""
        keys = np.empty((len(vectors), self.tables), np.int64)
        lengths = vectors.value_lengths().to_numpy()
        for dimension in np.unique(lengths):
            projections, offsets, coeffs = self._family(dimension)
            projected = np.tensordot(
                _normalise_vectors(vectors.filter(lengths == dimension)),
                projections,
                (1, 2),
            )
            slots = np.floor((projected + offsets) / self.width).astype(np.int64)
            keys[lengths == dimension] = coeffs[:, -1] + (slots * coeffs[:, :-1]).sum(
                axis=2
            )
        return unflatten_lists(keys.ravel(), np.arange(len(vectors) + 1) * self.tables)

    def probe_sequence(
        self, query: np.ndarray, cosine: float, recall: float
    ) -> np.ndarray:
        """Return the buckets to probe to find a vector at similarity ``cosine`` with probability ``recall``.

        Such a vector's projection is normally distributed around ``cosine`` times the query's projection, which
        gives each slot's hit probability. Buckets are sorted by descending probability with the distribution
        centred on the query itself, so closer vectors are even more likely to be found.
        """
        projections, offsets, coeffs = self._family(len(query))
        projected = projections @ query
        slots = (
            np.floor((projected + offsets) / self.width).astype(np.int64)[..., None]
            + _PROBE_OFFSETS
        )
        edges = (
            np.append(slots, slots[..., -1:] + 1, axis=2) * self.width
            - offsets[..., None]
        )
        stddev = math.sqrt(max(1 - cosine**2, 1e-12))
        means = np.stack([projected, cosine * projected])[..., None]
        slot_priorities, slot_probs = np.diff(_normal_cdf((edges - means) / stddev))
        beam_width = 32
        while True:
            keys = coeffs[:, -1:]
            priority = np.ones((self.tables, 1))
            hit_prob = np.ones((self.tables, 1))
            for i in range(self.hashes):
                expanded = (
                    keys[:, :, None] + (slots[:, i] * coeffs[:, i, None])[:, None],
                    priority[:, :, None] * slot_priorities[:, None, i],
                    hit_prob[:, :, None] * slot_probs[:, None, i],
                )
                best = np.argsort(-expanded[1].reshape(self.tables, -1), kind="stable")[
                    :, :beam_width
                ]
                keys, priority, hit_prob = (
                    np.take_along_axis(x.reshape(self.tables, -1), best, 1)
                    for x in expanded
                )
            log_miss_deltas = np.diff(
                np.log(np.maximum(1 - hit_prob.cumsum(axis=1), 1e-12)), prepend=0
            )
            order = np.argsort(-priority, axis=None, kind="stable")
            num_probes = (
                np.searchsorted(
                    -log_miss_deltas.ravel()[order].cumsum(), -math.log1p(-recall)
                )
                + 1
            )
            # The merged probe order is only exact up to the point where a table exhausts its beam.
            pruned_bound = (
                priority[:, -1].max()
                if beam_width < len(_PROBE_OFFSETS) ** self.hashes
                else 0
            )
            num_exact = (priority > pruned_bound).sum()
            if num_probes <= num_exact or pruned_bound == 0:
                return keys.ravel()[order[: min(num_probes, num_exact)]]
            beam_width *= 4


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    values = col("vector")
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    renamed = vectors.select(
        col(id_col).cast("bigint").alias("vec_id"), col(vector_col).alias("vector")
    )
    return renamed.filter(
        isnotnull("vec_id") & is_finite & exists(values, lambda value: value != 0)
    )


def _search(probes: DataFrame, index: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Return each probe's top-``k`` candidates per block of its bucket, dropping scores below its ``least`` value."""

    def rerank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table(
                {
                    "query_id": np.int64([]),
                    "vec_id": np.int64([]),
                    "score": np.float64([]),
                }
            )
        candidates = candidates.sort_by("vec_id")
        rows, columns, scores = best_pairs(
            _normalise_vectors(queries["vector"]),
            _normalise_vectors(candidates["vector"]),
            k + 1,
        )
        query_ids = queries["query_id"].to_numpy()[rows]
        vec_ids = candidates["vec_id"].to_numpy()[columns]
        is_hit = (query_ids != vec_ids) & (scores >= queries["least"].to_numpy()[rows])
        return pa.table(
            {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
        ).filter(is_hit)

    return block_nested_loop_join(
        probes,
        index,
        "bucket",
        ("query_id", "vec_id"),
        rerank,
        _HITS_SCHEMA,
        block_rows,
    )


def _best(hits: DataFrame, k: int) -> DataFrame:
    deduplicated = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return written_out(
        top_k_per_group(
            deduplicated, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
    )


def _generate_extra_probes(
    queries: DataFrame, family: PStableHashFamily, recall: float
) -> DataFrame:
    def generate_probe_buckets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, cosines in batches:
            home_buckets = family.home_buckets(vectors).to_pylist()
            for i, cosine in enumerate(cosines.to_pylist()):
                probe_buckets = family.probe_sequence(
                    _normalise_vectors(vectors[i : i + 1])[0], max(cosine, 0), recall
                )
                extra_buckets = np.setdiff1d(
                    probe_buckets, home_buckets[i], assume_unique=True
                )
                yield unflatten_lists(
                    extra_buckets, sizes_to_offsets([len(extra_buckets)])
                )

    buckets = arrow_udf(generate_probe_buckets, "array<bigint>")("vector", "least")
    return queries.withColumn("bucket", explode(buckets))


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    tables: int = 6,
    bucket_rows: int = 1024,
    width: float = 3.0,
    seed: int = 0,
    block_rows: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding the query itself.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need an integer id and a numeric array;
    other columns are ignored. The score is the cosine similarity in double precision, with ties broken by the
    smaller id. Hash key length grows with the table size so that a bucket holds about ``bucket_rows`` vectors;
    larger buckets are still searched in full, block by block. Queries with fewer than ``k`` hits fall back to a
    brute-force search.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Only vectors of the same dimension are compared. Duplicate ids are deduplicated, keeping the best
    score. Empty input returns no rows.
    """
    if not 0 < recall < 1 or k < 1:
        raise ValueError("k must be positive and the recall between 0 and 1")
    # Identical vectors tie on score, so only the k + 1 smallest ids per vector can appear in a result.
    distinct_vectors = _filter_valid_vectors(vectors, id_col, vector_col).distinct()
    candidates = written_out(
        top_k_per_group(distinct_vectors, ["vector"], ["vec_id"], k + 1).drop("place")
    )
    family = PStableHashFamily.for_size(
        candidates.count() / bucket_rows, tables, width, seed
    )
    home_buckets = explode(
        make_sliced_udf(family.home_buckets, "array<bigint>")(col("vector"))
    )
    index = candidates.withColumn("bucket", home_buckets)

    valid_queries = _filter_valid_vectors(
        queries, id_col, vector_col
    ).withColumnRenamed("vec_id", "query_id")
    unbounded_queries = valid_queries.withColumn("least", lit(-math.inf))
    initial_hits = _best(
        _search(
            unbounded_queries.withColumn("bucket", home_buckets), index, k, block_rows
        ),
        k,
    )
    kth_scores = initial_hits.filter(col("rank") == k).select(
        "query_id", col("score").alias("least")
    )
    bounded_queries = valid_queries.join(kth_scores, "query_id", "left").fillna(
        {"least": -math.inf}
    )
    probes = written_out(_generate_extra_probes(bounded_queries, family, recall))
    hits = _best(
        initial_hits.drop("rank").union(_search(probes, index, k, block_rows)), k
    )

    fallback_queries = unbounded_queries.join(
        hits.filter(col("rank") == k), "query_id", "left_anti"
    )
    if not fallback_queries.isEmpty():
        brute_force_inputs = (
            df.withColumn("bucket", size("vector"))
            for df in (fallback_queries, candidates)
        )
        hits = _best(
            hits.drop("rank").union(_search(*brute_force_inputs, k, block_rows)), k
        )
    return hits.select("query_id", "rank", "vec_id", "score")
