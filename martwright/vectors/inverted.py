"""Exact dot product search over sparse vectors, such as hashed words, using an inverted index.

The index has one posting for each non-zero value. A search reads only the postings for its queries' non-zero
slots and accumulates scores term-at-a-time (Turtle and Flood, 1995), so entries that share no slot with a
query are never scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, col, lit, posexplode
from pyspark.sql.types import DoubleType, StructField, StructType

from martwright.operators.blocks import block_nested_loop_join
from martwright.session import written_out
from martwright.vectors.search import MatchConfig, rank_hits

BLOCK_POSTINGS = 500_000

# Every vector also has a zero-weight posting in this sentinel slot, to pad results for queries with too few matches.
_ALL_ENTRIES_SLOT = -1


def build_postings(
    vectors: DataFrame, id_column: str = "vector_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the vector id, ``slot`` and ``weight`` of every non-zero value, plus one sentinel posting per vector."""
    exploded = vectors.select(
        id_column, posexplode(array_prepend(vector_column, 0)).alias("at", "weight")
    )
    return exploded.filter("at = 0 OR weight <> 0").select(
        id_column, (col("at") + _ALL_ENTRIES_SLOT).alias("slot"), "weight"
    )


def _factorise_ids(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct ids, and each row's index into them."""
    distinct = ids.unique().sort()
    return distinct, pc.index_in(ids, distinct).to_numpy()


def _score_block_pair(
    query_postings: pa.Table, postings: pa.Table, query_id: str, k: int
) -> pa.Table:
    """Return each query's top ``k`` entries within one pair of blocks."""
    query_postings, postings = query_postings.sort_by(
        [(query_id, "ascending"), ("slot", "ascending")]
    ), postings.sort_by("slot")
    (query_ids, query_codes), (entry_ids, entry_codes) = _factorise_ids(
        query_postings[query_id]
    ), _factorise_ids(postings["vector_id"])
    slots = postings["slot"].to_numpy()
    query_weights = query_postings["weight"].to_numpy()
    entry_weights = postings["weight"].to_numpy()
    starts, ends = (
        np.searchsorted(slots, query_postings["slot"].to_numpy(), side)
        for side in ("left", "right")
    )
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_code, query_rows in enumerate(
        np.split(
            np.arange(len(query_postings)), np.flatnonzero(np.diff(query_codes)) + 1
        )
    ):
        sizes = ends[query_rows] - starts[query_rows]
        posting_rows = np.arange(sizes.sum()) + np.repeat(
            ends[query_rows] - sizes.cumsum(), sizes
        )
        matched_entries, inverse = np.unique(
            entry_codes[posting_rows], return_inverse=True
        )
        scores = (
            np.bincount(
                inverse,
                entry_weights[posting_rows].astype(np.float64)
                * np.repeat(query_weights[query_rows], sizes),
            )
            + 0.0
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_code), matched_entries[top_k], scores[top_k])
        )
    rows, hits, scores = (np.concatenate(part) for part in zip(*results))
    return pa.table(
        {
            query_id: query_ids.take(rows),
            "vector_id": entry_ids.take(hits),
            "score": scores,
        }
    )


def _blockwise_top_k(
    postings: DataFrame,
    query_postings: DataFrame,
    query_id: str,
    k: int,
    block_postings: int,
) -> DataFrame:
    """Return each query's top ``k`` entries using a block nested loop join.

    Blocks are partitioned by id rather than slot, so a vector's postings stay together and common slots cause no skew.
    """
    slots = [slot for (slot,) in query_postings.select("slot").distinct().collect()]
    sides = (
        side.withColumn("group", lit(0))
        for side in (query_postings, postings.filter(col("slot").isin(slots)))
    )
    schema = StructType(
        [
            query_postings.schema[query_id],
            postings.schema["vector_id"],
            StructField("score", DoubleType()),
        ]
    )

    def score_blocks(query_block: pa.Table, postings_block: pa.Table) -> pa.Table:
        return _score_block_pair(query_block, postings_block, query_id, k)

    hits = block_nested_loop_join(
        *sides, "group", (query_id, "vector_id"), score_blocks, schema, block_postings
    )
    return rank_hits(hits, query_id, MatchConfig(k)).select(
        query_id, "hit_rank", "vector_id", "score"
    )


def search_postings(
    postings: DataFrame,
    queries: DataFrame,
    query_id: str,
    k: int = 5,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return each query's ``k`` highest dot products over all entries; ties go to the smaller id.

    A query with fewer than ``k`` positive scores is rerun with the sentinel slot, so non-matching entries score 0.
    """
    query_postings = written_out(build_postings(queries, query_id, "query"))
    hits = written_out(
        _blockwise_top_k(
            postings,
            query_postings.filter(col("slot") != _ALL_ENTRIES_SLOT),
            query_id,
            k,
            block_postings,
        )
    )
    complete_queries = hits.filter((col("hit_rank") == k) & (col("score") > 0))
    fallback_postings = query_postings.join(complete_queries, query_id, "left_anti")
    if fallback_postings.isEmpty():
        return hits
    return hits.join(complete_queries, query_id, "left_semi").union(
        _blockwise_top_k(postings, fallback_postings, query_id, k, block_postings)
    )
