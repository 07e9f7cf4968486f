"""Tree index search using product quantisation (PQ) with exact reranking.

Probed leaves are read as PQ codes, about a tenth of the size of the full vectors. Each estimated score has a margin
for quantisation error. A vector is shortlisted if its upper bound exceeds the k-th highest lower bound, so the
shortlist has no fixed length: it grows with the number of scores near the cutoff. Only shortlisted vectors are then
read at full precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    lit,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.operators.columns import to_struct_type, union_by_name
from martwright.operators.joins import IdSet, join_per_key
from martwright.session import written_out
from martwright.vectors.index import (
    PROBES,
    VectorIndex,
    find_initial_leaves,
    find_additional_leaves,
    resolve_hit_ids,
    materialise_queries,
    with_score_threshold,
)
from martwright.vectors.kernels import as_matrix
from martwright.vectors.quantiser import LEAF_CODES_SCHEMA, Quantiser
from martwright.vectors.search import MatchConfig, match_by_group, rank_hits

# The margin on either side of an estimated score, in standard deviations of its quantisation error.
MARGIN = 1.25

_CANDIDATE_SCHEMA = "group bigint, entry string, score double, reach double"


@dataclass(frozen=True, kw_only=True)
class QuantizedIndex(VectorIndex):
    """A tree index with an additional ``codes`` table holding one row per leaf, encoded by ``quantiser``.

    ``pick`` looks up rows of ``entries`` by ``group`` and ``entry``, and may return extra rows.
    """

    codes: DataFrame
    quantiser: Quantiser
    pick: Callable[[DataFrame], DataFrame]


def encode_leaves(entries: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Encode each leaf (``group``) as one row with its sorted ``entries`` and their codes. Leaf size is bounded."""
    schema = to_struct_type(f"group bigint, entries array<string>, {LEAF_CODES_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def encode_leaf(group: int, leaf_entries: pa.StructArray) -> dict:
        codes = quantiser.encode(as_matrix(leaf_entries.field("embedding")))
        return {
            "group": group,
            "entries": leaf_entries.field("entry").to_pylist(),
            **codes,
        }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [
                encode_leaf(group.as_py(), leaf_entries.values)
                for group, leaf_entries in zip(*batch.columns)
            ]
            yield pa.RecordBatch.from_pylist(leaves, arrow_schema)

    sorted_entries = sort_array(collect_list(struct("entry", "embedding")))
    return (
        entries.groupBy("group")
        .agg(sorted_entries.alias("members"))
        .mapInArrow(encode_batches, schema)
    )


def _find_leaf_candidates(
    index: QuantizedIndex,
    leaves: DataFrame,
    queries: DataFrame,
    query_id: str,
    how: MatchConfig,
) -> DataFrame:
    """Return entries that could rank in a probed leaf's top ``k`` and meet the query's score threshold (``least``).

    ``score`` and ``reach`` are the lower and upper bounds of each estimated score.
    """
    quantiser, k = index.quantiser, how.k
    schema = StructType([queries.schema[query_id], *to_struct_type(_CANDIDATE_SCHEMA)])
    empty_table = to_arrow_schema(schema).empty_table()

    def search_leaf(leaf_queries: pa.Table, leaf: dict) -> pa.Table:
        estimates, stddevs = quantiser.estimate(as_matrix(leaf_queries["query"]), leaf)
        lower_bounds = estimates - MARGIN * stddevs
        upper_bounds = estimates + MARGIN * stddevs
        top_k = np.argsort(-lower_bounds, kind="stable")[:, :k]
        is_candidate = upper_bounds > np.take_along_axis(
            lower_bounds, top_k[:, -1:], axis=1
        )
        np.put_along_axis(is_candidate, top_k, True, axis=1)
        rows, hits = np.nonzero(
            is_candidate & (upper_bounds >= leaf_queries["least"].to_numpy()[:, None])
        )
        key_columns = [
            *leaf_queries.select([query_id, "group"]).take(rows).columns,
            pa.array(leaf["entries"]).take(hits),
        ]
        return pa.table(
            [*key_columns, lower_bounds[rows, hits], upper_bounds[rows, hits]],
            schema=empty_table.schema,
        )

    def search_block(query_block: pa.Table, leaf_block: pa.Table) -> pa.Table:
        groups = query_block["group"].to_numpy()
        probed_leaves = leaf_block.filter(
            np.isin(leaf_block["group"].to_numpy(), groups)
        ).to_pylist()
        results = [
            search_leaf(query_block.filter(groups == leaf["group"]), leaf)
            for leaf in probed_leaves
        ]
        return pa.concat_tables([empty_table, *results]).combine_chunks()

    codes = index.offered_to(leaves, "codes")
    return match_by_group(
        leaves.join(queries, query_id),
        codes,
        search_block,
        schema,
        replace(how, tie_break="group"),
    )


def shortlist_candidates(
    index: QuantizedIndex,
    queries: DataFrame,
    query_id: str,
    probes: int = PROBES,
    how: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Select each query's reranking candidates by PQ score bounds, returning the ``entry`` and its leaf (``group``)."""
    query_vectors = queries.select(query_id, "query")
    entry_config = replace(how, tie_break="entry")
    initial_leaves = find_initial_leaves(index, query_vectors, query_id, probes, how)
    initial_candidates = written_out(
        _find_leaf_candidates(
            index,
            initial_leaves,
            query_vectors.withColumn("least", lit(-np.inf)),
            query_id,
            how,
        )
    )
    thresholded_queries = with_score_threshold(
        query_vectors,
        rank_hits(initial_candidates, query_id, entry_config),
        query_id,
        how.k,
    )
    additional_leaves = find_additional_leaves(
        index, thresholded_queries, initial_leaves, query_id, how
    )
    candidates = initial_candidates.union(
        written_out(
            _find_leaf_candidates(
                index, additional_leaves, thresholded_queries, query_id, how
            )
        )
    )
    top_hits = rank_hits(candidates, query_id, entry_config)
    above_threshold = with_score_threshold(candidates, top_hits, query_id, how.k).where(
        "reach > least"
    )
    return written_out(
        union_by_name([top_hits, above_threshold])
        .select(query_id, "group", "entry")
        .distinct()
    )


def search_codes(
    index: QuantizedIndex,
    queries: DataFrame,
    query_id: str,
    probes: int = PROBES,
    how: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` ids with exact scores, or fewer only if the collection is smaller.

    This is efficient when the combined shortlists cover a small fraction of the collection. Jobs that read most
    vectors anyway, such as ``find_related_entries``, should use the full-precision leaves of the same index.
    """
    query_vectors = materialise_queries(queries, query_id)
    shortlist = shortlist_candidates(index, query_vectors, query_id, probes, how)
    candidate_ids = IdSet.of(shortlist, "entry")
    vectors = candidate_ids.rows_in(index.pick(shortlist)).drop("group")
    pairs = join_per_key(shortlist, vectors, ["entry"]).join(query_vectors, query_id)
    products = zip_with("query", "embedding", lambda x, y: x.cast("double") * y)
    scored = pairs.select(
        query_id,
        "entry",
        aggregate(products, lit(0.0), lambda acc, x: acc + x).alias("score"),
    )
    return resolve_hit_ids(scored, candidate_ids.rows_in(index.copies), query_id, how)
