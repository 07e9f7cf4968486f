"""Searching a tree index for all of its own vectors at once.

Sending a vector to each leaf that it visits would shuffle the collection hundreds of times. So the trees are cut at
their stems, the highest branches of bounded size, and sibling stems are packed into bundles that fit a task. Every
vector first searches its own bundle where it lies. It then travels once to each other bundle in which some stem
could plausibly beat what it has found, with the list of those stems.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, inline, lit, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.functions.numbers import null_to_zero
from martwright.operators.blocks import block_nested_loop_join
from martwright.operators.columns import to_struct_type, union_by_name
from martwright.operators.joins import broadcast_if_small
from martwright.operators.ordering import preceding_rows_window
from martwright.session import written_out
from martwright.vectors.kernels import (
    as_matrix,
    best_pairs,
    flatten_lists,
    normalise_rows,
)
from martwright.vectors.search import MatchConfig, match_by_group

_QUERY_BATCH_SIZE = 2_048

_HIT_SCHEMA = "entry string, score double"
_ROUTING_SCHEMA = "asker string, group bigint, is_stem boolean, stems array<bigint>"

# Parallel arrays of query row indices, entry row indices and scores.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _as_native_dtype_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix like ``as_matrix``, but preserve their stored dtype."""
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _QUERY_BATCH_SIZE + 1)


def _top_k_pairs(results: list[ScoredPairs], k: int) -> ScoredPairs:
    """Return the top ``k`` pairs per query by descending score, breaking ties by lowest entry index."""
    empty_pairs = np.empty(0, int), np.empty(0, int), np.empty(0)
    rows, hits, scores = (
        np.concatenate(arrays) for arrays in zip(empty_pairs, *results)
    )
    order = np.lexsort((hits, -scores, rows))
    top_k = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[top_k], hits[top_k], scores[top_k]


def _search_subtrees(
    queries: np.ndarray,
    vectors: np.ndarray,
    subtree_ids: np.ndarray,
    probe_pairs: tuple,
    min_scores: np.ndarray,
    k: int,
) -> ScoredPairs:
    """Return the top ``k`` pairs per query, pruned by ``min_scores``. ``probe_pairs`` holds query rows and subtree ids."""
    (query_rows, probed_subtrees), results = probe_pairs, []
    for subtree in np.intersect1d(probed_subtrees, subtree_ids):
        candidate_rows = np.flatnonzero(subtree_ids == subtree)
        candidates = vectors[candidate_rows].astype(np.float64)
        for batch in _split_into_batches(query_rows[probed_subtrees == subtree]):
            rows, hits, scores = best_pairs(
                queries[batch].astype(np.float64),
                candidates,
                k,
                least=min_scores[batch],
            )
            results.append((batch[rows], candidate_rows[hits], scores))
    return _top_k_pairs(results, k)


def _search_within_bundle(entries: pa.Table, k: int, probes: int) -> pa.Table:
    """Return each entry's top ``hits`` in its own bundle and its score threshold (``least``) for further search."""
    entries = entries.sort_by("entry")
    vectors = _as_native_dtype_matrix(entries["embedding"])
    num_rows = entries.num_rows
    _, first_rows, subtree_ids = np.unique(
        entries["stem"].to_numpy(), return_index=True, return_inverse=True
    )
    centroids = np.stack(
        [
            vectors[subtree_ids == subtree].mean(axis=0, dtype=np.float64)
            for subtree in range(len(first_rows))
        ]
    )
    margins = entries["leeway"].to_numpy()[first_rows]
    is_nearest = np.zeros((num_rows, len(first_rows)), bool)
    upper_bounds = np.empty(is_nearest.shape)
    for batch in _split_into_batches(np.arange(num_rows)):
        queries = vectors[batch].astype(np.float64)
        is_nearest[
            batch[:, None],
            np.argsort(queries @ -normalise_rows(centroids).T, kind="stable")[
                :, :probes
            ],
        ] = True
        upper_bounds[batch] = (
            queries @ centroids.T
            + np.linalg.norm(queries, axis=1, keepdims=True) * margins
        )
    top_pairs = _top_k_pairs([], k)
    min_scores = np.full(num_rows, -np.inf)
    for subtree_mask in (is_nearest, ~is_nearest):
        probe_pairs = np.nonzero(subtree_mask & (upper_bounds >= min_scores[:, None]))
        rows, hits, scores = top_pairs = _top_k_pairs(
            [
                top_pairs,
                _search_subtrees(
                    vectors, vectors, subtree_ids, probe_pairs, min_scores, k
                ),
            ],
            k,
        )
        offsets = np.searchsorted(rows, np.arange(num_rows + 1))
        rows_with_k_hits = np.flatnonzero(np.diff(offsets) == k)
        min_scores[rows_with_k_hits] = scores[offsets[rows_with_k_hits] + k - 1]
    pairs = pa.StructArray.from_arrays(
        [entries["entry"].take(hits).combine_chunks(), scores], ["entry", "score"]
    )
    query_table = entries.select(["entry", "embedding", "bundle"]).rename_columns(
        ["asker", "query", "home"]
    )
    hit_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), pairs)
    return query_table.append_column("least", pa.array(min_scores)).append_column(
        "hits", hit_lists
    )


def _route_queries(queries: pa.Table, nodes: pa.Table, schema: pa.Schema) -> pa.Table:
    """Route queries down from their ``group``: one row per query and target bundle or inner node, with candidate nodes."""
    queries = queries.combine_chunks()
    routes = [schema.empty_table()]
    groups = queries["group"].to_numpy()
    parents = nodes["group"].to_numpy()
    for group in np.intersect1d(groups, parents):
        group_queries = queries.filter(groups == group)
        children = nodes.filter(parents == group).sort_by("target")
        query_matrix = as_matrix(group_queries["query"])
        targets = children["target"].to_numpy()
        margins = children["leeway"].to_numpy()
        upper_bounds = (
            query_matrix @ as_matrix(children["embedding"]).T
            + np.linalg.norm(query_matrix, axis=1, keepdims=True) * margins
        )
        is_candidate = (
            upper_bounds >= group_queries["least"].to_numpy()[:, None]
        ) | children["is_root"].to_numpy()
        rows, child_rows = np.nonzero(
            is_candidate & (targets != group_queries["home"].to_numpy()[:, None])
        )
        _, starts = np.unique(
            rows * len(targets) + np.searchsorted(targets, targets)[child_rows],
            return_index=True,
        )
        node_lists = pa.ListArray.from_arrays(
            np.append(starts, len(rows)).astype(np.int32),
            children["node"].to_numpy()[child_rows],
        )
        destinations = children.select(["target", "is_stem"]).take(child_rows[starts])
        routes.append(
            pa.table(
                [
                    group_queries["asker"].take(rows[starts]),
                    *destinations.columns,
                    node_lists,
                ],
                schema=schema,
            )
        )
    return pa.concat_tables(routes).combine_chunks()


def _search_routed_queries(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return a bundle's top ``k`` entries for each query routed to it, searching only the subtrees in ``stems``."""
    entries = entries.sort_by("entry")
    matrices = _as_native_dtype_matrix(queries["query"]), _as_native_dtype_matrix(
        entries["embedding"]
    )
    probe_pairs = flatten_lists(queries["stems"].combine_chunks())
    min_scores = queries["least"].to_numpy()
    rows, hits, scores = _search_subtrees(
        *matrices, entries["stem"].to_numpy(), probe_pairs, min_scores, k
    )
    return pa.table(
        {
            "asker": queries["asker"].take(rows),
            "entry": entries["entry"].take(hits),
            "score": scores,
        }
    )


def _get_routing_nodes(nodes: DataFrame, bundle_rows: int) -> DataFrame:
    """Return the nodes down to the subtree roots. ``target`` is a subtree's bundle or an inner node's own id."""
    is_small = (col("depth") > 0) & (col("size") <= bundle_rows // 2)
    flagged = nodes.withColumns(
        {"is_stem": col("is_leaf") | is_small, "is_root": col("depth") == 0}
    )
    inner_nodes = flagged.where("NOT is_stem").withColumn("target", col("node"))
    children = flagged.join(
        inner_nodes.selectExpr("node AS group"), "group", "left_semi"
    )
    bundle_index = floor(
        null_to_zero(F.sum("size").over(preceding_rows_window(["group"], ["node"])))
        / bundle_rows
    )
    subtrees = union_by_name([flagged.where("is_root"), children]).where("is_stem")
    bundled = subtrees.withColumn("target", xxhash64("depth", "group", bundle_index))
    return written_out(union_by_name([inner_nodes.where("NOT is_root"), bundled]))


def _map_leaves_to_subtrees(
    nodes: DataFrame, routing_nodes: DataFrame, depth: int
) -> DataFrame:
    """Map each leaf (``group``) to its subtree (``stem``) and that subtree's ``bundle`` and score margin (``leeway``)."""
    levels = [
        routing_nodes.where("is_stem").selectExpr(
            "node", "is_leaf", "node AS stem", "target AS bundle", "leeway"
        )
    ]
    for _ in range(1, depth):
        parents = (
            levels[-1]
            .where("NOT is_leaf")
            .selectExpr("node AS group", "stem", "bundle", "leeway")
        )
        levels.append(parents.join(nodes.select("group", "node", "is_leaf"), "group"))
    return (
        union_by_name(levels)
        .where("is_leaf")
        .selectExpr("node AS group", "stem", "bundle", "leeway")
    )


def _plan_cross_bundle_probes(
    queries: DataFrame, routing_nodes: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each other ``bundle`` that a query (``asker``) must search, with the subtrees (``stems``) to probe."""
    schema = to_struct_type(_ROUTING_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    node_config = replace(config, tie_break="node")

    def route_block(query_block: pa.Table, node_block: pa.Table) -> pa.Table:
        return _route_queries(query_block, node_block, arrow_schema)

    # Every tree is searched, so the roots' children share one group with the roots that are leaves.
    parent = when(col("depth") > 1, col("group")).otherwise(0).alias("group")
    frontier = queries.withColumn("group", lit(0).cast("bigint"))
    routes = []
    for depth in range(1, (routing_nodes.agg(F.max("depth")).first()[0] or 1) + 1):
        level = routing_nodes.where(
            greatest("depth", lit(1)) == depth
        ).withColumnRenamed("mean", "embedding")
        children = level.select(
            parent, "node", "target", "is_stem", "is_root", "leeway", "embedding"
        )
        routes.append(
            written_out(
                match_by_group(
                    frontier,
                    children,
                    route_block,
                    schema,
                    node_config,
                    few_entries=True,
                )
            )
        )
        frontier = (
            routes[-1]
            .where("NOT is_stem")
            .select("asker", "group")
            .join(queries, "asker")
        )
    return (
        union_by_name(routes)
        .where("is_stem")
        .selectExpr("asker", "group AS bundle", "stems")
    )


def find_neighbor_candidates(
    nodes: DataFrame,
    entries: DataFrame,
    depth: int,
    probes: int,
    num_stddevs: float,
    config: MatchConfig,
) -> DataFrame:
    """Return (``asker``, ``entry``, ``score``) rows that include the top ``k`` neighbors found for each index entry.

    Each entry first searches the ``probes`` subtrees in its bundle with the highest centroid cosine similarity. It then
    searches every subtree whose mean score plus ``num_stddevs`` standard deviations is at least the k-th best score
    so far, provided its ancestors also meet that threshold.
    """
    k = config.k
    vector_type = dict(entries.dtypes)["embedding"]
    routing_nodes = _get_routing_nodes(
        nodes.withColumn("leeway", num_stddevs * col("scatter")), config.block_rows
    )
    bundled_entries = entries.join(
        broadcast_if_small(_map_leaves_to_subtrees(nodes, routing_nodes, depth)),
        "group",
    ).drop("group")
    schema = f"asker string, query {vector_type}, home bigint, least double, hits array<struct<{_HIT_SCHEMA}>>"
    local_results = written_out(
        bundled_entries.groupBy("bundle").applyInArrow(
            lambda bundle: _search_within_bundle(bundle, k, probes), schema
        )
    )
    queries = local_results.drop("hits")
    routed_queries = _plan_cross_bundle_probes(queries, routing_nodes, config).join(
        queries.drop("home"), "asker"
    )

    def search_block(query_block: pa.Table, entry_block: pa.Table) -> pa.Table:
        return _search_routed_queries(query_block, entry_block, k)

    # A bundle can hold 1.5 times ``block_rows``. Splitting it across blocks would replicate every query routed to it.
    join_inputs = routed_queries, bundled_entries.drop("leeway")
    cross_bundle_hits = block_nested_loop_join(
        *join_inputs,
        "bundle",
        ("asker", "entry"),
        search_block,
        f"asker string, {_HIT_SCHEMA}",
        2 * config.block_rows,
    )
    return local_results.select("asker", inline("hits")).union(cross_bundle_hits)
