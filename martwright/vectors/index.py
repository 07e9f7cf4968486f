"""An index for approximate maximum inner product search: a forest of k-means trees, stored as three tables.

Vectors are bucketed into trees by norm, because a vector with a large norm can have the highest dot product
despite a low cosine similarity (Yan et al., "Norm-Ranging LSH", 2018). Each tree clusters its vectors by
direction until every leaf is small. Duplicate vectors are indexed once, however many ids they have.

A search first probes the few leaves with the highest cosine similarity to the query. It then probes every other
leaf whose members could plausibly exceed the k-th score found, based on their mean and scatter. Well-clustered
data needs few extra leaves; on poorly clustered data, the search takes longer instead of losing recall.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.functions.hashing import fingerprint
from martwright.functions.nested import let
from martwright.operators.columns import conform_columns, union_by_name
from martwright.operators.joins import (
    IdSet,
    broadcast_if_small,
    join_per_key,
    lookup_by_ids,
    semi_join_ids,
    anti_join_ids,
)
from martwright.operators.ordering import top_k_per_group
from martwright.session import written_out
from martwright.sinks.layouts import Shards
from martwright.vectors.bundles import find_neighbor_candidates
from martwright.vectors.kernels import as_matrix, normalise_rows
from martwright.vectors.search import MatchConfig, top_k_candidates_by_group, rank_hits
from martwright.vectors.subtrees import (
    MAX_BRANCHES,
    KMEANS_ITERATIONS,
    ROWS_PER_BRANCH,
    MAX_BRANCH_FRACTION,
    grow_subtrees,
)
from martwright.vectors.sums import sum_over_batches

LEAF_SIZE = 256
PROBES = 6
# The assumed upper bound on a member's score, in standard deviations above its node's mean score.
DEVIATIONS = 4.0

_NODES_SCHEMA = (
    "depth int, group bigint, node bigint, is_leaf boolean, size bigint, mean array<float>, radius double, "
    "scatter double"
)


@dataclass(frozen=True)
class VectorIndex:
    """The three tables of an index.

    ``nodes`` holds the tree nodes keyed by parent ``group``, each with its members' ``size``, ``mean`` and ``radius``,
    and the ``scatter`` of their scores for a unit-norm query. ``entries`` holds the distinct vectors by leaf, and
    ``copies`` maps each entry to its ids. ``layouts`` gives the shard layout of each table read directly from storage.
    """

    nodes: DataFrame
    entries: DataFrame
    copies: DataFrame
    layouts: Mapping[str, Shards] = field(default_factory=dict)

    @cached_property
    def shape(self) -> tuple[int, dict[int, bool]]:
        """The maximum tree depth, and whether each root is a leaf. The float exponent range bounds the root count."""
        root = when(col("depth") == 0, struct("node", "is_leaf"))
        depth, roots = self.nodes.agg(F.max("depth"), collect_list(root)).first()
        return depth or 0, dict(map(tuple, roots))

    def offered_to(self, query_groups: DataFrame, table: str) -> DataFrame:
        """Return a table keyed by ``group``, pruned where possible to the shards that ``query_groups`` needs."""
        df = getattr(self, table)
        layout = self.layouts.get(table)
        return layout.narrowed(df, query_groups) if layout else df

    def level(
        self, depth: int, embedding: Column, query_groups: DataFrame
    ) -> DataFrame:
        """Return the nodes at ``depth``, keyed by parent, with ``embedding`` as the vector to score."""
        nodes = self.offered_to(query_groups, "nodes").filter(col("depth") == depth)
        return nodes.select("group", "node", "is_leaf", embedding.alias("embedding"))


def _norm_bucket(embedding: Column) -> Column:
    """Return the rounded log2 of a vector's norm, offset to be non-negative; 0 for a zero vector."""

    @arrow_udf("bigint")
    def norm_bucket(embeddings: pa.Array) -> pa.Array:
        norms = np.maximum(np.linalg.norm(as_matrix(embeddings), axis=1), 2.0**-160)
        return pa.array(np.rint(np.log2(norms)).astype(np.int64) + 160)

    return norm_bucket(embedding)


def _l2_norm(vector_column: str) -> Column:
    return sqrt(
        aggregate(vector_column, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _l2_normalise(vector_column: str) -> Column:
    return let(
        _l2_norm(vector_column),
        lambda norm: transform(
            vector_column, lambda x: zeroifnull(try_divide(x, norm))
        ),
    )


def with_entry_id(collection: DataFrame) -> DataFrame:
    """Return each id and vector with an ``entry`` fingerprint, which duplicate vectors share."""
    return collection.select(
        fingerprint(col("embedding")).alias("entry"), "vector_id", "embedding"
    )


def _assign_root_nodes(vectors: DataFrame) -> DataFrame:
    """Deduplicate the vectors, alias them as ``query`` and assign each to the root ``node`` of its norm bucket."""
    distinct = vectors.select("entry", col("embedding").alias("query")).dropDuplicates(
        ["entry"]
    )
    return written_out(distinct.withColumn("node", _norm_bucket(col("query"))))


def _estimate_projection_factor(members: DataFrame) -> float:
    """Estimate the fraction of a difference vector that projects onto a third vector: 1 / sqrt(effective dimensions)."""
    dim_row = members.select(F.size("query")).first()
    if dim_row is None:
        return 1.0

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.c_[
            normalise_rows(as_matrix(batch["query"])), np.ones(batch.num_rows)
        ]
        return augmented.T @ augmented

    sums = sum_over_batches(
        members.select("query"), compute_moments, (dim_row[0] + 1, dim_row[0] + 1)
    )
    covariance = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]
    return min(float(np.linalg.norm(covariance) / max(covariance.trace(), 1e-30)), 1.0)


def _compute_node_stats(members: DataFrame, *keys: str) -> DataFrame:
    """Compute each node's ``size``, ``mean`` and root-mean-square ``radius``, with map-side partial aggregation."""
    summary = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector(col("query"))
    )
    variances = vector_to_array(col("summary.variance"))
    return (
        members.groupBy(*keys)
        .agg(summary.alias("summary"))
        .select(
            *keys,
            col("summary.count").alias("size"),
            vector_to_array(col("summary.mean"), "float32").alias("mean"),
            sqrt(aggregate(variances, lit(0.0), lambda acc, x: acc + x)).alias(
                "radius"
            ),
        )
    )


def _split_by_direction(members: DataFrame, how: MatchConfig) -> DataFrame:
    """Assign every member to a child ``node`` of its ``parent``, using spherical k-means within each parent."""
    seeds = top_k_per_group(members, ["parent"], ["entry"], MAX_BRANCHES)
    centroids = seeds.filter((col("place") - 2) * ROWS_PER_BRANCH < col("parent_size"))
    centroids = centroids.select(
        "parent", xxhash64("parent", "entry").alias("node"), col("query").alias("mean")
    )
    queries = members.withColumns({"group": col("parent"), "vector": col("query")})
    for _ in range(KMEANS_ITERATIONS + 1):
        unit_centroids = centroids.select(
            col("parent").alias("group"),
            "node",
            _l2_normalise("mean").alias("embedding"),
        )
        nearest = top_k_candidates_by_group(
            queries,
            written_out(unit_centroids),
            replace(how, k=1, tie_break="node"),
            few_entries=True,
        )
        assignments = nearest.withColumnRenamed("vector", "query").drop("score")
        centroids = _compute_node_stats(assignments, "parent", "node")
    return assignments


def _grow_trees(
    members: DataFrame, nodes: DataFrame, leaf_size: int, how: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Split ``nodes`` until no leaf has more than ``leaf_size`` members, and return the resulting nodes and entries.

    All nodes of a level are split together, and each level is materialised to shared storage. A branch with at most
    ``how.block_rows`` members needs no further iterations, since a single task can build its whole subtree.
    """
    scatter = col("radius") * _estimate_projection_factor(members)
    nodes = nodes.withColumn("is_stuck", lit(False))
    node_dfs = []
    entry_dfs = []
    while True:
        nodes = written_out(
            nodes.withColumns({"is_leaf": col("size") <= leaf_size, "scatter": scatter})
        )
        node_dfs.append(nodes)
        oversized = nodes.filter("NOT is_leaf").selectExpr(
            "node", "size AS parent_size", "depth + 1 AS depth", "is_stuck"
        )
        is_small = (col("parent_size") <= how.block_rows) & (col("depth") > 1)
        num_small, num_large = oversized.agg(
            count_if(is_small), count_if(~is_small)
        ).first()
        if not num_small and not num_large:
            entry_dfs.append(members)
            break
        oversized = broadcast_if_small(oversized)
        entry_dfs.append(members.join(oversized, "node", "left_anti"))
        to_split = (
            members.select("entry", "query", "node")
            .join(oversized, "node")
            .withColumnRenamed("node", "parent")
        )
        if num_small:
            subtree_nodes, subtree_members = grow_subtrees(
                to_split.filter(is_small), leaf_size
            )
            node_dfs.append(subtree_nodes.withColumn("scatter", scatter))
            entry_dfs.append(subtree_members)
        if not num_large:
            break
        to_split = to_split.filter(~is_small)
        by_hash = xxhash64(
            "parent", pmod(xxhash64("parent", "entry"), lit(MAX_BRANCHES))
        )
        by_direction = _split_by_direction(to_split.filter("NOT is_stuck"), how)
        members = written_out(
            union_by_name(
                [by_direction, to_split.filter("is_stuck").withColumn("node", by_hash)]
            )
        )
        nodes = _compute_node_stats(
            members, "parent", "parent_size", "depth", "node"
        ).withColumnRenamed("parent", "group")
        nodes = nodes.withColumn(
            "is_stuck", col("size") > MAX_BRANCH_FRACTION * col("parent_size")
        )
    entries = union_by_name(entry_dfs).selectExpr(
        "entry", "query AS embedding", "node AS group"
    )
    return conform_columns(union_by_name(node_dfs), _NODES_SCHEMA), entries


def build_index(
    collection: DataFrame, leaf_size: int = LEAF_SIZE, how: MatchConfig = MatchConfig()
) -> VectorIndex:
    """Index a collection, splitting until no leaf has more than ``leaf_size`` entries."""
    if leaf_size < 1:
        raise ValueError(f"the leaf size must be positive, not {leaf_size}")
    members = _assign_root_nodes(with_entry_id(collection))
    roots = _compute_node_stats(members, "node").withColumn("depth", lit(0))
    return VectorIndex(
        *_grow_trees(members, roots, leaf_size, how),
        with_entry_id(collection).drop("embedding"),
    )


def _pair_queries_with_roots(index: VectorIndex, queries: DataFrame) -> DataFrame:
    roots = index.shape[1]
    query_roots = queries.withColumn(
        "root", explode(lit(list(roots)).cast("array<bigint>"))
    )
    return query_roots.withColumn(
        "is_leaf",
        col("root").isin([root for root, is_leaf in roots.items() if is_leaf]),
    )


def _find_nearest_leaves(
    index: VectorIndex,
    query_roots: DataFrame,
    query_id: str,
    probes: int,
    how: MatchConfig,
) -> DataFrame:
    """Run a beam search from each root, keeping the top ``probes`` nodes per query and tree by cosine similarity."""
    node_config = replace(how, k=probes, tie_break="node")
    vectors = query_roots.select(query_id, "root", "query")
    beam = query_roots.select(query_id, "root", col("root").alias("node"), "is_leaf")
    for depth in range(1, index.shape[0] + 1):
        frontier = beam.filter("NOT is_leaf").select(
            query_id, "root", col("node").alias("group")
        )
        children = index.level(depth, _l2_normalise("mean"), frontier)
        scored = top_k_candidates_by_group(
            frontier.join(vectors, [query_id, "root"]),
            children,
            node_config,
            few_entries=True,
        )
        candidates = union_by_name([beam.filter("is_leaf"), scored])
        beam = written_out(
            top_k_per_group(
                candidates, [query_id, "root"], [desc("score"), "node"], probes
            )
        )
    return beam.select(query_id, col("node").alias("group"))


def _find_candidate_leaves(
    index: VectorIndex, queries: DataFrame, query_id: str, how: MatchConfig
) -> DataFrame:
    """Return each query's leaves after pruning subtrees whose estimated upper bound is below the ``least`` score."""
    # Append one coordinate to each side so that the dot product is the mean score plus the allowed deviations.
    augmented_query = array_append(
        col("query").cast("array<double>"), DEVIATIONS * _l2_norm("query")
    )
    augmented_mean = array_append(col("mean").cast("array<double>"), col("scatter"))
    node_config = replace(how, k=MAX_BRANCHES, tie_break="node")
    vectors = queries.withColumn("query", augmented_query)
    visited = [
        _pair_queries_with_roots(index, queries).select(
            query_id, col("root").alias("group"), "is_leaf"
        )
    ]
    for depth in range(1, index.shape[0] + 1):
        frontier = visited[-1].filter("NOT is_leaf").drop("is_leaf")
        children = index.level(depth, augmented_mean, frontier)
        scored = top_k_candidates_by_group(
            frontier.join(vectors, query_id), children, node_config, few_entries=True
        )
        visited.append(
            written_out(
                scored.filter("score >= least").selectExpr(
                    query_id, "node AS group", "is_leaf"
                )
            )
        )
    return union_by_name(visited).filter("is_leaf").drop("is_leaf")


def materialise_queries(queries: DataFrame, query_id: str) -> DataFrame:
    """Materialise the queries, which every search step reads, so they are extracted from their log or encoded once."""
    return written_out(queries.select(query_id, "query"))


def find_initial_leaves(
    index: VectorIndex, queries: DataFrame, query_id: str, probes: int, how: MatchConfig
) -> DataFrame:
    """Return the leaves (``group``) that each query probes first."""
    return _find_nearest_leaves(
        index, _pair_queries_with_roots(index, queries), query_id, probes, how
    )


def with_score_threshold(
    df: DataFrame, ranked_hits: DataFrame, query_id: str, k: int
) -> DataFrame:
    """Add the threshold ``least``: the query's k-th score in ``ranked_hits``, or -inf if it has fewer than ``k`` hits."""
    thresholds = ranked_hits.filter(col("hit_rank") == k).select(
        query_id, col("score").alias("least")
    )
    return df.join(thresholds, query_id, "left").fillna({"least": float("-inf")})


def find_additional_leaves(
    index: VectorIndex,
    queries: DataFrame,
    initial_leaves: DataFrame,
    query_id: str,
    how: MatchConfig,
) -> DataFrame:
    """Return the leaves outside ``initial_leaves`` that each query must probe, given its ``least`` score threshold."""
    return written_out(
        _find_candidate_leaves(index, queries, query_id, how).join(
            initial_leaves, [query_id, "group"], "left_anti"
        )
    )


def resolve_hit_ids(
    scored_entries: DataFrame, copies: DataFrame, query_id: str, how: MatchConfig
) -> DataFrame:
    """Map scored, deduplicated entries back to vector ids and return each query's top ``k``."""
    ids = top_k_per_group(copies, ["entry"], ["vector_id"], how.k).drop("place")
    hits = rank_hits(join_per_key(scored_entries, ids, ["entry"]), query_id, how)
    return hits.select(query_id, "hit_rank", "vector_id", "score")


def probe_index(
    index: VectorIndex,
    queries: DataFrame,
    query_id: str,
    probes: int = PROBES,
    how: MatchConfig = MatchConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return each query's top distinct vectors as ``entry`` and ``score``, and every leaf (``group``) it probed."""
    query_vectors = queries.select(query_id, "query")
    entry_config = replace(how, tie_break="entry")

    def search_leaves(leaves: DataFrame) -> DataFrame:
        return top_k_candidates_by_group(
            leaves.join(query_vectors, query_id),
            index.offered_to(leaves, "entries"),
            entry_config,
        )

    initial_leaves = find_initial_leaves(index, query_vectors, query_id, probes, how)
    initial_hits = written_out(
        rank_hits(search_leaves(initial_leaves), query_id, entry_config)
    )
    additional_leaves = find_additional_leaves(
        index,
        with_score_threshold(query_vectors, initial_hits, query_id, how.k),
        initial_leaves,
        query_id,
        how,
    )
    top_entries = rank_hits(
        union_by_name([initial_hits, search_leaves(additional_leaves)]),
        query_id,
        entry_config,
    )
    return top_entries.drop("hit_rank"), initial_leaves.union(additional_leaves)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    query_id: str,
    probes: int = PROBES,
    how: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` ids with exact scores, or fewer only if the collection is smaller."""
    top_entries = written_out(
        probe_index(
            index, materialise_queries(queries, query_id), query_id, probes, how
        )[0]
    )
    return resolve_hit_ids(
        top_entries, lookup_by_ids(index.copies, top_entries, "entry"), query_id, how
    )


def find_related_entries(
    index: VectorIndex, probes: int = PROBES, how: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the top ``k`` neighbours of every id, excluding itself. Ids with duplicate vectors share one search."""
    config_with_self = replace(how, k=how.k + 1)
    candidates = find_neighbor_candidates(
        index.nodes, index.entries, index.shape[0], probes, DEVIATIONS, config_with_self
    )
    top_entries = rank_hits(
        candidates, "asker", replace(config_with_self, tie_break="entry")
    ).drop("hit_rank")
    hits = resolve_hit_ids(top_entries, index.copies, "asker", config_with_self)
    neighbours = hits.selectExpr("asker AS entry", "vector_id AS neighbor_id", "score")
    non_self_hits = join_per_key(index.copies, neighbours, ["entry"]).filter(
        col("vector_id") != col("neighbor_id")
    )
    ranked_hits = rank_hits(
        non_self_hits, "vector_id", replace(how, tie_break="neighbor_id")
    )
    return ranked_hits.select("vector_id", "hit_rank", "neighbor_id", "score")


def assign_to_nearest_leaves(
    index: VectorIndex, vectors: DataFrame, how: MatchConfig = MatchConfig()
) -> DataFrame:
    """Assign vectors with ``entry`` ids to their nearest leaves, or to a new root if their norm bucket has no tree."""
    new_members = _assign_root_nodes(vectors)
    has_tree = col("node").isin(list(index.shape[1]))
    query_roots = _pair_queries_with_roots(index, new_members).filter("root = node")
    leaf_entries = new_members.drop("node").join(
        _find_nearest_leaves(index, query_roots, "entry", 1, how), "entry"
    )
    new_root_entries = new_members.filter(~has_tree).withColumnRenamed("node", "group")
    return union_by_name([leaf_entries, new_root_entries]).withColumnRenamed(
        "query", "embedding"
    )


def rebuild_leaves(
    index: VectorIndex,
    entries: DataFrame,
    leaf_size: int = LEAF_SIZE,
    how: MatchConfig = MatchConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Rebuild leaves from all their current ``entries``, splitting oversized ones. Return the new nodes and entries."""
    members = written_out(
        entries.selectExpr("entry", "embedding AS query", "group AS node")
    )
    node_metadata = lookup_by_ids(
        index.nodes.select("node", "depth", "group"), members, "node"
    )
    leaves = (
        _compute_node_stats(members, "node")
        .join(node_metadata, "node", "left")
        .fillna({"depth": 0})
    )
    return _grow_trees(members, leaves, leaf_size, how)


def _aggregate_child_stats(children: DataFrame) -> DataFrame:
    """Derive the ``_compute_node_stats`` result for each parent ``node`` from its children, without reading members."""
    size = col("size")
    sums = (
        children.filter(size > 0)
        .groupBy(col("group").alias("node"))
        .agg(
            F.sum(size).alias("size"),
            vector_to_array(
                Summarizer.mean(array_to_vector(col("mean")), size.cast("double"))
            ).alias("mean"),
            F.sum((size - 1) * col("radius") ** 2 + size * _l2_norm("mean") ** 2).alias(
                "squares"
            ),
        )
    )
    squared_deviations = greatest(
        col("squares") - size * _l2_norm("mean") ** 2, lit(0.0)
    )
    return sums.withColumn(
        "radius", sqrt(squared_deviations / greatest(size - 1, lit(1)))
    ).drop("squares")


def recompute_affected_nodes(
    index: VectorIndex, rebuilt_nodes: DataFrame, removed_entries: DataFrame
) -> DataFrame:
    """Return updated rows for the nodes from ``rebuild_leaves``, the leaves of ``removed_entries``, and their ancestors.

    Searches prune on internal nodes, so their statistics must stay current too. Each is aggregated from its
    children, level by level, which reads only the siblings of changed nodes. A node that is left empty has size 0.
    """
    node_metadata = index.nodes.select(
        "depth",
        "group",
        "node",
        "is_leaf",
        try_divide("scatter", "radius").alias("share"),
    )
    empty_leaves = lookup_by_ids(
        node_metadata,
        anti_join_ids(
            removed_entries.selectExpr("group AS node"), rebuilt_nodes, "node"
        ),
        "node",
    )
    updates = [
        written_out(
            conform_columns(
                union_by_name([rebuilt_nodes, empty_leaves]).fillna({"size": 0}),
                _NODES_SCHEMA,
            )
        )
    ]
    for depth in range(index.shape[0], 0, -1):
        # The statistics of a newly split leaf already cover its new children.
        level = union_by_name(updates).filter(col("depth") == depth)
        changed = anti_join_ids(
            level, rebuilt_nodes.selectExpr("node AS group"), "group"
        )
        if (parents := IdSet.of(changed, "group")).size:
            siblings = anti_join_ids(
                parents.rows_in(index.offered_to(parents.ids, "nodes")), changed, "node"
            )
            parent_nodes = replace(
                parents, ids=parents.ids.toDF("node"), key="node"
            ).rows_in(node_metadata)
            parent_stats = parent_nodes.join(
                _aggregate_child_stats(union_by_name([siblings, changed])),
                "node",
                "left",
            ).fillna({"size": 0, "share": 1.0})
            updated_parents = parent_stats.withColumn(
                "scatter", col("radius") * col("share")
            )
            updates.append(written_out(conform_columns(updated_parents, _NODES_SCHEMA)))
    return union_by_name(updates)


def with_index_state(collection: DataFrame, index: VectorIndex) -> DataFrame:
    """Return every id in a collection or its index, flagged ``indexed`` if its only leaf entry is its current vector."""
    leaf_entries = index.entries.join(
        index.nodes.filter("is_leaf").selectExpr("node AS group"), "group", "left_semi"
    )
    entries_by_id = semi_join_ids(index.copies, leaf_entries, "entry").groupBy(
        "vector_id"
    )
    only_entry = entries_by_id.agg(when(count("*") == 1, F.max("entry")).alias("entry"))
    is_current = isnotnull("embedding") & col("entry").eqNullSafe(
        fingerprint(col("embedding"))
    )
    return (
        collection.join(only_entry, "vector_id", "full")
        .withColumn("indexed", is_current)
        .drop("entry")
    )
