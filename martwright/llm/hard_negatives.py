"""Hard negative mining: find rows with a different label that score just below a positive.

Negatives that score far below a positive give a retrieval model no training signal, and those that score as high
are often mislabelled positives, so each positive defines a score window (Moreira et al., "NV-Retriever", 2024).
One hyperplane tree serves both the positive and negative searches. Each anchor first scans its home leaf, uses
those hits to raise each window's lower bound, and then scans every other leaf that the tree cannot prune.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from martwright.llm.hyperplane_tree import HyperplaneTree, TreeShape, build_tree
from martwright.llm.integer_vectors import (
    HIGHEST,
    LOWEST,
    CHUNK_ROWS,
    SCALE,
    cast_bounds,
    to_integer_matrix,
    top_k_indices,
    make_chunked_udf,
    inner_products,
    quantise,
    prepare_search_tables,
    nonzero_indices,
)
from martwright.operators.blocks import block_nested_loop_join
from martwright.operators.columns import empty_table
from martwright.operators.joins import join_per_key
from martwright.operators.ordering import top_k_per_group
from martwright.session import written_out

RESULT_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"

_HITS_SCHEMA = "asker string, window bigint, vec_id bigint, score bigint"


def _to_padded_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack column indices, given in row order, into a minimal zero-padded matrix. Return it with its validity mask."""
    counts = np.bincount(rows, minlength=n_rows)
    is_valid = np.arange(counts.max()) < counts[:, None]
    padded = np.zeros(is_valid.shape, np.int64)
    padded[is_valid] = columns
    return padded, is_valid


def _scan_leaf(
    anchors: pa.Table, entries: pa.Table, same_label: bool, k: int
) -> pa.Table:
    """Return the top ``k`` entries per anchor and score window for one pair of blocks."""
    matches, entries = [np.empty((4, 0), np.int64)], entries.sort_by("vec_id")
    if len(anchors) and len(entries):
        queries, lower, upper = (
            to_integer_matrix(anchors[name]) for name in ("vector", "least", "most")
        )
        vectors = to_integer_matrix(entries["vector"])
        labels = entries["label"].unique()
        anchor_labels, entry_labels = (
            pc.index_in(t["label"], labels).fill_null(-1).to_numpy()
            for t in (anchors, entries)
        )
        for start in range(0, len(queries), CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            scores = inner_products(queries[chunk], vectors)
            # Most entries fall outside all of an anchor's windows, so prefilter before checking labels and windows.
            lowest = lower[chunk].min(axis=1, keepdims=True)
            highest = upper[chunk].max(axis=1, keepdims=True)
            rows, columns = nonzero_indices(
                (scores >= cast_bounds(lowest, scores))
                & (scores <= cast_bounds(highest, scores))
            )
            label_mask = (
                anchor_labels[chunk][rows] == entry_labels[columns]
            ) == same_label
            columns, is_valid = _to_padded_matrix(
                rows[label_mask], columns[label_mask], len(scores)
            )
            scores = np.take_along_axis(scores, columns, axis=1)
            for window in range(lower.shape[1]):
                in_window = (
                    is_valid
                    & (scores >= lower[chunk, [window]])
                    & (scores <= upper[chunk, [window]])
                )
                rows, idx = top_k_indices(scores, in_window, k)
                matches.append(
                    np.stack(
                        [
                            rows + start,
                            np.full(len(rows), window),
                            columns[rows, idx],
                            scores[rows, idx],
                        ]
                    )
                )
    rows, windows, columns, scores = np.hstack(matches)
    hits = [
        anchors["asker"].take(rows),
        windows,
        entries["vec_id"].take(columns),
        scores,
    ]
    return pa.table(hits, ["asker", "window", "vec_id", "score"])


@dataclass(frozen=True)
class _WindowSearch:
    """Top-``k`` search over a tree's ``entries``, restricted to either the anchor's label or all other labels."""

    tree: HyperplaneTree
    entries: DataFrame
    same_label: bool
    k: int
    block_rows: int

    def _scan(self, probes: DataFrame) -> DataFrame:
        same_label, k = self.same_label, self.k

        def scan(anchors: pa.Table, entries: pa.Table) -> pa.Table:
            return _scan_leaf(anchors, entries, same_label, k)

        join_key = struct("leaf", "label") if same_label else col("leaf")
        sides = (side.withColumn("leaf", join_key) for side in (probes, self.entries))
        return block_nested_loop_join(
            *sides, "leaf", ("asker", "vec_id"), scan, _HITS_SCHEMA, self.block_rows
        )

    def _best(self, hits: DataFrame) -> DataFrame:
        return top_k_per_group(
            hits, ["asker", "window"], [desc("score"), "vec_id"], self.k, "rank"
        )

    def hits(self, anchors: DataFrame) -> DataFrame:
        """Return ``_HITS_SCHEMA`` rows plus ``rank`` for anchors with a home ``leaf`` and ``least``/``most`` bounds."""
        home_hits = written_out(self._best(self._scan(anchors)))
        kth_scores = map_from_entries(
            collect_list(struct(col("window").cast("int"), "score"))
        ).alias("floors")
        joined = anchors.join(
            home_hits.filter(col("rank") == self.k).groupBy("asker").agg(kth_scores),
            "asker",
            "left",
        )
        lower_bounds = transform(
            "least",
            lambda bound, window: coalesce(try_element_at("floors", window), bound),
        )
        leaves = make_chunked_udf(self.tree.leaves_in_reach, "array<int>")(
            struct("vector", "least", "most")
        )
        remaining = joined.withColumn("least", lower_bounds).withColumn(
            "leaf", array_remove(leaves, col("leaf"))
        )
        probes = written_out(remaining.drop("floors")).withColumn(
            "leaf", explode("leaf")
        )
        return self._best(home_hits.drop("rank").union(self._scan(probes)))


def _build_score_windows(
    positives: Column, n_windows: int, min_percent: int, max_percent: int
) -> dict[str, Column]:
    """Build integer bounds from two percentages of each positive's score. A missing positive gets an empty window."""

    def compute_bounds(percent: int, round_fn, default: int) -> Column:
        thresholds = (
            get(positives, i).score.cast("decimal(19)") * percent / 100
            for i in range(n_windows)
        )
        return array(
            *(
                coalesce(round_fn(threshold).cast("bigint"), lit(default))
                for threshold in thresholds
            )
        )

    return {
        "least": compute_bounds(min_percent, ceil, HIGHEST),
        "most": compute_bounds(max_percent, floor, LOWEST),
    }


def mine_hard_negatives(
    anchors: DataFrame,
    corpus: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: float = SCALE,
    shape: TreeShape = TreeShape(),
    block_rows: int = 4096,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return training triplets with ``RESULT_SCHEMA``, identical to the results of a brute-force search.

    Components are quantised to ``floor(scale * x)``. Rows are ranked by descending inner product with the anchor,
    with ties broken by smallest id. An anchor's positives are the top ``positives`` other rows with the same
    label. For each, the top ``negatives`` rows with a different label and a score within ``window_percent``
    (inclusive) of the positive's are returned; the window is empty if the positive scores below zero. Duplicates
    are searched once, and leaves of any size are scanned in full, in tasks of about ``block_rows`` rows.

    Both inputs need an integer id, a numeric array and a label; other columns are ignored. Rows with a null in
    any of the three, or a null or non-finite component, are skipped. Shorter vectors are zero-padded. Repeated
    ids are deduplicated, keeping the smallest vector and label. Anchors without positives, positives without
    negatives and empty inputs produce no rows. The job fails if scores could overflow 64 bits.
    """
    if (
        positives < 1
        or negatives < 1
        or not 0 <= window_percent[0] <= window_percent[1] <= 100
    ):
        raise ValueError(
            "ask for at least one positive and one negative, in a window between 0 and 100 percent"
        )
    projection = {
        "vec_id": col(vec_id).cast("bigint"),
        "vector": quantise(vector, scale),
        "label": col(label),
    }
    inputs = (
        df.select([column.alias(name) for name, column in projection.items()])
        for df in (anchors, corpus)
    )
    # Fetch one extra positive because an anchor may match itself.
    positive_k = positives + 1
    tables = prepare_search_tables(
        *inputs, ["vector", "label"], max(positive_k, negatives)
    )
    if not tables.n_queries or not tables.n_entries:
        return empty_table(corpus.sparkSession, RESULT_SCHEMA)
    tree, entries = build_tree(tables.entries, tables.n_entries, shape)
    queries = written_out(
        tables.askers.withColumn(
            "leaf", make_chunked_udf(tree.home_leaves, "int")("vector")
        )
    )

    unbounded = queries.withColumns({"least": lit([LOWEST]), "most": lit([HIGHEST])})
    positive_hits = _WindowSearch(tree, entries, True, positive_k, block_rows).hits(
        unbounded
    )
    ranked_positives = sort_array(
        collect_list(struct("rank", "vec_id", "score"))
    ).alias("positives")
    positive_lists = written_out(positive_hits.groupBy("asker").agg(ranked_positives))
    bounded = queries.join(positive_lists, "asker").withColumns(
        _build_score_windows(col("positives"), positive_k, *window_percent)
    )
    negative_hits = _WindowSearch(tree, entries, False, negatives, block_rows).hits(
        bounded.drop("positives")
    )

    positive = get("positives", col("window").cast("int"))
    positive_ids = F.slice(
        array_remove("positives.vec_id", col("query_id")), 1, positives
    )
    triplets = join_per_key(
        tables.members, negative_hits.join(positive_lists, "asker"), ["asker"]
    )
    return triplets.filter(array_contains(positive_ids, positive.vec_id)).select(
        col("query_id").alias("anchor_id"),
        positive.vec_id.alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        positive.score.alias("positive_score"),
        col("score").alias("negative_score"),
    )
