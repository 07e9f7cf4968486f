"""Exact dot product search. Query vectors are in the ``query`` column and entry vectors in ``embedding``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from martwright.operators.blocks import block_nested_loop_join
from martwright.operators.ordering import top_k_per_group
from martwright.vectors.kernels import as_matrix, best_pairs
from martwright.vectors.slices import slice_batches

BROADCAST_ROWS = 2_048
BLOCK_ROWS = 16_384

_CONSUMED = ("group", "query", "embedding")

MatchFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for matching entries to queries.

    Ties go to the smaller ``tie_break`` value; if ``decimals`` is set, scores are compared after rounding
    to that many places. If ``asked_at`` names a query column, matching is point-in-time and only includes
    entries with ``visible_after < asked_at <= visible_until``. Queries are broadcast only if their actual
    row count is at most ``broadcast_rows``, and entries at most four times that; otherwise each task is
    limited to roughly ``block_rows`` rows from each side.
    """

    k: int = 5
    tie_break: str = "vector_id"
    decimals: int | None = None
    asked_at: str | None = None
    broadcast_rows: int = BROADCAST_ROWS
    block_rows: int = BLOCK_ROWS


def _match_batch_pair(
    queries: pa.Table, entries: pa.Table, how: MatchConfig, columns: list[str]
) -> pa.Table:
    """Return the top ``k`` entries in each query's group, within one pair of batches."""
    queries, entries = queries.combine_chunks(), entries.combine_chunks()
    entry_order = pc.sort_indices(entries[how.tie_break]).to_numpy().astype(int)
    query_groups = queries["group"].to_numpy()
    entry_groups = entries["group"].to_numpy()[entry_order]
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for group in np.intersect1d(query_groups, entry_groups):
        query_rows, entry_rows = (
            np.flatnonzero(query_groups == group),
            entry_order[entry_groups == group],
        )
        visibility = how.asked_at and (
            queries[how.asked_at].to_numpy()[query_rows],
            *(
                entries[bound].to_numpy()[entry_rows]
                for bound in ("visible_after", "visible_until")
            ),
        )
        matrices = as_matrix(queries["query"].take(query_rows)), as_matrix(
            entries["embedding"].take(entry_rows)
        )
        rows, hits, scores = best_pairs(*matrices, how.k, how.decimals, visibility)
        results.append((query_rows[rows], entry_rows[hits], scores))
    rows, hits, scores = (np.concatenate(part) for part in zip(*results))
    passthrough_columns = {
        name: (
            queries[name].take(rows)
            if name in queries.column_names
            else entries[name].take(hits)
        )
        for name in columns
    }
    return pa.table({**passthrough_columns, "score": scores})


def _collect_if_small(df: DataFrame, most_rows: int) -> pa.Table | None:
    table = df.limit(most_rows + 1).toArrow()
    return table if table.num_rows <= most_rows else None


def _broadcast_match(
    small: pa.Table, large: DataFrame, match: MatchFunction, schema: StructType
) -> DataFrame:
    """Broadcast ``small`` and match each batch of ``large`` without a shuffle, scanning only the groups in ``small``."""
    broadcast_table = large.sparkSession.sparkContext.broadcast(small.combine_chunks())

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from match(broadcast_table.value, pa.table(batch)).to_batches()

    return large.filter(
        col("group").isin(small["group"].unique().to_pylist())
    ).mapInArrow(match_batches, schema)


def match_by_group(
    queries: DataFrame,
    entries: DataFrame,
    match: MatchFunction,
    schema: StructType,
    how: MatchConfig,
    few_entries: bool = False,
) -> DataFrame:
    """Call ``match`` on bounded batches that cover each query-entry pair in the same ``group`` exactly once."""
    if (
        few_entries
        and (small_table := _collect_if_small(entries, 4 * how.broadcast_rows))
        is not None
    ):
        return _broadcast_match(
            small_table,
            queries,
            lambda entry_batch, query_batch: match(query_batch, entry_batch),
            schema,
        )
    if (small_table := _collect_if_small(queries, how.broadcast_rows)) is not None:
        return _broadcast_match(small_table, entries, match, schema)
    query_key = struct(*(name for name in queries.columns if name not in _CONSUMED))
    return block_nested_loop_join(
        queries,
        entries,
        "group",
        (query_key, how.tie_break),
        match,
        schema,
        how.block_rows,
    )


def top_k_candidates_by_group(
    queries: DataFrame, entries: DataFrame, how: MatchConfig, few_entries: bool = False
) -> DataFrame:
    """Return a superset of each query's top ``k`` entries among those with the same integer ``group``.

    The result has ``score`` and all columns from both sides except ``group``, ``query`` and ``embedding``.
    ``few_entries`` is a hint to check whether the entries are small enough to broadcast.
    """
    fields = [
        field
        for field in (*queries.schema, *entries.schema)
        if field.name not in _CONSUMED
    ]
    schema = StructType([*fields, StructField("score", DoubleType())])
    columns = [field.name for field in fields]

    def match(query_batch: pa.Table, entry_batch: pa.Table) -> pa.Table:
        return _match_batch_pair(query_batch, entry_batch, how, columns)

    return match_by_group(queries, entries, match, schema, how, few_entries)


def rank_hits(candidates: DataFrame, query_id: str, how: MatchConfig) -> DataFrame:
    """Return each query's top ``k`` candidates, with their rank in ``hit_rank``."""
    sort_key = col("score") if how.decimals is None else F.round("score", how.decimals)
    return top_k_per_group(
        candidates, [query_id], [sort_key.desc(), how.tie_break], how.k, "hit_rank"
    )


def vector_top_k(
    entries: DataFrame,
    queries: DataFrame,
    query_id: str,
    how: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each query's top ``k`` entries by dot product, with ``hit_rank``, ``score`` and the entry's columns.

    If the queries can be broadcast, the entries are scanned once and only each batch's top hits are shuffled.
    """
    single_group = lit(0)
    candidates = top_k_candidates_by_group(
        queries.withColumn("group", single_group),
        entries.withColumn("group", single_group),
        how,
    )
    return rank_hits(candidates, query_id, how)
