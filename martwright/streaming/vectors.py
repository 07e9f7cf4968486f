"""Streaming vector upserts and queries.

The latest upsert and write count for an ID can be merged across batches in any order.
These jobs therefore keep no state besides the collection itself, and a batch of upserts does not read it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.columns import conform_columns, union_by_name
from martwright.operators.joins import broadcast_if_small, lookup_by_ids
from martwright.operators.ordering import add_next_in_group
from martwright.session import run_concurrently
from martwright.sinks.change_log import ChangeLog
from martwright.sinks.tables import create_table_if_absent
from martwright.sinks.warehouse import Load, Warehouse
from martwright.streaming.runner import run_stream
from martwright.vectors.collection import (
    COLLECTION_SCHEMA,
    DIMENSION,
    get_logged_queries,
    get_logged_upserts,
    split_upserts,
)
from martwright.vectors.search import MatchConfig, vector_top_k

QUERY_RESULTS = "vector_answers"
REJECTED_UPSERTS = "vector_upserts_refused"

_QUERY_RESULTS_SCHEMA = (
    "query_seq bigint, hit_rank int, vector_id string, upsert_seq bigint, score double"
)
_MAX_SEQ = 2**63 - 1


def _merge_writes(writes: DataFrame) -> DataFrame:
    merged = writes.groupBy("vector_id").agg(
        max_by(struct("seq", "embedding", "metadata"), "seq").alias("winner"),
        F.sum("write_count").alias("write_count"),
    )
    return merged.select("vector_id", "winner.*", "write_count")


def live_collection(warehouse: Warehouse) -> ChangeLog:
    """Return the collection maintained by these jobs, including each ID's ``write_count``."""
    schema = f"{COLLECTION_SCHEMA}, write_count bigint"
    return ChangeLog(warehouse, "vectors_live", schema, ["vector_id"], _merge_writes)


def _merge_upserts(
    collection: ChangeLog, dim: int, batch: DataFrame, load: Load
) -> None:
    accepted, rejected = split_upserts(get_logged_upserts(batch), dim)
    entries = _merge_writes(accepted.withColumn("write_count", lit(1)))
    write_tasks = [
        partial(collection.append, load, entries),
        partial(load.append, REJECTED_UPSERTS, rejected),
    ]
    run_concurrently(batch.sparkSession, write_tasks)


def maintain_collection(
    requests: DataFrame,
    warehouse: Warehouse,
    dim: int = DIMENSION,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a collection from upserts arriving in any order, keeping the highest ``seq`` for each ID."""
    collection = live_collection(warehouse)
    return run_stream(
        requests,
        warehouse,
        collection.name,
        partial(_merge_upserts, collection, dim),
        every,
    )


def _answer_queries(
    collection: ChangeLog, dim: int, k: int, batch: DataFrame, load: Load
) -> None:
    queries, (accepted, _) = get_logged_queries(batch, dim), split_upserts(
        get_logged_upserts(batch), dim
    )
    if queries.isEmpty():
        return
    version_key = ["vector_id", "seq"]
    recent_writes = union_by_name([collection.recent(), accepted])
    versions = union_by_name([collection.settled(), recent_writes]).select(
        *version_key, "embedding"
    )
    # Only recently written IDs can have superseded versions. All other embeddings are scored without a shuffle.
    affected_versions = lookup_by_ids(
        versions.select(version_key), recent_writes, "vector_id"
    )
    superseded = add_next_in_group(
        affected_versions, "vector_id", "seq", "visible_until"
    ).filter(isnotnull("visible_until"))
    intervals = versions.join(
        broadcast_if_small(superseded), version_key, "left"
    ).withColumnRenamed("seq", "visible_after")
    entries = intervals.withColumn(
        "visible_until", coalesce("visible_until", lit(_MAX_SEQ))
    )
    hits = vector_top_k(
        entries, queries, "query_seq", MatchConfig(k, asked_at="query_seq")
    )
    load.append(
        QUERY_RESULTS,
        conform_columns(hits, _QUERY_RESULTS_SCHEMA, {"upsert_seq": "visible_after"}),
    )


def serve_queries(
    requests: DataFrame,
    warehouse: Warehouse,
    dim: int = DIMENSION,
    k: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Apply upserts that arrive in ``seq`` order, and run each query against the collection as of its ``seq``.

    Each version of an entry is visible from its upsert until the next upsert for the same ID, so all queries
    in a batch are answered in one scan. Batches without queries skip the scan.
    """
    collection = live_collection(warehouse)
    create_table_if_absent(warehouse, QUERY_RESULTS, _QUERY_RESULTS_SCHEMA)

    def process_batch(batch: DataFrame, load: Load) -> None:
        query_task = partial(_answer_queries, collection, dim, k, batch, load)
        run_concurrently(
            warehouse.spark,
            [query_task, partial(_merge_upserts, collection, dim, batch, load)],
        )

    return run_stream(requests, warehouse, QUERY_RESULTS, process_batch, every)
