"""Jobs that maintain stored vector collections, and the cells and indexes built from them.

A collection is sharded by ID. New entries are appended, updating or deleting an entry rewrites its shard, and
upserting an unchanged entry is a no-op. If the collection has an index, both are updated atomically.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from martwright.operators.columns import empty_table
from martwright.operators.ordering import dedup_keep_last
from martwright.session import cached, run_concurrently, written_out
from martwright.sinks.sharded import ShardedTable
from martwright.sinks.tables import materialize_table
from martwright.sinks.warehouse import Load, Warehouse
from martwright.vectors.cells import fit_cells
from martwright.vectors.collection import (
    COLLECTION_SCHEMA,
    DIMENSION,
    find_changed_entries,
    find_noop_deletes,
    get_logged_queries,
    split_changes,
    split_upserts,
    upsert_vectors,
)
from martwright.vectors.index import VectorIndex
from martwright.vectors.stored import (
    StoredTree,
    get_index_kind,
    get_index,
    create_index,
)


@dataclass(frozen=True)
class ChangeReport:
    """Counts of upserted and removed entries (an update counts as both), and of rows written per table."""

    upserted: int
    removed: int
    written: dict[str, int]


def get_collection_table(warehouse: Warehouse, name: str) -> ShardedTable:
    """Return the sharded table that stores a collection's entries."""
    return ShardedTable(warehouse, name, "vector_id")


def _get_dimension(warehouse: Warehouse, name: str) -> int:
    return warehouse.schema(name)["embedding"].metadata["dimension"]


def create_collection(warehouse: Warehouse, name: str, dim: int = DIMENSION) -> None:
    """Create an empty collection with a fixed dimension, replacing any existing collection of the same name."""
    empty_df = empty_table(warehouse.spark, COLLECTION_SCHEMA).withMetadata(
        "embedding", {"dimension": dim}
    )
    with warehouse.load(name) as load:
        load.declare(name, empty_df.schema)
        if kind := get_index_kind(warehouse, name):
            create_index(load, name, empty_df, kind)


def write_collection(
    load: Load,
    name: str,
    upserts: DataFrame,
    dim: int,
    unique_ids: bool = False,
    index: str | None = None,
) -> None:
    """Overwrite a collection as part of ``load``, and build an index of kind ``index`` or of its existing kind.

    Set ``unique_ids`` if the IDs are known to be unique, to skip deduplication and avoid one shuffle of the vectors.
    """
    accepted, rejected = split_upserts(upserts, dim)
    entries = (
        accepted if unique_ids else dedup_keep_last(accepted, ["vector_id"], ["seq"])
    )
    table = get_collection_table(load.warehouse, name)
    annotated = entries.withMetadata("embedding", {"dimension": dim})
    writes = [
        partial(table.replace, load, annotated, upserts.count()),
        partial(load.replace, f"{name}_refused", rejected),
    ]
    stored, _ = run_concurrently(load.warehouse.spark, writes)
    if kind := index or get_index_kind(load.warehouse, name):
        create_index(load, name, stored, kind)


def build_vector_table(
    warehouse: Warehouse,
    name: str,
    upserts: DataFrame,
    dim: int = DIMENSION,
    index: str | None = None,
) -> dict[str, int]:
    """Atomically drop, recreate and populate a collection, so that searches never see it empty."""
    with warehouse.load(name) as load:
        write_collection(load, name, upserts, dim, index=index)
    return load.row_counts


def _replace_entries(
    load: Load,
    name: str,
    before: DataFrame,
    after: DataFrame,
    reports: dict[str, DataFrame],
) -> ChangeReport:
    """Replace the stored entries in ``before`` with those in ``after``, skipping unchanged entries."""
    spark = load.warehouse.spark
    tables = [get_collection_table(load.warehouse, name)]
    diffs = find_changed_entries(before, after).select(
        "vector_id"
    ), find_changed_entries(after, before)
    writes = [
        *(partial(written_out, df) for df in diffs),
        partial(load.write_all, reports),
    ]
    removed, added, _ = run_concurrently(spark, writes)
    counts = added.count(), removed.count()
    if get_index_kind(load.warehouse, name):
        tables.append(get_index(load.warehouse, name))
    if any(counts):
        run_concurrently(
            spark, [partial(table.change, load, removed, added) for table in tables]
        )
    return ChangeReport(*counts, load.row_counts)


def apply_upserts(warehouse: Warehouse, name: str, upserts: DataFrame) -> ChangeReport:
    """Merge upserts into a stored collection, keeping the new or existing row with the highest ``seq`` per ID.

    Upserts with no ID, or with a vector that is invalid for the collection, are recorded in ``<name>_refused``.
    """
    accepted, rejected = split_upserts(upserts, _get_dimension(warehouse, name))
    before = get_collection_table(warehouse, name).lookup(accepted)
    with cached(before), warehouse.load(name) as load:
        return _replace_entries(
            load,
            name,
            before,
            upsert_vectors(before, accepted),
            {f"{name}_refused": rejected},
        )


def apply_changes(warehouse: Warehouse, name: str, changes: DataFrame) -> ChangeReport:
    """Apply a changelog of deletes and upserts to a stored collection.

    The latest change per ID takes precedence, so replaying a changelog changes no entries. ``<name>_refused``
    records the rejected changes, and ``<name>_idle_deletions`` the deletes that matched no entry.
    """
    accepted, rejected = split_changes(changes, _get_dimension(warehouse, name))
    # Materialize once: most steps below need only the IDs and their order, but would each reread and revalidate all vectors.
    accepted = written_out(accepted)
    before = get_collection_table(warehouse, name).lookup(accepted)
    with cached(before), warehouse.load(f"{name}-changes") as load:
        after = (
            dedup_keep_last(accepted, ["vector_id"], ["seq"])
            .filter("NOT is_deletion")
            .select(before.columns)
        )
        reports = {
            f"{name}_refused": rejected,
            f"{name}_idle_deletions": find_noop_deletes(before, accepted),
        }
        return _replace_entries(load, name, before, after, reports)


def publish_cells(
    warehouse: Warehouse, name: str, collection: DataFrame, k: int = 16
) -> DataFrame:
    """Cluster a collection into cells, then write the centroids and the entries partitioned by cell."""
    with cached(collection), warehouse.load(f"{name}-cells") as load:
        cells = fit_cells(collection, k)
        load.replace(f"{name}_centres", cells.table(warehouse.spark))
        return load.replace(
            f"{name}_by_cell",
            cells.assign(collection).hint("rebalance", "cell"),
            ["cell"],
        )


def publish_index(
    warehouse: Warehouse, name: str, collection: DataFrame, kind: str = "tree"
) -> None:
    """Build and store the search index of a collection."""
    with cached(collection), warehouse.load(f"{name}-index") as load:
        create_index(load, name, collection, kind)


def load_index(warehouse: Warehouse, name: str) -> VectorIndex:
    """Load the tree index written by ``publish_index``."""
    return StoredTree(warehouse, name).read()


def answer_queries(
    warehouse: Warehouse, name: str, requests: DataFrame, k: int = 5
) -> DataFrame:
    """Run the queries in a request log against a collection's index, and write the hits to ``<name>_answers``."""
    hits = get_index(warehouse, name).search(
        get_logged_queries(requests, _get_dimension(warehouse, name)), "query_seq", k
    )
    return materialize_table(warehouse, f"{name}_answers", hits)
