"""Vector indexes stored as sharded tables alongside their collection and updated incrementally."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame

from martwright.operators.columns import union_by_name
from martwright.operators.joins import (
    IdSet,
    broadcast_if_small,
    lookup_by_ids,
    anti_join_ids,
)
from martwright.session import run_concurrently, written_out
from martwright.sinks.sharded import ShardedTable
from martwright.sinks.warehouse import Load, Warehouse
from martwright.vectors import index as trees
from martwright.vectors.coded import QuantizedIndex, encode_leaves, search_codes
from martwright.vectors.inverted import build_postings, search_postings
from martwright.vectors.quantiser import Quantiser, standard_quantiser
from martwright.vectors.search import MatchConfig

# Shard key of each table in a tree index.
_TREE_TABLE_KEYS = {"nodes": "group", "entries": "group", "copies": "vector_id"}
# Fetching a single vector reads a whole page of this many vectors.
_VECTORS_PER_PAGE = 8

DeferredWrites = list[Callable[[], object]]


class StoredIndex(Protocol):
    """An index written in the same load as its collection, so the two are always consistent."""

    def build(self, load: Load, collection: DataFrame) -> None:
        """Index all entries, replacing any existing index."""

    def change(self, load: Load, removed: DataFrame, added: DataFrame) -> None:
        """Delete the ids in ``removed`` and insert the entries in ``added``."""

    def search(self, queries: DataFrame, query_id: str, k: int) -> DataFrame:
        """Return the ``hit_rank``, ``vector_id`` and exact ``score`` of the top matches found for each ``query``."""


@dataclass(frozen=True)
class StoredTree:
    """K-means tree index (``vectors.index``) for dense vectors. A node's children or entries share one shard."""

    warehouse: Warehouse
    collection: str

    def _tables(self) -> list[ShardedTable]:
        return [
            ShardedTable(self.warehouse, f"{self.collection}_index_{part}", key)
            for part, key in _TREE_TABLE_KEYS.items()
        ]

    def read(self) -> trees.VectorIndex:
        """Read the current version of the index."""
        tables = dict(zip(_TREE_TABLE_KEYS, self._tables()))
        layouts = {
            part: table.layout()
            for part, table in tables.items()
            if self.warehouse.locations(table.name)
        }
        return trees.VectorIndex(*(table.read() for table in tables.values()), layouts)

    def _first_writes(
        self, load: Load, index: trees.VectorIndex, num_nodes: int, num_vectors: int
    ) -> DeferredWrites:
        parts = zip(
            self._tables(),
            (index.nodes, index.entries, index.copies),
            (num_nodes, num_vectors, num_vectors),
        )
        return [
            partial(table.replace, load, df, row_count)
            for table, df, row_count in parts
        ]

    def build(self, load: Load, collection: DataFrame) -> None:
        index = trees.build_index(collection)
        run_concurrently(
            self.warehouse.spark,
            self._first_writes(load, index, index.nodes.count(), collection.count()),
        )

    def _leaf_writes(
        self, load: Load, before: DataFrame, after: DataFrame
    ) -> DeferredWrites:
        """Return any extra writes needed when the entries of some leaves change from ``before`` to ``after``."""
        return []

    def _moves(
        self,
        index: trees.VectorIndex,
        removed: DataFrame,
        incoming: DataFrame,
        new_ids: DataFrame,
    ) -> list[DataFrame]:
        """Return the vectors no longer referenced by any id and those new to the index, each with its leaf."""
        _, _, copies = self._tables()
        affected_ids = IdSet.of(
            union_by_name([copies.lookup(removed, expected=True), new_ids]), "entry"
        )
        referenced = union_by_name(
            [
                anti_join_ids(affected_ids.rows_in(index.copies), removed, "vector_id"),
                new_ids,
            ]
        )
        existing = written_out(
            affected_ids.rows_in(index.entries.select("entry", "group"))
        )
        changes = anti_join_ids(
            existing, referenced, "entry"
        ), trees.assign_to_nearest_leaves(
            index, anti_join_ids(incoming, existing, "entry")
        )
        return run_concurrently(
            self.warehouse.spark, [partial(written_out, df) for df in changes]
        )

    def change(self, load: Load, removed: DataFrame, added: DataFrame) -> None:
        """Apply deletes and inserts, fully reading only the leaves that gain or lose a vector.

        These leaves have their statistics recomputed and are split if full. Their ancestors are then
        updated, and empty nodes are removed.
        """
        (nodes, entries, copies), index, incoming = (
            self._tables(),
            self.read(),
            trees.with_entry_id(added),
        )
        new_ids = written_out(incoming.drop("embedding"))
        orphans, new_entries = self._moves(index, removed, incoming, new_ids)
        before = entries.lookup(union_by_name([orphans, new_entries]), expected=True)
        rebuilt_nodes, after = trees.rebuild_leaves(
            index, anti_join_ids(before, orphans, "entry").unionByName(new_entries)
        )

        def update_entries() -> None:
            # An existing vector only moves when its leaf is split, so other leaves need not be reread.
            split_leaves = broadcast_if_small(
                rebuilt_nodes.filter("NOT is_leaf").selectExpr("node AS group")
            )
            child_nodes = broadcast_if_small(
                rebuilt_nodes.join(split_leaves, "group", "left_semi").selectExpr(
                    "node AS group"
                )
            )
            deletes = union_by_name(
                [
                    orphans,
                    before.select("entry", "group").join(
                        split_leaves, "group", "left_semi"
                    ),
                ]
            )
            inserts = union_by_name(
                [
                    new_entries.join(split_leaves, "group", "left_anti"),
                    after.join(child_nodes, "group", "left_semi"),
                ]
            )
            entries.change(load, written_out(deletes), written_out(inserts), "entry")

        def update_nodes() -> None:
            updated_nodes = trees.recompute_affected_nodes(
                index, rebuilt_nodes, orphans
            )
            nodes.change(
                load,
                lookup_by_ids(index.nodes, updated_nodes, "node"),
                updated_nodes.filter("size > 0"),
                "node",
            )

        writes = [
            update_entries,
            update_nodes,
            partial(copies.change, load, removed, new_ids),
        ]
        run_concurrently(
            self.warehouse.spark, [*writes, *self._leaf_writes(load, before, after)]
        )

    def search(self, queries: DataFrame, query_id: str, k: int) -> DataFrame:
        return trees.search_index(self.read(), queries, query_id, how=MatchConfig(k))


@dataclass(frozen=True)
class StoredCodes(StoredTree):
    """Tree index searched by quantised codes (``vectors.coded``). Vectors use small pages for point lookups."""

    def _tables(self) -> list[ShardedTable]:
        nodes, entries, copies = super()._tables()
        return [
            nodes,
            replace(entries, sorted_by="entry", page_rows=_VECTORS_PER_PAGE),
            copies,
        ]

    def _codes(self) -> ShardedTable:
        return ShardedTable(self.warehouse, f"{self.collection}_index_codes", "group")

    def _codebook_file(self, storage: Warehouse | Load) -> str:
        return f"{storage.folder(f'{self.collection}_index_codebook')}/codebook.json"

    def _quantiser(self) -> Quantiser:
        return Quantiser.from_json(
            self.warehouse.files.read(self._codebook_file(self.warehouse))
        )

    def read(self) -> QuantizedIndex:
        tree, codes, (_, entries, _) = super().read(), self._codes(), self._tables()
        layouts = (
            {**tree.layouts, "codes": codes.layout()}
            if self.warehouse.locations(codes.name)
            else tree.layouts
        )
        tables = tree.nodes, tree.entries, tree.copies
        return QuantizedIndex(
            *tables,
            layouts,
            codes=codes.read(),
            quantiser=self._quantiser(),
            pick=entries.picker(),
        )

    def _first_writes(
        self, load: Load, index: trees.VectorIndex, num_nodes: int, num_vectors: int
    ) -> DeferredWrites:
        quantiser = standard_quantiser()
        self.warehouse.files.write(self._codebook_file(load), quantiser.to_json())
        write_codes = partial(
            self._codes().replace,
            load,
            encode_leaves(index.entries, quantiser),
            num_nodes,
        )
        return [
            *super()._first_writes(load, index, num_nodes, num_vectors),
            write_codes,
        ]

    def _leaf_writes(
        self, load: Load, before: DataFrame, after: DataFrame
    ) -> DeferredWrites:
        def update_codes() -> None:
            self._codes().change(
                load, before, written_out(encode_leaves(after, self._quantiser()))
            )

        return [update_codes]

    def search(self, queries: DataFrame, query_id: str, k: int) -> DataFrame:
        return search_codes(self.read(), queries, query_id, how=MatchConfig(k))


@dataclass(frozen=True)
class StoredPostings:
    """Inverted index (``vectors.inverted``) for sparse vectors. Each shard is sorted by slot."""

    warehouse: Warehouse
    collection: str

    def _table(self) -> ShardedTable:
        return ShardedTable(
            self.warehouse,
            f"{self.collection}_index_postings",
            "vector_id",
            sorted_by="slot",
        )

    def build(self, load: Load, collection: DataFrame) -> None:
        postings = build_postings(collection)
        self._table().replace(load, postings, postings.count())

    def change(self, load: Load, removed: DataFrame, added: DataFrame) -> None:
        self._table().change(load, removed, build_postings(added))

    def search(self, queries: DataFrame, query_id: str, k: int) -> DataFrame:
        return search_postings(self._table().read(), queries, query_id, k)


INDEX_KINDS = {"tree": StoredTree, "codes": StoredCodes, "postings": StoredPostings}


def create_index(load: Load, name: str, collection: DataFrame, kind: str) -> None:
    """Build one of ``INDEX_KINDS`` over a collection's entries and register it as the collection's index."""
    INDEX_KINDS[kind](load.warehouse, name).build(load, collection)
    load.warehouse.files.write(f"{load.folder(f'{name}_index')}/kind", kind)


def get_index_kind(warehouse: Warehouse, name: str) -> str | None:
    """Return the ``INDEX_KINDS`` key of a collection's index, or ``None`` if it has no index."""
    metadata_name = f"{name}_index"
    return (
        warehouse.files.read(f"{warehouse.folder(metadata_name)}/kind")
        if warehouse.exists(metadata_name)
        else None
    )


def get_index(warehouse: Warehouse, name: str) -> StoredIndex:
    """Return a collection's index, raising ``LookupError`` if it has none."""
    if (kind := get_index_kind(warehouse, name)) is None:
        raise LookupError(f"{name} has no index in {warehouse.root}")
    return INDEX_KINDS[kind](warehouse, name)
