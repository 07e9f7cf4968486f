"""Hash-sharded tables where a change rewrites only the shards that contain deleted or updated rows."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType

from martwright.operators.joins import IdSet
from martwright.sinks.layouts import SHARD_MARK, Shards
from martwright.sinks.warehouse import Load, Warehouse, live_shards

# Reshard when the target shard count reaches this multiple of the current one; the table has by then grown at least 4x.
_RESHARD_FACTOR = 4


@dataclass(frozen=True)
class ShardedTable:
    """A table hash-partitioned on ``key``. A table stored in another layout is sharded on its first change."""

    warehouse: Warehouse
    name: str
    key: str
    sorted_by: str | None = None
    page_rows: int | None = None

    def layout(self) -> Shards | None:
        """Return the table's shard layout, or ``None`` if it is not sharded yet."""
        stored_layout = self.warehouse.layout(self.name)
        return stored_layout if isinstance(stored_layout, Shards) else None

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the given shards."""
        return self.warehouse.read(self.name, shards=shards)

    def lookup(self, keys_df: DataFrame, expected: bool = False) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``. For shards with no match, only the key column is read.

        Identifying those shards takes an extra scan, which is skipped if the keys are ``expected`` to exist.
        """
        if not self.warehouse.locations(self.name):
            return self.read()
        ids = IdSet.of(keys_df, self.key)
        layout = self.layout()
        if layout is None:
            return ids.rows_in(self.read())
        candidate_shards = layout.of(ids.ids)
        matching_shards = (
            candidate_shards
            if expected
            else layout.of(ids.rows_in(self.read(candidate_shards)))
        )
        return ids.rows_in(self.read(matching_shards))

    def picker(self) -> Callable[[DataFrame], DataFrame]:
        """Return a function that applies ``Shards.picked`` to the current snapshot. Requires ``page_rows``."""
        latest_part = self.warehouse.newest_part(self.name)
        locations = self.warehouse.locations(self.name)
        scan_schema = StructType(
            [*latest_part.schema, StructField(SHARD_MARK, IntegerType())]
        )
        scan_df = self.warehouse.scan(
            replace(latest_part, schema=scan_schema), locations
        )
        return lambda keys_df: (
            latest_part.layout.picked(scan_df, keys_df)
            if locations
            else scan_df.drop(SHARD_MARK)
        )

    def replace(self, load: Load, df: DataFrame, size: int) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows. ``size`` is the estimated row count."""
        return load.replace(
            self.name,
            df,
            layout=Shards.for_size(self.key, size, self.sorted_by, self.page_rows),
        )

    def change(
        self,
        load: Load,
        removed: DataFrame,
        added: DataFrame,
        id_col: str | None = None,
    ) -> None:
        """Delete ``removed`` and insert ``added`` as part of ``load``. Both DataFrames are read twice.

        ``removed`` must contain the key column, plus ``id_col`` if other rows with the same key should be
        kept. Shards with deletes are rewritten; for all other shards, the new rows are appended.
        """
        layout = self.layout()
        removed_ids = IdSet.of(removed, id_col or self.key)
        if layout is None:
            size = self.read().count()
        else:
            size = sum(
                sum(sizes.values())
                for _, sizes in live_shards(self.warehouse.parts(self.name))
            )
        num_added = added.count()
        if (
            layout is None
            or Shards.for_size(self.key, size + num_added).count
            >= _RESHARD_FACTOR * layout.count
        ):
            schema = self.warehouse.schema(self.name)
            cols_with_metadata = (
                col(field.name).alias(field.name, metadata=field.metadata)
                for field in schema
            )
            self.replace(
                load,
                removed_ids.rows_outside(self.read())
                .unionByName(added)
                .select(*cols_with_metadata),
                size + num_added,
            )
        elif removed_ids.size or num_added:
            affected_shards = layout.of(removed) if removed_ids.size else set()
            load.append(
                self.name,
                removed_ids.rows_outside(self.read(affected_shards)).unionByName(added),
                affected_shards,
            )
        else:
            load.row_counts[self.name] = 0
