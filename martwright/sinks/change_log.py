"""Merge-on-read sink for streams that update previously published rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, lit, rank

from martwright.operators.columns import conform_columns, union_by_name
from martwright.operators.joins import IdSet
from martwright.sinks.warehouse import Load, Warehouse

# Compact once recent rows reach this fraction of the base table, so each row is rewritten about five times.
_MAX_RECENT_FRACTION = 0.25


@dataclass(frozen=True)
class ChangeLog:
    """A keyed table that batches upsert into by appending to ``<name>_recent``, without reading existing rows.

    Reads merge recent rows with the matching rows of the base table ``<name>``. By default, each key keeps
    the rows of its latest ``revision``; ``merge`` overrides how revisions are combined.
    """

    warehouse: Warehouse
    name: str
    schema: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None
    min_settling_rows: int = 100_000

    def _merged(self, revisions_df: DataFrame) -> DataFrame:
        if self.merge is not None:
            return conform_columns(self.merge(revisions_df), self.schema)
        revision_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc_nulls_last("revision"))
        )
        return conform_columns(
            revisions_df.withColumn("_age", revision_rank).filter("_age = 1"),
            self.schema,
        )

    def _size(self, table: str) -> int:
        latest_part = self.warehouse.newest_part(table)
        return latest_part.rows_before + latest_part.rows if latest_part else 0

    def settled(self) -> DataFrame:
        """Return the base table as of the last compaction."""
        return self.warehouse.read(self.name, if_absent=self.schema)

    def recent(self) -> DataFrame:
        """Return the rows appended since the last compaction, with their ``revision``."""
        return self.warehouse.read(
            f"{self.name}_recent", if_absent=f"{self.schema}, revision bigint"
        )

    def read(self) -> DataFrame:
        """Return the current rows. Base rows with no recent match on the first key column are not shuffled."""
        if not self._size(self.name):
            return self._merged(self.recent())
        base_df, recent_df = self.settled(), self.recent()
        updated_ids = IdSet.of(recent_df, self.keys[0])
        return updated_ids.rows_outside(base_df).unionByName(
            self._merged(union_by_name([updated_ids.rows_in(base_df), recent_df]))
        )

    def append(self, load: Load, df: DataFrame) -> None:
        """Add a revision of the keys in ``df`` as part of ``load``, compacting if needed. ``df`` is read once."""
        revision_df = conform_columns(df, self.schema).withColumn(
            "revision", lit(load.number).cast("bigint")
        )
        recent_table = f"{self.name}_recent"
        if self._size(recent_table) < max(
            _MAX_RECENT_FRACTION * self._size(self.name), self.min_settling_rows
        ):
            load.append(recent_table, revision_df)
        else:
            load.replace(
                self.name,
                self._merged(
                    union_by_name([revision_df, self.recent(), self.settled()])
                ),
            )
            load.declare(recent_table, revision_df.schema)
