"""Joins and aggregations on bucketed tables that avoid shuffling previously loaded rows.

Spark supports bucketing only through its catalog, so each table is registered as an external table with one
partition per load. The warehouse remains the source of truth for published data: each scan selects its loads
explicitly, and catalog entries lost with a session are recreated on demand.
"""

from __future__ import annotations

import hashlib
import operator
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull

from martwright.operators.columns import union_by_name
from martwright.sinks.layouts import MAX_HOT_KEYS, Buckets, catalog_name
from martwright.sinks.warehouse import Load, Part, Warehouse

# Maximum rows per bucket on the build side of a hash join. Larger inputs use a sort-merge join.
HASHED_ROWS = 2_000_000


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class BucketedTable:
    """A view over some or all ``parts`` of a bucketed table, used as input to ``apply_by_key``."""

    warehouse: Warehouse
    newest: Part
    parts: Sequence[Part]
    keys_from: Sequence[BucketedTable] = ()
    is_hashed: bool = False

    @classmethod
    def stored(
        cls, warehouse: Warehouse, table: str, load: Load | None = None
    ) -> BucketedTable:
        """Return the published table, including any changes staged in ``load``."""
        parts = warehouse.parts(table)
        if load is not None and (staged_part := load.parts.get(table)):
            parts = (
                [staged_part]
                if staged_part.folder == load.folder(table)
                else [*parts, staged_part]
            )
        if not parts or not isinstance(parts[-1].layout, Buckets):
            raise LookupError(f"{warehouse.root} has no bucketed table {table!r}")
        return cls(warehouse, parts[-1], [part for part in parts if part.rows])

    @property
    def key(self) -> str:
        """The name of the bucketing column."""
        return self.newest.layout.key

    def after_load(self, load_number: int) -> BucketedTable:
        """Keep only the parts that contain rows loaded after ``load_number``."""
        return replace(
            self, parts=[part for part in self.parts if part.last_load > load_number]
        )

    def reaching_past(self, cutoff: date) -> BucketedTable:
        """Keep only the parts that may contain rows dated after ``cutoff``."""
        matching_parts = [
            part
            for part in self.parts
            if not part.last_day or part.last_day > cutoff.isoformat()
        ]
        return replace(self, parts=matching_parts)

    def with_keys_of(self, *tables: BucketedTable) -> BucketedTable:
        """Keep only the rows whose key appears in any of the smaller ``tables`` (a semi join)."""
        return replace(self, keys_from=tables)

    def hashed(self) -> BucketedTable:
        """Use this table as the build side of a hash join if it is small enough, to avoid sorting the other side."""
        return replace(self, is_hashed=True)

    def _hashed_if_small(
        self, df: DataFrame, sources: Sequence[BucketedTable]
    ) -> DataFrame:
        row_count = sum(part.rows for table in sources for part in table.parts)
        return (
            df.hint("shuffle_hash")
            if row_count <= HASHED_ROWS * self.newest.layout.count
            else df
        )

    def _files(self) -> DataFrame:
        return self.warehouse.scan(self.newest, [part.folder for part in self.parts])

    def _buckets(self) -> DataFrame:
        spark = self.warehouse.spark
        schema = self.newest.schema
        layout = self.newest.layout
        table_dir = self.warehouse.files.absolute(self.newest.folder.rpartition("/")[0])
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        ddl = (
            f"({columns}, load_id string) USING parquet PARTITIONED BY (load_id) "
            f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {layout.count} BUCKETS LOCATION {_quote_sql_string(table_dir)}"
        )
        table_name = catalog_name(
            spark, f"table_{hashlib.sha256(ddl.encode()).hexdigest()[:32]}"
        )
        load_ids = [part.folder.rpartition("/")[2] for part in self.parts]
        partitions = (
            f"PARTITION (load_id = {_quote_sql_string(load_id)}) LOCATION {_quote_sql_string(f'{table_dir}/{load_id}')}"
            for load_id in load_ids
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {ddl}")
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}")
        return (
            spark.table(table_name)
            .filter(col("load_id").isin(load_ids))
            .drop("load_id")
        )

    def rows_by_bucket(self, but_for: Sequence[str]) -> DataFrame:
        """Read with one task per bucket, excluding null keys and the keys in ``but_for``.

        Files are sorted by key, so the scan can skip the Parquet pages of excluded keys.
        """
        key_filter = reduce(
            operator.and_,
            (col(self.key) != key for key in but_for),
            isnotnull(self.key),
        )
        df = (self._buckets() if self.parts else self._files()).filter(key_filter)
        if self.keys_from:
            keys_df = union_by_name(
                table._files().select(self.key) for table in self.keys_from
            ).filter(key_filter)
            # Match the bucket count; with more partitions, Spark would shuffle the bucketed side too.
            repartitioned_df = keys_df.repartition(self.newest.layout.count, self.key)
            df = df.join(
                self._hashed_if_small(repartitioned_df, self.keys_from),
                self.key,
                "left_semi",
            )
        return self._hashed_if_small(df, [self]) if self.is_hashed else df

    def rows_of_keys(self, keys: Sequence[str]) -> DataFrame:
        """Read the rows for a few keys with a regular file scan, so parallelism scales with data size."""
        df = self._files().filter(col(self.key).isin(keys))
        if not self.keys_from:
            return df
        keys_df = union_by_name(
            table.rows_of_keys(keys).select(self.key) for table in self.keys_from
        ).distinct()
        return df.join(broadcast(keys_df), self.key, "left_semi")


def get_hot_keys(parts: Iterable[Part]) -> list[tuple[str, int]]:
    """Return the top hot keys across ``parts`` with their total recorded row counts."""
    return sum((Counter(dict(part.floods)) for part in parts), Counter()).most_common(
        MAX_HOT_KEYS
    )


def apply_by_key(
    transform: Callable[..., DataFrame], *tables: BucketedTable | DataFrame
) -> DataFrame:
    """Apply a transform that joins or groups tables by their key. It must not depend on rows with null keys.

    Bucketed tables need no shuffle. However, each bucket runs as a single task, so hot keys are processed
    separately through regular shuffles, where partial aggregation and skew splitting apply.
    """
    if all(isinstance(table, DataFrame) for table in tables):
        return transform(*tables)
    hot_keys = [
        key for key, _ in get_hot_keys(part for table in tables for part in table.parts)
    ]
    result = transform(*(table.rows_by_bucket(but_for=hot_keys) for table in tables))
    return (
        result.unionByName(
            transform(*(table.rows_of_keys(hot_keys) for table in tables))
        )
        if hot_keys
        else result
    )
