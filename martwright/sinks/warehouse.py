"""Named Parquet tables with staged writes and atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, so a load never
modifies existing files. It stages new folders, then publishes them all with one empty commit marker::

    <root>/<table>/<load id>.replace/              all rows of the table
    <root>/<table>/<load id>.append/               appended rows, which may replace some shards
    <root>/<table>/<load id>.since-<number>/       the compacted rows of all folders from that load on
    <root>/_published/<prefix>/<load id>.<label>   the commit marker, 100 loads per prefix

A failed or rejected load writes no marker, so readers never see its folders. Each table supports
one writer at a time. Nothing is ever deleted; ``superseded`` lists what a cleanup may remove.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import cache, partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from martwright.operators.columns import Schema, to_struct_type, empty_table
from martwright.session import (
    allow_duplicate_json_keys,
    run_concurrently,
    new_scratch_path,
)
from martwright.sinks.files import FileStore
from martwright.sinks.layouts import LAYOUTS, Buckets, Layout, Shards

log = logging.getLogger(__name__)

_COMMIT_MARKER_DIR = "_published"
_METADATA_FILE = "_table.json"
_MERGED_PREFIX = "since-"


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an attached observation whose ``rows`` metric holds the row count after the write."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


def run_label(job: str, run_ts: date) -> str:
    """Build the run label for a job that must run in chronological order. A date is treated as midnight."""
    return f"{job}@{datetime.fromisoformat(run_ts.isoformat()).isoformat(timespec='microseconds')}"


def _load_id_prefix(load_id: str) -> str:
    return load_id[:8]


def load_number(folder: str) -> int:
    """Return the sequence number of the load that wrote a folder. Later loads have higher numbers."""
    return int(folder.rpartition("/")[2].partition("-")[0])


@dataclass(frozen=True)
class Part:
    """Metadata for the data that one load wrote to a table, stored in the same folder.

    ``rows_at`` lists external files to read instead of the folder's own. ``rows_before`` counts the rows written
    since the table was last replaced, and ``replaced_shards`` lists the shards whose earlier rows are superseded. A
    compacted part has no rows newer than the load ``merged_through``. The ``layout`` records the remaining statistics.
    """

    folder: str
    schema: StructType
    rows_at: Sequence[str] | None = None
    layout: Layout | None = None
    rows: int = 0
    rows_before: int = 0
    replaced_shards: Sequence[int] = ()
    merged_through: int | None = None
    shard_sizes: Sequence[tuple[int, int]] = ()
    last_day: str | None = None
    floods: Sequence[tuple[str, int]] = ()

    @property
    def last_load(self) -> int:
        """The sequence number of the load that added this part's latest rows."""
        return self.merged_through or load_number(self.folder)

    @classmethod
    def from_json(cls, folder: str, metadata_json: str) -> Part:
        """Deserialize a part from the output of ``to_json``."""
        metadata = json.loads(metadata_json)
        layout = metadata.get("layout") and LAYOUTS[metadata["layout"].pop("kind")](
            **metadata["layout"]
        )
        return cls(
            folder,
            **metadata
            | {"schema": StructType.fromJson(metadata["schema"]), "layout": layout},
        )

    def to_json(self) -> str:
        """Serialize the metadata, omitting the folder so that the warehouse can be relocated."""
        layout = self.layout and {
            "kind": type(self.layout).__name__,
            **asdict(self.layout),
        }
        metadata = vars(self) | {"schema": self.schema.jsonValue(), "layout": layout}
        return json.dumps(
            {name: value for name, value in metadata.items() if name != "folder"}
        )


def live_shards(parts: Sequence[Part]) -> Iterator[tuple[Part, dict[int, int]]]:
    """Yield each part of a sharded table with the row counts of its shards that no later part has replaced."""
    replaced = set()
    for part in reversed(parts):
        yield part, {
            shard: row_count
            for shard, row_count in part.shard_sizes
            if shard not in replaced
        }
        replaced.update(part.replaced_shards)


class Warehouse:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileStore(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def _published(self, prefix: str) -> dict[str, str]:
        markers = (
            name.partition(".")
            for name in self.files.names(f"{self.root}/{_COMMIT_MARKER_DIR}/{prefix}")
        )
        return {load_id: unquote(label) for load_id, _, label in markers}

    def _newest_first(self) -> Iterator[tuple[str, str]]:
        for prefix in reversed(self.files.names(f"{self.root}/{_COMMIT_MARKER_DIR}")):
            yield from reversed(self._published(prefix).items())

    def labels(self) -> Iterator[str]:
        """Lazily list the labels of committed loads, newest first. Jobs use them to identify completed runs."""
        return (label for _, label in self._newest_first())

    def has_reached(self, label: str) -> bool:
        """Return whether the job's latest committed run is at or after the given ``run_label``."""
        job = label.partition("@")[0]
        return next(
            (
                committed >= label
                for committed in self.labels()
                if committed.startswith(f"{job}@")
            ),
            False,
        )

    def _folders_newest_first(self, table: str) -> Iterator[str]:
        get_commits = cache(self._published)
        merged_from = math.inf
        for name in reversed(self.files.names(f"{self.root}/{table}")):
            load_id, _, operation = name.partition(".")
            if (
                load_id in get_commits(_load_id_prefix(load_id))
                and load_number(load_id) < merged_from
            ):
                yield f"{self.root}/{table}/{name}"
                if operation == "replace":
                    return
                if operation.startswith(_MERGED_PREFIX):
                    merged_from = int(operation.removeprefix(_MERGED_PREFIX))

    def folders(self, table: str) -> list[str]:
        """List the folders in a table's current snapshot: its latest replacement and subsequent appends."""
        return list(self._folders_newest_first(table))[::-1]

    def folder(self, name: str) -> str:
        """Return the latest committed folder for ``name``."""
        for folder in self._folders_newest_first(name):
            return folder
        raise LookupError(f"nothing named {name!r} has been published in {self.root}")

    def superseded(self, table: str) -> list[str]:
        """List the folders of replaced rows and failed loads, which are safe to remove between jobs."""
        candidates = {
            f"{self.root}/{table}/{name}"
            for name in self.files.names(f"{self.root}/{table}")
        }
        if len(folders := self.folders(table)) > 1:
            for part, live in live_shards(self.parts(table)):
                candidates |= {
                    part.layout.path(part.folder, shard)
                    for shard, _ in part.shard_sizes
                    if shard not in live
                }
        return sorted(candidates - set(folders))

    def exists(self, table: str) -> bool:
        """Return whether anything has been committed under this name."""
        return any(self._folders_newest_first(table))

    def tables(self) -> list[str]:
        """List the names of all Parquet tables."""
        names = (
            name
            for name in self.files.names(self.root)
            if not name.startswith("_") and self.exists(name)
        )
        return [
            name
            for name in names
            if _METADATA_FILE in self.files.names(self.folder(name))
        ]

    def _part(self, folder: str) -> Part:
        return Part.from_json(folder, self.files.read(f"{folder}/{_METADATA_FILE}"))

    def parts(self, table: str) -> list[Part]:
        """Return the metadata for each of a table's folders, oldest first."""
        return [self._part(folder) for folder in self.folders(table)]

    def newest_part(self, table: str) -> Part | None:
        """Return the latest part, which defines the table's schema and layout, or None if the table does not exist."""
        return next(map(self._part, self._folders_newest_first(table)), None)

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        return self._part(self.folder(table)).schema

    def layout(self, table: str) -> Layout | None:
        """Return the table's layout, or None if the table does not exist or has no layout."""
        return (latest_part := self.newest_part(table)) and latest_part.layout

    def locations(self, table: str, shards: Collection[int] | None = None) -> list[str]:
        """List a table's data paths: its folders, with ``rows_at`` replacing the first if it was declared or adopted.

        For a sharded table, the paths cover only live shards, optionally restricted to ``shards``.
        """
        folders = self.folders(table)
        first_part = self._part(folders[0])
        if not isinstance(first_part.layout, Shards):
            return (
                folders
                if first_part.rows_at is None
                else [*first_part.rows_at, *folders[1:]]
            )
        data_paths = []
        for part, sizes in live_shards(self.parts(table)):
            paths = [
                first_part.layout.path(part.folder, shard)
                for shard in sizes
                if shards is None or shard in shards
            ]
            data_paths += (
                [part.folder] if 0 < len(paths) == len(part.shard_sizes) else paths
            )
        return data_paths

    def read(
        self,
        table: str,
        if_absent: Schema | None = None,
        shards: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table's current snapshot, optionally restricted to ``shards``. Later loads do not affect it.

        ``if_absent`` is the schema of an empty DataFrame to return if the table does not exist.
        """
        if if_absent is not None and not self.exists(table):
            return empty_table(self.spark, if_absent)
        return self.scan(self._part(self.folder(table)), self.locations(table, shards))

    def row_count(self, table: str) -> int:
        """Return the table's current row count, or 0 if it does not exist.

        Tables with a layout are counted from metadata, unless they include adopted files, which require a scan.
        """
        parts = self.parts(table)
        if not parts:
            return 0
        if parts[0].layout is None or parts[0].rows_at:
            return self.read(table).count()
        if isinstance(parts[0].layout, Shards):
            return sum(sum(sizes.values()) for _, sizes in live_shards(parts))
        return sum(part.rows for part in parts)

    def scan(self, part: Part, locations: Sequence[str]) -> DataFrame:
        """Read the given locations of a table using the schema and layout of one of its parts."""
        if not locations:
            return empty_table(self.spark, part.schema)
        is_sharded = isinstance(part.layout, Shards)
        return self.spark.read.schema(part.schema).parquet(
            *locations, recursiveFileLookup=is_sharded
        )

    def adopt(self, table: str, path: str, schema: Schema) -> None:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        with self.load(f"adopt-{table}") as load:
            load.declare(table, schema, rows_at=[path])

    @contextmanager
    def load(self, label: str = "load") -> Iterator[Load]:
        """Stage writes to any number of tables and commit them atomically if the block exits without an error."""
        last_number = next(
            (int(load_id.partition("-")[0]) for load_id, _ in self._newest_first()), 0
        )
        load = Load(self, last_number + 1)
        yield load
        self.files.write(
            f"{self.root}/{_COMMIT_MARKER_DIR}/{_load_id_prefix(load.id)}/{load.id}.{quote(label, safe='')}"
        )
        log.info("published %s: %s", label, load.row_counts)


class Load:
    """Staged writes, invisible to readers until committed. Each write returns a DataFrame over the written files."""

    def __init__(self, warehouse: Warehouse, number: int):
        self.warehouse = warehouse
        self.number = number
        self.id = f"{number:010d}-{uuid.uuid4().hex[:8]}"
        self.row_counts: dict[str, int] = {}
        self.parts: dict[str, Part] = {}

    def folder(self, name: str, operation: str = "replace") -> str:
        """Return this load's folder for ``name``. Files of any format written there are committed with the load."""
        return f"{self.warehouse.root}/{name}/{self.id}.{operation}"

    def _describe(self, table: str, part: Part) -> None:
        self.warehouse.files.write(f"{part.folder}/{_METADATA_FILE}", part.to_json())
        self.parts[table] = part

    def declare(
        self,
        table: str,
        schema: Schema,
        rows_at: Sequence[str] = (),
        layout: Layout | None = None,
    ) -> None:
        """Create or replace a table without writing rows, either empty or backed by external Parquet files."""
        self._describe(
            table, Part(self.folder(table), to_struct_type(schema), rows_at, layout)
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        part: Part,
        partition_by: Sequence[str] = (),
        unique_keys: bool = False,
    ) -> DataFrame:
        if part.layout is None:
            observed_df, observation = observe_row_count(df)
            observed_df.write.partitionBy(*partition_by).parquet(part.folder)
            stats = observation.get
        else:
            stats = part.layout.write(df, self.warehouse.files.absolute(part.folder))
        written_df = self.warehouse.scan(part, [part.folder])
        if isinstance(part.layout, Buckets) and not unique_keys:
            stats["floods"] = part.layout.floods(written_df, stats["rows"])
        self._describe(table, Part(**vars(part) | stats))
        self.row_counts[table] = stats["rows"]
        return written_df

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        layout: Layout | None = None,
        unique_keys: bool = False,
    ) -> DataFrame:
        """Replace the table's contents with ``df``, which may be derived from the table itself.

        Set ``unique_keys`` if the keys of a bucketed layout are known to be unique, to skip hot key detection.
        """
        return self._write(
            table,
            df,
            Part(self.folder(table), df.schema, layout=layout),
            partition_by,
            unique_keys,
        )

    def append(
        self, table: str, df: DataFrame, replaced_shards: Collection[int] = ()
    ) -> DataFrame:
        """Append ``df`` to an unpartitioned table using the table's layout. Column names and types must match.

        For a sharded table, existing rows in ``replaced_shards`` are superseded in the same commit.
        """
        folder = self.folder(table, "append")
        latest_part = self.warehouse.newest_part(table) or Part(folder, df.schema)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in latest_part.schema
        }:
            raise ValueError(
                f"{table} holds {latest_part.schema.simpleString()}, not {df.schema.simpleString()}"
            )
        history = {
            "rows_before": latest_part.rows_before + latest_part.rows,
            "replaced_shards": sorted(replaced_shards),
        }
        part = Part(folder, latest_part.schema, layout=latest_part.layout, **history)
        return self._write(table, df.select(latest_part.schema.names), part)

    def merge(
        self, table: str, parts: Sequence[Part], write_fn: Callable[[str], dict]
    ) -> None:
        """Compact a table's latest ``parts`` into one folder. They must not include the table's first part.

        ``write_fn`` copies their rows into the given folder and returns the layout's statistics for them.
        """
        suffix = parts[0].folder.rpartition(".")[2]
        operation = (
            suffix
            if suffix.startswith(_MERGED_PREFIX)
            else f"{_MERGED_PREFIX}{load_number(parts[0].folder)}"
        )
        folder = self.folder(table, operation)
        latest_part = parts[-1]
        history = {
            "rows_before": parts[0].rows_before,
            "merged_through": latest_part.last_load,
        }
        stats = write_fn(self.warehouse.files.absolute(folder))
        self._describe(
            table,
            Part(
                folder,
                latest_part.schema,
                layout=latest_part.layout,
                **history,
                **stats,
            ),
        )
        self.row_counts[table] = stats["rows"]

    def write_all(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Replace some tables and append to others, as concurrent Spark jobs."""
        writes = {
            table: partial(self.replace, table, df)
            for table, df in (replace or {}).items()
        }
        writes |= {
            table: partial(self.append, table, df)
            for table, df in (append or {}).items()
        }
        return dict(
            zip(writes, run_concurrently(self.warehouse.spark, writes.values()))
        )
