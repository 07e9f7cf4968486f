"""Shared helpers for jobs that keep keyed state in Spark's state store, where a batch accesses only its own keys."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds, unix_date

from martwright.session import SHUFFLE_PARTITIONS
from martwright.sinks.warehouse import Warehouse

T = TypeVar("T")

# Watermark delay of one day on the event_time scale, so a load can span several batches without counting as late.
ONE_DAY = "1 second"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Target minimum and maximum number of rows per state partition.
_FEW_ROWS, _MANY_ROWS = 20_000, 5_000_000
_COMBINED_ROWS = 1_000_000


def state_settings(
    spark: SparkSession, num_partitions: int | None
) -> dict[str, object]:
    """Return settings for a stream with RocksDB state on executor disks. ``num_partitions`` is fixed on the first run."""
    return {
        SHUFFLE_PARTITIONS: num_partitions or spark.conf.get(SHUFFLE_PARTITIONS),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        # Checkpoint only the keys that each batch changed.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        # No job here emits output without new input, so state eviction can wait for the next batch with data.
        "spark.sql.streaming.noDataMicroBatches.enabled": False,
        "spark.sql.streaming.multipleWatermarkPolicy": "min",
    }


def state_partitions_for(table: DataFrame) -> int:
    """Estimate the number of state partitions needed from a table's row count."""
    row_count = table.count()
    return max(
        min(
            table.sparkSession.sparkContext.defaultParallelism,
            row_count // _FEW_ROWS + 1,
        ),
        row_count // _MANY_ROWS,
    )


def pin_initial_value(warehouse: Warehouse, name: str, value: T) -> T:
    """Persist an argument that determines a job's state layout on the first run, and return the persisted value."""
    if not warehouse.exists(name):
        with warehouse.load(name) as load:
            warehouse.files.write(f"{load.folder(name)}/choice.json", json.dumps(value))
    return json.loads(warehouse.files.read(f"{warehouse.folder(name)}/choice.json"))


def event_time(date_col: Column | str, offset_days: int = 0) -> Column:
    """Encode a date as an event time at one second per day, shifted to fall after Spark's initial watermark."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") + offset_days + 2**32)


def preaggregate_max(stream: DataFrame, value_col: str) -> DataFrame:
    """Compute a map-side partial maximum of ``value_col``, grouped by all other columns, before the shuffle.

    A stream cannot be aggregated before its stateful operator, so each task aggregates a million rows at a time
    in Arrow. A hot key then sends only about one row per million to the stateful operator.
    """
    key_cols = [name for name in stream.columns if name != value_col]
    output_cols = stream.columns

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        max_per_key = (
            pa.Table.from_batches(batches)
            .group_by(key_cols, use_threads=False)
            .aggregate([(value_col, "max")])
        )
        return (
            max_per_key.rename_columns({f"{value_col}_max": value_col})
            .select(output_cols)
            .to_batches()
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _COMBINED_ROWS:
                yield from aggregate_batches(buffer)
                buffer = []
        if buffer:
            yield from aggregate_batches(buffer)

    return stream.mapInArrow(aggregate_partition, stream.schema)
