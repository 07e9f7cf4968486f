"""Physical table layouts that let later jobs avoid full shuffles and rewrites.

A layout writes one load's rows to a directory and returns the statistics that readers need.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from martwright.operators.columns import union_by_name

# Catalog database where bucketed files are registered as external tables. It stores no data itself.
BUCKET_DATABASE = "martwright_buckets"
# A key is hot in a load if its row count reaches both this threshold and the average bucket size.
HOT_KEY_ROW_THRESHOLD = 10_000
MAX_HOT_KEYS = 64
FEW_SHARDS, MAX_SHARDS = 32, 2**16
# Files with small pages also store their shard ID in this column, which is not part of the table schema. Without it,
# a value looked up in one shard would match the min/max range of some page in every other shard.
SHARD_MARK = "shard_mark"

# Filters on many values can only skip entire row groups, so keep shard row groups small.
_SHARD_ROW_GROUP_BYTES = 8 * 2**20
# Spark supports page skipping for IN lists of up to ten values. The other two limits bound filter and plan size.
_PICKED_PER_LIST = 10
_LISTS_PER_SCAN = 32
_MOST_PICKED = 4_096


def _runs(values: Sequence, chunk_size: int) -> list[Sequence]:
    return [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]


def _filter_shards(scan_df: DataFrame, shards: Collection[int]) -> DataFrame:
    return scan_df.filter(
        regexp_extract("_metadata.file_path", r"=(\d+)/[^/]+$", 1)
        .cast("int")
        .isin(set(shards))
    )


def catalog_name(spark: SparkSession, name: str) -> str:
    """Return the qualified name of a table in ``BUCKET_DATABASE``, creating the database if needed."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {BUCKET_DATABASE}")
    return f"{BUCKET_DATABASE}.{name}"


@dataclass(frozen=True)
class Buckets:
    """Native Spark bucketing: tables with the same ``key`` and ``count`` are joined and grouped without a shuffle.

    Each load records its hot keys and the maximum date in its ``dated_by`` column.
    """

    key: str
    count: int
    dated_by: str | None = None

    def write_dealt(self, df: DataFrame, output_dir: str) -> None:
        """Write ``df`` without repartitioning. Each task writes one sorted file per bucket it has rows for."""
        table_name = catalog_name(df.sparkSession, f"load_{uuid.uuid4().hex}")
        df.write.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
            table_name, "parquet", path=output_dir
        )
        # Bucketed writes require a catalog table. This one is external, so dropping it keeps the files.
        df.sparkSession.sql(f"DROP TABLE {table_name}")

    def write(self, rows: DataFrame, output_dir: str) -> dict:
        """Write one sorted file per bucket with a single shuffle. Skewed buckets are split across several tasks."""
        rebalanced_df = rows.hint("rebalance", self.count, self.key)
        stats = Observation()
        max_date = F.max(self.dated_by or lit(None)).cast("string")
        self.write_dealt(
            rebalanced_df.observe(
                stats, F.count("*").alias("rows"), max_date.alias("last_day")
            ),
            output_dir,
        )
        return stats.get

    def floods(self, written_df: DataFrame, rows: int) -> list[list]:
        """Return the top hot keys as ``[key, row count]`` pairs. ``rows`` is the load's total row count."""
        if rows < HOT_KEY_ROW_THRESHOLD:
            return []
        key_counts_df = written_df.filter(isnotnull(self.key)).groupBy(self.key).count()
        hot_keys_df = key_counts_df.filter(
            col("count") >= max(HOT_KEY_ROW_THRESHOLD, rows // self.count)
        )
        return [
            list(row)
            for row in hot_keys_df.orderBy(desc("count"), self.key).take(MAX_HOT_KEYS)
        ]


@dataclass(frozen=True)
class Shards:
    """Hash partitioning on ``key`` into shards that later loads can replace individually. ``count`` is a power of two.

    ``page_rows`` limits the rows per Parquet page, making point lookups of wide rows with ``picked`` cheap.
    """

    key: str
    count: int
    sorted_by: str | None = None
    page_rows: int | None = None

    @classmethod
    def for_size(
        cls,
        key: str,
        rows: int,
        sorted_by: str | None = None,
        page_rows: int | None = None,
    ) -> Shards:
        """Return a layout whose shard count and shard size both scale with the square root of the row count."""
        return cls(
            key,
            min(2 ** round(math.log2(max(rows / 4, 1)) / 2), MAX_SHARDS),
            sorted_by,
            page_rows,
        )

    def shard(self) -> Column:
        """Return an expression for a row's shard ID."""
        return pmod(xxhash64(self.key), lit(self.count)).cast("int")

    def of(self, rows: DataFrame) -> set[int]:
        """Return the distinct shard IDs of ``rows``."""
        return {shard for (shard,) in rows.select(self.shard()).distinct().collect()}

    def narrowed(self, scan_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prune the scan to the shards of the keys in ``keys_df``, if that skips enough files to be worthwhile."""
        if self.count <= FEW_SHARDS or len(shards := self.of(keys_df)) > self.count / 2:
            return scan_df
        return _filter_shards(scan_df, shards)

    def picked(self, scan_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match ``keys_df`` on ``key`` and ``sorted_by``.

        ``scan_df`` must include the ``SHARD_MARK`` column. If few rows are requested relative to the table's
        page count, the Parquet page index locates them and all other pages are skipped.
        """
        half_page_count = 2 * self.count**2 // self.page_rows
        max_lookups = min(half_page_count, _MOST_PICKED)
        lookups = sorted(
            keys_df.select(self.shard(), self.sorted_by)
            .distinct()
            .take(max_lookups + 1)
        )
        if not 0 < len(lookups) <= max_lookups:
            return self.narrowed(scan_df, keys_df).drop(SHARD_MARK)
        chunks = [
            chunk
            for _, group in groupby(lookups, itemgetter(0))
            for chunk in _runs(list(group), _PICKED_PER_LIST)
        ]

        def build_predicate(shards: Sequence[int], values: Sequence) -> Column:
            return (col(SHARD_MARK) == shards[0]) & col(self.sorted_by).isin(*values)

        def scan_batch(batch: Sequence) -> DataFrame:
            predicate = reduce(or_, (build_predicate(*zip(*chunk)) for chunk in batch))
            return _filter_shards(
                scan_df, [shard for chunk in batch for shard, _ in chunk]
            ).filter(predicate)

        return union_by_name(map(scan_batch, _runs(chunks, _LISTS_PER_SCAN))).drop(
            SHARD_MARK
        )

    def path(self, load_dir: str, shard: int) -> str:
        """Return the partition path of a shard within a load's directory."""
        return f"{load_dir}/key_shard={shard}"

    def _file_options(self) -> dict[str, int | bool]:
        small_page_options = {
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": self.page_rows,
            # With dictionary encoding, reading any page would require reading the entire dictionary.
            "parquet.enable.dictionary": False,
        }
        return {"parquet.block.size": _SHARD_ROW_GROUP_BYTES} | (
            small_page_options if self.page_rows else {}
        )

    def write(self, rows: DataFrame, output_dir: str) -> dict:
        """Write one sorted file per shard with a single shuffle."""
        sharded_df = rows.withColumn("key_shard", self.shard())
        sorted_df = sharded_df.hint("rebalance", "key_shard").sortWithinPartitions(
            "key_shard", self.sorted_by or self.key
        )
        output_df = (
            sorted_df.withColumn(SHARD_MARK, self.shard())
            if self.page_rows
            else sorted_df
        )
        output_df.write.options(**self._file_options()).partitionBy(
            "key_shard"
        ).parquet(output_dir)
        written_df = rows.sparkSession.read.schema(sharded_df.schema).parquet(
            output_dir
        )
        shard_sizes = sorted(
            list(row) for row in written_df.groupBy("key_shard").count().collect()
        )
        return {
            "rows": sum(size for _, size in shard_sizes),
            "shard_sizes": shard_sizes,
        }


Layout = Buckets | Shards
LAYOUTS = {layout.__name__: layout for layout in (Buckets, Shards)}
