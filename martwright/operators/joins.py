"""Joins against per-key aggregates, and lookups by ID set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, greatest, isnotnull, lit

from martwright.operators import bloom
from martwright.session import written_out

BROADCAST_ROWS = 200_000


def join_per_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to a DataFrame with one row, or a small bounded number of rows, per key.

    Use this when ``lookup_df`` comes directly from an aggregation. A plain equi-join would reuse the
    aggregation's partitioning, which prevents adaptive query execution (AQE) from splitting skewed
    partitions. The null-safe comparison gives each side its own shuffle, which AQE can split, and
    still lets AQE broadcast ``lookup_df`` if it turns out to be small at runtime.
    """
    key_aliases = {key: f"_per_key_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a narrow DataFrame if it has at most ``most_rows`` rows; otherwise return it unchanged.

    Adaptive query execution makes the same decision, but only after shuffling the other side of the join.
    """
    table = df.limit(most_rows + 1).toArrow()
    return (
        df
        if table.num_rows > most_rows
        else broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return df.select(key).filter(col(key).isNotNull()).distinct()


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``ids``. May shuffle all of ``df``, so it works best when most rows match."""
    return join_per_key(df, distinct_keys(ids, key), [key], "left_semi")


def anti_join_ids(df: DataFrame, excluded_ids: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is null or not in ``excluded_ids``."""
    return join_per_key(df, distinct_keys(excluded_ids, key), [key], "left_anti")


@dataclass(frozen=True)
class IdSet:
    """A materialized, counted set of distinct IDs for filtering a large DataFrame without a full shuffle.

    Sets of up to ``broadcast_rows`` IDs are broadcast. Larger sets prefilter with a Bloom filter of bounded size, so
    only candidate rows are shuffled for the exact join. Above ``bloom.MAX_IDS``, only the exact join is used.
    """

    ids: DataFrame
    key: str
    size: int
    broadcast_rows: int = BROADCAST_ROWS

    @classmethod
    def of(cls, df: DataFrame, key: str, broadcast_rows: int = BROADCAST_ROWS) -> IdSet:
        """Build a set from the non-null values of ``key``, eagerly evaluating ``df`` once."""
        ids = written_out(distinct_keys(df, key))
        return cls(ids, key, ids.count(), broadcast_rows)

    def with_null(self) -> IdSet:
        """Return a copy of the set that includes null, so rows with a null key match."""
        null_row = self.ids.sparkSession.range(0, 1, 1, 1).select(
            lit(None).cast(self.ids.schema[0].dataType)
        )
        return replace(self, ids=self.ids.union(null_row), size=self.size + 1)

    @cached_property
    def _filter(self) -> DataFrame:
        return written_out(bloom.build_bloom_filter(self.ids, self.key, self.size))

    def _is_worth_filtering(self, df: DataFrame) -> bool:
        # The key types must match because equal values of different types hash differently.
        return (
            self.size <= bloom.MAX_IDS and df.select(self.key).dtypes == self.ids.dtypes
        )

    def _probed(self, df: DataFrame, how: str) -> DataFrame:
        return bloom.probe_bloom_filter(df, self._filter, self.key, self.size, how)

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set."""
        if self.size <= self.broadcast_rows:
            return join_per_key(df, broadcast(self.ids), [self.key], "left_semi")
        candidates = (
            self._probed(df, "left_semi") if self._is_worth_filtering(df) else df
        )
        return join_per_key(candidates, self.ids, [self.key], "left_semi")

    def rows_outside(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set, including null keys unless ``with_null`` was applied."""
        if self.size <= self.broadcast_rows:
            return join_per_key(df, broadcast(self.ids), [self.key], "left_anti")
        if not self._is_worth_filtering(df):
            return join_per_key(df, self.ids, [self.key], "left_anti")
        false_positives = join_per_key(
            self._probed(df, "left_semi"), self.ids, [self.key], "left_anti"
        )
        return self._probed(df, "left_anti").union(false_positives)


def lookup_by_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in ``ids``. Duplicates in ``ids`` have no effect; null never matches.

    Few non-matching rows are shuffled, even if there are too many IDs to broadcast; see ``IdSet``.
    """
    return IdSet.of(ids, key).rows_in(df)


def hot_keys(
    df: DataFrame, key: str, share: float = 0.01, min_rows: int = 10_000
) -> list:
    """Return the keys with at least ``share`` of all rows and ``min_rows`` rows. There are at most ``1 / share``."""
    threshold = greatest(df.select(count("*")).scalar() * share, lit(min_rows))
    counts = df.filter(isnotnull(key)).groupBy(key).count()
    return sorted(
        row[key] for row in counts.filter(col("count") >= threshold).collect()
    )
