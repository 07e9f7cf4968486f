"""Comparing two tables key by key, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from martwright.operators.columns import Schema
from martwright.operators.joins import broadcast_if_small, join_per_key


def block_nested_loop_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ids: tuple[Column | str, Column | str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: Schema,
    block_size: int = 2048,
    weight: Column | None = None,
) -> DataFrame:
    """Call ``compare`` on blocks of rows, so that each left row meets each right row of its key exactly once.

    Both sides are weighed per key first (a row weighs 1 unless ``weight`` says otherwise). Keys that one
    side lacks go no further. A key heavier than ``block_size`` is cut into blocks by a hash of each side's
    column in ``ids``, and every pair of blocks is a call of its own, so a hot key spreads over the cluster.
    No pair of rows is ever a row itself: ``compare`` returns only what it finds worth keeping.
    """

    def blocks(side: DataFrame, name: str) -> DataFrame:
        total = count("*") if weight is None else F.sum(weight)
        return side.groupBy(key).agg(
            greatest(ceil(total / block_size), lit(1)).alias(name)
        )

    grid = broadcast_if_small(blocks(left, "_left").join(blocks(right, "_right"), key))

    def dealt(
        side: DataFrame, row_id: Column | str, own: str, other: str
    ) -> GroupedData:
        placed = join_per_key(side, grid, [key]).select(
            *(col(name).alias(name) for name in side.columns),
            pmod(xxhash64(row_id), col(own)).alias(own),
            explode(sequence(lit(0), col(other) - 1)).alias(other),
        )
        return placed.groupBy(key, "_left", "_right")

    met = dealt(left, ids[0], "_left", "_right").cogroup(
        dealt(right, ids[1], "_right", "_left")
    )
    return met.applyInArrow(lambda some, others: compare(some, others), schema)
