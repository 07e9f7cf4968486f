"""Order-dependent operators that avoid shuffling an entire group or DataFrame to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, get, lead, lit, shiftright

from martwright.functions.numbers import null_to_zero
from martwright.operators.columns import union_by_name
from martwright.operators.joins import join_per_key
from martwright.session import SHUFFLE_PARTITIONS

Order = Sequence[Column | str]


def preceding_rows_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1,000, Spark applies the group limit within each task before the shuffle, so even a
    very large group sends at most ``k`` rows per input partition to the final task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row when sorted by ``order_by``."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row when sorted by ``order_by`` ascending with nulls first."""
    return dedup_keep_first(df, keys, [desc(name) for name in order_by])


def rank_by_score(
    df: DataFrame, keys: Sequence[str], score_col: str, rank_col: str = "rank"
) -> DataFrame:
    """Rank rows within each group by ``score_col`` descending. Ties share a rank and nulls rank last.

    Only the per-score counts are sorted, which suits low-cardinality scores on a fixed scale.
    """
    counts = df.groupBy(*keys, score_col).count()
    num_higher = F.sum("count").over(preceding_rows_window(keys, [desc(score_col)]))
    return join_per_key(
        df,
        counts.select(*keys, score_col, (null_to_zero(num_higher) + 1).alias(rank_col)),
        [*keys, score_col],
    )


def compute_quantile_splits(
    df: DataFrame, column: Column, num_buckets: int
) -> list[float]:
    """Return ascending split points that divide a numeric column into at most ``num_buckets`` similar-sized ranges."""
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    values = df.select(column.cast("double").alias("value"))
    return (
        sorted(set(values.approxQuantile("value", probabilities, 0.1 / num_buckets)))
        if probabilities
        else []
    )


def build_range_bucketizer(df: DataFrame, column: str, output_col: str) -> Bucketizer:
    """Build a ``Bucketizer`` that maps ``column`` to a range index, with up to one range per shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    splits = compute_quantile_splits(df, col(column), num_partitions) or [0.0]
    return Bucketizer(
        splits=[float("-inf"), *splits, float("inf")],
        inputCol=column,
        outputCol=output_col,
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    weight: Column,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_by: Order,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``weight`` over the group's preceding rows, by ``block_cols`` then ``order_by``.

    Each block of a group is summed in its own window partition, seeded with an extra row that holds
    the total of all preceding blocks.
    """
    weighted = df.withColumns({"_weight": weight, "_carried": lit(False)})
    block_totals = weighted.groupBy(*keys, *block_cols).agg(
        F.sum("_weight").alias("_weight")
    )
    block_offsets = block_totals.withColumns(
        {
            "_weight": F.sum("_weight").over(preceding_rows_window(keys, block_cols)),
            "_carried": lit(True),
        }
    )
    prefix_sum = F.sum("_weight").over(
        preceding_rows_window([*keys, *block_cols], [desc("_carried"), *order_by])
    )
    summed = union_by_name([weighted, block_offsets]).withColumn(
        output_col, null_to_zero(prefix_sum)
    )
    return summed.filter(~col("_carried")).drop("_weight", "_carried")


def add_next_in_group(
    df: DataFrame, key: str, order_col: str, output_col: str, block_bits: int = 16
) -> DataFrame:
    """Add ``output_col``: the key's next value of the unique integer column ``order_col``, or null for its last row.

    Each key's rows are sorted in blocks of ``2 ** block_bits`` values; only the block minimums go to a single task.
    """
    with_block = df.withColumn("_block", shiftright(order_col, block_bits))
    next_start = lead(F.min(order_col)).over(Window.partitionBy(key).orderBy("_block"))
    next_starts = with_block.groupBy(key, "_block").agg(next_start.alias("_next_start"))
    next_in_block = lead(order_col).over(
        Window.partitionBy(key, "_block").orderBy(order_col)
    )
    with_next = with_block.join(next_starts, [key, "_block"]).withColumn(
        output_col, coalesce(next_in_block, "_next_start")
    )
    return with_next.select(*df.columns, output_col)


def assign_row_ids(df: DataFrame, order_col: str, id_col: str = "id") -> DataFrame:
    """Assign consecutive string IDs (``"0"``, ``"1"``, ...) ordered by a unique, non-null numeric column.

    Ranges of that column are numbered in parallel; only one count per range is collected to the driver.
    """
    bucketizer = build_range_bucketizer(df, order_col, "_block")
    with_block = bucketizer.transform(df)
    block_sizes = dict(with_block.groupBy("_block").count().collect())
    block_offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(len(bucketizer.getSplits()))),
        initial=0,
    )
    offset = get(lit(list(block_offsets)), col("_block").cast("int")).cast("bigint")
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(order_col))
    return with_block.select(
        (offset + row_number - 1).cast("string").alias(id_col), "*"
    ).drop("_block")
