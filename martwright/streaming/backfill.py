"""Backfill a streaming job from historical tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand, unix_date

from martwright.operators.columns import union_by_name
from martwright.operators.ordering import compute_quantile_splits
from martwright.session import run_concurrently, new_scratch_path
from martwright.streaming.runner import read_parquet_stream

ROWS_PER_CORE = 100_000
# Each restart reloads the job's entire state, so the number of slices must not also grow with table size.
MOST_SLICES = 8


def _iter_slices(
    tables: Sequence[DataFrame], order_col: str, rows_per_slice: int | None
) -> Iterator[Sequence[DataFrame]]:
    """Yield table slices with shared ``order_col`` boundaries. Each table is staged once; large loads are split too."""
    spark = tables[0].sparkSession
    position = (
        unix_date(order_col) + rand(0)
        if dict(tables[0].dtypes)[order_col] == "date"
        else col(order_col)
    )
    with_position = [
        table.withColumn("_position", position.cast("double")) for table in tables
    ]
    positions = union_by_name(table.select("_position") for table in with_position)
    num_slices = math.ceil(
        positions.count()
        / (rows_per_slice or ROWS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    if not rows_per_slice:
        num_slices = min(num_slices, MOST_SLICES)
    if num_slices <= 1:
        yield tables
        return
    splits = compute_quantile_splits(positions, col("_position"), num_slices)
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf],
        inputCol="_position",
        outputCol="slice_number",
    )
    staged = []
    for table in map(bucketizer.transform, with_position):
        staging_dir = new_scratch_path(spark, "slices")
        table.write.partitionBy("slice_number").parquet(staging_dir)
        staged.append(spark.read.schema(table.schema).parquet(staging_dir))
    for slice_number in range(len(splits) + 1):
        yield [
            table.filter(col("slice_number") == slice_number).drop(
                "_position", "slice_number"
            )
            for table in staged
        ]


def backfill(
    job: Callable[..., object],
    tables: Sequence[DataFrame],
    order_col: str,
    rows_per_batch: int | None = None,
) -> None:
    """Replay ``tables`` through a job that takes one stream per table, ordered by a date or numeric column.

    Rows are written in slices of about ``rows_per_batch``, and the job resumes from its checkpoint for each. By default
    a slice has ``ROWS_PER_CORE`` rows per core, or more if needed to stay within ``MOST_SLICES`` slices.
    """
    spark = tables[0].sparkSession
    input_dirs = [new_scratch_path(spark, "arrivals") for _ in tables]
    for slices in _iter_slices(tables, order_col, rows_per_batch):
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, path, "append")
                for df, path in zip(slices, input_dirs)
            ],
        )
        job(
            *[
                read_parquet_stream(spark, path, table.schema)
                for table, path in zip(tables, input_dirs)
            ]
        )
