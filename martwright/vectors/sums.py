"""Distributed sum of fixed-size matrices over a DataFrame, used for each pass of a training loop."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from martwright.vectors.kernels import as_lists, as_matrix

_VALUES_PER_SLICE = 8192


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch of ``df`` and sum the resulting matrices.

    The input is coalesced to just enough tasks to keep the cores busy, and each task computes a partial
    sum. These are split into slices and aggregated in parallel, so the driver collects only one matrix.
    """
    size = shape[0] * shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        )
        slices = np.pad(total.ravel(), (0, -size % _VALUES_PER_SLICE)).reshape(
            -1, _VALUES_PER_SLICE
        )
        yield pa.record_batch(
            {"slice": np.arange(len(slices)), "values": as_lists(slices, "float64")}
        )

    num_partitions = 2 * df.sparkSession.sparkContext.defaultParallelism
    partial_sums = df.coalesce(num_partitions).mapInArrow(
        sum_partition, "slice bigint, values array<double>"
    )
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector(partial_sums["values"])))
    slices = (
        partial_sums.groupBy("slice")
        .agg(sum_expr.alias("values"))
        .toArrow()
        .sort_by("slice")
    )
    return (
        as_matrix(slices["values"]).ravel()[:size].reshape(shape)
        if slices.num_rows
        else np.zeros(shape)
    )
