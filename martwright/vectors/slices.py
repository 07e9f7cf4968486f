"""Arrow batches worked off in small pieces, so that a task's memory does not follow the size of Spark's batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 8 * 2**20
ENCODE_BATCH_SIZE = 1_024


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of some batches, in runs of about ``SLICE_BYTES`` at most, or else of one row. Nothing is copied."""
    for batch in batches:
        rows = max(SLICE_BYTES * batch.num_rows // max(batch.nbytes, 1), 1)
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encoding_udf(
    encode: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable[[Column], Column]:
    """A column function that gives ``encode`` few rows at a time, since a vector is far larger than its text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ENCODE_BATCH_SIZE):
                yield encode(batch.slice(start, ENCODE_BATCH_SIZE))

    apply.__name__ = encode.__name__
    return arrow_udf(apply, data_type)
