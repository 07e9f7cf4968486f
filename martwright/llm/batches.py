"""Arrow columns as flat NumPy arrays, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MAX_SLICE_SIZE = 1_500_000


def slices(column: pa.Array, most: int = MAX_SLICE_SIZE) -> Iterator[pa.Array]:
    """Cut texts or lists into runs of whole rows that hold ``most`` bytes or elements, or else one row."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    sizes = pc.list_value_length(column) if is_list else pc.binary_length(column)
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1, start + 1
        )
        yield column[start:end]
        start = end


def make_sliced_udf(
    function: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable[[Column], Column]:
    """A column function that runs ``function`` on bounded slices, so memory does not depend on batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, slices(batch))

    apply.__name__ = function.__name__
    return arrow_udf(apply, data_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts as one array, and the texts' offsets in it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``; the bytes are not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of lists as one array, and the lists' offsets in it; a null list is empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
