"""A split-block Bloom filter (Putze, Sanders and Singler, 2007) as a small table that a join can probe.

An id picks one block of eight 64-bit words and sets one bit in each. Building is one grouping and probing is
one broadcast join, so both stay in generated code.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# At this load about one unwanted row in 300 passes.
IDS_PER_BLOCK = 40
# The most that is ever broadcast: about 100 MB. More ids crowd the blocks, and more unwanted rows pass.
MAX_BLOCKS = 2**20
# With this many ids, half of all unwanted rows would pass even the largest filter.
MAX_IDS = 4 * IDS_PER_BLOCK * MAX_BLOCKS

_WORDS = 8


def _hash_to_block_and_bits(key: str, blocks: int) -> tuple[Column, list[Column]]:
    places = xxhash64(lit("bits"), key)
    distances = (
        shiftright(places, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS)
    )
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), distance)
        for distance in distances
    ]
    return pmod(xxhash64(lit("block"), key), lit(blocks)), bits


def _compute_num_blocks(ids: int) -> int:
    return min(max(math.ceil(ids / IDS_PER_BLOCK), 1), MAX_BLOCKS)


def build_bloom_filter(ids: DataFrame, key: str, size: int) -> DataFrame:
    """The filter of a table that holds ``size`` distinct values of ``key``: one row per block."""
    block, bits = _hash_to_block_and_bits(key, _compute_num_blocks(size))
    return ids.groupBy(block.alias("_block")).agg(
        *(bit_or(bit).alias(f"_word_{at}") for at, bit in enumerate(bits))
    )


def probe_bloom_filter(
    rows: DataFrame, blocks: DataFrame, key: str, size: int, how: str = "left_semi"
) -> DataFrame:
    """The rows whose ``key`` may be in the filter; with ``left_anti``, those whose key is surely not."""
    block, bits = _hash_to_block_and_bits(key, _compute_num_blocks(size))
    are_set = (col(f"_word_{at}").bitwiseAND(bit) != 0 for at, bit in enumerate(bits))
    return rows.join(
        broadcast(blocks), reduce(operator.and_, are_set, block == col("_block")), how
    )
