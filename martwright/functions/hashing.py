"""Hash expressions whose values are stored, and therefore must never change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, conv, lit, md5, substring, xxhash64

from martwright.functions.dates import format_timestamp_micros
from martwright.functions.text import null_to_empty


def scd_id(key: Column, ts: Column) -> Column:
    """A version id: the MD5 of the key, a vertical bar and the time, with null as the empty string."""
    return md5(
        concat(
            null_to_empty(key.cast("string")),
            lit("|"),
            null_to_empty(format_timestamp_micros(ts)),
        )
    )


def word_hash(word: Column) -> Column:
    """The first 32 bits of a word's MD5 as an unsigned number, which any other system can reproduce."""
    return conv(substring(md5(word), 1, 8), 16, 10).cast("bigint")


def fingerprint(value: Column) -> Column:
    """A 128-bit digest of a value of any type, wide enough to stand in for it in joins."""
    return concat_ws(
        "-", F.hex(xxhash64(value)), F.hex(xxhash64(lit("second half"), value))
    )
