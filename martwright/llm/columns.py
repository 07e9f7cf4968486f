"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_remove,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    make_valid_utf8,
    regexp_replace,
    shiftrightunsigned,
    split,
    xxhash64,
)

from martwright.functions.nested import evaluate_once
from martwright.operators.joins import broadcast_if_small, join_per_key
from martwright.operators.ordering import top_k_per_group

WHITE_SPACE = r"\x20\x09-\x0D"


def sanitize_text(text: Column | str) -> Column:
    """Convert text to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace; null yields an empty array."""
    # Splitting on a single literal character takes a much faster path in the JVM than splitting on a character class.
    normalized = regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as a single JSON string instead of element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    The struct is wrapped in a generator, which prevents the optimizer from inlining it into every downstream
    filter and projection that uses one of the fields.
    """
    temp_col = unique_column_name(df, "fields")
    computed = df.select("*", evaluate_once(struct).alias(temp_col))
    fields = computed.schema[temp_col].dataType.names
    return computed.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic number in [0, 1), so a retried task produces the same result."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int, per: str | None = None) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the smallest hashes, overall or for each value of column ``per``.

    Rows are downsampled before the shuffle based on the distinct count, so duplicates do not affect the result.
    """
    row_hash = uniform(*df.columns)
    temp_col = unique_column_name(df, "share")
    # The oversampling margin far exceeds the distinct count estimation error and the sampling error combined.
    fraction = (
        (2 * max_rows + 64) / greatest(approx_count_distinct(row_hash), lit(1))
    ).alias(temp_col)
    if per is None:
        return (
            df.filter(row_hash < df.agg(fraction).first()[0])
            .distinct()
            .orderBy(row_hash)
            .limit(max_rows)
        )
    group_fractions = broadcast_if_small(df.groupBy(per).agg(fraction))
    sampled = (
        join_per_key(df, group_fractions, [per])
        .filter(row_hash < col(temp_col))
        .drop(temp_col)
        .distinct()
    )
    return top_k_per_group(sampled, [per], [row_hash], max_rows, temp_col).drop(
        temp_col
    )
