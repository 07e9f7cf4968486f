"""Column expressions for JSON strings, arrays and maps."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    explode,
    get,
    lit,
    octet_length,
    raise_error,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Every document up to this size is within the limits of Spark's JSON parser.
_MAX_SAFE_JSON_BYTES = 16_000_000
_END_SENTINEL = uuid.uuid4().hex


def parse_json_path(document: Column, path: str, schema: str) -> Column:
    """Extract the value at ``path`` (e.g. ``.albums.items``) from a JSON string and cast it to ``schema``.

    Returns null if the string is not exactly one valid JSON document or has no matching value. An array
    element that does not match the schema becomes null, whereas ``from_json`` would null the whole array.
    An oversized document that fails to parse raises an error, since it may be valid but exceed parser limits.
    """
    # The parser ignores trailing content, so append a random sentinel. It is at index 1 only for a single valid value.
    wrapped = try_parse_json(concat(lit("["), document, lit(f',"{_END_SENTINEL}"]')))
    size_error = raise_error(
        f"a JSON document of more than {_MAX_SAFE_JSON_BYTES} bytes could not be read"
    )

    def extract_value(parsed: Column) -> Column:
        is_fully_parsed = try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        value = when(is_fully_parsed, try_variant_get(parsed, f"$[0]{path}", schema))
        return value.when(octet_length(document) > _MAX_SAFE_JSON_BYTES, size_error)

    return let(wrapped, extract_value)


def parse_metadata(metadata: Column) -> Column:
    """Parse metadata into a string map, or null if it is not a JSON object. The input is never evaluated as code."""
    return parse_json_path(metadata, "", "map<string,string>")


def metadata_title(metadata: Column) -> Column:
    """Extract ``title`` from JSON metadata, or null if it is missing or not a string."""
    title = parse_json_path(metadata, ".title", "variant")
    return when(schema_of_variant(title) == "STRING", title.cast("string"))


def array_to_columns(array: Column, prefix: str, num_columns: int) -> list[Column]:
    """Expand the first ``num_columns`` elements into ``prefix_0``, ``prefix_1``, ..., padding with null."""
    return [
        get(array, index).alias(f"{prefix}_{index}") for index in range(num_columns)
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it repeatedly or inside a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Catalyst pushes a filter through a projection by inlining the projected expression everywhere
    the filter references it. A generator blocks this predicate pushdown.
    """
    return explode(F.array(expr))
