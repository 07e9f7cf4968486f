"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    initcap,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Matches a quoted or unquoted CSV field. Possessive quantifiers prevent a regex stack overflow on long fields.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches all of ``text``, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def title_case(text: Column) -> Column:
    """Capitalise every sequence of cased letters, as ``str.title`` does: ``Don'T Stop``, ``22Nd Street``.

    ``initcap`` alone treats only spaces as word boundaries.
    """
    segments = regexp_extract_all(text, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def strip_chars(text: Column, chars: str) -> Column:
    """Remove all occurrences of each character in ``chars``."""
    return translate(text, chars, "")


def preview_text(text: Column, n: int = 50) -> Column:
    """Return the first ``n`` characters for display, always followed by an ellipsis."""
    return concat(substring(text, 1, n), lit("..."))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Tokenise text into lowercase sequences of Unicode letters and digits. Null yields an empty array."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{Nd}]+"), 0)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quote is unclosed or misplaced.

    ``from_csv`` would silently accept such malformed lines, and cannot distinguish a missing last field
    from an empty one.
    """
    terminated = concat(line, lit(","))
    quoted_fields = regexp_extract_all(terminated, lit(f"({_CSV_FIELD}),"), 1)
    is_well_formed = matches_fully(terminated, f"(?:(?:{_CSV_FIELD}),)++")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a CSV field, preserving whitespace. Return null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )
