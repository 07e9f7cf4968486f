"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    substring_index,
    try_divide,
    when,
)

from martwright.functions.text import matches_fully

_MILLISECONDS_PER_UNIT = {"ms": 1, "sec": 1_000, "min": 60_000}


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint, returning null for invalid input or 64-bit overflow."""
    return when(matches_fully(text, r"[+-]?\d+"), text.try_cast("bigint"))


def truncate_to_int(text: Column) -> Column:
    """Truncate a decimal string toward zero, returning null for invalid input or 64-bit overflow.

    The fractional part is removed before casting to avoid floating-point precision loss.
    """
    integer_part = regexp_replace(substring_index(text, ".", 1), r"\A[+-]?\z", "0")
    return when(
        matches_fully(text, r"[+-]?(?:\d+\.?\d*|\.\d+)"),
        integer_part.try_cast("bigint"),
    )


def whole_or_zero(number: Column) -> Column:
    """Truncate a double toward zero, returning 0 for null, NaN or 64-bit overflow."""
    return null_to_zero(when(number < 2.0**63, number.try_cast("bigint")))


def null_to_zero(number: Column) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def is_finite(number: Column) -> Column:
    """Return true unless ``number`` is null, NaN or infinite."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def zero_if_tiny(number: Column, tolerance: float = 1e-9) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to suppress floating-point noise."""
    return when(F.abs(number) < tolerance, 0.0).otherwise(number)


def duration_units(duration: Column, given: str = "ms", wanted: str = "sec") -> Column:
    """Convert a duration between ``ms``, ``sec`` and ``min`` without rounding."""
    return duration / (_MILLISECONDS_PER_UNIT[wanted] / _MILLISECONDS_PER_UNIT[given])


def percentage(part: Column, total: Column) -> Column:
    """Compute ``100 * part / total`` for two counts, rounded half up to two decimal places.

    Uses decimal arithmetic: 201 out of 20,000 is exactly 1.005%, but as a double it would round down.
    """
    percent = try_divide(part.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)"))
    return F.round(percent, 2).cast("double")
