"""Date and time expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    rpad,
    split_part,
    substring,
    substring_index,
    translate,
    when,
    year,
)

from martwright.functions.text import matches_fully

# Limited to the full years representable as nanosecond timestamps, so any consumer can load the dates.
RELEASE_YEARS = (1678, 2261)


def timestamp_ntz_literal(moment: date) -> Column:
    """Convert a datetime, or a date at midnight, to a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def parse_release_date(text: Column) -> Column:
    """Parse ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` as a timestamp, defaulting a missing month or day to 1.

    Returns null for invalid input or a year outside ``RELEASE_YEARS``.
    """
    year_in_range = substring(text, 1, 4).between(*map(str, RELEASE_YEARS))
    return when(
        matches_fully(text, r"\d{4}(?:-\d\d){0,2}") & year_in_range,
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a date, returning null for other formats and invalid dates."""
    return when(matches_fully(text, r"(?!0000)\d{4}-\d\d-\d\d"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.fraction]`` as a timestamp, returning null for any other input."""
    pattern = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?"
    return when(matches_fully(text, pattern), text.try_cast("timestamp_ntz"))


def release_year(release_date: Column | str = "release_date") -> Column:
    """Extract the year from a release date, aliased as ``release_year``."""
    return year(release_date).alias("release_year")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0))


def format_timestamp_micros(ts: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff``."""
    text = ts.cast("timestamp_ntz").cast("string")
    fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
    return concat(substring_index(text, ".", 1), lit("."), fraction)


def iso_format(moment: Column) -> Column:
    """Format a date or timestamp as ISO 8601, including six-digit microseconds only when non-zero."""
    text = moment.cast("string")
    return translate(
        when(text.contains("."), format_timestamp_micros(moment)).otherwise(text),
        " ",
        "T",
    )
