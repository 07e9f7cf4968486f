"""CSV and JSON exports for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json

from martwright.functions.dates import iso_format
from martwright.operators.columns import nan_to_null
from martwright.sinks.warehouse import observe_row_count

# By default, Spark trims whitespace, escapes quotes with a backslash and truncates timestamps to milliseconds.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write CSV files with a header to a new directory and return the row count.

    Whitespace is preserved, embedded quotes are doubled, and nested columns are serialized as JSON.
    """
    json_cols = {
        name: to_json(name)
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    }
    observed_df, observation = observe_row_count(df.withColumns(json_cols))
    observed_df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path)
    return observation.get["rows"]


def make_json_serializable(df: DataFrame) -> DataFrame:
    """Convert dates and timestamps to ISO 8601 strings and NaN to null, since JSON cannot represent them."""
    iso_cols = {
        name: iso_format(col(name))
        for name, dtype in df.dtypes
        if dtype.startswith(("date", "timestamp"))
    }
    return nan_to_null(df).withColumns(iso_cols)


def write_json(df: DataFrame, path: str) -> int:
    """Write JSON Lines files, including null fields, to a new directory and return the row count."""
    observed_df, observation = observe_row_count(make_json_serializable(df))
    observed_df.write.json(path, ignoreNullFields=False)
    return observation.get["rows"]
