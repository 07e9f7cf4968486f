"""Incremental loads: high-water marks and retention."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, desc, lit

from martwright.operators.joins import join_per_key
from martwright.operators.ordering import top_k_per_group

LOOKBACK_DAYS = 180
RETAINED_ROWS = 180


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the distinct non-null dates in ``column``, oldest first. One value per day is safe to collect."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def high_water_mark(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return the ``latest_date`` and row count (``stored_rows``) for each key."""
    return df.groupBy(key).agg(
        count("*").alias("stored_rows"), F.max(date_col).alias("latest_date")
    )


def fetch_start_date(
    latest_date: Column, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> Column:
    """Return the first date to load: the day after the high-water mark, or the lookback start for a new key."""
    return coalesce(
        date_add(latest_date, 1), lit(as_of - timedelta(days=lookback_days))
    )


def filter_above_high_water_mark(
    target: DataFrame,
    source: DataFrame,
    key: str,
    date_col: str,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the ``source`` rows dated after their key's high-water mark in ``target`` and before ``as_of``.

    ``as_of`` is excluded because that day is incomplete. Late-arriving and corrected rows are never included.
    """
    high_water_marks = high_water_mark(target, key, date_col).select(
        key, col("latest_date").alias("_mark")
    )
    joined = join_per_key(
        source.filter(col(date_col) < lit(as_of)), high_water_marks, [key], "left"
    )
    return joined.filter(
        col(date_col) >= fetch_start_date(col("_mark"), as_of, lookback_days)
    ).select(target.columns)


def incremental_append(
    target: DataFrame,
    source: DataFrame,
    key: str,
    date_col: str,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Append the ``source`` rows above each key's high-water mark to ``target``. Idempotent for the same source."""
    return target.unionByName(
        filter_above_high_water_mark(
            target, source, key, date_col, as_of, lookback_days
        )
    )


def retain_latest_n(
    df: DataFrame, key: str, date_col: str, n: int = RETAINED_ROWS
) -> DataFrame:
    """Keep at most the ``n`` latest rows per key.

    If a date's rows straddle the limit, all of them are dropped. Rows with a null date are always
    kept. Only per-date counts are sorted; the rows themselves are filtered by their key's cutoff date.
    """
    date_counts = df.filter(col(date_col).isNotNull()).groupBy(key, date_col).count()
    latest = top_k_per_group(date_counts, [key], [desc(date_col)], n)
    cumulative = latest.withColumn(
        "reached", F.sum("count").over(Window.partitionBy(key).orderBy(desc(date_col)))
    )
    cutoffs = (
        cumulative.filter(col("reached") <= n)
        .groupBy(key)
        .agg(F.min(date_col).alias("_cutoff"))
    )
    is_retained = col(date_col).isNull() | (col(date_col) >= col("_cutoff"))
    return join_per_key(df, cutoffs, [key], "left").filter(is_retained).drop("_cutoff")
