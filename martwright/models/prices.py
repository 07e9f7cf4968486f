"""Models over the price table and its feed: incremental load planning, auditing and gap detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    floor,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    unix_date,
    weekday,
    when,
)

from martwright.functions.numbers import null_to_zero
from martwright.operators.columns import union_by_name
from martwright.operators.incremental import (
    LOOKBACK_DAYS,
    fetch_start_date,
    high_water_mark,
)
from martwright.operators.joins import join_per_key
from martwright.operators.ordering import dedup_keep_last
from martwright.sources.prices import normalize_prices

BAR_KEY = ["symbol", "trade_date"]


def get_latest_bars(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, keeping the latest bar for each symbol and trade date."""
    normalized = normalize_prices(feed.filter(isnotnull("bar_ts")), "seq")
    return dedup_keep_last(normalized, BAR_KEY, ["seq"]).drop("seq")


def build_load_plan(
    prices: DataFrame, feed: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the high-water mark, fetch start date and ``new_days`` to load for each symbol in the table or feed."""
    feed_days = feed.select(
        "symbol", col("bar_ts").cast("date").alias("day")
    ).distinct()
    joined = high_water_mark(prices, "symbol", "trade_date").join(
        feed_days, "symbol", "full"
    )
    fetch_from = fetch_start_date(col("latest_date"), as_of, lookback_days)
    by_symbol = joined.groupBy(
        "symbol",
        null_to_zero(col("stored_rows")).alias("stored_rows"),
        "latest_date",
        fetch_from.alias("fetch_from"),
    )
    return by_symbol.agg(
        count_if((col("day") >= fetch_from) & (col("day") < lit(as_of))).alias(
            "new_days"
        )
    )


def build_load_audit(
    watchlist: DataFrame, before: DataFrame, added_counts: DataFrame, after: DataFrame
) -> DataFrame:
    """Summarize a load per watched or stored symbol, using the table before and after and the added ``row_count``s."""
    audit_inputs = [
        watchlist.select("symbol", lit(True).alias("watched")).filter(
            isnotnull("symbol")
        ),
        before.select("symbol", lit(True).alias("stored")),
        added_counts.select("symbol", "row_count"),
        after.select("symbol", "trade_date", lit(True).alias("kept")),
    ]
    rows_added = null_to_zero(F.sum("row_count"))
    status = (
        when(count("watched") == 0, "unwatched")
        .when(rows_added > 0, "loaded")
        .otherwise("no_new_data")
    )
    metrics = {
        "status": status,
        "rows_added": rows_added,
        "rows_deleted": count("stored") + rows_added - count("kept"),
        "rows_kept": count("kept"),
        "first_date": F.min("trade_date"),
        "last_date": F.max("trade_date"),
    }
    return (
        union_by_name(audit_inputs)
        .groupBy("symbol")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )


def find_skipped_bars(prices: DataFrame, feed: DataFrame) -> DataFrame:
    """Return feed bars within a symbol's stored date range, which the high-water mark excludes from loads.

    The ``reason`` is ``late`` if the date was never stored, and ``corrected`` if none of its
    ``stored_rows`` matches the feed's close price. Null and NaN close prices are treated as equal.
    """
    nan = lit(float("nan"))
    bars = get_latest_bars(feed)
    closes = bars.select(*BAR_KEY, coalesce("close_price", nan).alias("fed"))
    has_match = bool_or(coalesce("close_price", nan) == col("fed")).alias("agrees")
    compared = (
        join_per_key(prices, closes, BAR_KEY)
        .groupBy(*BAR_KEY)
        .agg(count("*").alias("stored_rows"), has_match)
    )
    ranges = prices.groupBy("symbol").agg(
        F.min("trade_date").alias("earliest"), F.max("trade_date").alias("latest")
    )
    unmatched = bars.join(compared, BAR_KEY, "left").filter(
        ~col("agrees").eqNullSafe(True)
    )
    in_range = join_per_key(unmatched, ranges, ["symbol"]).filter(
        "trade_date BETWEEN earliest AND latest"
    )
    reason = when(isnull("agrees"), "late").otherwise("corrected").alias("reason")
    return in_range.select(
        *bars.columns, reason, null_to_zero(col("stored_rows")).alias("stored_rows")
    )


def upsert_corrections(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Upsert ``bars`` into ``prices``, replacing all existing rows with the same symbol and trade date."""
    return join_per_key(prices, bars.select(BAR_KEY), BAR_KEY, "left_anti").unionByName(
        bars.select(prices.columns)
    )


def find_series_gaps(prices: DataFrame) -> DataFrame:
    """Find runs of missing weekdays between a symbol's consecutive trade dates. Holidays also count as gaps.

    The forecasters treat each observation as one time step, so a long gap silently distorts their results.
    """

    def count_weekdays_before(day: Column) -> Column:
        return floor((unix_date(day) - weekday(day)) / 7) * 5 + least(
            weekday(day), lit(5)
        )

    next_date = lead("trade_date").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    date_pairs = prices.select(BAR_KEY).distinct().withColumn("next_date", next_date)
    missing_weekdays = count_weekdays_before(col("next_date")) - count_weekdays_before(
        date_add("trade_date", 1)
    )
    return date_pairs.withColumn("missing_weekdays", missing_weekdays).filter(
        col("missing_weekdays") > 0
    )


def training_series(prices: DataFrame) -> DataFrame:
    """Select the training columns for price forecasting: trade date, close price and symbol."""
    return prices.select("trade_date", "close_price", "symbol")


def actuals_with_forecast(prices: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union actual close prices with forecasts for charting. Measures missing from either side are null."""
    actuals = prices.select(*BAR_KEY, col("close_price").alias("actual"))
    return actuals.unionByName(
        forecast.withColumnRenamed("forecast_date", "trade_date"),
        allowMissingColumns=True,
    )
