"""Readers for daily price bars from quote API responses and the price feed."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    greatest,
    inline,
    isnull,
    map_entries,
    struct,
    transform,
    when,
)

from martwright.functions.dates import timestamp_ntz_literal, parse_date
from martwright.functions.nested import evaluate_once
from martwright.functions.numbers import parse_integer, truncate_to_int, whole_or_zero
from martwright.operators.joins import lookup_by_ids
from martwright.sources.responses import HTTP_OK, Endpoint

# Maps our price columns to the quote API's field names.
_PRICE_FIELDS = {
    "open_price": "1. open",
    "close_price": "4. close",
    "high_price": "2. high",
    "low_price": "3. low",
}
_VOLUME_FIELD = "5. volume"

_BAR_SCHEMA = ", ".join(
    f"`{field}`: string" for field in (*_PRICE_FIELDS.values(), _VOLUME_FIELD)
)
DAILY_QUOTES = Endpoint(
    "quotes", "['Time Series (Daily)']", f"map<string, struct<{_BAR_SCHEMA}>>"
)


def _parse_bar(day: Column) -> Column:
    prices = [
        truncate_to_int(day["value"][field]).alias(name)
        for name, field in _PRICE_FIELDS.items()
    ]
    volume = parse_integer(day["value"][_VOLUME_FIELD]).alias("volume")
    return struct(parse_date(day["key"]).alias("trade_date"), *prices, volume)


def _is_incomplete(bar: Column) -> Column:
    return greatest(
        *[bar[name].isNull() for name in ("trade_date", *_PRICE_FIELDS, "volume")]
    )


def parse_quote_documents(landed_df: DataFrame) -> DataFrame:
    """Return one row per quote response: ``seq``, ``symbol``, typed ``bars`` and any rejection reason in ``fault``.

    Prices are truncated to integers. A single invalid date or number invalidates the whole response.
    """
    bars = evaluate_once(transform(map_entries(DAILY_QUOTES.entries()), _parse_bar))
    documents_df = DAILY_QUOTES.responses(landed_df).select(
        "seq", "status", col("request").alias("symbol"), bars.alias("bars")
    )
    rejection_reason = (
        when(col("status") != HTTP_OK, "failed")
        .when(isnull("symbol"), "no_symbol")
        .when(isnull("bars") | (array_size("bars") == 0), "no_bars")
        .when(exists("bars", _is_incomplete), "bad_bar")
    )
    return documents_df.select("seq", "symbol", "bars", rejection_reason.alias("fault"))


def parse_quote_json(landed_df: DataFrame) -> DataFrame:
    """Return one row per daily bar in each valid quote response."""
    return (
        parse_quote_documents(landed_df)
        .filter(isnull("fault"))
        .select("seq", "symbol", inline("bars"))
    )


def normalize_prices(feed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert feed bars to the stored table's schema, with ``passthrough_columns`` first. Null volume becomes 0."""
    return feed_df.select(
        *passthrough_columns,
        "symbol",
        col("bar_ts").cast("date").alias("trade_date"),
        *[
            col(name).cast("double")
            for name in ("open_price", "close_price", "low_price", "high_price")
        ],
        whole_or_zero(col("volume")).alias("volume"),
    )


def scan_price_range(
    feed_df: DataFrame, symbols: DataFrame | Collection[str], start: date, end: date
) -> DataFrame:
    """Return the feed's bars for the given symbols from ``start`` (inclusive) to ``end`` (exclusive).

    ``symbols`` is either a short list, which is pushed down to the scan along with the date range,
    or a DataFrame of any size with a ``symbol`` column.
    """
    bars_df = feed_df.filter(
        (col("bar_ts") >= timestamp_ntz_literal(start))
        & (col("bar_ts") < timestamp_ntz_literal(end))
    )
    if isinstance(symbols, DataFrame):
        return normalize_prices(lookup_by_ids(bars_df, symbols, "symbol"), "seq")
    return normalize_prices(bars_df.filter(col("symbol").isin(list(symbols))), "seq")
