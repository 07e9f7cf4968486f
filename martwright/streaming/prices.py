"""Streaming ingestion of price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from martwright import schemas
from martwright.models.prices import BAR_KEY
from martwright.operators.columns import conform_columns
from martwright.operators.incremental import LOOKBACK_DAYS, high_water_mark
from martwright.operators.joins import join_per_key
from martwright.operators.ordering import dedup_keep_first, preceding_rows_window
from martwright.sinks.tables import create_table_if_absent, materialize_table
from martwright.sinks.warehouse import Load, Warehouse
from martwright.sources.prices import normalize_prices
from martwright.streaming.runner import run_stream

ACCEPTED_BARS = "price_bars_accepted"
WATERMARKS = "price_marks"

_ACCEPTED_SCHEMA = f"{schemas.STOCK_PRICES}, seq bigint"


def _filter_accepted_bars(
    feed: DataFrame, watermarks: DataFrame, lookback_days: int
) -> DataFrame:
    age_days = datediff("fetched_on", "trade_date")
    joined = join_per_key(
        normalize_prices(feed, "seq", "fetched_on").filter(age_days > 0),
        watermarks,
        ["symbol"],
        "left",
    )
    is_eligible = coalesce("was_stored", lit(False)) | (age_days <= lookback_days)
    new_bars = joined.filter(
        is_eligible & (isnull("latest_date") | (col("trade_date") > col("latest_date")))
    )
    # Only the first record for a day can be accepted, so deduplicate to sort just one row per symbol and day.
    deduped = dedup_keep_first(new_bars, BAR_KEY, ["seq"])
    with_prev_max = deduped.withColumn(
        "record", F.max("trade_date").over(preceding_rows_window(["symbol"], ["seq"]))
    )
    return conform_columns(
        with_prev_max.filter("record IS NULL OR trade_date > record"), _ACCEPTED_SCHEMA
    )


def append_price_bars(
    feed: DataFrame,
    stored: DataFrame,
    warehouse: Warehouse,
    lookback_days: int = LOOKBACK_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each bar dated after its symbol's high-water mark, the latest date stored or accepted so far.

    The first record for each day is kept, and out-of-order days are dropped. Incomplete bars are ignored,
    as are bars older than ``lookback_days`` for symbols missing from ``stored``. The high-water marks are
    initialized from ``stored`` and committed together with the bars.
    """
    create_table_if_absent(warehouse, ACCEPTED_BARS, _ACCEPTED_SCHEMA)
    if not warehouse.exists(WATERMARKS):
        initial_watermarks = high_water_mark(stored, "symbol", "trade_date").drop(
            "stored_rows"
        )
        materialize_table(
            warehouse,
            WATERMARKS,
            initial_watermarks.withColumn("was_stored", lit(True)),
        )

    def process_batch(batch: DataFrame, load: Load) -> None:
        watermarks = warehouse.read(WATERMARKS)
        accepted = load.append(
            ACCEPTED_BARS, _filter_accepted_bars(batch, watermarks, lookback_days)
        )
        updates = accepted.select(
            "symbol",
            col("trade_date").alias("latest_date"),
            lit(False).alias("was_stored"),
        )
        max_exprs = [F.max(name).alias(name) for name in ("latest_date", "was_stored")]
        load.replace(
            WATERMARKS,
            watermarks.unionByName(updates).groupBy("symbol").agg(*max_exprs),
        )

    return run_stream(feed, warehouse, ACCEPTED_BARS, process_batch, every)
