"""Technical indicators on daily closes. Prices are aggregated to one row per symbol and day before sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    floor,
    greatest,
    lag,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from martwright.functions.numbers import is_finite
from martwright.operators.ordering import preceding_rows_window

MOVING_AVERAGE_PERIOD = 20
RSI_PERIOD = 14

# Per-period decay factor for the smoothed gains and losses.
_RSI_DECAY = 1 - 1 / RSI_PERIOD
_BLOCK_STEPS = 256


def _add_rsi(daily_closes: DataFrame) -> DataFrame:
    """Add ``rsi_14``, given each row's position in the series (``place``) and change from the prior close (``move``).

    Wilder's smoothing is a weighted sum of price changes whose weights decay by ``_RSI_DECAY`` per step. Relative to
    a fixed reference step it is a plain running sum, and the reference cancels out in the gain/loss ratio. The weights
    would overflow on a long series, so each block uses its last step as the reference and adds the decayed totals of
    earlier blocks.
    """
    step = greatest(col("place") - RSI_PERIOD - 1, lit(0))
    steps_left = _BLOCK_STEPS - 1 - step % _BLOCK_STEPS
    block_window = Window.partitionBy("symbol", floor(step / _BLOCK_STEPS)).orderBy(
        "place"
    )

    def sum_in_block(change: Column) -> Column:
        return F.sum(
            greatest(change, lit(0.0)) / RSI_PERIOD * F.pow(_RSI_DECAY, steps_left)
        ).over(block_window)

    def add_previous_blocks(name: str) -> Column:
        totals = collect_list(when(steps_left == 0, col(name))).over(
            preceding_rows_window(["symbol"], ["place"])
        )
        return col(name) + aggregate(
            totals, lit(0.0), lambda acc, x: (acc + x) * _RSI_DECAY**_BLOCK_STEPS
        )

    block_sums = daily_closes.withColumns(
        {"gain": sum_in_block(col("move")), "loss": sum_in_block(-col("move"))}
    )
    smoothed = block_sums.withColumns(
        {name: add_previous_blocks(name) for name in ("gain", "loss")}
    )
    rsi = 100 * try_divide("gain", col("gain") + col("loss"))
    return smoothed.withColumn("rsi_14", when(col("place") > RSI_PERIOD, rsi))


def price_indicators(prices: DataFrame) -> DataFrame:
    """Compute each symbol's daily return, 20-period moving average and volatility, drawdown and 14-period RSI.

    Each day uses its highest finite, positive close. An indicator is null until there is enough history,
    and no row depends on future data.
    """
    close = col("close_price")
    valid_prices = prices.filter(is_finite(close) & (close > 0))
    daily_closes = valid_prices.groupBy("symbol", "trade_date").agg(
        F.max(close).alias("close_price")
    )
    window = Window.partitionBy("symbol").orderBy("trade_date")
    rolling = window.rowsBetween(1 - MOVING_AVERAGE_PERIOD, 0)
    row_num = col("place")
    prev_close = lag(close).over(window)
    columns = {
        "place": row_number().over(window),
        "move": close - prev_close,
        "daily_return": close / prev_close - 1,
    }
    return _add_rsi(daily_closes.withColumns(columns)).select(
        *daily_closes.columns,
        "daily_return",
        when(row_num >= MOVING_AVERAGE_PERIOD, avg(close).over(rolling)).alias(
            "sma_20"
        ),
        when(
            row_num > MOVING_AVERAGE_PERIOD, stddev_samp("daily_return").over(rolling)
        ).alias("volatility_20"),
        (close / F.max(close).over(window) - 1).alias("drawdown"),
        "rsi_14",
    )
