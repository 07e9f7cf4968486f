import math
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest

from martwright import schemas
from martwright.jobs import prices
from martwright.models.prices import find_series_gaps
from martwright.plans import RUN_DATE, prices_sql
from martwright.sinks.tables import full_refresh
from martwright.sources.prices import scan_price_range
from martwright.sources.tables import read_table, table_path
from tests.compare import assert_matches_sql, collect_rows


@pytest.fixture
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "price_feed")


@pytest.fixture
def stocked(warehouse, awkward_dir):
    warehouse.adopt(
        prices.PRICES, table_path(awkward_dir, "stock_prices"), schemas.STOCK_PRICES
    )
    return warehouse


def test_refresh_reports_added_rows_and_is_idempotent(feed, stocked, awkward_dir):
    added_sql = (
        f"({prices_sql.PRICES_WITH_NEW_BARS}) EXCEPT ALL SELECT * FROM stock_prices"
    )
    report = prices.daily_price_refresh(feed, stocked, RUN_DATE)
    assert_matches_sql(
        report,
        awkward_dir,
        f"SELECT symbol, count(*) AS row_count FROM ({added_sql}) GROUP BY ALL",
    )
    assert prices.daily_price_refresh(feed, stocked, RUN_DATE).isEmpty()
    assert_matches_sql(
        stocked.read(prices.PRICES), awkward_dir, prices_sql.DAILY_PRICE_REFRESH
    )


def test_nightly_job_recovers_from_interruption_at_every_stage(
    feed, stocked, awkward_dir, stopping
):
    for stage in ("append", "retention", prices.MODELS, "price-forecast"):
        with stopping(stage):
            prices.refresh_and_forecast(feed, stocked, RUN_DATE)
    result = prices.refresh_and_forecast(feed, stocked, RUN_DATE)
    assert_matches_sql(result, awkward_dir, prices_sql.NIGHTLY_PRICES_AND_FORECAST)


def test_forecasts_use_stored_models(stocked, awkward_dir):
    closes = stocked.read(prices.PRICES)
    prices.train_price_models(closes, stocked, "theta")
    skipped = collect_rows(stocked.read("price_models_skipped"), "symbol", "status")
    assert skipped == [
        ("S0", "too_short"),
        ("S1", "too_short"),
        ("S12", "repeated_date"),
    ]
    assert_matches_sql(
        stocked.read("price_models_metrics"),
        awkward_dir,
        prices_sql.FORECAST_EVALUATE_THETA,
    )
    prices.publish_price_forecast(closes.limit(0), stocked)
    assert_matches_sql(
        stocked.read("price_forecasts"),
        awkward_dir,
        prices_sql.THETA_FORECASTS_WITH_NORMAL_BOUNDS,
    )


def test_watchlist_load_reports_status_per_symbol(frame, warehouse):
    last_date = date(2025, 5, 1)
    new_date = date(2025, 5, 2)
    stored = [("FULL", last_date - timedelta(n)) for n in range(180)] + [
        ("QUIET", last_date),
        ("OTHER", last_date),
    ]
    full_refresh(
        warehouse,
        prices.PRICES,
        frame("symbol string, trade_date date", *stored),
        schemas.STOCK_PRICES,
    )
    bars = [
        (seq, RUN_DATE, symbol, datetime(2025, 5, 2), *[1.0] * 5)
        for seq, symbol in enumerate(["FULL", "OTHER", "X"])
    ]
    watchlist = frame("symbol string", ("FULL",), ("QUIET",), ("NEVER",))
    assert collect_rows(
        prices.load_watchlist(
            watchlist, frame(schemas.PRICE_FEED, *bars), warehouse, RUN_DATE
        )
    ) == [
        ("FULL", "loaded", 1, 1, 180, last_date - timedelta(178), new_date),
        ("NEVER", "no_new_data", 0, 0, 0, None, None),
        ("OTHER", "unwatched", 0, 0, 1, last_date, last_date),
        ("QUIET", "no_new_data", 0, 0, 1, last_date, last_date),
    ]


def test_every_quote_response_is_either_usable_or_reported(
    spark, warehouse, awkward_dir
):
    prices.refresh_quotes(read_table(spark, awkward_dir, "api_responses"), warehouse)
    usable_sql = f"SELECT seq FROM ({prices_sql.QUOTE_BARS})"
    unusable_sql = (
        f"SELECT seq FROM api_responses WHERE endpoint = 'quotes' EXCEPT {usable_sql}"
    )
    assert_matches_sql(
        warehouse.read("quotes_unusable").select("seq"), awkward_dir, unusable_sql
    )


def test_range_scan_filters_by_symbols_and_excludes_end_date(feed):
    bars = scan_price_range(feed, ["S0", "NEW"], date(2025, 5, 1), date(2025, 5, 4))
    assert set(collect_rows(bars, "symbol")) == {("S0",), ("NEW",)}
    assert set(collect_rows(bars, "trade_date")) == {
        (date(2025, 5, day),) for day in (1, 2, 3)
    }
    assert scan_price_range(feed, [], date(2025, 5, 1), date(2025, 5, 4)).isEmpty()


def test_apply_corrections_is_idempotent(feed, stocked, awkward_dir):
    assert prices.apply_corrections(feed, stocked) > 0
    assert prices.apply_corrections(feed, stocked) == 0
    assert_matches_sql(
        stocked.read(prices.PRICES), awkward_dir, prices_sql.PRICE_CORRECTIONS_MERGE
    )


def test_gap_detection_ignores_weekends(frame):
    days = [date(2025, 5, day) for day in (2, 5, 5, 7, 10, 12, 25)]
    gaps = find_series_gaps(
        frame("symbol string, trade_date date", *[("S", day) for day in days])
    )
    assert [
        (day.day, missing)
        for day, missing in collect_rows(gaps, "trade_date", "missing_weekdays")
    ] == [
        (5, 1),
        (7, 2),
        (12, 9),
    ]


def test_added_rows_report_persists_after_interruption_and_respects_symbol_filter(
    feed, stocked, stopping
):
    with stopping("retention"):
        prices.daily_price_refresh(
            feed, stocked, RUN_DATE, symbols=["S0", "NEW", "unheard of"]
        )
    assert collect_rows(stocked.read(f"{prices.PRICES}_added"), "symbol") == [
        ("NEW",),
        ("S0",),
    ]


def assert_indicators_follow_their_definitions(
    actual: list[tuple], bars: list[tuple]
) -> None:
    series = defaultdict(dict)
    for symbol, day, _, close, *_ in bars:
        if close is not None and 0 < close < math.inf:
            series[symbol][day] = max(close, series[symbol].get(day, 0))
    expected = {}
    for symbol, close_by_day in series.items():
        days, closes = zip(*sorted(close_by_day.items()))
        returns = [
            None,
            *(current / previous - 1 for previous, current in pairwise(closes)),
        ]
        gain = 0
        loss = 0
        for i, close in enumerate(closes):
            change = close - closes[max(i - 1, 0)]
            decay = 1 if i <= 14 else 13 / 14
            gain = gain * decay + max(change, 0) / 14
            loss = loss * decay + max(-change, 0) / 14
            expected[symbol, days[i]] = (
                close,
                returns[i],
                statistics.fmean(closes[i - 19 : i + 1]) if i >= 19 else None,
                statistics.stdev(returns[i - 19 : i + 1]) if i >= 20 else None,
                close / max(closes[: i + 1]) - 1,
                100 * gain / (gain + loss) if i >= 14 and gain + loss else None,
            )
    assert len(actual) == len(expected) and all(
        row[2:] == pytest.approx(expected[row[:2]]) for row in actual
    )


def test_indicators_match_reference_implementation(stocked, awkward_rows):
    actual = collect_rows(
        prices.publish_indicators(stocked.read(prices.PRICES), stocked)
    )
    assert_indicators_follow_their_definitions(actual, awkward_rows["stock_prices"])


def test_rsi_stays_accurate_over_decades_and_long_trading_halt(frame, warehouse):
    closes = [
        50 + 9 * math.sin(min(n, 9_000) ** 2 if n < 10_500 else n**2)
        for n in range(12_000)
    ]
    bars = [
        ("OLD", date.fromordinal(720_000 + n), None, close)
        for n, close in enumerate(closes)
    ]
    prices_df = frame(
        "symbol string, trade_date date, open_price double, close_price double", *bars
    )
    assert_indicators_follow_their_definitions(
        collect_rows(prices.publish_indicators(prices_df, warehouse)), bars
    )
