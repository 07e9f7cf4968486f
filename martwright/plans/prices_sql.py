"""Independent DuckDB SQL reference implementations of the price queries."""

from martwright.plans import RUN_DATE
from martwright.plans.catalog_loads_sql import JSON_BODY

_TODAY = f"DATE '{RUN_DATE}'"

QUOTED_DAYS = f"""
SELECT seq, request AS symbol, unnest(json_keys(series)) AS day, unnest(json_extract(series, '$.*')) AS bar
FROM (SELECT *, json_extract({JSON_BODY}, '$."Time Series (Daily)"') AS series FROM api_responses WHERE endpoint = 'quotes')
"""


def integer_part_sql(field: str, pattern: str = r"[+-]?\d+(\.\d*)?") -> str:
    """Return a SQL expression for the integer part of a numeric quote field, or NULL if it is invalid."""
    field_expr = f"""(bar->>'$."{field}"')"""
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast(split_part({field_expr}, '.', 1) AS BIGINT) END"


_VOLUME = integer_part_sql("5. volume", r"[+-]?\d+")

QUOTE_BARS = rf"""
SELECT * FROM (
    SELECT seq, symbol,
           CASE WHEN regexp_full_match(day, '\d{{4}}-\d\d-\d\d') THEN try_cast(day AS DATE) END AS trade_date,
           {integer_part_sql("1. open")} AS open_price, {integer_part_sql("4. close")} AS close_price,
           {integer_part_sql("2. high")} AS high_price, {integer_part_sql("3. low")} AS low_price, {_VOLUME} AS volume
    FROM ({QUOTED_DAYS}) WHERE symbol IS NOT NULL)
QUALIFY bool_and(trade_date IS NOT NULL AND list_count([open_price, close_price, high_price, low_price, volume]) = 5)
    OVER (PARTITION BY seq)
"""

QUOTE_FULL_REFRESH = f"SELECT * EXCLUDE (seq) FROM ({QUOTE_BARS}) QUALIFY seq = max(seq) OVER (PARTITION BY symbol)"

NORMALIZED_FEED = """
SELECT seq, symbol, bar_ts::DATE AS trade_date, open_price, close_price, low_price, high_price,
       coalesce(try_cast(trunc(volume) AS BIGINT), 0) AS volume
FROM price_feed
"""

LATEST_FEED_BARS = f"""
SELECT * EXCLUDE (seq) FROM ({NORMALIZED_FEED}) WHERE trade_date IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY symbol, trade_date)
"""

SCAN_PRICE_RANGE = f"""
SELECT * FROM ({NORMALIZED_FEED})
WHERE symbol IN (SELECT symbol FROM stock_prices) AND trade_date >= {_TODAY} - 180 AND trade_date < {_TODAY}
"""

STORED_PRICE_WATERMARKS = """
SELECT symbol, count(*) AS stored_rows, max(trade_date) AS latest_date FROM stock_prices GROUP BY symbol
"""

_NEW_BARS = f"""
SELECT bars.* FROM ({LATEST_FEED_BARS}) bars LEFT JOIN ({STORED_PRICE_WATERMARKS}) USING (symbol)
WHERE trade_date >= coalesce(latest_date + 1, {_TODAY} - 180) AND trade_date < {_TODAY}
"""

PRICE_HIGH_WATER_MARKS = f"""
SELECT symbol, coalesce(stored_rows, 0) AS stored_rows, latest_date,
       coalesce(latest_date + 1, {_TODAY} - 180) AS fetch_from, coalesce(waiting, 0) AS new_days
FROM (SELECT symbol FROM stock_prices UNION SELECT symbol FROM price_feed)
LEFT JOIN ({STORED_PRICE_WATERMARKS}) USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS waiting FROM ({_NEW_BARS}) GROUP BY symbol) USING (symbol)
"""

PRICE_FEED_IGNORED_BARS = f"""
SELECT bar.symbol, bar.trade_date, if(count(stored.symbol) = 0, 'late', 'corrected') AS reason,
       bar.close_price AS feed_close, count(stored.symbol) AS stored_rows
FROM ({LATEST_FEED_BARS}) bar
JOIN (SELECT symbol, min(trade_date) AS earliest, max(trade_date) AS latest FROM stock_prices GROUP BY symbol) span
    ON span.symbol = bar.symbol AND bar.trade_date BETWEEN earliest AND latest
LEFT JOIN stock_prices stored ON stored.symbol = bar.symbol AND stored.trade_date = bar.trade_date
GROUP BY bar.symbol, bar.trade_date, bar.close_price
HAVING count(stored.symbol) FILTER (coalesce(stored.close_price, 'nan') = coalesce(bar.close_price, 'nan')) = 0
"""

PRICE_CORRECTIONS_MERGE = f"""
WITH taken AS (SELECT symbol, trade_date FROM ({PRICE_FEED_IGNORED_BARS}) WHERE isfinite(feed_close))
SELECT * FROM stock_prices ANTI JOIN taken USING (symbol, trade_date)
UNION ALL SELECT * FROM ({LATEST_FEED_BARS}) SEMI JOIN taken USING (symbol, trade_date)
"""

PRICE_SERIES_GAPS = """
SELECT symbol, trade_date, next_date, count(*) AS missing_weekdays FROM (
    SELECT *, unnest(range(trade_date + 1, next_date, INTERVAL 1 DAY)) AS skipped FROM (
        SELECT symbol, trade_date, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_date
        FROM stock_prices GROUP BY symbol, trade_date))
WHERE isodow(skipped) <= 5 GROUP BY ALL
"""

PRICES_WITH_NEW_BARS = f"SELECT * FROM stock_prices UNION ALL {_NEW_BARS}"
NEW_BARS_APPEND = PRICES_WITH_NEW_BARS

_WITHIN_RETENTION = (
    "QUALIFY count(*) OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 180"
)

RETAINED_PRICES = f"SELECT * FROM stock_prices {_WITHIN_RETENTION}"
DAILY_PRICE_REFRESH = f"SELECT * FROM ({PRICES_WITH_NEW_BARS}) {_WITHIN_RETENTION}"

TRAINING_SERIES = "SELECT trade_date, close_price, symbol FROM stock_prices"
TRAINING_VIEW = TRAINING_SERIES


def _series_points(prices_table: str = "stock_prices") -> str:
    return f"""(
    SELECT symbol, trade_date, close_price AS price, row_number() OVER in_order AS place,
           count(*) OVER (PARTITION BY symbol) AS points, close_price - lag(close_price) OVER in_order AS change
    FROM {prices_table} WHERE isfinite(close_price) WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY points >= 3 AND points = count(DISTINCT trade_date) OVER (PARTITION BY symbol))"""


def _drift_models(points: str) -> str:
    return f"""(
    SELECT symbol, count(*) AS n, max(trade_date) AS last_date, arg_max(price, place) AS last_close,
           (last_close - arg_min(price, place)) / (n - 1) AS drift, stddev_samp(change) AS sigma
    FROM {points} GROUP BY symbol)"""


def _theta_models(points: str) -> str:
    return f"""(
    SELECT symbol, n, last_date, last_close, alpha, state[1] AS level, state[2] AS sse, drift FROM (
        SELECT *, list_reduce(steps, lambda state, step: [
            state[1] + alpha * (step[1] - state[1]), state[2] + (step[1] - state[1]) * (step[1] - state[1])]) AS state
        FROM (SELECT symbol, count(*) AS n, max(trade_date) AS last_date, arg_max(price, place) AS last_close,
                     regr_slope(price, place) / 2 AS drift, list([price, 0] ORDER BY place) AS steps
              FROM {points} GROUP BY symbol),
             (SELECT range / 10 AS alpha FROM range(1, 11))
        QUALIFY state[2] <= min(state[2]) OVER (PARTITION BY symbol) + 1e-9)
    QUALIFY alpha = min(alpha) OVER (PARTITION BY symbol))"""


_BOUNDS_TEMPLATE = "{0} AS forecast, forecast - 1.959963985 * {1} AS lower_bound, forecast + 1.959963985 * {1} AS upper_bound"
_DRIFT_BOUNDS = _BOUNDS_TEMPLATE.format(
    "last_close + h * drift", "sigma * sqrt(h * (1 + h / (n - 1)))"
)
_SMOOTHING_ERROR = "sqrt(sse / (n - 1) * (1 + (h - 1) * alpha * alpha))"
_SMOOTHING_BOUNDS = _BOUNDS_TEMPLATE.format("level", _SMOOTHING_ERROR)
_THETA_BOUNDS = _BOUNDS_TEMPLATE.format(
    "level + drift * (h - 1 + (1 - (1 - alpha) ** n) / alpha)", _SMOOTHING_ERROR
)
_FORECAST_HORIZONS = "(SELECT range::INT AS h FROM range(1, 8))"

_SERIES_STATUS = """(
    SELECT symbol, CASE WHEN count(day) < 3 THEN 'too_short' WHEN count(day) > count(DISTINCT day) THEN 'repeated_date'
                        ELSE 'fitted' END AS status, count(day) AS n_points
    FROM (SELECT symbol, CASE WHEN isfinite(close_price) THEN trade_date END AS day FROM stock_prices)
    GROUP BY symbol)"""

FORECAST_FIT_DRIFT = f"""
SELECT symbol, status, n_points, last_date, last_close, if(abs(drift) < 1e-9, 0, drift) AS drift,
       if(sigma < 1e-9, 0, sigma) AS sigma
FROM {_SERIES_STATUS} LEFT JOIN {_drift_models(_series_points())} USING (symbol)
"""

FORECAST_FIT_THETA = f"""
SELECT symbol, status, n_points, last_date, last_close AS last_value, alpha, level, sse, drift
FROM {_SERIES_STATUS} LEFT JOIN {_theta_models(_series_points())} USING (symbol)
"""

FORECAST_EXPONENTIAL_SMOOTHING = f"""
SELECT symbol, n AS n_points, last_date, alpha, if(sse < 1e-9, 0, sse) AS sse, level AS forecast
FROM {_theta_models(_series_points())}
"""


def _week_ahead_forecast(models_sql: str, bounds_sql: str) -> str:
    return f"SELECT symbol, last_date + h AS forecast_date, {bounds_sql} FROM {models_sql}, {_FORECAST_HORIZONS}"


def _union_actuals_and_forecast(prices_table: str, forecast_sql: str) -> str:
    return f"""
    SELECT symbol, trade_date, close_price AS actual FROM {prices_table}
    UNION ALL BY NAME SELECT * RENAME (forecast_date AS trade_date) FROM ({forecast_sql})"""


FORECAST_PREDICT_DRIFT = _week_ahead_forecast(
    _drift_models(_series_points()), _DRIFT_BOUNDS
)
CLOSES_WITH_DRIFT_FORECAST = _union_actuals_and_forecast(
    "stock_prices", FORECAST_PREDICT_DRIFT
)
THETA_FORECASTS_WITH_NORMAL_BOUNDS = _week_ahead_forecast(
    _theta_models(_series_points()), _THETA_BOUNDS
)
PRICE_FORECAST = _union_actuals_and_forecast(
    "stock_prices", THETA_FORECASTS_WITH_NORMAL_BOUNDS
)

FORECAST_PREDICT_THETA = f"""
WITH pasts AS MATERIALIZED (
    SELECT * REPLACE (weeks || ' ' || symbol AS symbol), (place - points + 7 * weeks)::INT AS h
    FROM {_series_points()}, range(1, 13) ago(weeks) WHERE points - 7 * weeks >= 3),
misses AS (
    SELECT h, price, {_SMOOTHING_ERROR} AS claimed, {_THETA_BOUNDS}
    FROM {_theta_models("(FROM pasts WHERE h <= 0)")} JOIN pasts USING (symbol) WHERE h BETWEEN 1 AND 7),
quantiles AS (
    SELECT h, list_sort(list(abs(price - forecast) / claimed))[ceil(0.95 * (count(*) + 1))::INT] AS score
    FROM misses WHERE claimed > 1e-9 GROUP BY h)
SELECT symbol, forecast_date, forecast, forecast - margin AS lower_bound, forecast + margin AS upper_bound FROM (
    SELECT symbol, last_date + h AS forecast_date, {_THETA_BOUNDS},
           if(score IS NULL, 1.959963985, exp(ceil(100 * ln(greatest(score, 1e-9))) / 100))
               * {_SMOOTHING_ERROR} AS margin
    FROM {_theta_models(_series_points())}, ({_FORECAST_HORIZONS} LEFT JOIN quantiles USING (h)))
"""

NIGHTLY_PRICES_AND_FORECAST = f"""
WITH refreshed AS MATERIALIZED ({DAILY_PRICE_REFRESH})
{_union_actuals_and_forecast("refreshed", _week_ahead_forecast(_drift_models(_series_points("refreshed")), _DRIFT_BOUNDS))}
"""

_TRAINING_POINTS = (
    f"(SELECT * FROM {_series_points()} WHERE points >= 10 AND place <= points - 7)"
)


def _holdout_predictions(models_sql: str, bounds_sql: str) -> str:
    return f"""(
    SELECT symbol, h AS horizon, trade_date, price AS actual, {bounds_sql}, points
    FROM (SELECT *, (place - points + 7)::INT AS h FROM {_series_points()}) JOIN {models_sql} USING (symbol) WHERE h > 0)"""


def _metrics(predictions_sql: str) -> str:
    return f"""
    SELECT symbol, unnest(['MAE', 'MSE', 'RMSE', 'MAPE', 'SMAPE', 'MASE', 'COVERAGE']) AS metric, unnest([
        avg(miss), avg(miss * miss), sqrt(avg(miss * miss)), avg(miss / nullif(abs(actual), 0)),
        avg(2 * miss / nullif(abs(actual) + abs(forecast), 0)), avg(miss) / nullif(max(yardstick), 0),
        avg((actual BETWEEN lower_bound AND upper_bound)::INT)]) AS metric_value
    FROM (SELECT *, abs(actual - forecast) AS miss FROM {predictions_sql})
    JOIN (SELECT symbol, avg(abs(change)) AS yardstick FROM {_TRAINING_POINTS} GROUP BY symbol) USING (symbol)
    GROUP BY symbol"""


FORECAST_EVALUATE_DRIFT = _metrics(
    _holdout_predictions(_drift_models(_TRAINING_POINTS), _DRIFT_BOUNDS)
)
FORECAST_EVALUATE_THETA = _metrics(
    _holdout_predictions(_theta_models(_TRAINING_POINTS), _THETA_BOUNDS)
)

PRICE_FORECAST_HOLDOUT = f"""
SELECT * EXCLUDE (points) FROM {_holdout_predictions(_theta_models(_TRAINING_POINTS), _THETA_BOUNDS)} WHERE points >= 37
"""

_CANDIDATES = " UNION ALL ".join(
    f"""SELECT ahead.*, '{model_name}' AS model, holdout_mae, {preference} AS preference
    FROM ({_week_ahead_forecast(fit(_series_points()), bounds_sql)}) ahead LEFT JOIN (
        SELECT symbol, avg(abs(actual - forecast)) AS holdout_mae FROM {_holdout_predictions(fit(_TRAINING_POINTS), bounds_sql)} GROUP BY ALL
    ) USING (symbol)"""
    for preference, (model_name, fit, bounds_sql) in enumerate(
        [
            ("theta", _theta_models, _THETA_BOUNDS),
            ("drift", _drift_models, _DRIFT_BOUNDS),
            ("smoothing", _theta_models, _SMOOTHING_BOUNDS),
        ]
    )
)

FORECAST_MODEL_SELECTION = f"""
SELECT * EXCLUDE (preference) FROM ({_CANDIDATES})
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY round(holdout_mae, 9), preference) = 1
"""

FORECAST_ROLLING_BACKTEST = f"""
WITH points AS MATERIALIZED {_series_points()},
origins AS (
    SELECT origin.symbol, origin.place AS n, origin.price AS last_close, stddev_samp(past.change) AS sigma,
           (origin.price - arg_min(past.price, past.place)) / (origin.place - 1) AS drift
    FROM points origin JOIN points past ON past.symbol = origin.symbol AND past.place <= origin.place
    WHERE origin.place >= 30 GROUP BY origin.symbol, origin.place, origin.price),
trials AS (
    SELECT origins.symbol, h, price, last_close, {_DRIFT_BOUNDS}
    FROM origins, {_FORECAST_HORIZONS}, points WHERE points.symbol = origins.symbol AND place = n + h)
SELECT symbol, h AS horizon, count(*) AS origins, avg(abs(price - forecast)) AS mae,
       avg(abs(price - last_close)) AS naive_mae, avg((price BETWEEN lower_bound AND upper_bound)::INT) AS coverage
FROM trials GROUP BY ALL
"""

WATCHLIST_PRICE_LOAD = f"""
WITH watched AS (SELECT DISTINCT request AS symbol FROM api_responses WHERE endpoint = 'quotes' AND request NOTNULL),
price_feed AS (SELECT * FROM main.price_feed SEMI JOIN watched USING (symbol)),
stored AS (SELECT symbol, count(*) AS n FROM stock_prices GROUP BY ALL),
grown AS (SELECT symbol, count(*) AS n FROM ({PRICES_WITH_NEW_BARS}) GROUP BY ALL),
kept AS (
    SELECT symbol, count(*) AS n, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM ({DAILY_PRICE_REFRESH}) GROUP BY ALL)
SELECT symbol,
       CASE WHEN symbol NOT IN (FROM watched) THEN 'unwatched'
            WHEN grown.n > coalesce(stored.n, 0) THEN 'loaded' ELSE 'no_new_data' END AS status,
       coalesce(grown.n, 0) - coalesce(stored.n, 0) AS rows_added,
       coalesce(grown.n, 0) - coalesce(kept.n, 0) AS rows_deleted,
       coalesce(kept.n, 0) AS rows_kept, first_date, last_date
FROM (FROM watched UNION SELECT symbol FROM stored)
LEFT JOIN stored USING (symbol) LEFT JOIN grown USING (symbol) LEFT JOIN kept USING (symbol)
"""
