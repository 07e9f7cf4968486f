"""DuckDB SQL batch queries that define the expected final output of each streaming job."""

from martwright.plans.catalog_marts_sql import POPULARITY_READINGS
from martwright.plans.prices_sql import NORMALIZED_FEED, STORED_PRICE_WATERMARKS
from martwright.plans.search_sql import HIT_RANK, SCORE, VALID_QUERIES, VALID_UPSERTS

SESSION_SUMMARY_STREAM = """
SELECT user_id, session_id, channel, ts, greatest(who.load_date, timed.load_date) AS completed_on
FROM user_session_channel who JOIN session_timestamp timed USING (session_id)
WHERE abs(who.load_date - timed.load_date) <= 14
"""

SESSION_HOURLY_COUNTS_STREAM = """
SELECT date_trunc('hour', ts) AS hour_start, count(DISTINCT session_id) AS sessions FROM session_timestamp
WHERE session_id IS NOT NULL AND load_date - ts::DATE <= 3 GROUP BY ALL
"""

SESSION_SNAPSHOT_STREAM = """
WITH loads AS (
    SELECT session_id, load_date, max(ts) AS ts FROM session_timestamp
    WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT session_id, ts AS valid_from, lead(ts) OVER (PARTITION BY session_id ORDER BY ts) AS valid_to, load_date
FROM loads WHERE NOT EXISTS (
    SELECT 1 FROM loads earlier
    WHERE earlier.session_id = loads.session_id AND earlier.load_date < loads.load_date AND earlier.ts >= loads.ts)
"""

PRICE_FEED_STREAM = f"""
SELECT bar.* EXCLUDE (seq), seq
FROM ({NORMALIZED_FEED}) bar JOIN (SELECT seq, fetched_on FROM price_feed) USING (seq)
LEFT JOIN ({STORED_PRICE_WATERMARKS}) USING (symbol)
WHERE trade_date < fetched_on AND trade_date >= coalesce(latest_date + 1, fetched_on - 180)
QUALIFY trade_date > coalesce(
    max(trade_date) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    '-infinity')
"""

TRACK_POPULARITY_CHANGES_STREAM = f"""
SELECT track_id, ingestion_date AS changed_on,
       lag(popularity) OVER (PARTITION BY track_id ORDER BY ingestion_date) AS old_popularity,
       popularity AS new_popularity
FROM ({POPULARITY_READINGS}) QUALIFY old_popularity <> new_popularity
"""

VECTOR_UPSERT_STREAM = f"""
SELECT vector_id, seq, embedding, metadata, count(*) OVER (PARTITION BY vector_id) AS write_count
FROM ({VALID_UPSERTS}) QUALIFY seq = max(seq) OVER (PARTITION BY vector_id)
"""

VECTOR_QUERY_STREAM = f"""
WITH seen AS (
    SELECT query_seq, max(seq) AS seq FROM ({VALID_QUERIES}) JOIN ({VALID_UPSERTS}) ON seq < query_seq
    GROUP BY query_seq, vector_id)
SELECT query_seq, {HIT_RANK} AS hit_rank, vector_id, seq AS upsert_seq, {SCORE} AS score
FROM seen JOIN ({VALID_QUERIES}) USING (query_seq) JOIN ({VALID_UPSERTS}) USING (seq) QUALIFY hit_rank <= 5
"""
