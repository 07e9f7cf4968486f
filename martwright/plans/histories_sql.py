"""Independent DuckDB SQL reference queries for the SCD Type 2 history tables."""

from martwright.plans import RUN_DATE
from martwright.plans.sessions_sql import (
    SESSION_SUMMARY,
    key_is_unique,
    summary_through,
)


def version_id(key: str, ts: str) -> str:
    """Return the SQL expression for the SCD ID of the version of ``key`` that starts at ``ts``."""
    return f"md5(coalesce({key}, '') || '|' || coalesce(strftime({ts}, '%Y-%m-%d %H:%M:%S.%f'), ''))"


_VALID_TRACKS = """(
    SELECT * FROM (SELECT *, dense_rank() OVER (ORDER BY ingestion_date DESC) AS age FROM tracks)
    WHERE track_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY track_id, ingestion_date) = 1)"""


def _popularity_history_sql(run_ts: str, load_filter: str) -> str:
    return f"""
    SELECT track_id, track_popularity, explicit, {version_id("track_id", "run_ts")} AS scd_id, run_ts AS updated_at,
           run_ts AS valid_from, lead(run_ts) OVER (PARTITION BY track_id ORDER BY run_ts) AS valid_to
    FROM (
        SELECT *, ({run_ts})::TIMESTAMP AS run_ts FROM {_VALID_TRACKS} WHERE {load_filter}
        WINDOW runs AS (PARTITION BY track_id ORDER BY ingestion_date)
        QUALIFY row_number() OVER runs = 1 OR track_popularity IS DISTINCT FROM lag(track_popularity) OVER runs)"""


TRACK_POPULARITY_SNAPSHOT = _popularity_history_sql("ingestion_date", "true")
TRACK_HISTORY_FIRST_SNAPSHOT = _popularity_history_sql(f"DATE '{RUN_DATE}'", "age = 1")
TRACK_HISTORY_NEXT_SNAPSHOT = _popularity_history_sql(
    f"if(age = 1, DATE '{RUN_DATE}', ingestion_date)", "age <= 2"
)

_UNIQUE_KEY_SESSIONS = f"SELECT * FROM ({SESSION_SUMMARY}) QUALIFY count(*) OVER (PARTITION BY session_id) = 1"

SESSION_SNAPSHOT_INITIAL = f"""
SELECT *, {version_id("session_id", "ts")} AS scd_id, ts AS updated_at, ts AS valid_from, NULL::TIMESTAMP AS valid_to
FROM ({_UNIQUE_KEY_SESSIONS})
"""


def _merged(history_table: str, source_sql: str, deleted_at: str) -> str:
    return f"""
    WITH source AS MATERIALIZED ({source_sql}),
    closed AS MATERIALIZED (
        SELECT old.* REPLACE (coalesce(old.valid_to, CASE
            WHEN source.session_id IS NULL THEN {deleted_at}::TIMESTAMP
            WHEN source.ts > old.valid_from THEN source.ts END) AS valid_to)
        FROM {history_table} old LEFT JOIN source ON source.session_id = old.session_id),
    opened AS (
        SELECT *, greatest(ts, (SELECT max(valid_to) FROM closed WHERE closed.session_id = source.session_id)) AS start
        FROM source WHERE session_id NOT IN (SELECT session_id FROM closed WHERE valid_to IS NULL))
    SELECT * FROM closed
    UNION ALL SELECT * EXCLUDE (start), {version_id("session_id", "start")}, ts, start, NULL FROM opened"""


def _history_after_run_sql(history_table: str, run_date: str) -> str:
    return f"""
    SELECT * FROM ({_merged(history_table, summary_through(run_date), repr(run_date))}) WHERE {key_is_unique(run_date)}
    UNION ALL SELECT * FROM {history_table} WHERE NOT {key_is_unique(run_date)}"""


SESSION_BUILD_TEST_SNAPSHOT = f"""
WITH after_first AS MATERIALIZED ({_history_after_run_sql("session_history", "2025-04-01")})
{_history_after_run_sql("after_first", "2025-05-09")}
"""

SESSION_HISTORY_WITH_UPDATES = _merged("session_history", _UNIQUE_KEY_SESSIONS, "NULL")

SESSION_HISTORY_WITH_DELETIONS = f"""
SELECT * REPLACE (coalesce(valid_to, CASE WHEN session_id NOT IN (SELECT session_id FROM ({SESSION_SUMMARY}))
                                          THEN TIMESTAMP '{RUN_DATE}' END) AS valid_to)
FROM session_history
"""

SESSION_HISTORY_AS_OF = """
SELECT midnight::DATE AS as_of_date, channel, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM generate_series(TIMESTAMP '2024-11-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) calendar(midnight)
JOIN session_history ON valid_from <= midnight AND coalesce(valid_to, 'infinity') > midnight
GROUP BY ALL
"""

SESSION_HISTORY_AUDIT = """
WITH versions AS MATERIALIZED (
    SELECT *, coalesce(valid_to, 'infinity') AS ends, row_number() OVER () AS row_no FROM session_history),
pairs AS (
    SELECT one.session_id, count(*) AS found FROM versions one JOIN versions other
        ON one.session_id = other.session_id AND one.row_no < other.row_no
        AND one.valid_from < other.ends AND other.valid_from < one.ends
    GROUP BY ALL)
SELECT session_id, count(*) AS versions, count(*) - count(valid_to) AS open_versions,
       count(*) - count(valid_from) AS undated_versions, coalesce(max(found), 0) AS overlapping_pairs
FROM session_history LEFT JOIN pairs USING (session_id)
GROUP BY session_id HAVING open_versions > 1 OR undated_versions > 0 OR overlapping_pairs > 0
"""
