"""Independent DuckDB SQL reference implementations of the session queries."""

_FIELD = '("(?:[^"]|"")*"|[^",]*),'

_PARSED_LINES = rf"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_FIELD})+') THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD}', 1)] END AS fields
        FROM session_csv_lines WHERE line_no <> 1),
    named AS (
        SELECT *, file_kind = 'channel' AS is_channel,
               len(fields) = 2 OR (is_channel AND len(fields) = 3) AS well_formed,
               CASE WHEN is_channel THEN fields[1] END AS user_text,
               if(is_channel, fields[2], fields[1]) AS session_id,
               CASE WHEN is_channel THEN if(len(fields) = 2, 'direct', fields[3]) END AS channel,
               CASE WHEN NOT is_channel THEN fields[2] END AS time_text,
               CASE WHEN regexp_full_match(user_text, '[+-]?\d+') THEN try_cast(user_text AS BIGINT) END AS user_id,
               CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                    THEN try_cast(time_text AS TIMESTAMP) END AS ts
        FROM split)
    SELECT *, CASE WHEN well_formed THEN [rule FOR rule IN [
        CASE WHEN is_channel AND user_text IS NULL THEN 'user_id_null' END,
        CASE WHEN user_text IS NOT NULL AND user_id IS NULL THEN 'user_id_invalid' END,
        CASE WHEN session_id IS NULL THEN 'session_id_null' END,
        CASE WHEN length(session_id) > 32 THEN 'session_id_too_long' END,
        CASE WHEN length(channel) > 32 THEN 'channel_too_long' END,
        CASE WHEN time_text IS NOT NULL AND ts IS NULL THEN 'ts_invalid' END] IF rule IS NOT NULL]
        ELSE ['malformed'] END AS violations
    FROM named)"""

SESSION_CSV_VIOLATIONS = f"""
SELECT file_name, line_no, line_text, violations FROM {_PARSED_LINES} WHERE len(violations) > 0
"""

SESSION_CSV_STREAM_LOAD = f"""
SELECT file_name, file_kind, user_id, session_id, channel, ts FROM {_PARSED_LINES} WHERE len(violations) = 0
"""

SESSION_CSV_LOAD = f"""
SELECT if(is_channel, 'user_session_channel', 'session_timestamp') AS target_table, delivery_date AS load_date,
       user_id, session_id, channel, ts
FROM {_PARSED_LINES} QUALIFY max(len(violations)) OVER (PARTITION BY delivery_date) = 0
"""

SESSION_INGEST = f"""
WITH loaded AS MATERIALIZED ({SESSION_CSV_LOAD}),
candidates AS (
    SELECT night, who.user_id, session_id, who.channel, timed.ts
    FROM (SELECT * FROM loaded WHERE target_table = 'user_session_channel') who
    JOIN (SELECT * FROM loaded WHERE target_table = 'session_timestamp') timed USING (session_id)
    JOIN (SELECT DISTINCT load_date AS night FROM loaded) ON night >= greatest(who.load_date, timed.load_date))
SELECT * EXCLUDE (night) FROM candidates WHERE night = (
    SELECT max(night) FROM (SELECT night FROM candidates GROUP BY night HAVING count(*) = count(DISTINCT session_id)))
"""

STG_USER_SESSION_CHANNEL = "SELECT * EXCLUDE (load_date) FROM user_session_channel"
STG_SESSION_TIMESTAMP = "SELECT * EXCLUDE (load_date) FROM session_timestamp"


def summary_through(cutoff_date: str) -> str:
    """Return SQL for the session summary of rows loaded on or before ``cutoff_date``."""
    return f"""
    SELECT user_id, session_id, channel, ts
    FROM user_session_channel who JOIN session_timestamp timed USING (session_id)
    WHERE greatest(who.load_date, timed.load_date) <= DATE '{cutoff_date}'"""


def key_is_unique(cutoff_date: str) -> str:
    """Return a SQL predicate that checks ``session_id`` is unique in the summary as of ``cutoff_date``."""
    return f"(SELECT count(*) = count(DISTINCT session_id) FROM ({summary_through(cutoff_date)}))"


SESSION_SUMMARY = summary_through("infinity")

SESSION_SUMMARY_PUBLISH = f"""
SELECT *, DATE '2025-05-09' AS published_on FROM ({summary_through("2025-05-09")}) WHERE {key_is_unique("2025-05-09")}
UNION ALL
SELECT *, DATE '2025-04-01' FROM ({summary_through("2025-04-01")})
WHERE {key_is_unique("2025-04-01")} AND NOT {key_is_unique("2025-05-09")}
"""

MONTHLY_ACTIVE_USERS = f"""
WITH visits AS (SELECT *, date_trunc('month', ts)::DATE AS month_start FROM ({SESSION_SUMMARY}) WHERE ts IS NOT NULL)
SELECT month_start, false AS all_channels, channel, count(DISTINCT user_id) AS active_users,
       count(DISTINCT session_id) AS sessions
FROM visits GROUP BY month_start, channel
UNION ALL
SELECT month_start, true, NULL, count(DISTINCT user_id), count(DISTINCT session_id) FROM visits GROUP BY month_start
"""

MONTHLY_USER_RETENTION = f"""
WITH visits AS (SELECT user_id, ts FROM ({SESSION_SUMMARY}) WHERE ts IS NOT NULL),
cohorts AS (SELECT user_id, date_trunc('month', min(ts))::DATE AS cohort_month FROM visits GROUP BY user_id)
SELECT cohort_month, datediff('month', cohort_month, ts)::INT AS months_later, count(DISTINCT user_id) AS active_users,
       active_users / max(members) AS retention
FROM visits JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS members FROM cohorts) USING (user_id)
GROUP BY cohort_month, months_later
"""

USER_FIRST_LAST_CHANNEL = f"""
SELECT user_id, min(ts) AS first_ts, list(channel ORDER BY ts, session_id, channel NULLS LAST)[1] AS first_channel,
       max(ts) AS last_ts, list(channel ORDER BY ts, session_id, channel NULLS LAST)[-1] AS last_channel,
       count(DISTINCT session_id) AS sessions
FROM ({SESSION_SUMMARY}) WHERE ts IS NOT NULL GROUP BY user_id
"""

SESSION_SUMMARY_INCREMENTAL = """
SELECT user_id, session_id, channel, ts, NULL::DATE AS added_on FROM session_history WHERE valid_to IS NULL
UNION ALL
SELECT user_id, session_id, channel, ts, run::DATE
FROM user_session_channel who JOIN session_timestamp timed USING (session_id)
JOIN (VALUES ('2024-12-31', '2025-04-01'), ('2025-04-01', '2025-05-08'), ('2025-05-08', '2025-05-09')) t(covered, run)
  ON greatest(who.load_date, timed.load_date) BETWEEN covered::DATE + 1 AND run::DATE
"""

SESSION_REFRESH_END_TO_END = f"""
WITH lines AS MATERIALIZED (SELECT * FROM {_PARSED_LINES} WHERE file_kind IN ('channel', 'timestamp')),
nights AS (
    SELECT delivery_date AS run_date, known AND coalesce(bad, 0) = 0 AS loaded, coalesce(bad, 0) AS bad_lines
    FROM (SELECT delivery_date, bool_and(file_kind IN ('channel', 'timestamp')) AS known
          FROM session_csv_lines GROUP BY ALL)
    LEFT JOIN (SELECT delivery_date, count(*) AS bad FROM lines WHERE len(violations) > 0 GROUP BY ALL)
    USING (delivery_date)),
sessions AS (
    SELECT night.run_date, session_id, count_if(is_channel) AS channels, count_if(NOT is_channel) AS times
    FROM nights night JOIN lines ON delivery_date <= night.run_date
    WHERE delivery_date IN (SELECT run_date FROM nights WHERE loaded) GROUP BY ALL),
sizes AS (
    SELECT run_date, loaded, bad_lines, coalesce(sum(channels), 0)::BIGINT AS channel_rows,
           coalesce(sum(times), 0)::BIGINT AS timestamp_rows,
           coalesce(sum(channels * times), 0)::BIGINT AS summary_rows,
           count(*) FILTER (channels * times > 1) AS repeated_sessions
    FROM nights LEFT JOIN sessions USING (run_date) GROUP BY ALL)
-- The raw tables only grow, so until a session repeats the history has one version of each.
SELECT *, repeated_sessions = 0 AS snapshot_taken,
       max(if(repeated_sessions = 0, summary_rows, 0)) OVER (ORDER BY run_date) AS history_rows
FROM sizes
"""


def _key_repair_sql(table: str, columns: list[str]) -> str:
    is_duplicate = " AND ".join(
        f"{column} IS NOT DISTINCT FROM first_value({column}) OVER best_first"
        for column in columns
    )
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in ["load_date", *columns]
    )
    return f"""
    SELECT *, '{table}' AS source_table,
           CASE WHEN session_id IS NULL THEN 'null_key' WHEN row_number() OVER best_first = 1 THEN 'kept'
                WHEN {is_duplicate} THEN 'copy' ELSE 'superseded' END AS outcome
    FROM {table} WINDOW best_first AS (PARTITION BY session_id ORDER BY {order_by})"""


SESSION_KEY_REPAIR = f"""
SELECT source_table, outcome, load_date, user_id, session_id, channel, ts FROM (
    {_key_repair_sql("user_session_channel", ["user_id", "channel"])}
    UNION ALL BY NAME {_key_repair_sql("session_timestamp", ["ts"])})
"""
