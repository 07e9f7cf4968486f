"""Independent DuckDB SQL reference queries for the data quality checks."""

from martwright.plans import catalog_loads_sql as loads
from martwright.plans import catalog_marts_sql as marts


def _key_counts_sql(table: str, key: str) -> str:
    relation = f"({marts.STG_TRACKS})" if table == "tracks" else table
    return f"(SELECT {key} AS key, count(*) AS copies FROM {relation} GROUP BY ALL)"


_KEY_COUNTS = {
    table: _key_counts_sql(table, key)
    for table, key in (
        ("albums", "track_id"),
        ("tracks", "track_id"),
        ("artist", "artist_id"),
        ("user_session_channel", "session_id"),
        ("session_timestamp", "session_id"),
    )
}

CHECK_UNIQUE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, key AS unique_field, copies AS n_records FROM {counts_sql}
    WHERE key IS NOT NULL AND copies > 1"""
    for table, counts_sql in _KEY_COUNTS.items()
)

CHECK_PRIMARY_KEY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, first(key ORDER BY copies DESC, key NULLS LAST) AS top_key,
    coalesce(max(copies), 0) AS cnt, cnt <= 1 AS passed FROM {counts_sql}"""
    for table, counts_sql in _KEY_COUNTS.items()
)

CHECK_RELATIONSHIPS = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{parent}' AS missing_from, key AS missing_key, copies AS n_records
    FROM {_key_counts_sql(child, key)} ANTI JOIN {_key_counts_sql(parent, key)} USING (key) WHERE key IS NOT NULL"""
    for child, parent, key in (
        ("tracks", "albums", "track_id"),
        ("albums", "tracks", "track_id"),
        ("albums", "artist", "artist_id"),
        ("user_session_channel", "session_timestamp", "session_id"),
        ("session_timestamp", "user_session_channel", "session_id"),
    )
)

# Model name -> (query, not-null columns). For staging models, the first column listed is the key.
_STAGING_MODELS = {
    "tracks": (marts.STG_TRACKS, "track_id, track_popularity, explicit"),
    "albums": (marts.STG_ALBUMS, "track_id, album_id, album_popularity, release_date"),
    "artist": (marts.STG_ARTIST, "artist_id, name, artist_popularity, followers"),
}
_TESTED_MODELS = {
    **_STAGING_MODELS,
    "top_tracks_by_day": (marts.TOP_TRACKS_BY_DAY, "release_year, track_id, rank"),
    "explicit_vs_clean": (
        marts.EXPLICIT_VS_CLEAN,
        "release_year, explicit, avg_popularity",
    ),
    "album_type_distribution": (marts.ALBUM_TYPE_DISTRIBUTION, "*"),
    "avg_album_popularity_by_year": (marts.AVG_ALBUM_POPULARITY_BY_YEAR, "*"),
    "avg_popularity": (marts.AVG_POPULARITY, "*"),
    "explicit_percent_by_genre": (marts.EXPLICIT_PERCENT_BY_GENRE, "*"),
    "genre_popularity": (marts.GENRE_POPULARITY, "*"),
    "label_performance": (marts.LABEL_PERFORMANCE, "*"),
    "longest_tracks": (marts.LONGEST_TRACKS, "*"),
    "one_hit_wonders": (marts.ONE_HIT_WONDERS, "*"),
    "short_popular_tracks": (marts.SHORT_POPULAR_TRACKS, "*"),
    "top_artist_by_followers": (marts.TOP_ARTIST_BY_FOLLOWERS, "*"),
    "top_artist_by_popularity": (marts.TOP_ARTIST_BY_POPULARITY, "*"),
    "top_artists_followers_and_popularity": (
        marts.TOP_ARTISTS_FOLLOWERS_AND_POPULARITY,
        "*",
    ),
    "track_length_trend": (marts.TRACK_LENGTH_TREND, "*"),
}

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, {columns.split(", ")[0]} AS row_key
    FROM ({model_sql}) WHERE {column} IS NULL"""
    for model, (model_sql, columns) in _STAGING_MODELS.items()
    for column in columns.split(", ")
)


def _not_null_tests_sql(model: str, model_sql: str, columns: str) -> str:
    return f"""
    SELECT '{model}' AS model, column_name, 'not_null' AS test, model_rows, model_rows - filled AS failures
    FROM (UNPIVOT (SELECT count(*) AS model_rows, count(COLUMNS(*)) FROM (SELECT {columns} FROM ({model_sql})))
          ON COLUMNS(* EXCLUDE (model_rows)) INTO NAME column_name VALUE filled)"""


def _unique_test_sql(model: str, model_sql: str, column: str) -> str:
    return f"""
    SELECT '{model}', '{column}', 'unique', coalesce(sum(copies), 0)::BIGINT, count({column}) FILTER (copies > 1)
    FROM (SELECT {column}, count(*) AS copies FROM ({model_sql}) GROUP BY ALL)"""


_CATALOG_TESTS = " UNION ALL ".join(
    [
        *(
            _not_null_tests_sql(model, model_sql, columns)
            for model, (model_sql, columns) in _TESTED_MODELS.items()
        ),
        _unique_test_sql("tracks", marts.STG_TRACKS, "track_id"),
        _unique_test_sql("artist", marts.STG_ARTIST, "artist_id"),
    ]
)

CATALOG_BUILD_TEST_SNAPSHOT = f"""
SELECT *, failures > 0 AS should_error, max(failures) OVER () = 0 AS snapshot_taken FROM ({_CATALOG_TESTS})
"""

CATALOG_REFRESH_END_TO_END = f"""
WITH albums AS MATERIALIZED ({loads.CATALOG_INGEST}),
     tracks AS MATERIALIZED ({loads.CATALOG_INGEST_TRACKS}),
     artist AS MATERIALIZED ({loads.CATALOG_INGEST_ARTISTS})
SELECT *, if(snapshot_taken, (SELECT count(*) FROM tracks), 0) AS history_rows FROM ({CATALOG_BUILD_TEST_SNAPSHOT})
"""

_SUMMARY = "SELECT session_id FROM user_session_channel JOIN session_timestamp USING (session_id)"

SESSION_SUMMARY_TESTS = f"""
SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error
FROM ({_not_null_tests_sql("session_summary", _SUMMARY, "session_id")}
      UNION ALL {_unique_test_sql("session_summary", _SUMMARY, "session_id")})
"""

SESSION_CHANNEL_RULE_CHECK = """
SELECT *, [rule FOR rule IN [
    CASE WHEN user_id IS NULL THEN 'user_id_null' END,
    CASE WHEN session_id IS NULL THEN 'session_id_null' END,
    CASE WHEN length(session_id) > 32 THEN 'session_id_too_long' END,
    CASE WHEN length(channel) > 32 THEN 'channel_too_long' END] IF rule IS NOT NULL] AS violations
FROM user_session_channel
"""

_VIEWS = {
    "stg_albums": "SELECT * EXCLUDE (ingestion_date) FROM albums WHERE release_date NOTNULL",
    "stg_artist": "SELECT * EXCLUDE (ingestion_date) FROM artist WHERE name NOTNULL",
    "stg_tracks": "SELECT * EXCLUDE (ingestion_date) FROM tracks QUALIFY ingestion_date = max(ingestion_date) OVER ()",
    "stg_user_session_channel": "SELECT * EXCLUDE (load_date) FROM user_session_channel",
    "stg_session_timestamp": "SELECT * EXCLUDE (load_date) FROM session_timestamp",
    "price_training": "SELECT trade_date, close_price, symbol FROM stock_prices",
}

WAREHOUSE_VIEWS_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, column_name, row_count, row_count - filled AS null_count
        FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({view_sql}))
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))"""
    for name, view_sql in _VIEWS.items()
)
