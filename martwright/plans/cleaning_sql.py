"""Independent DuckDB SQL reference queries for the individual cleaning steps."""

from martwright.plans import RUN_DATE
from martwright.plans import catalog_loads_sql as loads
from martwright.plans.histories_sql import version_id
from martwright.plans.prices_sql import QUOTED_DAYS, integer_part_sql
from martwright.plans.search_sql import ARTICLE_TEXTS

QUOTED_CLOSES = f"""
SELECT seq, day, bar->>'$."4. close"' AS quoted, {integer_part_sql("4. close")} AS close_price FROM ({QUOTED_DAYS})
"""

TRACK_DURATIONS = """
SELECT track_id, duration_ms, duration_ms / 1000 AS duration_sec, duration_ms / 60000 AS duration_min FROM albums
"""

FEED_WITHOUT_NAN = """
SELECT seq, fetched_on, symbol, bar_ts, if(isnan(COLUMNS('_price|volume')), NULL, COLUMNS('_price|volume'))
FROM price_feed
"""

TITLED_TRACK_NAMES = f"""
SELECT seq, track_id, track_name, {loads.titled("track_name")} AS titled FROM ({loads.FLATTEN_ALBUMS})
"""

CLEANED_ARTIST_IDS = f"""
SELECT seq, track_id, artist_id, regexp_replace(artist_id, '[()'']', '', 'g') AS cleaned FROM ({loads.FLATTEN_ALBUMS})
"""

PARSED_RELEASE_DATES = f"""
SELECT *, {loads.parse_release_date("sent")} AS release_date
FROM (SELECT seq, entry->>'id' AS album_id, entry->>'release_date' AS sent FROM {loads.ALBUM_ENTRIES})
"""

TRACK_RELEASE_YEARS = (
    "SELECT track_id, release_date, year(release_date)::INT AS release_year FROM albums"
)

STAMPED_TRACK_DOCUMENTS = (
    f"SELECT *, DATE '{RUN_DATE}' AS ingestion_date FROM ({loads.TRACK_DOCUMENTS})"
)

CONFORMED_TRACK_DOCUMENTS = f"""
SELECT entry->>'id' AS track_id, (entry->>'popularity')::BIGINT AS track_popularity,
       (entry->>'explicit')::BOOLEAN AS explicit, NULL::DATE AS ingestion_date
FROM {loads.endpoint_entries("tracks", "tracks")}
"""

ARTIST_GENRE_COLUMNS = f"SELECT seq, artist_id, genres, {loads.GENRE_COLUMNS} FROM ({loads.ARTIST_DOCUMENTS})"

SESSION_TIMES_AS_TEXT = """
SELECT session_id, replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ts, load_date::VARCHAR AS load_date
FROM session_timestamp
"""

SESSION_VERSION_IDS = f"SELECT session_id, ts, {version_id('session_id', 'ts')} AS scd_id FROM session_timestamp"

POST_METADATA_FIELDS = """
SELECT seq, field, value FROM vector_requests LEFT JOIN (
    SELECT seq, unnest(json_keys(document)) AS field, unnest(json_extract_string(document, '$.*')) AS value
    FROM (SELECT seq, CASE WHEN json_valid(metadata) THEN metadata END AS document FROM vector_requests)) USING (seq)
"""

ARTICLE_PREVIEWS = f"SELECT seq, search_text, search_text[:50] || '...' AS preview FROM ({ARTICLE_TEXTS})"
