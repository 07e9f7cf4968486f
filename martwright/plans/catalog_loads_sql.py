"""Independent DuckDB SQL reference implementations of the API response queries."""

from martwright.plans import RUN_DATE

JSON_BODY = "CASE WHEN status = 200 AND json_valid(payload) THEN payload END"


def unnest_objects(json_expr: str, path: str) -> str:
    """Build a lateral subquery that unnests a JSON array's objects as ``entry``, with a zero-based ``pos``."""
    array_expr = f"json_extract({json_expr}, '$.{path}[*]')"
    return f"""(
        SELECT * FROM (SELECT unnest({array_expr}) AS entry, (generate_subscripts({array_expr}, 1) - 1)::INT AS pos)
        WHERE json_type(entry) = 'OBJECT')"""


def endpoint_entries(endpoint: str, path: str) -> str:
    """Build a subquery that extracts the objects at ``path`` from an endpoint's successful responses."""
    return f"""(
        SELECT seq, fetched_at, request, page_offset, pos, entry
        FROM (SELECT * FROM api_responses WHERE endpoint = '{endpoint}'), {unnest_objects(JSON_BODY, path)})"""


def titled(text: str) -> str:
    """Build a SQL expression that converts ``text`` to title case."""
    tokens_expr = rf"regexp_extract_all({text}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens_expr}], '')"


def parse_release_date(text: str) -> str:
    """Build a SQL expression that parses a full or partial release date as a timestamp."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}(-\d\d){{0,2}}') AND ({text})[:4] BETWEEN '1678' AND '2261'
        THEN try_strptime((({text}) || '-01-01')[:10], '%Y-%m-%d') END"""


ALBUM_ENTRIES = endpoint_entries("albums", "albums")

_SEARCH_HITS = f"""(
    SELECT hit.*, entry->>'id' AS album_id FROM {endpoint_entries("album_search", "albums.items")} hit
    WHERE request IS NOT NULL AND page_offset < 1000 AND (entry->>'id') IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM api_responses failed
        WHERE failed.endpoint = 'album_search' AND failed.status <> 200
          AND failed.request = hit.request AND failed.page_offset <= hit.page_offset))"""

ALBUM_SEARCH_HITS = f"""
SELECT request, row_number() OVER (PARTITION BY request ORDER BY page_offset, seq, pos) AS hit_no, album_id
FROM {_SEARCH_HITS}
"""

SEARCHED_ALBUM_DOCUMENTS = f"""
SELECT seq, pos AS album_pos, entry->>'id' AS album_id, entry->>'name' AS album_name
FROM {ALBUM_ENTRIES} WHERE (entry->>'id') IN (SELECT album_id FROM {_SEARCH_HITS})
"""

FLATTEN_ALBUMS = f"""
SELECT album.seq, album.pos AS album_pos, credit.pos AS artist_pos, track.pos AS track_pos,
       coalesce(album.entry->>'id', '') AS album_id,
       coalesce(album.entry->>'name', '') AS album_name,
       coalesce(album.entry->>'album_type', '') AS album_type,
       coalesce((album.entry->>'total_tracks')::BIGINT, 0) AS total_tracks,
       coalesce(album.entry->>'release_date', '') AS release_date,
       coalesce(album.entry->>'label', '') AS label,
       coalesce((album.entry->>'popularity')::BIGINT, 0) AS album_popularity,
       coalesce(credit.entry->>'id', '') AS artist_id,
       coalesce(track.entry->>'id', '') AS track_id,
       coalesce(track.entry->>'name', '') AS track_name,
       coalesce((track.entry->>'track_number')::BIGINT, 0) AS track_number,
       coalesce((track.entry->>'duration_ms')::BIGINT, 0) AS duration_ms,
       [coalesce(who->>'name', '') FOR who IN json_extract(track.entry, '$.artists[*]') IF json_type(who) = 'OBJECT']
           AS artist_names
FROM {ALBUM_ENTRIES} album,
     {unnest_objects("album.entry", "artists")} credit,
     {unnest_objects("album.entry", "tracks.items")} track
"""

_FIRST_PER_TRACK = """
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY seq, album_pos, artist_pos, track_pos) = 1
"""

FIRST_ALBUM_OF_EACH_TRACK = f"SELECT track_id, seq, album_id, artist_id FROM ({FLATTEN_ALBUMS}) {_FIRST_PER_TRACK}"

CATALOG_INGEST = f"""
SELECT track_id, {titled("track_name")} AS track_name, track_number, duration_ms, duration_ms / 1000 AS duration_sec,
       album_id, {titled("album_name")} AS album_name, album_type, total_tracks,
       {parse_release_date("release_date")} AS release_date, label, album_popularity,
       translate(artist_id, '()''', '') AS artist_id, artist_names[1] AS artist_0, DATE '{RUN_DATE}' AS ingestion_date
FROM (SELECT * FROM ({FLATTEN_ALBUMS}) SEMI JOIN ({SEARCHED_ALBUM_DOCUMENTS}) USING (seq, album_pos) {_FIRST_PER_TRACK})
"""

TRACK_DOCUMENTS = f"""
SELECT seq, pos, coalesce(entry->>'id', '') AS track_id,
       coalesce((entry->>'popularity')::BIGINT, 0) AS track_popularity,
       coalesce((entry->>'explicit')::BOOLEAN, false) AS explicit
FROM {endpoint_entries("tracks", "tracks")}
"""

ARTIST_DOCUMENTS = f"""
SELECT seq, pos, fetched_at, coalesce(entry->>'id', '') AS artist_id, coalesce(entry->>'name', '') AS name,
       coalesce((entry->>'popularity')::BIGINT, 0) AS artist_popularity,
       coalesce((entry->>'$.followers.total')::BIGINT, 0) AS followers,
       json_extract_string(entry, '$.genres[*]') AS genres
FROM {endpoint_entries("artists", "artists")}
"""

CATALOG_INGEST_TRACKS = f"""
SELECT track_id, track_popularity, explicit, DATE '{RUN_DATE}' AS ingestion_date FROM ({TRACK_DOCUMENTS})
WHERE track_id <> '' AND track_id IN (SELECT track_id FROM ({CATALOG_INGEST}))
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY seq, pos) = 1
"""

GENRE_COLUMNS = ", ".join(f"genres[{index + 1}] AS genre_{index}" for index in range(5))

CATALOG_INGEST_ARTISTS = f"""
SELECT artist_id, name, artist_popularity, followers, {GENRE_COLUMNS}, DATE '{RUN_DATE}' AS ingestion_date
FROM ({ARTIST_DOCUMENTS})
WHERE artist_id <> '' AND artist_id IN (SELECT artist_id FROM ({CATALOG_INGEST}))
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY seq, pos) = 1
"""

ARTIST_REFRESH_MERGE = f"""
WITH updates AS (
    SELECT artist_id, name, artist_popularity, followers, {GENRE_COLUMNS}, fetched_at::DATE AS ingestion_date
    FROM ({ARTIST_DOCUMENTS}) WHERE artist_id <> ''
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY seq DESC, pos DESC) = 1)
SELECT *, 'kept' AS change_kind FROM artist ANTI JOIN updates USING (artist_id)
UNION ALL SELECT *, 'updated' FROM updates SEMI JOIN artist USING (artist_id)
UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN artist USING (artist_id)
"""

ARTIST_DISCOGRAPHY = f"""
WITH kept AS (
    SELECT request, entry->>'id' AS id, entry->>'release_date' AS release_text
    FROM {endpoint_entries("artist_albums", "items")}
    WHERE request IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY request, entry->>'name' ORDER BY page_offset DESC NULLS LAST, seq DESC, pos DESC) = 1),
contents AS (SELECT entry->>'id' AS id, arg_min(entry, (seq, pos)) AS album FROM {ALBUM_ENTRIES} GROUP BY 1),
ratings AS (
    SELECT entry->>'id' AS id, arg_min(entry, (seq, pos)) AS rating FROM {endpoint_entries("tracks", "tracks")} GROUP BY 1),
listed AS (
    SELECT request, release_text, entry
    FROM (SELECT * FROM kept JOIN contents USING (id)), {unnest_objects("album", "tracks.items")})
SELECT request AS artist_id, entry->>'name' AS track_name,
       [who->>'name' FOR who IN json_extract(entry, '$.artists[*]') IF json_type(who) = 'OBJECT'][1] AS artist_name,
       (rating->>'popularity')::BIGINT AS popularity, ({parse_release_date("release_text")})::DATE AS release_date,
       (entry->>'duration_ms')::BIGINT AS duration_ms
FROM listed LEFT JOIN ratings ON ratings.id = (entry->>'id')
"""

ARTIST_DISCOGRAPHY_LOAD = ARTIST_DISCOGRAPHY

_TRACK_SEARCH_PAGES = f"""(
    SELECT *, page_offset < coalesce(stop_offset, 1000) AS is_read FROM (
        SELECT *, min(page_offset) FILTER (page_offset < 1000 AND outcome <> 'full') OVER (PARTITION BY request)
                  AS stop_offset
        FROM (
            SELECT seq, request, page_offset,
                   CASE WHEN json_type({JSON_BODY}, '$.tracks.items') IS DISTINCT FROM 'ARRAY' THEN 'failed'
                        WHEN json_array_length({JSON_BODY}, '$.tracks.items') = 0 THEN 'empty' ELSE 'full' END AS outcome
            FROM api_responses WHERE endpoint = 'track_search' AND request IS NOT NULL)))"""

TRACK_SEARCH_ITEMS = f"""
SELECT request, page_offset, seq, pos, entry->>'name' AS name, entry->>'$.album.release_date' AS release_date
FROM {endpoint_entries("track_search", "tracks.items")} WHERE seq IN (SELECT seq FROM {_TRACK_SEARCH_PAGES} WHERE is_read)
"""

TRACK_SEARCH_TOTALS = f"""
SELECT request, count(*) FILTER (is_read) AS pages_read, coalesce(sum(items), 0)::BIGINT AS tracks_fetched, stop_offset,
       max(outcome) FILTER (page_offset = stop_offset AND outcome <> 'full') AS stop_reason
FROM {_TRACK_SEARCH_PAGES} LEFT JOIN (SELECT seq, count(*) AS items FROM ({TRACK_SEARCH_ITEMS}) GROUP BY seq) USING (seq)
GROUP BY request, stop_offset
"""

_RECENT_DAYS = f"(SELECT DATE '{RUN_DATE}' - range::INT AS release_day FROM range(6))"

RECENT_RELEASES = f"""
SELECT request, release_day, name AS track_name
FROM ({TRACK_SEARCH_ITEMS}) JOIN {_RECENT_DAYS} ON release_date = release_day::VARCHAR
"""

RECENT_RELEASE_COUNTS = f"""
SELECT request, release_day, count(found) AS track_count
FROM (SELECT DISTINCT request, release_day FROM {_TRACK_SEARCH_PAGES}, {_RECENT_DAYS})
LEFT JOIN (SELECT *, true AS found FROM ({RECENT_RELEASES})) USING (request, release_day)
GROUP BY ALL
"""

FIND_ARTIST = """
SELECT request, artist_id, name AS artist_name, followers,
       count(DISTINCT artist_id) OVER (PARTITION BY request) AS candidates
FROM (SELECT DISTINCT request FROM api_responses WHERE endpoint = 'album_search' AND request IS NOT NULL)
LEFT JOIN artist ON lower(name) = lower(request) AND artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request ORDER BY followers DESC NULLS LAST, artist_id, name) = 1
"""

LANDING_COUNTS = f"""
WITH holders AS (
    SELECT fetched_at::DATE AS fetch_date, endpoint, status, json_extract({JSON_BODY}, CASE endpoint
        WHEN 'album_search' THEN '$.albums.items' WHEN 'track_search' THEN '$.tracks.items'
        WHEN 'artist_albums' THEN '$.items' WHEN 'quotes' THEN '$."Time Series (Daily)"'
        ELSE '$.' || endpoint END) AS holder
    FROM api_responses),
listed AS (
    SELECT *, CASE WHEN endpoint = 'quotes' AND json_type(holder) = 'OBJECT' THEN json_extract(holder, '$.*')
                   WHEN endpoint <> 'quotes' AND json_type(holder) = 'ARRAY' THEN json_extract(holder, '$[*]')
              END AS members
    FROM holders)
SELECT fetch_date, endpoint, count(*) AS responses, count(*) FILTER (status <> 200) AS failed,
       count(*) FILTER (status = 200 AND members IS NULL) AS unreadable,
       coalesce(sum(len([member FOR member IN members IF json_type(member) = 'OBJECT'])), 0)::BIGINT AS entries
FROM listed GROUP BY ALL
"""

ARTIST_COLLABORATION_GROUPS = f"""
WITH RECURSIVE owners AS (
    SELECT entry FROM {ALBUM_ENTRIES}
    UNION ALL SELECT unnest(json_extract(entry, '$.tracks.items[*]')) FROM {ALBUM_ENTRIES}),
credits AS (
    SELECT [translate(id, '()''', '') FOR id IN json_extract_string(entry, '$.artists[*].id')] AS ids FROM owners),
links AS (
    SELECT DISTINCT one, other FROM (SELECT unnest(ids) AS one, ids FROM credits), unnest(ids) AS listed(other)
    WHERE one <> '' AND other <> ''),
reached(artist_id, via) AS (
    SELECT one, one FROM links GROUP BY one HAVING one = min(other)
    UNION SELECT other, via FROM reached JOIN links ON one = artist_id)
SELECT artist_id, min(via) AS group_id, count(*) OVER (PARTITION BY min(via)) AS group_size
FROM reached GROUP BY artist_id
"""

DISCOGRAPHY_BY_ARTIST_NAME = f"""
SELECT request, coalesce(found, if(artist_id IS NULL, 'unknown', 'no_tracks')) AS status, artist_id,
       track_name, tracks.artist_name, popularity, release_date, duration_ms
FROM ({FIND_ARTIST}) LEFT JOIN (SELECT *, 'loaded' AS found FROM ({ARTIST_DISCOGRAPHY})) tracks USING (artist_id)
"""

_REQUIRED_IDS = {
    "albums": f"SELECT album_id AS id FROM {_SEARCH_HITS}",
    "tracks": f"SELECT track_id AS id FROM ({CATALOG_INGEST})",
    "artists": f"SELECT artist_id AS id FROM ({CATALOG_INGEST})",
}

CATALOG_REFETCH_LIST = " UNION ALL ".join(
    f"""SELECT '{endpoint}' AS endpoint, id AS missing_id
        FROM ({required_ids_sql} EXCEPT SELECT entry->>'id' FROM {endpoint_entries(endpoint, endpoint)}) WHERE id <> ''"""
    for endpoint, required_ids_sql in _REQUIRED_IDS.items()
)
