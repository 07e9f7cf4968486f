"""Independent DuckDB SQL reference queries for the music catalog models and marts."""

RAW_ALBUMS = "SELECT * FROM albums"
CURRENT_TRACKS_REFRESH = "SELECT * FROM tracks WHERE ingestion_date = (SELECT max(ingestion_date) FROM tracks)"

STG_ALBUMS = (
    "SELECT * EXCLUDE (ingestion_date) FROM albums WHERE release_date IS NOT NULL"
)
STG_ARTIST = "SELECT * EXCLUDE (ingestion_date) FROM artist WHERE name IS NOT NULL"
STG_TRACKS = f"SELECT * EXCLUDE (ingestion_date) FROM ({CURRENT_TRACKS_REFRESH})"
STAGED_ALBUMS_PUBLISH = STG_ALBUMS

TRACK_ALBUM_JOIN = f"SELECT * FROM ({STG_TRACKS}) JOIN ({STG_ALBUMS}) USING (track_id)"

TRACK_ALBUM_ARTIST_JOIN = f"""
SELECT track_id, track_popularity, explicit, track_name, duration_sec, album_id, album_name, album_type, release_date,
       label, album_popularity, artist_id, artist_0, name AS artist_name, artist_popularity, followers, genre_0
FROM ({TRACK_ALBUM_JOIN}) JOIN ({STG_ARTIST}) USING (artist_id)
"""
TRACK_ALBUM_ARTIST_TABLE = TRACK_ALBUM_ARTIST_JOIN

_YEAR = "year(release_date)::INT AS release_year"

ALBUM_OVERVIEW = f"""
SELECT album_id, album_name, artist_id, artist_0, count(DISTINCT track_id) AS track_count,
       avg(duration_sec) AS avg_track_length_sec, min(release_date) AS album_release_date
FROM ({STG_ALBUMS}) GROUP BY ALL
"""

ALBUM_TYPE_DISTRIBUTION = f"SELECT album_type, {_YEAR}, count(*) AS album_count FROM ({STG_ALBUMS}) GROUP BY ALL"

AVG_ALBUM_POPULARITY_BY_YEAR = f"""
SELECT {_YEAR}, avg(album_popularity) AS avg_album_popularity FROM ({STG_ALBUMS}) GROUP BY ALL
"""

AVG_POPULARITY = f"SELECT {_YEAR}, avg(track_popularity) AS avg_popularity FROM ({TRACK_ALBUM_JOIN}) GROUP BY ALL"

EXPLICIT_PERCENT_BY_GENRE = f"""
SELECT *, ((20000 * explicit_tracks + total_tracks) // (2 * total_tracks)) / 100 AS explicit_percentage
FROM (
    SELECT coalesce(genre_0, 'Unknown') AS genre, count(*) AS total_tracks,
           count(*) FILTER (explicit) AS explicit_tracks
    FROM ({TRACK_ALBUM_ARTIST_JOIN}) GROUP BY ALL)
WHERE total_tracks > 5
"""

EXPLICIT_VS_CLEAN = f"""
SELECT {_YEAR}, explicit, count(*) AS track_count, avg(track_popularity) AS avg_popularity
FROM ({TRACK_ALBUM_JOIN}) GROUP BY ALL
"""

GENRE_POPULARITY = f"""
SELECT genre_0 AS primary_genre, count(*) AS artist_count, avg(artist_popularity) AS avg_popularity,
       avg(followers) AS avg_followers
FROM ({STG_ARTIST}) WHERE genre_0 IS NOT NULL GROUP BY ALL
"""

LABEL_PERFORMANCE = f"""
SELECT label, count(*) AS album_count, avg(album_popularity) AS avg_popularity FROM ({STG_ALBUMS}) GROUP BY ALL
"""

TRACK_LENGTH_TREND = f"""
SELECT {_YEAR}, avg(duration_sec) AS avg_duration_sec FROM ({STG_ALBUMS}) WHERE duration_sec < 600 GROUP BY ALL
"""

ONE_HIT_WONDERS = f"""
SELECT artist_0, count(DISTINCT track_id) AS track_count FROM ({STG_ALBUMS}) GROUP BY ALL HAVING track_count = 1
"""

TOP_ARTISTS_FOLLOWERS_AND_POPULARITY = f"""
SELECT artist_name, followers, avg(track_popularity) AS avg_track_popularity
FROM ({TRACK_ALBUM_ARTIST_JOIN}) GROUP BY ALL
"""

TOP_TRACKS_BY_DAY = f"""
SELECT *, rank() OVER (PARTITION BY release_year ORDER BY track_popularity DESC NULLS LAST) AS rank
FROM (SELECT {_YEAR}, track_id, track_popularity FROM ({TRACK_ALBUM_JOIN}))
"""

ARTIST_SUMMARY = f"""
SELECT artist_id, name AS artist_name, followers, artist_popularity, genre_0, genre_1
FROM ({STG_ARTIST}) WHERE followers > 10000
"""

LONGEST_TRACKS = f"""
SELECT track_name, artist_0, duration_sec / 60 AS duration_min FROM ({STG_ALBUMS})
ORDER BY duration_sec DESC NULLS LAST, track_id LIMIT 10
"""

SHORT_POPULAR_TRACKS = f"""
SELECT track_name, artist_0, duration_sec, track_popularity FROM ({TRACK_ALBUM_JOIN}) WHERE duration_sec < 90
ORDER BY track_popularity DESC NULLS LAST, track_id LIMIT 10
"""

TOP_ARTIST_BY_FOLLOWERS = f"""
SELECT name, followers, artist_popularity FROM ({STG_ARTIST})
ORDER BY followers DESC NULLS LAST, artist_id NULLS LAST, name, artist_popularity NULLS LAST LIMIT 10
"""

TOP_ARTIST_BY_POPULARITY = (
    f"SELECT name, artist_popularity, followers FROM ({STG_ARTIST})"
)

TOP_TRACKS = f"""
SELECT track_id, track_name, album_name, track_popularity, release_date, artist_id, artist_0
FROM ({TRACK_ALBUM_JOIN}) WHERE track_popularity >= 80
"""

POPULARITY_READINGS = """
SELECT track_id, ingestion_date, max(track_popularity) AS popularity FROM tracks
WHERE track_id IS NOT NULL AND track_popularity IS NOT NULL GROUP BY ALL
"""

_LOAD_OVER_LOAD = f"""(
    SELECT now.*, earlier.popularity AS previous_popularity, now.popularity - earlier.popularity AS delta
    FROM ({POPULARITY_READINGS}) now
    JOIN (SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS load_before
          FROM (SELECT DISTINCT ingestion_date FROM tracks)) USING (ingestion_date)
    LEFT JOIN ({POPULARITY_READINGS}) earlier
        ON earlier.track_id = now.track_id AND earlier.ingestion_date = load_before)"""

TRACK_POPULARITY_MOVERS = f"""
SELECT ingestion_date, if(delta > 0, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY ingestion_date, delta > 0 ORDER BY abs(delta) DESC, track_id))::INT AS place,
       track_id, previous_popularity, popularity, delta
FROM {_LOAD_OVER_LOAD} WHERE delta <> 0 QUALIFY place <= 10
"""

GENRE_POPULARITY_TREND = f"""
SELECT ingestion_date, genre, count(*) AS track_count, avg(popularity) AS avg_popularity,
       count(delta) AS compared_tracks, avg(delta) AS avg_change
FROM {_LOAD_OVER_LOAD}
JOIN (SELECT DISTINCT track_id, coalesce(genre_0, 'Unknown') AS genre
      FROM ({STG_ALBUMS}) JOIN ({STG_ARTIST}) USING (artist_id)) USING (track_id)
GROUP BY ALL
"""

ALBUM_ARTIST_IDS = "SELECT DISTINCT artist_id FROM albums WHERE artist_id IS NOT NULL"

TRACK_LOAD_SIZES = (
    "SELECT ingestion_date, count(*) AS row_count FROM tracks GROUP BY ALL"
)

ALBUM_JSON_EXPORT = """
SELECT * REPLACE (
    if(isnan(duration_sec), NULL, duration_sec) AS duration_sec,
    replace(strftime(release_date, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS release_date,
    ingestion_date::VARCHAR AS ingestion_date)
FROM albums
"""
