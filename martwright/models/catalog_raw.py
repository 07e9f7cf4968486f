"""Build the raw album, track, artist and discography tables from landed API responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, get, inline, isnotnull, lit

from martwright import schemas
from martwright.functions.dates import parse_release_date
from martwright.functions.nested import array_to_columns
from martwright.functions.numbers import duration_units
from martwright.functions.text import null_to_empty, title_case
from martwright.operators.columns import (
    conform_columns,
    union_by_name,
    add_ingestion_date,
)
from martwright.operators.joins import (
    distinct_keys,
    join_per_key,
    lookup_by_ids,
    anti_join_ids,
)
from martwright.operators.ordering import dedup_keep_first, dedup_keep_last
from martwright.sources import music
from martwright.sources.responses import Endpoint, read_entries, read_paged_items

MAX_GENRES = 5


def build_raw_albums(landed: DataFrame, as_of: date) -> DataFrame:
    """Build the raw album table, with one row per track of the albums in the search results.

    A track on several albums is assigned to the first one received, and a multi-artist album to its first artist.
    """
    matched = lookup_by_ids(
        music.parse_albums(landed), music.parse_album_search_results(landed), "album_id"
    )
    lead_artist = get(array_compact("album.artists"), 0)
    albums = matched.filter(lead_artist.isNotNull()).withColumn(
        "artist_id", music.clean_artist_id(null_to_empty(lead_artist["id"]))
    )
    album_tracks = music.explode_album_tracks(albums, "artist_id")
    tracks = dedup_keep_first(
        album_tracks, ["track_id"], ["seq", "album_pos", "track_pos"]
    )
    cleaned = tracks.select(
        "*", *array_to_columns(col("artist_names"), "artist", 1)
    ).withColumns(
        {
            "track_name": title_case(col("track_name")),
            "album_name": title_case(col("album_name")),
            "duration_sec": duration_units(col("duration_ms")),
            "release_date": parse_release_date(col("release_date")),
        }
    )
    return conform_columns(add_ingestion_date(cleaned, as_of), schemas.ALBUMS)


def _get_first_details(
    details: DataFrame, albums: DataFrame, key: str, as_of: date
) -> DataFrame:
    deduplicated = dedup_keep_first(
        details.filter(col(key) != ""), [key], ["seq", "pos"]
    )
    return add_ingestion_date(
        deduplicated.join(distinct_keys(albums, key), key, "left_semi"), as_of
    )


def _conform_to_artist_schema(artists: DataFrame) -> DataFrame:
    genres = array_to_columns(col("genres"), "genre", MAX_GENRES)
    return conform_columns(artists.select("*", *genres), schemas.ARTIST)


def track_details(landed: DataFrame, albums: DataFrame, as_of: date) -> DataFrame:
    """Build the raw track table from the first record received for each track in ``albums``."""
    return conform_columns(
        _get_first_details(music.parse_tracks(landed), albums, "track_id", as_of),
        schemas.TRACKS,
    )


def artist_details(landed: DataFrame, albums: DataFrame, as_of: date) -> DataFrame:
    """Build the raw artist table from the first record received for each artist in ``albums``."""
    return _conform_to_artist_schema(
        _get_first_details(music.parse_artists(landed), albums, "artist_id", as_of)
    )


def merge_artist_details(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert the latest record for each artist; ``change_kind`` is ``kept``, ``updated`` or ``inserted``."""
    latest = dedup_keep_last(
        music.parse_artists(landed).filter(col("artist_id") != ""),
        ["artist_id"],
        ["seq", "pos"],
    )
    updates = _conform_to_artist_schema(
        latest.withColumn("ingestion_date", col("fetched_at").cast("date"))
    )
    unchanged = anti_join_ids(
        conform_columns(stored, schemas.ARTIST), updates, "artist_id"
    )
    existing_ids = distinct_keys(stored, "artist_id").withColumn(
        "change_kind", lit("updated")
    )
    upserts = updates.join(existing_ids, "artist_id", "left").fillna(
        {"change_kind": "inserted"}
    )
    return unchanged.withColumn("change_kind", lit("kept")).unionByName(upserts)


def build_artist_discography(
    landed: DataFrame, artist_id: str | None = None
) -> DataFrame:
    """Return each listed artist's tracks with their popularity, optionally filtered to one ``artist_id``.

    Reissues share a name, so albums are deduplicated by artist and name, keeping the last one listed.
    """
    artist_albums = read_paged_items(landed, music.ARTIST_ALBUMS).selectExpr(
        "request AS artist_id",
        "page_offset",
        "seq",
        "pos",
        "entry.id AS album_id",
        "entry.name",
        "entry.release_date",
    )
    if artist_id is not None:
        artist_albums = artist_albums.filter(col("artist_id") == artist_id)
    unique_albums = dedup_keep_last(
        artist_albums, ["artist_id", "name"], ["page_offset", "seq", "pos"]
    )

    albums = (
        music.parse_albums(landed)
        .filter(isnotnull("album_id"))
        .withColumn("items", col("album.tracks.items"))
    )
    track_lists = dedup_keep_first(albums, ["album_id"], ["seq", "album_pos"]).select(
        "album_id", "items"
    )
    details = read_entries(landed, music.TRACK_DETAILS).selectExpr(
        "seq", "pos", "entry.id", "entry.popularity"
    )
    popularity = dedup_keep_first(
        details.filter(isnotnull("id")), ["id"], ["seq", "pos"]
    ).select("id", "popularity")

    tracks = join_per_key(unique_albums, track_lists, ["album_id"]).select(
        "artist_id", "release_date", inline(array_compact("items"))
    )
    return join_per_key(tracks, popularity, ["id"], "left").select(
        "artist_id",
        col("name").alias("track_name"),
        get(array_compact("artists"), 0)["name"].alias("artist_name"),
        "popularity",
        parse_release_date(col("release_date")).cast("date").alias("release_date"),
        "duration_ms",
    )


def find_missing_details(landed: DataFrame, albums: DataFrame) -> DataFrame:
    """Return each ``missing_id`` that a search or ``albums`` references but its ``endpoint`` has no entry for."""
    expected_ids = {
        music.ALBUM_DETAILS: music.parse_album_search_results(landed).select(
            "album_id"
        ),
        music.TRACK_DETAILS: albums.select("track_id"),
        music.ARTIST_DETAILS: albums.select("artist_id"),
    }

    def find_missing_ids(endpoint: Endpoint) -> DataFrame:
        ids = expected_ids[endpoint].toDF("id").filter(col("id") != "").distinct()
        missing_ids = anti_join_ids(
            ids, read_entries(landed, endpoint).select("entry.id"), "id"
        )
        return missing_ids.select(
            lit(endpoint.name).alias("endpoint"), col("id").alias("missing_id")
        )

    return union_by_name(map(find_missing_ids, expected_ids))
