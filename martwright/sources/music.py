"""Parsers that turn music API responses into DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    transform,
)

from martwright.functions.numbers import null_to_zero
from martwright.functions.text import null_to_empty, strip_chars
from martwright.operators.ordering import (
    build_range_bucketizer,
    add_exclusive_prefix_sum,
)
from martwright.sources.responses import (
    Endpoint,
    StopCondition,
    read_entries,
    read_paged_items,
)

# Maximum number of results to read per search.
SEARCH_CAP = 1000

# Schemas for the fields that we read from the API's documents.
_CREDITS_SCHEMA = "array<struct<id: string, name: string>>"
_TRACK_SCHEMA = f"struct<id: string, name: string, track_number: bigint, duration_ms: bigint, artists: {_CREDITS_SCHEMA}>"
_ALBUM_SCHEMA = (
    "struct<id: string, name: string, album_type: string, total_tracks: bigint, release_date: string, "
    f"label: string, popularity: bigint, artists: {_CREDITS_SCHEMA}, tracks: struct<items: array<{_TRACK_SCHEMA}>>>"
)
_ARTIST_SCHEMA = "struct<id: string, name: string, popularity: bigint, genres: array<string>, followers: struct<total: bigint>>"

ALBUM_SEARCH = Endpoint(
    "album_search",
    ".albums.items",
    "array<struct<id: string>>",
    SEARCH_CAP,
    StopCondition.AT_FAILED_CALL,
)
TRACK_SEARCH = Endpoint(
    "track_search",
    ".tracks.items",
    "array<struct<name: string, album: struct<release_date: string>>>",
    SEARCH_CAP,
    StopCondition.AT_FAILED_OR_EMPTY_PAGE,
)
ARTIST_ALBUMS = Endpoint(
    "artist_albums",
    ".items",
    "array<struct<id: string, name: string, release_date: string>>",
)
ALBUM_DETAILS = Endpoint("albums", ".albums", f"array<{_ALBUM_SCHEMA}>")
TRACK_DETAILS = Endpoint(
    "tracks",
    ".tracks",
    "array<struct<id: string, popularity: bigint, explicit: boolean>>",
)
ARTIST_DETAILS = Endpoint("artists", ".artists", f"array<{_ARTIST_SCHEMA}>")

MUSIC_ENDPOINTS = (
    ALBUM_SEARCH,
    TRACK_SEARCH,
    ARTIST_ALBUMS,
    ALBUM_DETAILS,
    TRACK_DETAILS,
    ARTIST_DETAILS,
)


def clean_artist_id(artist_id: Column) -> Column:
    """Strip the ``('...')`` wrapper found on some artist ids."""
    return strip_chars(artist_id, "()'")


def parse_album_search_results(landed_df: DataFrame) -> DataFrame:
    """Return the ``album_id`` of every album search hit, with its request and position in the results."""
    hits_df = read_paged_items(landed_df, ALBUM_SEARCH).filter(isnotnull("entry.id"))
    return hits_df.select(
        "request", "page_offset", "seq", "pos", col("entry.id").alias("album_id")
    )


def rank_album_search_hits(landed_df: DataFrame) -> DataFrame:
    """Number the album ids of each search from 1, across all of its pages."""
    hits_df = build_range_bucketizer(
        ALBUM_SEARCH.responses(landed_df), "seq", "arrival"
    ).transform(parse_album_search_results(landed_df))
    ranked_df = add_exclusive_prefix_sum(
        hits_df,
        lit(1),
        ["request"],
        ["page_offset", "arrival"],
        ["seq", "pos"],
        "earlier_hits",
    )
    return ranked_df.select(
        "request", (col("earlier_hits") + 1).alias("hit_no"), "album_id"
    )


def parse_albums(landed_df: DataFrame) -> DataFrame:
    """Return one row per album document, with ``seq``, ``album_pos``, ``album_id`` and the ``album`` struct."""
    entries_df = read_entries(landed_df, ALBUM_DETAILS)
    return entries_df.selectExpr(
        "seq", "pos AS album_pos", "entry.id AS album_id", "entry AS album"
    )


def explode_album_tracks(albums_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode albums into one row per track, defaulting null strings to ``''`` and null numbers to 0."""
    album, track = col("album"), col("track")
    album_fields_df = albums_df.select(
        "seq",
        "album_pos",
        null_to_empty(album["id"]).alias("album_id"),
        null_to_empty(album["name"]).alias("album_name"),
        null_to_empty(album["album_type"]).alias("album_type"),
        null_to_zero(album["total_tracks"]).alias("total_tracks"),
        null_to_empty(album["release_date"]).alias("release_date"),
        null_to_empty(album["label"]).alias("label"),
        null_to_zero(album["popularity"]).alias("album_popularity"),
        *passthrough_columns,
        "album.tracks.items",
    )
    tracks_df = album_fields_df.select(
        "*", posexplode("items").alias("track_pos", "track")
    ).filter(track.isNotNull())
    artist_names = transform(
        array_compact(track["artists"]), lambda artist: null_to_empty(artist["name"])
    )
    track_columns = {
        "track_id": null_to_empty(track["id"]),
        "track_name": null_to_empty(track["name"]),
        "track_number": null_to_zero(track["track_number"]),
        "duration_ms": null_to_zero(track["duration_ms"]),
        "artist_names": coalesce(artist_names, array()),
    }
    return tracks_df.withColumns(track_columns).drop("items", "track")


def flatten_albums(landed_df: DataFrame) -> DataFrame:
    """Return one row per album document, album artist and track, dropping albums with no artists or no tracks."""
    credits_df = parse_albums(landed_df).select(
        "*", posexplode("album.artists").alias("artist_pos", "artist")
    )
    album_artists_df = credits_df.filter(isnotnull("artist")).withColumn(
        "artist_id", null_to_empty(col("artist.id"))
    )
    flat_df = explode_album_tracks(album_artists_df, "artist_pos", "artist_id")
    position_columns = ["seq", "album_pos", "artist_pos", "track_pos"]
    return flat_df.select(
        *position_columns,
        *[name for name in flat_df.columns if name not in position_columns],
    )


def parse_tracks(landed_df: DataFrame) -> DataFrame:
    """Return one row per track document. Missing popularity defaults to 0 and missing ``explicit`` to false."""
    return read_entries(landed_df, TRACK_DETAILS).select(
        "seq",
        "pos",
        null_to_empty(col("entry.id")).alias("track_id"),
        null_to_zero(col("entry.popularity")).alias("track_popularity"),
        coalesce("entry.explicit", lit(False)).alias("explicit"),
    )


def parse_artists(landed_df: DataFrame) -> DataFrame:
    """Return one row per artist document, defaulting null strings to ``''``, numbers to 0 and genres to ``[]``."""
    return read_entries(landed_df, ARTIST_DETAILS).select(
        "seq",
        "pos",
        "fetched_at",
        null_to_empty(col("entry.id")).alias("artist_id"),
        null_to_empty(col("entry.name")).alias("name"),
        null_to_zero(col("entry.popularity")).alias("artist_popularity"),
        null_to_zero(col("entry.followers.total")).alias("followers"),
        coalesce("entry.genres", array()).alias("genres"),
    )
