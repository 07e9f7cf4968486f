"""Staging tables and shared joins for the music marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull


def get_latest_load(raw: DataFrame) -> DataFrame:
    """Filter a table of daily loads to the latest ``ingestion_date``. The filter is pushed down to the scan."""
    return raw.filter(
        col("ingestion_date") == raw.select(F.max("ingestion_date")).scalar()
    )


def stg_albums(raw: DataFrame) -> DataFrame:
    """Return the tracks whose album has a release date."""
    return raw.filter(isnotnull("release_date")).drop("ingestion_date")


def stg_artist(raw: DataFrame) -> DataFrame:
    """Return the artists with a non-null name. Empty names are kept."""
    return raw.filter(isnotnull("name")).drop("ingestion_date")


def stg_tracks(raw: DataFrame) -> DataFrame:
    """Return each track's popularity and explicit flag from the latest load."""
    return get_latest_load(raw).select("track_id", "track_popularity", "explicit")


def track_album_join(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Join staged tracks to their albums."""
    return tracks.join(albums, "track_id")


def track_album_artist_join(
    tracks: DataFrame, albums: DataFrame, artist: DataFrame
) -> DataFrame:
    """Join staged tracks to their albums and album artists.

    A compilation artist can account for a large share of all tracks, skewing the artist join. Both sides
    come directly from a shuffle, so adaptive query execution splits the skewed partitions.
    """
    joined = track_album_join(tracks, albums).join(artist, "artist_id")
    return joined.select(
        "track_id",
        "track_popularity",
        "explicit",
        "track_name",
        "duration_sec",
        "album_id",
        "album_name",
        "album_type",
        "release_date",
        "label",
        "album_popularity",
        "artist_id",
        "artist_0",
        col("name").alias("artist_name"),
        "artist_popularity",
        "followers",
        "genre_0",
    )
