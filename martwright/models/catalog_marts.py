"""The eighteen music marts and their data quality tests. Every mart is built from staging tables.

``albums`` has one row per *track*, so its row counts are track counts and its averages are weighted
by track, regardless of the column name. ``artist_id`` is the album's artist and ``artist_0`` is the
name of the track's first performer; they can be different artists.

Marts that grow with the catalogue use an id or a name as the last sort key. Popularity has only 101
distinct values, so sorting on it alone would limit parallelism to 101 tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
)

from martwright.functions.dates import release_year
from martwright.functions.numbers import duration_units, percentage
from martwright.models.catalog_staging import track_album_join
from martwright.operators.joins import join_per_key
from martwright.operators.ordering import rank_by_score
from martwright.operators.quality import ColumnTests


def main_genre() -> Column:
    """Return a ``genre`` column with the artist's first genre, or ``Unknown`` if it is null."""
    return coalesce("genre_0", lit("Unknown")).alias("genre")


def _join_artist_totals(
    tracks: DataFrame, albums: DataFrame, artist: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Join artists to their track totals. Aggregating to one row per artist first avoids a skewed join."""
    artist_tracks = track_album_join(tracks, albums).filter(isnotnull("artist_id"))
    return join_per_key(
        artist, artist_tracks.groupBy("artist_id").agg(*agg_exprs), ["artist_id"]
    )


def album_overview(albums: DataFrame) -> DataFrame:
    """Return the track count, average track length and release date per album and first performer."""
    overview = albums.groupBy("album_id", "album_name", "artist_id", "artist_0").agg(
        count_distinct("track_id").alias("track_count"),
        avg("duration_sec").alias("avg_track_length_sec"),
        F.min("release_date").alias("album_release_date"),
    )
    return overview.orderBy(desc("track_count"), "album_id", "artist_0")


def album_type_distribution(albums: DataFrame) -> DataFrame:
    """Count tracks by album type (album, single or compilation) and release year."""
    counts = albums.groupBy("album_type", release_year()).agg(
        count("*").alias("album_count")
    )
    return counts.orderBy("release_year", asc_nulls_last("album_type"))


def avg_album_popularity_by_year(albums: DataFrame) -> DataFrame:
    """Return the average album popularity by release year."""
    averages = albums.groupBy(release_year()).agg(
        avg("album_popularity").alias("avg_album_popularity")
    )
    return averages.orderBy("release_year")


def avg_popularity(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Return the average track popularity by release year."""
    by_year = track_album_join(tracks, albums).groupBy(release_year())
    return by_year.agg(avg("track_popularity").alias("avg_popularity")).orderBy(
        "release_year"
    )


def explicit_percent_by_genre(
    tracks: DataFrame, albums: DataFrame, artist: DataFrame, threshold: int = 5
) -> DataFrame:
    """Return the explicit percentage per main genre with over ``threshold`` tracks. Null flags count as clean."""
    artist_counts = _join_artist_totals(
        tracks,
        albums,
        artist,
        count("*").alias("tracks"),
        count_if("explicit").alias("flagged"),
    )
    genres = artist_counts.groupBy(main_genre()).agg(
        F.sum("tracks").alias("total_tracks"), F.sum("flagged").alias("explicit_tracks")
    )
    stats = genres.withColumn(
        "explicit_percentage", percentage(col("explicit_tracks"), col("total_tracks"))
    )
    return stats.filter(col("total_tracks") > threshold).orderBy(
        desc("explicit_percentage")
    )


def explicit_vs_clean(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Return the track count and average popularity by release year and explicit flag, including null flags."""
    grouped = track_album_join(tracks, albums).groupBy(release_year(), "explicit")
    stats = grouped.agg(
        count("*").alias("track_count"), avg("track_popularity").alias("avg_popularity")
    )
    return stats.orderBy("release_year")


def genre_popularity(artist: DataFrame) -> DataFrame:
    """Return the artist count, average popularity and average followers per main genre."""
    by_genre = artist.filter(isnotnull("genre_0")).groupBy(
        col("genre_0").alias("primary_genre")
    )
    stats = by_genre.agg(
        count("*").alias("artist_count"),
        avg("artist_popularity").alias("avg_popularity"),
        avg("followers").alias("avg_followers"),
    )
    return stats.orderBy(desc("avg_popularity"))


def label_performance(albums: DataFrame) -> DataFrame:
    """Return the track count and average album popularity per record label."""
    stats = albums.groupBy("label").agg(
        count("*").alias("album_count"), avg("album_popularity").alias("avg_popularity")
    )
    return stats.orderBy(desc("avg_popularity"))


def one_hit_wonders(albums: DataFrame) -> DataFrame:
    """Return the performers credited first on exactly one track, regardless of popularity."""
    counts = albums.groupBy("artist_0").agg(
        count_distinct("track_id").alias("track_count")
    )
    return counts.filter(col("track_count") == 1)


def top_artists_followers_and_popularity(
    tracks: DataFrame, albums: DataFrame, artist: DataFrame
) -> DataFrame:
    """Return followers and average track popularity per artist, merging artists with the same name and followers."""
    artist_totals = _join_artist_totals(
        tracks,
        albums,
        artist,
        F.sum("track_popularity").alias("points"),
        count("track_popularity").alias("rated"),
    )
    averages = artist_totals.groupBy(col("name").alias("artist_name"), "followers").agg(
        try_divide(F.sum("points"), F.sum("rated")).alias("avg_track_popularity")
    )
    return averages.orderBy(desc("avg_track_popularity"), "artist_name")


def track_length_trend(albums: DataFrame, cutoff_sec: float = 600) -> DataFrame:
    """Return the average length of tracks shorter than ``cutoff_sec`` by release year."""
    by_year = albums.filter(col("duration_sec") < cutoff_sec).groupBy(release_year())
    return by_year.agg(avg("duration_sec").alias("avg_duration_sec")).orderBy(
        "release_year"
    )


def top_tracks_by_day(
    tracks: DataFrame, albums: DataFrame, max_rank: int | None = None
) -> DataFrame:
    """Rank tracks by popularity within their release *year*, optionally keeping only ranks up to ``max_rank``."""
    tracks_with_year = track_album_join(tracks, albums).select(
        release_year(), "track_id", "track_popularity"
    )
    ranked = rank_by_score(tracks_with_year, ["release_year"], "track_popularity")
    return ranked if max_rank is None else ranked.filter(col("rank") <= max_rank)


def artist_summary(artist: DataFrame, threshold: int = 10_000) -> DataFrame:
    """Return the artists with more than ``threshold`` followers, most followed first."""
    filtered = artist.filter(col("followers") > threshold).withColumnRenamed(
        "name", "artist_name"
    )
    summary = filtered.select(
        "artist_id",
        "artist_name",
        "followers",
        "artist_popularity",
        "genre_0",
        "genre_1",
    )
    return summary.orderBy(desc("followers"), "artist_id")


def longest_tracks(albums: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` longest tracks."""
    minutes = duration_units(col("duration_sec"), "sec", "min").alias("duration_min")
    return (
        albums.orderBy(desc("duration_sec"), "track_id")
        .limit(k)
        .select("track_name", "artist_0", minutes)
    )


def short_popular_tracks(
    tracks: DataFrame, albums: DataFrame, cutoff_sec: float = 90, k: int = 10
) -> DataFrame:
    """Return the ``k`` most popular tracks shorter than ``cutoff_sec``."""
    short_tracks = track_album_join(tracks, albums).filter(
        col("duration_sec") < cutoff_sec
    )
    most_popular = short_tracks.orderBy(desc("track_popularity"), "track_id").limit(k)
    return most_popular.select(
        "track_name", "artist_0", "duration_sec", "track_popularity"
    )


def _sort_artists_by(
    artist: DataFrame, sort_col: str, tiebreaker_col: str
) -> DataFrame:
    tiebreakers = [
        asc_nulls_last(name) for name in ("artist_id", "name", tiebreaker_col)
    ]
    return artist.orderBy(desc(sort_col), *tiebreakers)


def top_artist_by_followers(artist: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most followed artists."""
    ordered = _sort_artists_by(artist, "followers", "artist_popularity")
    return ordered.limit(k).select("name", "followers", "artist_popularity")


def top_artist_by_popularity(artist: DataFrame, k: int | None = None) -> DataFrame:
    """Return artists by descending popularity, optionally limited to the top ``k``."""
    ordered = _sort_artists_by(artist, "artist_popularity", "followers")
    return (ordered if k is None else ordered.limit(k)).select(
        "name", "artist_popularity", "followers"
    )


def top_tracks(
    tracks: DataFrame, albums: DataFrame, min_popularity: int = 80
) -> DataFrame:
    """Return the tracks with a popularity of at least ``min_popularity``, most popular first."""
    popular_tracks = track_album_join(tracks, albums).filter(
        col("track_popularity") >= min_popularity
    )
    columns = (
        "track_id",
        "track_name",
        "album_name",
        "track_popularity",
        "release_date",
        "artist_id",
        "artist_0",
    )
    return popular_tracks.select(*columns).orderBy(desc("track_popularity"), "track_id")


def select_album_join_columns(albums: DataFrame) -> DataFrame:
    """Select only the album columns that the marts need from the shared track-album join, to keep it narrow."""
    return albums.select(
        "track_id",
        "track_name",
        "duration_sec",
        "album_name",
        "total_tracks",
        "release_date",
        "artist_id",
        "artist_0",
    )


def build_all_marts(
    tracks: DataFrame, albums: DataFrame, artist: DataFrame
) -> dict[str, DataFrame]:
    """Build every mart with its default settings, keyed by table name."""
    pruned_albums = select_album_join_columns(albums)
    return {
        "album_overview": album_overview(albums),
        "album_type_distribution": album_type_distribution(albums),
        "artist_summary": artist_summary(artist),
        "avg_album_popularity_by_year": avg_album_popularity_by_year(albums),
        "avg_popularity": avg_popularity(tracks, pruned_albums),
        "explicit_percent_by_genre": explicit_percent_by_genre(
            tracks, pruned_albums, artist
        ),
        "explicit_vs_clean": explicit_vs_clean(tracks, pruned_albums),
        "genre_popularity": genre_popularity(artist),
        "label_performance": label_performance(albums),
        "longest_tracks": longest_tracks(albums),
        "one_hit_wonders": one_hit_wonders(albums),
        "short_popular_tracks": short_popular_tracks(tracks, pruned_albums),
        "top_artist_by_followers": top_artist_by_followers(artist),
        "top_artist_by_popularity": top_artist_by_popularity(artist),
        "top_artists_followers_and_popularity": top_artists_followers_and_popularity(
            tracks, pruned_albums, artist
        ),
        "top_tracks": top_tracks(tracks, pruned_albums),
        "top_tracks_by_day": top_tracks_by_day(tracks, pruned_albums),
        "track_length_trend": track_length_trend(albums),
    }


# The 57 data quality tests, keyed by staging table or mart name.
CATALOG_TESTS = {
    "tracks": ColumnTests(
        ["track_id", "track_popularity", "explicit"], unique=["track_id"]
    ),
    "albums": ColumnTests(["track_id", "album_id", "album_popularity", "release_date"]),
    "artist": ColumnTests(
        ["artist_id", "name", "artist_popularity", "followers"], unique=["artist_id"]
    ),
    "album_type_distribution": ColumnTests(
        ["album_type", "release_year", "album_count"]
    ),
    "avg_album_popularity_by_year": ColumnTests(
        ["release_year", "avg_album_popularity"]
    ),
    "avg_popularity": ColumnTests(["release_year", "avg_popularity"]),
    "explicit_percent_by_genre": ColumnTests(
        ["genre", "total_tracks", "explicit_tracks", "explicit_percentage"]
    ),
    "explicit_vs_clean": ColumnTests(["release_year", "explicit", "avg_popularity"]),
    "genre_popularity": ColumnTests(
        ["primary_genre", "artist_count", "avg_popularity", "avg_followers"]
    ),
    "label_performance": ColumnTests(["label", "album_count", "avg_popularity"]),
    "longest_tracks": ColumnTests(["track_name", "artist_0", "duration_min"]),
    "one_hit_wonders": ColumnTests(["artist_0", "track_count"]),
    "short_popular_tracks": ColumnTests(
        ["track_name", "artist_0", "duration_sec", "track_popularity"]
    ),
    "top_artist_by_followers": ColumnTests(["name", "followers", "artist_popularity"]),
    "top_artist_by_popularity": ColumnTests(["name", "artist_popularity", "followers"]),
    "top_artists_followers_and_popularity": ColumnTests(
        ["artist_name", "followers", "avg_track_popularity"]
    ),
    "top_tracks_by_day": ColumnTests(["release_year", "track_id", "rank"]),
    "track_length_trend": ColumnTests(["release_year", "avg_duration_sec"]),
}
