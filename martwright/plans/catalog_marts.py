"""Queries over the stored music tables: staging views, marts and trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright import schemas
from martwright.jobs import catalog
from martwright.models import catalog_marts as marts
from martwright.models import catalog_staging as staging
from martwright.models import catalog_trends as trends
from martwright.operators.columns import count_rows
from martwright.operators.joins import distinct_keys
from martwright.sinks.tables import (
    full_refresh,
    materialize_table,
    materialize_view,
    publish_checked,
)
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table, table_path

_STAGING_MODELS = {
    "tracks": staging.stg_tracks,
    "albums": staging.stg_albums,
    "artist": staging.stg_artist,
}


def _read_staged_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [
        _STAGING_MODELS[name](read_table(spark, data_dir, name)) for name in table_names
    ]


def raw_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw album table unchanged."""
    return read_table(spark, data_dir, "albums")


def stg_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks whose album has a release date."""
    return staging.stg_albums(read_table(spark, data_dir, "albums"))


def stg_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists that have a name."""
    return staging.stg_artist(read_table(spark, data_dir, "artist"))


def stg_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's popularity and explicit flag from the latest load."""
    return staging.stg_tracks(read_table(spark, data_dir, "tracks"))


def track_album_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the current tracks to their album attributes."""
    return staging.track_album_join(
        *_read_staged_tables(spark, data_dir, "tracks", "albums")
    )


def track_album_artist_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tracks, albums and artists into the denormalized ``track_album_artist`` view for dashboards."""
    joined_df = staging.track_album_artist_join(
        *_read_staged_tables(spark, data_dir, "tracks", "albums", "artist")
    )
    return materialize_view(joined_df, "track_album_artist")


def track_album_artist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize ``track_album_artist`` as a table so that consumers avoid recomputing the joins."""
    joined_df = staging.track_album_artist_join(
        *_read_staged_tables(spark, data_dir, "tracks", "albums", "artist")
    )
    return materialize_table(Warehouse.scratch(spark), "track_album_artist", joined_df)


def album_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count, mean track length and release date of each album."""
    return marts.album_overview(*_read_staged_tables(spark, data_dir, "albums"))


def album_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tracks by album type for each release year."""
    return marts.album_type_distribution(
        *_read_staged_tables(spark, data_dir, "albums")
    )


def avg_album_popularity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean album popularity by release year, weighted by track count."""
    return marts.avg_album_popularity_by_year(
        *_read_staged_tables(spark, data_dir, "albums")
    )


def avg_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean track popularity by release year."""
    return marts.avg_popularity(
        *_read_staged_tables(spark, data_dir, "tracks", "albums")
    )


def explicit_percent_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of explicit tracks in each primary genre."""
    return marts.explicit_percent_by_genre(
        *_read_staged_tables(spark, data_dir, "tracks", "albums", "artist")
    )


def explicit_vs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean popularity of explicit and clean tracks by release year."""
    return marts.explicit_vs_clean(
        *_read_staged_tables(spark, data_dir, "tracks", "albums")
    )


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist count, mean popularity and mean follower count for each primary genre."""
    return marts.genre_popularity(*_read_staged_tables(spark, data_dir, "artist"))


def label_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog size and mean album popularity of each record label."""
    return marts.label_performance(*_read_staged_tables(spark, data_dir, "albums"))


def track_length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean length of tracks under ten minutes, by release year."""
    return marts.track_length_trend(*_read_staged_tables(spark, data_dir, "albums"))


def one_hit_wonders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists credited as lead on exactly one track."""
    return marts.one_hit_wonders(*_read_staged_tables(spark, data_dir, "albums"))


def top_artists_followers_and_popularity(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each artist's follower count and mean track popularity."""
    return marts.top_artists_followers_and_popularity(
        *_read_staged_tables(spark, data_dir, "tracks", "albums", "artist")
    )


def top_tracks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tracks by popularity within each release year."""
    return marts.top_tracks_by_day(
        *_read_staged_tables(spark, data_dir, "tracks", "albums")
    )


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists with more than 10,000 followers."""
    return marts.artist_summary(*_read_staged_tables(spark, data_dir, "artist"))


def longest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest tracks."""
    return marts.longest_tracks(*_read_staged_tables(spark, data_dir, "albums"))


def short_popular_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular tracks shorter than 90 seconds."""
    return marts.short_popular_tracks(
        *_read_staged_tables(spark, data_dir, "tracks", "albums")
    )


def top_artist_by_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most followed artists."""
    return marts.top_artist_by_followers(
        *_read_staged_tables(spark, data_dir, "artist")
    )


def top_artist_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all artists in descending order of popularity."""
    return marts.top_artist_by_popularity(
        *_read_staged_tables(spark, data_dir, "artist")
    )


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks with a popularity of 80 or more."""
    return marts.top_tracks(*_read_staged_tables(spark, data_dir, "tracks", "albums"))


def track_popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest popularity gains and losses in each daily load."""
    return trends.popularity_movers(read_table(spark, data_dir, "tracks"))


def genre_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track popularity by genre and load, with the like-for-like change between loads."""
    track_loads_df = read_table(spark, data_dir, "tracks")
    return trends.genre_popularity_trend(
        track_loads_df, *_read_staged_tables(spark, data_dir, "albums", "artist")
    )


def track_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail quantiles of track length by release year."""
    return trends.track_length_quantiles(
        *_read_staged_tables(spark, data_dir, "albums")
    )


def track_popularity_prediction(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2023, 1, 1)
) -> DataFrame:
    """Train a track popularity model on releases before ``cutoff_date`` and predict for newer releases."""
    raw_tables = {
        name: read_table(spark, data_dir, name) for name in catalog.RAW_TABLES
    }
    return catalog.predict_new_releases(
        raw_tables, Warehouse.scratch(spark), cutoff_date
    )


def album_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album table's distinct artist IDs, to be requested in the next fetch."""
    return distinct_keys(read_table(spark, data_dir, "albums"), "artist_id")


def track_load_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each daily load of tracks."""
    return count_rows(read_table(spark, data_dir, "tracks"), ["ingestion_date"])


def current_tracks_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a track table containing all historical loads with only its latest load."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt("tracks", table_path(data_dir, "tracks"), schemas.TRACKS)
    full_refresh(
        warehouse,
        "tracks",
        staging.get_latest_load(warehouse.read("tracks")),
        schemas.TRACKS,
    )
    return warehouse.read("tracks")


def staged_albums_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged albums only if ``track_id`` is unique."""
    return publish_checked(
        Warehouse.scratch(spark), "stg_albums", stg_albums(spark, data_dir), "track_id"
    )


def album_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw album table as JSON records with ISO 8601 dates, and read them back."""
    return catalog.export_albums(
        read_table(spark, data_dir, "albums"), Warehouse.scratch(spark)
    )
