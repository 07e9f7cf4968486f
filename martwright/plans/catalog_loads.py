"""Queries over the music service's landed API responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright import schemas
from martwright.jobs import catalog
from martwright.models import catalog_lookups, catalog_raw
from martwright.operators.joins import lookup_by_ids
from martwright.operators.ordering import dedup_keep_first
from martwright.plans import RUN_DATE
from martwright.sinks.warehouse import Warehouse
from martwright.sources import music, responses
from martwright.sources.prices import DAILY_QUOTES
from martwright.sources.tables import read_table, table_path


def _read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _run_ingest(
    spark: SparkSession, data_dir: str, as_of: date, *table_names: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    catalog.catalog_ingest(
        _read_api_responses(spark, data_dir), warehouse, as_of, table_names
    )
    return warehouse.read(table_names[0])


def catalog_ingest(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Run the daily load of all three raw music tables, and return the album table."""
    return _run_ingest(spark, data_dir, as_of, "albums", "tracks", "artist")


def catalog_ingest_tracks(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Load only the raw track table: popularity and explicit flag of the searched albums' tracks."""
    return _run_ingest(spark, data_dir, as_of, "tracks")


def catalog_ingest_artists(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Load only the raw artist table: followers, popularity and genres of the searched albums' artists."""
    return _run_ingest(spark, data_dir, as_of, "artist")


def artist_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly fetched artists into the stored artist table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt("artist", table_path(data_dir, "artist"), schemas.ARTIST)
    return catalog.refresh_artists(_read_api_responses(spark, data_dir), warehouse)


def artist_discography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks of every requested artist without writing them to a table."""
    return catalog_raw.build_artist_discography(_read_api_responses(spark, data_dir))


def artist_discography_load(
    spark: SparkSession, data_dir: str, artist_id: str | None = None
) -> DataFrame:
    """Load the discography table for every requested artist, or only for ``artist_id`` if given."""
    return catalog.load_discography(
        _read_api_responses(spark, data_dir), Warehouse.scratch(spark), artist_id
    )


def discography_by_artist_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the discography for every searched artist name, and report names with no match or no tracks."""
    responses_df = _read_api_responses(spark, data_dir)
    artist_df = read_table(spark, data_dir, "artist")
    searches_df = music.ALBUM_SEARCH.responses(responses_df)
    return catalog.load_discography_by_name(
        responses_df, artist_df, Warehouse.scratch(spark), searches_df
    )


def catalog_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the album, track and artist IDs that the daily load requires but whose details are missing."""
    return catalog.publish_refetch_list(
        _read_api_responses(spark, data_dir), Warehouse.scratch(spark), RUN_DATE
    )


def album_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album IDs from each album search, numbered in result order."""
    return music.rank_album_search_hits(_read_api_responses(spark, data_dir))


def searched_album_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album documents whose IDs appear in the search results."""
    responses_df = _read_api_responses(spark, data_dir)
    matched_df = lookup_by_ids(
        music.parse_albums(responses_df),
        music.parse_album_search_results(responses_df),
        "album_id",
    )
    return matched_df.select(
        "seq", "album_pos", "album_id", col("album.name").alias("album_name")
    )


def flatten_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each album document to one row per album artist and track, including the credits the load drops."""
    return music.flatten_albums(_read_api_responses(spark, data_dir))


def first_album_of_each_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album and artist from each track's first occurrence in the responses."""
    flattened_df = music.flatten_albums(_read_api_responses(spark, data_dir))
    deduplicated_df = dedup_keep_first(
        flattened_df, ["track_id"], ["seq", "album_pos", "artist_pos", "track_pos"]
    )
    return deduplicated_df.select("track_id", "seq", "album_id", "artist_id")


def track_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track document."""
    return music.parse_tracks(_read_api_responses(spark, data_dir))


def artist_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist document."""
    return music.parse_artists(_read_api_responses(spark, data_dir))


def track_search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks read by each track search before pagination stops."""
    items_df = responses.read_paged_items(
        _read_api_responses(spark, data_dir), music.TRACK_SEARCH
    )
    return items_df.select(
        "request", "page_offset", "seq", "pos", "entry.name", "entry.album.release_date"
    )


def track_search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count, track count and pagination stop reason for each track search."""
    totals_df = responses.summarize_pagination(
        _read_api_responses(spark, data_dir), music.TRACK_SEARCH
    )
    return totals_df.withColumnRenamed("entries_read", "tracks_fetched")


def recent_releases(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, days_back: int = 5
) -> DataFrame:
    """Return the fetched tracks released on ``as_of`` or in the preceding ``days_back`` days."""
    return catalog_lookups.get_recent_releases(
        _read_api_responses(spark, data_dir), as_of, days_back
    )


def recent_release_counts(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, days_back: int = 5
) -> DataFrame:
    """Count fetched tracks per track search and release day within the lookback window."""
    return catalog_lookups.recent_release_counts(
        _read_api_responses(spark, data_dir), as_of, days_back
    )


def find_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every searched artist name to one stored artist, retaining unmatched names."""
    searches_df = music.ALBUM_SEARCH.responses(_read_api_responses(spark, data_dir))
    return catalog_lookups.match_artist_names(
        searches_df, read_table(spark, data_dir, "artist")
    )


def landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize responses and failures by fetch date and endpoint, for review before a load."""
    return responses.summarize_landed_responses(
        _read_api_responses(spark, data_dir), [*music.MUSIC_ENDPOINTS, DAILY_QUOTES]
    )


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components linked by shared album or track credits."""
    return catalog_lookups.find_collaboration_groups(
        _read_api_responses(spark, data_dir)
    )
