"""Queries that apply a single cleaning step to a table and show the values before and after.

Use them to trace how a value was transformed during ingestion when debugging a mart.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, explode_outer

from martwright import schemas
from martwright.functions.dates import iso_format, parse_release_date, release_year
from martwright.functions.hashing import scd_id
from martwright.functions.nested import array_to_columns, parse_metadata
from martwright.functions.numbers import duration_units, truncate_to_int
from martwright.functions.text import preview_text, title_case
from martwright.models.articles import build_search_text
from martwright.models.catalog_raw import MAX_GENRES
from martwright.operators.columns import (
    conform_columns,
    nan_to_null,
    add_ingestion_date,
)
from martwright.plans import RUN_DATE
from martwright.plans.catalog_loads import (
    artist_documents,
    flatten_albums,
    track_documents,
)
from martwright.sources import music
from martwright.sources.prices import DAILY_QUOTES
from martwright.sources.responses import read_entries
from martwright.sources.tables import read_table


def quoted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quoted close price as a raw string and as the truncated integer that is stored."""
    quotes = DAILY_QUOTES.responses(read_table(spark, data_dir, "api_responses"))
    daily_bars = quotes.select(
        "seq", explode(DAILY_QUOTES.entries()).alias("day", "bar")
    )
    raw_close = col("bar")["4. close"]
    return daily_bars.select(
        "seq",
        "day",
        raw_close.alias("quoted"),
        truncate_to_int(raw_close).alias("close_price"),
    )


def track_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's duration in milliseconds, seconds and minutes."""
    durations = [
        duration_units(col("duration_ms"), "ms", unit).alias(f"duration_{unit}")
        for unit in ("sec", "min")
    ]
    return read_table(spark, data_dir, "albums").select(
        "track_id", "duration_ms", *durations
    )


def feed_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the price feed so that it does not propagate through sums and averages."""
    return nan_to_null(read_table(spark, data_dir, "price_feed"))


def titled_track_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw track name alongside its title-cased form."""
    title_cased_name = title_case(col("track_name")).alias("titled")
    return flatten_albums(spark, data_dir).select(
        "seq", "track_id", "track_name", title_cased_name
    )


def cleaned_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album artist ID before and after stripping parentheses and single quotes."""
    cleaned_id = music.clean_artist_id(col("artist_id")).alias("cleaned")
    return flatten_albums(spark, data_dir).select(
        "seq", "track_id", "artist_id", cleaned_id
    )


def parsed_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album's raw release date alongside the parsed timestamp."""
    albums = music.parse_albums(read_table(spark, data_dir, "api_responses"))
    raw_date = col("album.release_date")
    return albums.select(
        "seq",
        "album_id",
        raw_date.alias("sent"),
        parse_release_date(raw_date).alias("release_date"),
    )


def track_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's release date and the release year that the marts group by."""
    return read_table(spark, data_dir, "albums").select(
        "track_id", "release_date", release_year()
    )


def stamped_track_documents(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Add the ingestion date to each raw track document."""
    return add_ingestion_date(track_documents(spark, data_dir), as_of)


def conformed_track_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the track documents to the raw table's schema without filling in defaults."""
    documents = read_entries(
        read_table(spark, data_dir, "api_responses"), music.TRACK_DETAILS
    ).select("entry.*")
    return conform_columns(
        documents, schemas.TRACKS, {"track_id": "id", "track_popularity": "popularity"}
    )


def artist_genre_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's raw genre array and its first five elements as separate columns."""
    genre_columns = array_to_columns(col("genres"), "genre", MAX_GENRES)
    return artist_documents(spark, data_dir).select(
        "seq", "artist_id", "genres", *genre_columns
    )


def session_times_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each session's timestamp and load date as ISO 8601 strings."""
    timestamps = read_table(spark, data_dir, "session_timestamp")
    return timestamps.withColumns(
        {name: iso_format(col(name)) for name in ("ts", "load_date")}
    )


def session_version_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD ID that each raw session timestamp would get if it started a new version."""
    version_id = scd_id(col("session_id"), col("ts")).alias("scd_id")
    return read_table(spark, data_dir, "session_timestamp").select(
        "session_id", "ts", version_id
    )


def post_metadata_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode request metadata into one row per field; missing or malformed metadata yields a null field and value."""
    fields = explode_outer(parse_metadata(col("metadata"))).alias("field", "value")
    return read_table(spark, data_dir, "vector_requests").select("seq", fields)


def article_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's search text and the preview shown in search results."""
    articles = build_search_text(read_table(spark, data_dir, "articles"))
    return articles.select(
        "seq", "search_text", preview_text(col("search_text")).alias("preview")
    )
