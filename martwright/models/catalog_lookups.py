"""Lookups over search results and credits: artist name matching, recent releases and collaboration groups."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    sequence,
    struct,
    transform,
)

from martwright.functions.numbers import null_to_zero
from martwright.operators.graphs import connected_components
from martwright.operators.joins import distinct_keys, join_per_key
from martwright.session import checkpoint
from martwright.sources import music
from martwright.sources.responses import read_paged_items


def match_artist_names(requests: DataFrame, artist: DataFrame) -> DataFrame:
    """Resolve each distinct ``request`` to the most followed artist of that name, ignoring case.

    ``candidates`` counts the artists who share the name; 0 means no match.
    """
    sort_key = struct(
        isnull("followers").alias("unknown"),
        bitwise_not("followers").alias("falling"),
        "artist_id",
        "name",
        "followers",
    )
    valid_artists = artist.filter(isnotnull("artist_id") & isnotnull("name"))
    best_by_name = valid_artists.groupBy(lower("name").alias("folded")).agg(
        F.min(sort_key).alias("best"), count_distinct("artist_id").alias("candidates")
    )
    distinct_requests = distinct_keys(requests, "request").withColumn(
        "folded", lower("request")
    )
    return join_per_key(distinct_requests, best_by_name, ["folded"], "left").select(
        "request",
        "best.artist_id",
        col("best.name").alias("artist_name"),
        "best.followers",
        null_to_zero(col("candidates")).alias("candidates"),
    )


def find_artist(artist: DataFrame, name: str) -> Row:
    """Return the best matching artist for ``name``, or raise ``LookupError`` if there is none."""
    request = artist.sparkSession.range(1).select(lit(name).alias("request"))
    match = match_artist_names(
        request, artist.filter(lower("name") == lower(lit(name)))
    ).first()
    if not match.candidates:
        raise LookupError(f"no artist is called {name!r}")
    return match


def get_recent_releases(
    landed: DataFrame, as_of: date, days_back: int = 5
) -> DataFrame:
    """Return each search's fetched tracks whose album was released on ``as_of`` or up to ``days_back`` days earlier.

    Release dates with only year or month precision are excluded.
    """
    days = [
        (as_of - timedelta(days=offset)).isoformat() for offset in range(days_back + 1)
    ]
    release_date = col("entry.album.release_date")
    recent = read_paged_items(landed, music.TRACK_SEARCH).filter(
        release_date.isin(days)
    )
    return recent.select(
        "request",
        release_date.try_cast("date").alias("release_day"),
        col("entry.name").alias("track_name"),
    )


def recent_release_counts(
    landed: DataFrame, as_of: date, days_back: int = 5
) -> DataFrame:
    """Count tracks per search and release day over the lookback window, including days with no releases."""
    days = sequence(lit(as_of - timedelta(days=days_back)), lit(as_of))
    searches = distinct_keys(music.TRACK_SEARCH.responses(landed), "request")
    date_spine = searches.select(
        "request", explode(days).alias("release_day"), lit(0).alias("tracks")
    )
    releases = get_recent_releases(landed, as_of, days_back).select(
        "request", "release_day", lit(1).alias("tracks")
    )
    return (
        date_spine.unionByName(releases)
        .groupBy("request", "release_day")
        .agg(F.sum("tracks").alias("track_count"))
    )


def find_collaboration_groups(landed: DataFrame) -> DataFrame:
    """Group artists into connected components by shared album or track credits.

    Each artist is linked only to the smallest id in a credit list, which gives the same components as
    linking every pair.
    """
    track_credits = coalesce("album.tracks.items.artists", array())
    credit_lists = music.parse_albums(landed).select(
        explode(concat(array("album.artists"), track_credits)).alias("credits")
    )
    ids = F.filter(
        transform("credits.id", music.clean_artist_id),
        lambda artist_id: artist_id != "",
    )
    members = credit_lists.select(ids.alias("ids")).withColumn(
        "first_id", array_min("ids")
    )
    edges = checkpoint(
        members.select(explode("ids").alias("artist_id"), "first_id").distinct()
    )
    groups = connected_components(edges, "artist_id", "first_id").toDF(
        "artist_id", "group_id"
    )
    sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_per_key(groups, sizes, ["group_id"])
