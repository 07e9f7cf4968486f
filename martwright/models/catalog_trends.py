"""Track popularity trends across daily loads, and track length distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    isnotnull,
    lag,
    percentile_approx,
    sort_array,
    try_divide,
    when,
)

from martwright.functions.dates import release_year
from martwright.models.catalog_marts import main_genre
from martwright.operators.joins import join_per_key
from martwright.operators.ordering import top_k_per_group

LENGTH_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def popularity_per_load(raw_tracks: DataFrame) -> DataFrame:
    """Return one ``popularity`` per track and load, taking the maximum if the load has duplicates."""
    valid_tracks = raw_tracks.filter(
        isnotnull("track_id") & isnotnull("track_popularity")
    )
    return valid_tracks.groupBy("track_id", "ingestion_date").agg(
        F.max("track_popularity").alias("popularity")
    )


def add_previous_popularity(raw_tracks: DataFrame) -> DataFrame:
    """Add ``previous_popularity`` per track and load; it is null if the track is absent from the preceding load."""
    load_dates = (
        raw_tracks.select("ingestion_date")
        .distinct()
        .select(sort_array(collect_list("ingestion_date")))
    )
    snapshots = popularity_per_load(raw_tracks).withColumn(
        "load_no", array_position(load_dates.scalar(), col("ingestion_date"))
    )
    track_window = Window.partitionBy("track_id").orderBy("load_no")
    is_consecutive = lag("load_no").over(track_window) == col("load_no") - 1
    previous = when(is_consecutive, lag("popularity").over(track_window))
    return snapshots.withColumn("previous_popularity", previous).drop("load_no")


def popularity_movers(raw_tracks: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest popularity gains and the ``k`` largest losses per load."""
    delta = col("popularity") - col("previous_popularity")
    direction = when(delta > 0, "up").otherwise("down")
    changes = (
        add_previous_popularity(raw_tracks)
        .filter(delta != 0)
        .withColumns({"delta": delta, "direction": direction})
    )
    top_movers = top_k_per_group(
        changes, ["ingestion_date", "direction"], [F.abs("delta").desc(), "track_id"], k
    )
    return top_movers.select(
        "ingestion_date",
        "direction",
        "place",
        "track_id",
        "previous_popularity",
        "popularity",
        "delta",
    )


def genre_popularity_trend(
    raw_tracks: DataFrame, albums: DataFrame, artist: DataFrame
) -> DataFrame:
    """Return the average popularity per main genre and load, and the average change since the preceding load.

    The change covers only tracks present in both loads, so new releases affect the average but not the change.
    """
    artist_tracks = add_previous_popularity(raw_tracks).join(
        albums.filter(isnotnull("artist_id")), "track_id"
    )
    artist_totals = artist_tracks.groupBy("artist_id", "ingestion_date").agg(
        count("*").alias("tracks"),
        F.sum("popularity").alias("points"),
        count("previous_popularity").alias("compared"),
        F.sum(col("popularity") - col("previous_popularity")).alias("rise"),
    )
    genres = artist.select("artist_id", main_genre()).distinct()
    return (
        join_per_key(genres, artist_totals, ["artist_id"])
        .groupBy("ingestion_date", "genre")
        .agg(
            F.sum("tracks").alias("track_count"),
            (F.sum("points") / F.sum("tracks")).alias("avg_popularity"),
            F.sum("compared").alias("compared_tracks"),
            try_divide(F.sum("rise"), F.sum("compared")).alias("avg_change"),
        )
    )


def track_length_quantiles(albums: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Return p50, p90 and p99 track lengths by release year, with a relative rank error of at most ``1 / accuracy``.

    The quantile sketches are mergeable, which avoids sorting a whole year in a single task.
    """
    percentiles = percentile_approx(
        "duration_ms", list(LENGTH_QUANTILES.values()), accuracy
    )
    quantile_cols = [
        percentiles[index].alias(name) for index, name in enumerate(LENGTH_QUANTILES)
    ]
    by_year = albums.filter(isnotnull("duration_ms")).groupBy(release_year())
    return by_year.agg(count("*").alias("track_count"), *quantile_cols)
