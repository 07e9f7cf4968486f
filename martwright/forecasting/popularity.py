"""Track popularity prediction from track, album and artist features."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    struct,
    when,
)

from martwright.functions.numbers import is_finite
from martwright.operators.joins import join_per_key

POPULARITY_RANGE = (0.0, 100.0)
FEATURES = (
    "album_popularity",
    "artist_popularity",
    "reach",
    "explicit",
    "track_place",
    "length",
    "is_single",
)
INTERCEPT = "intercept"


def track_features(
    tracks_df: DataFrame, albums_df: DataFrame, artist_df: DataFrame
) -> DataFrame:
    """Return each staged album track's release date, ``actual`` popularity and features, null where unknown."""
    track_stats_df = tracks_df.groupBy("track_id").agg(
        F.max("track_popularity").alias("actual"), F.max("explicit").alias("explicit")
    )
    artist_stats_df = (
        artist_df.filter(isnotnull("artist_id"))
        .groupBy("artist_id")
        .agg(
            avg("artist_popularity").alias("artist_popularity"),
            F.max("followers").alias("followers"),
        )
    )
    exprs = {
        "album_popularity": coalesce("album_popularity", "artist_popularity"),
        "artist_popularity": coalesce("artist_popularity", "album_popularity"),
        "reach": log1p("followers"),
        "explicit": col("explicit").cast("int"),
        "track_place": log1p("track_number"),
        "length": log1p("duration_sec"),
        "is_single": (col("album_type") == "single").cast("int"),
    }
    feature_cols = [
        when(is_finite(exprs[name]), exprs[name].cast("double")).alias(name)
        for name in FEATURES
    ]
    joined_df = join_per_key(
        albums_df.join(track_stats_df, "track_id", "left"),
        artist_stats_df,
        ["artist_id"],
        "left",
    )
    return joined_df.select("track_id", "release_date", "actual", *feature_cols)


def fit_popularity(features_df: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Fit a ridge regression on the rows with a non-null ``actual``.

    Returns a small table with one row per ``term``, holding its ``weight`` and the ``default`` used to impute
    missing values. With no training rows, the model predicts the midpoint of ``POPULARITY_RANGE``.
    """
    train_df = features_df.filter(isnotnull("actual"))
    means = train_df.agg(
        *[avg(name).alias(name) for name in (*FEATURES, "actual")]
    ).first()
    defaults = {name: means[name] or 0.0 for name in FEATURES}
    weights = [0.0] * len(FEATURES)
    intercept = sum(POPULARITY_RANGE) / 2
    if means.actual is not None:
        assembled_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(train_df.fillna(defaults))
        model = LinearRegression(
            labelCol="actual", regParam=reg_param, solver="normal"
        ).fit(assembled_df)
        weights = model.coefficients.toArray().tolist()
        intercept = model.intercept
    terms = [*zip(FEATURES, weights, defaults.values()), (INTERCEPT, intercept, 1.0)]
    # Round for reproducibility: the least significant digits depend on task completion order.
    rows = array(
        *[
            struct(lit(name), *[F.round(lit(x), 8) for x in values])
            for name, *values in terms
        ]
    )
    return features_df.sparkSession.range(0, 1, 1, 1).select(
        inline(rows).alias("term", "weight", "default")
    )


def predict_popularity(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add a ``predicted`` column, clamped to ``POPULARITY_RANGE``."""
    terms = {row.term: row for row in model_df.collect()}
    score = sum(
        (
            coalesce(name, lit(terms[name].default)) * terms[name].weight
            for name in FEATURES
        ),
        lit(terms[INTERCEPT].weight),
    )
    min_score, max_score = map(lit, POPULARITY_RANGE)
    return features_df.withColumn(
        "predicted", least(greatest(score, min_score), max_score)
    )
