"""Nightly music catalog jobs: load raw tables, build marts, run data tests and snapshot popularity."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, when

from martwright import schemas
from martwright.forecasting.popularity import (
    fit_popularity,
    predict_popularity,
    track_features,
)
from martwright.functions.dates import timestamp_ntz_literal
from martwright.models import catalog_raw
from martwright.models.catalog_lookups import find_artist, match_artist_names
from martwright.models.catalog_marts import (
    CATALOG_TESTS,
    build_all_marts,
    select_album_join_columns,
)
from martwright.models.catalog_staging import (
    stg_albums,
    stg_artist,
    stg_tracks,
    track_album_join,
)
from martwright.operators.columns import union_by_name
from martwright.operators.incremental import distinct_dates
from martwright.operators.joins import join_per_key, anti_join_ids
from martwright.operators.quality import run_checks
from martwright.operators.snapshots import (
    count_records_per_key,
    scd2_check,
    scd2_initial,
    split_by_key_validity,
)
from martwright.session import cached, written_out
from martwright.sinks.exports import make_json_serializable, write_json
from martwright.sinks.tables import (
    create_table_if_absent,
    full_refresh,
    materialize_table,
    materialize_view,
)
from martwright.sinks.warehouse import Warehouse, run_label
from martwright.sources.music import ARTIST_ALBUMS

log = logging.getLogger(__name__)

RAW_TABLES = ("albums", "tracks", "artist")
POPULARITY_CURRENT = "track_popularity_current"
POPULARITY_ARCHIVE = "track_popularity_archive"
POPULARITY_REJECTS = "track_popularity_rejects"
ALBUM_EXPORT = "album_records"


@dataclass(frozen=True)
class CatalogBuildResult:
    """Result of a catalog build: one row per data test, and whether they all passed."""

    tests: DataFrame
    snapshot_taken: bool


def catalog_ingest(
    landed: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    tables: Collection[str] = RAW_TABLES,
) -> dict[str, int]:
    """Reload the selected raw music tables from landed responses and return row counts per table.

    The tables are replaced in a single atomic load.
    """
    for table in tables:
        create_table_if_absent(warehouse, table, schemas.SOURCE_TABLES[table])
    detail_builders = {
        "tracks": catalog_raw.track_details,
        "artist": catalog_raw.artist_details,
    }
    with warehouse.load(f"catalog-{as_of}") as load:
        albums = catalog_raw.build_raw_albums(landed, as_of)
        if "albums" in tables:
            albums = load.replace("albums", albums)
        load.write_all(
            {
                table: detail_builders[table](landed, albums, as_of)
                for table in tables
                if table in detail_builders
            }
        )
    return load.row_counts


def refresh_artists(landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert newly fetched artists into the artist table and return it with each row's ``change_kind``."""
    existing_artists = warehouse.read("artist", if_absent=schemas.ARTIST)
    return materialize_table(
        warehouse, "artist", catalog_raw.merge_artist_details(existing_artists, landed)
    )


def load_discography(
    landed: DataFrame, warehouse: Warehouse, artist_id: str | None = None
) -> DataFrame:
    """Reload the discography table for one or all listed artists. Raise ``LookupError`` if ``artist_id`` is unknown."""
    if (
        artist_id is not None
        and ARTIST_ALBUMS.responses(landed)
        .filter(col("request") == artist_id)
        .isEmpty()
    ):
        raise LookupError(f"no album list has landed for artist {artist_id!r}")
    full_refresh(
        warehouse,
        "discography",
        catalog_raw.build_artist_discography(landed, artist_id),
        schemas.DISCOGRAPHY,
    )
    return warehouse.read("discography")


def load_discography_by_name(
    landed: DataFrame,
    artist: DataFrame,
    warehouse: Warehouse,
    names: Sequence[str] | DataFrame,
    table: str = "discography_by_name",
) -> DataFrame:
    """Reload ``table`` with the named artists' tracks and return a load status for every name.

    ``names`` is a list or a DataFrame with a ``request`` column. Each name yields either its tracks with
    ``status`` set to ``loaded``, or a single ``unknown`` or ``no_tracks`` row. If a list has only one
    distinct name and it is unknown, this raises ``LookupError`` and loads nothing.
    """
    if not isinstance(names, DataFrame):
        if len(set(names)) == 1:
            find_artist(artist, names[0])
        names = warehouse.spark.range(1).select(
            explode(lit(list(names)).cast("array<string>")).alias("request")
        )
    matched = written_out(
        match_artist_names(names, artist).select("request", "artist_id")
    )
    tracks = join_per_key(
        catalog_raw.build_artist_discography(landed), matched, ["artist_id"]
    )
    full_refresh(warehouse, table, tracks, f"request string, {schemas.DISCOGRAPHY}")
    loaded = warehouse.read(table).withColumn("status", lit("loaded"))
    skip_reason = (
        when(isnull("artist_id"), "unknown").otherwise("no_tracks").alias("status")
    )
    return union_by_name(
        [
            anti_join_ids(matched, loaded, "request").select(
                "request", skip_reason, "artist_id"
            ),
            loaded,
        ]
    )


def publish_refetch_list(
    landed: DataFrame, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Overwrite the list of albums, tracks and artists whose details are missing and must be refetched."""
    with cached(
        catalog_raw.build_raw_albums(landed, as_of).select("track_id", "artist_id")
    ) as albums:
        return materialize_table(
            warehouse,
            "catalog_refetch_list",
            catalog_raw.find_missing_details(landed, albums),
        )


def export_albums(albums: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Export the album table as JSON, overwriting any previous export, and return the exported records."""
    with warehouse.load("album-export") as load:
        load.row_counts[ALBUM_EXPORT] = write_json(albums, load.folder(ALBUM_EXPORT))
    return warehouse.spark.read.schema(make_json_serializable(albums).schema).json(
        warehouse.folder(ALBUM_EXPORT), mode="FAILFAST"
    )


def read_popularity_history(warehouse: Warehouse) -> DataFrame:
    """Return the full track popularity history from the current and archive tables."""
    tables = (POPULARITY_CURRENT, POPULARITY_ARCHIVE)
    return union_by_name(
        warehouse.read(table, if_absent=schemas.TRACK_POPULARITY_HISTORY)
        for table in tables
    )


def snapshot_popularity(tracks: DataFrame, warehouse: Warehouse, run_ts: date) -> None:
    """Merge a batch of tracks into the SCD Type 2 popularity history, unless it already covers ``run_ts``.

    Versions closed by the previous run move to an append-only archive, so the cost of a run does not
    grow with the history. Null and duplicate IDs are written to a rejects table.
    """
    label = run_label("popularity-snapshot", run_ts)
    if warehouse.has_reached(label):
        return
    tracks_with_counts = count_records_per_key(
        tracks.select("track_id", "track_popularity", "explicit"), "track_id"
    )
    with cached(tracks_with_counts), warehouse.load(label) as load:
        source, rejected = split_by_key_validity(tracks_with_counts, "track_id")
        to_append = {
            POPULARITY_REJECTS: rejected.withColumn(
                "run_ts", timestamp_ntz_literal(run_ts)
            )
        }
        if warehouse.exists(POPULARITY_CURRENT):
            existing = warehouse.read(POPULARITY_CURRENT)
            to_append[POPULARITY_ARCHIVE] = existing.filter(isnotnull("valid_to"))
            current = scd2_check(
                existing.filter(isnull("valid_to")),
                source,
                "track_id",
                ["track_popularity"],
                run_ts,
            )
        else:
            current = scd2_initial(source, "track_id", timestamp_ntz_literal(run_ts))
        load.write_all(replace={POPULARITY_CURRENT: current}, append=to_append)


def backfill_popularity_history(
    raw_tracks: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Snapshot each ingestion date the history does not yet cover, oldest first, and return the history."""
    for ingestion_date in distinct_dates(raw_tracks, "ingestion_date"):
        snapshot_popularity(
            raw_tracks.filter(col("ingestion_date") == lit(ingestion_date)),
            warehouse,
            ingestion_date,
        )
    return read_popularity_history(warehouse)


def build_test_snapshot(
    raw_tables: Mapping[str, DataFrame], warehouse: Warehouse, run_ts: date
) -> CatalogBuildResult:
    """Publish the marts, run data tests on the written tables, and snapshot popularity only if all tests pass.

    The staging models are registered as the views ``stg_albums``, ``stg_tracks`` and ``stg_artist``. The marts
    remain published when a test fails so that the failure can be investigated.
    """
    tracks = stg_tracks(raw_tables["tracks"])
    albums = stg_albums(raw_tables["albums"])
    artist = stg_artist(raw_tables["artist"])
    staging_models = {"tracks": tracks, "albums": albums, "artist": artist}
    for name, model in staging_models.items():
        materialize_view(model, f"stg_{name}")
    # Seven marts depend on this join, so cache it for Spark to reuse in each of their plans.
    shared_join = track_album_join(tracks, select_album_join_columns(albums))
    with cached(shared_join), warehouse.load(f"marts-{run_ts.isoformat()}") as load:
        marts = load.write_all(build_all_marts(tracks, albums, artist))
        test_results = load.replace(
            "catalog_tests",
            run_checks(staging_models | marts, CATALOG_TESTS).repartition(1),
        )
    failure_count = test_results.filter("should_error").count()
    if failure_count:
        log.warning(
            "%d data tests failed, so no popularity snapshot was taken", failure_count
        )
    else:
        snapshot_popularity(tracks, warehouse, run_ts)
    return CatalogBuildResult(test_results, snapshot_taken=not failure_count)


def refresh_catalog(
    landed: DataFrame, warehouse: Warehouse, as_of: date
) -> CatalogBuildResult:
    """Run the nightly pipeline: ingest landed responses, build and test the marts, and snapshot popularity."""
    catalog_ingest(landed, warehouse, as_of)
    return build_test_snapshot(
        {table: warehouse.read(table) for table in RAW_TABLES}, warehouse, as_of
    )


def predict_new_releases(
    raw_tables: Mapping[str, DataFrame], warehouse: Warehouse, cutoff_date: date
) -> DataFrame:
    """Train and save a popularity model on releases before ``cutoff_date``, then score those on or after it."""
    features = track_features(
        stg_tracks(raw_tables["tracks"]),
        stg_albums(raw_tables["albums"]),
        raw_tables["artist"],
    )
    is_new = col("release_date") >= timestamp_ntz_literal(cutoff_date)
    with warehouse.load("popularity-model") as load:
        stored_features = load.replace("track_features", features)
        load.replace(
            "track_popularity_model", fit_popularity(stored_features.filter(~is_new))
        )
    predictions = predict_popularity(
        stored_features.filter(is_new), warehouse.read("track_popularity_model")
    )
    return predictions.select("track_id", "actual", "predicted")
