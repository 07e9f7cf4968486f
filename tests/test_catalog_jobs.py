"""Test the music catalog jobs' outputs, failure recovery and reruns on a small synthetic landing dataset."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from martwright import schemas
from martwright.jobs import catalog
from martwright.models import catalog_lookups, catalog_marts
from martwright.models.catalog_staging import stg_albums, stg_artist, stg_tracks
from martwright.sources import music
from martwright.sources.responses import read_paged_items
from martwright.sources.tables import read_table
from tests.compare import collect_rows

TODAY = date(2025, 5, 9)
TOMORROW = date(2025, 5, 10)


@pytest.fixture(scope="module")
def landing(frame):
    def create_responses_df(*calls):
        rows = [
            (
                seq,
                datetime(2025, 5, 9),
                endpoint,
                request,
                offset,
                200 if body else 500,
                json.dumps(body),
            )
            for seq, (endpoint, request, offset, body) in enumerate(calls)
        ]
        return frame(schemas.API_RESPONSES, *rows)

    return create_responses_df


@pytest.fixture(scope="module")
def landed(landing):
    artists = [{"id": "('p1')", "name": "Ann"}, {"id": "p2", "name": "Bo"}]
    tracks = [
        {"id": f"t{n}", "name": "it's on", "duration_ms": 1_500, "artists": artists}
        for n in range(3)
    ]
    album = {
        "id": "a1",
        "name": "FIRST",
        "release_date": "2019-07",
        "artists": artists,
        "tracks": {"items": tracks},
    }
    unrequested_album = {**album, "id": "unasked", "tracks": {"items": [{"id": "x"}]}}
    return landing(
        ("album_search", "Ann", 0, {"albums": {"items": [{"id": "a1"}]}}),
        ("albums", None, None, {"albums": [None, album, unrequested_album]}),
        (
            "tracks",
            None,
            None,
            {"tracks": [7, {"id": "t0", "popularity": 80}, {"id": "t1"}, {"id": "x"}]},
        ),
        (
            "artists",
            None,
            None,
            {
                "artists": [
                    {"id": "p1", "name": "Ann", "genres": list("abcdef")},
                    artists[1],
                ]
            },
        ),
        (
            "artist_albums",
            "p1",
            0,
            {
                "items": [
                    {"id": "unasked", "name": "First"},
                    {"id": "a1", "name": "First"},
                ]
            },
        ),
        ("artist_albums", "p2", 0, {"items": [{"id": "unasked", "name": "Other"}]}),
    )


def test_pages_after_failed_page_are_ignored(landing):
    page = {"albums": {"items": [{"id": "a"}]}}
    pages = landing(
        *[
            ("album_search", "q", offset, body)
            for offset, body in ((0, page), (50, None), (100, page))
        ]
    )
    assert collect_rows(read_paged_items(pages, music.ALBUM_SEARCH), "page_offset") == [
        (0,)
    ]


def test_multi_artist_album_is_loaded_under_first_artist(landed, warehouse):
    assert music.flatten_albums(landed).filter("album_id = 'a1'").count() == 6
    assert catalog.catalog_ingest(landed, warehouse, TODAY) == {
        "albums": 3,
        "tracks": 2,
        "artist": 1,
    }
    columns = (
        "track_name",
        "duration_sec",
        "album_name",
        "release_date",
        "label",
        "artist_id",
        "artist_0",
    )
    expected_row = ("It'S On", 1.5, "First", datetime(2019, 7, 1), "", "p1", "Ann")
    assert collect_rows(warehouse.read("albums"), *columns) == [expected_row] * 3
    assert collect_rows(warehouse.read("tracks")) == [
        ("t0", 80, False, TODAY),
        ("t1", 0, False, TODAY),
    ]
    assert collect_rows(warehouse.read("artist")) == [
        ("p1", "Ann", 0, 0, *"abcde", TODAY)
    ]


def test_interrupted_ingest_leaves_raw_tables_unchanged(landed, warehouse, stopping):
    catalog.catalog_ingest(landed, warehouse, TODAY)
    with stopping("catalog"):
        catalog.catalog_ingest(landed, warehouse, TOMORROW)
    for table in catalog.RAW_TABLES:
        assert set(collect_rows(warehouse.read(table), "ingestion_date")) == {(TODAY,)}


def test_snapshot_requires_passing_data_tests_and_recovers_from_interruption(
    spark, landed, warehouse, stopping
):
    with stopping("popularity-snapshot"):
        catalog.refresh_catalog(landed, warehouse, TODAY)
    assert warehouse.exists("top_tracks") and not warehouse.exists(
        catalog.POPULARITY_CURRENT
    )

    build = catalog.refresh_catalog(landed, warehouse, TODAY)
    assert build.snapshot_taken and build.tests.count() == 57
    assert spark.table("stg_tracks").count() == 2
    history = collect_rows(catalog.read_popularity_history(warehouse))
    assert [version[:2] for version in history] == [("t0", 80), ("t1", 0)]

    raw_tables = {table: warehouse.read(table) for table in catalog.RAW_TABLES}
    raw_tables["tracks"] = (
        raw_tables["tracks"]
        .union(raw_tables["tracks"])
        .withColumn("track_popularity", lit(99).cast("bigint"))
    )
    assert not catalog.build_test_snapshot(
        raw_tables, warehouse, TOMORROW
    ).snapshot_taken
    assert warehouse.read("top_tracks").count() == 4
    assert collect_rows(catalog.read_popularity_history(warehouse)) == history


def test_backfill_resumes_from_last_completed_run(frame, warehouse, stopping):
    days = [date(2025, 5, day) for day in (1, 2, 3)]
    loads = frame(
        schemas.TRACKS,
        *[("t", day.day, True, day) for day in days],
        *[("twice", 1, True, days[0])] * 2,
    )
    with stopping("2025-05-02"):
        catalog.backfill_popularity_history(loads, warehouse)
    assert catalog.read_popularity_history(warehouse).count() == 1
    for _ in range(2):
        history = catalog.backfill_popularity_history(loads, warehouse)
        valid_to_by_popularity = dict(
            collect_rows(history, "track_popularity", "valid_to")
        )
        assert history.count() == 3 and valid_to_by_popularity == {
            1: datetime(2025, 5, 2),
            2: datetime(2025, 5, 3),
            3: None,
        }
        assert collect_rows(warehouse.read(catalog.POPULARITY_REJECTS)) == [
            ("twice", 2, datetime(2025, 5, 1))
        ]


def test_load_discography_loads_known_artist_and_rejects_unknown(landed, warehouse):
    discography = catalog.load_discography(landed, warehouse, "p1")
    expected = [("p1", "it's on", popularity) for popularity in (None, None, 80)]
    assert (
        collect_rows(discography, "artist_id", "track_name", "popularity") == expected
    )
    with pytest.raises(LookupError, match="p3"):
        catalog.load_discography(landed, warehouse, "p3")
    assert warehouse.read("discography").count() == 3


def test_repeated_artist_upsert_leaves_values_unchanged(landed, warehouse):
    first, second = (catalog.refresh_artists(landed, warehouse) for _ in range(2))
    assert collect_rows(first.drop("change_kind")) == collect_rows(
        second.drop("change_kind")
    )
    assert (
        collect_rows(first, "change_kind") + collect_rows(second, "change_kind")
        == [("inserted",)] * 2 + [("updated",)] * 2
    )


def test_export_overwrites_previous_export(spark, awkward_dir, warehouse):
    albums = read_table(spark, awkward_dir, "albums")
    catalog.export_albums(albums, warehouse)
    assert collect_rows(
        catalog.export_albums(albums.filter("track_id = 't1'"), warehouse), "track_id"
    ) == [("t1",)]


def test_find_artist_returns_most_followed_name_match(frame):
    same_name_rows = [("a", "Élan", 1), ("b", "ÉLAN", 2), ("c", "élan", None)]
    artist_df = frame(
        "artist_id string, name string, followers bigint", *same_name_rows
    )
    match = catalog_lookups.find_artist(artist_df, "élan")
    assert (match.artist_id, match.candidates) == ("b", 3)
    with pytest.raises(LookupError):
        catalog_lookups.find_artist(artist_df, "elan")


@pytest.mark.parametrize(
    "mart, column, falling",
    [
        ("album_overview", "track_count", True),
        ("album_type_distribution", "release_year", False),
        ("artist_summary", "followers", True),
        ("avg_album_popularity_by_year", "release_year", False),
        ("avg_popularity", "release_year", False),
        ("explicit_percent_by_genre", "explicit_percentage", True),
        ("explicit_vs_clean", "release_year", False),
        ("genre_popularity", "avg_popularity", True),
        ("label_performance", "avg_popularity", True),
        ("longest_tracks", "duration_min", True),
        ("short_popular_tracks", "track_popularity", True),
        ("top_artist_by_followers", "followers", True),
        ("top_artist_by_popularity", "artist_popularity", True),
        ("top_artists_followers_and_popularity", "avg_track_popularity", True),
        ("top_tracks", "track_popularity", True),
        ("track_length_trend", "release_year", False),
    ],
)
def test_marts_are_sorted_with_nulls_last(marts, mart, column, falling):
    values = [row[column] for row in marts[mart].collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=falling
    )
    assert (
        len(sorted_non_null) > 1 and values[: len(sorted_non_null)] == sorted_non_null
    )


@pytest.fixture(scope="module")
def marts(spark, medium_dir):
    staging_models = {"tracks": stg_tracks, "albums": stg_albums, "artist": stg_artist}
    return catalog_marts.build_all_marts(
        *[
            model(read_table(spark, medium_dir, name))
            for name, model in staging_models.items()
        ]
    )


def test_refetch_list_contains_required_ids_missing_from_landing(landing, warehouse):
    album = {
        "id": "a1",
        "artists": [{"id": "('p1')"}, {"id": "p2"}],
        "tracks": {"items": [{"id": "t1"}, {"id": "t2"}]},
    }
    responses_df = landing(
        (
            "album_search",
            "Ann",
            0,
            {
                "albums": {
                    "items": [{"id": "a1"}, {"id": "a2"}, {"id": "a2"}, {"id": ""}]
                }
            },
        ),
        (
            "albums",
            None,
            None,
            {
                "albums": [
                    album,
                    {**album, "id": "unasked", "tracks": {"items": [{"id": "t3"}]}},
                ]
            },
        ),
        ("tracks", None, None, {"tracks": [{"id": "t1"}]}),
        ("artists", None, None, None),
    )
    missing = [("albums", "a2"), ("artists", "p1"), ("tracks", "t2")]
    assert (
        collect_rows(catalog.publish_refetch_list(responses_df, warehouse, TODAY))
        == missing
    )
