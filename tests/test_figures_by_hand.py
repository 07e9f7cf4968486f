"""Tests for marts and audience metrics on small synthetic inputs, using hand-computed results instead of SQL."""

from datetime import date, datetime

import pytest

from martwright import schemas
from martwright.models import sessions
from martwright.models.catalog_marts import build_all_marts
from martwright.operators.columns import conform_columns
from tests.compare import collect_rows

OLD = datetime(2019, 12, 31)
NEW = datetime(2020, 1, 1)
# (duration in seconds, popularity, explicit flag) per track. The first six belong to Ada and the last five to Bo.
TRACKS = [
    (89, 80, True),
    (90, 79, True),
    (600, 80, False),
    (599, 10, None),
    (122, 21, False),
    (300, 30, False),
]
TRACKS += [
    (60, 50, True),
    (120, 40, True),
    (120, 30, True),
    (120, 20, True),
    (180, 10, True),
]

EXPECTED_MARTS = {
    "album_overview": [
        ("x", "X", "a", "Ada", 6, 300, OLD),
        ("y", "Y", "b", "Bo", 4, 105, NEW),
        ("y", "Y", "b", "Guest", 1, 180, NEW),
    ],
    "album_type_distribution": [("album", 2019, 6), ("single", 2020, 5)],
    "avg_album_popularity_by_year": [(2019, 70), (2020, 15)],
    "avg_popularity": [(2019, 50), (2020, 30)],
    "explicit_percent_by_genre": [("Unknown", 6, 2, 33.33)],
    "explicit_vs_clean": [
        (2019, None, 1, 10),
        (2019, False, 3, 131 / 3),
        (2019, True, 2, 79.5),
        (2020, True, 5, 30),
    ],
    "genre_popularity": [("pop", 2, 25, 5_001)],
    "label_performance": [("L", 11, 45)],
    "one_hit_wonders": [("Guest", 1)],
    "top_artists_followers_and_popularity": [("Ada", 10_001, 50), ("Bo", 10_000, 30)],
    "track_length_trend": [(2019, 240), (2020, 120)],
    "top_tracks_by_day": [
        (2019 + (i > 5), f"t{i:02}", TRACKS[i][1], rank)
        for i, rank in enumerate([1, 3, 1, 6, 5, 4, 1, 2, 3, 4, 5])
    ],
    "artist_summary": [("a", "Ada", 10_001, 60, None, None)],
    "longest_tracks": [
        (f"T{i:02}", "Ada" if i < 6 else "Bo" if i < 10 else "Guest", TRACKS[i][0] / 60)
        for i in range(11)
        if i != 6
    ],
    "short_popular_tracks": [("T00", "Ada", 89, 80), ("T06", "Bo", 60, 50)],
    "top_artist_by_followers": [("Ada", 10_001, 60), ("Bo", 10_000, 40), ("Cy", 2, 10)],
    "top_artist_by_popularity": [
        ("Ada", 60, 10_001),
        ("Bo", 40, 10_000),
        ("Cy", 10, 2),
    ],
    "top_tracks": [
        ("t00", "T00", "X", 80, OLD, "a", "Ada"),
        ("t02", "T02", "X", 80, OLD, "a", "Ada"),
    ],
}


@pytest.fixture(scope="module")
def marts(frame):
    def get_album_fields(track_index: int) -> tuple:
        if track_index < 6:
            return "x", "X", "album", OLD, 70, "a", "Ada"
        return "y", "Y", "single", NEW, 15, "b", "Bo" if track_index < 10 else "Guest"

    albums = frame(
        "track_id string, track_name string, duration_sec double, label string, album_id string, album_name string, "
        "album_type string, release_date timestamp_ntz, album_popularity bigint, artist_id string, artist_0 string",
        *[
            (f"t{i:02}", f"T{i:02}", track[0], "L", *get_album_fields(i))
            for i, track in enumerate(TRACKS)
        ],
    )
    tracks = frame(
        schemas.TRACKS,
        *[(f"t{i:02}", *track[1:], None) for i, track in enumerate(TRACKS)],
    )
    artists = frame(
        "artist_id string, name string, artist_popularity bigint, followers bigint, genre_0 string",
        *[
            ("a", "Ada", 60, 10_001, None),
            ("b", "Bo", 40, 10_000, "pop"),
            ("c", "Cy", 10, 2, "pop"),
        ],
    )
    staging_tables = (
        tracks,
        conform_columns(albums, schemas.ALBUMS),
        conform_columns(artists, schemas.ARTIST),
    )
    return build_all_marts(*(table.drop("ingestion_date") for table in staging_tables))


@pytest.mark.parametrize("name", EXPECTED_MARTS)
def test_mart_matches_expected_rows(marts, name):
    assert marts.keys() == EXPECTED_MARTS.keys()
    assert collect_rows(marts[name]) == EXPECTED_MARTS[name]


@pytest.fixture(scope="module")
def visits(frame):
    rows = [
        (1, "s1", "mail", datetime(2025, 1, 31, 23, 59, 59)),
        (1, "s2", "search", datetime(2025, 1, 5)),
        (2, "s3", "search", datetime(2025, 1, 6)),
        (1, "s4", None, datetime(2025, 3, 1)),
        (3, "s5", "mail", datetime(2025, 3, 2)),
        (4, "s6", "mail", None),
    ]
    channels = frame(
        schemas.USER_SESSION_CHANNEL, *[(*row[:3], None) for row in rows + rows[:1]]
    )
    return channels, frame(
        schemas.SESSION_TIMESTAMP, *[(row[1], row[3], None) for row in rows + rows[:1]]
    )


def test_monthly_active_users(visits):
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    assert collect_rows(sessions.monthly_active_users(*visits)) == [
        (january, False, "mail", 1, 1),
        (january, False, "search", 2, 2),
        (january, True, None, 2, 3),
        (march, False, None, 1, 1),
        (march, False, "mail", 1, 1),
        (march, True, None, 2, 2),
    ]
    assert collect_rows(sessions.monthly_retention(*visits)) == [
        (january, 0, 2, 1),
        (january, 2, 1, 0.5),
        (march, 0, 1, 1),
    ]


def test_first_and_last_touch_attribution(visits):
    actual = collect_rows(
        sessions.first_and_last_touch_attribution(*visits),
        "user_id",
        "first_channel",
        "last_channel",
        "sessions",
    )
    assert actual == [
        (1, "search", None, 3),
        (2, "search", "search", 1),
        (3, "mail", "mail", 1),
    ]
