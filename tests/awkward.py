"""Small edge-case source tables with ties, duplicates, nulls and malformed records.

All values are synthetic, including the truncated JSON and malformed CSV lines. They are drawn from
small pools with a fixed seed, so keys collide far more often than in real data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.operators.columns import to_struct_type
from martwright.schemas import SOURCE_TABLES

NAN, INF = float("nan"), float("inf")
NAMES = [
    "don't stop",
    "ANTI-HERO",
    "22nd street",
    "Élan vital",
    "élan VITAL",
    " padded ",
    "",
    "霧鈴x",
    "a/b_c",
    None,
]
RELEASES = ["2025-05-09", "2025-05-04", "2025-05-03", "2025-05", "2019"]
RELEASES += ["2019-02-30", "0000", "1677", "2261-12", "", None]
TEXTS = [
    "What is AI?",
    "ethics, in AI",
    "NA",
    "007",
    'say "hi", \\',
    "two\r\nlines\n",
    "  ",
    "🎻" * 60,
    "",
    None,
]
CHANNELS = ["search", "Search", "", None]
MIDNIGHT = datetime(2024, 12, 1)
TIMESTAMPS = [
    MIDNIGHT + timedelta(hours=hours)
    for hours in (-2000, -24, 0, 0.25, 1, 24, 700, 800, 3100, 3400)
]


def as_arrow(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every source table to ``output_dir`` as Parquet. Those missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            as_arrow(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


class EdgeCaseTables:
    """Generator of edge-case rows, with one method per source table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[tuple]]:
        tables = {name: getattr(self, name)() for name in SOURCE_TABLES}
        return {
            name: self.random.sample(rows, len(rows)) for name, rows in tables.items()
        }

    def pick(self, *options):
        return self.random.choice(options)

    def key(self, prefix: str, pool_size: int):
        return self.pick(*[f"{prefix}{i}" for i in range(pool_size)], "", None)

    def day(self, start_date: date, num_days: int) -> date:
        return start_date + timedelta(days=self.random.randrange(num_days))

    def score(self):
        return self.pick(0, 50, 79, 80, 80, 100, None)

    def document(self, **fields) -> dict:
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.93
        }

    def listing(self, make_item, max_items: int = 4) -> list:
        invalid_items = (None, 7, "{}", [{"id": "t1"}])
        size = self.random.randint(0, max_items)
        return [
            make_item() if self.random.random() < 0.88 else self.pick(*invalid_items)
            for _ in range(size)
        ]

    def body(self, endpoint: str) -> dict:
        def make_artist_credit():
            return self.document(
                id=self.pick(self.key("p", 90), self.key("p", 6), "('p1')"),
                name=self.pick(*NAMES),
            )

        def make_track():
            duration_ms = self.pick(0, 90_000, 61_234, None)
            artists = self.listing(make_artist_credit, 2)
            return self.document(
                id=self.key("t", 40),
                name=self.pick(*NAMES),
                duration_ms=duration_ms,
                artists=artists,
            )

        def make_album():
            return self.document(
                id=self.key("a", 12),
                name=self.pick(*NAMES),
                release_date=self.pick(*RELEASES),
                label=self.pick(*NAMES),
                popularity=self.score(),
                artists=self.listing(make_artist_credit, 2),
                tracks={"items": self.listing(make_track)},
            )

        def make_track_rating():
            return self.document(
                id=self.key("t", 40),
                popularity=self.score(),
                explicit=self.pick(True, False, None),
            )

        def make_artist():
            genres = self.pick([], ["pop", None], list("abcdef"), None)
            return {
                **make_artist_credit(),
                **self.document(
                    genres=genres, followers=self.document(total=self.score())
                ),
            }

        def make_track_search_result():
            return self.document(
                name=self.pick(*NAMES),
                album=self.document(release_date=self.pick(*RELEASES)),
            )

        def make_price_bar():
            price = self.pick(
                *["12.9", "-12.9", "0.5", "9007199254740993.7"] * 6,
                "n/a",
                "9" * 19,
                None,
            )
            volume = self.pick(*["5000000000"] * 20, "1.5")
            return {
                "1. open": "1",
                "2. high": "3.",
                "3. low": "-0.9",
                "4. close": price,
                "5. volume": volume,
            }

        date_strings = ["2025-05-01", "2025-05-02"] * 8 + ["2025-02-30", "2025-5-1"]
        days = [self.pick(*date_strings) for _ in range(self.pick(0, 2, 3))]
        return {
            "album_search": {
                "albums": {
                    "items": self.listing(lambda: self.document(id=self.key("a", 12)))
                }
            },
            "track_search": {
                "tracks": {"items": self.listing(make_track_search_result, 12)}
            },
            "artist_albums": {"items": self.listing(make_album)},
            "albums": {"albums": self.listing(make_album)},
            "tracks": {"tracks": self.listing(make_track_rating)},
            "artists": {"artists": self.listing(make_artist)},
            "quotes": {
                "Time Series (Daily)": {
                    day: self.pick(*[make_price_bar()] * 20, None) for day in days
                }
            },
        }[endpoint]

    def api_responses(self) -> list[tuple]:
        endpoints = (
            "album_search",
            "track_search",
            "artist_albums",
            "albums",
            "tracks",
            "artists",
            "quotes",
        )
        rows = []
        for seq, endpoint in enumerate(endpoints * 36):
            text = json.dumps(self.body(endpoint))
            payload = self.pick(
                *[text] * 40,
                text[:-1],
                text + "}",
                text.replace('"', "'"),
                "{}",
                "[]",
                "",
                None,
            )
            offset = self.pick(0, 0, 0, 50, 50, 100, 950, 1000, None)
            status = self.pick(*[200] * 12, 429)
            rows.append(
                (
                    seq * 3,
                    self.pick(*TIMESTAMPS[:3]),
                    endpoint,
                    self.pick(*NAMES),
                    offset,
                    status,
                    payload,
                )
            )
        return rows

    def albums(self) -> list[tuple]:
        release_dates = (
            datetime(2022, 12, 31, 23, 59, 59, 500),
            datetime(2023, 1, 1),
            datetime(2024, 3, 10, 2, 30),
            None,
        )
        return [
            (
                track_id,
                self.pick(*NAMES),
                self.pick(1, 2, None),
                self.pick(0, 90_000, 61_234, None),
                self.pick(0.0, 89.9, 90.0, 599.9, 600.0, NAN, None),
                self.key("a", 2),
                self.pick(*NAMES[-2:]),
                self.pick("album", "single", "", None),
                self.pick(1, None),
                self.pick(*release_dates),
                self.pick(*NAMES),
                self.score(),
                self.key("p", 6),
                self.pick(*NAMES, track_id),
                date(2025, 5, 8),
            )
            for track_id in ["", *(f"t{i}" for i in range(60))]
        ]

    def tracks(self) -> list[tuple]:
        load_dates = [date(2025, 5, day) for day in (1, 4, 5, 8, 8)]
        rows = [
            (
                self.key("t", 50),
                self.score(),
                self.pick(True, False, None),
                self.pick(*load_dates),
            )
            for _ in range(220)
        ]
        return [*rows, (None, None, None, date(2025, 5, 2))]

    def artist(self) -> list[tuple]:
        return [
            (
                self.key("p", 8),
                self.pick(*NAMES),
                self.score(),
                self.pick(0, 10_000, 10_001, 2**40, None),
                self.pick("pop", "Pop", "Unknown", None),
                *[self.pick("folk", None)] * 4,
                date(2025, 5, 8),
            )
            for _ in range(24)
        ]

    def csv_line(self, kind: str, pool_size: int, damaged: bool) -> str:
        session_id = self.pick("s{}", '"s{}"').format(self.random.randrange(pool_size))
        user_ids = ["1", '"-2"', "+3", str(2**63 - 1)]
        channels = ["", '""', '"a ""b"", c"', "x\\", " y ", "é" * 32]
        timestamps = [
            "",
            "2025-03-09 02:30:00",
            '"2025-05-10 10:00:00.123456"',
            "2025-05-10 23:59:59.5",
        ]
        if damaged:
            session_id = self.pick(
                session_id, session_id, "", "z" * 33, '"open', 'st"ray', '"a"b'
            )
            user_ids += ["", " 1", "1.0", str(2**63)]
            channels += ["🎻" * 33, "a,b"]
            timestamps += [
                "2025-02-30 10:00:00",
                "2025-05-10",
                "2025-05-10T10:00:00",
                "2025-05-10 24:00:00",
                ",",
            ]
        fields = [self.pick(*user_ids), session_id, self.pick(*channels)][
            : self.pick(2, 3)
        ]
        line = ",".join(
            fields if kind == "channel" else [session_id, self.pick(*timestamps)]
        )
        return self.pick(*[line] * 9, "") if damaged else line

    def session_csv_lines(self) -> list[tuple]:
        rows = []
        for day, num_lines in ((10, 4), (11, 60), (12, 3), (13, 3), (14, 30)):
            for kind in ("channel", "timestamp"):
                lines = [
                    "a,header",
                    *(
                        self.csv_line(kind, 30, damaged=day == 11)
                        for _ in range(num_lines)
                    ),
                ]
                lines += [{"channel": "9,paired", "timestamp": "paired,"}[kind]] * (
                    day == 10
                )
                file_name = f"{kind} {day}+%20=é.csv"
                rows += [
                    (file_name, i + 1, kind, date(2025, 5, day), line)
                    for i, line in enumerate(lines)
                ]
        return [*rows, ("headless.csv", 2, "channel", date(2025, 5, 12), "5,alone")]

    def load_date(self) -> date:
        return date(2024, 12, 1) + timedelta(days=self.pick(0, 3, 4, 14, 15, 18, 121))

    def user_session_channel(self) -> list[tuple]:
        initial_rows = [
            (self.pick(1, 2, 3), f"s{i}", self.pick(*CHANNELS), self.load_date())
            for i in range(3, 30)
        ]
        updates_start = date(2025, 4, 2)
        updates = [
            (
                self.pick(1, 4),
                self.key("s", 30),
                self.pick(*CHANNELS),
                self.day(updates_start, 30),
            )
            for _ in range(50)
        ]
        return initial_rows + updates

    def session_timestamp(self) -> list[tuple]:
        initial_rows = [
            (f"s{i}", self.pick(*TIMESTAMPS, None), self.load_date()) for i in range(27)
        ]
        updates_start = date(2025, 4, 2)
        updates = [
            (
                self.key("s", 9),
                self.pick(*TIMESTAMPS[6:], None),
                self.day(updates_start, 30),
            )
            for _ in range(90)
        ]
        return initial_rows + updates

    def session_history(self) -> list[tuple]:
        timestamps = [
            *TIMESTAMPS,
            MIDNIGHT + timedelta(microseconds=1),
            datetime(1969, 1, 1),
            None,
        ]
        rows = [
            (
                self.pick(1, 2, 3),
                f"s{self.random.randrange(self.pick(3, 25))}",
                self.pick(*CHANNELS),
                self.pick(*timestamps),
            )
            + (
                f"v{i}",
                self.pick(*timestamps),
                self.pick(*timestamps),
                self.pick(*timestamps, None, None),
            )
            for i in range(90)
        ]
        return rows + rows[:12]

    def stock_prices(self) -> list[tuple]:
        rows = []
        for symbol_index, num_days in enumerate(
            (1, 2, 3, 9, 10, 31, 37, 45, 179, 180, 181, 190, 190, 40)
        ):
            for days_ago in range(num_days):
                valid_close = (
                    7.25
                    if symbol_index == 13
                    else round(self.random.uniform(90, 110), 2)
                )
                close = (
                    self.pick(*[valid_close] * 40, 0.0, NAN, INF, None)
                    if 40 < num_days
                    else valid_close
                )
                rows.append(
                    (
                        f"S{symbol_index}",
                        date(2025, 5, 1) - timedelta(days=days_ago),
                        1.0,
                        close,
                        NAN,
                        None,
                        2**33,
                    )
                )
        return rows + [row for row in rows if row[0] == "S12" and row[1].day % 2]

    def price_feed(self) -> list[tuple]:
        rows = []
        for seq in range(300):
            day = self.pick(
                self.day(date(2025, 4, 28), 13), self.day(date(2024, 11, 5), 7)
            )
            timestamp = self.pick(
                *[datetime(day.year, day.month, day.day, self.pick(0, 23))] * 12, None
            )
            close = self.pick(7.25, 0.0, NAN, None)
            volume = self.pick(12.9, -12.9, 2.0**63, -(2.0**63), INF, NAN, None)
            symbol = self.pick("S0", "S9", "S12", "S13", "s13", "NEW")
            rows.append(
                (
                    seq * 7,
                    self.day(date(2025, 5, 5), 5),
                    symbol,
                    timestamp,
                    1.0,
                    NAN,
                    None,
                    close,
                    volume,
                )
            )
        return rows

    def articles(self) -> list[tuple]:
        return [
            (seq**9 - 5, *[self.pick(*TEXTS) for _ in range(4)])
            + (
                self.pick(0, 2**40, None),
                self.pick(1.0, 0.1 + 0.2, NAN, INF, None),
                self.pick(date(2024, 2, 29), None),
            )
            for seq in range(40)
        ]

    def vector_requests(self) -> list[tuple]:
        valid_vectors = [
            [self.random.gauss(0, 0.05) for _ in range(384)] for _ in range(9)
        ]
        valid_vectors += [[0.0] * 384, [value * 40 for value in valid_vectors[0]]]
        invalid_vectors = [
            None,
            [],
            valid_vectors[0][1:],
            *(
                [bad_value, *valid_vectors[1][1:]]
                for bad_value in (NAN, INF, -INF, None)
            ),
        ]
        metadata_values = [
            '{"title": "%s"}' % ("é" * 60),
            '{"title": ""}',
            '{"title": 5}',
            '{"title": "cut',
            "{}",
            "[]",
            None,
        ]
        return [
            (
                (
                    seq * 9_001,
                    "upsert",
                    self.key("", 14),
                    self.pick(*valid_vectors * 2, *invalid_vectors),
                    self.pick(*metadata_values),
                )
                if self.random.random() < 0.75
                else (
                    seq * 9_001,
                    "query",
                    None,
                    self.pick(*valid_vectors * 2, *invalid_vectors),
                    None,
                )
            )
            for seq in range(110)
        ]

    def vector_changes(self) -> list[tuple]:
        changes = [
            (
                seq,
                self.pick("upsert", "upsert", "delete", "DELETE"),
                self.key("", 18),
                embedding,
                metadata,
            )
            for seq, _, _, embedding, metadata in self.vector_requests()[:45]
        ]
        return [*changes, (-1, "upsert", "of a new length", [1e-9] * 384, None)]
