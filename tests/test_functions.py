import csv
import hashlib
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from martwright.functions import dates, hashing, nested, numbers, text

NAN, INF = float("nan"), float("inf")
few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def csv_values(line):
    return transform(text.split_csv_line(line), text.csv_value)


@pytest.fixture(scope="module")
def evaluate(frame):
    def run(function, values, data_type="string"):
        return [
            row[0]
            for row in frame(f"x {data_type}", *zip(values))
            .select(function(col("x")))
            .collect()
        ]

    return run


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def expect(request, evaluate, configure):
    """Return a checker for input/output cases, run with ANSI mode on and off in a time zone that observes DST."""
    configure(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )

    def assert_cases(function, cases, data_type="string"):
        assert dict(zip(cases, evaluate(function, list(cases), data_type))) == cases

    return assert_cases


def test_title_case_starts_a_word_after_any_uncased_character(expect):
    cases = {
        "don't stop": "Don'T Stop",
        "22nd street": "22Nd Street",
        "ANTI-HERO": "Anti-Hero",
        "鈴vel": "鈴Vel",
    }
    expect(text.title_case, {**cases, "": "", None: None})


@few_large_examples
@given(
    st.lists(
        st.text("aZ éÉñßǆжЖω鈴🎻'’-_1\t\n ", max_size=12), min_size=40, max_size=60
    )
)
def test_title_case_matches_python(evaluate, texts):
    assert evaluate(text.title_case, texts) == [value.title() for value in texts]


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=2, max_size=4),
        min_size=30,
        max_size=40,
    )
)
def test_csv_parsing_round_trips_csv_writer_output(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert evaluate(csv_values, buffer.getvalue().splitlines()) == expected


def test_csv_parsing_returns_null_for_malformed_quoting(expect):
    expect(
        csv_values,
        {
            '"open,b': None,
            'a"b,c': None,
            '"a"b,c': None,
            ' "a"': None,
            "": [None],
            "a,": ["a", None],
        },
    )


def test_csv_parsing_handles_very_long_lines(evaluate):
    quoted_row, wide_row = evaluate(
        csv_values, ['"' + 'a""' * 50_000 + '"', "a," * 50_000]
    )
    assert quoted_row == ['a"' * 50_000] and len(wide_row) == 50_001


def test_strip_chars(expect):
    expect(
        lambda x: text.strip_chars(x, "()'"), {"('a1')": "a1", "a b": "a b", None: None}
    )


def test_preview_counts_characters_and_always_adds_an_ellipsis(expect):
    expect(text.preview_text, {"🎻" * 51: "🎻" * 50 + "...", "": "...", None: None})


def test_words(expect):
    expect(
        text.words,
        {"It's <b>Élan_2</b>": ["it", "s", "b", "élan", "2", "b"], "?!": [], None: []},
    )


def test_truncate_to_int_rounds_toward_zero_without_precision_loss(expect):
    valid = {
        "12.9": 12,
        "-12.9": -12,
        "-0.9": 0,
        ".5": 0,
        "7": 7,
        "9007199254740993.9": 9007199254740993,
    }
    expect(
        numbers.truncate_to_int,
        valid | dict.fromkeys([str(2**63), "n/a", "", ".", " 1", "1\n", "NaN", None]),
    )


def test_parse_integer(expect):
    expect(
        numbers.parse_integer,
        {"-7": -7, str(2**63 - 1): 2**63 - 1}
        | dict.fromkeys([str(2**63), "1.0", " 1", "٣"]),
    )


def test_whole_or_zero(expect):
    cases = {12.9: 12, -12.9: -12, -(2.0**63): -(2**63)} | dict.fromkeys(
        [2.0**63, -1e30, NAN, INF, -INF, None], 0
    )
    expect(numbers.whole_or_zero, cases, "double")


def test_is_finite(expect):
    expect(
        numbers.is_finite,
        {0.0: True, NAN: False, INF: False, -INF: False, None: False},
        "double",
    )


def test_duration_units_preserves_fractional_part(expect):
    expect(numbers.duration_units, {1_500: 1.5}, "bigint")
    expect(lambda x: numbers.duration_units(x, "sec", "min"), {90: 1.5}, "bigint")


def test_percentage_rounds_half_up(expect):
    expect(
        lambda x: numbers.percentage(x, lit(20_000)),
        {201: 1.01, 200: 1.0, 20_000: 100.0},
        "bigint",
    )


def test_parse_release_date_accepts_partial_dates(expect):
    valid = {
        "2019": datetime(2019, 1, 1),
        "2019-07": datetime(2019, 7, 1),
        "1678-02-03": datetime(1678, 2, 3),
    }
    invalid = [
        "0000",
        "1677",
        "2262",
        "2019-7",
        "2019-02-30",
        "2019-07-01 10:00",
        " 2019",
        "",
        "unknown",
        None,
    ]
    expect(dates.parse_release_date, valid | dict.fromkeys(invalid))


def test_parse_timestamp_requires_strict_format(expect):
    valid = {"2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500_000)}
    invalid = [
        "2025-03-09",
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00Z",
        "2025-02-30 10:00:00",
        "now",
    ]
    expect(dates.parse_timestamp, valid | dict.fromkeys(invalid))


def test_iso_format_omits_zero_fractional_seconds(expect):
    cases = {
        datetime(2025, 3, 9, 2, 30): "2025-03-09T02:30:00",
        datetime(2025, 3, 9, 2, 30, 0, 120_000): "2025-03-09T02:30:00.120000",
        None: None,
    }
    expect(dates.iso_format, cases, "timestamp_ntz")
    expect(dates.iso_format, {date(2025, 3, 9): "2025-03-09"}, "date")


def test_hour_start_ignores_daylight_saving(expect):
    expect(
        dates.hour_start,
        {datetime(2025, 3, 9, 2, 59, 59, 9): datetime(2025, 3, 9, 2)},
        "timestamp_ntz",
    )


def test_scd_id_keeps_delimiter_when_timestamp_is_null(expect):
    payloads = {
        datetime(2025, 3, 9, 2, 30): b"k|2025-03-09 02:30:00.000000",
        None: b"k|",
    }
    digests = {
        timestamp: hashlib.md5(payload).hexdigest()
        for timestamp, payload in payloads.items()
    }
    expect(lambda x: hashing.scd_id(lit("k"), x), digests, "timestamp_ntz")


def test_parse_json_path_returns_null_for_malformed_documents(expect):
    # The malformed documents are synthetic.
    malformed = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": 1, "b": NaN}',
        "",
        None,
    ]
    expect(
        lambda x: nested.parse_json_path(x, ".a", "bigint"),
        {' {"a": 1}\n': 1} | dict.fromkeys(malformed),
    )


def test_array_element_type_mismatch_does_not_affect_other_elements(expect):
    document = '{"a": [{"id": "x"}, 3, "{}", [1], null, {"id": "y"}]}'
    expect(
        lambda x: nested.parse_json_path(x, ".a", "array<struct<id: string>>")["id"],
        {document: ["x", *[None] * 4, "y"]},
    )


def test_metadata_is_parsed_strictly_as_json(expect):
    expect(
        nested.parse_metadata,
        {'{"title": "a"}': {"title": "a"}, "dict(title='a')": None, "[]": None},
    )
    expect(
        nested.metadata_title,
        {'{"title": "a\\"b"}': 'a"b', '{"title": 5}': None, '{"title": null}': None},
    )


def test_array_to_columns_pads_and_truncates(frame):
    actual_df = frame("x array<string>", ([],), (list("abc"),)).select(
        nested.array_to_columns(col("x"), "genre", 2)
    )
    assert actual_df.columns == ["genre_0", "genre_1"]
    assert actual_df.collect() == [(None, None), ("a", "b")]
