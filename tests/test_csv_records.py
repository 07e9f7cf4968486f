"""Tests for parallel reads of a large multiline CSV file. All files are synthetic, and some are malformed."""

import csv
import io
from random import Random

import pytest

from martwright.sources.csv_files import read_csv_inferred, read_csv_typed
from martwright.sources.csv_records import split_into_records
from tests.compare import collect_rows
from tests.costs import measured

CSV_FRAGMENTS = [
    "plain",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "\\",
    "é日本",
    "n,text,share",
    '","',
    "#",
]


@pytest.fixture(autouse=True)
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1_500,
            "spark.sql.files.openCostInBytes": 0,
        }
    )


def make_csv_text(seed: int, line_end: str) -> str:
    """Generate CSV text with one field that spans several input splits and no trailing line terminator."""
    rng, buffer = Random(seed), io.StringIO()
    rows = [
        (n, "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(8))), n / 8)
        for n in range(600)
    ]
    rows[300] = (300, "a line\n" * 1_000, None)
    csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC).writerows(
        [("n", "text", "share"), *rows]
    )
    return buffer.getvalue().removesuffix(line_end)


@pytest.mark.parametrize(
    "line_ends", [["\n"], ["\r\n", "\n"]], ids=["one file", "two files"]
)
def test_parallel_read_matches_single_task_read(
    spark, tmp_path, line_ends, lose_executors
):
    for seed, line_end in enumerate(line_ends):
        (tmp_path / f"{seed}.csv").write_text(make_csv_text(seed, line_end), newline="")
    expected_df = read_csv_inferred(spark, str(tmp_path))
    lose_executors()
    actual_df = read_csv_inferred(spark, str(tmp_path), one_task_bytes=1_000)
    assert (
        actual_df.dtypes
        == expected_df.dtypes
        == [("n", "int"), ("text", "string"), ("share", "double")]
    )
    with measured(spark) as metrics:
        rows = collect_rows(actual_df)
    assert rows == collect_rows(expected_df) and len(rows) == 600 * len(
        line_ends
    ) > max(metrics.reads)
    assert (
        collect_rows(
            read_csv_typed(
                spark, str(tmp_path), expected_df.schema, True, one_task_bytes=1_000
            )
        )
        == rows
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quotes_in_unquoted_fields_are_literal(spark, tmp_path, line_end):
    rng = Random(0)
    unquoted_values = ['5" disk', 'say "hi"', ' "spaced', 'a""', 'ends"', "plain"]

    def make_field() -> tuple[str, str]:
        if rng.random() < 0.5:
            return (text := rng.choice(unquoted_values)), text
        text = "".join(
            rng.choices([*unquoted_values, ",", '"', "\n", "\n"], k=rng.randrange(1, 6))
        )
        return text, '"' + text.replace('"', '""') + '"'

    records = [(make_field(), (n, str(n)), make_field()) for n in range(900)]
    lines = [
        "left,n,right",
        *(",".join(encoded for _, encoded in record) for record in records),
    ]
    (tmp_path / "in.csv").write_text(line_end.join(lines), newline="")
    actual_df = read_csv_inferred(spark, str(tmp_path), one_task_bytes=0)
    with measured(spark) as metrics:
        rows = collect_rows(actual_df)
    assert (
        set(rows) == {tuple(value for value, _ in record) for record in records}
        and max(metrics.reads) < 900
    )
    assert rows == collect_rows(read_csv_inferred(spark, str(tmp_path)))


@pytest.mark.parametrize("damage", ['"5" disk"', '"never closed', "a\rb"])
def test_malformed_field_falls_back_to_single_task_read(spark, tmp_path, damage):
    (tmp_path / "in.csv").write_text(f"n,text\n1,{damage}\n3,last\n", newline="")
    assert split_into_records(spark, str(tmp_path)) is None
    actual_df = read_csv_inferred(spark, str(tmp_path), one_task_bytes=0)
    assert collect_rows(actual_df) == collect_rows(
        read_csv_inferred(spark, str(tmp_path))
    )


def test_header_only_file_preserves_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text('n,"two\nlines"\n')
    actual_df = read_csv_inferred(spark, str(tmp_path), one_task_bytes=0)
    assert actual_df.columns == ["n", "two\nlines"] and actual_df.isEmpty()
