"""Land, read and parse session CSV files.

A landing directory is laid out as ``delivery_date=<date>/file_kind=<kind>/<name>``. A large file may
instead be a directory ``file_name=<name>`` with any number of part files, each starting with a header line.
A nightly delivery may also be a directory of two plain files, each named after its table. Lines end in LF or CRLF.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    floor,
    get,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from martwright.functions.nested import evaluate_once
from martwright.functions.text import split_csv_line, csv_value, null_to_empty
from martwright.operators.columns import union_by_name
from martwright.operators.joins import broadcast_if_small
from martwright.operators.quality import ColumnRule, enforce_contract
from martwright.session import cached

LINES_PER_PART = 1_000_000
FILE_KEY = ("delivery_date", "file_kind", "file_name")
FILE_SCHEMA = "delivery_date date, file_kind string, file_name string"

_SESSION_ID = ColumnRule("session_id", required=True, max_length=32)


@dataclass(frozen=True)
class FileKind:
    """A kind of input file, with its target raw table and its column rules in field order."""

    name: str
    table: str
    rules: tuple[ColumnRule, ...]

    @property
    def plain_name(self) -> str:
        """The file name used when a nightly delivery consists of two plain files."""
        return f"{self.table}.csv"

    @property
    def schema(self) -> str:
        """The raw table's schema: the file's fields plus the ``load_date`` and ``file_name`` lineage columns."""
        return ", ".join(
            [
                *(f"{rule.name} {rule.type}" for rule in self.rules),
                "load_date date",
                "file_name string",
            ]
        )


CHANNEL_FILES = FileKind(
    "channel",
    "user_session_channel",
    (
        ColumnRule("user_id", "bigint", required=True),
        _SESSION_ID,
        ColumnRule("channel", max_length=32, default="direct"),
    ),
)
TIMESTAMP_FILES = FileKind(
    "timestamp", "session_timestamp", (_SESSION_ID, ColumnRule("ts", "timestamp_ntz"))
)
FILE_KINDS = (CHANNEL_FILES, TIMESTAMP_FILES)


def _write_in_parts(
    lines: DataFrame,
    output_dir: str,
    partition_cols: Sequence[str],
    lines_per_part: int,
) -> None:
    is_header = col("line_no") == 1
    # Partition values cannot be empty, so escape empty and tilde-only names with an extra tilde.
    escaped_name = regexp_replace("file_name", r"^(~*)\z", "~$1")
    with_part = lines.withColumns(
        {"part": floor(col("line_no") / lines_per_part), "file_name": escaped_name}
    )
    parts = with_part.groupBy(*FILE_KEY, "part").agg(
        F.max(when(is_header, col("line_text"))).alias("line_text")
    )
    headers = parts.withColumn(
        "line_text",
        null_to_empty(F.max("line_text").over(Window.partitionBy(*FILE_KEY))),
    )
    ordered = union_by_name([with_part.filter(~is_header), headers]).repartition(
        *partition_cols, "part"
    )
    ordered = ordered.sortWithinPartitions(
        *partition_cols, "part", asc_nulls_first("line_no")
    )
    writer = (
        ordered.select(*partition_cols, "part", "line_text")
        .write.mode("append")
        .partitionBy(*partition_cols, "part")
    )
    # Write CRLF so that a trailing carriage return in the data is not mistaken for part of the line terminator.
    writer.text(output_dir, lineSep="\r\n")


def land_session_files(
    lines: DataFrame, landing_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append archived lines to a landing directory as their original files, splitting large files into parts."""
    _write_in_parts(lines, landing_dir, FILE_KEY, lines_per_part)


def land_plain_files(lines: DataFrame, output_dir: str) -> None:
    """Write one delivery's archived lines in parts under the two plain names; unknown kinds go to ``other.csv``."""
    lines_by_file = {
        kind.plain_name: lines.filter(col("file_kind") == kind.name)
        for kind in FILE_KINDS
    }
    unknown = lines.filter(~col("file_kind").isin([kind.name for kind in FILE_KINDS]))
    for name, df in (
        lines_by_file if unknown.isEmpty() else {**lines_by_file, "other.csv": unknown}
    ).items():
        _write_in_parts(df, f"{output_dir}/{name}", ["file_name"], LINES_PER_PART)


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _file_key() -> list[Column]:
    """Return expressions that extract the delivery date, file kind and original file name from ``path``."""
    path = col("path")

    def partition_value(key: str) -> Column:
        return substring_index(substring_index(path, f"/{key}=", -1), "/", 1)

    unescaped_name = regexp_replace(
        _percent_decode(partition_value("file_name")), r"^~(~*)\z", "$1"
    )
    multipart_name = when(path.contains("/file_name="), unescaped_name)
    return [
        partition_value("delivery_date").try_cast("date").alias("delivery_date"),
        partition_value("file_kind").alias("file_kind"),
        _percent_decode(multipart_name.otherwise(substring_index(path, "/", -1))).alias(
            "file_name"
        ),
    ]


def list_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per file in a landing directory, without opening any files.

    Files outside a delivery partition, or of an unknown kind, have their path in the ``stray`` column.
    """
    parts = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    keyed = parts.selectExpr("_metadata.file_path AS path").select("path", *_file_key())
    is_valid_path = isnotnull("delivery_date") & col("file_kind").isin(
        [kind.name for kind in FILE_KINDS]
    )
    return keyed.select(
        *FILE_KEY, when(~is_valid_path, col("path")).alias("stray")
    ).distinct()


def _read_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read lines as text, because the CSV reader silently drops blank lines, which must be reported as invalid."""
    value = col("value")
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        when(value.endswith("\r"), left(value, length(value) - 1))
        .otherwise(value)
        .alias("line_text"),
        col("_metadata.file_path").alias("path"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
    )


def scan_deliveries(
    spark: SparkSession, landing_dir: str, delivery_dates: Collection[date]
) -> DataFrame:
    """Read all lines for the given delivery dates, including headers."""
    return _read_lines(
        spark.read, [f"{landing_dir}/delivery_date={day}" for day in delivery_dates]
    )


def scan_plain_files(
    spark: SparkSession, input_dir: str, file_names: Collection[str]
) -> DataFrame:
    """Read all lines of the given plain files, including headers."""
    return _read_lines(spark.read, [f"{input_dir}/{name}" for name in file_names])


def stream_landing(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream all lines of the files arriving in a landing directory, including headers."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return _read_lines(spark.readStream.options(**options), landing_dir)


def _parse_kind(lines: DataFrame, kind: FileKind) -> DataFrame:
    tokenized = lines.withColumn(
        "fields", evaluate_once(split_csv_line(col("line_text")))
    )
    field_count = array_size("fields")
    raw_values = {
        rule.name: when(field_count > index, csv_value(get("fields", index))).otherwise(
            rule.default
        )
        for index, rule in enumerate(kind.rules)
    }
    is_well_formed = field_count.between(
        sum(rule.default is None for rule in kind.rules), len(kind.rules)
    )
    violations = when(is_well_formed, col("violations")).otherwise(lit(["malformed"]))
    return (
        enforce_contract(tokenized.withColumns(raw_values), kind.rules)
        .withColumn("violations", violations)
        .drop("fields")
    )


def parse_session_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed columns and add its ``violations`` of the rules for its ``file_kind``.

    A line with invalid quoting or the wrong number of fields has the single violation ``malformed``.
    """
    return union_by_name(
        _parse_kind(lines.filter(col("file_kind") == kind.name), kind)
        for kind in FILE_KINDS
    )


@contextmanager
def parsed_files(scanned: DataFrame, plain: bool = False) -> Iterator[DataFrame]:
    """Yield the parsed data lines of scanned files with their file key, cached until the context exits.

    The lines are not shuffled. The header is the first line read from each path, and per-path metadata is
    joined back to the lines. Caching also keeps the row IDs stable, as a second scan could assign different ones.
    With ``plain``, the kind is inferred from the file name. Lines of an unknown kind get the violation ``unknown_file``.
    """
    path_markers = {
        kind: f"/{kind.plain_name}" if plain else f"/file_kind={kind.name}/"
        for kind in FILE_KINDS
    }
    is_kind = {
        kind: col("path").contains(marker) for kind, marker in path_markers.items()
    }
    unknown = scanned.filter(~greatest(*is_kind.values())).withColumn(
        "violations", lit(["unknown_file"])
    )
    parsed = union_by_name(
        [
            *(_parse_kind(scanned.filter(is_kind[kind]), kind) for kind in FILE_KINDS),
            unknown,
        ]
    )
    with cached(
        parsed.withColumn("read_order", monotonically_increasing_id())
    ) as numbered:
        headers = (
            numbered.filter("in_first_split")
            .groupBy("path")
            .agg(F.min("read_order").alias("header"))
        )
        file_kind = coalesce(
            *(when(is_kind[kind], kind.name) for kind in FILE_KINDS), "file_kind"
        )
        file_metadata = headers.select("*", *_file_key()).withColumn(
            "file_kind", file_kind
        )
        with_metadata = numbered.join(broadcast_if_small(file_metadata), "path")
        yield with_metadata.filter("read_order <> header").drop(
            "path", "in_first_split", "read_order", "header"
        )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that violate at least one rule."""
    return parsed.filter(array_size("violations") > 0)


def split_into_raw_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """Split the valid lines into one DataFrame per raw table, keyed by table name."""
    valid = parsed.filter(array_size("violations") == 0).withColumnRenamed(
        "delivery_date", "load_date"
    )
    return {
        kind.table: valid.filter(col("file_kind") == kind.name).select(
            *[rule.name for rule in kind.rules], "load_date", "file_name"
        )
        for kind in FILE_KINDS
    }
