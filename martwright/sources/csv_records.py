"""Parallel detection of record boundaries in CSV files whose quoted fields contain line breaks.

A line break ends a record unless it is inside quotes. Each file split is parsed for both possible start states,
outside and inside quotes; a prefix scan over the splits then resolves each split's actual start state (Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019, the two-pass method). Counting quotes is not
enough, because a quote in the middle of an unquoted field, as in ``5" disk``, does not open a quoted field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    get,
    isnotnull,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from martwright.operators.joins import broadcast_if_small
from martwright.operators.ordering import preceding_rows_window
from martwright.session import cached, new_scratch_path, written_out

_SPLIT_KEY = ["path", "split"]
_OUTSIDE, _INSIDE = _STATES = (0, 1)
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?>{_OPEN_FIELD}"|(?!")[^,\r]*+)'


def _quote_state_after(line: Column) -> Column:
    """Return the quote state at the end of a line that starts outside quotes, or null if the line is malformed."""
    is_closed, is_open = (
        line.rlike(rf"\A(?:{_FIELD},)*+{last}\z")
        for last in (rf"{_FIELD}\r?", _OPEN_FIELD)
    )
    return when(is_closed, _OUTSIDE).when(is_open, _INSIDE)


def _with_start_states(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add ``starts``, each row's start state for both initial states, from the state transitions in ``ends``.

    A transition preserves the state, flips it, or resets it to a constant. A row's start state is therefore the
    result of the last reset (or the initial state if there was none), toggled once for each flip since.
    """
    from_outside, from_inside = (
        coalesce(col("ends")[state], lit(state)) for state in _STATES
    )
    window = preceding_rows_window(keys, [order_by])
    flips = col("flips")
    flips_df = df.withColumn(
        "flips",
        zeroifnull(F.sum((from_outside > from_inside).cast("int")).over(window)),
    )
    last_reset = F.last(
        when(from_outside == from_inside, from_outside + flips), ignorenulls=True
    ).over(window)
    starts = (
        ((coalesce("settled", lit(state)) + flips) % 2).cast("int") for state in _STATES
    )
    return (
        flips_df.withColumn("settled", last_reset)
        .withColumn("starts", array(*starts))
        .drop("flips", "settled")
    )


def _read_annotated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines and annotate each with pairs indexed by its split's start state: outside quotes, then inside.

    ``ends`` holds the line's end state, or null if it is malformed. ``record`` holds the ``line`` id at which its
    record starts, or null if the record does not start in this split.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        array(
            _quote_state_after(col("value")),
            _quote_state_after(concat(lit('"'), "value")),
        ).alias("ends"),
    )
    running_window = (
        Window.partitionBy(*_SPLIT_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starts = [col("starts")[split_state] for split_state in _STATES]
    record_ids = array(
        *(
            F.max(when(start == _OUTSIDE, col("line"))).over(running_window)
            for start in starts
        )
    )
    line_columns = {
        "record": record_ids,
        "ends": array(*(get("ends", start) for start in starts)),
    }
    return (
        _with_start_states(lines_df, _SPLIT_KEY, "line")
        .withColumns(line_columns)
        .drop("starts")
    )


def _resolve_splits(lines_df: DataFrame) -> DataFrame:
    """Resolve each split's start state (``case``), validity, ``carried`` record id and file ``header``."""

    def aggregate_per_state(agg_fn, column: str) -> Column:
        return array(*(agg_fn(col(column)[split_state]) for split_state in _STATES))

    splits_df = lines_df.groupBy(_SPLIT_KEY).agg(
        aggregate_per_state(lambda state: max_by(state, "line"), "ends").alias("ends"),
        aggregate_per_state(lambda state: bool_and(state.isNotNull()), "ends").alias(
            "is_well_formed"
        ),
        aggregate_per_state(F.max, "record").alias("record"),
        F.min(struct("line", col("value").endswith("\r").alias("has_return"))).alias(
            "first"
        ),
    )
    file_window = Window.partitionBy("path").orderBy("split")
    has_valid_end = isnotnull(lead("split").over(file_window)) | (
        get("ends", "case") == _OUTSIDE
    )
    return (
        _with_start_states(splits_df, ["path"], "split")
        .withColumn("case", col("starts")[_OUTSIDE])
        .select(
            *_SPLIT_KEY,
            "case",
            (get("is_well_formed", "case") & has_valid_end).alias("is_sound"),
            F.last(get("record", "case"), ignorenulls=True)
            .over(preceding_rows_window(["path"], ["split"]))
            .alias("carried"),
            first("first").over(file_window).alias("header"),
        )
    )


def split_into_records(spark: SparkSession, path: str) -> str | None:
    """Copy CSV files into many small, headerless files split at record boundaries, with LF line endings.

    Returns the output folder, or None if the input has an unclosed quote, text after a closing quote or a stray
    carriage return, since those are ambiguous to parse.
    """
    # Caching also keeps the line ids stable, since a second scan could assign different ones.
    with cached(_read_annotated_lines(spark, path)) as lines_df:
        splits_df = written_out(_resolve_splits(lines_df))
        if not splits_df.filter("NOT is_sound").isEmpty():
            return None
        text = when(
            col("header.has_return"), regexp_replace("value", r"\r\z", "")
        ).otherwise(col("value"))
        resolved_columns = {
            "value": text,
            "record": coalesce(get("record", "case"), "carried"),
        }
        data_df = (
            lines_df.join(broadcast_if_small(splits_df), _SPLIT_KEY)
            .withColumns(resolved_columns)
            .filter("record <> header.line")
        )
        is_single_line = (col("record") == col("line")) & (
            get("ends", "case") == _OUTSIDE
        )
        sorted_lines = sort_array(collect_list(struct("split", "line", "value")))[
            "value"
        ]
        multiline_df = (
            data_df.filter(~is_single_line)
            .groupBy("record")
            .agg(array_join(sorted_lines, "\n").alias("value"))
        )
        output_path = new_scratch_path(spark, "records")
        data_df.filter(is_single_line).select("value").union(
            multiline_df.select("value")
        ).write.text(output_path)
    return output_path
