"""Point-in-time queries and audits for SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    extract,
    greatest,
    hour,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    minute,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
)

from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.numbers import null_to_zero
from martwright.operators.columns import union_by_name
from martwright.operators.joins import semi_join_ids
from martwright.operators.ordering import add_exclusive_prefix_sum

_DAYS_PER_MASK = 62
_TIME_BITS = 60
_MAX_TIME_MICROS = 2**_TIME_BITS - 1
_SWEEP_BLOCK_BITS = 32


def get_versions_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the versions that were valid at ``as_of``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    return history.filter(
        (col("valid_from") <= as_of_ts)
        & (isnull("valid_to") | (col("valid_to") > as_of_ts))
    )


def _next_midnight(ts_col: str, first_day: date) -> Column:
    """Return the first midnight at or after ``ts_col``, in days since ``first_day``."""
    day = col(ts_col).cast("date")
    return datediff(day, lit(first_day)) + (
        col(ts_col) > day.cast("timestamp_ntz")
    ).cast("int")


def _low_bits_mask(num_bits: Column) -> Column:
    """Return a bitmask with the lowest ``num_bits`` bits set, clamping ``num_bits`` to ``[0, _DAYS_PER_MASK]``."""
    clamped = least(greatest(num_bits, lit(0)), lit(_DAYS_PER_MASK))
    return call_function("shiftleft", lit(1).cast("bigint"), clamped) - 1


def distinct_counts_by_day(
    history: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count distinct values among the versions valid at the start of each day (``as_of_date``).

    ``measures`` maps each output column to the source column to count. Instead of exploding a version
    into one row per day, its valid days are encoded as bitmasks, and each value's masks are merged
    before the shuffle. Values with identical masks are then counted together.
    """
    num_days = (last_day - first_day).days + 1
    start = greatest(_next_midnight("valid_from", first_day), lit(0))
    end = least(_next_midnight("valid_to", first_day), lit(num_days))
    measure_structs = [
        struct(lit(name).alias("measure"), col(column).cast("string").alias("value"))
        for name, column in measures.items()
    ]
    intervals = history.filter(isnotnull("valid_from") & (start < end)).withColumn(
        "base",
        explode(sequence(start - start % _DAYS_PER_MASK, end - 1, lit(_DAYS_PER_MASK))),
    )
    mask = _low_bits_mask(end - col("base")) - _low_bits_mask(start - col("base"))
    version_masks = intervals.select(
        *by, "base", mask.alias("mask"), inline(array(*measure_structs))
    )
    value_masks = version_masks.groupBy(*by, "base", "measure", "value").agg(
        bit_or("mask").alias("mask")
    )
    mask_counts = value_masks.groupBy(*by, "base", "measure", "mask").agg(
        count("value").alias("values")
    )
    valid_days = mask_counts.withColumn(
        "bit", explode(sequence(lit(0), lit(_DAYS_PER_MASK - 1)))
    ).filter(bit_get("mask", "bit") == 1)
    as_of_date = date_add(lit(first_day), col("base") + col("bit")).alias("as_of_date")
    totals = [
        F.sum(when(col("measure") == name, col("values"))).alias(name)
        for name in measures
    ]
    return valid_days.groupBy(as_of_date, *by).agg(*totals)


def _to_micros(ts_col: str) -> Column:
    """Convert a timestamp to microseconds since year 1, which fits in ``_TIME_BITS`` bits.

    Avoids ``timestamp_diff`` because it depends on the session time zone.
    """
    days = (
        unix_date(col(ts_col).cast("date")).cast("bigint")
        + date(1970, 1, 1).toordinal()
    )
    minutes = (days * 24 + hour(ts_col)) * 60 + minute(ts_col)
    return minutes * 60_000_000 + (extract(lit("SECOND"), ts_col) * 1_000_000).cast(
        "bigint"
    )


def _sweep_event(position: Column, turn: int, adds: int = 0, asks: int = 0) -> Column:
    """Build a sweep-line event at ``position``, with ``turn`` as the tiebreaker.

    ``asks`` is the number of versions that query the running count; ``adds`` is the delta applied afterwards.
    """
    return struct(
        position.alias("at"),
        lit(turn).alias("turn"),
        lit(adds).alias("adds"),
        lit(asks).alias("asks"),
    )


def _forward_sweep_events(intervals: DataFrame, key: str) -> DataFrame:
    """Build sweep-line events that count the versions already active when each version starts."""
    start, end = col("start"), col("end")
    endpoint_events = array(
        _sweep_event(end, turn=0, adds=-1), _sweep_event(start, turn=2, adds=1, asks=1)
    )
    events = when(start < end, endpoint_events).when(
        start == end, array(_sweep_event(start, turn=1, asks=1))
    )
    return intervals.select(
        key, lit(-1).alias("level"), lit(0).alias("prefix"), inline(events)
    )


def _backward_sweep_events(intervals: DataFrame, key: str) -> DataFrame:
    """Build sweep-line events that count the versions containing both endpoints of each inverted interval.

    An interval is inverted if it ends before it starts. Containment constrains two timestamps at once.
    ``a < b`` if and only if, at exactly one bit level, both share the same higher bits and ``a`` has a 0
    where ``b`` has a 1. Versions are therefore grouped by the level and bit prefix of one timestamp,
    then swept along the other.
    """
    start, end = col("start"), col("end")
    candidates = semi_join_ids(
        intervals.filter(start != end), intervals.filter(start > end), key
    )
    levels = candidates.withColumn(
        "level", explode(sequence(lit(0), lit(_TIME_BITS - 1)))
    )
    earlier = least(start, end)
    later = greatest(start, end)
    matching_levels = levels.filter(
        bit_get(earlier, "level") == (start > end).cast("int")
    )
    prefix = call_function("shiftright", earlier, col("level") + 1)
    event = when(start > end, _sweep_event(-later, turn=0, asks=1)).otherwise(
        _sweep_event(-later, turn=1, adds=1)
    )
    return matching_levels.select(
        key, "level", prefix.alias("prefix"), inline(array(event))
    )


def count_overlaps(history: DataFrame, key: str) -> DataFrame:
    """Count ``overlapping_pairs`` per key: pairs of versions in which each starts before the other ends.

    Versions with a null ``valid_from`` are ignored. A sweep line counts the pairs without materializing them.
    Simultaneous events are merged before the shuffle, and each sweep is split into blocks of about an hour.
    """
    bounds = (
        _to_micros("valid_from").alias("start"),
        coalesce(_to_micros("valid_to"), lit(_MAX_TIME_MICROS)).alias("end"),
    )
    intervals = history.filter(isnotnull("valid_from")).select(key, *bounds)
    sweep_keys = [key, "level", "prefix"]
    events = (
        union_by_name(
            [
                _forward_sweep_events(intervals, key),
                _backward_sweep_events(intervals, key),
            ]
        )
        .groupBy(*sweep_keys, "at", "turn")
        .agg(F.sum("adds").alias("adds"), F.sum("asks").alias("asks"))
        .withColumn("block", shiftright("at", _SWEEP_BLOCK_BITS))
    )
    running_counts = add_exclusive_prefix_sum(
        events, col("adds"), sweep_keys, ["block"], ["at", "turn"], "tally"
    )
    same_start_pairs = when(
        col("adds") > 0, shiftright(col("asks") * (col("asks") - 1), 1)
    )
    pair_count = col("asks") * col("tally") + null_to_zero(same_start_pairs)
    return running_counts.groupBy(key).agg(F.sum(pair_count).alias("overlapping_pairs"))


def audit_history(history: DataFrame, key: str) -> DataFrame:
    """Return keys that violate SCD Type 2 rules: multiple open versions, a null ``valid_from`` or overlaps."""
    version_counts = history.groupBy(key).agg(
        count("*").alias("versions"),
        count_if(isnull("valid_to")).alias("open_versions"),
        count_if(isnull("valid_from")).alias("undated_versions"),
    )
    multi_version = semi_join_ids(
        history, version_counts.filter(col("versions") > 1), key
    )
    audited = version_counts.join(
        count_overlaps(multi_version, key), key, "left"
    ).fillna({"overlapping_pairs": 0})
    return audited.filter(
        "open_versions > 1 OR undated_versions > 0 OR overlapping_pairs > 0"
    )
