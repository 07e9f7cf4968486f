"""Readers for landed API responses, stored as one row per call with the JSON body as a string.

Fetching happens upstream. This module only reads the landed responses, including failed calls.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    map_values,
    posexplode,
    when,
)

from martwright.functions.nested import evaluate_once, parse_json_path
from martwright.functions.numbers import null_to_zero
from martwright.operators.joins import join_per_key

HTTP_OK = 200


class StopCondition(Enum):
    """The condition that ends pagination."""

    NEVER = auto()
    AT_FAILED_CALL = auto()
    AT_FAILED_OR_EMPTY_PAGE = auto()


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint: the JSON path and schema of its entries, and its pagination settings.

    ``cap`` is the exclusive upper bound on the page offsets to read.
    """

    name: str
    path: str
    schema: str
    cap: int | None = None
    stop: StopCondition = StopCondition.NEVER

    def responses(self, landed_df: DataFrame) -> DataFrame:
        """Filter the landed responses to this endpoint."""
        return landed_df.filter(col("endpoint") == self.name)

    def entries(self) -> Column:
        """Parse a response's entries, with non-objects as null. Returns null for failed or unparseable responses."""
        return when(
            col("status") == HTTP_OK,
            parse_json_path(col("payload"), self.path, self.schema),
        )

    def object_count(self) -> Column:
        """Count a response's entries that are JSON objects. Returns null for failed or unparseable responses."""
        values = (
            map_values(self.entries())
            if self.schema.startswith("map")
            else self.entries()
        )
        return array_size(array_compact(values))

    def within_cap(self) -> Column:
        """Return whether the page offset is below ``cap``; always true if there is no cap."""
        return lit(True) if self.cap is None else col("page_offset") < self.cap


def read_entries(landed_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode successful responses into one row per object, with the ``entry`` struct and its array index ``pos``."""
    call_columns = ("seq", "fetched_at", "request", "page_offset")
    entries_df = endpoint.responses(landed_df).select(
        *call_columns, posexplode(endpoint.entries()).alias("pos", "entry")
    )
    return entries_df.filter(isnotnull("entry"))


def find_pagination_stops(landed_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per request, with ``stop_offset`` and ``stop_reason`` set if pagination stopped early."""
    if endpoint.stop is StopCondition.AT_FAILED_OR_EMPTY_PAGE:
        page_size = coalesce(array_size(endpoint.entries()), lit(-1))
        stop_reason = get(lit(["failed", "empty"]), page_size + 1)
    else:
        stop_reason = when(
            lit(endpoint.stop is StopCondition.AT_FAILED_CALL)
            & (col("status") != HTTP_OK),
            "failed",
        )
    pages_df = endpoint.responses(landed_df).filter(isnotnull("request"))
    flagged_df = pages_df.select(
        "request",
        "page_offset",
        evaluate_once(when(endpoint.within_cap(), stop_reason)).alias("why"),
    )
    first_failed, first_empty = (
        F.min(when(col("why") == reason, col("page_offset")))
        for reason in ("failed", "empty")
    )
    stop_offset = least(first_failed, first_empty)
    return flagged_df.groupBy("request").agg(
        stop_offset.alias("stop_offset"),
        when(first_failed == stop_offset, "failed")
        .when(first_empty == stop_offset, "empty")
        .alias("stop_reason"),
    )


def _is_before_stop() -> Column:
    return isnull("stop_offset") | (col("page_offset") < col("stop_offset"))


def read_paged_items(landed_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return each request's entries from pages below both the cap and the stop offset.

    Pages and entries are not deduplicated. ``page_offset``, ``seq`` and ``pos`` define their order.
    """
    items_df = read_entries(
        landed_df.filter(isnotnull("request") & endpoint.within_cap()), endpoint
    )
    if endpoint.stop is StopCondition.NEVER:
        return items_df
    stops_df = find_pagination_stops(landed_df, endpoint).filter(
        isnotnull("stop_offset")
    )
    return (
        join_per_key(items_df, stops_df, ["request"], "left")
        .filter(_is_before_stop())
        .select(items_df.columns)
    )


def summarize_pagination(landed_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return ``pages_read``, ``entries_read``, ``stop_offset`` and ``stop_reason`` for each request."""
    pages_df = endpoint.responses(landed_df).filter(isnotnull("request"))
    offset_counts_df = pages_df.groupBy("request", "page_offset").agg(
        count("*").alias("pages"), F.sum(endpoint.object_count()).alias("entries")
    )
    is_read = endpoint.within_cap() & _is_before_stop()
    totals = [
        null_to_zero(F.sum(when(is_read, col(name)))).alias(f"{name}_read")
        for name in ("pages", "entries")
    ]
    with_stops_df = join_per_key(
        offset_counts_df, find_pagination_stops(landed_df, endpoint), ["request"]
    )
    summary_df = with_stops_df.groupBy("request", "stop_offset", "stop_reason").agg(
        *totals
    )
    return summary_df.select(
        "request", "pages_read", "entries_read", "stop_offset", "stop_reason"
    )


def summarize_landed_responses(
    landed_df: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Count responses, failures, unparseable bodies and entries per day and endpoint in a single scan."""
    object_count = coalesce(
        *[
            when(col("endpoint") == endpoint.name, endpoint.object_count())
            for endpoint in endpoints
        ]
    )
    calls_df = landed_df.select(
        col("fetched_at").cast("date").alias("fetch_date"),
        "endpoint",
        (col("status") == HTTP_OK).alias("succeeded"),
        object_count.alias("objects"),
    )
    return calls_df.groupBy("fetch_date", "endpoint").agg(
        count("*").alias("responses"),
        count_if(~col("succeeded")).alias("failed"),
        count_if(col("succeeded") & isnull("objects")).alias("unreadable"),
        null_to_zero(F.sum("objects")).alias("entries"),
    )
