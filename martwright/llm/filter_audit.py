"""Overlap analysis for document filters: removal counts and per-class losses for every filter order.

Texts are read once. The ids that fail each filter are collected into sorted posting lists, one per corpus part
and id range, which bounds list length regardless of part size. Within each range, the union is computed for every
subset of filters, and only the union sizes are summed. The metrics for every order are derived from those sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
)

from martwright.functions.nested import let
from martwright.llm.batches import unflatten_lists, flatten_lists
from martwright.llm.columns import nested_literal, unique_column_name, split_words
from martwright.llm.posting_lists import iter_subset_unions, intersection
from martwright.session import written_out

# With more filters, the permutations would grow to millions of rows per part.
MAX_FILTERS = 7
RANGE_BITS = 12

_POSTING_LIST_BATCH_SIZE = 1024
_STEPS_TYPE = "array<struct<filter_order string, step int, filter int, before int>>"


def evaluate_text_filters(text: Column | str = "text") -> Column:
    """Return a struct of failure flags for four common document-level filters, treating null as empty text.

    A text is ``short`` if it has under 50 words and ``repetitive`` if under 65% of its words are distinct.
    ``shouting`` is set if over 5% of its characters are A to Z, and ``symbols`` if it contains any of ``#$%&*|``.
    """
    content = coalesce(text, lit(""))
    uppercase_count = octet_length(content) - octet_length(
        regexp_replace(content, "[A-Z]+", "")
    )

    def build_flags(words: Column) -> Column:
        return struct(
            (F.size(words) < 50).alias("short"),
            (
                100 * F.size(array_distinct(words)).cast("long")
                < 65 * F.size(words).cast("long")
            ).alias("repetitive"),
            (
                100 * uppercase_count.cast("long") > 5 * length(content).cast("long")
            ).alias("shouting"),
            content.rlike("[#$%&*|]").alias("symbols"),
        )

    return let(split_words(content), build_flags)


def flag_exact_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", mark: str = "copy"
) -> DataFrame:
    """Replace the text column with a ``mark`` flag that is true if a document with a smaller id has the same text.

    Null text is treated as empty, and rows with a null id are never flagged. Only SHA-256 digests are shuffled.
    The minimum id per digest is aggregated map-side and joined back on both digest and id to avoid hot keys.
    """
    digest = unique_column_name(docs, "digest")
    is_first = unique_column_name(docs, "is_first")
    hashed = written_out(
        docs.withColumn(digest, unhex(sha2(coalesce(text, lit("")), 256))).drop(text)
    )
    min_ids = hashed.groupBy(digest).agg(
        F.min(doc_id).alias(doc_id), lit(True).alias(is_first)
    )
    joined = hashed.join(min_ids, [digest, doc_id], "left").select(
        *hashed.columns, is_first
    )
    return joined.withColumn(mark, isnotnull(doc_id) & isnull(is_first)).drop(
        digest, is_first
    )


def build_posting_lists(
    docs: DataFrame,
    failures: Sequence[Column],
    classes: Sequence[Column] = (),
    part: str = "source",
    doc_id: str = "doc_id",
    range_bits: int = RANGE_BITS,
) -> DataFrame:
    """Return one row per ``part`` and ``id_range``, with a ``documents`` count and sorted posting lists.

    ``failing`` has one list per condition in ``failures``, and ``members`` one per condition in ``classes``. Ids
    are stored as offsets within a range of ``2 ** range_bits`` ids, which is also the maximum list length.
    """
    ids = col(doc_id).cast("bigint")
    conditions = [*failures, *classes]
    offset = ids.bitwiseAND((1 << range_bits) - 1).cast("int")
    bucketed = docs.filter(ids.isNotNull()).select(
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        shiftright(ids, range_bits).alias("id_range"),
        offset.alias("offset"),
        *(
            when(condition, offset).alias(f"list_{i}")
            for i, condition in enumerate(conditions)
        ),
    )
    posting_lists = [
        sort_array(collect_set(f"list_{i}")) for i in range(len(conditions))
    ]
    return bucketed.groupBy("part", "id_range").agg(
        F.size(collect_set("offset")).alias("documents"),
        array(*posting_lists[: len(failures)]).alias("failing"),
        array(*posting_lists[len(failures) :])
        .cast("array<array<int>>")
        .alias("members"),
    )


def _concat_posting_lists(lists: pa.Array, lists_per_row: int) -> list[np.ndarray]:
    """For each n, concatenate every row's n-th list into one sorted array, with the row index in the high 32 bits."""
    concatenated, inner_lists = [], lists.flatten()
    for i in range(lists_per_row):
        offsets, bounds = flatten_lists(
            inner_lists.take(np.arange(i, len(inner_lists), lists_per_row))
        )
        concatenated.append(
            np.repeat(np.arange(len(lists), dtype=np.int64) << 32, np.diff(bounds))
            + offsets
        )
    return concatenated


def _compute_batch_union_sizes(
    batch: pa.RecordBatch, n_filters: int, n_classes: int
) -> pa.RecordBatch:
    """Compute the partial ``union_sizes`` result for one batch of posting lists."""
    parts = batch["part"].dictionary_encode()
    part_ids = parts.indices.to_numpy()
    members = _concat_posting_lists(batch["members"], n_classes)
    sizes = np.zeros((len(parts.dictionary), 1 + n_classes, 2**n_filters), np.int64)
    for parent, subset, added_ids in iter_subset_unions(
        _concat_posting_lists(batch["failing"], n_filters)
    ):
        for i, ids in enumerate(
            [
                added_ids,
                *(intersection(added_ids, member_ids) for member_ids in members),
            ]
        ):
            sizes[:, i, subset] = sizes[:, i, parent] + np.bincount(
                part_ids[ids >> 32], minlength=len(sizes)
            )
    doc_counts = np.bincount(part_ids, batch["documents"].to_numpy()).astype(np.int64)
    size_lists = unflatten_lists(
        sizes.ravel(), np.arange(len(sizes) + 1) * sizes[0].size
    )
    return pa.record_batch(
        {"part": parts.dictionary, "documents": doc_counts, "sizes": size_lists}
    )


def union_sizes(postings: DataFrame, n_filters: int, n_classes: int) -> DataFrame:
    """Return each ``part`` with its ``documents`` count and the union ``sizes`` of failing ids per filter subset.

    ``sizes`` is indexed by subset bitmask. A segment with the same layout follows for the members of each class.
    """

    def compute_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _POSTING_LIST_BATCH_SIZE):
                yield _compute_batch_union_sizes(
                    batch.slice(start, _POSTING_LIST_BATCH_SIZE), n_filters, n_classes
                )

    partial_sizes = postings.mapInArrow(
        compute_sizes, "part string, documents bigint, sizes array<bigint>"
    )
    exploded = partial_sizes.select(
        "part", "documents", posexplode("sizes").alias("at", "size")
    )
    totals = exploded.groupBy("part", "at").agg(
        F.sum("documents").alias("documents"), F.sum("size").alias("size")
    )
    ordered_sizes = sort_array(collect_list(struct("at", "size")))["size"]
    return totals.groupBy("part").agg(
        F.max("documents").alias("documents"), ordered_sizes.alias("sizes")
    )


def _build_permutation_steps(names: Sequence[str], separator: str) -> Column:
    steps = []
    for order in permutations(range(len(names))):
        order_label = separator.join(names[i] for i in order)
        applied_mask = 0
        for step, i in enumerate(order, 1):
            steps.append(
                {
                    "filter_order": order_label,
                    "step": step,
                    "filter": i,
                    "before": applied_mask,
                }
            )
            applied_mask |= 1 << i
    return nested_literal(steps, _STEPS_TYPE)


def _count_removed_across_permutations(
    sizes: Column, filter_index: int, n_filters: int
) -> Column:
    """Sum a filter's marginal removals over all subsets of preceding filters, weighted by permutation count."""
    weights = [
        {
            "before": mask,
            "orders": math.factorial(size := mask.bit_count())
            * math.factorial(n_filters - 1 - size),
        }
        for mask in range(2**n_filters)
        if not mask & 1 << filter_index
    ]

    def add(acc: Column, subset: Column) -> Column:
        return acc + subset.orders * (
            sizes[subset.before + (1 << filter_index)] - sizes[subset.before]
        )

    return aggregate(
        nested_literal(weights, "array<struct<before int, orders bigint>>"),
        lit(0).cast("bigint"),
        add,
    )


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    classes: Mapping[str, Column] | None = None,
    part: str = "source",
    doc_id: str = "doc_id",
    separator: str = "",
    range_bits: int = RANGE_BITS,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step`` for every permutation of the filters in ``failures``.

    Documents are counted per part: ``kept`` (remaining after the step), ``removed`` (dropped by the step),
    ``redundant`` (failing its filter but already removed), ``unique_fails`` (failing only its filter),
    ``<name>_lost`` (dropped by the step and in that entry of ``classes``) and ``shapley`` (the filter's removals
    summed over all permutations). Divide ``shapley`` by the number of permutations to get the filter's Shapley
    value. ``filter_order`` holds the filter names joined by ``separator``.

    A null part becomes the empty string, a null condition is treated as false, and rows with a null id are
    skipped. Rows sharing an id within a part count as one document, which matches a condition if any of them
    does. Columns that no condition references are ignored, and empty input produces no rows.
    """
    classes, n_filters = classes or {}, len(failures)
    if not 0 < n_filters <= MAX_FILTERS or not 0 <= range_bits <= 16:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, and ranges of 0 to 16 bits"
        )
    postings = build_posting_lists(
        docs, list(failures.values()), list(classes.values()), part, doc_id, range_bits
    )
    sizes = col("sizes")
    applied_mask = col("before")
    full_mask = 2**n_filters - 1
    shapley_totals = array(
        *(
            _count_removed_across_permutations(sizes, i, n_filters)
            for i in range(n_filters)
        )
    )
    part_stats = union_sizes(postings, n_filters, len(classes)).withColumn(
        "shares", shapley_totals
    )
    filter_bit = expr("shiftleft(1, filter)")

    def count_removed(segment: int = 0) -> Column:
        return (
            sizes[segment * 2**n_filters + applied_mask + filter_bit]
            - sizes[segment * 2**n_filters + applied_mask]
        )

    return part_stats.select(
        "*", inline(_build_permutation_steps(list(failures), separator))
    ).select(
        "part",
        "filter_order",
        "step",
        (col("documents") - sizes[applied_mask + filter_bit]).alias("kept"),
        count_removed().alias("removed"),
        (sizes[filter_bit] - count_removed()).alias("redundant"),
        (sizes[full_mask] - sizes[full_mask - filter_bit]).alias("unique_fails"),
        *(
            count_removed(segment).alias(f"{name}_lost")
            for segment, name in enumerate(classes, 1)
        ),
        col("shares")[col("filter")].alias("shapley"),
    )
