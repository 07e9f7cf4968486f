"""Group near-duplicate documents using LSH banding of min-max signatures and exact verification.

No step materialises all pairs in a bucket or collects a bucket into a single task:

1. Documents with identical shingle sets are deduplicated by aggregation, keeping one representative.
2. Every member of a bucket is compared with the bucket's first member. This takes linear time and merges
   large sets of near-duplicates into one group.
3. If many members remain outside a bucket's largest group (e.g. pages sharing a template), the shingles
   unique to each document are counted. This is also linear, and prunes members that cannot have a match.
4. The remaining members outside the largest group are compared with all members in a block nested loop
   join. Each block returns only edges that merge two groups.

Any two documents that share a bucket are therefore compared, already connected, or provably below the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from martwright.llm.batches import make_sliced_udf, flatten_lists
from martwright.llm.columns import sanitize_text
from martwright.llm.shingles import SKETCH_TYPE, MinMaxHasher
from martwright.operators.blocks import block_nested_loop_join
from martwright.operators.graphs import connected_components
from martwright.operators.joins import broadcast_if_small, join_per_key
from martwright.session import written_out

_MAX_BROADCAST_IDS = 1_000_000
_SHINGLES_PER_ROW = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and tuning parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. ``miss_rate`` is the LSH false negative rate for a pair exactly at the threshold; it is far
    lower for more similar pairs. ``block_shingles`` sets the task size, and buckets with at least ``crowd_size``
    members outside their largest group are pruned before comparison. Neither affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    block_shingles: int = 250_000
    crowd_size: int = 64

    def hasher(self) -> MinMaxHasher:
        """Create a hasher with the signature size and bands required by this configuration."""
        return MinMaxHasher.for_threshold(
            self.threshold, self.shingle_words, self.band_rows, self.miss_rate
        )

    def is_reached(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold using integer arithmetic, so a pair exactly at the threshold matches."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * (ratio.denominator + ratio.numerator)
            >= size_sum * ratio.numerator
        )

    def joining_links(self, left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        """Return edges between the groups in two blocks of documents, skipping groups that are already connected."""
        (left, left_offsets), (right, right_offsets) = flatten_lists(
            left_block["shingles"]
        ), flatten_lists(right_block["shingles"])
        encoded = pa.array(np.concatenate([left, right])).dictionary_encode()
        left, right = np.split(encoded.indices.to_numpy().astype(np.intp), [len(left)])
        groups = np.concatenate(
            [left_block["group"].to_numpy(), right_block["group"].to_numpy()]
        )
        right_groups = groups[len(left_block) :]
        right_sizes = np.diff(right_offsets)
        in_left_doc = np.zeros(len(encoded.dictionary), np.int32)
        edges = []
        for i, (start, end) in enumerate(pairwise(left_offsets)):
            if (right_groups == groups[i]).all():
                continue
            in_left_doc[left[start:end]] = 1
            overlap = np.add.reduceat(
                in_left_doc[right], right_offsets[:-1], dtype=np.int32
            ).astype(np.int64)
            in_left_doc[left[start:end]] = 0
            matched_groups = np.setdiff1d(
                right_groups[self.is_reached(overlap, right_sizes + end - start)],
                groups[i],
            )
            edges += [(groups[i], group) for group in matched_groups]
            groups[np.isin(groups, matched_groups)] = groups[i]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()),
            names=["one", "other"],
        )


def _build_candidate_pairs(representatives: DataFrame) -> DataFrame:
    """Pair each bucket's smallest id with every other member, returning ``bucket``, ``first`` and ``id``."""
    members = representatives.select("id", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    pairs = join_per_key(
        members, bucket_stats.filter("size > 1").drop("size"), ["bucket"]
    )
    return pairs.filter(col("id") != col("first"))


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    first_sets = shingle_sets.select(
        col("id").alias("first"), col("shingles").alias("of_first")
    )
    overlap = F.size(array_intersect("shingles", "of_first")).cast("bigint")
    is_match = similarity.is_reached(overlap, col("n_shingles") + F.size("of_first"))
    return (
        pairs.join(shingle_sets, "id")
        .join(first_sets, "first")
        .filter(is_match)
        .select("id", "first")
    )


def _with_component_label(
    df: DataFrame, column: str, components: DataFrame, label: str
) -> DataFrame:
    """Add ``label`` with the connected component of ``column``, defaulting to its own value if it has no edges."""
    joined = join_per_key(df, components.toDF(column, "_component"), [column], "left")
    return joined.withColumn(label, coalesce("_component", column)).drop("_component")


def prune_bucket_members(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop rows of ``members`` (``bucket`` and ``id``) that provably have no match in their bucket.

    The similarity upper bound assumes a document shares all its non-unique shingles with a candidate that has the
    bucket's minimum size and minimum unique shingle count. If that bound is below the threshold, nothing can match.
    """
    member_sets = shingle_sets.join(
        broadcast_if_small(members.select("id").distinct(), _MAX_BROADCAST_IDS),
        "id",
        "left_semi",
    )
    shingles = member_sets.select("id", explode("shingles").alias("shingle"))
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), count("*").alias("holders")
    )
    unique_shingles = doc_frequencies.filter("holders = 1").select(
        "id", lit(1).alias("own")
    )
    by_doc = (
        member_sets.select("id", "n_shingles")
        .unionByName(unique_shingles, allowMissingColumns=True)
        .groupBy("id")
    )
    sizes = by_doc.agg(
        F.min("n_shingles").alias("size"),
        (F.sum("n_shingles") - count("own")).alias("common"),
    )
    member_stats = written_out(members.join(sizes, "id"))

    size, common = col("size"), col("common")
    bucket_mins = member_stats.groupBy("bucket").agg(
        F.min(size).alias("least_size"), F.min(size - common).alias("least_own")
    )
    candidate_size = greatest("least_size", common + col("least_own"))
    candidates = join_per_key(member_stats, bucket_mins, ["bucket"]).filter(
        similarity.is_reached(common, size + candidate_size)
    )
    return candidates.select(*members.columns)


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Find buckets spanning multiple groups, with the ``largest`` group and the count of other members (``outsiders``).

    Buckets with identical members are deduplicated.
    """
    group_stats = members.groupBy("bucket", "group").agg(
        count("*").alias("size"), bit_xor(xxhash64("id")).alias("roster")
    )
    buckets = group_stats.groupBy("bucket").agg(
        F.max(struct("size", "group")).group.alias("largest"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        bit_xor("roster").alias("roster"),
    )
    by_membership = buckets.filter("outsiders > 0").groupBy(
        "largest", "outsiders", "roster"
    )
    return by_membership.agg(F.min("bucket").alias("bucket")).drop("roster")


def _find_cross_group_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between different groups within each bucket."""
    unresolved = written_out(members.join(_find_unresolved_buckets(members), "bucket"))
    needs_pruning = col("outsiders") >= similarity.crowd_size
    if not unresolved.filter(needs_pruning).isEmpty():
        retained_members = prune_bucket_members(
            unresolved.filter(needs_pruning), shingle_sets, similarity
        )
        unresolved = unresolved.filter(~needs_pruning).union(
            written_out(retained_members)
        )
    candidates = unresolved.select("bucket", "id", "group", "largest").join(
        shingle_sets, "id"
    )
    return block_nested_loop_join(
        candidates.filter(col("group") != col("largest")),
        candidates,
        key="bucket",
        ids=("id", "id"),
        compare=similarity.joining_links,
        schema="one bigint, other bigint",
        block_size=similarity.block_shingles,
        weight=col("n_shingles") + _SHINGLES_PER_ROW,
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning the integer id, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for rows with that id.
    The full text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. Null texts and texts without words have no shingles and match nothing.

    Ids are expected to be unique. Duplicate rows get the same result, and different texts with the same id may be
    treated as one document. A row with a null id matches nothing, has a null component and is kept.
    Other columns are ignored, and empty input yields no rows.
    """
    hasher = similarity.hasher()
    texts = docs.select(
        col(doc_id).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    sketch = make_sliced_udf(hasher.sketches, SKETCH_TYPE)(col("text"))
    sketches = written_out(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    is_eligible = isnotnull("id") & (col("n_shingles") > 0)
    representatives = sketches.filter(is_eligible).groupBy("fingerprint")
    representatives = representatives.agg(
        F.min("id").alias("id"), any_value("buckets").alias("buckets")
    )

    members = written_out(_build_candidate_pairs(representatives))
    pairs = members.select("id", "first").distinct()
    candidate_ids = members.select(explode(array("id", "first")).alias("id")).distinct()
    shingles = make_sliced_udf(hasher.shingle_sets, "array<bigint>")(col("text"))
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids, _MAX_BROADCAST_IDS), "id", "left_semi"
    ).distinct()
    shingle_sets = candidate_texts.select("id", shingles.alias("shingles"))
    shingle_sets = written_out(
        shingle_sets.withColumn("n_shingles", F.size("shingles").cast("bigint"))
    )

    groups = written_out(
        connected_components(
            written_out(_verify_candidate_pairs(pairs, shingle_sets, similarity)),
            "id",
            "first",
        )
    )
    cross_group_edges = written_out(
        _find_cross_group_edges(
            _with_component_label(members, "id", groups, "group"),
            shingle_sets,
            similarity,
        )
    )

    df = sketches.select(
        "id", "n_shingles", when(is_eligible, col("fingerprint")).alias("fingerprint")
    )
    df = join_per_key(
        df,
        representatives.select("fingerprint", col("id").alias("original")),
        ["fingerprint"],
        "left",
    )
    df = _with_component_label(
        df.withColumn("original", coalesce("original", "id")),
        "original",
        groups,
        "group",
    )
    df = _with_component_label(
        df,
        "group",
        connected_components(cross_group_edges, "one", "other"),
        "component_id",
    )
    is_canonical = col("id").eqNullSafe(col("component_id"))
    return df.select(
        col("id").alias(doc_id),
        "n_shingles",
        "component_id",
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, leaving its columns unchanged.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, similarity, doc_id, text).filter(
        isnotnull(doc_id)
    )
    id_stats = groups.groupBy(doc_id).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    duplicates = written_out(id_stats.filter("NOT kept OR rows > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(ids.select(doc_id), _MAX_BROADCAST_IDS)
        return docs.join(lookup, docs[doc_id] == lookup[doc_id], how)

    unique_docs = filter_by_ids(duplicates, "left_anti")
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = min_by(struct("*"), sanitize_text(text)).alias("first")
    return unique_docs.union(
        filter_by_ids(repeated_ids, "left_semi")
        .groupBy(doc_id)
        .agg(first_row)
        .select("first.*")
    )
