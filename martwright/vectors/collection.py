"""Fixed-dimension vector collections with columns ``vector_id``, ``seq``, ``embedding`` and JSON ``metadata``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from martwright.functions.hashing import fingerprint
from martwright.operators.columns import union_by_name
from martwright.operators.joins import semi_join_ids, anti_join_ids
from martwright.operators.ordering import dedup_keep_last, add_next_in_group

DIMENSION = 384
COLLECTION_SCHEMA = (
    "vector_id string, seq bigint, embedding array<float>, metadata string"
)


def is_valid_vector(embedding: Column, dim: int = DIMENSION) -> Column:
    """Check that a vector has exactly ``dim`` values, all non-null and finite."""
    # array_contains returns null, not false, for an array with a null element; unlike forall, it supports codegen.
    non_finite_checks = [
        array_contains(embedding, lit(float(value)).cast("float"))
        for value in ("nan", "inf", "-inf")
    ]
    is_valid = (array_size(embedding) == dim) & ~(
        non_finite_checks[0] | non_finite_checks[1] | non_finite_checks[2]
    )
    return coalesce(is_valid, lit(False))


def split_upserts(
    upserts: DataFrame, dim: int = DIMENSION
) -> tuple[DataFrame, DataFrame]:
    """Split upserts into valid rows and rejected rows (``seq``, ``vector_id`` and the reason in ``fault``)."""
    is_valid = isnotnull("vector_id") & is_valid_vector(col("embedding"), dim)
    rejection_reason = (
        when(isnull("vector_id"), "no_id")
        .when(~array_size("embedding").eqNullSafe(dim), "wrong_dimension")
        .otherwise("bad_value")
    )
    valid_upserts = upserts.filter(is_valid).select(
        "vector_id", "seq", "embedding", "metadata"
    )
    return valid_upserts, upserts.filter(~is_valid).select(
        "seq", "vector_id", rejection_reason.alias("fault")
    )


def upsert_vectors(
    existing: DataFrame,
    updates: DataFrame,
    key_col: str = "vector_id",
    order_col: str = "seq",
) -> DataFrame:
    """Insert or replace whole entries by key, keeping the highest ``order_col`` and preferring updates on ties.

    Only entries whose keys appear in ``updates`` are ranked, so a small batch does not shuffle the collection.
    """
    matched = semi_join_ids(existing, updates, key_col).withColumn(
        "_is_update", lit(False)
    )
    versions = union_by_name([matched, updates.withColumn("_is_update", lit(True))])
    latest = dedup_keep_last(versions, [key_col], [order_col, "_is_update"]).drop(
        "_is_update"
    )
    return union_by_name([anti_join_ids(existing, updates, key_col), latest])


def find_changed_entries(entries: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return entries that are new or changed relative to ``baseline``, by comparing row hashes."""
    row_hash = fingerprint(struct(*entries.columns)).alias("_content")
    return (
        entries.select("*", row_hash)
        .join(baseline.select(row_hash), "_content", "left_anti")
        .drop("_content")
    )


def split_changes(
    changes: DataFrame, dim: int = DIMENSION
) -> tuple[DataFrame, DataFrame]:
    """Split a change log into valid upserts and deletes, and rejected rows (``seq``, ``vector_id``, ``fault``)."""
    upserts, rejected_upserts = split_upserts(get_logged_upserts(changes), dim)
    non_upserts = changes.filter(~col("op").eqNullSafe("upsert"))
    rejection_reason = when(~col("op").eqNullSafe("delete"), "unknown_op").when(
        isnull("vector_id"), "no_id"
    )
    deletes = non_upserts.filter(rejection_reason.isNull()).select(
        "vector_id", "seq", lit(True).alias("is_deletion")
    )
    valid_changes = union_by_name(
        [upserts.withColumn("is_deletion", lit(False)), deletes]
    )
    return valid_changes, rejected_upserts.union(
        non_upserts.filter(rejection_reason.isNotNull()).select(
            "seq", "vector_id", rejection_reason
        )
    )


def find_noop_deletes(existing: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Return the ``seq`` and id of no-op deletes: consecutive repeats for an id, or the first change to an unknown id."""
    operations = valid_changes.select("vector_id", "seq", "is_deletion")
    seqs_after_delete = (
        add_next_in_group(operations, "vector_id", "seq", "next")
        .filter("is_deletion")
        .selectExpr("next AS seq")
    )
    new_id_first_seqs = anti_join_ids(
        operations.groupBy("vector_id").agg(F.min("seq").alias("seq")),
        existing,
        "vector_id",
    )
    deletes = operations.filter("is_deletion").select("seq", "vector_id")
    return deletes.join(
        seqs_after_delete.union(new_id_first_seqs.select("seq")), "seq", "left_semi"
    )


def get_logged_upserts(requests: DataFrame) -> DataFrame:
    """Return the upserts in a request log."""
    return requests.filter(col("op") == "upsert")


def get_logged_queries(requests: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Return the valid queries in a request log as ``query_seq`` and ``query``."""
    valid_queries = requests.filter(
        (col("op") == "query") & is_valid_vector(col("embedding"), dim)
    )
    return valid_queries.select(
        col("seq").alias("query_seq"), col("embedding").alias("query")
    )


def build_collection_from_log(requests: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Build a collection from the latest valid upsert for each id in a request log."""
    valid_upserts, _ = split_upserts(get_logged_upserts(requests), dim)
    return dedup_keep_last(valid_upserts, ["vector_id"], ["seq"])
