"""Tests for product-quantised vector search: score estimates, recall against brute force, and bytes read."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright import schemas
from martwright.jobs import vectors as jobs
from martwright.sinks.sharded import ShardedTable
from martwright.sinks.tables import compact_table
from martwright.vectors.coded import encode_leaves, search_codes, shortlist_candidates
from martwright.vectors.index import find_related_entries, search_index
from martwright.vectors.kernels import as_lists, normalise_rows
from martwright.vectors.quantiser import Quantiser, rotate_vectors, standard_quantiser
from martwright.vectors.search import MatchConfig
from martwright.vectors.stored import get_index
from tests.compare import collect_rows
from tests.costs import READ_METRICS_CONF, measured
from tests.test_vectors import compute_top_k_precision

QUERIES_SCHEMA = "id int, query array<float>"


def round_to_float32(points: np.ndarray) -> np.ndarray:
    return points.astype(np.float32).astype(float)


def store_collection(warehouse, points: np.ndarray) -> dict[str, np.ndarray]:
    """Write the points to collection ``c`` with a quantised index and return them keyed by vector ID."""
    ids = [f"v{n}" for n in range(len(points))]
    vectors_df = warehouse.spark.createDataFrame(
        pa.table({"vector_id": ids, "embedding": as_lists(points)})
    )
    upserts_df = vectors_df.selectExpr(
        "vector_id", "0L AS seq", "embedding", "string(NULL) AS metadata"
    )
    jobs.build_vector_table(
        warehouse, "c", upserts_df, dim=points.shape[1], index="codes"
    )
    return dict(zip(ids, points))


@pytest.mark.parametrize("dim", [1, 6, 384])
def test_rotation_preserves_dot_products(dim):
    points = np.random.default_rng(0).normal(size=(9, dim))
    assert rotate_vectors(points) @ rotate_vectors(points).T == pytest.approx(
        points @ points.T
    )


@pytest.mark.parametrize(
    "shape", ["round", "sparse", "lopsided", "flat", "huge", "tiny"]
)
def test_estimates_are_unbiased_with_calibrated_errors_across_distributions(shape):
    rng = np.random.default_rng(0)
    normal = rng.normal(size=(300, 384))
    points = {
        "round": normal + 1,
        "sparse": normal * (rng.random(normal.shape) < 0.03),
        "lopsided": normal * 0.97 ** np.arange(384),
        "flat": normal[:, :12] @ rng.normal(size=(12, 384)),
        "huge": normal * 1e37,
        "tiny": normal * 1e-40,
    }[shape]
    vectors = points[100:]
    queries = points[:100]
    quantiser = Quantiser.from_json(standard_quantiser().to_json())
    leaf = quantiser.encode(vectors)
    estimates, std_errors = quantiser.estimate(queries, leaf)
    z_scores = (estimates - queries @ vectors.T) / std_errors
    assert abs(z_scores.mean()) < 0.15 and z_scores.std() == pytest.approx(1, abs=0.15)
    assert len(leaf["codes"]) == vectors.size / 4
    assert leaf["scale"] * leaf["errors"].mean() < 0.37 * np.sqrt(
        vectors.var(axis=0).mean()
    )


def test_row_lookup_reads_only_matching_pages_after_compaction(
    spark, warehouse, configure
):
    configure(READ_METRICS_CONF)
    payload_expr = "transform(sequence(1, 200), n -> xxhash64(id, n)) AS wide"
    source_df = spark.range(20_000).selectExpr(
        "id % 500 AS shelf", "string(id) AS name", payload_expr
    )
    table = ShardedTable(warehouse, "t", "shelf", sorted_by="name", page_rows=8)
    with warehouse.load() as load:
        table.replace(load, source_df.filter("name != '0'"), 20_000)
    with warehouse.load() as load:
        load.append("t", source_df.filter("name = '0'"))
    compact_table(warehouse, "t")
    bytes_read = {}
    for stride in (151, 2):
        lookup_df = source_df.filter(col("name").cast("int") % stride == 0)
        assert len(table.layout().of(lookup_df)) > 0.75 * table.layout().count
        with measured(spark) as metrics:
            matched_df = table.picker()(lookup_df).join(lookup_df, "name", "left_semi")
            actual = collect_rows(matched_df.select("name", F.hash("wide")))
        assert actual == collect_rows(lookup_df.select("name", F.hash("wide")))
        bytes_read[stride] = metrics.bytes_read
    assert bytes_read[151] < bytes_read[2] / 5
    assert table.picker()(source_df.limit(0)).isEmpty()


def test_quantised_search_reads_fewer_bytes_and_maintains_recall(
    spark, frame, warehouse, configure
):
    points = round_to_float32(
        normalise_rows(np.random.default_rng(0).normal(size=(12_004, 384)))
    )
    entries = store_collection(warehouse, points[4:])
    queries = dict(enumerate(points[:4]))
    configure(READ_METRICS_CONF)
    bytes_read = {}
    for search in (search_index, search_codes):
        with measured(spark) as metrics:
            hits = collect_rows(
                search(
                    get_index(warehouse, "c").read(),
                    frame(QUERIES_SCHEMA, *queries.items()),
                    "id",
                )
            )
        assert (
            compute_top_k_precision(hits, queries, entries) >= 0.95
            and metrics.rows_shuffled < len(entries) / 2
        )
        bytes_read[search] = metrics.bytes_read
    assert bytes_read[search_codes] < bytes_read[search_index] / 3
    batch_queries = dict(enumerate(points[:60]))
    hits = collect_rows(
        get_index(warehouse, "c").search(
            frame(QUERIES_SCHEMA, *batch_queries.items()), "id", 5
        )
    )
    assert compute_top_k_precision(hits, batch_queries, entries) >= 0.97


def test_quantised_search_handles_duplicate_large_norm_and_zero_vectors_without_broadcast(
    frame, warehouse
):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(50, 30)), 12, axis=0) + rng.normal(
        scale=0.3, size=(600, 30)
    )
    points[::60] *= 8
    points = round_to_float32(
        np.vstack([points, np.tile(points[1], (300, 1)), np.zeros((3, 30))])
    )
    entries = store_collection(warehouse, points)
    queries = dict(enumerate(points[1::30]))
    index = get_index(warehouse, "c").read()
    queries_df = frame(QUERIES_SCHEMA, *queries.items())
    hits = collect_rows(
        search_codes(
            index, queries_df, "id", how=MatchConfig(broadcast_rows=0, block_rows=8)
        )
    )
    assert compute_top_k_precision(hits, queries, entries) >= 0.95
    assert hits == collect_rows(search_codes(index, queries_df, "id"))
    candidate_counts = dict(
        collect_rows(
            shortlist_candidates(index, queries_df, "id").groupBy("id").count()
        )
    )
    assert (
        not queries[30].any()
        and candidate_counts[30] == 5
        and max(candidate_counts.values()) < 30
    )
    assert (
        compute_top_k_precision(
            collect_rows(find_related_entries(index)), entries, entries, skip_self=True
        )
        >= 0.95
    )


def test_codes_update_atomically_and_only_for_changed_leaves(
    frame, warehouse, stopping
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(21, 16))
    points = round_to_float32(
        normalise_rows(
            np.repeat(centroids[1:], 50, axis=0)
            + rng.normal(scale=0.2, size=(1_000, 16))
        )
    )
    new_cluster = round_to_float32(
        normalise_rows(centroids[0] + rng.normal(scale=0.05, size=(400, 16)))
    )
    entries = store_collection(warehouse, points)
    upserts = {
        f"new{n}": point for n, point in enumerate([*new_cluster, points[0] * 64])
    }
    change_log = [("delete", f"v{n}", None) for n in range(50)] + [
        ("upsert", *entry) for entry in upserts.items()
    ]
    changes_df = frame(
        schemas.VECTOR_REQUESTS,
        *[(seq, *change, None) for seq, change in enumerate(change_log)],
    )
    codes_before = collect_rows(warehouse.read("c_index_codes"))
    with stopping("c-changes"):
        jobs.apply_changes(warehouse, "c", changes_df)
    assert collect_rows(warehouse.read("c_index_codes")) == codes_before
    jobs.apply_changes(warehouse, "c", changes_df)
    index = get_index(warehouse, "c").read()
    codes_after = collect_rows(index.codes)
    assert codes_after == collect_rows(encode_leaves(index.entries, index.quantiser))
    assert sum(leaf in codes_after for leaf in codes_before) > 0.7 * len(codes_before)
    queries = dict(enumerate(round_to_float32(centroids)))
    expected_entries = dict(list(entries.items())[50:]) | upserts
    hits = collect_rows(
        search_codes(index, frame(QUERIES_SCHEMA, *queries.items()), "id")
    )
    assert compute_top_k_precision(hits, queries, expected_entries) >= 0.95


@pytest.mark.parametrize("search", [search_index, search_codes])
def test_search_scans_query_log_once(spark, warehouse, tmp_path, search):
    store_collection(warehouse, np.eye(8))
    spark.range(100_000).selectExpr(
        "id", "array_repeat(float(id), 8) AS query"
    ).write.parquet(str(tmp_path / "log"))
    queries_df = spark.read.parquet(str(tmp_path / "log")).filter("id % 50000 = 1")
    with measured(spark) as metrics:
        assert search(get_index(warehouse, "c").read(), queries_df, "id").count() == 10
    assert sum(metrics.reads) < 110_000


def test_empty_quantised_index_supports_search_and_upserts(frame, warehouse):
    jobs.create_collection(warehouse, "c", dim=2)
    jobs.publish_index(warehouse, "c", warehouse.read("c"), "codes")
    index = get_index(warehouse, "c")
    queries_df = frame(QUERIES_SCHEMA, (0, [1, 0]))
    assert collect_rows(index.search(queries_df, "id", 5)) == []
    change_log = [
        (1, "upsert", "b", [1, 2], None),
        (2, "upsert", "a", [1, -2], None),
        (3, "upsert", "c", [3, 0], None),
    ]
    jobs.apply_changes(warehouse, "c", frame(schemas.VECTOR_REQUESTS, *change_log))
    assert collect_rows(index.search(queries_df, "id", 2)) == [
        (0, 1, "c", 3),
        (0, 2, "a", 1),
    ]
