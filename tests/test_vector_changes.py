"""Tests that stored collections and their indexes update incrementally and that searches reflect the changes."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martwright import schemas
from martwright.jobs import articles
from martwright.jobs import vectors as jobs
from martwright.models.articles import prepare_articles
from martwright.plans import search, search_sql
from martwright.sinks.tables import compact_table, register_in_catalog
from martwright.sources.tables import read_table
from martwright.vectors.collection import COLLECTION_SCHEMA
from martwright.vectors.index import LEAF_SIZE, search_index, with_index_state
from martwright.vectors.inverted import build_postings, search_postings
from martwright.vectors.search import vector_top_k
from martwright.vectors.stored import get_index
from tests.compare import collect_rows, run_sql
from tests.costs import measured
from tests.test_vectors import compute_top_k_precision


def make_change_records(spark, start: int, end: int, seq: int):
    exprs = [
        "string(id) AS vector_id",
        f"{seq}L AS seq",
        f"array(float(id), {seq}F) AS embedding",
    ]
    return spark.range(start, end).selectExpr(*exprs, "string(NULL) AS metadata")


def test_small_change_atomically_writes_only_affected_shards(
    spark, warehouse, stopping
):
    jobs.build_vector_table(
        warehouse, "c", make_change_records(spark, 0, 60_000, 1), dim=2
    )
    original_df = warehouse.read("c")
    assert (
        jobs.apply_upserts(
            warehouse, "c", make_change_records(spark, 60_000, 60_010, 2)
        ).written["c"]
        == 10
    )
    report = jobs.apply_upserts(
        warehouse, "c", make_change_records(spark, 59_995, 60_005, 3)
    )
    assert (report.upserted, report.removed) == (10, 10) and report.written["c"] < 6_000
    deletions = make_change_records(spark, 0, 10, 4).withColumn("op", lit("delete"))
    with stopping("c-changes"):
        jobs.apply_changes(warehouse, "c", deletions)
    assert warehouse.read("c").count() == 60_010
    assert jobs.apply_changes(warehouse, "c", deletions).written["c"] < 6_000
    expected = [(1, 59_985), (2, 5), (3, 10)]
    assert (
        collect_rows(warehouse.read("c").groupBy("seq").count()) == expected
        and original_df.count() == 60_000
    )
    live_paths = warehouse.locations("c")
    stale_paths = warehouse.superseded("c")
    assert 10 < len(stale_paths) < 40 and not any(
        f"{path}/".startswith(f"{live_path}/")
        for path in stale_paths
        for live_path in live_paths
    )
    compact_table(warehouse, "c")
    assert (
        collect_rows(warehouse.read("c").groupBy("seq").count()) == expected
        and warehouse.layout("c").count == 128
    )


def test_collection_is_resharded_as_it_grows(spark, warehouse):
    jobs.create_collection(warehouse, "grown", dim=2)
    shard_counts = []
    for seq, size in enumerate((20, 100, 900)):
        jobs.apply_upserts(
            warehouse, "grown", make_change_records(spark, size // 10, size, seq)
        )
        shard_counts.append(warehouse.layout("grown").count)
    register_in_catalog(warehouse, "vectors")
    assert shard_counts == [2, 2, 16] and spark.table("vectors.grown").count() == 898


def assert_node_stats_match_members(index) -> None:
    nodes = {row.node: row for row in index.nodes.collect()}
    members = defaultdict(list)
    for node, embedding in index.entries.select("group", "embedding").collect():
        while node is not None:
            members[node].append(embedding)
            node = nodes[node].group
    assert members.keys() == nodes.keys()
    for node, embeddings in members.items():
        radius = np.sqrt(
            np.var(embeddings, axis=0, ddof=min(len(embeddings) - 1, 1)).sum()
        )
        actual_stats = [nodes[node].size, nodes[node].radius, *nodes[node].mean]
        assert actual_stats == pytest.approx(
            [len(embeddings), radius, *np.mean(embeddings, axis=0)], abs=1e-5
        )


def test_tree_updates_incrementally_and_splits_full_leaves(spark, frame, warehouse):
    rng = np.random.default_rng(0)

    def sample_clusters(
        centroids: np.ndarray, cluster_size: int, prefix: str
    ) -> dict[str, np.ndarray]:
        points = np.repeat(centroids, cluster_size, axis=0) + rng.normal(
            scale=0.2, size=(len(centroids) * cluster_size, 16)
        )
        points = (
            (points / np.linalg.norm(points, axis=1, keepdims=True))
            .astype(np.float32)
            .astype(float)
        )
        return {f"{prefix}{n}": point for n, point in enumerate(points)}

    def apply_batch(upserts: dict, deletions: list) -> jobs.ChangeReport:
        operations = [("upsert", *entry) for entry in upserts.items()] + [
            ("delete", vector_id, None) for vector_id in deletions
        ]
        entries.update(upserts)
        for vector_id in deletions:
            del entries[vector_id]
        changes = frame(
            schemas.VECTOR_REQUESTS,
            *[(seq, *op, None) for seq, op in enumerate(operations)],
        )
        return jobs.apply_changes(warehouse, "c", changes)

    centroids = rng.normal(size=(61, 16))
    entries = sample_clusters(centroids[1:], 150, "v")
    initial_df = frame(
        COLLECTION_SCHEMA,
        *[(vector_id, 0, point, None) for vector_id, point in entries.items()],
    )
    jobs.build_vector_table(warehouse, "c", initial_df, dim=16, index="tree")
    report = apply_batch(
        sample_clusters(centroids[:5], 1, "new") | {"v7": entries["v4000"]},
        ["v1", "v1000", "v2000", "v3000"],
    )
    assert max(report.written.values()) < len(entries) / 5

    dense_cluster = sample_clusters(centroids[:1], 1_500, "crowd")
    apply_batch(dense_cluster, [f"v{n}" for n in range(150, 300)])
    index = jobs.load_index(warehouse, "c")
    assert max(collect_rows(index.entries.groupBy("group").count(), "count")) <= (
        LEAF_SIZE,
    )
    assert index.entries.count() == len(entries) - 1
    assert index.nodes.count() == index.nodes.dropDuplicates(["node"]).count()
    assert_node_stats_match_members(index)
    assert collect_rows(
        with_index_state(warehouse.read("c"), index).groupBy("indexed").count()
    ) == [(True, len(entries))]
    queries = dict(enumerate(sample_clusters(centroids[:20], 2, "q").values()))
    hits = search_index(
        index, frame("id int, query array<float>", *queries.items()), "id"
    )
    assert compute_top_k_precision(collect_rows(hits), queries, entries) >= 0.95
    leaf_df = frame("group bigint", collect_rows(index.entries, "group")[0])
    candidates = index.offered_to(leaf_df, "entries")
    assert collect_rows(candidates.join(leaf_df, "group")) == collect_rows(
        index.entries.join(leaf_df, "group")
    )
    with measured(spark) as metrics:
        candidates.toArrow()
    assert sum(metrics.reads) < len(entries) / 10


def test_tree_update_bounds_reads_and_handles_edge_cases(spark, frame, warehouse):
    # The vectors and the invalid changes are synthetic.
    points = np.random.default_rng(0).normal(size=(4_000, 8))
    initial_df = frame(
        COLLECTION_SCHEMA, *[(str(n), 0, point, None) for n, point in enumerate(points)]
    )
    jobs.build_vector_table(warehouse, "c", initial_df, dim=8, index="tree")
    edge_cases = [
        ("delete", None, None),
        ("upsert", None, points[1]),
        ("upsert", "1", points[1, :2]),
        ("erase", "1", None),
        ("delete", "0", None),
        ("delete", "unknown", None),
        ("upsert", "", points[10]),
        ("upsert", "20", points[21]),
        ("upsert", "20", -points[20]),
    ]
    operations = [("delete", str(n), None) for n in range(0, 4_000, 10)] + edge_cases
    changes = frame(
        schemas.VECTOR_REQUESTS,
        *[(seq, *op, None) for seq, op in enumerate(operations)],
    )
    with measured(spark) as metrics:
        report = jobs.apply_changes(warehouse, "c", changes)
    assert (report.upserted, report.removed) == (2, 400)
    expected_errors = [("no_id",), ("no_id",), ("unknown_op",), ("wrong_dimension",)]
    assert collect_rows(warehouse.read("c_refused"), "fault") == expected_errors
    assert collect_rows(warehouse.read("c_idle_deletions")) == [
        (404, "0"),
        (405, "unknown"),
    ]
    index = jobs.load_index(warehouse, "c")
    assert collect_rows(
        with_index_state(warehouse.read("c"), index).groupBy("indexed").count()
    ) == [(True, 3_602)]
    assert index.entries.count() == 3_602
    assert_node_stats_match_members(index)
    assert sum(metrics.reads) < 23 * len(points)


def test_tree_is_removed_when_all_its_vectors_are_deleted(spark, warehouse):
    jobs.build_vector_table(
        warehouse, "c", make_change_records(spark, 720, 1_100, 1), dim=2, index="tree"
    )
    assert jobs.load_index(warehouse, "c").shape[0] > 0
    jobs.apply_changes(
        warehouse,
        "c",
        make_change_records(spark, 722, 1_100, 2).withColumn("op", lit("delete")),
    )
    index = jobs.load_index(warehouse, "c")
    assert collect_rows(index.nodes, "depth", "size") == [(0, 2)]
    assert_node_stats_match_members(index)


def test_index_stays_in_sync_when_collection_is_truncated_and_reloaded(
    spark, frame, warehouse
):
    jobs.build_vector_table(
        warehouse, "c", make_change_records(spark, 0, 9, 1), dim=2, index="tree"
    )
    jobs.create_collection(warehouse, "c", dim=2)
    jobs.apply_upserts(warehouse, "c", make_change_records(spark, 1, 3, 2))
    hits = get_index(warehouse, "c").search(
        frame("id int, query array<float>", (0, [1, 0])), "id", 5
    )
    assert collect_rows(hits) == [(0, 1, "2", 2), (0, 2, "1", 1)]


@pytest.mark.parametrize("block_postings", [25, 10_000])
def test_inverted_index_matches_brute_force_search(frame, block_postings):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-3, 3, (150, 40)) * (rng.random((150, 40)) < 0.04)).astype(
        float
    )
    entries = frame(
        "vector_id string, embedding array<float>", *zip(map(str, range(110)), vectors)
    )
    queries = frame("id int, query array<float>", *enumerate(vectors[100:]))
    hits = search_postings(
        build_postings(entries), queries, "id", block_postings=block_postings
    )
    assert collect_rows(hits) == collect_rows(
        vector_top_k(entries, queries, "id"), *hits.columns
    )


def test_article_upsert_is_incremental_and_idempotent(
    spark, medium_dir, warehouse, stopping
):
    prepared_df = prepare_articles(read_table(spark, medium_dir, "articles"))
    existing_df, new_df = articles.split_by_publication(prepared_df, date(2025, 5, 2))
    initial_counts = articles.build_article_index(existing_df, warehouse, hashed=True)
    batch_size = new_df.count()
    with stopping(articles.COLLECTION):
        articles.upsert_articles(new_df, warehouse)
    first_report, second_report = (
        articles.upsert_articles(new_df, warehouse) for _ in range(2)
    )
    assert (
        first_report.upserted
        == first_report.written[articles.COLLECTION]
        == batch_size
        > 0
    )
    assert (
        sum(first_report.written.values()) / sum(initial_counts.values())
        < 2 * batch_size / existing_df.count()
    )
    assert (second_report.upserted, sum(second_report.written.values())) == (0, 0)
    collection = warehouse.read(articles.COLLECTION)
    assert collect_rows(collection, "vector_id") == collect_rows(prepared_df, "id")
    assert collect_rows(
        warehouse.read(f"{articles.COLLECTION}_index_postings")
    ) == collect_rows(build_postings(collection))


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir", "empty_dir"])
def test_indexed_article_search_returns_exact_top_k(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    hits = search.article_upsert_and_search(spark, data_dir).toArrow().to_pandas()
    expected = run_sql(data_dir, search_sql.WEEKLY_SEARCH_SCORES).to_pandas()
    joined_by_id = hits.merge(expected, on=["query_text", "id", "preview"])
    joined_by_rank = hits.merge(expected, on=["query_text", "hit_rank"])
    assert (
        len(joined_by_id)
        == len(joined_by_rank)
        == len(hits.drop_duplicates(["query_text", "id"]))
        == (expected.hit_rank <= 5).sum()
    )
    for joined in (joined_by_id, joined_by_rank):
        assert list(joined.score_x) == pytest.approx(list(joined.score_y), abs=1e-6)
