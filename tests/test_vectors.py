"""Tests that compare vector search results with a brute-force baseline."""

import numpy as np
import pandas as pd
import pytest

from martwright import schemas
from martwright.jobs import vectors as jobs
from martwright.plans import search, search_sql
from martwright.sources.tables import read_table
from martwright.vectors.cells import fit_cells
from martwright.vectors.collection import (
    COLLECTION_SCHEMA,
    build_collection_from_log,
    get_logged_queries,
)
from martwright.vectors.index import (
    build_index,
    probe_index,
    find_related_entries,
    search_index,
)
from martwright.vectors.search import MatchConfig, vector_top_k
from tests.compare import assert_matches_sql, collect_rows, run_sql


def vectors_by_id(data_dir: str, sql: str, key: str, column: str) -> dict:
    return {
        row[key]: np.array(row[column]) for row in run_sql(data_dir, sql).to_pylist()
    }


def load_collection(data_dir: str) -> dict:
    return vectors_by_id(
        data_dir, search_sql.POST_COLLECTION_REBUILD, "vector_id", "embedding"
    )


def compute_top_k_precision(
    hits: list[tuple], queries: dict, entries: dict, skip_self: bool = False
) -> float:
    """Validate the ranks, IDs and scores of each query's hits and return the fraction in the exact top 5."""
    ids = np.array(list(entries))
    matrix = np.array(list(entries.values()))
    hits_by_query, in_top_k = {}, []
    for query_id, *hit in hits:
        hits_by_query.setdefault(query_id, []).append(hit)
    assert set(hits_by_query) == set(queries)
    for query_id, query_hits in hits_by_query.items():
        exact_scores = np.sort(
            (matrix @ queries[query_id])[
                (ids != query_id) if skip_self else slice(None)
            ]
        )[::-1][:5]
        ranks, hit_ids, scores = zip(*query_hits)
        assert list(ranks) == list(range(1, len(exact_scores) + 1))
        assert len(set(hit_ids)) == len(hit_ids) and not (
            skip_self and query_id in hit_ids
        )
        assert scores == pytest.approx(
            [entries[vector_id] @ queries[query_id] for vector_id in hit_ids], abs=1e-9
        )
        assert query_hits == sorted(query_hits, key=lambda hit: (-hit[2], hit[1]))
        in_top_k += [score >= exact_scores[-1] - 1e-9 for score in scores]
    return np.mean(in_top_k or [1])


def test_collection_upserts_by_id_and_rejects_invalid_records(frame, warehouse):
    jobs.create_collection(warehouse, "c", dim=2)
    jobs.apply_upserts(
        warehouse,
        "c",
        frame(COLLECTION_SCHEMA, ("a", 1, [1, 0], "old"), ("b", 5, [0, 1], None)),
    )
    invalid_rows = [
        ("a", 6, [1], None),
        ("a", 7, [1, None], None),
        (None, 8, [1, 1], None),
    ]
    upserts_df = frame(
        COLLECTION_SCHEMA,
        ("a", 2, [2, 0], None),
        ("b", 3, [9, 9], "stale"),
        *invalid_rows,
    )
    for expected_report in (
        jobs.ChangeReport(1, 1, {"c": 2, "c_refused": 3}),
        jobs.ChangeReport(0, 0, {"c_refused": 3}),
    ):
        assert jobs.apply_upserts(warehouse, "c", upserts_df) == expected_report
        assert collect_rows(warehouse.read("c")) == [
            ("a", 2, [2, 0], None),
            ("b", 5, [0, 1], None),
        ]
    rejections = collect_rows(warehouse.read("c_refused"), "seq", "fault")
    assert rejections == [(6, "wrong_dimension"), (7, "bad_value"), (8, "no_id")]
    jobs.build_vector_table(warehouse, "c", upserts_df, dim=1)
    assert collect_rows(warehouse.read("c")) == [("a", 6, [1], None)]


@pytest.mark.parametrize("block_rows", [4, 1_000])
def test_top_k_matches_sql_when_queries_exceed_broadcast_threshold(
    spark, awkward_dir, block_rows
):
    requests_df = read_table(spark, awkward_dir, "vector_requests")
    config = MatchConfig(broadcast_rows=2, block_rows=block_rows)
    hits_df = vector_top_k(
        build_collection_from_log(requests_df),
        get_logged_queries(requests_df),
        "query_seq",
        config,
    )
    expected_sql = f"SELECT * EXCLUDE (preview) FROM ({search_sql.VECTOR_TOP_K})"
    assert_matches_sql(
        hits_df.select("query_seq", "hit_rank", "vector_id", "score"),
        awkward_dir,
        expected_sql,
    )


@pytest.mark.parametrize(
    "tables", ["large_dir", "medium_dir", "awkward_dir", "empty_dir"]
)
class TestOnTheRequestLog:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    def test_approximate_search_meets_precision_threshold(self, spark, data_dir):
        queries = vectors_by_id(
            data_dir, search_sql.VALID_QUERIES, "query_seq", "query"
        )
        hits = collect_rows(search.vector_top_k_approx(spark, data_dir))
        assert compute_top_k_precision(hits, queries, load_collection(data_dir)) >= 0.85

    def test_related_posts_meet_precision_threshold(self, spark, data_dir):
        entries = load_collection(data_dir)
        hits = collect_rows(search.related_vectors_approx(spark, data_dir))
        assert compute_top_k_precision(hits, entries, entries, skip_self=True) >= 0.8

    def test_cells_are_non_empty_compact_and_converged(self, spark, data_dir):
        entries = load_collection(data_dir)
        assignments = search.vector_index_cells(spark, data_dir).toPandas()
        assert sorted(assignments.vector_id) == sorted(entries)
        if not entries:
            return
        points = np.array([entries[vector_id] for vector_id in assignments.vector_id])
        centroids = pd.DataFrame(points).groupby(assignments.cell).mean()
        distinct_count = len(np.unique(points, axis=0))
        assert list(centroids.index) == list(range(min(16, distinct_count)))
        assert len(np.unique(np.c_[points, assignments.cell], axis=0)) == distinct_count
        distances = np.array(
            [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values]
        )
        assert list(assignments.distance) == pytest.approx(
            distances[assignments.cell, assignments.index], abs=1e-9
        )
        inertia = (assignments.distance**2).sum()
        assert (distances.min(axis=0) ** 2).sum() >= 0.995 * inertia - 1e-9
        assert inertia <= 0.85 * ((points - points.mean(axis=0)) ** 2).sum()


def test_no_empty_cells_when_most_vectors_are_duplicates(spark, frame):
    duplicates_df = spark.range(60_000).selectExpr("array(0F, 0F) AS embedding")
    distinct_df = frame(
        "embedding array<float>", *[([n % 11, n // 11],) for n in range(110)]
    )
    models = [
        fit_cells(duplicates_df.union(distinct_df).repartition(num_partitions))
        for num_partitions in (2, 5)
    ]
    assert len(set(collect_rows(models[0].assign(distinct_df), "cell"))) == 16
    first, second = (
        collect_rows(model.assign(distinct_df), "embedding", "cell") for model in models
    )
    assert first == second


def test_deep_index_handles_duplicate_and_large_norm_vectors_without_broadcast(frame):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(300, 24)), 12, axis=0) + rng.normal(
        scale=0.3, size=(3_600, 24)
    )
    points[::60] *= 8
    points = (
        np.vstack([points, np.tile(points[1], (1_800, 1)), np.zeros((3, 24))])
        .astype(np.float32)
        .astype(float)
    )
    entries = {f"v{n}": point for n, point in enumerate(points)}
    config = MatchConfig(broadcast_rows=0, block_rows=1_000)
    collection_df = frame("vector_id string, embedding array<float>", *entries.items())
    index = build_index(collection_df, leaf_size=40, how=config)
    assert max(collect_rows(index.nodes, "depth")) >= (2,)
    assert index.entries.count() == 3_601
    assert max(collect_rows(index.entries.groupBy("group").count(), "count")) <= (40,)
    assert (
        compute_top_k_precision(
            collect_rows(find_related_entries(index, how=config)),
            entries,
            entries,
            skip_self=True,
        )
        >= 0.9
    )

    queries = dict(enumerate(points[:3_600:90]))
    exhaustive_hits_df = search_index(
        index, frame("id int, query array<float>", *queries.items()), "id", probes=999
    )
    assert (
        compute_top_k_precision(collect_rows(exhaustive_hits_df), queries, entries) == 1
    )


@pytest.mark.parametrize("spanned", [384, 12])
def test_index_maintains_recall_on_unclustered_data(frame, spanned):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(3_040, spanned))
        @ np.linalg.qr(rng.normal(size=(384, 384)))[0][:spanned]
    )
    points = (
        (points / np.linalg.norm(points, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )
    entries = {f"v{n}": point for n, point in enumerate(points[40:])}
    queries = dict(enumerate(points[:80]))
    index = build_index(
        frame("vector_id string, embedding array<float>", *entries.items())
    )
    hits_df = search_index(
        index, frame("id int, query array<float>", *queries.items()), "id"
    )
    assert compute_top_k_precision(collect_rows(hits_df), queries, entries) >= 0.95


def test_search_prunes_most_candidate_pairs_on_clustered_data(spark, large_dir):
    requests_df = read_table(spark, large_dir, "vector_requests")
    index = build_index(build_collection_from_log(requests_df))
    queries_df = get_logged_queries(requests_df)
    scored_pair_count = (
        probe_index(index, queries_df, "query_seq")[1]
        .join(index.entries, "group")
        .count()
    )
    assert scored_pair_count / (queries_df.count() * index.entries.count()) < 0.3


def test_collinear_vectors_are_split_to_fit_leaf_size(frame):
    collinear_df = frame(
        "vector_id string, embedding array<float>",
        *[(str(n), [1 + n / 999, 0]) for n in range(99)],
    )
    leaf_sizes = collect_rows(
        build_index(collinear_df, leaf_size=9).entries.groupBy("group").count(), "count"
    )
    assert max(leaf_sizes) <= (9,) and sum(size for (size,) in leaf_sizes) == 99


def test_changes_apply_atomically_to_collection_and_index(frame, warehouse, stopping):
    initial_df = frame(
        COLLECTION_SCHEMA,
        ("a", 1, [1, 0], None),
        ("twin", 2, [1, 0], None),
        ("b", 99, [0, 1], None),
    )
    jobs.build_vector_table(warehouse, "c", initial_df, dim=2)
    jobs.publish_index(warehouse, "c", warehouse.read("c"))
    change_log = [
        ("delete", "a", None),
        ("delete", "a", None),
        ("delete", "x", None),
        ("upsert", "b", [-8, 0]),
    ]
    change_log += [("upsert", "twin", [1]), ("delete", None, None)]
    changes_df = frame(
        schemas.VECTOR_REQUESTS,
        *[(seq, *change, None) for seq, change in enumerate(change_log)],
    )
    with stopping("c-changes"):
        jobs.apply_changes(warehouse, "c", changes_df)
    jobs.apply_changes(warehouse, "c", changes_df)
    assert collect_rows(warehouse.read("c_idle_deletions")) == [(1, "a"), (2, "x")]
    assert collect_rows(warehouse.read("c_refused"), "seq", "fault") == [
        (4, "wrong_dimension"),
        (5, "no_id"),
    ]
    jobs.apply_changes(warehouse, "c", changes_df)
    hits_df = search_index(
        jobs.load_index(warehouse, "c"),
        frame("id int, query array<float>", (0, [1, 1])),
        "id",
    )
    assert collect_rows(hits_df) == [(0, 1, "twin", 1), (0, 2, "b", -8)]
