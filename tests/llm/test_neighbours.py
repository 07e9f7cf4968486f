"""Test multi-probe LSH nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martwright.llm import queries
from martwright.llm.neighbours import PStableHashFamily, nearest_neighbours
from martwright.vectors.kernels import as_lists, normalise_rows
from tests.compare import collect_rows
from tests.llm.corpus import create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(hits, vectors, query_stride):
    """Return recall@5 after asserting that the hits are sorted and their scores are exact."""
    cosines = normalise_rows(vectors[::query_stride]) @ normalise_rows(vectors).T
    cosines[range(len(cosines)), range(0, len(vectors), query_stride)] = -2
    assert len(hits) == 5 * len(cosines) and hits == sorted(
        hits, key=lambda hit: (hit[0], -hit[3], hit[2])
    )
    assert [hit[3] for hit in hits] == pytest.approx(
        [cosines[hit[0] // query_stride, hit[2]] for hit in hits], abs=1e-12
    )
    top5_cutoffs = np.sort(cosines)[:, -5]
    return np.mean(
        [
            score >= top5_cutoffs[query_id // query_stride] - 1e-12
            for query_id, _, _, score in hits
        ]
    )


def test_recall_on_unstructured_embeddings(spark, large_dir):
    vectors = np.array(
        [
            row[1]
            for row in collect_rows(
                queries.read_corpus_table(spark, large_dir, "embeddings")
            )
        ]
    )
    assert (
        compute_recall(
            collect_rows(queries.embedding_neighbours(spark, large_dir)), vectors, 50
        )
        >= 0.93
    )


def test_recall_on_clusters_with_many_duplicates_in_small_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(20, 32))[rng.integers(20, size=1500)]
        + rng.normal(size=(1500, 32)) / 3
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    df = create_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    hits = collect_rows(
        nearest_neighbours(
            df.filter("vec_id % 20 = 0"), df, bucket_rows=40, block_rows=64
        )
    )
    assert compute_recall(hits, vectors, 20) >= 0.95
    assert [hit[2] for hit in hits if hit[0] in (0, 60)] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_probes_meet_target_recall_and_scan_less_for_closer_neighbours():
    rng = np.random.default_rng(0)
    family = PStableHashFamily.for_size(500, tables=6, width=3.0, seed=0)
    query_vectors, random_vectors = (
        normalise_rows(rng.normal(size=(n_rows, 64))) for n_rows in (200, 2000)
    )
    orthogonal = normalise_rows(
        random_vectors[:200]
        - (random_vectors[:200] * query_vectors).sum(axis=1, keepdims=True)
        * query_vectors
    )
    unrelated_buckets = np.array(
        family.home_buckets(as_lists(random_vectors)).to_pylist()
    )
    for cosine, max_scan_fraction in ((0.95, 0.08), (0.7, 0.4)):
        neighbour_buckets = family.home_buckets(
            as_lists(cosine * query_vectors + math.sqrt(1 - cosine**2) * orthogonal)
        ).to_pylist()
        probes = [family.probe_sequence(query, cosine, 0.95) for query in query_vectors]
        assert (
            np.mean(
                [
                    np.isin(buckets, visited).any()
                    for buckets, visited in zip(neighbour_buckets, probes)
                ]
            )
            > 0.9
        )
        assert (
            np.mean(
                [
                    np.isin(unrelated_buckets, visited).any(axis=1).mean()
                    for visited in probes[:20]
                ]
            )
            < max_scan_fraction
        )


def test_skips_invalid_vectors_and_finds_all_candidates_in_small_table(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 3e38]),
        (3, [0.0, 3e38]),
        (4, [0.0, -1.0]),
        (5, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    df = create_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 6), (None, [1.0, 0.0])],
    )
    df = df.withColumns(
        {name: lit(name) for name in ("score", "bucket", "vector", "query_id")}
    )
    hits_df = nearest_neighbours(df.filter("vec_id = 1 OR vec_id > 4"), df)
    assert collect_rows(hits_df) == [(1, 1, 3, 0.0), (1, 2, 4, 0.0), (1, 3, 2, -1.0)]
    assert hits_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
