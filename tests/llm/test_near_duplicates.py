"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import string
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martwright.llm import queries
from martwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    prune_bucket_members,
)
from martwright.llm.shingles import MinMaxHasher
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, create_df, words

DOCS_SCHEMA = "doc_id bigint, text string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups_by_brute_force(texts, threshold_pct):
    def build_shingles(text):
        tokens = words((text or "").translate(LOWER))
        return (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if (
            a
            and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            min_label, max_label = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    )


def edited(text, seed, n_edits):
    rng, tokens = Random(seed), words(text)
    for edit in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}-{edit}"
    return " ".join(tokens)


def test_corpus_groups_match_brute_force(spark, medium_dir, texts):
    assert collect_rows(
        queries.near_duplicate_documents(spark, medium_dir)
    ) == groups_by_brute_force(texts, 85)


@pytest.mark.parametrize("crowd_size", [1, 10, 10_000])
def test_handles_large_clusters_chains_boundaries_and_edge_cases_in_small_blocks(
    spark, crowd_size
):
    cluster = [edited(prose(1, 150), seed, seed % 6) for seed in range(120)]
    # Each of these is similar to a single outlier of the cluster and to no other document.
    outlier_variants = [
        edited(text, 1000 + i, 1) for i, text in enumerate(cluster) if i % 6 > 2
    ]
    chain = [
        " ".join(words(prose(2, 400))[start : start + 100])
        for start in range(0, 150, 5)
    ]
    numbers = [str(number) for number in range(300)]
    at_threshold = [numbers[:104], numbers[:89]]
    below_threshold = [numbers[150:254], numbers[150:238]]
    texts = [
        *cluster,
        *outlier_variants,
        *chain,
        *map(" ".join, at_threshold + below_threshold),
        *EDGE_CASE_TEXTS,
        "",
        "One",
        "É",
        "é",
    ]
    Random(0).shuffle(texts)
    texts_by_id = dict(enumerate(texts, -20))
    config = SimilarityConfig(0.85, block_shingles=4000, crowd_size=crowd_size)
    groups_df = near_duplicate_groups(
        create_df(spark, DOCS_SCHEMA, list(texts_by_id.items())), config
    )
    assert collect_rows(groups_df) == groups_by_brute_force(texts_by_id, 85)


def get_candidate_ids(spark, buckets):
    """Return the IDs that remain after pruning. Each bucket is a list of (id, shingles) pairs."""
    rows = [
        (bucket_id, doc_id, list(shingles), len(shingles))
        for bucket_id, bucket in enumerate(buckets)
        for doc_id, shingles in bucket
    ]
    df = create_df(
        spark,
        "bucket bigint, id bigint, shingles array<bigint>, n_shingles bigint",
        rows,
    )
    candidates_df = prune_bucket_members(
        df.select("bucket", "id"), df.drop("bucket"), SimilarityConfig(0.8)
    )
    return {row.id for row in candidates_df.collect()}


def test_pruning_keeps_only_near_duplicates_among_templated_pages(spark):
    # Every pair of pages has a Jaccard similarity of 88 / 112, just below the threshold.
    pages = [
        (page, [*range(88), *range(100 * page, 100 * page + 12)])
        for page in range(1, 3000)
    ]
    near_duplicate = (0, [*pages[6][1][:-1], -1])
    assert get_candidate_ids(spark, [pages]) == set()
    assert get_candidate_ids(spark, [[*pages, near_duplicate]]) == {0, 7}


def test_pruning_has_no_false_negatives_even_with_duplicate_ids(spark):
    rng, buckets = Random(0), []
    for start in range(0, 30_000, 100):
        shingle_sets = [
            set(rng.sample(range(start, start + 15), rng.randint(9, 14)))
            for _ in range(3)
        ]
        buckets.append(
            [(start + rng.randrange(4), shingles) for shingles in shingle_sets]
        )
    pairs = [pair for bucket in buckets for pair in combinations(bucket, 2)]
    similar_pairs = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    all_ids = {doc_id for bucket in buckets for doc_id, _ in bucket}
    assert (
        similar_pairs
        and set().union(*similar_pairs) <= get_candidate_ids(spark, buckets) < all_ids
    )


def test_keeps_one_row_per_group_with_null_ids_duplicate_ids_and_column_collisions(
    spark,
):
    text_a, text_b = prose(1, 200), prose(2, 200)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, edited(text_a, 0, 1)),
        (3, text_b),
        (None, text_b),
        (4, None),
        (5, None),
        (6, text_b),
    ]
    docs = create_df(spark, DOCS_SCHEMA, rows).withColumns(
        {name: lit(name) for name in ("kept", "first", "id")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = [(None, text_b), (1, text_a), (3, text_b), (4, None), (5, None)]
    assert deduplicated_df.columns == docs.columns and collect_rows(
        deduplicated_df
    ) == [(*row, "kept", "first", "id") for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, DOCS_SCHEMA, [])).count() == 0


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    elements = np.random.default_rng(1).integers(
        2**63, size=(300, 200), dtype=np.uint64
    )
    hasher = MinMaxHasher(shingle_words=5, bands=20, band_rows=6)
    matches = hasher.signatures(list(elements[:, :150])) == hasher.signatures(
        list(elements[:, 50:])
    )
    assert matches.shape == (300, 120)
    assert (
        abs(matches[:, :60].mean() - 0.5) < 0.015
        and abs(matches[:, 60:].mean() - 0.5) < 0.015
    )


def test_lsh_bands_meet_target_false_negative_rate():
    for threshold in (0.8, 0.85, 1.0):
        hasher = SimilarityConfig(threshold).hasher()
        assert (1 - threshold**hasher.band_rows) ** hasher.bands <= 1e-6
