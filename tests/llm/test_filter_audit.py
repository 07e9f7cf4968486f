"""Test posting lists against Python sets, and the filter audit against a brute-force run of every filter order."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from martwright.llm import queries, queries_sql
from martwright.llm.filter_audit import (
    audit_filters,
    build_posting_lists,
    flag_exact_duplicates,
)
from martwright.llm.posting_lists import (
    galloping_search,
    iter_subset_unions,
    intersection,
)
from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, create_df

id_sets = st.sets(st.integers(-20, 300), max_size=200)


def to_sorted_array(ids):
    return np.array(sorted(ids), np.int64)


@settings(deadline=None)
@given(id_sets, id_sets)
def test_galloping_search_matches_binary_search(ids, targets):
    assert (
        galloping_search(to_sorted_array(ids), to_sorted_array(targets))[0].tolist()
        == np.searchsorted(to_sorted_array(ids), to_sorted_array(targets)).tolist()
    )
    assert intersection(
        to_sorted_array(ids), to_sorted_array(targets)
    ).tolist() == sorted(ids & targets)


@settings(deadline=None)
@given(st.lists(id_sets, max_size=4))
def test_subset_unions_visit_each_subset_once(posting_lists):
    unions = {0: set()}
    for parent_mask, mask, added_ids in iter_subset_unions(
        [to_sorted_array(ids) for ids in posting_lists]
    ):
        assert mask not in unions
        unions[mask] = set().union(
            *(ids for i, ids in enumerate(posting_lists) if mask >> i & 1)
        )
        assert added_ids.tolist() == sorted(unions[mask] - unions[parent_mask])
    assert len(unions) == 2 ** len(posting_lists)


def audit_by_brute_force(rows, filter_names):
    failures_by_source, marked, results = {}, set(), []
    for doc_id, source, failures, is_marked in rows:
        if doc_id is not None:
            failures_by_source.setdefault(source or "", {}).setdefault(
                doc_id, set()
            ).update(failures or "")
            marked |= {(source or "", doc_id)} if is_marked else set()
    for source, docs in failures_by_source.items():
        steps, total_removed = [], Counter()
        for order in permutations(filter_names):
            remaining = set(docs)
            for step, name in enumerate(order, 1):
                failing = {doc_id for doc_id in docs if name in docs[doc_id]}
                removed, remaining = failing & remaining, remaining - failing
                n_exclusive = sum(failed == {name} for failed in docs.values())
                n_marked_removed = sum((source, doc_id) in marked for doc_id in removed)
                sizes = map(len, (remaining, removed, failing - removed))
                steps.append(
                    (
                        name,
                        (
                            source,
                            "".join(order),
                            step,
                            *sizes,
                            n_exclusive,
                            n_marked_removed,
                        ),
                    )
                )
                total_removed[name] += len(removed)
        results += [(*counts, total_removed[name]) for name, counts in steps]
    return sorted(results)


def test_audit_handles_nulls_duplicate_ids_sparse_ids_and_column_collisions(spark):
    rng = Random(0)
    sources = ["hot", "hot", "", None, "other"]
    ids = [
        *range(-100, 400),
        *range(50),
        None,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(60) for _ in range(50)),
    ]
    rows = [
        (
            doc_id,
            rng.choice(sources),
            "".join(name for name in "xyz" if rng.random() < 0.3),
            rng.random() < 0.3,
        )
        for doc_id in ids
    ]
    rows += [(1000, "clean", None, None), (None, "no ids", "x", True)]
    docs = create_df(
        spark, "doc_id bigint, source string, failed string, kept boolean", rows
    ).repartition(3)
    docs = docs.withColumns(
        {
            name: lit(name)
            for name in ("part", "offset", "id_range", "list_0", "sizes", "step")
        }
    )
    failure_conditions = {name: col("failed").contains(name) for name in "xyz"}
    audit_df = audit_filters(
        docs, failure_conditions, {"marked": col("kept")}, range_bits=5
    )
    assert collect_rows(audit_df) == audit_by_brute_force(rows, "xyz")
    assert audit_filters(docs.limit(0), failure_conditions).isEmpty()
    single_filter_df = audit_filters(
        docs.filter("source = 'clean'"), {"any": lit(True)}
    )
    assert collect_rows(single_filter_df) == [("clean", "any", 1, 0, 1, 0, 1, 1)]


def test_posting_lists_are_sorted_and_bounded_for_skewed_source(spark):
    docs = spark.range(1000).selectExpr("999 - id AS doc_id", "'hot' AS source")
    posting_lists = collect_rows(
        build_posting_lists(docs, [col("doc_id") % 2 == 0], range_bits=6),
        "id_range",
        "failing",
    )
    assert posting_lists == [
        (i, [list(range(0, min(64, 1000 - 64 * i), 2))]) for i in range(16)
    ]


def test_flags_duplicate_when_smaller_id_has_same_text(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (2, "A"), (4, None), (5, ""), (None, "a")]
    docs = create_df(spark, "doc_id bigint, text string", rows).withColumns(
        {"copy": lit(0), "_digest": lit(1)}
    )
    actual = collect_rows(flag_exact_duplicates(docs), "doc_id", "copy", "_digest")
    assert actual == [
        (doc_id, doc_id in (3, 5), 1) for doc_id in (None, 1, 1, 2, 3, 4, 5)
    ]


def test_query_matches_sql_on_edge_cases_and_threshold_boundaries(spark, tmp_path):
    distinct_words = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 49),
        prose(1, 50),
        "É😀" * 9 + "aA",
        "É😀" * 9 + "A",
        "<>",
    ]
    texts += [
        " ".join(distinct_words[:size] + ["w0"] * (100 - size)) for size in (64, 65)
    ]
    tables = {
        "documents": [
            (i, text, None, str(i) if i else None, None) for i, text in enumerate(texts)
        ],
        "labels": [(0, 1, 1), (1, None, 2), (2, 0, None), (999, 1, 1)],
    }
    for name, rows in tables.items():
        create_df(spark, queries.TABLES[name], rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result_df = queries.filter_interactions(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), queries_sql.FILTER_INTERACTIONS)


def test_query_matches_sql_under_executor_loss(spark, medium_dir, lose_executors):
    lose_executors()
    assert_matches_sql(
        queries.filter_interactions(spark, medium_dir),
        medium_dir,
        queries_sql.FILTER_INTERACTIONS,
    )
