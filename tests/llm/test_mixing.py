"""Test domain posteriors on held-out documents, and fitted sampling rates against targets and NumPy gradient descent."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod

from martwright.llm import mixing, queries
from martwright.llm.columns import bounded_sample, uniform, split_words
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, prose, create_df, words

MEMBERS_SCHEMA = "doc_id bigint, n_tokens bigint, posteriors array<double>"


def test_corpus_mixture_matches_target_weights(spark, large_dir):
    result_df = queries.mixing_rates(spark, large_dir)
    labelled_df = result_df.join(
        queries.read_corpus_table(spark, large_dir, "documents").select(
            "doc_id", "lang"
        ),
        "doc_id",
    )
    pdf = labelled_df.toPandas()
    posteriors = pdf[[f"p_{name}" for name in queries.TARGET_WEIGHTS]]
    assert (
        len(pdf) == 10_000
        and (pdf.rate >= 0).all()
        and "Python" not in get_physical_plan(result_df)
    )
    # 80% of the documents are held out from training.
    assert (posteriors.idxmax(axis=1) == "p_" + pdf.lang).mean() > 0.9
    for column, tolerance in (("rate", 2e-4), ("copies", 0.02)):
        token_shares = (pdf[column] * pdf.n_tokens) @ posteriors / pdf.n_tokens.sum()
        assert list(token_shares) == pytest.approx(
            list(queries.TARGET_WEIGHTS.values()), abs=tolerance
        )


def make_soft_memberships(spark, concentrations):
    rng = np.random.default_rng(0)
    n_tokens = rng.integers(1, 500, 200)
    posteriors = rng.dirichlet(concentrations, 200)
    return (
        n_tokens,
        posteriors,
        create_df(
            spark,
            MEMBERS_SCHEMA,
            list(zip(range(200), n_tokens.tolist(), posteriors.tolist())),
        ),
    )


def test_rates_reach_projected_gradient_descent_optimum_with_both_bounds_active(spark):
    n_tokens, posteriors, memberships_df = make_soft_memberships(spark, [0.6, 0.3, 0.3])
    mixture = mixing.fit_rates(
        memberships_df, "abc", {"a": 1, "b": 9, "c": 9}, max_rate=1.5
    )
    replayed_rates = np.ones(200)
    reference_rates = np.ones(200)
    targets = n_tokens.sum() * np.array([1, 9, 9]) / 19
    for step in mixture.steps:
        replayed_rates = np.clip(replayed_rates - posteriors @ step, 0, 1.5)
    for _ in range(20_000):
        reference_rates = np.clip(
            reference_rates
            - posteriors
            @ (
                ((reference_rates * n_tokens) @ posteriors - targets)
                / (n_tokens @ posteriors)
            ),
            0,
            1.5,
        )
    assert (
        replayed_rates.min() == 0
        and replayed_rates.max() == 1.5
        and not mixture.converged
    )
    assert [
        rate for _, rate in collect_rows(mixture.documents, "doc_id", "rate")
    ] == pytest.approx(replayed_rates, abs=1e-6)
    optimal_residuals = (reference_rates * n_tokens) @ posteriors - targets
    assert list(mixture.missed_tokens.values()) == pytest.approx(
        optimal_residuals, abs=0.005 * n_tokens.sum()
    )


def test_highly_overlapping_domains_converge_in_few_iterations(spark):
    n_tokens, posteriors, memberships_df = make_soft_memberships(spark, [6, 4, 4])
    mixture = mixing.fit_rates(memberships_df, "abc", dict.fromkeys("abc", 1))
    rates = np.array(collect_rows(mixture.documents, "doc_id", "rate"))[:, 1]
    assert mixture.converged and len(mixture.steps) <= 8
    assert (rates * n_tokens) @ posteriors / n_tokens.sum() == pytest.approx(
        [1 / 3] * 3, abs=1e-4
    )


def test_domain_without_weight_requires_explicit_policy(spark):
    memberships_df = create_df(
        spark,
        MEMBERS_SCHEMA,
        [(i, size, np.eye(3)[i].tolist()) for i, size in enumerate([70, 10, 20])],
    )
    with pytest.raises(ValueError, match="no weight"):
        mixing.fit_rates(memberships_df, "abc", {"a": 1, "b": 1})
    for policy, expected in (("keep", [40, 40, 20]), ("drop", [50, 50, 0])):
        mixture = mixing.fit_rates(memberships_df, "abc", {"a": 1, "b": 1}, policy)
        assert list(mixture.expected_tokens.values()) == pytest.approx(expected)


def test_heavily_duplicated_row_does_not_affect_sample_or_model(spark):
    rows = [(prose(i, 9), "common" if i > 2 else str(i)) for i in range(190)]
    distinct_df = create_df(spark, "text string, domain string", rows)
    skewed_df = distinct_df.union(spark.range(400_000).select(*map(lit, rows[9])))
    assert collect_rows(bounded_sample(skewed_df, 500)) == collect_rows(distinct_df)
    assert collect_rows(bounded_sample(skewed_df, 20)) == collect_rows(
        distinct_df.orderBy(uniform("text", "domain")).limit(20)
    )
    models = [
        mixing.train_domain_classifier(df, max_labelled=5)
        for df in (distinct_df, skewed_df)
    ]
    assert models[0] == models[1] and models[0].domains == ["0", "1", "2", "common"]


def test_posteriors_match_reference_naive_bayes(spark, documents):
    classifier = mixing.train_domain_classifier(
        documents, domain="lang", max_labelled=1_000
    )
    vocabulary_df = documents.select(
        explode(split_words("text")).alias("word")
    ).distinct()
    feature_by_word = dict(
        collect_rows(vocabulary_df.select("word", pmod(F.hash("word"), lit(2048))))
    )

    def count_features(text):
        return np.bincount(
            [feature_by_word[word] for word in words(text)], minlength=2048
        )

    labelled_rows = set(collect_rows(documents, "lang", "text"))
    counts = np.array(
        [
            sum(count_features(text) for lang, text in labelled_rows if lang == name)
            for name in classifier.domains
        ]
    )
    log_likelihoods = np.log((counts + 1) / (counts + 1).sum(axis=1, keepdims=True))
    for text, posteriors in collect_rows(
        mixing.with_domain_posteriors(documents, classifier), "text", "posteriors"
    ):
        joint = counts.sum(axis=1) * np.exp(
            log_likelihoods @ count_features(text) * 8 / max(len(words(text)), 8)
        )
        assert posteriors == pytest.approx(joint / joint.sum(), abs=1e-3)


def test_reports_unreachable_targets_and_redistributes_missing_domain_weights(spark):
    rows = [
        (0, 90, [1.0, 0.0, 0.0]),
        (1, 10, [0.0, 1.0, 0.0]),
        (2, None, None),
        (2, None, None),
    ]
    memberships_df = create_df(spark, MEMBERS_SCHEMA, rows).withColumn(
        "rate", lit("old")
    )
    mixture = mixing.fit_rates(
        memberships_df, "abc", {"a": 1, "b": 1, "c": 1, "unknown": 5}, max_rate=2
    )
    assert not mixture.converged and mixture.target_tokens == {"a": 50, "b": 50, "c": 0}
    assert [
        rate for _, rate in collect_rows(mixture.documents, "doc_id", "rate")
    ] == pytest.approx([5 / 9, 2, 1, 1])


def test_posteriors_split_for_mixed_text_and_sum_to_one_for_edge_cases(spark, odd_docs):
    def make_uppercase_prose(seed, size):
        return prose(seed, size).upper()

    rows = [(prose(i, 300), "a") for i in range(20)] + [
        (make_uppercase_prose(i, 300), "b") for i in range(20)
    ]
    labelled_df = create_df(
        spark, "text string, domain string", rows + [(None, "a"), ("unlabelled", None)]
    )
    classifier = mixing.train_domain_classifier(labelled_df)
    held_out_df = create_df(
        spark,
        "doc_id bigint, text string",
        [
            (-2, make_uppercase_prose(99, 200)),
            (-1, f"{prose(99, 99)} {make_uppercase_prose(99, 99)}"),
        ],
    )
    docs = held_out_df.union(odd_docs).withColumn("posteriors", lit(0))
    single_domain, mixed_domain, *edge_cases = collect_rows(
        mixing.with_domain_posteriors(docs, classifier),
        "doc_id",
        "n_tokens",
        "posteriors",
    )
    assert (
        single_domain[2][1] > 0.99
        and 0.15 < mixed_domain[2][0] < 0.85
        and edge_cases[0][2] == pytest.approx([0.5, 0.5])
    )
    assert [row[1] for row in edge_cases] == [
        len(words(text)) for text in EDGE_CASE_TEXTS
    ]
    assert all(sum(row[2]) == pytest.approx(1) for row in edge_cases)


def test_rows_are_repeated_by_sampling_rate(spark):
    rates_df = spark.range(4000).select(
        col("id").alias("doc_id"), (col("id") % 2 * 2.25).alias("rate")
    )
    repeated_df = mixing.repeat_rows(
        rates_df.withColumn("_copy", lit(1)), mixing.sample_copy_count()
    )
    counts = dict(repeated_df.groupBy("doc_id").count().collect())
    assert repeated_df.columns == ["doc_id", "rate", "_copy"] and set(counts) == set(
        range(1, 4000, 2)
    )
    assert set(counts.values()) == {2, 3} and sum(counts.values()) == pytest.approx(
        4500, rel=0.02
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, "text string, domain string", [])
    classifier = mixing.train_domain_classifier(empty_df)
    mixture = mixing.fit_rates(
        mixing.with_domain_posteriors(empty_df, classifier),
        classifier.domains,
        {"a": 1},
    )
    assert mixture.converged and mixture.documents.count() == 0
