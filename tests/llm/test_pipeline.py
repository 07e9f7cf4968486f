"""End-to-end tests for the corpus pipeline."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from martwright.llm.queries import TABLES, TARGET_WEIGHTS
from martwright.session import written_out
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, create_df, words


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, documents):
    edge_case_df = create_df(
        spark,
        TABLES["documents"],
        [
            (10_000 + i, text, None, None, None)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    docs = (
        documents.union(edge_case_df)
        .union(edge_case_df)
        .withColumns({"kept": lit(0), "rate": lit("old")})
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or docs.dtypes == documents.dtypes
        docs = written_out(stage(spark, docs, medium_dir))
        results.append(docs.collect())
    filtered, deduplicated, pseudonymised, mixed, encoded = results

    assert 750 < len(filtered) < 900 and all(
        len(words(row.text)) >= 50 for row in filtered
    )
    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated) > 0.85 * len(filtered)
    original_texts = {row.doc_id: row.text for row in deduplicated}
    changed = [row for row in pseudonymised if row.text != original_texts[row.doc_id]]
    assert (
        len(pseudonymised) == len(deduplicated)
        and changed
        and all(row.n_chars == len(row.text) for row in changed)
    )
    assert not any(re.search(r"@mail\d\.example", row.text) for row in pseudonymised)
    word_counts = [(row.lang, len(words(row.text))) for row in mixed if row.lang]
    english_share = sum(
        n_words for language, n_words in word_counts if language == "en"
    ) / sum(n_words for _, n_words in word_counts)
    assert set(mixed) < set(pseudonymised) and english_share == pytest.approx(
        TARGET_WEIGHTS["en"], abs=0.1
    )
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_isolated_stage_handles_edge_cases_under_executor_loss(
    spark, medium_dir, lose_executors, name, stage
):
    rows = [
        (i, text, "en" if i % 2 else None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(2, 99)])
    ]
    rows += [(None, prose(3, 99), "en", None, None)]
    colliding_columns = "kept rate posteriors n_tokens surrogates token_ids component_id _fields _copy".split()
    docs = create_df(spark, TABLES["documents"], rows * 2).withColumns(
        {column: lit("old") for column in colliding_columns}
    )
    lose_executors()
    result_df = written_out(stage(spark, docs, medium_dir))
    all_ids = [None, *range(12)]
    expected = {
        "quality_rules": [None, 10, 11] * 2,
        "near_dedup": [None, *(doc_id for doc_id in all_ids if doc_id != 4)],
    }
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        expected.get(name, all_ids * 2)
    )
    assert name == "bpe_encoding" or result_df.columns == list(corpus_pipeline.COLUMNS)


def test_mixing_keeps_language_without_weight_and_reports_unreachable_targets(
    spark, medium_dir
):
    rows = [(i, prose(i, 200), "en" if i else "de") for i in range(30)]
    rows += [(i, prose(i, 200).upper(), "it") for i in range(30, 70)]
    mixed_df = corpus_pipeline.mix_sources(
        spark, create_df(spark, TABLES["documents"], rows), medium_dir
    )
    assert mixed_df.filter("lang = 'it'").count() == pytest.approx(40, rel=0.2)
    assert written_out(mixed_df).schema["lang"].metadata["missed_tokens"]["de"] < 0


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, TABLES["documents"], []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
