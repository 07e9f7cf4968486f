"""Test quality metrics against a Python reference implementation, and filter decisions against held-out labels."""

import math
import unicodedata
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from martwright.llm import queries
from martwright.llm.quality import (
    drop_low_quality,
    jensen_shannon,
    evaluate_quality,
    build_language_references,
)
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, prose, create_df, words

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def compute_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    """Build language references from a corpus in which a third of the rows share one synthetic junk text."""
    junk = " ".join(f"{word.upper()}!!" for word in words(prose(0, 200)))
    rows = [(i, prose(i, 200), "en") for i in range(40)] + [
        (i, junk, "en") for i in range(40, 60)
    ]
    return build_language_references(
        create_df(spark, DOCS_SCHEMA, rows + [(60, prose(60, 200), "rare")])
    )


def test_corpus_metrics_and_filter_decisions(spark, medium_dir, texts):
    quality_df = queries.document_quality(spark, medium_dir)
    rows = collect_rows(quality_df, "doc_id", *BASE_METRIC_COLUMNS, "kept")
    assert [row[:-1] for row in rows] == sorted(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in texts.items()
    )
    labels = dict(
        spark.read.parquet(f"{medium_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[row[0]], row[-1]) for row in rows if row[0] in labels and not row[-2]
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
    )
    assert "Python" not in get_physical_plan(
        quality_df
    ) and "Exchange hashpartitioning" not in get_physical_plan(quality_df)


def test_handles_edge_case_texts_and_column_collisions(odd_docs, references):
    extra_columns = {
        "lang": lit("en"),
        "kept": lit("old"),
        "_reference": lit(1),
        "_fields": lit(2),
        "language": lit(3),
    }
    quality_df = evaluate_quality(odd_docs.withColumns(extra_columns), references)
    expected = [
        (i, *compute_base_metrics(text), 1, 2, 3)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_rows(
            quality_df,
            "doc_id",
            *BASE_METRIC_COLUMNS,
            "_reference",
            "_fields",
            "language",
        )
        == expected
    )
    assert (
        collect_rows(
            quality_df.filter("doc_id < 2"),
            "character_distance",
            "word_distance",
            "kept",
        )
        == [(None, None, False)] * 2
    )


def test_filter_applies_histogram_checks_reference_guards_and_base_thresholds(
    spark, references
):
    clean = prose(100, 400)
    cases = {
        "clean": (clean, "en", True),
        "capitals": (
            " ".join(word if len(word) < 5 else word.upper() for word in words(clean)),
            "en",
            False,
        ),
        "no common words": (
            prose(101, 400, stop_words=["og", "ikke", "jeg", "det", "som"]),
            "en",
            False,
        ),
        "a reference of one document proves nothing": (clean.upper(), "rare", True),
        "no language": (clean, None, True),
        "fifty words": (prose(102, 50), "en", True),
        "forty-nine words": (prose(102, 49), "en", False),
        "half repeated": (
            f"{prose(103, 20)} u {prose(104, 38)} v {prose(103, 20)}",
            "en",
            True,
        ),
        "over half repeated": (
            f"{prose(103, 20)} u {prose(104, 37)} v {prose(103, 20)}",
            "en",
            False,
        ),
    }
    rows = [(name, text, language) for name, (text, language, _) in cases.items()]
    docs = create_df(spark, "kept string, text string, lang string", rows + rows[:1])
    expected = sorted(["clean", *(name for name, case in cases.items() if case[2])])
    assert [
        row[0] for row in collect_rows(drop_low_quality(docs, references))
    ] == expected


def test_drops_junk_from_low_resource_languages(spark):
    junk = " ".join(f"{word.upper()}!!" for word in words(prose(0, 200)))
    rows = [
        (i, prose(i, 200) if i else junk, str(n_docs))
        for n_docs in (4, 9, 10, 11)
        for i in range(n_docs)
    ]
    docs = create_df(spark, DOCS_SCHEMA, rows)
    assert collect_rows(
        drop_low_quality(docs, build_language_references(docs))
    ) == sorted(row for row in rows if row[0])


@cache
def character_class(character):
    category = unicodedata.category(character)
    matches = [
        category in ("Lu", "Lt"),
        category in ("Lo", "Lm") or category[0] == "M",
        category[0] == "N",
        category == "Ll",
    ]
    matches += [
        character in charset
        for charset in (".,;:'\"()-", "!?", "#*$%&|<>", " \t\n\x0b\x0c\r")
    ]
    return [*matches, True].index(True)


def distance(counts, reference):
    distributions = [
        np.array(histogram) / sum(histogram) for histogram in (counts, reference)
    ]
    return math.sqrt(
        sum(
            p[p > 0] @ np.log2(2 * p[p > 0] / sum(distributions)[p > 0])
            for p in distributions
        )
        / 2
    )


def test_references_distances_and_decisions_match_python_implementation(documents):
    quality_rows = evaluate_quality(
        documents, build_language_references(documents)
    ).collect()
    for language in {row.lang for row in quality_rows}:
        rows = [row for row in quality_rows if row.lang == language]
        class_counts = np.array(
            [
                np.bincount(list(map(character_class, row.text)), minlength=9)
                for row in rows
            ]
        )
        long_doc_counts = class_counts[[len(words(row.text)) >= 50 for row in rows]]
        reference_histogram = np.median(
            np.rint(
                long_doc_counts / long_doc_counts.sum(axis=1, keepdims=True) * 1000
            ),
            axis=0,
        )
        word_counts = Counter(word for row in rows for word in words(row.text))
        common_words = sorted(
            (word for word in word_counts if len(word) <= 5 and word.isalpha()),
            key=lambda w: (-word_counts[w], w),
        )[:16]

        def build_word_histogram(counts):
            return [
                *(counts[word] for word in common_words),
                counts.total() - sum(counts[word] for word in common_words),
            ]

        for row, counts in zip(rows, class_counts):
            char_distance = distance(counts, reference_histogram)
            word_distance = distance(
                build_word_histogram(Counter(words(row.text))),
                build_word_histogram(word_counts),
            )
            excess = max(
                char_distance**2 - 0.15**2 - 18 / row.word_chars,
                word_distance**2 - 0.24**2 - 7 / row.n_words,
            )
            assert (row.character_distance, row.word_distance) == pytest.approx(
                (char_distance, word_distance)
            )
            assert row.kept == (
                not row.base_failed and excess <= 1 / len(long_doc_counts) ** 2
            )


def test_common_word_ties_are_broken_alphabetically(spark):
    tied_words = [first + second for first in "zyxwvutsrq" for second in "abcde"]
    reference = build_language_references(
        create_df(spark, DOCS_SCHEMA, [(0, " ".join(tied_words), "xx")])
    ).first()
    assert reference.common_words == sorted(tied_words)[:16]


def test_jensen_shannon_distance(spark):
    rows = [
        ([2, 2], [0.5, 0.5]),
        ([3, 0], [0.0, 1.0]),
        ([1, 0, 0], [0.5, 0.5, 0.0]),
        ([0, 0], [0.5, 0.5]),
        ([1], None),
    ]
    pairs_df = create_df(spark, "counts array<int>, shares array<double>", rows)
    actual = [
        row[0]
        for row in pairs_df.select(
            jensen_shannon(col("counts"), col("shares"))
        ).collect()
    ]
    assert actual == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None, None]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, DOCS_SCHEMA, [])
    assert evaluate_quality(empty_df, build_language_references(empty_df)).count() == 0
