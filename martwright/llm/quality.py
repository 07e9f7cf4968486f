"""Document quality filters based on repetition and on distance from per-language reference distributions.

Each document is reduced to two histograms, one of character classes and one of its language's most common
words. Each is compared with the language's reference by Jensen-Shannon distance, entirely in Spark SQL.
Document metrics are computed map-side; only the counts used to build the references are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_prepend,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    get,
    isnotnull,
    least,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_replace,
    replace,
    rint,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from martwright.functions.nested import let
from martwright.llm.columns import (
    WHITE_SPACE,
    total,
    unique_column_name,
    with_struct_fields,
    split_words,
)
from martwright.operators.joins import broadcast_if_small, join_per_key
from martwright.session import written_out

SYMBOLS = "#*$%&|<>"
# Uppercase letters, caseless letters, digits, punctuation, exclamation/question marks and symbols. Lowercase
# letters, whitespace and all other characters form three additional classes.
CHARACTER_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{N}",
    r""".,;:'"()\-""",
    "!?",
    SYMBOLS,
)
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds a document must meet. Distances use base-2 logarithms and range from 0 to 1.

    Small histograms suffer from sampling noise, so each squared distance threshold is increased by its allowance
    divided by the document's character or word count. References built from few documents are also noisy, so
    ``reference_allowance / n**2`` is added, where n counts the documents with at least ``min_words`` words. A
    language's common words are its function words: the ``common_words`` most frequent words with at most
    ``common_word_letters`` letters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.15
    character_allowance: float = 18.0
    max_word_distance: float = 0.24
    word_allowance: float = 7.0
    common_words: int = 16
    common_word_letters: int = 5
    reference_allowance: float = 1.0


def _count_by_character_class(text: Column, classes: Sequence[str]) -> Column:
    """Count characters per class, then the unmatched ones. Each class is stripped so later passes scan less text."""
    if not classes:
        return array(length(text))

    def build_counts(rest: Column) -> Column:
        return array_prepend(
            _count_by_character_class(rest, classes[1:]), length(text) - length(rest)
        )

    return let(regexp_replace(text, f"[{classes[0]}]+", ""), build_counts)


def _character_counts(text: Column) -> Column:
    """Count the characters in each of ``CHARACTER_CLASSES``, then unclassified, whitespace and lowercase ones."""
    n_classes = len(CHARACTER_CLASSES)

    def build_histogram(counts: Column, spaces: Column) -> Column:
        extra_bins = array(
            counts[n_classes + 1],
            spaces + counts[n_classes],
            length(text) - total(counts).cast("int") - spaces,
        )
        return concat(F.slice(counts, 1, n_classes), extra_bins).cast("array<bigint>")

    # About 90% of characters are lowercase letters or spaces, so strip them before counting the other classes.
    remainder = regexp_replace(text, r"[ \p{Ll}]+", "")
    class_counts = let(
        remainder,
        lambda rest: _count_by_character_class(rest, [*CHARACTER_CLASSES, WHITE_SPACE]),
    )
    space_count = octet_length(text) - octet_length(replace(text, lit(" ")))
    return let(
        class_counts,
        lambda counts: let(space_count, lambda spaces: build_histogram(counts, spaces)),
    )


def _filter_duplicate_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values whose prefix occurs more than once, by sorting and comparing adjacent values."""

    def find_duplicates(ordered: Column) -> Column:
        indices = sequence(lit(0), size(ordered))
        dup_indices = F.filter(
            indices,
            lambda i: get_prefix(get(ordered, i)) == get_prefix(get(ordered, i - 1)),
        )
        return transform(
            array_union(dup_indices, transform(dup_indices, lambda i: i - 1)),
            lambda i: ordered[i],
        )

    return let(sort_array(values), find_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Each n-gram's hash and position are packed into an integer key, and sorting the keys finds the few candidate
    duplicates. Only those candidates are then compared as text, so the count is exact.
    """

    def get_next_words(pos: Column) -> list[Column]:
        return [get(words, pos + offset) for offset in range(1, WINDOW_WORDS)]

    def resolve_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", words[pos], *get_next_words(pos)).alias("text"),
            pos.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda pos, i: least(lit(WINDOW_WORDS), pos - get(starts, i - 1)),
            )
        )

    # N-grams truncated by the end of the text each have a unique word count, so they never match another.
    keys = transform(
        words,
        lambda word, pos: shiftleft(xxhash64(word, *get_next_words(pos)), 32).bitwiseOR(
            pos
        ),
    )
    candidates = _filter_duplicate_prefixes(keys, lambda key: shiftright(key, 32))
    duplicates = _filter_duplicate_prefixes(
        transform(candidates, resolve_ngram), lambda ngram: ngram.text
    )
    return let(sort_array(duplicates.at), count_covered_words).cast("bigint")


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("bigint")


def _word_counts(words: Column, common_words: Column) -> Column:
    """Count the occurrences of each common word, with a final bin for all other words."""

    def count_common(candidates: Column) -> Column:
        return transform(
            common_words,
            lambda word: size(candidates) - size(array_remove(candidates, word)),
        )

    max_bytes = array_max(transform(common_words, lambda word: octet_length(word)))
    short_words = let(
        max_bytes,
        lambda limit: F.filter(words, lambda word: octet_length(word) <= limit),
    )
    return let(
        let(short_words, count_common),
        lambda bins: array_append(bins, size(words) - total(bins).cast("int")),
    )


def _normalise_counts(counts: Column) -> Column:
    return let(
        counts,
        lambda bins: let(
            total(bins),
            lambda n_total: transform(bins, lambda n: try_divide(n, n_total)),
        ),
    )


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Return a histogram's Jensen-Shannon distance from a reference distribution; null if either is null or empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, q * 0).otherwise(p * log2(2 * p / (p + q)))

    divergence = (
        total(
            zip_with(
                _normalise_counts(counts),
                reference,
                lambda p, q: kl_term(p, q) + kl_term(q, p),
            )
        )
        / 2
    )
    return sqrt(F.abs(divergence))


def _build_character_references(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each class's median share per language. Rounding to thousandths bounds the median's aggregation state."""
    min_words_pattern = rf"^[{WHITE_SPACE}]*+(?:[^{WHITE_SPACE}]++[{WHITE_SPACE}]*+){{{max(rules.min_words, 1)}}}"
    shares = struct(_normalise_counts(_character_counts(col("text"))).alias("shares"))
    doc_shares = with_struct_fields(
        texts.filter(col("text").rlike(min_words_pattern)), shares
    )
    medians = [
        median(rint(col("shares")[i] * 1000)) for i in range(len(CHARACTER_CLASSES) + 3)
    ]
    stats = doc_shares.groupBy("language").agg(
        count("*").alias("documents"), array(*medians).alias("medians")
    )
    return stats.select(
        "language",
        "documents",
        _normalise_counts(col("medians")).alias("character_shares"),
    )


def _build_word_references(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Find each language's most frequent short alphabetic words and their frequencies relative to all words."""
    words = texts.filter(isnotnull("language")).select(
        "language", explode(split_words("text")).alias("word")
    )
    short_word = (
        when(length("word") <= rules.common_word_letters, col("word"))
        .otherwise("")
        .alias("word")
    )
    counts = written_out(words.groupBy("language", short_word).count())
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "word")
    )
    ranked = counts.filter(col("word").rlike(r"^[\p{L}\p{M}]+\z")).withColumn(
        "place", rank
    )
    top_words = sort_array(collect_list(struct("place", "word", "count"))).alias("top")
    common_words = (
        ranked.filter(col("place") <= rules.common_words)
        .groupBy("language")
        .agg(top_words)
    )
    stats = common_words.join(
        counts.groupBy("language").agg(F.sum("count").alias("words")), "language"
    )
    bins = array_append(
        "top.count", col("words") - total(col("top.count")).cast("bigint")
    )
    return stats.select(
        "language",
        col("top.word").alias("common_words"),
        _normalise_counts(bins).alias("word_shares"),
    )


def build_language_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Build per-language character and word reference distributions from all of ``docs``.

    Character shares are medians over documents, so they are robust to junk and mass duplicates as long as those
    are a minority. Documents with a null language share a character reference but have no common words. Ties in
    word frequency are broken lexicographically. Empty input returns no references.
    """
    texts = docs.select(
        col(language_col).alias("language"), col(text_col).alias("text")
    )
    return written_out(
        _build_character_references(texts, rules).join(
            _build_word_references(texts, rules), "language", "left"
        )
    )


def _compute_quality_metrics(
    text: Column, reference: Column, rules: QualityRules
) -> Column:
    def build_metrics(words: Column, char_counts: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            (total(char_counts).cast("bigint") - element_at(char_counts, -2)).alias(
                "word_chars"
            ),
            char_counts[CHARACTER_CLASSES.index(SYMBOLS)].alias("n_symbols"),
            _count_duplicate_lines(text).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            jensen_shannon(char_counts, reference.character_shares).alias(
                "character_distance"
            ),
            jensen_shannon(
                _word_counts(words, reference.common_words), reference.word_shares
            ).alias("word_distance"),
        )

    def exceeds_threshold(
        distance: Column, threshold: float, allowance: float, sample_size: Column
    ) -> Column:
        reference_noise = rules.reference_allowance / reference.documents**2
        max_divergence = (
            threshold**2 + try_divide(lit(allowance), sample_size) + reference_noise
        )
        return coalesce(distance * distance > max_divergence, lit(False))

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.min_words) | is_repetitive
        is_outlier = exceeds_threshold(
            metrics.character_distance,
            rules.max_character_distance,
            rules.character_allowance,
            metrics.word_chars,
        ) | exceeds_threshold(
            metrics.word_distance,
            rules.max_word_distance,
            rules.word_allowance,
            metrics.n_words,
        )
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & ~is_outlier
        )

    doc_metrics = let(
        split_words(text),
        lambda words: let(
            _character_counts(text), lambda counts: build_metrics(words, counts)
        ),
    )
    return let(doc_metrics, apply_rules)


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each document's full text.

    The columns are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line), ``n_repeat_words`` (words covered by duplicate word trigrams),
    ``character_distance``, ``word_distance``, ``base_failed`` (too short or too repetitive) and ``kept``.

    Null or empty text gets zero counts and null distances, and fails. If a document's language has no reference,
    its distances are null and only the base rules apply. Rows are evaluated independently, so duplicate rows get
    identical results and empty input returns no rows.
    """
    joined, ref_col = _with_reference(docs, references, language_col)
    return with_struct_fields(
        joined,
        _compute_quality_metrics(coalesce(text_col, lit("")), col(ref_col), rules),
    ).drop(ref_col)


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with the input columns unchanged."""
    joined, ref_col = _with_reference(docs, references, language_col)
    return joined.filter(
        _compute_quality_metrics(coalesce(text_col, lit("")), col(ref_col), rules).kept
    ).drop(ref_col)


def _with_reference(
    docs: DataFrame, references: DataFrame, language_col: str
) -> tuple[DataFrame, str]:
    """Left-join each document's language reference as a struct column; return the result and that column's name."""
    join_key = unique_column_name(docs, "language")
    ref_col = unique_column_name(docs, "reference")
    reference = struct(
        "documents", "character_shares", "common_words", "word_shares"
    ).alias(ref_col)
    lookup = broadcast_if_small(
        references.select(col("language").alias(join_key), reference), 10_000
    )
    return (
        join_per_key(
            docs.withColumn(join_key, col(language_col)), lookup, [join_key], "left"
        ).drop(join_key),
        ref_col,
    )
