"""Filter URLs with explicit rules, falling back to naive Bayes over the words in the host and path.

Domain names concatenate words, so they are segmented with the Viterbi algorithm under a unigram model
before scoring. The model's size is bounded by its dictionary and labelled sample, and it is serialized with
the tasks. Classification needs no shuffle, so host skew adds no cost.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from martwright.llm.batches import make_sliced_udf
from martwright.llm.bpe import BytePairCodec
from martwright.llm.columns import (
    bounded_sample,
    nested_literal,
    sanitize_text,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"

_LETTERS = re.compile(r"[^\W\d_]+")
# Out-of-vocabulary penalties in nats: a fixed cost per word and a cost per letter.
_UNKNOWN_WORD, _UNKNOWN_LETTER = 10.0, 2.6


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class Segmenter:
    """A unigram word segmenter that stores each known word's negative log probability and the maximum word length."""

    costs: dict[str, float]
    longest: int

    @classmethod
    def from_counts(cls, counts: Mapping[str, float]) -> Segmenter:
        """Build a segmenter that uses each word's relative frequency as its probability."""
        total_count = sum(counts.values())
        costs = {
            word: math.log(total_count / count)
            for word, count in counts.items()
            if count > 0
        }
        return cls(costs, max(map(len, costs), default=0))

    def split(self, letters: str) -> list[str]:
        """Return the most probable segmentation of ``letters`` in linear time. Unknown spans are not split."""
        best = [(0.0, 0)]
        best_unknown = (math.inf, 0)
        for end in range(1, len(letters) + 1):
            cost, start = min(best_unknown, (best[-1][0] + _UNKNOWN_WORD, end - 1))
            candidate = best_unknown = (cost + _UNKNOWN_LETTER, start)
            for start in range(max(end - self.longest, 0), end):
                if (cost := self.costs.get(letters[start:end])) is not None:
                    candidate = min(candidate, (best[start][0] + cost, start))
            best.append(candidate)
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def words(self, urls: pa.Array) -> pa.Array:
        """Segment each host or path into lowercase words."""
        return pa.array(map(self.splitting(), urls.to_pylist()), pa.list_(pa.string()))

    def splitting(self) -> Callable[[str], list[str]]:
        """Return a function that splits a host or path into words, caching the result for each run of letters."""
        cached_split = cache(self.split)
        return lambda url: [
            word
            for run in _LETTERS.findall(unquote(url).lower())
            for word in cached_split(run)
        ]


@dataclass(frozen=True)
class UrlClassifier:
    """A multinomial naive Bayes model, stored as log odds of blocking: a prior and a weight per training word."""

    segmenter: Segmenter
    prior: float
    weights: dict[str, float]

    def score(self, urls: pa.Array) -> pa.Array:
        """Return each URL's words and its log odds of being blocked."""
        scored = [
            {
                "words": words,
                "log_odds": self.prior
                + sum(self.weights.get(word, 0.0) for word in words),
            }
            for words in map(self.segmenter.splitting(), urls.to_pylist())
        ]
        return pa.array(
            scored,
            pa.struct({"words": pa.list_(pa.string()), "log_odds": pa.float64()}),
        )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, excluding the query and fragment.

    Both are empty if the URL has no ``://``.
    """
    host, path = (
        regexp_extract(sanitize_text(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def estimate_word_frequencies(codec: BytePairCodec) -> dict[str, float]:
    """Estimate the frequency per million of each word in a tokenizer's vocabulary from its rank, using Zipf's law."""
    tokens = (token.decode(errors="replace") for token in codec.tokens.to_pylist())
    words = dict.fromkeys(
        token[1:].lower()
        for token in tokens
        if token[:1] == " " and token[1:].isalpha()
    )
    return {word: 1e5 / rank for rank, word in enumerate(words, 1) if len(word) > 1}


def train_url_classifier(
    labelled_df: DataFrame,
    word_frequencies: Mapping[str, float],
    max_labelled: int = 50_000,
    smoothing: float = 0.5,
) -> UrlClassifier:
    """Fit the segmenter and classifier on up to ``max_labelled`` distinct rows of ``url``, ``title`` and ``blocked``.

    The segmenter adds word counts from the titles to ``word_frequencies``. The classifier counts the
    segmented words of hosts and paths. Unlabelled rows are ignored; with no rows, all log odds are zero.
    """
    valid_df = labelled_df.filter(isnotnull("blocked")).select(
        "url", "title", "blocked"
    )
    sample_df = bounded_sample(valid_df, max_labelled)
    title_words = explode(regexp_extract_all(lower("title"), lit(r"\p{L}+"), 0)).alias(
        "word"
    )
    title_counts = dict(sample_df.select(title_words).groupBy("word").count().collect())
    segmenter = Segmenter.from_counts(Counter(word_frequencies) + Counter(title_counts))

    words = make_sliced_udf(segmenter.words, "array<string>")(
        concat(*parse_host_and_path("url"))
    )
    # Append an empty-string sentinel to every row so the same aggregation also counts rows per label.
    tokens_df = sample_df.select(
        "blocked", explode(array_append(words, "")).alias("word")
    )
    counts = {True: Counter(), False: Counter()}
    for blocked, word, count in tokens_df.groupBy("blocked", "word").count().collect():
        counts[blocked][word] = count
    prior = math.log((counts[True].pop("", 0) + 1) / (counts[False].pop("", 0) + 1))
    vocabulary = counts[True].keys() | counts[False].keys()
    smoothed_totals = {
        label: word_counts.total() + smoothing * len(vocabulary)
        for label, word_counts in counts.items()
    }

    def log_likelihood(word: str, label: bool) -> float:
        return math.log((counts[label][word] + smoothing) / smoothed_totals[label])

    weights = {
        word: log_likelihood(word, True) - log_likelihood(word, False)
        for word in vocabulary
    }
    return UrlClassifier(segmenter, prior, weights)


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rules_array = nested_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<host string, path string, verdict string>>",
    )

    def matches_url(rule: Column) -> Column:
        return concat(lit("."), host).endswith(
            concat(lit("."), rule.host)
        ) & path.startswith(rule.path)

    return get(F.filter(rules_array, matches_url), 0)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    min_log_odds: float = 0.0,
) -> DataFrame:
    """Classify each URL, adding ``host``, ``path``, ``words``, ``log_odds``, the matching ``rule`` and ``verdict``.

    The longest matching rule takes precedence; ties go to the longer host, then to the block rule. If no rule
    matches, the URL is blocked when its log odds exceed ``min_log_odds``. A null URL, or one without ``://``, gets
    an empty host and path and the prior log odds. URLs are never truncated. Rows are classified independently,
    so duplicate rows get the same verdict and empty input gives empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = parse_host_and_path(url_col)
    parsed_df = with_struct_fields(
        pages, struct(host.alias("host"), path.alias("path"))
    )
    score_udf = make_sliced_udf(
        classifier.score, "struct<words: array<string>, log_odds: double>"
    )
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    model_verdict = when(col("log_odds") > min_log_odds, BLOCK).otherwise(ALLOW)
    return with_struct_fields(parsed_df, score_udf(concat("host", "path"))).withColumns(
        {
            "rule": concat(rule.host, rule.path),
            "verdict": coalesce(rule.verdict, model_verdict),
        }
    )
