"""Secret detection using regexes for known formats and a randomness score for everything else.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are trained on
labelled samples. Each long run of key characters is scored by the log-likelihood ratio between them. The models
are stored in a single fixed-size lookup table that is serialised with the tasks, so scanning needs no shuffle.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, lit, regexp_extract_all

from martwright.llm.batches import make_sliced_udf, sizes_to_offsets
from martwright.llm.columns import bounded_sample, sanitize_text


class SecretPattern(NamedTuple):
    """A regex, the secret's capture group and minimum length, and a cheap prefilter with no false negatives."""

    kind: str
    pattern: str
    group: int
    min_length: int
    hint: str


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    SecretPattern("hex", "[0-9a-f]{24,}", 0, 24, "[0-9a-f]{24}"),
)
RANDOM = "random"

_START = "^"
_ALPHABET = _START + string.ascii_letters + string.digits + "+/_-"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def _codes(text: str) -> np.ndarray:
    table = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))
    return np.frombuffer(text.encode().translate(table), np.uint8)


def _log_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute log P(character | previous two), smoothing each n-gram order towards the next lower order."""
    probs = np.full(len(_ALPHABET), 1 / len(_ALPHABET))
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probs = (ngram_counts + smoothing * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + smoothing
        )
    return np.log(probs)


def _find_matches(texts: pa.Array, rule: SecretPattern) -> list[tuple[int, re.Match]]:
    """Return the row index and match for each secret matching ``rule``. Matches are leftmost and non-overlapping."""
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, rule.hint).to_numpy(zero_copy_only=False)
    )
    matches = (
        (row, match)
        for row in candidate_rows.tolist()
        for match in re.finditer(rule.pattern, texts[row].as_py())
    )
    return [
        (row, match)
        for row, match in matches
        if len(match[rule.group]) >= rule.min_length
    ]


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using known patterns and character trigram log-likelihood ratios.

    A run of at least ``min_length`` key characters is classified as random if its ratio, in nats, reaches both
    ``min_ratio`` and ``min_ratio_per_character`` times its length. For known patterns, the span covers only the
    secret, or the full match if ``whole_matches`` is set (e.g. an assignment including the variable name).
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_ratio: float = 10.0
    min_ratio_per_character: float = 0.5
    whole_matches: bool = False

    def ratios(self, strings: list[str]) -> np.ndarray:
        """Return the log-likelihood ratio (random vs. ordinary) of each string of key characters."""
        codes = _codes("".join(2 * _START + s for s in strings))
        scores = self.log_ratios[codes[:-2], codes[1:-1], codes[2:]][codes[2:] > 0]
        return np.diff(
            np.append(0, np.cumsum(scores, dtype=np.float64))[
                sizes_to_offsets([len(s) for s in strings])
            ]
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return the spans of the secrets in each text. Texts must be non-null."""
        spans_by_row = [[] for _ in range(len(texts))]
        known_spans = set()
        for rule in KNOWN_PATTERNS:
            for row, match in _find_matches(texts, rule):
                spans_by_row[row].append(
                    (rule.kind, *match.span(0 if self.whole_matches else rule.group))
                )
                known_spans.add((row, *match.span(rule.group)))
        run_regex = f"{_KEY_CHARACTER}{{{self.min_length}}}"
        candidates = _find_matches(
            texts,
            SecretPattern(
                RANDOM,
                f"({run_regex}{_KEY_CHARACTER}*)(?:==?(?!\\w))?",
                1,
                0,
                run_regex,
            ),
        )
        for (row, match), ratio in zip(
            candidates, self.ratios([match[1] for _, match in candidates])
        ):
            is_random = ratio >= max(
                self.min_ratio, self.min_ratio_per_character * len(match[1])
            )
            if is_random and (row, *match.span()) not in known_spans:
                spans_by_row[row].append((RANDOM, *match.span()))
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
            pa.list_(_SPAN),
        )


def train_secret_scanner(
    labelled: DataFrame, max_samples: int = 100_000, smoothing: float = 20.0
) -> SecretScanner:
    """Fit both second-order Markov models on at most ``max_samples`` distinct rows of ``sample`` and ``is_random``.

    Each run of key characters in a sample is one training example; rows containing nulls are ignored. Empty input
    produces two identical models, so only the known patterns are detected.
    """
    sample = bounded_sample(
        labelled.select("sample", "is_random").dropna(), max_samples
    )
    run = explode(regexp_extract_all("sample", lit(f"{_KEY_CHARACTER}+"), 0)).alias(
        "run"
    )
    runs = sample.select("is_random", run)
    trigrams = explode(
        regexp_extract_all(concat(lit(2 * _START), "run"), lit("(?=(...))"), 1)
    ).alias("triple")
    frequencies = (
        runs.select(col("is_random").cast("int"), trigrams)
        .groupBy("is_random", "triple")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    first, second, third = (
        _codes("".join(frequencies["triple"].to_pylist())).reshape(-1, 3).T
    )
    counts[frequencies["is_random"].to_numpy(), first, second, third] = frequencies[
        "count"
    ].to_numpy()
    ordinary_log_probs, random_log_probs = (
        _log_probabilities(class_counts, smoothing) for class_counts in counts
    )
    return SecretScanner((random_log_probs - ordinary_log_probs).astype(np.float32))


def scan_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Add ``output_col``, an array with the ``kind``, ``start`` and ``end`` of every secret in the full text.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then in ``KNOWN_PATTERNS``
    order with ``random`` last; spans of different kinds may overlap. Null or empty text has no spans. Rows are
    scanned independently, so duplicate rows are preserved and empty input returns no rows.
    """
    scan_udf = make_sliced_udf(
        scanner.spans, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return docs.withColumn(output_col, scan_udf(sanitize_text(text_col)))
