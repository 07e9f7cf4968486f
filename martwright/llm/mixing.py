"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives every document a posterior over the domains.
Projected gradient descent then fits a sampling rate per document so that each domain's expected token count
meets its target. All document processing uses Spark SQL and never groups documents by domain or source. Each
pass computes a few map-side partial sums per domain, so a dominant source does not become a hot key.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from martwright.functions.nested import let
from martwright.llm.columns import (
    WHITE_SPACE,
    bounded_sample,
    nested_literal,
    total,
    uniform,
    unique_column_name,
    with_struct_fields,
    split_words,
)

MAX_DOMAINS = 256
MAX_RATE = 1000.0

# A step that reduces the error norm by this fraction counts as progress, however small the error already is.
_MIN_IMPROVEMENT = 0.01
_LOG = logging.getLogger(__name__)

# One value per domain.
Vector = list[float]


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words, with a log prior and feature log likelihoods for each domain."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: list[list[float]]


@dataclass(frozen=True)
class Mixture:
    """Documents with their fitted sampling rates, plus target and expected token counts per domain.

    ``steps`` holds the gradient descent steps, each with one value per domain. ``converged`` means all targets are met.
    """

    documents: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    steps: list[Vector]
    converged: bool

    @property
    def missed_tokens(self) -> dict[str, float]:
        """Expected minus target tokens for each domain; negative values indicate a shortfall."""
        return {
            name: self.expected_tokens[name] - target
            for name, target in self.target_tokens.items()
        }


def _hash_feature(word: Column, n_features: int) -> Column:
    return pmod(F.hash(word), lit(n_features))


def train_domain_classifier(
    labelled: DataFrame,
    text: str = "text",
    domain: str = "domain",
    max_labelled: int = 500,
    n_features: int = 2048,
) -> DomainClassifier:
    """Train the classifier on up to ``max_labelled`` distinct rows per domain, so every domain is represented.

    Rows with no words or a null domain are ignored, duplicates count once, and empty input yields no domains.
    """
    rows = labelled.select(
        col(domain).cast("string").alias("domain"), col(text).alias("text")
    )
    valid_rows = rows.filter(
        isnotnull("domain") & col("text").rlike(f"[^{WHITE_SPACE}]")
    )
    sample = bounded_sample(valid_rows, max_labelled, per="domain")
    words = sample.select("domain", explode(split_words("text")).alias("word"))
    feature_counts = words.groupBy(
        "domain", _hash_feature(col("word"), n_features)
    ).count()
    counts = defaultdict(lambda: [0] * n_features)
    for name, feature, count in feature_counts.limit(
        MAX_DOMAINS * n_features + 1
    ).collect():
        counts[name][feature] = count
    if len(counts) > MAX_DOMAINS:
        raise ValueError(f"the labelled table has more than {MAX_DOMAINS} domains")
    sizes = {name: sum(counts[name]) for name in sorted(counts)}
    return DomainClassifier(
        domains=list(sizes),
        log_priors=[math.log(size / sum(sizes.values())) for size in sizes.values()],
        log_likelihoods=[
            [math.log((n + 1) / (size + n_features)) for n in counts[name]]
            for name, size in sizes.items()
        ],
    )


def _softmax(logits: Column) -> Column:
    weights = let(
        logits,
        lambda values: transform(values, lambda logit: exp(logit - array_max(values))),
    )
    return let(
        weights,
        lambda values: let(
            total(values), lambda denom: transform(values, lambda x: x / denom)
        ),
    )


def with_domain_posteriors(
    docs: DataFrame,
    classifier: DomainClassifier,
    text: str = "text",
    tokens: str = "n_tokens",
    posteriors: str = "posteriors",
    max_effective_words: int = 8,
) -> DataFrame:
    """Add ``tokens`` (the word count) and ``posteriors`` (ordered like the classifier's domains).

    Naive Bayes is overconfident on long texts. All words are used, but their combined weight is capped at that
    of ``max_effective_words`` independent words, so mixed-domain texts get soft assignments. Null or empty
    texts have zero tokens and posteriors equal to the priors. Rows are processed independently, so duplicates
    get identical values and empty input stays empty.
    """
    n_features = max(map(len, classifier.log_likelihoods), default=1)

    def score_document(features: Column) -> Column:
        damping = max_effective_words / greatest(
            F.size(features), lit(max_effective_words)
        )

        def compute_logit(prior: float, likelihoods: list[float]) -> Column:
            lookup = nested_literal(
                [round(value, 4) for value in likelihoods], "array<double>"
            )
            return prior + damping * aggregate(
                features, lit(0.0), lambda acc, index: acc + lookup[index]
            )

        logits = array(
            *map(compute_logit, classifier.log_priors, classifier.log_likelihoods)
        ).cast("array<double>")
        return struct(
            F.size(features).cast("bigint").alias(tokens),
            _softmax(logits).alias(posteriors),
        )

    return with_struct_fields(
        docs,
        let(
            transform(split_words(text), lambda word: _hash_feature(word, n_features)),
            score_document,
        ),
    )


def _apply_gradient_step(
    rate: Column, posteriors: Column, step: Column, max_rate: float
) -> Column:
    """Apply one gradient descent step to a document's sampling rate and clip it to ``[0, max_rate]``."""
    gradient = zeroifnull(
        total(
            zip_with(
                posteriors, step, lambda posterior, step_size: posterior * step_size
            )
        )
    )
    return least(greatest(rate - gradient, lit(0.0)), lit(float(max_rate)))


def _compute_rate_from_steps(
    steps: list[Vector], posteriors: Column, max_rate: float
) -> Column:
    """Recompute the sampling rate from the posteriors and steps, so it need not be stored between passes."""
    steps_array = nested_literal(steps, "array<array<double>>")
    initial_rate = lit(min(1.0, float(max_rate)))
    return aggregate(
        steps_array,
        initial_rate,
        lambda rate, step: _apply_gradient_step(rate, posteriors, step, max_rate),
    )


def _expected_tokens(
    df: DataFrame, steps: list[Vector], trials: list[Vector], max_rate: float
) -> list[Vector]:
    """Compute, in one pass, the expected tokens per domain for each trial step applied after ``steps``."""
    posteriors = col("posteriors")
    rates_df = with_struct_fields(
        df, struct(_compute_rate_from_steps(steps, posteriors, max_rate).alias("rate"))
    )
    trials_df = rates_df.select(
        "*",
        posexplode(nested_literal(trials, "array<array<double>>")).alias(
            "trial", "step"
        ),
    )
    sampled_tokens = (
        col("tokens")
        * _apply_gradient_step(col("rate"), posteriors, col("step"), max_rate)
    ).alias("drawn")
    exploded = with_struct_fields(trials_df, struct(sampled_tokens)).select(
        "trial", "drawn", posexplode(posteriors).alias("domain", "share")
    )
    expected = [[0.0] * len(trial) for trial in trials]
    for trial, domain, tokens in (
        exploded.groupBy("trial", "domain")
        .agg(F.sum(exploded.drawn * exploded.share))
        .collect()
    ):
        # Floating-point sums vary in their last bits between runs; round them to keep the rates deterministic.
        expected[trial][domain] = float(f"{tokens or 0:.9e}")
    return expected


def _add_scaled(vector: Vector, scale: float, other: Vector) -> Vector:
    return [x + scale * y for x, y in zip(vector, other)]


def _weighted_inner_product(left: Vector, right: Vector, sizes: Vector) -> float:
    """Return the inner product weighted by inverse domain size. The loss is the squared error norm under it."""
    return sum(x * y / size for x, y, size in zip(left, right, sizes))


def _compute_anderson_step(
    errors: Vector, sizes: Vector, history: list[tuple[Vector, Vector]]
) -> Vector:
    """Combine recent steps to best cancel the errors, plus a gradient step for the residual (Anderson, 1965)."""
    combined_step, basis = [0.0] * len(errors), []
    for step, delta in reversed(history[-len(errors) :]):
        initial_norm_sq = _weighted_inner_product(delta, delta, sizes)
        for basis_step, basis_delta, norm_sq in basis:
            projection = _weighted_inner_product(delta, basis_delta, sizes) / norm_sq
            step = _add_scaled(step, -projection, basis_step)
            delta = _add_scaled(delta, -projection, basis_delta)
        if (
            norm_sq := _weighted_inner_product(delta, delta, sizes)
        ) > 1e-10 * initial_norm_sq:
            basis.append((step, delta, norm_sq))
            coeff = _weighted_inner_product(errors, delta, sizes) / norm_sq
            combined_step, errors = _add_scaled(
                combined_step, coeff, step
            ), _add_scaled(errors, -coeff, delta)
    return [
        component + error / size
        for component, error, size in zip(combined_step, errors, sizes)
    ]


def _run_gradient_descent(
    df: DataFrame,
    available: Vector,
    targets: Vector,
    max_rate: float,
    abs_tolerance: float,
) -> tuple[list[Vector], Vector]:
    """Run projected gradient descent and return the steps taken and the residual errors."""
    errors = [
        size * min(1.0, max_rate) - target for size, target in zip(available, targets)
    ]
    sizes = [max(size, 1e-9) for size in available]
    history = []
    base_step_size = 8.0

    def error_norm(residuals: Vector) -> float:
        return math.sqrt(
            _weighted_inner_product(residuals, residuals, sizes) * sum(sizes)
        )

    while any(abs(error) > abs_tolerance for error in errors):
        step_sizes, anderson_step = [
            1,
            base_step_size / 4,
            base_step_size,
            4 * base_step_size,
        ], _compute_anderson_step(errors, sizes, history)
        trials = [
            [step_size * error / size for error, size in zip(errors, sizes)]
            for step_size in step_sizes
        ]
        trials += [anderson_step, [component / 4 for component in anderson_step]]
        expected = _expected_tokens(df, [step for step, _ in history], trials, max_rate)
        trial_norms = [
            error_norm(_add_scaled(tokens, -1, targets)) for tokens in expected
        ]
        if error_norm(errors) - min(trial_norms) <= min(
            abs_tolerance, _MIN_IMPROVEMENT * error_norm(errors)
        ):
            break
        best = trial_norms.index(min(trial_norms))
        base_step_size = max(min(zip(trial_norms, step_sizes))[1], 8.0)
        previous_errors, errors = errors, _add_scaled(expected[best], -1, targets)
        history.append((trials[best], _add_scaled(previous_errors, -1, errors)))
    return [step for step, _ in history], errors


def _target_tokens(
    available: Mapping[str, float],
    weights: Mapping[str, float],
    unlisted: str,
    total_tokens: float | None,
) -> Vector:
    shares = {
        name: size / sum(available.values())
        for name, size in available.items()
        if size > 0
    }
    unlisted_shares = {
        name: share * (unlisted == "keep")
        for name, share in shares.items()
        if name not in weights
    }
    if unlisted_shares and unlisted not in ("keep", "drop"):
        raise ValueError(
            f"the domains {sorted(unlisted_shares)} have no weight; give them one, or say what becomes of them"
        )
    if total_weight := sum(weights.get(name, 0) for name in shares):
        shares = {
            name: unlisted_shares.get(
                name,
                (1 - sum(unlisted_shares.values()))
                * weights.get(name, 0)
                / total_weight,
            )
            for name in shares
        }
    budget = sum(available.values()) if total_tokens is None else total_tokens
    return [budget * shares.get(name, 0) for name in available]


def fit_rates(
    docs: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    unlisted: Literal["fail", "keep", "drop"] = "fail",
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    tolerance: float = 1e-4,
    tokens: str = "n_tokens",
    posteriors: str = "posteriors",
    rate: str = "rate",
) -> Mixture:
    """Fit a per-row sampling ``rate`` in ``[0, max_rate]`` to each domain's target share of ``total_tokens``.

    The loss is the sum over domains of (expected - target)² / available tokens. Its curvature is at most 1, so
    a unit step never increases it. Each pass reads only the tokens and posteriors of ``docs``, which should be
    materialised, and picks the best of the unit step, three larger steps and two extrapolated steps. Fitting
    stops when every domain is within ``tolerance`` (as a fraction of the total) of its target, or when no step
    improves by that much. In that case the targets are infeasible and the result reports the remaining error.

    ``total_tokens`` defaults to the corpus token count. A domain without a weight raises an error unless
    ``unlisted`` is "keep" (retain its current share) or "drop". Weights of domains with no tokens are redistributed
    to the others; if no weight remains, all domains keep their current shares. Rows with null tokens or
    posteriors contribute to no domain, duplicate rows get identical rates, and empty input stays empty.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("target weights must be finite and not negative")
    df = docs.select(col(tokens).alias("tokens"), col(posteriors).alias("posteriors"))
    [available] = _expected_tokens(df, [], [[0.0] * len(domains)], max_rate=1)
    targets = _target_tokens(
        dict(zip(domains, available)), weights, unlisted, total_tokens
    )
    steps, errors = _run_gradient_descent(
        df, available, targets, max_rate, tolerance * sum(targets)
    )
    max_error = max(map(abs, errors), default=0)
    if not (converged := max_error <= tolerance * sum(targets)):
        _LOG.warning(
            "the mixture misses a target by %.0f of %.0f tokens",
            max_error,
            sum(targets),
        )
    rates_df = docs.withColumn(
        rate, _compute_rate_from_steps(steps, col(posteriors), max_rate)
    )
    return Mixture(
        rates_df,
        dict(zip(domains, targets)),
        dict(zip(domains, _add_scaled(targets, 1, errors))),
        steps,
        converged,
    )


def sample_copy_count(
    rate: str = "rate", by: Sequence[str] = ("doc_id",), seed: int = 0
) -> Column:
    """Stochastically round ``rate`` to an unbiased copy count. Rows with equal ``by`` keys share a random draw."""
    return floor(col(rate) + uniform(lit(seed), *by))


def repeat_rows(docs: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows where the count is 0 or null."""
    temp_col = unique_column_name(docs, "copy")
    return docs.select(
        "*", explode(array_repeat(lit(0), copies.cast("int"))).alias(temp_col)
    ).drop(temp_col)
