"""Compute exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length before the shuffle. Suffix sums over that
small table then give totals, quantiles and the effect of any context limit without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    shiftright,
    when,
    zeroifnull,
)

from martwright.llm.bpe import BytePairCodec, count_tokens
from martwright.llm.columns import nested_literal
from martwright.operators.ordering import preceding_rows_window
from martwright.session import written_out

_BLOCK_BITS = 10


def length_histogram(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Count the ``documents`` at each length (``n_tokens``).

    Every row is counted at its full length, including duplicates; null and empty texts have length 0. Other
    columns are ignored, and empty input gives an empty histogram.
    """
    lengths_df = docs.select(count_tokens(text_col, codec).alias("n_tokens"))
    return lengths_df.groupBy("n_tokens").agg(count("*").alias("documents"))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to a histogram, or a union of histograms, returning one row per length.

    ``documents_at_least`` and ``tokens_at_least`` cover documents of this length or longer. ``quantile``
    is the fraction of documents of this length or shorter, and ``truncated_tokens`` is the corpus token count
    after truncating to this length. Blocks of lengths are summed in parallel, and only the block totals
    are combined in a single task.
    """
    merged_df = histogram.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
    length = col("n_tokens")
    binned_df = written_out(
        merged_df.withColumns(
            {
                "tokens": length * col("documents"),
                "block": shiftright(length, _BLOCK_BITS),
            }
        )
    )
    block_window = preceding_rows_window([], [desc("block")])
    length_window = preceding_rows_window(["block"], [length.desc()])
    measures = ("documents", "tokens")
    block_offsets_df = binned_df.groupBy("block").agg(
        *(
            F.sum(F.sum(name)).over(block_window).alias(f"later_{name}")
            for name in measures
        ),
        *(
            expr(f"sum(sum({name})) OVER ()").alias(f"total_{name}")
            for name in measures
        ),
    )
    sums_above = {
        name: zeroifnull(F.sum(name).over(length_window)) + zeroifnull(f"later_{name}")
        for name in measures
    }
    return binned_df.join(block_offsets_df, "block").select(
        "n_tokens",
        *measures,
        *(
            (col(name) + sums_above[name]).alias(f"{name}_at_least")
            for name in measures
        ),
        "total_documents",
        "total_tokens",
        (
            (col("total_documents") - sums_above["documents"]) / col("total_documents")
        ).alias("quantile"),
        (
            col("total_tokens")
            - sums_above["tokens"]
            + length * sums_above["documents"]
        ).alias("truncated_tokens"),
    )


def length_quantiles(profile: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` whose cumulative fraction of documents reaches it."""
    exploded_df = profile.withColumn(
        "share", explode(nested_literal(list(shares), "array<double>"))
    )
    return (
        exploded_df.filter(col("quantile") >= col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def compute_truncation_stats(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``.

    Uses the two suffix sums at the smallest length above each limit. An empty profile gives no rows.
    """
    limit = col("context_limit")
    exploded_df = profile.withColumn(
        "context_limit", explode(nested_literal(list(limits), "array<bigint>"))
    )
    long_doc_count, long_doc_tokens = (
        zeroifnull(F.max(when(col("n_tokens") > limit, col(name))))
        for name in ("documents_at_least", "tokens_at_least")
    )
    tokens_lost = long_doc_tokens - limit * long_doc_count
    return exploded_df.groupBy(limit).agg(
        long_doc_count.alias("documents_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
