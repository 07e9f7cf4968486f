"""Extract the main text of web pages by classifying flat text blocks with a decision tree on shallow features.

The features follow Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010). The tree is
trained with Spark ML and compiled to a column expression over each page's array of blocks, so extraction
never explodes pages into rows or shuffles them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    inline,
    lit,
    split,
    when,
)

from martwright.llm.batches import make_sliced_udf
from martwright.llm.columns import bounded_sample, sanitize_text
from martwright.llm.html_blocks import BLOCKS_TYPE, FEATURES, text_blocks
from martwright.session import cached

SEPARATOR = "\n\n"

# Spark ML picks split thresholds from a sample of _BINS ** 2 blocks. As long as that sample covers all
# blocks, the tree is independent of partitioning.
_BINS = 200
# Avoid overfitting by rejecting splits that isolate only a few outlier blocks.
_PRUNING = {"minInstancesPerNode": 10, "minInfoGain": 0.002}


class Split(NamedTuple):
    """An internal decision tree node. Leaves are booleans indicating whether a block is content."""

    feature: str
    threshold: float
    at_most: Split | bool
    above: Split | bool


def _extract_blocks(html: Column | str) -> Column:
    return make_sliced_udf(text_blocks, BLOCKS_TYPE)(sanitize_text(html))


def _parse_tree(lines: Iterator[str], features: Sequence[str]) -> Split | bool:
    """Parse a tree from Spark ML's ``toDebugString``, the only public API that exposes its nodes."""
    line = next(lines)
    if not (match := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return line.endswith("Predict: 1.0")
    at_most = _parse_tree(lines, features)
    _ = next(lines)
    above = _parse_tree(lines, features)
    return Split(features[int(match[1])], float(match[2]), at_most, above)


def _is_content(block: Column, tree: Split | bool) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    at_most = _is_content(block, tree.at_most)
    above = _is_content(block, tree.above)
    return when(block[tree.feature] <= tree.threshold, at_most).otherwise(above)


def train_block_tree(
    labelled: DataFrame,
    max_labelled: int = 1000,
    max_depth: int = 12,
    features: Sequence[str] = FEATURES,
) -> Split | bool:
    """Train a decision tree on all blocks of up to ``max_labelled`` distinct (``html``, ``main_text``) pages.

    Rows containing nulls are ignored. With no training blocks, the tree classifies every block as content.
    """
    pages = bounded_sample(labelled.select("html", "main_text").dropna(), max_labelled)
    blocks = pages.select(
        split("main_text", SEPARATOR).alias("content"), inline(_extract_blocks("html"))
    )
    label = array_contains("content", col("text")).cast("double").alias("label")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    with cached(assembler.transform(blocks.select(*features, label))) as training_df:
        if training_df.isEmpty():
            return True
        model = DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=_BINS, seed=0, **_PRUNING
        ).fit(training_df)
    return _parse_tree(iter(model.toDebugString.splitlines()[1:]), features)


def extract_main_text(
    pages: DataFrame, tree: Split | bool, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add a ``text`` column with all blocks classified as content, in page order and separated by blank lines.

    Character references are decoded, and whitespace within a block, including line breaks, collapses to one
    space. Malformed HTML is parsed on a best-effort basis. Null pages, empty pages and pages with no content yield
    an empty string. Rows are processed independently, so duplicates are preserved and empty input stays empty.
    """
    content = F.filter(_extract_blocks(html), lambda block: _is_content(block, tree))
    return pages.withColumn(text, array_join(content.text, SEPARATOR))
