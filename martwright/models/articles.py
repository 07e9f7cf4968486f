"""Prepare articles for search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, create_map, lit

from martwright.operators.ordering import assign_row_ids


def build_search_text(articles: DataFrame, null_text: str = "") -> DataFrame:
    """Fill null titles and subtitles, and concatenate them into ``search_text``.

    ``metadata`` stores the same text under ``title`` for display in search results.
    """
    filled = articles.fillna(null_text, ["title", "subtitle"])
    text = concat("title", lit(" "), "subtitle")
    return filled.withColumns(
        {"search_text": text, "metadata": create_map(lit("title"), text)}
    )


def prepare_articles(articles: DataFrame) -> DataFrame:
    """Add search text and sequential ids (``"0"``, ``"1"``, ...) ordered by ``seq``."""
    return build_search_text(assign_row_ids(articles, "seq"))
