"""Queries over articles and vector collections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.nested import metadata_title
from martwright.functions.text import preview_text
from martwright.jobs import articles as article_jobs
from martwright.jobs import vectors as vector_jobs
from martwright.models.articles import build_search_text, prepare_articles
from martwright.operators.ordering import assign_row_ids
from martwright.session import written_out
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table
from martwright.vectors import search
from martwright.vectors.collection import (
    build_collection_from_log,
    get_logged_queries,
    get_logged_upserts,
)
from martwright.vectors.encoders import HashingEncoder, embed_text
from martwright.vectors.index import find_related_entries, with_index_state
from martwright.vectors.pretrained import PretrainedEncoder
from martwright.vectors.stored import get_index

# Smoke-test query that the weekly job runs against the new collection.
QUERY_TEXT = "what is ethics in AI"
POSTS = "posts"
WEEK_START = date(2025, 5, 2)


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def _read_vector_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_requests")


def _with_title(collection: DataFrame) -> DataFrame:
    return collection.withColumn("title", metadata_title(col("metadata")))


def article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive ID to each article."""
    return assign_row_ids(_read_articles(spark, data_dir).select("seq", "url"), "seq")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search text for each article."""
    return build_search_text(_read_articles(spark, data_dir)).select(
        "seq", "title", "subtitle", "search_text"
    )


def article_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the articles as CSV, prepare them for search, and write them back as CSV."""
    warehouse = Warehouse.scratch(spark)
    landed_df = article_jobs.land_articles(_read_articles(spark, data_dir), warehouse)
    return article_jobs.preprocess_articles(landed_df, warehouse).drop("metadata")


def embed_text_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each article using feature hashing, which requires no trained model."""
    return embed_text(
        article_texts(spark, data_dir), "search_text", HashingEncoder()
    ).select("seq", "embedding")


def post_title_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each upserted post's title using feature hashing, for keyword search."""
    return embed_text(
        _with_title(get_logged_upserts(_read_vector_requests(spark, data_dir))), "title"
    ).select("seq", "embedding")


def article_encoder_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an encoder on the articles, save it, and use it to embed them."""
    texts_df = article_texts(spark, data_dir)
    encoder = article_jobs.train_encoder(texts_df, Warehouse.scratch(spark))
    return embed_text(texts_df, "search_text", encoder).select("seq", "embedding")


def article_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the article collection with a trained encoder and return the stored rows."""
    warehouse = Warehouse.scratch(spark)
    prepared_df = prepare_articles(_read_articles(spark, data_dir))
    collection_df = article_jobs.index_articles(
        prepared_df, warehouse, article_jobs.train_encoder(prepared_df, warehouse)
    )
    return _with_title(collection_df).select(
        col("vector_id").alias("id"), "title", "embedding"
    )


def article_search(
    spark: SparkSession, data_dir: str, text: str = QUERY_TEXT, k: int = 5
) -> DataFrame:
    """Run the search job end to end: land, prepare and index all articles, then run a query."""
    warehouse = Warehouse.scratch(spark)
    landed_df = article_jobs.land_articles(_read_articles(spark, data_dir), warehouse)
    return article_jobs.run_article_search(landed_df, warehouse, text, k)


def article_search_hashed(
    spark: SparkSession, data_dir: str, text: str = QUERY_TEXT, k: int = 5
) -> DataFrame:
    """Return the top-k feature-hashing matches, ranked at five decimals for a consistent order across engines."""
    encoder = HashingEncoder(precision="double")
    collection_df = article_jobs.article_vectors(
        prepare_articles(_read_articles(spark, data_dir)), encoder
    )
    return article_jobs.search_articles(collection_df, encoder, text, k, decimals=5)


def article_upsert_and_search(
    spark: SparkSession, data_dir: str, since: date = WEEK_START, k: int = 5
) -> DataFrame:
    """Index the older articles, upsert the week's new ones, and search for the smoke-test query and the new titles."""
    warehouse = Warehouse.scratch(spark)
    prepared_df = written_out(prepare_articles(_read_articles(spark, data_dir)))
    older_df, new_df = article_jobs.split_by_publication(prepared_df, since)
    article_jobs.build_article_index(older_df, warehouse, hashed=True)
    article_jobs.upsert_articles(new_df, warehouse)
    new_titles_df = article_jobs.split_by_publication(
        _read_articles(spark, data_dir), since
    )[1].select("title")
    return article_jobs.search_texts(
        article_jobs.create_query_df(spark, [QUERY_TEXT]).union(new_titles_df),
        warehouse,
        k,
    )


def article_search_pretrained(
    spark: SparkSession,
    data_dir: str,
    model_file: str,
    tokenizer_file: str,
    text: str = QUERY_TEXT,
    k: int = 5,
) -> DataFrame:
    """Run a semantic search over the articles with a caller-supplied sentence embedding model."""
    encoder = PretrainedEncoder(spark, model_file, tokenizer_file)
    prepared_df = prepare_articles(_read_articles(spark, data_dir))
    collection_df = article_jobs.index_articles(
        prepared_df, Warehouse.scratch(spark), encoder
    )
    return article_jobs.search_articles(collection_df, encoder, text, k)


def post_collection_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the post collection from the full request log."""
    warehouse = Warehouse.scratch(spark)
    vector_jobs.build_vector_table(
        warehouse, POSTS, get_logged_upserts(_read_vector_requests(spark, data_dir))
    )
    return warehouse.read(POSTS)


def upsert_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged upserts to a new collection, replacing by ID and rejecting invalid vectors."""
    warehouse = Warehouse.scratch(spark)
    vector_jobs.create_collection(warehouse, POSTS)
    vector_jobs.apply_upserts(
        warehouse, POSTS, get_logged_upserts(_read_vector_requests(spark, data_dir))
    )
    return _with_title(warehouse.read(POSTS)).drop("metadata")


def vector_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Run an exact top-k search against the final collection for each logged query."""
    requests_df = _read_vector_requests(spark, data_dir)
    hits_df = search.vector_top_k(
        build_collection_from_log(requests_df),
        get_logged_queries(requests_df),
        "query_seq",
        search.MatchConfig(k),
    )
    preview = preview_text(col("title")).alias("preview")
    return _with_title(hits_df).select(
        "query_seq", "hit_rank", "vector_id", "score", preview
    )


def vector_index_cells(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Cluster the collection's vectors into stable index cells and store them by cell."""
    cells_df = vector_jobs.publish_cells(
        Warehouse.scratch(spark),
        POSTS,
        build_collection_from_log(_read_vector_requests(spark, data_dir)),
        k,
    )
    return cells_df.select("vector_id", "cell", "distance")


def _build_post_index_warehouse(
    spark: SparkSession, data_dir: str, index_type: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    vector_jobs.publish_index(
        warehouse,
        POSTS,
        build_collection_from_log(_read_vector_requests(spark, data_dir)),
        index_type,
    )
    return warehouse


def vector_top_k_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Build and store a quantized index, then return each logged query's approximate top k with exact scores."""
    index = get_index(_build_post_index_warehouse(spark, data_dir, "codes"), POSTS)
    return index.search(
        get_logged_queries(_read_vector_requests(spark, data_dir)), "query_seq", k
    )


def related_vectors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the index to find five approximate nearest neighbors for each post in the collection."""
    return find_related_entries(
        vector_jobs.load_index(
            _build_post_index_warehouse(spark, data_dir, "tree"), POSTS
        )
    )


def vector_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the collection and index, apply logged deletes and upserts to both, and return rows with index state."""
    warehouse = Warehouse.scratch(spark)
    vector_jobs.build_vector_table(
        warehouse,
        POSTS,
        get_logged_upserts(_read_vector_requests(spark, data_dir)),
        index="tree",
    )
    vector_jobs.apply_changes(
        warehouse, POSTS, read_table(spark, data_dir, "vector_changes")
    )
    return with_index_state(
        warehouse.read(POSTS), vector_jobs.load_index(warehouse, POSTS)
    )
