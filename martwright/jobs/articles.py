"""Article search jobs: ingest a CSV file, build a vector collection and run text queries."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, to_json

from martwright import schemas
from martwright.functions.hashing import fingerprint
from martwright.functions.nested import metadata_title, parse_metadata
from martwright.functions.text import preview_text
from martwright.jobs.vectors import (
    ChangeReport,
    apply_upserts,
    write_collection,
    get_collection_table,
)
from martwright.models.articles import prepare_articles
from martwright.operators.columns import conform_columns
from martwright.operators.joins import distinct_keys, join_per_key
from martwright.session import cached, written_out
from martwright.sinks.exports import write_csv
from martwright.sinks.tables import materialize_table
from martwright.sinks.warehouse import Warehouse
from martwright.sources.csv_files import count_lines, read_csv_inferred, read_csv_typed
from martwright.vectors.encoders import Encoder, HashingEncoder, embed_text
from martwright.vectors.search import MatchConfig, vector_top_k
from martwright.vectors.stored import get_index
from martwright.vectors.topics import TopicEncoder, learn_topics

log = logging.getLogger(__name__)

COLLECTION = "article_vectors"
ENCODER = "article_encoder"
LANDED = "articles_landed"
PREPARED = "articles_prepared"

_HASHING_DIMENSION_KEY = "hashing_dimension"


def land_articles(articles: DataFrame, warehouse: Warehouse) -> str:
    """Publish article records as CSV files and return the output directory."""
    with warehouse.load(LANDED) as load:
        output_dir = load.folder(LANDED)
        load.row_counts[LANDED] = write_csv(articles, output_dir)
    return output_dir


def preprocess_articles(csv_path: str, warehouse: Warehouse) -> DataFrame:
    """Add IDs and search text to landed articles, publish them as CSV, and return the published rows."""
    log.info(
        "%d lines have landed in %s", count_lines(warehouse.spark, csv_path), csv_path
    )
    landed = read_csv_inferred(
        warehouse.spark, csv_path, text_columns=("url", "title", "subtitle", "topic")
    )
    with cached(conform_columns(landed, schemas.ARTICLES)) as articles, warehouse.load(
        PREPARED
    ) as load:
        load.row_counts[PREPARED] = write_csv(
            prepare_articles(articles).drop("search_text"), load.folder(PREPARED)
        )
    schema = f"id string, {schemas.ARTICLES}, metadata string"
    stored = read_csv_typed(
        warehouse.spark, warehouse.folder(PREPARED), schema, multiline=True
    )
    # CSV does not distinguish empty strings from nulls.
    filled = stored.fillna("", ["title", "subtitle"]).withColumn(
        "metadata", parse_metadata(col("metadata"))
    )
    return filled.withColumn("search_text", col("metadata")["title"])


def train_encoder(articles: DataFrame, warehouse: Warehouse) -> TopicEncoder:
    """Train an encoder on the articles' search text and persist it for encoding queries later."""
    return TopicEncoder(
        materialize_table(warehouse, ENCODER, learn_topics(articles, "search_text"))
    )


def load_encoder(warehouse: Warehouse) -> Encoder:
    """Load the encoder saved by ``train_encoder`` or ``build_article_index``."""
    encoder_dir = warehouse.folder(ENCODER)
    if _HASHING_DIMENSION_KEY in warehouse.files.names(encoder_dir):
        return HashingEncoder(
            int(warehouse.files.read(f"{encoder_dir}/{_HASHING_DIMENSION_KEY}"))
        )
    return TopicEncoder(warehouse.read(ENCODER))


def article_vectors(prepared: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed prepared articles and return them as vector collection entries."""
    embedded = embed_text(prepared, "search_text", encoder)
    return embedded.select(
        col("id").alias("vector_id"),
        "seq",
        "embedding",
        to_json("metadata").alias("metadata"),
    )


def index_articles(
    prepared: DataFrame,
    warehouse: Warehouse,
    encoder: Encoder,
    collection: str = COLLECTION,
) -> DataFrame:
    """Rebuild a vector collection from prepared articles and return the stored table."""
    with cached(article_vectors(prepared, encoder)) as entries, warehouse.load(
        collection
    ) as load:
        write_collection(load, collection, entries, encoder.dim, unique_ids=True)
    return warehouse.read(collection)


def build_article_index(
    prepared: DataFrame, warehouse: Warehouse, hashed: bool = False
) -> dict[str, int]:
    """Atomically write the encoder, collection and search index, and return row counts per table.

    By default, a trained encoder produces dense vectors with a tree index. With ``hashed``, feature hashing
    produces sparse vectors with an inverted index.
    """
    with warehouse.load(COLLECTION) as load:
        if hashed:
            encoder, index_type = HashingEncoder(), "postings"
            warehouse.files.write(
                f"{load.folder(ENCODER)}/{_HASHING_DIMENSION_KEY}", str(encoder.dim)
            )
        else:
            encoder, index_type = (
                TopicEncoder(
                    load.replace(ENCODER, learn_topics(prepared, "search_text"))
                ),
                "tree",
            )
        with cached(article_vectors(prepared, encoder)) as entries:
            write_collection(
                load,
                COLLECTION,
                entries,
                encoder.dim,
                unique_ids=True,
                index=index_type,
            )
    return load.row_counts


def split_by_publication(
    prepared: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split articles into those published before ``cutoff_date`` (or undated) and those published on or after it."""
    is_new = coalesce(col("published_on") >= lit(cutoff_date), lit(False))
    return prepared.filter(~is_new), prepared.filter(is_new)


def upsert_articles(prepared: DataFrame, warehouse: Warehouse) -> ChangeReport:
    """Embed the given articles with the stored encoder and upsert them into the collection and its index."""
    with cached(article_vectors(prepared, load_encoder(warehouse))) as entries:
        report = apply_upserts(warehouse, COLLECTION, entries)
    log.info(
        "%d articles were upserted by writing %d rows",
        report.upserted,
        sum(report.written.values()),
    )
    return report


def refresh_article_index(
    prepared: DataFrame,
    warehouse: Warehouse,
    encoder: Encoder,
    collection: str = COLLECTION,
) -> int:
    """Embed and upsert only the articles that are new or whose text has changed, and return the count.

    ``encoder`` must be the one that built the collection. IDs are row positions in the file, so this
    raises ``ValueError`` if articles were removed, or inserted anywhere other than at the end.
    """
    stored_text = metadata_title(col("metadata")).alias("search_text")
    indexed = warehouse.read(collection).select(
        col("vector_id").alias("id"), "seq", stored_text
    )
    if not indexed.join(prepared, ["id", "seq"], "left_anti").isEmpty():
        raise ValueError(
            f"articles were removed or renumbered since {collection} was built; rebuild it"
        )
    with cached(
        article_vectors(
            prepared.join(indexed, ["id", "search_text"], "left_anti"), encoder
        )
    ) as entries:
        return apply_upserts(warehouse, collection, entries).upserted


def create_query_df(spark: SparkSession, query_texts: Sequence[str]) -> DataFrame:
    """Build the input DataFrame for ``search_texts`` from a small list of query strings."""
    return spark.range(0, 1, 1, 1).select(
        explode(lit(list(query_texts))).alias("query_text")
    )


def search_texts(query_texts: DataFrame, warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Return the top ``k`` articles per distinct ``query_text``, using only the stored encoder, index and metadata."""
    unique_texts = written_out(
        distinct_keys(query_texts, "query_text").withColumn(
            "asker", fingerprint(col("query_text"))
        )
    )
    queries = unique_texts.select(
        "asker", load_encoder(warehouse).embed(col("query_text")).alias("query")
    )
    hits = written_out(
        get_index(warehouse, COLLECTION).search(written_out(queries), "asker", k)
    )
    preview = preview_text(metadata_title(col("metadata"))).alias("preview")
    previews = (
        get_collection_table(warehouse, COLLECTION)
        .lookup(hits)
        .select("vector_id", preview)
    )
    results = join_per_key(hits.join(unique_texts, "asker"), previews, ["vector_id"])
    return results.select(
        "query_text", "hit_rank", col("vector_id").alias("id"), "score", "preview"
    )


def search_articles(
    entries: DataFrame,
    encoder: Encoder,
    query_text: str,
    k: int = 5,
    decimals: int | None = None,
) -> DataFrame:
    """Return the ``k`` nearest entries with previews, using brute-force search. Ties go to the lowest ``seq``."""
    query = entries.sparkSession.range(0, 1, 1, 1).select(
        "id", encoder.embed(lit(query_text)).alias("query")
    )
    hits = vector_top_k(
        entries, query, "id", MatchConfig(k, tie_break="seq", decimals=decimals)
    )
    preview = preview_text(metadata_title(col("metadata"))).alias("preview")
    return hits.select("hit_rank", col("vector_id").alias("id"), "score", preview)


def run_article_search(
    csv_path: str,
    warehouse: Warehouse,
    query_text: str,
    k: int = 5,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Preprocess and index all articles, then run a query. Train an encoder if none is provided."""
    with cached(
        preprocess_articles(csv_path, warehouse).select(
            "id", "seq", "metadata", "search_text"
        )
    ) as prepared:
        encoder = encoder or train_encoder(prepared, warehouse)
        entries = index_articles(prepared, warehouse, encoder)
    return search_articles(entries, encoder, query_text, k)
