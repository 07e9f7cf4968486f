"""Command-line interface with one subcommand per scheduled job, plus ``query`` for predefined queries.

A job exits with status 1 if a data test or key check blocks any output, so a scheduler can detect the failure.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright import schemas
from martwright.forecasting.forecasters import FORECASTERS
from martwright.jobs import articles, catalog, prices, session_repair, sessions, vectors
from martwright.models.views import STAGING_VIEWS
from martwright.operators.columns import empty_table
from martwright.session import build_session
from martwright.sinks import views
from martwright.sinks.tables import compact_table, register_in_catalog
from martwright.sinks.warehouse import Warehouse
from martwright.sources.session_files import stream_landing
from martwright.sources.tables import read_table, read_tables
from martwright.streaming.runner import read_parquet_stream
from martwright.streaming.sessions import (
    count_sessions_hourly,
    load_session_files,
    track_session_times,
)
from martwright.streaming.tracks import watch_popularity
from martwright.streaming.vectors import maintain_collection, serve_queries
from martwright.vectors.collection import get_logged_upserts
from martwright.vectors.stored import INDEX_KINDS

QUERY_MODULES = "catalog_loads catalog_marts checks cleaning histories prices search sessions streams".split()

STREAMS = {
    "hourly-sessions": (count_sessions_hourly, schemas.SESSION_TIMESTAMP),
    "session-times": (track_session_times, schemas.SESSION_TIMESTAMP),
    "popularity-changes": (watch_popularity, schemas.TRACKS),
    "vector-upserts": (maintain_collection, schemas.VECTOR_REQUESTS),
    "vector-queries": (serve_queries, schemas.VECTOR_REQUESTS),
}

OPTIONS = {
    "data": {"required": True, "help": "folder of the source tables"},
    "landing": {"required": True, "help": "folder of the delivered CSV files"},
    "day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the run date, as YYYY-MM-DD",
    },
    "artist": {"help": "load only this artist id"},
    "names": {"required": True, "nargs": "+", "help": "the artists' names"},
    "symbols": {"nargs": "+", "help": "load only these symbols"},
    "sql": {
        "required": True,
        "help": "a query over the warehouse's tables and published views",
    },
    "model": {"choices": FORECASTERS, "default": "theta"},
    "periods": {"type": int, "default": 7},
    "conformal": {
        "action": "store_true",
        "help": "calibrate the bounds on past errors instead of taking normal ones",
    },
    "text": {"required": True, "nargs": "+", "help": "what to search for"},
    "hashed": {
        "action": "store_true",
        "help": "match words by hashing them, instead of learning an encoder",
    },
    "since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first day of publication to take in",
    },
    "collection": {"default": "posts", "help": "the name of the vector collection"},
    "index": {
        "choices": INDEX_KINDS,
        "default": "tree",
        "help": "postings for sparse vectors, else tree or codes",
    },
    "k": {"type": int, "default": 5, "help": "how many hits to show"},
    "stream": {"required": True, "choices": STREAMS},
    "arrivals": {"required": True, "help": "folder in which the Parquet files arrive"},
    "every": {
        "help": "keep running, with a batch this often (such as '1 minute'); by default stop when caught up"
    },
}


def refresh_catalog(warehouse: Warehouse, data: str, day: date) -> bool:
    """Load the raw music tables, build and test the marts, and snapshot popularity."""
    return catalog.refresh_catalog(
        read_table(warehouse.spark, data, "api_responses"), warehouse, day
    ).snapshot_taken


def load_discography(warehouse: Warehouse, data: str, artist: str | None) -> None:
    """Reload the discography table."""
    catalog.load_discography(
        read_table(warehouse.spark, data, "api_responses"), warehouse, artist
    )


def load_discography_by_name(warehouse: Warehouse, data: str, names: list[str]) -> None:
    """Reload tracks for the named artists and show the names for which no tracks were loaded."""
    responses_df, artist_df = read_tables(
        warehouse.spark, data, "api_responses", "artist"
    )
    status_df = catalog.load_discography_by_name(
        responses_df, artist_df, warehouse, names
    )
    status_df.filter("status <> 'loaded'").select("request", "status").show(
        len(names), truncate=False
    )


def list_missing_details(warehouse: Warehouse, data: str, day: date) -> None:
    """Publish the list of albums, tracks and artists that need to be refetched."""
    catalog.publish_refetch_list(
        read_table(warehouse.spark, data, "api_responses"), warehouse, day
    )


def ingest_sessions(warehouse: Warehouse, landing: str) -> bool:
    """Ingest new session deliveries and publish the summary after validating its keys."""
    report = sessions.session_ingest(landing, warehouse)
    return not (
        report.deliveries.refused
        or report.deliveries.stray_files
        or report.refused_summaries
    )


def refresh_sessions(warehouse: Warehouse, landing: str, day: date) -> bool:
    """Load user_session_channel.csv and session_timestamp.csv, then build, test and snapshot the summary."""
    report = sessions.refresh_sessions(landing, warehouse, day)
    return report.loaded and report.snapshot_taken


def extend_summary(warehouse: Warehouse, day: date) -> None:
    """Incrementally update the session summary with records completed by loads since the last run."""
    sessions.create_raw_tables(warehouse)
    if not warehouse.exists(sessions.GROWING_SUMMARY):
        sessions.init_incremental_summary(
            empty_table(warehouse.spark, schemas.SESSION_HISTORY), warehouse
        )
    sessions.extend_summary(*sessions.raw_tables(warehouse), warehouse, day)


def snapshot_sessions(warehouse: Warehouse, day: date) -> bool:
    """Build and test the session summary and merge it into its history table."""
    sessions.create_raw_tables(warehouse)
    return sessions.build_test_snapshot(*sessions.raw_tables(warehouse), warehouse, day)


def repair_sessions(warehouse: Warehouse) -> None:
    """Quarantine raw session rows that violate key constraints and republish the summary."""
    session_repair.repair_session_keys(warehouse)


def refresh_quotes(warehouse: Warehouse, data: str) -> None:
    """Reload the quote table."""
    prices.refresh_quotes(read_table(warehouse.spark, data, "api_responses"), warehouse)


def refresh_prices(
    warehouse: Warehouse, data: str, day: date, symbols: list[str] | None
) -> None:
    """Append new daily bars and apply retention."""
    prices.daily_price_refresh(
        read_table(warehouse.spark, data, "price_feed"), warehouse, day, symbols=symbols
    )


def correct_prices(warehouse: Warehouse, data: str) -> None:
    """Apply the late-arriving and corrected bars that the daily load ignores."""
    prices.apply_corrections(read_table(warehouse.spark, data, "price_feed"), warehouse)


def publish_indicators(warehouse: Warehouse) -> None:
    """Publish returns, averages, volatility, drawdown and relative strength for the stored prices."""
    prices.publish_indicators(warehouse.read(prices.PRICES), warehouse)


def train_forecast(warehouse: Warehouse, model: str) -> None:
    """Fit, evaluate and store one model per symbol."""
    prices.train_price_models(warehouse.read(prices.PRICES), warehouse, model)


def publish_forecast(warehouse: Warehouse, periods: int, conformal: bool) -> None:
    """Generate forecasts from the stored models and publish them with the historical closing prices."""
    prices.publish_price_forecast(
        warehouse.read(prices.PRICES), warehouse, periods, conformal=conformal
    )


def index_articles(warehouse: Warehouse, landing: str, hashed: bool) -> None:
    """Preprocess landed articles and rebuild their encoder, vector collection and search index."""
    articles.build_article_index(
        articles.preprocess_articles(landing, warehouse), warehouse, hashed
    )


def upsert_articles(warehouse: Warehouse, landing: str, since: date) -> None:
    """Encode landed articles published on or after a date and upsert them into the collection and its index."""
    _, new_articles_df = articles.split_by_publication(
        articles.preprocess_articles(landing, warehouse), since
    )
    articles.upsert_articles(new_articles_df, warehouse)


def refresh_article_index(warehouse: Warehouse, landing: str) -> None:
    """Refresh the collection using the stored encoder, encoding only new and changed articles."""
    articles_df = articles.preprocess_articles(landing, warehouse)
    articles.refresh_article_index(
        articles_df, warehouse, articles.load_encoder(warehouse)
    )


def search_articles(warehouse: Warehouse, text: list[str], k: int) -> None:
    """Search the stored index and show the top-k articles for each query text."""
    hits_df = articles.search_texts(
        articles.create_query_df(warehouse.spark, text), warehouse, k
    )
    hits_df.orderBy("query_text", "hit_rank").show(k * len(text), truncate=False)


def upsert_vectors(warehouse: Warehouse, data: str, collection: str) -> None:
    """Apply upserts from the request log to a vector collection and its index, creating the collection if needed."""
    if not warehouse.exists(collection):
        vectors.create_collection(warehouse, collection)
    vectors.apply_upserts(
        warehouse,
        collection,
        get_logged_upserts(read_table(warehouse.spark, data, "vector_requests")),
    )


def index_vectors(warehouse: Warehouse, collection: str, index: str) -> None:
    """Rebuild the search index of a vector collection."""
    vectors.publish_index(warehouse, collection, warehouse.read(collection), index)


def change_vectors(warehouse: Warehouse, data: str, collection: str) -> None:
    """Apply deletes and subsequent upserts from the change log to a vector collection and its index."""
    vectors.apply_changes(
        warehouse, collection, read_table(warehouse.spark, data, "vector_changes")
    )


def search_vectors(warehouse: Warehouse, data: str, collection: str, k: int) -> None:
    """Run queries from the request log against a collection's index and store the results."""
    vectors.answer_queries(
        warehouse, collection, read_table(warehouse.spark, data, "vector_requests"), k
    )


def stream_table(
    warehouse: Warehouse, stream: str, arrivals: str, every: str | None
) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    job, schema = STREAMS[stream]
    job(
        read_parquet_stream(warehouse.spark, arrivals, schema), warehouse, every=every
    ).awaitTermination()


def stream_session_files(warehouse: Warehouse, landing: str, every: str | None) -> None:
    """Load session files as they land, setting bad lines aside. Use this or ingest-sessions, not both."""
    load_session_files(
        stream_landing(warehouse.spark, landing), warehouse, every
    ).awaitTermination()


def publish_views(warehouse: Warehouse) -> None:
    """Publish the staging and training views to the warehouse for run-sql and other downstream consumers."""
    views.publish_views(warehouse, STAGING_VIEWS)


def run_sql(warehouse: Warehouse, sql: str) -> None:
    """Show the result of a query over the current tables and the published views."""
    views.query_warehouse(warehouse, sql).show(truncate=False)


def compact_tables(warehouse: Warehouse) -> None:
    """Compact every table fragmented by appends. Must not run concurrently with other writers."""
    for table in warehouse.tables():
        compact_table(warehouse, table)


JOBS = (
    refresh_catalog,
    load_discography,
    load_discography_by_name,
    list_missing_details,
    ingest_sessions,
    refresh_sessions,
    extend_summary,
    snapshot_sessions,
    repair_sessions,
    refresh_quotes,
    refresh_prices,
    correct_prices,
    publish_indicators,
    train_forecast,
    publish_forecast,
    index_articles,
    upsert_articles,
    refresh_article_index,
    search_articles,
    upsert_vectors,
    index_vectors,
    change_vectors,
    search_vectors,
    stream_table,
    stream_session_files,
    publish_views,
    run_sql,
    compact_tables,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions in ``martwright.plans``, keyed by name."""
    queries = {}
    for module in (
        importlib.import_module(f"martwright.plans.{name}") for name in QUERY_MODULES
    ):
        for name, query in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(query)
            required = [
                param.name
                for param in signature.parameters.values()
                if param.default is param.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
                and name[0] != "_"
            ):
                queries[name] = query
    return queries


def _get_job_options(job: Callable) -> list[str]:
    return [name for name in inspect.signature(job).parameters if name != "warehouse"]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--warehouse", required=True, help="root folder of the published tables"
        )
        job_parser.add_argument(
            "--database",
            help="also expose the tables as views in this catalog database",
        )
        for name in _get_job_options(job):
            job_parser.add_argument(f"--{name}", **OPTIONS[name])
    queries = discover_queries()
    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query and show or save its result.",
        epilog="\n".join(
            f"{name}\n    {function.__doc__}" for name, function in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(job=None)
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument("--data", **OPTIONS["data"])
    query_parser.add_argument(
        "--out", help="write the result as Parquet to this new folder"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = spark or build_session()
    if args.job is None:
        result_df = discover_queries()[args.name](spark, args.data)
        if args.out:
            result_df.write.parquet(args.out)
        else:
            result_df.show()
        return 0
    warehouse = Warehouse(spark, args.warehouse)
    passed = args.job(
        warehouse, **{name: getattr(args, name) for name in _get_job_options(args.job)}
    )
    if args.database:
        register_in_catalog(warehouse, args.database)
    return 1 if passed is False else 0
