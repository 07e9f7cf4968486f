"""Predefined corpus queries. Each takes a Spark session and a data directory, and runs over a full table."""

from __future__ import annotations

from dataclasses import replace

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    concat_ws,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from martwright.llm import mixing, starter_labels
from martwright.llm.batches import make_sliced_udf, flatten_lists
from martwright.llm.bpe import BytePairCodec, decode_ids, encode_texts
from martwright.llm.columns import with_struct_fields
from martwright.llm.filter_audit import (
    audit_filters,
    evaluate_text_filters,
    flag_exact_duplicates,
)
from martwright.llm.main_text import extract_main_text, train_block_tree
from martwright.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from martwright.llm.neighbours import nearest_neighbours
from martwright.llm.quality import evaluate_quality, build_language_references
from martwright.llm.secret_scans import (
    KNOWN_PATTERNS,
    RANDOM,
    scan_secrets,
    train_secret_scanner,
)
from martwright.llm.starter_pages import generate_labelled_pages
from martwright.llm.surrogates import replace_personal_data
from martwright.llm.token_counts import length_histogram, length_profile
from martwright.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    estimate_word_frequencies,
    classify_urls,
    train_url_classifier,
)
from martwright.llm.voronoi_join import exact_top_k
from martwright.session import written_out
from martwright.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
}
URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)
TARGET_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
QUERY_ID_MODULUS = 50
AUDITED_FILTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "symbols",
    "E": "copy",
}

SURROGATE_KEY_SETTING = "spark.martwright.surrogates.secret"
# Anyone with the key can run a dictionary attack on the original values, so this public key is for testing only.
TRIAL_SURROGATE_KEY = "for trials only"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the secret key configured under ``SURROGATE_KEY_SETTING``, falling back to the trial key."""
    return spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct document length in tokens, its quantile and the tokens left at that context limit."""
    return length_profile(
        length_histogram(
            read_corpus_table(spark, data_dir, "documents"), BytePairCodec.from_file()
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_RULES``, falling back to a word-based classifier."""
    classifier = train_url_classifier(
        starter_labels.generate_labelled_urls(spark),
        estimate_word_frequencies(BytePairCodec.from_file()),
    )
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), classifier, URL_RULES
    )
    words = array_join("words", " ").alias("words")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_odds", words
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    tree = train_block_tree(generate_labelled_pages(spark))
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"), tree)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each embedding whose id is divisible by ``QUERY_ID_MODULUS``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0), embeddings, k=5
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, and report the number and kinds of replacements."""
    pseudonymised = replace_personal_data(
        read_corpus_table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )
    kinds = array_join(sort_array(array_distinct("surrogates.kind")), ",").alias(
        "kinds"
    )
    return pseudonymised.select(
        "doc_id", "text", size("surrogates").cast("bigint").alias("n_replaced"), kinds
    )


def _id_digests(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    packed = ids.astype("<u4")
    return pa.array(
        [
            hashlib.sha256(packed[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids (32-bit little-endian) and decoded text."""
    codec = BytePairCodec.from_file()
    decoded = decode_ids(
        encode_texts(read_corpus_table(spark, data_dir, "documents"), codec), codec
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        make_sliced_udf(_id_digests, "string")(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(threshold=0.85),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and pass/fail flags against references built from the full corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(docs, build_language_references(docs))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain posteriors, sampling rate and copy count to mix sources to ``TARGET_WEIGHTS``.

    Domains are languages: ``lang`` provides the training labels, but documents count towards their predicted languages.
    Languages without a weight keep their share. ``miss_<domain>`` is the overall deviation from the target, in tokens.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = mixing.train_domain_classifier(docs, domain="lang")
    classified = mixing.with_domain_posteriors(docs, classifier).select(
        "doc_id", "source", "n_tokens", "posteriors"
    )
    mixture = mixing.fit_rates(
        written_out(classified), classifier.domains, TARGET_WEIGHTS, unlisted="keep"
    )
    domain_index = {name: i for i, name in enumerate(classifier.domains)}
    return mixture.documents.select(
        "doc_id",
        "source",
        "n_tokens",
        *(
            zeroifnull(get("posteriors", domain_index.get(name, -1))).alias(f"p_{name}")
            for name in TARGET_WEIGHTS
        ),
        "rate",
        mixing.sample_copy_count().alias("copies"),
        lit(mixture.converged).alias("targets_met"),
        *(
            lit(mixture.missed_tokens.get(name, 0.0)).alias(f"miss_{name}")
            for name in TARGET_WEIGHTS
        ),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the known patterns' full-match spans, and all spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    samples = starter_labels.generate_labelled_strings(
        spark, estimate_word_frequencies(BytePairCodec.from_file())
    )
    samples = samples.union(written_out(starter_labels.sample_non_random_strings(docs)))
    scanned = scan_secrets(
        docs, replace(train_secret_scanner(samples), whole_matches=True)
    )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in KNOWN_PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(RANDOM),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five inner products for each embedding whose id is divisible by ``QUERY_ID_MODULUS``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return exact_top_k(
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0), embeddings, k=5
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic documents each of ``AUDITED_FILTERS`` removes, per source and filter order."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    flagged = flag_exact_duplicates(with_struct_fields(docs, evaluate_text_filters()))
    label_aggs = [
        bool_or(col(label) == 1).alias(name)
        for name, label in (("good", "quality"), ("toxic", "toxic"))
    ]
    labels = (
        read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    )
    failure_flags = {letter: col(name) for letter, name in AUDITED_FILTERS.items()}
    class_flags = {name: col(name) for name in ("good", "toxic")}
    return audit_filters(
        flagged.join(labels, "doc_id", "left"), failure_flags, class_flags
    )
