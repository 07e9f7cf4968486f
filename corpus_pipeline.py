"""Corpus pipeline: quality filtering, near-duplicate removal, pseudonymisation, domain mixing and tokenisation.

Each stage takes the Spark session, the previous stage's output and the source table directory.
All but the last return the ``documents`` schema. Every stage drops extra input columns regardless of
their names, processes texts without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from martwright.llm import mixing
from martwright.llm.bpe import BytePairCodec, encode_with_round_trip_check
from martwright.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from martwright.llm.quality import drop_low_quality, build_language_references
from martwright.llm.queries import TARGET_WEIGHTS, read_corpus_table, get_surrogate_key
from martwright.llm.surrogates import replace_personal_data
from martwright.session import written_out

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language.

    Null and empty texts are dropped. Documents with a null language form their own reference group.
    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs.select(*COLUMNS), build_language_references(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster connected by a similarity of at least 0.8.

    Texts without words and rows with a null id never match and are kept. Other duplicate rows are deduplicated.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), SimilarityConfig(threshold=0.8, shingle_words=5)
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts.

    All rows are kept, including those with nulls or empty text. Duplicate rows get identical output text.
    """
    pseudonymised_df = replace_personal_data(
        docs.select(*COLUMNS), get_surrogate_key(spark)
    )
    n_chars = when(size("surrogates") > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymised_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain weights while preserving the corpus size.

    Languages without a target weight keep their current share. A null language is inferred from the text, null
    or empty text counts as zero tokens, and duplicate rows are sampled identically. If the fit does not converge,
    the closest mixture found is returned, with per-domain ``missed_tokens`` in the ``lang`` column's metadata.
    """
    classifier = mixing.train_domain_classifier(docs, domain="lang")
    posteriors_df = written_out(
        mixing.with_domain_posteriors(docs.select(*COLUMNS), classifier)
    )
    mixture = mixing.fit_rates(
        posteriors_df, classifier.domains, TARGET_WEIGHTS, unlisted="keep"
    )
    mixed_df = mixing.repeat_rows(mixture.documents, mixing.sample_copy_count()).select(
        *COLUMNS
    )
    return (
        mixed_df
        if mixture.converged
        else mixed_df.withMetadata("lang", {"missed_tokens": mixture.missed_tokens})
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids, token count, and whether decoding reproduces the text.

    All rows are kept, including duplicates. Null or empty text yields no tokens.
    """
    encoded_df = encode_with_round_trip_check(
        docs.select(*COLUMNS), BytePairCodec.from_file()
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, "round_trips"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("pii_surrogates", pseudonymise),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written_out(stage(spark, docs, sf_dir))
    return docs
