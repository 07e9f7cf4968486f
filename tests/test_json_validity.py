"""Tests for JSON validation in a Spark session without the recommended settings. Malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, concat, length, lit, repeat

from martwright.functions.nested import parse_json_path
from martwright.plans import catalog_loads, search
from tests.awkward import write_tables
from tests.compare import collect_rows

INVALID_SUFFIXES = ["}]", "}] junk", ',"x":1', "]", ",1", ',"x"]', " {}"]


@pytest.fixture
def plain_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    return session


def test_rejects_trailing_content_but_accepts_duplicate_keys(plain_session, tmp_path):
    document = '{"tracks":[{"id":"t"}]}'
    payloads = [
        document,
        '{"k":1,"k":2,"tracks":[{"id":"t"}]}',
        *(document + suffix for suffix in INVALID_SUFFIXES),
    ]
    rows = [
        (seq, datetime(2025, 5, 9), "tracks", None, None, 200, payload)
        for seq, payload in enumerate(payloads)
    ]
    counts = catalog_loads.landing_counts(
        plain_session, write_tables(tmp_path, {"api_responses": rows})
    )
    assert collect_rows(counts, "unreadable", "entries") == [(len(INVALID_SUFFIXES), 2)]


def test_titles_are_extracted_only_from_valid_metadata(plain_session, tmp_path):
    payloads = [
        '{"title":"x","k":1,"k":2}',
        *('{"title":"x"}' + suffix for suffix in INVALID_SUFFIXES),
    ]
    rows = [
        (seq, "upsert", str(seq), [0.5] * 384, metadata)
        for seq, metadata in enumerate(payloads)
    ]
    upserted_df = search.upsert_vectors(
        plain_session, write_tables(tmp_path, {"vector_requests": rows})
    )
    assert [title for _, title in collect_rows(upserted_df, "seq", "title")] == [
        "x",
        *[None] * len(INVALID_SUFFIXES),
    ]


def test_document_exceeding_parser_limit_fails_job(spark):
    oversized_json = concat(
        lit('{"a":"'), repeat(lit("x"), (col("id") + 21_000_000).cast("int")), lit('"}')
    )
    with pytest.raises(Exception, match="could not be read"):
        spark.range(1).select(
            length(parse_json_path(oversized_json, ".a", "string"))
        ).collect()
