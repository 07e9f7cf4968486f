"""Test BPE against the tokenizers library, and token length statistics against plain Python calculations."""

import hashlib
import math
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from martwright.llm import queries
from martwright.llm.batches import slices
from martwright.llm.bpe import DEFAULT_FILE, BytePairCodec, decode_ids, encode_texts
from martwright.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    compute_truncation_stats,
)
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, prose, create_df

TEXT_FRAGMENTS = [
    *" \n\t\r'aAsdtmé1٣!_\xa0\u2003\x1c\x85日😀\u0301",
    "re",
    "ll",
    "ve",
    "aaa",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_reference_and_round_trips(codec, library, batch):
    ids = codec.encode(pa.array(batch))
    assert ids.to_pylist() == encode_with_reference(library, batch)
    assert codec.count(pa.array(batch)).to_pylist() == [
        len(token_ids) for token_ids in ids.to_pylist()
    ]
    assert codec.decode(ids).to_pylist() == batch


def test_very_long_word_matches_reference_encoding(codec, library):
    word = prose(2, 5000).replace(" ", "")
    assert codec.encode(pa.array([word])).to_pylist() == encode_with_reference(
        library, [word]
    )


def test_slices_limit_size_without_splitting_rows():
    chunks = slices(pa.array(["ab", "c", None, "defgh", "i"]), most=3)
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["ab", "c", None],
        ["defgh"],
        ["i"],
    ]


def test_edge_case_texts_round_trip_and_existing_output_columns_are_replaced(
    odd_docs, codec, library
):
    docs = odd_docs.withColumns({"token_ids": lit("old"), "decoded": lit(1)})
    result = decode_ids(encode_texts(docs, codec), codec)
    expected = [
        (i, text, ids, text or "")
        for i, (text, ids) in enumerate(
            zip(EDGE_CASE_TEXTS, encode_with_reference(library, EDGE_CASE_TEXTS))
        )
    ]
    assert collect_rows(result) == expected and "Exchange" not in get_physical_plan(
        result
    )
    assert decode_ids(encode_texts(docs.limit(0), codec), codec).count() == 0


def test_decode_handles_null_invalid_and_truncated_token_ids(spark, codec, library):
    partial_char_ids = encode_with_reference(library, ["a😀"])[0][:-1]
    rows = [(0, None), (1, [64, None, -5, 10**6, 65]), (2, partial_char_ids)]
    decoded = decode_ids(create_df(spark, "id int, token_ids array<int>", rows), codec)
    assert collect_rows(decoded, "id", "decoded") == [
        (0, ""),
        (1, "ab"),
        (2, library.decode(partial_char_ids)),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_digests(spark, medium_dir, texts, library):
    def digest(data):
        return hashlib.sha256(data).hexdigest()

    assert collect_rows(queries.token_round_trips(spark, medium_dir)) == sorted(
        (
            doc_id,
            len(ids),
            digest(struct.pack(f"<{len(ids)}I", *ids)),
            digest(text.encode()),
        )
        for (doc_id, text), ids in zip(
            texts.items(), encode_with_reference(library, texts.values())
        )
    )


def test_length_profile_gives_exact_truncation_stats_and_quantiles(
    spark, medium_dir, texts, library
):
    lengths = sorted(map(len, encode_with_reference(library, texts.values())))
    profile = queries.token_length_profile(spark, medium_dir)
    rows = profile.collect()
    assert sorted(row.n_tokens for row in rows) == sorted(set(lengths))
    for row in rows:
        lengths_at_least = [length for length in lengths if length >= row.n_tokens]
        assert (row.documents_at_least, row.tokens_at_least) == (
            len(lengths_at_least),
            sum(lengths_at_least),
        )
        assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )

    limits = [0, 1, 512, lengths[500], 4096, 10**9]
    probabilities = [0.25, 0.5, 0.99, 1.0]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert collect_rows(compute_truncation_stats(profile, limits)) == sorted(
        (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in retained_tokens
    )
    expected = [(p, lengths[math.ceil(p * len(lengths)) - 1]) for p in probabilities]
    assert collect_rows(length_quantiles(profile, probabilities)) == expected


def test_length_histogram_counts_edge_case_and_duplicate_rows(odd_docs, codec, library):
    lengths = [len(ids) for ids in encode_with_reference(library, EDGE_CASE_TEXTS)]
    docs = odd_docs.union(odd_docs).withColumns(
        {"n_tokens": lit(7), "documents": lit(None)}
    )
    assert collect_rows(length_histogram(docs, codec)) == sorted(
        {(n, 2 * lengths.count(n)) for n in lengths}
    )
    assert length_profile(length_histogram(docs.limit(0), codec)).count() == 0
