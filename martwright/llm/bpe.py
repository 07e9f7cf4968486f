"""Byte-level BPE encoding and decoding in batched merge rounds.

The distinct words in a few megabytes of text are stored in one flat symbol array. Each round merges the
lowest-ranked pair in every word, looking up ranks by binary search over the sorted pair keys. No shuffle is
needed, and the only shared data is the vocabulary, whose size is fixed by the tokenizer file.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martwright.llm.batches import (
    make_sliced_udf,
    unflatten_strings,
    unflatten_lists,
    flatten_strings,
    flatten_lists,
    sizes_to_offsets,
)
from martwright.llm.columns import sanitize_text, with_struct_fields
from martwright.llm.word_starts import find_word_starts

DEFAULT_FILE = "byte_bpe_50k.json"

_NO_MERGE = np.iinfo(np.int32).max


def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes: visible Latin-1 bytes are unchanged, the rest are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    unsupported += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    ) != ("BPE", "ByteLevel", True) or any(unsupported):
        raise ValueError(
            "only plain byte-level BPE files, without normalizer, affixes or dropout, are supported"
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class BytePairCodec:
    """Byte-level BPE tokenizer that stores its vocabulary and merge rules as arrays."""

    tokens: pa.Array
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    sorted_keys: np.ndarray
    rank_of_key: np.ndarray
    id_of_rank: np.ndarray
    occurs_in_token: np.ndarray

    @classmethod
    def from_file(cls, path: str | None = None) -> BytePairCodec:
        """Load a ``tokenizer.json`` file, defaulting to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory."""
        spec = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_token |= {token_id: token for token, token_id in special_ids.items()}
        tokens = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 2)
            ],
            pa.large_binary(),
        )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        left, right, merged = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32)
            .reshape(-1, 3)
            .T
        )
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        data, offsets = flatten_strings(tokens)
        occurs_in_token = np.zeros((256, 256), bool)
        occurs_in_token[data[offsets[left + 1] - 1], data[offsets[right]]] = True
        return cls(
            tokens=tokens,
            special_ids=special_ids,
            byte_ids=np.array(
                [
                    vocab[chr(code)]
                    for code in sorted(char_to_byte, key=char_to_byte.get)
                ],
                np.int32,
            ),
            sorted_keys=np.append(keys[order], np.iinfo(np.int64).max),
            rank_of_key=np.append(order, _NO_MERGE).astype(np.int32),
            id_of_rank=merged,
            occurs_in_token=occurs_in_token,
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        key_idx = np.searchsorted(self.sorted_keys, keys)
        return np.where(
            self.sorted_keys[key_idx] == keys, self.rank_of_key[key_idx], _NO_MERGE
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges and return each word's token IDs. Fully merged words are dropped from the working array."""
        data, offsets = flatten_strings(words)
        symbols = self.byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        is_first = np.zeros(len(data), bool)
        is_first[offsets[:-1]] = True
        # Bytes that are never adjacent in a token cannot be merged. Splitting there reduces the rounds for long words.
        is_first[1:] |= ~self.occurs_in_token[data[:-1], data[1:]]
        ranks = np.empty(len(data), np.int32)
        is_stale = np.ones(len(data), bool)
        output_ids = np.full(len(data), -1, np.int32)
        while len(symbols):
            is_last = np.roll(is_first, -1)
            stale_idx = np.flatnonzero(is_stale & ~is_last)
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
            ranks[is_last] = _NO_MERGE
            starts = np.flatnonzero(is_first)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != _NO_MERGE
            output_ids[positions[~is_active]] = symbols[~is_active]

            merge_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_start) & 1 == 0]
            symbols[merge_idx] = self.id_of_rank[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            is_first = is_first[active_idx]
            is_stale = is_stale[active_idx]
        return unflatten_lists(
            output_ids[output_ids >= 0], sizes_to_offsets(output_ids >= 0)[offsets]
        )

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        present_tokens = sorted(
            (token for token in self.special_ids if token in data),
            key=len,
            reverse=True,
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        return [
            match.span()
            for start, end in pairwise(offsets)
            for match in pattern.finditer(data, start, end)
        ]

    def _encode_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the token IDs per distinct word, each word's dictionary index, and the texts' offsets in words."""
        data, offsets = flatten_strings(texts)
        spans = self._special_spans(data.tobytes(), offsets)
        is_start = find_word_starts(data, np.append(offsets, np.array(spans, np.int64)))
        for start, end in spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        words = unflatten_strings(data, starts).dictionary_encode()
        special_idx = pc.index_in(
            words.dictionary, pa.array(list(self.special_ids), pa.large_binary())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self.special_ids.values()], pa.list_(pa.int32())
        )
        ids = self._merge(words.dictionary)
        ids = pc.coalesce(special_ids.take(special_idx), ids) if spans else ids
        return ids, words.indices.to_numpy(), np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as lists of token IDs."""
        word_token_ids, word_idx, offsets = self._encode_words(texts)
        ids, id_offsets = flatten_lists(word_token_ids.take(word_idx))
        return unflatten_lists(ids, id_offsets[offsets])

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each non-null text without materializing its token IDs."""
        word_token_ids, word_idx, offsets = self._encode_words(texts)
        return pa.array(
            np.diff(
                sizes_to_offsets(word_token_ids.value_lengths().to_numpy()[word_idx])[
                    offsets
                ]
            )
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token IDs into texts."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.tokens) - 1
        data, offsets = flatten_strings(
            self.tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        texts = unflatten_strings(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def encode_and_verify(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each non-null text, and whether they decode back to the original."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(self.decode(ids), texts)], ["token_ids", "round_trips"]
        )


def count_tokens(text: Column | str, codec: BytePairCodec) -> Column:
    """Return the token count of the full text, or 0 for null."""
    return make_sliced_udf(codec.count, "bigint")(sanitize_text(text))


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add ``ids_col`` with the token IDs of the full text, without extra tokens, truncation or padding.

    Null or empty text yields no tokens. A special token's string is encoded as that token. Rows are
    encoded independently, so duplicates are preserved and an empty input gives an empty output.
    """
    return docs.withColumn(
        ids_col, make_sliced_udf(codec.encode, "array<int>")(sanitize_text(text_col))
    )


def encode_with_round_trip_check(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` as ``encode_texts`` does, and a ``round_trips`` flag for whether they decode back to the text.

    Both steps share one Python worker per task, whereas separate encode and decode UDFs would need two.
    """
    round_trip_udf = make_sliced_udf(
        codec.encode_and_verify, "struct<token_ids: array<int>, round_trips: boolean>"
    )
    return with_struct_fields(docs, round_trip_udf(sanitize_text(text_col)))


def decode_ids(
    docs: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add ``text_col`` with the text decoded from ``ids_col``, including special tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 sequences
    are replaced with U+FFFD.
    """
    return docs.withColumn(
        text_col, make_sliced_udf(codec.decode, "string")(col(ids_col))
    )
