"""Compute word shingle sets and their min-max hash signatures, one batch of texts at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.batches import unflatten_lists, sizes_to_offsets

SKETCH_TYPE = "struct<n_shingles: bigint, fingerprint: binary, buckets: array<bigint>>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def _update_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one value into each 64-bit hash in ``state``. Updates are order-sensitive."""
    mixed = (state ^ values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ASCII-lowercased word and each text's offset into those hashes."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split_texts.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        sizes_to_offsets(is_word)[
            sizes_to_offsets(split_texts.value_lengths().to_numpy())
        ],
    )


@dataclass(frozen=True)
class MinMaxHasher:
    """Min-max hashing (Ji et al., 2013), which takes both the minimum and maximum of a set under each permutation.

    Each value matches between two sets with probability equal to their Jaccard similarity, and the two are
    slightly anticorrelated, so half as many permutations give an unbiased signature with lower variance. Minima
    and maxima go in separate LSH bands to keep the rows within a band independent.
    """

    shingle_words: int
    bands: int
    band_rows: int
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, shingle_words: int, band_rows: int, miss_rate: float
    ) -> MinMaxHasher:
        """Create a hasher with enough bands to limit the false negative rate at ``threshold`` to ``miss_rate``."""
        bands = (
            math.log(miss_rate) / math.log1p(-(threshold**band_rows))
            if threshold < 1
            else 1
        )
        return cls(shingle_words, 2 * math.ceil(bands / 2), band_rows)

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        word_hashes, offsets = _word_hashes(texts)
        padded = np.append(word_hashes, np.zeros(self.shingle_words, np.uint64))
        # ngram_hashes[n][i] is the hash of the n-gram starting at word i.
        ngram_hashes = [np.zeros(len(word_hashes), np.uint64)]
        for step in range(self.shingle_words):
            ngram_hashes.append(
                _update_hashes(ngram_hashes[-1], padded[step : step + len(word_hashes)])
            )
        for start, end in pairwise(offsets.tolist()):
            length = min(max(end - start, 1), self.shingle_words)
            sorted_hashes = np.sort(ngram_hashes[length][start : end - length + 1])
            yield np.append(
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as 64-bit hashes. A text shorter than a shingle counts as one."""
        sets = list(self._sets(texts))
        return unflatten_lists(
            np.concatenate(sets).view(np.int64),
            sizes_to_offsets(np.array([len(shingles) for shingles in sets])),
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: the minimum under each permutation, followed by the maxima."""
        num_perm = self.bands * self.band_rows // 2
        multipliers, shifts = np.random.default_rng(self.seed).integers(
            2**32, size=(2, num_perm, 1), dtype=np.uint32
        )
        multipliers |= 1
        minima = np.full((len(sets), num_perm), 2**32 - 1, np.uint32)
        maxima = np.zeros((len(sets), num_perm), np.uint32)
        for shingles, min_row, max_row in zip(sets, minima, maxima):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                permuted += shifts
                np.minimum(min_row, permuted.min(axis=1), out=min_row)
                np.maximum(max_row, permuted.max(axis=1), out=max_row)
        return np.hstack([minima, maxima])

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set size, a 128-bit fingerprint of the set, and its LSH bucket in every band."""
        sets = list(self._sets(texts))
        banded = self.signatures(sets).reshape(len(sets), self.bands, self.band_rows)
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        for row in range(self.band_rows):
            buckets = _update_hashes(buckets, banded[:, :, row])
        columns = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                pa.binary(),
            ),
            "buckets": unflatten_lists(
                buckets.ravel().view(np.int64), np.arange(len(sets) + 1) * self.bands
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))
