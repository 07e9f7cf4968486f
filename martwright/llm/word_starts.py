"""Vectorised word boundary detection for byte-level BPE pre-tokenization.

A word is an English contraction, a run of letters, numbers or other symbols with one optional leading space,
or a run of whitespace. Operating on arrays avoids creating a Python string for every word.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, SIGN, SPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point using the tokenizer's own tables, since Unicode versions disagree on new letters."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(character: str) -> int:
        examples = zip((LETTER, NUMBER, SIGN), "a1!")
        return next(
            (
                category
                for category, example in examples
                if len(pre_tokenize(example + character)) == 1
            ),
            SPACE,
        )

    return np.array([classify(chr(code)) for code in code_points], np.uint8)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the category of the character that each byte belongs to. ``data`` must be valid UTF-8."""
    ascii_categories = _classify_code_points(np.arange(128)).tobytes() + bytes(128)
    categories = np.frombuffer(bytearray(data).translate(ascii_categories), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    categories[non_ascii] = _classify_code_points(distinct)[inverse][
        np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    ]
    return categories


def find_word_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of word starts over the offsets of ``data``, including its end. No word spans ``boundaries``."""
    categories = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    starts = is_boundary.copy()
    starts[1:-1] |= categories[1:] != categories[:-1]

    # Split the last character off a whitespace run, and attach it to the next word if it is a plain space.
    after_space = (
        np.flatnonzero(
            (categories[:-1] == SPACE) & (categories[1:] != SPACE) & ~is_boundary[1:-1]
        )
        + 1
    )
    last_space = after_space - 1
    while (is_continuation := _is_continuation_byte(data[last_space])).any():
        last_space -= is_continuation
    starts[last_space] = True
    starts[after_space[data[last_space] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts
