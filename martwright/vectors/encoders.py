"""Text embedding encoders. Documents and queries must use the same encoder."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform

from martwright.functions.hashing import word_hash
from martwright.functions.text import words
from martwright.vectors.collection import DIMENSION
from martwright.vectors.kernels import as_lists, flatten_lists, scatter, normalise_rows
from martwright.vectors.slices import encoding_udf


class Encoder(Protocol):
    """Interface for encoding a text column as fixed-dimension vectors."""

    dim: int

    def embed(self, text: Column) -> Column:
        """Return a unit vector for each text, or a zero vector if there is no content to encode."""


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of words (Weinberger et al., 2009). Needs no model; matching is lexical, not semantic."""

    dim: int = DIMENSION
    precision: Literal["float", "double"] = "float"

    def embed(self, text: Column) -> Column:
        dim = self.dim
        dtype = {"float": "float32", "double": "float64"}[self.precision]

        def encode_hashes(hashes: pa.Array) -> pa.Array:
            rows, values = flatten_lists(hashes)
            signs = np.where(values < 2**31, 1.0, -1.0)
            return as_lists(
                normalise_rows(scatter(rows, values % dim, signs, (len(hashes), dim))),
                dtype,
            )

        return encoding_udf(encode_hashes, f"array<{self.precision}>")(
            transform(words(text), word_hash)
        )


def embed_text(
    df: DataFrame, column: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Add an ``embedding`` column computed from a text column."""
    return df.withColumn("embedding", encoder.embed(col(column)))
