"""Product quantisation of one leaf's vectors (Jégou et al., 2011), using one byte per four dimensions.

Each vector is encoded as its residual from the leaf centroid. The residual is randomly rotated and scaled to a fixed
norm, after which its components are approximately independent and standard normal, regardless of the data. As a
result, one codebook serves every subvector of every vector, it does not go stale when a collection changes, and the
quantisation error is isotropic, so its magnitude along any query can be estimated.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from functools import cache

import numpy as np

from martwright.vectors.kernels import normalise_rows

LEAF_CODES_SCHEMA = "scale double, centre binary, codes binary, gains array<float>, leans array<float>, errors array<float>"

_PART_WIDTH, _CODEWORDS = 4, 256
_SUBVECTORS_PER_BATCH = 2_048
# Added to the quantisation error so that rounding never breaks ties between vectors with equal scores.
_ROUNDING_TOLERANCE = 1e-4


def rotate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Pad rows to whole subvectors and rotate with fixed sign flips and Hartley transforms, preserving dot products."""
    rotated = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % _PART_WIDTH)])
    flips = (
        np.frombuffer(
            hashlib.shake_128(b"rotation").digest(2 * rotated.shape[1]), np.uint8
        ).reshape(2, -1)
        % 2
    )
    for flip in flips:
        spectrum = np.fft.fft(np.where(flip, -rotated, rotated), norm="ortho")
        rotated = spectrum.real - spectrum.imag
    return rotated


def _decompose_along_centre(
    vectors: np.ndarray, centroid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's scalar projection onto ``centroid``, and the norm of its orthogonal component."""
    direction = normalise_rows(centroid[None].astype(np.float64))
    projections = vectors @ direction.T
    return projections[:, 0], np.linalg.norm(vectors - projections * direction, axis=1)


def _find_nearest_codewords(subvectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    half_squared_norms = (codebook**2).sum(axis=1) / 2
    starts = range(0, len(subvectors), _SUBVECTORS_PER_BATCH)
    nearest = [
        (
            subvectors[start : start + _SUBVECTORS_PER_BATCH] @ codebook.T
            - half_squared_norms
        ).argmax(axis=1)
        for start in starts
    ]
    return np.concatenate(nearest).astype(np.uint8)


@dataclass(frozen=True)
class Quantiser:
    """Encodes a leaf's vectors into the fields of ``LEAF_CODES_SCHEMA``, and estimates dot products from them."""

    codebook: np.ndarray

    @classmethod
    def from_json(cls, text: str) -> Quantiser:
        """Deserialise a quantiser from the output of ``to_json``."""
        return cls(np.array(json.loads(text)))

    def to_json(self) -> str:
        """Serialise the codebook, which must be stored with the codes it produced."""
        return json.dumps(self.codebook.tolist())

    def encode(self, vectors: np.ndarray) -> dict:
        """Quantise each rotated vector as ``centre + gain * codewords``, in units of ``scale``.

        The gain cancels the error along the residual itself, so estimates are unbiased (Gao and Long, 2024). The
        error along the centroid is stored exactly in ``leans``, because relevant queries point in that direction.
        ``errors`` holds the remaining root-mean-square error per dimension.
        """
        rotated = rotate_vectors(vectors)
        scale = np.abs(rotated).max() / 127 or 1.0
        centroid = np.rint(rotated.mean(axis=0) / scale).astype(np.int8)
        residuals = rotated / scale - centroid
        subvectors = (normalise_rows(residuals) * np.sqrt(len(centroid))).reshape(
            -1, _PART_WIDTH
        )
        codes = _find_nearest_codewords(subvectors, self.codebook)
        decoded = self.codebook[codes].reshape(residuals.shape)
        dot_products = (residuals * decoded).sum(axis=1)
        gains = (residuals**2).sum(axis=1) / np.where(
            dot_products > 0, dot_products, np.inf
        )
        parallel_errors, orthogonal_errors = _decompose_along_centre(
            residuals - gains[:, None] * decoded, centroid
        )
        per_vector = {
            "gains": gains,
            "leans": parallel_errors,
            "errors": orthogonal_errors / np.sqrt(len(centroid) - 1),
        }
        return {
            "scale": scale,
            "centre": centroid.tobytes(),
            "codes": codes.tobytes(),
            **per_vector,
        }

    def estimate(
        self, queries: np.ndarray, leaf: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate each query's score against each vector in a leaf, and the standard deviation of its error."""
        rotated = rotate_vectors(queries) * leaf["scale"]
        centroid = np.frombuffer(leaf["centre"], np.int8)
        decoded = self.codebook[np.frombuffer(leaf["codes"], np.uint8)].reshape(
            -1, len(centroid)
        )
        projections, orthogonal_norms = _decompose_along_centre(rotated, centroid)
        scores = rotated @ (
            centroid + decoded * np.array(leaf["gains"])[:, None]
        ).T + np.outer(projections, leaf["leans"])
        return (
            scores,
            np.outer(orthogonal_norms, leaf["errors"])
            + _ROUNDING_TOLERANCE * np.hypot(projections, orthogonal_norms)[:, None],
        )


@cache
def standard_quantiser() -> Quantiser:
    """Return a quantiser whose codebook is fitted to the standard normal distribution with k-means."""
    samples = np.random.default_rng(0).normal(size=(64 * _CODEWORDS, _PART_WIDTH))
    codebook = samples[:_CODEWORDS]
    for _ in range(16):
        nearest = _find_nearest_codewords(samples, codebook)
        sums = np.stack(
            [np.bincount(nearest, values, _CODEWORDS) for values in samples.T], axis=1
        )
        codebook = (
            sums / np.maximum(np.bincount(nearest, minlength=_CODEWORDS), 1)[:, None]
        )
    return Quantiser(codebook.round(3))
