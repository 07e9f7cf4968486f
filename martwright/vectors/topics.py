"""A text encoder trained on the corpus with latent semantic analysis (LSA).

Co-occurring words get similar vectors, so related texts are close even when they share few words.
The topic components are the leading singular vectors of the TF-IDF matrix, computed by randomised
subspace iteration (Halko, Martinsson and Tropp, 2011) in a few passes over the corpus.
Words are hashed into a fixed number of term buckets, which bounds the model size without dropping any word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    pmod,
    transform,
    xxhash64,
)

from martwright.functions.text import words
from martwright.session import cached
from martwright.vectors.collection import DIMENSION
from martwright.vectors.kernels import (
    as_lists,
    as_matrix,
    flatten_lists,
    scatter,
    sparse_product,
    normalise_rows,
)
from martwright.vectors.slices import encoding_udf
from martwright.vectors.sums import sum_over_batches

NUM_TERM_BUCKETS = 2**17
NUM_TOPICS = 32
TOPIC_WEIGHT = 0.75
WEIGHTS_SCHEMA = "term int, idf double, direction array<float>"

_OVERSAMPLING_DIMENSIONS = 16
_DOC_COUNT_TERM = -1


def _hash_terms(text: Column) -> Column:
    return array_distinct(
        transform(
            words(text), lambda word: pmod(xxhash64(word), NUM_TERM_BUCKETS).cast("int")
        )
    )


def _build_term_lookup(terms: np.ndarray) -> np.ndarray:
    """Map each term bucket to its row index in the model, or -1 if it was not seen in training."""
    lookup = np.full(NUM_TERM_BUCKETS, -1, dtype=np.int32)
    lookup[terms] = np.arange(len(terms))
    return lookup


def _run_power_iteration(
    documents: DataFrame, terms: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply ``basis`` by the TF-IDF matrix and then by its transpose, in one pass over the documents."""
    model = documents.sparkSession.sparkContext.broadcast(
        (_build_term_lookup(terms), idf, basis)
    )

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        term_lookup, idf_weights, current_basis = model.value
        doc_indices, term_ids = flatten_lists(batch["terms"])
        term_rows = term_lookup[term_ids]
        tfidf = (
            idf_weights[term_rows]
            / np.sqrt(np.bincount(doc_indices, idf_weights[term_rows] ** 2))[
                doc_indices
            ]
        )
        projections = sparse_product(
            doc_indices, term_rows, tfidf, current_basis, batch.num_rows
        )
        return sparse_product(
            term_rows, doc_indices, tfidf, projections, len(current_basis)
        )

    return sum_over_batches(documents, multiply_batch, basis.shape)


def learn_topics(
    texts: DataFrame, column: str, num_topics: int = NUM_TOPICS, num_iterations: int = 3
) -> DataFrame:
    """Fit the weights of a ``TopicEncoder``: one row per observed term, so at most ``NUM_TERM_BUCKETS`` rows."""
    with cached(texts.select(_hash_terms(col(column)).alias("terms"))) as documents:
        occurrences = documents.select(
            explode(array_append("terms", _DOC_COUNT_TERM)).alias("term")
        )
        counts = occurrences.groupBy("term").count().toArrow().sort_by("term")
        if counts.num_rows < 2:
            return texts.sparkSession.createDataFrame([], WEIGHTS_SCHEMA)
        terms = counts["term"].to_numpy()[1:]
        frequencies = counts["count"].to_numpy()
        idf = np.log((frequencies[0] + 1) / frequencies[1:])
        basis = np.random.default_rng(0).standard_normal(
            (len(terms), num_topics + _OVERSAMPLING_DIMENSIONS)
        )
        for _ in range(num_iterations):
            basis, singular_values, _ = np.linalg.svd(
                _run_power_iteration(documents, terms, idf, basis), full_matrices=False
            )
    # Drop the first component, which is common to all texts. SVD signs are arbitrary, so make them deterministic.
    components = (basis * singular_values / singular_values[0])[:, 1 : num_topics + 1]
    components = np.pad(
        components * np.where((components**3).sum(axis=0) < 0, -1, 1),
        ((0, 0), (0, num_topics - components.shape[1])),
    )
    weights = pa.table({"term": terms, "idf": idf, "direction": as_lists(components)})
    return texts.sparkSession.createDataFrame(weights, WEIGHTS_SCHEMA).coalesce(1)


class TopicEncoder:
    """Text encoder that uses the weights from ``learn_topics``.

    The leading dimensions hold the text's projection onto the topics. The rest hold IDF-weighted
    hashed terms, so texts on the same topic can still be distinguished by their wording.
    """

    def __init__(self, weights: DataFrame, dim: int = DIMENSION):
        table = weights.toArrow()
        components = (
            as_matrix(table["direction"])
            if table.num_rows
            else np.zeros((0, NUM_TOPICS))
        )
        if dim <= components.shape[1]:
            raise ValueError(
                f"{dim} values cannot hold {components.shape[1]} topics and the words too"
            )
        # Append a row for out-of-vocabulary terms, with a zero topic vector and the maximum IDF.
        idf = np.append(
            table["idf"].to_numpy(), table["idf"].to_numpy().max(initial=1.0)
        )
        model = (
            _build_term_lookup(table["term"].to_numpy()),
            idf,
            np.pad(components, ((0, 1), (0, 0))),
        )
        self.dim = dim
        self._model = weights.sparkSession.sparkContext.broadcast(model)

    def embed(self, text: Column) -> Column:
        model, dim = self._model, self.dim

        def encode_terms(terms: pa.Array) -> pa.Array:
            term_lookup, idf, components = model.value
            doc_indices, term_ids = flatten_lists(terms)
            term_rows = term_lookup[term_ids]
            num_slots = dim - components.shape[1]
            topic_features = normalise_rows(
                sparse_product(
                    doc_indices, term_rows, idf[term_rows], components, len(terms)
                )
            )
            signed_idf = np.where(
                term_ids < NUM_TERM_BUCKETS // 2, idf[term_rows], -idf[term_rows]
            )
            lexical_features = normalise_rows(
                scatter(
                    doc_indices,
                    term_ids % num_slots,
                    signed_idf,
                    (len(terms), num_slots),
                )
            )
            return as_lists(
                normalise_rows(
                    np.hstack(
                        [
                            topic_features * TOPIC_WEIGHT**0.5,
                            lexical_features * (1 - TOPIC_WEIGHT) ** 0.5,
                        ]
                    )
                )
            )

        return encoding_udf(encode_terms, "array<float>")(_hash_terms(text))
