"""An encoder for a user-supplied sentence embedding model. Requires ``onnxruntime`` and ``tokenizers``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from martwright.functions.text import null_to_empty
from martwright.vectors.collection import DIMENSION
from martwright.vectors.kernels import as_lists, normalise_rows

MAX_FILE_BYTES = 2**29

# Maps transformer input names to the corresponding attributes of a tokenizer encoding.
_MODEL_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def _sum_token_embeddings(model, windows: list) -> np.ndarray:
    """Run tokenised windows through the model and sum the token embeddings of each."""
    max_length = max(map(len, windows))
    inputs = {
        name: np.array(
            [
                getattr(window, field) + [0] * (max_length - len(window))
                for window in windows
            ],
            dtype=np.int64,
        )
        for name, field in _MODEL_INPUTS.items()
    }
    token_embeddings = model.run(
        None,
        {
            model_input.name: inputs[model_input.name]
            for model_input in model.get_inputs()
        },
    )[0]
    return (token_embeddings * inputs["attention_mask"][:, :, None]).sum(axis=1)


def _tokenise_windows(
    tokenizer, texts: list[str], max_tokens: int
) -> list[tuple[int, object]]:
    """Split every text into windows of at most ``max_tokens`` tokens and return (text index, window) pairs."""
    windows = []
    for row, encoding in enumerate(
        tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        encoding.truncate(max_tokens - tokenizer.num_special_tokens_to_add(False))
        first_window = tokenizer.post_process(encoding)
        windows += [
            (row, window)
            for window in (first_window, *first_window.overflowing)
            if len(window)
        ]
    return windows


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    file = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") <= MAX_FILE_BYTES)
        .first()
    )
    if file is None:
        raise ValueError(f"{path} is empty or larger than {MAX_FILE_BYTES} bytes")
    return bytes(file.content)


class PretrainedEncoder:
    """Mean-pools the token embeddings of an ONNX model, which is broadcast and loaded once per task.

    A text longer than ``max_tokens`` is encoded window by window rather than truncated.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_file: str,
        tokenizer_file: str,
        dim: int = DIMENSION,
        max_tokens: int = 256,
        batch_size: int = 100,
    ):
        self.dim = dim
        self.max_tokens = max_tokens
        self.batch_size = batch_size
        self._files = spark.sparkContext.broadcast(
            [_read_bytes(spark, path) for path in (model_file, tokenizer_file)]
        )

    def embed(self, text: Column) -> Column:
        files = self._files
        dim = self.dim
        max_tokens = self.max_tokens
        batch_size = self.batch_size

        @arrow_udf("array<float>")
        def sentence_vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            import onnxruntime
            import tokenizers

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            model = onnxruntime.InferenceSession(files.value[0], options)
            tokenizer = tokenizers.Tokenizer.from_buffer(files.value[1])
            tokenizer.no_padding()
            tokenizer.no_truncation()
            for texts in batches:
                windows = _tokenise_windows(tokenizer, texts.to_pylist(), max_tokens)
                sums = np.zeros((len(texts), dim))
                for start in range(0, len(windows), batch_size):
                    rows, window_batch = zip(*windows[start : start + batch_size])
                    np.add.at(
                        sums, list(rows), _sum_token_embeddings(model, window_batch)
                    )
                yield as_lists(normalise_rows(sums))

        return sentence_vector(null_to_empty(text))
