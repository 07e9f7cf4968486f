"""Tests that encoder memory usage is independent of Spark's batch size."""

from martwright.vectors import encoders
from martwright.vectors.kernels import scatter


def test_hashing_uses_bounded_batches_and_preserves_row_alignment(spark, monkeypatch):
    def scatter_with_row_limit(rows, columns, values, shape):
        if shape[0] > 2_000:
            raise MemoryError(f"{shape[0]} vectors at once")
        return scatter(rows, columns, values, shape)

    monkeypatch.setattr(encoders, "scatter", scatter_with_row_limit)
    texts = spark.range(0, 7_000, 1, 1).selectExpr("concat('word', id % 7) AS text")
    counts = encoders.embed_text(texts, "text").groupBy("text", "embedding").count()
    assert [row["count"] for row in counts.collect()] == [1_000] * 7
