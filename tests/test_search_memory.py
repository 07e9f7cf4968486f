"""Memory usage of exact vector search does not grow with Spark's batch size."""

from martwright.vectors import search
from martwright.vectors.kernels import best_pairs
from tests.compare import collect_rows


def test_large_batch_is_scored_in_chunks_with_ties_broken_by_smaller_id(
    spark, frame, monkeypatch
):
    def best_pairs_with_memory_limit(queries, vectors, *args):
        if vectors.nbytes > 10 * 2**20:
            raise MemoryError(f"{len(vectors)} vectors at once")
        return best_pairs(queries, vectors, *args)

    monkeypatch.setattr(search, "best_pairs", best_pairs_with_memory_limit)
    columns = (
        "9000 - id AS vector_id",
        "array_repeat(double(id % 1000), 384) AS embedding",
    )
    queries = frame("id int, query array<double>", (0, [1.0] * 384))
    hits = search.vector_top_k(
        spark.range(0, 9_000, 1, 1).selectExpr(*columns), queries, "id"
    )
    assert collect_rows(hits, "hit_rank", "vector_id", "score") == [
        (n + 1, 1_000 * n + 1, 999 * 384) for n in range(5)
    ]
