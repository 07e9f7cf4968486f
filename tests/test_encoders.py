import re

import numpy as np
import pytest

from martwright.jobs import articles as jobs
from martwright.models.articles import build_search_text, prepare_articles
from martwright.plans import search, search_sql
from martwright.vectors.encoders import HashingEncoder, embed_text
from martwright.vectors.pretrained import PretrainedEncoder
from tests.awkward import write_tables
from tests.compare import assert_matches_sql, collect_rows, run_sql


def prepared_articles(data_dir: str):
    return run_sql(data_dir, search_sql.ARTICLE_PREPROCESS).to_pandas()


def assert_valid_embeddings(embeddings: np.ndarray, texts) -> None:
    norms = np.linalg.norm(embeddings, axis=1)
    assert embeddings.shape[1] == 384 and ((abs(norms - 1) < 1e-3) | (norms == 0)).all()
    assert len(
        {(text, vector.tobytes()) for text, vector in zip(texts, embeddings)}
    ) == len(set(texts))


def test_search_text_supports_null_placeholder(frame):
    article = frame("title string, subtitle string", ("a", None))
    assert collect_rows(build_search_text(article), "search_text") == [("a ",)]
    assert collect_rows(build_search_text(article, null_text="nan"), "search_text") == [
        ("a nan",)
    ]


def test_learned_encoder_clusters_articles_by_topic(spark, large_dir):
    encoded = search.article_encoder_learned(spark, large_dir).toArrow().to_pandas()
    articles = encoded.merge(prepared_articles(large_dir))
    assert_valid_embeddings(np.stack(articles.embedding), articles.search_text)
    topics = [
        np.stack(group.embedding).astype(float)
        for _, group in articles.groupby("topic")
    ]
    sums = np.array([topic.sum(axis=0) for topic in topics])
    sizes = np.array([len(topic) for topic in topics])
    intra_similarity = (
        (sums**2).sum() - sum((topic**2).sum() for topic in topics)
    ) / (sizes * (sizes - 1)).sum()
    inter_similarity = ((sums.sum(axis=0) ** 2).sum() - (sums**2).sum()) / (
        sizes.sum() ** 2 - (sizes**2).sum()
    )
    assert intra_similarity - inter_similarity >= 0.25
    centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    assert (
        sum(
            ((topic @ centroids.T).argmax(axis=1) == i).sum()
            for i, topic in enumerate(topics)
        )
        >= 0.7 * sizes.sum()
    )


def test_stored_encoder_is_independent_of_partitioning_and_handles_unseen_words(
    spark, medium_dir, warehouse, frame
):
    texts = search.article_texts(spark, medium_dir)
    queries = frame("text string", ("data",), ("zzzunseen",), ("?",), (None,))
    encoders = [
        jobs.train_encoder(texts.repartition(num_partitions), warehouse)
        for num_partitions in (1, 5)
    ]
    encoders.append(jobs.load_encoder(warehouse))
    first, second, stored = (
        np.array([row[1] for row in collect_rows(embed_text(queries, "text", e))])
        for e in encoders
    )
    assert first == pytest.approx(second, abs=1e-5) and (second == stored).all()
    assert np.linalg.norm(first, axis=1) == pytest.approx([0, 0, 1, 1], abs=1e-5)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_index_contains_each_article_once(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    index_df = search.article_index_build(spark, data_dir)
    expected_sql = (
        f"SELECT id, search_text AS title FROM ({search_sql.ARTICLE_PREPROCESS})"
    )
    assert_matches_sql(index_df.drop("embedding"), data_dir, expected_sql)
    rows = collect_rows(index_df)
    assert_valid_embeddings(
        np.array([row[2] for row in rows]).reshape(-1, 384), [row[1] for row in rows]
    )


def test_refresh_encodes_only_changed_articles_and_matches_full_rebuild(
    frame, warehouse
):
    def make_articles(*rows):
        return prepare_articles(
            frame(
                "seq bigint, title string, subtitle string",
                *[(*row, "") for row in rows],
            )
        )

    encoder = HashingEncoder()
    current_df = make_articles((1, "same"), (2, "edited"), (3, "new"))
    jobs.index_articles(make_articles((1, "same"), (2, "draft")), warehouse, encoder)
    assert [
        jobs.refresh_article_index(current_df, warehouse, encoder) for _ in range(2)
    ] == [2, 0]
    assert collect_rows(warehouse.read(jobs.COLLECTION)) == collect_rows(
        jobs.index_articles(current_df, warehouse, encoder, "rebuilt")
    )
    with pytest.raises(ValueError, match="rebuild"):
        jobs.refresh_article_index(
            make_articles((2, "edited"), (3, "new"), (4, "newer")), warehouse, encoder
        )


def test_search_returns_relevant_articles(spark, large_dir):
    results = search.article_search(spark, large_dir).toPandas()
    hits = results.merge(prepared_articles(large_dir)).sort_values("hit_rank")
    assert (
        list(hits.hit_rank) == [1, 2, 3, 4, 5]
        and hits.id.is_unique
        and hits.score.is_monotonic_decreasing
    )
    assert list(hits.preview) == [text[:50] + "..." for text in hits.search_text]
    assert (
        (hits.topic == "ai")
        | hits.search_text.str.contains(r"\b(?:ethics|ai)\b", flags=re.I)
    ).sum() >= 3


@pytest.mark.parametrize(
    "titles", [[], [None], ["AI"], ["?", "ethics", "ethics"]], ids=str
)
def test_search_returns_all_articles_when_fewer_than_k(spark, tmp_path, titles):
    rows = [
        (seq, None, title, None, None, None, None, None)
        for seq, title in enumerate(titles)
    ]
    hits = collect_rows(
        search.article_search(spark, write_tables(tmp_path, {"articles": rows})),
        "hit_rank",
        "id",
    )
    assert [hit[1] for hit in hits] == (
        ["1", "2", "0"] if len(titles) == 3 else ["0"] * len(titles)
    )


def message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs in the protobuf wire format used by ONNX models."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(field_number << 3 | 2) + encode_varint(len(data)) + data

    return b"".join(encode_field(*pair) for pair in fields)


@pytest.fixture(scope="module")
def toy_model(tmp_path_factory):
    """Build a synthetic token embedding lookup model in which "ethics" and "morals" share a vector."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {"[UNK]": 0, "[CLS]": 1, "ethics": 2, "morals": 3, "soup": 4}
    embeddings = np.zeros((len(vocabulary), 384), dtype=np.float32)
    embeddings[1, 0], embeddings[2:4, 1], embeddings[4, 2] = 0.01, 1, 1

    def make_value_info(name: str, element_type: int) -> bytes:
        return message((1, name), (2, message((1, message((1, element_type))))))

    lookup = message((1, "table"), (1, "input_ids"), (2, "tokens"), (4, "Gather"))
    weights = message(
        (1, len(embeddings)), (1, 384), (2, 1), (8, "table"), (9, embeddings.tobytes())
    )
    graph = message(
        (1, lookup),
        (2, "toy"),
        (5, weights),
        (11, make_value_info("input_ids", 7)),
        (12, make_value_info("tokens", 1)),
    )
    model_dir = tmp_path_factory.mktemp("model")
    (model_dir / "toy.onnx").write_bytes(
        message((1, 8), (7, graph), (8, message((2, 13))))
    )
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(model_dir / "toy.json"))
    return str(model_dir / "toy.onnx"), str(model_dir / "toy.json")


def test_pretrained_encoder_does_not_truncate_long_text(spark, frame, toy_model):
    encoder = PretrainedEncoder(spark, *toy_model, max_tokens=4, batch_size=2)
    long_text = frame("text string", ("soup " * 6 + "ethics " * 8,))
    [(embedding,)] = collect_rows(embed_text(long_text, "text", encoder), "embedding")
    assert embedding[:3] == pytest.approx([0.005, 0.8, 0.6], abs=1e-4)


def test_pretrained_search_returns_semantic_matches(spark, tmp_path, toy_model):
    rows = [
        (seq, None, title, None, None, None, None, None)
        for seq, title in enumerate(["soup", "on morals", None])
    ]
    hits = search.article_search_pretrained(
        spark, write_tables(tmp_path, {"articles": rows}), *toy_model, k=1
    )
    assert collect_rows(hits, "id", "preview") == [("1", "on morals ...")]
