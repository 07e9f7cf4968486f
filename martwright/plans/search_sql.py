"""Independent DuckDB SQL reference implementations of the exact article and vector queries."""

ARTICLE_IDS = "SELECT (row_number() OVER (ORDER BY seq) - 1)::VARCHAR AS id, seq, url FROM articles"

ARTICLE_TEXTS = """
SELECT seq, coalesce(title, '') AS title, coalesce(subtitle, '') AS subtitle,
       concat(title, ' ', subtitle) AS search_text
FROM articles
"""

ARTICLE_PREPROCESS = f"""
SELECT id, seq, nullif(articles.url, '') AS url, texts.title, texts.subtitle, nullif(topic, '') AS topic, likes,
       reading_min, published_on, search_text
FROM articles JOIN ({ARTICLE_IDS}) USING (seq) JOIN ({ARTICLE_TEXTS}) texts USING (seq)
"""


def _hashed_features(texts_sql: str) -> str:
    """Return a subquery for the non-zero components of each text's L2-normalized hashed vector."""
    return rf"""(
    SELECT seq, slot, total / sqrt(sum(total * total) OVER (PARTITION BY seq)) AS value FROM (
        SELECT seq, code % 384 AS slot, sum(if(code < 2147483648, 1, -1)) AS total FROM (
            SELECT seq, ('0x' || md5(word)[:8])::BIGINT AS code
            FROM (SELECT seq, unnest(regexp_extract_all(lower(search_text), '[\p{{L}}\p{{Nd}}]+')) AS word
                  FROM ({texts_sql})))
        GROUP BY ALL HAVING total <> 0))"""


def _hashed_vectors(texts_sql: str) -> str:
    return f"""
    SELECT seq, list(coalesce(value, 0)::FLOAT ORDER BY slot) AS embedding
    FROM (SELECT seq, range AS slot FROM ({texts_sql}), range(384)) LEFT JOIN {_hashed_features(texts_sql)} USING (seq, slot)
    GROUP BY seq"""


EMBED_TEXT_HASHED = _hashed_vectors(ARTICLE_TEXTS)

ARTICLE_SEARCH_HASHED = f"""
WITH scores AS (
    SELECT article.seq, sum(article.value * asked.value) AS total
    FROM {_hashed_features(ARTICLE_TEXTS)} article
    JOIN {_hashed_features("SELECT 0 AS seq, 'what is ethics in AI' AS search_text")} asked USING (slot)
    GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY round(coalesce(total, 0), 5) DESC, seq))::INT AS hit_rank, id,
       coalesce(total, 0) AS score, search_text[:50] || '...' AS preview
FROM ({ARTICLE_PREPROCESS}) LEFT JOIN scores USING (seq) QUALIFY hit_rank <= 5
"""

# Scores every article against every query in ``article_upsert_and_search``; tie order is nondeterministic.
WEEKLY_SEARCH_SCORES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS seq, search_text FROM (
        SELECT 'what is ethics in AI' AS search_text
        UNION SELECT title FROM articles WHERE published_on >= DATE '2025-05-02' AND title IS NOT NULL)),
products AS (
    SELECT asked.seq AS asker, article.seq, sum(article.value * asked.value) AS total
    FROM {_hashed_features(ARTICLE_TEXTS)} article JOIN {_hashed_features("FROM texts")} asked USING (slot) GROUP BY ALL)
SELECT query_text, id, coalesce(total, 0) AS score, search_text[:50] || '...' AS preview,
       (row_number() OVER (PARTITION BY asker ORDER BY score DESC))::INT AS hit_rank
FROM (SELECT seq AS asker, search_text AS query_text FROM texts) CROSS JOIN ({ARTICLE_PREPROCESS})
LEFT JOIN products USING (asker, seq)
"""

_METADATA = "CASE WHEN json_valid(metadata) THEN metadata END"
TITLE = f"CASE WHEN json_type({_METADATA}, '$.title') = 'VARCHAR' THEN json_extract_string({_METADATA}, '$.title') END"

POST_TITLE_EMBEDDINGS = _hashed_vectors(
    f"SELECT seq, {TITLE} AS search_text FROM vector_requests WHERE op = 'upsert'"
)

_IS_VALID_EMBEDDING = "len(embedding) = 384 AND len([value FOR value IN embedding IF isfinite(value)]) = 384"
VALID_UPSERTS = f"SELECT * FROM vector_requests WHERE op = 'upsert' AND vector_id IS NOT NULL AND {_IS_VALID_EMBEDDING}"
VALID_QUERIES = f"SELECT seq AS query_seq, embedding AS query FROM vector_requests WHERE op = 'query' AND {_IS_VALID_EMBEDDING}"
SCORE = "list_dot_product(query::DOUBLE[], embedding::DOUBLE[])"
HIT_RANK = f"(row_number() OVER (PARTITION BY query_seq ORDER BY {SCORE} DESC, vector_id))::INT"

POST_COLLECTION_REBUILD = f"""
SELECT vector_id, seq, embedding, metadata FROM ({VALID_UPSERTS}) QUALIFY seq = max(seq) OVER (PARTITION BY vector_id)
"""

UPSERT_VECTORS = f"SELECT vector_id, seq, embedding, {TITLE} AS title FROM ({POST_COLLECTION_REBUILD})"

VECTOR_TOP_K = f"""
SELECT query_seq, {HIT_RANK} AS hit_rank, vector_id, {SCORE} AS score, title[:50] || '...' AS preview
FROM ({VALID_QUERIES}), ({UPSERT_VECTORS}) QUALIFY hit_rank <= 5
"""

VECTOR_DELETES = f"""
WITH last AS (
    SELECT * FROM vector_changes WHERE vector_id IS NOT NULL AND (op = 'delete' OR op = 'upsert' AND {_IS_VALID_EMBEDDING})
    QUALIFY seq = max(seq) OVER (PARTITION BY vector_id))
SELECT *, true AS indexed FROM ({POST_COLLECTION_REBUILD}) ANTI JOIN last USING (vector_id)
UNION ALL SELECT vector_id, seq, embedding, metadata, true FROM last WHERE op = 'upsert'
"""
