"""Independent brute-force reference implementations of the exact corpus queries, in DuckDB SQL."""

INTEGER_EMBEDDINGS = """
SELECT vec_id, label, [floor(256 * value::DOUBLE) FOR value IN embedding] AS vector FROM embeddings
WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
"""

BEST_INNER_PRODUCTS = f"""
WITH vectors AS MATERIALIZED ({INTEGER_EMBEDDINGS}),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id WHERE asked.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
prefixes(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM prefixes JOIN letters ON NOT contains(filter_order, letter)),
steps AS (
    SELECT filter_order, range::INT AS step, filter_order[range] AS letter
    FROM prefixes, range(1, 6) WHERE len(filter_order) = 5),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed
    FROM texts),
fates AS (
    SELECT *, coalesce(list_min([n FOR n IN range(1, 6) IF contains(failed, filter_order[n])]), 6) AS leaves_at
    FROM judged LEFT JOIN labels USING (doc_id), steps),
counted AS (
    SELECT part, filter_order, step, letter, count(*) FILTER (leaves_at > step) AS kept,
           count(*) FILTER (leaves_at = step) AS removed,
           count(*) FILTER (leaves_at < step AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (leaves_at = step AND quality = 1) AS good_lost,
           count(*) FILTER (leaves_at = step AND toxic = 1) AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
