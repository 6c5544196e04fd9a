"""DuckDB equivalents of the queries in :mod:`loadlens.llm.queries` that SQL can express, over the same tables."""

from loadlens.llm.queries import URL_RULES

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH parsed AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT p.*, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN ({URL_RULES}) r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

# Requires a ``folds`` table with ``doc_id`` and ``held_out``. The end-of-text token is a space, which cannot be a word.
UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""
