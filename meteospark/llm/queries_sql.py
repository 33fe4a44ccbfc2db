"""DuckDB reference implementations of the queries that can be expressed in SQL."""

URL_VERDICTS_SQL = """
WITH rules(host, path, action) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(action, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query.vec_id AS query_id,
       row_number() OVER (PARTITION BY query.vec_id ORDER BY score DESC, other.vec_id)::INT AS rank,
       other.vec_id,
       score
FROM vectors query, vectors other, (SELECT list_inner_product(query.vector, other.vector)::BIGINT AS score)
WHERE query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id
QUALIFY rank <= 5
"""

# Covers the licence scan columns that depend only on the three anchor phrases.
LICENSE_ANCHORS_SQL = r"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
places AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER along = 'license' THEN word
                WHEN [word, lead(word) OVER along, lead(word, 2) OVER along] = ['general', 'public', 'license']
                THEN 'gpl' END AS label
    FROM numbered
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
