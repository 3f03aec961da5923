"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# Covers the `license_report` columns that depend only on the base phrases.
BASE_LICENSE_PHRASES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
phrases(label, phrase) AS (
    VALUES ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
        ('reserved', ['all', 'rights', 'reserved'])
),
places AS (
    SELECT doc_id, label,
        unnest(list_filter(range(len(words)), lambda i: words[i + 1:i + len(phrase)] = phrase)) AS place
    FROM texts JOIN phrases ON list_contains(words, phrase[1])
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

FILTER_ORDER_AUDIT = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
verdicts AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * list_unique(words) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts
),
kinds AS (
    SELECT part, fails, count(*) AS n,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
    FROM verdicts GROUP BY part, fails
),
fates AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_min(list_filter(range(1, 6), lambda i: contains(fails, filter_order[i]))), 6) AS removed_at
    FROM kinds, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5
),
counted AS (
    SELECT part, filter_order, step::INT AS step, letter,
        sum(if(removed_at > step, n, 0))::BIGINT AS kept,
        sum(if(removed_at = step, n, 0))::BIGINT AS removed,
        sum(if(removed_at < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
        sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(removed_at = step, good, 0))::BIGINT AS good_lost,
        sum(if(removed_at = step, toxic, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
