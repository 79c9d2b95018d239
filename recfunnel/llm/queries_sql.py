"""DuckDB SQL for the corpus queries that do not depend on a model. Words are compared directly, never by hash."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_TERMS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"

BENCHMARK_HITS = f"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, {_TERMS_SQL} AS words FROM documents WHERE doc_id IS NOT NULL
), windows AS (
    SELECT item_id, words[place:place + 9] AS phrase
    FROM (SELECT item_id, {_TERMS_SQL} AS words FROM benchmark),
        unnest(generate_series(1, greatest(len(words) - 9, 1))) AS places(place)
    WHERE len(words) > 0
), runs AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM runs CROSS JOIN (SELECT DISTINCT len(phrase) AS width FROM windows)
    JOIN windows ON run[:width] = phrase AND width = len(phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM (SELECT doc_id, max(len(words)) AS n_words FROM docs GROUP BY doc_id) LEFT JOIN totals USING (doc_id)
"""

# Assumes that rows with the same doc_id have the same text.
JACCARD_COMPONENTS = f"""
WITH RECURSIVE docs AS (
    SELECT DISTINCT doc_id, {_WORDS_SQL} AS words FROM documents WHERE doc_id IS NOT NULL
), shingles AS (
    SELECT DISTINCT doc_id,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    QUALIFY place = 1 OR len(shingle) = 5
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), postings AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM postings AS own JOIN postings AS other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (own.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM docs
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

ARCHIVED_RECORDS = f"""
WITH captures AS (
    SELECT page_id, coalesce(url, 'about:blank') AS url, coalesce(html, '') AS payload, sha1(payload) AS hex FROM pages
), ranked AS (
    SELECT page_id, strlen(payload) AS payload_bytes,
        [(('0x' || substr(hex, 1 + n // 4 * 5, 5))::INT >> (15 - n % 4 * 5)) & 31 FOR n IN range(32)] AS digits,
        rank() OVER copies > 1 AS is_revisit, first_value(page_id) OVER copies AS original
    FROM captures
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST, url)
)
SELECT page_id, payload_bytes,
    array_to_string(['{ascii_uppercase}234567'[digit + 1] FOR digit IN digits], '') AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, original, NULL) AS refers_to
FROM ranked
"""
