"""DuckDB SQL equivalents of the queries in ``recfunnel.queries.catalog``."""

from recfunnel.queries.inputs_sql import (
    ACCEPTED_UPDATES,
    REQUESTS_WITH_DEFAULTS,
    IS_USABLE,
    VALID_REQUESTS,
    ALL_ITEM_UNIT_VECTORS,
    is_finite,
)

VALIDATED_REQUESTS = f"""
SELECT request_id, user_id, top_k, candidates_to_fetch, reason IS NULL AS is_valid, reason AS reject_reason
FROM (
    SELECT *, CASE
        WHEN user_id IS NULL THEN 'missing_user_id'
        WHEN top_k NOT BETWEEN 1 AND 100 THEN 'top_k_out_of_range'
        WHEN candidates_to_fetch NOT BETWEEN 10 AND 1000 THEN 'candidates_out_of_range' END AS reason
    FROM {REQUESTS_WITH_DEFAULTS})"""

INDEX_SIZE_PER_REQUEST = f"""
SELECT request_id, index_size, least(top_k, candidates_to_fetch, index_size)::INT AS item_count,
    CASE WHEN index_size = 0 THEN 'empty_index' WHEN item_count < top_k THEN 'short' ELSE 'ok' END AS status
FROM (
    SELECT *, (SELECT count(DISTINCT item_id) FROM {ALL_ITEM_UNIT_VECTORS} WHERE received_at <= requested_at) AS index_size
    FROM {VALID_REQUESTS})"""

BATCH_REPORT = """
SELECT batch_id, count(*) AS submitted,
    count(*) FILTER (item_id IS NULL) AS missing_item_id,
    count(item_id) FILTER (text_content IS NULL) AS missing_text,
    count(item_id) FILTER (text_content IS NOT NULL) AS accepted,
    count(DISTINCT item_id) FILTER (text_content IS NOT NULL) AS accepted_items,
    accepted = submitted AS all_valid
FROM catalog_updates GROUP BY 1"""

DEDUPLICATED_BATCHES = f"""
SELECT batch_id, item_id,
    (row_number() OVER (PARTITION BY batch_id ORDER BY min(pushed.update_seq)) - 1)::INT AS batch_position,
    max(update_seq) AS update_seq, arg_max(text_content, update_seq) AS text_content, count(*) AS copies
FROM {ACCEPTED_UPDATES} pushed GROUP BY 1, 2"""

ITEM_DICTIONARY = f"""
SELECT item_id, row_number() OVER (ORDER BY min(update_seq)) - 1 AS item_idx, min(update_seq) AS first_seq
FROM {ACCEPTED_UPDATES} GROUP BY 1"""

NORMALIZED_VECTORS = f"""
SELECT vector_seq, item_id, status, norm,
    CASE status WHEN 'ok' THEN [x / norm FOR x IN embedding]::FLOAT[] WHEN 'zero' THEN embedding END AS unit_vector
FROM (
    SELECT *, CASE
            WHEN embedding IS NULL THEN 'missing'
            WHEN len(embedding) <> 128 THEN 'wrong_size'
            WHEN NOT {is_finite("embedding", 128)} THEN 'not_finite'
            WHEN NOT {IS_USABLE} THEN 'zero' ELSE 'ok' END AS status,
        if({is_finite("embedding", 128)}, sqrt(list_sum([x * x FOR x IN embedding::DOUBLE[]])), NULL) AS norm
    FROM item_vectors)"""

INDEX_HEALTH = f"""
WITH good AS (SELECT item_id FROM item_vectors WHERE {IS_USABLE}), listed AS (SELECT item_id FROM {ACCEPTED_UPDATES})
SELECT (SELECT count(DISTINCT item_id) FROM good) AS indexed_items,
    (SELECT count(*) FROM item_vectors) - (SELECT count(*) FROM good) AS unusable_vectors,
    (SELECT count(*) - count(DISTINCT item_id) FROM good) AS replaced_vectors,
    (SELECT count(*) FROM (FROM listed EXCEPT FROM good)) AS missing_items,
    (SELECT count(*) FROM (FROM good EXCEPT FROM listed)) AS unlisted_items"""

LOADED_INDEX = f"""
SELECT item_id, row_number() OVER (ORDER BY min(offered.vector_seq)) - 1 AS item_idx,
    max(vector_seq) AS vector_seq, arg_max(unit, vector_seq)::FLOAT[] AS embedding
FROM {ALL_ITEM_UNIT_VECTORS} offered GROUP BY 1"""

UPSERTED_INDEX = f"""
SELECT item_id, CASE
        WHEN min(received_at) >= TIMESTAMP '2025-06-08' THEN 'inserted'
        WHEN arg_max(received_at, vector_seq) >= TIMESTAMP '2025-06-08' THEN 'updated' ELSE 'kept' END AS outcome,
    max(vector_seq) AS vector_seq, arg_max(unit, vector_seq)::FLOAT[] AS embedding
FROM {ALL_ITEM_UNIT_VECTORS} GROUP BY 1"""

APPENDED_ENTRIES = f"""
SELECT row_number() OVER (ORDER BY batch_id, min(offered.vector_seq)) - 1 AS item_idx, batch_id, item_id,
    max(vector_seq) AS vector_seq, arg_max(unit, vector_seq)::FLOAT[] AS embedding
FROM {ALL_ITEM_UNIT_VECTORS} offered GROUP BY batch_id, item_id"""
