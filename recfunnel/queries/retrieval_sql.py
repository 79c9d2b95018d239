"""Brute-force DuckDB reference SQL for the exact results of ``recfunnel.queries.retrieval``."""

from recfunnel.queries.inputs_sql import (
    IS_CLICK,
    LATEST_ITEM_UNIT_VECTORS,
    IMPRESSION_PAIRS,
    USER_UNIT_VECTORS,
)

_ALL_RANKS = f"""(
    SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY round(similarity, 9) DESC, item_id)::INT AS retrieval_rank, item_id, similarity
    FROM (SELECT user_id, item_id, list_dot_product(u.unit, i.unit) AS similarity
          FROM {USER_UNIT_VECTORS} u, {LATEST_ITEM_UNIT_VECTORS} i))"""

PAIR_SIMILARITIES = f"""
SELECT user_id, item_id, list_dot_product(u.unit, i.unit) AS cosine, pow(list_distance(u.unit, i.unit), 2) AS squared_l2
FROM {IMPRESSION_PAIRS} LEFT JOIN {USER_UNIT_VECTORS} u USING (user_id) LEFT JOIN {LATEST_ITEM_UNIT_VECTORS} i USING (item_id)"""

NEAREST_ITEMS = f"SELECT * FROM {_ALL_RANKS} WHERE retrieval_rank <= 100"

HIT_RATES = f"""
SELECT candidates, count(user_id) AS positive_pairs, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (retrieval_rank <= candidates) AS hits,
    count(DISTINCT user_id) FILTER (retrieval_rank <= candidates) AS users_hit,
    hits / nullif(positive_pairs, 0) AS hit_rate
FROM (VALUES (10), (100), (500), (1000)) depths(candidates)
LEFT JOIN (FROM {_ALL_RANKS} SEMI JOIN (FROM user_events WHERE {IS_CLICK}) USING (user_id, item_id)) ON true
GROUP BY 1"""
