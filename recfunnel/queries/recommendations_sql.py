"""DuckDB reference SQL for the exact results of ``recfunnel.queries.recommendations``."""

from recfunnel.queries.inputs_sql import (
    EVENTS,
    LATEST_ITEM_UNIT_VECTORS,
    USER_UNIT_VECTORS,
    activity_stats,
    scored,
    with_ranker_inputs,
)
from recfunnel.queries.retrieval_sql import NEAREST_ITEMS

_KEYS = "user_id, item_id, retrieval_rank"
_CANDIDATES = with_ranker_inputs(
    f"(SELECT {_KEYS} FROM ({NEAREST_ITEMS}))", "2025-06-14"
)

TOP_ITEMS_PER_USER = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rank_score DESC, retrieval_rank)::INT AS rec_rank,
    item_id, retrieval_rank, rank_score
FROM (SELECT {_KEYS}, sum(leaf_value ORDER BY tree_no) AS rank_score FROM {scored(_CANDIDATES, _KEYS)} GROUP BY ALL)
QUALIFY rec_rank <= 10"""

BACKTEST = f"""
WITH liked AS (
    SELECT user_id, item_id,
        max(CASE event_type WHEN 'view' THEN 1 WHEN 'like' THEN 3 WHEN 'purchase' THEN 7 END) AS gain
    FROM {EVENTS} SEMI JOIN {USER_UNIT_VECTORS} USING (user_id) SEMI JOIN {LATEST_ITEM_UNIT_VECTORS} USING (item_id)
    WHERE event_time >= TIMESTAMP '2025-06-14' GROUP BY 1, 2 HAVING gain > 0),
best AS (
    SELECT user_id, count(*) AS items, sum(gain / log2(place + 1)) FILTER (place <= 10) AS ideal
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS place FROM liked) GROUP BY 1),
popular AS (
    SELECT item_id, row_number() OVER (ORDER BY coalesce(click_count, 0) DESC, item_id) AS place
    FROM {LATEST_ITEM_UNIT_VECTORS} LEFT JOIN {activity_stats("item", "2025-06-14")} USING (item_id) QUALIFY place <= 10),
lists AS (
    SELECT 'two_stage' AS method, user_id, item_id, rec_rank AS place FROM ({TOP_ITEMS_PER_USER})
    UNION ALL SELECT 'retrieval', user_id, item_id, retrieval_rank FROM ({NEAREST_ITEMS}) WHERE retrieval_rank <= 10
    UNION ALL SELECT 'popular', user_id, item_id, place FROM {USER_UNIT_VECTORS}, popular)
SELECT method, (SELECT count(*) FROM best) AS user_count, count(gain) AS hits,
    coalesce(sum(1 / items) FILTER (gain > 0), 0) / (SELECT nullif(count(*), 0) FROM best) AS mean_recall,
    coalesce(sum(gain / log2(place + 1) / ideal), 0) / (SELECT nullif(count(*), 0) FROM best) AS mean_ndcg,
    count(DISTINCT item_id) AS items_listed
FROM (VALUES ('two_stage'), ('retrieval'), ('popular')) methods(method)
LEFT JOIN lists USING (method) LEFT JOIN liked USING (user_id, item_id) LEFT JOIN best USING (user_id)
GROUP BY 1"""
