"""DuckDB reference SQL for the exact results of ``recfunnel.queries.ranking``."""

from recfunnel.queries.inputs_sql import (
    ACCEPTED_UPDATES,
    EVENTS,
    EXAMPLES,
    IS_CLICK,
    IMPRESSION_PAIRS,
    USER_UNIT_VECTORS,
    ALL_ITEM_UNIT_VECTORS,
    activity_stats,
    scored,
    with_ranker_inputs,
)

_RELEVANCE_GRADE = "CASE event_type WHEN 'purchase' THEN 3 WHEN 'like' THEN 2 WHEN 'view' THEN 1 ELSE 0 END"
_LEAVES = scored("ranking_examples", "example_id")
_SCORED = f"""(
    FROM ranking_examples
    JOIN (SELECT example_id, sum(leaf_value ORDER BY tree_no) AS rank_score FROM {_LEAVES} GROUP BY 1)
    USING (example_id))"""
_LABELLED = f"(FROM {_SCORED} WHERE relevance BETWEEN 0 AND 3)"
_RANKER_ORDER = "rank_score DESC, retrieval_rank, example_id"


def _click_rates(entity: str, known_entities: str) -> str:
    return f"""
    SELECT {entity}_id, coalesce(event_count, 0) AS event_count, coalesce(click_count, 0) AS click_count,
        coalesce(ctr, 0) AS {entity}_ctr
    FROM {activity_stats(entity, "2025-06-14")} FULL JOIN (SELECT DISTINCT {entity}_id FROM {known_entities}) USING ({entity}_id)"""


def _ndcg(relation: str, keys: str, order_by: str) -> str:
    return f"""(
        SELECT {keys}, count(*) AS group_size, sum(gain / log2(place + 1)) AS dcg,
            sum(gain / log2(ideal + 1)) AS ideal_dcg, dcg / nullif(ideal_dcg, 0) AS ndcg,
            sum(gain / log2(place + 1)) FILTER (place <= 10)
                / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg_at_10
        FROM (
            SELECT *, pow(2, relevance) - 1 AS gain,
                row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS place,
                row_number() OVER (PARTITION BY {keys} ORDER BY relevance DESC) AS ideal
            FROM {relation} WHERE relevance BETWEEN 0 AND 3)
        GROUP BY {keys})"""


USER_CLICK_RATES = _click_rates("user", "user_profiles")

ITEM_CLICK_RATES = _click_rates("item", ACCEPTED_UPDATES)

ITEM_RECENCY = f"SELECT item_id, last_event_time, decay AS time_decay FROM {activity_stats('item', '2025-06-14')}"

RELEVANCE_LABELS = f"""
SELECT user_id, item_id, max({_RELEVANCE_GRADE}) AS relevance, count(*) AS event_count
FROM user_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2"""

QUERY_GROUP_STATS = """
WITH labelled AS (FROM ranking_examples WHERE relevance BETWEEN 0 AND 3),
pairs AS (
    SELECT query_id, count(*) AS n FROM labelled a JOIN labelled b USING (query_id)
    WHERE a.relevance > b.relevance GROUP BY 1)
SELECT query_id, count(*) AS group_size, (sum(count(*)) OVER (ORDER BY query_id) - count(*))::BIGINT AS group_offset,
    count(*) FILTER (relevance > 0) AS positive_count, coalesce(min(n), 0) AS pair_count
FROM labelled LEFT JOIN pairs USING (query_id) GROUP BY query_id"""

RANKER_INPUTS_AT_SERVING = (
    f"SELECT * FROM {with_ranker_inputs(IMPRESSION_PAIRS, '2025-06-14')}"
)

RANKER_INPUTS_AT_IMPRESSION = f"""
WITH events AS (SELECT user_id, item_id, event_time, {IS_CLICK}::INT AS click FROM {EVENTS})
SELECT example_id, coalesce(by_user.ctr, 0) AS user_ctr, coalesce(by_item.ctr, 0) AS item_ctr,
    list_dot_product(u.unit, i.unit) AS similarity,
    coalesce(pow(0.5, (epoch_us(shown_at) - epoch_us(last_time)) / 86400e6), 0) AS time_decay
FROM {EXAMPLES} shown
LEFT JOIN {USER_UNIT_VECTORS} u USING (user_id),
LATERAL (SELECT avg(click) AS ctr FROM events WHERE user_id = shown.user_id AND event_time < shown_at) by_user,
LATERAL (SELECT avg(click) AS ctr, max(event_time) AS last_time FROM events
         WHERE item_id = shown.item_id AND event_time < shown_at) by_item,
LATERAL (SELECT arg_max(unit, vector_seq) AS unit FROM {ALL_ITEM_UNIT_VECTORS}
         WHERE item_id = shown.item_id AND received_at <= shown_at) i"""

_POST_CUTOFF_LABELS = f"""(
    SELECT user_id, item_id, max({_RELEVANCE_GRADE}) AS relevance FROM {EVENTS}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_time >= TIMESTAMP '2025-06-12' GROUP BY 1, 2)"""

RANKING_DATASET = f"""
SELECT user_id, item_id, user_ctr, item_ctr, similarity, time_decay, relevance,
    count(*) OVER (PARTITION BY user_id) AS group_size
FROM {with_ranker_inputs(_POST_CUTOFF_LABELS, "2025-06-12")}"""

CANDIDATE_SCORES = f"SELECT example_id, rank_score FROM {_SCORED}"

RANKED_CANDIDATES = f"""
SELECT example_id, query_id, item_id, rank_score,
    row_number() OVER (PARTITION BY query_id ORDER BY {_RANKER_ORDER})::INT AS rec_rank
FROM {_SCORED}"""

NESTED_RESPONSES = f"""
SELECT query_id, arg_min(user_id, example_id) AS user_id,
    list(struct_pack(item_id, rank_score) ORDER BY {_RANKER_ORDER})[:10] AS recommendations
FROM {_SCORED} GROUP BY 1"""

QUERY_NDCG = f"SELECT * FROM {_ndcg(_SCORED, 'query_id', _RANKER_ORDER)}"

NDCG_BY_TREE_COUNT = f"""
WITH counts AS (SELECT unnest(range(1, count(DISTINCT tree_no) + 1))::INT AS tree_count FROM ranker_trees),
staged AS (
    FROM ranking_examples JOIN (
        SELECT example_id, tree_count, sum(leaf_value ORDER BY tree_no) AS rank_score
        FROM {_LEAVES} JOIN counts ON tree_no < tree_count GROUP BY 1, 2) USING (example_id))
SELECT tree_count, count(ndcg) AS query_count, avg(ndcg) AS mean_ndcg
FROM counts LEFT JOIN {_ndcg("staged", "tree_count, query_id", _RANKER_ORDER)} USING (tree_count) GROUP BY 1"""

DAILY_UPLIFT = f"""
SELECT shown_date, count(*) AS query_count,
    avg(ranked.ndcg_at_10) AS ranker_ndcg, avg(retrieved.ndcg_at_10) AS retrieval_ndcg,
    count(*) FILTER (ranked.ndcg_at_10 - retrieved.ndcg_at_10 > 1e-9) AS improved,
    count(*) FILTER (retrieved.ndcg_at_10 - ranked.ndcg_at_10 > 1e-9) AS worsened
FROM ({QUERY_NDCG}) ranked
JOIN {_ndcg("ranking_examples", "query_id", "retrieval_rank, example_id")} retrieved USING (query_id)
JOIN (SELECT query_id, min(shown_at)::DATE AS shown_date FROM {EXAMPLES} GROUP BY 1) USING (query_id)
WHERE ranked.ndcg_at_10 IS NOT NULL GROUP BY 1"""

PAIRWISE_LOSSES = f"""
WITH labelled AS {_LABELLED}
SELECT query_id, count(*) AS pair_count, count(*) FILTER (margin > 0) AS right_pairs,
    count(*) FILTER (margin = 0) AS tied_pairs, count(*) FILTER (margin < 0) AS wrong_pairs,
    avg(ln(1 + exp(-margin))) AS mean_loss
FROM (SELECT query_id, a.rank_score - b.rank_score AS margin
      FROM labelled a JOIN labelled b USING (query_id) WHERE a.relevance > b.relevance)
GROUP BY 1"""
