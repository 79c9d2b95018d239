"""Shared DuckDB subqueries and expressions. All timestamps are timezone-naive UTC."""

USER_COUNTERS = "total_events_5m, total_views_5m, total_purchases_5m, total_likes_5m"
ITEM_COUNTERS = "item_total_events_5m, item_total_views_5m, item_total_purchases_5m, item_total_likes_5m"
COUNTERS = {"user": USER_COUNTERS, "item": ITEM_COUNTERS}
IS_CLICK = "coalesce(event_type IN ('view', 'like', 'purchase'), false)"


def _with_utc_timestamps(table: str, *columns: str) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'make_timestamp(epoch_us({c})) AS {c}' for c in columns)}) FROM {table})"


EVENTS = _with_utc_timestamps("user_events", "event_time", "received_at")
MESSAGES = _with_utc_timestamps("event_topic", "received_at")
REQUESTS = _with_utc_timestamps("recommend_requests", "requested_at")
UPDATES = _with_utc_timestamps("catalog_updates", "received_at")
VECTORS = _with_utc_timestamps("item_vectors", "received_at")
EXAMPLES = _with_utc_timestamps("ranking_examples", "shown_at")
FEATURES = {
    entity: _with_utc_timestamps(f"{entity}_features", "event_timestamp")
    for entity in COUNTERS
}


def order_by_desc(columns: str) -> str:
    """Append ``DESC`` to each column in a comma-separated list."""
    return ", ".join(f"{name} DESC" for name in columns.split(", "))


def window_start(time_expr: str) -> str:
    """Build an expression that truncates a timestamp to the start of its five-minute window."""
    return f"time_bucket(INTERVAL 5 MINUTE, {time_expr})"


def windows(events: str, entity: str) -> str:
    """Build a subquery that aggregates event counters per entity and five-minute window."""
    total_col, views_col, purchases_col, likes_col = COUNTERS[entity].split(", ")
    return f"""(
        SELECT {entity}_id, {window_start("event_time")} AS event_timestamp, count(*) AS {total_col},
            count(*) FILTER (event_type = 'view') AS {views_col},
            count(*) FILTER (event_type = 'purchase') AS {purchases_col},
            count(*) FILTER (event_type = 'like') AS {likes_col}
        FROM {events} WHERE event_time IS NOT NULL GROUP BY 1, 2)"""


def deduplicate_windows(entity: str) -> str:
    """Build a subquery that deduplicates the stored feature history to one row per entity and window."""
    return f"""(
        SELECT * FROM {FEATURES[entity]} WHERE {entity}_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {entity}_id, event_timestamp ORDER BY {order_by_desc(COUNTERS[entity])}) = 1)"""


def latest_window(entity: str, outer_alias: str, min_time: str, max_time: str) -> str:
    """Build a lateral subquery for the entity's latest window starting between ``min_time`` and ``max_time``."""
    return f"""LATERAL (
        SELECT event_timestamp, {COUNTERS[entity]} FROM {FEATURES[entity]} stored
        WHERE stored.{entity}_id = {outer_alias}.{entity}_id AND event_timestamp BETWEEN {min_time} AND {max_time}
        ORDER BY event_timestamp DESC, {order_by_desc(COUNTERS[entity])} LIMIT 1)"""


def slot(text_expr: str, num_buckets: int) -> str:
    """Build an expression that hashes a string into one of ``num_buckets`` buckets."""
    return f"(('0x' || md5({text_expr})[:8])::BIGINT % {num_buckets})::INT"


def is_finite(vector: str, dim: int) -> str:
    """Build a predicate that checks a vector has exactly ``dim`` values, all finite."""
    return f"coalesce(len({vector}) = {dim} AND len([x FOR x IN {vector} IF isfinite(x)]) = {dim}, false)"


IS_USABLE = (
    f"({is_finite('embedding', 128)} AND len([x FOR x IN embedding IF x <> 0]) > 0)"
)


def with_unit_vector(vectors: str) -> str:
    """Build a subquery that keeps valid embeddings and adds the L2-normalized vector as ``unit``."""
    return f"""(
        SELECT * EXCLUDE (length), [x / length FOR x IN embedding::DOUBLE[]] AS unit
        FROM (SELECT *, sqrt(list_sum([x * x FOR x IN embedding::DOUBLE[]])) AS length
              FROM {vectors} WHERE {IS_USABLE}))"""


USER_UNIT_VECTORS = with_unit_vector("user_vectors")
ALL_ITEM_UNIT_VECTORS = with_unit_vector(VECTORS)
LATEST_ITEM_UNIT_VECTORS = f"(SELECT * FROM {ALL_ITEM_UNIT_VECTORS} QUALIFY vector_seq = max(vector_seq) OVER (PARTITION BY item_id))"
IMPRESSION_PAIRS = "(SELECT DISTINCT user_id, item_id FROM ranking_examples)"
ACCEPTED_UPDATES = (
    f"(SELECT * FROM {UPDATES} WHERE item_id IS NOT NULL AND text_content IS NOT NULL)"
)

REQUESTS_WITH_DEFAULTS = f"""(
    SELECT * REPLACE (coalesce(top_k, 10) AS top_k, coalesce(candidates_to_fetch, 100) AS candidates_to_fetch)
    FROM {REQUESTS})"""
VALID_REQUESTS = f"""(
    SELECT * FROM {REQUESTS_WITH_DEFAULTS}
    WHERE user_id IS NOT NULL AND top_k BETWEEN 1 AND 100 AND candidates_to_fetch BETWEEN 10 AND 1000)"""

DECODED_MESSAGES = f"""(
    SELECT * EXCLUDE (body), body ->> 'event_id' AS event_id,
        if(json_type(body, 'user_id') LIKE '%BIGINT', try_cast(body ->> 'user_id' AS INT), NULL) AS user_id,
        if(json_type(body, 'item_id') LIKE '%BIGINT', try_cast(body ->> 'item_id' AS INT), NULL) AS item_id,
        body ->> 'event_type' AS event_type,
        make_timestamp(CASE
            WHEN json_type(body, 'timestamp') LIKE '%BIGINT' THEN (body ->> 'timestamp')::BIGINT * 1000000
            ELSE epoch_us(try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)) END) AS event_time,
        body ->> 'session_id' AS session_id, body ->> 'device_type' AS device_type
    FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body FROM {MESSAGES}))"""


def scored(relation: str, keys: str) -> str:
    """Build a subquery that traverses the ranker's trees, returning ``leaf_value`` per ``keys`` and ``tree_no``."""
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT {keys}, [user_ctr, item_ctr, similarity, time_decay] AS inputs, tree_no, node_no
            FROM {relation}, ranker_trees WHERE node_no = 0
            UNION ALL
            SELECT {keys}, inputs, tree_no,
                if(inputs[feature_no + 1] >= threshold AND NOT isnan(inputs[feature_no + 1]), right_node, left_node)
            FROM walk JOIN ranker_trees USING (tree_no, node_no) WHERE feature_no >= 0)
        SELECT {keys}, tree_no, leaf_value
        FROM walk JOIN ranker_trees USING (tree_no, node_no) WHERE feature_no = -1)"""


def activity_stats(entity: str, cutoff: str) -> str:
    """Build a subquery for each entity's counts, click-through rate and recency before ``cutoff``."""
    return f"""(
        SELECT {entity}_id, count(*) AS event_count, count(*) FILTER ({IS_CLICK}) AS click_count,
            click_count / event_count AS ctr, max(event_time) AS last_event_time,
            pow(0.5, (epoch_us(TIMESTAMP '{cutoff}') - epoch_us(last_event_time)) / 86400e6) AS decay
        FROM {EVENTS} WHERE event_time < TIMESTAMP '{cutoff}' AND {entity}_id IS NOT NULL GROUP BY 1)"""


def with_ranker_inputs(pairs: str, cutoff: str) -> str:
    """Build a subquery that adds the four ranker features to user-item pairs, using events before ``cutoff``."""
    return f"""(
        SELECT pair.*, coalesce(by_user.ctr, 0) AS user_ctr, coalesce(by_item.ctr, 0) AS item_ctr,
            list_dot_product(u.unit, i.unit) AS similarity, coalesce(by_item.decay, 0) AS time_decay
        FROM {pairs} pair
        LEFT JOIN {activity_stats("user", cutoff)} by_user USING (user_id)
        LEFT JOIN {activity_stats("item", cutoff)} by_item USING (item_id)
        LEFT JOIN {USER_UNIT_VECTORS} u USING (user_id)
        LEFT JOIN {LATEST_ITEM_UNIT_VECTORS} i USING (item_id))"""
