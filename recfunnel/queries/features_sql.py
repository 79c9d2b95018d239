"""DuckDB reference SQL for ``recfunnel.queries.features``."""

from recfunnel.queries.inputs_sql import (
    COUNTERS,
    DECODED_MESSAGES,
    EVENTS,
    EXAMPLES,
    FEATURES,
    ITEM_COUNTERS,
    REQUESTS,
    USER_COUNTERS,
    deduplicate_windows,
    latest_window,
    windows,
)

_DAY = "INTERVAL 24 HOUR"
_WINDOW = "INTERVAL 5 MINUTE"
_SERVING_DAY = ("TIMESTAMP '2025-06-13'", "TIMESTAMP '2025-06-14'")
_SHOWN_AT_LOOKBACK_RANGE = (f"shown_at - {_DAY} - {_WINDOW}", f"shown_at - {_WINDOW}")
_ALL_EVENTS = f"""(
    SELECT user_id, item_id, event_type, event_time FROM {EVENTS}
    UNION ALL SELECT user_id, item_id, event_type, event_time FROM {DECODED_MESSAGES})"""

AUDITED_WINDOWS = " UNION ALL ".join(
    f"""
    SELECT '{entity}_stats' AS feature_view, {entity}_id AS entity_id, event_timestamp, {counters},
        stored_rows, conflicting
    FROM {deduplicate_windows(entity)} JOIN (
        SELECT {entity}_id, event_timestamp, count(*) AS stored_rows, count(DISTINCT ({counters})) > 1 AS conflicting
        FROM {FEATURES[entity]} GROUP BY 1, 2) USING ({entity}_id, event_timestamp)"""
    for entity, counters in COUNTERS.items()
)

BACKFILLED_WINDOWS = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, {entity}_id AS entity_id, event_timestamp, event_timestamp::DATE AS feature_date,
        {counters}
    FROM {windows(_ALL_EVENTS, entity)}""" for entity, counters in COUNTERS.items())

MERGED_ITEM_HISTORY = f"""
SELECT item_id, event_timestamp, if(count(*) = 2, 'both', min(origin)) AS origin,
    {", ".join(f"sum({name})::BIGINT AS {name}" for name in ITEM_COUNTERS.split(", "))}
FROM (SELECT *, 'history' AS origin FROM {deduplicate_windows("item")}
      UNION ALL SELECT *, 'topic' FROM {windows(DECODED_MESSAGES, "item")} WHERE item_id IS NOT NULL)
GROUP BY 1, 2"""

ONLINE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{entity}_stats' AS feature_view, {entity}_id AS entity_id, event_timestamp, {counters}
    FROM {deduplicate_windows(entity)} WHERE event_timestamp BETWEEN TIMESTAMP '2025-06-12' AND TIMESTAMP '2025-06-14'
    QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY {entity}_id)"""
    for entity, counters in COUNTERS.items()
)

DAILY_USER_SNAPSHOTS = f"""
SELECT run::DATE AS run_date, user_id, event_timestamp, {USER_COUNTERS}, event_timestamp >= run - {_DAY} AS refreshed
FROM generate_series(TIMESTAMP '2025-06-02', TIMESTAMP '2025-06-15', INTERVAL 1 DAY) runs(run)
JOIN {deduplicate_windows("user")} ON event_timestamp BETWEEN TIMESTAMP '2025-06-01' AND run
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY run, user_id)"""

REQUESTS_WITH_USER_FEATURES = f"""
SELECT request_id, user_id, requested_at, found.*
FROM {REQUESTS} request
LEFT JOIN {latest_window("user", "request", f"requested_at - {_DAY}", "requested_at")} found ON true"""

EVENTS_WITH_ITEM_FEATURES = f"""
SELECT event_id, user_id, item_id, event_time, found.*
FROM {EVENTS} event LEFT JOIN {latest_window("item", "event", f"event_time - {_DAY}", "event_time")} found ON true"""

EXAMPLES_WITH_CLOSED_WINDOWS = f"""
SELECT example_id, query_id, relevance,
    u.event_timestamp + {_WINDOW} AS user_available_at, {USER_COUNTERS},
    i.event_timestamp + {_WINDOW} AS item_available_at, {ITEM_COUNTERS}
FROM {EXAMPLES} example
LEFT JOIN {latest_window("user", "example", *_SHOWN_AT_LOOKBACK_RANGE)} u ON true
LEFT JOIN {latest_window("item", "example", *_SHOWN_AT_LOOKBACK_RANGE)} i ON true
WHERE relevance BETWEEN 0 AND 3"""

EXAMPLES_WITH_ONLINE_FEATURES = f"""
SELECT example_id, user_id, item_id, {USER_COUNTERS}, {ITEM_COUNTERS}
FROM ranking_examples example
LEFT JOIN {latest_window("user", "example", *_SERVING_DAY)} u ON true
LEFT JOIN {latest_window("item", "example", *_SERVING_DAY)} i ON true"""

DAILY_SERVING_SKEW = f"""
SELECT requested_at::DATE AS request_date, count(*) AS requests,
    count(offline.event_timestamp) AS offline_hits, count(online.event_timestamp) AS online_hits,
    count(*) FILTER (offline.event_timestamp = online.event_timestamp) AS same_window,
    avg(abs(coalesce(offline.total_events_5m, 0) - coalesce(online.total_events_5m, 0))) AS mean_event_gap
FROM {REQUESTS} request
LEFT JOIN {latest_window("user", "request", f"requested_at - {_DAY}", "requested_at")} offline ON true
LEFT JOIN {latest_window("user", "request", f"requested_at - {_DAY}", "requested_at::DATE")} online ON true
WHERE user_id IS NOT NULL GROUP BY 1"""

RUNNING_ITEM_CLICK_RATES = f"""
SELECT *, if(event_count = 0, 0, click_count / event_count) AS item_ctr
FROM (
    SELECT item_id, event_timestamp + {_WINDOW} AS available_at,
        (sum(item_total_events_5m) OVER so_far)::BIGINT AS event_count,
        (sum(item_total_views_5m + item_total_purchases_5m + item_total_likes_5m) OVER so_far)::BIGINT AS click_count
    FROM {deduplicate_windows("item")} WINDOW so_far AS (PARTITION BY item_id ORDER BY event_timestamp))"""
