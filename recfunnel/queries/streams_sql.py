"""DuckDB SQL reference queries for ``recfunnel.queries.streams``."""

from recfunnel.queries.inputs_sql import (
    COUNTERS,
    DECODED_MESSAGES,
    EVENTS,
    VALID_REQUESTS,
    latest_window,
    window_start,
    windows,
)


def _closed_windows(events: str, entity: str) -> str:
    return f"""(
        SELECT * FROM {windows(events, entity)}
        WHERE event_timestamp + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM {events}))"""


def _windows_by_micro_batch(
    events: str, entity: str, batch_column: str, *split_times: str
) -> str:
    return f"""
    WITH delivered AS (
        SELECT *, 1 + {" + ".join(f"(received_at >= TIMESTAMP '{split_time}')::INT" for split_time in split_times)} AS delivery
        FROM {events}),
    limits AS (
        SELECT delivery AS closer, max(max(event_time)) OVER (ORDER BY delivery) - INTERVAL 10 MINUTE AS closed_until
        FROM delivered GROUP BY delivery),
    in_time AS (
        SELECT * FROM delivered WHERE NOT EXISTS (
            FROM limits WHERE closer < delivery AND {window_start("event_time")} + INTERVAL 5 MINUTE <= closed_until))
    SELECT counted.*, min(closer) AS {batch_column}
    FROM {windows("in_time", entity)} counted JOIN limits ON event_timestamp + INTERVAL 5 MINUTE <= closed_until
    GROUP BY ALL"""


CLOSED_TOPIC_WINDOWS = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, {entity}_id AS entity_id, event_timestamp, {counters}
    FROM {_closed_windows(DECODED_MESSAGES, entity)}"""
    for entity, counters in COUNTERS.items()
)

CLOSED_USER_WINDOWS = f"SELECT * FROM {_closed_windows(EVENTS, 'user')}"

CLOSED_ITEM_WINDOWS = f"SELECT * FROM {_closed_windows(EVENTS, 'item')}"

ITEM_WINDOWS_BY_MICRO_BATCH = _windows_by_micro_batch(
    DECODED_MESSAGES,
    "item",
    "closed_in",
    "2025-06-15 20:02:00",
    "2025-06-15 20:17:00",
    "2025-06-16 20:02:00",
)

USER_WINDOWS_ACROSS_RESTART = _windows_by_micro_batch(
    EVENTS, "user", "written_in", "2025-06-08 20:02:00"
)

LATEST_CLOSED_ITEM_WINDOWS = f"""
{CLOSED_ITEM_WINDOWS} WHERE item_id IS NOT NULL
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY item_id)"""

LATEST_CLOSED_USER_WINDOWS = f"""
{CLOSED_USER_WINDOWS} WHERE user_id IS NOT NULL
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY user_id)"""

LANDED_MESSAGES = f"""
SELECT topic_partition, topic_offset, 'landed' AS destination, event_time::DATE AS event_date,
    user_id, item_id, event_type, NULL::TEXT AS payload
FROM {DECODED_MESSAGES} WHERE event_time IS NOT NULL
UNION ALL
SELECT topic_partition, topic_offset, 'quarantined', NULL, NULL, NULL, NULL, payload
FROM {DECODED_MESSAGES} WHERE event_time IS NULL"""

REQUESTS_WITH_SERVED_FEATURES = f"""
SELECT request_id, user_id, found.*
FROM {VALID_REQUESTS} request
LEFT JOIN {latest_window("user", "request", "requested_at - INTERVAL 24 HOUR", "requested_at::DATE")} found ON true"""
