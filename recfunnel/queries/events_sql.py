"""DuckDB reference SQL for ``recfunnel.queries.events``."""

from recfunnel.queries.inputs_sql import DECODED_MESSAGES, EVENTS, windows

DECODED_EVENTS = f"""
SELECT topic_partition, topic_offset, event_id, user_id, item_id, event_type, event_time, session_id, device_type,
    if(event_type = 'view', 1, 0) AS is_view,
    if(event_type = 'purchase', 1, 0) AS is_purchase,
    if(event_type = 'like', 1, 0) AS is_like
FROM {DECODED_MESSAGES}"""

HOURLY_DECODE_QUALITY = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND event_time IS NULL) AS no_time,
    count(*) FILTER (readable AND user_id IS NULL) AS no_user,
    count(*) FILTER (readable AND item_id IS NULL) AS no_item,
    count(*) FILTER (readable AND coalesce(event_type, '')
        NOT IN ('view', 'like', 'purchase', 'scroll', 'search', 'comment', 'bookmark')) AS unknown_type
FROM (
    SELECT *, coalesce(event_id, user_id::TEXT, item_id::TEXT, event_type, event_time::TEXT, session_id, device_type)
        IS NOT NULL AS readable
    FROM {DECODED_MESSAGES})
GROUP BY 1"""

PUBLISHED_EVENTS = f"""
SELECT event_id, user_id, item_id, event_type, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_text,
    session_id, device_type
FROM {EVENTS}"""

USER_WINDOWS = f"SELECT * FROM {windows(EVENTS, 'user')}"

ITEM_WINDOWS = f"SELECT * FROM {windows(EVENTS, 'item')}"
