"""DuckDB SQL reference queries for ``recfunnel.queries.towers``."""

from recfunnel.queries.inputs_sql import (
    ACCEPTED_UPDATES,
    EVENTS,
    IS_CLICK,
    LATEST_ITEM_UNIT_VECTORS,
    IMPRESSION_PAIRS,
    USER_COUNTERS,
    USER_UNIT_VECTORS,
    VALID_REQUESTS,
    is_finite,
    latest_window,
    slot,
)

_BUCKETS = {"user": 10_000, "item": 50_000}
_ZERO_VECTORS = {
    "user": "[0::DOUBLE FOR n IN range(20)]",
    "item": "[0::DOUBLE FOR n IN range(50)]",
}


def _bucket(entity: str) -> str:
    return slot(f"'{entity}_' || {entity}_id", _BUCKETS[entity])


def _tower_embeddings(entity: str, inputs: str) -> str:
    """Build a subquery that encodes each id's ``tower_input`` as a double-precision embedding ``vector``."""
    id_column = f"{entity}_id"

    def layer_weights(layer_name: str) -> str:
        return f"""(
            SELECT row_no, weights::DOUBLE[] AS w FROM tower_weights WHERE tower = '{entity}' AND layer = '{layer_name}')"""

    def dense_layer(layer_no: int, input_sql: str) -> str:
        return f"""
            SELECT {id_column}, list(list_dot_product(m.w, v) + b.w[m.row_no + 1] ORDER BY m.row_no) AS v
            FROM ({input_sql}), {layer_weights(f"w{layer_no}")} m, {layer_weights(f"b{layer_no}")} b GROUP BY 1"""

    return f"""(
        WITH hidden AS ({dense_layer(1, f"SELECT {id_column}, tower_input AS v FROM {inputs}")}),
        traits AS ({dense_layer(2, f"SELECT {id_column}, [greatest(x, 0) FOR x IN v] AS v FROM hidden")}),
        joined AS (SELECT {id_column}, w || v AS v FROM traits JOIN {layer_weights("id")} ON row_no = {_bucket(entity)}),
        mixed AS ({dense_layer(3, "FROM joined")}),
        active AS (
            SELECT {id_column}, [greatest((x - mean) / deviation * scale.w[n] + shift.w[n], 0) FOR x, n IN v] AS v
            FROM (SELECT *, list_avg(v) AS mean, sqrt(list_var_pop(v) + 0.00001) AS deviation FROM mixed),
                {layer_weights("norm_scale")} scale, {layer_weights("norm_shift")} shift),
        projected AS ({dense_layer(4, "FROM active")})
        SELECT {id_column}, [x / length FOR x IN v] AS vector
        FROM (SELECT *, greatest(sqrt(list_dot_product(v, v)), 1e-12) AS length FROM projected))"""


def _inputs_or_zeros(entity: str, id_source: str, inputs: str) -> str:
    return f"""(
        SELECT {entity}_id, coalesce(tower_input, {_ZERO_VECTORS[entity]}) AS tower_input
        FROM (SELECT DISTINCT {entity}_id FROM {id_source}) LEFT JOIN {inputs} USING ({entity}_id))"""


ID_BUCKETS = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, *, count(*) OVER (PARTITION BY bucket) AS ids_in_bucket
    FROM (SELECT DISTINCT {entity}_id AS entity_id, {_bucket(entity)} AS bucket
          FROM user_events WHERE {entity}_id IS NOT NULL)""" for entity in _BUCKETS)

ID_VECTORS = f"""
SELECT entity, entity_id, bucket, weights AS id_vector
FROM ({ID_BUCKETS}) JOIN tower_weights ON tower = entity AND layer = 'id' AND row_no = bucket"""

ITEM_TEXT_INPUTS = rf"""
WITH texts AS (SELECT item_id, lower(arg_max(text_content, update_seq)) AS text FROM {ACCEPTED_UPDATES} GROUP BY 1),
tokens AS (SELECT item_id, unnest(regexp_extract_all(text, '[\pL\pN]+')) AS token FROM texts),
counts AS (
    SELECT item_id, slot, count(token) AS n, sqrt(sum(n * n) OVER (PARTITION BY item_id)) AS length
    FROM texts CROSS JOIN range(50) slots(slot)
    LEFT JOIN (SELECT *, {slot("token", 50)} AS slot FROM tokens) USING (item_id, slot) GROUP BY 1, 2)
SELECT item_id, sum(n)::INT AS token_count, list(if(n = 0, 0, n / length) ORDER BY slot) AS tower_input
FROM counts GROUP BY 1"""

_PROFILE_INPUTS = f"""(
    SELECT user_id, if({is_finite("features", 20)}, features::DOUBLE[], {_ZERO_VECTORS["user"]}) AS tower_input
    FROM user_profiles)"""

_ONLINE_INPUTS = f"""(
    SELECT user_id, event_timestamp AS feature_time,
        [ln(1 + greatest(coalesce(n, 0), 0)) FOR n IN [{USER_COUNTERS}]]
        || if(age BETWEEN 1 AND 120, [age / 100, 0], [0, 1])
        || [if(area <> '' AND n = {slot("area", 14)}, 1, 0) FOR n IN range(14)] AS tower_input
    FROM (SELECT *, lower(trim(geo, ' ')) AS area FROM user_profiles) profile
    LEFT JOIN {latest_window("user", "profile", "TIMESTAMP '2025-06-13'", "TIMESTAMP '2025-06-14'")} ON true)"""

ONLINE_USER_INPUTS = f"SELECT user_id, tower_input FROM {_ONLINE_INPUTS}"

USER_EMBEDDINGS = f"SELECT user_id, vector::FLOAT[] AS embedding FROM {_tower_embeddings('user', _PROFILE_INPUTS)}"

ITEM_EMBEDDINGS = f"SELECT item_id, vector::FLOAT[] AS embedding FROM {_tower_embeddings('item', f'({ITEM_TEXT_INPUTS})')}"

ONLINE_USER_EMBEDDINGS = f"""
SELECT user_id, feature_time, vector::FLOAT[] AS embedding
FROM {_ONLINE_INPUTS} JOIN {_tower_embeddings("user", _ONLINE_INPUTS)} USING (user_id)"""

PAIR_SCORES = f"""
SELECT user_id, item_id, list_dot_product(u.vector, i.vector) AS score
FROM {IMPRESSION_PAIRS}
JOIN {_tower_embeddings("user", _inputs_or_zeros("user", IMPRESSION_PAIRS, _PROFILE_INPUTS))} u USING (user_id)
JOIN {_tower_embeddings("item", _inputs_or_zeros("item", IMPRESSION_PAIRS, f"({ITEM_TEXT_INPUTS})"))} i USING (item_id)"""

REUSED_USER_EMBEDDINGS = f"""
SELECT user_id, if(embedding IS NULL, 'encoded', 'stored') AS origin, coalesce(embedding, vector::FLOAT[]) AS embedding
FROM {_tower_embeddings("user", _inputs_or_zeros("user", VALID_REQUESTS, _PROFILE_INPUTS))}
LEFT JOIN {USER_UNIT_VECTORS} USING (user_id)"""

INGESTED_ITEMS = f"""
WITH items AS (
    SELECT item_id, max(update_seq) AS last_seq,
        min([if(received_at < TIMESTAMP '2025-06-08', 1, 2), update_seq]) AS arrival
    FROM {ACCEPTED_UPDATES} GROUP BY 1)
SELECT item_id, row_number() OVER (ORDER BY arrival) - 1 AS item_idx, arrival[1]::INT AS first_run,
    last_seq AS update_seq, embedding
FROM items JOIN ({ITEM_EMBEDDINGS}) USING (item_id)"""

CURRENT_ITEM_VERSIONS = f"SELECT item_id, update_seq, embedding FROM ({INGESTED_ITEMS})"

CONTRASTIVE_BATCH_LOSSES = f"""
WITH pairs AS (
    SELECT row_number() OVER (ORDER BY first_time, user_id, item_id) - 1 AS pair_no, u.unit AS u, i.unit AS i
    FROM (SELECT user_id, item_id, min(event_time) AS first_time FROM {EVENTS}
          WHERE {IS_CLICK} AND event_time IS NOT NULL GROUP BY 1, 2)
    JOIN {USER_UNIT_VECTORS} u USING (user_id) JOIN {LATEST_ITEM_UNIT_VECTORS} i USING (item_id)),
losses AS (
    SELECT own.pair_no,
        ln(sum(exp(list_dot_product(own.u, other.i) / 0.1))) - min(list_dot_product(own.u, own.i)) / 0.1 AS loss
    FROM pairs own JOIN pairs other ON own.pair_no // 256 = other.pair_no // 256 GROUP BY 1)
SELECT pair_no // 256 AS batch_no, count(*)::INT AS pair_count, avg(loss) AS loss FROM losses GROUP BY 1"""
