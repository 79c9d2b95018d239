"""Schemas for the input tables, saved models and responses."""

EMBEDDING_SIZE = 128

# Ranker input features. A tree node's feature_no is an index into this tuple.
RANKER_INPUTS = ("user_ctr", "item_ctr", "similarity", "time_decay")

MESSAGES_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, received_at timestamp, payload string"
)
EVENTS_SCHEMA = (
    "event_id string, user_id bigint, item_id bigint, event_type string, event_time timestamp, "
    "session_id string, device_type string, received_at timestamp"
)
USER_FEATURES_SCHEMA = (
    "user_id bigint, event_timestamp timestamp, "
    "total_events_5m bigint, total_views_5m bigint, total_purchases_5m bigint, total_likes_5m bigint"
)
ITEM_FEATURES_SCHEMA = (
    "item_id bigint, event_timestamp timestamp, item_total_events_5m bigint, item_total_views_5m bigint, "
    "item_total_purchases_5m bigint, item_total_likes_5m bigint"
)
REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, user_id bigint, top_k int, candidates_to_fetch int"
CATALOG_UPDATES_SCHEMA = "update_seq bigint, batch_id bigint, received_at timestamp, item_id bigint, text_content string"
USER_PROFILES_SCHEMA = "user_id bigint, age int, geo string, features array<float>"
USER_VECTORS_SCHEMA = "user_id bigint, embedding array<float>"
ITEM_VECTORS_SCHEMA = "vector_seq bigint, batch_id bigint, received_at timestamp, item_id bigint, embedding array<float>"
RANKING_EXAMPLES_SCHEMA = (
    "example_id bigint, query_id bigint, user_id bigint, item_id bigint, shown_at timestamp, retrieval_rank int, "
    "user_ctr double, item_ctr double, similarity double, time_decay double, relevance int"
)
TOWER_WEIGHTS_SCHEMA = "tower string, layer string, row_no bigint, weights array<float>"
RANKER_TREES_SCHEMA = (
    "tree_no bigint, node_no bigint, feature_no int, threshold double, "
    "left_node bigint, right_node bigint, leaf_value double"
)
TEXT_RESPONSES_SCHEMA = (
    "request_id bigint, user_id string, status string, item_count int, "
    "recommendations array<struct<item_id: string, rank_score: double>>"
)

TABLE_SCHEMAS = {
    "event_topic": MESSAGES_SCHEMA,
    "user_events": EVENTS_SCHEMA,
    "user_features": USER_FEATURES_SCHEMA,
    "item_features": ITEM_FEATURES_SCHEMA,
    "recommend_requests": REQUESTS_SCHEMA,
    "catalog_updates": CATALOG_UPDATES_SCHEMA,
    "user_profiles": USER_PROFILES_SCHEMA,
    "user_vectors": USER_VECTORS_SCHEMA,
    "item_vectors": ITEM_VECTORS_SCHEMA,
    "ranking_examples": RANKING_EXAMPLES_SCHEMA,
    "tower_weights": TOWER_WEIGHTS_SCHEMA,
    "ranker_trees": RANKER_TREES_SCHEMA,
}
