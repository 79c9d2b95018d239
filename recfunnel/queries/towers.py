"""Queries that embed users and items with the saved two-tower model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recfunnel.functions.clock import timestamp_literal
from recfunnel.operators.contrastive import embedding_losses, positive_pairs
from recfunnel.operators.tower_inputs import (
    build_online_user_inputs,
    build_profile_inputs,
    build_text_inputs,
)
from recfunnel.operators.towers import (
    ITEM_TOWER,
    USER_TOWER,
    get_active_ids,
    compute_bucket_usage,
    encode,
    score_pairs,
    with_id_vectors,
)
from recfunnel.plans.indexing import ItemIndex, ingest_items
from recfunnel.plans.recommend import provide_embeddings, user_vector_table
from recfunnel.queries.calendar import SECOND_WEEK, SERVING_TIME
from recfunnel.queries.inputs import (
    union_by_tower,
    read_impression_pairs,
    read_stored_embeddings,
)
from recfunnel.sources.tables import read_table, write_table
from recfunnel.streaming.indexing import start_index_updates
from recfunnel.streaming.runs import Run, deliver, wait_for
from recfunnel.workspace import new_scratch_path


def id_hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash bucket of each user and item id in the event archive, with the number of ids in that bucket."""
    events = read_table(spark, data_dir, "user_events")
    return union_by_tower(
        lambda tower: compute_bucket_usage(get_active_ids(events, tower), tower)
    )


def id_embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the learned id embedding of each user and item in the event archive by hash bucket."""
    events, weights = (
        read_table(spark, data_dir, name) for name in ("user_events", "tower_weights")
    )
    return union_by_tower(
        lambda tower: with_id_vectors(get_active_ids(events, tower), weights, tower)
    )


def item_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item tower input from each item's latest text."""
    return _load_item_inputs(spark, data_dir).select(
        "item_id", "token_count", "tower_input"
    )


def user_input_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user tower input from each user's demographics and counters at serving time."""
    return _load_online_inputs(spark, data_dir).drop("feature_time")


def user_tower_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's embedding from their profile features."""
    inputs = build_profile_inputs(read_table(spark, data_dir, "user_profiles"))
    return encode(inputs, read_table(spark, data_dir, "tower_weights"), USER_TOWER)


def item_tower_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog item's embedding from its latest text."""
    inputs = _load_item_inputs(spark, data_dir).select("item_id", "tower_input")
    return encode(inputs, read_table(spark, data_dir, "tower_weights"), ITEM_TOWER)


def user_encode_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store each user's embedding from demographics and feature store counters."""
    embeddings = encode(
        _load_online_inputs(spark, data_dir),
        read_table(spark, data_dir, "tower_weights"),
        USER_TOWER,
    )
    return write_table(embeddings, new_scratch_path(spark, "user-embeddings"))


def two_tower_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user-item impression pair, including pairs with a missing user profile or item text."""
    user_inputs = build_profile_inputs(read_table(spark, data_dir, "user_profiles"))
    weights = read_table(spark, data_dir, "tower_weights")
    return score_pairs(
        read_impression_pairs(spark, data_dir),
        user_inputs,
        _load_item_inputs(spark, data_dir),
        weights,
    )


def user_embedding_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting user's embedding, encoding only users missing from a copy of the stored vectors."""
    vectors_path = new_scratch_path(spark, "user-vectors")
    user_vector_table(spark, vectors_path).replace(
        read_table(spark, data_dir, "user_vectors")
    )
    tables = (
        read_table(spark, data_dir, name)
        for name in ("recommend_requests", "user_profiles", "tower_weights")
    )
    return provide_embeddings(*tables, vectors_path)


def item_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first week's catalog updates, then the remaining ones, and return the item index."""
    updates, weights = (
        read_table(spark, data_dir, name)
        for name in ("catalog_updates", "tower_weights")
    )
    is_first_week = col("received_at") < timestamp_literal(SECOND_WEEK)
    index_path = new_scratch_path(spark, "index")
    for run_no, batch_filter in enumerate((is_first_week, ~is_first_week), 1):
        ingest_items(updates.filter(batch_filter), weights, index_path, run_no)
    return (
        ItemIndex(spark, index_path).read().withColumnRenamed("version", "update_seq")
    )


def stream_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog updates in two batches, with a restart between them, and return the item index."""
    updates, weights = (
        read_table(spark, data_dir, name)
        for name in ("catalog_updates", "tower_weights")
    )
    index_path = new_scratch_path(spark, "index")
    run = Run.fresh(spark)
    for _, stream in deliver(updates, [SECOND_WEEK], new_scratch_path(spark, "inbox")):
        wait_for(start_index_updates(stream, weights, index_path, run))
    return (
        ItemIndex(spark, index_path)
        .read()
        .select("item_id", col("version").alias("update_seq"), "embedding")
    )


def infonce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contrastive loss of the stored embeddings for each batch of positive pairs."""
    pairs = positive_pairs(read_table(spark, data_dir, "user_events"))
    return embedding_losses(pairs, *read_stored_embeddings(spark, data_dir))


def _load_item_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_text_inputs(read_table(spark, data_dir, "catalog_updates"))


def _load_online_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = read_table(spark, data_dir, "user_profiles")
    return build_online_user_inputs(
        profiles, read_table(spark, data_dir, "user_features"), SERVING_TIME
    )
