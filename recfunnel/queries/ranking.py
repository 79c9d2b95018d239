"""Second-stage ranking queries: features, labels, scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from recfunnel.operators import ranking_features as features
from recfunnel.operators import ranking_metrics as metrics
from recfunnel.operators.catalog import is_valid_update
from recfunnel.operators.ranker import (
    rank_by_retrieval_order,
    build_nested_responses,
    rerank,
)
from recfunnel.plans.recommend import export_responses
from recfunnel.queries.calendar import SERVING_TIME, TRAINING_CUTOFF
from recfunnel.queries.inputs import (
    load_saved_ranker,
    read_impression_pairs,
    read_stored_embeddings,
)
from recfunnel.schemas import RANKER_INPUTS
from recfunnel.sources.tables import read_table, write_table
from recfunnel.workspace import new_scratch_path

QUANTILE_BINS = 256


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate of each active or registered user."""
    events_df, profiles_df = (
        read_table(spark, data_dir, name) for name in ("user_events", "user_profiles")
    )
    stats_df = features.compute_activity_stats(
        events_df, "user", SERVING_TIME, known=profiles_df
    )
    return stats_df.select("user_id", "event_count", "click_count", "user_ctr")


def item_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate of each item that has events or is in the catalog."""
    events_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("user_events", "catalog_updates")
    )
    stats_df = features.compute_activity_stats(
        events_df, "item", SERVING_TIME, known=updates_df.filter(is_valid_update())
    )
    return stats_df.select("item_id", "event_count", "click_count", "item_ctr")


def item_time_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's recency weight, which decays from its last event with a one-day half-life."""
    stats_df = features.compute_activity_stats(
        read_table(spark, data_dir, "user_events"), "item", SERVING_TIME
    )
    return stats_df.select("item_id", "last_event_time", "time_decay")


def relevance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a graded relevance label, from skip to purchase, to each user-item pair with an interaction."""
    return features.build_relevance_labels(read_table(spark, data_dir, "user_events"))


def query_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute query group statistics for the labelled examples."""
    return metrics.query_groups(_read_examples(spark, data_dir))


def ranking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranker features for each impression pair at serving time."""
    history = features.History.before(
        read_table(spark, data_dir, "user_events"), SERVING_TIME
    )
    return features.with_ranker_inputs(
        read_impression_pairs(spark, data_dir),
        history,
        *read_stored_embeddings(spark, data_dir)
    )


def ranking_features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranker features for each logged candidate as of its impression time."""
    impressions_df = _read_examples(spark, data_dir).select(
        "example_id", "user_id", "item_id", "shown_at"
    )
    events_df, item_vectors_df = (
        read_table(spark, data_dir, name) for name in ("user_events", "item_vectors")
    )
    users_df, _ = read_stored_embeddings(spark, data_dir)
    features_df = features.with_ranker_inputs_as_of(
        impressions_df, "shown_at", events_df, users_df, item_vectors_df
    )
    return features_df.select("example_id", *RANKER_INPUTS)


def ranker_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ranker training set built from raw events, with pre-cutoff features and post-cutoff labels."""
    events_df = read_table(spark, data_dir, "user_events")
    training_df = features.build_ranking_dataset(
        events_df, *read_stored_embeddings(spark, data_dir), TRAINING_CUTOFF
    )
    return write_table(training_df, new_scratch_path(spark, "ranking-set"))


def ranking_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 255 quantile boundaries that split each logged feature into equal-frequency bins."""
    return features.compute_feature_quantiles(
        _read_examples(spark, data_dir), QUANTILE_BINS
    )


def ranker_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate with the saved ranker."""
    return _score_examples(spark, data_dir).select("example_id", "rank_score")


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the candidates and return each one's rank within its query."""
    ranked_df = rerank(
        _read_examples(spark, data_dir), load_saved_ranker(spark, data_dir)
    )
    return ranked_df.select(
        "example_id", "query_id", "item_id", "rank_score", "rec_rank"
    )


def fallback_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top ten candidates in retrieval order, as served when no ranker is loaded."""
    top_k_df = rank_by_retrieval_order(_read_examples(spark, data_dir))
    return top_k_df.select(
        "query_id", "rec_rank", "example_id", "item_id", "rank_score"
    )


def response_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each query's top ten candidates as one nested JSON response."""
    responses_df = build_nested_responses(
        _read_examples(spark, data_dir), load_saved_ranker(spark, data_dir)
    )
    return export_responses(responses_df, new_scratch_path(spark, "responses"))


def ndcg_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ranker's NDCG for each query."""
    return metrics.ndcg_per_query(_score_examples(spark, data_dir))


def ndcg_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ranker's mean NDCG at each tree count to show how many trees it needs."""
    return metrics.ndcg_by_tree_count(
        _read_examples(spark, data_dir), load_saved_ranker(spark, data_dir)
    )


def ranker_uplift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily NDCG uplift of re-ranking over the retrieval order."""
    return metrics.daily_uplift(
        _read_examples(spark, data_dir), load_saved_ranker(spark, data_dir)
    )


def ranker_pairwise_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ranker's pairwise loss, its training objective, for each query."""
    return metrics.pairwise_loss(_score_examples(spark, data_dir))


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ranking_examples")


def _score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_examples(spark, data_dir).withColumn(
        "rank_score", load_saved_ranker(spark, data_dir).score()
    )
