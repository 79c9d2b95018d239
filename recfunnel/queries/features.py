"""Queries for reading and maintaining the feature store."""

from pyspark.sql import DataFrame, SparkSession

from recfunnel.functions.clock import DAY
from recfunnel.functions.events import is_labelled
from recfunnel.operators.feature_views import (
    ITEM_STATS,
    USER_STATS,
    VIEWS,
    audit_windows,
    compute_click_rate_history,
    compute_serving_skew,
    with_closed_features_as_of,
    with_features_as_of,
    with_online_features,
)
from recfunnel.operators.messages import decode_events
from recfunnel.plans.features import (
    FeatureHistory,
    backfill,
    catch_up,
    feature_table,
    materialize,
    online_table,
    snapshot_table,
)
from recfunnel.queries.calendar import FIRST_DAILY_RUN, LAST_DAILY_RUN, SERVING_TIME
from recfunnel.queries.inputs import union_by_entity, union_by_view, get_feature_sources
from recfunnel.sources.tables import read_table, write_table
from recfunnel.workspace import new_scratch_path


def feature_view_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both feature histories by window, reporting each window's stored row count and conflict flag."""
    sources = get_feature_sources(data_dir)
    return union_by_view(lambda view: audit_windows(view, sources[view].read(spark)))


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both feature tables from the archive, then recompute the dates affected by the topic's events."""
    archive_df = read_table(spark, data_dir, "user_events")
    path = new_scratch_path(spark, "features")
    backfill(archive_df, path)
    backfill(
        archive_df,
        path,
        arrivals=decode_events(read_table(spark, data_dir, "event_topic")),
    )
    features_df = union_by_entity(lambda view: feature_table(spark, path, view).read())
    return features_df.select(
        "entity", "entity_id", "event_timestamp", "feature_date", *USER_STATS.counters
    )


def feature_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's event counts into a stored copy of the item feature history and return the result."""
    history = FeatureHistory(spark, new_scratch_path(spark, "item-history"), ITEM_STATS)
    history.start_from(read_table(spark, data_dir, "item_features"))
    history.merge(read_table(spark, data_dir, "event_topic"))
    return history.read().select(
        "item_id", "event_timestamp", "origin", *ITEM_STATS.counters
    )


def feature_materialize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the last two daily materializations up to serving time and return the online tables."""
    path = new_scratch_path(spark, "online")
    for end in (SERVING_TIME - DAY, SERVING_TIME):
        materialize(spark, get_feature_sources(data_dir), path, end - DAY, end)
    return union_by_view(lambda view: online_table(spark, path, view).read())


def materialize_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on two weeks of daily runs and return a snapshot of the online user table for each run."""
    source_df = read_table(spark, data_dir, "user_features")
    path = new_scratch_path(spark, "snapshots")
    catch_up(USER_STATS, source_df, path, FIRST_DAILY_RUN.date(), LAST_DAILY_RUN.date())
    return (
        snapshot_table(spark, path, USER_STATS)
        .read()
        .select("run_date", *USER_STATS.fields, "refreshed")
    )


def point_in_time_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its user's counters as of the request time."""
    requests_df = read_table(spark, data_dir, "recommend_requests").select(
        "request_id", "user_id", "requested_at"
    )
    return with_features_as_of(
        requests_df,
        USER_STATS,
        read_table(spark, data_dir, "user_features"),
        "requested_at",
    )


def point_in_time_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived event to its item's counters as of the event time."""
    events_df = read_table(spark, data_dir, "user_events").select(
        "event_id", "user_id", "item_id", "event_time"
    )
    return with_features_as_of(
        events_df,
        ITEM_STATS,
        read_table(spark, data_dir, "item_features"),
        "event_time",
    )


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled examples joined to the latest user and item windows closed by impression time."""
    examples_df = read_table(spark, data_dir, "ranking_examples").filter(is_labelled())
    df = examples_df.select(
        "example_id", "query_id", "relevance", "user_id", "item_id", "shown_at"
    )
    for view in VIEWS:
        df = with_closed_features_as_of(
            df, view, read_table(spark, data_dir, view.source), "shown_at"
        )
    return write_table(
        df.drop("user_id", "item_id", "shown_at"),
        new_scratch_path(spark, "training-set"),
    )


def online_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user and item counters the ranker would receive for each candidate at serving time."""
    candidates_df = read_table(spark, data_dir, "ranking_examples").select(
        "example_id", "user_id", "item_id"
    )
    for view in VIEWS:
        source_df = read_table(spark, data_dir, view.source)
        candidates_df = with_online_features(
            candidates_df, view, source_df, SERVING_TIME
        ).drop(view.time_field)
    return candidates_df


def online_offline_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per day between offline and daily-refreshed online user features."""
    requests_df = read_table(spark, data_dir, "recommend_requests")
    return compute_serving_skew(
        requests_df,
        USER_STATS,
        read_table(spark, data_dir, "user_features"),
        "requested_at",
    )


def item_ctr_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's cumulative click-through rate and the time each value became available."""
    return compute_click_rate_history(
        ITEM_STATS, read_table(spark, data_dir, "item_features")
    )
