"""Build ranking features and labels from events and embeddings.

The features are user click-through rate, item click-through rate, user-item similarity and item recency.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    stack,
    when,
)

from recfunnel.functions.clock import timestamp_literal, add_duration, time_decay
from recfunnel.functions.events import click_through_rate, relevance_grade, is_click
from recfunnel.operators.embeddings import filter_valid_embeddings, with_similarity
from recfunnel.operators.feature_views import (
    ITEM_STATS,
    USER_STATS,
    FeatureView,
    get_latest_windows_between,
)
from recfunnel.operators.joins import lookup_join
from recfunnel.operators.ordering import add_running_aggregates
from recfunnel.schemas import RANKER_INPUTS
from recfunnel.workspace import pin, run_concurrently

QUANTILE_ACCURACY = 10_000


def compute_activity_stats(
    events_df: DataFrame, entity: str, cutoff: datetime, known: DataFrame | None = None
) -> DataFrame:
    """Compute counts, click-through rate, last event time and time decay per entity from events before ``cutoff``.

    IDs in ``known`` that have no such events get a zero-filled row.
    """
    key = f"{entity}_id"
    cutoff_time = timestamp_literal(cutoff)
    history_df = events_df.filter(col("event_time") < cutoff_time).select(
        key, "event_time", is_click().alias("click")
    )
    if known is not None:
        history_df = history_df.unionByName(known.select(key), allowMissingColumns=True)
    counts_df = (
        history_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            count("event_time").alias("event_count"),
            count_if("click").alias("click_count"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return counts_df.withColumns(
        {
            f"{entity}_ctr": click_through_rate("click_count", "event_count"),
            "time_decay": time_decay("last_event_time", cutoff_time),
        }
    )


class History(NamedTuple):
    """Ranking features derived from past events, with one row per user and one row per item."""

    users: DataFrame
    items: DataFrame
    is_pinned: bool = False

    @classmethod
    def before(cls, events_df: DataFrame, cutoff: datetime) -> "History":
        """Build the features by aggregating events before ``cutoff``."""
        return cls(
            compute_activity_stats(events_df, "user", cutoff).select(
                "user_id", "user_ctr"
            ),
            compute_activity_stats(events_df, "item", cutoff).select(
                "item_id", "item_ctr", "time_decay"
            ),
        )

    @classmethod
    def online(
        cls, user_windows_df: DataFrame, item_windows_df: DataFrame, now: datetime
    ) -> "History":
        """Build the features from each user's and item's latest unexpired window as of ``now``."""

        def get_current_features(view: FeatureView, windows_df: DataFrame) -> DataFrame:
            event_count, *click_counts = map(col, view.counters)
            ctr = (
                when(event_count > 0, sum(click_counts) / event_count)
                .otherwise(0.0)
                .alias(f"{view.entity}_ctr")
            )
            decay = time_decay(view.time_field, timestamp_literal(now)).alias(
                "time_decay"
            )
            return get_latest_windows_between(
                view, windows_df, now - view.lifetime, now
            ).select(view.key, ctr, decay)

        return cls(
            get_current_features(USER_STATS, user_windows_df).drop("time_decay"),
            get_current_features(ITEM_STATS, item_windows_df),
        )

    def pinned(self) -> "History":
        """Return a materialized copy for reuse across batches, or this instance if it is already materialized."""
        if self.is_pinned:
            return self
        users_df, items_df = run_concurrently(
            self.users.sparkSession, lambda: pin(self.users), lambda: pin(self.items)
        )
        return History(users_df, items_df, is_pinned=True)

    def attach(self, pairs_df: DataFrame) -> DataFrame:
        """Add ``user_ctr``, ``item_ctr`` and ``time_decay`` to each user-item pair, defaulting to 0 without history."""
        return self.attach_users(self.attach_items(pairs_df))

    def attach_users(self, df: DataFrame) -> DataFrame:
        """Add only ``user_ctr``."""
        return lookup_join(df, self.users, "user_id").fillna(0.0, ["user_ctr"])

    def attach_items(self, df: DataFrame) -> DataFrame:
        """Add only ``item_ctr`` and ``time_decay``."""
        return lookup_join(df, self.items, "item_id").fillna(
            0.0, ["item_ctr", "time_decay"]
        )


def with_ranker_inputs(
    pairs_df: DataFrame, history: History, users_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Add the four ranking features to each user-item pair. ``similarity`` is null if either embedding is missing."""
    return with_similarity(history.attach(pairs_df), users_df, items_df).select(
        *pairs_df.columns, *RANKER_INPUTS
    )


def with_ranker_inputs_as_of(
    pairs_df: DataFrame,
    time_col: str,
    events_df: DataFrame,
    users_df: DataFrame,
    item_vectors_df: DataFrame,
) -> DataFrame:
    """Add the four ranking features as of each pair's ``time_col``, using earlier events and vectors received by then.

    Events, vectors and lookup timestamps are unioned into one timeline per user and item to compute running
    aggregates. Pairs are never joined to individual events, and skewed timelines are split across tasks.
    """
    vectors_df = filter_valid_embeddings(item_vectors_df)
    timeline_df = pin(_build_timeline(pairs_df, time_col, events_df, vectors_df))
    sums = {name: col(name) for name in ("events", "clicks")}
    maxima = {name: col(name) for name in ("last_event_time", "vector_seq")}
    stats_df = add_running_aggregates(
        timeline_df, ["is_item", "id"], ["time"], sums, maxima
    ).filter("asked")
    as_of_time = col("time").alias(time_col)
    ctr = click_through_rate("clicks", "events")
    user_stats_df = stats_df.filter(~col("is_item")).select(
        col("id").alias("user_id"), as_of_time, ctr.alias("user_ctr")
    )
    item_stats_df = stats_df.filter("is_item").select(
        col("id").alias("item_id"),
        as_of_time,
        ctr.alias("item_ctr"),
        time_decay("last_event_time", "time").alias("time_decay"),
        "vector_seq",
    )
    joined_df = lookup_join(
        lookup_join(pairs_df, user_stats_df, ["user_id", time_col]),
        item_stats_df,
        ["item_id", time_col],
    )
    return with_similarity(
        joined_df, users_df, vectors_df, item_key="vector_seq"
    ).select(*pairs_df.columns, *RANKER_INPUTS)


def build_relevance_labels(events_df: DataFrame) -> DataFrame:
    """Return one row per observed user-item pair, with its highest interaction grade as ``relevance``."""
    interactions_df = events_df.filter(isnotnull("user_id") & isnotnull("item_id"))
    return interactions_df.groupBy("user_id", "item_id").agg(
        F.max(relevance_grade()).alias("relevance"), count("*").alias("event_count")
    )


def build_ranking_dataset(
    events_df: DataFrame, users_df: DataFrame, items_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build training examples with features from before ``cutoff`` and labels from then on, one query group per user."""
    labels_df = build_relevance_labels(
        events_df.filter(col("event_time") >= timestamp_literal(cutoff))
    ).drop("event_count")
    labels_with_size_df = lookup_join(
        labels_df,
        labels_df.groupBy("user_id").agg(count("relevance").alias("group_size")),
        "user_id",
    )
    examples_df = with_ranker_inputs(
        labels_with_size_df, History.before(events_df, cutoff), users_df, items_df
    )
    return examples_df.select(
        "user_id", "item_id", *RANKER_INPUTS, "relevance", "group_size"
    )


def compute_feature_quantiles(
    examples_df: DataFrame, num_bins: int, feature_cols: Sequence[str] = RANKER_INPUTS
) -> DataFrame:
    """Approximate the edges of ``num_bins`` quantile bins over each feature's finite values, using mergeable sketches."""
    values_df = examples_df.unpivot([], list(feature_cols), "feature", "value").filter(
        F.abs("value") < float("inf")
    )
    probabilities = expr(
        f"array({', '.join(f'{i / num_bins!r}D' for i in range(1, num_bins))})"
    )
    quantiles_df = values_df.groupBy("feature").agg(
        percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias("cuts"),
        count("*").alias("value_count"),
    )
    bin_edges_df = quantiles_df.select(
        "feature", posexplode("cuts").alias("cut_no", "cut_value"), "value_count"
    )
    return bin_edges_df.withColumn("cut_no", col("cut_no") + 1)


def _build_timeline(
    pairs_df: DataFrame, time_col: str, events_df: DataFrame, vectors_df: DataFrame
) -> DataFrame:
    """Return one row per entity and timestamp at which an event or vector becomes available or a lookup occurs."""
    entity_events_df = events_df.select(
        _stack_entity_ids(),
        add_duration("event_time", timedelta.resolution).alias("time"),
        "event_time",
        is_click().alias("click"),
    )
    vector_updates_df = vectors_df.select(
        lit(True).alias("is_item"),
        col("item_id").alias("id"),
        col("received_at").alias("time"),
        "vector_seq",
    )
    lookups_df = pairs_df.select(
        _stack_entity_ids(), col(time_col).alias("time"), lit(True).alias("asked")
    )
    return (
        entity_events_df.unionByName(vector_updates_df, allowMissingColumns=True)
        .unionByName(lookups_df, allowMissingColumns=True)
        .dropna(subset=["id", "time"])
        .groupBy("is_item", "id", "time")
        .agg(
            count("event_time").alias("events"),
            count_if("click").alias("clicks"),
            F.max("event_time").alias("last_event_time"),
            F.max("vector_seq").alias("vector_seq"),
            F.max("asked").alias("asked"),
        )
    )


def _stack_entity_ids() -> Column:
    return stack(lit(2), lit(False), "user_id", lit(True), "item_id").alias(
        "is_item", "id"
    )
