"""Feature view definitions for user and item counters, with point-in-time lookups."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from recfunnel.functions.clock import (
    DAY,
    timestamp_literal,
    period_index,
    add_duration,
    utc_date,
)
from recfunnel.functions.events import click_through_rate
from recfunnel.operators.joins import as_of_join, lookup_join
from recfunnel.operators.ordering import latest_per_key, add_running_aggregates

# Counters for a five-minute window: the total event count, then one count per tracked event type.
COUNTER_COLUMNS = (
    "total_events_5m",
    "total_views_5m",
    "total_purchases_5m",
    "total_likes_5m",
)


@dataclass(frozen=True)
class FeatureView:
    """Counters per entity and window, timestamped with the window start and with a TTL of ``lifetime``.

    Retried writes can leave duplicate windows in a source. Deduplication always keeps the entire row with the
    highest counters, so counters from different rows are never mixed.
    """

    name: str
    entity: str
    source: str
    prefix: str = ""
    time_field: str = "event_timestamp"
    window: timedelta = timedelta(minutes=5)
    lifetime: timedelta = DAY
    online: bool = True

    @property
    def key(self) -> str:
        """The name of the entity ID column."""
        return f"{self.entity}_id"

    @property
    def counters(self) -> list[str]:
        """The counter column names, in tie-breaking order."""
        return [self.prefix + name for name in COUNTER_COLUMNS]

    @property
    def fields(self) -> dict[str, str]:
        """A mapping of declared column names to their types."""
        return {self.key: "bigint", self.time_field: "timestamp"} | dict.fromkeys(
            self.counters, "bigint"
        )

    @property
    def schema(self) -> str:
        """The declared columns as a DDL schema string."""
        return ", ".join(
            f"{name} {column_type}" for name, column_type in self.fields.items()
        )

    def select(self, source_df: DataFrame) -> DataFrame:
        """Select and cast the declared columns, dropping null IDs. Raise ``ValueError`` if a column is missing."""
        source_columns = {name.lower() for name in source_df.columns}
        if missing := [name for name in self.fields if name not in source_columns]:
            raise ValueError(
                f"The source of feature view {self.name} lacks {', '.join(missing)}"
            )
        cast_columns = [
            col(name).cast(column_type).alias(name)
            for name, column_type in self.fields.items()
        ]
        return source_df.filter(isnotnull(self.key)).select(*cast_columns)

    def without_prefix(self, df: DataFrame) -> DataFrame:
        """Rename the key and counter columns to their generic names so that multiple views can share one table."""
        return df.withColumnsRenamed(
            {self.key: "entity_id"} | dict(zip(self.counters, COUNTER_COLUMNS))
        )


USER_STATS = FeatureView("user_stats", "user", "user_features")
ITEM_STATS = FeatureView("item_stats", "item", "item_features", prefix="item_")
VIEWS = (USER_STATS, ITEM_STATS)


def deduplicate_windows(view: FeatureView, source_df: DataFrame) -> DataFrame:
    """Return one row per entity and window, keeping the row with the highest counters."""
    return latest_per_key(
        view.select(source_df), [view.key, view.time_field], view.counters
    )


def audit_windows(view: FeatureView, source_df: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_windows``, adding each window's ``stored_rows`` count and ``conflicting`` flag."""
    counters = struct(*view.counters)
    return (
        view.select(source_df)
        .groupBy(view.key, view.time_field)
        .agg(
            F.max(counters).alias("greatest"),
            count("*").alias("stored_rows"),
            (F.min(counters) != F.max(counters)).alias("conflicting"),
        )
        .select(view.key, view.time_field, "greatest.*", "stored_rows", "conflicting")
    )


def get_latest_windows(view: FeatureView, source_df: DataFrame) -> DataFrame:
    """Return the latest window for each entity."""
    return latest_per_key(
        view.select(source_df), [view.key], [view.time_field, *view.counters]
    )


def get_latest_windows_between(
    view: FeatureView, source_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each entity's latest window that starts between ``start`` and ``end``, inclusive."""
    return get_latest_windows(
        view,
        view.select(source_df).filter(
            col(view.time_field).between(
                timestamp_literal(start), timestamp_literal(end)
            )
        ),
    )


def with_online_features(
    df: DataFrame, view: FeatureView, source_df: DataFrame, now: datetime
) -> DataFrame:
    """Join each row to the window that would be served at ``now``. Missing or expired features are null."""
    return lookup_join(
        df,
        get_latest_windows_between(view, source_df, now - view.lifetime, now),
        view.key,
    )


def with_features_as_of(
    df: DataFrame, view: FeatureView, source_df: DataFrame, time_col: str
) -> DataFrame:
    """Join each row to the latest unexpired window that started at or before its ``time_col``.

    That window may still have been open, so its counters can include events after ``time_col``.
    """
    return as_of_join(
        df,
        deduplicate_windows(view, source_df),
        view.key,
        time_col,
        view.time_field,
        view.lifetime,
    )


def with_closed_features_as_of(
    df: DataFrame, view: FeatureView, source_df: DataFrame, time_col: str
) -> DataFrame:
    """Join each row to the latest window that ended by its ``time_col``, preventing leakage into training data.

    The window end is returned as ``<entity>_available_at``, and the TTL is measured from that timestamp.
    """
    available_at_col = f"{view.entity}_available_at"
    windows_df = deduplicate_windows(view, source_df).select(
        view.key, _window_end(view).alias(available_at_col), *view.counters
    )
    return as_of_join(
        df, windows_df, view.key, time_col, available_at_col, view.lifetime
    )


def with_daily_features(
    df: DataFrame, view: FeatureView, source_df: DataFrame, time_col: str
) -> DataFrame:
    """Join the unexpired features that an online table refreshed at midnight held at each row's ``time_col``."""
    daily_windows_df = _get_daily_latest_windows(
        view, source_df, look_back=view.lifetime
    )
    is_within_ttl = col(view.time_field) >= add_duration(time_col, -view.lifetime)
    dated_df = df.withColumn("run_date", utc_date(time_col))
    return lookup_join(
        dated_df, daily_windows_df, [view.key, "run_date"], where=is_within_ttl
    ).drop("run_date")


def build_daily_snapshots(
    view: FeatureView,
    source_df: DataFrame,
    start_date: date,
    end_date: date,
    previous_df: DataFrame,
) -> DataFrame:
    """Build the online table snapshot after each midnight run from ``start_date`` to ``end_date``, in one pass.

    ``previous_df`` is the snapshot before the first run. ``refreshed`` is true if a run found a window for the entity.
    """
    start, end = (
        datetime.combine(day, datetime.min.time())
        for day in (start_date - DAY, end_date)
    )
    recent_df = view.select(source_df).filter(
        col(view.time_field).between(timestamp_literal(start), timestamp_literal(end))
    )
    updates_df = _get_daily_latest_windows(view, recent_df, look_back=DAY).filter(
        col("run_date").between(start_date, end_date)
    )
    updates_df = updates_df.unionByName(
        view.select(previous_df).withColumn("run_date", lit(start_date - DAY))
    )
    # Each entity has at most one update per run. Forward-fill it until the next update.
    next_update_date = lead("run_date").over(
        Window.partitionBy(view.key).orderBy("run_date")
    )
    return (
        updates_df.withColumns(
            {
                "_picked": col("run_date"),
                "_until": coalesce(date_sub(next_update_date, 1), lit(end_date)),
            }
        )
        .withColumn("_age", explode(sequence(lit(0), datediff("_until", "_picked"))))
        .select(
            date_add("_picked", "_age").alias("run_date"),
            *view.fields,
            (col("_age") == 0).alias("refreshed"),
        )
        .filter(col("run_date") >= start_date)
    )


def compute_serving_skew(
    df: DataFrame, view: FeatureView, source_df: DataFrame, time_col: str
) -> DataFrame:
    """Measure training-serving skew per UTC date by comparing the offline and online features for ``df``."""
    event_count_col = view.counters[0]
    offline_df = with_features_as_of(
        df.filter(isnotnull(view.key)).select(view.key, time_col),
        view,
        source_df,
        time_col,
    ).select(
        view.key,
        time_col,
        col(view.time_field).alias("offline_time"),
        col(event_count_col).alias("offline_events"),
    )
    comparison_df = with_daily_features(offline_df, view, source_df, time_col)
    return comparison_df.groupBy(utc_date(time_col).alias("request_date")).agg(
        count("*").alias("requests"),
        count("offline_time").alias("offline_hits"),
        count(view.time_field).alias("online_hits"),
        count_if(col("offline_time") == col(view.time_field)).alias("same_window"),
        avg(F.abs(zeroifnull("offline_events") - zeroifnull(event_count_col))).alias(
            "mean_event_gap"
        ),
    )


def compute_click_rate_history(view: FeatureView, source_df: DataFrame) -> DataFrame:
    """Compute each entity's cumulative click-through rate per window. Later windows never change earlier values."""
    events, views, purchases, likes = map(col, view.counters)
    sums = {"event_count": events, "click_count": views + purchases + likes}
    return add_running_aggregates(
        deduplicate_windows(view, source_df), [view.key], [view.time_field], sums
    ).select(
        view.key,
        _window_end(view).alias("available_at"),
        *sums,
        click_through_rate("click_count", "event_count").alias(f"{view.entity}_ctr"),
    )


def _get_daily_latest_windows(
    view: FeatureView, source_df: DataFrame, look_back: timedelta
) -> DataFrame:
    """Return the latest window per entity and ``run_date`` in the ``look_back`` period up to that date's midnight."""
    first_run_day = (
        period_index(add_duration(view.time_field, -timedelta.resolution), DAY) + 1
    )
    last_run_day = period_index(add_duration(view.time_field, look_back), DAY)
    run_windows_df = (
        view.select(source_df)
        .filter(first_run_day <= last_run_day)
        .withColumn("run_date", explode(sequence(first_run_day, last_run_day)))
        .withColumn("run_date", date_from_unix_date(col("run_date").cast("int")))
    )
    return latest_per_key(
        run_windows_df, [view.key, "run_date"], [view.time_field, *view.counters]
    )


def _window_end(view: FeatureView) -> Column:
    return add_duration(view.time_field, view.window)
