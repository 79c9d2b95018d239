"""Windowed event counts per entity, for both batch and streaming DataFrames."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, percentile_approx, window

from recfunnel.functions.clock import (
    SECOND,
    elapsed_time,
    to_interval_string,
    period_start,
    add_duration,
    utc_date,
)
from recfunnel.functions.events import COUNTED_TYPES
from recfunnel.operators.feature_views import FeatureView

# Watermark delay: how long a streaming window stays open after event time has passed its end.
ALLOWED_LATENESS = timedelta(minutes=10)

LAG_QUANTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}
LAG_ACCURACY = 5_000


def aggregate_window_counters(
    events: DataFrame, view: FeatureView, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute the view's counters for each entity and non-empty, epoch-aligned tumbling window of ``event_time``.

    Duplicate events are counted, null ids form their own group, and events with a null time are dropped. Partial
    aggregation limits a hot key to one shuffled row per window and task. ``lateness`` only applies to streaming input.
    """
    offset = event_time_offset(view) if events.isStreaming else timedelta(0)
    if events.isStreaming:
        events = events.withColumn("event_time", add_duration("event_time", offset))
        events = events.withWatermark("event_time", to_interval_string(lateness))
    counts = [
        F.count("*"),
        *[count_if(col("event_type") == name) for name in COUNTED_TYPES],
    ]
    return (
        events.groupBy(view.key, window("event_time", to_interval_string(view.window)))
        .agg(*[count.alias(name) for count, name in zip(counts, view.counters)])
        .select(
            view.key,
            add_duration("window.start", -offset).alias(view.time_field),
            *view.counters,
        )
    )


def event_time_offset(view: FeatureView) -> timedelta:
    """Return the offset added to streaming event times: a whole number of windows that shifts year 1 past 1970.

    Spark's initial watermark is the Unix epoch, so earlier windows would otherwise be dropped as late.
    """
    return timedelta(days=2000 * 365) // view.window * view.window


def window_end(view: FeatureView) -> Column:
    """Return the end of the window that contains each event."""
    return add_duration(period_start("event_time", view.window), view.window)


def build_lateness_profile(
    events: DataFrame, view: FeatureView, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute ingestion lag percentiles and late event counts per received date and device type."""
    lag = elapsed_time("event_time", "received_at", SECOND)
    profile = (
        events.filter(isnotnull("event_time"))
        .groupBy(utc_date("received_at").alias("received_date"), "device_type")
        .agg(
            F.count("*").alias("event_count"),
            count_if(
                col("received_at") >= add_duration(window_end(view), lateness)
            ).alias("too_late"),
            count_if(col("event_time") > col("received_at")).alias("clock_ahead"),
            percentile_approx(lag, list(LAG_QUANTILES.values()), LAG_ACCURACY).alias(
                "lags"
            ),
        )
    )
    return profile.withColumns(
        {name: col("lags")[i] for i, name in enumerate(LAG_QUANTILES)}
    ).drop("lags")
