"""Streaming aggregation of events into feature tables.

A window is emitted once, when the watermark (maximum event time minus the allowed lateness) passes its end. Until
then it stays in the query's checkpointed state and counts events however late they arrive; afterwards they are dropped.
Event times in a query's progress reports are shifted forward by ``event_time_offset``.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from recfunnel.functions.clock import to_microseconds
from recfunnel.operators.counters import (
    event_time_offset,
    aggregate_window_counters,
    window_end,
)
from recfunnel.operators.feature_views import FeatureView, get_latest_windows
from recfunnel.operators.messages import decode_events
from recfunnel.plans.features import online_table
from recfunnel.sources.endpoints import MessageSource, TableEndpoint
from recfunnel.streaming.runs import Run, deliver, wait_for

log = logging.getLogger(__name__)


def start_feature_job(
    spark: SparkSession,
    source: MessageSource,
    sinks: Mapping[FeatureView, TableEndpoint],
    run: Run,
) -> list[StreamingQuery]:
    """Decode raw messages and append each view's closed windows to its sink. Each query recovers independently."""
    events = decode_events(source.stream(spark))
    return [
        start_counter_stream(events, view, sink, run) for view, sink in sinks.items()
    ]


def start_counter_stream(
    events: DataFrame,
    view: FeatureView,
    sink: TableEndpoint,
    run: Run,
    **literal_columns: int | str,
) -> StreamingQuery:
    """Append the view's closed windows to ``sink`` exactly once, adding ``literal_columns`` to every row."""
    windows = aggregate_window_counters(events, view).withColumn(
        view.key, col(view.key).cast(view.fields[view.key])
    )
    windows = windows.withColumns(
        {name: lit(value) for name, value in literal_columns.items()}
    )
    return run.start(
        sink.append_stream(windows, [view.key], view.time_field), view.name
    )


def start_online_updates(
    events: DataFrame, view: FeatureView, store_path: str, run: Run
) -> StreamingQuery:
    """Upsert closed windows directly into the view's online table. Replaying a window is idempotent."""

    # Drop null ids only at this point: filtering them earlier would stop their events from advancing the watermark.
    def upsert_batch(windows: DataFrame, _: int) -> None:
        online_table(windows.sparkSession, store_path, view).upsert(
            get_latest_windows(view, windows)
        )

    return run.each_batch(
        aggregate_window_counters(events, view), upsert_batch, f"{view.name}_online"
    )


def replay_counter_stream(
    df: DataFrame,
    split_times: Sequence[datetime],
    view: FeatureView,
    sink: TableEndpoint,
    work_dir: str,
) -> list[int]:
    """Replay archived events or raw messages through the counter stream in batches split at ``split_times``.

    The query stops after each batch and resumes from its checkpoint for the next. The ``delivery`` column records
    the batch that closed each window. Returns the number of late events dropped in each batch.
    """
    run = Run(f"{work_dir}/checkpoints")
    offset_us = to_microseconds(event_time_offset(view))
    dropped_counts = []
    watermark = np.datetime64(-offset_us, "us")
    for batch_no, stream in deliver(df, split_times, f"{work_dir}/inbox"):
        events = decode_events(stream) if "payload" in stream.columns else stream
        # Spark's built-in late-row metric is measured after partial aggregation, so it does not count events.
        is_late = unix_micros(window_end(view)) <= int(watermark.astype(np.int64))
        events = events.observe("late", count_if(is_late).alias("events"))
        query = start_counter_stream(events, view, sink, run, delivery=batch_no)
        wait_for(query)
        dropped_counts.append(0)
        for progress in query.recentProgress:
            dropped_counts[-1] += sum(
                metrics.events for metrics in progress.observedMetrics.values()
            )
            if "watermark" in progress.eventTime:
                watermark = max(
                    watermark,
                    np.datetime64(progress.eventTime["watermark"].strip("+Z"), "us")
                    - offset_us,
                )
        log.info(
            "Delivery %d: dropped %d late events; windows are closed until %s",
            batch_no,
            dropped_counts[-1],
            watermark,
        )
    return dropped_counts
