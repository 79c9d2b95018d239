"""Tests for feature store jobs: windowed aggregation, predicate pushdown and column pruning."""

from datetime import date

import pytest

from recfunnel.operators.counters import aggregate_window_counters
from recfunnel.operators.feature_views import USER_STATS, get_latest_windows_between
from recfunnel.queries.features import feature_history_merge, materialize_catch_up
from recfunnel.sources.tables import read_table
from tests.support import get_executed_plan, collect_sorted_rows, settings, utc

EVENTS_SCHEMA = (
    "user_id bigint, item_id bigint, event_type string, event_time timestamp"
)


def test_windows_are_half_open_and_event_types_match_exactly(spark):
    event_types = ["view", "view", "like", "purchase", "scroll", "VIEW", None]
    rows = [
        (1, 1, event_type, utc("00:04:59.999999")) for event_type in event_types
    ] + [(None, 1, "view", utc("00:05")), (1, 1, "view", None)]
    assert collect_sorted_rows(
        aggregate_window_counters(
            spark.createDataFrame(rows, EVENTS_SCHEMA), USER_STATS
        )
    ) == [
        (None, utc("00:05"), 1, 1, 0, 0),
        (1, utc("00:00"), 7, 2, 1, 1),
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, rough_folder):
    features, events = (
        read_table(spark, rough_folder, name)
        for name in ("user_features", "user_events")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(event_timestamp" in get_executed_plan(
            get_latest_windows_between(USER_STATS, features, utc("00:00"), utc("12:00"))
        )
        assert (
            "struct<user_id:bigint,event_type:string,event_time:timestamp>"
            in get_executed_plan(aggregate_window_counters(events, USER_STATS))
        )
