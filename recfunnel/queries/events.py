"""Queries for decoding, publishing and aggregating events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline

from recfunnel.functions.events import event_type_flags
from recfunnel.operators.counters import (
    build_lateness_profile,
    aggregate_window_counters,
)
from recfunnel.operators.feature_views import ITEM_STATS, USER_STATS
from recfunnel.operators.messages import decode_events, decode_quality, encode_events
from recfunnel.sources.endpoints import MessageFolder
from recfunnel.sources.tables import read_table
from recfunnel.workspace import new_scratch_path

PUBLISHED_EVENT_SCHEMA = (
    "event_id string, user_id bigint, item_id bigint, event_type string, timestamp string, "
    "session_id string, device_type string"
)


def event_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw message into seven typed fields and add a flag for each counted event type."""
    decoded_df = decode_events(read_table(spark, data_dir, "event_topic"))
    return decoded_df.drop("received_at", "payload").withColumns(event_type_flags())


def event_decode_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fully or partially unparseable messages per hour to help detect broken producers."""
    return decode_quality(decode_events(read_table(spark, data_dir, "event_topic")))


def event_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event archive as JSON messages for replay and return the published fields."""
    sink = MessageFolder(new_scratch_path(spark, "messages"))
    sink.publish(encode_events(read_table(spark, data_dir, "user_events")))
    published_df = sink.read(spark).select(
        inline(array(from_json("payload", PUBLISHED_EVENT_SCHEMA)))
    )
    return published_df.withColumnRenamed("timestamp", "timestamp_text")


def user_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived events, views, purchases and likes per user and five-minute window."""
    return aggregate_window_counters(
        read_table(spark, data_dir, "user_events"), USER_STATS
    )


def item_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived events, views, purchases and likes per item and five-minute window."""
    return aggregate_window_counters(
        read_table(spark, data_dir, "user_events"), ITEM_STATS
    )


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delay and the number of late events the stream would drop, per day and device."""
    return build_lateness_profile(
        read_table(spark, data_dir, "user_events"), USER_STATS
    )
