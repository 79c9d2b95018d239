"""Streaming jobs that run until all available input in a data directory has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recfunnel.operators.feature_views import ITEM_STATS, USER_STATS, VIEWS, FeatureView
from recfunnel.plans.features import online_table
from recfunnel.queries.calendar import ARCHIVE_RESTART_TIMES, TOPIC_RESTART_TIMES
from recfunnel.queries.inputs import union_by_entity, get_feature_sources
from recfunnel.sources.endpoints import Folder, TopicDump
from recfunnel.sources.tables import read_table, stream_table, table_path
from recfunnel.streaming.features import (
    replay_counter_stream,
    start_counter_stream,
    start_feature_job,
    start_online_updates,
)
from recfunnel.streaming.landing import (
    read_landed_events,
    read_quarantined_messages,
    start_landing_streams,
)
from recfunnel.streaming.requests import enriched_table, start_enrichment
from recfunnel.streaming.runs import Run, wait_for
from recfunnel.workspace import new_scratch_path


def event_feature_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw topic into user and item tables of closed five-minute windows and return their union."""
    sinks = {view: Folder(new_scratch_path(spark, view.source)) for view in VIEWS}
    wait_for(
        *start_feature_job(
            spark,
            TopicDump(table_path(data_dir, "event_topic")),
            sinks,
            Run.fresh(spark),
        )
    )
    return _cast_ids_to_int(
        union_by_entity(lambda view: sinks[view].read(spark)), "entity_id"
    )


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived events and return the closed user windows."""
    return _run_window_stream(spark, data_dir, USER_STATS)


def stream_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived events and return the closed item windows."""
    return _run_window_stream(spark, data_dir, ITEM_STATS)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in four batches and return the item windows, dropping events whose window already closed."""
    messages = read_table(spark, data_dir, "event_topic")
    sink = Folder(new_scratch_path(spark, "item_features"))
    replay_counter_stream(
        messages,
        TOPIC_RESTART_TIMES,
        ITEM_STATS,
        sink,
        new_scratch_path(spark, "replay"),
    )
    return _cast_ids_to_int(sink.read(spark), "item_id").withColumnRenamed(
        "delivery", "closed_in"
    )


def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived events with a mid-window restart from the checkpoint and return the user windows."""
    events = read_table(spark, data_dir, "user_events")
    sink = Folder(new_scratch_path(spark, "user_features"))
    replay_counter_stream(
        events,
        ARCHIVE_RESTART_TIMES,
        USER_STATS,
        sink,
        new_scratch_path(spark, "replay"),
    )
    return sink.read(spark).withColumnRenamed("delivery", "written_in")


def stream_online_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online item table, updated by the event stream instead of the daily batch job."""
    return _build_online_snapshot(spark, data_dir, ITEM_STATS)


def stream_user_online_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online user table, updated by the event stream instead of the daily batch job."""
    return _build_online_snapshot(spark, data_dir, USER_STATS)


def stream_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return each message with its ``destination``: landed in the event table or quarantined."""
    landing_path = new_scratch_path(spark, "landing")
    wait_for(
        *start_landing_streams(
            stream_table(spark, data_dir, "event_topic"), landing_path, Run.fresh(spark)
        )
    )
    landed = read_landed_events(spark, landing_path).withColumn(
        "destination", lit("landed")
    )
    quarantined = read_quarantined_messages(spark, landing_path).withColumn(
        "destination", lit("quarantined")
    )
    return landed.unionByName(quarantined, allowMissingColumns=True).select(
        "topic_partition",
        "topic_offset",
        "destination",
        "event_date",
        "user_id",
        "item_id",
        "event_type",
        "payload",
    )


def stream_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stream of valid requests with the user counters available at serving time."""
    requests = stream_table(spark, data_dir, "recommend_requests")
    output_path = new_scratch_path(spark, "enriched-requests")
    wait_for(
        start_enrichment(
            requests,
            get_feature_sources(data_dir)[USER_STATS],
            output_path,
            Run.fresh(spark),
        )
    )
    return enriched_table(spark, output_path).read()


def _run_window_stream(
    spark: SparkSession, data_dir: str, view: FeatureView
) -> DataFrame:
    sink = Folder(new_scratch_path(spark, view.source))
    wait_for(
        start_counter_stream(
            stream_table(spark, data_dir, "user_events"), view, sink, Run.fresh(spark)
        )
    )
    return sink.read(spark)


def _build_online_snapshot(
    spark: SparkSession, data_dir: str, view: FeatureView
) -> DataFrame:
    events = stream_table(spark, data_dir, "user_events")
    store_path = new_scratch_path(spark, "online")
    wait_for(start_online_updates(events, view, store_path, Run.fresh(spark)))
    return online_table(spark, store_path, view).read()


def _cast_ids_to_int(windows: DataFrame, id_column: str) -> DataFrame:
    """Cast ids from the 64-bit type of the feature tables back to the 32-bit type of the source messages."""
    return windows.withColumn(id_column, col(id_column).cast("int"))
