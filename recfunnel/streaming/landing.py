"""Ingestion of raw messages into a typed event table, from which features can be backfilled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from recfunnel.functions.clock import utc_date
from recfunnel.operators.messages import decode_events
from recfunnel.schemas import MESSAGES_SCHEMA
from recfunnel.streaming.runs import Run

LANDED_EVENTS_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, received_at timestamp, event_id string, user_id int, item_id int, "
    "event_type string, event_time timestamp, session_id string, device_type string, event_date date"
)


def start_landing_streams(
    messages: DataFrame, landing_path: str, run: Run
) -> list[StreamingQuery]:
    """Append each message once: decoded to its UTC event date partition, or raw to quarantine if it has no event time."""
    decoded = decode_events(messages)
    has_event_time = isnotnull("event_time")
    events = (
        decoded.filter(has_event_time)
        .drop("payload")
        .withColumn("event_date", utc_date("event_time"))
    )
    writers = {
        "events": events.writeStream.partitionBy("event_date"),
        "quarantine": decoded.filter(~has_event_time)
        .select(messages.columns)
        .writeStream,
    }
    return [
        run.start(
            writer.format("parquet").option("path", f"{landing_path}/{name}"), name
        )
        for name, writer in writers.items()
    ]


def read_landed_events(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the decoded events from the landing table."""
    return spark.read.schema(LANDED_EVENTS_SCHEMA).parquet(f"{landing_path}/events")


def read_quarantined_messages(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the raw messages that were quarantined for having no valid event time."""
    return spark.read.schema(MESSAGES_SCHEMA).parquet(f"{landing_path}/quarantine")
