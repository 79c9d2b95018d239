"""Fixed timestamps used by the predefined queries. The underlying jobs accept any timestamp."""

from datetime import UTC, datetime

# As-of time for feature serving and event history aggregation.
SERVING_TIME = datetime(2025, 6, 14, tzinfo=UTC)

# Models are trained on data before this time and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 6, 12, tzinfo=UTC)

# Incremental index jobs ingest data received before this time in the first run, and the rest in a second run.
SECOND_WEEK = datetime(2025, 6, 8, tzinfo=UTC)

FIRST_DAILY_RUN = datetime(2025, 6, 2, tzinfo=UTC)
LAST_DAILY_RUN = datetime(2025, 6, 15, tzinfo=UTC)

# Streams are restarted mid-window during the evening peak.
ARCHIVE_RESTART_TIMES = (datetime(2025, 6, 8, 20, 2, tzinfo=UTC),)
TOPIC_RESTART_TIMES = (
    datetime(2025, 6, 15, 20, 2, tzinfo=UTC),
    datetime(2025, 6, 15, 20, 17, tzinfo=UTC),
    datetime(2025, 6, 16, 20, 2, tzinfo=UTC),
)

# Catalog updates and requests are interleaved at these boundaries: during the bulk load, after it, and a week later.
LIVE_BATCH_BOUNDARIES = (
    datetime(2025, 6, 1, 2, tzinfo=UTC),
    datetime(2025, 6, 2, tzinfo=UTC),
    SECOND_WEEK,
)
