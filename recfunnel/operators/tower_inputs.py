"""Input features for the two-tower model. Each function returns one ``tower_input`` vector per user or item."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    log1p,
    size,
    when,
)

from recfunnel.functions.text import one_hot_encode, count_buckets, hash_tokens
from recfunnel.functions.vectors import all_finite, unit_vector, zeros
from recfunnel.operators.catalog import get_current_items
from recfunnel.operators.feature_views import USER_STATS, with_online_features
from recfunnel.operators.towers import ITEM_TOWER, USER_TOWER
from recfunnel.workspace import get_task_count

VALID_AGE_RANGE = (1, 120)


def build_profile_inputs(profiles: DataFrame) -> DataFrame:
    """Return each profile's ``features``, or zeros if they are missing, the wrong size or not finite."""
    is_valid = all_finite("features") & (size("features") == USER_TOWER.inputs)
    tower_input = when(is_valid, col("features").cast("array<double>")).otherwise(
        zeros(USER_TOWER.inputs)
    )
    return profiles.select("user_id", tower_input.alias("tower_input"))


def build_online_user_inputs(
    profiles: DataFrame,
    user_features: DataFrame,
    now: datetime,
    passthrough_columns: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Build user inputs from log-scaled counters as of ``now``, scaled age, an unknown-age flag and hashed ``geo``.

    ``feature_time`` is the start of the counters' window. The counters are zero if the user has no such window.
    """
    log_counts = [log1p(greatest(name, lit(0))) for name in USER_STATS.counters]
    age = when(col("age").between(*VALID_AGE_RANGE), col("age") / 100)
    numeric_features = [
        *log_counts,
        coalesce(age, lit(0.0)),
        age.isNull().cast("double"),
    ]
    tower_input = concat(
        array(*numeric_features),
        one_hot_encode("geo", USER_TOWER.inputs - len(numeric_features)),
    )
    return with_online_features(profiles, USER_STATS, user_features, now).select(
        *passthrough_columns,
        col(USER_STATS.time_field).alias("feature_time"),
        tower_input.alias("tower_input")
    )


def build_text_inputs(catalog_updates: DataFrame) -> DataFrame:
    """Return the current items with their text replaced by ``token_count`` and L2-normalized hashed token counts."""
    # Text is expensive to process relative to its size, so repartition across all tasks instead of by byte size.
    items = get_current_items(catalog_updates).repartition(
        get_task_count(catalog_updates.sparkSession), F.hash("item_id")
    )
    # Exploding a single-element array makes Spark evaluate it once, instead of once per use in the next expression.
    token_buckets = explode(array(hash_tokens("text_content", ITEM_TOWER.inputs)))
    bucket_counts = explode(array(count_buckets("_slots", ITEM_TOWER.inputs)))
    items_with_counts = items.withColumn("_slots", token_buckets).withColumn(
        "_counts", bucket_counts
    )
    features = {"token_count": size("_slots"), "tower_input": unit_vector("_counts")}
    return items_with_counts.withColumns(features).drop(
        "text_content", "_slots", "_counts"
    )
