"""Validate and deduplicate the catalog updates submitted for indexing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    max_by,
    when,
)

from recfunnel.operators.ordering import add_row_numbers, rank_in_group


def is_valid_update() -> Column:
    """Check that an update has both required fields. Empty text is valid, and a bad row doesn't fail its batch."""
    return isnotnull("item_id") & isnotnull("text_content")


def reject_reason() -> Column:
    """Return the reason code for an update's first missing field, or null if the update is valid."""
    return when(isnull("item_id"), "missing_item_id").when(
        isnull("text_content"), "missing_text"
    )


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates with their ``reject_reason``."""
    return updates.filter(~is_valid_update()).withColumn(
        "reject_reason", reject_reason()
    )


def build_batch_report(updates: DataFrame) -> DataFrame:
    """Count the submitted, rejected (by reason) and accepted rows in each batch."""
    return updates.groupBy("batch_id").agg(
        count("*").alias("submitted"),
        *[
            count_if(reject_reason() == reason).alias(reason)
            for reason in ("missing_item_id", "missing_text")
        ],
        count_if(is_valid_update()).alias("accepted"),
        count_distinct(when(is_valid_update(), col("item_id"))).alias("accepted_items"),
        bool_and(is_valid_update()).alias("all_valid"),
    )


def get_current_items(updates: DataFrame) -> DataFrame:
    """Return each item's ``first_seq``, and the ``update_seq`` and ``text_content`` of its latest valid update."""
    return _deduplicate_updates(updates, "item_id").drop("copies")


def deduplicate_within_batches(updates: DataFrame) -> DataFrame:
    """Return one row per batch and item, with its latest text, first position and occurrence count (``copies``)."""
    ranked = rank_in_group(
        _deduplicate_updates(updates, "batch_id", "item_id"),
        ["batch_id"],
        ["first_seq"],
        "place",
    )
    position = (col("place") - 1).cast("int").alias("batch_position")
    return ranked.select(
        "batch_id", "item_id", position, "update_seq", "text_content", "copies"
    )


def build_id_dictionary(updates: DataFrame) -> DataFrame:
    """Assign each item a dense ``item_idx`` in first-seen order. Later updates never change existing indices."""
    first_seen = get_current_items(updates).select("item_id", "first_seq")
    return add_row_numbers(first_seen, ["first_seq"], "item_idx").select(
        "item_id", "item_idx", "first_seq"
    )


def _deduplicate_updates(updates: DataFrame, *keys: str) -> DataFrame:
    return (
        updates.filter(is_valid_update())
        .groupBy(*keys)
        .agg(
            F.min("update_seq").alias("first_seq"),
            F.max("update_seq").alias("update_seq"),
            max_by("text_content", "update_seq").alias("text_content"),
            count("*").alias("copies"),
        )
    )
