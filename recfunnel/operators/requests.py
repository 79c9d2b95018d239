"""Validation of recommendation requests."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from recfunnel.functions.vectors import is_valid_vector
from recfunnel.operators.ordering import add_running_sum


class ParameterLimits(NamedTuple):
    """The default, minimum and maximum values of a request parameter."""

    default: int
    least: int
    greatest: int


TOP_K_LIMITS = ParameterLimits(default=10, least=1, greatest=100)
CANDIDATE_LIMITS = ParameterLimits(default=100, least=10, greatest=1000)


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Fill in defaults and add ``is_valid`` and the first matching ``reject_reason``. Values are not clamped."""
    filled_df = requests_df.fillna(
        {"top_k": TOP_K_LIMITS.default, "candidates_to_fetch": CANDIDATE_LIMITS.default}
    )
    reject_reason = (
        when(isnull("user_id"), "missing_user_id")
        .when(
            ~col("top_k").between(TOP_K_LIMITS.least, TOP_K_LIMITS.greatest),
            "top_k_out_of_range",
        )
        .when(
            ~col("candidates_to_fetch").between(
                CANDIDATE_LIMITS.least, CANDIDATE_LIMITS.greatest
            ),
            "candidates_out_of_range",
        )
    )
    return filled_df.withColumns(
        {"is_valid": reject_reason.isNull(), "reject_reason": reject_reason}
    )


def get_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests that pass validation, with defaults filled in."""
    return (
        validate_requests(requests_df)
        .filter("is_valid")
        .drop("is_valid", "reject_reason")
    )


def get_rejected_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with their ``reject_reason``."""
    return validate_requests(requests_df).filter(~col("is_valid")).drop("is_valid")


def get_index_status(requests_df: DataFrame, item_vectors_df: DataFrame) -> DataFrame:
    """Return the index size at request time, maximum result count and status for each valid request."""
    first_seen_df = (
        item_vectors_df.filter(is_valid_vector("embedding"))
        .groupBy("item_id")
        .agg(F.min("received_at").alias("time"))
    )
    new_item_counts_df = first_seen_df.groupBy("time").agg(count("*").alias("added"))
    valid_requests_df = get_valid_requests(requests_df).select(
        col("requested_at").alias("time"),
        lit(0).alias("added"),
        "request_id",
        "top_k",
        "candidates_to_fetch",
    )
    timeline_df = new_item_counts_df.unionByName(
        valid_requests_df, allowMissingColumns=True
    )
    index_size_df = add_running_sum(
        timeline_df, ["time", asc_nulls_first("request_id")], "added", "index_size"
    )
    item_count = F.least("top_k", "candidates_to_fetch", "index_size").cast("int")
    status = (
        when(col("index_size") == 0, "empty_index")
        .when(item_count < col("top_k"), "short")
        .otherwise("ok")
    )
    return index_size_df.filter(isnotnull("request_id")).select(
        "request_id",
        "index_size",
        item_count.alias("item_count"),
        status.alias("status"),
    )
