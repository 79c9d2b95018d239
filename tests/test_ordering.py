"""Tests for row numbering, ranking and running totals, with and without skewed keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from recfunnel.operators.ordering import (
    latest_per_key,
    add_row_numbers,
    rank_in_group,
    add_running_aggregates,
    add_running_sum,
    top_k,
)
from tests.support import get_executed_plan, collect_sorted_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def uneven(spark):
    """Yield skewed data: a third of the rows share one key, a third have a null key, and ``score`` has many ties."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 100 + 1)
    sparse_value = when(col("id") % 400 == 3, F.hash("id"))
    with settings(spark, NO_COALESCE_CONF):
        yield spark.range(3000).withColumns(
            {
                "key": key,
                "score": F.hash("id") % 2,
                "value": col("id") % 7 - 3,
                "mark": sparse_value,
            }
        )


@pytest.mark.parametrize("small_group_rows", [1, 500, 10_000])
def test_running_aggregates_match_window_functions(uneven, small_group_rows):
    order_by = [desc("score"), "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = uneven.withColumns(
        {"total": F.sum("value").over(window), "highest": F.max("mark").over(window)}
    )
    actual_df = add_running_aggregates(
        uneven,
        ["key"],
        order_by,
        {"total": col("value")},
        {"highest": col("mark")},
        small_group_rows,
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_ranking_distributes_skewed_key_across_partitions(uneven):
    ranked_df = rank_in_group(
        uneven, ["key"], ["score", "id"], "place", small_group_rows=500
    )
    partition_ids = (
        ranked_df.withColumn("task", spark_partition_id())
        .toPandas()
        .query("key == 0")
        .task
    )
    assert partition_ids.value_counts().max() < len(partition_ids) / 3


def test_row_numbers_are_consecutive_across_range_partitions(uneven):
    numbered_df = add_row_numbers(uneven, ["score", desc("id")], "number", start=10)
    expected = sorted(collect_sorted_rows(uneven.select("score", -col("id"))))
    assert collect_sorted_rows(numbered_df.select("number", "score", -col("id"))) == [
        (n, *row) for n, row in enumerate(expected, 10)
    ]
    assert numbered_df.rdd.getNumPartitions() == 8


def test_global_running_sum_avoids_single_partition(uneven):
    totals_df = add_running_sum(uneven, ["id"], "value", "total")
    assert collect_sorted_rows(totals_df.select("id", "total")) == [
        (n, sum(k % 7 - 3 for k in range(n % 7 + 1))) for n in range(3000)
    ]
    assert "SinglePartition" not in get_executed_plan(totals_df)


def test_row_numbers_and_running_sum_handle_empty_input(uneven):
    empty_df = uneven.where("id < 0")
    assert (
        add_row_numbers(empty_df, ["id"], "number").count()
        == add_running_sum(empty_df, ["id"], "value", "total").count()
        == 0
    )


def test_window_group_limit_is_applied_before_shuffle(uneven):
    assert "row_number(), 1000, Partial" in get_executed_plan(
        top_k(uneven, ["key"], ["id"], 1000)
    )
    assert "row_number(), 1, Partial" in get_executed_plan(
        latest_per_key(uneven, ["key"], ["id"])
    )
