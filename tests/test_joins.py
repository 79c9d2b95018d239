"""Tests for lookup joins and as-of joins."""

import pytest
from pyspark.sql.functions import col, when

from recfunnel.functions.clock import DAY
from recfunnel.operators.joins import as_of_join, lookup_join
from tests.support import get_executed_plan, collect_sorted_rows, settings, utc

# Disable broadcast joins and lower the AQE skew thresholds so small test data is planned like a large, skewed table.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}


def test_lookup_join_uses_skew_join_against_aggregated_table(spark):
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, 7).otherwise(col("id"))
    )
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, counts_df, "key")
        )
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(counts_df, "key", "left")
        )


def test_lookup_join_preserves_left_rows_and_matches_int_to_bigint_keys(spark):
    left_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "nothing")], "key bigint, name string"
    )
    assert collect_sorted_rows(lookup_join(left_df, lookup_df, "key")) == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("key", "time", "value"),
    [
        (1, "00:04:59.999999", None),
        (1, "00:05", 3),
        (1, "00:14:59.999999", 3),
        (1, "00:15", 7),
        (1, "2025-06-02 00:00", 7),
        (1, "2025-06-02 00:15", 7),
        (1, "2025-06-02 00:15:00.000001", None),
        (1, "1969-12-31 23:59:59", 5),
        (1, "1970-01-01 12:00", 5),
        (1, None, None),
        (2, "00:10", None),
        (None, "00:10", None),
    ],
)
def test_as_of_join_boundary_conditions(spark, key, time, value):
    history_rows = [
        (1, utc("00:05"), 3),
        (1, utc("00:15"), 7),
        (1, utc("1969-12-31 12:00"), 5),
        (None, utc("00:05"), 9),
    ]
    history_df = spark.createDataFrame(
        history_rows, "key int, written timestamp, value int"
    )
    left_df = spark.createDataFrame(
        [(key, time and utc(time))] * 2, "key int, asked timestamp"
    )
    assert (
        collect_sorted_rows(
            as_of_join(left_df, history_df, "key", "asked", "written", DAY).select(
                "value"
            )
        )
        == [(value,)] * 2
    )
