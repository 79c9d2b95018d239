"""Tests for column expressions against known values."""

import pytest
from pyspark.sql.functions import lit

from recfunnel.functions.clock import timestamp_literal, time_decay, utc_date
from recfunnel.functions.hashing import id_bucket
from recfunnel.functions.vectors import (
    dot,
    is_valid_vector,
    norm,
    unit_vector,
    vector_status,
)
from recfunnel.operators.tower_inputs import build_text_inputs
from tests.support import utc


def evaluate_columns(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_hash_buckets_are_stable(spark):
    item_buckets = [
        id_bucket("item", lit(item_id), 50_000) for item_id in (1, "item_1")
    ]
    assert evaluate_columns(
        spark, id_bucket("user", lit(42), 10_000), *item_buckets
    ) == (4810, 23112, 23112)


def test_vector_arithmetic(spark):
    vector = lit([3.0, 4.0])
    zero = lit([0.0, 0.0])
    assert evaluate_columns(
        spark, norm(vector), unit_vector(vector), unit_vector(zero)
    ) == (5, [0.6, 0.8], [0, 0])
    assert evaluate_columns(
        spark,
        dot(vector, lit([1.0, -2.0])),
        dot(vector, lit(None).cast("array<float>")),
    ) == (-5, None)


@pytest.mark.parametrize(
    ("values", "status"),
    [
        (None, "missing"),
        ([], "wrong_size"),
        ([float("nan")], "wrong_size"),
        ([1.0, None], "not_finite"),
        ([None, None], "not_finite"),
        ([1.0, float("nan")], "not_finite"),
        ([float("-inf"), 1.0], "not_finite"),
        ([0.0, -0.0], "zero"),
        ([0.0, -1e-44], "ok"),
        ([3e38, 3e38], "ok"),
    ],
)
def test_vector_status(spark, values, status):
    vectors = spark.createDataFrame([(values,)], "vector array<float>")
    assert vectors.select(
        vector_status("vector", 2), is_valid_vector("vector", 2)
    ).first() == (status, status == "ok")


def test_time_decay_has_one_day_half_life(spark):
    now = timestamp_literal(utc("2025-06-03 00:00"))
    event_times = [timestamp_literal(utc("00:00")), lit(None).cast("timestamp")]
    assert evaluate_columns(
        spark, *[time_decay(time, now) for time in event_times]
    ) == (0.25, 0)


@pytest.mark.parametrize(
    "time", ["2025-06-01 23:59:59.999999", "2025-06-02 00:00", "1969-12-31 23:59:59.5"]
)
def test_dates_are_utc(spark, time):
    assert evaluate_columns(spark, utc_date(timestamp_literal(utc(time)))) == (
        utc(time).date(),
    )


def test_text_inputs_ignore_case_token_order_and_whitespace(spark):
    texts = [
        "rote größe οδος 42",
        "42\tΟΔΟΣ__GRÖẞE, <Rote>",
        " ".join(["rote größe οδος 42"] * 5000),
        "🙂 _",
    ]
    updates = spark.createDataFrame(
        [(n, n, text) for n, text in enumerate(texts)],
        ["update_seq", "item_id", "text_content"],
    )
    baseline, reformatted, repeated, no_tokens = (
        build_text_inputs(updates).orderBy("item_id").collect()
    )
    assert [
        row.token_count for row in (baseline, reformatted, repeated, no_tokens)
    ] == [4, 4, 20_000, 0]
    assert (
        baseline.tower_input
        == reformatted.tower_input
        == pytest.approx(repeated.tower_input)
    )
    assert no_tokens.tower_input == [0] * 50
