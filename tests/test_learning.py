"""Tests for gradients, trees and metrics against their mathematical definitions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from recfunnel.functions.hashing import hash_fraction
from recfunnel.kernels.arrays import iter_key_groups
from recfunnel.kernels.towers import contrastive_loss, forward
from recfunnel.kernels.trees import TreeNode, Tree, grow_tree
from recfunnel.operators.partial_sums import sum_over_partitions
from recfunnel.operators.ranker import Ranker
from recfunnel.operators.towers import TowerConfig
from recfunnel.schemas import RANKER_INPUTS
from recfunnel.sources.tables import read_table
from recfunnel.workspace import get_iterative_task_count
from tests.support import settings, traffic

SMALL_TOWERS = (TowerConfig("user", 600, 3, 5, 8), TowerConfig("item", 600, 3, 5, 8))


def test_tower_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layers = {
        name: rng.normal(size=shape)
        for name, shape in (SMALL_TOWERS[0].layers | {"id": (6, 8)}).items()
    }
    inputs = rng.normal(size=(6, 3))
    items = rng.normal(size=(6, 8))
    dropout_mask = (rng.random((6, 8)) > 0.2) / 0.8
    users, backward = forward(layers, layers["id"], inputs, dropout_mask)
    gradients = backward(contrastive_loss(users, items, 0.1)[1] @ items)

    def compute_loss(weights: dict) -> float:
        return contrastive_loss(
            forward(weights, weights["id"], inputs, dropout_mask)[0], items, 0.1
        )[0]

    for name, layer in layers.items():
        step = 1e-6 * rng.normal(size=layer.shape)
        loss_delta = compute_loss(layers | {name: layer + step}) - compute_loss(
            layers | {name: layer - step}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-5
        ), name


def test_contrastive_loss_matches_known_values():
    assert contrastive_loss(np.eye(2), np.eye(2), 0.1)[0] == pytest.approx(0.0000453989)
    assert contrastive_loss(np.eye(2), np.array([[0.6, 0.8], [0.8, 0.6]]), 0.1)[
        0
    ] == pytest.approx(2.126928)
    assert contrastive_loss(np.ones((1, 2)), np.ones((1, 2)), 0.1)[0] == 0


def test_merges_key_groups_across_arrow_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    assert [group["key"].to_pylist() for group in iter_key_groups(batches, "key")] == [
        [1, 1],
        [2, 2, 2],
        [3],
    ]


@pytest.mark.parametrize("collect_bytes", [1, 1 << 20])
def test_partial_sums_match_for_driver_and_executor_merges(spark, collect_bytes):
    def count_digits(batches):
        digits = np.concatenate(
            [np.zeros(0, int), *[batch["id"].to_numpy() % 10 for batch in batches]]
        )
        return {"digits": np.bincount(digits, minlength=12)[:, None]}

    totals = sum_over_partitions(
        spark.range(0, 30, 1, 40),
        count_digits,
        {"digits": (12, 1)},
        collect_bytes=collect_bytes,
    )
    assert totals["digits"].ravel().tolist() == [3] * 10 + [0] * 2


def test_merges_small_partial_sums_from_many_partitions_on_executors(spark):
    values = np.random.default_rng(0).random((128, 256))
    with traffic(spark) as metrics:
        totals = sum_over_partitions(
            spark.range(0, 48, 1, 48),
            lambda batches: {"sums": sum(map(len, batches)) * values},
            {"sums": values.shape},
        )
    np.testing.assert_allclose(totals["sums"], 48 * values)
    assert metrics["results"] < 8 * values.nbytes


def compute_pairwise_gradients(
    scores: np.ndarray, relevance: np.ndarray, weight_by_ndcg: bool
) -> np.ndarray:
    weights = (relevance[:, None] > relevance).astype(float)
    if weight_by_ndcg:
        gains = 2.0**relevance - 1
        discounts = 1 / np.log2(np.arange(len(relevance)) + 2)
        weights *= np.abs((gains[:, None] - gains) * (discounts[:, None] - discounts))
        weights /= np.sort(gains)[::-1] @ discounts
    inversion_prob = 1 / (1 + np.exp(scores[:, None] - scores))
    lambdas = weights * inversion_prob
    hessians = weights * inversion_prob * (1 - inversion_prob)
    return np.array(
        [
            lambdas.sum(axis=0) - lambdas.sum(axis=1),
            hessians.sum(axis=0) + hessians.sum(axis=1),
        ]
    )


def make_uniform_examples(spark, num_queries: int, relevance_expr: str):
    """Build 100 ranking examples per query with independent, uniformly distributed features."""
    df = spark.range(100 * num_queries)
    df = df.selectExpr(
        "id AS example_id", "id div 100 AS query_id", "id % 100 AS retrieval_rank"
    )
    features = {name: hash_fraction("example_id", lit(name)) for name in RANKER_INPUTS}
    return df.withColumns(features).withColumn("relevance", expr(relevance_expr))


def test_grow_tree_uses_histogram_subtraction():
    rng, row_counts = np.random.default_rng(0), []
    binned = rng.integers(16, size=(4000, 4))
    grad_hess = np.array([rng.normal(size=4000), np.ones(4000)])

    def build_histograms(tree, leaves):
        leaf_masks = [tree.leaves(binned) == leaf for leaf in leaves]
        row_counts.append(np.sum(leaf_masks))
        return np.array(
            [
                [
                    [np.bincount(bins, stat * mask) for bins in binned.T]
                    for stat in grad_hess
                ]
                for mask in leaf_masks
            ]
        )

    tree = Tree(
        grow_tree(
            0, build_histograms, max_depth=5, learning_rate=1, l2=1, min_child_weight=1
        )
    )
    gradients, hessians = (np.bincount(tree.leaves(binned), stat) for stat in grad_hess)
    np.testing.assert_allclose(tree.values, -gradients / (hessians + 1), atol=1e-9)
    assert tree.depth == len(row_counts) == 5 and max(row_counts[1:]) <= 2000


@pytest.fixture
def two_core_cluster(spark, monkeypatch):
    monkeypatch.setattr("recfunnel.workspace._is_local", lambda _: False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)


def test_iterative_task_count_scales_with_row_count(spark, two_core_cluster):
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert [
            get_iterative_task_count(spark.range(num_rows))
            for num_rows in (0, 10**6, 5 * 10**6, 10**8)
        ] == [2, 2, 6, 7]


def test_split_sends_missing_values_left_and_threshold_values_right(spark):
    ranker = Ranker(
        [
            TreeNode(0, 0, 1, 0.5, 7, 3),
            TreeNode(0, 7, leaf_value=-1),
            TreeNode(0, 3, leaf_value=1),
            TreeNode(1, 0, leaf_value=10),
        ]
    )
    values = [None, float("nan"), 0.4999, 0.5, float("inf")]
    df = spark.createDataFrame(
        [(0.0, value, 0.0, 0.0) for value in values], RANKER_INPUTS
    )
    assert [row[0] for row in df.select(ranker.score()).collect()] == [9, 9, 9, 11, 11]


@pytest.mark.parametrize(
    "nodes",
    [
        [TreeNode(0, 0, 1, 0.5, 1, 2)],
        [TreeNode(0, 0, 1, 0.5, 0, 0)],
        [TreeNode(0, 0, 4)],
        [TreeNode(0, 1)],
    ],
)
def test_ranker_rejects_malformed_trees(nodes):
    with pytest.raises(ValueError):
        Ranker(nodes)
