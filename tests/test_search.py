"""Tests for the cell index on challenging data distributions."""

import tracemalloc
import weakref
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from recfunnel.kernels.arrays import to_list_array, unit_rows
from recfunnel.kernels.cells import pack_cells
from recfunnel.kernels.nearest import COSINE, SQUARED_L2
from recfunnel.operators import cell_scan
from recfunnel.operators.clustering import fit_kmeans
from recfunnel.operators.paired_reads import map_partition_pairs
from recfunnel.operators.search import CellIndex, build_neighbor_graph
from recfunnel.queries import retrieval
from recfunnel.workspace import pin, get_shared_dir
from tests.brute_force import argsort_by_score
from tests.support import get_executed_plan, collect_sorted_rows, settings, traffic

SIZE, K = 16, 12


def make_synthetic_vectors(shape: str, count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(8, SIZE))
    noise = rng.normal(size=(count, SIZE))
    clustered = centroids[rng.integers(8, size=count)] + 0.2 * noise
    duplicate_mask = np.arange(count)[:, None] % 3 == 0
    return {
        "clustered": clustered,
        "flat": noise,
        "copies": np.where(duplicate_mask, centroids[0], clustered),
        "near copies": np.where(duplicate_mask, centroids[0] + 1e-6 * noise, clustered),
        "one line": np.sign(noise[:, :1])
        * 2.0 ** rng.integers(40, size=(count, 1))
        * centroids[0],
    }[shape].astype(np.float32)


def make_embeddings_df(spark, id_col: str, vectors: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), f"{id_col} bigint, embedding array<float>"
    )


def compute_exact_hits(queries: np.ndarray, entries: np.ndarray, k: int) -> list[tuple]:
    normalized = [
        matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
        for matrix in (queries, entries)
    ]
    top_k_ids = [
        argsort_by_score(scores, np.arange(len(entries)))[:k]
        for scores in normalized[0] @ normalized[1].T
    ]
    return [
        (query, rank, entry)
        for query, entry_ids in enumerate(top_k_ids)
        for rank, entry in enumerate(entry_ids, 1)
    ]


@pytest.mark.parametrize(
    "shape", ["clustered", "flat", "copies", "near copies", "one line"]
)
def test_search_over_many_small_blocks(spark, shape):
    queries = make_synthetic_vectors(shape, 300, 1)
    entries = make_synthetic_vectors(shape, 1500, 2)
    index = replace(
        CellIndex.build(make_embeddings_df(spark, "item", entries), "item", K),
        block_rows=100,
    )
    users_df = make_embeddings_df(spark, "user", queries)
    expected = compute_exact_hits(queries, entries, K)
    assert (
        collect_sorted_rows(index.exact(users_df, "user").drop("similarity"))
        == expected
    )
    assert (
        collect_sorted_rows(
            index.nearest(users_df, "user", effort=float("inf")).drop("similarity")
        )
        == expected
    )

    actual = collect_sorted_rows(
        index.tuned(users_df, "user").nearest(users_df, "user").select("user", "item")
    )
    assert len(set(actual)) == len(expected)
    assert len(
        set(actual) & {(user, item) for user, _, item in expected}
    ) >= 0.96 * len(expected)


def test_search_shuffle_stays_bounded_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    queries = make_synthetic_vectors("flat", 1200, 1)
    entries = make_synthetic_vectors("flat", 1500, 2)
    index = replace(
        CellIndex.build(make_embeddings_df(spark, "item", entries), "item", K),
        block_rows=100,
    )
    with traffic(spark) as metrics:
        actual = collect_sorted_rows(
            index.nearest(make_embeddings_df(spark, "user", queries), "user").drop(
                "similarity"
            )
        )
    assert actual == compute_exact_hits(queries, entries, K)
    assert metrics["rows"] < 3 * (len(queries) + len(entries))


def test_slice_and_block_sizes_are_bounded_per_task(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr("recfunnel.operators.paired_reads.PAIRS_PER_CORE", 3)
    df = spark.range(40_000).selectExpr(
        "id AS query", "id AS entry", "array(1F) AS embedding", "0 AS cell", "9 AS k"
    )
    slices = cell_scan.Slices.cut(df, lambda batch: np.ones((len(batch), 1), bool))
    blocks = cell_scan.StoredBlocks.write(df, np.array([40_000]), cell_scan.BLOCK_ROWS)

    def measure_task_inputs(query_slice, task_blocks):
        block_sizes = [len(block) for block, _ in task_blocks]
        yield pa.record_batch(
            {
                "queries": [len(query_slice)],
                "held": [max(block_sizes)],
                "seen": [sum(block_sizes)],
            }
        )

    task_stats = cell_scan.map_cell_slices(
        slices, blocks, measure_task_inputs, "queries long, held long, seen long"
    )
    task_stats = task_stats.withColumn("task", spark_partition_id()).toPandas()
    assert (
        task_stats.queries.sum() == 40_000
        and set(task_stats.seen) == {40_000}
        and task_stats.task.is_unique
    )
    assert task_stats.queries.max() < 9000 and task_stats.held.max() <= 1 << 14


def make_unit_vectors(count: int, seed: int) -> np.ndarray:
    return unit_rows(np.random.default_rng(seed).normal(size=(count, 128)))


def make_query_slice(queries: np.ndarray, k: int) -> pa.Table:
    """Build a slice of queries that have no hits yet and probe the first 16 cells."""
    hits_type = pa.list_(
        pa.struct({"entry": pa.int64(), "cell": pa.int32(), "score": pa.float64()})
    )
    constant_cols = {
        "k": k,
        "worst": np.inf,
        "hits": pa.scalar([], hits_type),
        "cells": b"\xff\xff",
        "lane": 0,
    }
    return pa.table(
        {"embedding": to_list_array(queries)}
        | {name: pa.repeat(constant_cols[name], len(queries)) for name in constant_cols}
    )


def scan_with_peak_memory(
    metric, query_slice: pa.Table, entries: np.ndarray, first_id: int = 0
) -> tuple[pa.Table, int]:
    """Score a query slice against one block of ``entries`` and return the result and peak NumPy memory in bytes."""
    entry_ids = first_id + np.arange(len(entries))
    blocks = [(pa.table({"entry": entry_ids, "cell": entry_ids % 16}), entries)]
    tracemalloc.start()
    try:
        result = pa.Table.from_batches(
            cell_scan._score_slice(metric, None, query_slice, iter(blocks))
        )
        return result, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def flatten_hits(scan_result: pa.Table) -> list[tuple]:
    hit_lists = scan_result["hits"].to_pylist()
    return [
        (query, rank, hit["entry"])
        for query, hits in enumerate(hit_lists)
        for rank, hit in enumerate(hits, 1)
    ]


def test_scan_peak_memory_is_below_twice_input_size():
    queries = make_unit_vectors(4096, 1)
    entries = make_unit_vectors(cell_scan.BLOCK_ROWS, 2)
    result, peak_bytes = scan_with_peak_memory(
        SQUARED_L2, make_query_slice(queries, K), entries
    )
    assert flatten_hits(result[-50:]) == compute_exact_hits(queries[-50:], entries, K)
    assert peak_bytes < 2 * (queries.nbytes + entries.nbytes)


def test_second_scan_merges_hits_within_same_memory_bound():
    queries = make_unit_vectors(2048, 1)
    entries = make_unit_vectors(1000 + cell_scan.BLOCK_ROWS, 2)
    query_slice = make_query_slice(queries, 100)
    first_result = scan_with_peak_memory(COSINE, query_slice, entries[:1000])[
        0
    ].drop_columns("position")
    rerouted_batches = cell_scan._reroute_queries(
        lambda batch: np.ones((len(batch), 16), bool),
        iter(first_result.to_batches(300)),
    )
    query_slice = pa.Table.from_batches(rerouted_batches).append_column(
        "lane", query_slice["lane"]
    )
    result, peak_bytes = scan_with_peak_memory(
        COSINE, query_slice, entries[1000:], first_id=1000
    )
    assert flatten_hits(result[-50:]) == compute_exact_hits(queries[-50:], entries, 100)
    assert peak_bytes < 2 * (queries.nbytes + entries.nbytes)


def test_larger_slice_adds_memory_only_for_extra_hit_lists():
    queries = make_unit_vectors(cell_scan.MAX_SLICE_QUERIES, 1)
    entries = make_unit_vectors(2000, 2)
    _, baseline_peak_bytes = scan_with_peak_memory(
        COSINE, make_query_slice(queries[:1500], 100), entries
    )
    result, peak_bytes = scan_with_peak_memory(
        COSINE, make_query_slice(queries, 100), entries
    )
    assert flatten_hits(result[::97]) == compute_exact_hits(queries[::97], entries, 100)
    assert peak_bytes - baseline_peak_bytes < 16 * 100 * (len(queries) - 1500)


def test_scan_returns_complete_hit_lists_for_mixed_k():
    queries = make_unit_vectors(900, 1)
    entries = make_unit_vectors(1200, 2)
    k_per_query = np.resize([3, 1000, 300], 900)
    query_slice = (
        make_query_slice(queries, 1)
        .drop_columns("k")
        .append_column("k", pa.array(k_per_query))
    )
    result = scan_with_peak_memory(COSINE, query_slice, entries)[0].sort_by("position")
    assert result["position"].to_pylist() == list(range(900))
    expected = [
        hit
        for hit in compute_exact_hits(queries[::7], entries, 1000)
        if hit[1] <= k_per_query[7 * hit[0]]
    ]
    assert flatten_hits(result[::7]) == expected


def test_task_can_release_its_input_table(spark):
    def release_table(table, batches):
        table_ref = weakref.ref(table)
        del table
        yield pa.record_batch(
            {"freed": [table_ref() is None], "seen": [sum(map(len, batches))]}
        )

    pairs = [(spark.range(3), spark.range(5))]
    assert collect_sorted_rows(
        map_partition_pairs(pairs, release_table, "freed boolean, seen long")
    ) == [(True, 5)]


@pytest.mark.parametrize(
    "query",
    [
        retrieval.exact_topk_retrieval,
        retrieval.ann_topk_retrieval,
        retrieval.index_search_resolve,
    ],
)
def test_search_uses_one_python_worker_per_core(spark, rough_folder, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), traffic(
        spark
    ) as metrics:
        assert query(spark, rough_folder).collect()
    assert metrics["workers"] == 1


def test_recall_curve_gives_effort_needed_for_target_recall(spark):
    def find_min_effort(shape: str) -> float:
        index = CellIndex.build(
            make_embeddings_df(spark, "item", make_synthetic_vectors(shape, 1500, 2)),
            "item",
            K,
        )
        users_df = make_embeddings_df(
            spark, "user", make_synthetic_vectors(shape, 300, 1)
        )
        exact_df = pin(index.exact(users_df, "user"))
        min_effort = index.recall_curve(users_df, "user", exact_df).effort_for(0.95)
        match_count = (
            index.nearest(users_df, "user", effort=min_effort)
            .join(exact_df, ["user", "item"])
            .count()
        )
        assert 0.95 <= match_count / exact_df.count() < 0.99
        return min_effort

    assert find_min_effort("clustered") < 4 < find_min_effort("flat") / 2


def test_tuning_does_not_shuffle_hits_or_leave_temp_files(spark):
    index = CellIndex.build(
        make_embeddings_df(spark, "item", make_synthetic_vectors("flat", 1500, 2)),
        "item",
        100,
    )
    shared_dir = Path(get_shared_dir(spark))
    files_before = set(shared_dir.rglob("part-*"))
    with traffic(spark) as metrics:
        assert np.isfinite(
            index.tuned(
                make_embeddings_df(
                    spark, "user", make_synthetic_vectors("flat", 300, 1)
                ),
                "user",
            ).effort
        )
    assert metrics["rows"] < 3 * (300 + 1500)
    assert set(shared_dir.rglob("part-*")) <= files_before


def test_duplicate_vectors_beyond_k_are_not_scanned(spark):
    index = CellIndex.build(
        make_embeddings_df(spark, "item", make_synthetic_vectors("copies", 1500, 2)),
        "item",
        K,
    )
    entries_df, cell_sizes = index.searched
    assert (index.sizes.sum(), cell_sizes.sum(), entries_df.count()) == (
        1500,
        1000 + K,
        1000 + K,
    )


def test_exact_search_prunes_most_pairs_for_clustered_vectors(spark):
    queries = make_synthetic_vectors("clustered", 300, 1)
    entries = make_synthetic_vectors("clustered", 3000, 2)
    index = CellIndex.build(make_embeddings_df(spark, "item", entries), "item", K)
    scored_pair_count = spark.sparkContext.accumulator(0)
    hits_df = index.exact(
        make_embeddings_df(spark, "user", queries), "user", scored=scored_pair_count
    )
    assert collect_sorted_rows(hits_df.drop("similarity")) == compute_exact_hits(
        queries, entries, K
    )
    assert 300 * K <= scored_pair_count.value <= 0.15 * 300 * 3000


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="after 2 passes"):
        fit_kmeans(
            pin(
                make_embeddings_df(
                    spark, "item", make_synthetic_vectors("flat", 1500, 2)
                )
            ),
            1500,
            settled=1,
            max_passes=2,
        )


def test_search_supports_per_query_k_and_string_ids(spark):
    items_df = spark.createDataFrame(
        [("c", [0.0, 1.0]), ("b", [1.0, 0.0]), ("a", [2.0, 0.0])],
        "item string, embedding array<float>",
    )
    users_df = spark.createDataFrame(
        [("x", [1.0, 0.0], 5), ("y", [0.0, 3.0], 1)],
        "user string, embedding array<float>, k int",
    )
    hits_df = CellIndex.build(items_df, "item", 5).nearest(users_df, "user", col("k"))
    assert collect_sorted_rows(hits_df) == [
        ("x", 1, "a", 1),
        ("x", 2, "b", 1),
        ("x", 3, "c", 0),
        ("y", 1, "c", 1),
    ]
    assert "Cartesian" not in get_executed_plan(
        hits_df
    ) and "Broadcast" not in get_executed_plan(hits_df)


@pytest.mark.parametrize("count", [1, 2, 40])
def test_neighbor_graph_breaks_ties_by_lowest_id_without_self_loops(spark, count):
    edges = collect_sorted_rows(
        build_neighbor_graph(
            make_embeddings_df(spark, "item", np.ones((count, SIZE))), "item", 3
        ).select("item", "neighbor_id")
    )
    assert edges == [
        (item, neighbor)
        for item in range(count)
        for neighbor in [n for n in range(count) if n != item][:3]
    ]


def test_neighbor_graph_edges_are_not_shuffled(spark):
    vectors = make_synthetic_vectors("clustered", 600, 2)
    with traffic(spark) as metrics:
        edges = collect_sorted_rows(
            build_neighbor_graph(
                make_embeddings_df(spark, "item", vectors), "item", effort=float("inf")
            ).drop("similarity")
        )
    assert edges == [
        (item, rank - 1, neighbor)
        for item, rank, neighbor in compute_exact_hits(vectors, vectors, 33)
        if rank > 1
    ]
    assert metrics["rows"] < len(edges) / 4


@pytest.mark.parametrize("count", [0, 1, 400])
def test_index_save_and_load_preserves_search_results(spark, tmp_path, count):
    index = CellIndex.build(
        make_embeddings_df(
            spark, "item", make_synthetic_vectors("clustered", count, 2)
        ),
        "item",
        K,
    )
    index.save(str(tmp_path))
    users_df = make_embeddings_df(
        spark, "user", make_synthetic_vectors("clustered", 20, 1)
    )
    assert collect_sorted_rows(
        CellIndex.load(spark, str(tmp_path)).nearest(users_df, "user")
    ) == collect_sorted_rows(index.nearest(users_df, "user"))


def test_small_cells_share_blocks_and_large_cells_are_split():
    first_block_ids, block_counts = pack_cells(
        np.array([0, 40, 60, 1, 250, 0, 100]), 100
    )
    assert (first_block_ids.tolist(), block_counts.tolist()) == (
        [0, 0, 0, 1, 2, 5, 5],
        [1, 1, 1, 1, 3, 1, 1],
    )
