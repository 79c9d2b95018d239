"""Compare approximate queries with brute-force results, within their error bounds."""

import math

import numpy as np
import pandas as pd

from recfunnel.queries import catalog_sql, events, ranking, retrieval, towers_sql
from recfunnel.queries.catalog_sql import VALIDATED_REQUESTS
from recfunnel.queries.inputs_sql import (
    EVENTS,
    LATEST_ITEM_UNIT_VECTORS,
    USER_UNIT_VECTORS,
    activity_stats,
)
from recfunnel.schemas import RANKER_INPUTS
from tests.brute_force import (
    argsort_by_score,
    embed_users,
    compute_tree_scores,
    load_vectors,
)
from tests.support import run_sql


def check_hits_and_get_recall(
    hits: pd.DataFrame, queries, entries, k: int, without_self=False, distance=False
) -> float:
    """Assert that each top-k list is complete, sorted and scored exactly, and return recall@k."""
    hits.columns = ["query", "rank", "entry", "score"]
    (query_ids, query_vectors), (entry_ids, entry_vectors) = queries, entries
    effective_k = min(k, len(entry_ids) - without_self)
    assert len(hits) == len(query_ids) * max(effective_k, 0)
    num_matched = 0
    for query_id, query_hits in hits.sort_values("rank").groupby("query"):
        vector = query_vectors[query_ids == query_id][0]
        scores = (
            ((entry_vectors - vector) ** 2).sum(axis=1)
            if distance
            else entry_vectors @ vector
        )
        ranked_ids = entry_ids[
            argsort_by_score(-scores if distance else scores, entry_ids)
        ]
        ranked_ids = ranked_ids[ranked_ids != query_id] if without_self else ranked_ids
        assert query_hits["rank"].tolist() == list(range(1, effective_k + 1))
        assert (
            query_hits.entry.tolist()
            == ranked_ids[np.isin(ranked_ids, query_hits.entry)].tolist()
        )
        np.testing.assert_allclose(
            query_hits.score,
            scores[np.searchsorted(entry_ids, query_hits.entry)],
            atol=1e-12,
        )
        num_matched += np.isin(query_hits.entry, ranked_ids[:effective_k]).sum()
    return num_matched / len(hits) if len(hits) else 1.0


def test_approximate_retrieval(spark, any_folder):
    users = load_vectors(any_folder, USER_UNIT_VECTORS, "user_id")
    items = load_vectors(any_folder, LATEST_ITEM_UNIT_VECTORS, "item_id")
    assert (
        check_hits_and_get_recall(
            retrieval.ann_topk_retrieval(spark, any_folder).toPandas(),
            users,
            items,
            100,
        )
        >= 0.95
    )


def test_low_effort_search_still_returns_k_results(spark, sample_folder):
    users = load_vectors(sample_folder, USER_UNIT_VECTORS, "user_id")
    items = load_vectors(sample_folder, LATEST_ITEM_UNIT_VECTORS, "item_id")
    hits = retrieval.ann_topk_retrieval(spark, sample_folder, effort=0.0).toPandas()
    assert 0.5 <= check_hits_and_get_recall(hits, users, items, 100) < 0.97


def test_neighbor_graph(spark, any_folder):
    items = load_vectors(any_folder, LATEST_ITEM_UNIT_VECTORS, "item_id")
    edges = retrieval.item_neighbor_graph(spark, any_folder).toPandas()
    assert check_hits_and_get_recall(edges, items, items, 32, without_self=True) >= 0.95


def test_two_tower_candidates(spark, any_folder):
    users = load_vectors(
        any_folder, f"({towers_sql.USER_EMBEDDINGS})", "user_id", "embedding"
    )
    items = load_vectors(
        any_folder, f"({towers_sql.ITEM_EMBEDDINGS})", "item_id", "embedding"
    )
    assert (
        check_hits_and_get_recall(
            retrieval.two_tower_candidates(spark, any_folder).toPandas(),
            users,
            items,
            100,
        )
        >= 0.95
    )


def test_resolves_index_hits_to_item_ids(spark, any_folder):
    hits = retrieval.index_search_resolve(spark, any_folder).toPandas()
    item_id_by_idx = (
        run_sql(any_folder, catalog_sql.APPENDED_ENTRIES)
        .to_pandas()
        .set_index("item_idx")
        .item_id
    )
    assert hits.pop("item_id").tolist() == item_id_by_idx[hits.item_idx].tolist()
    entries = load_vectors(
        any_folder, f"({catalog_sql.APPENDED_ENTRIES})", "item_idx", "embedding"
    )
    assert (
        check_hits_and_get_recall(
            hits,
            load_vectors(any_folder, USER_UNIT_VECTORS, "user_id"),
            entries,
            100,
            distance=True,
        )
        >= 0.95
    )


def test_recall_report(spark, any_folder):
    report = retrieval.ann_recall_report(spark, any_folder).toPandas()
    (user_ids, users), (item_ids, items) = (
        load_vectors(any_folder, USER_UNIT_VECTORS, "user_id"),
        load_vectors(any_folder, LATEST_ITEM_UNIT_VECTORS, "item_id"),
    )
    assert sorted(zip(report.user_id, report.effort)) == [
        (user_id, effort) for user_id in user_ids for effort in (1, 2, 3)
    ]
    for row in report.itertuples():
        ranked_ids = item_ids[
            argsort_by_score(items @ users[user_ids == row.user_id][0], item_ids)
        ]
        assert list(row.exact_items) == ranked_ids[:10].tolist()
        assert (
            list(row.found_items)
            == ranked_ids[np.isin(ranked_ids, row.found_items)].tolist()
        )
        assert row.recall == len(set(row.found_items) & set(row.exact_items)) / 10
    mean_recall = report.groupby("effort").recall.mean()
    assert mean_recall.is_monotonic_increasing and mean_recall.get(3, 1) >= 0.95


def test_cell_clustering_is_compact_and_converged(spark, any_folder):
    assignments = (
        retrieval.index_cell_clustering(spark, any_folder)
        .toPandas()
        .sort_values("item_id")
    )
    item_ids, items = load_vectors(any_folder, LATEST_ITEM_UNIT_VECTORS, "item_id")
    assert assignments.item_id.tolist() == item_ids.tolist()
    if len(assignments):
        assert assignments.cell.between(0, math.ceil(math.sqrt(len(items))) - 1).all()
        assert assignments.cell_size.equals(
            assignments.groupby("cell").cell.transform("size")
        )
        centroids = pd.DataFrame(items).groupby(assignments.cell.to_numpy()).mean()
        assigned_sq_dist = (
            (items - centroids.loc[assignments.cell].to_numpy()) ** 2
        ).sum(axis=1)
        np.testing.assert_allclose(
            assignments.squared_distance, assigned_sq_dist, atol=1e-12
        )
        min_sq_dist = (
            ((items[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
        )
        assert np.mean(assigned_sq_dist <= min_sq_dist + 1e-12) >= 0.9
        assert assigned_sq_dist.sum() <= ((items - items.mean(axis=0)) ** 2).sum() / 2


def assert_near_quantile(
    value: float, sorted_values: np.ndarray, quantile: float, rank_error: float
) -> None:
    min_rank = np.searchsorted(sorted_values, value, "left") + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    assert min_rank <= max_rank
    assert (
        min_rank - rank_error * len(sorted_values) - 1
        <= quantile * len(sorted_values)
        <= max_rank + rank_error * len(sorted_values) + 1
    )


def test_lateness_profile(spark, any_folder):
    expected = run_sql(
        any_folder,
        f"""SELECT received_at::DATE AS day, device_type, count(*) AS n,
            count(*) FILTER (received_at >= time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 15 MINUTE) AS late,
            count(*) FILTER (event_time > received_at) AS ahead,
            list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1e6)) AS lags
        FROM {EVENTS} WHERE event_time IS NOT NULL GROUP BY 1, 2""",
    ).to_pylist()
    profile = {
        row[:2]: row
        for row in events.event_lateness_profile(spark, any_folder).collect()
    }
    assert len(profile) == len(expected)
    for group in expected:
        row = profile[group["day"], group["device_type"]]
        assert (row.event_count, row.too_late, row.clock_ahead) == (
            group["n"],
            group["late"],
            group["ahead"],
        )
        for value, quantile in (
            (row.lag_p50, 0.5),
            (row.lag_p95, 0.95),
            (row.lag_p99, 0.99),
        ):
            assert_near_quantile(value, np.array(group["lags"]), quantile, 0.002)


def test_ranking_feature_quantiles(spark, any_folder):
    cuts = (
        ranking.ranking_feature_quantiles(spark, any_folder)
        .toPandas()
        .sort_values("cut_no")
    )
    for name in RANKER_INPUTS:
        finite_values_sql = (
            f"SELECT {name} FROM ranking_examples WHERE isfinite({name}) ORDER BY 1"
        )
        values = run_sql(any_folder, finite_values_sql)[0].to_numpy()
        feature_cuts = cuts[cuts.feature == name]
        assert feature_cuts.cut_no.tolist() == (
            list(range(1, 256)) if len(values) else []
        )
        assert (
            feature_cuts.cut_value.is_monotonic_increasing
            and (feature_cuts.value_count == len(values)).all()
        )
        for cut in feature_cuts.itertuples():
            assert_near_quantile(cut.cut_value, values, cut.cut_no / 256, 0.001)


def test_fallback_preserves_retrieval_order(spark, any_folder):
    first_run, second_run = (
        sorted(ranking.fallback_ranking(spark, any_folder).collect()) for _ in range(2)
    )
    expected = run_sql(
        any_folder,
        """SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY retrieval_rank, example_id) AS place,
            example_id, item_id FROM ranking_examples QUALIFY place <= 10 ORDER BY 1, 2""",
    )
    assert first_run == second_run
    assert [row[:4] for row in first_run] == [
        tuple(row.values()) for row in expected.to_pylist()
    ]
    scores = np.sort([row.rank_score for row in first_run])
    assert ((scores >= 0) & (scores < 1)).all()
    np.testing.assert_allclose(scores, np.linspace(0, 1, len(scores)), atol=0.07)


def load_event_features(folder: str, cutoff: str = "2025-06-14") -> list[pd.DataFrame]:
    """Load the user and item feature tables (``ctr`` and ``decay``), each indexed by ID."""
    tables = {
        entity: run_sql(folder, f"FROM {activity_stats(entity, cutoff)}")
        for entity in ("user", "item")
    }
    return [
        table.to_pandas().set_index(f"{entity}_id") for entity, table in tables.items()
    ]


def load_valid_requests(folder: str) -> pd.DataFrame:
    return run_sql(folder, f"FROM ({VALIDATED_REQUESTS}) WHERE is_valid").to_pandas()


def load_index_vectors(folder: str) -> tuple[np.ndarray, np.ndarray]:
    return load_vectors(folder, f"({catalog_sql.LOADED_INDEX})", "item_id", "embedding")


def group_recommendations_by_request(rows) -> dict[int, list[tuple]]:
    """Group recommendation rows into a ranked list of ``(item_id, rank_score)`` pairs per request."""
    recommendations = {}
    for row in sorted(rows):
        recommendations.setdefault(row.request_id, []).append(
            (row.item_id, row.rank_score)
        )
        assert row.rec_rank == len(recommendations[row.request_id])
    return recommendations


def assert_valid_recommendations(
    folder: str,
    recommendations: dict[int, list[tuple[int, float]]],
    reuse_embeddings: bool,
) -> None:
    """Run ``assert_valid_rankings`` with the requests, vectors and events in ``folder``."""
    requests = load_valid_requests(folder)
    user_vectors = embed_users(folder, requests.user_id.unique())
    if reuse_embeddings:
        user_vectors |= dict(zip(*load_vectors(folder, USER_UNIT_VECTORS, "user_id")))
    assert_valid_rankings(
        folder,
        recommendations,
        requests,
        user_vectors,
        load_index_vectors(folder),
        load_event_features(folder),
    )


def assert_valid_rankings(
    folder: str,
    recommendations: dict,
    requests: pd.DataFrame,
    user_vectors: dict,
    index: tuple,
    event_features: list,
) -> None:
    """Assert that each request's ranking is complete, sorted and scored exactly, with overall recall of at least 95%."""
    assert sorted(recommendations) == sorted(requests.request_id)
    (item_ids, items), (user_features, item_features) = index, event_features
    items = items / np.linalg.norm(items, axis=1, keepdims=True)
    item_features = item_features[["ctr", "decay"]].reindex(item_ids, fill_value=0.0)
    num_returned = num_matched = 0
    for user_id, user_requests in requests.groupby("user_id"):
        cosines = items @ user_vectors[user_id] / np.linalg.norm(user_vectors[user_id])
        inputs = np.column_stack(
            [
                np.full(len(items), user_features.ctr.get(user_id, 0.0)),
                item_features.ctr,
                cosines,
                item_features.decay,
            ]
        )
        scores = compute_tree_scores(folder, inputs)
        order = np.lexsort((item_ids, -np.round(cosines, 12), -scores))
        for request in user_requests.itertuples():
            actual = recommendations[request.request_id]
            assert len(actual) == min(
                request.top_k, request.candidates_to_fetch, len(items)
            )
            actual_indices = order[
                np.isin(item_ids[order], [item_id for item_id, _ in actual])
            ]
            assert actual == list(zip(item_ids[actual_indices], scores[actual_indices]))
            exact_indices = order[
                np.isin(
                    order,
                    argsort_by_score(cosines, item_ids)[: request.candidates_to_fetch],
                )
            ]
            num_returned = num_returned + len(actual)
            num_matched = (
                num_matched
                + np.isin(actual_indices, exact_indices[: request.top_k]).sum()
            )
    assert num_matched >= 0.95 * num_returned


def test_cell_stats_cover_every_item(spark, any_folder):
    cells = retrieval.index_cell_stats(spark, any_folder).toPandas()
    num_items = len(load_vectors(any_folder, LATEST_ITEM_UNIT_VECTORS, "item_id")[0])
    assert cells.cell_size.sum() == num_items and len(cells) <= math.ceil(
        math.sqrt(num_items)
    )
    assert cells.cell.is_unique and cells.radius.between(0, math.pi / 2).all()
