"""Brute-force reference implementations, written independently of the library code."""

import hashlib
from functools import cache

import numpy as np
import pandas as pd

from tests.support import run_sql


def load_vectors(
    folder: str, table: str, key: str, column: str = "unit", **overrides
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted IDs of a subquery and their vectors as a matrix."""
    rows = run_sql(
        folder, f"SELECT {key}, {column} FROM {table} ORDER BY 1", **overrides
    )
    return rows[0].to_numpy(), np.array(rows[1].to_pylist(), float).reshape(-1, 128)


def argsort_by_score(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return indices sorted by descending score (rounded to 9 decimals), breaking ties by ID."""
    return np.lexsort((ids, -np.round(scores, 9)))


@cache
def _load_tree_nodes(folder: str) -> dict:
    return {
        (node.tree_no, node.node_no): node
        for node in run_sql(folder, "FROM ranker_trees").to_pandas().itertuples()
    }


def compute_tree_scores(folder: str, features: np.ndarray) -> np.ndarray:
    """Score each feature row with the ranker saved in the folder."""
    nodes = _load_tree_nodes(folder)

    def evaluate_node(tree_no: int, node_no: int):
        node = nodes[tree_no, node_no]
        if node.feature_no == -1:
            return node.leaf_value
        goes_right = features[:, node.feature_no] >= node.threshold
        return np.where(
            goes_right,
            evaluate_node(tree_no, node.right_node),
            evaluate_node(tree_no, node.left_node),
        )

    return sum(
        evaluate_node(tree_no, 0)
        for tree_no in sorted({tree_no for tree_no, _ in nodes})
    )


def compute_tower_embeddings(
    weights: pd.DataFrame, entity: str, features: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute the embedding for each ID from its features, without batching."""
    tower_weights = weights[weights.tower == entity].sort_values("row_no")
    w = {
        name: np.stack(rows.weights).astype(float).squeeze()
        for name, rows in tower_weights.groupby("layer")
    }
    embeddings = {}
    for key, x in features.items():
        name = key if isinstance(key, str) else f"{entity}_{key}"
        bucket = int(hashlib.md5(name.encode()).hexdigest()[:8], 16) % len(w["id"])
        a = w["w2"] @ np.maximum(w["w1"] @ x + w["b1"], 0) + w["b2"]
        z = w["w3"] @ np.concatenate([w["id"][bucket], a]) + w["b3"]
        n = (z - z.mean()) / np.sqrt(z.var() + 1e-5)
        o = w["w4"] @ np.maximum(n * w["norm_scale"] + w["norm_shift"], 0) + w["b4"]
        embeddings[key] = o / np.linalg.norm(o)
    return embeddings


def load_profile_features(folder: str, user_ids) -> dict[int, np.ndarray]:
    """Return each user's profile features, falling back to zeros if they are missing or invalid."""
    profiles = run_sql(
        folder, "SELECT user_id, features FROM user_profiles WHERE len(features) = 20"
    ).to_pylist()
    features = {row["user_id"]: np.array(row["features"], float) for row in profiles}
    return {
        user: (
            features[user]
            if np.isfinite(features.get(user, np.nan)).all()
            else np.zeros(20)
        )
        for user in user_ids
    }


def embed_users(folder: str, user_ids) -> dict[int, np.ndarray]:
    """Embed each user with the saved user tower, rounding to the float32 precision used for storage."""
    embeddings = compute_tower_embeddings(
        run_sql(folder, "FROM tower_weights").to_pandas(),
        "user",
        load_profile_features(folder, user_ids),
    )
    return {
        user: vector.astype(np.float32).astype(float)
        for user, vector in embeddings.items()
    }


def mean_ndcg(ranked_df: pd.DataFrame, query_col: str) -> float:
    """Return the mean NDCG across queries, using the row order as the ranking."""

    def dcg(grades) -> float:
        return sum(
            (2**grade - 1) / np.log2(rank + 2) for rank, grade in enumerate(grades)
        )

    grades_by_query = [
        rows.relevance.tolist() for _, rows in ranked_df.groupby(query_col)
    ]
    return np.mean(
        [
            dcg(grades) / dcg(sorted(grades, reverse=True))
            for grades in grades_by_query
            if any(grades)
        ]
    )


def mean_percentile_rank(pairs, user_vectors: dict, item_vectors: dict) -> float:
    """Return the mean fraction of items with a lower cosine similarity to the user than the paired item."""
    matrix = np.array(list(item_vectors.values()), float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    item_index = {item: i for i, item in enumerate(item_vectors)}
    cosines = {
        user: matrix @ vector / np.linalg.norm(vector)
        for user, vector in user_vectors.items()
    }
    scored_pairs = [
        (cosines[user], item_index[item])
        for user, item in pairs
        if user in user_vectors and item in item_vectors
    ]
    return np.mean([np.mean(row < row[target] - 1e-12) for row, target in scored_pairs])
