"""Load the boosted-tree ranker and use it to score and rerank candidates."""

from collections.abc import Iterable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    min_by,
    sort_array,
    struct,
    transform,
)

from recfunnel.functions.hashing import hash_fraction
from recfunnel.kernels.arrays import to_list_array
from recfunnel.kernels.trees import LEAF, TreeNode, Tree
from recfunnel.operators.ordering import rank_in_group, top_k
from recfunnel.operators.requests import TOP_K_LIMITS
from recfunnel.schemas import RANKER_INPUTS, RANKER_TREES_SCHEMA

# The full model is sent to every task, so cap its size at a few tens of megabytes.
MAX_NODES = 500_000

# First-stage retrieval order of logged candidates, also used to break score ties.
RETRIEVAL_ORDER = ("retrieval_rank", "example_id")


class Ranker:
    """A tree ensemble over the ``RANKER_INPUTS`` features. Scores order candidates and are not probabilities.

    Trees are evaluated on Arrow batches. As a single SQL expression they exceed the JVM's JIT compilation limit,
    which makes scoring many times slower.
    """

    def __init__(self, nodes: Iterable[TreeNode]):
        self.nodes = sorted(set(nodes))
        if any(not LEAF <= node.feature_no < len(RANKER_INPUTS) for node in self.nodes):
            raise ValueError(
                f"A ranker has the {len(RANKER_INPUTS)} inputs {', '.join(RANKER_INPUTS)}"
            )
        self.trees = {
            tree_no: Tree(list(nodes))
            for tree_no, nodes in groupby(self.nodes, lambda node: node.tree_no)
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ranker":
        """Load the ranker saved at ``path``."""
        table = (
            spark.read.schema(RANKER_TREES_SCHEMA)
            .parquet(path)
            .limit(MAX_NODES + 1)
            .toArrow()
        )
        if len(table) > MAX_NODES:
            raise ValueError(f"The ranker at {path} has more than {MAX_NODES} nodes")
        return cls(TreeNode(**row) for row in table.to_pylist())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ranker as a new Parquet table with one row per node."""
        columns = {
            name: [getattr(node, name) for node in self.nodes]
            for name in TreeNode._fields
        }
        spark.createDataFrame(pa.table(columns), RANKER_TREES_SCHEMA).write.parquet(
            path
        )

    def score(self) -> Column:
        """Return each row's score, the sum of its leaf values across all trees."""
        trees = list(self.trees.values())

        @arrow_udf("double")
        def rank_score(features: pa.Array) -> pa.Array:
            return _predict_scores(trees, features)

        return rank_score(struct(*RANKER_INPUTS))

    def list_scores(self, candidates: Column) -> Column:
        """Return an array with the ``score`` of each element of ``candidates``, an array of feature structs."""
        trees = list(self.trees.values())

        @arrow_udf("array<double>")
        def rank_scores(candidate_lists: pa.Array) -> pa.Array:
            offsets = np.append(
                0, candidate_lists.value_lengths().to_numpy().cumsum()
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, _predict_scores(trees, candidate_lists.flatten())
            )

        return rank_scores(
            transform(
                candidates,
                lambda candidate: struct(
                    *[candidate[name].alias(name) for name in RANKER_INPUTS]
                ),
            )
        )

    def staged_scores(self) -> Column:
        """Return an array of cumulative scores, one per tree, where element ``i`` uses trees with ``tree_no <= i``."""
        trees = list(self.trees.values())
        trees_per_stage = np.searchsorted(
            list(self.trees), np.arange(1, len(trees) + 1)
        )

        @arrow_udf("array<double>")
        def staged_scores(features: pa.Array) -> pa.Array:
            matrix = _to_feature_matrix(features)
            leaf_values = np.column_stack(
                [np.zeros(len(matrix)), *[tree.leaf_values(matrix) for tree in trees]]
            )
            return to_list_array(np.cumsum(leaf_values, axis=1)[:, trees_per_stage])

        return staged_scores(struct(*RANKER_INPUTS))


def rerank(
    candidates_df: DataFrame, ranker: Ranker, limit: int | None = None
) -> DataFrame:
    """Add ``rank_score`` and the per-query ``rec_rank``, keeping only the top ``limit`` candidates per query if set."""
    scored_df = candidates_df.withColumn("rank_score", ranker.score())
    order_by = [desc("rank_score"), *RETRIEVAL_ORDER]
    if limit is not None:
        return top_k(scored_df, ["query_id"], order_by, limit, "rec_rank")
    return rank_in_group(scored_df, ["query_id"], order_by, "rec_rank").withColumn(
        "rec_rank", col("rec_rank").cast("int")
    )


def rank_by_retrieval_order(
    candidates_df: DataFrame, limit: int = TOP_K_LIMITS.default
) -> DataFrame:
    """Rank by retrieval order with placeholder scores, as a fallback for ``rerank`` when there is no ranker."""
    top_candidates_df = top_k(
        candidates_df, ["query_id"], RETRIEVAL_ORDER, limit, "rec_rank"
    )
    return top_candidates_df.withColumn(
        "rank_score", hash_fraction("query_id", "example_id")
    )


def build_nested_responses(
    candidates_df: DataFrame, ranker: Ranker, limit: int = TOP_K_LIMITS.default
) -> DataFrame:
    """Return one row per query with its user and its top ``limit`` candidates as ordered ``recommendations``."""
    recommendations = to_recommendations(
        sort_array(collect_list(struct("rec_rank", "item_id", "rank_score")))
    )
    recommendations_df = (
        rerank(candidates_df, ranker, limit)
        .groupBy("query_id")
        .agg(recommendations.alias("recommendations"))
    )
    users_df = candidates_df.groupBy("query_id").agg(
        min_by("user_id", "example_id").alias("user_id")
    )
    return users_df.join(recommendations_df, "query_id")


def to_recommendations(entries: Column, extra_fields: Sequence[str] = ()) -> Column:
    """Project each struct in ``entries`` to ``item_id``, any ``extra_fields`` and ``rank_score``, in that order."""
    fields = ("item_id", *extra_fields, "rank_score")
    return transform(
        entries, lambda entry: struct(*[entry[name].alias(name) for name in fields])
    )


def _predict_scores(trees: Sequence[Tree], features: pa.StructArray) -> pa.Array:
    matrix = _to_feature_matrix(features)
    return pa.array(
        sum((tree.leaf_values(matrix) for tree in trees), np.zeros(len(matrix)))
    )


def _to_feature_matrix(features: pa.StructArray) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in features.flatten()]
    )
