"""First-stage retrieval queries: nearest-neighbor search and its evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recfunnel.functions.vectors import squared_unit_distance
from recfunnel.kernels.nearest import DOT, SQUARED_L2
from recfunnel.operators.clustering import fit_kmeans
from recfunnel.operators.contrastive import positive_pairs
from recfunnel.operators.embeddings import with_similarity
from recfunnel.operators.joins import lookup_join
from recfunnel.operators.requests import CANDIDATE_LIMITS
from recfunnel.operators.retrieval_metrics import hit_rates, recall_report
from recfunnel.operators.search import (
    find_approximate_neighbors,
    find_exact_neighbors,
    build_neighbor_graph,
)
from recfunnel.plans.indexing import ItemIndex, add_vectors
from recfunnel.queries.catalog import index_append
from recfunnel.queries.inputs import read_impression_pairs, read_stored_embeddings
from recfunnel.queries.towers import item_tower_encode, user_tower_encode
from recfunnel.sources.tables import read_table, write_table
from recfunnel.workspace import new_scratch_path, pin


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity and squared L2 distance per impression pair; null if either embedding is missing."""
    pairs_df = with_similarity(
        read_impression_pairs(spark, data_dir), *read_stored_embeddings(spark, data_dir)
    )
    cosine = col("similarity")
    return pairs_df.select(
        "user_id",
        "item_id",
        cosine.alias("cosine"),
        squared_unit_distance(cosine).alias("squared_l2"),
    )


def exact_topk_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each user's 100 most similar items with exact search."""
    users_df, items_df = read_stored_embeddings(spark, data_dir)
    neighbors_df = find_exact_neighbors(
        users_df, "user_id", items_df, "item_id", CANDIDATE_LIMITS.default
    )
    return neighbors_df.withColumnRenamed("rank", "retrieval_rank")


def ann_topk_retrieval(
    spark: SparkSession, data_dir: str, effort: float | None = None
) -> DataFrame:
    """Retrieve each user's top 100 items with ANN search. If omitted, ``effort`` is calibrated over all users."""
    users_df, items_df = read_stored_embeddings(spark, data_dir)
    neighbors_df = find_approximate_neighbors(
        users_df, "user_id", items_df, "item_id", CANDIDATE_LIMITS.default, effort
    )
    return neighbors_df.withColumnRenamed("rank", "retrieval_rank")


def ann_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's approximate top ten items with the exact top ten at three search effort levels."""
    return recall_report(*read_stored_embeddings(spark, data_dir))


def item_neighbor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's 32 approximate nearest neighbors, excluding itself, for similar-item recommendations."""
    return build_neighbor_graph(read_stored_embeddings(spark, data_dir)[1], "item_id")


def index_cell_clustering(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster items into index cells with k-means, writing ``centres`` and ``members`` under ``output``."""
    items_df = pin(read_stored_embeddings(spark, data_dir)[1])
    path = output or new_scratch_path(spark, "cells")
    model = fit_kmeans(items_df, items_df.count())
    model.centre_table(spark).write.parquet(f"{path}/centres")
    members_df = write_table(model.assign(items_df), f"{path}/members")
    return members_df.select("item_id", "cell", "cell_size", "squared_distance")


def index_cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index and return each non-empty cell's size and angular radius to help detect skew."""
    path = new_scratch_path(spark, "index")
    add_vectors(read_table(spark, data_dir, "item_vectors"), path)
    return (
        ItemIndex(spark, path)
        .cells()
        .cell_table()
        .filter("cell_size > 0")
        .drop("direction")
    )


def index_search_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 100 approximate nearest entries in the append-only index and resolve them to item IDs."""
    users_df = read_stored_embeddings(spark, data_dir)[0]
    entries_df = index_append(spark, data_dir)
    hits_df = find_approximate_neighbors(
        users_df,
        "user_id",
        entries_df,
        "item_idx",
        CANDIDATE_LIMITS.default,
        metric=SQUARED_L2,
    )
    resolved_df = lookup_join(
        hits_df, entries_df.select("item_idx", "item_id"), "item_idx"
    )
    return resolved_df.select(
        "user_id", col("rank").alias("hit_rank"), "item_idx", "item_id", "squared_l2"
    )


def two_tower_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all user profiles and item texts with the saved towers and write 100 candidates per user."""
    users_df = user_tower_encode(spark, data_dir)
    items_df = item_tower_encode(spark, data_dir)
    candidates_df = find_approximate_neighbors(
        users_df, "user_id", items_df, "item_id", CANDIDATE_LIMITS.default, metric=DOT
    )
    return write_table(
        candidates_df.withColumnRenamed("rank", "retrieval_rank"),
        new_scratch_path(spark, "candidates"),
    )


def retrieval_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of positive user-item pairs at k = 10, 100, 500 and 1000."""
    return hit_rates(
        positive_pairs(read_table(spark, data_dir, "user_events")),
        *read_stored_embeddings(spark, data_dir),
    )
