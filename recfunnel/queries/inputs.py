"""Input loaders and union helpers shared by the queries."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recfunnel.operators.embeddings import get_latest_vectors, filter_valid_embeddings
from recfunnel.operators.feature_views import VIEWS, FeatureView
from recfunnel.operators.ranker import Ranker
from recfunnel.operators.towers import TOWERS, TowerConfig
from recfunnel.sources.endpoints import Folder
from recfunnel.sources.tables import read_table, table_path


def get_feature_sources(data_dir: str) -> dict[FeatureView, Folder]:
    """Map each feature view to its source folder."""
    return {view: Folder(table_path(data_dir, view.source)) for view in VIEWS}


def read_stored_embeddings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid user embeddings and the latest valid embedding for each item."""
    users_df, items_df = (
        read_table(spark, data_dir, name) for name in ("user_vectors", "item_vectors")
    )
    return filter_valid_embeddings(users_df), get_latest_vectors(items_df).select(
        "item_id", "embedding"
    )


def read_impression_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item pairs from the logged impressions."""
    return (
        read_table(spark, data_dir, "ranking_examples")
        .select("user_id", "item_id")
        .distinct()
    )


def load_saved_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    """Load the ranker saved in ``data_dir``."""
    return Ranker.load(spark, table_path(data_dir, "ranker_trees"))


def union_by_entity(build_df: Callable[[FeatureView], DataFrame]) -> DataFrame:
    """Union the DataFrames built for each feature view, labelled with an ``entity`` column."""
    return _union_with_label(
        "entity", {view.entity: view.without_prefix(build_df(view)) for view in VIEWS}
    )


def union_by_view(build_df: Callable[[FeatureView], DataFrame]) -> DataFrame:
    """Union the DataFrames built for each feature view, labelled with a ``feature_view`` column."""
    return _union_with_label(
        "feature_view",
        {view.name: view.without_prefix(build_df(view)) for view in VIEWS},
    )


def union_by_tower(build_df: Callable[[TowerConfig], DataFrame]) -> DataFrame:
    """Union the DataFrames built for each tower, labelled with an ``entity`` column."""
    return _union_with_label(
        "entity",
        {t.entity: build_df(t).withColumnRenamed(t.key, "entity_id") for t in TOWERS},
    )


def _union_with_label(label_col: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
