"""Validate and deduplicate stored embeddings, and compute their similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from recfunnel.functions.vectors import (
    dot,
    is_valid_vector,
    norm,
    unit_vector,
    vector_status,
)
from recfunnel.operators.catalog import is_valid_update
from recfunnel.operators.joins import lookup_join


def filter_valid_embeddings(vectors: DataFrame) -> DataFrame:
    """Return the rows whose ``embedding`` is finite and non-zero."""
    return vectors.filter(is_valid_vector("embedding"))


def normalize_embeddings(vectors: DataFrame) -> DataFrame:
    """Replace ``embedding`` with its ``status``, ``norm`` and ``unit_vector``; the last two are null unless finite."""
    is_finite = col("status").isin("ok", "zero")
    derived_columns = {
        "norm": when(is_finite, norm("embedding")),
        "unit_vector": when(is_finite, unit_vector("embedding", "float")),
    }
    return (
        vectors.withColumn("status", vector_status("embedding"))
        .withColumns(derived_columns)
        .drop("embedding")
    )


def get_latest_vectors(item_vectors: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest valid ``embedding``, its ``vector_seq`` and the ``first_seq`` per item and any ``group_cols``.

    A newer invalid vector does not overwrite a valid one.
    """
    return (
        filter_valid_embeddings(item_vectors)
        .groupBy(*group_cols, "item_id")
        .agg(
            F.min("vector_seq").alias("first_seq"),
            F.max("vector_seq").alias("vector_seq"),
            max_by("embedding", "vector_seq").alias("embedding"),
        )
    )


def with_vectors(
    df: DataFrame, vectors: DataFrame, key: str, prefix: str, how: str = "left"
) -> DataFrame:
    """Join ``vectors`` on ``key``, adding the embedding as ``<prefix>_vector`` and its norm as ``<prefix>_norm``."""
    lookup = vectors.select(
        key,
        col("embedding").alias(f"{prefix}_vector"),
        norm("embedding").alias(f"{prefix}_norm"),
    )
    return lookup_join(df, lookup, key, how)


def with_similarity(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    item_key: str = "item_id",
    how: str = "left",
) -> DataFrame:
    """Add the cosine ``similarity`` of each pair's embeddings. In a left join, it is null if either is missing."""
    joined = with_vectors(
        with_vectors(pairs, users, "user_id", "user", how), items, item_key, "item", how
    )
    cosine = try_divide(
        dot("user_vector", "item_vector"), col("user_norm") * col("item_norm")
    )
    return joined.select(*pairs.columns, cosine.alias("similarity"))


def build_index_health_report(
    item_vectors: DataFrame, catalog_updates: DataFrame
) -> DataFrame:
    """Return a single-row report reconciling an index built from ``item_vectors`` with its input and the catalog."""
    vector_rows = item_vectors.select(
        "item_id",
        is_valid_vector("embedding").alias("usable"),
        lit(False).alias("listed"),
    )
    catalog_rows = catalog_updates.filter(is_valid_update()).select(
        "item_id", lit(True).alias("listed")
    )
    item_stats = (
        vector_rows.unionByName(catalog_rows, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            count_if("usable").alias("good"),
            count_if(~col("usable")).alias("bad"),
            bool_or("listed").alias("listed"),
        )
    )
    is_indexed = col("good") > 0
    return item_stats.agg(
        count_if(is_indexed).alias("indexed_items"),
        zeroifnull(F.sum("bad")).alias("unusable_vectors"),
        (zeroifnull(F.sum("good")) - count_if(is_indexed)).alias("replaced_vectors"),
        count_if(col("listed") & ~is_indexed).alias("missing_items"),
        count_if(is_indexed & ~col("listed")).alias("unlisted_items"),
    )
