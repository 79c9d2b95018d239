"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from recfunnel.operators.joins import lookup_join
from recfunnel.workspace import pin


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the component's minimum id) for every linked document except the roots.

    ``links_df`` holds undirected edges as ``doc_id`` and ``other_id``. Duplicate edges, self-loops and edges with a
    null endpoint are ignored. The iteration count is logarithmic in the component size, and no step collects all of a
    document's neighbours in a single task.
    """
    id_cols = ("doc_id", "other_id")
    edges_df = links_df.select(
        greatest(*id_cols).alias("child"), least(*id_cols).alias("parent")
    )
    edges_df = pin(edges_df.filter(col("child") != col("parent")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = pin(_small_star(pin(_large_star(edges_df))))
    return edges_df.select(
        col("child").alias("doc_id"), col("parent").alias("component_id")
    )


def _min_parents(edges_df: DataFrame, join_key: str) -> DataFrame:
    return (
        edges_df.groupBy("child")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("child", join_key)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Run a large-star step: reconnect each child to its parent's minimum parent, if there is one."""
    joined_df = lookup_join(edges_df, _min_parents(edges_df, "parent"), "parent")
    return joined_df.select("child", coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Run a small-star step: connect each child and its other parents to the child's minimum parent."""
    child = when(col("parent") == col("least"), col("child")).otherwise(col("parent"))
    joined_df = lookup_join(edges_df, _min_parents(edges_df, "child"), "child", "inner")
    return joined_df.select(
        child.alias("child"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "child")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees_df.filter((col("is_child") == 1) & (col("edges") > 1)).count() == 0
