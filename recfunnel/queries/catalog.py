"""Queries for validating requests and catalog updates and for maintaining the vector index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from recfunnel.functions.clock import timestamp_literal
from recfunnel.operators import catalog, embeddings, requests
from recfunnel.plans.indexing import (
    ItemIndex,
    add_vectors,
    append_batches,
    get_entry_table,
    classify_upsert_outcomes,
)
from recfunnel.queries.calendar import SECOND_WEEK
from recfunnel.sources.tables import read_table, write_table
from recfunnel.workspace import new_scratch_path


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with defaults applied and its rejection reason, if any."""
    return requests.validate_requests(
        read_table(spark, data_dir, "recommend_requests")
    ).drop("requested_at")


def request_index_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the index had enough items to serve each valid request when it was made."""
    requests_df = read_table(spark, data_dir, "recommend_requests")
    return requests.get_index_status(
        requests_df, read_table(spark, data_dir, "item_vectors")
    )


def item_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected catalog updates and their reasons to ``output``, and return a per-batch validation report."""
    updates = read_table(spark, data_dir, "catalog_updates")
    catalog.get_rejected_updates(updates).write.parquet(
        output or new_scratch_path(spark, "rejected-items")
    )
    return catalog.build_batch_report(updates)


def item_batch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate items within each batch of catalog updates."""
    return catalog.deduplicate_within_batches(
        read_table(spark, data_dir, "catalog_updates")
    )


def item_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a mapping from each catalog item id to a dense integer index."""
    dictionary = catalog.build_id_dictionary(
        read_table(spark, data_dir, "catalog_updates")
    )
    return write_table(dictionary, new_scratch_path(spark, "item-dictionary"))


def vector_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize each item vector, or report why it cannot be normalized."""
    vectors = read_table(spark, data_dir, "item_vectors")
    return embeddings.normalize_embeddings(
        vectors.select("vector_seq", "item_id", "embedding")
    )


def index_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the index size and reconcile the index against the input vectors and the catalog."""
    vectors = read_table(spark, data_dir, "item_vectors")
    return embeddings.build_index_health_report(
        vectors, read_table(spark, data_dir, "catalog_updates")
    )


def index_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all item vectors into a new index and return its contents."""
    location = new_scratch_path(spark, "index")
    add_vectors(read_table(spark, data_dir, "item_vectors"), location)
    return (
        ItemIndex(spark, location)
        .read()
        .drop("first_run")
        .withColumnRenamed("version", "vector_seq")
    )


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the first week's vectors, upsert the later ones, and return each item with its upsert outcome."""
    vectors = read_table(spark, data_dir, "item_vectors")
    location = new_scratch_path(spark, "index")
    index = ItemIndex(spark, location)
    in_first_week = col("received_at") < timestamp_literal(SECOND_WEEK)
    add_vectors(vectors.filter(in_first_week), location)
    before = index.read()
    add_vectors(vectors.filter(~in_first_week), location, run_no=2)
    merged = classify_upsert_outcomes(before, index.read())
    return merged.select(
        "item_id", "outcome", col("version").alias("vector_seq"), "embedding"
    )


def index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an append-only index in two runs: all batches through the last one of the first week, then the rest."""
    vectors = read_table(spark, data_dir, "item_vectors")
    location = new_scratch_path(spark, "entries")
    first_week = vectors.filter(col("received_at") < timestamp_literal(SECOND_WEEK))
    in_first_run = (
        col("batch_id") <= first_week.agg(zeroifnull(F.max("batch_id"))).first()[0]
    )
    for batch_filter in (in_first_run, ~in_first_run):
        append_batches(vectors.filter(batch_filter), location)
    return get_entry_table(spark, location).read()
