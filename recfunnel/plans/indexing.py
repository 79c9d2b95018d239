"""The persistent item index and its ingestion jobs."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from recfunnel.functions.vectors import is_valid_vector, unit_vector
from recfunnel.operators.catalog import is_valid_update
from recfunnel.operators.embeddings import get_latest_vectors
from recfunnel.operators.ordering import add_row_numbers
from recfunnel.operators.requests import CANDIDATE_LIMITS
from recfunnel.operators.search import TARGET_RECALL, CellIndex
from recfunnel.operators.tower_inputs import build_text_inputs
from recfunnel.operators.towers import ITEM_TOWER, encode
from recfunnel.plans.stored_cells import StoredCells
from recfunnel.sources.versioned import CommitLog, UpsertTable, VersionedTable
from recfunnel.workspace import passing_pins, pin, run_concurrently

log = logging.getLogger(__name__)


class IngestStats(NamedTuple):
    """Counts of input rows that passed and failed validation during ingestion."""

    accepted: int
    rejected: int


class ItemIndex:
    """Stores one unit vector per item, keeping the highest ``version``. ``item_idx`` and ``first_run`` never change.

    Items are numbered consecutively from 0, ordered by the run in which they first appeared and their first position
    in it. Ids are integers or strings, as determined by the first run. All versions in an index should come from one
    sequence, because conflicts between an item's precomputed vector and its catalog text are resolved by version alone.

    The initial items are clustered into search cells, and later items are assigned to the existing cells. Once the
    index has grown severalfold, call ``build_cells`` to recluster it and reduce the search cost.

    Passing ``users`` (with ``user_id`` and a valid ``embedding``) to a write tunes the search effort on all of them.
    After any other write, searches probe every cell until ``tune`` is called.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.item_log = CommitLog(spark, f"{location}/items")
        self.stored_cells = StoredCells(spark, f"{location}/cells")

    def read(self) -> DataFrame:
        """Return a snapshot of the current items that is unaffected by later writes."""
        return self._table().read()

    def upsert(
        self,
        items: DataFrame,
        version_column: str,
        run_no: int = 1,
        users: DataFrame | None = None,
    ) -> None:
        """Upsert ``items``: one row per ``item_id``, with ``first_seq``, the ``version_column`` and ``embedding``."""
        if not self._merge(
            items.select(
                "item_id",
                "first_seq",
                col(version_column).alias("version"),
                "embedding",
            ),
            run_no,
        ):
            self.build_cells(users)
        elif users is not None:
            self.tune(users)

    @passing_pins()
    def _merge(self, items: DataFrame, run_no: int) -> bool:
        """Commit the new and updated ``items``. Return whether the stored cells were also updated incrementally."""
        items = pin(items)
        table = self._table(items)
        existing = table.read(wanted=items).select(
            "item_id", "item_idx", "first_run", col("version").alias("stored")
        )
        new_items = items.join(existing, "item_id", "left_anti").select(
            "item_id", "first_seq", lit(run_no).alias("first_run")
        )
        numbered = add_row_numbers(
            new_items,
            ["first_seq", "item_id"],
            "item_idx",
            table.next_number("item_idx"),
        )
        id_mapping = numbered.drop("first_seq").unionByName(
            existing, allowMissingColumns=True
        )
        changed = items.join(id_mapping, "item_id", "left").filter(
            "stored IS NULL OR version > stored"
        )

        # Searches read only the cells. If a job stopped between the two commits, the cells are stale and get rebuilt.
        cells_in_sync = (
            self.stored_cells.state() == self._state() and not self.cells().is_empty
        )
        changed = pin(changed) if cells_in_sync else changed
        table.upsert(changed)
        if cells_in_sync:
            self.stored_cells.upsert(changed, self._state())
        return cells_in_sync

    @passing_pins()
    def build_cells(self, users: DataFrame | None = None) -> None:
        """Recluster the current items and replace the stored cells."""
        index = self._new_cells()
        if users is not None:
            index = index.tuned(users, "user_id", k=CANDIDATE_LIMITS.default)
        self.stored_cells.replace(index, self._state())

    def tune(
        self,
        users: DataFrame,
        recall: float = TARGET_RECALL,
        k: int = CANDIDATE_LIMITS.default,
    ) -> float:
        """Store and return the minimum effort that reaches the mean ``recall`` at ``k`` for ``users``."""
        index = self.cells().tuned(users, "user_id", recall, k)
        if self.stored_cells.state():
            self.stored_cells.set_effort(index.effort)
        else:
            self.stored_cells.replace(index, self._state())
        return index.effort

    def cells(self) -> CellIndex:
        """Return the searchable index as of the last completed write."""
        return self.stored_cells.read() or self._new_cells()

    def _new_cells(self) -> CellIndex:
        return CellIndex.build(
            self.read(), "item_id", CANDIDATE_LIMITS.greatest, carried=["version"]
        )

    def _state(self) -> str:
        return f"after{len(self.item_log.names())}"

    def _table(self, incoming: DataFrame | None = None) -> UpsertTable:
        live_paths = self.item_log.live()
        schema_source = (
            self.spark.read.parquet(live_paths[-1]) if live_paths else incoming
        )
        id_type = (
            "string"
            if schema_source is not None
            and ("item_id", "string") in schema_source.dtypes
            else "bigint"
        )
        schema = f"item_id {id_type}, item_idx bigint, first_run int, version bigint, embedding array<float>"
        return UpsertTable(
            self.spark, self.item_log.path, schema, ["item_id"], ["version"]
        )


def add_vectors(
    item_vectors: DataFrame,
    location: str,
    run_no: int = 1,
    users: DataFrame | None = None,
) -> IngestStats:
    """L2-normalize precomputed vectors and upsert them into the index at ``location``, skipping invalid ones."""
    spark = item_vectors.sparkSession
    index = ItemIndex(item_vectors.sparkSession, location)
    items = get_latest_vectors(item_vectors).withColumn(
        "embedding", unit_vector("embedding", "float")
    )
    stats, _ = run_concurrently(
        spark,
        lambda: _compute_ingest_stats(
            item_vectors, is_valid_vector("embedding"), "vectors"
        ),
        lambda: index.upsert(items, "vector_seq", run_no, users),
    )
    return stats


def ingest_items(
    updates: DataFrame,
    weights: DataFrame,
    location: str,
    run_no: int = 1,
    users: DataFrame | None = None,
) -> IngestStats:
    """Embed catalog updates with the saved item tower and upsert them into the index at ``location``."""
    stats = _compute_ingest_stats(updates, is_valid_update(), "catalog updates")
    if stats.accepted:
        items = encode(build_text_inputs(updates), weights, ITEM_TOWER)
        ItemIndex(updates.sparkSession, location).upsert(
            items, "update_seq", run_no, users
        )
    return stats


def classify_upsert_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each item in the ``after`` snapshot with its upsert ``outcome``: inserted, updated or kept."""
    previous_version = col("earlier_version")
    outcome = (
        when(previous_version.isNull(), "inserted")
        .when(col("version") > previous_version, "updated")
        .otherwise("kept")
    )
    joined = after.join(
        before.select("item_id", col("version").alias("earlier_version")),
        "item_id",
        "left",
    )
    return joined.withColumn("outcome", outcome).drop("earlier_version")


def get_entry_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the append-only index table, where an item has a numbered entry for each batch that contained it."""
    schema = "item_idx bigint, batch_id bigint, item_id bigint, vector_seq bigint, embedding array<float>"
    return VersionedTable(spark, location, schema)


def append_batches(item_vectors: DataFrame, location: str) -> None:
    """Append batches to the entry table, continuing its ``item_idx`` sequence.

    Replaying rows is idempotent. If more rows arrive for an existing batch, its new items and newer vectors are
    appended as separate entries.
    """
    table = get_entry_table(item_vectors.sparkSession, location)
    join_keys = ["batch_id", "item_id"]
    incoming = get_latest_vectors(item_vectors, "batch_id")
    existing = table.read()
    already_ingested = [
        *(incoming[key].eqNullSafe(existing[key]) for key in join_keys),
        incoming.vector_seq <= existing.vector_seq,
    ]
    new_entries = incoming.join(existing, already_ingested, "left_anti")
    numbered = add_row_numbers(
        new_entries,
        ["batch_id", "first_seq"],
        "item_idx",
        table.next_number("item_idx"),
    )
    table.append(numbered.withColumn("embedding", unit_vector("embedding", "float")))


def _compute_ingest_stats(df: DataFrame, is_valid: Column, label: str) -> IngestStats:
    accepted, total = df.agg(count_if(is_valid), count("*")).first()
    log.info("Accepted %d %s and rejected %d", accepted, label, total - accepted)
    return IngestStats(accepted, total - accepted)
