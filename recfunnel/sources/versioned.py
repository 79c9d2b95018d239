"""Versioned Parquet tables with atomic commits.

Each commit is written to its own directory and then published by creating an empty marker file. Readers ignore the
uncommitted output of a failed job, and a DataFrame keeps reading the snapshot that it was created from.
Files are never overwritten or deleted. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import StructType

from recfunnel.operators.ordering import latest_per_key
from recfunnel.sources.files import create_marker, list_names

COMMIT_COLUMN = "commit"


class CommitLog:
    """Log of the completed commits under a path. Commits are named ``<number>-<full or part>-<random>-<label>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def names(self, label: str = "*") -> list[str]:
        """List commit names, oldest first, optionally filtered by ``label``."""
        return list_names(self.spark, f"{self.path}/_commits/*-{label}")

    def live(self) -> list[str]:
        """Return the directories of the current snapshot: the latest full commit, if any, and all later commits."""
        commit_names = self.names()
        start = max(
            (index for index, name in enumerate(commit_names) if "-full-" in name),
            default=0,
        )
        return [self.folder(name) for name in commit_names[start:]]

    def folder(self, commit_name: str) -> str:
        """Return the data directory of a commit."""
        return f"{self.path}/{COMMIT_COLUMN}={commit_name}"

    @contextmanager
    def commit(self, full: bool = False, label: str = "rows") -> Iterator[str]:
        """Yield the name of a new commit and publish it if the block exits without an exception."""
        commit_names = self.names()
        commit_no = int(commit_names[-1].partition("-")[0]) + 1 if commit_names else 0
        commit_name = f"{commit_no:010d}-{'full' if full else 'part'}-{uuid.uuid4().hex[:12]}-{label}"
        yield commit_name
        create_marker(self.spark, f"{self.path}/_commits/{commit_name}")


class VersionedTable:
    """A table that supports atomic appends and full overwrites.

    Without a ``schema``, rows are written as is and the table cannot be read until after the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.log = CommitLog(spark, path)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(self.log.live()).drop(COMMIT_COLUMN)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        with self.log.commit(full=True) as commit_name:
            self._conform(df).write.save(self.log.folder(commit_name), self.file_format)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``. A ``label`` makes the write idempotent: it is skipped if that label is already committed."""
        if label is None or not self.log.names(label):
            with self.log.commit(label=label or "rows") as commit_name:
                self._conform(df).write.save(
                    self.log.folder(commit_name), self.file_format
                )

    def next_number(self, column: str) -> int:
        """Return the maximum value of ``column`` plus one, or 0 if the table is empty."""
        commit_dirs = self.log.live()
        return (
            self._scan(commit_dirs).agg(zeroifnull(F.max(column) + 1)).first()[0]
            if commit_dirs
            else 0
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            return df
        return df.select(
            *[
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ]
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = self.schema and f"{self.schema}, {COMMIT_COLUMN} string"
        if paths:
            return self.spark.read.load(
                list(paths), self.file_format, schema, basePath=self.log.path
            )
        if schema is None:
            raise LookupError(f"Nothing has been written to {self.log.path}")
        return _create_empty_df(self.spark, schema)


class UpsertTable(VersionedTable):
    """A merge-on-read table that keeps the highest ``version`` of each key, breaking ties by the latest commit.

    An upsert writes only the incoming rows, so its cost is independent of the table size. Reads deduplicate by key,
    and the table is compacted into a single commit once it has more than ``max_commits`` live commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        max_commits: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.version = version
        self.max_commits = max_commits

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. Pass ``wanted`` to read only its keys and avoid shuffling the others."""
        commit_dirs = self.log.live()
        df = self._scan(commit_dirs)
        if wanted is not None:
            df = df.join(wanted.select(*self.keys), list(self.keys), "left_semi")
        if len(commit_dirs) > 1:
            df = latest_per_key(df, self.keys, [*self.version, COMMIT_COLUMN])
        return df.drop(COMMIT_COLUMN)

    def upsert(
        self, df: DataFrame, ledgers: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Upsert ``df``, which must have unique keys, and append to the named ``ledgers`` in the same commit."""
        with self.log.commit() as commit_name:
            self._conform(df).write.parquet(self.log.folder(commit_name))
            for ledger_name, entries in (ledgers or {}).items():
                entries.write.parquet(f"{self.log.path}/{ledger_name}/{commit_name}")
        if len(self.log.live()) > self.max_commits:
            self.replace(self.read())

    def ledger(self, ledger_name: str, schema: str) -> DataFrame:
        """Read all committed entries of a ledger, an append-only side table written by ``upsert``."""
        ledger_dir = f"{self.log.path}/{ledger_name}"
        commit_names = set(self.log.names()).intersection(
            list_names(self.spark, f"{ledger_dir}/*")
        )
        if not commit_names:
            return _create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{ledger_dir}/{name}" for name in sorted(commit_names)]
        )


class DatePartitionedTable(VersionedTable):
    """A date-partitioned table with dynamic partition overwrite: a write replaces only the dates that it contains."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        super().__init__(spark, path, schema)
        self.date_column = date_column

    def read(self) -> DataFrame:
        """Read the latest version of each date partition. Filters on the date column prune partitions."""
        latest_partitions = {}
        for commit_dir in self.log.live():
            for partition in list_names(
                self.spark, f"{commit_dir}/{self.date_column}=*"
            ):
                latest_partitions[partition] = f"{commit_dir}/{partition}"
        return self._scan(list(latest_partitions.values())).drop(COMMIT_COLUMN)

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``."""
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        writer = (
            self._conform(df)
            .hint("rebalance", self.date_column)
            .write.partitionBy(self.date_column)
        )
        with self.log.commit() as commit_name:
            writer.parquet(self.log.folder(commit_name))


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")
