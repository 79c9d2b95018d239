"""Readers and writers for plain Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from recfunnel.schemas import TABLE_SCHEMAS, TOWER_WEIGHTS_SCHEMA
from recfunnel.sources.files import is_file


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tower_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read the two-tower model weights saved at ``path``."""
    return spark.read.schema(TOWER_WEIGHTS_SCHEMA).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    return stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a single file, or a directory's existing and new files, in micro-batches of about ``batch_bytes``."""
    if is_file(spark, path):
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).format(file_format).load(path, **options)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and read it back. Fails if the table already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
