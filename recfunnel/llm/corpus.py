"""Shared helpers for corpus operators: reading texts, applying text kernels and joining side tables."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from recfunnel.llm.kernels.text import iter_text_slices
from recfunnel.operators.joins import lookup_join
from recfunnel.sources.tables import write_table, table_path
from recfunnel.workspace import (
    get_core_count,
    new_scratch_path,
    get_task_count,
    use_small_arrow_batches,
)

# Broadcast threshold for side tables. The size estimate includes a fixed overhead of ROW_BYTES per row.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 64


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_single_file(table: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a single-file table across all cores, since it may have too few row groups to read in parallel."""
    spark = table.sparkSession
    return (
        table.repartition(get_task_count(spark), key)
        if len(table.inputFiles()) == 1 < get_core_count(spark)
        else table
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def select_valid_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    return docs_df.where(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def materialize_to_storage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so that later scans benefit from column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession, purpose))


def join_side_table(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialised ``table`` of scalar columns to a large or wide ``rows`` DataFrame.

    The table's size is estimated first. A small table is broadcast to avoid shuffling ``rows``. A large one uses a
    shuffle join in which Spark can split skewed keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    col_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    estimated_bytes = (
        table.agg(F.sum(sum(col_sizes, lit(ROW_BYTES).cast("long")))).first()[0] or 0
    )
    if estimated_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), keys, how)
    return lookup_join(rows, table, keys, how)


def deterministic_sample(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by the hash of ``keys``, so the result is independent of partitioning and retries."""
    return df.orderBy(xxhash64(*keys), *keys).limit(limit)


def apply_text_kernel(
    text: Column | str, kernel: Callable[[pa.Array], Sequence], fields: str
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF and return a struct column with the DDL schema ``fields``.

    The kernel receives batches of about 1 MB of complete texts, with nulls replaced by empty strings.
    """
    use_small_arrow_batches(SparkSession.active())
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def run_kernel(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_fields))]
        for batch_slice in iter_text_slices(texts):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(kernel(texts[batch_slice]), arrow_fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it for a filter.
    return arrow_udf(run_kernel, schema).asNondeterministic()(null_to_empty(text))
