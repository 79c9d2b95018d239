"""Pack tokenised documents into training sequences with minimal padding and balanced compute cost."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from recfunnel.kernels.arrays import iter_key_groups
from recfunnel.llm.corpus import null_to_empty
from recfunnel.llm.kernels.tokens import TokenEncoder
from recfunnel.workspace import get_task_count, use_small_arrow_batches

PIECE_INT_COLUMNS = ["start", "length", "doc_tokens", "sequence_id", "offset"]

# Number of low bits in a sequence id that hold the index within its pool. The high bits hold the pool id.
POOL_SHIFT = 32

# Added to each document's size when sizing pools, so the row count per pool is bounded even for empty documents.
DOCUMENT_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class AttentionCost:
    """Training cost model for a piece with attention restricted to itself, in units of dense-layer cost per token.

    Causal attention over n tokens adds n² / (12 × model width). The default assumes a width of 1,024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def of(self, length: int | np.ndarray) -> float | np.ndarray:
        """Return the cost of a piece of ``length`` tokens."""
        return self.linear * length + self.quadratic * length * length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    cost_model: AttentionCost = AttentionCost(),
    pool_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenise ``text``, append ``eos_id`` to each document, and pack into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens, ``length``,
    ``sequence_id`` (unique but not consecutive), ``offset`` within the sequence, ``cost``, and ``ids`` as
    little-endian 32-bit integers.

    Documents are hash-partitioned into pools of about ``pool_bytes``, each packed independently. This single shuffle
    mixes the sources and makes the result deterministic regardless of input partitioning or task retries. Unused
    capacity is less than one sequence per pool. Null or empty texts produce only ``eos_id``, and long texts are split
    across sequences. All rows are packed, including duplicates and rows with a null id. Length ties are broken by
    ``doc_id``. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold a token")
    use_small_arrow_batches(spark := docs.sparkSession)
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + DOCUMENT_OVERHEAD_BYTES)).first()[0] or 1
    )
    pooled = texts.withColumn(
        "pool", pmod(xxhash64("doc_id", "text"), math.ceil(total_bytes / pool_bytes))
    )
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in iter_key_groups(batches, "pool"):
            # Store the encoder on the broadcast value so this worker reuses it and its cache across the job's tasks.
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = TokenEncoder(
                    tokenizer_bc.value["definition"]
                )
            ids, offsets = tokenizer_bc.value["encoder"].encode(
                pool["text"].combine_chunks()
            )
            yield _pack_pool(
                pool,
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                capacity,
                cost_model,
            )

    int_fields = ", ".join(f"{name} long" for name in PIECE_INT_COLUMNS)
    schema = f"doc_id {texts.dtypes[0][1]}, {int_fields}, cost double, ids binary"
    num_partitions = get_task_count(spark)
    partitioned = pooled.repartitionById(
        num_partitions, (col("pool") % num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("pool", "doc_id", "text").mapInArrow(
        pack_pools, schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: unpadded ``ids``, ``cost``, and piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("cost").alias("cost")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    lengths = col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", ids.alias("ids"), "cost", doc_ids, lengths)


def place_pieces(
    lengths: list[int], capacity: int, cost_model: AttentionCost
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack documents into the minimum number of sequences, yielding (doc index, start, length, sequence index, offset).

    Greedily assigns the longest pending document to the lowest-cost sequence it fits in. If it fits in none, it is
    split to fill the sequence with the most free space, and the remainder is requeued.
    """
    pending = sorted((-length, doc_idx, 0) for doc_idx, length in enumerate(lengths))
    space_heap = [
        (-capacity, 0.0, seq_idx)
        for seq_idx in range(math.ceil(sum(lengths) / capacity))
    ]
    cost_heap = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        length = -neg_length
        # Lengths are non-increasing, so a sequence that can fit this document can also fit any later one.
        while space_heap and -space_heap[0][0] >= length:
            neg_free_space, seq_cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_idx, -neg_free_space))
        if cost_heap:
            seq_cost, seq_idx, free_space = heapq.heappop(cost_heap)
        else:
            neg_free_space, seq_cost, seq_idx = heapq.heappop(space_heap)
            free_space = -neg_free_space
            heapq.heappush(pending, (free_space - length, doc_idx, start + free_space))
            length = free_space
        yield doc_idx, start, length, seq_idx, capacity - free_space
        if free_space > length:
            heapq.heappush(
                space_heap,
                (length - free_space, seq_cost + cost_model.of(length), seq_idx),
            )


def _pack_pool(
    pool: pa.Table,
    ids: np.ndarray,
    lengths: np.ndarray,
    capacity: int,
    cost_model: AttentionCost,
) -> pa.RecordBatch:
    doc_idx, start, length, seq_idx, offset = np.array(
        list(place_pieces(lengths.tolist(), capacity, cost_model))
    ).T
    piece_starts = (np.cumsum(lengths) - lengths)[doc_idx] + start
    pieces = [
        ids[begin:end].tobytes()
        for begin, end in zip(piece_starts.tolist(), (piece_starts + length).tolist())
    ]
    int_columns = [
        start,
        length,
        lengths[doc_idx],
        (pool["pool"][0].as_py() << POOL_SHIFT) + seq_idx,
        offset,
    ]
    columns = [
        pool["doc_id"].combine_chunks().take(doc_idx),
        *int_columns,
        cost_model.of(length).astype(float),
        pieces,
    ]
    return pa.record_batch(columns, ["doc_id", *PIECE_INT_COLUMNS, "cost", "ids"])
