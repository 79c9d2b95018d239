"""Shingle sets of a corpus and an inverted index of the shingles shared between documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    struct,
    xxhash64,
)

from recfunnel.llm.corpus import (
    select_valid_texts,
    join_side_table,
    materialize_to_storage,
)
from recfunnel.llm.kernels import text
from recfunnel.operators.joins import lookup_join
from recfunnel.workspace import pin, get_task_count

WORD_BYTE_TABLE = text.make_translation_table({b" \t\n\v\f\r": 0}, default=1)

# Approximate number of postings that a task sorts at a time.
POSTINGS_PER_BUCKET = 1 << 20

# At most this many of the longest posting lists are split across all buckets. Each adds 24 bytes to the broadcast.
MAX_SPLIT_LISTS = 1 << 19

_SHINGLE_STATS_SCHEMA = (
    "doc_id long, text_hash long, digest binary, shingle long, count long"
)
_POSTING_LISTS_SCHEMA = (
    "list_id long, length long, anchor long, weight long, members array<long>"
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and each text's offset into it."""
    data, offsets = text.to_utf8_buffer(texts, b" ")
    starts, ends = text.find_runs(text.translate(data, WORD_BYTE_TABLE).view(bool))
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that one with fewer than `width` words yields a single, shorter shingle.
    hashes = np.insert(
        text.hash_spans(text.fold_case(data), starts, ends),
        word_offsets[1:].repeat(width),
        0,
    )
    rolling_hashes = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + hashes[i : i + len(rolling_hashes)]
        )
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = rolling_hashes[
        text.concat_ranges(
            word_offsets[:-1] + width * np.arange(len(word_counts)), counts
        )
    ]
    return text.distinct_per_segment(
        text.splitmix64(shingles).view(np.int64),
        np.concatenate([[0], np.cumsum(counts)]),
    )


@dataclass(frozen=True)
class ShingleIndex:
    """Inverted index over the distinct shingle sets of a corpus.

    ``members`` has ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same non-empty shingle set.
    Only these canonical documents are indexed.

    ``lists`` has one row per canonical document and shared posting list: ``doc_id``, ``list_id``, the list's
    ``length``, its ``anchor`` (its first document) and its ``weight`` (the number of shingles with an identical list).
    A list too long for one task is never assembled in full; its length and anchor are estimates that are consistent
    across its rows, which is sufficient for search.
    """

    members: DataFrame
    lists: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, width: int, split_length: int) -> "ShingleIndex":
        """Index ``width``-word shingles in two passes, splitting lists estimated to be longer than ``split_length``."""
        texts = select_valid_texts(docs).withColumn("text_hash", xxhash64("text"))
        stats = materialize_to_storage(
            _compute_shingle_stats(texts, width), "shingle-sets"
        )
        doc_stats = stats.filter(isnull("shingle"))
        members = pin(_with_set_ids(doc_stats))

        canonical = members.filter(col("doc_id") == col("set_id"))
        join_key = ["doc_id", "text_hash"]
        duplicates = pin(
            doc_stats.select(join_key).join(canonical, join_key, "left_anti")
        )
        num_postings = canonical.agg(F.sum("n_shingles")).first()[0] or 0
        num_buckets = max(
            math.ceil(num_postings / POSTINGS_PER_BUCKET),
            4 * get_task_count(docs.sparkSession),
        )
        split_lists = _select_lists_to_split(
            stats.filter(isnotnull("shingle")), split_length
        )
        lists = _build_shared_posting_lists(
            join_side_table(texts, duplicates, join_key, "left_anti"),
            width,
            num_buckets,
            split_lists,
        )
        return cls(members.drop("text_hash"), lists)


def _compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Return a row per text with its set's size and digest, and a row per shingle found in 3+ texts of one slice."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["doc_id", "text_hash", "digest", "shingle", "count"]
        for rows in (
            batch[text_slice]
            for batch in batches
            for text_slice in text.iter_text_slices(batch["text"])
        ):
            shingles, offsets = compute_shingle_sets(rows["text"], width)
            digests = [
                blake2b(shingles[start:end], digest_size=16).digest()
                for start, end in pairwise(offsets)
            ]
            sizes = np.diff(offsets)
            null_shingles = pa.nulls(len(rows), pa.int64())
            yield pa.record_batch(
                [rows["doc_id"], rows["text_hash"], digests, null_shingles, sizes],
                column_names,
            )

            sorted_shingles = np.sort(shingles)
            frequent = np.unique(
                sorted_shingles[2:][sorted_shingles[2:] == sorted_shingles[:-2]]
            )
            matched, frequent_indices = text.lookup_sorted_hashes(frequent, shingles)
            min_doc_ids = np.full(len(frequent), np.iinfo(np.int64).max)
            np.minimum.at(
                min_doc_ids,
                frequent_indices,
                rows["doc_id"].to_numpy().repeat(sizes)[matched],
            )
            null_columns = [
                pa.nulls(len(frequent), dtype) for dtype in (pa.int64(), pa.binary())
            ]
            yield pa.record_batch(
                [min_doc_ids, *null_columns, frequent, np.bincount(frequent_indices)],
                column_names,
            )

    return texts.mapInArrow(compute_stats, _SHINGLE_STATS_SCHEMA)


def _with_set_ids(doc_stats: DataFrame) -> DataFrame:
    selected_set = F.min(
        struct("text_hash", "digest", col("count").alias("n_shingles"))
    )
    sets = (
        doc_stats.groupBy("doc_id")
        .agg(selected_set.alias("set"))
        .select("doc_id", "set.*")
    )
    canonical_ids = (
        sets.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    set_id = coalesce("set_id", "doc_id").alias("set_id")
    return lookup_join(sets, canonical_ids, "digest").select(
        "doc_id", "text_hash", "n_shingles", set_id
    )


def _select_lists_to_split(
    frequent_shingles: DataFrame, split_length: int
) -> np.ndarray:
    """Return the posting lists to split as a three-row array of sorted shingles, lengths and anchors."""
    lists = frequent_shingles.groupBy("shingle").agg(
        F.sum("count").alias("length"), F.min("doc_id")
    )
    longest = (
        lists.filter(col("length") > split_length)
        .orderBy(desc("length"), "shingle")
        .limit(MAX_SPLIT_LISTS)
    )
    return np.array(
        [column.to_numpy() for column in longest.toArrow().sort_by("shingle").columns]
    )


def _build_shared_posting_lists(
    texts: DataFrame, width: int, num_buckets: int, split_lists: np.ndarray
) -> DataFrame:
    """Build shared posting lists, shuffling postings as packed arrays by shingle or, for split lists, by document."""
    split_lists_bc = texts.sparkSession.sparkContext.broadcast(split_lists)

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[text_slice]
            for batch in batches
            for text_slice in text.iter_text_slices(batch["text"], 2 << 20)
        ):
            shingles, offsets = compute_shingle_sets(rows["text"], width)
            doc_ids = rows["doc_id"].to_numpy().repeat(np.diff(offsets))
            bucket_ids = shingles % num_buckets
            salted, _ = text.lookup_sorted_hashes(split_lists_bc.value[0], shingles)
            bucket_ids[salted] = text.splitmix64(doc_ids[salted]) % np.uint64(
                num_buckets
            )
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            bucket_starts = np.flatnonzero(text.change_mask(bucket_ids[order]))
            boundaries = np.append(bucket_starts, len(order))
            packed = [
                text.split_buffer(values[order], boundaries).cast(pa.binary())
                for values in (shingles, doc_ids)
            ]
            yield pa.record_batch(
                [bucket_ids[order[bucket_starts]], *packed],
                ["bucket", "shingles", "docs"],
            )

    def invert_bucket(bucket: pa.Table) -> pa.Table:
        postings = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), np.int64)
            for name in ("shingles", "docs")
        )
        return _invert_postings(*postings, split_lists_bc.value)

    bucketed = texts.select("doc_id", "text").mapInArrow(
        partition_postings, "bucket long, shingles binary, docs binary"
    )
    lists = bucketed.groupBy("bucket").applyInArrow(
        invert_bucket, _POSTING_LISTS_SCHEMA
    )
    merged = lists.groupBy("list_id", "length", "anchor", "members").agg(
        F.sum("weight").alias("weight")
    )
    return merged.withColumn("doc_id", explode("members")).drop("members")


def _invert_postings(
    shingles: np.ndarray, doc_ids: np.ndarray, split_lists: np.ndarray
) -> pa.Table:
    """Build one bucket's shared posting lists. Lists are keyed by a hash of their members, so identical ones merge."""
    order = np.argsort(shingles)
    is_first = text.change_mask(shingles[order])
    is_singleton = is_first & np.append(is_first[1:], True)
    is_singleton[text.lookup_sorted_hashes(split_lists[0], shingles[order])[0]] = False
    order = order[~is_singleton]
    order = order[np.lexsort((doc_ids[order], shingles[order]))]
    order = order[text.change_mask(shingles[order], doc_ids[order])]
    shingles = shingles[order]
    doc_ids = doc_ids[order]

    starts = np.flatnonzero(text.change_mask(shingles))
    local_lengths = np.diff(starts, append=len(doc_ids))
    metadata = np.array(
        [
            np.add.reduceat(text.splitmix64(doc_ids), starts).view(np.int64),
            local_lengths,
            doc_ids[starts],
        ]
    )
    partial_lists, split_indices = text.lookup_sorted_hashes(
        split_lists[0], shingles[starts]
    )
    metadata[:, partial_lists] = split_lists[:, split_indices]
    _, unique_indices, weights = np.unique(
        metadata[0], return_index=True, return_counts=True
    )
    offsets = np.cumsum([0, *local_lengths[unique_indices]], dtype=np.int32)
    members = pa.ListArray.from_arrays(
        offsets,
        doc_ids[
            text.concat_ranges(starts[unique_indices], local_lengths[unique_indices])
        ],
    )
    return pa.table(
        [*metadata[:, unique_indices], weights, members],
        ["list_id", "length", "anchor", "weight", "members"],
    )
