"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents are first distributed evenly. In each pass, a document proposes a move to the shard with most of its
neighbours, and moves are approved as far as shard capacity allows. Unlinked documents are assigned last to balance the
shards. Quotas are computed from the totals of a bounded number of buckets, never from individual documents.
"""

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    floor,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from recfunnel.functions.literals import int_array_literal
from recfunnel.llm.corpus import null_to_empty
from recfunnel.operators.joins import lookup_join
from recfunnel.operators.ordering import rank_in_group
from recfunnel.workspace import pin

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 8

# Documents are hashed into this many buckets per shard, so shard sizes differ by about one part in this many.
BUCKETS_PER_SHARD = 512

# Moves between two shards are approved or rejected in this many buckets per gain level.
BUCKETS_PER_MOVE = 32

# Maximum number of bucket totals collected in one step. Lower-gain moves beyond the limit are deferred to a later pass.
MAX_BUCKETS = 1 << 18


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, stored ``size``, ``text_crc32`` and ``digest`` per row, pinned. Null text counts as empty."""
    text_bytes = null_to_empty("text").cast("binary")
    size = octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES
    digest = unhex(sha2(text_bytes, 256))
    return pin(
        docs.select(
            "doc_id",
            size.alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            digest.alias("digest"),
        )
    )


def link_duplicates(docs: DataFrame, key: str) -> DataFrame:
    """Link each duplicate to the smallest id with the same non-null ``key``, forming a star graph, not all pairs."""
    groups = docs.groupBy(key).agg(
        F.min("doc_id").alias("other_id"), count("*").alias("copies")
    )
    links = lookup_join(
        docs.select("doc_id", key), groups.filter(col("copies") > 1), key, "inner"
    )
    return links.select("doc_id", "other_id")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.03,
    max_passes: int = 12,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a shuffled, contiguous, 0-based index within it) to rows of ``doc_id`` and ``size``.

    ``links`` holds undirected edges as ``doc_id`` and ``other_id``. No move grows a shard beyond an even share of all
    bytes or, if nearly all documents are linked, an even share of the linked bytes plus ``slack``. A group too large
    for one shard fills it, and the remainder stays spread over the others.

    Every row is assigned. Rows with the same id share a shard but get distinct slots, a row with a null id has no
    links, and a null size counts as 0. Duplicate links, self-loops and links to unknown ids have no effect. Ties go to
    the document's current shard, then to that of its smallest neighbour id. Existing ``shard`` and ``slot`` columns
    are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be a shard")
    size = coalesce(col("size").cast("long"), lit(0)).alias("size")
    rows = docs.drop("shard", "slot").select("doc_id", size, struct("*").alias("row"))
    edges = links.select("doc_id", "other_id").union(links.select("other_id", "doc_id"))
    edges = pin(edges.filter(col("doc_id") != col("other_id")).distinct())

    linked = rows.join(edges.select("doc_id").distinct(), "doc_id")
    linked = pin(linked.groupBy("doc_id").agg(F.sum("size").alias("size")))
    initial_shard, loads = _assign_initial_shards(linked, [0] * num_shards)
    total_bytes = rows.agg(F.sum("size")).first()[0] or 0
    capacity = max(total_bytes, (1 + slack) * sum(loads)) / num_shards
    labels, loads = _propagate_labels(
        linked.withColumn("shard", initial_shard), edges, loads, capacity, max_passes
    )

    rows = pin(lookup_join(rows, labels.select("doc_id", "shard"), "doc_id"))
    unlinked_shard, _ = _assign_initial_shards(rows.filter(isnull("shard")), loads)
    assigned = rows.withColumn("shard", coalesce("shard", unlinked_shard))
    ranked = rank_in_group(
        assigned, ["shard"], [F.hash("doc_id"), "doc_id", "size"], "slot"
    )
    return ranked.select("row.*", "shard", (col("slot") - 1).alias("slot"))


def _assign_initial_shards(
    docs: DataFrame, loads: list[int]
) -> tuple[Column, list[int]]:
    """Assign each hash bucket, largest first, to the least-loaded shard. Return the shard column and updated loads."""
    bucket_to_shard = [0] * min(BUCKETS_PER_SHARD * len(loads), MAX_BUCKETS)
    bucket = pmod(xxhash64("doc_id"), len(bucket_to_shard)).cast("int")
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for bucket_id, size in sorted(
        docs.groupBy(bucket).agg(F.sum("size")).collect(),
        key=lambda row: (-row[1], row[0]),
    ):
        load, bucket_to_shard[bucket_id] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, bucket_to_shard[bucket_id]))
    return int_array_literal(bucket_to_shard)[bucket].cast("int"), [
        load for load, _ in sorted(load_heap, key=lambda entry: entry[1])
    ]


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    loads: list[int],
    capacity: float,
    max_passes: int,
) -> tuple[DataFrame, list[int]]:
    """Run capacity-constrained label propagation and return the updated labels and shard loads.

    Passes alternate between moves towards smaller and larger neighbour ids, so two neighbours never just swap shards.
    """
    bucket_key = ["gain", "shard", "target", "lot"]
    idle_passes = 0
    for pass_index in range(max_passes):
        proposals = pin(_propose_moves(labels, edges))
        if not proposals.count():
            break
        proposals = proposals.filter(col("follows_smaller") == (pass_index % 2 == 0))
        buckets = proposals.groupBy(bucket_key).agg(F.sum("size").alias("size"))
        buckets = buckets.orderBy(desc("gain"), "lot", "shard", "target").limit(
            MAX_BUCKETS
        )
        approved, loads = _approve_moves(buckets.collect(), loads, capacity)
        idle_passes = 0 if approved else idle_passes + 1
        if idle_passes == 2:
            break
        if approved:
            approved_df = broadcast(
                labels.sparkSession.createDataFrame(approved, buckets.schema)
            )
            moves = proposals.join(approved_df, bucket_key, "left_semi").select(
                "doc_id", "target"
            )
            with_moves = labels.join(moves, "doc_id", "left")
            labels = pin(
                with_moves.select(
                    "doc_id", "size", coalesce("target", "shard").alias("shard")
                )
            )
    return labels, loads


def _propose_moves(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the documents that have more neighbours in a ``target`` shard than in their current one.

    ``gain`` is the base-2 log of the difference, rounded down.
    """
    neighbour_shards = labels.select(
        col("doc_id").alias("other_id"), col("shard").alias("target")
    )
    votes = lookup_join(edges, neighbour_shards, "other_id", "inner").groupBy(
        "doc_id", "target"
    )
    votes = votes.agg(
        count("*").alias("votes"), F.min("other_id").alias("smallest")
    ).join(labels, "doc_id")
    best_targets = votes.groupBy("doc_id", "size", "shard").agg(
        F.min(
            struct((-col("votes")).alias("rank"), "smallest", "target", "votes")
        ).alias("best"),
        F.sum(when(col("target") == col("shard"), col("votes")).otherwise(0)).alias(
            "at_home"
        ),
    )
    gain = col("best.votes") - col("at_home")
    return best_targets.filter(gain > 0).select(
        "doc_id",
        "size",
        "shard",
        "best.target",
        floor(log2(gain)).alias("gain"),
        pmod(F.hash("doc_id"), BUCKETS_PER_MOVE).alias("lot"),
        (col("best.smallest") < col("doc_id")).alias("follows_smaller"),
    )


def _approve_moves(
    buckets: list[Row], loads: list[int], capacity: float
) -> tuple[list[Row], list[int]]:
    """Approve all ``buckets``, then roll back the last moves into shards that are over capacity.

    Approving first lets full shards still exchange documents. Return the approved buckets and the updated loads.
    """
    new_loads = list(loads)
    incoming = defaultdict(list)
    for bucket in buckets:
        incoming[bucket.target].append(bucket)
        new_loads[bucket.shard] -= bucket.size
        new_loads[bucket.target] += bucket.size
    shards_to_check = sorted(incoming)
    while shards_to_check:
        shard = shards_to_check.pop()
        while new_loads[shard] > max(capacity, loads[shard]) and incoming[shard]:
            bucket = incoming[shard].pop()
            new_loads[shard] -= bucket.size
            new_loads[bucket.shard] += bucket.size
            shards_to_check.append(bucket.shard)
    return [bucket for approved in incoming.values() for bucket in approved], new_loads
