"""Tests that balanced label propagation produces evenly sized shards with a small edge cut."""

import zlib
from random import Random

import pytest

from recfunnel.llm.sharding import assign_shards, link_duplicates, measure_documents
from tests.llm.rows import EDGE_CASE_TEXTS, make_documents_df, with_conflicting_columns
from tests.support import collect_sorted_rows

LINKS_SCHEMA = "doc_id long, other_id long"


def assert_contiguous_slots(assignments_df):
    """Assert that each shard's slots are contiguous from zero and return the rows as a pandas DataFrame."""
    rows = assignments_df.toPandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )
    return rows


def test_colocates_duplicates_unless_they_exceed_shard_capacity(spark):
    texts = [
        "hot " * 30 if n % 3 == 0 else f"text {n % 1700} " * (n % 25 + 1)
        for n in range(3000)
    ]
    docs = measure_documents(make_documents_df(spark, texts))
    rows = assert_contiguous_slots(
        assign_shards(docs, link_duplicates(docs, "digest"), 6)
    )
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 3000 and len(sizes) == 6 and sizes.max() <= 1.01 * sizes.min()
    is_hot_key = rows.doc_id % 3 == 0
    assert (rows[~is_hot_key].groupby("text_crc32").shard.nunique() == 1).mean() > 0.85
    assert rows[is_hot_key].shard.value_counts().max() > 1.5 * is_hot_key.sum() / 6


def test_colocates_communities_in_connected_graph(spark):
    rng = Random(0)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(1200)
        for _ in range(4)
    ]
    edges += [(rng.randrange(1200), rng.randrange(1200)) for _ in range(200)]
    docs = spark.range(1200).selectExpr("id AS doc_id", "100 + id % 7 AS size")
    rows = assert_contiguous_slots(
        assign_shards(docs, spark.createDataFrame(edges, LINKS_SCHEMA), 4)
    )
    shard_by_doc = dict(zip(rows.doc_id, rows.shard))
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() <= 1.03 * sizes.mean()
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.2 * len(edges)


def test_assigns_all_edge_case_rows_independently_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (None, None),
        (20, "twice"),
        (20, "twice"),
    ]
    edges = spark.createDataFrame(
        [(0, 1), (1, 0), (2, 2), (3, None), (4, 999), (20, 5)], LINKS_SCHEMA
    )
    first_df, second_df = (
        assign_shards(
            with_conflicting_columns(
                measure_documents(
                    with_conflicting_columns(
                        make_documents_df(spark, rows, num_partitions)
                    )
                )
            ),
            edges,
            3,
        )
        for num_partitions in (1, 5)
    )
    columns = ["doc_id", "size", "text_crc32"]
    assert collect_sorted_rows(
        first_df.select(*columns, "shard", "slot")
    ) == collect_sorted_rows(second_df.select(*columns, "shard", "slot"))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sorted(map(tuple, first_df.select(columns).collect()), key=str) == sorted(
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded], key=str
    )
    shards = assert_contiguous_slots(first_df).groupby("doc_id").shard.agg(set)
    assert shards[0] == shards[1] and shards[20] == shards[5]


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    docs = measure_documents(make_documents_df(spark, []))
    assert assign_shards(docs, link_duplicates(docs, "digest"), 24).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs, link_duplicates(docs, "digest"), 0)
