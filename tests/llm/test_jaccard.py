"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from collections import Counter
from random import Random

import pytest

from recfunnel.llm import corpus
from recfunnel.llm.components import connected_components
from recfunnel.llm.jaccard import JaccardJoin, drop_near_duplicates
from recfunnel.llm.kernels.divide_skip import divide_skip, merge_skip
from tests.llm.brute_force import components, find_jaccard_pairs, shingles
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_edge_case_texts() -> list[str | None]:
    """Build texts covering duplicates, a near-threshold cluster, an overlap chain, a shared prefix and a tiny vocabulary."""
    rng = Random(0)
    chain_words = prose(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "A\tb  c d",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    texts += [prose(1, 40)] * 100 + [
        mutate_text(prose(2, 100), seed, seed % 5) for seed in range(200)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 6)]
    texts += [prose(4, 80) + prose(100 + seed, seed) for seed in range(60)]
    texts += [" ".join(rng.choices("xy", k=rng.randrange(5, 90))) for _ in range(80)]
    texts += [prose(5, 30_000), mutate_text(prose(5, 30_000), 0, 700), prose(5, 20_000)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("search", [merge_skip, divide_skip])
def test_occurrence_counts_match_brute_force(search):
    rng = Random(0)
    for _ in range(500):
        lengths = rng.choices([0, 2, 9, 50], k=9)
        posting_lists = [
            (sorted(rng.sample(range(60), length)), rng.randint(1, 4))
            for length in lengths
        ]
        counts = Counter(
            doc_id for postings, weight in posting_lists for doc_id in postings * weight
        )
        min_count, id_range = rng.randint(1, 14), range(
            rng.randrange(20), rng.randrange(30, 70)
        )
        assert list(search(posting_lists, min_count, id_range)) == [
            (doc_id, counts[doc_id])
            for doc_id in id_range
            if counts[doc_id] >= min_count
        ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"block_load": 4000, "split_length": 10}, {"width": 2, "percent": 90}],
    ids=["whole", "split", "other"],
)
def test_pairs_and_components_match_brute_force(spark, monkeypatch, settings):
    if settings:
        monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    texts = {7 * i - 50: text for i, text in enumerate(make_edge_case_texts())}
    shingle_sets = {
        doc_id: shingles(text, settings.get("width", 5))
        for doc_id, text in texts.items()
    }
    pairs = find_jaccard_pairs(shingle_sets, settings.get("percent", 75))
    join = JaccardJoin.of(
        with_conflicting_columns(make_documents_df(spark, texts.items())), **settings
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in components(shingle_sets, pairs).items()
    ]
    assert collect_sorted_rows(join.components()) == expected
    representative_ids = set(
        {
            shingle_set: doc_id
            for doc_id, shingle_set in reversed(shingle_sets.items())
        }.values()
    )
    assert collect_sorted_rows(join.links().drop("similarity")) == sorted(
        pair for pair in pairs if representative_ids.issuperset(pair[:2])
    )


def test_large_near_duplicate_cluster_is_split_with_bounded_replication(spark):
    cluster_df = make_documents_df(
        spark, [prose(1, 200) + f"own{i}" for i in range(3000)]
    )
    join = JaccardJoin.of(cluster_df, split_length=500)
    assert (
        join.visits.count() <= 2 * 3000
        and join.visits.filter("blocks = 1").count() == 0
    )
    assert collect_sorted_rows(join.components().groupBy("component_id").count()) == [
        (0, 3000)
    ]


def test_variants_similar_only_to_original_form_one_component(spark):
    words = prose(1, 300).split()
    edits = [set(Random(seed).sample(range(300), 7)) for seed in range(1500)]
    texts = [
        " ".join(f"v{n}" if i in positions else word for i, word in enumerate(words))
        for n, positions in enumerate(edits)
    ]
    join = JaccardJoin.of(make_documents_df(spark, [*texts, " ".join(words)]))
    assert collect_sorted_rows(
        join.visits.filter("blocks > 1").select("typical").distinct()
    ) == [(1500,)]
    assert collect_sorted_rows(join.components().groupBy("component_id").count()) == [
        (0, 1501)
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    path = Random(0).sample(range(1000), 1000)
    edges = [
        *zip(path, path[1:]),
        *[(5000, leaf) for leaf in range(2000, 4000)],
        (7000, 7000),
        (7001, None),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "doc_id long, other_id long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 1000), 0
    ) | dict.fromkeys([*range(2001, 4000), 5000], 2000)


def test_deduplication_keeps_one_row_per_component(spark):
    text = prose(1, 100)
    rows = [
        (5, text),
        (5, text),
        (6, text + "more"),
        (7, None),
        (8, None),
        (9, "a"),
        (9, "b"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        deduplicated_df.select("doc_id")
    ) == [(5,), (7,), (8,), (9,)]
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0
