"""Tests for the positional index and contamination detection, checked against a brute-force scan."""

from random import Random

import pytest

from recfunnel.llm import corpus
from recfunnel.llm.decontamination import (
    PositionalIndex,
    drop_contaminated,
    find_contamination,
    extract_terms,
)
from tests.llm.brute_force import compute_contamination
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def get_contamination_report(docs_df, items_df, **options) -> dict:
    return {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            find_contamination(docs_df, items_df, **options).drop("spans")
        )
    }


@pytest.mark.parametrize("broadcast_bytes", [0, corpus.BROADCAST_BYTES])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(0)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbcéÉ") + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(num_words)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng.randrange(80)) for _ in range(150)],
        "a " * 3000,
        prose(1, 50_000),
    ]
    items = [(item_id, generate_text(item_id % 7 + 3)) for item_id in range(20)]
    items += [
        items[5],
        (3, "One!"),
        (None, "1 2"),
        (30, None),
        (31, "?"),
        (32, "a " * 9),
        (33, texts[-1][-200:]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (20, texts[20]), (None, "one")])
    )
    actual = get_contamination_report(
        docs_df,
        with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA)),
        window=5,
    )
    assert actual == compute_contamination(dict(enumerate(texts)), items, window=5)


def test_persisted_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    texts = [
        "the quick fox ran",
        "so the quick brown fox",
        "the quick big old fox",
        "quick the fox",
        "the fox, fox",
    ]
    PositionalIndex.build(make_documents_df(spark, texts), str(tmp_path))
    index = PositionalIndex.load(spark, str(tmp_path))
    phrases_df = spark.createDataFrame(
        [(1, "The quick fox"), (2, "the slow fox")], "phrase_id int, text string"
    )
    phrases_df = phrases_df.select("phrase_id", extract_terms("text").alias("terms"))
    assert collect_sorted_rows(index.matches(phrases_df)) == [(1, 0, 0, 3)]
    assert collect_sorted_rows(index.matches(phrases_df, slop=1)) == [
        (1, 0, 0, 3),
        (1, 1, 1, 3),
    ]
    assert collect_sorted_rows(index.matches(phrases_df, slop=2).select("doc_id")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_only_contaminated_rows_are_dropped(spark):
    item_text = prose(1, 30)
    nine_words, ten_words = (
        " ".join(item_text.split()[5:][:count]) for count in (9, 10)
    )
    rows = [
        (1, f"x {nine_words} y"),
        (2, f"x {ten_words.upper()} y"),
        (3, None),
        (3, None),
        (None, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, item_text)], ITEMS_SCHEMA)
    )
    assert clean_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        clean_df
    ) == collect_sorted_rows(docs_df.filter("doc_id IN (1, 3)"))


def test_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, ["a b"])
    items_df = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert get_contamination_report(docs_df, items_df.limit(0)) == {0: (2, 0, [])}
    assert get_contamination_report(docs_df.limit(0), items_df) == {}
