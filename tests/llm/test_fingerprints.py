"""Tests for Merkle tree fingerprints: equality, similarity and edit localization."""

import re
from hashlib import sha256

from pyspark.sql.functions import lit

from recfunnel.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows


def root_of(text: str | None) -> str:
    def hash_node(level: str, children: list[str]) -> str:
        return sha256(":".join([level, *children]).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(
            hash_node(
                "paragraph",
                [
                    hash_node("sentence", [sentence])
                    for sentence in re.split("(?<=[.!?]) ", line)
                ],
            )
        )
        if not line or sections[-1][-1] < "2":
            sections.append([])
    return hash_node(
        "document", [hash_node("section", section) for section in sections if section]
    )


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    near_duplicates = [
        "a. b",
        "a.\nb",
        "a.  b",
        "a.b",
        "a. b\n",
        "\na. b",
        "b. a",
        "a:b",
        "a. b ",
        "a. b\r\n",
    ]
    texts = [*EDGE_CASE_TEXTS, *near_duplicates, *near_duplicates, prose(1, 100_000)]
    fingerprints = dict(
        fingerprint_documents(with_conflicting_columns(make_documents_df(spark, texts)))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert fingerprints == dict(enumerate(map(root_of, texts)))
    assert len(set(fingerprints.values())) == len({text or "" for text in texts})


def test_fingerprints_every_row_without_shuffle_or_python_udf(spark):
    assert (
        fingerprint_documents(
            make_documents_df(spark, [(None, "a"), (1, "a"), (1, "a")])
        ).count()
        == 3
    )
    assert fingerprint_documents(make_documents_df(spark, [])).count() == 0
    plan = get_executed_plan(
        fingerprint_documents(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_similarity_increases_with_overlap(spark):
    text = prose(1, 2000)
    unrelated_text = prose(2, 2000).upper()
    spliced = [
        text[:prefix_length] + unrelated_text[prefix_length:]
        for prefix_length in (0, 3000, 6000, 9000)
    ]
    reordered = "\n".join(reversed(text.split("\n")))
    similarity_col = tree_similarity(merkle_tree(lit(text)), merkle_tree("text"))
    scores = [
        score
        for _, score in collect_sorted_rows(
            make_documents_df(spark, [*spliced, reordered, text]).select(
                "doc_id", similarity_col
            )
        )
    ]
    assert (
        scores == sorted(set(scores))
        and (scores[0], scores[-1]) == (0, 1)
        and 0.4 < scores[2] < 0.6
    )


def test_locates_added_and_removed_lines(spark):
    lines = [f"Line {i}." for i in range(200)]
    edited_lines = [
        *lines[:20],
        "New.",
        *lines[20:90],
        "Changed line.",
        *lines[91:150],
        *lines[151:],
    ]
    before = [
        (1, "\n".join(lines)),
        (2, "same"),
        (3, "a\nb"),
        (4, "x\nx"),
        (5, None),
        (None, "no id"),
    ]
    after = [
        (1, "\n".join(edited_lines)),
        (2, "same"),
        (3, "b\na"),
        (4, "x\nx\nx"),
        (4, "x\nx\nx"),
        (6, "fresh"),
    ]
    edits_df = locate_edits(
        *[
            fingerprint_documents(make_documents_df(spark, rows))
            for rows in (before, after)
        ]
    )
    assert collect_sorted_rows(edits_df.drop("section_no")) == [
        (1, "added", 20, 4),
        (1, "added", 91, 13),
        (1, "removed", 90, 8),
        (1, "removed", 150, 9),
        (4, "added", 2, 1),
        (5, "removed", 0, 0),
        (6, "added", 0, 5),
    ]
