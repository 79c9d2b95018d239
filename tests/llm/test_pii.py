"""Tests for PII detection and masking. All names, numbers and credentials are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from recfunnel.llm.pii import PiiTagger, mask_documents
from recfunnel.llm.pii_examples import generate_pii_examples
from recfunnel.llm.pii_patterns import PII_RULES
from tests.llm.brute_force import pattern_spans
from tests.llm.rows import EDGE_CASE_TEXTS, make_documents_df, with_conflicting_columns
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tagger(spark):
    return PiiTagger.fit(generate_pii_examples(spark))


def test_pattern_spans_match_reference_regexes(tagger):
    rng = Random(0)
    fragments = [
        *"a1.@-+ ()é🙂_",
        "25",
        "300",
        "1.2.",
        "0.0",
        "b.c",
        "4111 1111 ",
        "11111111",
        "+1 555",
        "x@y",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    actual = [
        [span for span in spans if span.kind in PII_RULES]
        for spans in tagger.find(pa.array(texts))
    ]
    assert actual == list(map(pattern_spans, texts))
    assert {span.kind for spans in actual for span in spans} == set(PII_RULES)


def test_long_character_runs_are_scanned_in_linear_time(tagger):
    texts = ["a" * 1_000_000 + " a@b.c", "1" * 300_000 + " " + "0" * 9000 + ".1.2.3"]
    assert [spans[0] for spans in tagger.find(pa.array(texts))] == [
        ("email", 1_000_001, 1_000_006),
        ("ip", 300_001, 309_007),
    ]


def test_accuracy_on_held_out_examples(spark, tagger):
    rows = (
        generate_pii_examples(spark, per_layout=10, seed=1)
        .select("spans", tagger.spans("text").alias("found"))
        .collect()
    )
    span_offsets = [
        [
            {span[1:] for span in spans if span.kind not in ("email", "ip")}
            for spans in row
        ]
        for row in rows
    ]
    assert sum(expected == actual for expected, actual in span_offsets) >= 0.95 * len(
        rows
    )


def test_tagger_masks_pii_missed_by_patterns_and_preserves_clean_text(spark, tagger):
    expected = {
        "Écris à Dr. Ann Smith, 415-555-0132 🙂 or ann@example.org.": "Écris à Dr. [NAME], [TELEPHONE] 🙂 or [EMAIL].",
        "My name is Peter Jones and I live at 221 Baker Street now.": "My name is [NAME] and I live at [ADDRESS] now.",
        'Set token = "0123456789abcdef0123456789abcdef" here.': 'Set token = "[SECRET]" here.',
        "Pay 4111 1111 1111 1111 or 4111111111111112 from 10.0.0.1": "Pay [CARD] or [ACCOUNT] from [IP]",
        "Write to john at example dot com today.": "Write to [CONTACT] today.",
    }
    clean_texts = [
        "The Supreme Court met on 2020-01-05 at 10:30 and paid $1,200.50.",
        "Look at the key idea. Call me later.",
    ]
    masked_df = mask_documents(
        make_documents_df(spark, [*expected, *clean_texts]), tagger
    ).select("doc_id", "text", "n_chars")
    assert collect_sorted_rows(masked_df) == [
        (doc_id, text, len(text))
        for doc_id, text in enumerate([*expected.values(), *clean_texts])
    ]


def test_spans_are_independent_of_batching(spark, tagger):
    texts = (
        generate_pii_examples(spark, per_layout=2, seed=2)
        .toArrow()["text"]
        .combine_chunks()
    )
    assert tagger.find(texts) == [
        tagger.find(texts[i : i + 1])[0] for i in range(len(texts))
    ]


def test_edge_case_rows_pass_through_unchanged(spark, tagger):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (20, "b"), (20, "b")]
        )
    ).drop("n_chars")
    assert collect_sorted_rows(mask_documents(docs_df, tagger)) == collect_sorted_rows(
        docs_df
    )
    assert mask_documents(docs_df.limit(0), tagger).count() == 0


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", []), ("a b", [None, (None, 0, 1)])]]
)
def test_untrained_tagger_still_applies_patterns(spark, rows):
    untrained_tagger = PiiTagger.fit(
        spark.createDataFrame(rows, generate_pii_examples(spark, 1).schema)
    )
    assert untrained_tagger.find(pa.array(["Dr. Who, a@b.c"])) == [[("email", 9, 14)]]
