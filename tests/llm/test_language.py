"""Tests for language identification on held-out texts. The test languages are synthetic."""

from random import Random

import numpy as np
import pytest

from recfunnel.llm.language import (
    LanguageModel,
    build_codewords,
    filter_identified_languages,
)
from tests.llm.rows import make_documents_df, with_conflicting_columns
from tests.support import collect_sorted_rows


def generate_text(language: int, seed: int, num_words: int) -> str:
    syllable_rng = Random(language)
    text_rng = Random(seed)
    syllables = [
        "".join(syllable_rng.choices("abcdefghijklmnopqrstuvwxyzéжλ", k=2))
        for _ in range(25)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(num_words)
    )


def collect_predictions(docs_df, model) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(
            docs_df.select("doc_id", model.predict("text").alias("p")).select(
                "doc_id", "p.*"
            )
        )
    ]


@pytest.mark.parametrize("languages", [2, 4, 7, 8, 30])
def test_codewords_have_min_hamming_distance_and_no_constant_bits(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(languages, dtype=bool)
    ]
    assert (
        distances.min() >= codewords.shape[1] / 2
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    uniform_weights = np.full((4, 7), 1 / 7)
    flipped_scores = 3 * codewords[2] * (1 - 2 * np.eye(7))
    assert (
        LanguageModel(list("abcd"), None, None, uniform_weights)
        .decode(flipped_scores)
        .argmax(axis=1)
        == 2
    ).all()
    outlier_scores = codewords[2:3] * np.array([-30, 1, 1, 1, 1, 1, 1])
    assert (
        LanguageModel(list("abcd"), None, None, uniform_weights)
        .decode(outlier_scores)
        .argmax()
        != 2
    )
    assert (
        LanguageModel(list("abcd"), None, None, uniform_weights * (np.arange(7) > 0))
        .decode(outlier_scores)
        .argmax()
        == 2
    )


@pytest.mark.parametrize("languages", [3, 12])
def test_learns_rare_languages_despite_class_imbalance(spark, languages):
    labels = [0] * 1500 + list(range(languages)) * 15
    train_df = make_documents_df(
        spark,
        [
            (n, generate_text(language, n, 40), f"l{language}")
            for n, language in enumerate(labels)
        ],
    )
    model = LanguageModel.fit(train_df, texts_per_language=50)
    held_out_df = make_documents_df(
        spark, [generate_text(n % languages, 9000 + n, 8).upper() for n in range(240)]
    )
    predictions = collect_predictions(held_out_df, model)
    assert [row[0] for row in predictions] == [f"l{n % languages}" for n in range(240)]
    assert all(
        0.5 < score <= 1 and not ambiguous for _, score, _, ambiguous in predictions
    )


def test_filter_retains_rare_languages_with_many_classes(spark):
    labels = [*range(130)] * 4 + [*range(127)] * 2
    train_df = make_documents_df(
        spark,
        [
            (n, generate_text(language, n, 60), f"l{language}")
            for n, language in enumerate(labels)
        ],
    )
    held_out_df = make_documents_df(
        spark, [(n, generate_text(n, 9000 + n, 60), f"l{n}") for n in range(130)]
    )
    model = LanguageModel.fit(train_df)
    assert [row[0] for row in collect_predictions(held_out_df, model)] == [
        f"l{n}" for n in range(130)
    ]
    assert collect_sorted_rows(
        filter_identified_languages(held_out_df, model)
    ) == collect_sorted_rows(held_out_df)


def test_undetermined_and_ambiguous_texts_are_rejected(spark):
    train_rows = [
        (1, "aaa aa", "a"),
        (2, "bbb bb", "b"),
        (3, "ccc", None),
        (4, None, "c"),
    ]
    model = LanguageModel.fit(make_documents_df(spark, train_rows))
    rows = [
        (0, None),
        (1, ""),
        (2, "12 🙂!"),
        (3, "z"),
        (4, "aa " * 200_000, "b"),
        *[(5, "B", "x")] * 2,
        (None, "a"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    predictions = collect_predictions(docs_df.filter("doc_id < 4"), model)
    assert predictions == [
        *[("und", 0, None, False)] * 3,
        ("a", pytest.approx(0.5), "b", True),
    ]
    filtered_df = filter_identified_languages(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df.select("doc_id", "lang")) == [
        (None, "a"),
        (4, "a"),
        (5, "x"),
        (5, "x"),
    ]


def test_fit_handles_single_language_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "text", "en")])
    assert collect_predictions(docs_df, LanguageModel.fit(docs_df)) == [
        ("en", 1, None, False)
    ]
    assert collect_predictions(docs_df, LanguageModel.fit(docs_df.limit(0))) == [
        ("und", 0, None, False)
    ]
