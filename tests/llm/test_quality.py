"""Tests for the document classifier on held-out labels and for hierarchical shrinkage by host and path."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from recfunnel.llm.corpus import read_corpus
from recfunnel.llm.quality import (
    STRONGEST_PRIOR,
    estimate_prior_strengths,
    score_documents,
    parse_host_and_path,
)
from recfunnel.llm.quality_classifier import DocumentClassifier
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_folder):
    docs, labels = (
        read_corpus(spark, sample_folder, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 4 > 0")
    classifier = DocumentClassifier.fit(docs, train_labels, ["quality", "toxic"])
    scores = {
        row.doc_id: row
        for row in score_documents(
            docs, classifier, train_labels, "source", "lang"
        ).collect()
    }
    assert len(scores) == docs.count()
    for target in classifier.targets:
        correct = [
            (scores[row.doc_id][target].score > 0.5) == row[target]
            for row in labels.exceptAll(train_labels).collect()
        ]
        assert np.mean(correct) >= 0.95


def make_toxic_text(seed: int, insults: int) -> str:
    # Synthetic data: numbered tokens are placeholders for insults.
    return f"{prose(seed, 40)} x{seed % insults + 1000}"


def compute_recall_and_fpr(
    spark, extra_toxic: list[str], insults: int, **fit_kwargs
) -> tuple[float, float]:
    """Return held-out recall and false positive rate after fitting on eight texts per insult, ``extra_toxic`` and clean texts."""
    toxic_texts = [
        *(make_toxic_text(seed, insults) for seed in range(8 * insults)),
        *extra_toxic,
    ]
    docs = make_documents_df(
        spark,
        [*toxic_texts, *(prose(10_000 + seed, 41) for seed in range(32 * insults))],
    )
    labels = docs.select("doc_id", (col("doc_id") < len(toxic_texts)).alias("toxic"))
    is_flagged = (
        DocumentClassifier.fit(docs, labels, ["toxic"], **fit_kwargs).log_odds("text")[
            "toxic"
        ]
        > 0
    )
    seeds = range(50_000, 50_300)
    held_out = [make_toxic_text(seed, insults) for seed in seeds], [
        prose(seed, 41) for seed in seeds
    ]
    return tuple(
        make_documents_df(spark, texts).filter(is_flagged).count() / len(texts)
        for texts in held_out
    )


def test_learns_all_toxic_tokens(spark):
    recall, fpr = compute_recall_and_fpr(spark, [], insults=150)
    assert recall >= 0.99 and fpr <= 0.01


def test_exact_and_near_duplicate_toxic_texts_do_not_reduce_recall(spark):
    base_text = " ".join(f"rare{i}" for i in range(300)) + " x1000"
    duplicates = [
        *[base_text] * 2000,
        *(mutate_text(base_text, seed, 2) for seed in range(2000)),
    ]
    recall, fpr = compute_recall_and_fpr(
        spark, duplicates, insults=30, max_examples=1500
    )
    assert recall >= 0.99 and fpr <= 0.01


def test_large_sites_follow_own_labels_and_sparse_sites_shrink_to_prior(spark):
    prefixes = {
        f"good{host}.example/{path}": (40, 1) for host in range(4) for path in "ab"
    }
    prefixes |= {
        f"bad{host}.example/{path}": (40, 0) for host in range(4) for path in "ab"
    }
    prefixes |= {
        "good0.example/spam": (40, 0),
        "good1.example/new": (0, 0),
        "tiny.example/a": (1, 0),
    }
    prefixes |= {"new.example/a": (0, 0)}
    rows = [
        (prefix, label)
        for prefix, (count, quality) in prefixes.items()
        for label in [*[quality] * count, None]
    ]
    docs = spark.createDataFrame(
        [
            (n, "The same words.", f"https://WWW.{prefix}/{n}", quality)
            for n, (prefix, quality) in enumerate(rows)
        ],
        "doc_id long, text string, url string, quality int",
    )
    scored_rows = score_documents(
        docs, DocumentClassifier.fit(docs, docs), docs, *parse_host_and_path("url")
    ).collect()
    scores = {
        f"{row.host}/{row.path}": row.quality.score
        for row in scored_rows
        if rows[row.doc_id][1] is None
    }
    assert scores["good1.example/a"] > 0.95 and scores["bad1.example/a"] < 0.05
    assert scores["good1.example/new"] > 0.9 and scores["good0.example/spam"] < 0.2
    assert (
        0.25
        < scores["tiny.example/a"]
        < scores["new.example/a"]
        == pytest.approx(8 / 17, abs=0.02)
    )


@pytest.mark.parametrize("strength", [5, 50, None])
def test_recovers_prior_strength(spark, strength):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3000)
    positives = (
        rng.binomial(sizes, rng.beta(0.7 * strength, 0.3 * strength, 3000))
        if strength
        else 0.7 * sizes
    )
    groups = spark.createDataFrame(
        list(zip(map(float, sizes), map(float, positives))), "n double, quality double"
    )
    parent = struct(
        lit(float(sizes.sum())).alias("n"), lit(float(positives.sum())).alias("quality")
    )
    estimates = estimate_prior_strengths(
        groups, struct("n", "quality"), parent, {"quality": 0.7}
    )
    assert estimates["quality"] == pytest.approx(strength or STRONGEST_PRIOR, rel=0.15)


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1)], [(0, 0), (4, 1), (4, 0), (5, None), (None, 1), (77, 1), (20, 1)]],
)
def test_edge_case_rows_get_valid_probabilities(spark, labels):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), (None, "a"), *[(20, "b", "en", "s")] * 2],
        )
    )
    labels = with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    classifier = DocumentClassifier.fit(docs, labels)
    scores = [
        row.quality.score
        for row in score_documents(docs, classifier, labels, "source", "lang").collect()
    ]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= score <= 1 for score in scores
    )
    assert (
        score_documents(docs.limit(0), classifier, labels, "source", "lang").count()
        == 0
    )
