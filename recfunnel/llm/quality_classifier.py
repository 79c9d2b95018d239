"""Document label classifier: logistic regression on style statistics and discriminative words from the text."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from recfunnel.kernels.arrays import to_list_array, to_matrix
from recfunnel.llm.corpus import select_valid_texts, join_side_table, apply_text_kernel
from recfunnel.llm.jaccard import JaccardJoin
from recfunnel.llm.kernels import text
from recfunnel.llm.kernels.fitting import minimize, sigmoid
from recfunnel.operators.joins import lookup_join
from recfunnel.workspace import pin, get_task_count

# A word is discriminative if the G statistic of its association with a label exceeds this value (p = 1e-5).
G_STATISTIC_THRESHOLD = 19.5

_SYMBOL, _BLANK, _LINE, _PUNCTUATION, _DIGIT, _UPPER, _LOWER = range(7)
_BYTE_CLASSES = text.make_translation_table(
    {
        b" \t\r": _BLANK,
        b"\n": _LINE,
        b".,;:'\"()-?": _PUNCTUATION,
        digits.encode(): _DIGIT,
        ascii_uppercase.encode(): _UPPER,
        ascii_lowercase.encode() + bytes(range(0x80, 0x100)): _LOWER,
    },
    default=_SYMBOL,
)


@dataclass(frozen=True)
class DocumentClassifier:
    """Logistic regression model with one column of ``weights`` and one training base rate per label in ``targets``.

    The features are the statistics from ``_extract_text_features``, an intercept, and a presence indicator for each
    of the hashed ``words``.
    """

    targets: list[str]
    words: np.ndarray
    weights: np.ndarray
    base_rates: list[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        targets: Sequence[str] = ("quality",),
        max_examples: int = 10_000,
    ) -> "DocumentClassifier":
        """Fit the binary ``targets`` of ``labels`` on a deterministic sample of up to ``max_examples`` distinct texts.

        A text and all its exact and near duplicates count as one example, and every discriminative word gets a weight.
        Null labels are ignored and repeated labels are averaged. With no labels, every predicted probability is 0.5.
        """
        sample = pin(_weighted_sample(docs, labels, targets, max_examples))
        vocabulary = _select_discriminative_words(sample, targets)

        features_col = apply_text_kernel(
            "text",
            lambda texts: _build_feature_arrays(texts, vocabulary),
            "dense array<float>, words array<int>",
        )
        examples = sample.select(
            "digest", "weight", *targets, features_col.alias("inputs")
        )
        examples = (
            examples.select("digest", "weight", *targets, "inputs.*")
            .toArrow()
            .sort_by("digest")
        )
        features = _Inputs.of(
            examples["dense"].combine_chunks(), examples["words"].combine_chunks()
        )
        # Fit base rates the same way as the weights, so that an uninformative text scores exactly the base rate.
        intercept_only = _Inputs(
            features.dense[:, -1:], features.rows[:0], features.places[:0]
        )
        weights = []
        base_rates = []
        for y in (examples[target].to_numpy() for target in targets):
            sample_weights = examples["weight"].to_numpy() * ~np.isnan(y)
            y = np.nan_to_num(y)
            weights.append(
                _fit_weighted_logistic(features, y, sample_weights, len(vocabulary))
            )
            base_rates.append(
                float(
                    sigmoid(
                        _fit_weighted_logistic(intercept_only, y, sample_weights, 0)
                    )[0]
                )
            )
        return cls(list(targets), vocabulary, np.column_stack(weights), base_rates)

    def log_odds(self, texts: Column | str) -> Column:
        """Return a struct of each target's log odds, computed on the full text. Null is treated as empty text."""

        def compute_logits(batch: pa.Array) -> list:
            features = _Inputs.of(*_build_feature_arrays(batch, self.words))
            return [features.times(weights) for weights in self.weights.T]

        return apply_text_kernel(
            texts,
            compute_logits,
            ", ".join(f"`{target}` double" for target in self.targets),
        )


class _Inputs(NamedTuple):
    """Feature matrix with one ``dense`` row per text and sparse word indicators in coordinate (COO) format.

    For each vocabulary word in a text, ``rows`` holds the text's row index and ``places`` the word's vocabulary index.
    """

    dense: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, dense: pa.Array, word_indices: pa.Array) -> "_Inputs":
        matrix = to_matrix(dense).reshape(
            len(dense), _extract_text_features(pa.array([""]))[0].shape[1] + 1
        )
        return cls(
            matrix,
            pc.list_parent_indices(word_indices).to_numpy(),
            word_indices.flatten().to_numpy(),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        num_texts, num_dense = self.dense.shape
        return self.dense @ weights[:num_dense] + np.bincount(
            self.rows, weights[num_dense:][self.places], num_texts
        )


def average_labels(labels: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the mean of each target, with one row per labelled ``doc_id``."""
    return labels.groupBy("doc_id").agg(
        *[avg(col(target).cast("double")).alias(target) for target in targets]
    )


def _weighted_sample(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts with their ``digest``, a ``weight`` and labels averaged over duplicates.

    Near duplicates with matching labels form a group. Regardless of its size, a group is sampled about as often as a
    single text and has a total weight of one, so large groups dominate neither the sample nor the fit.
    """
    labelled = join_side_table(
        select_valid_texts(docs), pin(average_labels(labels, targets)), "doc_id"
    )
    texts = labelled.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), *[avg(t).alias(t) for t in targets]
    )
    texts = pin(texts.withColumn("digest", xxhash64("text")))

    group_key = xxhash64(
        "component_id", *[coalesce(F.round(target), lit(-1)) for target in targets]
    )
    members = lookup_join(
        texts.drop("text"), JaccardJoin.of(texts).components(), "doc_id"
    )
    members = pin(members.select("digest", group_key.alias("group")))
    sort_key = (pmod("digest", lit(1 << 32)) + 0.5) * col("count")
    sampled = (
        lookup_join(members, members.groupBy("group").count(), "group")
        .orderBy(sort_key, "digest")
        .limit(limit)
    )
    sampled = sampled.select(
        "digest", (1 / count("*").over(Window.partitionBy("group"))).alias("weight")
    )
    return texts.join(broadcast(sampled), "digest").repartition(
        get_task_count(docs.sparkSession), "digest"
    )


def _fit_weighted_logistic(
    features: _Inputs, y: np.ndarray, sample_weights: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Fit an L2-regularised logistic regression, weighting each text by ``sample_weights``.

    The style statistics are standardised for the fit, and the weights are converted back to the original scale.
    """
    num_dense = features.dense.shape[1]
    mean = np.zeros(num_dense)
    scale = np.full(num_dense + vocab_size, 0.3)
    if sample_weights.any():
        statistics = features.dense[:, :-1]
        mean[:-1] = np.average(statistics, axis=0, weights=sample_weights)
        scale[: num_dense - 1] = (
            np.sqrt(
                np.average(
                    (statistics - mean[:-1]) ** 2, axis=0, weights=sample_weights
                )
            )
            + 0.01
        )
    features = features._replace(dense=features.dense - mean)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(params / scale)
        errors = sample_weights * (sigmoid(logits) - y)
        gradient = np.concatenate(
            [
                errors @ features.dense,
                np.bincount(features.places, errors[features.rows], vocab_size),
            ]
        )
        return (
            sample_weights @ (np.logaddexp(0, logits) - y * logits)
            + params @ params / 2,
            gradient / scale + params,
        )

    weights = minimize(loss_and_gradient, len(scale), steps=200) / scale
    weights[num_dense - 1] -= mean @ weights[:num_dense]
    return weights


def _select_discriminative_words(
    sample: DataFrame, targets: Sequence[str]
) -> np.ndarray:
    """Return the sorted hashes of all words strongly associated with the minority class of any target."""

    def hash_distinct_words(texts: pa.Array) -> list:
        hashes, offsets = text.distinct_per_segment(*_extract_text_features(texts)[1:])
        return [pa.ListArray.from_arrays(offsets.astype(np.int32), hashes)]

    def weighted_sum(value: Column) -> Column:
        # Round so that a group's weights add up to one regardless of summation order.
        return coalesce(F.round(F.sum(col("weight") * value), 6), lit(0.0))

    class_sums = [
        weighted_sum(value).alias(f"{class_name}{target_index}")
        for target_index, target in enumerate(targets)
        for class_name, value in (("yes", col(target)), ("no", 1 - col(target)))
    ]
    totals = sample.agg(*class_sums).first()
    tokenized = sample.select(
        "weight",
        *targets,
        apply_text_kernel("text", hash_distinct_words, "words array<long>").alias(
            "found"
        ),
    )
    counts = tokenized.select(
        "weight", *targets, explode("found.words").alias("word")
    ).groupBy("word")
    counts = pin(
        counts.agg(*class_sums, weighted_sum(lit(1)).alias("texts")).filter(
            col("texts") >= 3
        )
    )
    selected = []
    for target_index in range(len(targets)):
        minority, majority = sorted(
            [f"yes{target_index}", f"no{target_index}"], key=lambda name: totals[name]
        )
        if totals[minority]:
            g_stat = _g_statistic(
                col(minority), col(majority), totals[minority], totals[majority]
            )
            discriminative = counts.filter(
                (col(minority) > 3 * col(majority)) & (g_stat > G_STATISTIC_THRESHOLD)
            )
            selected += discriminative.select("word").toArrow()["word"].to_pylist()
    return np.unique(np.array(selected, np.int64))


def _g_statistic(
    minority: Column, majority: Column, minority_total: float, majority_total: float
) -> Column:
    minority_prior = minority_total / (minority_total + majority_total)
    classes = ((minority, minority_prior), (majority, 1 - minority_prior))
    return 2 * sum(
        when(
            observed > 0, observed * log(observed / (minority + majority) / prior)
        ).otherwise(0)
        for observed, prior in classes
    )


def _build_feature_arrays(texts: pa.Array, vocabulary: np.ndarray) -> list[pa.Array]:
    """Return each text's dense features (statistics plus an intercept) and the ``vocabulary`` indices of its words."""
    statistics, hashes, word_offsets = _extract_text_features(texts)
    matched, vocab_indices = text.lookup_sorted_hashes(vocabulary, hashes)
    vocab_indices, offsets = text.distinct_per_segment(
        vocab_indices, np.searchsorted(matched, word_offsets)
    )
    dense = np.hstack([statistics, np.ones((len(texts), 1))], dtype=np.float32)
    return [
        to_list_array(dense),
        pa.ListArray.from_arrays(
            offsets.astype(np.int32), vocab_indices.astype(np.int32)
        ),
    ]


def _extract_text_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one row of style statistics per text, a flat array of word hashes, and each text's offset into it."""
    data, offsets = text.to_utf8_buffer(texts, b"\n")
    byte_classes = text.translate(data, _BYTE_CLASSES)
    starts, ends = text.find_runs(byte_classes >= _DIGIT)
    hashes = text.hash_spans(text.fold_case(data), starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(
            np.concatenate([[0], np.cumsum(values)])[word_offsets]
        ) / np.maximum(word_counts, 1)

    prev_hashes = np.roll(hashes, 1)
    prev_hashes[word_offsets[word_offsets < len(hashes)]] = 0
    distinct_bigrams = np.diff(
        text.distinct_per_segment(text.splitmix64(prev_hashes) + hashes, word_offsets)[
            1
        ]
    )
    bin_offsets = np.repeat(
        np.arange(len(texts), dtype=np.int32) * (_LOWER + 1), np.diff(offsets)
    )
    class_counts = np.bincount(
        bin_offsets + byte_classes, minlength=len(texts) * (_LOWER + 1)
    ).reshape(len(texts), -1)
    ratios = np.column_stack(
        [
            class_counts / np.diff(offsets)[:, None],
            mean_per_text(ends - starts <= 3),
            mean_per_text(hashes == prev_hashes),
            (word_counts - distinct_bigrams) / np.maximum(word_counts, 1),
            1 / (word_counts + 1),
        ]
    )
    statistics = np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            np.log1p(word_counts),
            np.log1p(mean_per_text(ends - starts)),
        ]
    )
    return statistics, hashes.view(np.int64), word_offsets
