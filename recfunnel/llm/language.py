"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1, and each bit has a linear binary classifier over byte n-grams.
The predicted language is the one whose codeword minimises the loss given the classifier margins. Each bit's loss is
weighted by its training accuracy for that language (Escalera, Pujol and Radeva, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from recfunnel.kernels.arrays import to_list_array, to_matrix
from recfunnel.llm.corpus import apply_text_kernel
from recfunnel.llm.kernels import text
from recfunnel.llm.kernels.fitting import fit_logistic
from recfunnel.operators.ordering import top_k
from recfunnel.operators.partial_sums import sum_over_partitions
from recfunnel.workspace import pin

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

MAX_NGRAM_LENGTH = 4
HASH_BITS = 14

_WORD_BYTE_TABLE = text.make_translation_table(
    {ascii_letters.encode(): 1, bytes(range(0x80, 0x100)): 1}
)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to seven languages, otherwise a Hadamard code."""
    if num_languages <= 7:
        bits = (
            np.arange(1, 1 << max(num_languages - 1, 0))
            >> np.arange(num_languages)[:, None]
        )
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << math.ceil(math.log2(num_languages)))
            & np.arange(num_languages)[:, None]
        )
    return 1.0 - 2.0 * (bits & 1)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier with per-bit margins ``ngram_counts @ profiles @ mixes / sqrt(total_ngrams)``.

    ``profiles`` holds the log frequency of each hashed n-gram per language, and ``mixes`` the logistic regression
    coefficients of each bit. ``reliability`` holds the loss weights, with a row per language and a column per bit.
    """

    languages: list[str]
    profiles: np.ndarray
    mixes: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, texts_per_language: int = 1000) -> "LanguageModel":
        """Fit the model on a deterministic sample of ``text`` for each distinct ``lang``.

        Rows with a null language or no letters are ignored. If no rows remain, the model always predicts ``und``.
        """
        labelled = docs.select("lang", "text").filter(
            isnotnull("lang") & col("text").rlike(LETTER_PATTERN)
        )
        sample = pin(_sample_per_language(labelled, texts_per_language))
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        codewords = build_codewords(len(languages))
        if len(languages) < 2:
            return cls(
                languages,
                np.zeros((1 << HASH_BITS, len(languages)), np.float32),
                codewords,
                codewords,
            )
        profiles = _build_language_profiles(sample, languages)

        # Full texts are easy to separate, so add a short and a longer excerpt of each to calibrate the classifiers.
        midpoint = (length("text") / 2).cast("int")
        excerpts = explode(
            array("text", substring("text", midpoint, 12), substring("text", 1, 48))
        )
        scores = apply_text_kernel(
            "text",
            lambda texts: [to_list_array(_score_profiles(texts, profiles))],
            "fits array<float>",
        )
        examples = sample.select("lang", excerpts.alias("text")).select(
            "lang", scores["fits"].alias("fits")
        )
        examples = examples.toArrow()
        features = to_matrix(examples["fits"])
        labels = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()
        weights = np.column_stack(
            [
                fit_logistic(features, bit[labels] > 0, penalty=1.0)
                for bit in codewords.T
            ]
        )
        accuracy = [
            (features[labels == i] @ weights * codeword > 0).mean(axis=0) + 1e-3
            for i, codeword in enumerate(codewords)
        ]
        return cls(
            languages,
            profiles,
            weights,
            accuracy / np.sum(accuracy, axis=1, keepdims=True),
        )

    def predict(self, texts: Column | str, min_score_gap: float = 0.1) -> Column:
        """Return a struct of the predicted ``lang``, its ``score`` in [0, 1], ``runner_up`` and an ``ambiguous`` flag.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties are broken
        alphabetically. Null texts and texts without letters get ``und`` with score 0. Long texts are not truncated.
        """

        def classify(batch: pa.Array) -> list:
            labels = np.array([*self.languages, None, None], object)
            scores = np.zeros((len(batch), len(labels)))
            if self.languages:
                scores[:, :-2] = self.decode(
                    _score_profiles(batch, self.profiles) @ self.mixes
                )
            best, runner_up = np.argsort(-scores, axis=1, kind="stable")[:, :2].T
            rows = np.arange(len(batch))
            is_valid = pc.match_substring_regex(batch, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            ) & bool(self.languages)
            return [
                np.where(is_valid, labels[best], UNDETERMINED),
                is_valid * scores[rows, best],
                np.where(is_valid, labels[runner_up], None),
                is_valid
                & (scores[rows, best] - scores[rows, runner_up] < min_score_gap),
            ]

        return apply_text_kernel(
            texts,
            classify,
            "lang string, score double, runner_up string, ambiguous boolean",
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins to per-language probabilities using each codeword's weighted logistic loss."""
        codewords = build_codewords(len(self.languages))
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (codewords == sign)).T
            for sign in (1, -1)
        )
        # Any two codewords differ in about half their bits, so twice the loss difference approximates the log odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, override_threshold: float = 0.999
) -> DataFrame:
    """Keep rows whose predicted language is neither ``und`` nor ambiguous, preserving all columns.

    The prediction fills a null ``lang``, and overrides an existing one if its score is at least ``override_threshold``.
    """
    predictions = docs.select(
        struct("*").alias("row"), model.predict("text").alias("guess")
    )
    identified = predictions.filter(
        (col("guess.lang") != UNDETERMINED) & ~col("guess.ambiguous")
    )
    lang = coalesce(
        when(col("guess.score") < override_threshold, col("row.lang")), "guess.lang"
    )
    return identified.select(col("row").withField("lang", lang).alias("row")).select(
        "row.*"
    )


def _sample_per_language(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, downsampling by hash first to keep the shuffle small."""
    text_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("text").alias("texts")
    )
    sampled = labelled.join(broadcast(text_counts), "lang").filter(
        pmod(xxhash64("text"), col("texts")) < 1.2 * limit
    )
    return (
        top_k(sampled.distinct(), ["lang"], [F.hash("text"), "text"], limit)
        .select("lang", "text")
        .repartition("text")
    )


def _build_language_profiles(sample: DataFrame, languages: list[str]) -> np.ndarray:
    """Return smoothed n-gram log frequencies, mean-centred across languages, with shape (hash buckets, languages)."""
    shape = (len(languages), 1 << HASH_BITS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        counts = np.zeros(shape)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text.iter_text_slices(batch["text"])
        ):
            for language, ngram_counts in zip(
                chunk["lang"].to_pylist(), _count_ngrams(chunk["text"])
            ):
                counts[languages.index(language)] += ngram_counts
        return {"counts": counts}

    counts = sum_over_partitions(sample, count_partition, {"counts": shape})["counts"]
    freqs = counts / counts.sum(axis=1, keepdims=True)
    log_freqs = np.log(freqs + 0.01 * freqs.mean(axis=0) + 1 / counts.sum())
    return (log_freqs - log_freqs.mean(axis=0)).T.astype(np.float32)


def _score_profiles(texts: pa.Array, profiles: np.ndarray) -> np.ndarray:
    return np.array(
        [
            counts.astype(np.float32) @ profiles / math.sqrt(counts.sum())
            for counts in _count_ngrams(texts)
        ]
    )


def _count_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's hashed n-gram counts, after lowercasing and collapsing non-word runs to one zero byte."""
    data, offsets = text.to_utf8_buffer(pc.utf8_lower(texts), b" " * MAX_NGRAM_LENGTH)
    in_word = text.translate(data, _WORD_BYTE_TABLE).view(bool)
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[1:, None] - np.arange(1, MAX_NGRAM_LENGTH + 1)] = True
    normalised = (data * in_word)[keep_mask]
    hashes = np.zeros(len(normalised), np.uint32)
    buckets = np.empty((MAX_NGRAM_LENGTH, len(normalised)), np.uint16)
    for lag in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(normalised, lag) + 1) * np.uint32(0x9E3779B1)
        buckets[lag] = hashes >> (32 - HASH_BITS)
    ends = np.cumsum(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64))
    for start, end in pairwise([0, *ends.tolist()]):
        yield np.bincount(
            buckets[:, start : end - MAX_NGRAM_LENGTH + 1].ravel(),
            minlength=1 << HASH_BITS,
        )
