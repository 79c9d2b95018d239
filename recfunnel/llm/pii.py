"""PII detection and masking using validated regex patterns, plus a conditional random field for free-form entities."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, coalesce, isnotnull, length

from recfunnel.llm.corpus import deterministic_sample, apply_text_kernel
from recfunnel.llm.kernels.crf import ChainCrf
from recfunnel.llm.kernels.text import change_mask
from recfunnel.llm.kernels.word_shapes import NUM_FEATURES, Tokens
from recfunnel.llm.pii_patterns import PREFILTER_PATTERN, PiiSpan, find_pattern_spans

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class PiiTagger:
    """Sequence tagger that labels each token as one of ``kinds`` or as non-PII, using nearby word-shape features."""

    kinds: list[str]
    crf: ChainCrf

    @classmethod
    def fit(
        cls, examples: DataFrame, max_examples: int = 5000, penalty: float = 0.1
    ) -> "PiiTagger":
        """Fit on a deterministic sample of short passages with ``text`` and labelled ``spans`` (``SPANS_SCHEMA``).

        Null texts are dropped and null spans are ignored. If there are no spans, detection uses only the patterns.
        """
        valid_examples = examples.filter(isnotnull("text")).select(
            "text", array_compact("spans").alias("spans")
        )
        rows = deterministic_sample(
            valid_examples, ["text", "spans"], max_examples
        ).collect() or [("", None)]
        raw_spans = [
            (text_idx, span)
            for text_idx, row in enumerate(rows)
            for span in row[1] or ()
        ]
        parsed_spans = [
            (text_idx, PiiSpan(span["kind"], span["start"], span["end"]))
            for text_idx, span in raw_spans
        ]
        valid_spans = [
            (text_idx, span) for text_idx, span in parsed_spans if None not in span
        ]
        kinds = sorted({span.kind for _, span in valid_spans})

        tokens = Tokens.of(pa.array([row[0] for row in rows]))
        text_indices, offsets = tokens.code_points(tokens.starts)
        labels = np.zeros(len(offsets), np.int64)
        token_mask = ~tokens.is_edge()
        for text_idx, span in valid_spans:
            labels[
                (text_indices == text_idx)
                & (offsets >= span.start)
                & (offsets < span.end)
            ] = (kinds.index(span.kind) + 1)
        return cls(
            kinds,
            ChainCrf.fit(
                tokens.chain().only(token_mask),
                labels[token_mask],
                (NUM_FEATURES, len(kinds) + 1),
                penalty,
            ),
        )

    def spans(self, text: Column | str) -> Column:
        """Return all PII spans in the full text as a ``SPANS_SCHEMA`` column. Null or empty texts have no spans.

        Pattern spans come first and are always kept. CRF spans follow, except those fully covered by pattern spans.
        Each group is ordered by kind, then start.
        """
        return apply_text_kernel(
            text, lambda texts: [self.find(texts)], f"spans {SPANS_SCHEMA}"
        )["spans"]

    def masked(self, text: Column | str) -> Column:
        """Replace each PII span with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged and nulls stay null."""

        def mask_batch(texts: pa.Array) -> list:
            return [
                [
                    _mask_spans(text.as_py(), spans) if spans else None
                    for text, spans in zip(texts, self.find(texts))
                ]
            ]

        return coalesce(
            apply_text_kernel(text, mask_batch, "changed string")["changed"], text
        )

    def find(self, texts: pa.Array) -> list[list[PiiSpan]]:
        """Return the PII spans for each text in a batch."""
        prefilter_hits = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        spans_by_text = [
            list(find_pattern_spans(texts[i].as_py())) if hit else []
            for i, hit in enumerate(prefilter_hits)
        ]
        pattern_offsets = {}
        for i, span in sorted(self._tag(texts)) if self.kinds else ():
            if i not in pattern_offsets:
                pattern_offsets = {
                    i: {
                        offset
                        for match in spans_by_text[i]
                        for offset in range(match.start, match.end)
                    }
                }
            if not pattern_offsets[i].issuperset(range(span.start, span.end)):
                spans_by_text[i].append(span)
        return spans_by_text

    def label(self, tokens: Tokens) -> np.ndarray:
        """Return the Viterbi label of each token. Decoding is skipped for tokens that are provably non-PII."""
        chain = tokens.chain()
        needs_decoding = self.crf.undecided(chain) & ~tokens.is_edge()
        labels = np.zeros(len(needs_decoding), np.int64)
        labels[needs_decoding] = self.crf.decode(chain.only(needs_decoding))
        return labels

    def _tag(self, texts: pa.Array) -> list[tuple[int, PiiSpan]]:
        tokens = Tokens.of(texts)
        labels = self.label(tokens)
        run_starts = np.flatnonzero(change_mask(labels))
        pii_runs = np.flatnonzero(labels[run_starts])
        first_tokens = run_starts[pii_runs]
        last_tokens = run_starts[pii_runs + 1] - 1
        text_indices, offsets = tokens.code_points(
            np.array([tokens.starts[first_tokens], tokens.ends[last_tokens]])
        )
        kinds = [self.kinds[label - 1] for label in labels[first_tokens]]
        return list(
            zip(text_indices[0].tolist(), map(PiiSpan, kinds, *offsets.tolist()))
        )


def mask_documents(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Mask PII in ``text`` and recompute ``n_chars`` if present. Duplicate rows and other columns are preserved."""
    masked = docs.withColumn("text", tagger.masked("text"))
    return (
        masked.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked
    )


def _mask_spans(text: str, spans: list[PiiSpan]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
