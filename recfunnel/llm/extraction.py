"""Main text extraction from web pages. A conditional random field labels each leaf block as article or boilerplate."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from recfunnel.llm.corpus import deterministic_sample, null_to_empty, apply_text_kernel
from recfunnel.llm.kernels.crf import ChainCrf, Chains
from recfunnel.llm.kernels.html_blocks import extract_block_features, parse_text_blocks

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class MainTextModel:
    """A CRF block classifier. ``numbers`` maps feature names to CRF weight rows, with row 0 reserved for the bias."""

    numbers: dict[str, int]
    crf: ChainCrf

    @classmethod
    def fit(
        cls, pages_df: DataFrame, max_pages: int = 2000, penalty: float = 0.3
    ) -> "MainTextModel":
        """Train on a deterministic sample of pages with ``html`` and ground-truth ``text`` in ``extract``'s format.

        Nulls are treated as empty strings. A model trained on no blocks extracts nothing.
        """
        labelled_df = pages_df.select(
            null_to_empty("html").alias("html"), null_to_empty("text").alias("text")
        )
        features, labels = [], []
        for html, text in deterministic_sample(
            labelled_df, ["html", "text"], max_pages
        ).collect():
            blocks, elements = parse_text_blocks(html)
            article_texts = set(text.split(BLOCK_SEPARATOR))
            features.append(extract_block_features(blocks, elements))
            labels += [block.text in article_texts for block in blocks]
        page_counts = Counter(
            name
            for page in features
            for name in {name for block in page for name in block}
        )
        frequent_features = sorted(
            name
            for name, count in page_counts.items()
            if count >= min(3, len(features))
        )
        feature_index = {name: i for i, name in enumerate(frequent_features, 1)}
        chains = _build_chains(features, feature_index)
        shape = (len(feature_index) + 1, 2)
        return cls(
            feature_index,
            ChainCrf.fit(chains, np.array(labels, np.int64), shape, penalty, steps=120),
        )

    def main_text(self, html: Column | str) -> Column:
        """Apply ``extract`` to an HTML column. Null input yields an empty string."""

        def extract_batch(pages: pa.Array) -> list:
            return [
                self.extract(
                    [
                        page.decode(errors="replace")
                        for page in pages.cast(pa.binary()).to_pylist()
                    ]
                )
            ]

        return apply_text_kernel(html, extract_batch, "text string")["text"]

    def extract(self, pages: list[str]) -> list[str]:
        """Return each page's article blocks joined in order, with HTML entities decoded and whitespace collapsed."""
        parsed = [parse_text_blocks(html) for html in pages]
        labels = iter(
            self.crf.decode(
                _build_chains(
                    [extract_block_features(*page) for page in parsed], self.numbers
                )
            ).tolist()
        )
        return [
            BLOCK_SEPARATOR.join([block.text for block in blocks if next(labels)])
            for blocks, _ in parsed
        ]


def extract_main_text(pages_df: DataFrame, model: MainTextModel) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for every row, without a shuffle.

    Pages with null or empty ``html``, or with no article, yield an empty string. Long pages are not truncated.
    Duplicate rows and null ids or URLs pass through, blocks with tied label scores are dropped, and other columns are
    ignored.
    """
    extracted_df = pages_df.select(
        "page_id", "url", model.main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _build_chains(
    page_features: list[list[list[str]]], feature_index: dict[str, int]
) -> Chains:
    context_index = {}
    context_ids = [
        context_index.setdefault(tuple(block), len(context_index))
        for page in page_features
        for block in page
    ]
    feature_ids = [
        [0, *sorted(filter(None, map(feature_index.get, block)))]
        for block in context_index
    ]
    fields = (
        [i for block in feature_ids for i in block],
        list(map(len, feature_ids)),
        context_ids,
        list(map(len, page_features)),
    )
    return Chains(*(np.array(values, np.int64) for values in fields))
