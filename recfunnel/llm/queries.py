"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from recfunnel.llm.corpus import read_corpus, repartition_if_single_file
from recfunnel.llm.decontamination import find_contamination
from recfunnel.llm.extraction import MainTextModel, extract_main_text
from recfunnel.llm.jaccard import JaccardJoin
from recfunnel.llm.language import LanguageModel
from recfunnel.llm.packing import pack_documents
from recfunnel.llm.page_examples import generate_page_examples
from recfunnel.llm.pii import PiiTagger
from recfunnel.llm.pii_examples import generate_pii_examples
from recfunnel.llm.pii_patterns import PII_RULES
from recfunnel.llm.quality import score_documents
from recfunnel.llm.quality_classifier import DocumentClassifier
from recfunnel.llm.sharding import assign_shards, link_duplicates, measure_documents
from recfunnel.llm.warc import read_archives, resolve_revisits, write_archives
from recfunnel.workspace import new_scratch_path

NUM_SHARDS = 24
TOKENIZER_FILENAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating exact duplicates."""
    docs = measure_documents(read_corpus(spark, data_dir, "documents"))
    sharded = assign_shards(
        docs.drop("digest"), link_duplicates(docs, "digest"), NUM_SHARDS
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus(spark, data_dir, "documents"),
        get_tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids so that a data loader can verify them."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether to keep it.

    The documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    classifier = DocumentClassifier.fit(docs, labels, ["quality", "toxic"])
    scored = score_documents(
        repartition_if_single_file(docs), classifier, labels, host="source", path="lang"
    )
    is_good = col("quality.score") >= 0.5
    is_toxic = col("toxic.score") > 0.5
    return scored.select(
        "doc_id",
        (is_good & ~is_toxic).alias("keep"),
        col("quality.score").alias("quality_score"),
        "quality.text_score",
        "quality.host_rate",
        "quality.path_rate",
        col("toxic.score").alias("toxic_score"),
        is_good.alias("is_good"),
        is_toxic.alias("is_toxic"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans detected by the pattern rules."""
    tagger = PiiTagger.fit(generate_pii_examples(spark))
    tagged = repartition_if_single_file(
        read_corpus(spark, data_dir, "documents")
    ).select("doc_id", tagger.spans("text").alias("spans"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return tagged.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_RULES
        ],
        sha2(serialize_spans(filter_spans(*PII_RULES)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_if_single_file(read_corpus(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages, MainTextModel.fit(generate_page_examples(spark)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of the documents marked ``held_out`` is excluded from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    model = LanguageModel.fit(docs.filter(~held_out))
    predictions = repartition_if_single_file(docs).select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("guess")
    )
    lang_pred = col("guess.lang").alias("lang_pred")
    return predictions.select(
        "doc_id",
        "held_out",
        lang_pred,
        "guess.score",
        "guess.runner_up",
        "guess.ambiguous",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    docs = repartition_if_single_file(read_corpus(spark, data_dir, "documents"))
    items = read_corpus(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.75."""
    return JaccardJoin.of(
        repartition_if_single_file(read_corpus(spark, data_dir, "documents"))
    ).components()


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``output`` or a shared scratch path, then read back the record metadata."""
    output = output or new_scratch_path(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), output, datetime.now(UTC))
    records = resolve_revisits(read_archives(spark, output, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
