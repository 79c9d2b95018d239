"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. Every stage except the
last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from recfunnel.llm.corpus import (
    read_corpus,
    materialize_to_storage,
    repartition_if_single_file,
)
from recfunnel.llm.decontamination import drop_contaminated
from recfunnel.llm.jaccard import drop_near_duplicates
from recfunnel.llm.language import LanguageModel, filter_identified_languages
from recfunnel.llm.packing import pack_documents
from recfunnel.llm.pii import PiiTagger, mask_documents
from recfunnel.llm.pii_examples import generate_pii_examples
from recfunnel.llm.queries import END_OF_DOCUMENT_ID, get_tokenizer_path, with_checksums
from recfunnel.workspace import passing_pins


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those whose language can't be identified.

    Null texts, texts without letters and ambiguous texts are dropped; if no document is labelled, all rows are dropped.
    A missing or clearly wrong ``lang`` is corrected. Duplicate rows and rows without an id get no special handling.
    """
    return filter_identified_languages(
        repartition_if_single_file(docs), LanguageModel.fit(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the smallest id per group.

    Rows without an id are dropped; blank documents are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Rows without an id are also dropped.
    """
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with the name of its entity type. All rows are kept, and null texts remain null."""
    return mask_documents(docs, PiiTagger.fit(generate_pii_examples(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row and pack the segments, with their ids, into 2,048-token sequences. Null counts as empty."""
    return with_checksums(
        pack_documents(docs, get_tokenizer_path(), END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result to shared storage.

    A stage's checkpoints are released as soon as its result is written.
    """
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        with passing_pins():
            docs = materialize_to_storage(
                stage(spark, docs, data_dir), name.replace("_", "-")
            )
    return docs
