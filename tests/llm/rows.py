"""Test data builders for the corpus tests. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "row guess term position size shard slot pool digest tree hash spans count payload anchor a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1 2 3",
    "one",
    "ONE",
    "É é 漢字 🙂",
    "a\x00b",
    "end.\n\n\nstart",
    "x" * 100_000,
]


def prose(seed: int, num_words: int) -> str:
    """Generate random words with sentence and line breaks."""
    rng = Random(seed)
    return "".join(
        f"w{rng.randrange(5000)}{rng.choice([' '] * 12 + ['. ', '.\n'])}"
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace or delete words in the text."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"v{rng.randrange(3)}"])
    return " ".join(words)


def make_documents_df(spark, texts, num_partitions: int = 3):
    """Build a documents DataFrame from texts (assigned IDs from 0) or tuples of leading column values."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    columns = {
        name: [row[i] if i < len(row) else None for row in rows]
        for i, name in enumerate(["doc_id", "text", "lang", "source", "n_chars"])
    }
    schema = pa.schema(
        zip(columns, [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()])
    )
    return spark.createDataFrame(pa.table(columns, schema)).repartition(num_partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )
