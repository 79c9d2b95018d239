"""Benchmark contamination detection using a positional inverted index and only DataFrame operations.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from recfunnel.llm.corpus import select_valid_texts, join_side_table, null_to_empty
from recfunnel.operators.joins import lookup_join
from recfunnel.workspace import new_scratch_path, pin

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# End-of-document sentinel. Words are never empty, so it cannot collide with one. Its position equals the word count.
END_MARKER = ""


def _words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    is_ascii = octet_length(word) == F.length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def extract_terms(text: Column | str) -> Column:
    """Tokenise a text into normalised index terms."""
    return transform(_words(text), _normalize_term)


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored as two tables: ``postings`` (``term``, ``doc_id``, 0-based ``position``) and term frequencies."""

    postings: DataFrame
    frequencies: DataFrame

    @classmethod
    def build(
        cls, docs_df: DataFrame, path: str, vocabulary_df: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index ``doc_id`` and ``text`` at a new ``path``, optionally limited to each ``term`` in ``vocabulary_df``."""
        words = posexplode(array_append(_words("text"), END_MARKER)).alias(
            "position", "word"
        )
        postings_df = select_valid_texts(docs_df).select("doc_id", words)
        postings_df = postings_df.select(
            _normalize_term(col("word")).alias("term"), "doc_id", "position"
        )
        if vocabulary_df is not None:
            allowed_terms_df = vocabulary_df.select("term").union(
                docs_df.sparkSession.range(1).select(lit(END_MARKER))
            )
            postings_df = join_side_table(
                postings_df, pin(allowed_terms_df.distinct()), "term"
            )
        postings_df.write.parquet(f"{path}/postings")
        stored_df = docs_df.sparkSession.read.parquet(f"{path}/postings")
        stored_df.groupBy("term").agg(count("*").alias("frequency")).write.parquet(
            f"{path}/frequencies"
        )
        return cls.load(docs_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        return cls(
            spark.read.parquet(f"{path}/postings"),
            spark.read.parquet(f"{path}/frequencies"),
        )

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        end_markers_df = self.postings.filter(col("term") == END_MARKER)
        return end_markers_df.groupBy("doc_id").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def matches(self, phrases_df: DataFrame, slop: int = 0) -> DataFrame:
        """Search for each phrase's ``terms`` and return ``phrase_id``, ``doc_id``, ``start`` and ``length`` per match.

        Each posting of a phrase's rarest term yields a candidate start position. A candidate matches if every other
        term is within ``slop`` words of its expected position, so 0 requires an exact phrase match. The second rarest
        term prunes nearly all candidates, and postings of the common terms are read only for the remaining documents.
        Postings are joined on document and position, so frequent terms do not cause key skew.
        """
        terms_df = phrases_df.select(
            "phrase_id",
            size("terms").alias("length"),
            posexplode("terms").alias("at", "term"),
        )
        rarity = row_number().over(
            Window.partitionBy("phrase_id").orderBy(asc_nulls_first("frequency"), "at")
        )
        terms_df = pin(
            lookup_join(terms_df, self.frequencies, "term")
            .withColumn("rarity", rarity)
            .drop("frequency")
        )
        rarity, length = col("rarity"), col("length")

        candidates_df = join_side_table(
            self.postings, terms_df.filter(rarity == 1), "term"
        )
        candidates_df = candidates_df.select(
            "phrase_id", "doc_id", (col("position") - col("at")).alias("start")
        )

        second_rarest_df = terms_df.filter(rarity == least(lit(2), length)).withColumn(
            "needed", lit(1)
        )
        postings_df = join_side_table(
            self.postings, second_rarest_df.select("term"), "term", "left_semi"
        )
        pruned_df = pin(
            _intersect_postings(
                candidates_df, second_rarest_df, postings_df, slop
            ).drop("length")
        )

        other_terms_df = terms_df.filter(rarity >= least(lit(3), length)).withColumn(
            "needed", greatest(length - 2, lit(1))
        )
        postings_df = join_side_table(
            self.postings, pruned_df.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        return _intersect_postings(pruned_df, other_terms_df, postings_df, slop)


def _intersect_postings(
    candidates_df: DataFrame, terms_df: DataFrame, postings_df: DataFrame, slop: int
) -> DataFrame:
    """Keep the candidates for which ``needed`` phrase terms occur within ``slop`` of their expected positions."""
    expected_pos = col("start") + col("at")
    probes_df = join_side_table(candidates_df, terms_df, "phrase_id")
    probes_df = probes_df.withColumn(
        "position", explode(sequence(expected_pos - slop, expected_pos + slop))
    )
    hits_df = probes_df.join(postings_df, ["doc_id", "position", "term"], "left_semi")
    grouped_df = hits_df.groupBy(
        "phrase_id", "doc_id", "start", "length", "needed"
    ).agg(collect_set("at").alias("seen"))
    return grouped_df.filter(size("seen") == col("needed")).drop("needed", "seen")


def build_benchmark_windows(items_df: DataFrame, window: int) -> DataFrame:
    """Return ``item_id`` and ``terms`` for each sliding window of ``window`` words. Shorter items yield one window."""
    tokenised_df = items_df.select(
        "item_id", extract_terms("text").alias("terms")
    ).filter(size("terms") > 0)
    starts = sequence(lit(1), greatest(size("terms") - window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("terms", start, window))
    return tokenised_df.select("item_id", explode(windows).alias("terms"))


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    window: int = 10,
    slop: int = 0,
    index_path: str | None = None,
) -> DataFrame:
    """Report each document's overlap with the benchmark items in ``items_df`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a matched window), ``item_ids`` and
    ``spans`` (the matches, as end-exclusive word ranges). The index is restricted to the benchmark vocabulary, which
    does not affect recall, and is written to ``index_path`` or shared scratch storage.

    Null and empty texts have no words, and long texts are not truncated. Documents with a null id are dropped. Rows
    that share an id are treated as one document with the union of their postings. Items with a null id still match but
    are omitted from ``item_ids``, and duplicate items are listed once. An empty benchmark produces no matches. Other
    columns are ignored.
    """
    windows_df = build_benchmark_windows(items_df, window).distinct()
    windows_df = pin(
        windows_df.withColumn("phrase_id", unhex(md5(array_join("terms", " "))))
    )
    vocabulary_df = windows_df.select(explode("terms").alias("term"))
    index = PositionalIndex.build(
        docs_df,
        index_path or new_scratch_path(docs_df.sparkSession, "positional-index"),
        vocabulary_df,
    )
    matches_df = pin(
        index.matches(windows_df.select("phrase_id", "terms").distinct(), slop)
    )

    span = struct("start", (col("start") + col("length")).alias("end"))
    spans_df = matches_df.groupBy("doc_id").agg(
        sort_array(collect_set(span)).alias("spans")
    )
    phrase_items_df = windows_df.select("phrase_id", "item_id")
    doc_items_df = join_side_table(
        matches_df.select("doc_id", "phrase_id").distinct(),
        phrase_items_df,
        "phrase_id",
    )
    doc_items_df = doc_items_df.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    report_df = (
        index.lengths()
        .join(spans_df, "doc_id", "left")
        .join(doc_items_df, "doc_id", "left")
    )
    report_df = report_df.withColumns(
        {name: coalesce(name, array()) for name in ("item_ids", "spans")}
    )
    report_df = report_df.withColumn("spans", transform("spans", _clip_to_document))
    hit_positions = array_distinct(
        flatten(
            transform("spans", lambda span: sequence(span["start"], span["end"] - 1))
        )
    )
    return report_df.select(
        "doc_id",
        "n_words",
        size(hit_positions).cast("long").alias("n_hit"),
        "item_ids",
        "spans",
    )


def _clip_to_document(span: Column) -> Column:
    """Clip a span to the document bounds, since a proximity match can extend past either end."""
    return struct(
        greatest(span["start"], lit(0)).alias("start"),
        least(span["end"], "n_words").alias("end"),
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that have a ``find_contamination`` match or a null id. All columns are preserved."""
    report_df = find_contamination(docs_df, items_df, window, slop)
    contaminated_ids_df = pin(report_df.filter(size("spans") > 0).select("doc_id"))
    rows_df = docs_df.filter(isnotnull("doc_id")).select(
        "doc_id", struct("*").alias("row")
    )
    return join_side_table(rows_df, contaminated_ids_df, "doc_id", "left_anti").select(
        "row.*"
    )
