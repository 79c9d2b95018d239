"""Merkle trees over the sections and paragraphs of documents, using only built-in Spark functions.

Each line is a paragraph, and its sentences are the leaves. A section ends at an empty line or at a content-defined
boundary, which the paragraph hash selects for one paragraph in eight. Text without empty lines therefore still has
sections, and an insertion never shifts later boundaries. Each node is the SHA-256 of its level name and its children.
The tree covers every character, so two roots are equal if and only if the texts are equal.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from recfunnel.llm.corpus import null_to_empty

SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?]) "


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a struct of ``root`` and ``sections``. Null is treated as one empty paragraph.

    Each section has a ``hash``, the 0-based index of its ``first`` paragraph and its ``paragraphs``. Each paragraph has
    a ``hash``, ``n_chars`` and the hashes of its ``sentences``.
    """
    paragraphs = transform(split(null_to_empty(text), "\n"), _build_paragraph_node)
    return _let(
        _let(paragraphs, _build_sections),
        lambda sections: struct(
            _hash_node("document", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root hash) and ``tree`` for every row, including duplicates and null ids.

    Other columns are ignored, and no shuffle is needed.
    """
    trees_df = docs_df.select("doc_id", merkle_tree("text").alias("tree"))
    return trees_df.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct nodes: 1 only for identical texts, 0 for unrelated ones."""

    def dice(node_sets: Column) -> Column:
        return (
            2
            * size(array_intersect(node_sets[0], node_sets[1]))
            / (size(node_sets[0]) + size(node_sets[1]))
        )

    return when(tree["root"] == other["root"], 1.0).otherwise(
        _let(array(_distinct_node_hashes(tree), _distinct_node_hashes(other)), dice)
    )


def locate_edits(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two outputs of ``fingerprint_documents`` to find the paragraphs that were ``removed`` or ``added``.

    Returns ``doc_id``, ``change``, ``section_no`` and ``paragraph_no`` (in the version that contains the paragraph) and
    ``n_chars``. Only differing subtrees are expanded at each level. A modified paragraph is reported as both removed
    and added, and a moved one is not reported. Among identical paragraphs, the last occurrences count as changed. A
    document present in only one input is reported in full. Rows with a null id are dropped, and duplicate rows count
    once.
    """
    version_dfs = [
        df.select(
            "doc_id",
            lit(change).alias("change"),
            col("fingerprint").alias("hash"),
            "tree.sections",
        )
        for df, change in ((before_df, "removed"), (after_df, "added"))
    ]
    key_cols = ["doc_id", "change", "hash"]
    trees_df = version_dfs[0].unionByName(version_dfs[1])
    changed_df = trees_df.join(
        _find_unmatched_nodes(trees_df.select(key_cols).distinct(), "hash"),
        key_cols,
        "left_semi",
    ).dropDuplicates(key_cols)

    sections_df = changed_df.select(
        "doc_id", "change", posexplode("sections").alias("section_no", "section")
    )
    sections_df = _find_unmatched_nodes(
        sections_df.select("doc_id", "change", "section_no", "section.*"), "section_no"
    )
    section_cols = ["doc_id", "change", "section_no"]
    paragraphs = sections_df.select(
        *section_cols, "first", posexplode("paragraphs").alias("within", "paragraph")
    )
    paragraph_no = (col("first") + col("within")).alias("paragraph_no")
    paragraphs = paragraphs.select(
        *section_cols, paragraph_no, "paragraph.hash", "paragraph.n_chars"
    )
    return _find_unmatched_nodes(paragraphs, "paragraph_no").drop("hash")


def _find_unmatched_nodes(nodes_df: DataFrame, order_col: str) -> DataFrame:
    """Return the nodes with no match in the other version, pairing the n-th occurrence of a hash on each side."""
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "hash", "change").orderBy(order_col)
    )
    version_count = count("*").over(Window.partitionBy("doc_id", "hash", "nth"))
    numbered_df = (
        nodes_df.repartition("doc_id", "hash")
        .withColumn("nth", occurrence)
        .withColumn("twins", version_count)
    )
    return numbered_df.filter(col("twins") == 1).drop("nth", "twins")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _hash_node(level: str, children: Column) -> Column:
    return sha2(concat_ws(":", lit(level), children), 256)


def _build_paragraph_node(line: Column) -> Column:
    leaves = transform(
        split(line, SENTENCE_BOUNDARY_PATTERN),
        lambda sentence: _hash_node("sentence", sentence),
    )
    return _let(
        leaves,
        lambda sentences: struct(
            _hash_node("paragraph", sentences).alias("hash"),
            length(line).alias("n_chars"),
            sentences.alias("sentences"),
        ),
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(end: Column) -> Column:
        last = paragraphs[end - 1]
        return (end == size(paragraphs)) | (last["n_chars"] == 0) | (last["hash"] < "2")

    def build_section(start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        return struct(
            _hash_node("section", children["hash"]).alias("hash"),
            start.alias("first"),
            children.alias("paragraphs"),
        )

    return _let(
        F.filter(sequence(lit(1), size(paragraphs)), is_section_end),
        lambda ends: transform(
            ends, lambda end, i: build_section(coalesce(get(ends, i - 1), lit(0)), end)
        ),
    )


def _distinct_node_hashes(tree: Column) -> Column:
    """Return a tree's distinct node hashes, excluding empty nodes because unrelated texts also share them."""
    level_names = ("sentence", "paragraph", "section")
    empty_hashes = accumulate(
        level_names, lambda child, level: _hash_node(level, child), initial=lit("")
    )
    paragraphs = flatten(tree["sections"]["paragraphs"])
    level_hashes = (
        array(tree["root"]),
        tree["sections"]["hash"],
        paragraphs["hash"],
        flatten(paragraphs["sentences"]),
    )
    return array_except(concat(*level_hashes), array(*empty_hashes))
