"""Exact Jaccard similarity self-join on the word shingles of documents, using T-occurrence search.

A match must appear in at least T of a document's inverted lists, so it must appear in at least one list of a prefix
made up of the shortest ones (prefix filtering). Each document is shuffled, with all its lists, to the anchors of those
prefix lists, and documents that share an anchor are compared using DivideSkip. Near-duplicates have almost the same
anchors, so a document is replicated only a few times regardless of its length. Documents that overlap too little with
the corpus are pruned before this shuffle.

Words are split on ASCII whitespace, and A to Z are lowercased. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from recfunnel.kernels.arrays import iter_key_groups
from recfunnel.llm.components import connected_components
from recfunnel.llm.corpus import join_side_table
from recfunnel.llm.kernels.divide_skip import (
    SimilarPair,
    DocumentProfile,
    every_link,
    spanning_links,
)
from recfunnel.llm.shingle_index import ShingleIndex
from recfunnel.operators.joins import lookup_join
from recfunnel.operators.ordering import top_k
from recfunnel.workspace import pin, get_task_count

# Fixed cost added to each document's list count, so that the block load also bounds the documents per block.
DOCUMENT_BASE_COST = 256


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared self-join of a ``doc_id`` and ``text`` table that yields similar pairs or their connected components.

    A text shorter than the shingle width forms a single shingle. Null, empty and blank texts have no shingles and never
    match. Long texts are not truncated. The similarity threshold is inclusive. Rows with a null id are dropped. Rows
    that share an id are treated as one document, represented by the text with the smallest hash. Other columns are
    ignored.
    """

    members: DataFrame
    profiles: DataFrame
    visits: DataFrame
    percent: int
    block_load: int

    @classmethod
    def of(
        cls,
        docs_df: DataFrame,
        width: int = 5,
        percent: int = 75,
        block_load: int = 1 << 17,
        split_length: int = 4096,
    ) -> "JaccardJoin":
        """Prepare a join of documents whose ``width``-word shingle sets have at least ``percent`` Jaccard similarity.

        Each anchor's documents are split into blocks of about ``block_load`` lists, and a task holds two blocks at a
        time. Neither ``block_load`` nor ``split_length`` (see ``ShingleIndex``) affects the result.
        """
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100"
            )
        index = ShingleIndex.build(docs_df, width, split_length)
        profiles_df = pin(_build_profiles(index, percent))
        return cls(
            index.members,
            profiles_df,
            pin(_explode_anchors(profiles_df, percent, block_load)),
            percent,
            block_load,
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct shingle sets.

        The columns are ``doc_id`` < ``other_id``, ``n_shared``, ``n_union`` and ``similarity``. Each set is identified
        by its smallest document id, and ``members`` maps every document to its ``set_id``.
        """
        singletons_df = self.visits.withColumns(
            {"component_id": col("doc_id"), "settled": lit(False)}
        )
        links_df = self._search(self._block_pairs(singletons_df), every_link).distinct()
        return links_df.withColumn("similarity", col("n_shared") / col("n_union"))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) for each document.

        The first pass searches each block independently. Each document is hashed to two blocks, and the anchor's
        representative document is replicated to all of them. This connects most of a large near-duplicate cluster in
        linear time. The second pass compares only the documents outside the anchor's largest component against all
        other blocks.
        """
        num_blocks = col("blocks")
        hashed_blocks = array_distinct(
            array(_assign_block(num_blocks, 1), _assign_block(num_blocks, 2))
        )
        block_ids = when(
            col("doc_id") == col("typical"), sequence(lit(0), num_blocks - 1)
        ).otherwise(hashed_blocks)
        tiles_df = self.visits.withColumn("block", explode(block_ids)).withColumn(
            "tile", xxhash64("anchor", "block")
        )
        components_df = connected_components(
            self._search(
                tiles_df.withColumn("component_id", col("doc_id")), spanning_links
            )
        )

        multi_block_df = self.visits.filter(col("blocks") > 1)
        if multi_block_df.count():
            extra_links_df = self._search(
                self._block_pairs(
                    _with_component_status(multi_block_df, components_df)
                ),
                spanning_links,
            )
            components_df = connected_components(
                extra_links_df.select("doc_id", "other_id").union(components_df)
            )

        assigned_df = lookup_join(
            self.members, components_df.withColumnRenamed("doc_id", "set_id"), "set_id"
        )
        return assigned_df.select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "set_id").alias("component_id"),
        )

    def _block_pairs(self, anchor_docs_df: DataFrame) -> DataFrame:
        """Assign block-pair tiles so that any two documents of an anchor share a tile, unless both are ``settled``."""
        is_settled = col("settled")
        block_counts_df = anchor_docs_df.groupBy("anchor").agg(
            *[
                ceil(
                    F.sum(when(condition, col("load")).otherwise(0)) / self.block_load
                ).alias(name)
                for name, condition in (
                    ("open_blocks", ~is_settled),
                    ("settled_blocks", is_settled),
                )
            ]
        )
        open_blocks = col("open_blocks")
        settled_blocks = col("settled_blocks")
        block_id = when(
            is_settled, open_blocks + _assign_block(settled_blocks, 3)
        ).otherwise(_assign_block(open_blocks, 3))
        partner_blocks = sequence(
            lit(0), open_blocks + when(is_settled, 0).otherwise(settled_blocks) - 1
        )
        pairs_df = lookup_join(
            anchor_docs_df, block_counts_df.filter(open_blocks > 0), "anchor", "inner"
        )
        pairs_df = pairs_df.withColumn("partner", explode(partner_blocks))
        return pairs_df.withColumn(
            "tile",
            xxhash64(
                "anchor", least(block_id, "partner"), greatest(block_id, "partner")
            ),
        )

    def _search(self, tiles_df: DataFrame, find_links: Callable) -> DataFrame:
        percent = self.percent

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            columns = (
                [tile[name].to_pylist() for name in DocumentProfile._fields]
                for tile in iter_key_groups(batches, "tile")
            )
            links = (
                link
                for tile in columns
                for link in find_links(map(DocumentProfile, *tile), percent)
            )
            for chunk in batched(links, 1 << 16):
                yield pa.record_batch(
                    list(np.array(chunk, np.int64).T), list(SimilarPair._fields)
                )

        rows_df = lookup_join(
            tiles_df.select("tile", "doc_id", "component_id"),
            self.profiles,
            "doc_id",
            "inner",
        )
        rows_df = rows_df.select("tile", *DocumentProfile._fields).repartition(
            get_task_count(tiles_df.sparkSession), "tile"
        )
        return rows_df.sortWithinPartitions("tile").mapInArrow(
            search_tiles, ", ".join(f"{n} long" for n in SimilarPair._fields)
        )


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``JaccardJoin`` component.

    All columns are preserved. Rows with a null id are dropped, rows that share an id are reduced to one, and documents
    with no words are all kept.
    """
    components_df = JaccardJoin.of(docs_df, width, percent).components()
    near_duplicate_ids_df = pin(
        components_df.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    rows_df = docs_df.filter(isnotnull("doc_id")).select(
        "doc_id", struct("*").alias("row")
    )
    deduped_df = join_side_table(rows_df, near_duplicate_ids_df, "doc_id", "left_anti")

    repeated_ids_df = pin(
        rows_df.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if repeated_ids_df.count():
        sort_keys = [xxhash64(coalesce("row.text", lit(""))), to_json("row")]
        first_rows_df = top_k(
            join_side_table(deduped_df, repeated_ids_df, "doc_id", "left_semi"),
            ["doc_id"],
            sort_keys,
            1,
        ).drop("place")
        deduped_df = join_side_table(
            deduped_df, repeated_ids_df, "doc_id", "left_anti"
        ).unionByName(first_rows_df)
    return deduped_df.select("row.*")


def _build_profiles(index: ShingleIndex, percent: int) -> DataFrame:
    """Collect the inverted lists and prefix anchors of each document that shares enough shingles to have a match.

    ``reach`` is the cumulative weight of a list and all longer ones, an upper bound on the overlap with a candidate
    first found in that list. ``oddness`` is a sort key that orders documents by the number of shingles unique to them,
    then by the rarity of their rarest shared shingle.
    """
    sizes_df = index.members.select("doc_id", col("n_shingles").alias("size"))
    longest_first = Window.partitionBy("doc_id").orderBy(desc("length"), "list_id")
    max_overlap = F.sum("weight").over(
        longest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lists_df = index.lists.join(sizes_df, "doc_id").withColumn("reach", max_overlap)
    in_prefix = 100 * col("reach") >= percent * col("size")
    profiles_df = lists_df.groupBy("doc_id", "size").agg(
        collect_list(struct("list_id", "weight")).alias("lists"),
        collect_list(when(in_prefix, struct("anchor", "reach"))).alias("anchors"),
        struct(col("size") - F.sum("weight"), -F.min("length"), "doc_id").alias(
            "oddness"
        ),
    )
    columns = {"list_ids": col("lists.list_id"), "weights": col("lists.weight")}
    return profiles_df.filter(size("anchors") > 0).withColumns(columns).drop("lists")


def _explode_anchors(
    profiles_df: DataFrame, percent: int, block_load: int
) -> DataFrame:
    """Return one row per anchor and document, keeping only documents that can have a match at that anchor.

    Each row has the document's ``load``, the anchor's number of ``blocks`` and its representative document id
    (``typical``).
    """
    load = (size("list_ids") + DOCUMENT_BASE_COST).alias("load")
    anchor_docs_df = profiles_df.select(
        "doc_id", "size", "oddness", load, inline("anchors")
    )
    anchor_docs_df = anchor_docs_df.groupBy(
        "anchor", "doc_id", "size", "oddness", "load"
    ).agg(F.max("reach").alias("reach"))
    min_sizes_df = anchor_docs_df.groupBy("anchor").agg(F.min("size").alias("smallest"))
    can_match = (100 + percent) * col("reach") >= percent * (
        col("size") + col("smallest")
    )
    anchor_docs_df = pin(
        lookup_join(
            anchor_docs_df, min_sizes_df, "anchor", "inner", where=can_match
        ).drop("size", "reach", "smallest")
    )
    anchor_stats_df = anchor_docs_df.groupBy("anchor").agg(
        count("*").alias("docs"),
        ceil(F.sum("load") / block_load).alias("blocks"),
        F.min("oddness")["doc_id"].alias("typical"),
    )
    return lookup_join(
        anchor_docs_df, anchor_stats_df.filter(col("docs") > 1), "anchor", "inner"
    ).drop("oddness", "docs")


def _with_component_status(
    anchor_docs_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Add each document's current ``component_id`` and a ``settled`` flag marking the anchor's largest component."""
    anchor_docs_df = pin(
        lookup_join(anchor_docs_df, components_df, "doc_id").withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
    )
    sizes_df = anchor_docs_df.groupBy("anchor", "component_id").count()
    largest_df = sizes_df.groupBy("anchor").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("bulk")
    )
    return pin(
        lookup_join(anchor_docs_df, largest_df, "anchor", "inner").withColumn(
            "settled", col("component_id") == col("bulk")
        )
    )


def _assign_block(num_blocks: Column, salt: int) -> Column:
    return pmod(xxhash64("doc_id", "anchor", lit(salt)), num_blocks)
