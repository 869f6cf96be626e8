"""Exact Jaccard self-join of documents on word shingles, computed as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix A, A @ A.T holds all pairwise overlaps. Sets of sizes m and n
need an overlap of at least t / (1 + t) * (m + n) to reach similarity t. This bound is applied in three stages:

1. Rows that share too few shingles with the whole corpus are pruned.
2. The remaining rows are partitioned into blocks of similar rows. A row is sent to the tile pairing its block
   with another only if they share a column that passes the prefix filter, with columns ordered rarest first.
3. Each tile accumulates its overlaps and drops the pairs below the bound.

Each tile emits a spanning forest and edge counts, so near-duplicate clusters are never materialized as pairs.
Finding the clusters does not require edge counts. Without them, a large cluster that is already known
to be connected (the ``crowd`` column) skips its self-join, so its cost is linear in its size.
"""

import math
from collections.abc import Callable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.llm import tiles
from bathecast.llm.components import connected_components
from bathecast.llm.expressions import let
from bathecast.llm.incidence import build_incidence_matrix
from bathecast.llm.tables import (
    prepare_ids_for_join,
    alias_columns,
    pack_record,
    unpack_record,
    with_group_aggregates,
    salted_left_join,
)
from bathecast.llm.tiles import Tile
from bathecast.operators.joins import prevent_broadcast
from bathecast.runtime import checkpoint, spread

# A row with this many entries counts as two rows when sizing blocks.
_ENTRIES_PER_ROW = 512
_GROUPS_PER_BLOCK = 4
# For a bucket of up to this many blocks, a full self-join costs no more than searching it for large clusters.
_SMALL_BLOCK_COUNT = 4
_ROW_COLUMNS = ("row", "size", "copies", "entries")


class JaccardJoin:
    """Self-join that matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``documents`` must have an integer ``doc_id`` and a ``text`` column. Text is split on ASCII whitespace, with
    A-Z lowercased. A shingle is ``width`` consecutive words, or all words of a shorter text. Each block holds
    about ``block_rows`` rows; this controls task memory and never affects the results.

    A text that is null or has no words has an empty set and matches nothing. Long texts are not truncated. Each
    row is a separate document, even if its id is null or duplicated; identical rows count as exact duplicates.
    Other columns do not affect matching, and empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        block_rows: int = 1024,
    ) -> None:
        if not 0 < threshold <= 1 or width < 1 or block_rows < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and width and block_rows at least 1."
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._block_rows = block_rows
        self._has_unique_ids = documents.select(
            F.count("*") == F.count_distinct("doc_id")
        ).first()[0]
        self._documents = self._numbered(documents)
        texts = self._documents.select(
            "row", F.col("record.text").cast("string").alias("text")
        )
        self._members, rows = build_incidence_matrix(texts, width, hot_rows=block_rows)
        self._rows = _assign_blocks(checkpoint(self._linkable_rows(rows)), block_rows)

    def components(self, count_links: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

        ``count_links`` adds its degree as ``n_links``, at a cost quadratic in the distinct near-duplicates per cluster.
        """
        forest = (
            checkpoint(self._forests(self._placed(self._rows)))
            if count_links
            else self._spanning_links()
        )
        components = connected_components(forest, "row", "root").withColumnRenamed(
            "node", "row"
        )
        count_columns = []
        if count_links:
            components = (
                forest.groupBy("row")
                .agg(F.sum("links").alias("links"))
                .join(components, "row", "left")
            )
            count_columns = alias_columns(
                n_links=F.col("copies") - 1 + F.coalesce("links", F.lit(0))
            )
        components = components.withColumnRenamed("row", "representative")
        members = salted_left_join(
            self._members, components, "representative", salt_by="row"
        )
        members = self._with_id(members, "row", "doc_id").withColumn(
            "root", F.coalesce("root", "representative")
        )
        members = self._with_id(members, "root", "component_id")
        return members.select(
            "doc_id", F.col("size").alias("n_shingles"), "component_id", *count_columns
        )

    def deduplicated(self) -> DataFrame:
        """Return the first input row of each connected component, ordered by id (nulls last) and then by text."""
        non_roots = connected_components(self._spanning_links(), "row", "root")
        exact_duplicates = self._members.filter(F.col("row") != F.col("representative"))
        duplicate_ids = prepare_ids_for_join(
            exact_duplicates.select("row").union(non_roots.select("node"))
        )
        return unpack_record(self._documents.join(duplicate_ids, "row", "left_anti"))

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to the ``representative_id`` shared by all documents with the same shingle set."""
        members = self._with_id(
            self._with_id(self._members, "row", "doc_id"),
            "representative",
            "representative_id",
        )
        return members.select("doc_id", "representative_id")

    def pairs(self) -> DataFrame:
        """Return all matching representative pairs: ``doc_id``, a later ``other_id``, ``overlap`` and ``similarity``."""
        pairs = self._for_each_tile(
            self._placed(self._rows), Tile.pairs, tiles.PAIR_SCHEMA
        )
        pairs = self._with_id(pairs, "other_row", "other_id")
        pairs = self._with_id(pairs, "row", "doc_id", salt_by="other_row")
        return pairs.select("doc_id", "other_id", "overlap", "similarity")

    def _numbered(self, documents: DataFrame) -> DataFrame:
        """Assign each document a unique ``row`` key in id order, reusing ``doc_id`` if it is unique and non-null."""
        if self._has_unique_ids:
            return pack_record(documents, row=F.col("doc_id").cast("long"))
        sorted_documents = documents.orderBy(F.asc_nulls_last("doc_id"), "text")
        return checkpoint(
            pack_record(sorted_documents, row=F.monotonically_increasing_id())
        )

    def _with_id(
        self, rows: DataFrame, row: str, name: str, salt_by: str = "row"
    ) -> DataFrame:
        if self._has_unique_ids:
            return rows.withColumn(name, F.col(row))
        id_lookup = self._documents.select(
            F.col("row").alias(row), F.col("record.doc_id").cast("long").alias(name)
        )
        return salted_left_join(rows, id_lookup, row, salt_by=salt_by)

    def _linkable_rows(self, rows: DataFrame) -> DataFrame:
        """Keep the representatives that share enough shingles with the whole corpus to possibly have a match."""
        representatives = self._members.filter(
            F.col("row") == F.col("representative")
        ).select("row", "size", "copies")
        n_shared = F.col("entries")[0].rest
        meets_min_overlap = (
            n_shared * self._threshold.denominator
            >= F.col("size") * self._threshold.numerator
        )
        return (
            prevent_broadcast(rows)
            .join(representatives, "row")
            .filter(meets_min_overlap)
        )

    def _spanning_links(self) -> DataFrame:
        """Return ``row``-to-``root`` edges that span every component, without fully self-joining large clusters.

        Rows in large buckets are blocked in two independent ways, and each block is self-joined. The two
        blockings overlap, which connects most of a large cluster. The remaining candidates are joined in full.
        """
        large_bucket_rows = self._rows.filter(F.col("parts") > _SMALL_BLOCK_COUNT)
        if large_bucket_rows.isEmpty():
            return self._forests(self._placed(self._rows))
        # If an edit changed a row's first blocking key, the second key can still place it with its cluster.
        reblocked_rows = _assign_blocks(
            self._rows.select(*_ROW_COLUMNS), self._block_rows, crosswise=True
        )
        combined_rows = large_bucket_rows.union(
            reblocked_rows.filter(F.col("parts") > _SMALL_BLOCK_COUNT)
        )
        partial_components = connected_components(
            self._forests(_with_self_partner(combined_rows)), "row", "root"
        )
        large_clusters = (
            with_group_aggregates(
                partial_components, ["root"], salt_by="node", followers=F.count("*")
            )
            .filter(F.col("followers") * _GROUPS_PER_BLOCK >= self._block_rows)
            .select(
                F.explode(F.array("node", "root")).alias("row"),
                F.col("root").alias("crowd"),
            )
            .distinct()
        )
        rows = self._rows.select(*_ROW_COLUMNS).join(
            checkpoint(large_clusters), "row", "left"
        )
        remaining_edges = self._forests(
            self._placed(_assign_blocks(rows, self._block_rows, F.col("crowd")))
        )
        return remaining_edges.select("row", "root").union(
            partial_components.select("node", "root")
        )

    def _partner_blocks(self, rows: DataFrame) -> DataFrame:
        """Pair each ``row`` with every ``partner`` block outside its block group (``camp``) that may hold a match."""
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        # Size of the largest set that can still match, assuming this is the first shared column.
        max_match_size = F.expr(
            f"rest * {numerator + denominator} div {numerator} - size"
        )
        prefix_entries = (
            rows.select("row", "camp", "block", "size", F.inline("entries"))
            .filter(F.col("rest") * denominator >= F.col("size") * numerator)
            .withColumn("reach", max_match_size)
        )
        prefix_index = prefix_entries.groupBy(
            "column", F.col("camp").alias("other_camp")
        ).agg(
            *alias_columns(
                least_size=F.min("size"),
                most_reach=F.max("reach"),
                first=F.min("block"),
                last=F.max("block"),
            )
        )
        probe_rows = F.collect_list(F.struct("row", "size", "reach")).alias("rows")
        # Salt by block to spread a frequent column across tasks, replicating its index entries to each.
        return (
            salted_left_join(
                prefix_entries.groupBy("column", "camp", "block").agg(probe_rows),
                prefix_index,
                "column",
                salt_by="block",
            )
            .filter(F.col("other_camp") != F.col("camp"))
            .select(*prefix_index.drop("column").columns, F.inline("rows"))
            .filter(
                (F.col("least_size") <= F.col("reach"))
                & (F.col("size") <= F.col("most_reach"))
            )
            .groupBy("row", "other_camp")
            .agg(*alias_columns(first=F.min("first"), last=F.max("last")))
            .select("row", F.explode(F.sequence("first", "last")).alias("partner"))
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Emit each row once for its own block and once for each other ``partner`` block."""
        self_paired_rows = _with_self_partner(rows)
        return (
            self_paired_rows.drop("partner")
            .join(self._partner_blocks(rows), "row")
            .unionByName(self_paired_rows)
        )

    def _forests(self, tile_rows: DataFrame) -> DataFrame:
        return self._for_each_tile(tile_rows, Tile.forest, tiles.FOREST_SCHEMA)

    def _for_each_tile(
        self, tile_rows: DataFrame, tile_fn: Callable[[Tile], pa.Table], schema: str
    ) -> DataFrame:
        threshold = self._threshold
        tile_keys = {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
        tile_rows = spread(
            tile_rows.withColumns(tile_keys).drop("partner"), *tile_keys
        ).withColumn("tile", F.xxhash64(*tile_keys))
        return tile_rows.groupBy("tile", *tile_keys).applyInArrow(
            lambda table: tile_fn(Tile(table, threshold)), schema
        )


def _with_self_partner(rows: DataFrame) -> DataFrame:
    """Select the tile input columns, with each row's own block as its ``partner``."""
    vector_columns = alias_columns(
        columns=F.col("entries.column"), weights=F.col("entries.weight")
    )
    return rows.select(
        "row",
        "block",
        "size",
        "copies",
        *vector_columns,
        F.col("block").alias("partner"),
    )


def _assign_blocks(
    rows: DataFrame,
    block_rows: int,
    cluster_id: Column | None = None,
    crosswise: bool = False,
) -> DataFrame:
    """Assign each row to a ``block``. Any assignment is correct, but co-locating near-duplicates is faster.

    A row's blocking key is its smallest column (largest if ``crosswise``) among those at least half as frequent as
    its median column, so it is robust to small edits. Keys are hashed into buckets (``family``), and an oversized
    bucket is split into ``parts`` blocks. Rows with the same ``cluster_id`` are known to be connected and get their
    own bucket. ``camp`` groups consecutive blocks that need no mutual comparison: a known cluster, or a single block.
    """
    median_entry = F.element_at(
        F.filter("entries", lambda entry: 2 * entry.rest >= F.col("entries")[0].rest),
        -1,
    )
    frequent_entries = let(
        median_entry.height,
        lambda median_freq: F.filter(
            "entries", lambda entry: 2 * entry.height >= median_freq
        ),
    )
    blocking_key = (
        F.array_max(frequent_entries.column)
        if crosswise
        else F.array_min(frequent_entries.column)
    )
    row_weight = 1 + F.size("entries") / _ENTRIES_PER_ROW
    n_buckets = max(
        1,
        math.ceil(
            _GROUPS_PER_BLOCK
            * (rows.agg(F.sum(row_weight)).first()[0] or 0)
            / block_rows
        ),
    )
    cluster_id = F.lit(None).cast("long") if cluster_id is None else cluster_id
    bucket_key = F.coalesce(
        cluster_id, F.pmod(F.xxhash64(blocking_key), F.lit(n_buckets))
    )
    # A bucket's id is also its first block id. Halve the hash so that adding a block offset cannot overflow.
    bucketed_rows = rows.withColumn(
        "family",
        F.shiftright(F.xxhash64(bucket_key, cluster_id.isNull(), F.lit(crosswise)), 1),
    )
    bucketed_rows = with_group_aggregates(
        bucketed_rows,
        ["family"],
        salt_by="row",
        parts=F.ceil(F.sum(row_weight) / block_rows),
    )
    block = F.col("family") + F.pmod(F.xxhash64("row", "family"), F.col("parts"))
    block_group = F.when(cluster_id.isNull(), block).otherwise(F.col("family"))
    return checkpoint(
        bucketed_rows.select(
            *_ROW_COLUMNS, "parts", *alias_columns(block=block, camp=block_group)
        )
    )
