"""Measure how term distributions differ between the sources of each language.

Texts are read once and pre-aggregated map-side by :mod:`bathecast.llm.term_counts`. A single shuffle on
language and term then produces the vocabulary and final counts. Each term is shuffled once per chunk of texts,
regardless of its frequency or the size of its source. The vocabulary and counts stay distributed as DataFrames.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bathecast.llm.tables import alias_columns
from bathecast.llm.term_counts import partial_term_counts
from bathecast.operators.joins import salted_join
from bathecast.runtime import checkpoint, spread

GROUP_KEYS = ("lang", "source")

# Shares (relative term frequencies) are stored as integer parts per billion so that sums are exact.
FIXED_POINT_SCALE = 1_000_000_000


class SourceDivergence:
    """Term distributions for each ``lang`` and each ``source`` group within it, computed from the full ``text``.

    A language's vocabulary is the V terms that appear in at least ``min_documents`` of its documents. In a group
    or language with N occurrences of those terms, a term's share is
    ``1 + floor(FIXED_POINT_SCALE * (count + smoothing) / (N + smoothing * V))``.

    A null text, language or source is treated as an empty string. A group with no vocabulary terms still has
    smoothed shares. Duplicate rows count as separate documents. Texts and terms may be of any length. Extra
    columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self, documents: DataFrame, min_documents: int = 30, smoothing: int = 5
    ) -> None:
        if smoothing < 1:
            raise ValueError("The smoothing must be at least 1.")
        self._smoothing = smoothing
        normalized = documents.select(
            *(F.col(name).cast("string") for name in (*GROUP_KEYS, "text"))
        ).fillna("")
        counts = checkpoint(_count_vocabulary_terms(normalized, min_documents))
        self._groups = checkpoint(
            _compute_group_totals(normalized.select(*GROUP_KEYS).distinct(), counts)
        )
        self._counts = salted_join(counts, self._groups, *GROUP_KEYS, salt_by="term")

    def overused_terms(self, top_n: int = 50) -> DataFrame:
        """Return the ``top_n`` terms used by each group with the largest positive ``excess`` over the language's share.

        ``rank`` starts at 1, with ties broken by term in UTF-8 byte order.
        """
        shares = alias_columns(
            share=self._share("count", "total"),
            lang_share=self._share("lang_count", "lang_total"),
        )
        terms = self._counts.select(
            *GROUP_KEYS, F.col("term").cast("string"), "count", *shares
        )
        overused = terms.withColumn(
            "excess", F.col("share") - F.col("lang_share")
        ).filter("excess > 0")
        return _rank_within_group(overused, "excess", "term").filter(
            F.col("rank") <= top_n
        )

    def distances(self, block_terms: int = 8192, block_sources: int = 32) -> DataFrame:
        """Return the L1 ``distance`` between the shares of each group and of every ``other_source`` in its language.

        ``rank`` starts at 1 for the most distant source, with ties broken by source in UTF-8 byte order. The
        source-term matrix is partitioned into blocks of roughly the given sizes, and tasks process one pair of
        blocks at a time. The block sizes control task memory use and do not affect the results.
        """
        n_slices = F.greatest(F.ceil(F.col("vocabulary") / block_terms), F.lit(1))
        n_blocks = F.ceil(F.col("n_sources") / block_sources)
        block = F.pmod(F.xxhash64("source"), n_blocks)
        other_block = F.explode(F.sequence(F.lit(0), n_blocks - 1))
        observed = self._counts.withColumn(
            "slice", F.pmod(F.xxhash64("term"), n_slices)
        )
        # Add one null-term row per group and slice to carry the group's default share for zero-count terms.
        defaults = self._groups.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
        )
        combined = observed.unionByName(
            defaults.withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        cell_columns = alias_columns(
            share=self._share("count", "total"), block=block, partner=other_block
        )
        cells = combined.select(
            *GROUP_KEYS, "vocabulary", "slice", "term", *cell_columns
        )
        block_pair = {
            "low": F.least("block", "partner"),
            "high": F.greatest("block", "partner"),
        }
        tile_keys = ["lang", "slice", *block_pair]
        partitioned = spread(
            cells.withColumns(block_pair).drop("partner"), *tile_keys
        ).withColumn("tile", F.xxhash64(*tile_keys))
        schema = "lang string, source string, other_source string, distance long"
        partials = partitioned.groupBy("tile", *tile_keys).applyInArrow(
            _compute_tile_distances, schema
        )
        distances = partials.groupBy(*GROUP_KEYS, "other_source").agg(
            F.sum("distance").alias("distance")
        )
        return _rank_within_group(distances, "distance", "other_source")

    def _share(self, count_col: str, total_col: str) -> Column:
        """Compute the smoothed share with decimal arithmetic, since ten billion occurrences would overflow a long."""
        smoothed = f"(CAST({count_col} AS DECIMAL(20)) + {self._smoothing})"
        return F.expr(
            f"1 + {FIXED_POINT_SCALE} * {smoothed} DIV greatest({total_col} + {self._smoothing} * vocabulary, 1)"
        )


def _count_vocabulary_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary ``term`` in every group that uses it. ``is_first`` flags one row per language and term."""
    term_window = Window.partitionBy("lang", "term")
    partials = partial_term_counts(documents).withColumn(
        "documents", F.sum("documents").over(term_window)
    )
    exploded = partials.filter(F.col("documents") >= min_documents).select(
        "lang",
        "term",
        F.inline(F.arrays_zip("sources", "counts")).alias("source", "count"),
    )
    counts = exploded.groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count")
    )
    is_first = F.col("source") == F.min("source").over(term_window)
    return counts.withColumns(
        {"lang_count": F.sum("count").over(term_window), "is_first": is_first}
    )


def _compute_group_totals(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's ``total`` vocabulary term count and its language's total, ``vocabulary`` and ``n_sources``."""
    group_aggs = alias_columns(
        total=F.zeroifnull(F.sum("count")), first_terms=F.count_if("is_first")
    )
    totals = (
        counts.unionByName(groups, allowMissingColumns=True)
        .groupBy(*GROUP_KEYS)
        .agg(*group_aggs)
    )
    lang_aggs = {
        "lang_total": F.sum("total"),
        "vocabulary": F.sum("first_terms"),
        "n_sources": F.count("*"),
    }
    lang_totals = totals.groupBy("lang").agg(*alias_columns(**lang_aggs))
    return salted_join(
        totals.drop("first_terms"), lang_totals, "lang", salt_by="source"
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one term slice's contribution to the distances between the sources of two blocks, in both directions.

    Slice 0 adds a baseline that treats every vocabulary term as unseen. Each slice then corrects it for its own terms.
    """
    groups = tile.filter(pc.is_null(tile["term"]))
    cells = tile.filter(pc.is_valid(tile["term"]))
    default_shares = groups["share"].to_numpy()
    blocks = groups["block"].to_numpy()
    metadata = groups[:1].to_pylist()[0]
    terms = cells["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    shares[
        pc.index_in(cells["source"], groups["source"]).to_numpy(),
        terms.indices.to_numpy(),
    ] = cells["share"]
    observed_distances = np.array(
        [np.abs(shares - source_shares).sum(axis=1) for source_shares in shares]
    )
    n_unseen = metadata["vocabulary"] * (metadata["slice"] == 0) - shares.shape[1]
    distances = observed_distances + n_unseen * np.abs(
        default_shares[:, None] - default_shares
    )
    side_ids = np.arange(len(blocks)) if metadata["low"] == metadata["high"] else blocks
    left_idx, right_idx = np.nonzero(side_ids[:, None] != side_ids)
    pairs = (
        groups.select(GROUP_KEYS)
        .take(left_idx)
        .append_column("other_source", groups["source"].take(right_idx))
    )
    return pairs.append_column("distance", pa.array(distances[left_idx, right_idx]))


def _rank_within_group(df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
    return df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*GROUP_KEYS).orderBy(F.desc(value_col), tiebreak_col)
        ),
    )
