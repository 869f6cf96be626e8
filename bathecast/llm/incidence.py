"""Sparse document-shingle incidence matrix, compressed for similarity joins.

Three reductions are applied, all of which preserve the overlap between distinct documents. Documents with
identical shingle sets share one row. Shingles that occur in only one document are dropped. Shingles with
identical posting lists are merged into one weighted column, so a near-duplicate pair needs a few entries
instead of hundreds. Shingles are compared by 64-bit hashes, and shingle sets by 128-bit digests.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bathecast.llm import postings
from bathecast.llm.arrays import (
    Lookup,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64,
    segment_sums,
)
from bathecast.llm.batches import (
    to_binary_array,
    to_list_array,
    iter_chunks,
    split_words,
)
from bathecast.llm.postings import (
    partition_by_key,
    partition_by_row,
    count_repeated_keys,
)
from bathecast.llm.tables import with_group_aggregates
from bathecast.runtime import checkpoint, run_concurrently

_PROFILE_SCHEMA = (
    "row long, size long, digest binary, repeated array<struct<key: long, count: long>>"
)
_ROW_SCHEMA = "row long, entries array<struct<height: long, column: long, weight: long, rest: long>>"


def build_incidence_matrix(
    texts: DataFrame, width: int, hot_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Build the incidence matrix for ``texts``, which must have a unique ``row`` ID and a ``text`` column.

    Returns the members and the matrix rows. Members lists each ``row`` with the ``size`` of its shingle set,
    the number of ``copies`` of that set, and the lowest row ID among them as ``representative``.

    The matrix lists each ``row`` that has shared shingles with its ``entries``, rarest first. An entry holds
    a ``column``, its ``weight`` (shingle count), its ``height`` (a measure of document frequency) and ``rest``
    (the suffix sum of weights). ``rest`` is an upper bound on the overlap with any row whose first shared column
    is this one. Shingles in at least ``hot_rows`` rows are spread across all tasks to avoid skew.
    """
    spark = texts.sparkSession
    profiles = checkpoint(
        texts.mapInArrow(
            lambda batches: _profile_shingle_sets(batches, width), _PROFILE_SCHEMA
        )
    )
    aggregates = {"representative": F.min("row"), "copies": F.count("*")}
    members = with_group_aggregates(
        profiles.drop("repeated"), ["digest"], salt_by="row", **aggregates
    )
    checkpointed_members, hot, total_shingles = run_concurrently(
        spark,
        lambda: checkpoint(members.drop("digest")),
        lambda: postings.collect_hot_keys(
            profiles.select(F.inline("repeated")), hot_rows
        ),
        lambda: profiles.agg(F.sum("size")).first()[0] or 0,
    )

    buckets = postings.estimate_bucket_count(spark, total_shingles)
    cells = texts.mapInArrow(
        lambda batches: _partition_shingles(batches, width, buckets, hot),
        postings.CELL_SCHEMA,
    )
    shared_cells = postings.apply_per_bucket(
        cells,
        buckets,
        partial(_merge_shared_columns, buckets, hot),
        postings.CELL_SCHEMA,
    )
    return checkpointed_members, postings.apply_per_bucket(
        shared_cells, buckets, _build_matrix_rows, _ROW_SCHEMA
    )


class _ShingleSets:
    """Shingle sets for a chunk of documents: a flat ``shingles`` array, with ``sizes`` aligned to ``rows``."""

    def __init__(self, chunk: pa.RecordBatch, width: int) -> None:
        self.rows = chunk["row"].to_numpy()
        hashes, counts = _hash_shingles(chunk["text"], width)
        offsets = lengths_to_offsets(counts)
        for start, stop in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            hashes[start:stop].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        self.shingles = hashes[is_run_start[:-1]]
        self.sizes = segment_sums(is_run_start[:-1], counts)
        # Use the row ID as the digest of an empty set so empty documents are never treated as duplicates.
        secondary_hashes = np.where(
            self.sizes > 0,
            segment_sums(splitmix64(self.shingles), self.sizes),
            self.rows,
        )
        self.digests = np.column_stack(
            [segment_sums(self.shingles, self.sizes), secondary_hashes]
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return shingles and their row IDs, keeping only the lowest row ID among duplicate sets in the chunk."""
        row_order = np.argsort(self.rows)
        first_indices = row_order[
            np.sort(np.unique(self.digests[row_order], axis=0, return_index=True)[1])
        ]
        sizes = self.sizes[first_indices]
        return self.shingles[
            concat_ranges(lengths_to_offsets(self.sizes)[first_indices], sizes)
        ], np.repeat(self.rows[first_indices], sizes)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text. Short texts are padded to one shingle."""
    words = split_words(texts)
    starts = lengths_to_offsets(words.lengths + width)
    padded = np.zeros(starts[-1] + width, np.int64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.distinct_hashes()[
        words.index
    ]
    hashes = np.zeros(starts[-1], np.int64)
    for offset, multiplier in enumerate(splitmix64(np.arange(width)) | 1):
        hashes += multiplier * padded[offset : offset + len(hashes)]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return splitmix64(hashes[concat_ranges(starts[:-1], counts)]), counts


def _profile_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set's size and digest. A chunk's repeated-shingle counts are stored on its first row."""
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = _ShingleSets(chunk, width)
        repeated = count_repeated_keys(shingle_sets.entries()[0]).to_struct_array()
        yield pa.record_batch(
            {
                "row": shingle_sets.rows,
                "size": shingle_sets.sizes,
                "digest": to_binary_array(
                    shingle_sets.digests.ravel(), 16 * np.arange(len(chunk) + 1)
                ).cast(pa.binary()),
                "repeated": to_list_array(
                    repeated, len(repeated) * (np.arange(len(chunk)) == 0)
                ),
            }
        )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, hot: Lookup
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        yield partition_by_key(*_ShingleSets(chunk, width).entries(), buckets, hot)


def _merge_shared_columns(
    buckets: int, hot: Lookup, rows: np.ndarray, shingles: np.ndarray
) -> pa.Table:
    """Merge a bucket's shared columns that have the same posting list hash (``holders``).

    Each merged column is identified by its minimum shingle hash.
    """
    order = np.argsort(shingles)
    shingles, rows = shingles[order], rows[order]
    starts, heights = find_runs(shingles)
    hot_counts = hot[shingles[starts]]
    is_shared = (heights > 1) | (hot_counts > 0)
    starts, heights, hot_counts = (
        starts[is_shared],
        heights[is_shared],
        hot_counts[is_shared],
    )
    # A bucket holds only part of a hot shingle's posting list, so hot shingles are never merged.
    holders = np.where(
        hot_counts > 0,
        shingles[starts],
        segment_sums(splitmix64(rows[concat_ranges(starts, heights)]), heights),
    )
    holders, first_indices, weights = np.unique(
        holders, return_index=True, return_counts=True
    )
    starts, heights, hot_counts = (
        starts[first_indices],
        heights[first_indices],
        hot_counts[first_indices],
    )
    column_fields = (
        holders,
        shingles[starts],
        np.where(hot_counts > 0, hot_counts, heights),
        weights,
    )
    return partition_by_row(
        buckets,
        rows[concat_ranges(starts, heights)],
        *(np.repeat(values, heights) for values in column_fields)
    )


def _build_matrix_rows(
    rows: np.ndarray,
    holders: np.ndarray,
    columns: np.ndarray,
    heights: np.ndarray,
    weights: np.ndarray,
) -> pa.Table:
    """Merge each row's columns with identical posting lists across source buckets, then sort them rarest first."""
    order = np.lexsort([holders, rows])
    starts = np.union1d(find_runs(rows[order])[0], find_runs(holders[order])[0])
    rows = rows[order[starts]]
    heights = heights[order[starts]]
    columns = np.minimum.reduceat(columns[order], starts)
    weights = np.add.reduceat(weights[order], starts)

    order = np.lexsort([columns, heights, rows])
    (starts, lengths), prefix_weights = find_runs(rows), lengths_to_offsets(
        weights[order]
    )
    suffix_weights = (
        np.repeat(prefix_weights[starts + lengths], lengths) - prefix_weights[:-1]
    )
    entries = {
        "height": heights[order],
        "column": columns[order],
        "weight": weights[order],
        "rest": suffix_weights,
    }
    return pa.table(
        {
            "row": rows[starts],
            "entries": to_list_array(
                pa.record_batch(entries).to_struct_array(), lengths
            ),
        }
    )
