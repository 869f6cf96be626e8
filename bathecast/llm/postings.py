"""Transpose a sparse matrix of documents by keys, such as shingles or n-grams, in one compact shuffle.

A corpus has about as many (key, row) entries as words. As Spark rows they would take several times the
size of the text, so each task packs the entries for one hash bucket into a single compressed cell.
Hot keys are salted across all buckets to prevent skew. Per-bucket results are shuffled back to the
documents in the same way.

The bucket count grows with the corpus but the entries per chunk do not, so cells would shrink to single
entries. The number of cells per chunk is therefore capped. Above the cap, each cell covers a span of
buckets, one of which acts as a relay: it merges cells from many tasks and repartitions their entries.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bathecast.llm.arrays import Lookup, find_runs, splitmix64

CELL_SCHEMA = "bucket int, entries int, columns array<binary>"
MAX_HOT_KEYS = 1 << 20

_ENTRIES_PER_BUCKET = 1 << 20
# Gives about 60 entries per cell. A single relay stage then supports 67 million buckets.
_CELLS_PER_CHUNK = 1 << 13
_MIN_REPEATS_PER_CHUNK = 3
_NEIGHBOURING_ROWS = 256


def estimate_bucket_count(spark: SparkSession, num_entries: int) -> int:
    """Return a bucket count large enough for each bucket to fit in a task's memory."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_entries / _ENTRIES_PER_BUCKET),
    )


def count_repeated_keys(keys: np.ndarray) -> pa.RecordBatch:
    """Return the ``key`` and ``count`` of hot key candidates: keys that occur several times in one chunk."""
    sorted_keys = np.sort(keys)
    starts, counts = find_runs(sorted_keys)
    is_frequent = counts >= _MIN_REPEATS_PER_CHUNK
    return pa.record_batch(
        {"key": sorted_keys[starts[is_frequent]], "count": counts[is_frequent]}
    )


def collect_hot_keys(key_counts_df: DataFrame, min_count: int) -> Lookup:
    """Collect counts for up to ``MAX_HOT_KEYS`` of the most frequent keys. All other keys map to 0.

    Marking a key as hot affects only how its entries are partitioned, never the results.
    """
    totals_df = (
        key_counts_df.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    top_keys = totals_df.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS).toArrow()
    return Lookup(top_keys["key"].to_numpy(), top_keys["count"].to_numpy(), 0)


def partition_by_key(
    keys: np.ndarray,
    rows: np.ndarray,
    buckets: int,
    hot_keys: Lookup,
    *values: np.ndarray,
) -> pa.RecordBatch:
    """Pack entries into ``CELL_SCHEMA`` cells by key, salting hot keys. Entries should be ordered by row."""
    partition_keys = keys.copy()
    is_hot = hot_keys[keys] > 0
    partition_keys[is_hot] ^= splitmix64(rows[is_hot])
    return _route_entries(partition_keys, buckets, rows, keys, *values)


def partition_by_row(buckets: int, rows: np.ndarray, *values: np.ndarray) -> pa.Table:
    """Pack values into ``CELL_SCHEMA`` cells, co-locating all values of a row in one bucket."""
    order = np.argsort(rows)
    cells = _route_entries(
        rows[order] // _NEIGHBOURING_ROWS,
        buckets,
        rows[order],
        *(column[order] for column in values),
    )
    return pa.Table.from_batches([cells])


def apply_per_bucket(
    cells_df: DataFrame, buckets: int, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Shuffle the cells and call ``func`` with each bucket's rows, followed by their keys or values."""
    span = _narrowed(buckets)
    while span > 1:
        span = _narrowed(span)
        cells_df = _shuffle_and_apply(
            cells_df, buckets, partial(_relay_entries, buckets, span), CELL_SCHEMA
        )
    return _shuffle_and_apply(cells_df, buckets, func, schema)


def _shuffle_and_apply(
    cells_df: DataFrame, buckets: int, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    def process_bucket(bucket: pa.Table) -> pa.Table:
        decoded_cells = []
        for columns, size in zip(
            bucket["columns"], bucket["entries"].to_pylist(), strict=True
        ):
            row_deltas, *values = (_decompress(column, size) for column in columns)
            decoded_cells.append([np.cumsum(row_deltas), *values])
        return func(*map(np.concatenate, zip(*decoded_cells, strict=True)))

    return (
        cells_df.repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def _narrowed(span: int) -> int:
    """Return the number of buckets each cell covers when partitioning entries across ``span`` buckets."""
    return math.ceil(span / _CELLS_PER_CHUNK)


def _route_entries(
    partition_keys: np.ndarray, buckets: int, rows: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    target_buckets = (
        splitmix64(partition_keys).view(np.uint64) % np.uint64(buckets)
    ).view(np.int64)
    return _build_cells(buckets, _narrowed(buckets), rows, target_buckets, *values)


def _relay_entries(
    buckets: int, span: int, rows: np.ndarray, homes: np.ndarray, *values: np.ndarray
) -> pa.Table:
    return pa.Table.from_batches([_build_cells(buckets, span, rows, homes, *values)])


def _build_cells(
    buckets: int, span: int, rows: np.ndarray, homes: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Build one cell per ``span`` buckets. Relayed entries also store their target bucket IDs (``homes``)."""
    next_buckets = homes
    if span > 1:
        # Choose the relay by partition ID so a retried task routes entries identically, regardless of input order.
        partition_id = (
            task_context.partitionId() if (task_context := TaskContext.get()) else 0
        )
        span_starts = homes - homes % span
        next_buckets, values = span_starts + partition_id % np.minimum(
            span, buckets - span_starts
        ), (homes, *values)
    order = np.argsort(next_buckets.astype(np.min_scalar_type(buckets)), kind="stable")
    starts, sizes = find_runs(next_buckets[order])
    indices_per_cell = (
        order[start : start + size] for start, size in zip(starts, sizes, strict=True)
    )
    columns = [
        [
            _compress(np.diff(rows[idx], prepend=0)),
            *(_compress(column[idx]) for column in values),
        ]
        for idx in indices_per_cell
    ]
    return pa.record_batch(
        {
            "bucket": next_buckets[order[starts]].astype(np.int32),
            "entries": sizes.astype(np.int32),
            "columns": pa.array(columns, pa.list_(pa.binary())),
        }
    )


def _compress(values: np.ndarray) -> bytes:
    # Byte-shuffle first: grouping bytes of equal significance improves compression.
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress(compressed: pa.BinaryScalar, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed.as_buffer(), 8 * size, "zstd"), np.uint8
    )
    return byte_planes.reshape(8, size).T.ravel().view(np.int64)
