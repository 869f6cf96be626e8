"""Streaming digests of ID lists that may be too large for a single row."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def sha256_of_ids(df: DataFrame, key_col: str, ids_col: str) -> DataFrame:
    """Compute the ``sha256`` of each key's IDs, serialized as comma-separated decimals in ascending order.

    For each key, ``ids_col`` must contain non-empty, ascending arrays with non-overlapping ranges. Partial SHA-256
    digests can't be merged, so the arrays are hashed incrementally rather than collected in memory.
    """
    schema = StructType([df.schema[key_col]]).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, group in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("key")
        ):
            hasher = hashlib.sha256(next(group)["text"].encode())
            for chunk in group:
                hasher.update(f",{chunk['text']}".encode())
            yield {key_col: key, "sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in batched(iter_digests(batches), 8192)
        )

    ids_csv = F.array_join(F.col(ids_col).cast("array<string>"), ",")
    serialized_df = df.select(
        F.col(key_col).alias("key"),
        F.col(ids_col)[0].alias("first"),
        ids_csv.alias("text"),
    )
    return (
        serialized_df.repartition("key")
        .sortWithinPartitions("key", "first")
        .mapInArrow(hash_partition, schema)
    )
