"""Filter-and-refine top-k search over pages of vectors, for any method whose compact codes bound a score.

An index is a Parquet table with one row per page. Its ``codes`` and ``exact`` vectors are stored in separate
columns, so each can be read independently. A search has three stages:

1. Filter: stream query blocks against shards of codes. This gives each query its score threshold (the k-th
   best lower bound in the index) and its candidate pages (those where any upper bound meets the threshold).
2. Refine: fetch each candidate page once and search it only for the queries that selected it. Exact vectors
   are scored in descending order of upper bound, until no remaining vector can enter the top k.
3. Rank the few remaining rows.

Neither side is broadcast or has to fit in one task. Query-candidate pairs are evaluated within a task, so a
large group of near-duplicates adds computation, but its shuffled rows grow only with the pages it spans.
"""

import io
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bathecast.llm.arrays import lengths_to_segment_ids, concat_ranges, find_runs
from bathecast.llm.batches import to_list_array, get_list_lengths
from bathecast.llm.tables import materialize_to_parquet
from bathecast.operators.joins import prevent_broadcast, semi_join
from bathecast.runtime import checkpoint

_BOUNDS_PER_BATCH = 1 << 20

Arrays = dict[str, np.ndarray]
Scanner = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class SearchMethod(ABC):
    """Interface for encoding, bounding and scoring vectors. Scores have SQL type ``score_type``; higher is better."""

    score_type: str

    @abstractmethod
    def encode(self, vectors: np.ndarray) -> Arrays:
        """Encode a page's vectors as compact codes."""

    @abstractmethod
    def scanner(self, codes: Arrays, rows: np.ndarray) -> Scanner:
        """Return a function that maps queries to lower and upper bounds on their scores against ``rows``."""

    @abstractmethod
    def scores(self, vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute the exact scores of ``vectors`` against one query."""

    def as_column(self, scores: np.ndarray) -> pa.Array:
        """Convert scores to an Arrow array for Spark, where nulls rank last."""
        return pa.array(scores)


@dataclass
class Page:
    """One page of encoded vectors. For each row, ``earlier_copies`` counts the smaller ids with the same vector."""

    method: SearchMethod
    ids: np.ndarray
    earlier_copies: np.ndarray
    codes: Arrays

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, method: SearchMethod) -> "Page":
        return cls(
            method, ids, _count_prior_duplicates(ids, vectors), method.encode(vectors)
        )

    @classmethod
    def from_cell(cls, cell: pa.BinaryScalar, method: SearchMethod) -> "Page":
        arrays = _deserialize_arrays(cell)
        return cls(method, arrays.pop("ids"), arrays.pop("earlier_copies"), arrays)

    def to_cell(self) -> bytes:
        return _serialize_arrays(
            ids=self.ids, earlier_copies=self.earlier_copies, **self.codes
        )

    def screen(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` lower bounds and maximum upper bound, using only the codes."""
        parts = [
            (_top_k_values(lower, k), upper.max(axis=1))
            for lower, upper in self._bounds(ids, queries, k)
        ]
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def search(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | float = -np.inf,
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` rows among those that may meet its threshold. ``read`` counts scored vectors."""
        rows = self._contenders(k)
        upper_bounds = (
            upper for _, chunk in self._bounds(ids, queries, k) for upper in chunk
        )
        results = []
        for query_id, query, threshold, upper in zip(
            ids, queries, np.broadcast_to(thresholds, len(ids)), upper_bounds
        ):
            candidates = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
            best, scores, n_read = self._read_until_certain(
                vectors, query, rows[candidates], upper[candidates], k
            )
            results.append(
                [
                    np.full(len(best), query_id),
                    self.ids[best],
                    scores,
                    np.full(len(best), n_read),
                ]
            )
        query_ids, vec_ids, scores, reads = map(
            np.concatenate, zip(*results, strict=True)
        )
        columns = {
            "query_id": query_ids,
            "vec_id": vec_ids,
            "score": self.method.as_column(scores),
            "read": reads,
        }
        return pa.record_batch(columns)

    def _contenders(self, k: int) -> np.ndarray:
        """Return rows eligible for the top k. Duplicates tie, so keep their first k ids, plus one for a self-match."""
        return np.flatnonzero(self.earlier_copies <= k)

    def _bounds(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield score bounds of the eligible rows for each batch of queries. Self-matches get ``-inf``."""
        rows = self._contenders(k)
        scan = self.method.scanner(self.codes, rows)
        row_ids = self.ids[rows]
        batch_size = max(1, _BOUNDS_PER_BATCH // len(rows))
        for start in range(0, len(ids), batch_size):
            lower, upper = scan(queries[start : start + batch_size])
            is_self_match = ids[start : start + batch_size, None] == row_ids
            lower[is_self_match] = upper[is_self_match] = -np.inf
            yield lower, upper

    def _read_until_certain(
        self,
        vectors: np.ndarray,
        query: np.ndarray,
        candidates: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Score candidates by descending upper bound, doubling the batch size, until the top ``k`` is final."""
        best = candidates[:0]
        scores = self.method.scores(vectors[:0], query)
        n_read = 0
        while len(candidates):
            batch_size = min(len(candidates), k + n_read)
            batch = np.argpartition(upper, -batch_size)[-batch_size:]
            best = np.concatenate([best, candidates[batch]])
            scores = np.concatenate(
                [scores, self.method.scores(vectors[candidates[batch]], query)]
            )
            top_k = np.lexsort([self.ids[best], -scores])[:k]
            best = best[top_k]
            scores = scores[top_k]
            n_read = n_read + batch_size
            is_candidate = upper >= float(scores[-1])
            is_candidate[batch] = False
            candidates = candidates[is_candidate]
            upper = upper[is_candidate]
        return best, scores, n_read


def build_pages(
    vectors: DataFrame, method: SearchMethod, page_components: int
) -> DataFrame:
    """Hash-partition non-null (``vec_id``, ``vector``) rows into pages of about ``page_components`` components."""

    def serialize_page(ids: np.ndarray, matrix: np.ndarray) -> dict[str, bytes]:
        return {
            "codes": Page.of(ids, matrix, method).to_cell(),
            "exact": _serialize_arrays(exact=matrix),
        }

    min_pages = vectors.sparkSession.sparkContext.defaultParallelism
    pages = _hash_into_blocks(
        vectors,
        page_components,
        min_pages,
        serialize_page,
        "codes binary, exact binary",
    )
    return materialize_to_parquet(pages.withColumnRenamed("block", "page"))


def search_pages(
    pages: DataFrame,
    queries: DataFrame,
    method: SearchMethod,
    k: int,
    block_components: int,
    shelf_bytes: int,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id."""

    def refine(
        page_table: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        page = Page.from_cell(page_table["codes"][0], method)
        vectors = _deserialize_arrays(page_table["exact"][0])["exact"]
        for batch in query_batches:
            ids = batch["query_id"].to_numpy()
            thresholds = batch["floor"].to_numpy()
            yield page.search(
                vectors, ids, to_padded_matrix(batch["vector"]), k, thresholds
            ).drop_columns("read")

    candidates = find_candidate_pages(
        pages, queries, method, k, block_components, shelf_bytes
    )
    schema = f"query_id long, vec_id long, score {method.score_type}"
    results = _streaming_cogroup(
        semi_join(pages, candidates, "page"),
        candidates,
        "page",
        pages.count(),
        refine,
        schema,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def find_candidate_pages(
    pages: DataFrame,
    queries: DataFrame,
    method: SearchMethod,
    k: int,
    block_components: int,
    shelf_bytes: int,
) -> DataFrame:
    """Return one row per query and candidate ``page``, with its score threshold (``floor``). Reads no exact vectors."""
    if k < 1:
        raise ValueError("k must be at least 1.")
    unique_queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    pruned = checkpoint(
        _prune_pages(
            pages.select("page", "codes"),
            unique_queries,
            method,
            k,
            block_components,
            shelf_bytes,
        )
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("floor")))
    lower_bounds = pruned.select(
        "query_id", F.explode("lows").alias("floor")
    ).withColumn("place", rank)
    thresholds = lower_bounds.filter(F.col("place") == k).join(
        prevent_broadcast(unique_queries.withColumnRenamed("vec_id", "query_id")),
        "query_id",
    )
    candidates = pruned.join(prevent_broadcast(thresholds), "query_id").select(
        "*", F.inline("prospects")
    )
    return checkpoint(
        candidates.filter(F.col("high") >= F.col("floor")).select(
            "page", "query_id", "vector", "floor"
        )
    )


def to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert lists to matrix rows, zero-padding the shorter ones."""
    lengths = get_list_lengths(vectors)
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), values.dtype)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = values
    return matrix


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate a vector or matrix to ``width``, preserving inner products with vectors of that width."""
    if vectors.shape[-1] >= width:
        return vectors[..., :width]
    return np.pad(
        vectors, [*[(0, 0)] * (vectors.ndim - 1), (0, width - vectors.shape[-1])]
    )


def _prune_pages(
    codes: DataFrame,
    queries: DataFrame,
    method: SearchMethod,
    k: int,
    block_components: int,
    shelf_bytes: int,
) -> DataFrame:
    """Prune pages for each query within each shard (``shelf``).

    ``lows`` holds the top ``k`` lower bounds, and ``prospects`` the pages whose upper bound meets the smallest of them.
    """

    def scan_shard(
        shard: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        page_ids = shard["page"].to_numpy()
        pages = [Page.from_cell(cell, method) for cell in shard["codes"]]
        for block in (
            _deserialize_arrays(cell) for batch in batches for cell in batch["queries"]
        ):
            lower = np.full((len(block["ids"]), k), -np.inf)
            upper = np.empty((len(block["ids"]), len(pages)))
            for i, page in enumerate(pages):
                page_lower, upper[:, i] = page.screen(**block, k=k)
                lower = _top_k_values(np.hstack([lower, page_lower]), k)
            is_candidate = upper >= lower.min(axis=1, keepdims=True)
            candidates = pa.StructArray.from_arrays(
                [page_ids[is_candidate.nonzero()[1]], upper[is_candidate]],
                ["page", "high"],
            )
            lists = to_list_array(lower.ravel(), np.full(len(lower), k)), to_list_array(
                candidates, is_candidate.sum(axis=1)
            )
            yield pa.record_batch(
                [block["ids"], *lists], ["query_id", "lows", "prospects"]
            )

    def serialize_queries(ids: np.ndarray, matrix: np.ndarray) -> dict[str, bytes]:
        return {"queries": _serialize_arrays(ids=ids, queries=matrix)}

    n_pages, total_bytes = codes.agg(
        F.count("*"), F.zeroifnull(F.sum(F.length("codes")))
    ).first()
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        1, min(n_pages, max(parallelism, math.ceil(total_bytes / shelf_bytes)))
    )
    blocks = _hash_into_blocks(
        queries, block_components, 1, serialize_queries, "queries binary"
    )
    replicated_blocks = blocks.select(
        "queries", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shelf")
    )
    shards = codes.withColumn("shelf", F.col("page") % n_shards)
    schema = "query_id long, lows array<double>, prospects array<struct<page: int, high: double>>"
    return _streaming_cogroup(
        shards, replicated_blocks, "shelf", n_shards, scan_shard, schema
    )


def _streaming_cogroup(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    key: str,
    n_partitions: int,
    process_group: Callable[
        [pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ],
    schema: str,
) -> DataFrame:
    """For each ``key`` on both sides, call ``process_group`` with all its buffered rows and its streamed batches.

    A join would send each buffered row to Python once per streamed row, and a regular cogroup would load all
    of a key's streamed rows into memory.
    """

    def split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(batch.slice, *find_runs(batch["turn"].to_numpy()))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, buffered_sort_key = None, None
        for sort_key, group in groupby(
            split_by_group(batches), lambda batch: batch["turn"][0].as_py()
        ):
            if sort_key % 2 == 0:
                buffered = pa.Table.from_batches(group)
                buffered_sort_key = sort_key
            elif buffered_sort_key == sort_key - 1:
                yield from process_group(buffered, group)

    left = buffered_df.withColumn("turn", 2 * F.col(key))
    right = streamed_df.withColumn("turn", 2 * F.col(key) + 1)
    combined = left.unionByName(right, allowMissingColumns=True)
    return (
        combined.repartitionById(max(n_partitions, 1), key)
        .sortWithinPartitions("turn")
        .mapInArrow(process_partition, schema)
    )


def _hash_into_blocks(
    vectors: DataFrame,
    block_components: int,
    min_blocks: int,
    serialize: Callable[[np.ndarray, np.ndarray], dict[str, bytes]],
    cell_schema: str,
) -> DataFrame:
    """Hash-partition vectors into at least ``min_blocks`` blocks, each one row of its id and serialized columns."""

    def pack_block(rows: pa.Table) -> pa.Table:
        cells = serialize(
            rows["vec_id"].to_numpy(),
            _narrowed(to_padded_matrix(rows["vector"].combine_chunks())),
        )
        return pa.table(
            {"block": rows["block"][:1]}
            | {name: [cell] for name, cell in cells.items()}
        )

    total_components = vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    n_blocks = max(min_blocks, math.ceil(total_components / block_components))
    block_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks)).cast("int")
    blocks = (
        vectors.withColumn("block", block_id)
        .repartitionById(n_blocks, "block")
        .groupBy("block")
    )
    return blocks.applyInArrow(pack_block, f"block int, {cell_schema}")


def _narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest dtype that represents all values losslessly."""
    for dtype in (
        np.int8,
        np.int16,
        np.int32,
        *([np.float32] if values.dtype.kind == "f" else []),
    ):
        with np.errstate(invalid="ignore", over="ignore"):
            downcast = values.astype(dtype)
        if np.array_equal(downcast, values):
            return downcast
    return values


def _top_k_values(values: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` largest values of each row, unsorted."""
    return (
        np.partition(values, -k, axis=1)[:, -k:].copy()
        if values.shape[1] > k
        else values
    )


def _count_prior_duplicates(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )[1]
    pairs, inverse = np.unique(
        np.column_stack([group_ids, ids]), axis=0, return_inverse=True
    )
    return concat_ranges(0, find_runs(pairs[:, 0])[1])[inverse.ravel()].astype(np.int32)


def _serialize_arrays(**arrays: np.ndarray) -> bytes:
    stream = io.BytesIO()
    np.savez(stream, **arrays)
    return stream.getvalue()


def _deserialize_arrays(cell: pa.BinaryScalar) -> Arrays:
    return dict(np.load(io.BytesIO(cell.as_py())))
