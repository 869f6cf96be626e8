"""Approximate nearest neighbour search by cosine similarity with one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector is normalized, and its residual from the nearest of a few centroids is randomly rotated. Its code
consists of the packed sign bits and three scalars: a ``scale`` and an ``offset`` that turn the dot product of
the signs and the query into an unbiased cosine estimate, and the standard ``error`` of that estimate.
A search scans only the codes, then reranks with exact vectors any row that the error bounds cannot rule out,
so the number of candidates depends on the data. See :mod:`bathecast.llm.paged_search` for how work is distributed.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bathecast.functions.numbers import is_finite
from bathecast.llm.paged_search import (
    Arrays,
    SearchMethod,
    Scanner,
    to_padded_matrix,
    build_pages,
    search_pages,
    pad_or_truncate,
)
from bathecast.runtime import checkpoint, create_small_dataframe

_KMEANS_ITERATIONS = 8
# Upper bound on the single-precision rounding error of a cosine estimate.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True, eq=False)
class OneBitCodes(SearchMethod):
    """One-bit quantizer whose bounds extend ``deviations`` standard errors either side of an estimate.

    ``rotation`` has one orthonormal row per dimension and one column per bit.
    """

    rotation: np.ndarray
    centres: np.ndarray
    deviations: float = 2.5
    score_type = "double"

    @classmethod
    def fit(
        cls, sample: np.ndarray, bits: int, n_centres: int, seed: int
    ) -> "OneBitCodes":
        """Generate a random rotation and fit k-means centroids on the normalized ``sample``."""
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(rng.standard_normal((bits, sample.shape[1])))[0].T
        points = (
            _l2_normalize(sample) if len(sample) else np.zeros((1, sample.shape[1]))
        )
        centroids = rng.permutation(points)[:n_centres]
        for _ in range(_KMEANS_ITERATIONS):
            centroid_ids = _find_nearest_centroids(points, centroids)
            centroids = np.array(
                [
                    points[centroid_ids == centroid_id].mean(axis=0)
                    for centroid_id in np.unique(centroid_ids)
                ]
            )
        return cls(rotation.astype(np.float32), centroids.astype(np.float32))

    def encode(self, vectors: np.ndarray) -> Arrays:
        unit_vectors = pad_or_truncate(_l2_normalize(vectors), len(self.rotation))
        bits = self.rotation.shape[1]
        centroid_ids = _find_nearest_centroids(unit_vectors, self.centres)
        residuals = unit_vectors - self.centres[centroid_ids]
        rotated = residuals.astype(np.float32) @ self.rotation
        is_positive = rotated > 0
        squared_norms = np.vecdot(residuals, residuals)
        scale = np.divide(
            squared_norms,
            np.abs(rotated).sum(axis=1),
            np.zeros(len(vectors)),
            where=rotated.any(axis=1),
        )
        # Estimate the dot product with the query's own residual, so the error is small near the centroid.
        rotated_centroids = (self.centres @ self.rotation)[centroid_ids]
        signs_dot_centroid = np.where(
            is_positive, rotated_centroids, -rotated_centroids
        ).sum(axis=1)
        scalars = {
            "scale": scale,
            "offset": np.vecdot(residuals, self.centres[centroid_ids])
            - scale * signs_dot_centroid,
            "error": np.sqrt(
                np.maximum(bits * scale**2 - squared_norms, 0) / (bits - 1)
            ),
        }
        packed = {
            "signs": np.packbits(is_positive, axis=1),
            "centre": centroid_ids.astype(np.int32),
        }
        return packed | {
            name: values.astype(np.float32) for name, values in scalars.items()
        }

    def scanner(self, codes: Arrays, rows: np.ndarray) -> Scanner:
        centroid_ids, scale, offset, error = (
            codes[name][rows] for name in ("centre", "scale", "offset", "error")
        )
        scaled_signs = np.where(
            np.unpackbits(codes["signs"][rows], axis=1), scale[:, None], -scale[:, None]
        )

        def scan(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            unit_queries = pad_or_truncate(_l2_normalize(queries), len(self.rotation))
            centroids = self.centres.astype(np.float64)
            dot_products = unit_queries @ centroids.T
            squared_distances = (
                np.vecdot(unit_queries, unit_queries)[:, None]
                - 2 * dot_products
                + np.vecdot(centroids, centroids)
            )
            margin_factors = (
                self.deviations * np.sqrt(np.maximum(squared_distances, 0))
            ).astype(np.float32)
            estimates = unit_queries.astype(np.float32) @ self.rotation @ scaled_signs.T
            estimates += (
                dot_products.astype(np.float32).take(centroid_ids, axis=1) + offset
            )
            margins = (
                margin_factors.take(centroid_ids, axis=1) * error + _ROUNDING_TOLERANCE
            )
            return estimates - margins, estimates + margins

        return scan

    def scores(self, vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute cosines in double precision, summing left to right so equal vectors tie regardless of position."""
        vectors = _rescale(vectors)
        query = _rescale(query)
        norm_products = np.sqrt(_sequential_sum(vectors * vectors)) * np.sqrt(
            _sequential_sum(query * query)
        )
        return (
            _sequential_sum(vectors * pad_or_truncate(query, vectors.shape[1]))
            / norm_products
            + 0.0
        )


@dataclass(frozen=True)
class OneBitIndex:
    """Vector index holding a table's quantized and exact vectors (``pages``) and their quantizer (``codes``).

    Both indexing and querying skip rows with a null id or vector, a null or non-finite component, or an
    all-zero vector. Shorter vectors are treated as zero-padded. Other columns are ignored.
    """

    codes: OneBitCodes
    pages: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        min_bits: int = 256,
        centres: int = 32,
        sample_rows: int = 2048,
        max_dimensions: int = 4096,
        page_components: int = 1 << 20,
        seed: int = 0,
    ) -> "OneBitIndex":
        """Build an index over ``vectors`` (``vec_id``, ``vector``).

        Codes use one bit per dimension, with a minimum of ``min_bits``; quadrupling the bits halves the error.
        Centroids are fitted on ``sample_rows`` rows sampled by hash. Only that sample is collected to the
        driver, and only the rotation and centroids are sent to tasks. To bound the size of both, vectors
        wider than ``max_dimensions`` raise ``ValueError``.
        """
        if min(min_bits, centres, sample_rows) < 1:
            raise ValueError("min_bits, centres and sample_rows must be at least 1.")
        valid_vectors = _filter_valid_vectors(vectors)
        input_dim = _get_max_dimension(valid_vectors)
        if input_dim > max_dimensions:
            raise ValueError(
                f"A vector has {input_dim} dimensions, more than max_dimensions={max_dimensions}."
            )
        sample_table = (
            valid_vectors.orderBy(F.xxhash64("vec_id", "vector"), "vec_id")
            .limit(sample_rows)
            .toArrow()
        )
        sample = pad_or_truncate(
            to_padded_matrix(sample_table["vector"].combine_chunks()), input_dim
        )
        quantizer = OneBitCodes.fit(
            sample, 64 * math.ceil(max(min_bits, input_dim) / 64), centres, seed
        )
        return cls(quantizer, build_pages(valid_vectors, quantizer, page_components))

    def extended(
        self, vectors: DataFrame, page_components: int = 1 << 20
    ) -> "OneBitIndex":
        """Return a copy of the index with ``vectors`` appended as new pages, without re-encoding existing rows.

        The rotation and centroids are reused, so rows far from every centroid get wider bounds and are reranked
        more often. Ids already in the index are not deduplicated. Vectors wider than the index raise ``ValueError``.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        index_dim = len(self.codes.rotation)
        if (input_dim := _get_max_dimension(valid_vectors)) > index_dim:
            raise ValueError(
                f"A vector has {input_dim} dimensions, but the index was built for {index_dim}."
            )
        next_page_id = self.pages.agg(F.zeroifnull(F.max("page") + 1)).first()[0]
        new_pages = build_pages(valid_vectors, self.codes, page_components).withColumn(
            "page", F.col("page") + next_page_id
        )
        return replace(self, pages=self.pages.unionByName(new_pages))

    def nearest(
        self,
        queries: DataFrame,
        k: int = 5,
        deviations: float = OneBitCodes.deviations,
        block_components: int = 1 << 18,
        shelf_bytes: int = 64 << 20,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query, or all rows if there are fewer.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine as ``score``; ties go to the
        smaller id. A true neighbour is missed only if an estimate is off by more than ``deviations`` standard
        errors. Rows with the query's own id are excluded. Duplicate indexed rows are ranked separately, while
        queries are deduplicated by id, keeping the greatest vector. The result is empty if either table is
        empty. ``block_components`` (query block size) and ``shelf_bytes`` (code shard size) only affect task memory.
        """
        if deviations < 0:
            raise ValueError("deviations can't be negative.")
        method = replace(self.codes, deviations=deviations)
        return search_pages(
            self.pages,
            _filter_valid_vectors(queries),
            method,
            k,
            block_components,
            shelf_bytes,
        )

    def recall(
        self, queries: DataFrame, k: int = 5, deviations: float = OneBitCodes.deviations
    ) -> float:
        """Return the fraction of the true ``k`` nearest neighbours found by :meth:`nearest`, or 1 if there are none.

        By the Cauchy-Schwarz inequality, no estimate is off by more than ``sqrt(bits - 1)`` standard errors, so
        a search with that bound gives the ground truth. It reads nearly every vector, so pass a sample of the queries.
        """
        max_deviations = math.sqrt(self.codes.rotation.shape[1] - 1)
        retrieved, ground_truth = (
            self.nearest(queries, k, bound).select("query_id", "vec_id")
            for bound in (deviations, max_deviations)
        )
        ground_truth = checkpoint(ground_truth)
        return 1 - ground_truth.exceptAll(retrieved).count() / max(
            ground_truth.count(), 1
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory as Parquet."""
        matrices = {"rotation": self.codes.rotation, "centres": self.codes.centres}
        record = {name: list(matrix) for name, matrix in matrices.items()}
        self.pages.write.option("maxRecordsPerFile", 1).parquet(f"{path}/pages")
        schema = "rotation array<array<float>>, centres array<array<float>>"
        create_small_dataframe(self.pages.sparkSession, [record], schema).write.parquet(
            f"{path}/codes"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneBitIndex":
        matrices = (
            to_padded_matrix(column[0].values)
            for column in spark.read.parquet(f"{path}/codes").toArrow().columns
        )
        return cls(OneBitCodes(*matrices), spark.read.parquet(f"{path}/pages"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    )
    is_finite_nonzero = F.forall("vector", is_finite) & F.exists(
        "vector", lambda component: component != 0
    )
    return typed.filter(F.col("vec_id").isNotNull() & is_finite_nonzero)


def _get_max_dimension(vectors: DataFrame) -> int:
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 1


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two (lossless) so that squaring neither overflows nor underflows."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=-1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    rescaled = _rescale(vectors)
    return rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(2 * points @ centroids.T - np.vecdot(centroids, centroids), axis=1)


def _sequential_sum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values, axis=-1)[..., -1]
