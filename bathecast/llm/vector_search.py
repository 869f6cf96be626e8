"""Exact top-k search by inner product over vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into pages. Each page quantizes every dimension into equal-frequency cells and
stores a one-byte cell index per component, separately from the exact vectors. A search scans only the cell
indices to bound every score, then reads exact vectors in descending order of upper bound until no remaining
candidate can displace the k-th result. With distance as the negated score, that is the order of lower bounds.
See :mod:`bathecast.llm.paged_search` for how the work is distributed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bathecast.functions.numbers import is_finite
from bathecast.llm.paged_search import (
    Arrays,
    SearchMethod,
    Scanner,
    build_pages,
    search_pages,
    pad_or_truncate,
)

_LONG_RANGE = range(-(2**63), 2**63)
_OVERFLOW_MESSAGE = "One of the highest inner products does not fit into 64 bits."


def to_fixed_point(vector: Column | str, scale: int = 1024) -> Column:
    """Convert each component x to floor(scale * x) as a double, or to null if the result is null or not finite."""

    def convert(component: Column) -> Column:
        scaled = component.cast("double") * scale
        # Larger doubles are already integers, and may overflow the long that Spark's floor returns.
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")).when(
            is_finite(scaled), scaled
        )

    return F.transform(vector, convert)


def build_va_file_index(
    vectors: DataFrame, bits: int = 8, page_components: int = 1 << 21
) -> DataFrame:
    """Index integer vectors (``vec_id``, ``vector``) as a table of pages that can be saved and reused.

    Each dimension has ``2 ** bits`` cells, and each page about ``page_components`` components; neither affects
    the results. Components may have any magnitude, and fractions are rounded down. Rows are dropped if the ID,
    vector or any component is null or not finite. Shorter and empty vectors are treated as zero-padded. Other
    columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell's number takes 1 to 8 bits.")
    return build_pages(
        _filter_valid_vectors(vectors), QuantizationGrid(bits), page_components
    )


def top_k(
    pages: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_components: int = 1 << 18,
    shelf_bytes: int = 64 << 20,
) -> DataFrame:
    """Find the ``k`` indexed rows with the highest inner product for each query, or all if there are fewer.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller ID. Scores are exact,
    and the search fails if a score in the result overflows a long. ``queries`` have the same schema and validation
    as the indexed rows. A query never matches rows with its own ID. Duplicate indexed rows are ranked separately;
    queries are deduplicated by ID, keeping the greatest vector. If either input is empty, so is the result.
    ``block_components`` (query batch size) and ``shelf_bytes`` (cell index batch size) control memory per task
    and never affect the results.
    """
    results = search_pages(
        pages,
        _filter_valid_vectors(queries),
        QuantizationGrid(),
        k,
        block_components,
        shelf_bytes,
    )
    return results.withColumn(
        "score", F.coalesce("score", F.raise_error(_OVERFLOW_MESSAGE))
    )


@dataclass(frozen=True)
class QuantizationGrid(SearchMethod):
    """A scalar quantizer in which cell c of dimension d spans ``lows[c, d]`` to ``highs[c, d]``."""

    bits: int = 8
    score_type = "long"

    def encode(self, vectors: np.ndarray) -> Arrays:
        lows = np.sort(vectors, axis=0)[
            np.arange(1 << self.bits) * len(vectors) >> self.bits
        ]
        cells = np.empty(vectors.shape, np.uint8)
        highs = lows.copy()
        for dimension, values in enumerate(vectors.T):
            cells[:, dimension] = (
                np.searchsorted(lows[:, dimension], values, "right") - 1
            )
            np.maximum.at(highs[:, dimension], cells[:, dimension], values)
        return {"cells": cells, "lows": lows, "highs": highs}

    def scanner(self, codes: Arrays, rows: np.ndarray) -> Scanner:
        cells = codes["cells"][rows]
        half_lows = _to_float64(codes["lows"]) / 2
        half_highs = _to_float64(codes["highs"]) / 2
        # Widen the cells by more than the worst-case rounding error for a sum of this length.
        tolerance = (
            (4 * cells.shape[1] + 16)
            * np.finfo(np.float64).eps
            * (np.abs(half_lows) + np.abs(half_highs))
        )
        midpoints = np.take_along_axis(half_highs + half_lows, cells, 0)
        radii = np.take_along_axis(half_highs - half_lows + tolerance, cells, 0)

        @np.errstate(over="ignore", invalid="ignore")
        def compute_bounds(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            queries = _to_float64(pad_or_truncate(queries, cells.shape[1]))
            midpoint = queries @ midpoints.T
            radius = np.abs(queries) @ radii.T
            unbounded = ~np.isfinite(np.abs(midpoint) + radius)
            midpoint[unbounded], radius[unbounded] = 0, np.inf
            return midpoint - radius, midpoint + radius

        return compute_bounds

    def scores(self, vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute inner products in int64 if safe, otherwise in Python ints clipped to just outside the int64 range."""
        query = pad_or_truncate(query, vectors.shape[1])
        if (
            len(query) * _max_magnitude(vectors) * _max_magnitude(query)
            < _LONG_RANGE.stop
        ):
            return vectors.astype(np.int64) @ query.astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        return np.clip(
            to_python_int(vectors) @ to_python_int(query),
            _LONG_RANGE.start - 1,
            _LONG_RANGE.stop,
        )

    def as_column(self, scores: np.ndarray) -> pa.Array:
        """Convert scores to an Arrow int64 array.

        A score above the int64 range raises because it would rank first. One below the range becomes null,
        since results from other pages may outrank it.
        """
        if scores.dtype != object:
            return pa.array(scores)
        if _LONG_RANGE.stop in scores:
            raise OverflowError(_OVERFLOW_MESSAGE)
        return pa.array(
            [score if score >= _LONG_RANGE.start else None for score in scores],
            pa.int64(),
        )


def _to_float64(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float64)


def _max_magnitude(values: np.ndarray) -> int:
    return max(int(values.max(initial=1)), -int(values.min(initial=0)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    integer_vector = (
        F.col("vector").cast("array<long>")
        if is_integral
        else to_fixed_point("vector", 1)
    )
    typed = vectors.select(F.col("vec_id").cast("long"), integer_vector.alias("vector"))
    return typed.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
