"""Document fingerprints based on scaled sketches (FracMinHash), built from native Spark expressions.

A sketch retains every shingle hash below a fixed fraction of the hash range. Its size therefore grows with
the document, and a given shingle is retained either in all documents or in none. As a result, containment
can be estimated between documents of very different sizes, and the union of sketches equals the sketch
of the union. Rows are processed independently, so duplicate rows, extra columns and empty DataFrames need
no special handling.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.llm.expressions import let, words


@dataclass(frozen=True)
class ScaledSketcher:
    """Builds sketches that sample one in ``scale`` shingles of ``width`` words.

    Sketches are only comparable if they were built with the same parameters.
    """

    scale: int = 8
    width: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.width < 1:
            raise ValueError("scale and width must be at least 1.")

    def sketch(self, text: Column | str) -> Column:
        """Return the text's shingle hashes below the threshold in ascending order, ignoring case and whitespace.

        Text with fewer than ``width`` words is treated as one shingle. The sketch is empty if the text is null
        or has no words, and may be empty if it is short.
        """
        return self._retained(self._hashes(text))

    def fingerprint(self, text: Column | str) -> Column:
        """Return a struct of the text's ``sketch`` and its minimum hash, ``least`` (null if there are no words).

        The minimum hash is not used in sketch estimates. It distinguishes texts whose sketches are both empty.
        """

        def build_fingerprint(hashes: Column) -> Column:
            return F.struct(
                self._retained(hashes).alias("sketch"),
                F.array_min(hashes).alias("least"),
            )

        return let(self._hashes(text), build_fingerprint)

    def merge(self, *sketches: Column) -> Column:
        """Return the union of the given sketches, skipping nulls."""
        return self._retained(F.flatten(F.array_compact(F.array(*sketches))))

    def merge_groups(self, df: DataFrame, key_col: str, sketch: Column) -> DataFrame:
        """Merge sketches by key. Returns one row per ``key`` and ``hash``, since a sketch grows with its group."""
        return df.select(
            F.col(key_col).alias("key"), F.explode(sketch).alias("hash")
        ).distinct()

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` shingles found in ``reference``; null if the query sketch is empty."""
        return let(
            query,
            lambda hashes: F.try_divide(
                F.size(F.array_intersect(hashes, reference)), F.size(hashes)
            ),
        )

    def shingle_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        return F.size(sketch).cast("long") * self.scale

    def _hashes(self, text: Column | str) -> Column:
        def hash_shingles(tokens: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(tokens) - self.width + 1, F.lit(1))
            )
            hashes = F.transform(
                starts, lambda start: _hash_shingle(F.slice(tokens, start, self.width))
            )
            return F.when(F.size(tokens) > 0, hashes).otherwise(F.array())

        return let(words(F.lower(text)), hash_shingles)

    def _retained(self, hashes: Column) -> Column:
        return F.sort_array(
            F.array_distinct(
                F.filter(hashes, lambda value: value <= (2**63 - 1) // self.scale)
            )
        )


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; null if both sketches are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return let(
        intersection_size,
        lambda count: F.try_divide(count, F.size(left) + F.size(right) - count),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the :func:`resemblance` of two fingerprints.

    If both sketches are empty, return 1 when the minimum hashes match and 0 otherwise. The probability of a
    match equals the Jaccard similarity, so this fallback is also a coarse estimate of it.
    """
    return F.coalesce(
        resemblance(left.sketch, right.sketch),
        left.least.eqNullSafe(right.least).cast("double"),
    )


def serialize_sketch(sketch: Column) -> Column:
    """Serialize a sketch as comma-separated hexadecimal values."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), ",")


def deserialize_sketch(serialized: Column) -> Column:
    """Parse a sketch from the output of :func:`serialize_sketch`."""
    hex_values = F.regexp_extract_all(serialized, F.lit("[0-9A-F]+"), 0)
    return F.transform(hex_values, lambda value: F.conv(value, 16, 10).cast("long"))


def _hash_shingle(shingle: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(shingle), 1)
