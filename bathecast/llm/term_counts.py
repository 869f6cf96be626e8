"""Vectorized term counting using length buckets, with no per-term Python objects or hashing.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. It never contains a zero
byte, so zero padding cannot cause collisions. Terms of up to 8 or 16 bytes are packed into one or two 64-bit
words and radix-sorted. Longer terms go into buckets of doubling width and are sorted as byte strings. Both
sorts are stable, so each term's occurrences stay ordered by language, source and document, which gives term
frequency and document frequency in a single pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from bathecast.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from bathecast.llm.batches import (
    to_binary_array,
    to_list_array,
    to_bytes_and_offsets,
    iter_chunk_slices,
)

_SCHEMA = (
    "lang string, term binary, documents int, sources array<string>, counts array<int>"
)
_WORD_BYTES = 8

# Maps each byte to its normalized value, or to 0 if it is a delimiter.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte * (byte > 127 or chr(byte).isalpha()) for byte in bytes(range(256)).lower()],
    np.uint8,
)


def partial_term_counts(documents: DataFrame, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Count terms in chunks of about ``chunk_bytes``. Requires non-null ``lang``, ``source`` and ``text``.

    Each chunk yields one row per language and term, with the document frequency in ``documents`` and the term
    frequencies in the parallel arrays ``sources`` and ``counts``. Texts are never split, and there is no shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Languages share few terms, so partial aggregation works best on single-language chunks.
            sorted_batch = batch.sort_by(
                [("lang", "ascending"), ("source", "ascending")]
            )
            for chunk_slice in iter_chunk_slices(sorted_batch["text"], chunk_bytes):
                yield from _count_chunk(sorted_batch[chunk_slice])

    return documents.selectExpr("lang", "source", "binary(text) AS text").mapInArrow(
        count_partition, _SCHEMA
    )


def radix_argsort(words: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of 64-bit words, with the first word most significant.

    Each pass sorts by 16 bits, for which NumPy's stable sort is a counting sort.
    """
    order = np.arange(len(words))
    for word in words.T[::-1]:
        for shift in range(0, 64, 16):
            digits = (word >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digits[order], kind="stable")]
    return order


def _count_chunk(documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one batch of term counts per length bucket. Documents must be sorted by language and source."""
    lang_ids, source_ids = (
        documents[name].dictionary_encode().indices.to_numpy()
        for name in ("lang", "source")
    )
    for padded, doc_ids in _bucket_terms_by_length(documents["text"]):
        order, is_new_term = _argsort_terms(padded)
        doc_ids = doc_ids[order]
        is_new_row = is_new_term | _run_start_mask(lang_ids[doc_ids])
        row_starts = np.flatnonzero(is_new_row)
        entry_starts = np.flatnonzero(is_new_row | _run_start_mask(source_ids[doc_ids]))
        entries_per_row = np.diff(
            np.searchsorted(entry_starts, row_starts), append=len(entry_starts)
        )
        term_bytes = padded[order[row_starts]]
        terms = to_binary_array(
            term_bytes[term_bytes > 0],
            lengths_to_offsets(np.count_nonzero(term_bytes, axis=1)),
        )
        yield pa.record_batch(
            {
                "lang": documents["lang"].take(doc_ids[row_starts]),
                "term": terms.cast(pa.binary()),
                "documents": np.add.reduceat(
                    is_new_row | _run_start_mask(doc_ids), row_starts, dtype=np.int32
                ),
                "sources": to_list_array(
                    documents["source"].take(doc_ids[entry_starts]), entries_per_row
                ),
                "counts": to_list_array(
                    np.diff(entry_starts, append=len(order)).astype(np.int32),
                    entries_per_row,
                ),
            }
        )


def _bucket_terms_by_length(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a zero-padded term matrix and each term's document index, per bucket of up to 8, 16, 32, ... bytes."""
    data, offsets = to_bytes_and_offsets(texts)
    # Insert a zero delimiter before, between and after the texts so that no term spans two of them.
    normalized = np.insert(_BYTE_NORMALIZATION_TABLE[data], offsets, 0)
    boundaries = np.flatnonzero(np.diff(normalized > 0)) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    doc_ids = lengths_to_segment_ids(
        np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    ).astype(np.int32)
    width = _WORD_BYTES
    while len(starts):
        in_bucket = lengths <= width
        if in_bucket.any():
            padded = sliding_window_view(np.pad(normalized, (0, width)), width)[
                starts[in_bucket]
            ]
            padded *= np.arange(width, dtype=np.uint32) < lengths[in_bucket, None]
            yield padded, doc_ids[in_bucket]
        starts = starts[~in_bucket]
        lengths = lengths[~in_bucket]
        doc_ids = doc_ids[~in_bucket]
        width = 2 * width


def _argsort_terms(padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's stable sort indices and a mask marking each term's first occurrence in sorted order."""
    if padded.shape[1] <= 2 * _WORD_BYTES:
        words = padded.view(">u8").astype(np.uint64)
        order = radix_argsort(words)
        return order, np.logical_or.reduce(
            [_run_start_mask(word[order]) for word in words.T]
        )
    strings = padded.view(f"S{padded.shape[1]}").ravel()
    order = np.argsort(strings, kind="stable")
    return order, _run_start_mask(strings[order])


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], values[1:] != values[:-1]))
