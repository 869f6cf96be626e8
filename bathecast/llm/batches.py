"""Helpers for processing Arrow text batches on executors in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from bathecast.llm.arrays import lengths_to_offsets, slice_by_size, segment_sums

# Processing a chunk uses about 40 times its size in memory.
_CHUNK_BYTES = 3 << 19
# Larger chunks reduce shuffle volume when each chunk is pre-aggregated.
_CONDENSED_CHUNK_BYTES = 3 << 20
_BYTES_PER_ELEMENT = 6


def iter_chunk_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield size-bounded slices of a string or list array. A single value is never split, even if oversized."""
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        sizes = _BYTES_PER_ELEMENT * get_list_lengths(values)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    yield from slice_by_size(sizes, max_bytes)
    # Python workers are reused, and Arrow's pool would otherwise retain freed memory until they exit.
    pa.default_memory_pool().release_unused()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the byte size of ``column``."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch[column], _CONDENSED_CHUNK_BYTES):
            yield batch[chunk_slice]


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded chunks of a string or list column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk_slice in iter_chunk_slices(values, _CHUNK_BYTES):
                yield func(values[chunk_slice])

    return F.arrow_udf(apply, return_type)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-list ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of ``texts``, which must not contain nulls."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``distinct[index]`` gives all words in order, ``lengths`` the word count per text."""

    distinct: pa.Array
    index: np.ndarray
    lengths: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ).view(np.int64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        segment_sums(is_word, get_list_lengths(token_lists)),
    )
