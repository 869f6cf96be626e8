"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. Integers wrap on overflow."""
    totals = np.zeros(len(lengths), np.result_type(values, np.int64))
    is_nonempty = lengths > 0
    totals[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 function."""
    bits = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


class Lookup:
    """A hash table with unique integer keys and vectorized lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int) -> None:
        self._keys = pd.Index(keys, dtype=np.int64)
        self._values = np.append(values, default)

    @classmethod
    def of(cls, mapping: Mapping[int, int], default: int) -> "Lookup":
        return cls(
            np.fromiter(mapping, np.int64),
            np.fromiter(mapping.values(), np.int64),
            default,
        )

    def __len__(self) -> int:
        return len(self._keys)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self.places(keys)]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in the table, or -1 if it is missing."""
        return self._keys.get_indexer(keys)
