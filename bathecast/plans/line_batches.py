"""Arrow routines for cleaning station lines in bulk: pack them into bundles for a shuffle, then decode them.

Each line has a ``station_id``, a ``slot`` encoding its hour and category, an ``arrival`` order, and semicolon-delimited
fields in ``line``. A bundle holds one task's lines for a single station and time chunk (the ``stretch`` column).
"""

import math
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from bathecast.catalog import MISSING_VALUE_SENTINEL, SIGNED_PREFIXES, SOLAR_TIME_COLUMN

# Pickle this module by value with the task closure, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUNDLE_SCHEMA = (
    "station_id string, stretch long, n_lines long, n_bytes long, content binary"
)

# Approximate number of lines a task holds in memory at a time, regardless of partition size.
LINES_AT_ONCE = 400_000

_SLOTS_PER_HOUR = 8
_SLOTS_PER_CHUNK = 256 * 24 * _SLOTS_PER_HOUR
_MICROS_PER_HOUR = 3_600_000_000
_NUMBER_PATTERN = re.compile(
    rb"[ \t\r\n]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t\r\n]*+"
)

# Maps each category to its measures. Key order must match the category indices encoded in slots.
Layout = Mapping[str, Sequence[str]]


def bundle(batches: Iterable[pa.RecordBatch], at_once: int) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``station_id``, ``ts``, ``kind`` (category index), ``arrival``, ``line`` into ``BUNDLE_SCHEMA``."""
    for batch_group in _batch_by_size(
        ((batch, len(batch)) for batch in batches if len(batch)), at_once
    ):
        table = pa.Table.from_batches(batch_group)
        epoch_hours = table["ts"].cast(pa.int64()).to_numpy() // _MICROS_PER_HOUR
        slots = epoch_hours * _SLOTS_PER_HOUR + table["kind"].to_numpy()
        lines, station_codes = _latest(
            _build_lines_table(
                table["station_id"], slots, table["arrival"], table["line"]
            )
        )
        chunk_ids = lines["slot"].to_numpy() // _SLOTS_PER_CHUNK
        starts = np.flatnonzero(_is_group_start(station_codes, chunk_ids))
        stops = np.append(starts[1:], len(lines))

        # Slots and arrivals mostly increase by a constant step, so delta encoding compresses them very well.
        lengths = pc.binary_length(lines["line"]).to_numpy()
        metadata = np.column_stack(
            [lines["slot"].to_numpy(), lines["arrival"].to_numpy(), lengths]
        )
        deltas = np.diff(metadata, axis=0, prepend=0)
        deltas[starts] = metadata[starts]
        grouped_lines = pa.LargeListArray.from_arrays(
            np.append(starts, len(lines)), lines["line"]
        )
        texts = pc.binary_join(
            grouped_lines, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        payloads = [
            deltas[start:stop].tobytes() + text
            for start, stop, text in zip(starts, stops, texts, strict=True)
        ]
        yield pa.record_batch(
            {
                "station_id": lines["station_id"].take(starts),
                "stretch": chunk_ids[starts],
                "n_lines": stops - starts,
                "n_bytes": list(map(len, payloads)),
                "content": [
                    pa.compress(payload, "zstd", asbytes=True) for payload in payloads
                ],
            }
        )


def hours(
    bundles: Iterable[pa.RecordBatch], layout: Layout, at_once: int
) -> Iterator[pa.RecordBatch]:
    """Decode bundles into hourly rows of validated measures and a ``delivered`` category bitmask.

    ``bundles`` must be sorted by ``station_id`` and ``stretch``. A day is never split across output batches.
    """
    for lines, station_codes in _iter_complete_chunks(bundles, at_once):
        epoch_hours, category_ids = np.divmod(lines["slot"].to_numpy(), _SLOTS_PER_HOUR)
        _, first_indices, group_ids = np.unique(
            (station_codes << 32) + epoch_hours, return_index=True, return_inverse=True
        )
        columns = {
            "station_id": lines["station_id"].take(first_indices),
            "ts": pa.array(
                epoch_hours[first_indices] * _MICROS_PER_HOUR, pa.timestamp("us")
            ),
            "delivered": np.bincount(group_ids, 1 << category_ids).astype(np.int32),
        }
        for category_id, (category, names) in enumerate(layout.items()):
            line_indices = np.flatnonzero(category_ids == category_id)
            fields = pc.split_pattern(
                lines["line"].take(line_indices), ";", max_splits=len(names)
            )
            row_indices = group_ids[line_indices]
            offsets = fields.offsets.to_numpy()
            for position, name in enumerate(names):
                values = np.full(len(first_indices), np.nan)
                values[row_indices] = _parse_plausible_values(
                    fields.values.take(offsets[:-1] + position),
                    name.startswith(SIGNED_PREFIXES),
                )
                columns[name] = pa.array(values, from_pandas=True)
            if category == "solar":
                field_indices = np.full(len(first_indices), -1)
                field_indices[row_indices] = np.where(
                    np.diff(offsets) > len(names), offsets[1:] - 1, -1
                )
                columns[SOLAR_TIME_COLUMN] = fields.values.take(
                    pa.array(field_indices, mask=field_indices < 0)
                ).cast(pa.binary())
        yield pa.record_batch(columns)


def days(aligned: pa.RecordBatch, measures: Sequence[str]) -> pa.RecordBatch:
    """Aggregate an :func:`hours` batch by station and day into a ``measured`` hour bitmask and per-measure stats."""
    epoch_days, hour_of_day = np.divmod(
        aligned["ts"].cast(pa.int64()).to_numpy() // _MICROS_PER_HOUR, 24
    )
    is_first = _is_group_start(_dictionary_encode(aligned["station_id"]), epoch_days)
    starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    is_measured = np.zeros(len(aligned), bool)
    for name in {*measures, SOLAR_TIME_COLUMN} & set(aligned.schema.names):
        is_measured |= aligned[name].is_valid().to_numpy(zero_copy_only=False)
    columns = {
        "station_id": aligned["station_id"].take(starts),
        "date": pa.array(epoch_days[starts].astype(np.int32), pa.date32()),
        "measured": np.bitwise_or.reduceat(is_measured << hour_of_day, starts).astype(
            np.int32
        ),
    }
    for name in measures:
        values = aligned[name].to_numpy(zero_copy_only=False)
        counts = np.bincount(group_ids[~np.isnan(values)], minlength=len(starts))
        columns[f"{name}_min"] = pa.array(
            np.fmin.reduceat(values, starts), mask=counts == 0
        )
        columns[f"{name}_max"] = pa.array(
            np.fmax.reduceat(values, starts), mask=counts == 0
        )
        columns[f"{name}_sum"] = pa.array(
            np.bincount(group_ids, np.nan_to_num(values)), mask=counts == 0
        )
        columns[f"{name}_count"] = counts
    return pa.record_batch(columns)


def _iter_complete_chunks(
    bundles: Iterable[pa.RecordBatch], at_once: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield lines deduplicated by :func:`_latest`. Each batch's last chunk may be incomplete, so it is carried over."""
    rows = (row for batch in bundles for row in _records(batch))
    carryover = []
    for bundle_rows in _batch_by_size(((row, row["n_lines"]) for row in rows), at_once):
        lines, station_codes = _latest(
            pa.concat_tables([*carryover, _unpack_bundles(bundle_rows)])
        )
        last_chunk_start = np.flatnonzero(
            _is_group_start(station_codes, lines["slot"].to_numpy() // _SLOTS_PER_CHUNK)
        )[-1]
        carryover = [pa.table(lines.slice(last_chunk_start))]
        if last_chunk_start:
            yield lines.slice(0, last_chunk_start), station_codes[:last_chunk_start]
    yield from map(_latest, carryover)


def _records(bundles: pa.RecordBatch) -> list[dict]:
    """Convert a batch to dicts, keeping station IDs as bytes because Spark strings may not be valid UTF-8."""
    return bundles.set_column(
        0, "station_id", bundles["station_id"].cast(pa.binary())
    ).to_pylist()


def _unpack_bundles(bundles: Sequence[dict]) -> pa.Table:
    metadata, texts = [], []
    for row in bundles:
        payload = pa.decompress(row["content"], row["n_bytes"], "zstd", asbytes=True)
        metadata.append(
            np.frombuffer(payload, np.int64, 3 * row["n_lines"])
            .reshape(-1, 3)
            .cumsum(axis=0)
        )
        texts.append(payload[metadata[-1].nbytes :])
    slots, arrivals, lengths = np.concatenate(metadata).T
    buffers = [
        None,
        pa.py_buffer(np.append(0, lengths.cumsum())),
        pa.py_buffer(b"".join(texts)),
    ]
    bundle_station_ids = pa.array(
        [row["station_id"] for row in bundles], pa.binary()
    ).view(pa.string())
    station_ids = bundle_station_ids.take(
        np.repeat(np.arange(len(bundles)), list(map(len, metadata)))
    )
    return _build_lines_table(
        station_ids,
        slots,
        arrivals,
        pa.Array.from_buffers(pa.large_binary(), len(slots), buffers),
    )


def _build_lines_table(
    station_ids: pa.Array, slots: np.ndarray, arrivals: np.ndarray, texts: pa.Array
) -> pa.Table:
    return pa.table(
        {
            "station_id": station_ids,
            "slot": slots,
            "arrival": arrivals,
            "line": texts.cast(pa.large_binary()),
        }
    )


def _latest(lines: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the latest line for each station and slot, along with its station code.

    Codes are assigned in order of first appearance. The output is sorted by station code, chunk and category.
    """
    (lines,) = lines.combine_chunks().to_batches()
    station_codes = _dictionary_encode(lines["station_id"])
    slots = lines["slot"].to_numpy()
    series_ids = slots // _SLOTS_PER_CHUNK * _SLOTS_PER_HOUR + slots % _SLOTS_PER_HOUR
    # Lines arrive in long sorted runs, so a stable sort on a single composite key only has to merge them.
    sort_keys = (
        (station_codes << 40) + series_ids * _SLOTS_PER_CHUNK + slots % _SLOTS_PER_CHUNK
    )
    order = np.argsort(sort_keys, kind="stable")
    is_first = _is_group_start(sort_keys[order])
    arrivals = lines["arrival"].to_numpy()[order]
    latest_indices = order[
        arrivals
        == np.maximum.reduceat(arrivals, np.flatnonzero(is_first))[
            np.cumsum(is_first) - 1
        ]
    ]
    deduplicated_indices = latest_indices[
        np.roll(_is_group_start(sort_keys[latest_indices]), -1)
    ]
    return lines.take(deduplicated_indices), station_codes[deduplicated_indices]


def _parse_plausible_values(fields: pa.Array, signed: bool) -> np.ndarray:
    """Parse fields like ``plausible(number(...))``, with NaN instead of null. Each distinct value is parsed once."""
    encoded = fields.dictionary_encode()
    values = np.array(
        [
            float(text) if _NUMBER_PATTERN.fullmatch(text) else math.nan
            for text in encoded.dictionary.to_pylist()
        ]
    )
    is_valid = np.isfinite(values) & (
        values > MISSING_VALUE_SENTINEL if signed else values >= 0
    )
    return np.where(is_valid, values, np.nan)[encoded.indices.to_numpy()]


def _batch_by_size(sized_items: Iterable[tuple], at_once: int) -> Iterator[list]:
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= at_once:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row in each run of equal keys."""
    return np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))
