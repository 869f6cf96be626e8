"""List and read large numbers of files on a file system that is mounted on every node.

Spark's readers keep the status of each listed file on the driver, and again in every plan that scans it. Here
the listing is a distributed DataFrame: tasks list one directory level at a time and read their assigned files.
"""

import os
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bathecast.runtime import checkpoint, spread

# Pickle this module by value with task closures, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = (
    "location string, uri string, is_folder boolean, millis long, length long"
)
_ENTRIES_PER_BATCH = 10_000

# Mirror the hidden-file and URI escaping rules of Spark's readers. Ledgers identify files by URI.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_URI_ESCAPE_PATTERN = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


def has_more_entries_than(limit: int, folders: Sequence[str]) -> bool:
    """Check whether the folders recursively contain more than ``limit`` entries, stopping once it is exceeded."""
    return next(islice(_walk(folders), limit, None), None) is not None


def read_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return each file's ``uri``, ``modificationTime``, ``length`` and ``content``.

    A file is opened only when its ``content`` is evaluated.
    """
    # Unlike a local relation, this has no size estimate, so Spark won't assume that derived DataFrames are small.
    pending_folders = spark.createDataFrame(
        [(folder,) for folder in folders], "location string"
    )
    levels = []
    while not levels or not pending_folders.isEmpty():
        levels.append(
            checkpoint(
                spread(pending_folders, "location").mapInArrow(
                    _list_folders, _ENTRY_SCHEMA
                )
            )
        )
        pending_folders = levels[-1].filter("is_folder").select("location")
    files = checkpoint(
        spread(reduce(DataFrame.union, levels).filter("NOT is_folder"), "location")
    )
    modification_time = F.expr(
        "timestamp_millis(if(length > 0, millis, 0)) AS modificationTime"
    )
    read_bytes_udf = F.udf(
        lambda location: Path(location).read_bytes(), "binary", useArrow=False
    )
    return files.select(
        "uri", modification_time, "length", read_bytes_udf("location").alias("content")
    )


def _iter_visible_entries(folders: Iterable[str]) -> Iterator[os.DirEntry]:
    for folder in folders:
        with os.scandir(folder) as entries:
            visible_entries = (
                entry
                for entry in entries
                if not _HIDDEN_FILE_PATTERN.fullmatch(entry.name)
            )
            yield from (
                entry for entry in visible_entries if entry.is_file() or entry.is_dir()
            )


def _walk(folders: Sequence[str]) -> Iterator[os.DirEntry]:
    for entry in _iter_visible_entries(folders):
        yield entry
        if entry.is_dir():
            yield from _walk([entry.path])


def _stat_entries(entries: Iterable[os.DirEntry]) -> Iterator[dict]:
    for entry in entries:
        try:
            status = entry.stat()
        except FileNotFoundError:
            continue
        yield {
            "location": entry.path,
            "uri": "file:"
            + _URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), entry.path),
            "is_folder": entry.is_dir(),
            "millis": status.st_mtime_ns // 1_000_000,
            "length": status.st_size,
        }


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = _stat_entries(
        _iter_visible_entries(
            folder for batch in batches for folder in batch["location"].to_pylist()
        )
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)
