"""Small, atomically updated metadata records, such as table manifests or job progress."""

import bisect
import json

from pyspark.sql import SparkSession

from bathecast.sources.filesystem import Folder


class MetadataLog:
    """A folder of atomically written JSON entries, ordered by ``number``. The latest holds the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> dict | None:
        # Entry numbers are contiguous, so exponential search finds the latest without listing thousands of files.
        upper_bound = 1
        while self._folder.has(_entry_file_name(upper_bound)):
            upper_bound *= 2
        latest_number = bisect.bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._folder.has(_entry_file_name(number)),
        )
        return (
            json.loads(self._folder.read_text(_entry_file_name(latest_number)))
            if latest_number
            else None
        )

    def publish(self, after: dict | None, **content) -> dict:
        """Commit the entry that follows ``after``. Fails if a concurrent writer has already committed it."""
        entry = {"number": after["number"] + 1 if after else 1, **content}
        self._folder.publish_text(_entry_file_name(entry["number"]), json.dumps(entry))
        return entry


def _entry_file_name(number: int) -> str:
    return f"{number:010d}.json"
