"""Lightweight metadata operations on Hadoop-compatible file systems."""

import uuid

from pyspark.sql import SparkSession

from bathecast.runtime import get_shared_folder


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def mounted_path(self) -> str | None:
        """Return the local path, or None if this is not a directory on the local file system."""
        uri = self._files.makeQualified(self._root).toUri()
        return (
            uri.getPath()
            if uri.getScheme() == "file" and self._files.isDirectory(self._root)
            else None
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"Another writer has created {self._child(name).toString()}."
            )

    def temporary_subfolder(self) -> str:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        subfolder = self._child(f"bathecast-{uuid.uuid4().hex}")
        self._files.mkdirs(subfolder)
        self._files.deleteOnExit(subfolder)
        return subfolder.toString()

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Recursively copy ``source`` to ``target``, which must not already exist."""
    src = Folder(spark, source)
    dst = Folder(spark, target)
    if dst._files.exists(dst._root):
        raise FileExistsError(f"{target} already exists.")
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(
        src._files,
        src._root,
        dst._files,
        dst._root,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def create_temporary_folder(spark: SparkSession) -> str:
    """Create a folder that is shared by all executors and deleted when the Spark application exits."""
    return Folder(spark, get_shared_folder(spark)).temporary_subfolder()
