"""File utilities for any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)

    def uri_path(self) -> str:
        """Return the absolute path, without scheme and host."""
        return self._root.toUri().getPath()

    def names(self) -> list[str]:
        """List the names of the directory's entries."""
        if not self._fs.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        ]

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str, draft_name: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        stream = self._fs.create(self._entry(draft_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            self._entry(draft_name), self._entry(name)
        ):
            raise FileExistsError(
                f"another writer has created {self._entry(name).toString()}"
            )

    def remove_own(self, name: str) -> None:
        """Recursively delete an entry. The caller must have created it in the current run."""
        self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._new_path(self._root, name)


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash that changes whenever a file under `paths` is added, removed or rewritten.

    It is computed from names, sizes and modification times; no content is read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([str(path) for path in paths])
    digest = expr("hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))")
    return files.agg(digest).first()[0].lower()
