"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

import hashlib

from pyspark.sql import SparkSession

# RFC 4180 CSV with a header. Notes may contain quotes, leading or trailing whitespace, and line breaks.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class FileStore:
    """Wrapper around the Hadoop FileSystem for `root`. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether `path` is a directory."""
        return self._system.isDirectory(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if the directory does not exist."""
        if not self.is_folder(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        )

    def fingerprint(self, path: str) -> str:
        """Hash the name, size and modification time of a file, or of every file under a directory."""
        file_iterator = self._system.listFiles(self._path(path), True)
        file_metadata = []
        while file_iterator.hasNext():
            status = file_iterator.next()
            file_metadata.append(
                (
                    status.getPath().getName(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    def create(self, path: str, content: bytes) -> str:
        """Write a small file and return its fully qualified URI. The file must not already exist."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._system.makeQualified(self._path(path)).toUri().toString()
