"""File operations needed for publishing, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileStore:
    """Lists directories and reads and writes small files. Never deletes or overwrites."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._paths_of = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
        self._as_text = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._system.makeQualified(self._path(directory))
        if not self._system.exists(path):
            return []
        # Fetch the listing from the JVM as a single "{path,path}" string to avoid one Py4J call per entry.
        listing = self._as_text(self._paths_of(self._system.listStatus(path)))[1:-1]
        parent = path.toString()
        return sorted(
            (parent + suffix).rpartition("/")[2]
            for suffix in f",{listing}".split(f",{parent}")[1:]
        )

    def write(self, path: str, content: str | bytes = "") -> None:
        """Create a file and any missing parent directories."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def read(self, path: str) -> str:
        """Return the contents of a small file as a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
