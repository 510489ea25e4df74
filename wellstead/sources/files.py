"""File system operations that PySpark does not expose. None of them deletes data."""

from threading import Lock

from pyspark.sql import SparkSession

# Serialize renames: HDFS rejects a rename onto an existing file, but a local file system allows it.
_RENAME_LOCK = Lock()


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names_in(self, path: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        source_path = self._path(source)
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        with _RENAME_LOCK:
            if self.exists(target) or not self._system.rename(source_path, target_path):
                error_type = FileExistsError if self.exists(target) else OSError
                raise error_type(f"Cannot rename {source} to {target}.")
