"""Directory operations on the cluster's configured file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via Hadoop's FileSystem API, for managing Spark output and metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    @property
    def top(self) -> str:
        """The URI of the file system root."""
        return self._fs.makeQualified(self._new_path("/")).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def names(self, subfolder: str) -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it does not exist."""
        path = self._new_path(self / subfolder)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def files(self) -> dict[str, int]:
        """Map each file's URI to its size, including hidden files. The path may be a glob."""
        matches = self._fs.globStatus(self._new_path(self.uri))
        if not matches:
            raise FileNotFoundError(self.uri)
        entries = (
            entry for match in matches for entry in self._fs.listStatus(match.getPath())
        )
        return {
            entry.getPath().toString(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._new_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str, staged_as: str) -> None:
        """Create a file atomically by renaming a staging file. Fails if the target exists."""
        staging_path = self._new_path(self / staged_as)
        target_path = self._new_path(self / name)
        with closing(self._fs.create(staging_path, False)) as stream:
            stream.write(text.encode())
        if self._fs.exists(target_path) or not self._fs.rename(
            staging_path, target_path
        ):
            self.remove(staged_as)
            raise FileExistsError(self / name)

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers should only delete entries they created."""
        self._fs.delete(self._new_path(self / name), True)

    def create_until_exit(self, subfolder: str) -> None:
        """Create a temporary subfolder that is deleted when the application exits."""
        path = self._new_path(self / subfolder)
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
