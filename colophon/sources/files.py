"""Hadoop file system operations that Spark's reader and writer do not provide."""

import re
import uuid

from pyspark.sql import SparkSession


def glob_literal(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only `path`."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """A client for the file system of `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the absolute, normalised URI of `path`."""
        return self._system.makeQualified(self._path(path)).toString().rstrip("/")

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def rename(self, path: str, target: str) -> None:
        """Rename a folder, raising `OSError` if `target` exists or the rename fails."""
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"cannot rename {path} to {target}")

    def glob(self, pattern: str) -> list[str]:
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> None:
        """Create a small text file. Fails without overwriting if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Files):
    """A temporary folder under `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/colophon-scratch-{uuid.uuid4().hex}"
        self._own = self._path(self.path)
        self._system.mkdirs(self._own)
        self._system.deleteOnExit(self._own)

    def remove(self) -> None:
        self._system.delete(self._own, True)
        self._system.cancelDeleteOnExit(self._own)
