"""Directory access on any Hadoop-compatible file system available to the Spark session."""

import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """File system operations that Spark's readers and writers don't provide. None of them deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = path
        self._files = self._new_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def subfolders(self, name: str = "") -> list[str]:
        """Return the names of the immediate subdirectories, or an empty list if the directory doesn't exist."""
        entries = self._files.listStatus(self._at(name)) if self.exists(name) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files(self) -> list[str]:
        """Return the names of the top-level files, or an empty list if the directory doesn't exist."""
        entries = self._files.listStatus(self._at("")) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries if entry.isFile())

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes())

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def write(self, name: str, content: bytes) -> None:
        """Atomically create a small file, which must not already exist."""
        temp_path = posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        with closing(self._files.create(self._at(temp_path), False)) as stream:
            stream.write(content)
        self._rename(temp_path, name)

    def move(self, source: str, target: str) -> None:
        self._files.mkdirs(self._at(target).getParent())
        self._rename(source, target)

    def _rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {source} to {target} in {self._root}")

    def _at(self, name: str):
        return self._new_path(f"{self._root}/{name}")
