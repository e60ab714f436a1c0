"""List, read and write whole files from executor tasks.

Spark's built-in file source lists files on a single node and skips empty files and names that start with an
underscore. An empty workbook must fail its drop, so directories are traversed on the executors instead.
"""

import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from termtide import scratch
from termtide.executors import ship_package, spread
from termtide.folder import Folder

LISTING_SCHEMA = pa.schema([("path", pa.string()), ("size_bytes", pa.int64())])
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileTree:
    """Access to the files under a folder by relative path. Lightweight enough to serialize with a task."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self.uri = Folder(spark, folder).uri
        self._opened = None

    def read(self, path: str) -> bytes:
        with self._files.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def write(self, path: str, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so readers and task retries never see a partial file."""
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} does not name a file inside {self.uri}")
        temp_path = posixpath.join(self._make_parent(path), f".{uuid.uuid4().hex}.part")
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._files.move(temp_path, path)

    def move(self, path: str, target: str) -> None:
        """Rename a file or folder. A missing source is ignored, since a previous task attempt may have moved it."""
        if self._files.get_file_info(path).type != fs.FileType.NotFound:
            self._make_parent(target)
            self._files.move(path, target)

    def walk(self, path: str, levels: int | None) -> Iterator[dict]:
        """Yield the files at or under a path. Folders at depth ``levels`` are yielded with a null size, not traversed."""
        yield from self._walk(path, self._files.get_file_info(path), levels)

    def _walk(self, path: str, info: fs.FileInfo, levels: int | None) -> Iterator[dict]:
        if info.is_file or (info.type == fs.FileType.Directory and levels == 0):
            yield {"path": path, "size_bytes": info.size if info.is_file else None}
        elif info.type == fs.FileType.Directory:
            for child in self._files.get_file_info(fs.FileSelector(path)):
                yield from self._walk(child.path, child, levels and levels - 1)

    def _make_parent(self, path: str) -> str:
        parent = posixpath.dirname(path)
        self._files.base_fs.create_dir(posixpath.join(self._files.base_path, parent))
        return parent

    @property
    def _files(self) -> fs.SubTreeFileSystem:
        if self._opened is None:
            scheme, _, location = self.uri.partition(":")
            if scheme == "file":
                filesystem, root = fs.LocalFileSystem(), location
            else:
                filesystem, root = fs.FileSystem.from_uri(
                    f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
                )
            self._opened = fs.SubTreeFileSystem(root, filesystem)
        return self._opened


def list_files(spark: SparkSession, tree: FileTree) -> DataFrame:
    """Return each file's ``path`` and ``size_bytes``. Repartitions twice to avoid skew from one very large account."""
    return list_files_under(_list_to_depth(spark, tree, 3), tree)


def list_folders(spark: SparkSession, tree: FileTree, depth: int) -> DataFrame:
    """Return the ``path`` of every folder at the given depth, without listing its contents."""
    return (
        _list_to_depth(spark, tree, depth).filter(isnull("size_bytes")).select("path")
    )


def list_files_under(
    root_paths: DataFrame, tree: FileTree, levels: int | None = None
) -> DataFrame:
    """List the files at or under each ``path``. The result is checkpointed so retries can't pick up newer files."""
    return scratch.checkpoint(
        _walk_paths(spread(root_paths, "path"), tree, levels).filter(
            isnotnull("size_bytes")
        )
    )


def move_paths(moves: DataFrame, tree: FileTree) -> None:
    """Rename each source path (first column) to its target path (second column) on the executors."""

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, target in zip(*batch.to_pydict().values()):
                tree.move(path, target)
            yield batch

    moves.mapInArrow(move_partition, moves.schema).write.format("noop").mode(
        "append"
    ).save()


def _list_to_depth(spark: SparkSession, tree: FileTree, depth: int) -> DataFrame:
    if not Folder(spark, tree.uri).exists():
        raise FileNotFoundError(tree.uri)
    top_level = _walk_paths(
        spark.range(1, numPartitions=1).select(lit("").alias("path")), tree, levels=1
    )
    return _walk_paths(spread(top_level, "path"), tree, levels=depth - 1)


def _walk_paths(root_paths: DataFrame, tree: FileTree, levels: int | None) -> DataFrame:
    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [
                entry
                for path in batch["path"].to_pylist()
                for entry in tree.walk(path, levels)
            ]
            yield pa.RecordBatch.from_pylist(entries, LISTING_SCHEMA)

    return root_paths.select("path").mapInArrow(
        walk_partition, "path string, size_bytes bigint"
    )
