"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._context = spark.sparkContext
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, unescaped as Spark expects."""
        return self._fs.makeQualified(self._path(path)).toString()

    def url(self, path: str) -> str:
        """Return the fully qualified URL, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def resolved_url(self, path: str) -> str:
        """Return the ``url`` of an existing path after resolving Hadoop mount points."""
        return self._fs.resolvePath(self._path(path)).toUri().toASCIIString()

    def require_absent(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(f"{path} exists and will not be overwritten")

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, excluding hidden files as Spark does."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry, using one directory listing."""
        statuses = self._fs.listStatus(self._path(folder))
        sizes = sorted(
            (status.getPath().getName(), status.getLen()) for status in statuses
        )
        return {name: size for name, size in sizes if not name.startswith(("_", "."))}

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        self.require_absent(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def joins_blocks(self, path: str) -> bool:
        """Return whether the file system can concatenate files without copying, as HDFS can."""
        return self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def join_blocks(self, parts: list[str], target: str) -> None:
        """Concatenate non-empty files into a new file in the same directory by moving blocks."""
        self.write_text(target, "")
        java_paths = self._context._gateway.new_array(self._path, len(parts))
        java_paths[:] = [self._path(part) for part in parts]
        self._fs.concat(self._path(target), java_paths)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a randomly named temporary directory and delete it on exit.

        This is the only place where the library deletes anything.
        """
        folder = f"{prefix}-{uuid.uuid4().hex}"
        self.require_absent(folder)
        self._fs.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)


def is_input_smaller_than(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the total size of a DataFrame's input files is below ``threshold_bytes``."""
    sizes = (Files(df.sparkSession, path).size(path) for path in input_paths(df))
    return all(total < threshold_bytes for total in accumulate(sizes, initial=0))


def input_paths(df: DataFrame) -> list[str]:
    """Return the URL-decoded paths of a DataFrame's input files."""
    return [unquote(url) for url in df.inputFiles()]
