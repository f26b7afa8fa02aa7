"""File-level operations on any Hadoop-compatible file system. This module does not process row data."""

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import PurePosixPath
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

_RENAMES_PER_THREAD = 100
_MAX_THREADS = 16


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_files(spark: SparkSession, locations: str | list[str]) -> DataFrame:
    """List ``path``, ``length`` and ``modified_millis`` of non-empty files visible to Spark, without opening them."""
    files_df = spark.read.format("binaryFile").load(locations)
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified_millis"
    )


class Folder:
    """A directory on a Hadoop file system. All methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._path_class = self._java_class("org.apache.hadoop.fs.Path")
        root = self._path_class(str(location))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._files.makeQualified(root).toString()

    def path(self, relative_path: str) -> str:
        """Return the fully qualified path for use with Spark readers and writers."""
        return f"{self.location}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._hadoop_path(relative_path))

    def glob(self, pattern: str) -> list[PurePosixPath]:
        """Return the sorted relative paths of files and directories matching a glob pattern."""
        statuses = self._files.globStatus(self._hadoop_path(pattern))
        if not statuses:
            return []
        # Concatenate the paths in the JVM to avoid several Py4J calls per file.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            self._java_class("scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\n")
        )
        depth = pattern.count("/") + 1
        return sorted(
            PurePosixPath(*path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def count_matches(self, pattern: str) -> int:
        """Count the files and directories matching a glob pattern."""
        return len(self._files.globStatus(self._hadoop_path(pattern)) or [])

    def count_files(self, relative_path: str) -> int:
        """Count the files in a directory recursively."""
        return self._files.getContentSummary(
            self._hadoop_path(relative_path)
        ).getFileCount()

    def count_bytes(self, relative_path: str) -> int:
        """Return the size of a directory in bytes, including subdirectories."""
        return self._files.getContentSummary(
            self._hadoop_path(relative_path)
        ).getLength()

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files under this location."""
        return self._files.getContentSummary(self._hadoop_path("")).getLength()

    def move(self, source: str, target: str) -> bool:
        """Move a file or directory into an existing directory. Do nothing and return False if the target exists."""
        target_path = self._hadoop_path(target)
        if self._files.exists(target_path):
            return False
        if not self._files.rename(self._hadoop_path(source), target_path):
            raise OSError(f"cannot move {self.path(source)} to {self.path(target)}")
        return True

    def move_all(self, moves: Mapping[str, str]) -> list[str]:
        """Move each source to its target, creating parent directories. Return sources whose target already existed."""
        for parent_dir in {dirname(target) for target in moves.values()}:
            self._files.mkdirs(self._hadoop_path(parent_dir))
        num_threads = min(len(moves) // _RENAMES_PER_THREAD, _MAX_THREADS)
        if num_threads > 1:
            with ThreadPoolExecutor(num_threads) as pool:
                results = list(pool.map(self.move, moves.keys(), moves.values()))
        else:
            results = [self.move(source, target) for source, target in moves.items()]
        return [source for source, was_moved in zip(moves, results) if not was_moved]

    def set_modified(self, relative_path: str, epoch_millis: int) -> None:
        """Set a file's modification time. Raise ``OSError`` if the file system silently ignores the update."""
        path = self._hadoop_path(relative_path)
        self._files.setTimes(path, epoch_millis, -1)
        if self._files.getFileStatus(path).getModificationTime() != epoch_millis:
            raise OSError(
                f"cannot set the modification time of {self.path(relative_path)}"
            )

    def read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._hadoop_path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Create a small text file. Fail if it already exists."""
        self.write_bytes(relative_path, text.encode())

    def write_bytes(self, relative_path: str, content: bytes) -> None:
        """Create a small binary file. Fail if it already exists."""
        stream = self._files.create(self._hadoop_path(relative_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _hadoop_path(self, relative_path: str):
        return self._path_class(self.path(relative_path))

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)
