"""File system operations missing from the DataFrame API, for any storage that Spark can read."""

import re
from collections.abc import Iterator, Sequence
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import SparkSession

_GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")
_HIDDEN_NAME_PATTERN = re.compile(r"\.|_(?!.*=)")


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, since Spark treats every input path as a glob."""
    return _GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", path)


class HiddenFile(NamedTuple):
    file_path: str
    size_bytes: int
    modified_millis: int


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._spark = spark
        self._path = self._hadoop_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self._file_system.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self, pattern: str | None = None) -> list[str]:
        """Return the sorted names of direct children, optionally filtered by a glob `pattern`."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        filters = [jvm.org.apache.hadoop.fs.GlobFilter(pattern)] if pattern else []
        statuses = self._file_system.listStatus(self._path, *filters)
        # Fetch the listing as one string, so it takes a single JVM call regardless of its length.
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(basename(path) for path in listing.split("\0") if path)

    def hidden_files(self) -> Iterator[HiddenFile]:
        """Recursively yield files that Spark ignores because of a hidden file or directory name."""
        prefix = self.absolute_path.rstrip("/") + "/"
        level_glob = escape_glob(self._path.toString())
        while len(self._glob(f"{level_glob}/*")):
            for status in self._glob(f"{level_glob}/[._]*"):
                *parents, name = (
                    status.getPath().toUri().getPath().removeprefix(prefix).split("/")
                )
                # The contents of a hidden directory were already listed with that directory.
                if not _HIDDEN_NAME_PATTERN.match(name) or any(
                    map(_HIDDEN_NAME_PATTERN.match, parents)
                ):
                    continue
                files = self._file_system.listFiles(status.getPath(), True)
                while files.hasNext():
                    file = files.next()
                    # Skip empty files, such as the `_SUCCESS` marker: they have no data to lose.
                    if size := file.getLen():
                        path = file.getPath().toUri().getPath().removeprefix(prefix)
                        yield HiddenFile(path, size, file.getModificationTime())
            level_glob += "/*"

    def touch(self, name: str) -> None:
        """Create an empty file in this directory. Fails if the file already exists."""
        self._file_system.create(self._hadoop_path(self._path, name), False).close()

    def delete(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def delete_when_spark_ends(self) -> None:
        self._file_system.deleteOnExit(self._path)

    def _glob(self, pattern: str) -> Sequence:
        return self._file_system.globStatus(self._hadoop_path(pattern)) or []
