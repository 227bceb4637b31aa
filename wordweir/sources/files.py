"""Minimal file system utilities for any Hadoop-compatible storage."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def holds_files(self) -> bool:
        if not self._system.exists(self._path):
            return False
        return self._system.listFiles(self._path, True).hasNext()

    def has_child(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def make_child_folder(self, name: str) -> None:
        self._system.mkdirs(self._new_path(self._path, name))

    def children(self, pattern: str, within: str = ".") -> list[str]:
        """List child names matching a regex in this directory or its subdirectory ``within``.

        Returns an empty list if the directory doesn't exist.
        """
        directory = self._new_path(self._path, within)
        if not self._system.exists(directory):
            return []
        statuses = self._system.listStatus(directory)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing as one string, "{a,b}", because every Py4J call has a fixed overhead.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return [match[1] for match in re.finditer(rf"/({pattern})[,}}]", listing)]

    def folders(self, within: str, level_globs: list[str]) -> list[str]:
        """List relative paths under ``within`` that match one glob per directory level."""
        statuses = self._system.globStatus(
            self._new_path(self._path, "/".join([within, *level_globs]))
        )
        split_paths = (
            status.getPath().toString().split("/") for status in statuses or []
        )
        return ["/".join(segments[-len(level_globs) :]) for segments in split_paths]

    def partition_name(self, column: str, value: object) -> str:
        """Return the directory name that Spark uses for a partition value."""
        if isinstance(value, int):
            return f"{column}={value}"
        catalog_utils = getattr(
            self._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
        )
        return catalog_utils.getPartitionPathString(column, value)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(
            self._system.create(self._new_path(self._path, name), False)
        ) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._new_path(self._path, name))) as file:
            return file.readAllBytes().decode()

    def rename_child(self, old_name: str, new_name: str) -> None:
        """Rename a child of this directory. ``new_name`` may be a path and must not exist yet."""
        source = self._new_path(self._path, old_name)
        target = self._new_path(self._path, new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(
                f"could not publish {target.toString()}; is another writer running?"
            )
