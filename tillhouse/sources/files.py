"""Path utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import os
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

# Writer options that skip the _SUCCESS marker, for output whose completion is tracked elsewhere.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Writer options for the largest Parquet outputs: order lines, stored tables and reports.
ZSTD_OPTIONS = {"compression": "zstd"}


class Location:
    """A file or directory; ``location / name`` returns a child and ``str(location)`` the path."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # Child locations reuse the root's JVM handles, which take several Py4J calls to create.
        self._root = self

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}")
        child._root = self._root
        return child

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.qualified().rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.qualified().rpartition("/")[0])

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _handles(self) -> tuple:
        path_cls = self._java("org.apache.hadoop.fs.Path")
        return path_cls, path_cls(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    @cached_property
    def hadoop_path(self):
        return self._root._handles[0](self.path)

    @property
    def file_system(self):
        return self._root._handles[1]

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def require(self, description: str) -> Location:
        """Return this location, or raise ``FileNotFoundError`` with ``description`` if missing."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found at {self.path}")
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as a single string to avoid one Py4J call per entry.
        statuses = self.file_system.listStatus(self.hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def modified_millis(self) -> int:
        return self.file_system.getFileStatus(self.hadoop_path).getModificationTime()

    def set_modified_millis(self, millis: int) -> None:
        self.file_system.setTimes(self.hadoop_path, millis, -1)

    def rename(self, target: Location) -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    def make_folder(self) -> Location:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def create_once(self, text: str) -> None:
        """Atomically create this file with ``text``, or raise ``FileExistsError`` if it exists.

        Only one concurrent caller succeeds on local disks and file systems with atomic rename.
        """
        temp_file = self.parent / f"_{uuid.uuid4().hex}"
        if self.file_system.getScheme() == "file":
            # Use a hard link because a local rename would overwrite an existing file.
            source, target = (
                loc.hadoop_path.toUri().getPath() for loc in (temp_file, self)
            )
            os.makedirs(os.path.dirname(source), exist_ok=True)
            with open(source, "x", encoding="utf-8") as file:
                file.write(text)
            try:
                os.link(source, target)
            finally:
                os.unlink(source)
            return
        with closing(self.file_system.create(temp_file.hadoop_path, False)) as stream:
            stream.write(text.encode())
        if not self.file_system.rename(temp_file.hadoop_path, self.hadoop_path):
            self.file_system.delete(temp_file.hadoop_path, False)
            raise FileExistsError(self.path)
