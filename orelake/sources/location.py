"""Paths on whichever file system Spark is configured for (HDFS, cloud storage, local)."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager
from copy import copy
from hashlib import sha256

from pyspark.sql import SparkSession

from orelake.session import preferring

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,199}")


class Location:
    """A file or directory accessed through Hadoop's FileSystem API. Has no delete operation."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def hadoop_path(self):
        return self._new_path(self.path)

    @property
    def arrow_uri(self) -> str:
        """The fully qualified URI that PyArrow uses to access this path from executors."""
        uri = self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()
        return re.sub(r"\As3a:", "s3:", uri)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self.file_system.getFileStatus(self.hadoop_path).getLen()

    def names(self) -> set[str]:
        """Return the entry names that Spark treats as data (empty if the directory is missing)."""
        if not (statuses := self._listing()):
            return set()
        # Serialize to "{path,path}" in the JVM to fetch the whole listing in one Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        serialized = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent_dir = paths[0].toString().rpartition("/")[0]
        return set(
            filter(_is_data_name, f",{serialized[1:-1]}".split(f",{parent_dir}/")[1:])
        )

    def has_data(self) -> bool:
        """Return whether the directory has any data entries, without fetching every name."""
        return any(
            _is_data_name(status.getPath().getName())
            for status in self._listing() or []
        )

    def has_matches(self) -> bool:
        """Return whether this path matches anything when used as a glob pattern."""
        return bool(self.file_system.globStatus(self.hadoop_path))

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: Location) -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self.file_system.create(self.hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _listing(self):
        return self.file_system.listStatus(self.hadoop_path) if self.exists() else None


def _is_data_name(name: str) -> bool:
    return not name.startswith(("_", "."))


def safe_folder_name(name: str) -> str:
    """Return `name` if it is a safe directory name, else its hash, to prevent path traversal."""
    return (
        name
        if _SAFE_NAME_PATTERN.fullmatch(name)
        else sha256(name.encode()).hexdigest()
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core instead of one task per directory."""
    num_cores = spark.sparkContext.defaultParallelism
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )
