"""Path operations on any file system configured for the Spark session."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through Hadoop with the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for use on any cluster node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def is_parquet(self) -> bool:
        """Whether the path has a `.parquet` extension."""
        return self.path.endswith(".parquet")

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._path)

    def create_folder(self) -> None:
        """Create the directory and its parents if it does not exist."""
        if not self.exists():
            self._files.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return this directory's entry names, or an empty list for a file or missing path."""
        statuses = (
            self._files.listStatus(self._path)
            if self._files.isDirectory(self._path)
            else []
        )
        if not len(statuses):
            return []
        # Fetch all paths as one `{path,path}` string, as a JVM call per load would take seconds.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent_dir = paths[0].getParent().toString().rstrip("/")
        return f",{listing[1:-1]}".split(f",{parent_dir}/")[1:]

    def values_of(self, partition_key: str) -> list[str]:
        """Return the values of `partition_key` from this directory's `key=value` entries."""
        parsed_names = (name.partition("=") for name in self.child_names())
        return [
            value
            for key, separator, value in parsed_names
            if separator and key == partition_key
        ]

    def stream_path(self) -> str:
        """Return a streaming source path. Spark rejects a single file, so convert it to a glob."""
        if not self._files.isFile(self._path):
            return self.path
        return re.sub(r"([^/])\Z", r"[\1]", self.path)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in the same run."""
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file. Raise an error if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
