"""File operations not covered by the DataFrame API, for any file system the session can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme, matching the prefix in Spark's file listings."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def pattern(self, glob: str) -> str:
        """Build a glob pattern under this folder, escaping special characters in the folder's path."""
        return re.sub(r"([][{}*?\\])", r"\\\1", self.path) + f"/{glob}"

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def is_file(self, name: str) -> bool:
        """Return whether the entry is a regular file."""
        return self._files.isFile(self._hadoop_path(self.child(name)))

    def find(self, glob: str) -> Iterator[str]:
        """Yield the relative paths of matching entries in descending order, fetching each lazily from the JVM."""
        depth = glob.count("/") + 1
        statuses = self._files.globStatus(self._hadoop_path(self.pattern(glob))) or []
        for index in reversed(range(len(statuses))):
            yield "/".join(statuses[index].getPath().toString().split("/")[-depth:])

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if not self._files.rename(
            self._hadoop_path(self.child(name)), self._hadoop_path(self.child(new_name))
        ):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def rename_once(self, name: str, new_name: str) -> None:
        """Move a file, creating parent folders. Ignore failures if another job already created the destination."""
        self._files.mkdirs(self._hadoop_path(self.child(new_name)).getParent())
        try:
            self.rename(name, new_name)
        except (OSError, Py4JJavaError):
            if not self.exists(new_name):
                raise

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file if it does not already exist."""
        if self.exists(name):
            return
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self.child(temp_name)), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename_once(temp_name, name)


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return the number of row groups in a Parquet file, which is its maximum read parallelism."""
    apache = spark._jvm.org.apache
    path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    footer = apache.parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), path
    )
    return footer.getBlocks().size()
