"""Directory operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

# The marker file created by a successful write, and the writer option that enables it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class Folder:
    """A directory on a Hadoop file system. Names passed to its methods are relative paths within it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern. Brace alternatives must have the same depth."""
        depth = re.sub(",[^{}]*}", "", pattern).count("/") + 1
        matches = self._fs.globStatus(self._hadoop_path(self / pattern))
        if not matches:
            return []
        # Join the paths in the JVM to avoid several Py4J calls for each of thousands of directories.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\n")
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(self / new_name)
        self._fs.mkdirs(self._hadoop_path(self / new_name).getParent())
        if not self._fs.rename(
            self._hadoop_path(self / name), self._hadoop_path(self / new_name)
        ):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def touch(self, name: str) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._hadoop_path(self / name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def temporary(self, prefix: str, lifetime: ExitStack | None) -> str:
        """Create a temporary directory and return its name. It is deleted when ``lifetime`` closes, or on exit if None."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        path = self._hadoop_path(self / name)
        self._fs.mkdirs(path)
        if lifetime is None:
            self._fs.deleteOnExit(path)
        else:
            lifetime.callback(self._fs.delete, path, True)
        return name

    @contextmanager
    def staged(
        self, df: DataFrame, partition_col: str, *subpartition_cols: str
    ) -> Iterator[dict[str, str]]:
        """Write to a hidden staging directory in one pass and yield the relative path for each ``partition_col`` value.

        Each partition is subpartitioned by ``subpartition_cols``. Any that the caller does not move out are deleted.
        """
        with ExitStack() as lifetime:
            staging_dir = self.temporary("_staging", lifetime)
            df.write.mode("append").partitionBy(
                partition_col, *subpartition_cols
            ).parquet(self / staging_dir)
            yield {
                name.partition("=")[2]: name
                for name in self.find(f"{staging_dir}/{partition_col}=*")
            }
