"""File system utilities for any Hadoop-compatible storage that Spark is configured to use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader that processes each file once, regardless of age.

    By default, Spark ignores files more than a week older than the latest file it has seen. That
    could skip late-arriving files copied with their original timestamps.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        """Return the subdirectory ``name``, which may not exist yet."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._system.exists(self._location)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._location)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM so a large listing is transferred in one Py4J call.
        jvm = self.spark._jvm
        statuses = self._system.listStatus(self._location)
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if name.startswith(prefix))

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to the directory, failing if the file already exists."""
        with closing(self._system.create(self.child(name)._location, False)) as stream:
            stream.write(text.encode())

    def read_note(self, name: str) -> str:
        """Read a small text file from the directory."""
        with closing(self._system.open(self.child(name)._location)) as stream:
            return stream.readAllBytes().decode()

    def rename_to(self, target: Folder) -> bool:
        """Rename the directory atomically. Return False and change nothing if ``target`` exists."""
        if target.exists() or not self._system.rename(self._location, target._location):
            return False
        # If a concurrent writer created the target first, the rename moves the source inside it.
        nested_dir = target.child(self._location.getName())
        if nested_dir.exists():
            self._system.rename(nested_dir._location, self._location)
            return False
        return True

    @contextmanager
    def private_child(self, keep_on_error: bool = False) -> Iterator[Folder]:
        """Yield a uniquely named temporary subdirectory and delete it on exit if it still exists.

        This is the only place where the library deletes anything.
        """
        temp_dir = self.child(uuid4().hex)
        skip_cleanup = keep_on_error
        try:
            yield temp_dir
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._system.delete(temp_dir._location, True)
