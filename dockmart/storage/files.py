"""Read and write small files on any file system Spark supports, using the session's Hadoop configuration."""

from __future__ import annotations

from contextlib import closing
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. On other file systems, check-then-rename is not atomic.
_rename_lock = Lock()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._system, self._path = resolve_hadoop_path(spark, path)

    def has(self, name: str) -> bool:
        """Return whether the named file exists in this directory."""
        return self._system.exists(self._file(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        with closing(self._system.open(self._file(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 file atomically. An existing file is never overwritten."""
        temp_path = self._file(f"{name}.{uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode("utf-8"))
        with _rename_lock:
            if not self.has(name) and self._system.rename(temp_path, self._file(name)):
                return
        if self.has(name):
            raise FileExistsError(f"{self._file(name)} was created by another writer")
        raise OSError(f"could not create {self._file(name)}")

    def _file(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")
