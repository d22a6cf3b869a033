"""File and path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


class OwnFile:
    """A newly created file containing ``content``. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str, content: bytes):
        self._file_system, self._target = _resolve_hadoop_path(spark, path)
        with closing(self._file_system.create(self._target, False)) as stream:
            stream.write(content)

    def remove(self) -> None:
        self._file_system.delete(self._target, False)


class TempDirectory:
    """A uniquely named temporary directory under ``parent``, deleted explicitly or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "joblens"):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._file_system, self._target = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._target)
        self._file_system.deleteOnExit(self._target)

    def keep(self) -> None:
        """Prevent the directory from being deleted on application exit."""
        self._file_system.cancelDeleteOnExit(self._target)

    def remove(self) -> None:
        self._file_system.delete(self._target, True)
        self._file_system.cancelDeleteOnExit(self._target)

    def remove_child(self, name: str) -> None:
        self._file_system.delete(self._target.suffix(f"/{name}"), True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
