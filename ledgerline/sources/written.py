"""The folders that this process wrote, which are the only ones that the library removes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

_written: set[str] = set()


def _resolved(spark: SparkSession, folder: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage, storage.makeQualified(path)


def remember(spark: SparkSession, folders: Iterable[str]) -> None:
    """Note folders that this process has just written anew."""
    _written.update(_resolved(spark, folder)[1].toString() for folder in folders)


def remove(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Remove those of the ``folders`` that this process wrote, and return the others."""
    others = []
    for folder in sorted(folders):
        storage, path = _resolved(spark, folder)
        if path.toString() in _written:
            storage.delete(path, True)
            _written.discard(path.toString())
        else:
            others.append(folder)
    return others


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """The folders directly inside a folder."""
    storage, path = _resolved(spark, folder)
    return [s.getPath().toString() for s in storage.listStatus(path) if s.isDirectory()]
