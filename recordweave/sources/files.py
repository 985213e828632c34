"""Small files and folder listings through Spark's file systems, so that every store Spark reads works."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from recordweave.session import join_path


def _at(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it wants it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def _files(spark: SparkSession, path: str) -> list:
    """The visible files of a folder, or the file itself; nothing when there is none."""
    system, where = _at(spark, path)
    found = list(system.listStatus(where)) if system.exists(where) else []
    return [f for f in found if not f.getPath().getName().startswith((".", "_"))]


def file_names(spark: SparkSession, folder: str) -> list[str]:
    return sorted(f.getPath().getName() for f in _files(spark, folder))


def put_file(spark: SparkSession, folder: str, name: str, content: str) -> None:
    """Add a file that readers see whole or not at all. ``name`` must be new."""
    system, hidden = _at(spark, join_path(folder, f".{uuid.uuid4().hex}"))
    out = system.create(hidden)
    out.write(content.encode())
    out.close()
    if not system.rename(hidden, _at(spark, join_path(folder, name))[1]):
        raise OSError(f"could not write {name} to {folder}")


def read_file(spark: SparkSession, path: str) -> str:
    system, where = _at(spark, path)
    stream = system.open(where)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Changes when a file in one of the folders is added, replaced or removed."""
    stamps = [[path, *(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in _files(spark, path))] for path in paths]
    return hashlib.sha1(repr([[s[0], *sorted(s[1:])] for s in stamps]).encode()).hexdigest()[:16]
