"""File-system listing through the session's Hadoop file system (works for any store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def arrow_filesystem(path: str):
    """(pyarrow file system, path inside it) for a plain path, a ``file:`` path or a store URI.

    Usable inside tasks, where the session's Hadoop file system is not.
    """
    from urllib.parse import quote

    from pyarrow import fs
    if path.startswith("file:") or "://" not in path:
        local = path[len("file:"):] if path.startswith("file:") else path
        return fs.LocalFileSystem(), "/" + local.lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))
