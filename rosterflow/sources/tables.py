"""Stored tables.

Every table of a district lives as ``<tables_dir>/<name>.parquet``; jobs read
them through :func:`read_table` so that column pruning and filters reach the
Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def name_parts(name: str) -> list[str]:
    """Parts of a qualified name such as ``district.tests``, ``tx-north.tests`` or ``[tx north].[dbo].[tests]``.

    A part in backticks, brackets or double quotes may hold any character.
    """
    found = re.findall(r"\[([^\]]+)\]|`([^`]+)`|\"([^\"]+)\"|([^.\[\]`\"]+)", name)
    parts = [next(filter(None, groups)) for groups in found]
    if not parts or any("/" in part for part in parts):
        raise ValueError(f"not a table name: {name}")
    return parts


def _stored(name: str, databases_dir: str) -> str:
    return "/".join([databases_dir.rstrip("/"), *name_parts(name)]) + ".parquet"


def read_named_table(spark: SparkSession, name: str, databases_dir: str | None = None) -> DataFrame:
    """Read a table by its database-qualified name.

    With ``databases_dir``, every database is a folder there, holding
    ``<table>.parquet``; otherwise the session's catalogs resolve the name.
    """
    if databases_dir:
        return spark.read.parquet(_stored(name, databases_dir))
    return spark.table(".".join(f"`{part}`" for part in name_parts(name)))


def write_named_table(df: DataFrame, name: str, databases_dir: str | None = None) -> DataFrame:
    """Write a new table under its database-qualified name and return it as read back; fails if it exists."""
    if databases_dir:
        df.write.mode("errorifexists").parquet(_stored(name, databases_dir))
    else:
        df.write.mode("errorifexists").format("parquet").saveAsTable(".".join(f"`{part}`" for part in name_parts(name)))
    return read_named_table(df.sparkSession, name, databases_dir)
