"""Equi-joins that keep track of clashing names and missing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Stands for a missing key, so that missing keys are equal and rows still meet by hash of the key column.
MISSING_KEY = "\x00missing"


def with_missing_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with :data:`MISSING_KEY` where the text ``key`` is NULL, for joins that treat missing keys as equal."""
    return df.withColumn(key, F.coalesce(F.col(f"`{key}`"), F.lit(MISSING_KEY)))


def without_missing_key(df: DataFrame, key: str) -> DataFrame:
    """Undo :func:`with_missing_key`."""
    return df.withColumn(key, F.nullif(F.col(f"`{key}`"), F.lit(MISSING_KEY)))


def left_join_suffixed(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left equi-join on one key, dropping the right key.

    Non-key columns present on both sides come out as ``<name>_x`` (left) and
    ``<name>_y`` (right); the others keep their names, left columns first.
    """
    overlap = (set(left.columns) & set(right.columns)) - {left_key, right_key}
    lx = left.select([F.col(f"`{c}`").alias(c + suffixes[0] if c in overlap else c) for c in left.columns])
    r_cols = [c for c in right.columns if c != right_key]
    rk = "_right_key"
    ry = right.select(F.col(f"`{right_key}`").alias(rk),
                      *[F.col(f"`{c}`").alias(c + suffixes[1] if c in overlap else c) for c in r_cols])
    joined = lx.join(ry, lx[f"`{left_key}`"] == ry[rk], "left").drop(rk)
    return joined


def left_join_present_keys(left: DataFrame, right: DataFrame, condition_key: str, right_key: str) -> DataFrame:
    """Left join where rows with a NULL key skip the join entirely.

    A NULL key can never match, but under hash partitioning every NULL-key row
    would land in one task; routing them around the join keeps that task from
    becoming the hot spot.  ``right`` columns are NULL for those rows.
    """
    present = left.where(F.col(condition_key).isNotNull())
    absent = left.where(F.col(condition_key).isNull())
    joined = present.join(right, F.col(condition_key) == F.col(right_key), "left")
    return joined.unionByName(absent, allowMissingColumns=True)


def left_join(left: DataFrame, right: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Left equi-join on one key, keeping one key column; fans out on repeated right keys.

    With ``null_safe`` a NULL key matches a NULL key (as a spreadsheet merge
    does); the join stays an equi-join either way.
    """
    rk = "_right_key"
    r = right.withColumnRenamed(key, rk)
    cond = left[f"`{key}`"].eqNullSafe(r[rk]) if null_safe else left[f"`{key}`"] == r[rk]
    return left.join(r, cond, "left").drop(rk)


def lookup_first(base: DataFrame, lookups: list[tuple[DataFrame, str]], key: str, order: str) -> DataFrame:
    """Enrich each key's first base row with the first row of each lookup table.

    Every input is reduced to one row per key first, so the joins cannot fan
    out; ``lookups`` pairs each table with its own key column name.
    """
    from rosterflow.operators.consolidate import first_row_per_key
    out = first_row_per_key(base, key, order).drop(order)
    for table, table_key in lookups:
        first = first_row_per_key(table, table_key, order).drop(order)
        out = left_join_suffixed(out, first, key, table_key)
    return out
