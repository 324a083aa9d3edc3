"""Collapse many rows per key to one.

All reductions here are hash/sort aggregations on the key, so they shuffle once
and combine map-side: a key that holds a third of all rows is reduced inside
every task before anything crosses the network.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import qcol


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def row_struct(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """The named columns (default all) as one struct column."""
    cols = list(columns) if columns is not None else df.columns
    return F.struct(*[qcol(c) for c in cols])


def _unpack(grouped: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Key columns straight from the grouping (keeping its hash partitioning), the rest from the row."""
    out = [qcol(c) if c in keys else F.col("_row")[c].alias(c) for c in cols]
    return grouped.select(*out)


def _ranked_first(df: DataFrame, keys: list[str], order: Column, ascending: bool, cols: list[str]) -> DataFrame:
    from pyspark.sql import Window
    rank_by = F.col("_order").asc_nulls_last() if ascending else F.col("_order").desc_nulls_last()
    w = Window.partitionBy(*[qcol(k) for k in keys]).orderBy(rank_by)
    return (df.select(*[qcol(c) for c in dict.fromkeys(cols + keys)], order.alias("_order"))
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select(*[qcol(c) for c in (cols if set(keys) <= set(cols) else keys + [c for c in cols if c not in keys])]))


def first_row_per_key(df: DataFrame, key: str | Sequence[str], order: str | Column,
                      columns: Iterable[str] | None = None) -> DataFrame:
    """The whole row with the smallest ``order`` value of each key.

    Unlike ``dropDuplicates`` the kept row is defined.  Written as a ranked
    window filtered to rank 1, which Spark limits to one row per key inside
    every task before the shuffle (``WindowGroupLimit``), so a key holding a
    large share of the rows is reduced map-side.  Rows with a NULL ``order``
    come last.
    """
    keys = _keys(key)
    cols = list(columns) if columns is not None else df.columns
    order = qcol(order) if isinstance(order, str) else order
    return _ranked_first(df, keys, order, True, cols)


def last_row_per_key(df: DataFrame, key: str | Sequence[str], order: str | Column,
                     columns: Iterable[str] | None = None) -> DataFrame:
    """The whole row with the largest ``order`` value of each key (NULL orders come last)."""
    keys = _keys(key)
    cols = list(columns) if columns is not None else df.columns
    order = qcol(order) if isinstance(order, str) else order
    return _ranked_first(df, keys, order, False, cols)


def best_valid_value(values: Column, placeholders: Sequence[str]) -> Column:
    """Aggregate: greatest value as text, ignoring NULL and placeholder texts."""
    return F.max(F.when(~values.isin(list(placeholders)), values))


def priority_union(frames: Sequence[DataFrame], key: str | Sequence[str], order: str) -> DataFrame:
    """One row per key: an earlier frame beats a later one, then the smaller ``order``."""
    keys = _keys(key)
    tagged = None
    for rank, frame in enumerate(frames):
        frame = frame.withColumn("_rank", F.lit(rank))
        tagged = frame if tagged is None else tagged.unionByName(frame, allowMissingColumns=True)
    cols = [c for c in tagged.columns if c != "_rank"]
    return (tagged.groupBy(*[qcol(k) for k in keys])
            .agg(F.min_by(row_struct(tagged, cols), F.struct("_rank", qcol(order))).alias("_row"))
            .select("_row.*"))


def copy_groups(df: DataFrame, columns: Sequence[str], id_col: str, min_copies: int = 2,
                copies_name: str = "copies", first_name: str = "first_id") -> DataFrame:
    """Groups of rows equal in ``columns`` (NULL equal to NULL) with their size and smallest id."""
    return (df.groupBy(*[qcol(c) for c in columns])
            .agg(F.count(F.lit(1)).alias(copies_name), F.min(qcol(id_col)).alias(first_name))
            .where(F.col(copies_name) >= min_copies))


def _key_present(key: str | Sequence[str]) -> Column:
    present = F.lit(True)
    for k in _keys(key):
        present = present & qcol(k).isNotNull()
    return present


def group_min(values: Column, key: str | Sequence[str]) -> Column:
    """The key's smallest non-NULL value on each of its rows; NULL on rows whose key is NULL.

    Rows with a missing key form no group, as in a spreadsheet-style grouping.
    A window keeps a key's rows together in one task; for keys that may hold a
    large share of the rows, aggregate with ``groupBy`` and join back instead.
    """
    from pyspark.sql import Window
    return F.when(_key_present(key), F.min(values).over(Window.partitionBy(*[qcol(k) for k in _keys(key)])))


def group_max(values: Column, key: str | Sequence[str]) -> Column:
    """The key's greatest non-NULL value on each of its rows; NULL on rows whose key is NULL."""
    from pyspark.sql import Window
    return F.when(_key_present(key), F.max(values).over(Window.partitionBy(*[qcol(k) for k in _keys(key)])))
