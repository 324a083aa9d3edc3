"""Column-level table helpers: checked drops, deny-lists, masks and date text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import qcol


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns, failing on a name that is not there (Spark would ignore it)."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select by name, quoting names that contain spaces or dots."""
    return df.select(*[qcol(c) for c in columns])


def not_in(c: Column, values: Iterable[object]) -> Column:
    """True unless ``c`` is on the deny-list; a NULL value is kept (true)."""
    return ~F.coalesce(c.isin(list(values)), F.lit(False))


def mask_unless(condition: Column, value: Column) -> Column:
    """``value`` where ``condition`` holds, else NULL; a NULL condition counts as false."""
    return F.when(F.coalesce(condition, F.lit(False)), value)


def format_date(c: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Date as text; a missing date stays missing."""
    return F.date_format(c, pattern)


def older_than(c: Column, as_of, days: int) -> Column:
    """Whether a date lies ``days`` or more before ``as_of``."""
    from rosterflow.functions.dates import as_date_literal
    return c <= F.date_sub(as_date_literal(as_of), days)
