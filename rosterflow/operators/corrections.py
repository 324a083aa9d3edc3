"""Table corrections as functions from one table version to the next.

Stored tables are immutable files, so an update or delete produces a new
version at a new location; the input is never touched, and a failed run leaves
the current version as it was.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import qcol
from rosterflow.sources.files import exists


def write_backup(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new backup table; fails if ``path`` already exists."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write a new table version to a new location and return it as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Set several columns on the rows matching ``predicate``, all other rows unchanged.

    The predicate is evaluated once per row before any column changes, so it may
    read a column that is being set (as ``UPDATE .. SET a = .. WHERE a = ..``).
    """
    hit = F.coalesce(predicate, F.lit(False))
    changed = {}
    for name, value in assignments.items():
        value = value if isinstance(value, Column) else F.lit(value)
        changed[name] = F.when(F.col("_hit"), value.cast(df.schema[name].dataType)).otherwise(qcol(name))
    return (df.withColumn("_hit", hit)
            .withColumns(changed)
            .drop("_hit"))


def split_on(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Rows where ``predicate`` is true, and the rest (false or NULL)."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.where(hit), df.where(~hit)


def delete_joined(table: DataFrame, other: DataFrame, on: list[str], table_predicate: Column,
                  other_predicate: Column) -> tuple[DataFrame, DataFrame]:
    """``DELETE t FROM t JOIN o ON .. WHERE ..`` as (kept, removed).

    Only rows meeting ``table_predicate`` take part in the join (a NULL
    predicate keeps the row); they are removed when some row of ``other``
    meeting ``other_predicate`` has equal ``on`` values (NULL never equal).
    """
    candidates, others = split_on(table, table_predicate)
    keys = other.where(F.coalesce(other_predicate, F.lit(False))).select(*on).distinct()
    removed = candidates.join(keys, on, "left_semi")
    kept = others.unionByName(candidates.join(keys, on, "left_anti"))
    return kept.select(*table.columns), removed.select(*table.columns)


def change_counts(before: DataFrame, after: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row: for each named predicate, matching rows before and after, plus both row counts."""
    cols = sorted({c for c in before.columns if c in after.columns})
    both = (before.select(*cols).withColumn("_v", F.lit(0))
            .unionByName(after.select(*cols).withColumn("_v", F.lit(1))))
    aggs = []
    for name, p in predicates.items():
        hit = F.coalesce(p, F.lit(False))
        aggs += [F.count_if((F.col("_v") == 0) & hit).alias(f"{name}_before"),
                 F.count_if((F.col("_v") == 1) & hit).alias(f"{name}_after")]
    aggs += [F.count_if(F.col("_v") == 0).alias("rows_before"), F.count_if(F.col("_v") == 1).alias("rows_after")]
    return both.agg(*aggs)


def publish_versions(versions: Mapping[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write the next versions of several tables below ``path``, to be used together or not at all.

    The list of tables is written last.  As long as it is missing,
    :func:`published_versions` finds nothing, whichever tables are there already.
    """
    for name, df in versions.items():
        write_version(df, f"{path}/{name}")
    spark = next(iter(versions.values())).sparkSession
    names = spark.createDataFrame([(name,) for name in versions], "name string")
    names.coalesce(1).write.mode("errorifexists").parquet(f"{path}/published")
    return published_versions(spark, path)


def published_versions(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables that :func:`publish_versions` completed below ``path``; fails if it did not complete."""
    if not exists(spark, f"{path}/published/_SUCCESS"):
        raise FileNotFoundError(f"nothing was published in {path}")
    names = [row["name"] for row in spark.read.parquet(f"{path}/published").collect()]
    return {name: spark.read.parquet(f"{path}/{name}") for name in names}
