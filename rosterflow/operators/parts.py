"""Tables cut into parts by key, of which an upsert rewrites only those it touches.

A table folder holds ``rows/v=<n>/part_no=<p>`` with the rows that the n-th upsert
wrote, and ``versions/<n>``, a list saying for every part which upsert wrote it
last.  The list comes last, so a failed upsert leaves the table as it was, and
files once written never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.consolidate import last_row_per_key
from rosterflow.sources.files import exists, list_names

PARTS = 32


def _written_parts(spark: SparkSession, table_dir: str) -> list[Row]:
    """``part``, the ``upsert`` that wrote it last and the number of ``parts``, from the newest complete list."""
    for name in reversed(list_names(spark, f"{table_dir}/versions")):
        if exists(spark, f"{table_dir}/versions/{name}/_SUCCESS"):
            return spark.read.parquet(f"{table_dir}/versions/{name}").collect()
    return []


def read_parts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as the last complete upsert left it; fails if there was none."""
    written = _written_parts(spark, table_dir)
    if not written:
        raise FileNotFoundError(f"no table in {table_dir}")
    return spark.read.parquet(*[f"{table_dir}/rows/v={r.upsert}/part_no={r.part}" for r in written])


def upsert_parts(spark: SparkSession, table_dir: str, rows: DataFrame, key: str, order: Column,
                 parts: int = PARTS) -> None:
    """Merge ``rows`` into the table: for each ``key`` the row with the largest ``order`` stays.

    ``parts`` holds for a new table only; choose it so that one part suits one
    task.  ``rows`` is evaluated twice.  Without rows the table stays as it is.
    """
    written = _written_parts(spark, table_dir)
    parts = written[0].parts if written else parts
    part = F.pmod(F.hash(key), F.lit(parts))
    rows = rows.withColumn("part_no", part)
    touched = [r.part_no for r in rows.select("part_no").distinct().collect()]  # at most ``parts`` values
    if not touched:
        return
    latest = {r.part: r.upsert for r in written}
    stored = [f"{table_dir}/rows/v={latest[p]}/part_no={p}" for p in touched if p in latest]
    if stored:
        rows = spark.read.parquet(*stored).withColumn("part_no", part).unionByName(rows)
    number = 1 + max((int(n[2:]) for n in list_names(spark, f"{table_dir}/rows")), default=0)
    merged = last_row_per_key(rows.repartition("part_no"), ["part_no", key], order)
    merged.write.mode("errorifexists").partitionBy("part_no").parquet(f"{table_dir}/rows/v={number}")
    latest.update(dict.fromkeys(touched, number))
    (spark.createDataFrame([(p, n, parts) for p, n in latest.items()], "part int, upsert int, parts int")
     .coalesce(1).write.mode("errorifexists").parquet(f"{table_dir}/versions/{number:09d}"))
