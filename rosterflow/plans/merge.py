"""Combine duplicate student records: their tests and accommodations move to the record that stays.

A cluster keeps its smallest id that the registry holds.  Both tables get the same
map from merged to kept ids, which is small beside them; hot students need no
special care, as a row only looks its id up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.corrections import publish_versions, write_backup, write_version
from rosterflow.plans.identity import identity_clusters
from rosterflow.session import new_run_dir
from rosterflow.sources.tables import read_table

CHANGED_BY = "247847"


def merged_records(clusters: DataFrame, registry: DataFrame) -> DataFrame:
    """``student_id`` of every record to merge and ``kept_id``, the record of its cluster that stays.

    ``clusters`` has ``student_id`` and ``cluster_id``.  Clusters without a
    record in the registry merge nothing.
    """
    kept = (clusters.join(registry.select("student_id").distinct(), "student_id")
            .groupBy("cluster_id").agg(F.min("student_id").alias("kept_id")))
    return clusters.join(kept, "cluster_id").where("student_id <> kept_id").select("student_id", "kept_id")


def move_to_kept(table: DataFrame, merged: DataFrame, changed_by: str) -> tuple[DataFrame, DataFrame]:
    """(next version of ``table``, its rows that move as they were)."""
    joined = table.join(merged, "student_id", "left")
    moves = F.col("kept_id").isNotNull()
    new = {"student_id": F.col("kept_id"), "last_changed_by": F.lit(changed_by)}
    return (joined.select(*[F.when(moves, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in table.columns]),
            joined.where(moves).select(*table.columns))


def run_student_merge(tests: DataFrame, accommodations: DataFrame, merged: DataFrame, run_dir: str,
                      changed_by: str = CHANGED_BY) -> tuple[dict[str, DataFrame], DataFrame]:
    """Back up all rows that move, report them per merged record, and publish both next versions together.

    Returns (new versions by table name, report), as written below ``run_dir``.
    The report has one row per merged record: ``student_id``, ``kept_id``,
    ``tests`` and ``accommodations`` moved.
    """
    merged = merged.checkpoint()
    tables = {"student_tests": tests, "test_accommodations": accommodations}
    new, counts = {}, merged
    for (name, table), count in zip(tables.items(), ("tests", "accommodations")):
        new[name], moving = move_to_kept(table, merged, changed_by)
        backup = write_backup(moving, f"{run_dir}/backup_{name}")
        counts = counts.join(backup.groupBy("student_id").agg(F.count(F.lit(1)).alias(count)), "student_id", "left")
    report = write_version(counts.na.fill(0, ["tests", "accommodations"]), f"{run_dir}/moved_per_record")
    return publish_versions(new, f"{run_dir}/tables"), report


def student_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all duplicate student records; returns the next version of the test table."""
    registry = read_table(spark, tables_dir, "student_registry")
    clusters = identity_clusters(registry, read_table(spark, tables_dir, "correction_tickets"))
    new, _ = run_student_merge(read_table(spark, tables_dir, "student_tests"), read_table(spark, tables_dir, "test_accommodations"),
                               merged_records(clusters, registry), new_run_dir(spark, "student_merge"))
    return new["student_tests"]
