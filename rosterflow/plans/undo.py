"""Take back a reassignment of tests without undoing corrections made since.

Three values decide about each backed-up row: what it was before, what the
reassignment wrote, and what it is now.  Only rows that are as the reassignment
left them go back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.corrections import write_version
from rosterflow.plans.corrections import Reassignment
from rosterflow.sources.tables import read_named_table

KEY = "test_row_id"
CHANGED = ["student_id", "last_changed_by"]  # the columns that a reassignment sets


def undo_reassignment(tests: DataFrame, backup: DataFrame, r: Reassignment) -> tuple[DataFrame, DataFrame]:
    """(next version of ``tests``, conflicts).

    Backed-up rows that still have the values written by ``r`` get those of the
    backup.  Conflicts are the backed-up rows that have neither the written nor
    the old values, or are gone: ``test_row_id``, the old values (``*_before``)
    and the present ones.  To undo again changes nothing.
    """
    before = backup.select(KEY, *[F.col(c).alias(f"{c}_before") for c in CHANGED], F.lit(True).alias("_backed"))
    written = F.col("student_id").eqNullSafe(F.lit(r.to_student)) & F.col("last_changed_by").eqNullSafe(F.lit(r.changed_by))
    restored = F.col("_backed").isNotNull() & written
    new = tests.join(before, KEY, "left").select(
        *[F.when(restored, F.col(f"{c}_before")).otherwise(F.col(c)).alias(c) if c in CHANGED else F.col(c)
          for c in tests.columns])
    as_before = F.lit(True)
    for c in CHANGED:
        as_before = as_before & F.col(c).eqNullSafe(F.col(f"{c}_before"))
    present = tests.select(KEY, *CHANGED, F.lit(True).alias("_present"))
    conflicts = (before.join(present, KEY, "left").where(F.col("_present").isNull() | ~(written | as_before))
                 .select(KEY, *[f"{c}_before" for c in CHANGED], *CHANGED))
    return new, conflicts


def run_undo_reassign(spark: SparkSession, tests_name: str, backup_name: str, r: Reassignment, run_dir: str,
                      databases_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read both tables by qualified name, write the conflicts and the next version below ``run_dir``.

    Returns (new version, conflicts), both as written; the tables read stay as they are.
    """
    new, conflicts = undo_reassignment(read_named_table(spark, tests_name, databases_dir),
                                       read_named_table(spark, backup_name, databases_dir), r)
    conflicts = write_version(conflicts, f"{run_dir}/conflicts")
    return write_version(new, f"{run_dir}/student_tests"), conflicts
