"""Load standardised oral test rows into the district test table.

Canonical rows of the unprocessed files are matched to registry students
(exact id, else the trimmed, zero-padded id), given the oral test's type id,
and appended as new test rows unless the table already holds an equal row
(same student, date, type, grade, score and level).  Rows without a student
or a readable date are rejected into a side table.  New row ids continue after
the table's largest id, numbered in delivery order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.dates import parse_date
from rosterflow.functions.text import padded_id
from rosterflow.operators.consolidate import first_row_per_key
from rosterflow.operators.corrections import write_version
from rosterflow.operators.joins import left_join_present_keys
from rosterflow.operators.ordering import global_position
from rosterflow.plans.assessments import standardise
from rosterflow.plans.corrections import COPY_COLUMNS
from rosterflow.plans.model import LEVELS
from rosterflow.session import new_run_dir
from rosterflow.sources.delivery import unprocessed_rows
from rosterflow.sources.tables import read_table

ORAL_TEST_TYPE_ID = 200
IMPORTED_BY = "oral-import"


def match_students(ids: DataFrame, registry: DataFrame, id_col: str) -> DataFrame:
    """Add ``matched_student_id``: exact local id, else trimmed digits padded to nine."""
    exact = registry.select(F.col("local_student_id").alias("_e_local"), F.col("student_id").alias("_e_id"))
    norm = registry.select(F.col("local_student_id").alias("_n_local"), F.col("student_id").alias("_n_id"))
    joined = left_join_present_keys(ids.withColumn("_padded", padded_id(F.col(id_col))), exact, id_col, "_e_local")
    joined = left_join_present_keys(joined, norm, "_padded", "_n_local")
    return (joined.withColumn("matched_student_id", F.coalesce("_e_id", "_n_id"))
            .drop("_padded", "_e_local", "_e_id", "_n_local", "_n_id"))


def import_rows(scores: DataFrame, registry: DataFrame, tests: DataFrame,
                type_id: int = ORAL_TEST_TYPE_ID) -> tuple[DataFrame, DataFrame]:
    """(rows to append, rejected rows) for the unprocessed score files."""
    return new_results(standardise(unprocessed_rows(scores), keep=["line_no", "received_at"]), registry, tests, type_id)


def new_results(canonical: DataFrame, registry: DataFrame, tests: DataFrame,
                type_id: int = ORAL_TEST_TYPE_ID) -> tuple[DataFrame, DataFrame]:
    """(rows that ``tests`` lacks, rejected rows) of canonical rows with ``line_no`` and ``received_at``."""
    matched = match_students(canonical, registry, "StudentLocalID")
    level = F.when(F.col("Score2Value").isin(LEVELS), F.col("Score2Value"))
    rows = matched.select(
        "SourceFile", "line_no", "received_at",
        F.col("matched_student_id").alias("student_id"),
        parse_date(F.col("TestDate")).alias("assessment_date"),
        F.lit(type_id).cast("int").alias("assessment_type_id"),
        F.col("TestGradeLevel").alias("test_grade"),
        F.expr("try_cast(Score1Value AS INT)").alias("scale_score"),
        level.alias("performance_level"))
    ok = F.col("student_id").isNotNull() & F.col("assessment_date").isNotNull()
    rejected = rows.where(~ok)
    loadable = first_row_per_key(rows.where(ok), COPY_COLUMNS, F.struct("received_at", "SourceFile", "line_no"))
    stored = tests.select(*COPY_COLUMNS).distinct()
    join = [loadable[c].eqNullSafe(stored[c]) for c in COPY_COLUMNS]
    cond = join[0]
    for c in join[1:]:
        cond = cond & c
    fresh = loadable.join(stored, cond, "left_anti")
    return fresh, rejected


def largest_row_id(tests: DataFrame) -> int:
    return tests.agg(F.max("test_row_id").alias("m")).first()["m"] or 0


def as_test_rows(fresh: DataFrame, top: int, keep: list[str] = ()) -> DataFrame:
    """Fresh results as rows of the test table, numbered in delivery order after ``top``, plus ``keep`` columns."""
    numbered = global_position(fresh, [F.col("received_at"), F.col("SourceFile"), F.col("line_no")], "_n")
    return numbered.select(
        (F.col("_n") + F.lit(top)).alias("test_row_id"), *COPY_COLUMNS,
        F.col("received_at").cast("timestamp_ntz").alias("last_changed"), F.lit(IMPORTED_BY).alias("last_changed_by"), *keep)


def merge_import(tests: DataFrame, fresh: DataFrame) -> DataFrame:
    """The next table version: stored rows plus the fresh rows with new ids."""
    return tests.unionByName(as_test_rows(fresh, largest_row_id(tests)).select(*tests.columns))


def score_import_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the unprocessed oral test rows into a new version of the test table."""
    tests = read_table(spark, tables_dir, "student_tests")
    fresh, rejected = import_rows(read_table(spark, tables_dir, "score_deliveries"),
                                  read_table(spark, tables_dir, "student_registry"), tests)
    run = new_run_dir(spark, "score_import")
    rejected.write.parquet(f"{run}/rejected")
    return write_version(merge_import(tests, fresh), f"{run}/student_tests")
