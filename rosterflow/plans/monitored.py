"""Scores of learners under monitoring beside those of current learners and other students.

A test counts for the status that its student had on the day of the test, which
follows from the programme starts and ends known up to that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import monitoring_year, parse_date, school_year
from rosterflow.operators.corrections import write_version
from rosterflow.plans.corrections import dedup_tests
from rosterflow.plans.sql_text import monitoring_year_sql, parse_date_sql, school_year_sql
from rosterflow.session import new_run_dir
from rosterflow.sources.tables import read_table

CATCH_ALL_STUDENT = 1


def status_by_day(days: DataFrame, history: DataFrame) -> DataFrame:
    """``status`` of each student on each of ``days`` (columns ``student_id`` and ``day``, once each).

    ``history`` has ``student_id``, ``started`` and ``ended``.  Its rows shrink to one
    per student and calendar day before they meet, so a student's part in the
    running maximum is bounded by the calendar, however many rows were delivered.
    """
    def dates(day: str, started: str, ended: str) -> DataFrame:
        return (history.where(f"{day} is not null")
                .selectExpr("student_id", f"{day} as day", f"{started} as started", f"{ended} as ended", "false as asked"))

    nothing = "cast(null as date)"
    events = (dates("started", "started", nothing).unionByName(dates("ended", nothing, "ended"))
              .unionByName(days.selectExpr("student_id", "day", f"{nothing} as started", f"{nothing} as ended", "true as asked"))
              .groupBy("student_id", "day")
              .agg(F.max("started").alias("started"), F.max("ended").alias("ended"), F.max("asked").alias("asked")))
    so_far = Window.partitionBy("student_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = events.select("student_id", "day", "asked", F.max("started").over(so_far).alias("_start"),
                          F.max("ended").over(so_far).alias("_end"))
    status = (F.when(F.col("_start").isNull(), "Not served")
              .when(F.col("_end") > F.col("_start"), monitoring_year(F.col("_end"), F.col("day"))).otherwise("ELL"))
    return known.where("asked").select("student_id", "day", status.alias("status"))


def tests_with_status(tests: DataFrame, registry: DataFrame, history: DataFrame) -> DataFrame:
    """Scored tests of registered students, double imports removed, with the student's ``status`` on the test day."""
    students = registry.where(F.col("student_id") != CATCH_ALL_STUDENT).select("student_id", "local_student_id").distinct()
    scored = (dedup_tests(tests).where(F.col("scale_score").isNotNull())
              .join(students.select("student_id"), "student_id", "left_semi"))
    served = (history.select("local_student_id", parse_date("lep_start_date").alias("started"),
                             parse_date("lep_end_date").alias("ended")).distinct()
              .join(students, "local_student_id"))
    days = scored.select("student_id", F.col("assessment_date").alias("day")).distinct()
    statuses = status_by_day(days, served).withColumnRenamed("day", "assessment_date")
    # A test without a date has no day to look at: its student counts as not served then.
    return (scored.join(statuses, ["student_id", "assessment_date"], "left")
            .withColumn("status", F.coalesce("status", F.lit("Not served"))))


def scores_by_status(tests: DataFrame) -> DataFrame:
    """Tests, students and mean score by school year, test type, grade and status."""
    return (tests.groupBy(school_year("assessment_date").alias("school_year"), "assessment_type_id", "test_grade", "status")
            .agg(F.count("*").alias("tests"), F.count_distinct("student_id").alias("students"),
                 F.avg("scale_score").alias("mean_score")))


def monitored_learner_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores by status on the test day; the tests with their status are written beside the report."""
    tests, registry, history = (read_table(spark, tables_dir, name) for name in
                                ("student_tests", "student_registry", "lep_history"))
    path = new_run_dir(spark, "monitored_learner_scores") + "/tests_with_status"
    return scores_by_status(write_version(tests_with_status(tests, registry, history), path))


# ---------------------------------------------------------------- result SQL (DuckDB)

MONITORED_LEARNER_SCORES_SQL = f"""WITH t AS (SELECT * FROM student_tests QUALIFY row_number() OVER (PARTITION BY student_id,
    assessment_date, assessment_type_id, test_grade, scale_score, performance_level ORDER BY test_row_id) = 1),
r AS (SELECT DISTINCT student_id, local_student_id FROM student_registry WHERE student_id <> 1),
h AS (SELECT student_id, {parse_date_sql('lep_start_date')} AS s, {parse_date_sql('lep_end_date')} AS e
      FROM lep_history JOIN r USING (local_student_id)),
d AS (SELECT test_row_id, any_value(assessment_date) AS day, max(s) FILTER (WHERE s <= assessment_date) AS s,
        max(e) FILTER (WHERE e <= assessment_date) AS e
      FROM t LEFT JOIN h USING (student_id) GROUP BY test_row_id)
SELECT {school_year_sql('assessment_date')} AS school_year, assessment_type_id, test_grade,
  CASE WHEN s IS NULL THEN 'Not served' WHEN e > s THEN {monitoring_year_sql('e', 'day')} ELSE 'ELL' END AS status,
  count(*) AS tests, count(DISTINCT student_id) AS students, avg(scale_score) AS mean_score
FROM t JOIN d USING (test_row_id)
WHERE scale_score IS NOT NULL AND student_id IN (SELECT student_id FROM r) GROUP BY ALL"""
