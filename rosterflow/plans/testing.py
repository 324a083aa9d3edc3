"""What follows from the tests a student has taken: unused accommodations and growth between school years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import school_year
from rosterflow.operators.asof import next_event_day
from rosterflow.plans.sql_text import school_year_sql
from rosterflow.sources.tables import read_table

CATCH_ALL_STUDENT = 1


def next_tests(accommodations: DataFrame, tests: DataFrame) -> DataFrame:
    """Every accommodation assignment with the student's next test day, the days until then and the tests on it.

    A test on the day of the assignment counts.  Without a time of change or a
    later test, the day is NULL and the number of tests 0.
    """
    assigned = accommodations.withColumn("_day", F.to_date("last_changed"))
    following = next_event_day(assigned, tests.withColumn("_day", F.col("assessment_date")), "student_id", "_day")
    return (assigned.join(following, ["student_id", "_day"], "left")
            .select("accommodation_row_id", "student_id", F.col("next_day").alias("next_test_date"),
                    F.datediff("next_day", "_day").alias("days_until"), F.coalesce("events", F.lit(0)).alias("tests_that_day")))


def yearly_growth(tests: DataFrame) -> DataFrame:
    """Each student's last score of every type and school year, beside that of the nearest earlier year that has one."""
    scored = tests.where(F.col("scale_score").isNotNull() & (F.col("student_id") != CATCH_ALL_STUDENT))
    yearly = (scored.groupBy("student_id", "assessment_type_id", school_year(F.col("assessment_date")).alias("school_year"))
              .agg(F.max_by("scale_score", F.struct("assessment_date", "test_row_id")).alias("score")))
    by_year = Window.partitionBy("student_id", "assessment_type_id").orderBy("school_year")
    return (yearly.withColumns({f"previous_{name}": F.lag(column).over(by_year) for name, column in
                                (("year", "school_year"), ("score", "score"))})
            .withColumn("growth", F.col("score") - F.col("previous_score")))


# ---------------------------------------------------------------- queries

def accommodation_next_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next test after every accommodation assignment, to find assignments that were never used."""
    return next_tests(read_table(spark, tables_dir, "test_accommodations"), read_table(spark, tables_dir, "student_tests"))


def score_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of scale scores since the last school year in which the student took the same test."""
    return yearly_growth(read_table(spark, tables_dir, "student_tests"))


# ---------------------------------------------------------------- result SQL (DuckDB)

ACCOMMODATION_NEXT_TEST_SQL = """WITH d AS (SELECT student_id, assessment_date, count(*) AS n FROM student_tests GROUP BY ALL),
a AS (SELECT accommodation_row_id, student_id, last_changed::DATE AS day FROM test_accommodations)
SELECT accommodation_row_id, a.student_id, d.assessment_date AS next_test_date,
  CAST(d.assessment_date - a.day AS INTEGER) AS days_until, coalesce(d.n, 0) AS tests_that_day
FROM a ASOF LEFT JOIN d ON a.student_id = d.student_id AND a.day <= d.assessment_date"""

SCORE_GROWTH_SQL = f"""WITH y AS (SELECT student_id, assessment_type_id, {school_year_sql('assessment_date')} AS school_year,
  arg_max(scale_score, (assessment_date, test_row_id)) AS score
  FROM student_tests WHERE scale_score IS NOT NULL AND student_id <> 1 GROUP BY ALL)
SELECT *, lag(school_year) OVER w AS previous_year, lag(score) OVER w AS previous_score, score - lag(score) OVER w AS growth
FROM y WINDOW w AS (PARTITION BY student_id, assessment_type_id ORDER BY school_year)"""
