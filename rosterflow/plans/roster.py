"""Roster job: demographics, learner supplement and users to one classified row per student.

The three exports are reduced to one row per student each (first delivered
row; users only with role exactly 'student', filtered before the join so that
non-students keep their demographics with empty user columns), joined on the
student id, and classified: learner status, enrolment week for new
never-identified students, and the early-education IEP flag.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions import rules
from rosterflow.functions.text import strip_leading_zeros
from rosterflow.operators.consolidate import first_row_per_key
from rosterflow.operators.joins import left_join_suffixed, with_missing_key, without_missing_key
from rosterflow.plans.sql_text import AS_OF_SQL, parse_date_sql
from rosterflow.sources.delivery import scan_csv
from rosterflow.sources.sinks import dated_name, write_csv_extract
from rosterflow.sources.tables import read_table
from rosterflow.sources.zipped import scan_zip_members

AS_OF = dt.date(2026, 7, 1)
STUDENT_ROLE = "student"
EXTRACT_STEM = "OneRoster_Students_processed_"
# One task reads an archive; its rows are dealt to so many before they are sorted.  With up to 200, Spark writes
# them straight to the shuffle files instead of collecting them in memory.
ARCHIVE_PARTS = 64


def with_roster_status(supplement: DataFrame) -> DataFrame:
    """Add ``eb_status`` from the supplement's status and permission codes."""
    return supplement.withColumn("eb_status", rules.roster_status(F.col("lep_status"),
                                                                  F.col("parent_permission_code")))


def with_enrolment_week(df: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Add ``days_in_district``, the enrolment week band of eligible students."""
    return df.withColumn("days_in_district", rules.enrolment_week(
        F.col("eb_status"), F.col("home_language"), F.col("student_language"),
        F.col("date_enrolled_district"), as_of))


def merge_roster(demographics: DataFrame, supplement: DataFrame, users: DataFrame,
                 as_of: dt.date = AS_OF, key: str = "sourced_id", supplement_key: str = "per_id",
                 order: str = "line_no") -> DataFrame:
    """One classified row per distinct demographics student id.

    Each input is first reduced to one row per id, so the joins are one-to-one
    and all three aggregations share the id's hash partitioning.  Missing ids
    are equal: their rows form one student.  Columns that the job does not name
    pass through.
    """
    demo = first_row_per_key(with_missing_key(demographics, key), key, order).drop(order)
    supp = first_row_per_key(with_missing_key(supplement, supplement_key), supplement_key, order).drop(order)
    students = with_missing_key(users, key).where(F.col("role") == STUDENT_ROLE)
    user = first_row_per_key(students, key, order).drop(order)
    merged = left_join_suffixed(demo, supp, key, supplement_key)
    merged = without_missing_key(left_join_suffixed(merged, user, key, key), key)
    merged = merged.withColumn("grades", strip_leading_zeros(F.col("grades")))
    merged = with_roster_status(merged)
    merged = with_enrolment_week(merged, as_of)
    return merged.withColumn("custom_list_ee", rules.early_education_flag(
        F.col("eb_status"), F.col("grades"), F.col("iep")))


def _roster_inputs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "roster_demographics"),
            read_table(spark, tables_dir, "lep_supplement"),
            read_table(spark, tables_dir, "roster_users"))


def stored_names(df: DataFrame) -> DataFrame:
    """Rename delivered headers such as ``sourcedId`` and ``PER_ID`` to the tables' names, ``sourced_id`` and ``per_id``."""
    return df.toDF(*[re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", c).lower() for c in df.columns])


def run_roster_job(spark: SparkSession, demographics_path: str, supplement_path: str, users_path: str,
                   output_dir: str, as_of: dt.date, district: str) -> str:
    """Entry point: read the three CSV deliveries as text, classify, publish a dated extract.

    The extract is ``<output_dir>/<district>/OneRoster_Students_processed_<yyyymmdd>.csv``
    (a folder of headed part files).  Returns its path.
    """
    demo, supp, users = (stored_names(scan_csv(spark, p)) for p in (demographics_path, supplement_path, users_path))
    return _publish(merge_roster(demo, supp, users, as_of), output_dir, as_of, district)


def roster_from_archive(spark: SparkSession, archive_path: str, supplement_path: str, as_of: dt.date) -> DataFrame:
    """The classified roster of an export as it is sent: a ZIP archive with ``demographics.csv`` and ``users.csv``, and the supplement."""
    def member(name: str) -> DataFrame:
        rows = scan_zip_members(spark, archive_path, [name]).repartition(ARCHIVE_PARTS, "row_in_member")
        return stored_names(rows.drop("archive", "member").withColumnRenamed("row_in_member", "line_no"))

    supp = stored_names(scan_csv(spark, supplement_path))
    return merge_roster(member("demographics.csv"), supp, member("users.csv"), as_of)


def run_roster_archive_job(spark: SparkSession, archive_path: str, supplement_path: str, output_dir: str,
                           as_of: dt.date, district: str) -> str:
    """Entry point for the zipped export: classify it and publish a dated extract, whose path is returned."""
    return _publish(roster_from_archive(spark, archive_path, supplement_path, as_of), output_dir, as_of, district)


def _publish(result: DataFrame, output_dir: str, as_of: dt.date, district: str) -> str:
    path = f"{output_dir.rstrip('/')}/{district}/{dated_name(EXTRACT_STEM, as_of)}"
    write_csv_extract(result, path)
    return path


# ---------------------------------------------------------------- queries

def roster_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learner status of each supplement row."""
    supp = read_table(spark, tables_dir, "lep_supplement")
    return with_roster_status(supp).select("line_no", "per_id", "eb_status")


def enrolment_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment week band of each supplement row (NULL unless eligible)."""
    supp = with_roster_status(read_table(spark, tables_dir, "lep_supplement"))
    return with_enrolment_week(supp).select("line_no", "per_id", "days_in_district")


def strip_leading_zeros_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster grade codes without leading zeros."""
    users = read_table(spark, tables_dir, "roster_users")
    return users.select("line_no", "sourced_id", strip_leading_zeros(F.col("grades")).alias("grades_stripped"))


def first_row_per_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivered demographics row of each student."""
    demo = read_table(spark, tables_dir, "roster_demographics")
    return first_row_per_key(demo, "sourced_id", "line_no")


def roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged, classified roster (one row per student)."""
    return merge_roster(*_roster_inputs(spark, tables_dir))


def early_education_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The early-education IEP flag of every merged roster student."""
    return roster_job(spark, tables_dir).select("sourced_id", "custom_list_ee")


def roster_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each roster student has a supplement row and a student user row."""
    demo, supp, users = _roster_inputs(spark, tables_dir)
    ids = demo.select("sourced_id").distinct()
    in_supp = supp.select(F.col("per_id").alias("sourced_id")).distinct().withColumn("_supp", F.lit(True))
    user_flags = users.groupBy("sourced_id").agg(
        F.max(F.col("role") == STUDENT_ROLE).alias("_student"), F.count(F.lit(1)).alias("_users"))
    out = ids.join(in_supp, "sourced_id", "left").join(user_flags, "sourced_id", "left")
    return out.select(
        "sourced_id",
        F.coalesce(F.col("_supp"), F.lit(False)).alias("in_supplement"),
        F.coalesce(F.col("_student"), F.lit(False)).alias("student_user"),
        (F.col("_users").isNotNull() & ~F.coalesce(F.col("_student"), F.lit(False))).alias("other_user_only"))


def status_counts_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster students by stripped grade and learner status."""
    return (roster_job(spark, tables_dir).groupBy("grades", "eb_status")
            .agg(F.count(F.lit(1)).alias("students")))


def new_arrivals_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Never-identified new students per school and enrolment week band."""
    return (roster_job(spark, tables_dir).where(F.col("days_in_district").isNotNull())
            .groupBy("school_sourced_id", "days_in_district")
            .agg(F.count(F.lit(1)).alias("students")))


# ---------------------------------------------------------------- result SQL (DuckDB)

_ROSTER_STATUS_CASE = """CASE
  WHEN lep_status = '1' AND parent_permission_code IS DISTINCT FROM 'C' THEN 'EB'
  WHEN parent_permission_code = 'C' THEN 'Parent Denial'
  WHEN lep_status IS NULL THEN 'Never Identified'
  WHEN lep_status = '0' THEN 'Did Not Qualify'
  WHEN lep_status = 'F' THEN 'Monitored_Year_1'
  WHEN lep_status = 'S' THEN 'Monitored_Year_2'
  WHEN lep_status = '3' THEN 'Monitored_Year_3'
  WHEN lep_status = '4' THEN 'Monitored_Year_4'
  WHEN lep_status = '5' THEN 'Exited_Monitored_Complete'
END"""


def _enrolment_week_case(status: str) -> str:
    days = f"date_diff('day', {parse_date_sql('date_enrolled_district')}, {AS_OF_SQL})"
    return f"""CASE WHEN {status} = 'Never Identified'
    AND home_language IS DISTINCT FROM 'English' AND student_language IS DISTINCT FROM 'English' THEN
  CASE WHEN {days} <= 7 THEN 'Week 1' WHEN {days} <= 14 THEN 'Week 2'
       WHEN {days} <= 21 THEN 'Week 3' WHEN {days} <= 28 THEN 'Week 4' ELSE 'Beyond 4 Weeks' END
END"""


ROSTER_STATUS_SQL = f"SELECT line_no, per_id, {_ROSTER_STATUS_CASE} AS eb_status FROM lep_supplement"

ENROLMENT_WEEK_SQL = f"""SELECT line_no, per_id, {_enrolment_week_case(_ROSTER_STATUS_CASE)} AS days_in_district
FROM lep_supplement"""

STRIP_LEADING_ZEROS_SQL = """SELECT line_no, sourced_id, regexp_replace(grades, '^0+', '') AS grades_stripped
FROM roster_users"""

FIRST_ROW_PER_STUDENT_SQL = """SELECT sourced_id, given_name, family_name, birth_date, sex, school_sourced_id, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY sourced_id ORDER BY line_no) AS rn FROM roster_demographics)
WHERE rn = 1"""

ROSTER_MERGED_SQL = f"""WITH d AS (
  SELECT * EXCLUDE (rn, line_no) FROM (SELECT *, row_number() OVER (PARTITION BY sourced_id ORDER BY line_no) rn
  FROM roster_demographics) WHERE rn = 1),
s AS (
  SELECT * EXCLUDE (rn, line_no) FROM (SELECT *, row_number() OVER (PARTITION BY per_id ORDER BY line_no) rn
  FROM lep_supplement) WHERE rn = 1),
u AS (
  SELECT * EXCLUDE (rn, line_no) FROM (SELECT *, row_number() OVER (PARTITION BY sourced_id ORDER BY line_no) rn
  FROM roster_users WHERE role = 'student') WHERE rn = 1),
m AS (
  SELECT d.*, s.lep_status, s.parent_permission_code, s.home_language, s.student_language,
         s.date_enrolled_district, s.iep, u.role, regexp_replace(u.grades, '^0+', '') AS grades, u.username
  FROM d LEFT JOIN s ON d.sourced_id = s.per_id LEFT JOIN u ON d.sourced_id = u.sourced_id),
c AS (SELECT *, {_ROSTER_STATUS_CASE} AS eb_status FROM m)
SELECT *, {_enrolment_week_case('eb_status')} AS days_in_district,
  CASE WHEN eb_status = 'EB' AND grades = 'PK' AND iep = 'Yes' THEN 'Yes'
       WHEN eb_status = 'EB' AND grades = 'PK' AND iep = 'No' THEN 'No' END AS custom_list_ee
FROM c"""

ROSTER_JOB_SQL = ROSTER_MERGED_SQL

EARLY_EDUCATION_FLAG_SQL = f"SELECT sourced_id, custom_list_ee FROM ({ROSTER_MERGED_SQL})"

ROSTER_COVERAGE_GAPS_SQL = """SELECT d.sourced_id,
  EXISTS (SELECT 1 FROM lep_supplement s WHERE s.per_id = d.sourced_id) AS in_supplement,
  EXISTS (SELECT 1 FROM roster_users u WHERE u.sourced_id = d.sourced_id AND u.role = 'student') AS student_user,
  EXISTS (SELECT 1 FROM roster_users u WHERE u.sourced_id = d.sourced_id)
    AND NOT EXISTS (SELECT 1 FROM roster_users u WHERE u.sourced_id = d.sourced_id AND u.role = 'student')
    AS other_user_only
FROM (SELECT DISTINCT sourced_id FROM roster_demographics) d"""

STATUS_COUNTS_BY_GRADE_SQL = f"""SELECT grades, eb_status, count(*) AS students
FROM ({ROSTER_MERGED_SQL}) GROUP BY grades, eb_status"""

NEW_ARRIVALS_BY_WEEK_SQL = f"""SELECT school_sourced_id, days_in_district, count(*) AS students
FROM ({ROSTER_MERGED_SQL}) WHERE days_in_district IS NOT NULL GROUP BY school_sourced_id, days_in_district"""
