"""History job: collapse each learner's programme history and classify the student file.

All per-learner values (last and first delivered rows, greatest valid years in
US schools, earliest entry date, start and end bounds) come from **one**
aggregation of the history on the student id, so the history shuffles once
and is combined map-side; the student file then joins one row per learner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions import rules
from rosterflow.functions.dates import monitoring_year, parse_date
from rosterflow.functions.text import qcol
from rosterflow.operators.columns import rename_columns
from rosterflow.operators.consolidate import best_valid_value, last_row_per_key
from rosterflow.operators.joins import with_missing_key, without_missing_key
from rosterflow.operators.ordering import global_position
from rosterflow.plans.sql_text import AS_OF_SQL, monitoring_year_sql, parse_date_sql
from rosterflow.sources.delivery import scan_csv
from rosterflow.session import new_run_dir
from rosterflow.sources.sinks import processed_name, read_csv_extract, write_csv_extract
from rosterflow.sources.tables import read_table

AS_OF = dt.date(2026, 7, 1)
KEY = "local_student_id"
YUSS_PLACEHOLDERS = ["Blank - Not Applicable"]
DATE_COLUMNS = ["lep_start_date", "lep_end_date", "first_entry_dt"]

# Student-file columns that the history file supersedes; the job drops them.
STALE_COLUMNS = ["home_lang", "years_in_us_schools", "date_entered_in_us", "enrolled_date", "graduation_date",
                 "lep_start_date", "lep_end_date", "lep_monitoring_start_date", "is_bil_lote_credit",
                 "first_entry_dt"]

# Values taken from the learner's last delivered history row.
LAST_ROW_FIELDS = ["lep_start_date", "lep_end_date", "first_entry_dt", "years_in_us_schools",
                   "bil_lote_credit_met_date", "home_lang", "refused_services", "parent_permission_codes",
                   "lep_status", "program_participation"]

# Delivered header names of the two files, mapped to the column names used here.
STUDENT_FILE_HEADERS = {
    "LocalStudentID": "local_student_id", "Grade": "grade", "NativeLanguage": "native_language",
    "Dyslexia_Identified": "dyslexia_identified", "Dyslexia_Dismissal_Date": "dyslexia_dismissal_date",
    "StudentStatus": "student_status", "Campus": "campus", "HomeLang": "home_lang",
    "YearsInUSSchools": "years_in_us_schools", "DateEnteredInUS": "date_entered_in_us",
    "EnrolledDate": "enrolled_date", "GraduationDate": "graduation_date", "LEPStartDate": "lep_start_date",
    "LEPEndDate": "lep_end_date", "LEPMonitoringStartDate": "lep_monitoring_start_date",
    "IsBilLoteCredit": "is_bil_lote_credit", "First Entry Dt": "first_entry_dt",
}
HISTORY_FILE_HEADERS = {
    "LocalStudentID": "local_student_id", "LEPStartDate": "lep_start_date", "LEPEndDate": "lep_end_date",
    "First Entry Dt": "first_entry_dt", "YearsInUSSchools": "years_in_us_schools",
    "IsBilLoteCredit Assessment Met Date": "bil_lote_credit_met_date", "HomeLang": "home_lang",
    "RefusedServices": "refused_services", "ParentPermissionCodes": "parent_permission_codes",
    "LEPStatus": "lep_status", "Program Participation": "program_participation",
}

HISTORY_JOB_COLUMNS = [
    "local_student_id", "grade", "native_language", "dyslexia_identified", "dyslexia_dismissal_date",
    "student_status", "campus", "lep_start_date", "lep_end_date", "first_entry_dt", "years_in_us_schools",
    "bil_credit_date_last", "home_lang", "refused_services", "parent_permission_codes", "lep_status",
    "program_participation", "entry_date_min", "lep_start_min", "lep_start_max", "lep_end_max",
    "end_after_start", "lep_end_effective", "lep_status_derived", "dyslexic_status", "years_in_school",
    "receiving_services", "bil_credit_date_first", "bil_credit_flag"]


def reduce_history(history: DataFrame, order: str = "line_no") -> DataFrame:
    """One row per learner with every consolidated history value.

    Rows without an id are one learner, but have no common start and end dates.
    """
    start, end, entry = (parse_date(F.col(c)) for c in DATE_COLUMNS)
    start, end = (F.when(F.col(KEY).isNotNull(), c) for c in (start, end))
    last = F.struct(*[F.col(c) for c in LAST_ROW_FIELDS])
    reduced = history.groupBy(KEY).agg(
        F.max_by(last, F.col(order)).alias("_last"),
        F.min_by(F.col("bil_lote_credit_met_date"), F.col(order)).alias("bil_credit_date_first"),
        F.min(F.col(order)).alias("_first_order"),
        best_valid_value(F.col("years_in_us_schools"), YUSS_PLACEHOLDERS).alias("best_valid_yuss"),
        F.min(entry).alias("entry_date_min"),
        F.min(start).alias("lep_start_min"),
        F.max(start).alias("lep_start_max"),
        F.max(end).alias("lep_end_max"),
    )
    after = F.col("lep_end_max") > F.col("lep_start_max")
    return (reduced
            .withColumn("end_after_start", F.coalesce(after, F.lit(False)))
            .withColumn("lep_end_effective", F.when(after, F.col("lep_end_max")))
            .withColumn("bil_credit_flag", rules.credit_flag(F.col("bil_credit_date_first")))
            .select(KEY, "_last.*", "bil_credit_date_first", "bil_credit_flag", "best_valid_yuss",
                    "entry_date_min", "lep_start_min", "lep_start_max", "lep_end_max", "end_after_start",
                    "lep_end_effective"))


def derived_status(student_language: Column | None = None, as_of: dt.date = AS_OF) -> Column:
    """History status over a student row joined to its reduced history."""
    return rules.history_status(
        F.col("lep_end_effective"), F.col("refused_services"), F.col("parent_permission_codes"),
        F.col("lep_status"), F.col("program_participation"), F.col("lep_start_min"),
        F.col("native_language"), F.col("home_lang"), F.col("entry_date_min"), as_of)


def classify_students(students: DataFrame, reduced: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Student rows (stale columns already gone) with history values and derived fields."""
    joined = students.join(reduced, KEY, "left")
    return (joined
            .withColumn("lep_status_derived", derived_status(as_of=as_of))
            .withColumn("dyslexic_status", rules.dyslexia_status(F.col("dyslexia_identified"),
                                                                 F.col("dyslexia_dismissal_date")))
            .withColumn("years_in_school", rules.years_in_school(F.col("lep_status_derived"), F.col("grade"),
                                                                 F.col("best_valid_yuss")))
            .withColumn("receiving_services", rules.receiving_services(F.col("parent_permission_codes"),
                                                                       F.col("lep_status_derived"))))


def drop_stale(students: DataFrame, stale: list[str] = STALE_COLUMNS) -> DataFrame:
    """Drop the superseded columns; a missing one is an error (Spark would ignore it)."""
    missing = [c for c in stale if c not in students.columns]
    if missing:
        raise ValueError(f"student file lacks columns to drop: {missing}")
    return students.drop(*stale)


def history_job_frame(students: DataFrame, history: DataFrame, as_of: dt.date = AS_OF,
                      order: str = "line_no") -> DataFrame:
    """Reportable classified students, rows equal in every column removed."""
    base = with_missing_key(drop_stale(students).drop(order), KEY)
    reduced = with_missing_key(reduce_history(history, order), KEY)
    reduced = reduced.withColumn("lep_start_date", parse_date(F.col("lep_start_date"))) \
                     .withColumn("lep_end_date", parse_date(F.col("lep_end_date"))) \
                     .withColumn("first_entry_dt", parse_date(F.col("first_entry_dt"))) \
                     .withColumnRenamed("bil_lote_credit_met_date", "bil_credit_date_last")
    out = without_missing_key(classify_students(base, reduced, as_of), KEY)
    out = out.withColumn("lep_end_effective", F.date_format(F.col("lep_end_effective"), "yyyy-MM-dd"))
    passthrough = [c for c in base.columns if c not in HISTORY_JOB_COLUMNS]
    columns = HISTORY_JOB_COLUMNS[:7] + passthrough + HISTORY_JOB_COLUMNS[7:]
    return (out.where(F.col("lep_status_derived").isin(rules.REPORTABLE_STATUSES))
            .select(*[qcol(c) for c in columns])
            .distinct())


def run_history_job(spark: SparkSession, students_path: str, history_path: str, as_of: dt.date,
                    district: str, output_path: str | None = None) -> str:
    """Entry point: read both files as text, classify, write a processed extract.

    By default the extract sits beside the student file, named with
    ``-processed`` before the extension.  Returns its path.
    """
    del district  # the district names the tenant; the files are already that district's
    students = rename_columns(scan_csv(spark, students_path), STUDENT_FILE_HEADERS)
    history = rename_columns(scan_csv(spark, history_path), HISTORY_FILE_HEADERS)
    result = history_job_frame(students, history, as_of)
    path = output_path or processed_name(students_path)
    write_csv_extract(result, path)
    return path


# ---------------------------------------------------------------- queries

def history_job_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the history job as a processed extract and read the written files back as text."""
    path = processed_name(f"{new_run_dir(spark, 'history_extract')}/students.csv")
    write_csv_extract(history_job(spark, tables_dir), path)
    return read_csv_extract(spark, path)


def _history(spark, tables_dir):
    return read_table(spark, tables_dir, "lep_history")


def _students(spark, tables_dir):
    return read_table(spark, tables_dir, "sis_students")


def last_history_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each learner's last delivered history row (largest line_no), unchanged."""
    return last_row_per_key(_history(spark, tables_dir), KEY, "line_no")


def distinct_student_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student-file rows without line_no, each distinct combination once."""
    return _students(spark, tables_dir).drop("line_no").distinct()


def best_valid_yuss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest years-in-US-schools text per learner, ignoring NULL and the placeholder."""
    return (_history(spark, tables_dir).groupBy(KEY)
            .agg(best_valid_value(F.col("years_in_us_schools"), YUSS_PLACEHOLDERS).alias("best_valid_yuss")))


def earliest_entry_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest readable first-entry date per learner."""
    return (_history(spark, tables_dir).groupBy(KEY)
            .agg(F.min(parse_date(F.col("first_entry_dt"))).alias("entry_date_min")))


def history_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest start, latest end, and whether the end follows the last start."""
    return reduce_history(_history(spark, tables_dir)).select(
        KEY, "lep_start_min", "lep_start_max", "lep_end_max", "end_after_start")


def effective_exit_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest end date, kept only when it follows the latest start."""
    return reduce_history(_history(spark, tables_dir)).select(KEY, "lep_end_effective")


def bilingual_credit_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first history row's credit date and its Y/N flag per learner."""
    return reduce_history(_history(spark, tables_dir)).select(KEY, "bil_credit_date_first", "bil_credit_flag")


def parse_date_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three history date columns of every row, parsed."""
    return _history(spark, tables_dir).select("line_no", *[parse_date(F.col(c)).alias(c) for c in DATE_COLUMNS])


def monitoring_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring year of every history row's end date."""
    exit_date = parse_date(F.col("lep_end_date"))
    return _history(spark, tables_dir).select(
        "line_no", exit_date.alias("exit_date"), monitoring_year(exit_date, AS_OF).alias("monitoring_year"))


def history_end_before_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose parsed end date precedes their own start date."""
    h = _history(spark, tables_dir).select(
        "line_no", KEY, parse_date(F.col("lep_start_date")).alias("lep_start_date"),
        parse_date(F.col("lep_end_date")).alias("lep_end_date"))
    return h.where(F.col("lep_end_date") < F.col("lep_start_date"))


def sort_nulls_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each history row by parsed start date, missing dates last, then line_no."""
    start = parse_date(F.col("lep_start_date"))
    keyed = _history(spark, tables_dir).select("line_no", start.alias("_start"))
    order = [F.col("_start").asc_nulls_last(), F.col("line_no").asc()]
    return global_position(keyed, order).select("line_no", "position")


def dyslexia_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dyslexia status of every student-file row."""
    s = _students(spark, tables_dir)
    return s.select("line_no", KEY, rules.dyslexia_status(F.col("dyslexia_identified"),
                                                          F.col("dyslexia_dismissal_date")).alias("dyslexic_status"))


def _classified_rows(spark, tables_dir):
    students = drop_stale(_students(spark, tables_dir))
    return classify_students(students, reduce_history(_history(spark, tables_dir)))


def history_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived learner status of every student-file row, and whether it is reported."""
    return _classified_rows(spark, tables_dir).select(
        "line_no", KEY, "lep_status_derived",
        F.col("lep_status_derived").isin(rules.REPORTABLE_STATUSES).alias("reportable"))


def years_in_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in US schools to report for every student-file row."""
    return _classified_rows(spark, tables_dir).select("line_no", KEY, "years_in_school")


def receiving_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every student-file row is receiving language services."""
    return _classified_rows(spark, tables_dir).select("line_no", KEY, "receiving_services")


def history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history job over the stored tables: reportable classified students."""
    return history_job_frame(_students(spark, tables_dir), _history(spark, tables_dir))


def history_status_by_campus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reportable learners and distinct students per campus, status and services flag."""
    return (history_job(spark, tables_dir).groupBy("campus", "lep_status_derived", "receiving_services")
            .agg(F.count(F.lit(1)).alias("learners"), F.countDistinct(KEY).alias("distinct_students")))


# ---------------------------------------------------------------- result SQL (DuckDB)

_PS, _PE, _PF = (parse_date_sql(c) for c in DATE_COLUMNS)

_REDUCED_SQL = f"""h AS (SELECT *, {_PS} AS ps, {_PE} AS pe, {_PF} AS pf FROM lep_history),
hl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY local_student_id ORDER BY line_no DESC) AS rn
       FROM h) WHERE rn = 1),
hf AS (SELECT local_student_id, bil_lote_credit_met_date AS bil_credit_date_first
       FROM (SELECT *, row_number() OVER (PARTITION BY local_student_id ORDER BY line_no) AS rn FROM h) WHERE rn = 1),
ha AS (SELECT local_student_id,
         max(CASE WHEN years_in_us_schools <> 'Blank - Not Applicable' THEN years_in_us_schools END) AS best_valid_yuss,
         min(pf) AS entry_date_min, min(ps) AS lep_start_min, max(ps) AS lep_start_max, max(pe) AS lep_end_max
       FROM h GROUP BY local_student_id),
r AS (SELECT ha.*, coalesce(lep_end_max > lep_start_max, false) AS end_after_start,
        CASE WHEN lep_end_max > lep_start_max THEN lep_end_max END AS lep_end_effective,
        hl.ps AS lep_start_date, hl.pe AS lep_end_date, hl.pf AS first_entry_dt,
        hl.years_in_us_schools, hl.bil_lote_credit_met_date AS bil_credit_date_last, hl.home_lang,
        hl.refused_services, hl.parent_permission_codes, hl.lep_status, hl.program_participation,
        hf.bil_credit_date_first, CASE WHEN hf.bil_credit_date_first IS NOT NULL THEN 'Y' ELSE 'N' END AS bil_credit_flag
      FROM ha JOIN hl USING (local_student_id) JOIN hf USING (local_student_id))"""

_STATUS_CASE = f"""CASE WHEN lep_end_effective IS NOT NULL THEN {monitoring_year_sql('lep_end_effective')}
  WHEN refused_services = 'TRUE' THEN 'Parent Denial'
  WHEN parent_permission_codes = '3' THEN 'TDNQ'
  WHEN parent_permission_codes = 'E' THEN 'ELL'
  WHEN parent_permission_codes = 'G' THEN 'Exited-Monitored'
  WHEN lep_status = '1' OR program_participation = 'Student Participates in an ESL Program'
       OR lep_start_min IS NOT NULL THEN 'ELL'
  WHEN (native_language IS NULL OR native_language = '98') AND (home_lang IS NULL OR home_lang = '98')
       THEN 'Never Identified as EL'
  WHEN entry_date_min <= {AS_OF_SQL} - 60 THEN 'TDNQ'
  WHEN entry_date_min > {AS_OF_SQL} - 60 AND lep_status = '0' THEN 'Action Required'
  ELSE 'Lang Other than Eng or Blank' END"""

_CLASSIFIED_SQL = f"""WITH {_REDUCED_SQL},
s AS (SELECT local_student_id, grade, native_language, dyslexia_identified, dyslexia_dismissal_date,
        student_status, campus, line_no FROM sis_students),
j AS (SELECT s.*, r.* EXCLUDE (local_student_id) FROM s LEFT JOIN r USING (local_student_id)),
c AS (SELECT *, {_STATUS_CASE} AS lep_status_derived FROM j),
d AS (SELECT *,
  CASE WHEN dyslexia_identified = 'No' THEN 'Not Dyslexic'
       WHEN dyslexia_identified = 'Yes' AND dyslexia_dismissal_date IS NULL THEN 'Dyslexic'
       WHEN dyslexia_identified = 'Yes' THEN 'Not Dyslexic' ELSE dyslexia_identified END AS dyslexic_status,
  CASE WHEN contains(lep_status_derived, 'Monitored')
            OR lep_status_derived IN ('Fully_Exited', 'Never Identified as EL', 'TDNQ', 'Lang Other than Eng or Blank')
            THEN '' WHEN grade IN ('K', 'EE', 'PK') THEN 'N/A' ELSE best_valid_yuss END AS years_in_school,
  CASE WHEN parent_permission_codes IS NULL AND lep_status_derived = 'ELL' THEN 'No'
       WHEN parent_permission_codes = 'E' THEN 'Yes' WHEN parent_permission_codes = 'G' THEN 'No'
       WHEN parent_permission_codes = '3' THEN 'Yes' WHEN lep_status_derived = 'ELL' THEN 'Yes'
       ELSE 'No' END AS receiving_services
  FROM c)"""

LAST_HISTORY_ROW_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY local_student_id
ORDER BY line_no DESC) AS rn FROM lep_history) WHERE rn = 1"""

DISTINCT_STUDENT_ROWS_SQL = "SELECT DISTINCT * EXCLUDE (line_no) FROM sis_students"

BEST_VALID_YUSS_SQL = """SELECT local_student_id,
  max(CASE WHEN years_in_us_schools <> 'Blank - Not Applicable' THEN years_in_us_schools END) AS best_valid_yuss
FROM lep_history GROUP BY local_student_id"""

EARLIEST_ENTRY_DATE_SQL = f"""SELECT local_student_id, min({_PF}) AS entry_date_min
FROM lep_history GROUP BY local_student_id"""

HISTORY_DATE_BOUNDS_SQL = f"""WITH {_REDUCED_SQL}
SELECT local_student_id, lep_start_min, lep_start_max, lep_end_max, end_after_start FROM r"""

EFFECTIVE_EXIT_DATE_SQL = f"""WITH {_REDUCED_SQL} SELECT local_student_id, lep_end_effective FROM r"""

BILINGUAL_CREDIT_FLAG_SQL = f"""WITH {_REDUCED_SQL}
SELECT local_student_id, bil_credit_date_first, bil_credit_flag FROM r"""

PARSE_DATE_SQL = f"""SELECT line_no, {_PS} AS lep_start_date, {_PE} AS lep_end_date, {_PF} AS first_entry_dt
FROM lep_history"""

MONITORING_YEAR_SQL = f"""SELECT line_no, {_PE} AS exit_date, {monitoring_year_sql(_PE)} AS monitoring_year
FROM lep_history"""

HISTORY_END_BEFORE_START_SQL = f"""SELECT line_no, local_student_id, {_PS} AS lep_start_date, {_PE} AS lep_end_date
FROM lep_history WHERE {_PE} < {_PS}"""

SORT_NULLS_LAST_SQL = f"""SELECT line_no, row_number() OVER (ORDER BY {_PS} ASC NULLS LAST, line_no) AS position
FROM lep_history"""

DYSLEXIA_STATUS_SQL = """SELECT line_no, local_student_id,
  CASE WHEN dyslexia_identified = 'No' THEN 'Not Dyslexic'
       WHEN dyslexia_identified = 'Yes' AND dyslexia_dismissal_date IS NULL THEN 'Dyslexic'
       WHEN dyslexia_identified = 'Yes' THEN 'Not Dyslexic' ELSE dyslexia_identified END AS dyslexic_status
FROM sis_students"""

_REPORTABLE_SQL = ", ".join(f"'{s}'" for s in rules.REPORTABLE_STATUSES)

HISTORY_STATUS_SQL = f"""{_CLASSIFIED_SQL}
SELECT line_no, local_student_id, lep_status_derived, lep_status_derived IN ({_REPORTABLE_SQL}) AS reportable FROM d"""

YEARS_IN_SCHOOL_SQL = f"{_CLASSIFIED_SQL} SELECT line_no, local_student_id, years_in_school FROM d"

RECEIVING_SERVICES_SQL = f"{_CLASSIFIED_SQL} SELECT line_no, local_student_id, receiving_services FROM d"

HISTORY_JOB_SQL = f"""{_CLASSIFIED_SQL}
SELECT DISTINCT {', '.join(c if c != 'lep_end_effective' else 'strftime(lep_end_effective, ' + "'%Y-%m-%d') AS lep_end_effective" for c in HISTORY_JOB_COLUMNS)}
FROM d WHERE lep_status_derived IN ({_REPORTABLE_SQL})"""

HISTORY_STATUS_BY_CAMPUS_SQL = f"""SELECT campus, lep_status_derived, receiving_services, count(*) AS learners,
  count(DISTINCT local_student_id) AS distinct_students FROM ({HISTORY_JOB_SQL})
GROUP BY campus, lep_status_derived, receiving_services"""

HISTORY_JOB_EXTRACT_SQL = "SELECT " + ", ".join(
    "CASE WHEN end_after_start THEN 'True' WHEN NOT end_after_start THEN 'False' ELSE '' END AS end_after_start"
    if c == "end_after_start" else f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in HISTORY_JOB_COLUMNS
) + f" FROM ({HISTORY_JOB_SQL})"
