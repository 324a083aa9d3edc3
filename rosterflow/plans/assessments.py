"""Assessment job: oral language test files to the canonical assessment layout, with QC.

Each delivered row becomes one canonical row: identity and date columns,
constant test names, seven (label, type, value) score slots, and the district
and source file.  The quality check flags rows with a missing student id, a
missing or unreadable date, or an id unknown to the registry, and counts them
per file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.dates import parse_date
from rosterflow.functions.text import padded_id, qcol, recode_level, tenant_label
from rosterflow.operators.joins import left_join_present_keys
from rosterflow.plans.sql_text import parse_date_sql
from rosterflow.session import new_run_dir
from rosterflow.sources.delivery import (scan_files_by_header, unprocessed_files, unprocessed_rows)
from rosterflow.sources.tables import read_table


@dataclass(frozen=True)
class ScoreSlot:
    label: str
    kind: str
    source: str
    ranked: bool = False


@dataclass(frozen=True)
class TestLayout:
    """Where a delivery keeps each canonical value, and the test's constant names."""
    student_id: str = "student_id"
    grade: str = "grade_assessed"
    test_date: str | None = "oral_test_date"
    default_date: str | None = None
    test_name: str = "IPT"
    test_type_name: str = "IPT I-Oral Spanish"
    test_subject_name: str = "SLA"
    slots: tuple[ScoreSlot, ...] = (
        ScoreSlot("Scale Score", "Scale", "oral_scaled_score"),
        ScoreSlot("Performance Level", "Level", "oral_prof_level", ranked=True),
        ScoreSlot("Percentile Score", "Scale", "oral_percentile"),
        ScoreSlot("Oral Raw Score", "Scale", "oral_raw_score"),
        ScoreSlot("Score Level", "Level", "oral_score_level"),
        ScoreSlot("NCE Score", "Scale", "oral_plac_nce"),
        ScoreSlot("Oral Levels Taken", "Level", "oral_levels_taken"),
    )


# The oral test layout over the stored score table, and over the delivered files' headers.
ORAL_LAYOUT = TestLayout()
ORAL_FILE_HEADERS = {
    "student_id": "Student_ID", "grade_assessed": "Grade Assessed", "oral_test_date": "Oral_Test_Date",
    "oral_scaled_score": "Oral_Scaled_Score", "oral_prof_level": "Oral_Prof_Level",
    "oral_percentile": "Oral_Percentile", "oral_raw_score": "Oral_Raw_Score",
    "oral_score_level": "Oral_Score_Level", "oral_plac_nce": "Oral_Plac_NCE",
    "oral_levels_taken": "Oral_Levels_Taken",
}
DISTRICT = "tx-district"
DISTRICT_DB_PREFIX = "ESLREPS-"

CANONICAL_COLUMNS = (["StudentLocalID", "StudentStateID", "StudentGradeLevel", "TestGradeLevel", "TestDate",
                      "TestName", "TestTypeName", "TestSubjectName"]
                     + [f"Score{n}{part}" for n in range(1, 8) for part in ("Label", "Type", "Value")]
                     + ["TestID", "TestTypeID", "TestSubjectID", "DistrictDBName", "SourceFile"])


def _text(c: Column) -> Column:
    return c.cast("string")


def canonical_columns(layout: TestLayout, district: str, source_file: Column) -> list[Column]:
    """One projection from a delivery's columns to the canonical layout."""
    if layout.test_date:
        date = _text(qcol(layout.test_date))
    else:
        date = F.lit(layout.default_date).cast("string")
    cols = [
        _text(qcol(layout.student_id)).alias("StudentLocalID"),
        F.lit(None).cast("string").alias("StudentStateID"),
        _text(qcol(layout.grade)).alias("StudentGradeLevel"),
        _text(qcol(layout.grade)).alias("TestGradeLevel"),
        date.alias("TestDate"),
        F.lit(layout.test_name).alias("TestName"),
        F.lit(layout.test_type_name).alias("TestTypeName"),
        F.lit(layout.test_subject_name).alias("TestSubjectName"),
    ]
    for n, slot in enumerate(layout.slots, start=1):
        value = _text(qcol(slot.source))
        if slot.ranked:
            value = recode_level(value)
        cols += [F.lit(slot.label).alias(f"Score{n}Label"), F.lit(slot.kind).alias(f"Score{n}Type"),
                 value.alias(f"Score{n}Value")]
    cols += [F.lit("0").alias("TestID"), F.lit("0").alias("TestTypeID"), F.lit("0").alias("TestSubjectID"),
             tenant_label(DISTRICT_DB_PREFIX, district).alias("DistrictDBName"),
             source_file.alias("SourceFile")]
    return cols


def standardise(rows: DataFrame, layout: TestLayout = ORAL_LAYOUT, district: str = DISTRICT,
                source_file: str = "source_file", keep: list[str] = ()) -> DataFrame:
    """Delivered score rows in the canonical layout (plus ``keep`` columns)."""
    return rows.select(*[qcol(k) for k in keep], *canonical_columns(layout, district, qcol(source_file)))


def quality_flags(canonical: DataFrame, registry_ids: DataFrame, default_date: str | None = None,
                  few_rows: bool = False) -> DataFrame:
    """Canonical rows with ``missing_id``, ``bad_date`` and ``unknown_id``.

    ``registry_ids`` has one column, ``local_student_id``; ids compare exactly.
    With ``few_rows`` (a micro-batch, a single file) the rows' distinct ids,
    when their count is proven small, filter the registry map-side first, so
    the registry is not shuffled for every batch.
    """
    date = F.coalesce(F.col("TestDate"), F.lit(default_date)) if default_date else F.col("TestDate")
    sid = F.col("StudentLocalID")
    missing = sid.isNull() | (F.trim(sid) == "")
    known = registry_ids.select(F.col("local_student_id").alias("_known_id"))
    if few_rows:
        wanted = canonical.select(F.col("StudentLocalID").alias("_id")).where(F.col("_id").isNotNull()).distinct()
        known = known.join(wanted, F.col("_known_id") == F.col("_id"), "left_semi")
    known = known.distinct().withColumn("_known", F.lit(True))
    flagged = left_join_present_keys(canonical, known, "StudentLocalID", "_known_id").drop("_known_id")
    return (flagged.withColumn("TestDate", date)
            .withColumn("missing_id", missing)
            .withColumn("bad_date", parse_date(F.col("TestDate")).isNull())
            .withColumn("unknown_id", ~missing & F.col("_known").isNull())
            .drop("_known"))


def quality_counts(flags: DataFrame) -> DataFrame:
    """Per source file: rows and rows with each quality flag."""
    return flags.groupBy("SourceFile").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("missing_id").alias("missing_id"),
        F.count_if("bad_date").alias("bad_date"), F.count_if("unknown_id").alias("unknown_id"))


def flagged_rows(flags: DataFrame) -> DataFrame:
    """Rows with at least one quality flag."""
    return flags.where(F.col("missing_id") | F.col("bad_date") | F.col("unknown_id"))


def run_assessment_job(spark: SparkSession, landing_pattern: str, registry_path: str, output_dir: str,
                       district: str, as_of: dt.date | None = None, headers: Mapping[str, str] = ORAL_FILE_HEADERS,
                       layout: TestLayout = ORAL_LAYOUT) -> dict[str, str]:
    """Entry point: standardise every unprocessed file (each by its own header) and run QC.

    Writes the canonical rows, the flagged rows and the per-file counts below
    ``<output_dir>/<district>/<as_of as yyyymmdd>``; returns their paths.  Fails
    when no unprocessed file is left.
    """
    output_dir = f"{output_dir.rstrip('/')}/{district}/{(as_of or dt.date.today()):%Y%m%d}"
    paths = unprocessed_files(spark, landing_pattern)
    raw = scan_files_by_header(spark, paths)
    raw = raw.withColumnsRenamed({v: k for k, v in headers.items() if v in raw.columns})
    canonical = standardise(raw, layout, district)
    registry = spark.read.parquet(registry_path).select("local_student_id")
    # The files are parsed once; the three outputs are read from the flagged rows.
    flags = quality_flags(canonical, registry, layout.default_date).persist()
    out = {"canonical": f"{output_dir}/canonical", "flagged": f"{output_dir}/qc_flagged",
           "counts": f"{output_dir}/qc_counts"}
    flags.select(*CANONICAL_COLUMNS).write.mode("errorifexists").parquet(out["canonical"])
    flagged_rows(flags).write.mode("errorifexists").parquet(out["flagged"])
    quality_counts(flags).write.mode("errorifexists").parquet(out["counts"])
    flags.unpersist()
    return out


# ---------------------------------------------------------------- queries

def _scores(spark, tables_dir):
    return read_table(spark, tables_dir, "score_deliveries")


def scan_unprocessed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows of files not marked processed; fails when none is left."""
    return unprocessed_rows(_scores(spark, tables_dir))


def recode_level_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked proficiency level of every score row."""
    return _scores(spark, tables_dir).select("line_no", recode_level(F.col("oral_prof_level")).alias("level"))


def score_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score row in the canonical layout, keyed by line_no."""
    return standardise(_scores(spark, tables_dir), keep=["line_no"])


def assessment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rows of every unprocessed file; QC flags and counts are written beside them."""
    canonical = standardise(unprocessed_rows(_scores(spark, tables_dir)))
    flags = quality_flags(canonical, read_table(spark, tables_dir, "student_registry"))
    run_dir = new_run_dir(spark, "assessment_qc")
    flagged_rows(flags).write.parquet(f"{run_dir}/qc_flagged")
    quality_counts(flags).write.parquet(f"{run_dir}/qc_counts")
    return canonical


def assessment_qc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file quality counts of the unprocessed score files."""
    canonical = standardise(unprocessed_rows(_scores(spark, tables_dir)))
    return quality_counts(quality_flags(canonical, read_table(spark, tables_dir, "student_registry")))


def assessment_qc_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagged canonical rows of the quality check, with their three flags."""
    canonical = standardise(unprocessed_rows(_scores(spark, tables_dir)))
    flags = quality_flags(canonical, read_table(spark, tables_dir, "student_registry"))
    return flagged_rows(flags).select("SourceFile", "StudentLocalID", "TestDate", "missing_id", "bad_date",
                                      "unknown_id")


def late_score_files(spark: SparkSession, tables_dir: str, late_after_days: int = 60) -> DataFrame:
    """Unprocessed score files with their latest test date, arrival and delay."""
    rows = _scores(spark, tables_dir).where(~F.col("source_file").contains("-processed"))
    per_file = rows.groupBy("source_file").agg(
        F.max(parse_date(F.col("oral_test_date"))).alias("last_test_date"),
        F.max("received_at").alias("received_at"))
    lag = F.datediff(F.to_date(F.col("received_at")), F.col("last_test_date"))
    return (per_file.withColumn("lag_days", lag.cast("int"))
            .withColumn("late", F.coalesce(F.col("lag_days") > late_after_days, F.lit(False))))


def score_student_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry match of each delivered id: exact, else trimmed and zero-padded digits."""
    rows = _scores(spark, tables_dir).select("line_no", "student_id")
    registry = read_table(spark, tables_dir, "student_registry").select("local_student_id", "student_id")
    exact = registry.select(F.col("local_student_id").alias("_exact_local"), F.col("student_id").alias("_exact_id"))
    norm = registry.select(F.col("local_student_id").alias("_norm_local"), F.col("student_id").alias("_norm_id"))
    joined = left_join_present_keys(rows.withColumn("_padded", padded_id(F.col("student_id"))), exact, "student_id", "_exact_local")
    joined = left_join_present_keys(joined, norm, "_padded", "_norm_local")
    kind = (F.when(F.col("_exact_local").isNotNull(), "exact")
            .when(F.col("_norm_local").isNotNull(), "normalised").otherwise("none"))
    return joined.select(
        "line_no",
        F.coalesce(F.col("_exact_local"), F.col("_norm_local")).alias("local_student_id"),
        F.coalesce(F.col("_exact_id"), F.col("_norm_id")).alias("student_id_matched"),
        kind.alias("match_kind"))


# ---------------------------------------------------------------- result SQL (DuckDB)

_SLOT_SQL = ",\n  ".join(
    f"'{s.label}' AS Score{n}Label, '{s.kind}' AS Score{n}Type, "
    + (f"coalesce(CASE {s.source} " + " ".join(
        f"WHEN '{k}' THEN '{v}'" for k, v in
        [("Beginning", "1 - Beginning"), ("Intermediate", "2 - Intermediate"),
         ("Early Intermediate", "3 - Early Intermediate"), ("Early Advanced", "4 - Early Advanced"),
         ("Advanced", "5 - Advanced")]) + f" END, {s.source})" if s.ranked else s.source)
    + f" AS Score{n}Value"
    for n, s in enumerate(ORAL_LAYOUT.slots, start=1))

_CANONICAL_SQL = f"""student_id AS StudentLocalID, CAST(NULL AS VARCHAR) AS StudentStateID,
  grade_assessed AS StudentGradeLevel, grade_assessed AS TestGradeLevel, oral_test_date AS TestDate,
  'IPT' AS TestName, 'IPT I-Oral Spanish' AS TestTypeName, 'SLA' AS TestSubjectName,
  {_SLOT_SQL},
  '0' AS TestID, '0' AS TestTypeID, '0' AS TestSubjectID, 'ESLREPS-TX-DISTRICT' AS DistrictDBName,
  source_file AS SourceFile"""

SCAN_UNPROCESSED_FILES_SQL = "SELECT * FROM score_deliveries WHERE NOT contains(source_file, '-processed')"

RECODE_LEVEL_SQL = """SELECT line_no, coalesce(CASE oral_prof_level WHEN 'Beginning' THEN '1 - Beginning'
  WHEN 'Intermediate' THEN '2 - Intermediate' WHEN 'Early Intermediate' THEN '3 - Early Intermediate'
  WHEN 'Early Advanced' THEN '4 - Early Advanced' WHEN 'Advanced' THEN '5 - Advanced' END, oral_prof_level) AS level
FROM score_deliveries"""

SCORE_SLOTS_SQL = f"SELECT line_no, {_CANONICAL_SQL} FROM score_deliveries"

ASSESSMENT_JOB_SQL = f"SELECT {_CANONICAL_SQL} FROM score_deliveries WHERE NOT contains(source_file, '-processed')"

ASSESSMENT_QC_SQL = f"""SELECT SourceFile, count(*) AS rows,
  count(*) FILTER (WHERE StudentLocalID IS NULL OR trim(StudentLocalID) = '') AS missing_id,
  count(*) FILTER (WHERE {parse_date_sql('TestDate')} IS NULL) AS bad_date,
  count(*) FILTER (WHERE NOT (StudentLocalID IS NULL OR trim(StudentLocalID) = '')
    AND StudentLocalID NOT IN (SELECT local_student_id FROM student_registry)) AS unknown_id
FROM ({ASSESSMENT_JOB_SQL}) GROUP BY SourceFile"""

ASSESSMENT_QC_FLAGS_SQL = f"""SELECT * FROM (SELECT SourceFile, StudentLocalID, TestDate,
  (StudentLocalID IS NULL OR trim(StudentLocalID) = '') AS missing_id,
  {parse_date_sql('TestDate')} IS NULL AS bad_date,
  NOT (StudentLocalID IS NULL OR trim(StudentLocalID) = '')
    AND StudentLocalID NOT IN (SELECT local_student_id FROM student_registry) AS unknown_id
  FROM ({ASSESSMENT_JOB_SQL})) WHERE missing_id OR bad_date OR unknown_id"""

LATE_SCORE_FILES_SQL = f"""SELECT source_file, max({parse_date_sql('oral_test_date')}) AS last_test_date,
  max(received_at) AS received_at,
  CAST(date_diff('day', max({parse_date_sql('oral_test_date')}), CAST(max(received_at) AS DATE)) AS INTEGER) AS lag_days,
  coalesce(date_diff('day', max({parse_date_sql('oral_test_date')}), CAST(max(received_at) AS DATE)) > 60, false) AS late
FROM score_deliveries WHERE NOT contains(source_file, '-processed') GROUP BY source_file"""

SCORE_STUDENT_MATCHING_SQL = """WITH s AS (SELECT line_no, student_id,
  CASE WHEN regexp_full_match(trim(student_id, ' \t\n\r'), '[0-9]{1,9}')
       THEN lpad(trim(student_id, ' \t\n\r'), 9, '0') END AS padded FROM score_deliveries)
SELECT line_no, coalesce(e.local_student_id, n.local_student_id) AS local_student_id,
  coalesce(e.student_id, n.student_id) AS student_id_matched,
  CASE WHEN e.local_student_id IS NOT NULL THEN 'exact' WHEN n.local_student_id IS NOT NULL THEN 'normalised'
       ELSE 'none' END AS match_kind
FROM s LEFT JOIN student_registry e ON s.student_id = e.local_student_id
LEFT JOIN student_registry n ON s.padded = n.local_student_id"""
