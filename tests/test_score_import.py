"""Oral test files imported as they land; all files are made up for the test."""

from __future__ import annotations

import datetime as dt

from rosterflow.plans.assessments import ORAL_FILE_HEADERS
from rosterflow.streaming.imports import imported_tests, start_score_import

HEADER = list(ORAL_FILE_HEADERS.values())
STORED = ("test_row_id long, student_id long, assessment_date date, assessment_type_id int, test_grade string, scale_score int, "
          "performance_level string, last_changed timestamp_ntz, last_changed_by string")


def write_file(folder, name, rows, header):
    lines = [",".join(header)] + [",".join(row.get(column, "") for column in header) for row in rows]
    (folder / name).write_text("\n".join(lines) + "\n")


def test_files_are_imported_once_each_by_its_own_header(spark, tmp_path):
    result = lambda student, score: {"Student_ID": student, "Grade Assessed": "03", "Oral_Test_Date": "9/1/2025",
                                     "Oral_Scaled_Score": score, "Oral_Prof_Level": "Advanced"}
    registry = spark.createDataFrame([(7, "000000007"), (8, "000000008")], "student_id long, local_student_id string")
    tests = spark.createDataFrame([(50, 7, dt.date(2025, 9, 1), 200, "03", 410, "5 - Advanced", None, "x")], STORED)
    landing = tmp_path / "landing"
    landing.mkdir()

    def run():
        start_score_import(spark, str(landing), registry, tests, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        added = imported_tests(spark, f"{tmp_path}/out")
        return sorted((r.test_row_id, r.student_id, r.scale_score, r.source_file) for r in added.collect())

    spread = result("7", "415") | {"Oral_Levels_Taken": '"A, ""B""\nand C"'}
    write_file(landing, "first.csv", [result("000000007", "410"), spread, result("unknown", "1")], HEADER)
    write_file(landing, "short.csv", [result("000000008", "400")], [c for c in HEADER if c != "Oral_Scaled_Score"])
    write_file(landing, "old-processed.csv", [result("000000008", "399")], HEADER)
    assert run() == [(51, 7, 415, "first.csv")]
    write_file(landing, "second.csv", [result("000000008", "420"), spread, result("000000008", "420")], HEADER[::-1])
    assert run() == run() == [(51, 7, 415, "first.csv"), (52, 8, 420, "second.csv")]
    aside = spark.read.parquet(f"{tmp_path}/out/set_aside").collect()
    assert [(r.path.rsplit("/", 1)[-1], r.missing) for r in aside] == [("short.csv", ["Oral_Scaled_Score"])]
    assert {r.SourceFile: (r.rows, r.unknown_id) for r in spark.read.parquet(f"{tmp_path}/out/qc_counts").collect()} == {
        "first.csv": (3, 2), "second.csv": (3, 1)}
