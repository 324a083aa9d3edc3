"""Score rows written out by hand: the canonical layout, its quality flags and the matching of student ids.

All students, ids and scores here are made up for the tests.
"""

from __future__ import annotations

from rosterflow.plans import assessments

DELIVERED = ("line_no long, source_file string, student_id string, grade_assessed string, oral_test_date string, "
             "oral_scaled_score string, oral_prof_level string, oral_percentile string, oral_raw_score string, "
             "oral_score_level string, oral_plac_nce string, oral_levels_taken string, extra string")
ROWS = [
    (1, "fall.csv", "000000012", "03", "2021-02-03", "415", "Early Advanced", "61", "33", "E", "48", "B-E", "x"),
    (2, "fall.csv", " 12 ", "KG", "someday", None, "Not scored", None, None, None, None, None, None),
    (3, "spring.csv", None, None, None, None, None, None, None, None, None, None, None),
    (4, "fall-processed.csv", "99", "01", "2021-02-03", "1", "Advanced", "2", "3", "4", "5", "6", "y"),
]


def write_tables(spark, folder) -> str:
    spark.createDataFrame(ROWS, DELIVERED).write.parquet(f"{folder}/score_deliveries.parquet")
    spark.createDataFrame([("000000012", 7)], "local_student_id string, student_id long").write.parquet(
        f"{folder}/student_registry.parquet")
    return str(folder)


def test_canonical_rows(spark, tmp_path):
    rows = assessments.assessment_job(spark, write_tables(spark, tmp_path)).collect()
    got = {r.SourceFile + str(r.StudentLocalID): r.asDict() for r in rows}
    assert len(rows) == 3 and got["fall.csv000000012"] == {
        "StudentLocalID": "000000012", "StudentStateID": None, "StudentGradeLevel": "03", "TestGradeLevel": "03",
        "TestDate": "2021-02-03", "TestName": "IPT", "TestTypeName": "IPT I-Oral Spanish", "TestSubjectName": "SLA",
        "Score1Label": "Scale Score", "Score1Type": "Scale", "Score1Value": "415",
        "Score2Label": "Performance Level", "Score2Type": "Level", "Score2Value": "4 - Early Advanced",
        "Score3Label": "Percentile Score", "Score3Type": "Scale", "Score3Value": "61",
        "Score4Label": "Oral Raw Score", "Score4Type": "Scale", "Score4Value": "33",
        "Score5Label": "Score Level", "Score5Type": "Level", "Score5Value": "E",
        "Score6Label": "NCE Score", "Score6Type": "Scale", "Score6Value": "48",
        "Score7Label": "Oral Levels Taken", "Score7Type": "Level", "Score7Value": "B-E",
        "TestID": "0", "TestTypeID": "0", "TestSubjectID": "0", "DistrictDBName": "ESLREPS-TX-DISTRICT",
        "SourceFile": "fall.csv"}
    assert got["fall.csv 12 "]["Score2Value"] == "Not scored" and got["spring.csvNone"]["Score2Value"] is None


def test_quality_counts_and_student_matching(spark, tmp_path):
    tables = write_tables(spark, tmp_path)
    counts = {r.SourceFile: (r.rows, r.missing_id, r.bad_date, r.unknown_id) for r in assessments.assessment_qc(spark, tables).collect()}
    assert counts == {"fall.csv": (2, 0, 1, 1), "spring.csv": (1, 1, 1, 0)}
    matched = {r.line_no: (r.local_student_id, r.student_id_matched, r.match_kind)
               for r in assessments.score_student_matching(spark, tables).collect()}
    assert matched == {1: ("000000012", 7, "exact"), 2: ("000000012", 7, "normalised"), 3: (None, None, "none"),
                       4: (None, None, "none")}
