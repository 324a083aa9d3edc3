"""Overlooked codes and the status on a test day, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

from rosterflow.plans.codes import overlooked_codes
from rosterflow.plans.monitored import status_by_day


def test_codes_missed_by_case_or_space(spark):
    made = ["student", "Student", " student　", "Student", "teacher", None, "stu dent", "student\n"]
    df = spark.createDataFrame([(v, "PK") for v in made] + [("aide", "pk ")], "role string, `grade level` string")
    got = {tuple(r) for r in overlooked_codes(df, {"role": ["student"], "grade level": ["PK", "K"]}).collect()}
    assert got == {("role", "Student", "student", 2), ("role", " student　", "student", 1),
                   ("role", "student\n", "student", 1), ("grade level", "pk ", "PK", 1)}
    assert overlooked_codes(df.limit(0), {"role": ["student"]}).count() == 0


def test_status_follows_what_is_known_on_the_day(spark):
    day = lambda text: dt.date.fromisoformat(text)
    history = [(1, day("2020-09-01"), day("2022-05-31")), (1, day("2020-09-01"), None), (1, None, None),
               (2, None, day("2021-01-01")), (3, day("2021-01-01"), day("2021-01-01"))]
    asked = {(1, "2020-08-31"): "Not served", (1, "2020-09-01"): "ELL", (1, "2022-05-30"): "ELL",
             (1, "2022-05-31"): "Monitored_Year_1", (1, "2023-05-31"): "Monitored_Year_2", (1, "2026-05-31"): "Fully_Exited",
             (2, "2023-01-01"): "Not served", (3, "2023-01-01"): "ELL", (4, "2023-01-01"): "Not served"}
    got = status_by_day(spark.createDataFrame([(s, day(d)) for s, d in asked], "student_id long, day date"),
                        spark.createDataFrame(history, "student_id long, started date, ended date"))
    assert {(r.student_id, str(r.day)): r.status for r in got.collect()} == asked
