"""Jobs on student records and their tests, with expected rows written by hand or found by plain Python."""

from __future__ import annotations

import bisect
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.corrections import publish_versions, published_versions
from rosterflow.plans import conflicts, history, merge, spells, testing
from rosterflow.plans.corrections import Reassignment
from rosterflow.plans.undo import run_undo_reassign, undo_reassignment
from rosterflow.sources.sinks import read_csv_extract, write_csv_extract
from rosterflow.sources.tables import name_parts, read_named_table, read_table, write_named_table
from tests.compare import assert_same, multiset

MOVE = Reassignment(1, 9, dt.date(2026, 4, 8), (77,), "clerk")


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


# ---------------------------------------------------------------- undo

def stored_tests(spark, rows):
    return spark.createDataFrame(rows, "test_row_id long, student_id long, last_changed_by string, note string")


def test_undo_keeps_later_corrections(spark):
    backup = stored_tests(spark, [(n, 1, None if n == 2 else "import", "old") for n in (1, 2, 3, 4, 5, 8)])
    now = stored_tests(spark, [(1, 9, "clerk", "a"), (2, 9, "clerk", "b"), (3, 4, "clerk", "moved on"), (4, 9, "other", "edited"),
                           (5, 1, "import", "already back"), (6, 9, "clerk", "the target's own"), (7, 1, "x", "untouched")])
    new, found = undo_reassignment(now, backup, MOVE)
    expected = [(1, 1, "import", "a"), (2, 1, None, "b"), (3, 4, "clerk", "moved on"), (4, 9, "other", "edited"),
                (5, 1, "import", "already back"), (6, 9, "clerk", "the target's own"), (7, 1, "x", "untouched")]
    assert sorted(map(tuple, new.collect())) == expected
    assert sorted(map(tuple, found.collect())) == [
        (3, 1, "import", 4, "clerk"), (4, 1, "import", 9, "other"), (8, 1, "import", None, None)]
    again, same = undo_reassignment(new, backup, MOVE)
    assert multiset(again.collect()) == multiset(new.collect()) and multiset(same.collect()) == multiset(found.collect())


def test_undo_reads_tables_of_two_databases(spark, folder):
    write_named_table(stored_tests(spark, [(1, 9, "clerk", "a")]), "tx-north.student_tests", folder)
    write_named_table(stored_tests(spark, [(1, 1, "import", "a")]), "[old-versions].[dbo].[tests 2026-04]", folder)
    new, found = run_undo_reassign(spark, "tx-north.student_tests", "`old-versions`.dbo.`tests 2026-04`", MOVE, f"{folder}/run", folder)
    assert [tuple(r) for r in new.collect()] == [(1, 1, "import", "a")] and found.count() == 0
    assert [r.student_id for r in read_named_table(spark, "tx-north.student_tests", folder).collect()] == [9]
    with pytest.raises(Exception, match="exist"):
        write_named_table(new, "tx-north.student_tests", folder)


def test_names_of_tables(spark):
    assert name_parts("tx-a.dbo.[x.y]") == ["tx-a", "dbo", "x.y"]
    spark.range(3).createOrReplaceTempView("three_rows")
    assert read_named_table(spark, "three_rows").count() == 3
    with pytest.raises(ValueError):
        name_parts("../x")


# ---------------------------------------------------------------- merge

def test_merge_moves_both_tables_to_the_record_that_stays(spark, folder):
    clusters = spark.createDataFrame([(2, 2), (3, 2), (5, 2), (7, 7), (8, 7)], "student_id long, cluster_id long")
    registry = spark.createDataFrame([(3,), (5,), (9,)], "student_id long")  # 2 is unknown, 7 and 8 too
    merged = merge.merged_records(clusters, registry)
    assert {tuple(r) for r in merged.collect()} == {(2, 3), (5, 3)}
    tests = spark.createDataFrame([(1, 2, "a"), (2, 3, "b"), (3, 5, "c"), (4, 5, "c"), (5, 7, "d"), (6, 1, "e")],
                                  "test_row_id long, student_id long, last_changed_by string")
    accommodations = spark.createDataFrame([(1, 5, "x"), (2, 8, "y")], "accommodation_row_id long, student_id long, last_changed_by string")
    new, report = merge.run_student_merge(tests, accommodations, merged, folder + "/run", "clerk")
    assert sorted(map(tuple, new["student_tests"].collect())) == [
        (1, 3, "clerk"), (2, 3, "b"), (3, 3, "clerk"), (4, 3, "clerk"), (5, 7, "d"), (6, 1, "e")]
    assert sorted(map(tuple, new["test_accommodations"].collect())) == [(1, 3, "clerk"), (2, 8, "y")]
    assert {tuple(r) for r in report.select("student_id", "kept_id", "tests", "accommodations").collect()} == {(2, 3, 1, 0), (5, 3, 2, 1)}
    backup = spark.read.parquet(f"{folder}/run/backup_student_tests")
    assert {r.test_row_id for r in backup.collect()} == {1, 3, 4}


def test_merge_of_stored_tables_keeps_every_row(spark, sf0001):
    new = merge.student_merge_job(spark, sf0001).select("test_row_id", "student_id", "assessment_date", "scale_score", "last_changed_by")
    old = read_table(spark, sf0001, "student_tests").select(*new.columns)
    assert new.count() == old.count() == new.select("test_row_id").distinct().count()
    changed = new.exceptAll(old).collect()
    assert changed and {r.last_changed_by for r in changed} == {"247847"} and all(r.student_id != 1 for r in changed)


def test_versions_are_published_together_or_not_at_all(spark, folder):
    one = spark.range(2)
    broken = one.select(F.raise_error(F.lit("stop")).cast("int").alias("a"))
    with pytest.raises(Exception, match="stop"):
        publish_versions({"a": one, "b": broken}, f"{folder}/v")
    with pytest.raises(FileNotFoundError):
        published_versions(spark, f"{folder}/v")
    assert publish_versions({"a": one, "b": one}, f"{folder}/w")["b"].count() == 2


# ---------------------------------------------------------------- next test, growth

def test_next_test_equals_a_plain_search(spark, sf001):
    days = {}
    for r in read_table(spark, sf001, "student_tests").select("student_id", "assessment_date").collect():
        days.setdefault(r.student_id, []).append(r.assessment_date)
    for own in days.values():
        own.sort()
    expected = set()
    for r in read_table(spark, sf001, "test_accommodations").collect():
        own, day = days.get(r.student_id, []), r.last_changed and r.last_changed.date()
        at = bisect.bisect_left(own, day) if day else len(own)
        found = own[at] if at < len(own) else None
        expected.add((r.accommodation_row_id, r.student_id, found, found and (found - day).days, own.count(found) if found else 0))
    assert {tuple(r) for r in testing.accommodation_next_test(spark, sf001).collect()} == expected


def test_no_task_holds_a_hot_student(spark):
    """Made-up rows: one student has all tests, many on each of a few days."""
    tests = spark.range(20_000).selectExpr("1L AS student_id", "date_add(DATE '2026-01-01', cast(id % 10 AS int) * 3) AS assessment_date")
    asked = spark.createDataFrame([(1, 1, dt.datetime(2026, 1, 2, 23, 59)), (2, 1, dt.datetime(2026, 1, 28)), (3, 1, dt.datetime(2026, 1, 29)), (4, 2, None)],
                                  "accommodation_row_id long, student_id long, last_changed timestamp_ntz")
    result = testing.next_tests(asked, tests)
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, dt.date(2026, 1, 4), 2, 2000), (2, 1, dt.date(2026, 1, 28), 0, 2000), (3, 1, None, None, 0), (4, 2, None, None, 0)]
    plan = result._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Window"):]
    assert "partial_sum" in below  # one row per student and day before anything meets


def test_growth_skips_years_without_a_score(spark):
    row = lambda n, student, kind, date, score: (n, student, kind, dt.date.fromisoformat(date), score)
    tests = spark.createDataFrame([
        row(1, 5, 77, "2020-09-01", 300), row(2, 5, 77, "2021-07-31", 310), row(3, 5, 77, "2021-07-31", 305),  # one year, last row wins
        row(4, 5, 77, "2023-08-01", 350), row(5, 5, 77, "2022-10-01", None), row(6, 5, 79, "2022-10-01", 1), row(7, 1, 77, "2022-10-01", 9)],
        "test_row_id long, student_id long, assessment_type_id int, assessment_date date, scale_score int")
    assert sorted(map(tuple, testing.yearly_growth(tests).collect()), key=str) == [
        (5, 77, 2020, 305, None, None, None), (5, 77, 2023, 350, 2020, 305, 45), (5, 79, 2022, 1, None, None, None)]


# ---------------------------------------------------------------- conflicts

def test_students_missing_in_some_sources(spark):
    make = lambda *rows: spark.createDataFrame(rows, "local_student_id string, status string")
    found = conflicts.conflicting_statuses({
        "roster_status": make(("1", "EB"), ("2", "EB"), ("3", None), ("4", "EB"), ("6", "Monitored_Year_1")),
        "history_status": make(("1", "ELL"), ("2", "Parent Denial"), ("3", "TDNQ"), ("6", "Exited-Monitored"), ("7", "TDNQ")),
        "spell_status": make(("1", "EB"), ("3", "Non-EB"), ("4", "Fully_Exited"), ("5", "EB"))})
    assert {tuple(r) for r in found.collect()} == {("2", "EB", "Parent Denial", None), ("4", "EB", None, "Fully_Exited")}


# ---------------------------------------------------------------- true dates

SPELLS = [("a", "9/1/2019", "2020-01-01"), ("a", "10/1/2021", "TBD"), ("b", "2022-02-30", None), ("b", "2022-03-01", "2023-01-01"), ("c", None, "x")]


def spell_rows(spark, rows):
    return spark.createDataFrame([("f.csv", n, *r) for n, r in enumerate(rows, 2)],
                                 "source_file string, line_no long, local_student_id string, start_date string, end_date string")


def test_spell_dates_compare_as_dates(spark):
    day = dt.date
    assert {tuple(r) for r in spells.true_date_bounds(spell_rows(spark, SPELLS)).collect()} == {
        ("a", day(2019, 9, 1), day(2021, 10, 1), day(2020, 1, 1), 1), ("b", day(2022, 3, 1), day(2022, 3, 1), None, 1)}


def test_strict_dates_stop_and_say_where(spark):
    with pytest.raises(Exception, match="column end_date, row 3 of f.csv: no date: TBD"):
        spells.true_date_bounds(spell_rows(spark, SPELLS[:2]), strict=True).collect()
    assert spells.true_date_bounds(spell_rows(spark, SPELLS[:1]), strict=True).count() == 1


# ---------------------------------------------------------------- extract

def test_extract_values_come_back_as_written(spark, folder):
    rows = [(True, dt.date(2020, 2, 3), ' a,"b"\nc é '), (False, None, " "), (None, None, "N/A"), (None, None, "")]
    path = write_csv_extract(spark.createDataFrame(rows, "`is x` boolean, d date, t string"), os.path.join(folder, "e-processed.csv"))
    got = read_csv_extract(spark, path)
    assert got.columns == ["is x", "d", "t"]
    assert sorted(map(tuple, got.collect())) == sorted([("True", "2020-02-03", ' a,"b"\nc é '), ("False", "", " "), ("", "", "N/A"), ("", "", "")])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (history.history_job_extract, history.HISTORY_JOB_EXTRACT_SQL),
    (spells.spell_true_dates, spells.SPELL_TRUE_DATES_SQL),
    (testing.accommodation_next_test, testing.ACCOMMODATION_NEXT_TEST_SQL),
    (testing.score_growth, testing.SCORE_GROWTH_SQL),
    (conflicts.learner_status_conflicts, conflicts.LEARNER_STATUS_CONFLICTS_SQL),
])
def test_equal_to_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same(query(spark, folder), folder, sql)
