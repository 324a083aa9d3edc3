"""Plan shape: filters reach the scan, no Python in the relational jobs, no single-task windows."""

from __future__ import annotations

import datetime as dt
import zipfile

from pyspark.sql import functions as F

from rosterflow.operators.ordering import forward_fill
from rosterflow.plans import corrections, history, roster, spells
from rosterflow.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_parquet(spark, sf001):
    text = plan(corrections.accommodations_on_day(spark, sf001))
    assert "PushedFilters" in text and "last_changed" in text.split("PushedFilters")[1][:400]


def test_column_pruning_reaches_the_scan(spark, sf001):
    text = plan(roster.roster_status(spark, sf001))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "given_name" not in schema and "lep_status" in schema


def test_jobs_stay_on_the_jvm(spark, sf001):
    for df in (roster.roster_job(spark, sf001), history.history_job(spark, sf001),
               corrections.reassign(read_table(spark, sf001, "student_tests"), corrections.REASSIGN)):
        text = plan(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_history_shuffles_once_per_input(spark, sf001):
    text = plan(history.history_job(spark, sf001))
    # History grouped once, the student file once for the join, then the final distinct.
    assert text.count("Exchange hashpartitioning") <= 4


def test_no_single_partition_window_over_rows(spark, sf001):
    for df in (history.sort_nulls_last(spark, sf001), spells.forward_fill_race(spark, sf001),
               spells.spell_job(spark, sf001)):
        assert "SinglePartition" not in plan(df)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    from tests.compare import multiset
    jobs = [spells.spell_job, history.sort_nulls_last, spells.forward_fill_race, roster.roster_job,
            history.history_job]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([multiset(job(spark, sf001).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_day_filters_ignore_the_session_time_zone(spark, sf001):
    from tests.compare import assert_same
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_same(corrections.accommodations_on_day(spark, sf001), sf001, corrections.ACCOMMODATIONS_ON_DAY_SQL)
        assert_same(spells.scan_latest_delivery(spark, sf001), sf001, spells.SCAN_LATEST_DELIVERY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_fill_needs_no_exchange_once_rows_are_in_order(spark):
    rows = spark.range(1000).selectExpr("id", "if(id % 7 = 3, cast(id AS string), null) AS v")
    filled = forward_fill(rows, "v", [F.col("id")], partitions=5)
    assert "Exchange" not in filled._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.v for r in filled.collect()} == {n: str((n - 3) // 7 * 7 + 3) if n > 2 else None for n in range(1000)}


def test_rows_of_an_archive_are_dealt_out_before_they_are_sorted(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "export.zip", "w") as out:
        out.writestr("demographics.csv", "sourcedId,given_name\n7,Bo\n")
        out.writestr("users.csv", "sourcedId,role,grades\n7,student,01\n")
    (tmp_path / "supplement.csv").write_text("PER_ID,LEP_STATUS,PARENT_PERMISSION_CODE,HOME_LANGUAGE,STUDENT_LANGUAGE,"
                                             "DATE_ENROLLED_DISTRICT,IEP\n7,1,A,Spanish,Spanish,2026-06-01,Yes\n")
    df = roster.roster_from_archive(spark, str(tmp_path / "export.zip"), str(tmp_path / "supplement.csv"), dt.date(2026, 7, 1))
    lines = plan(df).split("\n")
    reads = [n for n, line in enumerate(lines) if "MapInPandas" in line]
    above = [next(line for line in reversed(lines[:n]) if "Sort " in line or "Exchange " in line) for n in reads]
    assert len(reads) == 2 and all("Exchange " in line for line in above)
