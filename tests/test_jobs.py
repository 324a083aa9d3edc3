"""End-to-end entry points from delivered files to extracts, and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rosterflow.plans import assessments, history, roster, spells
from rosterflow.sources.sinks import read_csv_extract
from rosterflow.sources.tables import read_table
from rosterflow.streaming import accommodations as acc_stream
from rosterflow.streaming import assessments as assess_stream
from rosterflow.streaming import scores as score_stream
from tests.compare import multiset


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="rosterflow-test-")


def to_csv(df, path):
    df.toPandas().to_csv(path, index=False)


def test_roster_job_from_csv_files(spark, sf0001, folder):
    names = ["roster_demographics", "lep_supplement", "roster_users"]
    paths = []
    for n in names:
        p = os.path.join(folder, f"{n}.csv")
        to_csv(read_table(spark, sf0001, n).drop("line_no"), p)
        paths.append(p)
    out = roster.run_roster_job(spark, *paths, os.path.join(folder, "out"), dt.date(2026, 7, 1), "tx-district")
    assert out.endswith("OneRoster_Students_processed_20260701.csv")
    got = read_csv_extract(spark, out)
    expected = roster.roster_job(spark, sf0001)
    assert got.count() == expected.count()
    assert "eb_status" in got.columns and "line_no" not in got.columns


def test_history_job_requires_stale_columns(spark, sf0001):
    students = read_table(spark, sf0001, "sis_students").drop("graduation_date")
    with pytest.raises(ValueError):
        history.history_job_frame(students, read_table(spark, sf0001, "lep_history"))


def test_history_job_keeps_differing_duplicates(spark):
    cols = ["local_student_id", "grade", "native_language", "dyslexia_identified", "dyslexia_dismissal_date",
            "student_status", "campus"] + history.STALE_COLUMNS + ["line_no"]
    schema = ", ".join(f"{c} string" if c != "line_no" else "line_no long" for c in cols)
    base = ["9", "5", "01", "No", None, "A", "C1"] + [None] * 10
    rows = [tuple(base + [1]), tuple(base + [2]), tuple(["9", "6"] + base[2:] + [3])]
    students = spark.createDataFrame(rows, schema)
    hist = spark.createDataFrame([("9", "2020-01-01", None, None, "3", None, None, "FALSE", None, "1", None, 1)],
                                 "local_student_id string, lep_start_date string, lep_end_date string, "
                                 "first_entry_dt string, years_in_us_schools string, bil_lote_credit_met_date string, "
                                 "home_lang string, refused_services string, parent_permission_codes string, "
                                 "lep_status string, program_participation string, line_no long")
    out = history.history_job_frame(students, hist)
    assert sorted(r.grade for r in out.collect()) == ["5", "6"]


def test_spell_extract_keeps_one_space(spark, sf001):
    df = spells.write_csv_extract_query(spark, sf001)
    values = {r.ppc_final for r in df.collect()}
    assert " " in values and "" in values


def _land(df, group_col, order_col, landing):
    groups = df.groupBy(group_col).agg(F.max(order_col).alias("_o")).orderBy("_o", group_col).collect()
    for n, g in enumerate(groups):
        yield n, g, lambda g=g, n=n: df.where(F.col(group_col) == g[group_col]).coalesce(1).write.parquet(
            f"{landing}/file_{n:05d}")


def test_assessment_stream_survives_restart(spark, sf0001, folder):
    scores = read_table(spark, sf0001, "score_deliveries")
    registry = read_table(spark, sf0001, "student_registry")
    files = list(_land(scores, "source_file", "received_at", f"{folder}/landing"))
    half = len(files) // 2
    for n, _, land in files[:half]:
        land()
    q = assess_stream.start_assessment_stream(spark, f"{folder}/landing/*", scores.schema, registry,
                                              f"{folder}/out", f"{folder}/ck", "tx-district")
    q.awaitTermination()
    for n, _, land in files[half:]:
        land()
    # A second start of an already finished run must not repeat anything.
    for _ in range(2):
        q = assess_stream.start_assessment_stream(spark, f"{folder}/landing/*", scores.schema, registry,
                                                  f"{folder}/out", f"{folder}/ck", "tx-district")
        q.awaitTermination()
    got = assess_stream.read_canonical(spark, f"{folder}/out")
    expected = assessments.standardise(scores.where(~F.col("source_file").contains("-processed")))
    cols = expected.columns
    assert multiset(got.select(*cols).collect()) == multiset(expected.collect())
    counts = spark.read.parquet(f"{folder}/out/qc_counts")
    assert counts.agg(F.sum("rows")).first()[0] == expected.count()


def test_accommodation_stream_counts(spark, sf0001, folder):
    acc = read_table(spark, sf0001, "test_accommodations").withColumn(
        "_chunk", (F.col("accommodation_row_id") % 3).cast("int"))
    for c in range(3):
        acc.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.parquet(f"{folder}/landing/c{c}")
        q = acc_stream.start_daily_counts(spark, f"{folder}/landing/*", acc.drop("_chunk").schema,
                                          f"{folder}/updates", f"{folder}/ck")
        q.awaitTermination()
    got = acc_stream.daily_counts(spark, f"{folder}/updates")
    src = acc.where(F.col("last_changed").isNotNull())
    expected = src.groupBy(F.to_date("last_changed").alias("change_day"), "district_accommodation_id").agg(
        F.count(F.lit(1)).alias("assignments"), F.countDistinct("student_id").alias("students"))
    assert multiset(got.collect()) == multiset(expected.select(*got.columns).collect())


def test_latest_scores_stream_equals_batch(spark, sf0001, folder):
    scores = read_table(spark, sf0001, "score_deliveries")
    # Land files newest first, so late files arrive after newer results.
    groups = scores.groupBy("source_file").agg(F.max("received_at").alias("r")).orderBy(F.desc("r")).collect()
    for n, g in enumerate(groups):
        scores.where(F.col("source_file") == g.source_file).coalesce(1).write.parquet(f"{folder}/landing/f{n:04d}")
        if n % 3 == 2:
            score_stream.start_latest_scores(spark, f"{folder}/landing/*", scores.schema, f"{folder}/u",
                                             f"{folder}/ck").awaitTermination()
    score_stream.start_latest_scores(spark, f"{folder}/landing/*", scores.schema, f"{folder}/u",
                                     f"{folder}/ck").awaitTermination()
    got = score_stream.current_scores(spark, f"{folder}/u")
    expected = score_stream.latest_results(scores)
    assert multiset(got.collect()) == multiset(expected.select(*got.columns).collect())


def test_command_line_reassign_and_purge(spark, sf0001, folder):
    from rosterflow.cli import main
    audit = main(["reassign", "--tables", sf0001, "--output", f"{folder}/r", "--from", "1", "--to", "100000",
                  "--date", "2026-04-08", "--types", "77,79,84", "--changed-by", "247847"])
    assert audit["target_after"] == audit["target_before"] + audit["matched_before"]
    assert audit["rows_after"] == audit["rows_before"]
    counts = main(["purge", "--tables", sf0001, "--output", f"{folder}/p", "--accommodation", "1",
                   "--day", "2025-02-18"])
    total = read_table(spark, sf0001, "test_accommodations").count()
    assert counts["removed"] + counts["remaining"] == total


def test_spell_job_from_landing_folder(spark, sf0001, folder):
    deliveries = read_table(spark, sf0001, "spell_deliveries")
    headers = {v: k for k, v in spells.SPELL_FILE_HEADERS.items()}
    files = deliveries.select("source_file", "file_modified").distinct().orderBy("file_modified").collect()
    for f in files:
        rows = (deliveries.where(F.col("source_file") == f.source_file).orderBy("line_no")
                .select(*[F.col(k).alias(v) for k, v in headers.items()]).toPandas())
        # Missing values are written as the delivery's own tokens.
        rows.fillna("NA").to_csv(os.path.join(folder, f.source_file), index=False)
        stamp = f.file_modified.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(os.path.join(folder, f.source_file), (stamp, stamp))
    out = spells.run_spell_job(spark, os.path.join(folder, "*.csv"), dt.date(2026, 7, 1), "ca-district",
                               os.path.join(folder, "out.csv"))
    got = read_csv_extract(spark, out)
    expected = spells.spell_job(spark, sf0001)
    assert got.count() == expected.count()
    exp = {r.local_student_id: r.spell_status for r in expected.collect()}
    assert {r.local_student_id: r.spell_status for r in got.collect()} == {k: v or "" for k, v in exp.items()}


def test_history_job_from_delivered_files(spark, sf0001, folder):
    students = read_table(spark, sf0001, "sis_students").drop("line_no")
    hist = read_table(spark, sf0001, "lep_history").drop("line_no")
    back_s = {v: k for k, v in history.STUDENT_FILE_HEADERS.items()}
    back_h = {v: k for k, v in history.HISTORY_FILE_HEADERS.items()}
    to_csv(students.select(*[F.col(c).alias(back_s.get(c, c)) for c in students.columns]),
           os.path.join(folder, "students.csv"))
    to_csv(hist.select(*[F.col(c).alias(back_h.get(c, c)) for c in hist.columns]),
           os.path.join(folder, "history.csv"))
    out = history.run_history_job(spark, os.path.join(folder, "students.csv"), os.path.join(folder, "history.csv"),
                                  dt.date(2026, 7, 1), "tx-district")
    assert out.endswith("students-processed.csv")
    got = read_csv_extract(spark, out)
    assert got.count() == history.history_job(spark, sf0001).count()


def test_assessment_job_from_files(spark, sf0001, folder):
    scores = read_table(spark, sf0001, "score_deliveries")
    headers = assessments.ORAL_FILE_HEADERS
    names = [r.source_file for r in scores.select("source_file").distinct().collect()]
    for n, name in enumerate(names):
        cols = list(headers)
        if n % 2:
            cols = cols[::-1]  # the column order differs between files
        pdf = scores.where(F.col("source_file") == name).orderBy("line_no").select(
            *[F.col(c).alias(headers[c]) for c in cols]).toPandas()
        pdf.to_csv(os.path.join(folder, name), index=False)
    out = assessments.run_assessment_job(spark, os.path.join(folder, "*.csv"),
                                         os.path.join(sf0001, "student_registry.parquet"),
                                         os.path.join(folder, "out"), "tx-district")
    got = spark.read.parquet(out["canonical"])
    expected = assessments.assessment_job(spark, sf0001)
    assert multiset(got.select(*expected.columns).collect()) == multiset(expected.collect())
    counts = spark.read.parquet(out["counts"])
    assert counts.agg(F.sum("rows")).first()[0] == expected.count()


def test_roster_merge_keeps_students_without_student_user(spark):
    # Made-up roster rows for the test.
    demo = spark.createDataFrame([("001", "Ann", 1), ("002", "Bo", 2), ("001", "Ann resent", 3)],
                                 "sourced_id string, given_name string, line_no long")
    supp = spark.createDataFrame([("001", "1", None, "Spanish", "Spanish", "2026-06-28", "Yes", 1)],
                                 "per_id string, lep_status string, parent_permission_code string, "
                                 "home_language string, student_language string, date_enrolled_district string, "
                                 "iep string, line_no long")
    users = spark.createDataFrame([("001", "student", "PK", "ann", 2), ("002", "teacher", "09,10", "bo", 1),
                                   ("002", "Student", "05", "bo2", 3)],
                                  "sourced_id string, role string, grades string, username string, line_no long")
    out = {r.sourced_id: r for r in roster.merge_roster(demo, supp, users, dt.date(2026, 7, 1)).collect()}
    assert set(out) == {"001", "002"}
    assert out["001"].given_name == "Ann" and out["001"].eb_status == "EB" and out["001"].custom_list_ee == "Yes"
    assert (out["002"].role, out["002"].grades, out["002"].username) == (None, None, None)
    assert out["002"].eb_status == "Never Identified" and out["002"].days_in_district == "Beyond 4 Weeks"


def test_assessment_stream_redoes_an_uncommitted_batch_once(spark, sf0001, folder):
    scores = read_table(spark, sf0001, "score_deliveries")
    registry = read_table(spark, sf0001, "student_registry")
    for n, _, land in _land(scores, "source_file", "received_at", f"{folder}/landing"):
        land()
    args = (spark, f"{folder}/landing/*", scores.schema, registry, f"{folder}/out", f"{folder}/ck", "tx-district")
    assess_stream.start_assessment_stream(*args, files_per_batch=3).awaitTermination()
    commits = sorted(int(n) for n in os.listdir(f"{folder}/ck/commits") if n.isdigit())
    # As if the job had died after writing the last batch's rows but before committing it.
    os.remove(f"{folder}/ck/commits/{commits[-1]}")
    crc = f"{folder}/ck/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    assess_stream.start_assessment_stream(*args, files_per_batch=3).awaitTermination()
    got = assess_stream.read_canonical(spark, f"{folder}/out")
    expected = assessments.standardise(scores.where(~F.col("source_file").contains("-processed")))
    assert multiset(got.select(*expected.columns).collect()) == multiset(expected.collect())


def test_accommodation_stream_redoes_an_uncommitted_batch_once(spark, sf0001, folder):
    acc = read_table(spark, sf0001, "test_accommodations")
    chunked = acc.withColumn("_chunk", (F.col("accommodation_row_id") % 4).cast("int"))
    for c in range(4):
        chunked.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.parquet(f"{folder}/landing/c{c}")
    args = (spark, f"{folder}/landing/*", acc.schema, f"{folder}/updates", f"{folder}/ck")
    acc_stream.start_daily_counts(*args, files_per_batch=1).awaitTermination()
    last = max(int(n) for n in os.listdir(f"{folder}/ck/commits") if n.isdigit())
    # As if the job had died after writing the last batch's updates but before committing it.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{folder}/ck/commits/{name}"):
            os.remove(f"{folder}/ck/commits/{name}")
    acc_stream.start_daily_counts(*args, files_per_batch=1).awaitTermination()
    got = acc_stream.daily_counts(spark, f"{folder}/updates")
    src = acc.where(F.col("last_changed").isNotNull())
    expected = src.groupBy(F.to_date("last_changed").alias("change_day"), "district_accommodation_id").agg(
        F.count(F.lit(1)).alias("assignments"), F.countDistinct("student_id").alias("students"))
    assert multiset(got.collect()) == multiset(expected.select(*got.columns).collect())


def test_command_line_bulk_corrections(spark, sf0001, folder):
    from rosterflow.cli import main
    moved = main(["bulk-reassign", "--tables", sf0001, "--output", f"{folder}/r"])
    assert moved["output"] == f"{folder}/r" and moved["rows_moved"] > 0
    removed = main(["bulk-purge", "--tables", sf0001, "--output", f"{folder}/p"])
    kept = spark.read.parquet(f"{folder}/p/test_accommodations").count()
    backup = spark.read.parquet(f"{folder}/p/backup").select("accommodation_row_id").distinct().count()
    assert kept + backup == read_table(spark, sf0001, "test_accommodations").count()
    per_ticket = spark.read.parquet(f"{folder}/p/removed_per_ticket").collect()
    assert removed["removed"] == sum(r.removed for r in per_ticket) >= backup


def test_upsert_rerun_of_a_delivery_changes_nothing(spark, sf0001, folder):
    deliveries = read_table(spark, sf0001, "spell_deliveries")
    classified = spells.classify_each_delivery(deliveries)
    order = [r.source_file for r in spells.delivery_order(deliveries).orderBy("delivery_no").collect()]
    table = f"{folder}/current"
    for name in order:
        current = spells.upsert_current_status(spark, table, classified.where(F.col("source_file") == name))
    before = multiset(current.collect())
    again = spells.upsert_current_status(spark, table, classified.where(F.col("source_file") == order[-1]))
    assert multiset(again.collect()) == before
    older = spells.upsert_current_status(spark, table, classified.where(F.col("source_file") == order[0]))
    assert multiset(older.collect()) == before


def test_roster_job_from_the_delivered_archive(spark, sf0001, folder):
    import zipfile
    tables = {n: read_table(spark, sf0001, n).orderBy("line_no").drop("line_no").toPandas()
              for n in ("roster_demographics", "roster_users", "lep_supplement")}
    with zipfile.ZipFile(os.path.join(folder, "export.zip"), "w") as archive:
        for member, name in (("demographics.csv", "roster_demographics"), ("users.csv", "roster_users")):
            archive.writestr(member, tables[name].rename(columns={"sourced_id": "sourcedId"}).to_csv(index=False))
    supplement = os.path.join(folder, "supplement.csv")
    tables["lep_supplement"].rename(columns=str.upper).to_csv(supplement, index=False)
    out = roster.run_roster_archive_job(spark, os.path.join(folder, "export.zip"), supplement, os.path.join(folder, "out"),
                                        dt.date(2026, 7, 1), "tx-district")
    expected = roster.roster_job(spark, sf0001)
    assert len(expected.columns) == 18
    got = read_csv_extract(spark, out).select(*expected.columns)
    text = lambda rows: multiset([tuple(v or "" for v in r) for r in rows])
    assert text(got.collect()) == text(expected.collect())


def test_missing_ids_are_one_student_and_other_columns_pass(spark, folder):
    """Made-up delivery: ids that are missing-value tokens, columns the job does not name, and a quoted line break."""
    import zipfile
    archive, supplement = os.path.join(folder, "export.zip"), os.path.join(folder, "supplement.csv")
    with zipfile.ZipFile(archive, "w") as out:
        out.writestr("demographics.csv", 'given_name,sourcedId,homeRoom\n"Ana\nMaria",NA,12\nLater,,13\nBo,7,14\n')
        out.writestr("users.csv", "sourcedId,role,grades,username,seat\nNA,student,PK,ana,3\n7,teacher,01,bo,4\n")
    with open(supplement, "w") as out:
        out.write("PER_ID,LEP_STATUS,PARENT_PERMISSION_CODE,HOME_LANGUAGE,STUDENT_LANGUAGE,DATE_ENROLLED_DISTRICT,IEP\n"
                  "n/a,1,A,Spanish,Spanish,2026-06-01,Yes\n")
    rows = roster.roster_from_archive(spark, archive, supplement, dt.date(2026, 7, 1)).collect()
    got = {r.sourced_id: (r.given_name, r.home_room, r.seat, r.username, r.eb_status, r.custom_list_ee) for r in rows}
    assert got == {None: ("Ana\nMaria", "12", "3", "ana", "EB", "Yes"), "7": ("Bo", "14", None, None, "Never Identified", None)}


def test_history_of_students_without_id(spark):
    """Made-up rows: the student without an id gets the history without one, but no common start and end dates."""
    students = spark.createDataFrame([(None, "3", 1), ("5", "4", 2)], "local_student_id string, grade string, line_no long")
    for name in [*history.STALE_COLUMNS, "native_language", "dyslexia_identified", "dyslexia_dismissal_date", "student_status", "campus"]:
        students = students.withColumn(name, F.lit(None).cast("string"))
    past = spark.createDataFrame([(None, "2020-01-01", "2021-01-01", "E", 1)],
                                 "local_student_id string, lep_start_date string, lep_end_date string, parent_permission_codes string, line_no long")
    for name in ("first_entry_dt", "years_in_us_schools", "bil_lote_credit_met_date", "home_lang", "refused_services", "lep_status", "program_participation"):
        past = past.withColumn(name, F.lit(None).cast("string"))
    rows = history.history_job_frame(students, past).collect()
    assert [(r.local_student_id, r.lep_status_derived, r.lep_start_min, r.lep_end_effective) for r in rows] == [(None, "ELL", None, None)]
