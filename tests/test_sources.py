"""File round trips: CSV deliveries as text, extracts, header drift, landing folders, zipped exports."""

from __future__ import annotations

import io
import os
import tempfile
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from rosterflow.functions.text import SPELL_NULL_TOKENS
from rosterflow.sources.delivery import (NoUnprocessedFiles, latest_file, scan_csv, scan_files_by_header,
                                         unprocessed_files)
from rosterflow.sources.sinks import processed_name, read_csv_extract, write_csv_extract
from rosterflow.sources.zipped import scan_zip_members


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="rosterflow-test-")


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_default_tokens_become_null(spark, folder):
    path = os.path.join(folder, "a.csv")
    write(path, 'id,v\n1,NA\n2,N/A\n3, \n4,\n5,"nan"\n6,x\n7, NA \n')
    got = {r.id: r.v for r in scan_csv(spark, path).collect()}
    assert got == {"1": None, "2": None, "3": " ", "4": None, "5": None, "6": "x", "7": " NA "}


def test_spell_tokens_keep_na_slash(spark, folder):
    path = os.path.join(folder, "s.csv")
    write(path, "id,v\n1,NA\n2, \n3,N/A\n4,nan\n5,NaN\n6,null\n7,  \n")
    got = {r.id: r.v for r in scan_csv(spark, path, tokens=SPELL_NULL_TOKENS).collect()}
    assert got == {"1": None, "2": None, "3": "N/A", "4": None, "5": "NaN", "6": "null", "7": "  "}


def test_row_order_follows_the_file(spark, folder):
    path = os.path.join(folder, "o.csv")
    write(path, "id\n" + "\n".join(str(n) for n in range(500)) + "\n")
    df = scan_csv(spark, path)
    got = [int(r.id) for r in df.orderBy("line_no").collect()]
    assert got == list(range(500))


def test_extract_round_trip_keeps_sentinels(spark, folder):
    rows = [("1", " ", None), ("2", "a,b", 'say "hi"'), ("3", "line\nbreak", ""), ("4", "N/A", "x")]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    path = write_csv_extract(df, os.path.join(folder, "out.csv"))
    back = {r.id: (r.a, r.b) for r in read_csv_extract(spark, path).collect()}
    assert back == {"1": (" ", ""), "2": ("a,b", 'say "hi"'), "3": ("line\nbreak", ""), "4": ("N/A", "x")}
    part = [f for f in os.listdir(path) if f.endswith(".csv")]
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in part)
    assert '"say ""hi"""' in text and text.startswith("id,a,b")


def test_files_mapped_by_their_own_header(spark, folder):
    write(os.path.join(folder, "f1.csv"), "Student_ID,Oral_Test_Date\n1,9/1/2020\n")
    write(os.path.join(folder, "f2.csv"), "Oral_Test_Date,Student_ID\n10/2/2021,2\n")
    df = scan_files_by_header(spark, [os.path.join(folder, "f1.csv"), os.path.join(folder, "f2.csv")])
    got = {r.Student_ID: (r.Oral_Test_Date, r.source_file) for r in df.collect()}
    assert got == {"1": ("9/1/2020", "f1.csv"), "2": ("10/2/2021", "f2.csv")}


def test_unprocessed_files_and_failure(spark, folder):
    write(os.path.join(folder, "a.csv"), "x\n1\n")
    write(os.path.join(folder, "a-processed.csv"), "x\n1\n")
    got = unprocessed_files(spark, os.path.join(folder, "*.csv"))
    assert [os.path.basename(p) for p in got] == ["a.csv"]
    other = tempfile.mkdtemp(prefix="rosterflow-test-")
    write(os.path.join(other, "b-processed.csv"), "x\n1\n")
    with pytest.raises(NoUnprocessedFiles):
        unprocessed_files(spark, os.path.join(other, "*.csv"))


def test_latest_file_by_modification_time(spark, folder):
    write(os.path.join(folder, "ELP_b.csv"), "x\n1\n")
    write(os.path.join(folder, "ELP_a.csv"), "x\n1\n")
    now = time.time()
    os.utime(os.path.join(folder, "ELP_b.csv"), (now - 100, now - 100))
    assert latest_file(spark, os.path.join(folder, "ELP_*.csv")).endswith("ELP_a.csv")


def test_processed_name():
    assert processed_name("/in/students.csv") == "/in/students-processed.csv"


def test_zip_members_read_in_parallel(spark, folder):
    for n in range(3):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("demographics.csv", f"sourced_id,given_name\n{n}a,Ann\n{n}b,NA\n")
            zf.writestr("users.csv", f"sourced_id,role\n{n}a,student\n")
            zf.writestr("other.csv", "x\n1\n")
        with open(os.path.join(folder, f"export_{n}.zip"), "wb") as f:
            f.write(buf.getvalue())
    df = scan_zip_members(spark, os.path.join(folder, "*.zip"), ["demographics.csv", "users.csv"],
                          ["sourced_id", "given_name", "role"])
    rows = {(r.member, r.sourced_id): (r.given_name, r.role, r.row_in_member) for r in df.collect()}
    assert len(rows) == 9
    assert rows[("demographics.csv", "1b")] == (None, None, 2)
    assert rows[("users.csv", "2a")] == (None, "student", 1)


def test_scan_csv_dates_parses_named_columns(spark, folder):
    from rosterflow.sources.delivery import scan_csv_dates
    import datetime as dt
    path = os.path.join(folder, "h.csv")
    write(path, "id,start,note\n1,9/1/2020,9/1/2020\n2,2021-02-30,x\n3,NA,y\n")
    got = {r.id: (r.start, r.note) for r in scan_csv_dates(spark, path, ["start"]).collect()}
    assert got == {"1": (dt.date(2020, 9, 1), "9/1/2020"), "2": (None, "x"), "3": (None, "y")}


def test_line_breaks_signs_in_names_and_long_headers(spark, folder):
    """Made-up files: a quoted line break, names with blanks, plus and percent signs, and a header over 64 KB."""
    names = ["Oral IPT Fall 2020_2021 (1).csv", "a+b%25.csv"]
    wide = '"' + "long\nname" * 8000 + '"'
    for name in names:
        with open(os.path.join(folder, name), "w") as out:
            out.write(f'id,v,{wide}\n1,"line\nbreak",x\n')
    paths = unprocessed_files(spark, os.path.join(folder, "*.csv"))
    rows = scan_files_by_header(spark, paths).select("id", "v", "source_file").collect()
    assert sorted(tuple(r) for r in rows) == sorted(("1", "line\nbreak", n) for n in names)
    assert latest_file(spark, os.path.join(folder, "a*.csv")).endswith("a+b%25.csv")


def test_only_files_with_line_breaks_in_values_are_read_whole(spark, folder):
    clean, broken = os.path.join(folder, "clean [1] 50%.csv"), os.path.join(folder, "broken+1.csv")
    with open(clean, "w") as out:
        out.write("id,v\n" + "".join(f'{n},"say ""{n}"""\n' for n in range(30_000)))
    with open(broken, "w") as out:
        out.write('id,v\n30000,"two\nlines"\n')
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        df = scan_csv(spark, os.path.join(folder, "*.csv"), file_name_column="source_file")
        rows = df.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.id: r.v for r in rows} == {**{str(n): f'say "{n}"' for n in range(30_000)}, "30000": "two\nlines"}
    assert {r.source_file for r in rows} == {"clean [1] 50%.csv", "broken+1.csv"}
    assert len({r.task for r in rows if r.source_file.startswith("clean")}) > 5
    assert [r.id for r in df.where("id < 30000").orderBy("line_no").collect()] == [str(n) for n in range(30_000)]
