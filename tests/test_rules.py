"""Hand-derived cases for the status rules, date parsing and the text helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterflow.functions import rules
from rosterflow.functions.dates import monitoring_year, parse_date, school_year
from rosterflow.functions.text import recode_level, strip_leading_zeros

D = dt.date


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_date_shapes(spark):
    values = ["2021-02-28", "2021-02-29", "2020-02-29", "9/1/2019", "09/01/2019", "2/30/2021", "13/45/2021",
              "TBD", " 2021-01-01", "2021-1-01", "12/31/2020", None, "2021-01-01 ", "1/1/21", "2021-01-01\n",
              "1/2/2021\n"]
    got = one_column(spark, values, parse_date)
    assert got == [D(2021, 2, 28), None, D(2020, 2, 29), D(2019, 9, 1), D(2019, 9, 1), None, None, None, None,
                   None, D(2020, 12, 31), None, None, None, None, None]


def test_strip_leading_zeros(spark):
    assert one_column(spark, ["01", "10", "00", "0", "PK", None, "09,10,11,12"], strip_leading_zeros) == \
        ["1", "10", "", "", "PK", None, "9,10,11,12"]


def test_recode_level(spark):
    assert one_column(spark, ["Intermediate", "Not Tested", None, "beginning", "Advanced"], recode_level) == \
        ["2 - Intermediate", "Not Tested", None, "beginning", "5 - Advanced"]


def test_monitoring_year_anniversaries(spark):
    got = one_column(spark, [D(2021, 3, 2), D(2021, 3, 1), D(2018, 3, 2), D(2018, 3, 1), None, D(2023, 1, 1)],
                     lambda c: monitoring_year(c, D(2022, 3, 1)), "date")
    assert got == ["Monitored_Year_1", "Monitored_Year_2", "Monitored_Year_4", "Fully_Exited", None,
                   "Monitored_Year_1"]


def test_monitoring_year_leap_day(spark):
    # 29 February 2020 has its first anniversary on 28 February 2021.
    got = one_column(spark, [D(2020, 2, 29)], lambda c: monitoring_year(c, D(2021, 2, 28)), "date")
    assert got == ["Monitored_Year_2"]


def test_school_year(spark):
    got = one_column(spark, [D(2024, 7, 31), D(2024, 8, 1), D(2025, 1, 15)], school_year, "date")
    assert got == [2023, 2024, 2024]


def test_roster_status(spark):
    rows = [("1", "A"), ("1", "C"), (None, "C"), (None, None), ("X", "A"), ("1", None), (" 1", None),
            ("0", None), ("F", "A"), ("S", None), ("3", None), ("4", None), ("5", None)]
    df = spark.createDataFrame(rows, "s string, p string")
    got = [r[0] for r in df.select(rules.roster_status(F.col("s"), F.col("p"))).collect()]
    assert got == ["EB", "Parent Denial", "Parent Denial", "Never Identified", None, "EB", None,
                   "Did Not Qualify", "Monitored_Year_1", "Monitored_Year_2", "Monitored_Year_3",
                   "Monitored_Year_4", "Exited_Monitored_Complete"]


def test_enrolment_week_bands(spark):
    rows = [("2022-02-22",), ("2022-02-21",), ("2022-02-01",), ("2022-01-31",), ("2022-03-05",), (None,),
            ("junk",)]
    df = spark.createDataFrame(rows, "d string")
    expr = rules.enrolment_week(F.lit("Never Identified"), F.lit("Spanish"), F.lit(None).cast("string"),
                                F.col("d"), D(2022, 3, 1))
    assert [r[0] for r in df.select(expr).collect()] == \
        ["Week 1", "Week 2", "Week 4", "Beyond 4 Weeks", "Week 1", "Beyond 4 Weeks", "Beyond 4 Weeks"]


def test_enrolment_week_needs_non_english(spark):
    df = spark.createDataFrame([("English", None), ("english", "English "), (None, None)], "h string, s string")
    expr = rules.enrolment_week(F.lit("Never Identified"), F.col("h"), F.col("s"), F.lit("2022-02-28"),
                                D(2022, 3, 1))
    assert [r[0] for r in df.select(expr).collect()] == [None, "Week 1", "Week 1"]


def _history_status(spark, **overrides):
    base = dict(exit=None, refused="FALSE", ppc=None, status="0", program=None, start=None, native="01",
                home="01", entry=None)
    base.update(overrides)
    schema = ("exit date, refused string, ppc string, status string, program string, start date, "
              "native string, home string, entry date")
    df = spark.createDataFrame([tuple(base.values())], schema)
    expr = rules.history_status(F.col("exit"), F.col("refused"), F.col("ppc"), F.col("status"), F.col("program"),
                                F.col("start"), F.col("native"), F.col("home"), F.col("entry"), D(2022, 3, 1))
    return df.select(expr).first()[0]


@pytest.mark.parametrize("overrides,expected", [
    (dict(entry=D(2021, 12, 31)), "TDNQ"),
    (dict(entry=D(2022, 1, 1)), "Action Required"),
    (dict(entry=None), "Lang Other than Eng or Blank"),
    (dict(entry=D(2022, 1, 1), status="1"), "ELL"),
    (dict(native="98", home=None), "Never Identified as EL"),
    (dict(ppc="3"), "TDNQ"),
    (dict(ppc="E"), "ELL"),
    (dict(ppc="G"), "Exited-Monitored"),
    (dict(refused="TRUE", ppc="E"), "Parent Denial"),
    (dict(refused="true"), "Lang Other than Eng or Blank"),
    (dict(exit=D(2021, 6, 1), refused="TRUE"), "Monitored_Year_1"),
    (dict(start=D(2020, 1, 1)), "ELL"),
    (dict(program="Student Participates in an ESL Program"), "ELL"),
])
def test_history_status_rules(spark, overrides, expected):
    assert _history_status(spark, **overrides) == expected


def test_years_in_school_and_services(spark):
    rows = [("TDNQ", "K", "3", None), ("ELL", "K", "3", None), ("ELL", "5", "9", None), ("Monitored_Year_2", "5", "9", "A"),
            ("ELL", "5", None, "A"), ("TDNQ", "5", "4", "3")]
    df = spark.createDataFrame(rows, "s string, g string, y string, p string")
    got = df.select(rules.years_in_school(F.col("s"), F.col("g"), F.col("y")),
                    rules.receiving_services(F.col("p"), F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("", "No"), ("N/A", "No"), ("9", "No"), ("", "No"), (None, "Yes"),
                                       ("", "Yes")]


def test_dyslexia_status(spark):
    rows = [("No", None), ("Yes", None), ("Yes", "2020-01-01"), ("Pending", None), (None, "x")]
    df = spark.createDataFrame(rows, "i string, d string")
    got = [r[0] for r in df.select(rules.dyslexia_status(F.col("i"), F.col("d"))).collect()]
    assert got == ["Not Dyslexic", "Dyslexic", "Not Dyslexic", "Pending", None]


def test_spell_status_and_final_code(spark):
    rows = [("Y", None, "A"), ("Y", None, None), ("Y", "2021-06-01", "C"), ("Y", "2021-06-01", "A"),
            ("y", None, "A"), (None, None, None), ("Y", "junk", "A")]
    df = spark.createDataFrame(rows, "d string, e string, p string")
    status = rules.spell_status(F.col("d"), F.col("e"), F.col("p"), D(2022, 3, 1))
    got = df.select(status.alias("s")).select("s", rules.final_permission_code(F.col("s"), F.lit("A"))).collect()
    assert [tuple(r) for r in got] == [("EB", "A"), ("EB", "A"), ("Parent Denial", "A"), ("Monitored_Year_1", " "),
                                       ("Non-EB", "A"), ("Non-EB", "A"), (None, "A")]


def test_early_education_flag(spark):
    rows = [("EB", "PK", "Yes"), ("EB", "PK", "No"), ("EB", "PK", "Y"), ("EB", "K", "Yes"), ("Never Identified", "PK", "Yes")]
    df = spark.createDataFrame(rows, "s string, g string, i string")
    got = [r[0] for r in df.select(rules.early_education_flag(F.col("s"), F.col("g"), F.col("i"))).collect()]
    assert got == ["Yes", "No", None, None, None]
