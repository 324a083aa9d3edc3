"""Consolidation and ordering operators: hand-derived cases and properties."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterflow.operators.consolidate import best_valid_value, first_row_per_key, last_row_per_key, priority_union
from rosterflow.operators.joins import left_join_suffixed
from rosterflow.operators.ordering import forward_fill, global_position
from rosterflow.plans.history import reduce_history
from rosterflow.plans.spells import collapse_spells

HISTORY_SCHEMA = ("local_student_id string, lep_start_date string, lep_end_date string, first_entry_dt string, "
                  "years_in_us_schools string, bil_lote_credit_met_date string, home_lang string, "
                  "refused_services string, parent_permission_codes string, lep_status string, "
                  "program_participation string, line_no long")


def history_rows(spark, rows):
    full = [(r.get("id", "a"), r.get("start"), r.get("end"), r.get("entry"), r.get("yuss"), r.get("credit"),
             None, "FALSE", None, None, None, n) for n, r in enumerate(rows, start=1)]
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def test_first_and_last_row_per_key(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z"), ("a", 2, None)], "k string, o long, v string")
    assert {r.k: r.v for r in first_row_per_key(df, "k", "o").collect()} == {"a": "y", "b": "z"}
    assert {r.k: r.v for r in last_row_per_key(df, "k", "o").collect()} == {"a": "x", "b": "z"}


def test_first_row_is_idempotent(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2)], "k string, o long")
    once = first_row_per_key(df, "k", "o")
    assert sorted(once.collect()) == sorted(first_row_per_key(once, "k", "o").collect())


def test_best_valid_value_compares_text(spark):
    df = spark.createDataFrame([("a", "10"), ("a", "9"), ("a", "Blank - Not Applicable"), ("a", None)], "k string, v string")
    out = df.groupBy("k").agg(best_valid_value(F.col("v"), ["Blank - Not Applicable"]).alias("b")).first()
    assert out.b == "9"


def test_earliest_entry_is_the_oldest(spark):
    h = history_rows(spark, [dict(entry="2019-08-20"), dict(entry="2017-08-21"), dict(entry=None)])
    assert reduce_history(h).first().entry_date_min == dt.date(2017, 8, 21)


def test_effective_exit_date_cases(spark):
    cases = [
        ([dict(start="2018-09-01", end="2020-06-01")], dt.date(2020, 6, 1)),
        ([dict(start="2018-09-01", end="2020-06-01"), dict(start="2021-01-10")], None),
        ([dict(start="2020-06-01", end="2020-06-01")], None),
        ([dict(end="2020-06-01")], None),
    ]
    for rows, expected in cases:
        assert reduce_history(history_rows(spark, rows)).first().lep_end_effective == expected


def test_credit_flag_reads_first_row(spark):
    r = reduce_history(history_rows(spark, [dict(credit=None), dict(credit="2021-05-01")])).first()
    assert (r.bil_credit_flag, r.bil_credit_date_first, r.bil_lote_credit_met_date) == ("N", None, "2021-05-01")


SPELL_SCHEMA = ("local_student_id string, race string, start_date string, end_date string, "
                "years_in_us_schools string, elp_designation string, parent_permission_code string, line_no long")


def test_current_spell_prefers_open_spell(spark):
    rows = [("s", None, "2019-01-01", None, "3", "Y", "A", 1), ("s", None, "2019-02-01", "2020-06-01", "4", "Y", "C", 2)]
    out = collapse_spells(spark.createDataFrame(rows, SPELL_SCHEMA)).first()
    assert (out.spell_end, out.spell_yuss, out.spell_ppc, out.spell_line_no) == (None, "3", "A", 1)


def test_start_max_compares_text(spark):
    rows = [("s", None, "9/1/2019", "x", "1", "Y", "A", 1), ("s", None, "10/1/2021", "y", "1", "Y", "A", 2)]
    assert collapse_spells(spark.createDataFrame(rows, SPELL_SCHEMA)).first().spell_start_max == "9/1/2019"


def test_unstarted_row_loses_to_started_row(spark):
    rows = [("s", "R1", None, None, "1", "N", "A", 1), ("s", "R2", "2020-01-01", None, "2", "Y", "A", 2)]
    out = collapse_spells(spark.createDataFrame(rows, SPELL_SCHEMA)).first()
    assert (out.race, out.start_date) == ("R2", "2020-01-01")


def test_priority_union(spark):
    a = spark.createDataFrame([("k", 5, "first")], "k string, o long, v string")
    b = spark.createDataFrame([("k", 1, "second"), ("m", 2, "only")], "k string, o long, v string")
    got = {r.k: r.v for r in priority_union([a, b], "k", "o").collect()}
    assert got == {"k": "first", "m": "only"}


def test_left_join_suffixes_overlap(spark):
    left = spark.createDataFrame([("1", "a")], "id string, d string")
    right = spark.createDataFrame([("1", "b"), ("1", "c")], "id string, d string")
    out = left_join_suffixed(left, right, "id", "id")
    assert out.columns == ["id", "d_x", "d_y"] and out.count() == 2


def test_forward_fill_across_keys(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", None)], "line_no long, k string, race string")
    got = [r.race for r in forward_fill(df, "race", [F.col("line_no")]).orderBy("line_no").collect()]
    assert got == [None, "x", "x"]


def _brute_fill(values):
    out, last = [], None
    for v in values:
        last = v if v is not None else last
        out.append(last)
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_forward_fill_does_not_depend_on_partitions(spark, values, parts):
    rows = [(n, v) for n, v in enumerate(values)]
    random.Random(parts).shuffle(rows)
    df = spark.createDataFrame(rows, "line_no long, race string").repartition(parts)
    got = [r.race for r in forward_fill(df, "race", [F.col("line_no")], partitions=parts).orderBy("line_no").collect()]
    assert got == _brute_fill(values)


def test_forward_fill_within_groups(spark):
    rows = [("f1", 1, "a"), ("f1", 2, None), ("f2", 3, None), ("f2", 4, "b"), ("f2", 5, None)]
    df = spark.createDataFrame(rows, "file string, line_no long, race string")
    out = forward_fill(df, "race", [F.col("file"), F.col("line_no")], within=["file"], partitions=3)
    assert [r.race for r in out.orderBy("line_no").collect()] == ["a", "a", None, "b", "b"]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=5)), min_size=1, max_size=50),
       st.integers(min_value=1, max_value=6))
def test_global_position_is_a_dense_order(spark, keys, parts):
    rows = [(n, k) for n, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "line_no long, k int").repartition(parts)
    out = global_position(df, [F.col("k").asc_nulls_last(), F.col("line_no")], partitions=parts)
    got = [r.line_no for r in out.orderBy("position").collect()]
    expected = [n for n, _ in sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))]
    assert got == expected
    assert sorted(r.position for r in out.collect()) == list(range(1, len(keys) + 1))


def test_left_join_null_safe_matches_missing_keys(spark):
    from rosterflow.operators.joins import left_join
    left = spark.createDataFrame([(None, "l1"), ("a", "l2")], "k string, lv string")
    right = spark.createDataFrame([(None, "r1"), ("a", "r2"), ("a", "r3")], "k string, rv string")
    assert left_join(left, right, "k", null_safe=True).count() == 3
    plain = {(r.k, r.rv) for r in left_join(left, right, "k").collect()}
    assert plain == {(None, None), ("a", "r2"), ("a", "r3")}


def test_lookup_first_has_no_fan_out(spark):
    from rosterflow.operators.joins import lookup_first
    base = spark.createDataFrame([("a", 2, "b2"), ("a", 1, "b1")], "k string, line_no long, bv string")
    look = spark.createDataFrame([("a", 5, "x"), ("a", 3, "y")], "id string, line_no long, lv string")
    out = lookup_first(base, [(look, "id")], "k", "line_no").collect()
    assert [(r.k, r.bv, r.lv) for r in out] == [("a", "b1", "y")]


def test_group_min_and_max(spark):
    from rosterflow.operators.consolidate import group_max, group_min
    df = spark.createDataFrame([("a", 3), ("a", None), ("a", 1), (None, 7)], "k string, v int")
    got = {(r.k, r.mn, r.mx) for r in df.select("k", group_min(F.col("v"), "k").alias("mn"),
                                                 group_max(F.col("v"), "k").alias("mx")).collect()}
    assert got == {("a", 1, 3), (None, None, None)}


def test_column_helpers(spark):
    import pytest
    from rosterflow.operators.columns import (drop_columns, format_date, mask_unless, not_in, older_than,
                                              rename_columns, select_columns)
    df = spark.createDataFrame([("a", dt.date(2022, 1, 1), 1), (None, None, 2), ("b", dt.date(2021, 12, 31), 3)],
                               "v string, d date, n int")
    got = df.select(not_in(F.col("v"), ["a"]).alias("keep"), mask_unless(F.col("n") > 1, F.col("v")).alias("m"),
                    format_date(F.col("d")).alias("t"), older_than(F.col("d"), dt.date(2022, 3, 1), 60).alias("o"))
    assert [tuple(r) for r in got.collect()] == [(False, None, "2022-01-01", False), (True, None, None, None),
                                                 (True, "b", "2021-12-31", True)]
    spaced = rename_columns(df, {"v": "Years in U.S. Schools", "missing": "x"})
    assert select_columns(spaced, ["Years in U.S. Schools"]).columns == ["Years in U.S. Schools"]
    with pytest.raises(ValueError):
        drop_columns(df, ["v", "not_there"])
    assert drop_columns(df, ["v"]).columns == ["d", "n"]


def test_build_session_keeps_settings_already_made(spark):
    from rosterflow.session import build_session
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    try:
        spark.conf.set(key, "64m")
        session = build_session()
        assert session.conf.get(key) == "64m"
        assert session.sparkContext.getCheckpointDir()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
