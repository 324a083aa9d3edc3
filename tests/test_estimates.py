"""Approximate statistics, the learned level model, fuzzy matching and the score import."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from rosterflow.plans import identity, model, reports, scores
from rosterflow.sources.tables import read_table


def test_quartiles_within_one_percent_rank(spark, sf001):
    got = {r.assessment_type_id: r for r in reports.approx_score_quartiles(spark, sf001).collect()}
    tests = read_table(spark, sf001, "student_tests").where(F.col("scale_score").isNotNull()).toPandas()
    for type_id, grp in tests.groupby("assessment_type_id"):
        values = np.sort(grp.scale_score.to_numpy())
        n = len(values)
        row = got[type_id]
        assert row.scored == n
        for p, v in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            below = np.searchsorted(values, v, side="left")
            at_most = np.searchsorted(values, v, side="right")
            assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n


def test_distinct_testers_within_five_percent(spark, sf001):
    got = reports.approx_distinct_testers(spark, sf001)
    tests = read_table(spark, sf001, "student_tests")
    year = (F.year("assessment_date") - F.when(F.month("assessment_date") < 8, 1).otherwise(0)).cast("int")
    exact = tests.groupBy(year.alias("school_year"), "assessment_type_id").agg(
        F.countDistinct("student_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = got.join(exact, ["school_year", "assessment_type_id"]).collect()
    assert len(joined) == got.count() == exact.count()
    for r in joined:
        assert r.rows == r.n
        assert abs(r.students_estimate - r.exact) <= 0.05 * r.exact


def test_level_model_held_out_accuracy(spark, sf001):
    tests = read_table(spark, sf001, "student_tests")
    train, held = tests.randomSplit([0.8, 0.2], seed=11)
    predictions = model.predict_levels(model.train_level_model(train), held)
    scored = predictions.join(held.select("test_row_id", "performance_level"), "test_row_id")
    labelled = scored.where(F.col("performance_level").isNotNull())
    accuracy = labelled.agg(F.avg((F.col("predicted_level") == F.col("performance_level")).cast("double"))).first()[0]
    assert accuracy >= 0.9
    assert {r[0] for r in predictions.select("predicted_level").distinct().collect()} <= set(model.LEVELS)
    assert predictions.count() == held.where(F.col("scale_score").isNotNull()).count()


def test_fuzzy_pairs_find_misspellings(spark):
    # Made-up registry records for the test.
    b = dt.date(2012, 5, 1)
    rows = [(1, "Maria", "Gonzalez", b), (2, "María", "Gonzales", b), (3, "Mariah", "Smith", b),
            (4, "Lee", "Chen", b), (5, "Chen", "Lee", b), (6, "Maria", "Gonzalez", dt.date(2011, 1, 1)),
            (7, "Sam", "Okafor", None), (8, "Sam", "Okafor", None)]
    reg = spark.createDataFrame(rows, "student_id long, given_name string, family_name string, birth_date date")
    pairs = {(r.student_id_a, r.student_id_b) for r in identity.fuzzy_pairs(reg).collect()}
    assert (1, 2) in pairs and (4, 5) in pairs
    assert (1, 3) not in pairs and (1, 6) not in pairs and (7, 8) not in pairs


def test_fuzzy_pairs_miss_none_above_the_threshold(spark):
    # Made-up registry records: transliterated names, and random ones compared with all others of the date.
    rng, b = random.Random(3), dt.date(2012, 5, 1)
    names = [("Catherine", "Cramer"), ("Katherine", "Kramer"), ("hara", "nene"), ("haka", "yene")]
    names += [("".join(rng.choice("aen") for _ in range(rng.randint(0, 5))), "".join(rng.choice("aen") for _ in range(rng.randint(0, 5))))
              for _ in range(300)]
    reg = spark.createDataFrame([(i, g, f, b) for i, (g, f) in enumerate(names)],
                                "student_id long, given_name string, family_name string, birth_date date")
    full = reg.selectExpr("student_id id", "lower(concat(given_name, ' ', family_name)) n", "lower(concat(family_name, ' ', given_name)) s")
    full.createOrReplaceTempView("full_names")
    expected = {tuple(r) for r in spark.sql("""SELECT a.id, b.id FROM full_names a JOIN full_names b ON a.id < b.id
        WHERE greatest(1 - levenshtein(a.n, b.n) / greatest(length(a.n), length(b.n)),
                       1 - levenshtein(a.s, b.n) / greatest(length(a.s), length(b.n))) >= 0.75""").collect()}
    got = [(r.student_id_a, r.student_id_b) for r in identity.fuzzy_pairs(reg).collect()]
    assert {(0, 1), (2, 3)} <= expected and set(got) == expected and len(got) == len(expected)


def test_fuzzy_pairs_shuffle_records_once_and_split_frequent_dates(spark, monkeypatch):
    # Made-up registry records of one birth date.
    rng = random.Random(6)
    names = [("".join(rng.choices("aeln", k=4)), "".join(rng.choices("aeln", k=5))) for _ in range(300)]
    reg = spark.createDataFrame([(i, g, f, dt.date(2012, 5, 1)) for i, (g, f) in enumerate(names)],
                                "student_id long, given_name string, family_name string, birth_date date")
    whole = identity.fuzzy_pairs(reg)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning(_day") <= 2
    monkeypatch.setattr(identity, "BLOCK_RECORDS", 40)
    split = identity.fuzzy_pairs(reg).collect()
    assert len(split) > 50 and sorted(split) == sorted(whole.collect())


def test_score_import_appends_only_new_rows(spark, sf001):
    tests = read_table(spark, sf001, "student_tests")
    fresh, rejected = scores.import_rows(read_table(spark, sf001, "score_deliveries"),
                                         read_table(spark, sf001, "student_registry"), tests)
    merged = scores.merge_import(tests, fresh)
    n_fresh = fresh.count()
    assert merged.count() == tests.count() + n_fresh
    assert merged.select("test_row_id").distinct().count() == merged.count()
    again, _ = scores.import_rows(read_table(spark, sf001, "score_deliveries"),
                                  read_table(spark, sf001, "student_registry"), merged)
    assert again.count() == 0
    assert rejected.where(F.col("student_id").isNotNull() & F.col("assessment_date").isNotNull()).count() == 0
