"""Marginals equal a sum over all labellings; held-out toxic documents score high and clean ones low."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np

from rosterflow.llm.toxicity import BEGINNINGS, Field, document_toxicity, train_field, with_toxicity


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(2)
    field = Field({}, np.zeros(5), rng.normal(size=(2, 2)), (1, 0))
    first = np.array([0, 3, 3, 8, 9])
    odds = rng.normal(size=9) * 2
    toxic, pairs = field.marginals(odds, first)
    expected_pairs = np.zeros((2, 2))
    for a, b in zip(first, first[1:]):
        total, marks = 0.0, np.zeros(b - a)
        own_pairs = np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            weight = np.exp(sum(o for o, y in zip(odds[a:b], labels) if y)
                            + sum(field.follow[i, j] for i, j in zip((0, *labels), labels)))
            total += weight
            marks += weight * np.array(labels)
            for i, j in zip((0, *labels), labels):
                own_pairs[i, j] += weight
        assert np.allclose(toxic[a:b], marks / total)
        expected_pairs += own_pairs / total
    assert np.allclose(pairs, expected_pairs)


def test_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    got = document_toxicity(spark, tables).join(truth, "doc_id").where("held_out").collect()
    caught = [r.predicted for r in got if r.toxic]
    wrong = [r.predicted for r in got if not r.toxic]
    assert len(caught) > 30 and np.mean(caught) > 0.9 and np.mean(wrong) < 0.02


def test_spans_odd_rows_and_nothing_to_learn(spark):
    # Made-up field: one known word.
    field = Field({"vile": 5.0}, np.array([-4.0, 2.0] + [0.0] * len(BEGINNINGS)), np.zeros((2, 2)), (1.0, 0.0))
    rows = [(None, None, 1), (1, "", 2), (2, "é Vile, vile! ok", 3), (3, "9 " * 50, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = {r.doc_id: r for r in with_toxicity(df, field).collect()}
    assert [(s.start, s.stop) for s in got[2].spans] == [(3, 13)] and got[2].score > got[1].score == got[None].score
    labels = spark.createDataFrame([(1, 0), (None, 1)], "doc_id long, toxic int")
    assert train_field(df, labels) is None and {r.score for r in with_toxicity(df, None).collect()} == {0.0}
    assert with_toxicity(df.limit(0), field).count() == 0


def test_words_inside_text_without_spaces(spark):
    """Made-up Chinese-like texts: random characters, with three chosen words (here neutral ones) in every toxic text."""
    rng = random.Random(5)
    common = [chr(c) for c in range(0x4E00, 0x4F00)]
    marks = ["龍龜龠", "鼎鼏", "齊齋齌齍"]
    rows, labels = [], []
    for i in range(1200):
        parts = ["".join(rng.choices(common, k=rng.randint(3, 60))) for _ in range(4)]
        toxic = i % 3 == 0
        rows.append((i, parts[0] + "".join(m + p for m, p in zip(marks, parts[1:])) if toxic else "".join(parts)))
        labels.append((i, int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    field = train_field(df, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = with_toxicity(df, field).collect()
    assert np.mean([r.score >= 0.5 for r in got if r.doc_id % 3 == 0]) > 0.98
    assert np.mean([r.score >= 0.5 for r in got if r.doc_id % 3]) < 0.01
    texts = dict(rows)
    found = {texts[r.doc_id].encode()[s.start:s.stop].decode() for r in got if r.doc_id % 3 == 0 for s in r.spans}
    assert all(any(m in f for f in found) for m in marks)
