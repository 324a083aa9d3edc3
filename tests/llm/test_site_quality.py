"""Sparse sites lean on the level above, and held-out documents are judged rightly."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np

from rosterflow.llm.learning import held_out
from rosterflow.llm.site_quality import document_quality, judged_by_site, train_text


def test_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    got = document_quality(spark, tables).join(truth, "doc_id").where("held_out").collect()
    good, bad = ([r.predicted for r in got if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.2


def test_sites_shrink_to_the_level_above(spark):
    # Made-up sites of equal texts: one good, one bad, one with a single bad label, one unknown.
    sites = ["good"] * 200 + ["bad"] * 200 + ["one", "new", None]
    quality = [1] * 180 + [0] * 20 + [1] * 20 + [0] * 180 + [0]
    rows = [(i, "same words here", s, "p", 0) for i, s in enumerate(sites)] + [(None, None, "good", None, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, score int")
    labels = spark.createDataFrame(list(enumerate(quality)), "doc_id long, quality int")
    score = {r.doc_id: r.score for r in judged_by_site(df, labels, "host", "path").collect()}
    assert len(score) == len(rows) and score[0] > 0.8 > 0.2 > score[200]
    assert score[200] < score[400] <= score[401] and abs(score[401] - 0.5) < 0.05 and score[402] == score[401]
    assert {r.score for r in judged_by_site(df, labels.limit(0), "host", "path").collect()} == {0.5}
    assert judged_by_site(df.limit(0), labels, "host", "path").count() == 0


def test_words_of_the_text_count(spark):
    """Made-up texts of one site and equal statistics: only their words tell good from bad."""
    rng = random.Random(4)
    common = [f"w{i:03d}" for i in range(300)]
    rows = []
    for i in range(1500):
        own = [f"{'good' if i % 2 else 'poor'}{rng.randint(0, 5)}" for _ in range(4)]
        rows.append((i, " ".join(rng.sample(common, 40) + own), "site", "p"))
    df = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(r[0], r[0] % 2) for r in rows], "doc_id long, quality int")
    got = judged_by_site(df, labels, "host", "path").where(held_out()).collect()
    assert len(got) > 200 and np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in got]) > 0.97


def test_learning_takes_memory_for_a_slice_of_the_sample():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(rng.choices(words, k=2000)) for _ in range(600)]
    tracemalloc.start()
    weights = train_text(texts, np.arange(600) % 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights.any() and peak < 20 * sum(map(len, texts))
