"""Gradients equal finite differences, and held-out documents get their language."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from rosterflow.llm.language_id import Network, document_languages, train_network, with_language


def test_gradients_equal_finite_differences():
    network, rng = Network(["a", "b", "c"]), np.random.default_rng(1)
    network.weights = [w.astype(np.float64) for w in network.weights]
    letters = rng.integers(97, 100, (4, 5)).astype(np.uint8)
    shares = rng.dirichlet([1, 1, 1], 4)
    loss = lambda: -(network.evidence(letters) * shares).sum() / 4
    for weight, gradient in zip(network.weights, network.gradients(letters, shares)):
        for _ in range(4):
            at = (int(rng.integers(97, 100)) if len(weight) == 256 else int(rng.integers(len(weight))),
                  *(int(rng.integers(n)) for n in weight.shape[1:]))
            old, ends = weight[at], []
            for change in (1e-3, -1e-3):
                weight[at] = old + change
                ends.append(loss())
            weight[at] = old
            assert abs((ends[0] - ends[1]) / 2e-3 - gradient[at]) < 1e-4


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", F.length("text").alias("size"))
    got = document_languages(spark, tables).join(truth, "doc_id").where("held_out").collect()
    right = sum(r.lang == r.lang_pred for r in got)
    assert len(got) > 150 and right >= 0.95 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows_and_nothing_to_learn(spark):
    rows = [(None, "x", None, "en"), (1, None, None, None), (2, "", None, "en"), (3, "123 %&", "a", None), (4, "ab" * 9000, "a", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string, lang string")
    got = {r.doc_id: r.lang_pred for r in with_language(df, Network(["en", "fr"])).collect()}
    assert [got[i] for i in (1, 2, 3)] == ["und"] * 3 and got[4] in ("en", "fr") and len(got) == 5
    assert train_network(df.limit(0)) is None
    assert {r.lang_pred for r in with_language(df, None).collect()} == {"und"}


def test_language_without_spaces_is_learned(spark):
    # Made-up texts: each Chinese one is a single run of letters far longer than a word.
    rng = random.Random(8)
    signs, words = "的一是不了人我在有他这中大来上国个到说们", ["the", "house", "and", "river", "green", "walks", "over", "under"]
    rows = [(i, "zh", "".join(rng.choice(signs) for _ in range(200))) if i % 2 else
            (i, "en", " ".join(rng.choice(words) for _ in range(60))) for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    network = train_network(df)
    assert network.languages == ["en", "zh"]
    assert all(r.lang == r.lang_pred for r in with_language(df, network).collect())
