"""Selected neighbours equal a full sort of all scores, with ties, copies and incomplete vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark import TaskContext

from rosterflow.llm.exact_topk import blocks, scored, top_by_inner_product, whole_vectors


def brute_force(rows, queries, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in whole:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("size,spread", [(300, 1), (12, 1), (200, 5000)])
def test_equals_full_sort(spark, size, spread):
    rng = random.Random(size)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.3, 0.7]) * spread for _ in range(8)]) for i in range(size)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)]  # many copies of one vector
    rows += [(2000, None), (2001, [1.0, None] * 4), (2002, [float("nan")] * 8), (2020, [float("inf")] * 8)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = top_by_inner_product(df, df.where("vec_id % 20 = 0"), 20).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, [i for i, _ in rows if i % 20 == 0], 20)


def test_fewer_than_asked_and_empty(spark):
    df = spark.createDataFrame([(0, [0.5, 0.5]), (1, [0.1, 0.9]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    got = top_by_inner_product(df, df.where("vec_id = 0"), 20).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert top_by_inner_product(df.limit(0), df, 20).count() == 0


def test_scoring_is_spread_over_tasks(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.createDataFrame([(i, [i % 7 / 7, i % 5 / 5]) for i in range(400)], "vec_id long, embedding array<double>")
        other = blocks(whole_vectors(df.where("vec_id % 20 = 0"), "vec_id", "embedding", 64))
        use = lambda scores, ids, q_id: {"task": np.full(1, TaskContext.get().partitionId())}
        tasks = scored(blocks(whole_vectors(df, "vec_id", "embedding", 64).repartition(6)), other, (), np.dtype(np.float64), use, "task bigint")
        assert tasks.distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
