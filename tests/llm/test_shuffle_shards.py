"""Shards are even, gapless, reproducible and the same however the input is split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterflow.llm.shuffle_shards import feistel, permuted, shuffle_into_shards


@pytest.mark.parametrize("bits", [1, 2, 5, 8])
def test_network_is_one_to_one(spark, bits):
    df = spark.range(2 ** bits).select(feistel(F.col("id"), bits, 3).alias("x"))
    assert sorted(r.x for r in df.collect()) == list(range(2 ** bits))


@pytest.mark.parametrize("rows", [1, 2, 3, 129, 1000])
def test_walk_stays_inside_the_table(spark, rows):
    df = spark.range(rows).select(permuted(F.col("id"), rows, 3).alias("x"))
    assert sorted(r.x for r in df.collect()) == list(range(rows))


def test_even_shards_with_nulls_and_repeated_rows(spark):
    # Made-up rows: null and repeated keys, clashing column names.
    rows = [(None, "a", 1)] * 3 + [(7, None, 2)] * 5 + [(i, "x", 3) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, shard string, number int").withColumnRenamed("shard", "text")
    first = shuffle_into_shards(df, "doc_id", 16)
    again = shuffle_into_shards(df.repartition(5), "doc_id", 16)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    slots = {}
    for r in first.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    places = [(r.shard, r.slot) for r in first.orderBy("doc_id").collect() if r.doc_id is not None]
    assert places != sorted(places)


def test_empty_table(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "doc_id long, text string"), "doc_id", 16).count() == 0
