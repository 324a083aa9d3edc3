"""Each stage keeps the columns and takes out what it should."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from rosterflow.sources.tables import read_table


def test_stages_take_effect(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, tables, "documents")
    columns, first = docs.columns, docs.count()
    # Made-up additions: no text, no letters, a near copy, a long repeated passage.
    rows = docs.collect()
    base = next(r for r in rows if 1500 < len(r.text) < 4000)
    extra = [(90001, None, None, None, None), (90002, "123 %", "en", "s", 5), (90003, base.text + " more", "en", "s", 9),
             (90004, base.text[:600] + " " + rows[3].text[:2000], "en", "s", 9)]
    docs = docs.unionByName(spark.createDataFrame(extra, docs.schema))
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns, name
        sizes.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert not {90001, 90002} & sizes[0] and len(sizes[0]) > 0.95 * first
    assert 90003 in sizes[1] and 90003 not in sizes[2]
    assert docs.where(docs.text.contains(base.text[100:500])).count() <= 1
    pieces = corpus_pipeline.packed(spark, docs, tables)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == sizes[3]


def test_long_texts_in_no_learned_language_go(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, tables, "documents")
    # Made-up additions: a long text in a language without labelled documents, and random letters.
    rng = random.Random(5)
    polish = "wszyscy ludzie rodza sie wolni i rowni pod wzgledem swej godnosci i swych praw " * 20
    letters = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(3000))
    extra = [(90001, polish, None, "s", 9), (90002, letters, None, "s", 9)]
    kept = {r.doc_id for r in corpus_pipeline.in_known_language(
        spark, docs.unionByName(spark.createDataFrame(extra, docs.schema)), tables).select("doc_id").collect()}
    assert not {90001, 90002} & kept and len(kept) >= 0.98 * docs.count()


def test_own_columns_stay_and_repeated_rows_go(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, tables, "documents").select("*", F.lit("own").alias("score"), F.lit(1).alias("spans"))
    judged = corpus_pipeline.not_toxic(spark, docs, tables)
    assert judged.columns == docs.columns and {r.score for r in judged.select("score").collect()} == {"own"}
    few = docs.where("doc_id < 20")
    once = corpus_pipeline.one_of_each_group(spark, few, tables)
    assert once.count() == corpus_pipeline.one_of_each_group(spark, few.unionByName(few), tables).count()
