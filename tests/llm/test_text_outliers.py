"""Statistics against a plain count per text; the robust estimate ignores a cluster of strange rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from rosterflow.llm.text_outliers import judged_documents, robust_distances, text_statistics


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered))


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(2)
    made = ["", "\n", "a", "\na\na", "a\n", " a\n a", "é|é # ü\n\n\n", "a b c a b c a b c"]
    made += ["".join(rng.choice(["ab", "é", " ", "\n", "\t", "x y z", "#", "\x0b", "\x1f", " "]) for _ in range(rng.randint(1, 80)))
             for _ in range(300)]
    df = spark.createDataFrame([(i, "en", None, t, "n") for i, t in enumerate(made)] + [(9999, None, "s", None, "n")],
                               "doc_id long, lang string, source string, text string, n_words string")
    for r in text_statistics(df).collect():
        expected = plain_counts(made[r.doc_id]) if r.doc_id < 9999 else (0,) * 5
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r


def test_strange_rows_do_not_widen_the_estimate(spark):
    # Made-up points: a correlated cloud with a fifth of all rows far off.
    df = spark.range(4000).select(
        "id", F.lit(None).cast("string").alias("g"), F.randn(1).alias("a"), F.randn(2).alias("b"))
    df = df.withColumn("b", F.col("a") + F.col("b") / 4).withColumn("odd", F.col("id") % 5 == 0).withColumn(
        "b", F.when(F.col("odd"), F.col("a") - 6).otherwise(F.col("b")))
    got = robust_distances(df, [F.col("a"), F.col("b")], ["g"], floors=(0.01, 0.01))
    flagged = got.groupBy("odd").agg(F.avg((F.col("distance") > 20).cast("int")).alias("share")).collect()
    assert {r.odd: round(r.share, 1) for r in flagged} == {True: 1.0, False: 0.0}


def test_junk_is_rejected_and_prose_kept(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("etaoinsr") for _ in range(rng.randint(2, 8)))
    prose = [(i, "en", "s", " ".join(word() for _ in range(rng.randint(60, 300)))) for i in range(400)]
    junk = [(1000 + i, "en", "s", " ".join(word() + "#%&" for _ in range(100))) for i in range(20)]
    short = [(2000, None, None, None), (2001, "en", "s", ""), (2001, "en", "s", "one two"), (2002, "en", "s", "x y z " * 60)]
    df = spark.createDataFrame(prose + junk + short, "doc_id long, lang string, source string, text string")
    got = judged_documents(df).collect()
    assert len(got) == len(prose + junk + short)
    assert all(not r.kept for r in got if r.doc_id >= 1000) and sum(r.kept for r in got) >= 396
    assert judged_documents(df.limit(0)).count() == 0


def test_sparse_symbols_are_rejected_and_single_ones_kept(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("etaoinsr") for _ in range(rng.randint(2, 8)))
    # Made-up texts: a sign between every two words is junk, one or two in a whole text are not.
    prose = [(i, "en", "s", " ".join(word() for _ in range(rng.randint(60, 300))) + " $" * (i % 50 == 0) + " &" * (i % 100 == 0))
             for i in range(400)]
    pipes = [(1000 + i, "en", "s", " | ".join(f"{word()} {word()}" for _ in range(rng.randint(30, 150)))) for i in range(20)]
    got = judged_documents(spark.createDataFrame(prose + pipes, "doc_id long, lang string, source string, text string")).collect()
    assert not [r.doc_id for r in got if r.doc_id >= 1000 and r.kept]
    assert sum(r.kept for r in got) >= 396 and all(r.kept for r in got if r.doc_id < 1000 and r.n_symbols)


def test_one_document_more_hardly_changes_the_verdict_on_a_source(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("etaoinsr") for _ in range(rng.randint(2, 8)))
    prose = [(i, "en", "large", " ".join(word() for _ in range(rng.randint(60, 300)))) for i in range(400)]
    # Made-up texts: this source sets a sign after every fourth word or so.
    signs = [(1000 + i, "en", "small", " ".join(word() + " $" * (rng.random() < 0.25) for _ in range(rng.randint(60, 300))))
             for i in range(101)]
    kept = []
    for size in (99, 100, 101):
        df = spark.createDataFrame(prose + signs[:size], "doc_id long, lang string, source string, text string")
        got = judged_documents(df).where("kept").groupBy("source").count().collect()
        by_source = {r["source"]: r["count"] for r in got}
        assert by_source["large"] >= 396
        kept.append(by_source.get("small", 0))
    assert max(kept) - min(kept) <= 5
