"""What is left of every text equals a plain search through all earlier windows."""

from __future__ import annotations

import random

import pytest

from rosterflow.llm.substring_dedup import without_repeats


def plain(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for p in range(len(data) - 99):
            window = data[p:p + 100]
            if window in seen:
                covered[p:p + 100] = b"\1" * 100
            seen.add(window)
        out[i] = bytes(b for b, c in zip(data, covered) if not c)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_search(spark, seed):
    """Made-up texts: shared passages just under and over 100 bytes, copies, edits, and repeats inside one text."""
    rng = random.Random(seed)
    fresh = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [fresh(n) for n in (80, 92, 99, 100, 101, 120, 150, 300)]
    base, texts = fresh(900), [None, "", "x", "a" * 99, "a" * 100, "a" * 101, "a" * 350, "ab" * 200, fresh(100)]
    for _ in range(60):
        texts.append("".join(rng.choice([fresh(rng.randint(0, 150)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 60):]])
                             for _ in range(rng.randint(1, 6))))
    for _ in range(30):
        at = rng.randrange(900)
        texts.append(base[:at] + rng.choice(["", "#"]) + base[at + rng.randint(0, 3):])
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, start string").repartition(5)
    got = without_repeats(df).collect()
    expected = plain(rows)
    assert len(got) == len(rows)
    for r in got:
        assert bytes(r.kept) == expected[r.doc_id], r.doc_id
        data, spans = (texts[r.doc_id] or "").encode(), [(s.start, s.stop) for s in r.removed]
        assert len(data) - sum(b - a for a, b in spans) == len(r.kept)
        assert all(b < a for (_, b), (a, _) in zip(spans, spans[1:]))


def test_odd_rows_and_empty_table(spark):
    text = "0123456789" * 5 + "abcdefghij" * 6
    df = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (5, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), len(r.kept)) for r in without_repeats(df).collect())
    assert got == [("4", 110), ("4", 110), ("5", 0), ("None", 110), ("None", 110)]
    assert without_repeats(df.limit(0)).count() == 0


def test_clashing_columns_are_replaced(spark):
    df = spark.createDataFrame([(1, "a", 5, "x")], "doc_id long, text string, kept int, removed string")
    assert [(r.doc_id, bytes(r.kept), r.removed) for r in without_repeats(df).collect()] == [(1, b"a", [])]
