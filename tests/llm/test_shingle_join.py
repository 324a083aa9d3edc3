"""Groups equal those of a comparison of all pairs, near the threshold above all."""

from __future__ import annotations

import random
import re

import numpy as np

from rosterflow.llm.shingle_join import bit_sketch, join_keys, similar_groups, sketch_distances


def plain_groups(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(sets[i]), find(i)) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words) + 1)
        words[at:at + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 1)
    return words


def test_groups_equal_all_pairs(spark):
    """Made-up families of copies with few to many edits, and passages that unrelated texts share."""
    rng = random.Random(6)
    fresh = lambda n: [f"w{rng.randrange(10**5)}" for _ in range(n)]
    passage, texts = fresh(40), [None, "", "  \n", "One", "one", "one two", "ONE\ttwo", "É é", "é é", "a b c d e", "A b c d e"]
    for size in (5, 7, 8, 9, 12, 15, 20, 40, 65, 100, 150, 260, 400):
        for _ in range(5):
            base = fresh(size)
            texts += [" ".join(edited(rng, base, rng.randint(0, 1 + size // 22))) for _ in range(7)]
        texts += [" ".join(fresh(size) + passage) for _ in range(5)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(4)
    got = {tuple(r)[:3] for r in similar_groups(df).collect()}
    assert got == plain_groups(rows)
    assert len({c for _, _, c in got}) < len(got) - 100


def test_odd_rows_and_empty_table(spark):
    text = "a b c d e f g"
    df = spark.createDataFrame([(None, text), (3, text), (3, text), (2, text), (None, None)], "doc_id long, text string")
    got = sorted(map(str, (tuple(r)[:3] for r in similar_groups(df).collect())))
    assert got == sorted(map(str, [(None, 3, None), (3, 3, 2), (3, 3, 2), (2, 3, 2), (None, 0, None)]))
    assert similar_groups(df.limit(0)).count() == 0


def test_similar_sets_share_a_key_and_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(1)
    for size in [*range(4, 70), 255, 256, 257, 319, 320, 321, 1024, 1290]:
        for _ in range(6):
            a = np.unique(rng.integers(0, 2**63, size + size // 4, dtype=np.int64).astype(np.uint64))
            b = np.sort(rng.permutation(a)[:size])
            assert set(join_keys(a)) & set(join_keys(b))
            x, y = (np.frombuffer(bit_sketch(m), np.uint8) for m in (a, b))
            assert sketch_distances(x, y[None])[0] <= len(a) - len(b)


def test_a_row_without_id_hides_no_link(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(None, text), (2, text), (3, text), (4, text + " more")]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in similar_groups(df).collect()}
    assert got == {None: None, 2: 2, 3: 2, 4: 2}
