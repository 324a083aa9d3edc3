"""Divergence of sources against a count in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from rosterflow.llm import source_divergence as module
from rosterflow.llm.source_divergence import document_source_divergence, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    found = defaultdict(Counter)
    documents = defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        found[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents.keys() | {g[0] for g in found}:
        kept = {t for t, n in documents[lang].items() if n >= 3}
        own = {s: c for (name, s), c in found.items() if name == lang}
        whole = sum(own.values(), Counter())

        def priced(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        prices, language = {s: priced(c) for s, c in own.items()}, priced(whole)
        value = lambda p, q: (p - q) ** 2 // q
        for source, p in prices.items():
            pairs = [(-sum(value(p[t], q[t]) for t in kept), s.encode()) for s, q in prices.items() if s != source]
            terms = [(-value(p[t], language[t]), t.encode()) for t in kept if own[source][t] and p[t] > language[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(items, 1)}
    return out


def test_stored_documents(spark, sf001, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 50)  # many blocks
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "source", "text").collect()]
    got = document_source_divergence(spark, sf001)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert dict(got.dtypes)["value"] == "bigint" and dict(got.dtypes)["rank"] == "int"
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)


def test_odd_rows(spark, monkeypatch):
    """Made-up rows: nulls, no terms, repeats, ties, one very long text, a source found once, clashing columns."""
    monkeypatch.setattr(module, "SLICE_BYTES", 200)
    rows = [("en", "a", "Tea tea é_É x1y"), ("en", "a", "Tea tea é_É x1y"), ("en", "b", "tea É"), ("en", None, None),
            (None, "a", "tea"), ("de", "a", "12 !"), ("de", "b", ""), ("en", "c", "日本 tea " * 90 + "x y"), ("en", "d", "日本 日本"),
            ("en", "b", "日本"), ("en", "e", "x" * 999)]
    df = spark.createDataFrame([(*r, 1, "z") for r in rows], "lang string, source string, text string, n int, term string")
    assert {tuple(r) for r in source_divergence(df).collect()} == expected(rows)
    assert source_divergence(df.limit(0)).count() == 0
