"""How far the sources of each language differ in the terms they use.

Terms are runs of ASCII letters and of other characters beyond ASCII.  Every source
of a language is a group with a list of (term number, price), where the price is the
term's share of the group in parts of a billion.  The lists are cut into blocks of
about ``BLOCK`` terms, so that no task depends on the size of a vocabulary.  A pair
task holds one block of two groups: it looks the shorter list up in the longer one
and values shared terms, terms of one group only and absent terms, in both directions.

All arithmetic is on whole numbers.  Terms are counted by 64-bit hashes inside a
slice of texts, and as text everywhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.text import SLICE_BYTES, RangeHasher, byte_slices, flat_bytes, mixed, word_bounds
from rosterflow.session import new_run_dir
from rosterflow.sources.tables import read_table

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
BLOCK = 1024
PARTS = 1_000_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_TERM = np.full(256, 32, np.uint8)
IN_TERM[65:91] = IN_TERM[97:123] = IN_TERM[128:] = 97


def count_terms(flat: np.ndarray, offsets: np.ndarray, group: np.ndarray, hasher: RangeHasher) -> tuple[np.ndarray, ...]:
    """Distinct terms of each group of texts: start and end of one occurrence, group, occurrences and texts."""
    starts, stops, first = word_bounds(IN_TERM[flat], offsets)
    hasher.load(flat)
    names, row = hasher.ranges(starts, stops), np.repeat(np.arange(len(group)), np.diff(first))
    _, at, times = np.unique(mixed(names + mixed(row.astype(np.uint64))), return_index=True, return_counts=True)
    _, one, which = np.unique(mixed(names[at] + mixed(group[row[at]].astype(np.uint64))), return_index=True,
                              return_inverse=True)
    return (starts[at[one]], stops[at[one]], group[row[at[one]]], np.bincount(which, times).astype(np.int64),
            np.bincount(which))


def strings(flat: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The given ranges of bytes as text."""
    ends = np.concatenate([[0], np.cumsum(stops - starts)])
    data = flat[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], stops - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of every term by ``lang`` and ``source``, to be summed up."""
    names = ["lang", "source", "term", "n", "docs"]

    def long_text(flat: np.ndarray, hasher: RangeHasher) -> pa.Table:
        """Terms of one text, counted in parts that end between terms."""
        between, start, parts = np.flatnonzero(IN_TERM[flat] == 32), 0, []
        while start < len(flat):
            at = np.searchsorted(between, start + SLICE_BYTES)
            stop = between[at] if at < len(between) else len(flat)
            part = flat[start:stop]
            begins, ends, _, n, _ = count_terms(part, np.array([0, len(part)]), np.zeros(1, np.int64), hasher)
            parts.append(pa.table({"term": strings(part, begins, ends), "n": n}))
            start = stop
        return pa.concat_tables(parts).group_by("term").aggregate([("n", "sum")]).combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for part in byte_slices(batch):
                flat, offsets = flat_bytes(part["text"])
                flat = LOWER[flat]
                if len(flat) > SLICE_BYTES and len(part) == 1:
                    found = long_text(flat, hasher)
                    row, once = np.zeros(len(found), np.int64), np.ones(len(found), np.int64)
                    columns = [*found.to_batches()[0].columns] if len(found) else [pa.array([], pa.string()), once]
                    yield pa.RecordBatch.from_arrays([part["lang"].take(row), part["source"].take(row), *columns, once], names)
                    continue
                lang, source = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
                group = lang.indices.to_numpy().astype(np.int64) << 32 | source.indices.to_numpy()
                starts, stops, group, n, documents = count_terms(flat, offsets, group, hasher)
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(group >> 32), source.dictionary.take(group & 0xFFFFFFFF),
                     strings(flat, starts, stops), n, documents], names)

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n bigint, docs bigint")


def price(count: str, total: str) -> Column:
    """Share of ``count`` (one is added) in ``total`` in parts of a billion, at least 1."""
    return F.expr(f"1 + ((cast({count} as decimal(20, 0)) + 1) * {PARTS}) div greatest({total}, 1)")


def overlap(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the common values of two sorted lists stand in each, found by looking the shorter up in the longer."""
    if len(a) > len(b):
        return overlap(b, a)[::-1]
    at = np.searchsorted(b, a)
    hit = np.flatnonzero(b[np.minimum(at, len(b) - 1)] == a) if len(b) else np.zeros(0, np.int64)
    return hit, at[hit]


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Value of a block of terms for each pair of groups, both ways, and how many of its terms occur in either."""
    for batch in batches:
        sides = []
        for side in "ab":
            lists, zero = batch[f"{side}_terms"], batch[f"{side}_zero"].to_numpy()
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            flat = lists.flatten()
            sides.append((row, row << 32 | flat.field(0).to_numpy().astype(np.int64), flat.field(1).to_numpy(), zero))
        (row_a, terms_a, price_a, zero_a), (row_b, terms_b, price_b, zero_b) = sides
        in_a, in_b = overlap(terms_a, terms_b)
        other = zero_b[row_a]
        other[in_a] = price_b[in_b]
        alone = np.ones(len(row_b), bool)
        alone[in_b] = False
        row = np.concatenate([row_a, row_b[alone]])
        p, q = np.concatenate([price_a, zero_a[row_b[alone]]]), np.concatenate([other, price_b[alone]])
        sums = np.zeros((2, len(batch)), np.int64)
        np.add.at(sums[0], row, divergence(p, q))
        np.add.at(sums[1], row, divergence(q, p))
        yield pa.RecordBatch.from_arrays([batch["lang"], batch["a"], batch["b"], sums[0], sums[1],
                                          np.bincount(row, minlength=len(batch))], ["lang", "a", "b", "a_b", "b_a", "present"])


def source_divergence(df: DataFrame) -> DataFrame:
    """Rank, for every ``source`` of every ``lang``, the other sources and its own terms by divergence.

    A language keeps the terms found in at least three of its documents.  With
    N occurrences of its V kept terms, a group prices a term that it has c times
    at p = 1 + floor(10**9 * (c + 1) / (N + V)).  The value of p beside another
    price q is floor((p - q)**2 / q).

    * ``part`` "pair": ``item`` is another source of the language, ``value`` the
      sum over all kept terms, q being the other source's price;
    * ``part`` "term": ``item`` is a term that the source uses more than its
      language does, q being the language's price; only the first 200 ranks.

    ``rank`` counts from 1 within a source and part, by value and then by item in
    byte order.  Null languages, sources and texts are empty; repeated rows count
    each; other columns are ignored.  Without kept terms all pairs have value 0.
    """
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, "source_divergence")
    docs = df.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    same = Window.partitionBy("lang", "term")
    (term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
     .withColumns({"docs": F.sum("docs").over(same), "lang_n": F.sum("n").over(same),
                   "first": F.col("source") == F.min("source").over(same)})
     .where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs").write.parquet(folder))
    kept = spark.read.parquet(folder)

    groups = docs.select("lang", "source").distinct()
    by_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("source_total"), F.count_if("first").alias("terms"))
    groups = groups.join(by_source, ["lang", "source"], "left").na.fill(0)
    by_lang = groups.groupBy("lang").agg(F.sum("source_total").alias("lang_total"), F.sum("terms").alias("terms"))
    groups = (groups.drop("terms").join(by_lang, "lang")
              .withColumn("blocks", F.expr(f"1 + terms div {BLOCK}")).withColumn("zero", price("0", "source_total + terms")))

    priced = (kept.join(groups, ["lang", "source"])
              .select("lang", "source", "term", F.expr("pmod(xxhash64(term), blocks)").alias("block"),
                      price("n", "source_total + terms").alias("p"), price("lang_n", "lang_total + terms").alias("q")))
    terms = priced.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         F.expr("(p - q) * (p - q) div q").alias("value"))

    lists = (priced.withColumn("number", F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term")))
             .groupBy("lang", "block", "source").agg(F.sort_array(F.collect_list(F.struct("number", "p"))).alias("terms")))
    every = (groups.select("lang", "source", "zero", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
             .join(lists, ["lang", "block", "source"], "left")
             .withColumn("terms", F.coalesce("terms", F.array().cast("array<struct<number: int, p: bigint>>"))))
    a, b = (every.select("lang", "block", F.col("source").alias(side), F.col("zero").alias(f"{side}_zero"),
                         F.col("terms").alias(f"{side}_terms")) for side in "ab")
    pairs = (a.join(b, ["lang", "block"]).where("a < b").drop("block")
             .mapInArrow(merge_pairs, "lang string, a string, b string, a_b bigint, b_a bigint, present bigint")
             .groupBy("lang", "a", "b").agg(*(F.sum(c).alias(c) for c in ("a_b", "b_a", "present"))))
    zeros = groups.select("lang", "source", "zero", "terms")
    both = pairs.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), F.col("a_b").alias("value")),
                                                  F.struct(F.col("b").alias("source"), F.col("a").alias("item"), F.col("b_a").alias("value")))).alias("_pair"),
                        "present").select("lang", "_pair.*", "present")
    valued = (both.join(zeros, ["lang", "source"])
              .join(zeros.select("lang", F.col("source").alias("item"), F.col("zero").alias("other")), ["lang", "item"])
              .select("lang", "source", F.lit("pair").alias("part"), "item",
                      F.expr("value + (terms - present) * ((zero - other) * (zero - other) div other)").alias("value")))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    first = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return valued.withColumn("rank", F.row_number().over(order)).unionByName(first)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence between the sources of each language, over all stored documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
