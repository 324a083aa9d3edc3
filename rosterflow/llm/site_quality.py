"""Quality of documents from their text and from what is known about their site.

Each text gives evidence: a logistic regression over its words and its binned
statistics, learned from a bounded sample of labelled documents.  How much its
verdicts are worth is counted over the labelled documents that it did not learn
from.  Each site adds a prior.  Labelled documents are counted by host and by path
within a host; a host's share of good documents is drawn towards the share of all
documents, and a path's towards its host's, the more so the fewer labels it has.
How strongly is estimated from how much the shares of well-known sites really
differ (empirical Bayes).  Sites without labels fall back to the level above.

All counts are grouped aggregations; only the sample and the table of verdicts,
both of bounded size, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.language_id import LOWER
from rosterflow.llm.learning import held_out, sample_per_class
from rosterflow.llm.text import SHORT_SLICE_BYTES, RangeHasher, byte_slices, flat_bytes, mixed, word_bounds
from rosterflow.llm.text_outliers import statistics
from rosterflow.session import ensure_checkpoint_dir
from rosterflow.sources.tables import read_table

# The classifier learns from at most so many documents of each label, none longer than this.
SAMPLE = 2000
SAMPLE_BYTES = 20_000
# Words are told apart by a hash of so many values.
SLOTS = 1 << 16
BINS = 20
STATISTICS = 5
STEPS = 150
# Weight of the pull towards zero.
RIDGE = 0.3
# Verdicts come in so many classes.
VERDICTS = 10


def text_features(texts: pa.Array, hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, slot and value of each feature: the distinct words of a text, scaled to length one, and its statistics."""
    flat, offsets = flat_bytes(texts)
    rows = len(texts)
    found = statistics(flat, offsets, hasher)
    counted = lambda signs: np.diff(np.concatenate([[0], np.cumsum(np.isin(flat, np.frombuffer(signs, np.uint8)))])[offsets])
    words = np.maximum(found["n_words"], 1)
    shares = [counted(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / np.maximum(found["word_chars"], 1), counted(b"!?|") / words,
              found["n_symbols"] / words, found["n_repeat_words"] / words, np.log10(found["n_words"] + 1) / 5]
    bins = [SLOTS + i * (BINS + 1) + np.minimum((share * BINS).astype(np.int64), BINS) for i, share in enumerate(shares)]
    flat = LOWER[flat]
    starts, stops, first = word_bounds(flat, offsets)
    hasher.load(flat)
    slot = (mixed(hasher.ranges(starts, stops)) % np.uint64(SLOTS)).astype(np.int64)
    pair = np.unique(np.repeat(np.arange(rows), np.diff(first)) * SLOTS + slot)
    row, slot = pair // SLOTS, pair % SLOTS
    value = 1 / np.sqrt(np.bincount(row, minlength=rows)[row])
    return (np.concatenate([row, np.tile(np.arange(rows), STATISTICS)]), np.concatenate([slot, *bins]),
            np.concatenate([value, np.full(STATISTICS * rows, 1 / np.sqrt(STATISTICS))]))


def sample_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of many texts, found slice by slice: the working memory of a slice is many times its text."""
    hasher, done, found = RangeHasher(), 0, []
    for part in byte_slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]), limit=SHORT_SLICE_BYTES):
        row, slot, value = text_features(part.column(0), hasher)
        found.append((row + done, slot, value))
        done += len(part)
    return tuple(np.concatenate(each) for each in zip(*found))


def good_chance(weights: np.ndarray, row: np.ndarray, slot: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """The classifier's probability of good quality, if both labels were equally frequent."""
    return 1 / (1 + np.exp(-np.clip(np.bincount(row, value * weights[slot], rows), -30, 30)))


def train_text(texts: list[str], good: np.ndarray) -> np.ndarray:
    """Weights of all features by gradient steps on the likelihood of the labels; zeros unless both labels occur."""
    weights = np.zeros(SLOTS + STATISTICS * (BINS + 1))
    if len(np.unique(good)) < 2:
        return weights
    row, slot, value = sample_features(texts)
    each = np.where(good == 1, len(good) / good.sum(), len(good) / (1 - good).sum()) / 2
    total = np.zeros_like(weights)
    for _ in range(STEPS):
        missed = each * (good - good_chance(weights, row, slot, value, len(texts)))
        slope = np.bincount(slot, value * missed[row], len(weights)) - RIDGE * weights
        total += slope * slope
        weights += 0.5 * slope / np.sqrt(total + 1e-9)
    return weights


def learns_words() -> Column:
    """Whether the text classifier may learn from a labelled document; the others tell what its verdicts are worth."""
    return F.xxhash64(F.lit("words"), "doc_id") % 2 == 0


def text_verdicts(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """All columns of ``df`` but ``text``, which comes last, and the classifier's ``verdict``, 0 to ``VERDICTS`` - 1."""
    kept = df.schema.fields[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for part in byte_slices(batch):
                chance = good_chance(weights, *text_features(part.column(len(kept)), hasher), len(part))
                verdict = np.minimum(chance * VERDICTS, VERDICTS - 1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(verdict)], [*(f.name for f in kept), "verdict"])

    return df.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", verdict int")


def level_shares(labelled: DataFrame, levels: list[str], parent: Column) -> DataFrame:
    """For each group of ``levels`` its number of good documents and labels, ``parent`` and the strength of shrinking.

    The strength is the number of labels that weigh as much as the level above:
    p (1 - p) / variance between groups, with the sampling variance taken off.
    """
    groups = labelled.groupBy(*levels).agg(F.sum("quality").alias("good"), F.count("*").alias("n"), F.first(parent).alias("parent"))
    spread = groups.where("n > 1").agg(
        (F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("parent")) ** 2)).alias("seen"),
        F.sum(F.col("parent") * (1 - F.col("parent"))).alias("chance"), F.sum("n").alias("labels"),
        F.sum(F.col("n") * F.col("parent") * (1 - F.col("parent"))).alias("within"))
    strength = F.col("within") / F.greatest(F.col("seen") - F.col("chance"), F.col("within") / 1000)
    return groups.crossJoin(F.broadcast(spread.select(F.coalesce(strength, F.lit(1000.0)).alias("strength")))).select(
        *levels, ((F.col("good") + F.col("strength") * F.col("parent")) / (F.col("n") + F.col("strength"))).alias("share"))


def judged_by_site(df: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every row of ``df``.

    ``host`` and ``path`` name columns of ``df``; a null value is a site of its
    own.  Labels of held-out documents, and labels other than 0 and 1, are not
    used; without usable labels every score is 0.5.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sites = df.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"),
                      F.coalesce(F.col(path).cast("string"), F.lit("")).alias("_path"), "text")
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .select("doc_id", "quality").dropDuplicates(["doc_id"]))
    chosen = sample_per_class(known.where(learns_words()), "quality", "doc_id", SAMPLE)
    sample = (df.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").select("text", "quality").collect())
    judged = text_verdicts(sites, train_text([r.text for r in sample], np.array([r.quality for r in sample]))).checkpoint()
    labelled = judged.join(known, "doc_id").checkpoint()
    total = labelled.agg(F.sum("quality"), F.count("*")).first()
    good, bad = (total[0] or 0) + 0.5, total[1] - (total[0] or 0) + 0.5
    # At most VERDICTS rows.
    counts = {r.verdict: (r.good, r.bad) for r in labelled.where(~learns_words()).groupBy("verdict").agg(
        F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).collect()}
    sums = [sum(c[i] for c in counts.values()) for i in (0, 1)]
    ratio = [(g + 0.5) / (sums[0] + 0.5) / ((b + 0.5) / (sums[1] + 0.5)) for g, b in (counts.get(v, (0, 0)) for v in range(VERDICTS))]
    evidence = F.element_at(F.array(*[F.lit(float(np.log(r))) for r in ratio]), F.col("verdict") + 1)
    overall = F.lit(good / (good + bad))
    hosts = level_shares(labelled, ["_host"], overall).withColumnRenamed("share", "host_share").checkpoint()
    paths = level_shares(labelled.join(hosts, "_host"), ["_host", "_path"], F.col("host_share")).checkpoint()
    prior = F.coalesce("share", "host_share", overall)
    return (judged.join(hosts, "_host", "left").join(paths, ["_host", "_path"], "left")
            .select("doc_id", (1 / (1 + F.exp(-(F.log(prior / (1 - prior)) + evidence)))).alias("score")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; its source stands for the host, source and language together for the path."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return judged_by_site(docs, read_table(spark, tables_dir, "labels"), "source", "lang").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
