"""Reject documents whose text statistics are unusual for their language and source.

Two fixed rules come first: too few words, or too many words in repeated
phrases.  All other documents are judged by how far their transformed statistics
lie from the bulk of their group, a pair of language and source.  The bulk is the
minimum-covariance-determinant estimate: mean and covariance of the three
quarters of the group that lie closest to it.  It starts from medians and is
refined by repeated concentration (estimate, measure all rows, keep the closest
ones), so single strange documents do not widen what counts as usual.  Rejected
are rows beyond a Mahalanobis distance that almost no normal row exceeds.

A group's estimate is drawn towards its language's, the less rows it has the more:
a source of a few documents is judged by its language, a large one by itself, and
one document more hardly changes either.

Estimates come from grouped aggregations over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.text import RangeHasher, byte_slices, flat_bytes, mixed, word_bounds
from rosterflow.session import ensure_checkpoint_dir
from rosterflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# How much the length of words varies from one to the next, at least, in code points.
LENGTH_SPREAD = 3
# Words that one repeated phrase counts for: two times three.
PHRASE_WORDS = 6
BULK = 0.75
# Covariance of normal data over that of its closest three quarters, for four statistics.
WIDEN = 1.486
STEPS = 3
# A group of so many rows counts as much as its language does.
LANGUAGE_WEIGHT = 100
# Chi-squared quantile 0.9999 for four statistics.
CUTOFF = 23.5


def statistics(flat: np.ndarray, offsets: np.ndarray, hasher: RangeHasher) -> dict[str, np.ndarray]:
    """Word and line statistics of each text: see ``text_statistics``."""
    starts, stops, first = word_bounds(flat, offsets)
    rows = len(offsets) - 1
    words = np.diff(first)
    upto = lambda mask: np.concatenate([[0], np.cumsum(mask)])
    space = np.zeros(256, bool)
    space[list(b" \t\n\v\f\r")] = True
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    chars = upto(~space[flat] & ((flat & 0xC0) != 0x80))
    symbols = upto(symbol[flat])
    hasher.load(flat)

    # A line begins at each text's start and behind each line feed, and ends at the next feed or the text's end.
    feeds = np.flatnonzero(flat == 10)
    begins = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([feeds, offsets[1:]]))
    with_word = np.searchsorted(starts, ends) > np.searchsorted(starts, begins)
    begins, ends = begins[with_word], ends[with_word]
    row = np.searchsorted(offsets, begins, side="right") - 1
    line = mixed(hasher.ranges(begins, ends) + row.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    _, kept = np.unique(line, return_index=True)
    repeated_lines = np.bincount(row, minlength=rows) - np.bincount(row[kept], minlength=rows)

    # Windows of three words, each hashed with its text's number.
    repeated_words = np.zeros(rows, np.int64)
    if len(starts) >= 3:
        word = mixed(hasher.ranges(starts, stops))
        of = np.repeat(np.arange(rows), words)
        inside = of[:-2] == of[2:]
        three = mixed(word[:-2] + word[1:-1] * np.uint64(3) + word[2:] * np.uint64(9)
                      + of[:-2].astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))[inside]
        order = np.argsort(three)
        same = three[order][1:] == three[order][:-1]
        twice = np.zeros(len(three), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at = np.flatnonzero(inside)[twice]
        covered = np.zeros(len(starts), bool)
        covered[at] = covered[at + 1] = covered[at + 2] = True
        repeated_words = np.diff(upto(covered)[first])
    return {"n_words": words, "word_chars": np.diff(chars[offsets]), "n_symbols": np.diff(symbols[offsets]),
            "n_dup_lines": repeated_lines, "n_repeat_words": repeated_words}


def text_statistics(df: DataFrame, key: str = "doc_id", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``key`` and ``groups`` of every row with five counts over its whole text (null: empty).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, signs that
    junk is full of; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words inside three-word windows that occur at least
    twice in the text.
    """
    kept = df.select(key, *groups, "text")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for part in byte_slices(batch):
                found = statistics(*flat_bytes(part.column(len(groups) + 1)), hasher)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(found[n].astype(np.int64)) for n in names)],
                    [key, *groups, *names])

    return kept.mapInArrow(run, fields + "".join(f", {n} bigint" for n in names))


def _vector() -> list[Column]:
    """Word length, and per word the symbols, repeated words and repeated lines, on scales where usual rows are even."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.col("word_chars") / words, F.log1p(F.col("n_symbols") / words),
            F.col("n_repeat_words") / words, F.log1p(10 * F.col("n_dup_lines") / words)]


def _resolution() -> list[Column]:
    """Smallest spread of each statistic: what one count changes in the text itself or in its group's median text ``_typical``.

    A statistic that is constant in a group so rejects nothing for a single
    symbol or repetition, but does for several in a text of usual length.
    """
    words = F.greatest(F.least("n_words", "_typical"), F.lit(1))
    return [LENGTH_SPREAD / F.sqrt(words), 1 / words, PHRASE_WORDS / words, 10 / words]


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance from mean ``_m`` and covariance ``_c_i_j`` plus ``_f`` squared, by forward substitution."""
    factor: dict[tuple[int, int], Column] = {}
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"_c_{i}_{j}") + (F.col(f"_f{i}") ** 2 if i == j else 0)
            for k in range(j):
                rest = rest - factor[i, k] * factor[j, k]
            factor[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / factor[j, j]
    solved: list[Column] = []
    for i in range(size):
        rest = F.col(f"_x{i}") - F.col(f"_m{i}")
        for k in range(i):
            rest = rest - factor[i, k] * solved[k]
        solved.append(rest / factor[i, i])
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def _entries(size: int) -> list[str]:
    """Columns of an estimate: means ``_m`` and the lower triangle of the covariance ``_c_i_j``."""
    return [f"_m{i}" for i in range(size)] + [f"_c_{i}_{j}" for i in range(size) for j in range(i + 1)]


def _bulk_estimate(rows: DataFrame, group: str, size: int, bulk: float, steps: int) -> DataFrame:
    """Mean and covariance of the bulk of each ``group`` of ``rows``."""
    medians = rows.groupBy(group).agg(*[F.percentile_approx(f"_x{i}", 0.5, 1000).alias(f"_m{i}") for i in range(size)])
    spread = [F.percentile_approx(F.abs(F.col(f"_x{i}") - F.col(f"_m{i}")), 0.5, 1000) * 1.4826 for i in range(size)]
    model = (rows.join(medians, group).groupBy(group)
             .agg(*[F.first(f"_m{i}").alias(f"_m{i}") for i in range(size)],
                  *[(spread[i] ** 2 if i == j else F.lit(0.0)).alias(f"_c_{i}_{j}")
                    for i in range(size) for j in range(i + 1)])).checkpoint()
    for _ in range(steps):
        measured = rows.join(model, group).select(
            group, *[f"_x{i}" for i in range(size)], _distance(size).alias("_d"))
        near = measured.groupBy(group).agg(F.percentile_approx("_d", bulk, 1000).alias("_near"))
        # The closest rows spread less than the group does: widen accordingly.
        model = (measured.join(near, group).where("_d <= _near").groupBy(group)
                 .agg(*[F.avg(f"_x{i}").alias(f"_m{i}") for i in range(size)],
                      *[(WIDEN * F.coalesce(F.covar_pop(f"_x{i}", f"_x{j}"), F.lit(0.0))).alias(f"_c_{i}_{j}")
                        for i in range(size) for j in range(i + 1)])).checkpoint()
    return model


def robust_distances(df: DataFrame, vector: list[Column], groups: list[str], floors: Sequence[Column | float],
                     wider: list[str] | None = None, bulk: float = BULK, steps: int = STEPS) -> DataFrame:
    """Add ``distance``, the squared robust Mahalanobis distance of each row from the bulk of its group.

    ``floors`` are the smallest spreads that the entries of ``vector`` are given.
    Null group values form groups of their own.  With ``wider``, some of ``groups``, each
    group's estimate is averaged with that of the wider group around it, weighted
    by the group's rows against ``LANGUAGE_WEIGHT``.  ``df`` is written to the
    checkpoint folder once, as every step reads it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    size = len(vector)

    def group(names: list[str]) -> Column:
        """One text for several values, so that nulls group and join like others."""
        return F.to_json(F.struct(*[F.col(f"`{g}`").alias(f"g{i}") for i, g in enumerate(names)]))

    rows = df.select("*", group(groups).alias("_group"), *([F.concat(F.lit("wider "), group(wider)).alias("_wider")] if wider else []),
                     *[v.cast("double").alias(f"_x{i}") for i, v in enumerate(vector)],
                     *[F.lit(f).cast("double").alias(f"_f{i}") for i, f in enumerate(floors)])
    rows = rows.checkpoint()
    levels = ["_group", "_wider"] if wider else ["_group"]
    numbers = [f"_{part}{i}" for i in range(size) for part in "xf"]
    # Both levels are estimated in the same passes, each row counting for its group on either.
    model = _bulk_estimate(rows.select(F.explode(F.array(*levels)).alias("_level"), *numbers), "_level", size, bulk, steps)
    if wider:
        around = model.select(F.col("_level").alias("_wider"), *[F.col(c).alias(f"{c}_wider") for c in _entries(size)])
        own = F.col("_rows") / (F.col("_rows") + LANGUAGE_WEIGHT)
        model = (rows.groupBy("_group", "_wider").agg(F.count("*").alias("_rows")).withColumnRenamed("_group", "_level")
                 .join(model, "_level").join(around, "_wider")
                 .select("_level", *[(own * F.col(c) + (1 - own) * F.col(f"{c}_wider")).alias(c) for c in _entries(size)]))
    model = model.withColumnRenamed("_level", "_group")
    return rows.join(model, "_group").select(*[f"`{c}`" for c in df.columns], _distance(size).alias("distance"))


def judged_documents(df: DataFrame) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``.

    Documents that fail a fixed rule take no part in the estimates.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stats = text_statistics(df).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).checkpoint()
    lengths = (stats.where("not base_failed").groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source"))
               .agg(F.percentile_approx("n_words", 0.5, 1000).alias("_typical")))
    usable = (stats.where("not base_failed")
              .join(lengths, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))))
    judged = robust_distances(usable, _vector(), ["lang", "source"], _resolution(), wider=["lang"])
    names = stats.columns
    return (judged.select(*names, (F.col("distance") <= CUTOFF).alias("kept"), "distance")
            .unionByName(stats.where("base_failed").select(*names, F.lit(False).alias("kept"),
                                                           F.lit(None).cast("double").alias("distance"))))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents: counts, the fixed rules' verdict and the final one."""
    return judged_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")
