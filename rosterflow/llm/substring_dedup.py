"""Remove every passage of 100 bytes that occurs earlier in the corpus, exactly.

A suffix array of all texts would put equal passages side by side, but takes
several times the corpus in space.  No suffixes are sorted here, and no order is
induced: hashes of windows are compared, grouped by a sampled string.  Results
are exact but for hash collisions.

A window of 100 bytes belongs to the 16-byte string inside it that hashes lowest,
its sampled suffix beginning; equal windows therefore have equal ones at equal
places.  Neighbouring windows with one sampled string form a run.  Spark brings
runs with equal strings together, by the hash of the text that their windows
share and then by document and place:

* a run whose whole text stood earlier repeats, with all its windows;
* the first run of its text, where the suffix beginning has other continuations
  too, may repeat in part: only such runs are resolved window by window;
* all other windows are new.

Sorted runs carry hashes of common text, never the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from rosterflow.llm.text import SHORT_SLICE_BYTES, RangeHasher, byte_slices, flat_bytes, mixed, signed
from rosterflow.session import checkpoint_and_free
from rosterflow.sources.tables import read_table

PASSAGE = 100
BEGINNING = 16
SIDE = (PASSAGE - BEGINNING) // 2
ODD = np.uint64(0x9FB21C651E98DF25)


def runs(flat: np.ndarray, offsets: np.ndarray, hasher: RangeHasher) -> tuple[np.ndarray, ...]:
    """Runs of windows with one sampled suffix.

    Gives each run's first and last window, the place of its suffix, names of the
    suffix beginning and of the run's whole text, and short hashes of the bytes to
    the left and right of the suffix beginning.
    """
    hasher.load(flat)
    at = np.arange(max(len(flat) - BEGINNING + 1, 0))
    beginning = mixed(hasher.ranges(at, at + BEGINNING))
    # Upper half: hash; lower half: place, so that the leftmost of equal beginnings wins.
    lowest, reach, wide = (beginning & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), 1, PASSAGE - BEGINNING + 1
    while 2 * reach <= wide:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if wide > reach:
        lowest = np.minimum(lowest[:-(wide - reach)], lowest[wide - reach:])
    inside = np.zeros(len(flat) + 1, np.int32)
    long = np.diff(offsets) >= PASSAGE
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - PASSAGE + 1] -= 1
    windows = np.flatnonzero(np.cumsum(inside[:-1]))
    suffix = (lowest[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edge = np.flatnonzero(suffix[1:] != suffix[:-1])
    first = windows[np.concatenate([[0], edge + 1])] if len(windows) else windows
    last = windows[np.concatenate([edge, [len(windows) - 1]])] if len(windows) else windows
    suffix = suffix[np.concatenate([[0], edge + 1])] if len(windows) else suffix
    text = hasher.ranges(first, last + PASSAGE)
    content = mixed(text + ((suffix - first) * 256 + last - first).astype(np.uint64) * ODD)
    # Every window reaches at least SIDE bytes to the left or to the right of its suffix beginning.
    left = mixed(hasher.ranges(np.maximum(suffix - SIDE, 0), suffix)) & np.uint64(0xFFF)
    right = mixed(hasher.ranges(suffix + BEGINNING, np.minimum(suffix + BEGINNING + SIDE, len(flat)))) & np.uint64(0xFFF)
    return first, last, suffix, beginning[suffix], content, left.astype(np.int32), right.astype(np.int32)


def not_first(content: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether equal content stands at a smaller (key, start) among the given places."""
    order = np.lexsort((start, key))
    _, kept, which = np.unique(content[order], return_index=True, return_inverse=True)
    first = order[kept][which]
    later = np.empty(len(content), bool)
    later[order] = (key[order] != key[first]) | (start[order] != start[first])
    return later


def merged(later: np.ndarray, first: np.ndarray, last: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each range that starts a row of its own, and its last window; ranges that repeat join the one before."""
    joins = np.zeros(len(later), bool)
    joins[1:] = later[1:] & later[:-1] & (row[1:] == row[:-1]) & (first[1:] == last[:-1] + 1)
    heads = np.flatnonzero(~joins)
    return heads, last[np.append(heads[1:], len(later)) - 1] if len(heads) else last


def alone(content: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A name that no other place has."""
    return mixed(mixed(content + key.astype(np.uint64) * ODD) + start.astype(np.uint64))


def sampled_runs(df: DataFrame) -> DataFrame:
    """All runs of every text: ``suffix``, ``content``, ``doc_id``, ``start``, and ``facts`` about the run.

    ``facts`` packs, from the lowest bit: whether the run stood earlier in the
    same slice of texts, the number of its windows less one (7 bits), and 12 bits
    each of the hashes of what surrounds the suffix beginning.  Neighbouring runs
    that repeat inside their slice become one row with a suffix name of its own,
    so that a text with very many copies does not send them all to one place;
    their ``content`` is the number of windows less one.
    """
    names = ["suffix", "content", "doc_id", "start", "facts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for part in byte_slices(batch, limit=2 * SHORT_SLICE_BYTES):
                flat, offsets = flat_bytes(part.column(1))
                first, last, _, suffix, content, left, right = runs(flat, offsets, hasher)
                row = np.searchsorted(offsets, first, side="right") - 1
                key, start = part.column(0).to_numpy()[row], first - offsets[row]
                later = not_first(content, key, start)
                facts = (later | (last - first) << 1 | left << 8 | right << 20).astype(np.uint32).view(np.int32)
                suffix = np.where(later, alone(content, key, start), suffix)
                heads, last = merged(later, first, last, row)
                content = np.where(later[heads], (last - first[heads]).astype(np.uint64), content[heads])
                yield pa.RecordBatch.from_arrays(
                    [signed(suffix[heads]), signed(content), key[heads], start[heads].astype(np.int32), facts[heads]], names)

    return df.select("doc_id", "text").mapInArrow(
        run, "suffix bigint, content bigint, doc_id bigint, start int, facts int")


def marked_runs(df: DataFrame) -> DataFrame:
    """For each document the runs that repeat (``repeated``) and those that may in part (``open``).

    A run is packed into one value: start times 2**32, the number of windows less
    one times 4, and for open runs which of its sides (1 left, 2 right) others share.
    """
    same = Window.partitionBy("suffix", "content").orderBy("doc_id", "start")
    suffix = Window.partitionBy("suffix")
    sorted_runs = (sampled_runs(df)
                   .withColumn("first", F.first(F.struct("doc_id", "start")).over(same))
                   .withColumns({"low": F.min("content").over(suffix), "high": F.max("content").over(suffix)})
                   .withColumn("repeats", (F.col("facts").bitwiseAND(F.lit(1)) == 1)
                               | (F.col("first") != F.struct("doc_id", "start")))
                   .where("repeats or low < high"))
    sides = [F.when(~F.col("repeats"), F.shiftrightunsigned("facts", at).bitwiseAND(F.lit(0xFFF))) for at in (8, 20)]
    sorted_runs = sorted_runs.withColumns({"left": sides[0], "right": sides[1]})
    shared = {}
    for number, side in enumerate(("left", "right")):
        alike = Window.partitionBy("suffix", side)
        shared[f"{side}_open"] = F.when(~F.col("repeats") & (F.min("content").over(alike) < F.max("content").over(alike)),
                                        F.lit(1 << number)).otherwise(0)
    extra = F.when(F.col("facts").bitwiseAND(F.lit(1)) == 1, F.col("content")).otherwise(
        F.shiftrightunsigned("facts", 1).bitwiseAND(F.lit(127)))
    place = F.shiftleft(F.col("start").cast("bigint"), 32) + extra * 4
    sides_open = F.col("left_open") + F.col("right_open")
    return (sorted_runs.withColumns(shared).where(F.col("repeats") | (sides_open > 0))
            .groupBy("doc_id").agg(F.collect_list(F.when(F.col("repeats"), place)).alias("repeated"),
                                   F.collect_list(F.when(~F.col("repeats"), place + sides_open)).alias("open")))


def open_windows(df: DataFrame) -> DataFrame:
    """Every window of the ``open`` runs: a 64-bit hash of its text and where it starts.

    Windows that stood earlier in the same slice of texts are known to repeat:
    neighbouring ones become one row, and ``extra`` is their number less one.  It
    is -1 for all others.
    """
    names = ["window", "doc_id", "start", "extra"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for part in byte_slices(batch, limit=2 * SHORT_SLICE_BYTES):
                flat, offsets = flat_bytes(part.column(1))
                first, last, suffix, *_ = runs(flat, offsets, hasher)
                lists = part.column(2)
                packed = lists.flatten().to_numpy()
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                at = np.searchsorted(first, offsets[row] + (packed >> 32))
                found = np.isin(offsets[row] + (packed >> 32), first)  # all, unless rows share an id but not the text
                at, row, packed = at[found], row[found], packed[found]
                size, sides = (last - first)[at] + 1, packed % 4
                ends = np.cumsum(size)
                window = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[at] - (ends - size), size)
                to_left = np.repeat(suffix[at], size) - window > SIDE
                wanted = (np.repeat(sides, size) & np.where(to_left, 1, 2)) > 0
                window, row = window[wanted], np.repeat(row, size)[wanted]
                order = np.argsort(window)
                window, row = window[order], row[order]
                text = mixed(hasher.ranges(window, window + PASSAGE))
                key, start = part.column(0).to_numpy()[row], window - offsets[row]
                later = not_first(text, key, start)
                text = np.where(later, alone(text, key, start), text)
                heads, last = merged(later, window, window, row)
                extra = np.where(later[heads], last - window[heads], -1)
                yield pa.RecordBatch.from_arrays(
                    [signed(text[heads]), key[heads], start[heads].astype(np.int32), extra.astype(np.int32)], names)

    return df.select("doc_id", "text", "open").mapInArrow(run, "window bigint, doc_id bigint, start int, extra int")


def without_repeats(df: DataFrame) -> DataFrame:
    """``df`` (``doc_id``, ``text``, any others) with what is left of each text once repeated passages are removed.

    Adds ``kept``, the remaining bytes, and ``removed``, the maximal removed
    ranges of bytes (``start``, ``stop``).  Removed is every byte covered by 100
    bytes that also start earlier, in a document of a smaller id or earlier in
    the same one, whether or not that earlier place is removed itself.  Matches
    never cross documents.  Null texts are empty.  Documents without an id stay
    whole and take no part; rows that share an id count as one document
    and lose the same ranges.  Columns ``kept`` and ``removed`` of ``df`` are replaced.
    """
    df = df.drop("kept", "removed")
    own = df.where("doc_id is not null")
    marks = checkpoint_and_free(marked_runs(own))
    asked = marks.where(F.size("open") > 0).select(F.col("doc_id").alias("_id"), "open")
    windows = open_windows(own.select("doc_id", "text").join(asked, F.col("doc_id") == F.col("_id")))
    same = Window.partitionBy("window").orderBy("doc_id", "start")
    later = (windows.withColumn("first", F.first(F.struct("doc_id", "start")).over(same))
             .where((F.col("extra") >= 0) | (F.col("first") != F.struct("doc_id", "start")))
             .groupBy("doc_id").agg(F.collect_list(
                 F.shiftleft(F.col("start").cast("bigint"), 32) + F.greatest("extra", F.lit(0)) * 4).alias("_windows")))
    ranges = (marks.where(F.size("repeated") > 0).select(F.col("doc_id").alias("_id"), F.col("repeated").alias("_runs"))
              .join(later.withColumnRenamed("doc_id", "_other"), F.col("_id") == F.col("_other"), "full")
              .select(F.coalesce("_id", "_other").alias("_id"), "_runs", "_windows"))
    joined = own.join(ranges, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    others = df.where("doc_id is null").withColumns({c: F.lit(None).cast("array<bigint>") for c in ("_runs", "_windows")})
    schema = StructType([*df.schema.fields, StructField("kept", BinaryType()), StructField("removed", ArrayType(
        StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())])))])
    text_at = df.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, limit=2 * SHORT_SLICE_BYTES):
                kept, removed = [], []
                for text, *packed in zip(part.column(text_at), part.column(len(schema) - 2), part.column(len(schema) - 1)):
                    data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                    places = np.concatenate([p.values.to_numpy() if p.is_valid else np.zeros(0, np.int64) for p in packed])
                    edges = np.zeros(len(data) + 1, np.int32)
                    stops = (places >> 32) + (places & 0xFFFFFFFF) // 4 + PASSAGE
                    np.add.at(edges, np.minimum(places >> 32, len(data)), 1)
                    np.add.at(edges, np.minimum(stops, len(data)), -1)
                    covered = np.cumsum(edges[:-1]) > 0
                    turns = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
                    kept.append(data[~covered].tobytes())
                    removed.append([{"start": a, "stop": b} for a, b in zip(turns[::2], turns[1::2])])
                span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-2], pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))], schema.names)

    return joined.unionByName(others).mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document: sizes, number of ranges and a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return without_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
