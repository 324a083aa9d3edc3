"""Pack whole documents into as few training sequences as possible.

Documents longer than a sequence are cut; all others stay in one piece.  The
filling rule is best-two-fit: a sequence takes the longest pieces that fit until
none does, then gives its shortest piece back if two waiting ones fill the gap
more tightly.

The rule looks at lengths only, and lengths are few however large the corpus is.
So tasks tokenise the documents and number the pieces of each length, the driver
fills sequences from the number of pieces of each length (equal fillings at once),
and every piece finds its place from its own number.  The plan is the one that
filling one sequence after another from the whole corpus would give.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.text import byte_slices
from rosterflow.session import new_run_dir
from rosterflow.sources.tables import read_table

WINDOW = 2048
END_OF_DOCUMENT = 0
LONG_TEXT = 1 << 20

# The split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Ids of texts by the vocabulary of a tokenizer file; the names of special tokens are ordinary text."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # In the file, printable Latin-1 bytes stand for themselves and all others for the characters from 256 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        shown = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - printable))}
        ranks = {bytes(map(shown.__getitem__, token)): number for token, number in vocabulary.items()
                 if shown.keys() >= set(token)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.between_words = re.compile(r"(?<=\S) (?=\S)")  # no token reaches across the start of such a blank

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` and the end of the document; very long texts are encoded in parts."""
        parts, start = [], 0
        while len(text) - start > LONG_TEXT and (cut := self.between_words.search(text, start + LONG_TEXT)):
            parts.append(np.array(self.encoding.encode_ordinary(text[start:cut.start()]), "<u4"))
            start = cut.start()
        return np.concatenate([*parts, np.array([*self.encoding.encode_ordinary(text[start:]), END_OF_DOCUMENT], "<u4")])


PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids_crc32", pa.int64()), ("task", pa.int32()), ("number", pa.int64()), ("ids", pa.list_(pa.int32()))])


def tokenised_pieces(df: DataFrame, tokenizer_path: str, window: int, with_ids: bool) -> DataFrame:
    """All pieces of all documents; ``number`` counts the pieces of one ``length`` within a ``task``."""
    schema = PIECE if with_ids else pa.schema(list(PIECE)[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = ByteEncoder(tokenizer_path), TaskContext.get().partitionId(), [0] * (window + 1)
        for batch in batches:
            for part in byte_slices(batch):
                rows = []
                for key, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids, start = encoder.encode(text.as_py() or ""), 0
                    for piece, stop in enumerate(range((len(ids) - 1) % window + 1, len(ids) + 1, window)):
                        own = ids[start:stop]
                        rows.append((key, piece, start, len(own), zlib.crc32(own), task, seen[len(own)],
                                     own.astype(np.int32) if with_ids else None))
                        seen[len(own)] += 1
                        start = stop
                columns = zip(*rows) if rows else [[] for _ in PIECE]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    fields = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, number bigint"
    return df.select("doc_id", "text").mapInArrow(run, fields + (", ids array<int>" if with_ids else ""))


def fill_one(free: np.ndarray, window: int) -> dict[int, int]:
    """Lengths of one sequence and how many pieces of each it takes from ``free``, the number waiting by length."""
    taken, gap = {}, window
    while len(fitting := np.flatnonzero(free[:gap + 1])):
        length = int(fitting[-1])
        taken[length] = min(int(free[length]), gap // length)
        free[length] -= taken[length]
        gap -= taken[length] * length
    shortest = min(taken)
    if gap and sum(taken.values()) > 1:
        gap += shortest
        waiting = np.flatnonzero(free[:gap])
        below = np.maximum.accumulate(np.where(free[:gap + 1] > 0, np.arange(gap + 1), 0))
        partner = below[np.minimum(gap - waiting, waiting)]
        partner = np.where((partner == waiting) & (free[waiting] < 2), below[waiting - 1], partner)
        both = np.where(partner > 0, waiting + partner, 0)
        if len(both) and both.max() > shortest:
            taken[shortest] -= 1
            for length in (int(waiting[both.argmax()]), int(partner[both.argmax()])):
                taken[length] = taken.get(length, 0) + 1
    return {length: copies for length, copies in taken.items() if copies}


class Places:
    """Where the n-th piece of each length goes, from the number of pieces of each length (index 0 unused)."""

    def __init__(self, counts: np.ndarray, window: int) -> None:
        left, given, slots, self.sequences = counts.copy(), np.zeros(window + 1, np.int64), [], 0
        while left.any():
            filling = fill_one(left.copy(), window)
            times = min(int(left[length]) // copies for length, copies in filling.items())
            offset = 0
            for length, copies in filling.items():
                slots.append(((length << 40) + int(given[length]), copies, self.sequences, offset))
                given[length] += times * copies
                left[length] -= times * copies
                offset += copies * length
            self.sequences += times
        self.first, self.copies, self.sequence, self.offset = np.array(sorted(slots), np.int64).reshape(-1, 4).T

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        at = (length << 40) + number
        slot = np.searchsorted(self.first, at, side="right") - 1
        turn, inside = np.divmod(at - self.first[slot], self.copies[slot])
        return self.sequence[slot] + turn, self.offset[slot] + inside * length


def pack_whole_documents(df: DataFrame, tokenizer_path: str, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``): where it stands in which sequence.

    A document's ids are those of its text (null or empty: none) and the end
    token.  Only documents of more than ``window`` ids are cut, into pieces of
    ``window`` ids of which the first may be shorter.  ``start`` is the piece's
    place in its document, ``offset`` its place in the sequence, ``ids_crc32`` the
    checksum of its ids as little-endian unsigned 32-bit integers; ``ids`` holds
    them, unless ``with_ids`` is off.  Rows with equal or null ids are documents
    of their own; other columns are ignored.  An empty table gives no rows.
    """
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, "two_fit")
    tokenised_pieces(df, tokenizer_path, window, with_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    counts = np.zeros(window + 1, np.int64)
    for length, number in by_task.groupBy("length").agg(F.sum("pieces")).collect():  # at most one row per length
        counts[length] = number
    places = Places(counts, window)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("number") + F.col("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.of(batch["length"].to_numpy(), batch["number"].to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(sequence), pa.array(offset)],
                                             [*columns, "sequence_id", "offset"])

    return numbered.select(*columns, "number").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
             + ("ids array<int>, " if with_ids else "") + "sequence_id bigint, offset bigint")


def documents_in_few_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_whole_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                with_ids=False)
