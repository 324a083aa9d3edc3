"""Pack tokenised documents into training sequences of several lengths without padding.

Context sizes form tiers (256, 512, 1024 and 2048 tokens).  A document first
gives all its whole windows of the longest size; what remains goes to the
smallest tier that holds it.  Each tier opens a window for each of its pieces,
fills the gap with the largest waiting pieces of shorter tiers and closes it
with a cut from a further one, so windows come out full.  Windows of one size
are dealt into step groups of equal token counts, for training steps of even
cost.

Every task packs the rows it reads; no text is shuffled.  A task holds at most
``WAITING`` tokens that wait for a window, plus one slice of texts.  Step groups
run across tasks: each task numbers its windows of a size, and a small table of
their counts tells where its numbers begin, so only the last group of each size
is not full.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.text import SHORT_SLICE_BYTES, RangeHasher, byte_slices, flat_bytes, word_bounds
from rosterflow.operators.corrections import write_version
from rosterflow.session import new_run_dir
from rosterflow.sources.tables import read_table

TIERS = (256, 512, 1024, 2048)
GROUP_TOKENS = 1 << 15
WAITING = 1 << 20
# Known words and their parts: 16 bytes of a worker's memory for each slot and 2 to 4 for each remembered id, twice.
SLOT_BITS = 19
REMEMBERED = 1 << 22
END_OF_DOCUMENT = 1


class KnownRanges:
    """Ids of byte ranges seen before, found by hash.

    A hash has one slot, where a later range may displace an earlier one.
    """

    def __init__(self, id_type: np.dtype) -> None:
        self.id_type = id_type
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(1 << SLOT_BITS, np.uint64)
        self.begins, self.sizes = np.zeros(1 << SLOT_BITS, np.int32), np.zeros(1 << SLOT_BITS, np.int32)
        self.pool, self.used = np.empty(1 << 16, self.id_type), 0

    def keep(self, ids: np.ndarray) -> int:
        """Append ids to the pool and return their place."""
        begin, self.used = self.used, self.used + len(ids)
        if self.used > len(self.pool):
            self.pool = np.concatenate([self.pool[:begin], np.empty(max(begin // 2, len(ids)), self.id_type)])
        self.pool[begin:self.used] = ids
        return begin

    def encode(self, flat: np.ndarray, starts: np.ndarray, stops: np.ndarray, hasher: RangeHasher,
               learn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ranges one after another, and how many each has; ``learn`` gives the same for unknown ones."""
        if self.used > REMEMBERED:
            self.forget()
        hasher.load(flat)
        hashes, where, which = np.unique(hasher.ranges(starts, stops), return_index=True, return_inverse=True)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        begins, sizes = self.begins[slots], self.sizes[slots]
        new = np.flatnonzero(self.hashes[slots] != hashes)
        if len(new):
            data = flat.tobytes()
            unknown = [data[a:b] for a, b in zip(starts[where[new]].tolist(), stops[where[new]].tolist())]
            ids, sizes[new] = learn(unknown)
            begins[new] = self.keep(ids) + np.cumsum(sizes[new]) - sizes[new]
            self.hashes[slots[new]], self.begins[slots[new]], self.sizes[slots[new]] = hashes[new], begins[new], sizes[new]
        each = sizes[which].astype(np.int64)
        ends = np.cumsum(each)
        return self.pool[np.arange(each.sum()) + np.repeat(begins[which] - (ends - each), each)], each


class WordEncoder:
    """Encodes many texts at once with a tokenizer that drops white space and never joins across it.

    Only words not known yet are encoded.  Words of plain Latin letters, digits
    and signs are cut by the tokenizer's own split pattern, and parts not known
    yet go straight to its merge model; all others (other scripts, combining
    marks, special tokens) go through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.whole.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        # Whether a token ends a part: the last one of each part does, and no other.
        vocab = self.whole.get_vocab()
        self.closing = np.zeros(max(vocab.values()) + 1, bool)
        self.closing[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        # Characters that every Unicode version treats alike; the dotted capital I has a lower case of two characters.
        self.plain = regex.compile(r"[\n!-~¡-įı-ž]*").fullmatch
        to_visible = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # The visible form of each character's bytes, as the merge model expects it.
        self.visible = {c: to_visible(chr(c))[0][0] for c in [*range(0x21, 0x7F), *range(0xA1, 0x180)]}
        # The tokenizer's split pattern for these characters, with line feeds kept to tell words apart.
        letters, numbers = ("".join(regex.findall(kind, "".join(map(chr, self.visible)))) for kind in (r"\p{L}", r"\p{N}"))
        self.parts = re.compile(rf"\n|'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^\s{letters}{numbers}]+").findall
        self.hasher = RangeHasher()
        id_type = np.min_scalar_type(len(self.closing) - 1)
        self.known_words, self.known_parts = KnownRanges(id_type), KnownRanges(id_type)

    def learn_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = b"\n".join(words).decode()
        if "<|" not in text and self.plain(text):
            return self.plain_words(text)
        odd = np.array([b"<|" in w or not self.plain(w.decode()) for w in words])
        found = [self.whole.encode(w.decode(), add_special_tokens=False).ids for w, o in zip(words, odd) if o]
        sizes = np.zeros(len(words), np.int64)
        sizes[odd] = [len(ids) for ids in found]
        plain = np.zeros(0, np.uint32)
        if not odd.all():
            plain, sizes[~odd] = self.plain_words(b"\n".join(w for w, o in zip(words, odd) if not o).decode())
        ids = np.empty(sizes.sum(), np.uint32)
        from_odd = np.repeat(odd, sizes)
        ids[from_odd], ids[~from_odd] = [i for own in found for i in own], plain
        return ids, sizes

    def plain_words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words on the lines of ``text``, and how many each has."""
        flat = np.frombuffer(" ".join(self.parts(text.lower())).encode(), np.uint8)
        starts, stops, _ = word_bounds(flat, np.array([0, len(flat)]))
        ids, each = self.known_parts.encode(flat, starts, stops, self.hasher, self.learn_parts)
        ends = np.concatenate([[0], np.cumsum(each)])
        last = np.searchsorted(starts, np.append(np.flatnonzero(flat == 10), len(flat)))
        return ids, np.diff(ends[last], prepend=0)

    def learn_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = b" ".join(parts).decode().translate(self.visible)
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self.closing[ids]), prepend=-1)

    def encode(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the end of each text's ids."""
        starts, stops, first = word_bounds(flat, offsets)
        ids, each = self.known_words.encode(flat, starts, stops, self.hasher, self.learn_words)
        return ids.astype(np.uint32), np.concatenate([[0], np.cumsum(each)])[first[1:]]


class Packer:
    """Turns a stream of documents' ids into full sequences.

    A piece is (length, number, document, place in it, ids); sequences come out
    as (size, pieces).
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS) -> None:
        self.tiers = sorted(tiers)
        self.waiting: list[list[tuple]] = [[] for _ in self.tiers]  # each sorted by length
        self.tokens = self.number = 0

    def keep(self, document, place: int, ids: np.ndarray) -> None:
        """Let a piece shorter than the longest window wait in its tier."""
        self.number += 1
        tier = next(i for i, size in enumerate(self.tiers) if size >= len(ids))
        insort(self.waiting[tier], (len(ids), self.number, document, place, ids))
        self.tokens += len(ids)

    def add(self, document, ids: np.ndarray) -> Iterator[tuple[int, list]]:
        window = self.tiers[-1]
        whole = len(ids) - len(ids) % window
        for place in range(0, whole, window):
            yield window, [(document, place, ids[place:place + window])]
        if whole < len(ids):
            self.keep(document, whole, ids[whole:])
        if self.tokens > WAITING:
            yield from self.pack()

    def take(self, tier: int, gap: int) -> tuple | None:
        """The largest piece of at most ``gap`` tokens in tiers up to ``tier``, or else the shortest longer one."""
        for pool in reversed(self.waiting[:tier + 1]):
            if pool and pool[0][0] <= gap:
                return pool.pop(bisect_right(pool, gap, key=lambda p: p[0]) - 1)
        return next((pool.pop(0) for pool in self.waiting[:tier + 1] if pool), None)

    def pack(self, last: bool = False) -> Iterator[tuple[int, list]]:
        """Close windows from the longest tier down while there is something to fill their gaps.

        With ``last`` the rest, less than a window for each tier, comes out in
        sequences whose sizes are powers of two.
        """
        for tier in reversed(range(len(self.tiers))):
            size = self.tiers[tier]
            while self.waiting[tier] and self.tokens >= size:
                pieces, gap, piece = [], size, self.waiting[tier].pop()
                while gap:
                    length, _, document, place, ids = piece
                    self.tokens -= length
                    pieces.append((document, place, ids[:gap]))
                    if length > gap:
                        self.keep(document, place + gap, ids[gap:])
                    gap -= min(gap, length)
                    if gap and (piece := self.take(tier, gap)) is None:
                        break
                if gap:  # only longer tiers' pieces are left, which were packed before: wait for more rows
                    for document, place, ids in pieces:
                        self.keep(document, place, ids)
                    break
                yield size, pieces
        if last:
            rest = [p[2:] for pool in reversed(self.waiting) for p in pool]
            left = sum(len(p[2]) for p in rest)
            while left:
                size = min(self.tiers[-1], 1 << (left.bit_length() - 1))
                pieces, gap = [], size
                while gap:
                    document, place, ids = rest.pop()
                    pieces.append((document, place, ids[:gap]))
                    if len(ids) > gap:
                        rest.append((document, place + gap, ids[gap:]))
                    gap -= min(gap, len(ids))
                left -= size
                yield size, pieces


PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                   ("sequence_length", pa.int64()), ("step_group", pa.int64()), ("ids", pa.list_(pa.int32()))])


def pack_documents(df: DataFrame, tokenizer_path: str, tiers: tuple[int, ...] = TIERS,
                   with_ids: bool = True) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``): where it stands in which sequence.

    A document's ids are those of its text (null or empty: none) and the end
    token.  ``start`` is the piece's place in its document, ``offset`` its place
    in the sequence of ``sequence_length`` tokens, ``ids_crc32`` the checksum of
    its ids as little-endian unsigned 32-bit integers, ``step_group`` the training
    step: sequences of one length, ``GROUP_TOKENS`` tokens in all.  ``ids`` holds the token ids, unless ``with_ids`` is off.  Rows with
    equal or null ids are packed each for itself; other columns are ignored.
    """
    schema = PIECE if with_ids else pa.schema(list(PIECE)[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, base = WordEncoder(tokenizer_path), Packer(tiers), TaskContext.get().partitionId() << 32
        rows: list[list] = [[] for _ in schema]
        sequences, of_size = 0, {}

        def write(found: Iterator[tuple[int, list]]) -> None:
            nonlocal sequences
            for size, pieces in found:
                number = of_size.get(size, 0)
                of_size[size] = number + 1
                offset = 0
                for (key, total), place, ids in pieces:
                    row = (key, place, len(ids), zlib.crc32(np.ascontiguousarray(ids, "<u4")), total,
                           base + sequences, offset, size, number, ids.astype(np.int32) if with_ids else None)
                    for column, value in zip(rows, row):
                        column.append(value)
                    offset += len(ids)
                sequences += 1

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, schema)], schema=schema)
            for column in rows:
                column.clear()
            return out

        for batch in batches:
            for part in byte_slices(batch, limit=SHORT_SLICE_BYTES):
                flat, offsets = flat_bytes(part.column(1))
                ids, ends = encoder.encode(flat, offsets)
                start = 0
                for key, end in zip(part.column(0).to_pylist(), ends.tolist()):
                    own = np.append(ids[start:end], np.uint32(END_OF_DOCUMENT))
                    write(packer.add((key, len(own)), own))
                    start = end
                yield flush()
        write(packer.pack())
        write(packer.pack(last=True))
        yield flush()

    fields = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, " \
             "offset bigint, sequence_length bigint, step_group bigint"
    return in_step_groups(df.select("doc_id", "text").mapInArrow(run, fields + (", ids array<int>" if with_ids else "")))


def in_step_groups(pieces: DataFrame) -> DataFrame:
    """Turn ``step_group`` from a sequence's number among its task's sequences of one length into its training step.

    The pieces are written first, so that counts and numbers come from the same packing.  The counts have a row for
    each task and length; written too, they are broadcast only if Spark finds them small.
    """
    folder = new_run_dir(pieces.sparkSession, "packing")
    pieces = write_version(pieces, f"{folder}/pieces")
    task = F.shiftright("sequence_id", 32).alias("_task")
    before = F.sum("count").over(Window.partitionBy("sequence_length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    counts = write_version(pieces.where("offset = 0").groupBy(task, "sequence_length").count().select(
        "_task", "sequence_length", F.coalesce(before, F.lit(0)).alias("_before")), f"{folder}/counts")
    # Steps of one length are numbered from 0; the length in the low bits keeps those of different lengths apart.
    step = F.floor((F.col("_before") + F.col("step_group")) * F.col("sequence_length") / GROUP_TOKENS)
    return (pieces.withColumn("_task", task).join(counts, ["_task", "sequence_length"])
            .withColumn("step_group", F.shiftleft(step, 24) + F.col("sequence_length")).select(*pieces.columns))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"),
                          with_ids=False)
