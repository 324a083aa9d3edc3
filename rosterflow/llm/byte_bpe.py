"""Exact byte-level BPE encoding in linear time, and decoding.

A text is split by the tokenizer's pattern and every piece is encoded on its
own.  Instead of replaying merges, the encoder walks from left to right and
takes the longest vocabulary entry at each place, found by an Aho-Corasick
automaton over bytes mapped to Latin-1.  Two neighbouring tokens can stand in a
BPE result only if encoding their joined bytes gives just these two; where that
fails, the walk tries the next shorter token or steps back.  The test of a
pair depends on the pair alone and is remembered.  Places from which no valid
end exists are marked, so each is tried once and the work is linear in the
piece's length.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rosterflow.sources.tables import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Remembered pieces and pairs are dropped beyond this many entries, to bound a worker's memory.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id from a rank file (one base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Encoder:
    """Encodes pieces and texts by the given ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        import ahocorasick
        import regex

        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), len(token))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.pieces: dict[str, bytes] = {}

    def merged(self, piece: bytes) -> list[bytes]:
        """The tokens that merging by rank gives; used on two joined tokens only, which are short."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.tokens)), i) for i in range(len(parts) - 1))
            if rank == len(self.tokens):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` may follow ``left`` in a BPE result."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [0] * len(piece)
        for end, size in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - size] = max(longest[end + 1 - size], size)
        dead = bytearray(len(piece) + 1)
        found: list[bytes] = []
        at, size = 0, longest[0]
        while at < len(piece):
            token = piece[at:at + size]
            while size and (token not in self.ranks or dead[at + size] or found and not self.fits(found[-1], token)):
                size -= 1
                token = piece[at:at + size]
            if size:
                found.append(token)
                at += size
                size = longest[at] if at < len(piece) else 0
            elif found:
                dead[at] = 1
                size = len(found.pop())
                at -= size
            else:
                raise ValueError("the ranks do not cover every byte")
        return [self.ranks[token] for token in found]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        known, out = self.pieces, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                ids = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(piece) < 64:
                    known[piece] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a sequence of ids."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(df: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: its key and ``ids`` (array of int); null and empty texts give no ids.

    ``ranks_path`` must be readable on every worker.  The vocabulary is loaded once per task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(ranks_path))
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                ids = [encoder.encode(t or "").astype(np.int32) for t in rows.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(ends, values)], [key, "ids"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def encode_and_decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode the ids again: ``doc_id``, token count and digests of ids and decoded bytes.

    Null texts count as empty.  The ids stay inside the task, so only digests leave it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(ranks_path))
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for value in batch.column(1):
                ids = encoder.encode(value.as_py() or "")
                counts.append(len(ids))
                id_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(text_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return df.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE round trip of all documents; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_and_decode(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
