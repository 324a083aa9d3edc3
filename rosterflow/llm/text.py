"""Arrow batches of texts as flat byte arrays, and vectorised hashing of words and substrings.

Everything works on the UTF-8 bytes of whole texts.  A batch is cut into slices
of a few megabytes (a longer text is a slice of its own), so memory depends on
the longest text and not on the number of rows Spark sends at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
# For steps that hold many values for every byte, and gain less from long slices.
SHORT_SLICE_BYTES = 1 << 19

# Words are maximal runs of bytes other than blank, tab, line feed, vertical tab, form feed and return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def byte_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose texts hold at most ``limit`` bytes (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of ``column`` (null: empty) as one byte array, and the offset of each text plus the end."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class RangeHasher:
    """64-bit hashes of any byte ranges of a flat text, in constant time each.

    Prefix sums of byte codes times powers of an odd base, modulo 2**64: the
    difference of two prefix sums, divided by the power at its start, depends on
    the range's bytes only.
    """

    def __init__(self, seed: int = 7) -> None:
        self.codes = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
        self.inverse = np.uint64(pow(int(BASE), -1, 2**64))
        self.powers = self.inverses = np.ones(0, np.uint64)

    def load(self, flat: np.ndarray) -> None:
        if len(flat) > len(self.powers):
            size = 1 << len(flat).bit_length()
            self.powers = np.cumprod(np.full(size, BASE, np.uint64))
            self.inverses = np.cumprod(np.full(size, self.inverse, np.uint64))
        self.sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(self.codes[flat] * self.powers[:len(flat)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash of each range [start, stop); empty ranges give 0."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        at = np.minimum(starts, len(self.inverses) - 1)
        return (self.sums[stops] - self.sums[starts]) * self.inverses[at]


def word_bounds(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (plus the total)."""
    table = np.ones(256, bool)
    table[list(SPACES)] = False
    inside = table[flat]
    cuts = offsets[(offsets > 0) & (offsets < len(flat))]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as Spark's long."""
    return values.view(np.int64)


def letter_bounds(flat: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_bounds`` for runs of ASCII letters and non-ASCII bytes; runs over ``longest`` bytes come in pieces."""
    letter = np.zeros(256, np.uint8)
    letter[128:] = letter[65:91] = letter[97:123] = 97
    letter[letter == 0] = 32
    starts, stops, _ = word_bounds(letter[flat], offsets)
    pieces = np.maximum(-(-(stops - starts) // longest), 1)
    ends = np.cumsum(pieces)
    inner = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - pieces, pieces)
    starts = np.repeat(starts, pieces) + inner * longest
    return starts, np.minimum(starts + longest, np.repeat(stops, pieces)), np.searchsorted(starts, offsets)
