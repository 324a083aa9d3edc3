"""Whether a text reads like the labelled documents of its language.

A language classifier always names one of its languages, and the more surely the
longer the text is.  Here a text's evidence is the mean log-probability of its
three-byte sequences, which does not grow with length.  Every word counts in the
learned language that suits it best, so quotations in another learned language
do no harm.  A text is familiar if its evidence is not far below that of the
labelled documents; short texts, whose mean says less, get more room.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rosterflow.llm.language_id import LONGEST, LOWER, Network, judge
from rosterflow.llm.text import SHORT_SLICE_BYTES, RangeHasher, byte_slices, flat_bytes, letter_bounds

# Sequences are counted by a hash of so many values.
SLOTS = 1 << 16
# Count given to every value, so that unseen sequences are unlikely and not impossible.
UNSEEN = 0.1
# Spreads below the usual evidence at which a text is no longer familiar.
FAR = 6
# The limit lies at least this share of the way from usual evidence to that of unseen sequences, so that capitals or a
# few words said over and over do not make a text unfamiliar.
LEAST_ROOM = 0.25
LETTERS = np.zeros(256, bool)
LETTERS[128:] = LETTERS[97:123] = True


def sequences(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each byte with its neighbours (blank for what is no letter or another text), and which bytes are letters."""
    flat = LOWER[flat]
    letter = LETTERS[flat]
    here = np.where(letter, flat, 32).astype(np.uint32)
    before, after = np.full(len(flat), 32, np.uint32), np.full(len(flat), 32, np.uint32)
    before[1:], after[:-1] = here[:-1], here[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(flat))]
    before[cuts] = after[cuts - 1] = 32
    return ((before << 16 | here << 8 | after) * np.uint32(2654435761)) >> np.uint32(16), letter


@dataclass
class Familiar:
    """Log-probabilities of sequences, and the usual evidence with its spreads, for each language."""

    tables: dict[str, np.ndarray]
    usual: dict[str, tuple[float, float, float]]  # median, spread between documents, spread between sequences

    def evidence(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean log-probability of each text's letters (0 without any) and their number."""
        starts, _, first = letter_bounds(flat, offsets, LONGEST)
        slots, letter = sequences(flat, offsets)
        best = np.full(len(starts), -np.inf)
        if len(starts):
            for table in self.tables.values():
                best = np.maximum(best, np.add.reduceat(np.where(letter, table[slots], 0), starts, dtype=np.float64))
        count = np.diff(np.concatenate([[0], np.cumsum(letter)])[offsets])
        sums = np.concatenate([[0], np.cumsum(best)])[first]
        return np.diff(sums) / np.maximum(count, 1), count

    def limit(self, language: str | None, count: int) -> float:
        """Least evidence of a familiar text with so many letters; none suffices in a language that was not learned."""
        if language not in self.usual or not count:
            return np.inf
        median, between, within = self.usual[language]
        return median - FAR * np.sqrt(between ** 2 + within ** 2 / count)


def train_familiar(texts: DataFrame, rows: list[Row]) -> Familiar:
    """Learn from the labelled texts and words that the language network learns from."""
    words: dict[str, list[bytes]] = {}
    for r in rows:
        words.setdefault(r.lang, []).append(bytes(r.word))
    tables, within = {}, {}
    for lang, own in words.items():
        flat = np.frombuffer(b" ".join(own), np.uint8)
        slots, letter = sequences(flat, np.array([0, len(flat)]))
        counts = np.bincount(slots[letter], minlength=SLOTS) + UNSEEN
        tables[lang] = np.log(counts / counts.sum()).astype(np.float32)
        within[lang] = float(tables[lang][slots[letter]].std())
    model = Familiar(tables, {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, limit=SHORT_SLICE_BYTES):
                found, count = model.evidence(*flat_bytes(part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found), pa.array(count > 0)], ["lang", "found", "any"])

    rows = texts.mapInArrow(run, "lang string, found double, any boolean").where("any").collect() if tables else []
    for lang in tables:
        # A twentieth of the documents may be mislabelled or odd without moving the limit.
        low, median = np.quantile([r.found for r in rows if r.lang == lang], [0.05, 0.5])
        between = max((median - low) / 1.645, LEAST_ROOM * (median - tables[lang].min()) / FAR)
        model.usual[lang] = (float(median), float(between), within[lang])
    return model


def familiar_rows(df: DataFrame, network: Network | None, model: Familiar) -> DataFrame:
    """Rows whose text is familiar for the language that the network takes it to be in; texts without letters go."""
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    text_at = df.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for part in byte_slices(batch, limit=SHORT_SLICE_BYTES):
                flat, offsets = flat_bytes(part.column(text_at))
                languages, _ = judge(network, hasher, flat, offsets, part.column(len(part.columns) - 1).to_numpy(zero_copy_only=False))
                found, count = model.evidence(flat, offsets)
                least = [model.limit(lang, n) for lang, n in zip(languages, count)]
                kept = part.filter(pa.array(found >= np.array(least)))
                yield pa.RecordBatch.from_arrays(kept.columns[:-1], kept.schema.names[:-1])

    return df.select("*", letters.alias("_letters")).mapInArrow(run, df.schema)
