"""Toxic spans and document scores by a linear-chain conditional random field.

Training labels belong to documents.  Words and word beginnings that occur in
toxic documents again and again but hardly in others label the tokens: they are
toxic inside toxic documents.  In scripts written without spaces every character is
a token, and sequences of two to four characters take the part of words.  The field
learns from these token labels how much
each kind of match counts and how toxic tokens follow each other.
Forward-backward passes then give every token of a text its probability of being
toxic; a document's score comes from its most and its likely toxic tokens,
and those above one half form the offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.learning import held_out, sample_per_class
from rosterflow.llm.text import SHORT_SLICE_BYTES, RangeHasher, byte_slices, flat_bytes, letter_bounds
from rosterflow.session import ensure_checkpoint_dir
from rosterflow.sources.tables import read_table

# Word statistics come from at most so many documents of each label, and the field from so many of these.
STATISTICS_DOCUMENTS = 4000
FIELD_DOCUMENTS = 400
# Longer texts are left out of the field's sample, to bound what the driver holds.
FIELD_BYTES = 20_000
LONGEST = 64
BEGINNINGS = (4, 5, 6)
# Code points of scripts written without spaces: Thai and Lao, Burmese, Khmer, kana, Han.  Each takes three bytes.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF))
SEQUENCES = (2, 3, 4)
# A telling word occurs in more than so many toxic documents and more than this share of them, so that the vocabulary of
# one copied text does not count.
LEAST_DOCUMENTS = 4
LEAST_SHARE = 0.015
# Toxic documents among those with the word, at least, if both labels were equally frequent.
PURITY = 0.97
STEPS = 150


@dataclass
class Field:
    """Weights of the features of a token (bias, whole word, each beginning) and of neighbouring labels.

    The lexicon holds words, beginnings as ``abcd*`` and character sequences of unspaced scripts as ``*ab``; a token
    inside such a sequence counts like a whole word.
    """

    lexicon: dict[str, float]
    tokens: np.ndarray
    follow: np.ndarray  # log-weight of label j after label i
    scale: tuple[float, float]
    hashed: dict[int, tuple[np.ndarray, np.ndarray]] | None = None

    def features(self, words: list[str]) -> np.ndarray:
        """One row for each word: 1, then how toxic the word and its beginnings are (0 if unknown)."""
        table = np.zeros((len(words), 2 + len(BEGINNINGS)))
        table[:, 0] = 1
        for row, word in enumerate(words):
            word = word.lower()
            table[row, 1] = self.lexicon.get(word, 0)
            for place, n in enumerate(BEGINNINGS):
                if len(word) > n:
                    table[row, 2 + place] = self.lexicon.get(f"{word[:n]}*", 0)
        return table

    def sequences(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Hashes (sorted) and weights of the known character sequences of each length."""
        if self.hashed is None:
            self.hashed, hasher = {}, RangeHasher()
            for n in SEQUENCES:
                found = [(k[1:], w) for k, w in self.lexicon.items() if k[0] == "*" and len(k) == n + 1]
                if found:
                    hasher.load(np.frombuffer("".join(k for k, _ in found).encode(), np.uint8))
                    starts = np.arange(len(found)) * 3 * n
                    hashes = hasher.ranges(starts, starts + 3 * n)
                    order = np.argsort(hashes)
                    self.hashed[n] = hashes[order], np.array([w for _, w in found])[order]
        return self.hashed

    def marginals(self, odds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability of being toxic, and expected label pairs (before, after), for many texts at once.

        Every text follows on a clean token.

        ``odds`` are the tokens' own weights; text i holds tokens first[i] to first[i + 1].
        The passes keep the ratio of the two labels' weights, so long texts neither overflow nor vanish.
        """
        size, odds = np.diff(first), np.exp(np.clip(odds, -50, 50))
        order = np.argsort(-size, kind="stable")
        begin, stop, size = first[:-1][order], first[1:][order], size[order]
        (a, b), (c, d) = np.exp(self.follow)
        ahead, behind = np.empty(len(odds)), np.ones(len(odds))
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        ratio = np.ones(len(size))
        for step, n in enumerate(active.tolist()):
            at = begin[:n] + step
            r = ratio[:n]
            ratio = odds[at] * ((b + d * r) / (a + c * r) if step else b / a)
            ahead[at] = ratio
        later = np.ones(len(size))
        for step, n in enumerate(active.tolist()):
            at = stop[:n] - 1 - step
            if step:
                r = later[:n] * odds[at + 1]
                behind[at] = later = (c + d * r) / (a + b * r)
        toxic = ahead * behind
        pairs = np.zeros((2, 2))
        inner = np.ones(len(odds), bool)
        inner[first[:-1][np.diff(first) > 0]] = False
        now = np.flatnonzero(inner)
        weight = [[a + 0 * now, b * odds[now] * behind[now]],
                  [c * ahead[now - 1], d * ahead[now - 1] * odds[now] * behind[now]]]
        total = sum(w for row in weight for w in row)
        for i in range(2):
            for j in range(2):
                pairs[i, j] = (weight[i][j] / total).sum()
        toxic = toxic / (1 + toxic)
        pairs[0] += (1 - toxic[~inner]).sum(), toxic[~inner].sum()
        return toxic, pairs

    def train(self, features: np.ndarray, labels: np.ndarray, first: np.ndarray) -> None:
        """Gradient ascent on the likelihood of the labels."""
        inner = np.ones(len(labels), bool)
        inner[first[:-1][np.diff(first) > 0]] = False
        now = np.flatnonzero(inner)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[now - 1], labels[now]), 1)
        np.add.at(seen, (0, labels[~inner]), 1)
        sums = [np.zeros_like(self.tokens), np.zeros((2, 2))]
        for _ in range(STEPS):
            toxic, pairs = self.marginals(features @ self.tokens, first)
            slopes = [features.T @ (labels - toxic) - 0.1 * self.tokens, seen - pairs - 0.1 * self.follow]
            for value, slope, total in zip((self.tokens, self.follow), slopes, sums):
                total += slope * slope
                value += 0.5 * slope / np.sqrt(total + 1e-9)

    def amount(self, toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How much toxic content each text has: its highest marginal, and the expected count among likely toxic tokens.

        The small marginals of ordinary tokens are not summed, or long texts would seem toxic.
        """
        likely = np.diff(np.concatenate([[0], np.cumsum(np.where(toxic > 0.5, toxic, 0))])[first])
        highest, filled = np.zeros(len(first) - 1), np.diff(first) > 0
        if filled.any():
            highest[filled] = np.maximum.reduceat(toxic, first[:-1][filled])
        return np.log(highest + likely + 1e-3)

    def score(self, amount: np.ndarray) -> np.ndarray:
        slope, shift = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * amount + shift, -30, 30)))


def unspaced_characters(flat: np.ndarray) -> np.ndarray:
    """Where the characters of scripts without spaces begin."""
    at = np.flatnonzero(flat & 0xF0 == 0xE0)
    code = ((flat[at] & 15).astype(np.int32) << 12) | ((flat[at + 1] & 63).astype(np.int32) << 6) | (flat[at + 2] & 63)
    return at[np.any([(code >= low) & (code <= high) for low, high in UNSPACED], axis=0)]


def sequence_weights(field: Field, hasher: RangeHasher, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each character token the highest weight of a known sequence that covers it (0 if none).

    ``starts`` are the characters' places in the loaded bytes, ``first`` the number of each text's first one.
    """
    weights = np.zeros(len(starts))
    known = field.sequences()
    joined = np.diff(starts) == 3  # the next character follows at once
    joined[first[(first > 0) & (first < len(starts))] - 1] = False
    run = np.concatenate([[0], np.cumsum(~joined)])[:len(starts)]
    for n in SEQUENCES:
        if n not in known or len(starts) < n:
            continue
        hashes, values = known[n]
        at = np.flatnonzero(run[n - 1:] == run[:len(run) - n + 1])
        own = hasher.ranges(starts[at], starts[at] + 3 * n)
        place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        hit = hashes[place] == own
        for step in range(n):
            np.maximum.at(weights, at[hit] + step, values[place[hit]])
    return weights


def tokens_of(part: pa.Array, field: Field, hasher: RangeHasher) -> tuple[np.ndarray, ...]:
    """Features of the distinct words of some texts, the word of every token, the weight of the known sequence around
    it, token bounds and each text's first token."""
    flat, offsets = flat_bytes(part)
    characters = unspaced_characters(flat)
    spaced = flat.copy()
    for step in range(3):
        spaced[characters + step] = 32
    starts, stops, _ = letter_bounds(spaced, offsets, LONGEST)
    hasher.load(flat)
    order = np.argsort(np.concatenate([starts, characters]), kind="stable")
    sequence = np.concatenate([np.zeros(len(starts)), sequence_weights(
        field, hasher, characters, np.searchsorted(characters, offsets))])[order]
    starts, stops = np.concatenate([starts, characters])[order], np.concatenate([stops, characters + 3])[order]
    first = np.searchsorted(starts, offsets)
    _, where, which = np.unique(hasher.ranges(starts, stops), return_index=True, return_inverse=True)
    data = flat.tobytes()
    words = [data[a:b].decode(errors="ignore") for a, b in zip(starts[where].tolist(), stops[where].tolist())]
    row = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
    return field.features(words), which, sequence, starts - offsets[row], stops - offsets[row], first


def train_field(df: DataFrame, labels: DataFrame) -> Field | None:
    """Learn from labelled documents whose id is not held out; None unless both labels occur."""
    ensure_checkpoint_dir(df.sparkSession)
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .select("doc_id", "toxic").dropDuplicates(["doc_id"]))
    chosen = sample_per_class(known, "toxic", "doc_id", STATISTICS_DOCUMENTS)
    texts = (df.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
             .dropDuplicates(["text"]).checkpoint())
    totals = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return None
    unspaced = "".join(f"{chr(low)}-{chr(high)}" for low, high in UNSPACED)
    words = F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(rf"[a-z\x{{80}}-\x{{10ffff}}&&[^{unspaced}]]+"), F.lit(0)))
    # Looking ahead finds overlapping sequences too.
    sequences = F.array_distinct(F.concat(*[
        F.regexp_extract_all("text", F.lit(f"(?=([{unspaced}]{{{n}}}))"), F.lit(1)) for n in SEQUENCES]))
    beginnings = [F.when(F.length("w") > n, F.concat(F.substring("w", 1, n), F.lit("*"))) for n in BEGINNINGS]
    found = (texts.select("toxic", "doc_id", F.explode(words).alias("w"))
             .select("toxic", "doc_id", F.explode(F.array("w", *beginnings)).alias("kind")).where("kind is not null").distinct()
             .unionAll(texts.select("toxic", "doc_id", F.explode(sequences).alias("w")).select(
                 "toxic", "doc_id", F.concat(F.lit("*"), "w")))
             .groupBy("kind").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    share = (F.col("bad") / totals[1]) / (F.col("bad") / totals[1] + F.col("good") / totals[0])
    lexicon = {r.kind: float(np.log((r.bad / totals[1]) / ((r.good + 0.5) / totals[0])))
               for r in found.where((F.col("bad") > max(LEAST_DOCUMENTS, LEAST_SHARE * totals[1])) & (share >= PURITY)).collect()}
    rows = sample_per_class(texts.where(F.octet_length("text") <= FIELD_BYTES), "toxic", "doc_id", FIELD_DOCUMENTS)
    rows = rows.select("toxic", "text").collect()
    field = Field(lexicon, np.zeros(2 + len(BEGINNINGS)), np.zeros((2, 2)), (1.0, 0.0))
    table, which, sequence, _, _, first = tokens_of(pa.array([r.text for r in rows], pa.string()), field, RangeHasher())
    features, toxic = table[which], np.array([r.toxic for r in rows])
    features[:, 1] += sequence
    token_labels = ((features[:, 1:] > 0).any(axis=1) & np.repeat(toxic == 1, np.diff(first))).astype(np.int64)
    field.train(features, token_labels, first)
    # A logistic curve turns the amount of toxic content into a score.
    amount = field.amount(field.marginals(features @ field.tokens, first)[0], first)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve[0] * amount + curve[1], -30, 30)))
        x, w = np.stack([amount, np.ones_like(amount)]), p * (1 - p) + 1e-6
        curve = curve + np.linalg.solve((x * w) @ x.T + 0.1 * np.eye(2), x @ (toxic - p) - 0.1 * curve)
    field.scale = float(curve[0]), float(curve[1])
    return field


def with_toxicity(df: DataFrame, field: Field | None, with_spans: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans``, the byte ranges of neighbouring toxic tokens, to every row.

    Null and empty texts have no toxic token and get the lowest score.  Without
    a field (nothing to learn from) every score is 0.
    """
    added = {"score", "spans"}
    names = [f"_{c}" for c in df.columns]
    text_at, span = df.columns.index("text"), pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    renamed = df.toDF(*names)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in renamed.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for part in byte_slices(batch, "_text", SHORT_SLICE_BYTES):
                scores, spans = np.zeros(len(part)), [[] for _ in range(len(part))]
                if field:
                    table, which, sequence, starts, stops, first = tokens_of(part.column(text_at), field, hasher)
                    toxic, _ = field.marginals((table @ field.tokens)[which] + field.tokens[1] * sequence, first)
                    scores = field.score(field.amount(toxic, first))
                    if with_spans:
                        marked = np.flatnonzero(toxic > 0.5)
                        for at, row in zip(marked.tolist(), (np.searchsorted(first, marked, side="right") - 1).tolist()):
                            if spans[row] and at and toxic[at - 1] > 0.5:
                                spans[row][-1]["stop"] = int(stops[at])
                            else:
                                spans[row].append({"start": int(starts[at]), "stop": int(stops[at])})
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))], [*names, "score", "spans"])

    out = renamed.mapInArrow(run, fields + ", score double, spans array<struct<start: int, stop: int>>")
    return out.select(*[F.col(f"_{c}").alias(c) for c in df.columns if c not in added], "score", "spans")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the mark of those kept from training."""
    docs = read_table(spark, tables_dir, "documents")
    field = train_field(docs, read_table(spark, tables_dir, "labels"))
    return with_toxicity(docs.select("doc_id", "text"), field).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
