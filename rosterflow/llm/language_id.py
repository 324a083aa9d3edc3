"""Language of documents by a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word from both ends and gives language
probabilities at every byte.  A word's evidence is the mean log-probability over
its bytes, and a document's is the sum over all its words.  As a word's evidence
does not depend on its neighbours, each distinct word of a slice of texts is read
once.  The network is small and trained here, by backpropagation through time on
a bounded sample of words of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.learning import held_out, sample_per_class
from rosterflow.llm.text import RangeHasher, byte_slices, flat_bytes, letter_bounds
from rosterflow.sources.tables import read_table

# Training reads at most so many documents, and then distinct words, of each language.
TRAIN_DOCUMENTS = 400
TRAIN_WORDS = 4000
HIDDEN = 12
EPOCHS = 10
BATCH = 128
LONGEST = 24
UNKNOWN = "und"
# Bytes with ASCII capitals made small.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read(letters: np.ndarray, inputs: np.ndarray, gates: np.ndarray, update: np.ndarray) -> list[tuple]:
    """States along the columns of ``letters``: (state before, update gate, reset gate, candidate, state) at each."""
    size = update.shape[0]
    state, steps = np.zeros((len(letters), size), np.float32), []
    for column in letters.T:
        given = inputs[column]
        both = _sigmoid(given[:, :2 * size] + state @ gates)
        z, r = both[:, :size], both[:, size:]
        c = np.tanh(given[:, 2 * size:] + (r * state) @ update)
        before, state = state, state + z * (c - state)
        steps.append((before, z, r, c, state))
    return steps


def learn_from(letters: np.ndarray, steps: list[tuple], wanted: np.ndarray, inputs: np.ndarray, gates: np.ndarray,
               update: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients of the three weight arrays, given those of the states (place, word, unit)."""
    d_inputs, d_gates, d_update = np.zeros_like(inputs), np.zeros_like(gates), np.zeros_like(update)
    carried = np.zeros_like(steps[0][0])
    for at in reversed(range(len(steps))):
        before, z, r, c, _ = steps[at]
        d_state = carried + wanted[at]
        d_c = d_state * z * (1 - c * c)
        d_reset = d_c @ update.T
        d_both = np.concatenate([d_state * (c - before) * z * (1 - z), d_reset * before * r * (1 - r)], axis=1)
        carried = d_state * (1 - z) + d_reset * r + d_both @ gates.T
        d_gates += before.T @ d_both
        d_update += (r * before).T @ d_c
        np.add.at(d_inputs, letters[:, at], np.concatenate([d_both, d_c], axis=1))
    return d_inputs, d_gates, d_update


class Network:
    """Two reading directions and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, shape[0] ** -0.5 if shape[0] < 99 else 0.3, shape).astype(np.float32)
        self.languages = languages
        self.weights = [w for _ in range(2) for w in (normal(256, 3 * HIDDEN), normal(HIDDEN, 2 * HIDDEN), normal(HIDDEN, HIDDEN))]
        self.weights += [normal(2 * HIDDEN, len(languages)), np.zeros(len(languages), np.float32)]

    def states(self, letters: np.ndarray) -> tuple[list, list, np.ndarray]:
        ahead, back = read(letters, *self.weights[:3]), read(letters[:, ::-1], *self.weights[3:6])
        both = np.stack([np.concatenate([a[4], b[4]], axis=1) for a, b in zip(ahead, reversed(back))])
        return ahead, back, both

    def at_positions(self, both: np.ndarray) -> np.ndarray:
        """Log-probabilities of the languages at each place of each word."""
        scores = both @ self.weights[6] + self.weights[7]
        scores -= scores.max(axis=-1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))

    def evidence(self, letters: np.ndarray) -> np.ndarray:
        """Mean log-probabilities of words of equal length (one row of byte values each)."""
        return self.at_positions(self.states(letters)[2]).mean(axis=0)

    def gradients(self, letters: np.ndarray, shares: np.ndarray) -> list[np.ndarray]:
        """Gradients of the cross entropy with each word's shares of languages, averaged over its places."""
        ahead, back, both = self.states(letters)
        d_scores = (np.exp(self.at_positions(both)) - shares) / both.shape[0] / both.shape[1]
        d_both = d_scores @ self.weights[6].T
        d_out = np.einsum("twh,twl->hl", both, d_scores)
        return [*learn_from(letters, ahead, d_both[:, :, :HIDDEN], *self.weights[:3]),
                *learn_from(letters[:, ::-1], back, d_both[::-1, :, HIDDEN:], *self.weights[3:6]),
                d_out, d_scores.sum(axis=(0, 1))]

    def train(self, words: dict[bytes, np.ndarray], seed: int = 5) -> None:
        """Adam steps over batches of words of equal length."""
        rng = np.random.default_rng(seed)
        first, second, step = [0 * w for w in self.weights], [0 * w for w in self.weights], 0
        by_length: dict[int, list[bytes]] = {}
        for word in sorted(words):
            by_length.setdefault(len(word), []).append(word)
        for epoch in range(EPOCHS):
            batches = [own[i:i + BATCH] for own in map(rng.permutation, map(np.array, by_length.values()))
                       for i in range(0, len(own), BATCH)]
            for at in rng.permutation(len(batches)):
                batch = [bytes(w) for w in batches[at]]
                letters = np.stack([np.frombuffer(w, np.uint8) for w in batch])
                step += 1
                for i, g in enumerate(self.gradients(letters, np.stack([words[w] for w in batch]))):
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.99 * second[i] + 0.01 * g * g
                    rate = 0.02 * (1 - epoch / EPOCHS) + 0.001
                    self.weights[i] = (self.weights[i] - rate * (first[i] / (1 - 0.9 ** step))
                                       / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def training_texts(df: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of at most ``TRAIN_DOCUMENTS`` labelled rows of each language that are not held out."""
    usable = df.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "lang")
    chosen = sample_per_class(usable, "lang", "doc_id", TRAIN_DOCUMENTS)
    return df.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")


def training_words(texts: DataFrame) -> list[Row]:
    """``lang``, ``word`` (bytes) and ``count`` of at most ``TRAIN_WORDS`` distinct words of each language.

    Long runs of letters, such as sentences written without spaces, come in the
    pieces that ``with_language`` reads.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for part in byte_slices(batch):
                flat, offsets = flat_bytes(part.column(1))
                flat = LOWER[flat]
                starts, stops, first = letter_bounds(flat, offsets, LONGEST)
                hasher.load(flat)
                hashes, found = hasher.ranges(starts, stops), []
                for lang, begin, end in zip(part.column(0).to_pylist(), first[:-1], first[1:]):
                    _, where, counts = np.unique(hashes[begin:end], return_index=True, return_counts=True)
                    found += [(lang, flat[starts[w]:stops[w]].tobytes(), n) for w, n in zip(where + begin, counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.binary(), pa.int64()))],
                    ["lang", "word", "count"])

    words = (texts.select("lang", "text").mapInArrow(run, "lang string, word binary, count bigint")
             .groupBy("lang", "word").agg(F.sum("count").alias("count")))
    return sample_per_class(words, "lang", "word", TRAIN_WORDS).collect()


def train_network(df: DataFrame) -> Network | None:
    """Learn from rows with a language and an id that is not held out; None if there are none.

    The sample is bounded by ``TRAIN_DOCUMENTS`` and ``TRAIN_WORDS`` for each language.
    """
    return learned_network(training_words(training_texts(df)))


def learned_network(rows: list[Row]) -> Network | None:
    """Learn from the words of ``training_words``."""
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    totals = {lang: sum(r["count"] for r in rows if r.lang == lang) for lang in languages}
    shares: dict[bytes, np.ndarray] = {}
    for r in rows:
        own = shares.setdefault(bytes(r.word), np.full(len(languages), 1e-6, np.float32))
        own[languages.index(r.lang)] += r["count"] / totals[r.lang]
    network = Network(languages)
    network.train({word: own / own.sum() for word, own in shares.items()})
    return network


def judge(network: Network | None, hasher: RangeHasher, flat: np.ndarray, offsets: np.ndarray,
          found: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; ``found`` tells which texts hold a letter."""
    if not network or not found.any():
        return [UNKNOWN] * len(found), np.zeros(len(found))
    flat = LOWER[flat]
    starts, stops, first = letter_bounds(flat, offsets, LONGEST)
    hasher.load(flat)
    _, where, which = np.unique(hasher.ranges(starts, stops), return_index=True, return_inverse=True)
    begins, sizes = starts[where], (stops - starts)[where]
    evidence = np.zeros((len(where), len(network.languages)), np.float32)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        for at in range(0, len(own), 8192):
            some = own[at:at + 8192]
            evidence[some] = network.evidence(flat[begins[some][:, None] + np.arange(size)])
    sums = np.concatenate([np.zeros((1, evidence.shape[1])), np.cumsum(evidence[which], axis=0, dtype=np.float64)])
    total = sums[first[1:]] - sums[first[:-1]]
    shares = np.exp(total - total.max(axis=1, keepdims=True))
    shares /= shares.sum(axis=1, keepdims=True)
    best = shares.argmax(axis=1)
    return ([network.languages[b] if f else UNKNOWN for b, f in zip(best, found)],
            np.where(found, shares[np.arange(len(found)), best], 0.0))


def with_language(df: DataFrame, network: Network | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole text of every row.

    Texts that are null or hold no letter are ``und`` with score 0, and so are
    all texts if there was nothing to learn from.
    """
    names = [f"_{c}" for c in df.columns]
    kept = df.toDF(*names).withColumn("_letters", F.coalesce(F.col("_text").rlike(r"\p{L}"), F.lit(False)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    text_at = df.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for part in byte_slices(batch, "_text", 1 << 22):
                found = part.column(len(names)).to_numpy(zero_copy_only=False)
                languages, scores = judge(network, hasher, *flat_bytes(part.column(text_at)), found)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    [*names, "lang_pred", "score"])

    out = kept.mapInArrow(run, fields + ", lang_pred string, score double")
    clash = {"lang_pred", "score"}
    return out.select(*[F.col(f"_{c}").alias(c) for c in df.columns if c not in clash], "lang_pred", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the mark of those kept from training."""
    docs = read_table(spark, tables_dir, "documents")
    return with_language(docs.select("doc_id", "text"), train_network(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
