"""Exact nearest neighbours by inner product, selected through score histograms.

Every query is scored against every vector, block by block.  No block decides by
itself what is near: the first pass only counts scores in wide bins, which are
summed over all blocks and tell in which bin a query's k-th highest score lies.
Further passes split that bin until it holds a single score value.  The last
pass returns what lies above that value, and as many ties at it as can matter,
smallest ids first.  What leaves a block is a few counts or rows for each query,
whatever the number of vectors and however many of them are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.session import ensure_checkpoint_dir
from rosterflow.sources.tables import read_table

BLOCK = 4096
BINS = 256
# Queries scored at once inside a block, so that their scores stay in the processor's cache.
STRIP = 128


def whole_vectors(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``, the components times ``scale`` rounded down, of rows whose vector is complete and finite."""
    values = F.transform(f"`{vector}`", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(f"`{vector}`", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.where(F.coalesce(finite, F.lit(False)) & F.col(f"`{key}`").isNotNull()).select(
        F.col(f"`{key}`").alias("id"), values.alias("v"), F.size(f"`{vector}`").alias("size"))


def blocks(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pack rows (``id``, ``v``, ``size``, long columns ``extra``) into blocks of vectors of one length, as binary values."""
    names = ["id", *extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                for start in range(0, len(own), BLOCK):
                    part = own.slice(start, BLOCK)
                    columns = [part.column(i + 2).to_numpy().astype(np.int64).tobytes() for i in range(len(names))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(size)], pa.int32()), pa.array([part.column(0).flatten().to_numpy().tobytes()]),
                         *(pa.array([c]) for c in columns)], ["size", "v", *names])

    return rows.select("v", "size", *names).mapInArrow(
        run, "size int, v binary, " + ", ".join(f"{n} binary" for n in names))


def scored(candidates: DataFrame, queries: DataFrame, state: tuple[str, ...], exact: np.dtype,
           use: Callable[..., dict[str, np.ndarray]], result: str) -> DataFrame:
    """Score each block of queries against each block of candidates and hand strips of scores to ``use``.

    ``use(scores, ids, query columns)`` returns the columns of ``result``.
    Scores of a query with its own row are lower than all others.
    """
    names = ["q_id", *(f"q_{s}" for s in state)]
    other = queries.select(F.col("size").alias("q_size"), F.col("v").alias("q_v"), F.col("id").alias("q_id"),
                           *[F.col(s).alias(f"q_{s}") for s in state])
    # The stated queries meet all vectors, as pairs of blocks.
    # Vector lengths are compared in the task: as a join key they would send all pairs of one length to one task.
    pairs = candidates.crossJoin(other).select("size", "v", "id", "q_size", "q_v", *names)
    columns = [c.split()[0] for c in result.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                if batch["size"][row] != batch["q_size"][row]:
                    continue
                size, v, ids, _, q_v, *rest = (batch.column(i)[row].as_py() for i in range(5 + len(names)))
                ids = np.frombuffer(ids, np.int64)
                v = np.frombuffer(v, np.int64).reshape(len(ids), size).astype(exact)
                rest = [np.frombuffer(r, np.int64) for r in rest]
                q_v = np.frombuffer(q_v, np.int64).reshape(len(rest[0]), size).astype(exact)
                found = []
                for at in range(0, len(q_v), STRIP):
                    own = [r[at:at + STRIP] for r in rest]
                    scores = (q_v[at:at + STRIP] @ v.T).astype(np.int64)
                    scores[own[0][:, None] == ids[None, :]] = np.iinfo(np.int64).min
                    found.append(use(scores, ids, *own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[c] for f in found]).astype(np.int64)) for c in columns], columns)

    return pairs.mapInArrow(run, result)


def counted(width: int) -> Callable[..., dict[str, np.ndarray]]:
    """Counts of scores in bins of ``width`` from each query's ``low`` up, from the top bin down to its ``need``-th score."""
    def use(scores: np.ndarray, ids: np.ndarray, q_id: np.ndarray, low: np.ndarray, need: np.ndarray) -> dict:
        first = low[:, None]
        inside = (scores >= first) & (scores < first + width * BINS)
        place = np.where(inside, (scores - np.where(inside, first, scores)) // width, BINS)
        place += np.arange(len(scores))[:, None] * (BINS + 1)
        counts = np.bincount(place.ravel(), minlength=len(scores) * (BINS + 1)).reshape(len(scores), -1)[:, :BINS]
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, found = np.nonzero((counts > 0) & (above < need[:, None]))
        return {"id": q_id[query], "bin": found, "n": counts[query, found]}
    return use


def chosen(k: int) -> Callable[..., dict[str, np.ndarray]]:
    """Rows above each query's ``low``, and the ``k`` smallest ids at it."""
    def use(scores: np.ndarray, ids: np.ndarray, q_id: np.ndarray, low: np.ndarray, need: np.ndarray) -> dict:
        order = np.argsort(ids, kind="stable")
        scores = scores[:, order]
        ties = scores == low[:, None]
        query, at = np.nonzero((scores > low[:, None]) | (ties & (np.cumsum(ties, axis=1) <= k)))
        return {"query_id": q_id[query], "vec_id": ids[order][at], "score": scores[query, at]}
    return use


def top_by_inner_product(df: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
                         scale: int = 64) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best rows of ``df`` for each row of ``queries``.

    Components are multiplied by ``scale`` and rounded down, so that scores are
    whole numbers; ties go to the smaller id.  Ids should be unique; a query is
    not compared with the row of its own id.  Vectors that are null or hold
    nulls, NaN or infinities, and rows without an id, take no part; vectors of
    different lengths are not compared.  Fewer candidates than ``k`` are all
    returned; empty tables give no rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    vectors, asked = (whole_vectors(d, key, vector, scale) for d in (df, queries))
    norm = F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    largest, asked_largest = (d.agg(norm).first()[0] for d in (vectors, asked))
    if largest is None or asked_largest is None:
        return df.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    # No score is larger than the product of two lengths; small whole numbers are exact in floating point.
    bound = int((largest * asked_largest) ** 0.5) + 1
    exact = np.dtype(np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64)
    candidates = blocks(vectors).checkpoint()
    parts = -(-asked.count() // BLOCK)
    width = 1
    while width * BINS < 2 * bound + 1:
        width *= BINS
    asked = asked.withColumns({"low": F.lit(-bound).cast("bigint"), "need": F.lit(k).cast("bigint")})
    while True:
        found = scored(candidates, blocks(asked.repartition(parts, "id"), ("low", "need")), ("low", "need"), exact,
                       counted(width), "id bigint, bin bigint, n bigint")
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        state = (found.groupBy("id", "bin").agg(F.sum("n").alias("n"))
                 .withColumn("above", F.sum("n").over(down) - F.col("n")))
        # The bin that holds the score asked for; with fewer scores than that, the lowest one.
        state = (state.join(asked.select("id", "low", "need"), "id").where("above < need").groupBy("id")
                 .agg(F.min_by(F.struct((F.col("low") + F.col("bin") * width).alias("low"),
                                        (F.col("need") - F.col("above")).alias("need")), "bin").alias("s")))
        asked = asked.drop("low", "need").join(state.select("id", "s.*"), "id").checkpoint()
        if width == 1:
            break
        width //= BINS
    found = scored(candidates, blocks(asked.repartition(parts, "id"), ("low", "need")), ("low", "need"), exact,
                   chosen(k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_by_inner_product(vectors, vectors.where("vec_id % 20 = 0"), 20)
