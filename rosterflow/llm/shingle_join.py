"""Exact similarity join of documents on their sets of word n-grams, through parity sketches.

Two sets with a Jaccard similarity of 0.8 or more differ in few members: at most
a quarter of either size.  Each set's members are dealt by hash to blocks, and
the XOR of a block's member hashes is its parity symbol.  A member that only one
of two sets holds changes one symbol, so the number of differing symbols (their
Hamming distance) never exceeds the symmetric difference of the sets.  With more
blocks than allowed differences, two similar sets must agree in some symbol, and
by the pigeonhole principle already in one of the first few when both put their
symbols in the same order.  Only these symbols become join keys.  The number of
blocks belongs to a band of set sizes; sets near a band's edge take part in two.

Blocks with many members come first in the order.  Passages that many documents
share seldom fill such a block alone, so they make few documents meet.

Documents that meet in a symbol are compared by a finer parity sketch of single
bits first, and then by their exact sets.  Groups of near copies are not compared
pair by pair: each document meets the first one of its symbol, and only
documents that no chain of links has joined so far have their sketches held
against all others.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.text import SHORT_SLICE_BYTES, RangeHasher, byte_slices, flat_bytes, mixed, signed, word_bounds
from rosterflow.operators.graph import connected_components
from rosterflow.session import checkpoint_and_free, ensure_checkpoint_dir
from rosterflow.sources.tables import read_table

WORDS = 5
# Similar: 5 * intersection >= 4 * union, that is, a similarity of 0.8.
SHARED, UNION = 5, 4
BAND = 2  # largest over smallest set size of a band
BLOCKS_PER_MEMBER = 0.31
BROADCAST_IDS = 1_000_000
CELL = 512
ODD = np.uint64(0x9FB21C651E98DF25)


def shingle_sets(flat: np.ndarray, offsets: np.ndarray, hasher: RangeHasher, words: int = WORDS) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct runs of ``words`` words, A-Z in lower case.

    A text with fewer words gives one hash of its whole sequence, a text without
    words none.
    """
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    flat = lower[flat]
    starts, stops, first = word_bounds(flat, offsets)
    hasher.load(flat)
    word = mixed(hasher.ranges(starts, stops))
    runs = np.zeros(max(len(word) - words + 1, 0), np.uint64)
    for i in range(words):
        runs = runs * ODD + word[i:i + len(runs)]
    runs = mixed(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            own = np.sort(runs[a:b - words + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for i in range(a, b):
                whole = whole * ODD + word[i:i + 1]
            sets.append(mixed(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def band_end(size: int) -> int:
    """First set size beyond the band that holds ``size``."""
    end = UNION * 2
    while end <= size:
        end = int(end * BAND)
    return end


def join_keys(members: np.ndarray) -> np.ndarray:
    """The first parity symbols of a set, in each of its bands; sets too small to differ from a similar one have none."""
    size = len(members)
    if size < UNION:
        return np.zeros(0, np.uint64)
    parity = mixed(members + np.uint64(1))
    keys = []
    for end in {band_end(size), band_end(-(-UNION * size // SHARED))}:
        blocks = int(BLOCKS_PER_MEMBER * end) + 2
        # Members are sorted, so those of one block stand together.
        block = ((members >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        loads = np.bincount(block, minlength=blocks)
        filled = np.flatnonzero(loads)
        symbols = np.zeros(blocks, np.uint64)
        symbols[filled] = np.bitwise_xor.reduceat(parity, (np.cumsum(loads) - loads)[filled])
        symbols = mixed(symbols + (np.arange(blocks) + (end << 32)).astype(np.uint64) * ODD)
        keys.append(symbols[np.lexsort((symbols, -loads))[:size // UNION + 1]])
    return np.concatenate(keys)


def bit_sketch(members: np.ndarray) -> bytes:
    """Parity of the members' count in each of 2**b places, at least four for each member."""
    places = 1 << max(6, (4 * len(members) - 1).bit_length())
    hit = np.bincount((members & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(hit.astype(np.uint8), bitorder="little").tobytes()


def sketch_distances(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Differing bits of a sketch and each row of ``many``; the longer side is folded to the size of the other."""
    while many.shape[1] > len(one):
        many = many[:, :many.shape[1] // 2] ^ many[:, many.shape[1] // 2:]
    while len(one) > many.shape[1]:
        one = one[:len(one) // 2] ^ one[len(one) // 2:]
    return np.bitwise_count(many ^ one).sum(axis=1, dtype=np.int64)


def sketched(df: DataFrame) -> DataFrame:
    """``doc_id``, set size ``n``, a 128-bit name of the set, its bit sketch and its join keys.

    Of equal sets in one slice of texts only the first gets keys; rows without an id get none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for part in byte_slices(batch, limit=2 * SHORT_SLICE_BYTES):
                sets, seen = shingle_sets(*flat_bytes(part.column(1)), hasher), set()
                names = [(int(signed(s).sum()), int(np.bitwise_xor.reduce(signed(mixed(s + ODD)), initial=0))) for s in sets]
                keys = []
                for s, name, known in zip(sets, names, part.column(0).is_valid().to_pylist()):
                    keys.append(signed(join_keys(s)) if known and name not in seen else None)
                    if known:
                        seen.add(name)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, sets), pa.int64()), pa.array([a for a, _ in names], pa.int64()),
                     pa.array([b for _, b in names], pa.int64()), pa.array(map(bit_sketch, sets), pa.binary()),
                     pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n", "name_a", "name_b", "sketch", "keys"])

    return df.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n bigint, name_a bigint, name_b bigint, sketch binary, keys array<bigint>")


def member_sets(df: DataFrame) -> DataFrame:
    """``doc_id`` and its exact set as packed 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for part in byte_slices(batch, limit=2 * SHORT_SLICE_BYTES):
                sets = shingle_sets(*flat_bytes(part.column(1)), hasher)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "members"])

    return df.select("doc_id", "text").mapInArrow(run, "doc_id bigint, members binary")


def meetings(base: DataFrame, names: DataFrame) -> DataFrame:
    """(``key``, ``node``) of all documents that share a join key with a document of another set.

    ``names`` maps each ``doc_id`` to its ``node``, the smallest id with the same set.
    """
    of_key = Window.partitionBy("key").orderBy("doc_id")
    shared = (base.select(F.explode("keys").alias("key"), "doc_id")
              .withColumns({"before": F.lag("doc_id").over(of_key), "after": F.lead("doc_id").over(of_key)})
              .where("before is not null or after is not null").select("key", "doc_id"))
    by_node = Window.partitionBy("key")
    return (shared.join(names.select("doc_id", "node"), "doc_id").select("key", "node").distinct()
            .withColumn("last", F.max("node").over(by_node)).withColumn("first", F.min("node").over(by_node))
            .where("first < last").select("key", "node", "first"))


def nearer_than_sketches_exclude(pairs: DataFrame, base: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose sketches differ in no more bits than similar sets of these sizes may."""
    side = lambda name: base.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"),
                                    F.col("sketch").alias(f"s_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = (batch.column(2).to_numpy() + batch.column(3).to_numpy()).tolist()
            # similar: 5 * shared >= 4 * union, with total = shared + union and difference = union - shared
            near = [(SHARED + UNION) * sketch_distances(np.frombuffer(x.as_buffer(), np.uint8),
                                                        np.frombuffer(y.as_buffer(), np.uint8)[None])[0]
                    <= (SHARED - UNION) * t for x, y, t in zip(batch.column(4), batch.column(5), total)]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "s_a", "s_b")
            .mapInArrow(run, "a bigint, b bigint"))


def near_in_cell(cell: pa.Table) -> list[tuple[int, int]]:
    """Pairs of one cell's documents that no link joins yet and that their sketches do not exclude."""
    _, _, _, block, node, n, group, _ = (c.to_numpy() if i < 7 else None for i, c in enumerate(cell.columns))
    if (group == group[0]).all():
        return []
    sketches = [np.frombuffer(x.as_buffer(), np.uint8) for x in cell.column(7)]
    sizes = np.array(list(map(len, sketches)))
    stacked = {size: (np.flatnonzero(sizes == size), np.stack([x for x in sketches if len(x) == size]))
               for size in np.unique(sizes)}
    whole, found = len(np.unique(block)) == 1, []
    for i, sketch in enumerate(sketches):
        open_ = (node > node[i]) & (group != group[i]) & (whole | (block != block[i]))
        open_ &= SHARED * np.minimum(n, n[i]) >= UNION * np.maximum(n, n[i])
        for rows, many in stacked.values():
            chosen = open_[rows]
            if chosen.any():
                rows = rows[chosen]
                near = (SHARED + UNION) * sketch_distances(sketch, many[chosen]) <= (SHARED - UNION) * (n[rows] + n[i])
                found += [(int(node[i]), int(node[j])) for j in rows[near]]
    return found


def near_in_buckets(placed: DataFrame, base: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that share a key, belong to different groups ``c`` and are near by their sketches.

    The documents of a key are dealt to blocks of ``CELL``, and each pair of
    blocks is a cell of its own, so no task needs more than two blocks at once.
    Only near pairs leave a cell.
    """
    of_key = Window.partitionBy("key")
    last = F.floor((F.count("*").over(of_key) - 1) / CELL)
    cells = (placed.withColumns({"block": F.floor((F.row_number().over(of_key.orderBy("node")) - 1) / CELL), "last": last})
             .join(base.select(F.col("doc_id").alias("node"), "sketch").dropDuplicates(["node"]), "node")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")))
             .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "n", "c", "sketch")
             .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) if batch or rest else None
            if table is None:
                return
            table = table.combine_chunks()
            place = np.stack([table.column(i).to_numpy() for i in range(3)])
            edges = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist()]
            if batch is None:
                edges.append(len(table))
            found = [p for a, b in zip(edges, edges[1:]) if b - a > 1 for p in near_in_cell(table.slice(a, b - a))]
            # The last cell may go on in the next batch.
            rest = table.slice(edges[-1]).combine_chunks().to_batches()[0] if edges[-1] < len(table) else None
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])
            if batch is None:
                return

    return cells.mapInArrow(run, "a bigint, b bigint").distinct()


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose exact sets are similar."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("members").alias(f"m_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(SHARED * shared >= UNION * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "m_a", "m_b")
            .mapInArrow(run, "a bigint, b bigint"))


def sets_of(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact sets of the documents named in ``pairs``.

    The ids are sent to every task only while they are few enough to be small
    for certain (two long values each); otherwise texts and ids meet in a shuffle.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    few = ids.count() <= BROADCAST_IDS
    return member_sets(df.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")).dropDuplicates(["doc_id"])


def similar_groups(df: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``df`` (``doc_id``, ``text``).

    ``n_shingles`` is the size of the set of distinct runs of five words, and
    ``component_id`` the smallest id that a chain of similar documents reaches,
    the own id included.  Documents without words are similar to nothing.  Rows
    without an id keep a null component; ids should be unique, rows that share
    one count as one document.  Other columns are ignored.
    """
    ensure_checkpoint_dir(df.sparkSession)
    base = sketched(df).checkpoint()
    equal = (base.where("n > 0").groupBy("name_a", "name_b").agg(F.min("doc_id").alias("node")))
    names = (base.where("n > 0").select("doc_id", "n", "name_a", "name_b").join(equal, ["name_a", "name_b"])
             .select("doc_id", "n", "node").checkpoint())
    met = checkpoint_and_free(meetings(base, names.where("doc_id is not null")))

    # Each document against the first one that shares a key with it.
    first = met.where("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    near = checkpoint_and_free(nearer_than_sketches_exclude(first, base))
    links = checkpoint_and_free(verified(near, sets_of(df, near)))

    # All others that share a key, unless links join them already.
    joined = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    sizes = names.where("doc_id = node").select("node", "n").distinct()
    placed = met.join(joined.withColumnRenamed("component", "c"), "node", "left")
    placed = placed.join(sizes, "node").select("key", "node", "n", F.coalesce("c", "node").alias("c"))
    mixed_keys = placed.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high")
    placed = placed.join(mixed_keys.select("key"), "key", "left_semi")
    near = checkpoint_and_free(near_in_buckets(placed, base))
    more = checkpoint_and_free(verified(near, sets_of(df, near)))
    every = links.unionByName(more).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    components = connected_components(every)
    result = names.join(components, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))
    alone = base.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return result.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).unionByName(alone)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents over the whole table."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
