"""Student identity: duplicate registry records, identity clusters and reassignment chains."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from rosterflow.operators.graph import connected_components, follow_moves
from rosterflow.sources.tables import read_table

CATCH_ALL_STUDENT = 1


@pandas_udf(StringType())
def _nfc_fold(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def name_key(c: Column) -> Column:
    """Name compared as Unicode NFC, without surrounding white space, lower-cased.

    Spark has no built-in Unicode normalisation, so this small per-value helper
    runs as an Arrow-batched pandas UDF.
    """
    return _nfc_fold(c)


def identity_keys(registry: DataFrame) -> DataFrame:
    """``student_id``, ``birth_date`` and the normalised names ``_g`` and ``_f`` of records that have all of them."""
    return (registry.select("student_id", "birth_date", name_key(F.col("given_name")).alias("_g"),
                            name_key(F.col("family_name")).alias("_f")).dropna().checkpoint(eager=True))


def duplicate_pairs(registry: DataFrame) -> DataFrame:
    """Pairs of different records with equal birth date and equal normalised names."""
    keyed = identity_keys(registry)
    a = keyed.withColumnRenamed("student_id", "student_id_a")
    b = keyed.withColumnRenamed("student_id", "student_id_b")
    return (a.join(b, ["birth_date", "_g", "_f"]).where("student_id_a < student_id_b")
            .select("student_id_a", "student_id_b", "birth_date"))


def duplicate_links(registry: DataFrame) -> DataFrame:
    """Each record of a group of equal ones, linked with the group's smallest id: one row per record, not per pair."""
    keyed, same = identity_keys(registry), ["birth_date", "_g", "_f"]
    return (keyed.join(keyed.groupBy(*same).agg(F.min("student_id").alias("dst")), same)
            .where("student_id > dst").select(F.col("student_id").alias("src"), "dst"))


@pandas_udf(StringType())
def _letters_key(names: pd.Series) -> pd.Series:
    def fold(s):
        if s is None:
            return None
        plain = unicodedata.normalize("NFKD", s.strip().lower())
        return "".join(ch for ch in plain if ch.isalnum())
    return names.map(fold)


def letters_key(c: Column) -> Column:
    """Lower-case letters and digits only, accents removed (compatibility decomposition)."""
    return _letters_key(c)


FUZZY_MIN_SIMILARITY = 0.75


def _most_edits(size: int, min_similarity: float) -> int:
    """Edits that a pair may differ by if its longer name has ``size`` letters."""
    return min(size, int((1 - min_similarity) * size + 1e-9))


def _segments(size: int, edits: int) -> list[tuple[int, int]]:
    """``edits`` + 1 consecutive parts of a name, as (start, stop)."""
    cuts = [size * i // (edits + 1) for i in range(edits + 2)]
    return list(zip(cuts, cuts[1:]))


def own_segments(size: int, min_similarity: float) -> list[tuple[int, int, int, int]]:
    """Segments of a name of ``size`` letters, for pairs in which it is the longer name or as long as the other.

    Each is (length of the longer name, number, start, stop).
    """
    return [(size, i, a, b) for i, (a, b) in enumerate(_segments(size, _most_edits(size, min_similarity)))]


def segments_within(size: int, min_similarity: float) -> list[tuple[int, int, int, int]]:
    """All segments that a name of ``size`` letters can share with one as long or longer.

    One of the other's segments has no edit.  It stands in the shorter name shifted by
    the edits before it, and those behind it make up the rest of the
    difference in length.
    """
    longest = int(size / min_similarity + 1e-9) if min_similarity > 0 else size
    found = []
    for other in range(size, longest + 1):
        edits, shorter = _most_edits(other, min_similarity), other - size
        for i, (a, b) in enumerate(_segments(other, edits)):
            found += [(other, i, a - shift, b - shift) for shift in range(-edits, edits + 1)
                      if abs(shift) + abs(shift - shorter) <= edits and a - shift >= 0 and b - shift <= size]
    return found


# Records of one birth date are compared in blocks of about so many.
BLOCK_RECORDS = 5000
# Pairs looked at in one step.
STEP_PAIRS = 1 << 20
CELL = ["_day", "_low", "_high"]


def _segment_keys(letters: dict[int, tuple[np.ndarray, list[np.ndarray]]], cell: np.ndarray, min_similarity: float,
                  segments: Callable[[int, float], list[tuple[int, int, int, int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of cell and segment, and the record, for every segment of all names in both orders."""
    keys, records, odd = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.uint64(0x9E3779B97F4A7C15)
    for size, (rows, forms) in letters.items():
        wanted = np.array(segments(size, min_similarity))
        parts, which = np.unique(wanted[:, 2:], axis=0, return_inverse=True)
        tags = (wanted[:, 0] * 65536 + wanted[:, 1]).astype(np.uint64) * odd
        for form in forms:
            hashes = np.empty((len(parts), len(rows)), np.uint64)
            for number, (start, stop) in enumerate(parts.tolist()):
                key = cell[rows] * odd
                for place in range(start, stop):
                    key = (key ^ (key >> np.uint64(29))) * odd + form[:, place]
                hashes[number] = key ^ (key >> np.uint64(29))
            keys.append((hashes[which.ravel()] ^ tags[:, None]).ravel())
            records.append(np.tile(rows, len(wanted)))
    return np.concatenate(keys), np.concatenate(records)


def _close_names(rows: pd.DataFrame, min_similarity: float) -> Iterator[pd.DataFrame]:
    """Pairs of records of one cell that share a segment and have nearly the same letters."""
    rows = rows[rows["full"].str.len() > 0].reset_index(drop=True)
    n, sizes, places = len(rows), rows["full"].str.len().to_numpy(np.int64), rows[CELL].to_numpy()
    cell = np.cumsum(np.concatenate([[0], (places[1:] != places[:-1]).any(axis=1)])[:n]).astype(np.uint64)
    letters, counts = {}, np.zeros((n, 32), np.int16)
    for size in np.unique(sizes):
        of_size = np.flatnonzero(sizes == size)
        forms = [np.frombuffer("".join(rows[c].to_numpy()[of_size]).encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)
                 for c in ("full", "swapped")]
        letters[int(size)] = of_size, forms
        for place in range(size):
            counts[of_size, (forms[0][:, place] % np.uint64(32)).astype(np.int64)] += 1
    short_key, short = _segment_keys(letters, cell, min_similarity, segments_within)
    order = np.argsort(short_key)
    short_key, short = short_key[order], short[order]
    long_key, long = _segment_keys(letters, cell, min_similarity, own_segments)
    order = np.argsort(long, kind="stable")
    long_key, long = long_key[order], long[order]
    first = np.searchsorted(short_key, long_key)
    found = np.searchsorted(short_key, long_key, side="right") - first
    ids, new, part = (rows[c].to_numpy() for c in ("student_id", "_new", "_part"))
    across = places[:, 1] != places[:, 2]
    edits = np.array([_most_edits(size, min_similarity) for size in range(int(sizes.max(initial=0)) + 1)])
    total, start = np.cumsum(found), 0
    while start < len(long):
        # All segments of a record in one step, so that no pair is found in two.
        stop = np.searchsorted(total, (total[start - 1] if start else 0) + STEP_PAIRS)
        stop = np.searchsorted(long, long[min(stop, len(long) - 1)], side="right")
        each = found[start:stop]
        at = np.arange(each.sum()) + np.repeat(first[start:stop] - (np.cumsum(each) - each), each)
        pairs = np.unique(np.repeat(long[start:stop], each) * n + short[at])
        x, y = pairs // n, pairs % n
        kept = (((sizes[x] > sizes[y]) | ((sizes[x] == sizes[y]) & (x < y))) & (ids[x] != ids[y]) & (new[x] | new[y])
                & (~across[x] | (part[x] != part[y])))
        x, y = x[kept], y[kept]
        more = counts[x] - counts[y]
        kept = np.maximum(np.maximum(more, 0).sum(axis=1), np.maximum(-more, 0).sum(axis=1)) <= edits[sizes[x]]
        x, y = x[kept], y[kept]
        x, y = np.where(ids[x] < ids[y], x, y), np.where(ids[x] < ids[y], y, x)
        a, b = rows.take(x), rows.take(y)
        yield pd.DataFrame({"student_id_a": a["student_id"].to_numpy(), "student_id_b": b["student_id"].to_numpy(), "_day": a["_day"].to_numpy(),
                            "_fa": a["full"].to_numpy(), "_sa": a["swapped"].to_numpy(), "_fb": b["full"].to_numpy()})
        start = stop


def fuzzy_pairs(registry: DataFrame, min_similarity: float = FUZZY_MIN_SIMILARITY, new: str | None = None) -> DataFrame:
    """Likely duplicate records despite misspelt, re-spaced, re-accented or swapped names.

    Candidates share the birth date and a segment of the folded full name in
    either order: a name cut into one segment more than the similarity allows
    edits has a segment without any, so no pair is missed.  They are then scored by
    ``name_distance``, the edits between the names in the better of the two orders, and
    ``similarity``, one less the edits' share of the longer name.  With ``new``, a
    boolean column, only pairs with at least one record that has it true are returned.

    Records are shuffled by birth date, and their segments compared where they arrive.
    The records of a frequent date are split into blocks, and each two blocks meet in a cell of their own.
    """
    is_new = F.coalesce(F.col(new), F.lit(False)) if new else F.lit(True)
    keyed = (registry.where(F.col("birth_date").isNotNull() & F.col("student_id").isNotNull())
             .select(F.col("student_id").cast("long"), F.unix_date("birth_date").alias("_day"), is_new.alias("_new"),
                     letters_key(F.col("given_name")).alias("g"), letters_key(F.col("family_name")).alias("f"))
             .select("student_id", "_day", "_new", F.concat_ws(" ", "g", "f").alias("full"), F.concat_ws(" ", "f", "g").alias("swapped"))
             .checkpoint(eager=True))
    # At most one row for each BLOCK_RECORDS records.
    frequent = keyed.groupBy("_day").count().where(F.col("count") > BLOCK_RECORDS).select(
        "_day", F.ceil(F.col("count") / BLOCK_RECORDS).alias("_blocks"))
    blocks = F.coalesce("_blocks", F.lit(1))
    cells = (keyed.join(F.broadcast(frequent), "_day", "left").withColumn("_part", F.pmod(F.xxhash64("student_id"), blocks))
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select(*keyed.columns, "_part", F.least("_part", "_other").alias("_low"), F.greatest("_part", "_other").alias("_high")))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            open_cell = (held[CELL] == held[CELL].iloc[-1]).all(axis=1) if len(held) else pd.Series(dtype=bool)
            if not open_cell.all():
                yield from _close_names(held[~open_cell], min_similarity)
                held = held[open_cell]
        if held is not None:
            yield from _close_names(held, min_similarity)

    # A fixed number, as Spark would merge partitions of few bytes, whatever work they are.
    tasks = int(registry.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = cells.repartition(tasks, *CELL).sortWithinPartitions(*CELL).mapInPandas(
        find, "student_id_a long, student_id_b long, _day int, _fa string, _sa string, _fb string")
    longest = F.greatest(F.length("_fa"), F.length("_fb"))
    return (scored.withColumn("name_distance", F.least(F.levenshtein("_fa", "_fb"), F.levenshtein("_sa", "_fb")))
            .withColumn("similarity", 1 - F.col("name_distance") / longest)
            .where(F.col("similarity") >= min_similarity)
            .select("student_id_a", "student_id_b", F.date_from_unix_date("_day").alias("birth_date"), "similarity",
                    (F.col("_fa") == F.col("_fb")).alias("exact"), "name_distance"))


def reassign_moves(tickets: DataFrame) -> DataFrame:
    """Each student's move: the target of its latest reassignment ticket."""
    t = tickets.where((F.col("kind") == "reassign") & F.col("to_student_id").isNotNull())
    return (t.groupBy("from_student_id")
            .agg(F.max_by("to_student_id", F.struct("requested_at", "ticket_id")).alias("dst"))
            .select(F.col("from_student_id").alias("src"), "dst"))


def identity_clusters(registry: DataFrame, tickets: DataFrame) -> DataFrame:
    """``student_id``, ``cluster_id`` (smallest id) and ``size`` of all records that equal names or tickets link."""
    moves = (tickets.where((F.col("kind") == "reassign") & F.col("to_student_id").isNotNull())
             .select(F.col("from_student_id").alias("src"), F.col("to_student_id").alias("dst")))
    same = duplicate_links(registry.where(F.col("student_id") != CATCH_ALL_STUDENT))
    links = same.unionByName(moves).where(
        (F.col("src") != CATCH_ALL_STUDENT) & (F.col("dst") != CATCH_ALL_STUDENT)
        & F.col("src").isNotNull() & F.col("dst").isNotNull())
    comps = connected_components(links).checkpoint(eager=True)
    # Sizes come from a map-side combined count joined back, so a very large
    # cluster never gathers its members into one window task.
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("student_id"),
                                                 F.col("component").alias("cluster_id"), "size")


# ---------------------------------------------------------------- queries

def duplicate_student_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of registry records with equal birth date and normalised names."""
    return duplicate_pairs(read_table(spark, tables_dir, "student_registry"))


def fuzzy_duplicate_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely duplicate registry records despite misspelt or re-ordered names."""
    return fuzzy_pairs(read_table(spark, tables_dir, "student_registry"))


def student_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry ids joined into one person by duplicate pairs and reassignment tickets."""
    return identity_clusters(read_table(spark, tables_dir, "student_registry"),
                             read_table(spark, tables_dir, "correction_tickets"))


def reassign_chain_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final owner of each reassignment ticket after following later moves."""
    tickets = read_table(spark, tables_dir, "correction_tickets")
    moves = reassign_moves(tickets)
    chains = follow_moves(moves).withColumnRenamed("src", "to_student_id")
    t = (tickets.where((F.col("kind") == "reassign") & F.col("to_student_id").isNotNull())
         .select("ticket_id", "to_student_id"))
    joined = t.join(chains, "to_student_id", "left")
    has_move = F.col("in_cycle").isNotNull()
    return joined.select(
        "ticket_id",
        F.when(has_move, F.col("final")).otherwise(F.col("to_student_id")).alias("final_student"),
        F.when(has_move, F.col("hops")).otherwise(F.lit(0)).cast("int").alias("hops"),
        F.coalesce(F.col("in_cycle"), F.lit(False)).alias("in_cycle"))


# ---------------------------------------------------------------- result SQL (DuckDB)

DUPLICATE_STUDENT_CANDIDATES_SQL = """WITH k AS (SELECT student_id, birth_date,
  lower(trim(nfc_normalize(given_name), ' \t\n\r')) AS g, lower(trim(nfc_normalize(family_name), ' \t\n\r')) AS f
  FROM student_registry WHERE birth_date IS NOT NULL)
SELECT a.student_id AS student_id_a, b.student_id AS student_id_b, a.birth_date
FROM k a JOIN k b ON a.birth_date = b.birth_date AND a.g = b.g AND a.f = b.f AND a.student_id < b.student_id"""
