"""Reproducible shuffle of a table into shards of equal row counts.

Every row gets a global number (its place in key order), and a keyed Feistel
network permutes these numbers: the permuted number modulo the shard count is
the row's shard, and the quotient is its slot there.  The network works on the
smallest power of two that holds all rows; numbers that fall outside the table
are sent through it again until they fall inside (cycle walking), which keeps
the mapping one to one.  Shard and slot of any row can therefore be computed
from its number, the row count and the seed alone.

Only column expressions are used, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.ordering import global_position
from rosterflow.sources.tables import read_table

ROUNDS = 6
# More than half of all numbers lie inside the table, so a walk this long stays outside with probability 2**-128.
WALK = 128


def feistel(number: Column, bits: int, seed: int) -> Column:
    """One to one mapping of 0 .. 2**bits - 1 onto itself.

    Alternating rounds change the upper part by a hash of the lower one and the
    other way round, so that odd bit counts work as well.
    """
    low_bits = bits // 2
    low, high = (1 << low_bits) - 1, (1 << (bits - low_bits)) - 1

    def turn(x: Column, step: Column) -> Column:
        of_low = F.xxhash64(x.bitwiseAND(F.lit(low)), step, F.lit(seed)).bitwiseAND(F.lit(high))
        of_high = F.xxhash64(F.shiftrightunsigned(x, low_bits), step, F.lit(seed)).bitwiseAND(F.lit(low))
        return x.bitwiseXOR(F.when(step % 2 == 0, F.shiftleft(of_low, low_bits)).otherwise(of_high))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number, turn)


def permuted(number: Column, rows: int, seed: int) -> Column:
    """Place of row ``number`` (from 0) in the shuffled order of ``rows`` rows."""
    bits = max(1, (rows - 1).bit_length())
    step = lambda at, _: F.when((at >= 0) & (at < rows), at).otherwise(
        feistel(F.when(at < 0, -at - 1).otherwise(at), bits, seed))
    # A negative start marks a number that has not been through the network yet.
    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), -number - 1, step)


def shuffle_into_shards(df: DataFrame, key: str, shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (from 0, without gaps in each shard).

    Rows are numbered in order of ``key``, equal and null keys in order of all
    other columns, so only identical rows can swap places.  Shards differ by one
    row at most, and an empty table stays empty.  ``df`` should be narrow: its
    rows are sorted once.
    """
    rest = [F.col(f"`{c}`") for c, kind in df.dtypes if c != key and not kind.startswith("map")]
    numbered = global_position(df, [F.col(f"`{key}`"), *rest], "_number")
    rows = numbered.count()
    place = permuted(F.col("_number") - 1, rows, seed)
    return (numbered.withColumn("_place", place)
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / F.lit(shards)).cast("bigint"))
            .drop("_number", "_place"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards: one row per document with its size, checksum, shard and slot."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
