"""Which labelled rows a classifier may learn from, chosen by a checksum of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text is divisible by 5; false without an id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_per_class(df: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label, those with the lowest hash of their key.

    Rows whose hash is far too high for their label's count go first, so that
    only about three times the sample is sorted, however large the table.
    """
    df = df.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(key), 1))
    counts = df.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows"))
    low = (df.join(counts, F.col(label) == F.col("_label"))
           .where(F.col("_hash") / F.lit(2.0 ** 63) * F.col("_rows") <= 3 * most + 100))
    order = Window.partitionBy(label).orderBy("_hash", key)
    return (low.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most)
            .drop("_n", "_hash", "_label", "_rows"))
