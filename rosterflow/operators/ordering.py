"""Order-dependent operations without single-partition windows.

Global row positions and a fill from the previous row are defined over the
whole table's order.  A window without ``partitionBy`` would move every row to
one task; instead rows are range-partitioned on the order, numbered within their
partition, and per-partition summaries (one row per partition) are combined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def sequence_rows(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_part`` and ``_local`` so that (``_part``, ``_local``) follows ``order``.

    The range partitioner samples the order columns, so every partition holds a
    similar number of rows even when many rows share an order value.  Without
    an explicit ``partitions`` the count is left to AQE, which coalesces the
    range shuffle to the advisory partition size.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    return (ranged.withColumn("_mid", mid)
            .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS).cast("int"))
            .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
            .drop("_mid"))


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add a 1-based position over the whole table in ``order``.

    The sequenced rows are checkpointed so that the per-partition counts and
    the final numbering see the same partitioning; the counts are one row per
    partition and become a literal array of offsets.
    """
    seq = sequence_rows(df, order, partitions).checkpoint(eager=True)
    counts = dict(seq.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part in range(max(counts) + 1 if counts else 0):
        offsets.append(total)
        total += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"),
                          F.col("_part") + 1) if offsets else F.lit(0)
    return (seq.withColumn(name, (offset + F.col("_local") + 1).cast("bigint"))
            .drop("_part", "_local"))


def _carried(rows: DataFrame, value: str) -> DataFrame:
    """Add ``_fill``, the last non-NULL ``value`` up to each row of its partition, read in the order in which the rows stand."""
    at, names = rows.columns.index(value), [*rows.columns, "_fill"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            own = batch.column(at)
            both = pa.concat_arrays([pa.nulls(1, own.type) if last is None else last, own])
            known = both.is_valid().to_numpy(zero_copy_only=False)
            filled = both.take(pa.array(np.maximum.accumulate(np.where(known, np.arange(len(both)), 0))))
            last = filled.slice(len(filled) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, filled.slice(1)], names)

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("_fill", rows.schema[value].dataType)]))


def forward_fill(df: DataFrame, value: str, order: Sequence[Column], within: Sequence[str] = (),
                 name: str | None = None, partitions: int | None = None) -> DataFrame:
    """Replace NULL ``value`` with the nearest earlier non-NULL value in ``order``.

    ``within`` restricts the fill to rows sharing those columns (which must lead
    ``order``).  Leading NULLs stay NULL.  The result does not depend on how the
    input is split: rows are range-partitioned on ``order``, filled within each
    partition, and each partition's start takes the last value carried by the
    partitions before it.
    """
    name = name or value
    within = list(within)
    seq = sequence_rows(df, order, partitions).checkpoint(eager=True)
    n = seq.rdd.getNumPartitions()
    seg = ["_part"] + within
    # One row per (partition, group): the last non-NULL value inside it.
    tails = (seq.where(F.col(value).isNotNull())
             .groupBy(*seg).agg(F.max_by(F.col(value), F.col("_local")).alias("_tail")))
    if not within:
        # One tail per partition: the carries become a literal array indexed by partition.
        dtype = seq.schema[value].dataType
        last_of = dict(tails.collect())
        carries, carry = [], None
        for part in range(n):
            carries.append(carry)
            carry = last_of.get(part, carry)
        carry_col = F.element_at(F.array(*[F.lit(c).cast(dtype) for c in carries]), F.col("_part") + 1)
        out = _carried(seq, value).withColumn(name, F.coalesce(F.col("_fill"), carry_col))
        return out.drop("_part", "_local", "_fill")
    running = Window.partitionBy(*seg).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    filled = seq.withColumn("_fill", F.last(F.col(value), ignorenulls=True).over(running))
    before = (Window.partitionBy(*within).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (seq.select(*seg).distinct()
              .join(tails, seg, "left")
              .withColumn("_carry", F.last("_tail", ignorenulls=True).over(before))
              .select(*seg, "_carry"))
    out = (filled.join(starts, seg, "left")
           .withColumn(name, F.coalesce(F.col(value), F.col("_fill"), F.col("_carry"))))
    return out.drop("_part", "_local", "_fill", "_carry")
