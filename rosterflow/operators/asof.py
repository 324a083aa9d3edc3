"""Match rows with the next event of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_event_day(asked: DataFrame, events: DataFrame, key: str, day: str) -> DataFrame:
    """For every (``key``, ``day``) of ``asked`` the first day on or after it that has events, and their number.

    Returns distinct ``key`` and ``day`` with ``next_day`` and ``events``; pairs
    with a NULL or without a later event are missing.  Both sides are first
    reduced to one row per key and day, in the tasks that read them.  So a key
    with a large share of all rows is searched through its calendar days only,
    and no task holds its rows.
    """
    days = (asked.select(key, day, F.lit(0).alias("_n"))
            .unionByName(events.select(key, day, F.lit(1).alias("_n")))
            .where(F.col(key).isNotNull() & F.col(day).isNotNull())
            .groupBy(key, day).agg(F.sum("_n").alias("_events"), F.min("_n").alias("_low")))
    latest_first = Window.partitionBy(key).orderBy(F.desc(day)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    event = F.when(F.col("_events") > 0, F.struct(F.col(day).alias("next_day"), F.col("_events").alias("events")))
    return (days.withColumn("_next", F.min(event).over(latest_first))
            .where(F.col("_next").isNotNull() & (F.col("_low") == 0)).select(key, day, "_next.*"))
