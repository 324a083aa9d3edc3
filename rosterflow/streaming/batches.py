"""Idempotent micro-batch output: one folder per batch id, merged on read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.sources.files import list_names


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap) unless the session chose a store.

    State here grows with distinct keys (nothing is dropped for lateness), so
    it must not have to fit in executor memory.  The choice is recorded in a
    query's checkpoint; set it before a query's first start.
    """
    if spark.conf.get(STATE_STORE_KEY, None) in (None, ""):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<table_dir>/batch_id=<id>``, replacing a partial earlier try."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """All written batches with their ``batch_id`` column; None before the first batch."""
    if not [n for n in list_names(spark, table_dir) if n.startswith("batch_id=")]:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_dir)


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge-on-read of an update log: the row of the newest batch for each key."""
    cols = [c for c in updates.columns if c != "batch_id"]
    return (updates.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id")).alias("_r"))
            .select("_r.*"))
