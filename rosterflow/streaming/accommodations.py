"""Running daily accommodation counts from the accommodation change stream.

State is kept per (day, accommodation, student) triple by a streaming
aggregation: its count is the number of assignments of that student, and the
number of triples per (day, accommodation) is the number of distinct students.
Late rows simply update their day's triple; nothing is dropped for lateness,
and the state store is restored from the checkpoint on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterflow.streaming.batches import latest_per_key, read_batches, use_disk_backed_state, write_batch

KEYS = ["change_day", "district_accommodation_id", "student_id"]


def start_daily_counts(spark: SparkSession, landing: str, schema: StructType, updates_dir: str,
                       checkpoint_dir: str, files_per_batch: int = 16, available_now: bool = True) -> StreamingQuery:
    """Start the stream of per (day, accommodation, student) counts over ``landing``."""
    use_disk_backed_state(spark)
    stream = (spark.readStream.format("parquet").schema(schema)
              .option("maxFilesPerTrigger", files_per_batch).load(landing))
    triples = (stream.where(F.col("last_changed").isNotNull())
               .groupBy(F.to_date("last_changed").alias("change_day"), "district_accommodation_id", "student_id")
               .agg(F.count(F.lit(1)).alias("assignments")))
    writer = (triples.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, updates_dir, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Current totals: per (day, accommodation) the assignments and distinct students."""
    updates = read_batches(spark, updates_dir)
    current = latest_per_key(updates, KEYS)
    return current.groupBy("change_day", "district_accommodation_id").agg(
        F.sum("assignments").cast("bigint").alias("assignments"), F.count(F.lit(1)).alias("students"))
