"""Each student's most recent oral test result, kept current as test files stream in.

A streaming aggregation keeps, per trimmed student id, the row with the latest
test date (ties: later arrival, then later line).  A late file with older test
dates cannot displace a newer result because the choice is by test date, not
by arrival.  Updated students are appended per batch and merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterflow.functions.dates import parse_date
from rosterflow.functions.text import recode_level
from rosterflow.sources.delivery import PROCESSED_MARKER
from rosterflow.streaming.batches import latest_per_key, read_batches, use_disk_backed_state, write_batch


def latest_results(rows: DataFrame) -> DataFrame:
    """Per trimmed student id, the latest result (works on a stream or a table)."""
    sid = F.trim(F.col("student_id"))
    date = parse_date(F.col("oral_test_date"))
    usable = (rows.where(~F.col("source_file").contains(PROCESSED_MARKER))
              .withColumn("_sid", sid).withColumn("_date", date)
              .where(F.col("_sid").isNotNull() & (F.col("_sid") != "") & F.col("_date").isNotNull()))
    value = F.struct(F.col("_date").alias("test_date"), F.col("oral_scaled_score").alias("scaled_score"),
                     recode_level(F.col("oral_prof_level")).alias("level"), F.col("source_file"))
    rank = F.struct(F.col("_date"), F.col("received_at"), F.col("line_no"))
    return (usable.groupBy(F.col("_sid").alias("student_id"))
            .agg(F.max_by(value, rank).alias("_r"))
            .select("student_id", "_r.*"))


def start_latest_scores(spark: SparkSession, landing: str, schema: StructType, updates_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 16, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps each student's latest result over ``landing``."""
    use_disk_backed_state(spark)
    stream = (spark.readStream.format("parquet").schema(schema)
              .option("maxFilesPerTrigger", files_per_batch).load(landing))
    writer = (latest_results(stream).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, updates_dir, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_scores(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Current latest result per student, merged from the written batches."""
    return latest_per_key(read_batches(spark, updates_dir), ["student_id"])
