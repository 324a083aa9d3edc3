"""Standardise oral test files as they land, exactly once each, with per-file QC counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterflow.plans.assessments import ORAL_LAYOUT, TestLayout, quality_counts, quality_flags, standardise
from rosterflow.sources.delivery import PROCESSED_MARKER
from rosterflow.streaming.batches import write_batch


def start_assessment_stream(spark: SparkSession, landing: str, schema: StructType, registry: DataFrame,
                            output_dir: str, checkpoint_dir: str, district: str,
                            layout: TestLayout = ORAL_LAYOUT, files_per_batch: int = 16,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``landing`` (Parquet files, oldest first).

    Canonical rows go to ``<output_dir>/canonical``; per-file QC counts to
    ``<output_dir>/qc_counts``.  Files marked processed are skipped.  With
    ``available_now`` the query processes what has landed and stops; otherwise
    it keeps running.
    """
    registry_ids = registry.select("local_student_id")
    stream = (spark.readStream.format("parquet").schema(schema)
              .option("maxFilesPerTrigger", files_per_batch).load(landing)
              .where(~F.col("source_file").contains(PROCESSED_MARKER)))
    canonical = standardise(stream, layout, district)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        write_batch(rows, f"{output_dir}/canonical", batch_id)
        write_batch(quality_counts(quality_flags(rows, registry_ids, layout.default_date, few_rows=True)),
                    f"{output_dir}/qc_counts", batch_id)
        rows.unpersist()

    writer = (canonical.writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_canonical(spark: SparkSession, output_dir: str) -> DataFrame:
    """All canonical rows the stream has written."""
    return spark.read.parquet(f"{output_dir}/canonical").drop("batch_id")
