"""Import oral test files into the stored tests as they land, each file read by its own header.

The stream itself only lists new files.  Every batch reads its files, keeps the
results that neither the stored tests nor earlier batches hold, and writes them
under its own number, so a batch that is repeated after a crash replaces its
output.  Nothing depends on how many files a batch takes up.
"""

from __future__ import annotations

import csv
import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.dates import parse_date
from rosterflow.functions.text import padded_id
from rosterflow.plans.assessments import ORAL_FILE_HEADERS, ORAL_LAYOUT, TestLayout, quality_counts, quality_flags, standardise
from rosterflow.plans.scores import ORAL_TEST_TYPE_ID, as_test_rows, largest_row_id, new_results
from rosterflow.sources.delivery import PROCESSED_MARKER, file_headers, scan_files_by_header
from rosterflow.streaming.batches import read_batches, write_batch

ADDED, REJECTED, COUNTS, SET_ASIDE = "added", "rejected", "qc_counts", "set_aside"


def needed_columns(layout: TestLayout, headers: Mapping[str, str]) -> list[str]:
    """Delivered names of the columns that ``layout`` reads."""
    names = [layout.student_id, layout.grade, layout.test_date, *[slot.source for slot in layout.slots]]
    return [headers.get(name, name) for name in names if name]


def missing_columns(spark: SparkSession, paths: Sequence[str], needed: Sequence[str]) -> dict[str, list[str]]:
    """The needed columns that each file's header lacks, for files that lack any."""
    lacking = {}
    for row in file_headers(spark, paths).collect():
        present = next(csv.reader([row["header"]], strict=False), [])
        if absent := [name for name in needed if name not in present]:
            lacking[row["path"]] = absent
    return lacking


def start_score_import(spark: SparkSession, landing: str, registry: DataFrame, tests: DataFrame, output_dir: str,
                       checkpoint_dir: str, headers: Mapping[str, str] = ORAL_FILE_HEADERS,
                       layout: TestLayout = ORAL_LAYOUT, type_id: int = ORAL_TEST_TYPE_ID, files_per_batch: int = 16,
                       available_now: bool = True) -> StreamingQuery:
    """Start importing the CSV files of the folder ``landing``, oldest first.

    Below ``output_dir``, ``added`` holds the new rows of the test table with their
    ``source_file``, ``rejected`` the rows without a known student or a date, ``qc_counts`` the
    quality counts per file and ``set_aside`` the files that lack a needed column.
    Files marked processed are skipped.  With ``available_now`` the query imports what
    has landed and stops; otherwise it keeps running.
    """
    files = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
             .option("maxFilesPerTrigger", files_per_batch).load(landing)
             .select("path", "modificationTime").where(~F.col("path").contains(PROCESSED_MARKER)))
    publish = _importer(spark, registry, tests, output_dir, headers, layout, type_id)
    writer = files.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _importer(spark: SparkSession, registry: DataFrame, tests: DataFrame, output_dir: str, headers: Mapping[str, str],
              layout: TestLayout, type_id: int) -> Callable[[DataFrame, int], None]:
    stored_top = largest_row_id(tests)
    same_type = tests.where(F.col("assessment_type_id") == type_id)

    def publish(batch: DataFrame, batch_id: int) -> None:
        arrived = {row["path"]: row["modificationTime"] for row in batch.collect()}  # one small row a file
        lacking = missing_columns(spark, list(arrived), needed_columns(layout, headers)) if arrived else {}
        write_batch(spark.createDataFrame(list(lacking.items()), "path string, missing array<string>"),
                    f"{output_dir}/{SET_ASIDE}", batch_id)
        if readable := {path: time for path, time in arrived.items() if path not in lacking}:
            import_files(readable, batch_id)

    def import_files(arrived: Mapping[str, dt.datetime], batch_id: int) -> None:
        raw = scan_files_by_header(spark, list(arrived), tokens=[""])
        raw = raw.withColumnsRenamed({delivered: name for name, delivered in headers.items() if delivered in raw.columns})
        times: dict[str, dt.datetime] = {}
        for path, time in arrived.items():
            name = path.rsplit("/", 1)[-1]
            times[name] = min(time, times.get(name, time))
        files = spark.createDataFrame(list(times.items()), "source_file string, received_at timestamp")
        rows = standardise(raw.join(F.broadcast(files), "source_file"), layout, keep=["line_no", "received_at"]).persist()

        # The few students and days of the batch narrow the large tables while these are read.
        ids = (rows.select(F.explode(F.array("StudentLocalID", padded_id(F.col("StudentLocalID")))).alias("local_student_id"))
               .distinct())
        days = rows.select(parse_date("TestDate").alias("assessment_date")).distinct()
        students = registry.join(ids, "local_student_id", "left_semi")
        stored, added = same_type, read_batches(spark, f"{output_dir}/{ADDED}")
        top = stored_top
        if added is not None:
            earlier = added.where(F.col("batch_id") < batch_id)
            stored, top = stored.unionByName(earlier.select(*stored.columns)), max(top, largest_row_id(earlier))
        fresh, rejected = new_results(rows, students, stored.join(days, "assessment_date", "left_semi"), type_id)
        source = F.col("SourceFile").alias("source_file")
        write_batch(as_test_rows(fresh, top, [source]), f"{output_dir}/{ADDED}", batch_id)
        write_batch(rejected, f"{output_dir}/{REJECTED}", batch_id)
        write_batch(quality_counts(quality_flags(rows, students, layout.default_date)), f"{output_dir}/{COUNTS}", batch_id)
        rows.unpersist()

    return publish


def imported_tests(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """All rows that the import has added to the stored tests, with their ``source_file``; None before the first."""
    added = read_batches(spark, f"{output_dir}/{ADDED}")
    return None if added is None else added.drop("batch_id")
