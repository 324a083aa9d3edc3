"""Publish the roster, history and spell extracts of several districts in one run.

Every district's tables are read and classified on their own, so ids match
only within it and its result does not depend on the others.  A file that is
missing or cannot be read costs its district the extract that needs it, and
nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.plans.history import history_job_frame
from rosterflow.plans.roster import merge_roster
from rosterflow.plans.spells import spell_job_frame
from rosterflow.sources.sinks import read_csv_extract, write_csv_extract

# Each extract: the job, the tables it reads and the status column that the report counts.
EXTRACTS: dict[str, tuple[Callable[..., DataFrame], list[str], str]] = {
    "roster": (merge_roster, ["roster_demographics", "lep_supplement", "roster_users"], "eb_status"),
    "history": (history_job_frame, ["sis_students", "lep_history"], "lep_status_derived"),
    "spell": (spell_job_frame, ["spell_deliveries"], "spell_status"),
}
TABLES = [table for _, tables, _ in EXTRACTS.values() for table in tables]
PARALLEL_JOBS = 4


def publish_extract(spark: SparkSession, tables: str, output_dir: str, district: str, extract: str,
                    as_of: dt.date) -> list[tuple[str | None, int]]:
    """Write one extract of one district; returns its statuses with their numbers of rows."""
    job, names, status = EXTRACTS[extract]
    inputs = [spark.read.parquet(tables.format(district=district, table=name)) for name in names]
    path = write_csv_extract(job(*inputs, as_of=as_of), f"{output_dir.rstrip('/')}/{district}/{extract}.csv")
    written = read_csv_extract(spark, path, [status]).groupBy(F.nullif(status, F.lit("")).alias("status")).count()
    return [(row["status"], row["count"]) for row in written.collect()]


def publish_districts(spark: SparkSession, districts: Sequence[str], tables: str, output_dir: str,
                      as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """(rows by ``district``, ``extract`` and ``status``; ``error`` of each extract that could not be made).

    ``tables`` is the place of a district's table, with ``{district}`` and ``{table}`` in it.
    The extracts go to ``<output_dir>/<district>/<extract>.csv``, and both results
    beside them to ``report`` and ``failures``.  A few jobs run at the same time, so that small
    districts do not leave the cluster idle.
    """
    def publish(work: tuple[str, str]):
        try:
            return publish_extract(spark, tables, output_dir, *work, as_of), None
        except (PySparkException, Py4JJavaError) as error:
            return [], str(error)

    works = [(district, extract) for district in districts for extract in EXTRACTS]
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        results = list(zip(works, pool.map(publish, works)))
    counted = [(*work, *count) for work, (counts, _) in results for count in counts]
    failed = [(*work, error) for work, (_, error) in results if error]
    key = "district string, extract string, "
    tables_made = {"report": spark.createDataFrame(counted, key + "status string, rows bigint"),
                   "failures": spark.createDataFrame(failed, key + "error string")}
    for name, df in tables_made.items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{output_dir.rstrip('/')}/{name}")
    return tables_made["report"], tables_made["failures"]
