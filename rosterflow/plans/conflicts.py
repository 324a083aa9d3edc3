"""Students whom the roster, the programme history and the enrolment spells classify differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.consolidate import last_row_per_key
from rosterflow.plans import history, roster, spells

SOURCES = ["roster_status", "history_status", "spell_status"]


def status_group(status: Column) -> Column:
    """Whether a status of any source means current, denied, exited or not served; NULL stays NULL."""
    return (F.when(status.isin("EB", "ELL"), "current").when(status == "Parent Denial", "denied")
            .when(status.contains("Monitored") | status.contains("Exited"), "exited")
            .when(status.isNotNull(), "not served"))


def conflicting_statuses(sources: dict[str, DataFrame]) -> DataFrame:
    """Students with statuses of different groups, one column per source.

    Each source has ``local_student_id`` and ``status``, one row per student at
    most.  The sources are appended and met by student in one aggregation, so a
    student missing in some of them needs no outer join.
    """
    rows = None
    for name, df in sources.items():
        part = df.select("local_student_id", F.lit(name).alias("_source"), "status").where("status is not null")
        rows = part if rows is None else rows.unionByName(part)
    group = status_group(F.col("status"))
    return (rows.groupBy("local_student_id")
            .agg(*[F.max(F.when(F.col("_source") == name, F.col("status"))).alias(name) for name in sources],
                 F.min(group).alias("_low"), F.max(group).alias("_high"))
            .where("_low < _high").drop("_low", "_high"))


def learner_status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students to settle before the extracts go out."""
    last = last_row_per_key(history.history_status(spark, tables_dir), "local_student_id", "line_no")
    return conflicting_statuses({
        "roster_status": roster.roster_job(spark, tables_dir).select(F.col("sourced_id").alias("local_student_id"), F.col("eb_status").alias("status")),
        "history_status": last.select("local_student_id", F.col("lep_status_derived").alias("status")),
        "spell_status": spells.spell_job(spark, tables_dir).select("local_student_id", F.col("spell_status").alias("status"))})


# ---------------------------------------------------------------- result SQL (DuckDB)

_GROUP_SQL = """CASE WHEN status IN ('EB', 'ELL') THEN 1 WHEN status = 'Parent Denial' THEN 2
  WHEN contains(status, 'Monitored') OR contains(status, 'Exited') THEN 3 ELSE 4 END"""

LEARNER_STATUS_CONFLICTS_SQL = f"""WITH r AS (SELECT sourced_id AS id, eb_status AS status FROM ({roster.ROSTER_JOB_SQL})),
h AS (SELECT local_student_id AS id, arg_max(coalesce(lep_status_derived, ''), line_no) AS status
      FROM ({history.HISTORY_STATUS_SQL}) GROUP BY ALL),
s AS (SELECT local_student_id AS id, spell_status AS status FROM ({spells.SPELL_JOB_SQL})),
every AS (SELECT id, status FROM r UNION ALL SELECT id, nullif(status, '') FROM h UNION ALL SELECT id, status FROM s),
differing AS (SELECT id FROM every WHERE status IS NOT NULL GROUP BY id HAVING count(DISTINCT {_GROUP_SQL}) > 1)
SELECT id AS local_student_id, r.status AS roster_status, nullif(h.status, '') AS history_status, s.status AS spell_status
FROM differing LEFT JOIN r USING (id) LEFT JOIN h USING (id) LEFT JOIN s USING (id)"""
