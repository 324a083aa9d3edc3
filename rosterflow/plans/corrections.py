"""Corrections of the district test and accommodation tables.

Each correction reads table version n and writes a backup of the rows it
changes and version n+1 to new locations; the input is never modified.

Scale notes: a single reassignment is a map-only rewrite (no shuffle).  The
purge shuffles only the rows of the named day and accommodation (the
candidates), never the whole table; the rest streams straight to the new
version.  Ticket-driven corrections join the big table with the ticket keys;
Spark broadcasts these while their size in bytes allows it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import calendar_day_range
from rosterflow.operators.corrections import change_counts, delete_joined, update_where, write_backup, write_version
from rosterflow.operators.graph import follow_moves, totals_along_moves
from rosterflow.session import new_run_dir
from rosterflow.sources.tables import read_table


@dataclass(frozen=True)
class Reassignment:
    """Move one student's tests of some types on one date to another student."""
    from_student: int
    to_student: int
    assessment_date: dt.date
    type_ids: Sequence[int]
    changed_by: str

    def matches(self, student: Column | None = None) -> Column:
        student = F.col("student_id") if student is None else student
        return ((student == F.lit(self.from_student)) & (F.col("assessment_date") == F.lit(self.assessment_date))
                & F.col("assessment_type_id").isin(list(self.type_ids)))

    def targets(self) -> Column:
        return ((F.col("student_id") == F.lit(self.to_student))
                & (F.col("assessment_date") == F.lit(self.assessment_date))
                & F.col("assessment_type_id").isin(list(self.type_ids)))


@dataclass(frozen=True)
class Purge:
    """Remove one accommodation changed on one calendar day from inactive students."""
    accommodation_id: int
    day: dt.date

    def candidates(self) -> Column:
        return ((F.col("district_accommodation_id") == F.lit(self.accommodation_id))
                & calendar_day_range(F.col("last_changed"), self.day))


# Parameters of the standing corrections.
REASSIGN = Reassignment(1, 100000, dt.date(2026, 4, 8), (77, 79, 84), "247847")
PURGE = Purge(1, dt.date(2025, 2, 18))

STEP_GROUP = ["assessment_date", "assessment_type_id"]  # tests that reassignment steps move together


# ---------------------------------------------------------------- single reassignment

def reassign(tests: DataFrame, r: Reassignment) -> DataFrame:
    """Next version of the test table: matching rows get the new student and changed-by."""
    return update_where(tests, r.matches(), {"student_id": F.lit(r.to_student),
                                             "last_changed_by": F.lit(r.changed_by)})


def reassignment_audit(before: DataFrame, after: DataFrame, r: Reassignment) -> DataFrame:
    """One row of counts over both versions, computed in a single aggregation."""
    counts = change_counts(before, after, {"matched": r.matches(), "target": r.targets()})
    return counts.select("matched_before", "target_before", "target_after", "rows_before", "rows_after")


def run_reassign(tests: DataFrame, r: Reassignment, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Back up the matching rows, write the next version, and audit it.

    Returns (new version, audit).  The backup is written first and fails if it
    exists, so a repeated run cannot overwrite an earlier backup.
    """
    write_backup(tests.where(r.matches()), f"{run_dir}/backup")
    new = write_version(reassign(tests, r), f"{run_dir}/student_tests")
    return new, reassignment_audit(tests, new, r)


# ---------------------------------------------------------------- single purge

def purge(accommodations: DataFrame, registry: DataFrame, p: Purge) -> tuple[DataFrame, DataFrame]:
    """(kept, removed): removed rows are candidates whose student is inactive (active = 0).

    NULL change times and students with activity 1, NULL or no registry row
    are kept.  Only the candidate rows take part in the join.
    """
    return delete_joined(accommodations, registry, ["student_id"], p.candidates(),
                         F.col("student_active") == 0)


def run_purge(accommodations: DataFrame, registry: DataFrame, p: Purge, run_dir: str) -> tuple[DataFrame, dict]:
    """Preview and back up the rows to remove, write the next version, and count."""
    kept, removed = purge(accommodations, registry, p)
    backup = write_backup(removed, f"{run_dir}/backup")
    new = write_version(kept, f"{run_dir}/test_accommodations")
    counts = {"removed": backup.count(), "remaining": new.count()}
    return new, counts


# ---------------------------------------------------------------- ticket-driven purge

def purge_tickets(tickets: DataFrame) -> DataFrame:
    """Purge tickets as (ticket, student, accommodation, day) keys."""
    return (tickets.where(F.col("kind") == "purge")
            .select("ticket_id", F.col("from_student_id").alias("student_id"),
                    "district_accommodation_id", F.col("changed_on").alias("_day")))


def bulk_purge(accommodations: DataFrame, tickets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(kept, removed with ticket, per-ticket counts) for every purge ticket at once.

    A row matches a ticket when student, accommodation and the calendar day of
    its change time equal the ticket's; the day is an equality key, so the
    match is one equi-join against the distinct ticket keys.
    """
    keys = ["student_id", "district_accommodation_id", "_day"]
    t = purge_tickets(tickets)
    distinct_keys = t.select(*keys).dropna().distinct().withColumn("_hit", F.lit(True))
    flagged = (accommodations.withColumn("_day", F.to_date(F.col("last_changed")))
               .join(distinct_keys, keys, "left"))
    cols = accommodations.columns
    kept = flagged.where(F.col("_hit").isNull()).select(*cols)
    removed = flagged.where(F.col("_hit")).select(*cols, "_day")
    with_ticket = removed.join(t, keys).select(*cols, "ticket_id")
    per_ticket = (t.select("ticket_id").join(with_ticket.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("removed")),
                                             "ticket_id", "left")
                  .select("ticket_id", F.coalesce(F.col("removed"), F.lit(0)).cast("bigint").alias("removed")))
    return kept, with_ticket, per_ticket


# ---------------------------------------------------------------- ticket-driven reassignment

def ticket_steps(tickets: DataFrame) -> DataFrame:
    """Reassignment tickets as steps, one per (ticket, type id)."""
    t = tickets.where(F.col("kind") == "reassign")
    return (t.select("ticket_id", "from_student_id", "to_student_id", "assessment_date", "requested_by",
                     "requested_at", F.explode(F.array_distinct(F.col("assessment_type_ids"))).alias("assessment_type_id"))
            .where(F.col("assessment_type_id").isNotNull() & F.col("assessment_date").isNotNull()))


def linked_steps(tickets: DataFrame) -> DataFrame:
    """Reassignment steps with ``step`` (its number) and ``next``, the step that takes the moved rows further.

    Per date and type, rows that a step brought to a student stay there until
    the next later step from that student, so a step has one successor at most.
    Steps apply by request time, then ticket id.
    """
    steps = (ticket_steps(tickets).withColumn("step", F.monotonically_increasing_id())
             .withColumn("_order", F.struct("requested_at", "ticket_id", "from_student_id", "to_student_id",
                                            "requested_by", "step"))
             .checkpoint(eager=True))
    ends = F.explode(F.array(
        F.struct(F.col("from_student_id").cast("bigint").alias("student"), F.lit(False).alias("arrival")),
        F.struct(F.col("to_student_id").cast("bigint").alias("student"), F.lit(True).alias("arrival"))))
    # Latest first, so that the frame before a row holds all that happens after it.
    later = (Window.partitionBy(*STEP_GROUP, "student").orderBy(F.desc("_order"), F.desc("arrival"))
             .rowsBetween(Window.unboundedPreceding, -1))
    following = (steps.select(*STEP_GROUP, "step", "_order", ends.alias("_end"))
                 .select(*STEP_GROUP, "step", "_order", "_end.*").where("student is not null")
                 .withColumn("next", F.last(F.when(~F.col("arrival"), F.col("step")), ignorenulls=True).over(later))
                 .where(F.col("arrival") & F.col("next").isNotNull()).select("step", "next"))
    return steps.join(following, "step", "left").checkpoint(eager=True)


def resolve_moves(steps: DataFrame) -> DataFrame:
    """Where each original owner's rows end up, per date and type, after all steps.

    An owner's rows leave with the first step from that owner and follow the
    links from there.  Returns (assessment_date, assessment_type_id,
    start_student, first_step, final_student, changed_by).
    """
    starts = (steps.where("from_student_id is not null")
              .groupBy(*STEP_GROUP, F.col("from_student_id").alias("start_student"))
              .agg(F.min_by("step", "_order").alias("first_step")))
    chains = follow_moves(steps.where("next is not null").select(F.col("step").alias("src"), F.col("next").alias("dst")))
    last = steps.select(F.col("step").alias("last_step"), F.col("to_student_id").alias("final_student"),
                        F.col("requested_by").alias("changed_by"))
    return (starts.join(chains.select(F.col("src").alias("first_step"), "final"), "first_step", "left")
            .withColumn("last_step", F.coalesce("final", "first_step")).join(last, "last_step")
            .select(*STEP_GROUP, "start_student", "first_step", "final_student", "changed_by")
            .checkpoint(eager=True))


def apply_moves(tests: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new version, rows that change as they were)."""
    final = moves.select(F.col("start_student").alias("student_id"), *STEP_GROUP, F.col("final_student").alias("_to"),
                         F.col("changed_by").alias("_by"), F.lit(True).alias("_moved"))
    joined = tests.join(final, ["student_id", *STEP_GROUP], "left")
    changed = {"student_id": "_to", "last_changed_by": "_by"}
    new = joined.select(*[F.when(F.col("_moved"), F.col(changed[c])).otherwise(F.col(c)).alias(c) if c in changed
                          else F.col(c) for c in tests.columns])
    return new, joined.where("_moved").select(*tests.columns)


def moved_per_ticket(matched: DataFrame, tickets: DataFrame, steps: DataFrame, moves: DataFrame) -> DataFrame:
    """Rows that each reassignment ticket moved, also those that earlier tickets had brought to its student."""
    counts = (matched.groupBy(F.col("student_id").alias("start_student"), *STEP_GROUP)
              .agg(F.count(F.lit(1)).alias("amount")))
    entering = moves.join(counts, ["start_student", *STEP_GROUP]).select(F.col("first_step").alias("src"), "amount")
    passed = totals_along_moves(steps.select(F.col("step").alias("src"), F.col("next").alias("dst")), entering)
    moved = (steps.join(passed.withColumnRenamed("src", "step"), "step")
             .groupBy("ticket_id").agg(F.sum("total").alias("rows_moved")))
    return (tickets.where(F.col("kind") == "reassign").select("ticket_id").join(moved, "ticket_id", "left")
            .select("ticket_id", F.coalesce("rows_moved", F.lit(0)).cast("bigint").alias("rows_moved")))


def bulk_reassign(tests: DataFrame, tickets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(new version, matched rows, per-ticket moved rows, moves) for all reassignment tickets."""
    steps = linked_steps(tickets)
    moves = resolve_moves(steps)
    new, matched = apply_moves(tests, moves)
    return new, matched, moved_per_ticket(matched, tickets, steps, moves), moves


def run_bulk_reassign(tests: DataFrame, tickets: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Back up the rows that change, count them per ticket from the backup, and write the next version.

    Returns (new version, rows moved per ticket), both as written.
    """
    steps = linked_steps(tickets)
    moves = resolve_moves(steps)
    new, matched = apply_moves(tests, moves)
    backup = write_backup(matched, f"{run_dir}/backup")
    per_ticket = write_version(moved_per_ticket(backup, tickets, steps, moves), f"{run_dir}/moved_per_ticket")
    return write_version(new, f"{run_dir}/student_tests"), per_ticket


# ---------------------------------------------------------------- copies

COPY_COLUMNS = ["student_id", "assessment_date", "assessment_type_id", "test_grade", "scale_score",
                "performance_level"]


def dedup_tests(tests: DataFrame) -> DataFrame:
    """Keep the row with the smallest test_row_id of each copy group."""
    from rosterflow.operators.consolidate import first_row_per_key
    return first_row_per_key(tests, COPY_COLUMNS, "test_row_id")


# ---------------------------------------------------------------- queries

def _tests(spark, tables_dir):
    return read_table(spark, tables_dir, "student_tests")


def _accommodations(spark, tables_dir):
    return read_table(spark, tables_dir, "test_accommodations")


def _registry(spark, tables_dir):
    return read_table(spark, tables_dir, "student_registry")


def reassign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up, reassign and write the next test-table version; returns that version."""
    new, _ = run_reassign(_tests(spark, tables_dir), REASSIGN, new_run_dir(spark, "reassign"))
    return new


def change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reassignment's audit counts over the input and the written version."""
    _, audit = run_reassign(_tests(spark, tables_dir), REASSIGN, new_run_dir(spark, "reassign"))
    return audit


def accommodations_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accommodation rows changed on the purge day at any time."""
    return _accommodations(spark, tables_dir).where(calendar_day_range(F.col("last_changed"), PURGE.day))


def purge_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the purge would remove."""
    _, removed = purge(_accommodations(spark, tables_dir), _registry(spark, tables_dir), PURGE)
    return removed


def purge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up, purge and write the next accommodation-table version; returns that version."""
    new, _ = run_purge(_accommodations(spark, tables_dir), _registry(spark, tables_dir), PURGE,
                       new_run_dir(spark, "purge"))
    return new


def bulk_purge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every purge ticket, writing backup, counts and the next version; returns it."""
    kept, removed, per_ticket = bulk_purge(_accommodations(spark, tables_dir),
                                           read_table(spark, tables_dir, "correction_tickets"))
    run_dir = new_run_dir(spark, "bulk_purge")
    write_backup(removed, f"{run_dir}/backup")
    per_ticket.write.parquet(f"{run_dir}/removed_per_ticket")
    return write_version(kept, f"{run_dir}/test_accommodations")


def bulk_reassign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every reassignment ticket in order, writing backup, counts and the next version."""
    new, _ = run_bulk_reassign(_tests(spark, tables_dir), read_table(spark, tables_dir, "correction_tickets"),
                               new_run_dir(spark, "bulk_reassign"))
    return new


def purge_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each purge ticket removes (a row named by two tickets counts for both)."""
    _, _, per_ticket = bulk_purge(_accommodations(spark, tables_dir), read_table(spark, tables_dir, "correction_tickets"))
    return per_ticket


def reassign_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows each reassignment ticket moves when all tickets are applied in order."""
    _, _, per_ticket, _ = bulk_reassign(_tests(spark, tables_dir), read_table(spark, tables_dir, "correction_tickets"))
    return per_ticket


def duplicate_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of test rows imported more than once, with size and first row id."""
    from rosterflow.operators.consolidate import copy_groups
    return copy_groups(_tests(spark, tables_dir), COPY_COLUMNS, "test_row_id", first_name="first_test_row_id")


def dedup_student_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next test-table version without double imports, written to a new location."""
    tests = _tests(spark, tables_dir)
    return write_version(dedup_tests(tests).select(*tests.columns), new_run_dir(spark, "dedup_tests") + "/student_tests")


def duplicate_accommodations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accommodation assignments repeated for the same student, accommodation and time."""
    from rosterflow.operators.consolidate import copy_groups
    return copy_groups(_accommodations(spark, tables_dir),
                       ["student_id", "district_accommodation_id", "last_changed"], "accommodation_row_id",
                       first_name="first_row_id")


def orphan_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student without a registry row: test rows and date span (aggregated before the join)."""
    per_student = _tests(spark, tables_dir).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("assessment_date").alias("first_date"),
        F.max("assessment_date").alias("last_date"))
    return per_student.join(_registry(spark, tables_dir).select("student_id"), "student_id", "left_anti")


# ---------------------------------------------------------------- result SQL (DuckDB)

_MATCH = "student_id = 1 AND assessment_date = DATE '2026-04-08' AND assessment_type_id IN (77, 79, 84)"
_TARGET = "student_id = 100000 AND assessment_date = DATE '2026-04-08' AND assessment_type_id IN (77, 79, 84)"

REASSIGN_JOB_SQL = f"""SELECT test_row_id, CASE WHEN {_MATCH} THEN 100000 ELSE student_id END AS student_id,
  assessment_date, assessment_type_id, test_grade, scale_score, performance_level, last_changed,
  CASE WHEN {_MATCH} THEN '247847' ELSE last_changed_by END AS last_changed_by FROM student_tests"""

CHANGE_AUDIT_SQL = f"""SELECT
  (SELECT count(*) FROM student_tests WHERE {_MATCH}) AS matched_before,
  (SELECT count(*) FROM student_tests WHERE {_TARGET}) AS target_before,
  (SELECT count(*) FROM ({REASSIGN_JOB_SQL}) WHERE {_TARGET}) AS target_after,
  (SELECT count(*) FROM student_tests) AS rows_before,
  (SELECT count(*) FROM ({REASSIGN_JOB_SQL})) AS rows_after"""

_ON_DAY = "last_changed >= TIMESTAMP '2025-02-18 00:00:00' AND last_changed < TIMESTAMP '2025-02-19 00:00:00'"

ACCOMMODATIONS_ON_DAY_SQL = f"SELECT * FROM test_accommodations WHERE {_ON_DAY}"

PURGE_PREVIEW_SQL = f"""SELECT a.* FROM test_accommodations a WHERE a.district_accommodation_id = 1 AND {_ON_DAY}
  AND EXISTS (SELECT 1 FROM student_registry s WHERE s.student_id = a.student_id AND s.student_active = 0)"""

PURGE_JOB_SQL = f"""SELECT a.* FROM test_accommodations a WHERE NOT (coalesce(a.district_accommodation_id = 1
  AND {_ON_DAY}, false)
  AND EXISTS (SELECT 1 FROM student_registry s WHERE s.student_id = a.student_id AND s.student_active = 0))"""

BULK_PURGE_JOB_SQL = """SELECT a.* FROM test_accommodations a WHERE NOT EXISTS (
  SELECT 1 FROM correction_tickets t WHERE t.kind = 'purge' AND t.from_student_id = a.student_id
    AND t.district_accommodation_id = a.district_accommodation_id
    AND a.last_changed >= CAST(t.changed_on AS TIMESTAMP)
    AND a.last_changed < CAST(t.changed_on AS TIMESTAMP) + INTERVAL 1 DAY)"""

DUPLICATE_TEST_ROWS_SQL = """SELECT student_id, assessment_date, assessment_type_id, test_grade, scale_score,
  performance_level, count(*) AS copies, min(test_row_id) AS first_test_row_id FROM student_tests
GROUP BY ALL HAVING count(*) >= 2"""

DEDUP_STUDENT_TESTS_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY student_id,
  assessment_date, assessment_type_id, test_grade, scale_score, performance_level ORDER BY test_row_id) AS rn
  FROM student_tests) WHERE rn = 1"""

DUPLICATE_ACCOMMODATIONS_SQL = """SELECT student_id, district_accommodation_id, last_changed, count(*) AS copies,
  min(accommodation_row_id) AS first_row_id FROM test_accommodations GROUP BY ALL HAVING count(*) >= 2"""

PURGE_TICKET_COUNTS_SQL = """SELECT t.ticket_id, count(a.accommodation_row_id) AS removed
FROM correction_tickets t LEFT JOIN test_accommodations a ON t.from_student_id = a.student_id
  AND t.district_accommodation_id = a.district_accommodation_id
  AND a.last_changed >= CAST(t.changed_on AS TIMESTAMP) AND a.last_changed < CAST(t.changed_on AS TIMESTAMP) + INTERVAL 1 DAY
WHERE t.kind = 'purge' GROUP BY t.ticket_id"""

ORPHAN_TEST_ROWS_SQL = """SELECT student_id, count(*) AS rows, min(assessment_date) AS first_date,
  max(assessment_date) AS last_date FROM student_tests t
WHERE NOT EXISTS (SELECT 1 FROM student_registry s WHERE s.student_id = t.student_id) GROUP BY student_id"""
