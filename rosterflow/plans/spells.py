"""Spell job: enrolment spell deliveries to one classified row per student.

Only the newest delivery is classified.  Its missing-value tokens are its own
('N/A' is a value), race is filled from the previous delivered row across
students, and each student's rows collapse in **one** aggregation: the first
started row supplies the attributes, the greatest start text and the current
spell (an open spell wins, else the greatest end text, ties to the later row)
supply the spell fields.  Students with no started row keep their first row.

The same classification, grouped by delivery as well, drives the per-delivery
current-status table, the status changes between deliveries and the status
validity periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions import rules
from rosterflow.functions.dates import parse_date, parse_date_strictly, unreadable_date
from rosterflow.functions.text import DEFAULT_NULL_TOKENS, SPELL_NULL_TOKENS, nullify_tokens
from rosterflow.operators.columns import rename_columns
from rosterflow.operators.ordering import forward_fill
from rosterflow.operators.parts import read_parts, upsert_parts
from rosterflow.session import new_run_dir
from rosterflow.sources.delivery import latest_delivery, scan_csv
from rosterflow.sources.sinks import processed_name, read_csv_extract, write_csv_extract
from rosterflow.sources.tables import read_table
from rosterflow.plans.sql_text import monitoring_year_sql, parse_date_sql, tokens_sql

AS_OF = dt.date(2026, 7, 1)
KEY = "local_student_id"
TEXT_COLUMNS = ["local_student_id", "race", "start_date", "end_date", "years_in_us_schools",
                "elp_designation", "parent_permission_code"]
SPELL_FIELDS = ["spell_start_max", "spell_end", "spell_yuss", "spell_designation", "spell_ppc"]
SPELL_JOB_COLUMNS = TEXT_COLUMNS + SPELL_FIELDS + ["spell_status", "ppc_final"]

# Delivered header names of a spell file, mapped to the column names used here.
SPELL_FILE_HEADERS = {
    "Local Student ID": "local_student_id", "Race": "race", "Start Date": "start_date", "End Date": "end_date",
    "Years in U.S. Schools": "years_in_us_schools", "ELP Designation": "elp_designation",
    "Parent Permission Code": "parent_permission_code",
}


def with_tokens(df: DataFrame, tokens=SPELL_NULL_TOKENS) -> DataFrame:
    """The spell text columns with the given missing-value tokens as NULL."""
    return nullify_tokens(df, [c for c in TEXT_COLUMNS if c in df.columns], tokens)


def fill_race(rows: DataFrame, within: list[str] = (), order: str = "line_no") -> DataFrame:
    """Race from the nearest earlier delivered row that has one, across students."""
    within = list(within)
    return forward_fill(rows, "race", [F.col(c) for c in within] + [F.col(order)], within=within)


def collapse_spells(rows: DataFrame, group: list[str] = (KEY,), order: str = "line_no") -> DataFrame:
    """One row per student (per ``group``) with the spell fields."""
    group = list(group)
    started = F.col("start_date").isNotNull()
    attrs = F.struct(*[F.col(c) for c in TEXT_COLUMNS])
    current_value = F.struct(F.col("end_date").alias("spell_end"), F.col("years_in_us_schools").alias("spell_yuss"),
                             F.col("elp_designation").alias("spell_designation"),
                             F.col("parent_permission_code").alias("spell_ppc"),
                             F.col(order).alias("spell_line_no"))
    current_rank = F.when(started, F.struct(F.col("end_date").isNull(), F.col("end_date"), F.col(order)))
    agg = rows.groupBy(*group).agg(
        F.min_by(attrs, F.when(started, F.col(order))).alias("_first_started"),
        F.min_by(attrs, F.col(order)).alias("_first_any"),
        F.max(F.when(started, F.col("start_date"))).alias("spell_start_max"),
        F.max_by(current_value, current_rank).alias("_current"))
    extra = [c for c in group if c != KEY]
    return agg.select(*extra, F.coalesce("_first_started", "_first_any").alias("_row"), "spell_start_max",
                      "_current").select(*extra, "_row.*", "spell_start_max", "_current.*")


def true_date_bounds(rows: DataFrame, strict: bool = False) -> DataFrame:
    """First start, last start and last end of each student's started spells, compared as dates.

    The last end is NULL while a spell is open.  ``unreadable`` counts values that
    are no dates; with ``strict`` the first of them stops the job, naming file, row
    and column.
    """
    started = rows.where(F.col("start_date").isNotNull())
    read = {c: parse_date_strictly(c, c, F.col("source_file"), F.col("line_no")) if strict else parse_date(c)
            for c in ("start_date", "end_date")}
    wrong = sum(unreadable_date(c).cast("bigint") for c in ("start_date", "end_date"))
    dated = started.select(KEY, F.col("end_date").isNull().alias("_open"), wrong.alias("_wrong"),
                           *[value.alias(c) for c, value in read.items()])
    return dated.groupBy(KEY).agg(
        F.min("start_date").alias("first_start"), F.max("start_date").alias("last_start"),
        F.when(~F.bool_or("_open"), F.max("end_date")).alias("last_end"), F.sum("_wrong").alias("unreadable"))


def classify_spells(collapsed: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Add ``spell_status`` and ``ppc_final`` to collapsed spell rows."""
    status = rules.spell_status(F.col("spell_designation"), F.col("spell_end"), F.col("spell_ppc"), as_of)
    return (collapsed.withColumn("spell_status", status)
            .withColumn("ppc_final", rules.final_permission_code(F.col("spell_status"), F.col("spell_ppc"))))


def spell_job_frame(deliveries: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Classified students of the newest delivery (columns of the extract)."""
    rows = with_tokens(latest_delivery(deliveries))
    rows = fill_race(rows)
    return classify_spells(collapse_spells(rows), as_of).select(*SPELL_JOB_COLUMNS)


def classify_each_delivery(deliveries: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Every delivery classified on its own: one row per (source_file, student)."""
    rows = fill_race(with_tokens(deliveries), within=["source_file"])
    meta = deliveries.select("source_file", "file_modified").distinct()
    collapsed = collapse_spells(rows, ["source_file", KEY])
    return classify_spells(collapsed, as_of).join(meta, "source_file")


def delivery_order(deliveries: DataFrame) -> DataFrame:
    """Deliveries numbered 1.. by file_modified, then source_file (one row per file)."""
    files = deliveries.select("source_file", "file_modified").distinct()
    w = Window.orderBy("file_modified", "source_file")
    return files.withColumn("delivery_no", F.row_number().over(w))


def run_spell_job(spark: SparkSession, landing_pattern: str, as_of: dt.date, district: str,
                  output_path: str | None = None) -> str:
    """Entry point: pick the newest delivery file, classify it, write a processed extract."""
    from rosterflow.sources.delivery import latest_file
    del district
    newest = latest_file(spark, landing_pattern)
    rows = rename_columns(scan_csv(spark, newest, tokens=SPELL_NULL_TOKENS), SPELL_FILE_HEADERS)
    rows = fill_race(rows)
    result = classify_spells(collapse_spells(rows), as_of)
    path = output_path or processed_name(newest)
    write_csv_extract(result.select(*SPELL_JOB_COLUMNS), path)
    return path


def upsert_current_status(spark: SparkSession, table_dir: str, delivery: DataFrame) -> DataFrame:
    """Merge one classified delivery into the current-status table; returns the table as it is then.

    For each student the row of the newest delivery wins (file_modified, then
    source_file), so re-applying a delivery, or applying an older one late,
    leaves the table as it was.  Only the parts that hold the delivery's students
    are written again.
    """
    incoming = delivery.select(*SPELL_JOB_COLUMNS, "source_file", "file_modified")
    upsert_parts(spark, table_dir, incoming, KEY, F.struct("file_modified", "source_file"))
    return read_parts(spark, table_dir)


# ---------------------------------------------------------------- queries

def _deliveries(spark, tables_dir):
    return read_table(spark, tables_dir, "spell_deliveries")


def scan_default_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spell rows with the default missing-value tokens as NULL."""
    rows = with_tokens(_deliveries(spark, tables_dir), DEFAULT_NULL_TOKENS)
    return rows.select("line_no", *TEXT_COLUMNS)


def scan_custom_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spell rows with the delivery's own four tokens as NULL ('N/A' kept)."""
    return with_tokens(_deliveries(spark, tables_dir)).select("line_no", *TEXT_COLUMNS)


def scan_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the newest spell delivery, unchanged."""
    return latest_delivery(_deliveries(spark, tables_dir))


def forward_fill_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race of every row of the newest delivery, filled from the previous delivered row."""
    rows = with_tokens(latest_delivery(_deliveries(spark, tables_dir)))
    filled = forward_fill(rows.select("line_no", KEY, "race"), "race", [F.col("line_no")], name="race_filled")
    return filled.select("line_no", KEY, "race_filled")


def _collapsed_latest(spark, tables_dir):
    rows = with_tokens(latest_delivery(_deliveries(spark, tables_dir)))
    return rows.where(F.col("start_date").isNotNull())


def pick_start_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest start date text per started student of the newest delivery."""
    return (_collapsed_latest(spark, tables_dir).groupBy(KEY)
            .agg(F.max("start_date").alias("spell_start_max")))


def spell_true_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First start and last end of every started student of the newest delivery, as dates."""
    return true_date_bounds(with_tokens(latest_delivery(_deliveries(spark, tables_dir))))


def current_spell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current spell of every started student of the newest delivery."""
    started = _collapsed_latest(spark, tables_dir)
    return collapse_spells(started).select(KEY, "spell_end", "spell_yuss", "spell_designation", "spell_ppc",
                                           "spell_line_no")


def spell_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spell job over the stored table: one classified row per student."""
    return spell_job_frame(_deliveries(spark, tables_dir))


def spell_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spell status of every student of the spell job."""
    return spell_job(spark, tables_dir).select(KEY, "spell_status")


def final_permission_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permission code to publish for every student of the spell job."""
    return spell_job(spark, tables_dir).select(KEY, "ppc_final")


def write_csv_extract_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the spell job as a headed CSV extract and read it back as text."""
    path = new_run_dir(spark, "spell_extract") + "/ELP_processed.csv"
    write_csv_extract(spell_job(spark, tables_dir), path)
    return read_csv_extract(spark, path)


def spell_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every delivery in order to a fresh current-status table; return the final version.

    All deliveries are classified in one pass (one fill, one aggregation) and
    checkpointed; each delivery's slice is then upserted in delivery order.
    """
    deliveries = _deliveries(spark, tables_dir)
    table_dir = new_run_dir(spark, "spell_current_status")
    classified = classify_each_delivery(deliveries).checkpoint(eager=True)
    order = [r["source_file"] for r in delivery_order(deliveries).orderBy("delivery_no").collect()]
    current = classified.select(*SPELL_JOB_COLUMNS, "source_file", "file_modified")  # without deliveries: no rows
    for name in order:
        current = upsert_current_status(spark, table_dir, classified.where(F.col("source_file") == name))
    return current.drop("file_modified")


def status_change_between_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students whose spell status differs between consecutive deliveries."""
    deliveries = _deliveries(spark, tables_dir)
    classified = classify_each_delivery(deliveries).join(
        delivery_order(deliveries).drop("file_modified"), "source_file")
    before = F.lag(F.struct("delivery_no", "source_file", "spell_status")).over(Window.partitionBy(KEY).orderBy("delivery_no"))
    changed = (classified.where(F.col(KEY).isNotNull()).withColumn("before", before)
               .where((F.col("before.delivery_no") == F.col("delivery_no") - 1)
                      & ~F.col("before.spell_status").eqNullSafe(F.col("spell_status"))))
    return changed.select(F.col("before.source_file").alias("file_from"), F.col("source_file").alias("file_to"), KEY,
                          F.col("before.spell_status").alias("status_from"), F.col("spell_status").alias("status_to"))


def spell_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of each student's spell status across deliveries."""
    deliveries = _deliveries(spark, tables_dir)
    classified = classify_each_delivery(deliveries).join(
        delivery_order(deliveries).drop("file_modified"), "source_file")
    w = Window.partitionBy(KEY).orderBy("delivery_no")
    prev = F.lag(F.struct("spell_status")).over(w)
    starts = classified.withColumn(
        "_new", F.when(prev.isNull() | ~prev["spell_status"].eqNullSafe(F.col("spell_status")), 1).otherwise(0))
    periods = starts.withColumn("_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = periods.groupBy(KEY, "_period").agg(
        F.min_by("file_modified", "delivery_no").alias("valid_from"),
        F.min_by("spell_status", "delivery_no").alias("spell_status"))
    nxt = Window.partitionBy(KEY).orderBy("_period")
    return (grouped.withColumn("valid_to", F.lead("valid_from").over(nxt))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(KEY, "valid_from", "spell_status", "valid_to", "is_current"))


# ---------------------------------------------------------------- result SQL (DuckDB)

def _tok(c: str, tokens=SPELL_NULL_TOKENS) -> str:
    return tokens_sql(c, tokens)


_TOKENED = ", ".join(f"{_tok(c)} AS {c}" for c in TEXT_COLUMNS)
_LATEST_FILTER = """(file_modified, source_file) = (SELECT max_by(struct_pack(m := file_modified, f := source_file),
    struct_pack(m := file_modified, f := source_file)) FROM spell_deliveries)"""

SCAN_DEFAULT_NULL_TOKENS_SQL = ("SELECT line_no, " + ", ".join(
    f"{tokens_sql(c, DEFAULT_NULL_TOKENS)} AS {c}" for c in TEXT_COLUMNS) + " FROM spell_deliveries")

SCAN_CUSTOM_NULL_TOKENS_SQL = f"SELECT line_no, {_TOKENED} FROM spell_deliveries"

SCAN_LATEST_DELIVERY_SQL = """SELECT * FROM spell_deliveries WHERE (file_modified, source_file) IN (
  SELECT (file_modified, source_file) FROM spell_deliveries ORDER BY file_modified DESC, source_file DESC LIMIT 1)"""

_LATEST_SQL = f"""lt AS (SELECT line_no, source_file, file_modified, {_TOKENED} FROM ({SCAN_LATEST_DELIVERY_SQL}))"""

FORWARD_FILL_RACE_SQL = f"""WITH {_LATEST_SQL}
SELECT line_no, local_student_id, last_value(race IGNORE NULLS) OVER (ORDER BY line_no
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS race_filled FROM lt"""

PICK_START_DATE_SQL = f"""WITH {_LATEST_SQL}
SELECT local_student_id, max(start_date) AS spell_start_max FROM lt WHERE start_date IS NOT NULL
GROUP BY local_student_id"""

_CURRENT_SQL = """cur AS (SELECT local_student_id, end_date AS spell_end, years_in_us_schools AS spell_yuss,
  elp_designation AS spell_designation, parent_permission_code AS spell_ppc, line_no AS spell_line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY local_student_id
        ORDER BY end_date IS NULL DESC, end_date DESC, line_no DESC) AS rn FROM lt WHERE start_date IS NOT NULL)
  WHERE rn = 1)"""

CURRENT_SPELL_SQL = f"WITH {_LATEST_SQL}, {_CURRENT_SQL} SELECT * FROM cur"

_SPELL_STATUS_CASE = f"""CASE WHEN spell_designation = 'Y' AND spell_end IS NULL AND spell_ppc IS DISTINCT FROM 'C'
    THEN 'EB' WHEN spell_ppc = 'C' THEN 'Parent Denial'
  WHEN spell_designation = 'Y' AND spell_end IS NOT NULL THEN {monitoring_year_sql(parse_date_sql('spell_end'))}
  ELSE 'Non-EB' END"""

SPELL_JOB_SQL = f"""WITH {_LATEST_SQL},
f AS (SELECT *, last_value(race IGNORE NULLS) OVER (ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS race_f FROM lt),
lt2 AS (SELECT * EXCLUDE (race, race_f), race_f AS race FROM f),
{_CURRENT_SQL.replace('FROM lt WHERE', 'FROM lt2 WHERE')},
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY local_student_id
    ORDER BY start_date IS NULL, line_no) AS rn FROM lt2) WHERE rn = 1),
smax AS (SELECT local_student_id, max(start_date) AS spell_start_max FROM lt2 GROUP BY local_student_id),
j AS (SELECT firsts.local_student_id, race, start_date, end_date, years_in_us_schools, elp_designation,
        parent_permission_code, smax.spell_start_max, cur.spell_end, cur.spell_yuss, cur.spell_designation,
        cur.spell_ppc
      FROM firsts JOIN smax USING (local_student_id) LEFT JOIN cur USING (local_student_id)),
s AS (SELECT *, {_SPELL_STATUS_CASE} AS spell_status FROM j)
SELECT *, CASE WHEN spell_status IN ('Monitored_Year_1', 'Monitored_Year_2', 'Monitored_Year_3',
  'Monitored_Year_4', 'Fully_Exited') THEN ' ' ELSE spell_ppc END AS ppc_final FROM s"""

SPELL_STATUS_SQL = f"SELECT local_student_id, spell_status FROM ({SPELL_JOB_SQL})"

FINAL_PERMISSION_CODE_SQL = f"SELECT local_student_id, ppc_final FROM ({SPELL_JOB_SQL})"

WRITE_CSV_EXTRACT_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, '') AS {c}" for c in SPELL_JOB_COLUMNS) + f" FROM ({SPELL_JOB_SQL})"

_EACH_SQL = f"""la AS (SELECT line_no, source_file, file_modified, {_TOKENED} FROM spell_deliveries),
fa AS (SELECT *, last_value(race IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY line_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS race_f FROM la),
la2 AS (SELECT * EXCLUDE (race, race_f), race_f AS race FROM fa),
cura AS (SELECT source_file, local_student_id, end_date AS spell_end, years_in_us_schools AS spell_yuss,
  elp_designation AS spell_designation, parent_permission_code AS spell_ppc
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, local_student_id
        ORDER BY end_date IS NULL DESC, end_date DESC, line_no DESC) AS rn FROM la2 WHERE start_date IS NOT NULL)
  WHERE rn = 1),
firsta AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, local_student_id
    ORDER BY start_date IS NULL, line_no) AS rn FROM la2) WHERE rn = 1),
smaxa AS (SELECT source_file, local_student_id, max(start_date) AS spell_start_max FROM la2 GROUP BY ALL),
ja AS (SELECT firsta.source_file, firsta.file_modified, firsta.local_student_id, race, start_date, end_date,
        years_in_us_schools, elp_designation, parent_permission_code, smaxa.spell_start_max, cura.spell_end,
        cura.spell_yuss, cura.spell_designation, cura.spell_ppc
      FROM firsta JOIN smaxa USING (source_file, local_student_id)
      LEFT JOIN cura USING (source_file, local_student_id)),
sa AS (SELECT *, {_SPELL_STATUS_CASE} AS spell_status FROM ja),
each AS (SELECT *, CASE WHEN spell_status IN ('Monitored_Year_1', 'Monitored_Year_2', 'Monitored_Year_3',
  'Monitored_Year_4', 'Fully_Exited') THEN ' ' ELSE spell_ppc END AS ppc_final FROM sa),
files AS (SELECT source_file, row_number() OVER (ORDER BY file_modified, source_file) AS delivery_no
  FROM (SELECT DISTINCT source_file, file_modified FROM spell_deliveries)),
ranked AS (SELECT each.*, files.delivery_no FROM each JOIN files USING (source_file))"""

SPELL_STATUS_UPSERT_SQL = f"""WITH {_EACH_SQL}
SELECT {', '.join(SPELL_JOB_COLUMNS)}, source_file FROM (SELECT *, row_number() OVER (
  PARTITION BY local_student_id ORDER BY delivery_no DESC) AS rn FROM ranked) WHERE rn = 1"""

STATUS_CHANGE_BETWEEN_DELIVERIES_SQL = f"""WITH {_EACH_SQL}
SELECT a.source_file AS file_from, b.source_file AS file_to, a.local_student_id, a.spell_status AS status_from,
  b.spell_status AS status_to
FROM ranked a JOIN ranked b ON a.local_student_id = b.local_student_id AND b.delivery_no = a.delivery_no + 1
WHERE a.spell_status IS DISTINCT FROM b.spell_status"""

SPELL_STATUS_HISTORY_SQL = f"""WITH {_EACH_SQL},
marks AS (SELECT *, CASE WHEN lag(delivery_no) OVER w IS NULL OR lag(spell_status) OVER w IS DISTINCT FROM spell_status
  THEN 1 ELSE 0 END AS new_period FROM ranked WINDOW w AS (PARTITION BY local_student_id ORDER BY delivery_no)),
periods AS (SELECT *, sum(new_period) OVER (PARTITION BY local_student_id ORDER BY delivery_no
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM marks),
g AS (SELECT local_student_id, period, arg_min(file_modified, delivery_no) AS valid_from,
  arg_min_null(spell_status, delivery_no) AS spell_status FROM periods GROUP BY ALL)
SELECT local_student_id, valid_from, spell_status,
  lead(valid_from) OVER (PARTITION BY local_student_id ORDER BY period) AS valid_to,
  lead(valid_from) OVER (PARTITION BY local_student_id ORDER BY period) IS NULL AS is_current FROM g"""

SPELL_TRUE_DATES_SQL = f"""WITH {_LATEST_SQL},
d AS (SELECT local_student_id, start_date, end_date, {parse_date_sql('start_date')} AS s, {parse_date_sql('end_date')} AS e
      FROM lt WHERE start_date IS NOT NULL)
SELECT local_student_id, min(s) AS first_start, max(s) AS last_start,
  CASE WHEN count(*) = count(end_date) THEN max(e) END AS last_end,
  count(*) - count(s) + count(end_date) - count(e) AS unreadable
FROM d GROUP BY local_student_id"""
