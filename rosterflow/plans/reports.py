"""Reports over the district test table and the delivered files.

Counts are pre-aggregated before any join (a catch-all student holding a tenth
of all rows shrinks to one row per year before it meets anything), top-k lists
use a ranked window that Spark limits on both sides of the shuffle, and the
approximate statistics use mergeable sketches so they cost one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import parse_date, school_year
from rosterflow.functions.text import SPELL_NULL_TOKENS, nullify_tokens
from rosterflow.plans.sql_text import parse_date_sql, school_year_sql, tokens_sql
from rosterflow.sources.tables import read_table

TOP_K = 10

# Delivered date columns checked for unreadable values, per table.
DATE_CHECKS = {
    "roster_demographics": ["birth_date"],
    "lep_supplement": ["date_enrolled_district"],
    "lep_history": ["lep_start_date", "lep_end_date", "first_entry_dt", "bil_lote_credit_met_date"],
    "spell_deliveries": ["start_date", "end_date"],
    "score_deliveries": ["oral_test_date"],
}
TOKENISED_TABLES = {"spell_deliveries": SPELL_NULL_TOKENS}


def _tests(spark, tables_dir):
    return read_table(spark, tables_dir, "student_tests")


def top_students_by_tests(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` student ids with most test rows in each school year."""
    counts = (_tests(spark, tables_dir)
              .groupBy(school_year(F.col("assessment_date")).alias("school_year"), "student_id")
              .agg(F.count(F.lit(1)).alias("tests")))
    w = Window.partitionBy("school_year").orderBy(F.col("tests").desc(), F.col("student_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("school_year", F.col("rank").cast("int"), "student_id", "tests"))


def test_coverage_by_campus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active students per campus and school year, and how many of them tested that year.

    The test table is reduced once to each student's set of school years (at
    most one entry per year, combined map-side, so a catch-all student stays
    one small row), checkpointed, and joined to the active students; a single
    aggregation per campus then counts, for every school year present, the
    students whose set holds it.  The years themselves are few and are read
    from the reduced table.
    """
    years_of = (_tests(spark, tables_dir)
                .groupBy("student_id")
                .agg(F.collect_set(school_year(F.col("assessment_date"))).alias("years"))
                .checkpoint(eager=True))
    years = sorted(r["y"] for r in years_of.select(F.explode("years").alias("y")).distinct().collect())
    if not years:
        return spark.createDataFrame([], "campus_code string, school_year int, active_students bigint, tested_students bigint")
    active = (read_table(spark, tables_dir, "student_registry")
              .where((F.col("student_active") == 1) & F.col("campus_code").isNotNull())
              .select("student_id", "campus_code"))
    joined = active.join(years_of, "student_id", "left")
    per_campus = joined.groupBy("campus_code").agg(
        F.count(F.lit(1)).alias("active_students"),
        *[F.count_if(F.coalesce(F.array_contains("years", y), F.lit(False))).alias(f"_t{n}")
          for n, y in enumerate(years)])
    cells = F.array(*[F.struct(F.lit(y).cast("int").alias("school_year"), F.col(f"_t{n}").alias("tested_students"))
                      for n, y in enumerate(years)])
    return (per_campus.select("campus_code", "active_students", F.explode(cells).alias("_c"))
            .select("campus_code", "_c.school_year", "active_students", "_c.tested_students"))


def score_summary_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test counts and scale score statistics per test type and grade."""
    return _tests(spark, tables_dir).groupBy("assessment_type_id", "test_grade").agg(
        F.count(F.lit(1)).alias("tests"), F.count("scale_score").alias("scored"),
        F.avg("scale_score").alias("mean_score"), F.min("scale_score").alias("min_score"),
        F.max("scale_score").alias("max_score"))


def approx_score_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx("scale_score", [0.25, 0.5, 0.75], accuracy)
    return (_tests(spark, tables_dir).where(F.col("scale_score").isNotNull())
            .groupBy("assessment_type_id").agg(F.count(F.lit(1)).alias("scored"), q.alias("_q"))
            .select("assessment_type_id", "scored", F.col("_q")[0].cast("double").alias("q1"),
                    F.col("_q")[1].cast("double").alias("median"), F.col("_q")[2].cast("double").alias("q3")))


def approx_distinct_testers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct students per school year and test type from a HyperLogLog++ sketch."""
    return (_tests(spark, tables_dir)
            .groupBy(school_year(F.col("assessment_date")).alias("school_year"), "assessment_type_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("student_id", rsd).cast("double").alias("students_estimate")))


def unparseable_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present and unreadable date values per checked column: one pass per table."""
    frames = []
    for table, columns in DATE_CHECKS.items():
        df = read_table(spark, tables_dir, table).select(*columns)
        if table in TOKENISED_TABLES:
            df = nullify_tokens(df, columns, TOKENISED_TABLES[table])
        aggs = []
        for c in columns:
            aggs += [F.count(F.col(c)).alias(f"p_{c}"),
                     F.count_if(F.col(c).isNotNull() & parse_date(F.col(c)).isNull()).alias(f"u_{c}")]
        stacked = ", ".join(f"'{c}', p_{c}, u_{c}" for c in columns)
        frames.append(df.agg(*aggs).selectExpr(
            f"stack({len(columns)}, {stacked}) AS (column_name, present, unparsed)")
            .select(F.lit(table).alias("table_name"), "column_name", "present", "unparsed"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- result SQL (DuckDB)

TOP_STUDENTS_BY_TESTS_SQL = f"""SELECT school_year, CAST(rank AS INTEGER) AS rank, student_id, tests FROM (
  SELECT school_year, student_id, tests,
    row_number() OVER (PARTITION BY school_year ORDER BY tests DESC, student_id) AS rank
  FROM (SELECT {school_year_sql('assessment_date')} AS school_year, student_id, count(*) AS tests
        FROM student_tests GROUP BY ALL)) WHERE rank <= {TOP_K}"""

TEST_COVERAGE_BY_CAMPUS_SQL = f"""WITH a AS (SELECT student_id, campus_code FROM student_registry
  WHERE student_active = 1 AND campus_code IS NOT NULL),
y AS (SELECT DISTINCT {school_year_sql('assessment_date')} AS school_year FROM student_tests),
t AS (SELECT DISTINCT student_id, {school_year_sql('assessment_date')} AS school_year FROM student_tests)
SELECT a.campus_code, y.school_year, count(DISTINCT a.student_id) AS active_students,
  count(DISTINCT t.student_id) AS tested_students
FROM a CROSS JOIN y LEFT JOIN t ON t.student_id = a.student_id AND t.school_year = y.school_year
GROUP BY a.campus_code, y.school_year"""

SCORE_SUMMARY_BY_TYPE_SQL = """SELECT assessment_type_id, test_grade, count(*) AS tests, count(scale_score) AS scored,
  avg(scale_score) AS mean_score, min(scale_score) AS min_score, max(scale_score) AS max_score
FROM student_tests GROUP BY ALL"""

_UNPARSED_PARTS = []
for _t, _cols in DATE_CHECKS.items():
    for _c in _cols:
        _v = tokens_sql(_c, TOKENISED_TABLES[_t]) if _t in TOKENISED_TABLES else _c
        _UNPARSED_PARTS.append(
            f"SELECT '{_t}' AS table_name, '{_c}' AS column_name, count({_v}) AS present, "
            f"count(*) FILTER (WHERE {_v} IS NOT NULL AND {parse_date_sql(_v)} IS NULL) AS unparsed FROM {_t}")
UNPARSEABLE_DATES_SQL = "\nUNION ALL\n".join(_UNPARSED_PARTS)
