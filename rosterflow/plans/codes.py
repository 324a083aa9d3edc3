"""Delivered codes that the status rules overlook because of their case or outer spaces.

The rules compare codes exactly, so ``'1 '`` or ``'Student'`` counts as unknown.
The report names every such value with the code it resembles and the rows that
hold it, for the district to correct at its source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import LEVEL_RANKS, qcol
from rosterflow.sources.tables import read_table

# The codes that the rules look for, by table and column.
KNOWN_CODES = {
    "roster_users": {"role": ["student"], "grades": ["PK"]},
    "lep_supplement": {"lep_status": ["0", "1", "3", "4", "5", "F", "S"], "parent_permission_code": ["C"],
                       "home_language": ["English"], "student_language": ["English"], "iep": ["Yes", "No"]},
    "sis_students": {"grade": ["K", "EE", "PK"], "native_language": ["98"], "dyslexia_identified": ["Yes", "No"]},
    "lep_history": {"lep_status": ["1", "0"], "parent_permission_codes": ["3", "E", "G"], "refused_services": ["TRUE"],
                    "home_lang": ["98"], "program_participation": ["Student Participates in an ESL Program"],
                    "years_in_us_schools": ["Blank - Not Applicable"]},
    "spell_deliveries": {"elp_designation": ["Y"], "parent_permission_code": ["C"]},
    "score_deliveries": {"oral_prof_level": list(LEVEL_RANKS)},
}
OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def overlooked_codes(df: DataFrame, known: Mapping[str, Sequence[str]]) -> DataFrame:
    """``column_name``, ``value``, ``known_code`` and ``rows`` of the values that miss a known code by case or outer spaces.

    One scan reads all columns of ``known``; only overlooked values are counted.
    """
    seen = []
    for name, codes in known.items():
        by_form = F.create_map(*[F.lit(text) for code in codes for text in (code.lower(), code)])
        resembled = F.try_element_at(by_form, F.lower(F.regexp_replace(qcol(name), OUTER_SPACE, "")))
        seen.append(F.struct(F.lit(name).alias("column_name"), qcol(name).alias("value"), resembled.alias("known_code")))
    return (df.select(F.explode(F.array(*seen)).alias("_seen")).select("_seen.*").where("value <> known_code")
            .groupBy("column_name", "value", "known_code").agg(F.count("*").alias("rows")))


def missed_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlooked codes of all delivered tables, repeated rows and all files included."""
    found = None
    for table, known in KNOWN_CODES.items():
        part = overlooked_codes(read_table(spark, tables_dir, table), known).select(F.lit(table).alias("table_name"), "*")
        found = part if found is None else found.unionByName(part)
    return found


# ---------------------------------------------------------------- result SQL (DuckDB)

def _table_sql(table: str, column: str, codes: Sequence[str]) -> str:
    known = ", ".join(f"('{code}')" for code in codes)
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, code AS known_code, count(*) AS rows
FROM {table} JOIN (VALUES {known}) AS k(code)
  ON lower(regexp_replace({column}, '^[\\t-\\r\\x{{85}}\\p{{Z}}]+|[\\t-\\r\\x{{85}}\\p{{Z}}]+$', '', 'g')) = lower(code)
WHERE {column} <> code GROUP BY ALL"""


MISSED_CODES_SQL = "\nUNION ALL ".join(_table_sql(table, column, codes) for table, columns in KNOWN_CODES.items()
                                       for column, codes in columns.items())
