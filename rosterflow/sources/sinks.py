"""Extract writers.

Extracts are headed CSV without an index column.  A value of one space is a
deliberate sentinel and must survive, so whitespace trimming is off; NULL and
the empty string are both an empty field; quotes inside values are doubled.
Output is a folder of part files, written in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from rosterflow.functions.text import qcol


def write_csv_extract(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as headed CSV to ``path`` (a folder of parts) and return the path.

    Dates are written as yyyy-MM-dd, booleans as True and False.
    """
    flags = {f.name: F.initcap(qcol(f.name).cast("string")) for f in df.schema if f.dataType == BooleanType()}
    (df.withColumns(flags).write.mode(mode)
     .option("header", "true")
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "")
     .option("emptyValue", "")
     .csv(path))
    return path


def read_csv_extract(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read an extract back with every field as text and no missing-value tokens.

    Empty fields read back as the empty string.
    """
    df = (spark.read.format("csv").option("header", "true").option("inferSchema", "false")
          .option("quote", '"').option("escape", '"').option("multiLine", "true")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .load(path))
    cols = columns or df.columns
    return df.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in cols])


def dated_name(stem: str, run_date: dt.date, suffix: str = ".csv") -> str:
    """``stem`` + run date as yyyymmdd + ``suffix``."""
    return f"{stem}{run_date:%Y%m%d}{suffix}"


def processed_name(input_path: str, marker: str = "processed") -> str:
    """The input's name with ``-<marker>`` before its extension, beside the input."""
    base, dot, ext = input_path.rstrip("/").rpartition(".")
    if not dot or "/" in ext:
        return f"{input_path.rstrip('/')}-{marker}"
    return f"{base}-{marker}.{ext}"
