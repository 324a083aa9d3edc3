"""Date expressions.

Deliveries carry dates as text, either ISO ``yyyy-MM-dd`` or month-first
``M/d/yyyy``.  :func:`parse_date` accepts exactly those two shapes and only real
calendar days; anything else is NULL, never an error (ANSI mode stays on).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Labels of the monitoring period after a programme exit, in order.
MONITORING_LABELS = ["Monitored_Year_1", "Monitored_Year_2", "Monitored_Year_3", "Monitored_Year_4"]
FULLY_EXITED = "Fully_Exited"
EXIT_LABELS = MONITORING_LABELS + [FULLY_EXITED]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(value: dt.date | str | Column) -> Column:
    """A date (or ISO text) as a DATE literal column; a column stays as it is."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def parse_date(c: Column | str) -> Column:
    """Text to DATE for ``yyyy-MM-dd`` or ``M/d/yyyy``; NULL for anything else."""
    c = _col(c)
    return (F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(MONTH_FIRST_SHAPE), F.try_to_date(c, "M/d/yyyy")))


def unreadable_date(c: Column | str) -> Column:
    """Whether there is a value that :func:`parse_date` cannot read."""
    c = _col(c)
    return c.isNotNull() & parse_date(c).isNull()


def parse_date_strictly(c: Column | str, name: str, file: Column, row: Column) -> Column:
    """:func:`parse_date`, but a value that is no date stops the job and names file, row and column."""
    c = _col(c)
    where = F.concat(F.lit(f"column {name}, row "), F.coalesce(row.cast("string"), F.lit("?")), F.lit(" of "),
                     F.coalesce(file, F.lit("?")), F.lit(": no date: "), c)
    return F.when(unreadable_date(c), F.raise_error(where).cast("date")).otherwise(parse_date(c))


def school_year(d: Column | str) -> Column:
    """Calendar year of the 1 August on or before ``d`` (school years run August to July)."""
    d = _col(d)
    return (F.year(d) - F.when(F.month(d) < 8, 1).otherwise(0)).cast("int")


def monitoring_year(exit_date: Column | str, as_of: dt.date | str | Column) -> Column:
    """Monitoring year after an exit: year k while ``as_of`` is before the k-th anniversary.

    ``Fully_Exited`` from the fourth anniversary on; NULL for a NULL exit date.
    Anniversaries use calendar months, so 29 February falls to 28 February.
    """
    exit_date = _col(exit_date)
    today = as_date_literal(as_of)
    expr = F.when(exit_date.isNull(), F.lit(None).cast("string"))
    for k, label in enumerate(MONITORING_LABELS, start=1):
        expr = expr.when(today < F.add_months(exit_date, 12 * k), label)
    return expr.otherwise(FULLY_EXITED)


def days_since(d: Column | str, as_of: dt.date | str) -> Column:
    """Whole days from ``d`` to ``as_of``; negative for dates after it."""
    return F.datediff(as_date_literal(as_of), _col(d))


def calendar_day_range(ts: Column | str, day: dt.date | str) -> Column:
    """``ts`` falls on ``day`` at any time: a half-open range the Parquet scan can use."""
    ts = _col(ts)
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day)
    end = start + dt.timedelta(days=1)
    return (ts >= wall_clock_literal(start)) & (ts < wall_clock_literal(end))


def wall_clock_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no time zone (session or machine) shifts it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
