"""SQL fragments (DuckDB dialect) used by the SQL statements of the query results."""

from __future__ import annotations

AS_OF_SQL = "DATE '2026-07-01'"


def parse_date_sql(expr: str) -> str:
    """DuckDB text of :func:`rosterflow.functions.dates.parse_date` applied to ``expr``."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({expr}, '%m/%d/%Y')::DATE END)")


def monitoring_year_sql(expr: str, as_of: str = AS_OF_SQL) -> str:
    """DuckDB text of the monitoring-year rule applied to the date ``expr``."""
    whens = " ".join(f"WHEN {as_of} < {expr} + INTERVAL {12 * k} MONTH THEN 'Monitored_Year_{k}'"
                     for k in range(1, 5))
    return f"(CASE WHEN {expr} IS NULL THEN NULL {whens} ELSE 'Fully_Exited' END)"


def school_year_sql(expr: str) -> str:
    """DuckDB text of the school year (August to July) of the date ``expr``."""
    return f"(CAST(year({expr}) - CASE WHEN month({expr}) < 8 THEN 1 ELSE 0 END AS INTEGER))"


def tokens_sql(expr: str, tokens: list[str]) -> str:
    """DuckDB text turning the exact ``tokens`` into NULL."""
    quoted = ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
    return f"(CASE WHEN {expr} IN ({quoted}) THEN NULL ELSE {expr} END)"
