"""Text helpers: null tokens, leading zeros, recodes and exact comparisons."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values a default CSV reader treats as missing (the common spreadsheet and
# pandas spellings), matched exactly.
DEFAULT_NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                       "1.#IND", "1.#QNAN", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null"]

# The spell delivery's own missing-value tokens: 'N/A' is a real value there.
SPELL_NULL_TOKENS = ["NA", "", " ", "nan"]

# Oral proficiency levels and their ranked labels, as the test table stores them.
LEVEL_RANKS = {
    "Beginning": "1 - Beginning",
    "Intermediate": "2 - Intermediate",
    "Early Intermediate": "3 - Early Intermediate",
    "Early Advanced": "4 - Early Advanced",
    "Advanced": "5 - Advanced",
}


def quote(name: str) -> str:
    """Backtick-quote a column name so that spaces and dots are safe."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """Column by name, safe for names with spaces or dots."""
    return F.col(quote(name))


def null_tokens(c: Column, tokens: Iterable[str]) -> Column:
    """NULL where the value equals one of ``tokens`` exactly, else the value."""
    tokens = list(tokens)
    return F.when(~c.isin(tokens), c)


def nullify_tokens(df: DataFrame, columns: Iterable[str], tokens: Iterable[str]) -> DataFrame:
    """Apply :func:`null_tokens` to the named string columns, keeping column order."""
    tokens = list(tokens)
    wanted = set(columns)
    return df.select([null_tokens(qcol(c), tokens).alias(c) if c in wanted else qcol(c)
                      for c in df.columns])


def strip_leading_zeros(c: Column) -> Column:
    """Remove every leading '0': '01' -> '1', '00' -> '', '10' stays."""
    return F.regexp_replace(c, r"^0+", "")


def padded_id(c: Column) -> Column:
    """A student id that lost its leading zeros or gained outer spaces, as nine digits; NULL for other text."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]{1,9}\z"), F.lpad(trimmed, 9, "0"))


def recode(c: Column, mapping: Mapping[str, str]) -> Column:
    """Dictionary lookup; unmapped values and NULL pass through."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def recode_level(c: Column) -> Column:
    """Oral proficiency level with its rank prefix; other values pass through."""
    return recode(c, LEVEL_RANKS)


def not_equal(c: Column, value: str) -> Column:
    """True unless ``c`` equals ``value``; a NULL counts as different."""
    return ~c.eqNullSafe(F.lit(value))


def tenant_label(prefix: str, district: str) -> Column:
    """A fixed prefix joined to the upper-cased district name."""
    return F.lit(prefix + district.upper())
