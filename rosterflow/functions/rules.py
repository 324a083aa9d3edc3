"""Status rules.

Each rule is an ordered list of (condition, value) pairs where the first match
wins, written as one ``CASE`` expression so that it runs inside whole-stage
code generation.  Comparisons are exact and case-sensitive; a comparison with a
missing value is false unless a rule says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.dates import EXIT_LABELS, as_date_literal, monitoring_year, parse_date
from rosterflow.functions.text import not_equal

# Supplement status codes after the first three rules, and their labels.
ROSTER_STATUS_CODES = [
    ("0", "Did Not Qualify"),
    ("F", "Monitored_Year_1"),
    ("S", "Monitored_Year_2"),
    ("3", "Monitored_Year_3"),
    ("4", "Monitored_Year_4"),
    ("5", "Exited_Monitored_Complete"),
]

# Enrolment week bands: (largest number of days, label).
ENROLMENT_WEEKS = [(7, "Week 1"), (14, "Week 2"), (21, "Week 3"), (28, "Week 4")]
BEYOND_FOUR_WEEKS = "Beyond 4 Weeks"

ESL_PROGRAM = "Student Participates in an ESL Program"
ENGLISH_LANGUAGE_CODE = "98"

# Derived statuses a district reports (every history status except
# 'Never Identified as EL').
REPORTABLE_STATUSES = ["ELL", "Exited-Monitored", "Fully_Exited", "Lang Other than Eng or Blank",
                       "Monitored_Year_1", "Monitored_Year_2", "Monitored_Year_3", "Monitored_Year_4",
                       "TDNQ", "Parent Denial", "Action Required"]

# Statuses for which years in US schools are not reported.
YUSS_BLANK_STATUSES = ["Fully_Exited", "Never Identified as EL", "TDNQ", "Lang Other than Eng or Blank"]
EARLY_GRADES = ["K", "EE", "PK"]


def classify(rules: list[tuple[Column, object]], default: object = None) -> Column:
    """Fold ordered (condition, value) rules into one first-match CASE expression."""
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(default) if expr is not None else default


def roster_status(lep_status: Column, permission: Column) -> Column:
    """Learner status from the supplement's status and parent permission codes."""
    rules = [
        ((lep_status == "1") & not_equal(permission, "C"), "EB"),
        (permission == "C", "Parent Denial"),
        (lep_status.isNull(), "Never Identified"),
    ]
    rules += [(lep_status == code, label) for code, label in ROSTER_STATUS_CODES]
    return classify(rules, F.lit(None).cast("string"))


def enrolment_week(status: Column, home_language: Column, student_language: Column,
                   date_enrolled: Column, as_of: dt.date | str) -> Column:
    """Weeks since enrolment for never-identified students with no English language."""
    eligible = ((status == "Never Identified") & not_equal(home_language, "English")
                & not_equal(student_language, "English"))
    days = F.datediff(as_date_literal(as_of), parse_date(date_enrolled))
    bands = classify([(days <= limit, label) for limit, label in ENROLMENT_WEEKS], BEYOND_FOUR_WEEKS)
    return F.when(eligible, bands)


def early_education_flag(status: Column, grades_stripped: Column, iep: Column) -> Column:
    """The IEP answer of pre-kindergarten English learners, else NULL."""
    eligible = (status == "EB") & (grades_stripped == "PK")
    return classify([(eligible & (iep == "Yes"), "Yes"), (eligible & (iep == "No"), "No")],
                    F.lit(None).cast("string"))


def _english_or_blank(c: Column) -> Column:
    return c.isNull() | (c == ENGLISH_LANGUAGE_CODE)


def history_status(exit_effective: Column, refused: Column, permission: Column, lep_status: Column,
                   program: Column, start_min: Column, native_language: Column, home_lang: Column,
                   entry_min: Column, as_of: dt.date | str, cutoff_days: int = 60) -> Column:
    """Ten-rule learner status from a student's consolidated programme history."""
    cutoff = F.date_sub(as_date_literal(as_of), cutoff_days)
    return classify([
        (exit_effective.isNotNull(), monitoring_year(exit_effective, as_of)),
        (refused == "TRUE", "Parent Denial"),
        (permission == "3", "TDNQ"),
        (permission == "E", "ELL"),
        (permission == "G", "Exited-Monitored"),
        ((lep_status == "1") | (program == ESL_PROGRAM) | start_min.isNotNull(), "ELL"),
        (_english_or_blank(native_language) & _english_or_blank(home_lang), "Never Identified as EL"),
        (entry_min <= cutoff, "TDNQ"),
        ((entry_min > cutoff) & (lep_status == "0"), "Action Required"),
    ], "Lang Other than Eng or Blank")


def dyslexia_status(identified: Column, dismissal_date: Column) -> Column:
    """Current dyslexia status; values other than Yes/No pass through."""
    return classify([
        (identified == "No", "Not Dyslexic"),
        ((identified == "Yes") & dismissal_date.isNull(), "Dyslexic"),
        (identified == "Yes", "Not Dyslexic"),
    ], identified)


def years_in_school(status: Column, grade: Column, best_yuss: Column) -> Column:
    """Years in US schools to report: blank after exit, 'N/A' for early grades."""
    return classify([
        (status.contains("Monitored") | status.isin(YUSS_BLANK_STATUSES), ""),
        (grade.isin(EARLY_GRADES), "N/A"),
    ], best_yuss)


def receiving_services(permission: Column, status: Column) -> Column:
    """'Yes' or 'No' from the permission code, then the derived status."""
    return classify([
        (permission.isNull() & (status == "ELL"), "No"),
        (permission == "E", "Yes"),
        (permission == "G", "No"),
        (permission == "3", "Yes"),
        (status == "ELL", "Yes"),
    ], "No")


def spell_status(designation: Column, spell_end: Column, permission: Column,
                 as_of: dt.date | str) -> Column:
    """Learner status from a student's current enrolment spell."""
    return classify([
        ((designation == "Y") & spell_end.isNull() & not_equal(permission, "C"), "EB"),
        (permission == "C", "Parent Denial"),
        ((designation == "Y") & spell_end.isNotNull(), monitoring_year(parse_date(spell_end), as_of)),
    ], "Non-EB")


def final_permission_code(status: Column, permission: Column) -> Column:
    """One space once the student has exited, else the spell's permission code."""
    return F.when(status.isin(EXIT_LABELS), F.lit(" ")).otherwise(permission)


def credit_flag(credit_date: Column) -> Column:
    """'Y' when a credit date is present, else 'N'."""
    return F.when(credit_date.isNotNull(), "Y").otherwise("N")
