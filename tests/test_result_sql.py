"""Every query with a SQL statement of its result equals DuckDB's answer to that SQL."""

from __future__ import annotations

import os

import pytest

from rosterflow.plans import assessments, codes, corrections, history, identity, monitored, reports, roster, spells
from tests.compare import assert_same

CASES = [
    (roster.roster_status, roster.ROSTER_STATUS_SQL),
    (roster.enrolment_week, roster.ENROLMENT_WEEK_SQL),
    (roster.strip_leading_zeros_query, roster.STRIP_LEADING_ZEROS_SQL),
    (roster.first_row_per_student, roster.FIRST_ROW_PER_STUDENT_SQL),
    (roster.roster_job, roster.ROSTER_JOB_SQL),
    (roster.early_education_flag, roster.EARLY_EDUCATION_FLAG_SQL),
    (roster.roster_coverage_gaps, roster.ROSTER_COVERAGE_GAPS_SQL),
    (roster.status_counts_by_grade, roster.STATUS_COUNTS_BY_GRADE_SQL),
    (roster.new_arrivals_by_week, roster.NEW_ARRIVALS_BY_WEEK_SQL),
    (history.last_history_row, history.LAST_HISTORY_ROW_SQL),
    (history.distinct_student_rows, history.DISTINCT_STUDENT_ROWS_SQL),
    (history.best_valid_yuss, history.BEST_VALID_YUSS_SQL),
    (history.earliest_entry_date, history.EARLIEST_ENTRY_DATE_SQL),
    (history.history_date_bounds, history.HISTORY_DATE_BOUNDS_SQL),
    (history.effective_exit_date, history.EFFECTIVE_EXIT_DATE_SQL),
    (history.bilingual_credit_flag, history.BILINGUAL_CREDIT_FLAG_SQL),
    (history.parse_date_query, history.PARSE_DATE_SQL),
    (history.monitoring_year_query, history.MONITORING_YEAR_SQL),
    (history.history_end_before_start, history.HISTORY_END_BEFORE_START_SQL),
    (history.sort_nulls_last, history.SORT_NULLS_LAST_SQL),
    (history.dyslexia_status, history.DYSLEXIA_STATUS_SQL),
    (history.history_status, history.HISTORY_STATUS_SQL),
    (history.years_in_school, history.YEARS_IN_SCHOOL_SQL),
    (history.receiving_services, history.RECEIVING_SERVICES_SQL),
    (history.history_job, history.HISTORY_JOB_SQL),
    (history.history_status_by_campus, history.HISTORY_STATUS_BY_CAMPUS_SQL),
    (spells.scan_default_null_tokens, spells.SCAN_DEFAULT_NULL_TOKENS_SQL),
    (spells.scan_custom_null_tokens, spells.SCAN_CUSTOM_NULL_TOKENS_SQL),
    (spells.scan_latest_delivery, spells.SCAN_LATEST_DELIVERY_SQL),
    (spells.forward_fill_race, spells.FORWARD_FILL_RACE_SQL),
    (spells.pick_start_date, spells.PICK_START_DATE_SQL),
    (spells.current_spell, spells.CURRENT_SPELL_SQL),
    (spells.spell_job, spells.SPELL_JOB_SQL),
    (spells.spell_status, spells.SPELL_STATUS_SQL),
    (spells.final_permission_code, spells.FINAL_PERMISSION_CODE_SQL),
    (spells.write_csv_extract_query, spells.WRITE_CSV_EXTRACT_SQL),
    (spells.spell_status_upsert, spells.SPELL_STATUS_UPSERT_SQL),
    (spells.status_change_between_deliveries, spells.STATUS_CHANGE_BETWEEN_DELIVERIES_SQL),
    (spells.spell_status_history, spells.SPELL_STATUS_HISTORY_SQL),
    (corrections.reassign_job, corrections.REASSIGN_JOB_SQL),
    (corrections.change_audit, corrections.CHANGE_AUDIT_SQL),
    (corrections.accommodations_on_day, corrections.ACCOMMODATIONS_ON_DAY_SQL),
    (corrections.purge_preview, corrections.PURGE_PREVIEW_SQL),
    (corrections.purge_job, corrections.PURGE_JOB_SQL),
    (corrections.bulk_purge_job, corrections.BULK_PURGE_JOB_SQL),
    (corrections.duplicate_test_rows, corrections.DUPLICATE_TEST_ROWS_SQL),
    (corrections.dedup_student_tests, corrections.DEDUP_STUDENT_TESTS_SQL),
    (corrections.duplicate_accommodations, corrections.DUPLICATE_ACCOMMODATIONS_SQL),
    (corrections.orphan_test_rows, corrections.ORPHAN_TEST_ROWS_SQL),
    (corrections.purge_ticket_counts, corrections.PURGE_TICKET_COUNTS_SQL),
    (assessments.assessment_qc_flags, assessments.ASSESSMENT_QC_FLAGS_SQL),
    (assessments.scan_unprocessed_files, assessments.SCAN_UNPROCESSED_FILES_SQL),
    (assessments.recode_level_query, assessments.RECODE_LEVEL_SQL),
    (assessments.score_slots, assessments.SCORE_SLOTS_SQL),
    (assessments.assessment_job, assessments.ASSESSMENT_JOB_SQL),
    (assessments.assessment_qc, assessments.ASSESSMENT_QC_SQL),
    (assessments.late_score_files, assessments.LATE_SCORE_FILES_SQL),
    (assessments.score_student_matching, assessments.SCORE_STUDENT_MATCHING_SQL),
    (reports.top_students_by_tests, reports.TOP_STUDENTS_BY_TESTS_SQL),
    (reports.test_coverage_by_campus, reports.TEST_COVERAGE_BY_CAMPUS_SQL),
    (reports.score_summary_by_type, reports.SCORE_SUMMARY_BY_TYPE_SQL),
    (reports.unparseable_dates, reports.UNPARSEABLE_DATES_SQL),
    (identity.duplicate_student_candidates, identity.DUPLICATE_STUDENT_CANDIDATES_SQL),
    (codes.missed_codes, codes.MISSED_CODES_SQL),
    (monitored.monitored_learner_scores, monitored.MONITORED_LEARNER_SCORES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_result_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "roster_job", "history_job", "spell_job", "purge_job", "bulk_purge_job", "dedup_student_tests",
    "score_student_matching", "assessment_qc", "unparseable_dates", "duplicate_student_candidates",
    "missed_codes", "monitored_learner_scores"}]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_matches_result_sql_on_odd_rows(spark, odd, query, sql):
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables beside the scale folders")
    assert_same(query(spark, odd), odd, sql)
