"""Report and job queries against their check SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from tierflow.plans import (audit_reports, audit_sql, bronze, control_jobs, control_sql, delta_export, feed_reports,
                            feed_sql, history_reports, history_sql, log_reports, log_sql, rebuild,
                            incremental, silver, silver_sql, source_checks, source_checks_sql, source_time, source_time_sql)

CASES = [
    (bronze.bronze_employee_load, control_sql.BRONZE_EMPLOYEE_LOAD_SQL),
    (bronze.bronze_department_load, control_sql.BRONZE_DEPARTMENT_LOAD_SQL),
    (control_jobs.control_table_setup, control_sql.CONTROL_TABLE_SETUP_SQL),
    (control_jobs.control_rewind, control_sql.CONTROL_REWIND_SQL),
    (control_jobs.load_restart_windows, control_sql.LOAD_RESTART_WINDOWS_SQL),
    (control_jobs.window_bounds_report, control_sql.WINDOW_BOUNDS_SQL),
    (control_jobs.control_status_report, control_sql.CONTROL_STATUS_REPORT_SQL),
    (control_jobs.stale_control_windows, control_sql.STALE_CONTROL_WINDOWS_SQL),
    (control_jobs.load_preview_counts, control_sql.LOAD_PREVIEW_COUNTS_SQL),
    (control_jobs.failed_tasks_with_errors, control_sql.FAILED_TASKS_WITH_ERRORS_SQL),
    (history_reports.current_employees, history_sql.CURRENT_EMPLOYEES_SQL),
    (history_reports.point_in_time_snapshot, history_sql.POINT_IN_TIME_SNAPSHOT_SQL),
    (history_reports.employee_version_timeline, history_sql.EMPLOYEE_VERSION_TIMELINE_SQL),
    (history_reports.salary_change_log, history_sql.SALARY_CHANGE_LOG_SQL),
    (history_reports.department_transfer_log, history_sql.DEPARTMENT_TRANSFER_LOG_SQL),
    (history_reports.department_headcount_monthly, history_sql.DEPARTMENT_HEADCOUNT_MONTHLY_SQL),
    (history_reports.history_integrity_check, history_sql.HISTORY_INTEGRITY_CHECK_SQL),
    (history_reports.history_dedupe_active, history_sql.HISTORY_DEDUPE_ACTIVE_SQL),
    (history_reports.history_collapse_unchanged, history_sql.HISTORY_COLLAPSE_UNCHANGED_SQL),
    (history_reports.manager_span_of_control, history_sql.MANAGER_SPAN_OF_CONTROL_SQL),
    (history_reports.stale_max_salary, history_sql.STALE_MAX_SALARY_SQL),
    (history_reports.department_name_drift, history_sql.DEPARTMENT_NAME_DRIFT_SQL),
    (history_reports.silver_tenant_migration, history_sql.SILVER_TENANT_MIGRATION_SQL),
    (history_reports.manager_chain_depth, history_sql.MANAGER_CHAIN_DEPTH_SQL),
    (feed_reports.department_current, feed_sql.DEPARTMENT_CURRENT_SQL),
    (feed_reports.feed_validation, feed_sql.FEED_VALIDATION_SQL),
    (feed_reports.feed_exact_duplicates, feed_sql.FEED_EXACT_DUPLICATES_SQL),
    (feed_reports.live_delete_overlap, feed_sql.LIVE_DELETE_OVERLAP_SQL),
    (feed_reports.orphan_department_refs, feed_sql.ORPHAN_DEPARTMENT_REFS_SQL),
    (feed_reports.tombstone_without_live, feed_sql.TOMBSTONE_WITHOUT_LIVE_SQL),
    (feed_reports.cross_entity_employee_ids, feed_sql.CROSS_ENTITY_EMPLOYEE_IDS_SQL),
    (feed_reports.feed_null_profile, feed_sql.FEED_NULL_PROFILE_SQL),
    (feed_reports.tenant_change_volume_monthly, feed_sql.TENANT_CHANGE_VOLUME_MONTHLY_SQL),
    (feed_reports.latest_change_per_key_report, silver_sql.LATEST_CHANGE_PER_KEY_SQL),
    (feed_reports.enrich_batch, silver_sql.ENRICH_BATCH_SQL),
    (rebuild.history_rebuild_by_day, silver_sql.HISTORY_REBUILD_BY_DAY_SQL),
    (bronze.control_after_bronze_load, control_sql.CONTROL_AFTER_BRONZE_LOAD_SQL),
    (bronze.bronze_load_statistics, control_sql.BRONZE_LOAD_STATISTICS_SQL),
    (silver.silver_load_step_counts, silver_sql.SILVER_LOAD_STEP_COUNTS_SQL),
    (silver.silver_run_summary, source_checks_sql.SILVER_RUN_SUMMARY_SQL),
    (incremental.bronze_to_silver_catch_up, source_checks_sql.BRONZE_TO_SILVER_CATCH_UP_SQL),
    (delta_export.dimension_delta_export, delta_export.DIMENSION_DELTA_EXPORT_SQL),
    (source_time.employee_valid_time_history, source_time_sql.EMPLOYEE_VALID_TIME_HISTORY_SQL),
    (source_time.late_change_recovery, source_time_sql.LATE_CHANGE_RECOVERY_SQL),
    (source_checks.typed_employee_changes, source_checks_sql.TYPED_EMPLOYEE_CHANGES_SQL),
    (source_checks.source_dimension_reconciliation, source_checks_sql.SOURCE_DIMENSION_RECONCILIATION_SQL),
    (source_checks.history_tenant_backfill, source_checks_sql.HISTORY_TENANT_BACKFILL_SQL),
    (audit_reports.run_summary_report, audit_sql.RUN_SUMMARY_SQL),
    (audit_reports.latest_write_report, audit_sql.LATEST_WRITE_SQL),
    (audit_reports.load_stats_validation, audit_sql.LOAD_STATS_VALIDATION_SQL),
    (audit_reports.load_throughput_daily, audit_sql.LOAD_THROUGHPUT_DAILY_SQL),
    (audit_reports.load_duration_percentiles, audit_sql.LOAD_DURATION_PERCENTILES_SQL),
    (audit_reports.error_summary_by_code, audit_sql.ERROR_SUMMARY_BY_CODE_SQL),
    (audit_reports.task_failure_rate, audit_sql.TASK_FAILURE_RATE_SQL),
    (audit_reports.overlapping_runs, audit_sql.OVERLAPPING_RUNS_SQL),
    (log_reports.log_ingest, log_sql.LOG_INGEST_SQL),
    (log_reports.log_error_messages, log_sql.LOG_ERROR_MESSAGES_SQL),
    (log_reports.log_run_parameters, log_sql.LOG_RUN_PARAMETERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_check_sql(spark, folder, query, sql):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir, sql))
