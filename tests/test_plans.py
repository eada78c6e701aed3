"""Plan checks: filters reach the scan; no Cartesian product, Python UDF or single-partition step."""

from __future__ import annotations

import contextlib
import io

import pytest

from tierflow.functions.timecols import ts_lit
from tierflow.operators.control import advance, task_family, tenant_windows
from tierflow.operators.extract import change_extract
from tierflow.plans import audit_reports, control_jobs, feed_reports, history_reports, log_reports
from tierflow.schemas import EMPLOYEE_COLUMNS
from tierflow.sources.tables import read_table

REPORTS = [
    feed_reports.latest_change_per_key_report, feed_reports.enrich_batch, feed_reports.department_current,
    feed_reports.feed_exact_duplicates, feed_reports.live_delete_overlap, feed_reports.orphan_department_refs,
    feed_reports.tombstone_without_live, feed_reports.cross_entity_employee_ids, feed_reports.feed_null_profile,
    feed_reports.tenant_change_volume_monthly, feed_reports.approx_distinct_employees,
    feed_reports.approx_salary_quantiles, history_reports.current_employees,
    history_reports.point_in_time_snapshot, history_reports.employee_version_timeline,
    history_reports.salary_change_log, history_reports.department_transfer_log,
    history_reports.department_headcount_monthly, history_reports.history_integrity_check,
    history_reports.manager_span_of_control, history_reports.stale_max_salary,
    history_reports.department_name_drift, audit_reports.run_summary_report, audit_reports.latest_write_report,
    audit_reports.load_stats_validation, audit_reports.load_throughput_daily,
    audit_reports.load_duration_percentiles, audit_reports.error_summary_by_code,
    audit_reports.task_failure_rate, audit_reports.overlapping_runs, control_jobs.load_restart_windows,
    control_jobs.window_bounds_report, control_jobs.load_preview_counts, control_jobs.failed_tasks_with_errors,
    log_reports.log_error_messages, log_reports.log_run_parameters,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "SinglePartition"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_report_plans_stay_distributed(spark, sf001, report):
    plan = plan_of(report(spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_extraction_filters_reach_the_scan(spark, sf001):
    now = ts_lit("2025-06-01")
    control = advance(read_table(spark, sf001, "load_control"), now, task_family("stage_employee_"))
    windows = tenant_windows(control, "stage_employee_")
    df = change_extract(read_table(spark, sf001, "employee_feed"), read_table(spark, sf001, "employee_deletes"),
                        windows, EMPLOYEE_COLUMNS, now)
    plan = plan_of(df)
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "LAST_UPDATED_DT" in line]
    assert len(scans) >= 2
    assert all("GreaterThanOrEqual(LAST_UPDATED_DT" in s and "GreaterThanOrEqual(APP_ID" in s for s in scans)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_row_combines_before_the_shuffle(spark, sf001):
    plan = plan_of(feed_reports.latest_change_per_key_report(spark, sf001))
    assert "partial_min" in plan
    assert "ReadSchema" in plan


def test_loads_over_the_stored_dimension_do_not_shuffle_it(spark, sf001):
    import re

    from tierflow.functions.timecols import utc
    from tierflow.operators.history import apply_history, decide
    from tierflow.plans import silver
    from tierflow.schemas import EMPLOYEE_KEY
    from tierflow.session import workspace
    ws = workspace(spark)
    run = silver.SilverRun(utc("2023-01-01"), utc("2023-07-01"), utc("2023-07-01"))
    first = silver.run_window_load(spark, sf001, ws, read_table(spark, sf001, "emp_history"), run)
    dim = spark.table(first.dimension)
    live = read_table(spark, sf001, "employee_feed")
    usable, _ = silver.employee_changes(live, read_table(spark, sf001, "employee_deletes"),
                                        utc("2023-07-01"), utc("2024-01-01"))
    batch = silver.enriched_batch(usable, live, read_table(spark, sf001, "department_feed"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        change = apply_history(dim, batch, utc("2024-01-01"), "x")
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        kept = plan_of(change.kept.repartition(n, *EMPLOYEE_KEY))
        decided = plan_of(decide(dim, change.decisions.select(*batch.columns)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    for plan in (kept, decided):
        assert "Bucketed: true" in plan
        assert len(re.findall(r"Exchange hashpartitioning\(APP_ID", plan)) <= 1, plan
