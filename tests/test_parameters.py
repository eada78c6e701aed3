"""Non-default parameters of the control and staging jobs."""

from __future__ import annotations

import datetime as dt

from helpers import assert_same_rows, duck
from tierflow.plans import bronze, control_jobs, control_sql


def test_rewind_by_days_for_named_tasks(spark, sf001):
    now = "2025-06-01 00:00:00"
    names = ["stage_employee_a41_e2", "stage_department_a17_e2"]
    got = control_jobs.control_rewind(spark, sf001, days=30, now=now, tasks=names)
    before = spark.read.parquet(f"{sf001}/load_control.parquet")
    assert got.count() == before.count()
    target = dt.datetime(2025, 5, 2)
    for r in got.collect():
        if r.JOB_NAME in names:
            assert r.INCR_END_DATE == target
    unchanged = got.where(~got.JOB_NAME.isin(names))
    assert unchanged.exceptAll(before.where(~before.JOB_NAME.isin(names))).count() == 0


def test_status_report_ignores_unknown_names(spark, sf001):
    got = control_jobs.control_status_report(spark, sf001, names=["no_such_task", "stage_employee_a41_e2"])
    assert {r.JOB_NAME for r in got.collect()} == {"stage_employee_a41_e2"}
    assert control_jobs.control_status_report(spark, sf001, names=["Stage_Employee_a41_e2"]).count() == 0


def test_bronze_without_delete_feed_keeps_repeats(spark, sf001):
    sql = control_sql.BRONZE_EMPLOYEE_LOAD_SQL
    live_only = sql[:sql.index("UNION ALL")] + ")\nSELECT *, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS INGESTION_TIME, " \
        "'System' AS INGESTION_ID FROM rows"
    got = bronze.bronze_employee_load(spark, sf001, delete_feed=False)
    assert_same_rows(got, duck(sf001, live_only))
