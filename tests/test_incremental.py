"""Incremental loads continue where the last run ended; validation passes accepted rows on."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tierflow.plans import feed_reports
from tierflow.plans.incremental import incremental_load
from tierflow.session import workspace
from tierflow.sources.tables import read_table


def test_runs_continue_windows_and_history(spark, sf0001):
    name = "hr_" + uuid.uuid4().hex[:8]
    control = workspace(spark, name).table("load_control")
    employees = F.col("JOB_NAME").startswith("stage_employee_")
    assert incremental_load(spark, sf0001, "2025-03-01", name).count() == 1
    before = spark.table(control).where(employees).select("INCR_END_DATE", "LAST_JOB_STATUS").collect()
    assert {r["LAST_JOB_STATUS"] for r in before} == {"SUCCEEDED"}

    task = "stage_employee_a41_e2"
    assert incremental_load(spark, sf0001, "2025-04-01", name, task=task).count() == 2
    after = spark.table(control).where(employees)
    april = F.lit("2025-04-01").cast("timestamp")
    assert {r["JOB_NAME"] for r in after.where(F.col("INCR_END_DATE") == april).collect()} == {task}
    assert after.where((F.col("JOB_NAME") == task) & (F.col("INCR_START_DATE") >= april)).isEmpty()


def test_validation_stores_accepted_rows_unchanged(spark, sf0001, monkeypatch):
    ws = workspace(spark)
    monkeypatch.setattr(feed_reports, "workspace", lambda _: ws)
    refused = feed_reports.feed_validation(spark, sf0001)
    accepted, feed = spark.table(ws.table("employee_accepted")), read_table(spark, sf0001, "employee_feed")
    assert accepted.columns == feed.columns
    assert accepted.unionByName(refused.select(*feed.columns)).exceptAll(feed).isEmpty()
    assert accepted.count() + refused.count() == feed.count()
