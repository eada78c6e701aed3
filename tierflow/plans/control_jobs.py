"""Jobs and reports on the control table: setup, rewind, restart windows, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.timecols import days_before, ts_lit
from tierflow.operators.control import (advance, next_windows, rewind, seed_control, stale_windows,
                                        succeeded, tenant_windows, window_bounds)
from tierflow.functions.predicates import for_tasks, in_window
from tierflow.plans.bronze import setup_tables, write_control
from tierflow.schemas import TENANT
from tierflow.session import use_utc, workspace
from tierflow.sources.tables import read_table

DEFAULT_NOW = "2025-06-01 00:00:00"


def control_table_setup(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Create control, audit and bronze tables and seed one control row per task and tenant."""
    use_utc(spark)
    ws = workspace(spark)
    n = ts_lit(now)
    seeded = seed_control(read_table(spark, data_dir, "employee_feed"), "stage_employee_", n) \
        .unionByName(seed_control(read_table(spark, data_dir, "department_feed"), "stage_department_", n))
    spark.sql(f"DROP TABLE IF EXISTS {ws.table('load_control')}")
    write_control(spark, ws, seeded)
    setup_tables(spark, ws)
    return spark.table(ws.table("load_control"))


def control_rewind(spark: SparkSession, data_dir: str, to: str | None = "2024-01-01 00:00:00",
                   days: float | None = None, now: str = DEFAULT_NOW,
                   tasks: Sequence[str] | None = None) -> DataFrame:
    """Move window ends back to ``to`` (or ``now`` minus ``days``); return the control table."""
    use_utc(spark)
    ws = workspace(spark)
    write_control(spark, ws, read_table(spark, data_dir, "load_control"))
    target = days_before(ts_lit(now), days) if days is not None else ts_lit(to)
    write_control(spark, ws, rewind(spark.table(ws.table("load_control")), target, tasks))
    return spark.table(ws.table("load_control"))


def load_restart_windows(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Next window of every (task, tenant), replaying failed or interrupted ones."""
    use_utc(spark)
    return next_windows(read_table(spark, data_dir, "load_control"), ts_lit(now))


def window_bounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored window of every task and tenant, as the loader reads it before a run."""
    use_utc(spark)
    return window_bounds(read_table(spark, data_dir, "load_control"))


def control_status_report(spark: SparkSession, data_dir: str,
                          names: Sequence[str] = ("stage_employee_a41_e2",
                                                  "stage_department_a41_e2")) -> DataFrame:
    """Control rows of the named tasks, unchanged."""
    use_utc(spark)
    return for_tasks(read_table(spark, data_dir, "load_control"), names)


def stale_control_windows(spark: SparkSession, data_dir: str, now: str = "2025-01-01 00:00:00",
                          days: float = 7) -> DataFrame:
    """Control windows that have not moved for ``days`` or cannot select anything."""
    use_utc(spark)
    return stale_windows(read_table(spark, data_dir, "load_control"), ts_lit(now), days)


def load_preview_counts(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Rows and keys each employee tenant's next window will stage."""
    use_utc(spark)
    prefix = "stage_employee_"
    control = read_table(spark, data_dir, "load_control")
    adv = advance(control, ts_lit(now), F.col("JOB_NAME").startswith(prefix))
    windows = tenant_windows(adv, prefix)
    rows = (read_table(spark, data_dir, "employee_feed").select(*TENANT, "EMPLOYEE_ID", "LAST_UPDATED_DT")
            .withColumn("_live", F.lit(1))
            .unionByName(read_table(spark, data_dir, "employee_deletes")
                         .select(*TENANT, "EMPLOYEE_ID", "LAST_UPDATED_DT").withColumn("_live", F.lit(0))))
    joined = rows.join(windows, TENANT).where(
        in_window(F.col("LAST_UPDATED_DT"), F.col("window_start"), F.col("window_end")))
    counts = joined.groupBy(*TENANT).agg(
        F.sum("_live").alias("live_rows"), F.count_if(F.col("_live") == 0).alias("deleted_rows"),
        F.countDistinct("EMPLOYEE_ID").alias("keys"))
    return windows.join(counts, TENANT, "left").select(
        *TENANT, "window_start", "window_end",
        F.coalesce(F.col("live_rows"), F.lit(0)).cast("long").alias("live_rows"),
        F.coalesce(F.col("deleted_rows"), F.lit(0)).cast("long").alias("deleted_rows"),
        F.coalesce(F.col("keys"), F.lit(0)).cast("long").alias("keys"))


def failed_tasks_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control rows whose last load did not succeed, with their latest recorded error."""
    use_utc(spark)
    control = read_table(spark, data_dir, "load_control").where(~F.coalesce(succeeded(), F.lit(False)))
    errors = read_table(spark, data_dir, "load_errors")
    latest = errors.groupBy("TASK_NAME", *TENANT).agg(
        F.count(F.lit(1)).alias("error_count"),
        F.max(F.struct("UPDATED_TIME", "JOB_RUN_ID", "TASK_RUN_ID", "ERROR_CODE", "ERROR_DESC")).alias("w"))
    out = control.join(latest, (control.JOB_NAME == latest.TASK_NAME)
                       & (control.APP_ID == latest.APP_ID) & (control.ENTITY_ID == latest.ENTITY_ID), "left")
    return out.select(control.JOB_NAME, control.APP_ID, control.ENTITY_ID, control.LAST_JOB_STATUS,
                      control.INCR_START_DATE, control.INCR_END_DATE,
                      F.coalesce(F.col("error_count"), F.lit(0)).cast("long").alias("error_count"),
                      F.col("w.UPDATED_TIME").alias("last_error_time"),
                      F.col("w.ERROR_CODE").alias("last_error_code"),
                      F.col("w.ERROR_DESC").alias("last_error_desc"))
