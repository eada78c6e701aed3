"""Control rows: one extraction window and last status per (task, tenant).

A run first advances every control row whose status is exactly
'SUCCEEDED' (start := old end, end := now); rows with any other status keep
their window, so a failed or interrupted window is replayed. The window a
task and tenant extracts is the maximum start and the maximum end over its
rows, taken independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.schemas import CONTROL_COLUMNS, TENANT

TRIPLE = ["JOB_NAME", "APP_ID", "ENTITY_ID"]
SUCCEEDED = "SUCCEEDED"


def succeeded() -> Column:
    return F.col("LAST_JOB_STATUS") == F.lit(SUCCEEDED)


def update_where(df: DataFrame, assignments: dict[str, Column], condition: Column | None = None) -> DataFrame:
    """Assign expressions to matching rows (all rows without a condition).

    Right-hand sides see the old row; a NULL condition changes nothing.
    """
    if condition is None:
        return df.withColumns(assignments)
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()})


def window_bounds(control: DataFrame) -> DataFrame:
    """Stored window per (task, tenant): independent maxima of start and end."""
    return control.groupBy(*TRIPLE).agg(F.max("INCR_START_DATE").alias("INCR_START_DATE"),
                                        F.max("INCR_END_DATE").alias("INCR_END_DATE"))


def advance(control: DataFrame, now: Column, which: Column | None = None,
            mark_running: bool = False) -> DataFrame:
    """Advance 'SUCCEEDED' rows (optionally only those matching ``which``).

    With ``mark_running`` the advanced rows are set 'RUNNING' in the same
    write, so a crash after the advance replays the window instead of
    skipping it.
    """
    cond = succeeded() if which is None else (succeeded() & which)
    sets = {"INCR_START_DATE": F.col("INCR_END_DATE"), "INCR_END_DATE": now,
            "UPDATED_DATE_TIME": F.to_date(now)}
    if mark_running:
        sets["LAST_JOB_STATUS"] = F.lit("RUNNING")
    return update_where(control, sets, cond)


def set_status(control: DataFrame, status: str, now: Column, which: Column) -> DataFrame:
    """Set the last status and update date of the rows matching ``which``."""
    return update_where(control, {"LAST_JOB_STATUS": F.lit(status),
                                  "UPDATED_DATE_TIME": F.to_date(now)}, which)


def rewind(control: DataFrame, to: Column, tasks: Sequence[str] | None = None) -> DataFrame:
    """Move the window end back to ``to`` for all rows or the named tasks.

    The start is not checked: the next advance opens the window at ``to``.
    """
    which = None if tasks is None else F.col("JOB_NAME").isin(list(tasks))
    return update_where(control, {"INCR_END_DATE": to}, which)


def seed_control(tenants: DataFrame, task_prefix: str, now: Column) -> DataFrame:
    """One 'SUCCEEDED' control row per distinct tenant, window [now, now].

    The task is named ``{task_prefix}a{APP_ID}_e{ENTITY_ID}``.
    """
    t = tenants.select(*TENANT).distinct()
    name = F.concat(F.lit(task_prefix), F.lit("a"), F.col("APP_ID").cast("string"),
                    F.lit("_e"), F.col("ENTITY_ID").cast("string"))
    return t.select(name.alias("JOB_NAME"), F.lit(SUCCEEDED).alias("LAST_JOB_STATUS"),
                    now.alias("INCR_START_DATE"), now.alias("INCR_END_DATE"),
                    F.to_date(now).alias("CREATED_DATE_TIME"), F.lit("SYSTEM").alias("CREATED_BY"),
                    F.to_date(now).alias("UPDATED_DATE_TIME"), F.lit("SYSTEM").alias("UPDATED_BY"),
                    "APP_ID", "ENTITY_ID").select(*CONTROL_COLUMNS)


def next_windows(control: DataFrame, now: Column) -> DataFrame:
    """The window each (task, tenant) extracts on its next run, with restart flags."""
    adv = advance(control, now)
    return (control.withColumn("_ok", succeeded()).select(*TRIPLE, "_ok")
            .groupBy(*TRIPLE).agg(F.max(F.col("_ok").cast("int")).alias("_any_ok"))
            .join(window_bounds(adv), TRIPLE)
            .select(*TRIPLE, F.col("INCR_START_DATE").alias("window_start"),
                    F.col("INCR_END_DATE").alias("window_end"),
                    (F.col("_any_ok") == 0).alias("replay"),
                    (F.col("INCR_START_DATE") > F.col("INCR_END_DATE")).alias("selects_nothing")))


def task_family(prefix: str) -> Column:
    """Control rows of a task family, named ``{prefix}...``."""
    return F.col("JOB_NAME").startswith(prefix)


def tenant_windows(control: DataFrame, prefix: str) -> DataFrame:
    """Per tenant with a control row of the task family: [max start, max end] and its task."""
    rows = control.where(task_family(prefix))
    return rows.groupBy(*TENANT).agg(F.max("INCR_START_DATE").alias("window_start"),
                                     F.max("INCR_END_DATE").alias("window_end"),
                                     F.min("JOB_NAME").alias("JOB_NAME"))


def stale_windows(control: DataFrame, now: Column, days: float) -> DataFrame:
    """Control rows whose end is older than ``days`` before ``now`` or whose window is inverted."""
    from tierflow.functions.timecols import days_before
    inverted = F.col("INCR_START_DATE") > F.col("INCR_END_DATE")
    stale = F.col("INCR_END_DATE") < days_before(now, days)
    return control.where(stale | inverted).select(
        "JOB_NAME", "APP_ID", "ENTITY_ID", "LAST_JOB_STATUS", "INCR_START_DATE", "INCR_END_DATE",
        ((F.unix_micros(now) - F.unix_micros("INCR_END_DATE")) / F.lit(86_400_000_000.0)).alias("age_days"),
        inverted.alias("inverted"))
