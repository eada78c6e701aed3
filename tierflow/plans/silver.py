"""Bronze-to-silver history loads of the employee-department dimension.

A load takes one window of employee changes (live rows and tombstones),
quarantines rows without an employee id, keeps the latest row per key, adds
the department top salary (over the whole live feed) and the department name
(latest department row), and applies type-2 history to the dimension. The new
dimension is written in one commit; the step metrics and their run summary
are returned.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.timecols import ts_lit, utc
from tierflow.operators.audit import run_summary, step_metrics
from tierflow.operators.changes import flag_changes, latest_change_per_key, window_changes
from tierflow.operators.enrich import department_top_salary, enrich, latest_department_names
from tierflow.operators.history import apply_history
from tierflow.schemas import COMPARED_COLUMNS, EMP_DIMENSION, EMPLOYEE_COLUMNS, EMPLOYEE_KEY
from tierflow.session import Workspace, use_utc, workspace
from tierflow.sinks.tables import create_table, overwrite_partitions, replace_bucketed, truncate
from tierflow.sources.tables import read_table

DIMENSION = "emp_dept"
QUARANTINE = "emp_dept_quarantine"
DEFAULT_NOW = "2025-06-01 00:00:00"


@dataclass(frozen=True)
class SilverRun:
    """Parameters of one history load."""

    start: _dt.datetime
    end: _dt.datetime
    now: _dt.datetime
    actor: str = "silver_emp_dept_load"
    job_id: str = "0000"
    compare: list[str] | None = None
    delete_flag: bool = False
    closed: str = "both"
    buckets: int | None = None      # hash buckets of a new dimension table
    target: str | None = None       # the dimension's name in the metrics, by default its table
    clock: Callable[[], _dt.datetime] = lambda: _dt.datetime.now(_dt.timezone.utc)


@dataclass
class SilverResult:
    dimension: str
    steps: DataFrame
    summary: DataFrame
    counts: dict


def employee_changes(live: DataFrame, deletes: DataFrame | None, start, end,
                     closed: str = "both") -> tuple[DataFrame, DataFrame]:
    """Flagged changes in ``[start, end]``, split into usable rows and the quarantine.

    Rows with a NULL ``EMPLOYEE_ID`` cannot be placed in the history and go to
    the quarantine with their flag.
    """
    rows = window_changes(live, deletes, ts_lit(start), ts_lit(end), EMPLOYEE_COLUMNS, closed)
    return rows.where(F.col("EMPLOYEE_ID").isNotNull()), rows.where(F.col("EMPLOYEE_ID").isNull())


def enriched_batch(usable: DataFrame, live: DataFrame, departments: DataFrame) -> DataFrame:
    """Latest row per employee key with ``MAX_SALARY`` and ``DEPARTMENT_NAME``."""
    latest = latest_change_per_key(usable)
    return enrich(latest, department_top_salary(live), latest_department_names(departments))


def quarantine_rows(spark: SparkSession, ws: Workspace, rows: DataFrame, batch: str) -> None:
    """Keep rows that no history can hold, by batch: a load that is tried again stores them once.

    Rows may carry the batch that staged them in a column ``BATCH``.
    """
    table = ws.table(QUARANTINE)
    if "BATCH" not in rows.columns:
        rows = rows.withColumn("BATCH", F.lit(batch))
    if not spark.catalog.tableExists(table):
        create_table(spark, table, rows.schema, partition_by=["BATCH"])
    overwrite_partitions(spark, table, rows)


def load_silver(spark: SparkSession, ws: Workspace, dim: DataFrame, batch: DataFrame,
                run: SilverRun, quarantine: DataFrame | None = None, path: str | None = None) -> SilverResult:
    """Apply an enriched batch to ``dim`` and write the dimension table of ``ws``.

    The write is one commit (new folder, by default one of its own choice,
    then repoint), so a failure at any step leaves the previous dimension in
    place.
    """
    use_utc(spark)
    table = ws.table(DIMENSION)
    times = [run.clock()]
    if quarantine is not None:
        quarantine_rows(spark, ws, quarantine, f"{run.actor} {run.now.isoformat()}")
    change = apply_history(dim, batch, run.now, run.actor, compare=run.compare,
                           delete_flag=run.delete_flag)
    replace_bucketed(spark, ws, table, DIMENSION, [change.kept, change.reopened, change.first], EMPLOYEE_KEY,
                     run.buckets, path, after_part=lambda: times.append(run.clock()))
    c = change.counts
    counters = [
        dict(num_affected_rows=c["closed"], num_updated_rows=c["closed"], num_deleted_rows=c["closed_deleted"]),
        dict(num_affected_rows=c["reversioned"] + c["skipped"], num_inserted_rows=c["reversioned"],
             rejected_rows=c["skipped"]),
        dict(num_affected_rows=c["first_versions"], num_inserted_rows=c["first_versions"]),
    ]
    steps = [dict(step, start=start, end=end) for step, start, end in zip(counters, times, times[1:])]
    metrics = step_metrics(spark, steps, run.job_id, run.actor, run.target or table)
    return SilverResult(dimension=table, steps=metrics.drop("_start", "_end"), summary=run_summary(metrics),
                        counts=c)


def empty_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], EMP_DIMENSION)


def run_window_load(spark: SparkSession, data_dir: str, ws: Workspace, dim: DataFrame,
                    run: SilverRun) -> SilverResult:
    """Read the feeds of ``data_dir`` and apply the window ``[run.start, run.end]``."""
    live = read_table(spark, data_dir, "employee_feed")
    deletes = read_table(spark, data_dir, "employee_deletes")
    departments = read_table(spark, data_dir, "department_feed")
    usable, quarantine = employee_changes(live, deletes, run.start, run.end, run.closed)
    return load_silver(spark, ws, dim, enriched_batch(usable, live, departments), run, quarantine)


def silver_emp_dept_load(spark: SparkSession, data_dir: str,
                         start: str = "2024-01-01 00:00:00", end: str = "2024-07-01 00:00:00",
                         now: str = DEFAULT_NOW, actor: str = "silver_emp_dept_load",
                         compare: list[str] | None = None, delete_flag: bool = False) -> DataFrame:
    """Apply one window of employee changes to the stored dimension; return the dimension."""
    use_utc(spark)
    ws = workspace(spark)
    run = SilverRun(utc(start), utc(end), utc(now), actor, compare=compare, delete_flag=delete_flag)
    result = run_window_load(spark, data_dir, ws, read_table(spark, data_dir, "emp_history"), run)
    return spark.table(result.dimension)


def scd2_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """History load that versions a key only when its business values changed."""
    return silver_emp_dept_load(spark, data_dir, compare=COMPARED_COLUMNS)


def scd2_close_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """History load in which a tombstone closes the key without a successor."""
    return silver_emp_dept_load(spark, data_dir, delete_flag=True)


def two_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee history from an empty dimension after two consecutive window loads."""
    use_utc(spark)
    ws = workspace(spark)
    w1 = SilverRun(utc("2023-01-01"), utc("2023-07-01"), utc("2023-07-01"), "two_load_history")
    w2 = SilverRun(utc("2023-07-01"), utc("2024-01-01"), utc("2024-01-01"), "two_load_history")
    first = run_window_load(spark, data_dir, ws, empty_dimension(spark), w1)
    second = run_window_load(spark, data_dir, ws, spark.table(first.dimension), w2)
    return spark.table(second.dimension)


def silver_truncate_reload(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW,
                           actor: str = "silver_emp_dept_load") -> DataFrame:
    """Empty the dimension and rebuild it from every dated feed row as one batch.

    Each employee key gets one active version from its latest row, however
    old or far in the future that row is stamped.
    """
    use_utc(spark)
    ws = workspace(spark)
    table = ws.table(DIMENSION)
    create_table(spark, table, EMP_DIMENSION, bucket_by=EMPLOYEE_KEY)
    truncate(spark, table)
    live = read_table(spark, data_dir, "employee_feed")
    deletes = read_table(spark, data_dir, "employee_deletes")
    departments = read_table(spark, data_dir, "department_feed")
    rows = _all_dated(live, deletes)
    usable = rows.where(F.col("EMPLOYEE_ID").isNotNull())
    # The batch spans every dated row; the window bounds only document that.
    run = SilverRun(utc("0001-01-01"), utc("9999-12-31"), utc(now), actor)
    result = load_silver(spark, ws, spark.table(table), enriched_batch(usable, live, departments),
                         run, rows.where(F.col("EMPLOYEE_ID").isNull()))
    return spark.table(result.dimension)


def _all_dated(live: DataFrame, deletes: DataFrame) -> DataFrame:
    """Flagged live and delete rows with a change time, however old or new."""
    dated = F.col("LAST_UPDATED_DT").isNotNull()
    return flag_changes(live.where(dated), deletes.where(dated), EMPLOYEE_COLUMNS)


def silver_load_step_counts(spark: SparkSession, data_dir: str, start: str = "2024-01-01 00:00:00",
                            end: str = "2024-07-01 00:00:00", now: str = DEFAULT_NOW) -> DataFrame:
    """Counters of the three steps of one history load over the stored dimension."""
    use_utc(spark)
    ws = workspace(spark)
    run = SilverRun(utc(start), utc(end), utc(now))
    result = run_window_load(spark, data_dir, ws, read_table(spark, data_dir, "emp_history"), run)
    steps = ["expire", "reversion", "first_version"]
    rows = [(steps[i], *[r[c] for c in ("num_affected_rows", "num_updated_rows", "num_deleted_rows",
                                        "num_inserted_rows", "rejected_rows")])
            for i, r in enumerate(result.steps.collect())]
    return spark.createDataFrame(rows, "step string, num_affected_rows bigint, num_updated_rows bigint, "
                                       "num_deleted_rows bigint, num_inserted_rows bigint, rejected_rows bigint")


def silver_run_summary(spark: SparkSession, data_dir: str, job_id: str = "1234", target: str = "hr_dev.silver.emp_dept",
                       times: tuple[str, ...] = ("2025-11-02 05:59:00", "2025-11-02 05:59:30", "2025-11-02 06:00:15.5",
                                                 "2025-11-02 06:00:20")) -> DataFrame:
    """The summary of one history load whose steps end at given ``times``, by default while clocks go back."""
    use_utc(spark)
    ticks = iter([utc(t) for t in times])
    run = SilverRun(utc("2024-01-01"), utc("2024-07-01"), utc(DEFAULT_NOW), job_id=job_id, target=target, clock=lambda: next(ticks))
    return run_window_load(spark, data_dir, workspace(spark), read_table(spark, data_dir, "emp_history"), run).summary
