"""Source-to-bronze incremental loads.

For a task family (employees or departments) a load:

1. advances the 'SUCCEEDED' control rows of the family to [old end, now]
   and marks them 'RUNNING' in the same control write;
2. extracts each tenant's live rows in its window (flag 'N') and, with the
   delete feed on, its delete rows (flag 'Y'), removing exact repeats;
3. writes them to a new folder, notes the batch in ``staged_batches``, and
   points the bronze partitions of exactly the loaded tenants to it, empty
   batches included;
4. appends one load-statistics row per tenant with the rows written;
5. marks the tenants' control rows 'SUCCEEDED'.

All tenants are read in one pass. When that fails, each half of them is tried
alone, and so on: tenants whose source can be read are loaded, and the others
are found without a pass for each. Their control rows are marked 'FAILED' and
keep their window, one error row per failed tenant is appended with the
SQLSTATE and the message verbatim, and the first error is re-raised at the
end. The run's log records are written in every case.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.control import advance, set_status, task_family, tenant_windows
from tierflow.functions.predicates import for_tenants
from tierflow.operators.extract import change_extract
from tierflow.schemas import (BRONZE_DEPARTMENT, BRONZE_EMPLOYEE, DEPARTMENT_COLUMNS,
                              EMPLOYEE_COLUMNS, LOAD_CONTROL, LOAD_ERRORS, LOAD_STATS, STAGED_BATCHES, TENANT,
                              VARCHAR_100)
from tierflow.session import Workspace, cut_lineage, use_utc, workspace
from tierflow.sinks.logs import RunLog, write_log
from tierflow.sinks.tables import append, conform, create_table, point_tenants, replace_contents, write_tenants
from tierflow.sources.tables import read_table

DEFAULT_NOW = "2025-06-01 00:00:00"
BATCHES = "staged_batches"
# So many tenants are read in one pass.
TENANTS_AT_ONCE = 500


@dataclass(frozen=True)
class BronzeSpec:
    """What a bronze load reads and writes."""

    kind: str                 # 'employee' or 'department'
    source: str               # source table name, as recorded in statistics and errors
    columns: list[str]
    bronze_table: str         # name inside the workspace
    task_prefix: str
    schema: object = None     # declared bronze columns, in order


EMPLOYEES = BronzeSpec("employee", "employee_feed", EMPLOYEE_COLUMNS, "bronze_employees",
                       "stage_employee_", BRONZE_EMPLOYEE)
DEPARTMENTS = BronzeSpec("department", "department_feed", DEPARTMENT_COLUMNS, "bronze_departments",
                         "stage_department_", BRONZE_DEPARTMENT)


@dataclass(frozen=True)
class BronzeRun:
    now: _dt.datetime
    job_id: str = "0000"
    job_run_id: str = "0000"
    task_run_id: str = "0000"
    job_name: str = "hr_stage"
    delete_feed: bool = True
    task: str | None = None    # run this tenant's task alone


def setup_tables(spark: SparkSession, ws: Workspace) -> None:
    """Create the audit tables and the bronze tables partitioned by tenant."""
    create_table(spark, ws.table("load_stats"), LOAD_STATS, varchar=VARCHAR_100["load_stats"])
    create_table(spark, ws.table("load_errors"), LOAD_ERRORS, varchar=VARCHAR_100["load_errors"])
    create_table(spark, ws.table(BATCHES), STAGED_BATCHES)
    create_table(spark, ws.table(EMPLOYEES.bronze_table), BRONZE_EMPLOYEE, partition_by=TENANT)
    create_table(spark, ws.table(DEPARTMENTS.bronze_table), BRONZE_DEPARTMENT, partition_by=TENANT)


def write_control(spark: SparkSession, ws: Workspace, control: DataFrame) -> None:
    """Replace the control table's contents in one write."""
    df = conform(control, LOAD_CONTROL, VARCHAR_100["load_control"])
    replace_contents(spark, ws, ws.table("load_control"), "load_control", df)


def error_details(error: Exception) -> tuple[str | None, str]:
    """SQLSTATE, if there is one, and the message of an error without its stack trace."""
    java = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    if java is None:
        state = error.getSqlState() if isinstance(error, PySparkException) else None
        return state, (error.getMessage() if isinstance(error, PySparkException) else None) or str(error)
    try:
        state = java.getSqlState()
    except Py4JError:  # errors of Java itself have no such method
        state = None
    return state, java.getMessage() or java.toString()


def load_bronze(spark: SparkSession, ws: Workspace, spec: BronzeSpec, live: DataFrame,
                deletes: DataFrame | None, run: BronzeRun) -> DataFrame:
    """Run one bronze load of ``spec`` over all tenants of its task family, or over the run's one task."""
    use_utc(spark)
    now = F.lit(run.now).cast("timestamp")
    table = ws.table(spec.bronze_table)
    log = RunLog(run.job_name, spec.task_prefix + "all", run.now)
    for key, value in [("job_id", run.job_id), ("job_run_id", run.job_run_id),
                       ("task_run_id", run.task_run_id), ("job_name", run.job_name),
                       ("task_name", spec.task_prefix), ("source_table", spec.source),
                       ("target_table", table), ("is_delschema", "Y" if run.delete_feed else "N")]:
        log.info(f"param key {key}: {value}")
    family = task_family(spec.task_prefix)
    if run.task is not None:
        family = family & (F.col("JOB_NAME") == run.task)
    control = spark.table(ws.table("load_control"))
    if control.where(family).limit(1).count() == 0:
        log.error(f"Error message no control row for tasks {spec.task_prefix}*")
        write_log(spark, log, ws.path("logs"))
        raise ValueError(f"no control row for tasks {spec.task_prefix}*: nothing to load")
    write_control(spark, ws, advance(control, now, family, mark_running=True))
    control = spark.table(ws.table("load_control"))
    # One row per tenant of the family (its window and task), frozen for the run.
    windows = cut_lineage(tenant_windows(control.where(family), spec.task_prefix))
    number = next_batch(spark, ws)
    failures: list[tuple[tuple[int, int], Exception]] = []
    try:
        for tenants in batched((tuple(row) for row in windows.select(*TENANT).orderBy(*TENANT).toLocalIterator()), TENANTS_AT_ONCE):
            failures += _load_tenants(spark, ws, spec, live, deletes, run, windows, family, tenants, number, log)
        if failures:
            log.info("Setting job status as FAILED")
            record_failures(spark, ws, spec, run, windows, family, failures)
            first = failures[0][1]
            first.add_note(f"{len(failures)} tenants failed: " + ", ".join(f"{app}/{entity}" for (app, entity), _ in failures[:20]))
            raise first
    finally:
        write_log(spark, log, ws.path("logs"))
    return spark.table(table).join(windows.select(*TENANT), TENANT, "left_semi").select(*spec.schema.fieldNames())


def _run_ids(run: BronzeRun) -> list[Column]:
    return [F.lit(run.job_id).alias("JOB_ID"), F.lit(run.job_run_id).alias("JOB_RUN_ID"),
            F.lit(run.task_run_id).alias("TASK_RUN_ID"), F.lit(run.job_name).alias("JOB_NAME")]


def next_batch(spark: SparkSession, ws: Workspace) -> int:
    """Number of the next staged batch; batches are numbered in the order of their runs."""
    return (spark.table(ws.table(BATCHES)).agg(F.max("BATCH")).first()[0] or 0) + 1


def _load_tenants(spark: SparkSession, ws: Workspace, spec: BronzeSpec, live: DataFrame, deletes: DataFrame | None, run: BronzeRun,
                  windows: DataFrame, family: Column, tenants: Sequence[tuple[int, int]], number: int, log: RunLog) -> list:
    """Load the given tenants in one pass or, if that fails, each half of them alone; returns the tenants that failed, with their errors."""
    table = ws.table(spec.bronze_table)
    mine = windows.where(for_tenants(tenants))
    start = _dt.datetime.now(_dt.timezone.utc)
    try:
        log.info(f"Executing load of {spec.source} into {table} for {len(tenants)} tenants")
        sources = [None if df is None else df.where(for_tenants(tenants)) for df in (live, deletes if run.delete_feed else None)]
        staged = change_extract(*sources, mine, spec.columns, F.lit(run.now).cast("timestamp"))
        folder, counts = write_batch(spark, ws, staged, spec, number)
    except Exception as error:
        log.error(f"Error message {error}")
        if len(tenants) == 1:
            return [(tenants[0], error)]
        half = len(tenants) // 2
        return [failure for part in (tenants[:half], tenants[half:])
                for failure in _load_tenants(spark, ws, spec, live, deletes, run, windows, family, part, number, log)]
    end = _dt.datetime.now(_dt.timezone.utc)
    log.info(f"Number of rows inserted: {sum(counts.values())}")
    rows = spark.createDataFrame([(*tenant, counts.get(tenant, 0)) for tenant in tenants], "APP_ID int, ENTITY_ID int, n bigint")
    # The batch is noted before anything tells that it was staged: history loads can't miss it.
    append(spark, ws.table(BATCHES), rows.select(
        F.lit(number).cast("long").alias("BATCH"), F.lit(spec.kind).alias("KIND"), *TENANT, F.lit(folder).alias("FOLDER"),
        F.col("n").alias("STAGED_ROWS"), F.lit(run.now).cast("timestamp").alias("STAGED_AT")))
    point_tenants(spark, table, folder, tenants)
    stats = mine.join(rows, TENANT).select(
        *_run_ids(run), F.col("JOB_NAME").alias("TASK_NAME"), F.lit(table).alias("TRGT_TABLE"),
        F.lit(start).cast("timestamp").alias("START_DATE_TIME"), F.lit(end).cast("timestamp").alias("END_DATE_TIME"),
        F.col("n").alias("INS_RECORD"), *[F.lit(0).alias(c) for c in ("UPD_RECORD", "DEL_RECORD", "REJ_RECORD")],
        F.lit("SUCCEEDED").alias("STATUS"), *TENANT)
    append(spark, ws.table("load_stats"), conform(stats, LOAD_STATS, VARCHAR_100["load_stats"]))
    log.info("Setting job status as SUCCEEDED")
    set_tenant_status(spark, ws, "SUCCEEDED", run, family, tenants)
    return []


def set_tenant_status(spark: SparkSession, ws: Workspace, status: str, run: BronzeRun, family: Column,
                      tenants: Sequence[tuple[int, int]]) -> None:
    """Set the status of the given tenants' tasks in the control table."""
    control = spark.table(ws.table("load_control"))
    write_control(spark, ws, set_status(control, status, F.lit(run.now).cast("timestamp"), family & for_tenants(tenants)))


def record_failures(spark: SparkSession, ws: Workspace, spec: BronzeSpec, run: BronzeRun, windows: DataFrame, family: Column,
                    failures: list[tuple[tuple[int, int], Exception]]) -> None:
    """Mark the failed tenants' tasks 'FAILED' and append one error row for each."""
    set_tenant_status(spark, ws, "FAILED", run, family, [tenant for tenant, _ in failures])
    found = spark.createDataFrame([(*tenant, *error_details(error)) for tenant, error in failures],
                                  "APP_ID int, ENTITY_ID int, ERROR_CODE string, ERROR_DESC string")
    errors = windows.join(found, TENANT).select(
        *_run_ids(run), F.col("JOB_NAME").alias("TASK_NAME"), F.lit(spec.source).alias("SRC_TABLE_NAME"),
        F.lit(run.now).cast("timestamp").alias("UPDATED_TIME"), "ERROR_CODE", "ERROR_DESC",
        F.lit("Errors").alias("ERROR_SEVERITY"), F.lit("Exception").alias("ERROR_TYPE"), *TENANT)
    append(spark, ws.table("load_errors"), conform(errors, LOAD_ERRORS, VARCHAR_100["load_errors"]))


def write_batch(spark: SparkSession, ws: Workspace, staged: DataFrame, spec: BronzeSpec, number: int) -> tuple[str, dict[tuple[int, int], int]]:
    """Write staged rows once, to a new folder by tenant; returns it and the rows written for each tenant that has any."""
    folder = ws.path("_data", spec.bronze_table, f"batch_{number}_{uuid.uuid4().hex}")
    write_tenants(spark, ws.table(spec.bronze_table), staged, folder)
    written = spark.read.schema(spec.schema).parquet(folder)
    return folder, {(row["APP_ID"], row["ENTITY_ID"]): row["count"] for row in written.groupBy(*TENANT).count().collect()}


def _prepare(spark: SparkSession, data_dir: str) -> Workspace:
    use_utc(spark)
    ws = workspace(spark)
    setup_tables(spark, ws)
    write_control(spark, ws, read_table(spark, data_dir, "load_control"))
    return ws


def bronze_employee_load(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW,
                         delete_feed: bool = True) -> DataFrame:
    """Stage every employee tenant's window into bronze; return the staged rows."""
    from tierflow.functions.timecols import utc
    ws = _prepare(spark, data_dir)
    return load_bronze(spark, ws, EMPLOYEES, read_table(spark, data_dir, "employee_feed"),
                       read_table(spark, data_dir, "employee_deletes"),
                       BronzeRun(utc(now), delete_feed=delete_feed))


def bronze_department_load(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW,
                           delete_feed: bool = True) -> DataFrame:
    """Stage every department tenant's window into bronze; return the staged rows."""
    from tierflow.functions.timecols import utc
    ws = _prepare(spark, data_dir)
    return load_bronze(spark, ws, DEPARTMENTS, read_table(spark, data_dir, "department_feed"),
                       read_table(spark, data_dir, "department_deletes"),
                       BronzeRun(utc(now), delete_feed=delete_feed))


def control_after_bronze_load(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The control table after an employee bronze load: advanced windows, statuses set."""
    from tierflow.functions.timecols import utc
    ws = _prepare(spark, data_dir)
    load_bronze(spark, ws, EMPLOYEES, read_table(spark, data_dir, "employee_feed"),
                read_table(spark, data_dir, "employee_deletes"), BronzeRun(utc(now)))
    return spark.table(ws.table("load_control"))


def bronze_load_statistics(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Statistics rows an employee bronze load appends: one per tenant, rows written as inserts."""
    from tierflow.functions.timecols import utc
    ws = _prepare(spark, data_dir)
    load_bronze(spark, ws, EMPLOYEES, read_table(spark, data_dir, "employee_feed"),
                read_table(spark, data_dir, "employee_deletes"), BronzeRun(utc(now)))
    return spark.table(ws.table("load_stats")).select(
        "TASK_NAME", "APP_ID", "ENTITY_ID", "INS_RECORD", "UPD_RECORD", "DEL_RECORD", "REJ_RECORD", "STATUS")
