"""The whole incremental load on lasting tables: source to bronze, then exactly the staged rows to the dimension.

Control, bronze, dimension and audit tables stay in a named database, so every
run opens its windows where the last successful one ended. Staged rows stay
pending until a published dimension holds them: a history load that fails
loses nothing, and the next one applies what it left.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.timecols import ts_lit, utc
from tierflow.operators.control import task_family, update_where
from tierflow.operators.enrich import stored_top_salaries
from tierflow.plans.bronze import BATCHES, EMPLOYEES, BronzeRun, error_details, load_bronze, setup_tables, write_control
from tierflow.plans.silver import DIMENSION, SilverResult, SilverRun, enriched_batch, load_silver
from tierflow.schemas import BRONZE_EMPLOYEE, EMPLOYEE_KEY, HISTORY_COMMITS, LOAD_ERRORS, TENANT, VARCHAR_100
from tierflow.session import Workspace, use_utc, workspace
from tierflow.sinks.tables import append, append_rows, conform, create_table, location, replace_bucketed
from tierflow.sources.tables import read_table

SUMMARIES = "load_summaries"
COMMITS = "history_commits"


def prepare_tables(spark: SparkSession, ws: Workspace, control: DataFrame, dimension: DataFrame) -> None:
    """Create whatever table the database still lacks; existing ones keep their rows."""
    setup_tables(spark, ws)
    create_table(spark, ws.table(COMMITS), HISTORY_COMMITS)
    if not spark.catalog.tableExists(ws.table("load_control")):
        write_control(spark, ws, control)
    if not spark.catalog.tableExists(ws.table(DIMENSION)):
        replace_bucketed(spark, ws, ws.table(DIMENSION), DIMENSION, [dimension], EMPLOYEE_KEY)


def applied_batch(spark: SparkSession, ws: Workspace) -> int:
    """Number of the last staged batch that the dimension holds.

    A version is noted before it is published and confirmed afterwards. One
    that was never confirmed still counts if the dimension shows it: the load
    stopped right after publishing it.
    """
    held = F.col("CONFIRMED") | F.col("LOCATION").endswith(location(spark, ws.table(DIMENSION)).split("/")[-1])
    return spark.table(ws.table(COMMITS)).where(held).agg(F.max("LAST_BATCH")).first()[0] or 0


def pending_batches(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Staged employee batches that the dimension does not hold yet."""
    return spark.table(ws.table(BATCHES)).where((F.col("KIND") == EMPLOYEES.kind) & (F.col("BATCH") > applied_batch(spark, ws)))


def apply_pending(spark: SparkSession, ws: Workspace, live: DataFrame, departments: DataFrame, now: str,
                  actor: str = "silver_emp_dept_load") -> SilverResult | None:
    """Apply all staged rows that are still pending to the dimension, as one batch; None if there are none.

    Each key takes the latest of its pending rows. A failure is recorded for
    every tenant concerned and re-raised; the rows then stay pending, and the
    dimension stays as it was. The run's summary goes to ``load_summaries``.
    """
    at = utc(now)
    pending = pending_batches(spark, ws)
    folders = pending.groupBy("BATCH", "FOLDER").count().orderBy("BATCH", "FOLDER").collect()
    if not folders:
        return None
    parts = [spark.read.schema(BRONZE_EMPLOYEE).parquet(row["FOLDER"]).withColumn("BATCH", F.lit(f"staged {row['BATCH']}")) for row in folders]
    staged = reduce(DataFrame.unionByName, parts)
    last = folders[-1]["BATCH"]
    path = ws.path("_data", DIMENSION, f"v_{last}_{uuid.uuid4().hex}")
    try:
        batch = enriched_batch(staged.where("EMPLOYEE_ID is not null"), live, departments)
        append_rows(spark, ws.table(COMMITS), [(last, path, False)])
        result = load_silver(spark, ws, spark.table(ws.table(DIMENSION)), batch, SilverRun(at, at, at, actor),
                             staged.where("EMPLOYEE_ID is null"), path)
    except Exception as error:
        code, message = error_details(error)
        errors = pending.select(*TENANT).distinct().withColumns({
            "TASK_NAME": F.lit(actor), "SRC_TABLE_NAME": F.lit(EMPLOYEES.bronze_table), "UPDATED_TIME": F.lit(at).cast("timestamp"),
            "ERROR_CODE": F.lit(code).cast("string"), "ERROR_DESC": F.lit(message), "ERROR_SEVERITY": F.lit("Errors"), "ERROR_TYPE": F.lit("Exception"),
            **{c: F.lit(None).cast("string") for c in ("JOB_ID", "JOB_RUN_ID", "TASK_RUN_ID")}, "JOB_NAME": F.lit(actor)})
        append(spark, ws.table("load_errors"), conform(errors, LOAD_ERRORS, VARCHAR_100["load_errors"]))
        raise
    append_rows(spark, ws.table(COMMITS), [(last, path, True)])
    result.summary.withColumn("LOADED_AT", F.lit(at).cast("timestamp")).write.mode("append").saveAsTable(ws.table(SUMMARIES))
    return result


def load_changes(spark: SparkSession, ws: Workspace, live: DataFrame, deletes: DataFrame | None,
                 departments: DataFrame, now: str, actor: str = "silver_emp_dept_load",
                 task: str | None = None, salaries: DataFrame | None = None) -> SilverResult | None:
    """Stage the changes of each tenant's window, then apply everything that is staged and pending to the dimension.

    ``task`` names a single tenant's task to run alone. Tenants that can't be
    read don't hold up the others: their error is raised once the others'
    rows are in the dimension. Top salaries come from ``salaries``, by default ``live``.
    """
    failure = None
    try:
        load_bronze(spark, ws, EMPLOYEES, live, deletes, BronzeRun(utc(now), delete_feed=deletes is not None, task=task))
    except Exception as error:
        failure = error
    result = apply_pending(spark, ws, live if salaries is None else salaries, departments, now, actor)
    if failure is not None:
        raise failure
    return result


def incremental_load(spark: SparkSession, data_dir: str, now: str, database: str = "tierflow_hr",
                     source: str = "employee_feed", delete_source: str = "employee_deletes",
                     task: str | None = None) -> DataFrame:
    """One run on the tables of ``database``, which the first run creates; returns the stored run summaries.

    A later session continues where the last one ended, provided that its
    catalog is a lasting one.
    """
    use_utc(spark)
    ws = workspace(spark, database)
    prepare_tables(spark, ws, read_table(spark, data_dir, "load_control"), read_table(spark, data_dir, "emp_history"))
    load_changes(spark, ws, read_table(spark, data_dir, source), read_table(spark, data_dir, delete_source),
                 read_table(spark, data_dir, "department_feed"), now, task=task)
    return spark.table(ws.table(SUMMARIES))


def bronze_to_silver_catch_up(spark: SparkSession, data_dir: str, back_to: str = "2024-01-01 00:00:00",
                              runs: tuple[str, ...] = ("2024-07-01 00:00:00", "2025-01-01 00:00:00")) -> DataFrame:
    """Rewind the employee windows, then catch up in consecutive runs; returns the dimension."""
    use_utc(spark)
    ws = workspace(spark)
    control = read_table(spark, data_dir, "load_control")
    control = update_where(control, {"INCR_END_DATE": ts_lit(back_to)}, task_family(EMPLOYEES.task_prefix))
    prepare_tables(spark, ws, control, read_table(spark, data_dir, "emp_history"))
    tables = [read_table(spark, data_dir, name) for name in ("employee_feed", "employee_deletes", "department_feed")]
    salaries = stored_top_salaries(tables[0])
    for now in runs:
        load_changes(spark, ws, *tables, now, salaries=salaries)
    return spark.table(ws.table(DIMENSION))
