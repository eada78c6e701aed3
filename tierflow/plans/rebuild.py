"""Rebuilding the employee history as if daily incremental loads had run.

Replaying N daily loads one after the other costs N jobs, each rewriting the
dimension. The outcome has a closed form, which this job computes in one
pass: a row at time t falls in the day window of its date and, when t is
exactly midnight, also in the previous day's window (both ends are
inclusive). Per key and window the latest row gives the version's values;
the version starts at the window's end and, unless it is the key's last,
ends where the key's next version starts. Surrogate keys are numbered by
(load day, key), exactly as the sequence of daily loads numbers them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.timecols import ts_lit
from tierflow.operators.changes import employee_change_order, flag_changes
from tierflow.operators.enrich import department_top_salary, latest_department_names
from tierflow.operators.keys import assign_keys
from tierflow.operators.latest import first_per_key
from tierflow.plans.silver import DIMENSION
from tierflow.schemas import (BUSINESS_COLUMNS, DEPARTMENT_KEY, DIMENSION_COLUMNS, EMPLOYEE_COLUMNS,
                              EMPLOYEE_KEY)
from tierflow.session import Workspace, use_utc, workspace
from tierflow.sinks.tables import replace_contents
from tierflow.sources.tables import read_table


def daily_versions(live: DataFrame, deletes: DataFrame, departments: DataFrame, first_day: _dt.date,
                   last_day: _dt.date, actor: str) -> DataFrame:
    """All versions after daily loads of windows [d, d+1] for d in [first_day, last_day]."""
    in_span = F.col("EMPLOYEE_ID").isNotNull() & F.col("LAST_UPDATED_DT").between(
        ts_lit(first_day.isoformat()), ts_lit((last_day + _dt.timedelta(days=1)).isoformat()))
    rows = flag_changes(live.where(in_span), deletes.where(in_span), EMPLOYEE_COLUMNS)
    day = F.to_date("LAST_UPDATED_DT")
    midnight = F.col("LAST_UPDATED_DT") == F.to_timestamp(day)
    windows = F.when(midnight, F.array(day, F.date_sub(day, 1))).otherwise(F.array(day))
    placed = rows.withColumn("load_day", F.explode(windows)).where(
        F.col("load_day").between(F.lit(first_day), F.lit(last_day)))
    payload = ["LAST_UPDATED_DT", "IS_DELETED", "SALARY",
               *[c for c in EMPLOYEE_COLUMNS if c not in ("LAST_UPDATED_DT", "SALARY")]]
    latest = first_per_key(placed, [*EMPLOYEE_KEY, "load_day"], employee_change_order(), payload)
    enriched = _enrich_with_day(latest, live, departments)
    start = F.to_timestamp(F.date_add("load_day", 1))
    w = Window.partitionBy(*EMPLOYEE_KEY).orderBy("load_day")
    nxt = F.lead(start).over(w)
    versions = enriched.select(
        "*", start.alias("EFFECT_START_DT"), nxt.alias("EFFECT_END_DT"),
        F.when(nxt.isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("ACTIVE_IND"),
        start.alias("LAST_CREATED_DT"), F.lit(actor).alias("CREATED_BY"),
        nxt.alias("LAST_UPDATED_DT"), F.when(nxt.isNotNull(), F.lit(actor)).alias("UPDATED_BY"))
    numbered = assign_keys(versions, "EMP_DEPT_ID", 0, ["load_day", *EMPLOYEE_KEY])
    return numbered.select(*DIMENSION_COLUMNS)


def _enrich_with_day(latest: DataFrame, live: DataFrame, departments: DataFrame) -> DataFrame:
    """Business columns of each (key, day) version, keeping its load day."""
    top = department_top_salary(live)
    names = latest_department_names(departments)
    out = latest.join(top, DEPARTMENT_KEY, "left").join(names, DEPARTMENT_KEY, "left")
    return out.select(*BUSINESS_COLUMNS, "APP_ID", "ENTITY_ID", "load_day")


VERSIONS = "daily_versions"
PUBLISHED = "tierflow.published_through"


def published_through(spark: SparkSession, view: str) -> _dt.date | None:
    """The last day whose load the dimension shows; None before the first."""
    if not spark.catalog.tableExists(view):
        return None
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}
    return _dt.date.fromisoformat(properties[PUBLISHED])


def publish_day(spark: SparkSession, view: str, versions: str, day: _dt.date) -> None:
    """Let the dimension show what it held after the load of ``day``: one change in the catalog, no data is written.

    Versions of later days are left out, and versions that those would close are still open.
    """
    end = f"TIMESTAMP '{day + _dt.timedelta(days=1)} 00:00:00Z'"
    open_yet = {"ACTIVE_IND": "'Y'", "EFFECT_END_DT": "NULL", "LAST_UPDATED_DT": "NULL", "UPDATED_BY": "NULL"}
    columns = [f"CASE WHEN EFFECT_END_DT <= {end} THEN {c} ELSE {open_yet[c]} END AS {c}" if c in open_yet else c for c in DIMENSION_COLUMNS]
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{PUBLISHED}' = '{day}') AS "
              f"SELECT {', '.join(columns)} FROM {versions} WHERE EFFECT_START_DT <= {end}")


def rebuild_by_day(spark: SparkSession, ws: Workspace, live: DataFrame, deletes: DataFrame, departments: DataFrame,
                   first_day: _dt.date, last_day: _dt.date, actor: str) -> DataFrame:
    """Rebuild the dimension of ``ws`` as daily loads would, and commit it after each day.

    All versions are computed and stored once. The days are then published
    one by one; a run that was stopped goes on at the first unpublished day.
    """
    view, versions = ws.table(DIMENSION), ws.table(VERSIONS)
    if not spark.catalog.tableExists(versions):
        found = daily_versions(live, deletes, departments, first_day, last_day, actor)
        replace_contents(spark, ws, versions, VERSIONS, found)
    done = published_through(spark, view)
    day = first_day if done is None else done + _dt.timedelta(days=1)
    while day <= last_day:
        publish_day(spark, view, versions, day)
        day += _dt.timedelta(days=1)
    return spark.table(view)


def history_rebuild_by_day(spark: SparkSession, data_dir: str, first_day: str = "2023-01-01",
                           last_day: str = "2024-12-31", actor: str = "history_rebuild_by_day", database: str | None = None) -> DataFrame:
    """Rebuild the dimension from empty by day-window loads, each committed on its own.

    With the name of a lasting ``database``, a later call goes on where this one stopped.
    """
    use_utc(spark)
    tables = [read_table(spark, data_dir, name) for name in ("employee_feed", "employee_deletes", "department_feed")]
    return rebuild_by_day(spark, workspace(spark, database), *tables, _dt.date.fromisoformat(first_day), _dt.date.fromisoformat(last_day), actor)


DAY_MARKER = "v_day_"


def applied_through(spark: SparkSession, table: str) -> _dt.date | None:
    """Last day a daily replay committed into ``table``, read from its current folder name.

    The day is part of the folder the commit repoints to, so it changes
    atomically with the data.
    """
    if not spark.catalog.tableExists(table):
        return None
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    leaf = location.rstrip("/").split("/")[-1]
    if not leaf.startswith(DAY_MARKER):
        return None
    return _dt.date.fromisoformat(leaf[len(DAY_MARKER):len(DAY_MARKER) + 10])


def replay_daily_loads(spark: SparkSession, data_dir: str, ws, first_day: _dt.date, last_day: _dt.date,
                       actor: str = "history_rebuild_by_day") -> str:
    """Apply day-window loads one by one, committing the dimension after each day.

    A restart resumes at the first day after the last committed one. Days
    without changes commit nothing. This is the slow, resumable form of
    ``history_rebuild_by_day``, for replays that must be observable day by day.
    """
    import uuid

    from tierflow.functions.timecols import utc
    from tierflow.operators.history import apply_history
    from tierflow.plans.silver import employee_changes, enriched_batch
    from tierflow.schemas import EMP_DIMENSION
    from tierflow.sinks.tables import create_table, replace_bucketed
    use_utc(spark)
    table = ws.table(DIMENSION)
    create_table(spark, table, EMP_DIMENSION, bucket_by=EMPLOYEE_KEY)
    live = read_table(spark, data_dir, "employee_feed")
    deletes = read_table(spark, data_dir, "employee_deletes")
    departments = read_table(spark, data_dir, "department_feed")
    done = applied_through(spark, table)
    day = max(first_day, done + _dt.timedelta(days=1)) if done else first_day
    while day <= last_day:
        nxt = day + _dt.timedelta(days=1)
        usable, _ = employee_changes(live, deletes, utc(day.isoformat()), utc(nxt.isoformat()))
        change = apply_history(spark.table(table), enriched_batch(usable, live, departments),
                               utc(nxt.isoformat()), actor)
        if change.counts["batch_keys"] > 0:
            path = ws.path("_data", DIMENSION, f"{DAY_MARKER}{day.isoformat()}_{uuid.uuid4().hex[:8]}")
            replace_bucketed(spark, ws, table, DIMENSION, [change.kept, change.opened], EMPLOYEE_KEY, path=path)
        day = nxt
    return table
