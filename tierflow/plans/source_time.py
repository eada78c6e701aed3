"""Employee changes by the time at which they are true at the source, rather than by the time of their load."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.timecols import ts_lit, utc
from tierflow.operators.changes import employee_change_order, flag_changes
from tierflow.operators.latest import first_per_key
from tierflow.operators.periods import busy_keys, in_months, merge_equal, with_neighbours
from tierflow.schemas import DEPARTMENT_KEY, EMPLOYEE_COLUMNS, EMPLOYEE_KEY, TENANT
from tierflow.session import cut_lineage, use_utc, workspace
from tierflow.sources.tables import read_table

VALUES = [c for c in EMPLOYEE_COLUMNS if c not in (*EMPLOYEE_KEY, "LAST_UPDATED_DT")]


def employee_periods(live: DataFrame, deletes: DataFrame, spread: bool = True) -> DataFrame:
    """What each employee's row was, from one change to the next: key, values, VALID_FROM and VALID_TO.

    Of several changes at one instant the one that a history load would take
    counts. A deletion ends the period before it and opens none. ``spread``
    is for employees with so many changes that one task should not hold them.
    """
    usable = F.col("LAST_UPDATED_DT").isNotNull()
    for column in EMPLOYEE_KEY:
        usable = usable & F.col(column).isNotNull()
    changes = flag_changes(live.where(usable), deletes.where(usable), EMPLOYEE_COLUMNS)
    together = [*EMPLOYEE_KEY, "_month"] if spread else EMPLOYEE_KEY
    states = first_per_key(in_months(changes, EMPLOYEE_KEY, "LAST_UPDATED_DT", spread), [*together, "LAST_UPDATED_DT"],
                           employee_change_order(), ["IS_DELETED", "SALARY", *[c for c in VALUES if c != "SALARY"]])
    return with_neighbours(states, EMPLOYEE_KEY, "LAST_UPDATED_DT", instants=changes, spread=spread).where("IS_DELETED = 'N'").select(
        *EMPLOYEE_KEY, *VALUES, F.col("LAST_UPDATED_DT").alias("VALID_FROM"), F.col("next.LAST_UPDATED_DT").alias("VALID_TO"))


def department_periods(departments: DataFrame) -> DataFrame:
    """What each department was called, from one version to the next; unnamed before its first one (NULL NAMED_FROM)."""
    versions = (departments.where("LAST_UPDATED_DT is not null and DEPARTMENT_ID is not null").groupBy(*DEPARTMENT_KEY, "LAST_UPDATED_DT")
                .agg(F.max("DEPARTMENT_NAME").alias("DEPARTMENT_NAME")))
    named = with_neighbours(versions, DEPARTMENT_KEY, "LAST_UPDATED_DT").select(
        *DEPARTMENT_KEY, "DEPARTMENT_NAME", F.col("LAST_UPDATED_DT").alias("NAMED_FROM"), F.col("next.LAST_UPDATED_DT").alias("NAMED_TO"))
    before = versions.groupBy(*DEPARTMENT_KEY).agg(F.min("LAST_UPDATED_DT").alias("NAMED_TO"))
    return named.unionByName(before, allowMissingColumns=True)


def named_history(live: DataFrame, deletes: DataFrame, names: DataFrame, spread: bool) -> DataFrame:
    """``valid_time_history`` of employees who all have few changes, or with ``spread`` of any, given the ``department_periods``."""
    own, names = employee_periods(live, deletes, spread).alias("e"), names.alias("d")
    same = [F.col(f"e.{c}") == F.col(f"d.{c}") for c in DEPARTMENT_KEY]
    meets = [F.col("d.NAMED_FROM").isNull() | F.col("e.VALID_TO").isNull() | (F.col("d.NAMED_FROM") < F.col("e.VALID_TO")),
             F.col("d.NAMED_TO").isNull() | (F.col("d.NAMED_TO") > F.col("e.VALID_FROM"))]
    # greatest and least pass over NULL, which stands for a side without end.
    parts = own.join(names, [*same, *meets], "left").select(
        *[F.col(f"e.{c}") for c in (*EMPLOYEE_KEY, *VALUES)], "d.DEPARTMENT_NAME",
        F.greatest("e.VALID_FROM", "d.NAMED_FROM").alias("VALID_FROM"), F.least("e.VALID_TO", "d.NAMED_TO").alias("VALID_TO"))
    return merge_equal(cut_lineage(parts) if spread else parts, EMPLOYEE_KEY, "VALID_FROM", "VALID_TO", [*VALUES, "DEPARTMENT_NAME"], spread)


def valid_time_history(live: DataFrame, deletes: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per employee and longest period in which neither the employee's values nor the department's name change.

    An employee's changes are put in order in one task. Only those of busy
    keys, such as service records, are spread over tasks, which moves and
    stores their rows several times.
    """
    # Stored, the names have a known size, so that the join with them need not move the employees' rows if it is small.
    names = cut_lineage(department_periods(departments))
    busy = cut_lineage(busy_keys(live.select(*EMPLOYEE_KEY).unionByName(deletes.select(*EMPLOYEE_KEY)), EMPLOYEE_KEY))
    if busy.isEmpty():
        return named_history(live, deletes, names, spread=False)
    few = [feed.join(F.broadcast(busy), EMPLOYEE_KEY, "left_anti") for feed in (live, deletes)]
    many = [cut_lineage(feed.join(F.broadcast(busy), EMPLOYEE_KEY, "left_semi")) for feed in (live, deletes)]
    return named_history(*few, names, spread=False).unionByName(named_history(*many, names, spread=True))


def employee_valid_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee history by source change time, late rows in their place."""
    use_utc(spark)
    tables = [read_table(spark, data_dir, name) for name in ("employee_feed", "employee_deletes", "department_feed")]
    return valid_time_history(*tables).select(*EMPLOYEE_KEY, *VALUES, "DEPARTMENT_NAME", "VALID_FROM", "VALID_TO")


def month_starts(first: str, last: str) -> list[_dt.datetime]:
    """The first instant of every month from ``first`` to ``last``, both included if they are such instants."""
    at, found = utc(first), []
    while at <= utc(last):
        found.append(at)
        at = (at.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)
    return found


def missed_changes(log: DataFrame, loads: Sequence[_dt.datetime]) -> DataFrame:
    """Changes that no incremental load staged, since they were committed after the load of their time.

    The first of ``loads`` opens the first window; each further one is a load
    that sees what is committed by then and stages the changes whose
    ``LAST_UPDATED_DT`` lies between the load before it and itself, both
    included. Adds ``missed_at``, the last load whose window held the change
    (NULL before the first window), and ``found_at``, the first load that can
    see it. Changes committed outside the span of the loads, or without a
    time, are not listed.
    """
    opened, closed = ts_lit(loads[0]), ts_lit(loads[-1])
    runs = F.array(*[ts_lit(at) for at in loads[1:]])
    changed, committed = F.col("LAST_UPDATED_DT"), F.col("COMMITTED_AT")
    in_span = (committed > opened) & (committed <= closed) & (changed <= closed)
    # A change on a boundary lies in two windows, of which the later counts.
    window = F.when(changed >= opened, F.coalesce(F.get(F.filter(runs, lambda at: at > changed), F.lit(0)), closed))
    found = log.where(in_span).withColumns({"missed_at": window, "found_at": F.get(F.filter(runs, lambda at: at >= committed), F.lit(0))})
    return found.where(F.col("missed_at").isNull() | (committed > F.col("missed_at")))


def late_change_recovery(spark: SparkSession, data_dir: str, first: str = "2023-01-01", last: str = "2025-01-01") -> DataFrame:
    """Stage the changes that monthly loads missed, each with the load that finds it, and count them per load and tenant.

    The rows go to ``late_changes``, partitioned by finding load, so that one
    load's rows can be staged again without repeating them; the counts go to
    ``late_change_counts``.
    """
    use_utc(spark)
    ws = workspace(spark)
    staged, counts = ws.table("late_changes"), ws.table("late_change_counts")
    found = missed_changes(read_table(spark, data_dir, "employee_change_log"), month_starts(first, last))
    load = F.date_format("found_at", "yyyy-MM-dd'T'HH-mm-ss")
    found.withColumn("found_by", load).hint("rebalance", "found_by").write.partitionBy("found_by").saveAsTable(staged)
    spark.table(staged).groupBy("found_at", *TENANT).agg(F.count("*").alias("late_rows")).write.saveAsTable(counts)
    return spark.table(staged).drop("found_by")
