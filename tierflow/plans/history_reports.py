"""Reports and repairs over the stored employee dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.predicates import digits_id
from tierflow.functions.timecols import ts_lit
from tierflow.operators.enrich import department_top_salary
from tierflow.operators.history import current_rows
from tierflow.operators.versions import (collapse_unchanged, dedupe_active, department_transfers,
                                         in_effect, integrity_violations, monthly_headcount,
                                         salary_changes, timeline)
from tierflow.plans.silver import DIMENSION
from tierflow.schemas import DEPARTMENT_KEY, EMPLOYEE_KEY, TENANT
from tierflow.session import use_utc, workspace
from tierflow.sinks.tables import replace_bucketed, replace_contents
from tierflow.sources.tables import read_table


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "emp_history")


def current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active versions of the dimension, unrepaired."""
    return current_rows(_dim(spark, data_dir))


def point_in_time_snapshot(spark: SparkSession, data_dir: str, at: str = "2022-06-30 23:59:59") -> DataFrame:
    """Versions in effect at ``at``, whatever their flag."""
    return _dim(spark, data_dir).where(in_effect(ts_lit(at)))


def employee_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version number per employee key and the gap between each start and the previous end."""
    return timeline(_dim(spark, data_dir))


def salary_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salary change between consecutive versions, with old and new value and difference."""
    return salary_changes(_dim(spark, data_dir))


def department_transfer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department move between consecutive versions, with old and new department and name."""
    return department_transfers(_dim(spark, data_dir))


def department_headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount and payroll per tenant and department, rebuilt from the version history."""
    return monthly_headcount(_dim(spark, data_dir))


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose history breaks type-2 rules: doubled or missing active rows, overlaps, gaps, flags."""
    return integrity_violations(_dim(spark, data_dir))


def history_dedupe_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove surplus active versions; keep them in a side table; replace the dimension."""
    ws = workspace(spark)
    kept, removed = dedupe_active(_dim(spark, data_dir))
    replace_contents(spark, ws, ws.table("emp_dept_removed_active"), "emp_dept_removed_active", removed)
    replace_bucketed(spark, ws, ws.table(DIMENSION), DIMENSION, [kept], EMPLOYEE_KEY)
    return spark.table(ws.table(DIMENSION))


def history_collapse_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive identical versions; replace the dimension in one commit."""
    ws = workspace(spark)
    replace_bucketed(spark, ws, ws.table(DIMENSION), DIMENSION, [collapse_unchanged(_dim(spark, data_dir))],
                     EMPLOYEE_KEY)
    return spark.table(ws.table(DIMENSION))


def _current_complete(dim: DataFrame) -> DataFrame:
    return current_rows(dim).where(F.col("APP_ID").isNotNull() & F.col("ENTITY_ID").isNotNull()
                                   & F.col("EMPLOYEE_ID").isNotNull())


def manager_span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct reports per manager in the current dimension and whether the manager is current."""
    cur = _current_complete(_dim(spark, data_dir))
    reports = (cur.select(*TENANT, "EMPLOYEE_ID", digits_id(F.col("MANAGER_ID")).alias("manager_id"))
               .where(F.col("manager_id").isNotNull())
               .groupBy(*TENANT, "manager_id").agg(F.countDistinct("EMPLOYEE_ID").alias("direct_reports")))
    known = cur.select(*TENANT, F.col("EMPLOYEE_ID").cast("long").alias("manager_id")).distinct() \
        .withColumn("manager_known", F.lit(True))
    return reports.join(known, [*TENANT, "manager_id"], "left").select(
        *TENANT, "manager_id", "direct_reports",
        F.coalesce(F.col("manager_known"), F.lit(False)).alias("manager_known"))


def stale_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions whose stored department top salary differs from the live feed's."""
    dim = _dim(spark, data_dir)
    cur = current_rows(dim).where(F.col("APP_ID").isNotNull() & F.col("ENTITY_ID").isNotNull())
    top = department_top_salary(read_table(spark, data_dir, "employee_feed")) \
        .withColumnRenamed("MAX_SALARY", "current_max")
    out = cur.join(top, DEPARTMENT_KEY, "left")
    return out.where(~F.col("MAX_SALARY").eqNullSafe(F.col("current_max"))).select(
        "EMP_DEPT_ID", "APP_ID", "ENTITY_ID", "EMPLOYEE_ID", "DEPARTMENT_ID",
        F.col("MAX_SALARY").alias("stored_max"), "current_max")


def department_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions whose department name differs from the department's current name."""
    from tierflow.plans.feed_reports import current_departments
    dim = _dim(spark, data_dir)
    cur = current_rows(dim).where(F.col("APP_ID").isNotNull() & F.col("ENTITY_ID").isNotNull())
    names = current_departments(read_table(spark, data_dir, "department_feed"),
                                read_table(spark, data_dir, "department_deletes")) \
        .select(*DEPARTMENT_KEY, F.col("DEPARTMENT_NAME").alias("current_name"))
    out = cur.join(names, DEPARTMENT_KEY, "left")
    return out.where(~F.col("DEPARTMENT_NAME").eqNullSafe(F.col("current_name"))).select(
        "EMP_DEPT_ID", "APP_ID", "ENTITY_ID", "EMPLOYEE_ID", "DEPARTMENT_ID",
        F.col("DEPARTMENT_NAME").alias("stored_name"), "current_name")


def silver_tenant_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add tenant columns if absent and list the rows that block making them NOT NULL.

    When no row blocks, the constraint is set as a table property that every
    later write through ``tierflow.sinks.tables`` checks.
    """
    from pyspark.sql import types as T

    from tierflow.sinks.tables import add_columns, set_not_null
    use_utc(spark)
    ws = workspace(spark)
    table = ws.table(DIMENSION)
    replace_contents(spark, ws, table, DIMENSION, read_table(spark, data_dir, "emp_history"))
    add_columns(spark, table, [T.StructField(c, T.IntegerType()) for c in TENANT])
    blockers = tenant_blockers(spark.table(table))
    if blockers.limit(1).count() == 0:
        set_not_null(spark, table, TENANT)
    return blockers


def tenant_blockers(dim: DataFrame) -> DataFrame:
    """Rows with a NULL tenant column and the names of those columns."""
    names = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in TENANT]),
                     lambda x: x.isNotNull())
    return (dim.where(F.col("APP_ID").isNull() | F.col("ENTITY_ID").isNull())
            .select("EMP_DEPT_ID", "EMPLOYEE_ID", "ACTIVE_IND", names.alias("null_columns")))


def manager_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and top manager of each current employee's management chain; loops are flagged."""
    from tierflow.operators.hierarchy import chain_depth
    dim = _dim(spark, data_dir)
    cur = _current_complete(dim)
    one = cur.groupBy(*EMPLOYEE_KEY).agg(F.max(F.struct("EMP_DEPT_ID", "MANAGER_ID")).alias("_c")) \
        .select(*EMPLOYEE_KEY, F.col("_c.MANAGER_ID").alias("MANAGER_ID"))
    return chain_depth(one)


