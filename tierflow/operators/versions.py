"""Reports over stored version histories: timelines, changes, snapshots, integrity.

Versions of a key are grouped by (``APP_ID``, ``ENTITY_ID``, ``EMPLOYEE_ID``)
with NULL equal to NULL and ordered by ``EFFECT_START_DT`` then
``EMP_DEPT_ID``. A key's versions number one per load, so the per-key
windows here are bounded by the number of loads, not by the feed volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.timecols import seconds_between, utc_month
from tierflow.schemas import COMPARED_COLUMNS, DIMENSION_COLUMNS, EMPLOYEE_KEY

VERSION_ORDER = ["EFFECT_START_DT", "EMP_DEPT_ID"]


def key_window() -> Window:
    return Window.partitionBy(*EMPLOYEE_KEY).orderBy(*VERSION_ORDER)


def in_effect(at: Column) -> Column:
    """Versions in effect at ``at``: started at or before it and not yet ended."""
    return (F.col("EFFECT_START_DT") <= at) & (F.col("EFFECT_END_DT").isNull() | (at < F.col("EFFECT_END_DT")))


def timeline(dim: DataFrame) -> DataFrame:
    """Version number, previous end, gap to it and last-version flag per version."""
    w = key_window()
    prev_end = F.lag("EFFECT_END_DT").over(w)
    return dim.select(
        "EMP_DEPT_ID", *EMPLOYEE_KEY[:2], "EMPLOYEE_ID",
        F.row_number().over(w).alias("version_no"), "EFFECT_START_DT", "EFFECT_END_DT",
        prev_end.alias("prev_end"),
        seconds_between(prev_end, F.col("EFFECT_START_DT")).alias("gap_seconds"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_last"))


def changes_between_versions(dim: DataFrame, column: str) -> DataFrame:
    """Versions whose ``column`` differs (NULL as a value) from the previous version's."""
    w = key_window()
    return (dim.withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull())
            .withColumn("_prev", F.lag(column).over(w))
            .where(F.col("_has_prev") & ~F.col("_prev").eqNullSafe(F.col(column))))


def salary_changes(dim: DataFrame) -> DataFrame:
    ch = changes_between_versions(dim, "SALARY")
    return ch.select("EMP_DEPT_ID", "APP_ID", "ENTITY_ID", "EMPLOYEE_ID",
                     F.col("EFFECT_START_DT").alias("changed_at"),
                     F.col("_prev").alias("old_salary"), F.col("SALARY").alias("new_salary"),
                     (F.col("SALARY").cast("long") - F.col("_prev").cast("long")).alias("delta"))


def department_transfers(dim: DataFrame) -> DataFrame:
    w = key_window()
    ch = changes_between_versions(dim.withColumn("_prev_name", F.lag("DEPARTMENT_NAME").over(w)),
                                  "DEPARTMENT_ID")
    return ch.select("EMP_DEPT_ID", "APP_ID", "ENTITY_ID", "EMPLOYEE_ID",
                     F.col("EFFECT_START_DT").alias("changed_at"),
                     F.col("_prev").alias("old_department"), F.col("_prev_name").alias("old_name"),
                     F.col("DEPARTMENT_ID").alias("new_department"),
                     F.col("DEPARTMENT_NAME").alias("new_name"))


def integrity_violations(dim: DataFrame) -> DataFrame:
    """One row per key and broken type-2 rule with the number of offending rows or pairs."""
    w = key_window()
    active = F.col("ACTIVE_IND") == "Y"
    prev_end = F.lag("EFFECT_END_DT").over(w)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    flagged = dim.select(
        *EMPLOYEE_KEY, active.alias("_active"),
        (has_prev & (prev_end.isNull() | (F.col("EFFECT_START_DT") < prev_end))).alias("_overlap"),
        (has_prev & prev_end.isNotNull() & (F.col("EFFECT_START_DT") > prev_end)).alias("_gap"),
        ((active & F.col("EFFECT_END_DT").isNotNull())
         | (~F.coalesce(active, F.lit(False)) & F.col("EFFECT_END_DT").isNull())).alias("_mismatch"))
    per_key = flagged.groupBy(*EMPLOYEE_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_active").alias("active"),
        F.count_if("_overlap").alias("overlap"), F.count_if("_gap").alias("gap"),
        F.count_if("_mismatch").alias("mismatch"))
    rules = F.array(
        F.struct(F.lit("multiple_active").alias("rule"),
                 F.when(F.col("active") > 1, F.col("active")).alias("n")),
        F.struct(F.lit("no_active").alias("rule"),
                 F.when(F.col("active") == 0, F.col("rows")).alias("n")),
        F.struct(F.lit("overlap").alias("rule"), F.col("overlap").alias("n")),
        F.struct(F.lit("gap").alias("rule"), F.col("gap").alias("n")),
        F.struct(F.lit("flag_mismatch").alias("rule"), F.col("mismatch").alias("n")))
    return (per_key.select(*EMPLOYEE_KEY, F.explode(rules).alias("r"))
            .select(*EMPLOYEE_KEY, "r.rule", F.col("r.n").cast("long").alias("n"))
            .where(F.col("n") > 0))


def dedupe_active(dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep one active version per complete key; return (dimension, removed rows).

    The survivor is the latest ``EFFECT_START_DT``, then the smallest
    ``EMP_DEPT_ID``. Rows with a NULL key column are never touched.
    """
    full_key = F.col("APP_ID").isNotNull() & F.col("ENTITY_ID").isNotNull() & F.col("EMPLOYEE_ID").isNotNull()
    candidate = full_key & (F.col("ACTIVE_IND") == "Y")
    survivor = (dim.where(candidate).groupBy(*EMPLOYEE_KEY)
                .agg(F.max(F.struct(F.col("EFFECT_START_DT"), -F.col("EMP_DEPT_ID"))).alias("_s"))
                .select(*EMPLOYEE_KEY, (-F.col("_s.col2")).alias("_keep")))
    marked = dim.join(survivor, EMPLOYEE_KEY, "left").withColumn(
        "_removed", F.coalesce(candidate & (F.col("EMP_DEPT_ID") != F.col("_keep")), F.lit(False)))
    marked = marked.select(*DIMENSION_COLUMNS, "_removed")
    return (marked.where(~F.col("_removed")).drop("_removed"),
            marked.where(F.col("_removed")).drop("_removed"))


def collapse_unchanged(dim: DataFrame) -> DataFrame:
    """Merge runs of consecutive versions with equal business values into one row."""
    w = key_window()
    same_as_prev = F.lit(True)
    for c in COMPARED_COLUMNS:
        same_as_prev = same_as_prev & F.lag(c).over(w).eqNullSafe(F.col(c))
    starts = F.when(F.lag(F.lit(1)).over(w).isNull() | ~same_as_prev, 1).otherwise(0)
    runs = dim.withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = ["EMP_DEPT_ID", *COMPARED_COLUMNS, "EFFECT_START_DT", "LAST_CREATED_DT", "CREATED_BY"]
    last = ["ACTIVE_IND", "EFFECT_END_DT", "LAST_UPDATED_DT", "UPDATED_BY"]
    agg = runs.groupBy(*EMPLOYEE_KEY, "_run").agg(
        F.min(F.struct(*VERSION_ORDER, *[F.col(c).alias("f_" + c) for c in first])).alias("_f"),
        F.max(F.struct(*VERSION_ORDER, *[F.col(c).alias("l_" + c) for c in last])).alias("_l"))
    cols = {c: F.col("_f.f_" + c) for c in first}
    cols.update({c: F.col("_l.l_" + c) for c in last})
    cols.update({c: F.col(c) for c in EMPLOYEE_KEY})
    return agg.select(*[cols[c].alias(c) for c in DIMENSION_COLUMNS])


def monthly_headcount(dim: DataFrame) -> DataFrame:
    """Headcount and payroll per month and tenant-department from the version history.

    Each version is expanded to the months whose snapshot instant (first
    instant of the next month) it is in effect at, bounded by the months of
    the earliest and latest ``EFFECT_START_DT``.
    """
    m0, m1 = dim.agg(utc_month(F.min("EFFECT_START_DT")), utc_month(F.max("EFFECT_START_DT"))).first()
    if m0 is None:
        m0 = m1 = __import__("datetime").date(1970, 1, 1)
    one_us = F.expr("INTERVAL 1 MICROSECOND")
    lo = F.greatest(utc_month(F.col("EFFECT_START_DT") - one_us), F.lit(m0))
    hi = F.least(F.when(F.col("EFFECT_END_DT").isNull(), F.lit(m1)).otherwise(
        F.add_months(utc_month(F.col("EFFECT_END_DT") - one_us), -1)), F.lit(m1))
    expanded = dim.where(lo <= hi).select(
        "*", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return expanded.groupBy("month", "APP_ID", "ENTITY_ID", "DEPARTMENT_ID").agg(
        F.countDistinct("EMPLOYEE_ID").alias("headcount"),
        F.sum(F.col("SALARY").cast("long")).alias("payroll"))
