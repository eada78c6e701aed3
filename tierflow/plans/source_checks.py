"""Bring source rows into shape, and hold the employee dimension against its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.changes import flag_changes, latest_change_per_key
from tierflow.operators.history import current_rows
from tierflow.plans.silver import DIMENSION
from tierflow.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_KEY, TENANT
from tierflow.session import use_utc, workspace
from tierflow.sinks.tables import replace_bucketed, replace_contents
from tierflow.sources.tables import read_table

VALUES = [c for c in EMPLOYEE_COLUMNS if c not in (*EMPLOYEE_KEY, "LAST_UPDATED_DT")]


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return flag_changes(*[read_table(spark, data_dir, name) for name in ("employee_feed", "employee_deletes")], EMPLOYEE_COLUMNS)


def _names_where(conditions: dict[str, Column]) -> Column:
    """The names whose condition holds, in order."""
    return F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in conditions.items()]))


def type_changes(changes: DataFrame) -> DataFrame:
    """Real types for hire date, commission and manager, clean contact columns, and the names of unreadable columns."""
    texts = [name for name, kind in changes.dtypes if kind == "string" and name != "IS_DELETED"]
    clean = changes.withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in texts})
    clean = clean.withColumn("MANAGER_ID", F.nullif("MANAGER_ID", F.lit("NULL")))
    hired, share, manager = F.col("HIRE_DATE"), F.col("COMMISSION_PCT"), F.col("MANAGER_ID")
    iso = F.regexp_replace(hired, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    number = F.regexp_replace(share, "%", "").try_cast("double")
    typed = {
        "HIRE_DATE": F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?\z"), F.substring(iso, 1, 10).try_cast("date")),
        "COMMISSION_PCT": F.when(share.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)%?\z"),
                                 F.when(share.endswith("%"), number / 100).otherwise(number)),
        "MANAGER_ID": F.when(manager.rlike(r"^[0-9]{1,18}\z"), manager.try_cast("bigint")),
    }
    unreadable = _names_where({c: F.col(c).isNotNull() & value.isNull() for c, value in typed.items()})
    return clean.withColumns({**typed, "EMAIL": F.lower("EMAIL"), "PHONE_NUMBER": F.regexp_replace("PHONE_NUMBER", "[ -]", ""),
                              "unreadable": unreadable})


def typed_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live and deleted employee row with typed and cleaned columns."""
    return type_changes(_changes(spark, data_dir))


def reconcile(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per employee key on which the dimension and the latest source rows disagree."""
    complete = F.lit(True)
    for c in EMPLOYEE_KEY:
        complete = complete & F.col(c).isNotNull()
    source = latest_change_per_key(changes.where(complete & F.col("LAST_UPDATED_DT").isNotNull())).select(
        *EMPLOYEE_KEY, F.struct("LAST_UPDATED_DT", "IS_DELETED", *VALUES).alias("source"))
    versions = current_rows(dim).where(complete).select(*EMPLOYEE_KEY, F.struct(*VALUES).alias("version"))
    keys = versions.join(source, EMPLOYEE_KEY, "full").groupBy(*EMPLOYEE_KEY).agg(
        F.count("version").alias("active_versions"), F.max("source.LAST_UPDATED_DT").alias("source_time"),
        F.max("source.IS_DELETED").alias("deleted"),
        *[F.bool_or(~F.col(f"version.{c}").eqNullSafe(F.col(f"source.{c}"))).alias(f"_{c}") for c in VALUES])
    differing = _names_where({c: F.col(f"_{c}") for c in VALUES})
    active = F.col("active_versions") > 0
    problem = (F.when(F.col("deleted").isNull(), "unknown").when((F.col("deleted") == "Y") & active, "deleted")
               .when((F.col("deleted") == "N") & ~active, "missing").when((F.col("deleted") == "N") & (F.size(differing) > 0), "stale"))
    return keys.withColumn("problem", problem).where("problem is not null").select(
        *EMPLOYEE_KEY, "problem", F.when(F.col("problem") == "stale", differing).otherwise(F.array().cast("array<string>")).alias("differing"),
        "active_versions", "source_time")


def source_dimension_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee keys that the dimension lacks, holds outdated or keeps active after their deletion, or that the source never had."""
    return reconcile(read_table(spark, data_dir, "emp_history"), _changes(spark, data_dir)).select(
        "APP_ID", "ENTITY_ID", "EMPLOYEE_ID", "problem", "differing", "active_versions", "source_time")


def fill_tenants(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """The dimension with missing tenants filled in where the employee id leaves exactly one possible."""
    lacking = F.col("APP_ID").isNull() | F.col("ENTITY_ID").isNull()
    columns = ["EMPLOYEE_ID", *TENANT]
    known = (changes.select(*columns).unionByName(dim.select(*columns)).where(~lacking & F.col("EMPLOYEE_ID").isNotNull())
             .distinct().select("EMPLOYEE_ID", F.struct(*TENANT).alias("tenant")))
    gaps = dim.where(lacking).select(*columns).distinct()
    agrees = [F.col(c).isNull() | (F.col(c) == F.col(f"tenant.{c}")) for c in TENANT]
    single = (gaps.join(known, "EMPLOYEE_ID").where(agrees[0] & agrees[1]).groupBy(*columns)
              .agg(F.count("*").alias("n"), F.min("tenant").alias("tenant")).where("n = 1")
              .select(*[F.col(c).alias(f"_{c}") for c in columns], "tenant"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    filled = dim.where(lacking).join(single, same[0] & same[1] & same[2], "left").select(
        *[F.coalesce(f"tenant.{c}", c).alias(c) if c in TENANT else F.col(c) for c in dim.columns])
    return dim.where(~lacking).unionByName(filled)


def history_tenant_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing tenants of old versions in one commit; rows still without one are listed in a side table."""
    ws = workspace(spark)
    filled = fill_tenants(read_table(spark, data_dir, "emp_history"), _changes(spark, data_dir))
    replace_bucketed(spark, ws, ws.table(DIMENSION), DIMENSION, [filled], EMPLOYEE_KEY)
    stored = spark.table(ws.table(DIMENSION))
    replace_contents(spark, ws, ws.table("without_tenant"), "without_tenant", stored.where("APP_ID is null or ENTITY_ID is null"))
    return stored
