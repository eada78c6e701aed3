"""Exports of what changed in the employee dimension, for systems that keep a copy of it."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.timecols import ts_lit, utc
from tierflow.operators.versions import in_effect
from tierflow.schemas import COMPARED_COLUMNS, EMPLOYEE_KEY
from tierflow.session import Workspace, use_utc, workspace
from tierflow.sinks.tables import append_rows, create_table
from tierflow.sources.tables import read_table

EXPORTS = "dimension_exports"


def changed_keys(dim: DataFrame, since: _dt.datetime, until: _dt.datetime) -> DataFrame:
    """One row per employee whose values in effect at ``until`` differ from those at ``since``.

    ``operation`` is 'insert', 'update' or 'delete', ``changed`` lists the
    columns that an update changes, and the values are the new ones. Of
    several versions in effect at once the one that started last counts, then
    the one with the largest surrogate key. Both states come from one pass.
    """
    version = F.struct("EFFECT_START_DT", "EMP_DEPT_ID", F.struct(*COMPARED_COLUMNS).alias("state"))
    known = dim.where(" and ".join(f"{key} is not null" for key in EMPLOYEE_KEY))
    known = known.where(in_effect(ts_lit(since)) | in_effect(ts_lit(until)))
    states = known.groupBy(*EMPLOYEE_KEY).agg(*[F.max(F.when(in_effect(ts_lit(at)), version)).alias(name) for name, at in (("old", since), ("new", until))])
    old, new = F.col("old.state"), F.col("new.state")
    operation = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    differing = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in COMPARED_COLUMNS]))
    changed = F.when(operation == "update", differing).otherwise(F.array().cast("array<string>"))
    return states.where(~old.eqNullSafe(new)).select(*EMPLOYEE_KEY, operation.alias("operation"), changed.alias("changed"),
                                                    *[new[c].alias(c) for c in COMPARED_COLUMNS])


def export_changes(spark: SparkSession, ws: Workspace, dim: DataFrame, until: _dt.datetime, since: _dt.datetime | None = None) -> DataFrame:
    """Write the changes up to ``until`` as one batch; by default they begin where the last export ended.

    A batch counts once it is listed in ``dimension_exports``, so a failed export is simply made again.
    """
    create_table(spark, ws.table(EXPORTS), T.StructType.fromDDL("SINCE timestamp, UNTIL timestamp, FOLDER string"))
    if since is None:
        micros = spark.table(ws.table(EXPORTS)).agg(F.unix_micros(F.max("UNTIL"))).first()[0]
        if micros is None:
            raise ValueError("the first export needs an instant to begin at")
        since = utc("1970-01-01") + _dt.timedelta(microseconds=micros)
    folder = ws.path("exports", f"{until:%Y%m%dT%H%M%S}_{uuid.uuid4().hex}")
    changes = changed_keys(dim, since, until)
    changes.write.parquet(folder)
    append_rows(spark, ws.table(EXPORTS), [(since, until, folder)])
    return spark.read.schema(changes.schema).parquet(folder)


def dimension_delta_export(spark: SparkSession, data_dir: str, since: str = "2022-01-01", until: str = "2022-07-01") -> DataFrame:
    """The exported changes of the stored dimension between two instants."""
    use_utc(spark)
    return export_changes(spark, workspace(spark), read_table(spark, data_dir, "emp_history"), utc(until), utc(since))


_LAW_COLUMNS = ", ".join(COMPARED_COLUMNS)


def _state_sql(at: str) -> str:
    return (f"SELECT *, row({_LAW_COLUMNS}) AS state FROM emp_history WHERE APP_ID IS NOT NULL AND ENTITY_ID IS NOT NULL AND EMPLOYEE_ID IS NOT NULL "
            f"AND EFFECT_START_DT <= {at} AND (EFFECT_END_DT IS NULL OR {at} < EFFECT_END_DT) "
            "QUALIFY row_number() OVER (PARTITION BY APP_ID, ENTITY_ID, EMPLOYEE_ID ORDER BY EFFECT_START_DT DESC, EMP_DEPT_ID DESC) = 1")


# Check SQL (DuckDB dialect) for the export between the default instants.
DIMENSION_DELTA_EXPORT_SQL = f"""
WITH a AS ({_state_sql("TIMESTAMPTZ '2022-01-01 00:00:00+00'")}), b AS ({_state_sql("TIMESTAMPTZ '2022-07-01 00:00:00+00'")})
SELECT APP_ID, ENTITY_ID, EMPLOYEE_ID, CASE WHEN a.state IS NULL THEN 'insert' WHEN b.state IS NULL THEN 'delete' ELSE 'update' END AS operation,
  CASE WHEN a.state IS NULL OR b.state IS NULL THEN [] ELSE list_filter([
    {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in COMPARED_COLUMNS)}], lambda x: x IS NOT NULL) END AS changed,
  {", ".join(f"b.{c}" for c in COMPARED_COLUMNS)}
FROM a FULL JOIN b USING (APP_ID, ENTITY_ID, EMPLOYEE_ID) WHERE a.state IS DISTINCT FROM b.state"""
