"""Small operators and table helpers, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.timecols import clock, days_before, local_text, seconds_between, ts_lit
from tierflow.operators.history import expire, first_versions, next_versions, stamp_version
from tierflow.operators.relational import (combine, group_max, lookup, matched_rows, new_rows,
                                           superseded_rows, with_group_stat)
from tierflow.session import workspace
from tierflow.sinks.tables import add_columns, append_rows, create_table, observed, truncate
from tierflow.sources.tables import Namespace


def test_relational_helpers(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k int, v string")
    b = spark.createDataFrame([(1, 10), (1, 20), (3, 30), (None, 40)], "k int, n int")
    assert sorted(r.k for r in matched_rows(a, b, ["k"]).collect()) == [1]
    assert sorted((r.k is None, r.k) for r in new_rows(a, b, ["k"]).collect()) == [(False, 2), (True, None)]
    assert {r.k: r.max_n for r in group_max(b, ["k"], "n").collect() if r.k} == {1: 20, 3: 30}
    stat = {r.v: r.total for r in with_group_stat(a, b, ["k"], [F.sum("n").alias("total")]).collect()}
    assert stat == {"x": 30, "y": None, "z": None}
    assert lookup(a, b.dropDuplicates(["k"]), ["k"]).count() == 3
    assert combine([a, a]).count() == 6 and combine([a, a], distinct=True).count() == 3


def test_type2_step_views(spark):
    dim = spark.createDataFrame(
        [(1, 7, "Y", 62, 1), (2, 8, "N", 62, 1), (3, 8, "Y", 62, 1)],
        "EMP_DEPT_ID long, EMPLOYEE_ID int, ACTIVE_IND string, APP_ID int, ENTITY_ID int")
    cols = ["FIRST_NAME", "LAST_NAME", "EMAIL", "PHONE_NUMBER", "HIRE_DATE", "JOB_ID", "SALARY", "MAX_SALARY",
            "COMMISSION_PCT", "MANAGER_ID", "DEPARTMENT_ID", "DEPARTMENT_NAME", "EFFECT_START_DT", "EFFECT_END_DT",
            "LAST_CREATED_DT", "CREATED_BY", "LAST_UPDATED_DT", "UPDATED_BY"]
    types = {"SALARY": "int", "MAX_SALARY": "int", "DEPARTMENT_ID": "int", "EFFECT_START_DT": "timestamp",
             "EFFECT_END_DT": "timestamp", "LAST_CREATED_DT": "timestamp", "LAST_UPDATED_DT": "timestamp"}
    dim = dim.select("*", *[F.lit(None).cast(types.get(c, "string")).alias(c) for c in cols])
    batch = dim.where("EMPLOYEE_ID = 8 AND EMP_DEPT_ID = 2").drop("EMP_DEPT_ID").unionByName(
        dim.where("EMP_DEPT_ID = 1").drop("EMP_DEPT_ID").withColumn("EMPLOYEE_ID", F.lit(9)))
    now = ts_lit("2024-06-01")
    closed = {r.EMP_DEPT_ID: r.ACTIVE_IND for r in expire(dim, batch, now, "t").collect()}
    assert closed == {1: "Y", 2: "N", 3: "N"}
    assert [r.EMPLOYEE_ID for r in next_versions(dim, batch, now, "t").collect()] == [8]
    assert [r.EMPLOYEE_ID for r in first_versions(dim, batch, now, "t").collect()] == [9]
    assert [r.EMP_DEPT_ID for r in superseded_rows(dim, batch, ["APP_ID", "ENTITY_ID", "EMPLOYEE_ID"]).collect()] == [3]
    assert stamp_version(batch, now, "t").where("ACTIVE_IND = 'Y'").count() == 2


def test_time_helpers(spark):
    t = dt.datetime(2024, 3, 10, 12, 0, tzinfo=dt.timezone.utc)
    assert clock(t) == t and clock("2024-03-10 12:00:00") == t and clock().tzinfo is not None
    r = spark.range(1).select(
        days_before(ts_lit(t), 365).alias("back"),
        local_text(ts_lit(t)).alias("local"),
        seconds_between(ts_lit(t), ts_lit(t + dt.timedelta(seconds=1.5))).alias("s")).first()
    assert r.back == (t - dt.timedelta(days=365)).replace(tzinfo=None)
    assert r.local == "2024-03-10 08:00:00" and r.s == 1.5


def test_table_helpers(spark):
    ws = workspace(spark)
    t = ws.table("audit")
    schema = T.StructType([T.StructField("JOB_ID", T.StringType()), T.StructField("N", T.IntegerType()),
                           T.StructField("NOTE", T.StringType())])
    create_table(spark, t, schema, varchar=["NOTE"])
    append_rows(spark, t, [("a", 1, "x")])
    append_rows(spark, t, [("b", 2)], columns=["JOB_ID", "N"])
    assert sorted((r.JOB_ID, r.NOTE) for r in spark.table(t).collect()) == [("a", "x"), ("b", None)]
    assert add_columns(spark, t, [T.StructField("APP_ID", T.IntegerType()), T.StructField("N", T.IntegerType())]) \
        == ["APP_ID"]
    assert spark.table(t).where("APP_ID IS NULL").count() == 2
    df, obs = observed(spark.table(t), "m", rows=F.count(F.lit(1)))
    df.write.format("noop").mode("overwrite").save()
    assert obs.get["rows"] == 2
    truncate(spark, t)
    assert spark.table(t).count() == 0 and "APP_ID" in spark.table(t).columns
    assert Namespace("hr_dev").table("bronze", "employees", "emea") == "hr_dev.bronze_emea.employees"
    assert Namespace("hr_prod").table("silver", "emp_dept") == "hr_prod.silver.emp_dept"


def test_replacing_a_bucketed_table_keeps_its_buckets(spark, sf0001):
    from tierflow.schemas import EMPLOYEE_KEY
    from tierflow.sinks.tables import bucket_spec, replace_bucketed, replace_contents
    from tierflow.sources.tables import read_table
    ws = workspace(spark)
    t = ws.table("emp_dept")
    dim = read_table(spark, sf0001, "emp_history")
    replace_bucketed(spark, ws, t, "emp_dept", [dim], EMPLOYEE_KEY, buckets=4)
    assert bucket_spec(spark, t) == (4, EMPLOYEE_KEY)
    replace_contents(spark, ws, t, "emp_dept", dim.where("ACTIVE_IND = 'Y'"))
    assert bucket_spec(spark, t) == (4, EMPLOYEE_KEY)
    assert spark.table(t).count() == dim.where("ACTIVE_IND = 'Y'").count()
    assert spark.table(t).join(dim.select(*EMPLOYEE_KEY).distinct(), EMPLOYEE_KEY).count() > 0


def test_read_deletes_finds_the_sibling_table(spark):
    import uuid

    from tierflow.sources.tables import read_deletes, read_source
    suffix = uuid.uuid4().hex[:8]
    live_db, del_db = "dbo", "del"
    for db in (live_db, del_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.createDataFrame([(1,)], "k int").write.saveAsTable(f"{live_db}.emp_{suffix}")
    spark.createDataFrame([(2,), (3,)], "k int").write.saveAsTable(f"{del_db}.emp_{suffix}")
    source = f"spark_catalog.{live_db}.emp_{suffix}"
    assert read_source(spark, source).count() == 1
    assert sorted(r.k for r in read_deletes(spark, source).collect()) == [2, 3]
