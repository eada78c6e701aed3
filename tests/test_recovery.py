"""Failures between source, bronze and history: nothing is lost, nothing is applied twice, other tenants are loaded."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F
from test_plans import plan_of

from tierflow.operators import periods
from tierflow.operators.enrich import stored_top_salaries
from tierflow.operators.periods import merge_equal
from tierflow.plans import bronze, delta_export, incremental, named_sources, source_time, source_time_sql
from tierflow.plans.silver import DIMENSION, QUARANTINE, empty_dimension, enriched_batch
from tierflow.schemas import DEPARTMENT_SOURCE, EMPLOYEE_SOURCE, LOAD_CONTROL
from tierflow.session import warehouse_root, workspace
from tierflow.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def day(number: int) -> dt.datetime:
    return T0 + dt.timedelta(days=number)


def employees(spark, rows):
    """Change rows from (employee, entity, day, salary); the other values are made up."""
    return spark.createDataFrame([(key, "Ann", "Lee", None, None, None, "CLERK", salary, None, None, 10, day(at), 62, entity)
                                  for key, entity, at, salary in rows], EMPLOYEE_SOURCE)


@pytest.fixture
def ws(spark):
    found = workspace(spark)
    control = [(f"stage_employee_a62_e{entity}", "SUCCEEDED", T0, T0, T0.date(), "x", T0.date(), "x", 62, entity) for entity in (1, 2, 3)]
    incremental.prepare_tables(spark, found, spark.createDataFrame(control, LOAD_CONTROL), empty_dimension(spark))
    return found


@pytest.fixture
def departments(spark):
    return spark.createDataFrame([(10, "Sales", None, 1, T0, 62, entity) for entity in (1, 2, 3)], DEPARTMENT_SOURCE)


def active(spark, ws):
    rows = spark.table(ws.table(DIMENSION)).where("ACTIVE_IND = 'Y'").collect()
    return sorted((row["EMPLOYEE_ID"], row["SALARY"], row["EFFECT_START_DT"].day) for row in rows)


def test_a_failed_history_load_loses_no_change(spark, ws, departments):
    live = employees(spark, [(1, 1, 1, 100), (2, 1, 3, 200), (None, 1, 3, 1), (3, 2, 5, 300), (2, 1, 5, 250)])
    incremental.load_changes(spark, ws, live, None, departments, day(2))
    down = departments.withColumn("DEPARTMENT_NAME", F.raise_error(F.lit("names can't be read")).cast("string"))
    with pytest.raises(Exception, match="names can't be read"):
        incremental.load_changes(spark, ws, live, None, down, day(4))
    assert active(spark, ws) == [(1, 100, 3)]
    assert {row["TASK_NAME"] for row in spark.table(ws.table("load_errors")).collect()} == {"silver_emp_dept_load"}
    incremental.load_changes(spark, ws, live, None, departments, day(6))
    assert active(spark, ws) == [(1, 100, 3), (2, 250, 7), (3, 300, 7)]
    assert spark.table(ws.table(DIMENSION)).count() == 3 and spark.table(ws.table(QUARANTINE)).count() == 1
    assert incremental.apply_pending(spark, ws, live, departments, day(7)) is None


def test_a_batch_published_before_a_stop_is_not_applied_again(spark, ws, departments, monkeypatch):
    live = employees(spark, [(1, 1, 1, 100)])
    write = incremental.append_rows

    def stops(spark, table, rows, *rest):
        if rows[0][-1] is True:
            raise KeyboardInterrupt
        write(spark, table, rows, *rest)
    monkeypatch.setattr(incremental, "append_rows", stops)
    with pytest.raises(KeyboardInterrupt):
        incremental.load_changes(spark, ws, live, None, departments, day(2))
    monkeypatch.undo()
    assert incremental.pending_batches(spark, ws).isEmpty()
    assert incremental.apply_pending(spark, ws, live, departments, day(3)) is None
    assert active(spark, ws) == [(1, 100, 3)]


def test_one_tenants_failure_leaves_the_others_loaded(spark, ws, departments):
    live = employees(spark, [(1, 1, 1, 100), (2, 2, 1, 200), (3, 3, 1, 300)])
    down = live.withColumn("EMAIL", F.when(F.col("ENTITY_ID") == 2, F.raise_error(F.lit("no answer"))).cast("string"))
    with pytest.raises(Exception, match="no answer") as failure:
        incremental.load_changes(spark, ws, down, None, departments, day(2))
    assert "62/2" in failure.value.__notes__[0]
    assert [row[0] for row in active(spark, ws)] == [1, 3]
    status = {row["ENTITY_ID"]: row["LAST_JOB_STATUS"] for row in spark.table(ws.table("load_control")).collect()}
    assert status == {1: "SUCCEEDED", 2: "FAILED", 3: "SUCCEEDED"}
    assert [row["ENTITY_ID"] for row in spark.table(ws.table("load_errors")).collect()] == [2]
    statistics = spark.table(ws.table("load_stats"))
    before = statistics.count()
    incremental.load_changes(spark, ws, live, None, departments, day(9), task="stage_employee_a62_e2")
    assert [row[0] for row in active(spark, ws)] == [1, 2, 3] and statistics.count() == before + 1
    # The retry reads the window that failed, not one up to its own time.
    ends = {row["ENTITY_ID"]: row["INCR_END_DATE"].day for row in spark.table(ws.table("load_control")).collect()}
    assert ends == {1: 3, 2: 3, 3: 3}
    assert spark.table(ws.table(bronze.EMPLOYEES.bronze_table)).count() == 3


def test_named_sources_are_matched_by_column_name(spark, ws):
    live = employees(spark, [(1, 1, 1, 100)]).drop("PHONE_NUMBER")
    tables = {"hr_dev.dbo.employees_a62": live.select(*[F.col(c).cast("string").alias(c.lower()) for c in reversed(live.columns)]),
              "hr_dev.del.employees_a62": employees(spark, [(2, 2, 1, 200)]).withColumn("NOTE", F.lit("x"))}
    asked = []

    def read(_, name):
        asked.append(name)
        return tables[name]
    found = named_sources.load_applications(spark, ws, "dev", [62], bronze.BronzeRun(day(5)), read).collect()
    assert sorted((row["TRGT_TABLE"], row["EMPLOYEE_ID"], row["SALARY"], row["IS_DELETED"]) for row in found) == [
        ("hr_dev.stage_a62.employees", 1, 100, "N"), ("hr_dev.stage_a62.employees", 2, 200, "Y")]
    differences = {row["SOURCE"]: (row["MISSING"], row["EXTRA"]) for row in spark.table(ws.table("source_differences")).collect()}
    assert asked == list(tables) and differences == {asked[0]: (["PHONE_NUMBER"], []), asked[1]: ([], ["NOTE"])}


def test_equal_periods_merge_across_months(spark):
    rows = [(1, day(0), day(20), "a"), (1, day(20), day(50), "a"), (1, day(50), day(90), "a"), (1, day(90), day(91), None),
            (1, day(91), day(95), None), (1, day(96), None, None), (2, day(50), None, "a")]
    found = merge_equal(spark.createDataFrame(rows, "k int, s timestamp, e timestamp, v string"), ["k"], "s", "e", ["v"]).collect()
    found = sorted((k, v or "", (s - T0.replace(tzinfo=None)).days, e and (e - T0.replace(tzinfo=None)).days) for k, s, e, v in found)
    assert found == [(1, "", 90, 95), (1, "", 96, None), (1, "a", 0, 90), (2, "a", 50, None)]


def test_a_run_of_equal_periods_ends_with_its_last_one(spark):
    rows = [(1, day(0), day(40), "a"), (1, day(40), day(80), "a"), (1, day(80), day(120), "a"), (2, day(0), day(5), "b"), (2, day(5), None, "b")]
    found = merge_equal(spark.createDataFrame(rows, "k int, s timestamp, e timestamp, v string"), ["k"], "s", "e", ["v"]).collect()
    assert sorted((k, (s - T0.replace(tzinfo=None)).days, e and (e - T0.replace(tzinfo=None)).days) for k, s, e, _ in found) == [(1, 0, 120), (2, 0, None)]


def test_employee_periods_are_found_without_storing_rows(spark, monkeypatch):
    monkeypatch.setattr(source_time, "cut_lineage", None)
    live = employees(spark, [(1, 1, 1, 100), (1, 1, 40, 200), (1, 1, 40, 200)])
    found = source_time.employee_periods(live, employees(spark, [(1, 1, 90, 0)])).collect()
    assert sorted((row["SALARY"], row["VALID_FROM"] < row["VALID_TO"]) for row in found) == [(100, True), (200, True)]


class Settings:
    """Stands in for a session of which only the settings are read."""

    def __init__(self, **values):
        self.conf = {key.replace("_", "."): value for key, value in values.items()}


def test_a_cluster_needs_a_shared_folder():
    assert warehouse_root(Settings(spark_master="yarn", spark_sql_warehouse_dir="file:/shared/warehouse")) == "file:/shared/warehouse/tierflow"
    assert warehouse_root(Settings(spark_master="spark://head:7077", spark_sql_warehouse_dir="/shared/warehouse/")) == "/shared/warehouse/tierflow"
    assert warehouse_root(Settings(spark_master="yarn", spark_sql_warehouse_dir="hdfs:/warehouse")) == "hdfs:/warehouse/tierflow"
    assert warehouse_root(Settings(spark_master="local[8]", spark_sql_warehouse_dir="/tmp/w")) == "/tmp/w/tierflow"


def test_stored_top_salaries_stand_for_the_whole_feed(spark, sf0001):
    live, changes, departments = (read_table(spark, sf0001, name) for name in ("employee_feed", "employee_deletes", "department_feed"))
    changes = changes.where("EMPLOYEE_ID is not null").withColumn("IS_DELETED", F.lit("Y"))
    stored = enriched_batch(changes, stored_top_salaries(live), departments)
    plan = plan_of(stored)
    assert "employee_deletes" in plan and "employee_feed" not in plan, plan
    columns = ["APP_ID", "ENTITY_ID", "EMPLOYEE_ID", "DEPARTMENT_ID", "MAX_SALARY", "DEPARTMENT_NAME"]
    found = stored.select(*columns).collect()
    assert found and sorted(map(str, found)) == sorted(map(str, enriched_batch(changes, live, departments).select(*columns).collect()))


def test_exports_follow_each_other(spark, ws, departments):
    incremental.load_changes(spark, ws, employees(spark, [(1, 1, 1, 100), (2, 1, 1, 200)]), None, departments, day(2))
    dim = spark.table(ws.table(DIMENSION))
    with pytest.raises(ValueError):
        delta_export.export_changes(spark, ws, dim, day(3))
    first = delta_export.export_changes(spark, ws, dim, day(3), T0).collect()
    assert sorted((row["EMPLOYEE_ID"], row["operation"]) for row in first) == [(1, "insert"), (2, "insert")]
    incremental.load_changes(spark, ws, employees(spark, [(1, 1, 4, 150)]), None, departments, day(5))
    second = delta_export.export_changes(spark, ws, spark.table(ws.table(DIMENSION)), day(6)).collect()
    assert [(row["EMPLOYEE_ID"], row["operation"], row["changed"]) for row in second] == [(1, "update", ["SALARY", "MAX_SALARY"])]


def test_histories_of_few_changes_are_moved_once(spark, sf0001):
    plan = plan_of(source_time.employee_valid_time_history(spark, sf0001))
    assert plan.count("Arguments: hashpartitioning") == 1 and "SortMergeJoin" not in plan, plan


def test_busy_employees_have_the_same_history(spark, sf0001, odd, monkeypatch):
    monkeypatch.setattr(periods, "BUSY_ROWS", 5)
    for folder in (sf0001, odd):
        found = source_time.employee_valid_time_history(spark, folder)
        assert "Union" in plan_of(found)
        assert_same_rows(found, duck(folder, source_time_sql.EMPLOYEE_VALID_TIME_HISTORY_SQL))
