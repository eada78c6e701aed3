"""Hand-worked cases of the load semantics, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierflow.functions.timecols import ts_lit, utc
from tierflow.operators.audit import run_summary, step_metrics
from tierflow.operators.changes import latest_change_per_key, window_changes
from tierflow.operators.control import advance, next_windows, rewind, seed_control
from tierflow.operators.extract import extract
from tierflow.operators.enrich import department_top_salary, enrich, latest_department_names
from tierflow.operators.history import apply_history
from tierflow.plans import bronze
from tierflow.plans.silver import SilverRun, empty_dimension, load_silver
from tierflow.schemas import DEPARTMENT_SOURCE, EMPLOYEE_SOURCE, LOAD_CONTROL, STEP_METRICS
from tierflow.session import cut_lineage, workspace
from tierflow.sinks.tables import NOT_NULL_PROPERTY
from tierflow.sources.tables import delete_table_name

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def emp(employee_id, salary=100, at=T0, app=62, entity=1, dept=10, first="Ann"):
    """An employee change row with the 14 source columns."""
    return (employee_id, first, "Lee", f"e{employee_id}@example.com", "555-0100", "2001-01-01",
            "CLERK", salary, None, None, dept, at, app, entity)


def frame(spark, rows, schema=EMPLOYEE_SOURCE):
    return spark.createDataFrame(rows, schema)


def batch_of(spark, rows, deletes=()):
    live = frame(spark, rows)
    dels = frame(spark, list(deletes))
    changes = window_changes(live, dels, ts_lit("2000-01-01"), ts_lit("2100-01-01"))
    depts = frame(spark, [(10, "Sales", None, 1, T0, 62, 1)], DEPARTMENT_SOURCE)
    return enrich(latest_change_per_key(changes.where("EMPLOYEE_ID IS NOT NULL")),
                  department_top_salary(live), latest_department_names(depts))


def test_golden_history(spark):
    t1, t2, t3 = (dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (2, 3, 4))
    dim = empty_dimension(spark)
    for now, rows in ((t1, [emp(1, 100), emp(2, 200)]), (t2, [emp(1, 150), emp(3, 300)]), (t3, [emp(1, 150)])):
        dim = apply_history(dim, batch_of(spark, rows), now, "golden").dimension
        dim = cut_lineage(dim)
    got = sorted((r.EMP_DEPT_ID, r.EMPLOYEE_ID, r.SALARY, r.ACTIVE_IND, r.EFFECT_START_DT, r.EFFECT_END_DT)
                 for r in dim.collect())
    naive = [t.replace(tzinfo=None) for t in (t1, t2, t3)]
    assert got == [(1, 1, 100, "N", naive[0], naive[1]), (2, 2, 200, "Y", naive[0], None),
                   (3, 1, 150, "N", naive[1], naive[2]), (4, 3, 300, "Y", naive[1], None),
                   (5, 1, 150, "Y", naive[2], None)]


def test_change_detection_skips_identical_batch(spark):
    t1, t2 = (dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (2, 3))
    dim = apply_history(empty_dimension(spark), batch_of(spark, [emp(1, 100)]), t1, "x").dimension.cache()
    again = apply_history(dim, batch_of(spark, [emp(1, 100)]), t2, "x", compare=["SALARY"])
    assert again.counts["skipped"] == 1 and again.dimension.count() == 1


def test_tombstone_versions_and_delete_flag(spark):
    t1, t2 = (dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (2, 3))
    dim = apply_history(empty_dimension(spark), batch_of(spark, [emp(1, 100)]), t1, "x").dimension.cache()
    tomb = batch_of(spark, [], deletes=[emp(1, 100, at=T0 + dt.timedelta(days=1))])
    kept = apply_history(dim, tomb, t2, "x").dimension
    assert kept.where("ACTIVE_IND = 'Y'").count() == 1 and kept.count() == 2
    closed = apply_history(dim, tomb, t2, "x", delete_flag=True)
    assert closed.dimension.where("ACTIVE_IND = 'Y'").count() == 0 and closed.dimension.count() == 1
    assert closed.counts["closed_deleted"] == 1


def test_latest_row_rules(spark):
    # The same key twice at one instant: the tombstone wins; otherwise the higher salary wins.
    rows = [emp(1, 100), emp(1, 300), emp(2, 50), emp(2, None)]
    changes = window_changes(frame(spark, rows), frame(spark, [emp(1, 10)]), ts_lit("2000-01-01"),
                             ts_lit("2100-01-01"))
    got = {r.EMPLOYEE_ID: (r.SALARY, r.IS_DELETED, r.candidates)
           for r in latest_change_per_key(changes, count_as="candidates").collect()}
    assert got == {1: (10, "Y", 3), 2: (50, "N", 2)}


def test_top_salary_comes_from_the_whole_feed(spark):
    live = frame(spark, [emp(1, 100), emp(2, 900, at=T0 - dt.timedelta(days=400)), emp(3, 5, dept=None),
                         emp(4, 7, dept=99)])
    changes = window_changes(live, None, ts_lit("2023-12-31"), ts_lit("2100-01-01"))
    depts = frame(spark, [(10, "Sales", None, 1, T0, 62, 1), (10, "SALES ", None, 1, T0 - dt.timedelta(1), 62, 1)],
                  DEPARTMENT_SOURCE)
    got = {r.EMPLOYEE_ID: (r.MAX_SALARY, r.DEPARTMENT_NAME) for r in
           enrich(latest_change_per_key(changes), department_top_salary(live), latest_department_names(depts)).collect()}
    assert got == {1: (900, "Sales"), 3: (None, None), 4: (7, None)}


def test_one_employee_id_in_two_entities(spark):
    b = batch_of(spark, [emp(1, 100, entity=1), emp(1, 200, entity=2)])
    dim = apply_history(empty_dimension(spark), b, T0, "x").dimension
    assert dim.where("ACTIVE_IND = 'Y'").count() == 2


def test_window_bounds_are_inclusive(spark):
    s, e = T0, T0 + dt.timedelta(days=1)
    us = dt.timedelta(microseconds=1)
    rows = [emp(i, at=t) for i, t in enumerate([s, e, s - us, e + us, None])]
    live = frame(spark, rows)
    both = {r.EMPLOYEE_ID for r in window_changes(live, None, ts_lit(s), ts_lit(e)).collect()}
    right = {r.EMPLOYEE_ID for r in window_changes(live, None, ts_lit(s), ts_lit(e), closed="right").collect()}
    assert both == {0, 1} and right == {1}


def control_rows(spark, rows):
    return spark.createDataFrame([(n, st, s, e, T0.date(), "SYSTEM", T0.date(), "SYSTEM", a, en)
                                  for n, st, s, e, a, en in rows], LOAD_CONTROL)


def test_only_succeeded_rows_advance_and_failed_windows_replay(spark):
    now = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    c = control_rows(spark, [("t_a", "SUCCEEDED", T0, T0 + dt.timedelta(1), 1, 1),
                             ("t_b", "FAILED", T0, T0 + dt.timedelta(1), 1, 2),
                             ("t_c", "RUNNING", T0, T0 + dt.timedelta(1), 1, 3)])
    got = {r.JOB_NAME: (r.INCR_START_DATE, r.INCR_END_DATE) for r in advance(c, ts_lit(now)).collect()}
    day = (T0 + dt.timedelta(1)).replace(tzinfo=None)
    assert got["t_a"] == (day, now.replace(tzinfo=None))
    assert got["t_b"] == got["t_c"] == (T0.replace(tzinfo=None), day)
    replay = {r.JOB_NAME: r.replay for r in next_windows(c, ts_lit(now)).collect()}
    assert replay == {"t_a": False, "t_b": True, "t_c": True}


def test_seed_then_rewind_then_advance(spark):
    now = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    tenants = frame(spark, [emp(1, entity=1), emp(2, entity=1), emp(3, entity=2)])
    seeded = seed_control(tenants, "stage_employee_", ts_lit(now))
    assert sorted(r.JOB_NAME for r in seeded.collect()) == ["stage_employee_a62_e1", "stage_employee_a62_e2"]
    back = rewind(seeded, ts_lit(now - dt.timedelta(days=365)))
    later = now + dt.timedelta(days=1)
    w = advance(back, ts_lit(later)).collect()
    assert all(r.INCR_START_DATE == (now - dt.timedelta(days=365)).replace(tzinfo=None) for r in w)


def test_delete_table_name():
    assert delete_table_name("src.dbo.sandbox") == "src.del.sandbox"
    assert delete_table_name("dbo_x.dbo.dbo_y") == "dbo_x.del.dbo_y"
    with pytest.raises(ValueError):
        delete_table_name("src.live.sandbox")


def bronze_workspace(spark, control):
    ws = workspace(spark)
    bronze.setup_tables(spark, ws)
    bronze.write_control(spark, ws, control)
    return ws


def test_bronze_replaces_exactly_the_loaded_tenants(spark):
    w0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    now = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    ctrl = control_rows(spark, [("stage_employee_a62_e1", "SUCCEEDED", w0, w0, 62, 1),
                                ("stage_employee_a62_e2", "SUCCEEDED", w0, w0, 62, 2)])
    ws = bronze_workspace(spark, ctrl)
    live = frame(spark, [emp(1, entity=1), emp(2, entity=2), emp(2, entity=2)])
    dels = frame(spark, [emp(2, entity=2)])
    first = bronze.load_bronze(spark, ws, bronze.EMPLOYEES, live, dels, bronze.BronzeRun(now))
    # Live and delete copies of one row stay once per flag; exact repeats collapse.
    assert sorted((r.ENTITY_ID, r.IS_DELETED) for r in first.collect()) == [(1, "N"), (2, "N"), (2, "Y")]
    stats = spark.table(ws.table("load_stats")).collect()
    assert sorted((r.TASK_NAME, r.INS_RECORD, r.DEL_RECORD) for r in stats) == [
        ("stage_employee_a62_e1", 1, 0), ("stage_employee_a62_e2", 2, 0)]
    # The next window of entity 1 is empty: its partition must be emptied, entity 2 kept.
    only_e2 = control_rows(spark, [("stage_employee_a62_e1", "SUCCEEDED", now, now, 62, 1)])
    bronze.write_control(spark, ws, only_e2)
    later = now + dt.timedelta(days=1)
    bronze.load_bronze(spark, ws, bronze.EMPLOYEES, frame(spark, [emp(5, entity=1, at=T0)]), None,
                       bronze.BronzeRun(later, delete_feed=False))
    left = spark.table(ws.table("bronze_employees")).collect()
    assert sorted((r.ENTITY_ID, r.IS_DELETED) for r in left) == [(2, "N"), (2, "Y")]
    status = {r.JOB_NAME: r.LAST_JOB_STATUS for r in spark.table(ws.table("load_control")).collect()}
    assert status == {"stage_employee_a62_e1": "SUCCEEDED"}


def test_bronze_repeats_stay_without_delete_feed(spark):
    w0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    ctrl = control_rows(spark, [("stage_employee_a62_e1", "SUCCEEDED", w0, w0, 62, 1)])
    ws = bronze_workspace(spark, ctrl)
    out = bronze.load_bronze(spark, ws, bronze.EMPLOYEES, frame(spark, [emp(1), emp(1)]), frame(spark, [emp(1)]),
                             bronze.BronzeRun(dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc), delete_feed=False))
    assert [r.IS_DELETED for r in out.collect()] == ["N", "N"]


def test_bronze_without_control_row_raises(spark):
    ctrl = control_rows(spark, [("stage_department_a62_e1", "SUCCEEDED", T0, T0, 62, 1)])
    ws = bronze_workspace(spark, ctrl)
    with pytest.raises(ValueError):
        bronze.load_bronze(spark, ws, bronze.EMPLOYEES, frame(spark, [emp(1)]), None,
                           bronze.BronzeRun(dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)))
    assert spark.table(ws.table("bronze_employees")).count() == 0


@pytest.mark.parametrize("spark_error", [True, False])
def test_bronze_failure_marks_failed_records_error_and_reraises(spark, spark_error, monkeypatch):
    w0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    ctrl = control_rows(spark, [("stage_employee_a62_e1", "SUCCEEDED", w0, w0, 62, 1)])
    ws = bronze_workspace(spark, ctrl)
    # A made-up message with quotes and a line break, as real error texts carry.
    message = 'it\'s a "quoted"\nsecond line'
    live = frame(spark, [emp(1)])
    if spark_error:
        live = live.withColumn("SALARY", F.when(F.lit(True), F.raise_error(F.lit(message))).cast("int"))
    else:
        def boom(*args, **kwargs):
            raise RuntimeError(message)
        monkeypatch.setattr(bronze, "write_batch", boom)
    with pytest.raises(Exception):
        bronze.load_bronze(spark, ws, bronze.EMPLOYEES, live, None,
                           bronze.BronzeRun(dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)))
    status = {r.JOB_NAME: r.LAST_JOB_STATUS for r in spark.table(ws.table("load_control")).collect()}
    assert status == {"stage_employee_a62_e1": "FAILED"}
    err = spark.table(ws.table("load_errors")).collect()
    assert len(err) == 1 and message in err[0].ERROR_DESC
    assert (err[0].ERROR_CODE is not None) == spark_error
    # The failed window is replayed: the next run keeps the advanced window.
    w = next_windows(spark.table(ws.table("load_control")), ts_lit("2024-07-01")).collect()[0]
    assert w.replay and w.window_start == w0.replace(tzinfo=None)


def test_summary_orders_steps_across_a_repeated_hour(spark):
    # 05:50 UTC is 01:50 EDT; 06:10 UTC is 01:10 EST, later although its wall text is smaller.
    a = dt.datetime(2024, 11, 3, 5, 50, tzinfo=dt.timezone.utc)
    b = dt.datetime(2024, 11, 3, 6, 10, tzinfo=dt.timezone.utc)
    steps = step_metrics(spark, [dict(start=a, end=a), dict(start=b, end=b)], "1", "job", "t")
    r = run_summary(steps).collect()[0]
    assert (r.INCR_START_DATE, r.INCR_END_DATE) == ("2024-11-03 01:50:00", "2024-11-03 01:10:00")


def test_summary_from_text_takes_earlier_instant(spark):
    rows = [(1, 0, 0, 0, 0, "1", "job", "t", "2024-11-03 01:30:00", "2024-11-03 01:30:00", 1.0),
            (2, 0, 0, 0, 0, "1", "job", "t", "2024-11-03 01:10:00", "2024-11-03 02:10:00", 2.0)]
    r = run_summary(spark.createDataFrame(rows, STEP_METRICS)).collect()[0]
    assert (r.num_affected_rows, r.duration) == (3, 3.0)
    assert (r.INCR_START_DATE, r.INCR_END_DATE) == ("2024-11-03 01:10:00", "2024-11-03 02:10:00")


def test_silver_load_quarantines_null_keys_and_reports_steps(spark):
    ws = workspace(spark)
    live = frame(spark, [emp(1), emp(None), emp(2)])
    b = batch_of(spark, [emp(1), emp(2)])
    run = SilverRun(utc("2000-01-01"), utc("2100-01-01"), utc("2024-06-01"))
    q = window_changes(live, None, ts_lit("2000-01-01"), ts_lit("2100-01-01")).where("EMPLOYEE_ID IS NULL")
    res = load_silver(spark, ws, empty_dimension(spark), b, run, q)
    assert spark.table(ws.table("emp_dept_quarantine")).count() == 1
    steps = res.steps.collect()
    assert [s.num_inserted_rows for s in steps] == [0, 0, 2]
    assert res.summary.collect()[0].num_inserted_rows == 2


def test_tenant_not_null_constraint_rejects_later_writes(spark):
    from tierflow.plans.history_reports import tenant_blockers
    from tierflow.schemas import EMP_DIMENSION
    from tierflow.sinks.tables import not_null_columns, replace_contents, set_not_null
    ws = workspace(spark)
    t = ws.table("emp_dept")
    dim = apply_history(empty_dimension(spark), batch_of(spark, [emp(1)]), T0, "x").dimension
    replace_contents(spark, ws, t, "emp_dept", dim)
    assert tenant_blockers(spark.table(t)).count() == 0
    set_not_null(spark, t, ["APP_ID", "ENTITY_ID"])
    assert not_null_columns(spark, t) == ["APP_ID", "ENTITY_ID"]
    bad = spark.table(t).withColumn("APP_ID", F.lit(None).cast("int")).select(*EMP_DIMENSION.fieldNames())
    with pytest.raises(Exception):
        replace_contents(spark, ws, t, "emp_dept", bad)
    assert spark.table(t).where("APP_ID IS NULL").count() == 0


def test_not_null_is_refused_while_rows_block_it(spark, sf0001):
    from tierflow.sinks.tables import not_null_columns, replace_contents, set_not_null
    from tierflow.sources.tables import read_table
    ws = workspace(spark)
    t = ws.table("emp_dept")
    replace_contents(spark, ws, t, "emp_dept", read_table(spark, sf0001, "emp_history"))
    with pytest.raises(ValueError):
        set_not_null(spark, t, ["APP_ID", "ENTITY_ID"])
    assert not_null_columns(spark, t) == []


def test_summary_tolerates_malformed_step_times(spark):
    # A made-up malformed wall time next to a valid one.
    rows = [(1, 0, 0, 0, 0, "1", "job", "t", "03/11/2024 10:00", "2024-11-03 02:10:00", 1.0),
            (2, 0, 0, 0, 0, "1", "job", "t", "2024-11-03 01:10:00", "not a time", 2.0)]
    r = run_summary(spark.createDataFrame(rows, STEP_METRICS)).collect()[0]
    assert (r.INCR_START_DATE, r.INCR_END_DATE, r.num_affected_rows) == ("2024-11-03 01:10:00", "2024-11-03 02:10:00", 3)


def test_step_metrics_report_skipped_and_deleted_keys(spark):
    t1, t2 = (dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (2, 3))
    ws = workspace(spark)
    first = load_silver(spark, ws, empty_dimension(spark), batch_of(spark, [emp(1, 100), emp(2, 200)]),
                        SilverRun(t1, t1, t1))
    dim = spark.table(first.dimension)
    same = load_silver(spark, ws, dim, batch_of(spark, [emp(1, 100), emp(2, 250)]),
                       SilverRun(t2, t2, t2, compare=["SALARY"]))
    steps = same.steps.collect()
    assert (steps[0].num_updated_rows, steps[1].num_inserted_rows, steps[1].rejected_rows) == (1, 1, 1)
    dim = spark.table(same.dimension)
    t3 = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    gone = load_silver(spark, ws, dim, batch_of(spark, [], deletes=[emp(1, 100, at=T0 + dt.timedelta(days=2))]),
                       SilverRun(t3, t3, t3, delete_flag=True))
    steps = gone.steps.collect()
    assert (steps[0].num_deleted_rows, steps[0].num_updated_rows, steps[1].num_inserted_rows) == (1, 1, 0)
    assert spark.table(gone.dimension).where("EMPLOYEE_ID = 1 AND ACTIVE_IND = 'Y'").count() == 0


def test_deletion_closes_a_version_with_equal_values(spark):
    t1, t2 = (dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (2, 3))
    dim = apply_history(empty_dimension(spark), batch_of(spark, [emp(1, 100)]), t1, "x").dimension.cache()
    tomb = batch_of(spark, [], deletes=[emp(1, 100, at=T0 + dt.timedelta(days=1))])
    closed = apply_history(dim, tomb, t2, "x", compare=["SALARY"], delete_flag=True)
    assert closed.dimension.where("ACTIVE_IND = 'Y'").count() == 0 and closed.counts["closed_deleted"] == 1


def test_window_ending_in_a_repeated_hour_loads_every_row(spark, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "US/Eastern")
    time.tzset()
    try:
        end = dt.datetime(2024, 11, 3, 6, 30, tzinfo=dt.timezone.utc)
        windows = spark.range(1).select(F.lit(62).alias("APP_ID"), F.lit(1).alias("ENTITY_ID"), ts_lit("2024-11-01").alias("window_start"),
                                        ts_lit("2024-11-03 06:30:00").alias("window_end"))
        rows = frame(spark, [emp(1, at=end - dt.timedelta(minutes=20)), emp(2, at=end + dt.timedelta(minutes=1))])
        assert [r.EMPLOYEE_ID for r in extract(rows, windows, ["EMPLOYEE_ID"]).collect()] == [1]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_error_details_are_short_and_exact(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_bytes(b"not a table at all")
    with pytest.raises(Exception) as corrupt:
        spark.read.schema("a int").parquet(str(tmp_path)).collect()
    code, message = bronze.error_details(corrupt.value)
    assert code and len(message) < 1000 and "\tat " not in message
    with pytest.raises(Exception) as java:
        spark.sparkContext._jvm.java.lang.Integer.parseInt("x")
    assert bronze.error_details(java.value) == (None, 'For input string: "x"')
    assert bronze.error_details(ValueError("plain")) == (None, "plain")


def test_tenant_writes_keep_not_null(spark):
    from tierflow.sinks.tables import write_tenants
    ws = bronze_workspace(spark, control_rows(spark, []))
    table = ws.table("bronze_employees")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{NOT_NULL_PROPERTY}' = 'EMPLOYEE_ID')")
    bad = spark.createDataFrame([], spark.table(table).schema).unionByName(
        spark.range(1).select(F.lit(62).alias("APP_ID"), F.lit(1).alias("ENTITY_ID")), allowMissingColumns=True)
    with pytest.raises(Exception):
        write_tenants(spark, table, bad, ws.path("refused"))
    assert spark.table(table).count() == 0
