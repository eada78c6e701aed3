"""History loads against their check SQL, and the laws of type-2 history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from tierflow.plans import silver, silver_sql


@pytest.mark.parametrize("name", ["two_load_history", "silver_emp_dept_load",
                                  "scd2_change_detection", "scd2_close_deleted",
                                  "silver_truncate_reload"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_load_matches_check_sql(spark, folder, name):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(silver, name)(spark, data_dir)
    want = duck(data_dir, getattr(silver_sql, name.upper() + "_SQL"))
    assert_same_rows(got, want)


def test_two_loads_leave_one_active_row_per_key(spark, sf0001):
    dim = silver.two_load_history(spark, sf0001)
    per_key = dim.groupBy("APP_ID", "ENTITY_ID", "EMPLOYEE_ID").agg(
        F.count_if(F.col("ACTIVE_IND") == "Y").alias("a"))
    assert per_key.where("a <> 1").count() == 0
    assert dim.select("EMP_DEPT_ID").distinct().count() == dim.count()


def test_change_detection_replay_adds_nothing(spark, sf0001):
    from tierflow.functions.timecols import utc
    from tierflow.schemas import COMPARED_COLUMNS
    from tierflow.session import workspace
    from tierflow.sources.tables import read_table
    ws = workspace(spark)
    run = silver.SilverRun(utc("2024-01-01"), utc("2024-07-01"), utc("2025-06-01"),
                           compare=COMPARED_COLUMNS)
    first = silver.run_window_load(spark, sf0001, ws, read_table(spark, sf0001, "emp_history"), run)
    n1 = spark.table(first.dimension).count()
    later = silver.SilverRun(run.start, run.end, utc("2025-07-01"), compare=COMPARED_COLUMNS)
    second = silver.run_window_load(spark, sf0001, ws, spark.table(first.dimension), later)
    assert spark.table(second.dimension).count() == n1
    assert second.counts["skipped"] == second.counts["batch_keys"]
