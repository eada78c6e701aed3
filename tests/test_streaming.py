"""Streaming loads: final results against check SQL, independent of batch boundaries."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from tierflow.session import workspace
from tierflow.streaming import jobs, streaming_sql


def split_copy(src: str, tables: list[str], parts: int) -> str:
    """Copy tables into a new folder as several files each, rows shuffled across files."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in tables:
        tbl = pq.read_table(f"{src}/{t}.parquet")
        n = tbl.num_rows
        for i in range(parts):
            idx = [j for j in range(n) if (j * 7919) % parts == i][::-1]
            pq.write_table(tbl.take(idx), f"{out}/{t}-{i:02d}.parquet")
    return out


def test_bronze_stream_matches_check_sql(spark, sf001):
    got = jobs.stream_bronze_changes(spark, sf001).drop("INGESTION_TIME")
    assert_same_rows(got, duck(sf001, streaming_sql.STREAM_BRONZE_CHANGES_ROWS_SQL))


def test_latest_per_key_stream_matches_check_sql(spark, sf001):
    assert_same_rows(jobs.stream_latest_per_key(spark, sf001), duck(sf001, streaming_sql.STREAM_LATEST_PER_KEY_SQL))


def test_log_stream_matches_check_sql(spark, odd):
    assert_same_rows(jobs.stream_log_ingest(spark, odd), duck(odd, streaming_sql.STREAM_LOG_INGEST_SQL))


def test_log_streams_remember_only_their_own_lines(spark, odd):
    ws = workspace(spark)
    kept = []
    for query in jobs.start_log_ingest(spark, odd, ws.path("good"), ws.path("bad"), ws.path("ck")):
        query.awaitTermination()
        kept.append(max(progress["stateOperators"][0]["numRowsTotal"] for progress in query.recentProgress))
    assert kept == [spark.read.parquet(ws.path(name)).count() for name in ("good", "bad")]


@pytest.mark.parametrize("parts", [3, 5])
def test_streams_do_not_depend_on_batches(spark, odd, parts):
    src = split_copy(odd, ["employee_feed", "employee_deletes", "log_lines"], parts)
    ws = workspace(spark)
    q = jobs.start_latest_per_key(spark, src, ws.path("cur"), ws.path("ck1"), max_files=1)
    q.awaitTermination()
    assert_same_rows(jobs.current_state(spark, ws.path("cur")), duck(odd, streaming_sql.STREAM_LATEST_PER_KEY_SQL))
    q = jobs.start_bronze_changes(spark, src, ws.path("bronze"), ws.path("ck2"), max_files=1)
    q.awaitTermination()
    got = spark.read.parquet(ws.path("bronze")).drop("INGESTION_TIME")
    assert_same_rows(got.select(*[c for c in got.columns]),
                     duck(odd, streaming_sql.STREAM_BRONZE_CHANGES_ROWS_SQL))


def test_latest_upsert_is_idempotent(spark, sf0001):
    from tierflow.operators.changes import flag_changes
    from tierflow.schemas import EMPLOYEE_COLUMNS
    from tierflow.sources.tables import read_table
    ws = workspace(spark)
    batch = flag_changes(read_table(spark, sf0001, "employee_feed"), read_table(spark, sf0001, "employee_deletes"),
                         EMPLOYEE_COLUMNS)
    jobs.upsert_latest(batch, ws.path("st"))
    first = sorted(jobs.current_state(spark, ws.path("st")).collect())
    jobs.upsert_latest(batch, ws.path("st"))
    assert sorted(jobs.current_state(spark, ws.path("st")).collect()) == first


def test_scd2_stream_keeps_one_active_row_per_batch_key(spark, sf0001):
    dim = jobs.stream_scd2_history(spark, sf0001)
    new = dim.where(F.col("CREATED_BY") == "stream_scd2_history")
    per_key = new.groupBy("APP_ID", "ENTITY_ID", "EMPLOYEE_ID").agg(
        F.count_if(F.col("ACTIVE_IND") == "Y").alias("a"))
    assert per_key.count() > 0 and per_key.where("a <> 1").count() == 0
    assert dim.select("EMP_DEPT_ID").distinct().count() == dim.count()


def test_history_batch_replay_is_skipped(spark, sf0001):
    import datetime as dt

    from tierflow.operators.changes import flag_changes
    from tierflow.plans.silver import DIMENSION
    from tierflow.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_KEY
    from tierflow.sinks.tables import replace_bucketed
    from tierflow.sources.tables import read_table
    ws = workspace(spark)
    table = ws.table(DIMENSION)
    replace_bucketed(spark, ws, table, DIMENSION, [read_table(spark, sf0001, "emp_history")], EMPLOYEE_KEY)
    live = read_table(spark, sf0001, "employee_feed")
    batch = flag_changes(live.limit(50), None, EMPLOYEE_COLUMNS)
    deps = read_table(spark, sf0001, "department_feed")
    now = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    jobs.apply_history_batch(spark, ws, batch, 7, live, deps, "s", now)
    after_first = spark.table(table).count()
    jobs.apply_history_batch(spark, ws, batch, 7, live, deps, "s", now)
    assert spark.table(table).count() == after_first
    jobs.apply_history_batch(spark, ws, batch, 8, live, deps, "s", now + dt.timedelta(days=1))
    assert spark.table(table).count() > after_first


def test_streams_read_tables_stored_as_folders(spark, odd):
    # The same tables, each stored as a folder of part files.
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ["employee_feed", "employee_deletes", "log_lines"]:
        spark.read.parquet(f"{odd}/{t}.parquet").repartition(3).write.parquet(f"{folder}/{t}.parquet")
    assert_same_rows(jobs.stream_latest_per_key(spark, folder), duck(odd, streaming_sql.STREAM_LATEST_PER_KEY_SQL))
    assert_same_rows(jobs.stream_log_ingest(spark, folder), duck(odd, streaming_sql.STREAM_LOG_INGEST_SQL))


def test_empty_state_reads_as_no_rows(spark):
    ws = workspace(spark)
    assert jobs.current_state(spark, ws.path("never_written")).count() == 0


def test_failed_folder_check_is_an_error(spark, monkeypatch):
    from tierflow.sources.tables import is_directory
    with pytest.raises(Exception):
        is_directory(spark, "nosuchstore://host/folder")


def test_new_history_stream_does_not_skip_its_first_batches(spark, sf0001):
    import datetime as dt

    from tierflow.operators.changes import flag_changes
    from tierflow.plans.silver import DIMENSION
    from tierflow.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_KEY
    from tierflow.sinks.tables import replace_bucketed
    from tierflow.sources.tables import read_table
    ws = workspace(spark)
    table = ws.table(DIMENSION)
    replace_bucketed(spark, ws, table, DIMENSION, [read_table(spark, sf0001, "emp_history")], EMPLOYEE_KEY)
    live, deps = read_table(spark, sf0001, "employee_feed"), read_table(spark, sf0001, "department_feed")
    batch = flag_changes(live.limit(20), None, EMPLOYEE_COLUMNS)
    now = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    counts = []
    for number, stream in ((7, "first"), (0, "second")):
        jobs.apply_history_batch(spark, ws, batch, number, live, deps, "s", now + dt.timedelta(days=number), stream)
        counts.append(spark.table(table).count())
    assert counts[1] > counts[0]
