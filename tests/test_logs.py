"""Run logs written by the loaders parse back with the log reports."""

from __future__ import annotations

import datetime as dt

from test_plans import plan_of

from tierflow.operators.logs import log_records, run_parameters
from tierflow.plans import bronze
from tierflow.session import workspace
from tierflow.sinks.logs import RunLog, read_log_lines, write_log
from tierflow.sources.tables import read_table


def test_log_round_trip(spark):
    ws = workspace(spark)
    log = RunLog("hr_job", "stage_employee_a1_e1", dt.datetime(2024, 11, 3, 5, 30, tzinfo=dt.timezone.utc))
    # Made-up messages with quotes, a line break and non-ASCII text.
    messages = ['param key job_id: 42', 'SQL "quoted"\nsecond line', 'café', 'Setting job status as SUCCEEDED']
    for m in messages:
        log.info(m)
    log.error("boom")
    write_log(spark, log, ws.path("logs"))
    records, bad = log_records(read_log_lines(spark, ws.path("logs")))
    assert bad.count() == 0
    got = sorted((r.line_no, r.level, r.message, r.job_name, r.task_name) for r in records.collect())
    assert got == [(i + 1, "INFO", m, "hr_job", "stage_employee_a1_e1") for i, m in enumerate(messages)] + \
        [(5, "ERROR", "boom", "hr_job", "stage_employee_a1_e1")]
    assert log.log_file == "hr_job__stage_employee_a1_e1_2024_11_03T01_30_00.log"


def test_bronze_load_logs_its_parameters_and_outcome(spark, sf0001):
    ws = bronze._prepare(spark, sf0001)
    staged = bronze.load_bronze(spark, ws, bronze.EMPLOYEES, read_table(spark, sf0001, "employee_feed"),
                                read_table(spark, sf0001, "employee_deletes"),
                                bronze.BronzeRun(dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc), job_id="77"))
    records, _ = log_records(read_log_lines(spark, ws.path("logs")))
    params = run_parameters(records).collect()
    assert len(params) == 1
    p = params[0]
    assert (p.job_id, p.is_delschema, p.outcome, p.rows_inserted) == ("77", "Y", "SUCCEEDED", staged.count())


def test_only_single_objects_are_records(spark):
    good = '{"timestamp": "2024-01-01 00:00:00", "level": "INFO", "message": "a"}'
    # Deliberately damaged lines, made up for the test.
    lines = [good, good + "\r", good + "\t", good + good, good + " junk}", good + ", " + good, "[" + good + "]", good[:-1]]
    rows = spark.createDataFrame([("j__t_2024_01_01T00_00_00.log", i, line) for i, line in enumerate(lines)], "log_file string, line_no int, line string")
    records, bad = log_records(rows)
    assert sorted(r.line_no for r in records.collect()) == [0, 1, 2] and bad.count() == 5


def test_lines_are_moved_once_to_find_the_smallest_of_each_number(spark):
    first, second = ('{"timestamp": "2024-01-01 00:00:00", "level": "INFO", "message": "%s"}' % text for text in "ab")
    # Made-up lines: repeated ones, different ones with one number, a missing one, and damaged ones that repeat.
    lines = [(0, second), (0, first), (0, first), (0, "{"), (1, second), (1, second), (2, None), (3, "{"), (3, "{")]
    rows = spark.createDataFrame([("j__t_2024_01_01T00_00_00.log", *line) for line in lines], "log_file string, line_no int, line string")
    records, bad = log_records(rows)
    assert plan_of(records).count("Arguments: hashpartitioning") == 1
    assert sorted((r.line_no, r.message) for r in records.collect()) == [(0, "a"), (1, "b")]
    assert sorted((r.line_no, r.line or "") for r in bad.collect()) == [(0, "{"), (2, ""), (3, "{")]
