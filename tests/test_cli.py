"""The command-line runner resolves jobs, passes parameters and writes results."""

from __future__ import annotations

import tempfile

import pytest

from tierflow import cli


def test_cli_runs_a_job_with_parameters(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    assert cli.main(["tierflow.plans.control_jobs:stale_control_windows", sf0001,
                     "--param", "now=2025-01-01 00:00:00", "--out", out]) == 0
    assert spark.read.parquet(out).count() == \
        cli.resolve("tierflow.plans.control_jobs:stale_control_windows")(spark, sf0001).count()


def test_cli_converts_parameters_to_their_types():
    from tierflow.plans.audit_reports import overlapping_runs
    from tierflow.plans.bronze import bronze_employee_load
    assert cli.parse_params(["bucket_seconds=600"], overlapping_runs) == {"bucket_seconds": 600}
    assert cli.parse_params(["delete_feed=false", "now=2025-01-01"], bronze_employee_load) == {
        "delete_feed": False, "now": "2025-01-01"}


def test_cli_rejects_bad_arguments():
    with pytest.raises(SystemExit):
        cli.resolve("os:getcwd")
    with pytest.raises(SystemExit):
        cli.parse_params(["no_equals_sign"])


def test_cli_prints_row_count_without_output(spark, sf0001, capsys):
    assert cli.main(["tierflow.plans.control_jobs:window_bounds_report", sf0001, "--show", "2"]) == 0
    n = cli.resolve("tierflow.plans.control_jobs:window_bounds_report")(spark, sf0001).count()
    assert f"{n} rows" in capsys.readouterr().out


def test_cli_reads_lists():
    from tierflow.plans.control_jobs import control_rewind
    assert cli.parse_params(["tasks=stage_employee_a41_e2, b"], control_rewind)["tasks"] == ["stage_employee_a41_e2", "b"]
