"""The bucketed overlap search against an all-pairs check on runs built here."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import pytest

from tierflow.plans.audit_reports import overlapping_runs
from tierflow.schemas import LOAD_STATS

H = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 5, 1, 0, 0, tzinfo=dt.timezone.utc)


def run(job_run, start, end, task="stage_employee_a1_e1", entity=1, ins=10):
    return ("j", job_run, "t" + job_run, "job", task, "tbl", start, end, ins, 0, 0, 0, "SUCCEEDED", 1, entity)


def brute(rows):
    runs = sorted({r for r in rows if r[7] >= r[6]})
    out = []
    for a, b in itertools.combinations(runs, 2):
        if (a[4], a[13], a[14]) != (b[4], b[13], b[14]):
            continue
        lo, hi = max(a[6], b[6]), min(a[7], b[7])
        if lo <= hi:
            first, second = sorted([a, b], key=lambda r: (r[1], r[2]))
            out.append((a[4], a[13], a[14], first[1], second[1], (hi - lo).total_seconds()))
    return sorted(out)


@pytest.mark.parametrize("bucket", [3600, 600])
def test_overlaps_equal_all_pairs(spark, bucket):
    rows = [
        run("r1", T0, T0 + 2 * H),                       # spans several buckets
        run("r2", T0 + H, T0 + H + dt.timedelta(minutes=5)),
        run("r3", T0 + 2 * H, T0 + 3 * H),                # touches r1 at a bucket boundary
        run("r3", T0 + 2 * H, T0 + 3 * H),                # an identical repeat is one run
        run("r4", T0 + 10 * H, T0 + 9 * H),               # ends before it starts: left out
        run("r5", T0 - 30 * H, T0 + 40 * H),              # one long run overlapping all
        run("r6", T0 + H, T0 + 2 * H, entity=2),          # another tenant
        run("r7", T0 + H, T0 + 2 * H, ins=None),
        run("r7", T0 + H + dt.timedelta(seconds=1), T0 + 2 * H),  # same ids, other times: another run
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, LOAD_STATS).coalesce(1).write.parquet(folder + "/load_stats.parquet")
    got = sorted((r.TASK_NAME, r.APP_ID, r.ENTITY_ID, r.run_a, r.run_b, r.overlap_seconds)
                 for r in overlapping_runs(spark, folder, bucket_seconds=bucket).collect())
    assert got == brute(rows)
