"""Approximate reports against exact answers, within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest

from helpers import duck
from tierflow.plans import feed_reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_employees_within_five_percent(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.APP_ID, r.ENTITY_ID, r.month): r.approx_employees
           for r in feed_reports.approx_distinct_employees(spark, d).collect()}
    exact = duck(d, """SELECT APP_ID, ENTITY_ID, CAST(date_trunc('month', LAST_UPDATED_DT AT TIME ZONE 'UTC') AS DATE) m,
                          count(DISTINCT EMPLOYEE_ID) n FROM employee_feed
                       WHERE LAST_UPDATED_DT IS NOT NULL AND EMPLOYEE_ID IS NOT NULL GROUP BY ALL""")
    want = {(r.APP_ID, r.ENTITY_ID, r.m): r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= max(0.05 * n, 5 if n < 100 else 0), (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salary_quantiles_within_rank_bound(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = feed_reports.approx_salary_quantiles(spark, d).collect()
    values = duck(d, "SELECT APP_ID, ENTITY_ID, DEPARTMENT_ID, list(SALARY ORDER BY SALARY) v FROM employee_feed "
                     "WHERE SALARY IS NOT NULL GROUP BY ALL")
    groups = {(r.APP_ID, r.ENTITY_ID, None if r.DEPARTMENT_ID != r.DEPARTMENT_ID else r.DEPARTMENT_ID): list(r.v)
              for r in values.itertuples()}
    assert len(got) == len(groups)
    for r in got:
        v = groups[(r.APP_ID, r.ENTITY_ID, r.DEPARTMENT_ID)]
        n = len(v)
        assert r.n == n
        for p, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0) + 0.0, (r, p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_changers_cover_heavy_keys(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.APP_ID, r.ENTITY_ID, r.EMPLOYEE_ID): r.approx_rows
           for r in feed_reports.approx_frequent_changers(spark, d).collect()}
    exact = duck(d, "SELECT APP_ID, ENTITY_ID, EMPLOYEE_ID, count(*) c FROM employee_feed "
                    "WHERE EMPLOYEE_ID IS NOT NULL GROUP BY ALL")
    total = int(exact.c.sum())
    counts = {(r.APP_ID, r.ENTITY_ID, r.EMPLOYEE_ID): r.c for r in exact.itertuples()}
    for k, c in counts.items():
        if c >= 0.01 * total:
            assert k in got
        if c < 0.005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.005 * total
