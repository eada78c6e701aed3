"""The one-pass daily rebuild equals a real sequence of daily history loads."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import rows_of
from tierflow.functions.timecols import utc
from tierflow.plans import rebuild, silver
from tierflow.session import workspace
from tierflow.sources.tables import read_table


def test_rebuild_equals_daily_loop(spark, odd):
    first, last = dt.date(2024, 3, 1), dt.date(2024, 3, 12)
    fast = rebuild.daily_versions(read_table(spark, odd, "employee_feed"), read_table(spark, odd, "employee_deletes"),
                                  read_table(spark, odd, "department_feed"), first, last, "rebuild")
    ws = workspace(spark)
    dim = silver.empty_dimension(spark)
    d = first
    while d <= last:
        nxt = d + dt.timedelta(days=1)
        run = silver.SilverRun(utc(d.isoformat()), utc(nxt.isoformat()), utc(nxt.isoformat()), "rebuild")
        result = silver.run_window_load(spark, odd, ws, dim, run)
        dim = spark.table(result.dimension)
        d = nxt
    cols = dim.columns
    assert rows_of(fast.toPandas(), cols) == rows_of(dim.toPandas(), cols)


def test_daily_replay_resumes_after_a_stop(spark, odd, monkeypatch):
    first, mid, last = dt.date(2024, 3, 1), dt.date(2024, 3, 6), dt.date(2024, 3, 12)
    fast = rebuild.daily_versions(read_table(spark, odd, "employee_feed"), read_table(spark, odd, "employee_deletes"),
                                  read_table(spark, odd, "department_feed"), first, last, "rebuild")
    ws = workspace(spark)
    table = rebuild.replay_daily_loads(spark, odd, ws, first, mid, "rebuild")
    assert rebuild.applied_through(spark, table) <= mid

    # The rebuild that computes all versions at once shows the same after each day, and goes on where it was stopped.
    feeds = [read_table(spark, odd, name) for name in ("employee_feed", "employee_deletes", "department_feed")]
    quick, publish, published = workspace(spark), rebuild.publish_day, []

    def stopped(spark, view, versions, day):
        if day > mid:
            raise KeyboardInterrupt
        publish(spark, view, versions, day)
    monkeypatch.setattr(rebuild, "publish_day", stopped)
    with pytest.raises(KeyboardInterrupt):
        rebuild.rebuild_by_day(spark, quick, *feeds, first, last, "rebuild")
    shown = spark.table(quick.table("emp_dept"))
    assert rows_of(shown.toPandas(), shown.columns) == rows_of(spark.table(table).toPandas(), shown.columns)
    monkeypatch.setattr(rebuild, "publish_day", lambda *call: (published.append(call[-1]), publish(*call)))
    resumed = rebuild.rebuild_by_day(spark, quick, *feeds, first, last, "rebuild")
    assert published == [mid + dt.timedelta(days=n) for n in range(1, 7)]
    assert rows_of(resumed.toPandas(), fast.columns) == rows_of(fast.toPandas(), fast.columns)

    # A restart over the whole span continues after the last committed day.
    rebuild.replay_daily_loads(spark, odd, ws, first, last, "rebuild")
    cols = fast.columns
    assert rows_of(fast.toPandas(), cols) == rows_of(spark.table(table).toPandas(), cols)
