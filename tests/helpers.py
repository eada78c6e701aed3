"""Comparison helpers: DuckDB check-SQL runs and order-insensitive row comparison."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ["employee_feed", "employee_deletes", "department_feed", "department_deletes",
          "load_control", "load_stats", "load_errors", "log_lines", "step_runs", "emp_history", "employee_change_log"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run check SQL with every table of ``data_dir`` visible under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm_value(v):
    import datetime as dt

    import numpy as np
    if v is None or v is pd.NA:
        return None
    if isinstance(v, np.generic) and not isinstance(v, np.datetime64):
        v = v.item()
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts is pd.NaT:
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in list(v))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, ignore: tuple[str, ...] = ()):
    """Compare a Spark result with check rows as multisets."""
    cols = [c for c in spark_df.columns if c not in ignore]
    assert list(expected.columns[: len(spark_df.columns)]) == spark_df.columns or \
        set(spark_df.columns) <= set(expected.columns), (spark_df.columns, list(expected.columns))
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
