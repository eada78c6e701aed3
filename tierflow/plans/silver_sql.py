"""Check SQL (DuckDB dialect) for the history loads, used to test them.

The tables are visible under their own names. Surrogate keys follow the
numbering the loads use: the old maximum plus the row number of the new
version in key order.
"""

from __future__ import annotations

SOURCE_COLUMNS = ("EMPLOYEE_ID, FIRST_NAME, LAST_NAME, EMAIL, PHONE_NUMBER, HIRE_DATE, JOB_ID, "
                  "SALARY, COMMISSION_PCT, MANAGER_ID, DEPARTMENT_ID, LAST_UPDATED_DT, APP_ID, ENTITY_ID")
# Tie-break of equal latest changes: remaining source columns in table order.
TIE_COLUMNS = ["EMPLOYEE_ID", "FIRST_NAME", "LAST_NAME", "EMAIL", "PHONE_NUMBER", "HIRE_DATE",
               "JOB_ID", "COMMISSION_PCT", "MANAGER_ID", "DEPARTMENT_ID", "APP_ID", "ENTITY_ID"]
COMPARED = ["FIRST_NAME", "LAST_NAME", "EMAIL", "PHONE_NUMBER", "HIRE_DATE", "JOB_ID", "SALARY",
            "MAX_SALARY", "COMMISSION_PCT", "MANAGER_ID", "DEPARTMENT_ID", "DEPARTMENT_NAME"]
DIM_COLUMNS = ["EMP_DEPT_ID", "EMPLOYEE_ID", "FIRST_NAME", "LAST_NAME", "EMAIL", "PHONE_NUMBER",
               "HIRE_DATE", "JOB_ID", "SALARY", "MAX_SALARY", "COMMISSION_PCT", "MANAGER_ID",
               "DEPARTMENT_ID", "DEPARTMENT_NAME", "ACTIVE_IND", "EFFECT_START_DT", "EFFECT_END_DT",
               "LAST_CREATED_DT", "CREATED_BY", "LAST_UPDATED_DT", "UPDATED_BY", "APP_ID", "ENTITY_ID"]


def ts(value: str) -> str:
    return f"TIMESTAMPTZ '{value}+00'"


def window_rows_sql(start: str | None, end: str | None) -> str:
    """Flagged live and delete rows in the window (all dated rows when unbounded)."""
    cond = (f"LAST_UPDATED_DT BETWEEN {ts(start)} AND {ts(end)}" if start
            else "LAST_UPDATED_DT IS NOT NULL")
    return (f"SELECT {SOURCE_COLUMNS}, 'N' AS IS_DELETED FROM employee_feed WHERE {cond} "
            f"UNION ALL SELECT {SOURCE_COLUMNS}, 'Y' AS IS_DELETED FROM employee_deletes WHERE {cond}")


def latest_sql(rows_sql: str, with_count: bool = False) -> str:
    ties = ", ".join(f"{c} ASC NULLS FIRST" for c in TIE_COLUMNS)
    count = ", count(*) OVER (PARTITION BY APP_ID, ENTITY_ID, EMPLOYEE_ID) AS candidates" if with_count else ""
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY APP_ID, ENTITY_ID, EMPLOYEE_ID
      ORDER BY LAST_UPDATED_DT DESC, IS_DELETED DESC, SALARY DESC NULLS LAST, {ties}) AS rn{count}
  FROM ({rows_sql}) WHERE EMPLOYEE_ID IS NOT NULL) WHERE rn = 1"""


def enriched_sql(latest: str) -> str:
    return f"""SELECT l.EMPLOYEE_ID, l.FIRST_NAME, l.LAST_NAME, l.EMAIL, l.PHONE_NUMBER, l.HIRE_DATE,
  l.JOB_ID, l.SALARY, t.MAX_SALARY, l.COMMISSION_PCT, l.MANAGER_ID, l.DEPARTMENT_ID,
  n.DEPARTMENT_NAME, l.APP_ID, l.ENTITY_ID, l.IS_DELETED
FROM ({latest}) l
LEFT JOIN (SELECT APP_ID, ENTITY_ID, DEPARTMENT_ID, max(SALARY) AS MAX_SALARY FROM employee_feed
           WHERE DEPARTMENT_ID IS NOT NULL GROUP BY ALL) t
  ON l.APP_ID = t.APP_ID AND l.ENTITY_ID = t.ENTITY_ID AND l.DEPARTMENT_ID = t.DEPARTMENT_ID
LEFT JOIN (SELECT APP_ID, ENTITY_ID, DEPARTMENT_ID, DEPARTMENT_NAME FROM (
             SELECT *, row_number() OVER (PARTITION BY APP_ID, ENTITY_ID, DEPARTMENT_ID
                 ORDER BY LAST_UPDATED_DT DESC NULLS LAST, DEPARTMENT_NAME DESC NULLS LAST) AS rn
             FROM department_feed) WHERE rn = 1) n
  ON l.APP_ID = n.APP_ID AND l.ENTITY_ID = n.ENTITY_ID AND l.DEPARTMENT_ID = n.DEPARTMENT_ID"""


def history_sql(dim: str, enriched: str, now: str, actor: str, compare: bool = False,
                delete_flag: bool = False) -> str:
    """The dimension after applying the enriched batch to ``dim``."""
    same = " AND ".join(f"d.{c} IS NOT DISTINCT FROM e.{c}" for c in COMPARED)
    skip = ("s.nver IS NOT NULL AND coalesce(s.nact, 0) >= 1 AND coalesce(s.nchg, 0) = 0"
            if compare else "false")
    tomb = "e.IS_DELETED = 'Y'" if delete_flag else "false"
    cols = ", ".join(f"d.{c}" for c in DIM_COLUMNS)
    return f"""SELECT * FROM (
WITH dim0 AS ({dim}),
enr AS ({enriched}),
stats AS (SELECT d.APP_ID, d.ENTITY_ID, d.EMPLOYEE_ID, count(*) AS nver,
                 count(*) FILTER (WHERE d.ACTIVE_IND = 'Y') AS nact,
                 count(*) FILTER (WHERE d.ACTIVE_IND = 'Y' AND NOT ({same})) AS nchg
          FROM dim0 d JOIN enr e
            ON d.APP_ID = e.APP_ID AND d.ENTITY_ID = e.ENTITY_ID AND d.EMPLOYEE_ID = e.EMPLOYEE_ID
          GROUP BY ALL),
dec AS (SELECT e.*, ({skip}) AS skip, ({tomb}) AS tomb FROM enr e LEFT JOIN stats s
          ON s.APP_ID = e.APP_ID AND s.ENTITY_ID = e.ENTITY_ID AND s.EMPLOYEE_ID = e.EMPLOYEE_ID),
closing AS (SELECT APP_ID, ENTITY_ID, EMPLOYEE_ID, true AS hit FROM dec WHERE NOT skip),
kept AS (SELECT d.* REPLACE (
           CASE WHEN k.hit AND d.ACTIVE_IND = 'Y' THEN 'N' ELSE d.ACTIVE_IND END AS ACTIVE_IND,
           CASE WHEN k.hit AND d.ACTIVE_IND = 'Y' THEN {ts(now)} ELSE d.EFFECT_END_DT END AS EFFECT_END_DT,
           CASE WHEN k.hit AND d.ACTIVE_IND = 'Y' THEN {ts(now)} ELSE d.LAST_UPDATED_DT END AS LAST_UPDATED_DT,
           CASE WHEN k.hit AND d.ACTIVE_IND = 'Y' THEN '{actor}' ELSE d.UPDATED_BY END AS UPDATED_BY)
         FROM dim0 d LEFT JOIN closing k
           ON d.APP_ID = k.APP_ID AND d.ENTITY_ID = k.ENTITY_ID AND d.EMPLOYEE_ID = k.EMPLOYEE_ID),
mx AS (SELECT coalesce(max(EMP_DEPT_ID), 0) AS m FROM dim0),
opened AS (SELECT CAST(mx.m + row_number() OVER (ORDER BY APP_ID, ENTITY_ID, EMPLOYEE_ID) AS BIGINT) AS EMP_DEPT_ID,
             EMPLOYEE_ID, FIRST_NAME, LAST_NAME, EMAIL, PHONE_NUMBER, HIRE_DATE, JOB_ID, SALARY,
             MAX_SALARY, COMMISSION_PCT, MANAGER_ID, DEPARTMENT_ID, DEPARTMENT_NAME,
             'Y' AS ACTIVE_IND, {ts(now)} AS EFFECT_START_DT, CAST(NULL AS TIMESTAMPTZ) AS EFFECT_END_DT,
             {ts(now)} AS LAST_CREATED_DT, '{actor}' AS CREATED_BY,
             CAST(NULL AS TIMESTAMPTZ) AS LAST_UPDATED_DT, CAST(NULL AS VARCHAR) AS UPDATED_BY,
             APP_ID, ENTITY_ID
           FROM dec, mx WHERE NOT skip AND NOT tomb)
SELECT {", ".join(DIM_COLUMNS)} FROM kept UNION ALL SELECT {", ".join(DIM_COLUMNS)} FROM opened)"""


def window_load_sql(dim: str, start: str, end: str, now: str, actor: str, **kw) -> str:
    return history_sql(dim, enriched_sql(latest_sql(window_rows_sql(start, end))), now, actor, **kw)


SILVER_EMP_DEPT_LOAD_SQL = window_load_sql(
    "SELECT * FROM emp_history", "2024-01-01 00:00:00", "2024-07-01 00:00:00",
    "2025-06-01 00:00:00", "silver_emp_dept_load")

SCD2_CHANGE_DETECTION_SQL = window_load_sql(
    "SELECT * FROM emp_history", "2024-01-01 00:00:00", "2024-07-01 00:00:00",
    "2025-06-01 00:00:00", "silver_emp_dept_load", compare=True)

SCD2_CLOSE_DELETED_SQL = window_load_sql(
    "SELECT * FROM emp_history", "2024-01-01 00:00:00", "2024-07-01 00:00:00",
    "2025-06-01 00:00:00", "silver_emp_dept_load", delete_flag=True)

TWO_LOAD_HISTORY_SQL = window_load_sql(
    window_load_sql("SELECT * FROM emp_history WHERE false", "2023-01-01 00:00:00",
                    "2023-07-01 00:00:00", "2023-07-01 00:00:00", "two_load_history"),
    "2023-07-01 00:00:00", "2024-01-01 00:00:00", "2024-01-01 00:00:00", "two_load_history")

SILVER_TRUNCATE_RELOAD_SQL = history_sql(
    "SELECT * FROM emp_history WHERE false",
    enriched_sql(latest_sql(window_rows_sql(None, None))),
    "2025-06-01 00:00:00", "silver_emp_dept_load")

LATEST_CHANGE_PER_KEY_SQL = latest_sql(window_rows_sql("2024-01-01 00:00:00", "2024-07-01 00:00:00"),
                                       with_count=True)

ENRICH_BATCH_SQL = enriched_sql(latest_sql(window_rows_sql("2024-01-01 00:00:00", "2024-07-01 00:00:00")))


def daily_rebuild_sql(first_day: str, last_day: str, actor: str) -> str:
    """Versions after daily loads of [d, d+1] for every day d in [first_day, last_day]."""
    ties = ", ".join(f"{c} ASC NULLS FIRST" for c in TIE_COLUMNS)
    utc_t = "(LAST_UPDATED_DT AT TIME ZONE 'UTC')"
    start = "(CAST(d + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')"
    key = "APP_ID, ENTITY_ID, EMPLOYEE_ID"
    return f"""WITH r AS ({window_rows_sql(None, None)}),
placed AS (SELECT *, CAST({utc_t} AS DATE) AS d FROM r WHERE EMPLOYEE_ID IS NOT NULL
           UNION ALL
           SELECT *, CAST({utc_t} AS DATE) - 1 AS d FROM r
           WHERE EMPLOYEE_ID IS NOT NULL AND {utc_t} = date_trunc('day', {utc_t})),
w AS (SELECT * FROM placed WHERE d BETWEEN DATE '{first_day}' AND DATE '{last_day}'),
l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key}, d
        ORDER BY LAST_UPDATED_DT DESC, IS_DELETED DESC, SALARY DESC NULLS LAST, {ties}) AS rn FROM w) WHERE rn = 1),
top AS (SELECT APP_ID, ENTITY_ID, DEPARTMENT_ID, max(SALARY) AS MAX_SALARY FROM employee_feed
        WHERE DEPARTMENT_ID IS NOT NULL GROUP BY ALL),
names AS (SELECT APP_ID, ENTITY_ID, DEPARTMENT_ID, DEPARTMENT_NAME FROM (
            SELECT *, row_number() OVER (PARTITION BY APP_ID, ENTITY_ID, DEPARTMENT_ID
                ORDER BY LAST_UPDATED_DT DESC NULLS LAST, DEPARTMENT_NAME DESC NULLS LAST) AS rn
            FROM department_feed) WHERE rn = 1),
v AS (SELECT l.*, t.MAX_SALARY, n.DEPARTMENT_NAME, {start} AS s,
        lead({start}) OVER (PARTITION BY l.APP_ID, l.ENTITY_ID, l.EMPLOYEE_ID ORDER BY d) AS e
      FROM l LEFT JOIN top t ON l.APP_ID = t.APP_ID AND l.ENTITY_ID = t.ENTITY_ID AND l.DEPARTMENT_ID = t.DEPARTMENT_ID
      LEFT JOIN names n ON l.APP_ID = n.APP_ID AND l.ENTITY_ID = n.ENTITY_ID AND l.DEPARTMENT_ID = n.DEPARTMENT_ID)
SELECT CAST(row_number() OVER (ORDER BY d, {key}) AS BIGINT) AS EMP_DEPT_ID, EMPLOYEE_ID, FIRST_NAME, LAST_NAME,
  EMAIL, PHONE_NUMBER, HIRE_DATE, JOB_ID, SALARY, MAX_SALARY, COMMISSION_PCT, MANAGER_ID, DEPARTMENT_ID,
  DEPARTMENT_NAME, CASE WHEN e IS NULL THEN 'Y' ELSE 'N' END AS ACTIVE_IND, s AS EFFECT_START_DT,
  e AS EFFECT_END_DT, s AS LAST_CREATED_DT, '{actor}' AS CREATED_BY, e AS LAST_UPDATED_DT,
  CASE WHEN e IS NOT NULL THEN '{actor}' END AS UPDATED_BY, APP_ID, ENTITY_ID
FROM v"""


HISTORY_REBUILD_BY_DAY_SQL = daily_rebuild_sql("2023-01-01", "2024-12-31", "history_rebuild_by_day")


def step_counts_sql(dim: str, start: str, end: str) -> str:
    """Counters of the expire, re-version and first-version steps of one load."""
    enr = enriched_sql(latest_sql(window_rows_sql(start, end)))
    return f"""WITH d AS ({dim}), e AS ({enr}),
k AS (SELECT e.APP_ID, e.ENTITY_ID, e.EMPLOYEE_ID,
        (SELECT count(*) FROM d WHERE d.APP_ID = e.APP_ID AND d.ENTITY_ID = e.ENTITY_ID
           AND d.EMPLOYEE_ID = e.EMPLOYEE_ID) AS nver,
        (SELECT count(*) FROM d WHERE d.APP_ID = e.APP_ID AND d.ENTITY_ID = e.ENTITY_ID
           AND d.EMPLOYEE_ID = e.EMPLOYEE_ID AND d.ACTIVE_IND = 'Y') AS nact FROM e)
SELECT 'expire' AS step, CAST(sum(nact) AS BIGINT) AS num_affected_rows, CAST(sum(nact) AS BIGINT) AS num_updated_rows,
  CAST(0 AS BIGINT) AS num_deleted_rows, CAST(0 AS BIGINT) AS num_inserted_rows, CAST(0 AS BIGINT) AS rejected_rows FROM k
UNION ALL
SELECT 'reversion', count(*) FILTER (WHERE nver > 0), 0, 0, count(*) FILTER (WHERE nver > 0), 0 FROM k
UNION ALL
SELECT 'first_version', count(*) FILTER (WHERE nver = 0), 0, 0, count(*) FILTER (WHERE nver = 0), 0 FROM k"""


SILVER_LOAD_STEP_COUNTS_SQL = step_counts_sql("SELECT * FROM emp_history", "2024-01-01 00:00:00",
                                              "2024-07-01 00:00:00")
