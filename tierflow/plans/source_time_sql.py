"""Check SQL (DuckDB dialect) for the history by source time and the changes that loads missed."""

from __future__ import annotations

from tierflow.plans.silver_sql import SOURCE_COLUMNS, TIE_COLUMNS, window_rows_sql

_KEY = "APP_ID, ENTITY_ID, EMPLOYEE_ID"
_VALUES = ("FIRST_NAME, LAST_NAME, EMAIL, PHONE_NUMBER, HIRE_DATE, JOB_ID, SALARY, COMMISSION_PCT, MANAGER_ID, DEPARTMENT_ID")

# The state is looked up at every instant at which it could change; runs of equal states are then one period.
EMPLOYEE_VALID_TIME_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM ({window_rows_sql(None, None)}) WHERE EMPLOYEE_ID IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY {_KEY}, LAST_UPDATED_DT ORDER BY IS_DELETED DESC, SALARY DESC NULLS LAST,
             {", ".join(f"{c} ASC NULLS FIRST" for c in TIE_COLUMNS)}) = 1),
d AS (SELECT APP_ID, ENTITY_ID, DEPARTMENT_ID, LAST_UPDATED_DT, max(DEPARTMENT_NAME) AS DEPARTMENT_NAME
      FROM department_feed WHERE LAST_UPDATED_DT IS NOT NULL GROUP BY ALL),
i AS (SELECT {_KEY}, LAST_UPDATED_DT AS t FROM s
      UNION SELECT s.APP_ID, s.ENTITY_ID, s.EMPLOYEE_ID, d.LAST_UPDATED_DT FROM s JOIN d USING (APP_ID, ENTITY_ID, DEPARTMENT_ID)),
e AS (SELECT i.t, s.* FROM i ASOF JOIN s
        ON i.APP_ID = s.APP_ID AND i.ENTITY_ID = s.ENTITY_ID AND i.EMPLOYEE_ID = s.EMPLOYEE_ID AND i.t >= s.LAST_UPDATED_DT),
n AS (SELECT e.*, d.DEPARTMENT_NAME FROM e ASOF LEFT JOIN d
        ON e.APP_ID = d.APP_ID AND e.ENTITY_ID = d.ENTITY_ID AND e.DEPARTMENT_ID = d.DEPARTMENT_ID AND e.t >= d.LAST_UPDATED_DT),
v AS (SELECT *, CASE WHEN IS_DELETED = 'N' THEN row({_VALUES}, DEPARTMENT_NAME) END AS state FROM n),
c AS (SELECT * FROM v WINDOW w AS (PARTITION BY {_KEY} ORDER BY t)
      QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)
SELECT {_KEY}, {_VALUES}, DEPARTMENT_NAME, VALID_FROM, VALID_TO FROM (
  SELECT *, t AS VALID_FROM, lead(t) OVER (PARTITION BY {_KEY} ORDER BY t) AS VALID_TO FROM c) WHERE IS_DELETED = 'N'"""

LATE_CHANGE_RECOVERY_SQL = f"""
WITH n AS (SELECT i, TIMESTAMPTZ '2023-01-01 00:00:00+00' + to_months(CAST(i AS INTEGER)) AS loaded FROM range(25) r(i)),
w AS (SELECT b.i, a.loaded AS opens, b.loaded AS loaded FROM n a JOIN n b ON b.i = a.i + 1),
l AS (SELECT * FROM employee_change_log WHERE COMMITTED_AT > (SELECT min(loaded) FROM n) AND COMMITTED_AT <= (SELECT max(loaded) FROM n)
        AND LAST_UPDATED_DT <= (SELECT max(loaded) FROM n))
SELECT CHANGE_SEQ, OPERATION, COMMITTED_AT, {SOURCE_COLUMNS},
  (SELECT max(w.loaded) FROM w WHERE l.LAST_UPDATED_DT BETWEEN w.opens AND w.loaded) AS missed_at,
  (SELECT min(w.loaded) FROM w WHERE w.loaded >= l.COMMITTED_AT) AS found_at
FROM l WHERE NOT EXISTS (SELECT 1 FROM w WHERE l.LAST_UPDATED_DT BETWEEN w.opens AND w.loaded AND l.COMMITTED_AT <= w.loaded)"""
