"""Check SQL (DuckDB dialect) for typed source rows, reconciliation, tenant backfill and the incremental catch-up."""

from __future__ import annotations

from tierflow.plans.silver_sql import DIM_COLUMNS, SOURCE_COLUMNS, enriched_sql, history_sql, latest_sql, ts, window_rows_sql

VALUES = ["FIRST_NAME", "LAST_NAME", "EMAIL", "PHONE_NUMBER", "HIRE_DATE", "JOB_ID", "SALARY", "COMMISSION_PCT", "MANAGER_ID",
          "DEPARTMENT_ID"]
BOTH_FEEDS = (f"SELECT {SOURCE_COLUMNS}, 'N' AS IS_DELETED FROM employee_feed "
              f"UNION ALL SELECT {SOURCE_COLUMNS}, 'Y' FROM employee_deletes")

TYPED_EMPLOYEE_CHANGES_SQL = f"""
WITH t AS (SELECT *, nullif(trim(HIRE_DATE), '') AS h, nullif(trim(COMMISSION_PCT), '') AS c,
             nullif(nullif(trim(MANAGER_ID), ''), 'NULL') AS m FROM ({BOTH_FEEDS})),
v AS (SELECT *,
    CASE WHEN regexp_full_match(h, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T00:00:00)?') THEN TRY_CAST(left(h, 10) AS DATE)
         WHEN regexp_full_match(h, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN TRY_CAST(h[7:10] || '-' || h[1:2] || '-' || h[4:5] AS DATE) END AS hd,
    CASE WHEN regexp_full_match(c, '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(c AS DOUBLE)
         WHEN regexp_full_match(c, '([0-9]+[.]?[0-9]*|[.][0-9]+)%') THEN TRY_CAST(rtrim(c, '%') AS DOUBLE) / 100 END AS cd,
    CASE WHEN regexp_full_match(m, '[0-9]{{1,18}}') THEN CAST(m AS BIGINT) END AS md FROM t)
SELECT EMPLOYEE_ID, nullif(trim(FIRST_NAME), '') AS FIRST_NAME, nullif(trim(LAST_NAME), '') AS LAST_NAME,
  lower(nullif(trim(EMAIL), '')) AS EMAIL, replace(replace(nullif(trim(PHONE_NUMBER), ''), ' ', ''), '-', '') AS PHONE_NUMBER,
  hd AS HIRE_DATE, nullif(trim(JOB_ID), '') AS JOB_ID, SALARY, cd AS COMMISSION_PCT, md AS MANAGER_ID, DEPARTMENT_ID,
  LAST_UPDATED_DT, APP_ID, ENTITY_ID, IS_DELETED,
  list_filter([CASE WHEN h IS NOT NULL AND hd IS NULL THEN 'HIRE_DATE' END,
               CASE WHEN c IS NOT NULL AND cd IS NULL THEN 'COMMISSION_PCT' END,
               CASE WHEN m IS NOT NULL AND md IS NULL THEN 'MANAGER_ID' END], lambda x: x IS NOT NULL) AS unreadable
FROM v"""

_DIFFERING = ", ".join(f"CASE WHEN bool_or(v.{c} IS DISTINCT FROM s.{c}) THEN '{c}' END" for c in VALUES)
SOURCE_DIMENSION_RECONCILIATION_SQL = f"""
WITH s AS ({latest_sql(window_rows_sql(None, None))}),
v AS (SELECT * FROM emp_history
      WHERE ACTIVE_IND = 'Y' AND APP_ID IS NOT NULL AND ENTITY_ID IS NOT NULL AND EMPLOYEE_ID IS NOT NULL),
j AS (SELECT APP_ID, ENTITY_ID, EMPLOYEE_ID, count(v.ACTIVE_IND) AS n, max(s.IS_DELETED) AS deleted,
        max(s.LAST_UPDATED_DT) AS source_time, list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS d
      FROM v FULL JOIN (SELECT * FROM s WHERE APP_ID IS NOT NULL AND ENTITY_ID IS NOT NULL) s
        USING (APP_ID, ENTITY_ID, EMPLOYEE_ID) GROUP BY ALL),
p AS (SELECT *, CASE WHEN deleted IS NULL THEN 'unknown' WHEN deleted = 'Y' AND n > 0 THEN 'deleted'
                     WHEN deleted = 'N' AND n = 0 THEN 'missing' WHEN deleted = 'N' AND len(d) > 0 THEN 'stale' END AS problem FROM j)
SELECT APP_ID, ENTITY_ID, EMPLOYEE_ID, problem, CASE WHEN problem = 'stale' THEN d ELSE [] END AS differing,
  n AS active_versions, source_time
FROM p WHERE problem IS NOT NULL"""

_COLUMNS = ", ".join(DIM_COLUMNS[:-2])
HISTORY_TENANT_BACKFILL_SQL = f"""
WITH k AS (SELECT DISTINCT EMPLOYEE_ID, APP_ID, ENTITY_ID FROM (
        SELECT EMPLOYEE_ID, APP_ID, ENTITY_ID FROM employee_feed UNION ALL SELECT EMPLOYEE_ID, APP_ID, ENTITY_ID FROM employee_deletes
        UNION ALL SELECT EMPLOYEE_ID, APP_ID, ENTITY_ID FROM emp_history) WHERE APP_ID IS NOT NULL AND ENTITY_ID IS NOT NULL),
h AS (SELECT row_number() OVER () AS r, * FROM emp_history),
one AS (SELECT r, min(k.APP_ID) AS a, min(k.ENTITY_ID) AS e FROM h JOIN k
          ON h.EMPLOYEE_ID = k.EMPLOYEE_ID AND coalesce(h.APP_ID, k.APP_ID) = k.APP_ID AND coalesce(h.ENTITY_ID, k.ENTITY_ID) = k.ENTITY_ID
        WHERE h.APP_ID IS NULL OR h.ENTITY_ID IS NULL GROUP BY r HAVING count(*) = 1)
SELECT {_COLUMNS}, coalesce(a, APP_ID) AS APP_ID, coalesce(e, ENTITY_ID) AS ENTITY_ID FROM h LEFT JOIN one USING (r)"""


def _run_sql(dim: str, windows: str, now: str) -> str:
    rows = (f"SELECT f.* FROM ({BOTH_FEEDS}) f JOIN ({windows}) w ON f.APP_ID = w.APP_ID AND f.ENTITY_ID = w.ENTITY_ID "
            "WHERE f.LAST_UPDATED_DT BETWEEN w.opens AND w.ends")
    return history_sql(dim, enriched_sql(latest_sql(rows)), now, "silver_emp_dept_load")


def catch_up_sql(back: str, first: str, last: str) -> str:
    """The dimension after a run at ``first``, with windows rewound to ``back``, and one at ``last`` that applies all later changes."""
    control = "FROM load_control WHERE starts_with(JOB_NAME, 'stage_employee_') GROUP BY APP_ID, ENTITY_ID"
    end = f"max(CASE WHEN LAST_JOB_STATUS = 'SUCCEEDED' THEN {ts(first)} ELSE {ts(back)} END)"
    opens = f"max(CASE WHEN LAST_JOB_STATUS = 'SUCCEEDED' THEN {ts(back)} ELSE INCR_START_DATE END)"
    begun = _run_sql("SELECT * FROM emp_history", f"SELECT APP_ID, ENTITY_ID, {opens} AS opens, {end} AS ends {control}", first)
    return _run_sql(begun, f"SELECT APP_ID, ENTITY_ID, {end} AS opens, {ts(last)} AS ends {control}", last)


BRONZE_TO_SILVER_CATCH_UP_SQL = catch_up_sql("2024-01-01 00:00:00", "2024-07-01 00:00:00", "2025-01-01 00:00:00")

SILVER_RUN_SUMMARY_SQL = f"""
WITH b AS ({latest_sql(window_rows_sql("2024-01-01 00:00:00", "2024-07-01 00:00:00"))}),
c AS (SELECT (SELECT count(*) FROM b) AS added, (SELECT count(*) FROM emp_history d JOIN b
        USING (APP_ID, ENTITY_ID, EMPLOYEE_ID) WHERE d.ACTIVE_IND = 'Y') AS closed)
SELECT '1234' AS JOB_ID, 'silver_emp_dept_load' AS JOB_NAME, 'hr_dev.silver.emp_dept' AS TRGT_TABLE,
  added + closed AS num_affected_rows, closed AS num_updated_rows, 0 AS num_deleted_rows, added AS num_inserted_rows,
  0 AS rejected_rows, 80.0 AS duration, '2025-11-02 01:59:00' AS INCR_START_DATE, '2025-11-02 01:00:20' AS INCR_END_DATE FROM c"""
