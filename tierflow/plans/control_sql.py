"""Check SQL (DuckDB dialect) for the control-table jobs and the bronze loads."""

from __future__ import annotations

NOW = "TIMESTAMPTZ '2025-06-01 00:00:00+00'"


def _bronze_sql(prefix: str, live: str, deletes: str, cols: str) -> str:
    sel = ", ".join(f"r.{c.strip()}" for c in cols.split(","))
    return f"""WITH ctrl AS (SELECT * FROM load_control WHERE starts_with(JOB_NAME, '{prefix}')),
win AS (SELECT APP_ID, ENTITY_ID,
          max(CASE WHEN LAST_JOB_STATUS = 'SUCCEEDED' THEN INCR_END_DATE ELSE INCR_START_DATE END) AS ws,
          max(CASE WHEN LAST_JOB_STATUS = 'SUCCEEDED' THEN {NOW} ELSE INCR_END_DATE END) AS we
        FROM ctrl GROUP BY ALL),
rows AS (SELECT {sel}, 'N' AS IS_DELETED FROM {live} r JOIN win w
           ON r.APP_ID = w.APP_ID AND r.ENTITY_ID = w.ENTITY_ID
         WHERE r.LAST_UPDATED_DT BETWEEN w.ws AND w.we
         UNION ALL
         SELECT {sel}, 'Y' AS IS_DELETED FROM {deletes} r JOIN win w
           ON r.APP_ID = w.APP_ID AND r.ENTITY_ID = w.ENTITY_ID
         WHERE r.LAST_UPDATED_DT BETWEEN w.ws AND w.we)
SELECT DISTINCT *, {NOW} AS INGESTION_TIME, 'System' AS INGESTION_ID FROM rows"""


BRONZE_EMPLOYEE_LOAD_SQL = _bronze_sql(
    "stage_employee_", "employee_feed", "employee_deletes",
    "EMPLOYEE_ID, FIRST_NAME, LAST_NAME, EMAIL, PHONE_NUMBER, HIRE_DATE, JOB_ID, SALARY, "
    "COMMISSION_PCT, MANAGER_ID, DEPARTMENT_ID, LAST_UPDATED_DT, APP_ID, ENTITY_ID")

BRONZE_DEPARTMENT_LOAD_SQL = _bronze_sql(
    "stage_department_", "department_feed", "department_deletes",
    "DEPARTMENT_ID, DEPARTMENT_NAME, MANAGER_ID, LOCATION_ID, LAST_UPDATED_DT, APP_ID, ENTITY_ID")

CONTROL_TABLE_SETUP_SQL = f"""
SELECT 'stage_employee_a' || APP_ID || '_e' || ENTITY_ID AS JOB_NAME, 'SUCCEEDED' AS LAST_JOB_STATUS,
  {NOW} AS INCR_START_DATE, {NOW} AS INCR_END_DATE, DATE '2025-06-01' AS CREATED_DATE_TIME,
  'SYSTEM' AS CREATED_BY, DATE '2025-06-01' AS UPDATED_DATE_TIME, 'SYSTEM' AS UPDATED_BY, APP_ID, ENTITY_ID
FROM (SELECT DISTINCT APP_ID, ENTITY_ID FROM employee_feed)
UNION ALL
SELECT 'stage_department_a' || APP_ID || '_e' || ENTITY_ID, 'SUCCEEDED', {NOW}, {NOW},
  DATE '2025-06-01', 'SYSTEM', DATE '2025-06-01', 'SYSTEM', APP_ID, ENTITY_ID
FROM (SELECT DISTINCT APP_ID, ENTITY_ID FROM department_feed)"""

CONTROL_REWIND_SQL = "SELECT * REPLACE (TIMESTAMPTZ '2024-01-01 00:00:00+00' AS INCR_END_DATE) FROM load_control"

LOAD_RESTART_WINDOWS_SQL = f"""
SELECT JOB_NAME, APP_ID, ENTITY_ID,
  max(CASE WHEN LAST_JOB_STATUS = 'SUCCEEDED' THEN INCR_END_DATE ELSE INCR_START_DATE END) AS window_start,
  max(CASE WHEN LAST_JOB_STATUS = 'SUCCEEDED' THEN {NOW} ELSE INCR_END_DATE END) AS window_end,
  NOT bool_or(coalesce(LAST_JOB_STATUS = 'SUCCEEDED', false)) AS replay,
  max(CASE WHEN LAST_JOB_STATUS = 'SUCCEEDED' THEN INCR_END_DATE ELSE INCR_START_DATE END)
    > max(CASE WHEN LAST_JOB_STATUS = 'SUCCEEDED' THEN {NOW} ELSE INCR_END_DATE END) AS selects_nothing
FROM load_control GROUP BY ALL"""

WINDOW_BOUNDS_SQL = """
SELECT JOB_NAME, APP_ID, ENTITY_ID, max(INCR_START_DATE) AS INCR_START_DATE, max(INCR_END_DATE) AS INCR_END_DATE
FROM load_control GROUP BY ALL"""

CONTROL_STATUS_REPORT_SQL = """
SELECT * FROM load_control WHERE JOB_NAME IN ('stage_employee_a41_e2', 'stage_department_a41_e2')"""

STALE_CONTROL_WINDOWS_SQL = """
SELECT JOB_NAME, APP_ID, ENTITY_ID, LAST_JOB_STATUS, INCR_START_DATE, INCR_END_DATE,
  (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(INCR_END_DATE)) / 86400000000.0 AS age_days,
  INCR_START_DATE > INCR_END_DATE AS inverted
FROM load_control
WHERE INCR_END_DATE < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 7 DAY OR INCR_START_DATE > INCR_END_DATE"""

LOAD_PREVIEW_COUNTS_SQL = f"""
WITH win AS (SELECT APP_ID, ENTITY_ID,
    max(CASE WHEN LAST_JOB_STATUS = 'SUCCEEDED' THEN INCR_END_DATE ELSE INCR_START_DATE END) AS window_start,
    max(CASE WHEN LAST_JOB_STATUS = 'SUCCEEDED' THEN {NOW} ELSE INCR_END_DATE END) AS window_end
  FROM load_control WHERE starts_with(JOB_NAME, 'stage_employee_') GROUP BY ALL),
r AS (SELECT APP_ID, ENTITY_ID, EMPLOYEE_ID, LAST_UPDATED_DT, 1 AS live FROM employee_feed
      UNION ALL SELECT APP_ID, ENTITY_ID, EMPLOYEE_ID, LAST_UPDATED_DT, 0 FROM employee_deletes)
SELECT w.APP_ID, w.ENTITY_ID, w.window_start, w.window_end,
  CAST(count(r.live) FILTER (WHERE r.live = 1) AS BIGINT) AS live_rows,
  CAST(count(r.live) FILTER (WHERE r.live = 0) AS BIGINT) AS deleted_rows,
  CAST(count(DISTINCT r.EMPLOYEE_ID) AS BIGINT) AS keys
FROM win w LEFT JOIN r ON r.APP_ID = w.APP_ID AND r.ENTITY_ID = w.ENTITY_ID
  AND r.LAST_UPDATED_DT BETWEEN w.window_start AND w.window_end
GROUP BY ALL"""

FAILED_TASKS_WITH_ERRORS_SQL = """
WITH e AS (SELECT TASK_NAME, APP_ID, ENTITY_ID, count(*) AS n,
             arg_max(UPDATED_TIME, (UPDATED_TIME, JOB_RUN_ID, TASK_RUN_ID)) AS t,
             arg_max(ERROR_CODE, (UPDATED_TIME, JOB_RUN_ID, TASK_RUN_ID)) AS c,
             arg_max(ERROR_DESC, (UPDATED_TIME, JOB_RUN_ID, TASK_RUN_ID)) AS d
           FROM load_errors GROUP BY ALL)
SELECT c.JOB_NAME, c.APP_ID, c.ENTITY_ID, c.LAST_JOB_STATUS, c.INCR_START_DATE, c.INCR_END_DATE,
  CAST(coalesce(e.n, 0) AS BIGINT) AS error_count, e.t AS last_error_time, e.c AS last_error_code,
  e.d AS last_error_desc
FROM load_control c LEFT JOIN e ON e.TASK_NAME = c.JOB_NAME AND e.APP_ID = c.APP_ID AND e.ENTITY_ID = c.ENTITY_ID
WHERE c.LAST_JOB_STATUS <> 'SUCCEEDED'"""

CONTROL_AFTER_BRONZE_LOAD_SQL = f"""
SELECT JOB_NAME,
  CASE WHEN starts_with(JOB_NAME, 'stage_employee_') THEN 'SUCCEEDED' ELSE LAST_JOB_STATUS END AS LAST_JOB_STATUS,
  CASE WHEN starts_with(JOB_NAME, 'stage_employee_') AND LAST_JOB_STATUS = 'SUCCEEDED' THEN INCR_END_DATE
       ELSE INCR_START_DATE END AS INCR_START_DATE,
  CASE WHEN starts_with(JOB_NAME, 'stage_employee_') AND LAST_JOB_STATUS = 'SUCCEEDED' THEN {NOW}
       ELSE INCR_END_DATE END AS INCR_END_DATE,
  CREATED_DATE_TIME, CREATED_BY,
  CASE WHEN starts_with(JOB_NAME, 'stage_employee_') THEN DATE '2025-06-01' ELSE UPDATED_DATE_TIME END
    AS UPDATED_DATE_TIME,
  UPDATED_BY, APP_ID, ENTITY_ID
FROM load_control"""

BRONZE_LOAD_STATISTICS_SQL = f"""
WITH staged AS ({BRONZE_EMPLOYEE_LOAD_SQL}),
tenants AS (SELECT APP_ID, ENTITY_ID, min(JOB_NAME) AS TASK_NAME FROM load_control
            WHERE starts_with(JOB_NAME, 'stage_employee_') GROUP BY ALL)
SELECT t.TASK_NAME, t.APP_ID, t.ENTITY_ID, CAST(count(s.APP_ID) AS BIGINT) AS INS_RECORD,
  CAST(0 AS BIGINT) AS UPD_RECORD, CAST(0 AS BIGINT) AS DEL_RECORD, CAST(0 AS BIGINT) AS REJ_RECORD,
  'SUCCEEDED' AS STATUS
FROM tenants t LEFT JOIN staged s ON s.APP_ID = t.APP_ID AND s.ENTITY_ID = t.ENTITY_ID GROUP BY ALL"""
