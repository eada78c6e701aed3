"""Check SQL (DuckDB dialect) for the feed reports."""

from __future__ import annotations

from tierflow.plans.history_sql import DEPARTMENT_CURRENT_INNER

COLS = ("EMPLOYEE_ID, FIRST_NAME, LAST_NAME, EMAIL, PHONE_NUMBER, HIRE_DATE, JOB_ID, SALARY, "
        "COMMISSION_PCT, MANAGER_ID, DEPARTMENT_ID, LAST_UPDATED_DT, APP_ID, ENTITY_ID")
UTC_MONTH = "CAST(date_trunc('month', LAST_UPDATED_DT AT TIME ZONE 'UTC') AS DATE)"

DEPARTMENT_CURRENT_SQL = DEPARTMENT_CURRENT_INNER

FEED_VALIDATION_SQL = f"""
SELECT {COLS}, list_filter([
    CASE WHEN EMPLOYEE_ID IS NULL THEN 'null_employee_id' END,
    CASE WHEN LAST_UPDATED_DT IS NULL THEN 'null_updated_dt' END,
    CASE WHEN LAST_UPDATED_DT > TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'updated_after_now' END,
    CASE WHEN DEPARTMENT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM department_feed d
           WHERE d.APP_ID = e.APP_ID AND d.ENTITY_ID = e.ENTITY_ID AND d.DEPARTMENT_ID = e.DEPARTMENT_ID)
         THEN 'unknown_department' END], lambda x: x IS NOT NULL) AS reasons
FROM employee_feed e
WHERE EMPLOYEE_ID IS NULL OR LAST_UPDATED_DT IS NULL OR LAST_UPDATED_DT > TIMESTAMPTZ '2025-01-01 00:00:00+00'
  OR (DEPARTMENT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM department_feed d
      WHERE d.APP_ID = e.APP_ID AND d.ENTITY_ID = e.ENTITY_ID AND d.DEPARTMENT_ID = e.DEPARTMENT_ID))"""

FEED_EXACT_DUPLICATES_SQL = f"""
SELECT {COLS}, CAST(count(*) AS BIGINT) AS copies FROM employee_feed GROUP BY ALL HAVING count(*) > 1"""

LIVE_DELETE_OVERLAP_SQL = f"""
SELECT {COLS}, CAST(count(*) FILTER (WHERE d = 0) AS BIGINT) AS live_copies,
  CAST(count(*) FILTER (WHERE d = 1) AS BIGINT) AS delete_copies
FROM (SELECT {COLS}, 0 AS d FROM employee_feed UNION ALL SELECT {COLS}, 1 FROM employee_deletes)
GROUP BY {COLS} HAVING count(*) FILTER (WHERE d = 0) > 0 AND count(*) FILTER (WHERE d = 1) > 0"""

ORPHAN_DEPARTMENT_REFS_SQL = """
SELECT APP_ID, ENTITY_ID, DEPARTMENT_ID, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT EMPLOYEE_ID) AS BIGINT) AS employees
FROM employee_feed e WHERE DEPARTMENT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM department_feed d
  WHERE d.APP_ID = e.APP_ID AND d.ENTITY_ID = e.ENTITY_ID AND d.DEPARTMENT_ID = e.DEPARTMENT_ID)
GROUP BY ALL"""

TOMBSTONE_WITHOUT_LIVE_SQL = """
SELECT APP_ID, ENTITY_ID, EMPLOYEE_ID, CAST(count(*) AS BIGINT) AS tombstones,
  min(LAST_UPDATED_DT) AS first_deleted, max(LAST_UPDATED_DT) AS last_deleted
FROM employee_deletes d WHERE EMPLOYEE_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee_feed f
  WHERE f.APP_ID = d.APP_ID AND f.ENTITY_ID = d.ENTITY_ID AND f.EMPLOYEE_ID = d.EMPLOYEE_ID)
GROUP BY ALL"""

CROSS_ENTITY_EMPLOYEE_IDS_SQL = """
SELECT APP_ID, EMPLOYEE_ID, list_sort(list(DISTINCT ENTITY_ID)) AS entities, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (FIRST_NAME, LAST_NAME)) AS BIGINT) AS names
FROM employee_feed WHERE EMPLOYEE_ID IS NOT NULL GROUP BY ALL HAVING count(DISTINCT ENTITY_ID) >= 2"""

_INT_COLS = ["EMPLOYEE_ID", "SALARY", "DEPARTMENT_ID", "LAST_UPDATED_DT"]
_PROFILE = ["EMPLOYEE_ID", "FIRST_NAME", "LAST_NAME", "EMAIL", "PHONE_NUMBER", "HIRE_DATE", "JOB_ID",
            "SALARY", "COMMISSION_PCT", "MANAGER_ID", "DEPARTMENT_ID", "LAST_UPDATED_DT"]
FEED_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT APP_ID, ENTITY_ID, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    + ("CAST(NULL AS BIGINT)" if c in _INT_COLS else
       f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS BIGINT)")
    + " AS blanks FROM employee_feed GROUP BY ALL" for c in _PROFILE)

TENANT_CHANGE_VOLUME_MONTHLY_SQL = f"""
SELECT APP_ID, ENTITY_ID, {UTC_MONTH} AS month,
  CAST(count(*) FILTER (WHERE d = 0) AS BIGINT) AS live_rows,
  CAST(count(*) FILTER (WHERE d = 1) AS BIGINT) AS deleted_rows,
  CAST(count(DISTINCT EMPLOYEE_ID) AS BIGINT) AS changed_keys
FROM (SELECT {COLS}, 0 AS d FROM employee_feed UNION ALL SELECT {COLS}, 1 FROM employee_deletes)
WHERE LAST_UPDATED_DT IS NOT NULL GROUP BY ALL"""
