"""Check SQL (DuckDB dialect) for the streaming loads' final results."""

from __future__ import annotations

from tierflow.plans.log_sql import LOG_INGEST_SQL
from tierflow.plans.silver_sql import latest_sql

COLS = ("EMPLOYEE_ID, FIRST_NAME, LAST_NAME, EMAIL, PHONE_NUMBER, HIRE_DATE, JOB_ID, SALARY, "
        "COMMISSION_PCT, MANAGER_ID, DEPARTMENT_ID, LAST_UPDATED_DT, APP_ID, ENTITY_ID")

# Without the ingestion time, which is the processing time of each micro-batch.
STREAM_BRONZE_CHANGES_ROWS_SQL = f"""
SELECT DISTINCT {COLS}, IS_DELETED, 'System' AS INGESTION_ID FROM (
  SELECT {COLS}, 'N' AS IS_DELETED FROM employee_feed UNION ALL SELECT {COLS}, 'Y' FROM employee_deletes)"""

STREAM_LATEST_PER_KEY_SQL = f"""
SELECT {COLS} FROM ({latest_sql(
    f"SELECT {COLS}, 'N' AS IS_DELETED FROM employee_feed WHERE LAST_UPDATED_DT IS NOT NULL "
    f"UNION ALL SELECT {COLS}, 'Y' FROM employee_deletes WHERE LAST_UPDATED_DT IS NOT NULL")})
WHERE IS_DELETED = 'N'"""

STREAM_LOG_INGEST_SQL = LOG_INGEST_SQL
