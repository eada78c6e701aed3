"""Check SQL (DuckDB dialect) for the dimension reports and repairs."""

from __future__ import annotations

KEY = "APP_ID, ENTITY_ID, EMPLOYEE_ID"
# Versions of a key, NULL equal to NULL, in time order.
W = f"(PARTITION BY {KEY} ORDER BY EFFECT_START_DT, EMP_DEPT_ID)"
COMPARED = ["FIRST_NAME", "LAST_NAME", "EMAIL", "PHONE_NUMBER", "HIRE_DATE", "JOB_ID", "SALARY",
            "MAX_SALARY", "COMMISSION_PCT", "MANAGER_ID", "DEPARTMENT_ID", "DEPARTMENT_NAME"]
# Text of a manager id counts when, trimmed, it is all decimal digits.
MANAGER = "CASE WHEN regexp_full_match(trim(MANAGER_ID), '[0-9]+') THEN TRY_CAST(trim(MANAGER_ID) AS BIGINT) END"

CURRENT_EMPLOYEES_SQL = "SELECT * FROM emp_history WHERE ACTIVE_IND = 'Y'"

POINT_IN_TIME_SNAPSHOT_SQL = """
SELECT * FROM emp_history WHERE EFFECT_START_DT <= TIMESTAMPTZ '2022-06-30 23:59:59+00'
  AND (EFFECT_END_DT IS NULL OR TIMESTAMPTZ '2022-06-30 23:59:59+00' < EFFECT_END_DT)"""

EMPLOYEE_VERSION_TIMELINE_SQL = f"""
SELECT EMP_DEPT_ID, APP_ID, ENTITY_ID, EMPLOYEE_ID, CAST(row_number() OVER {W} AS INTEGER) AS version_no,
  EFFECT_START_DT, EFFECT_END_DT, lag(EFFECT_END_DT) OVER {W} AS prev_end,
  (epoch_us(EFFECT_START_DT) - epoch_us(lag(EFFECT_END_DT) OVER {W})) / 1e6 AS gap_seconds,
  lead(1) OVER {W} IS NULL AS is_last
FROM emp_history"""

SALARY_CHANGE_LOG_SQL = f"""
SELECT EMP_DEPT_ID, APP_ID, ENTITY_ID, EMPLOYEE_ID, EFFECT_START_DT AS changed_at,
  prev AS old_salary, SALARY AS new_salary, CAST(SALARY AS BIGINT) - CAST(prev AS BIGINT) AS delta
FROM (SELECT *, lag(SALARY) OVER {W} AS prev, lag(1) OVER {W} AS has_prev FROM emp_history)
WHERE has_prev IS NOT NULL AND prev IS DISTINCT FROM SALARY"""

DEPARTMENT_TRANSFER_LOG_SQL = f"""
SELECT EMP_DEPT_ID, APP_ID, ENTITY_ID, EMPLOYEE_ID, EFFECT_START_DT AS changed_at,
  prev AS old_department, prev_name AS old_name, DEPARTMENT_ID AS new_department, DEPARTMENT_NAME AS new_name
FROM (SELECT *, lag(DEPARTMENT_ID) OVER {W} AS prev, lag(DEPARTMENT_NAME) OVER {W} AS prev_name,
        lag(1) OVER {W} AS has_prev FROM emp_history)
WHERE has_prev IS NOT NULL AND prev IS DISTINCT FROM DEPARTMENT_ID"""

DEPARTMENT_HEADCOUNT_MONTHLY_SQL = """
WITH b AS (SELECT date_trunc('month', min(EFFECT_START_DT) AT TIME ZONE 'UTC') AS m0,
                  date_trunc('month', max(EFFECT_START_DT) AT TIME ZONE 'UTC') AS m1 FROM emp_history),
months AS (SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' AS t
           FROM b, unnest(generate_series(b.m0, b.m1, INTERVAL 1 MONTH)) AS g(m))
SELECT month, APP_ID, ENTITY_ID, DEPARTMENT_ID, CAST(count(DISTINCT EMPLOYEE_ID) AS BIGINT) AS headcount,
  CAST(sum(SALARY) AS BIGINT) AS payroll
FROM months JOIN emp_history h ON h.EFFECT_START_DT <= months.t
  AND (h.EFFECT_END_DT IS NULL OR months.t < h.EFFECT_END_DT)
GROUP BY ALL"""

HISTORY_INTEGRITY_CHECK_SQL = f"""
WITH f AS (SELECT {KEY}, ACTIVE_IND = 'Y' AS act,
    (lag(1) OVER {W} IS NOT NULL AND (lag(EFFECT_END_DT) OVER {W} IS NULL
        OR EFFECT_START_DT < lag(EFFECT_END_DT) OVER {W})) AS ov,
    (lag(1) OVER {W} IS NOT NULL AND lag(EFFECT_END_DT) OVER {W} IS NOT NULL
        AND EFFECT_START_DT > lag(EFFECT_END_DT) OVER {W}) AS gp,
    ((ACTIVE_IND = 'Y' AND EFFECT_END_DT IS NOT NULL) OR (ACTIVE_IND <> 'Y' AND EFFECT_END_DT IS NULL)) AS mm
  FROM emp_history),
k AS (SELECT {KEY}, count(*) AS r, count(*) FILTER (WHERE act) AS a, count(*) FILTER (WHERE ov) AS o,
        count(*) FILTER (WHERE gp) AS g, count(*) FILTER (WHERE mm) AS m FROM f GROUP BY ALL)
SELECT * FROM (
  SELECT {KEY}, 'multiple_active' AS rule, CAST(a AS BIGINT) AS n FROM k WHERE a > 1
  UNION ALL SELECT {KEY}, 'no_active', CAST(r AS BIGINT) FROM k WHERE a = 0
  UNION ALL SELECT {KEY}, 'overlap', CAST(o AS BIGINT) FROM k WHERE o > 0
  UNION ALL SELECT {KEY}, 'gap', CAST(g AS BIGINT) FROM k WHERE g > 0
  UNION ALL SELECT {KEY}, 'flag_mismatch', CAST(m AS BIGINT) FROM k WHERE m > 0)"""

HISTORY_DEDUPE_ACTIVE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY EFFECT_START_DT DESC, EMP_DEPT_ID) AS rn
           FROM emp_history WHERE ACTIVE_IND = 'Y' AND APP_ID IS NOT NULL AND ENTITY_ID IS NOT NULL
             AND EMPLOYEE_ID IS NOT NULL)
SELECT * FROM emp_history WHERE EMP_DEPT_ID NOT IN (SELECT EMP_DEPT_ID FROM r WHERE rn > 1)"""

_same = " AND ".join(f"lag({c}) OVER {W} IS NOT DISTINCT FROM {c}" for c in COMPARED)
HISTORY_COLLAPSE_UNCHANGED_SQL = f"""
WITH s AS (SELECT *, CASE WHEN lag(1) OVER {W} IS NULL OR NOT ({_same}) THEN 1 ELSE 0 END AS st FROM emp_history),
r AS (SELECT *, sum(st) OVER ({W[1:-1]} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
g AS (SELECT {KEY}, run, min(EFFECT_START_DT) AS dummy,
        arg_min(EMP_DEPT_ID, (EFFECT_START_DT, EMP_DEPT_ID)) AS first_id,
        arg_max(EMP_DEPT_ID, (EFFECT_START_DT, EMP_DEPT_ID)) AS last_id FROM r GROUP BY ALL)
SELECT f.EMP_DEPT_ID, f.EMPLOYEE_ID, f.FIRST_NAME, f.LAST_NAME, f.EMAIL, f.PHONE_NUMBER, f.HIRE_DATE, f.JOB_ID,
  f.SALARY, f.MAX_SALARY, f.COMMISSION_PCT, f.MANAGER_ID, f.DEPARTMENT_ID, f.DEPARTMENT_NAME, l.ACTIVE_IND,
  f.EFFECT_START_DT, l.EFFECT_END_DT, f.LAST_CREATED_DT, f.CREATED_BY, l.LAST_UPDATED_DT, l.UPDATED_BY,
  f.APP_ID, f.ENTITY_ID
FROM g JOIN emp_history f ON f.EMP_DEPT_ID = g.first_id JOIN emp_history l ON l.EMP_DEPT_ID = g.last_id"""

MANAGER_SPAN_OF_CONTROL_SQL = f"""
WITH cur AS (SELECT *, {MANAGER} AS mid FROM emp_history WHERE ACTIVE_IND = 'Y' AND APP_ID IS NOT NULL
             AND ENTITY_ID IS NOT NULL AND EMPLOYEE_ID IS NOT NULL)
SELECT APP_ID, ENTITY_ID, mid AS manager_id, CAST(count(DISTINCT EMPLOYEE_ID) AS BIGINT) AS direct_reports,
  EXISTS (SELECT 1 FROM cur c2 WHERE c2.APP_ID = cur.APP_ID AND c2.ENTITY_ID = cur.ENTITY_ID
          AND c2.EMPLOYEE_ID = cur.mid) AS manager_known
FROM cur WHERE mid IS NOT NULL GROUP BY APP_ID, ENTITY_ID, mid"""

STALE_MAX_SALARY_SQL = """
WITH top AS (SELECT APP_ID, ENTITY_ID, DEPARTMENT_ID, max(SALARY) AS m FROM employee_feed
             WHERE DEPARTMENT_ID IS NOT NULL GROUP BY ALL)
SELECT h.EMP_DEPT_ID, h.APP_ID, h.ENTITY_ID, h.EMPLOYEE_ID, h.DEPARTMENT_ID, h.MAX_SALARY AS stored_max,
  t.m AS current_max
FROM emp_history h LEFT JOIN top t ON t.APP_ID = h.APP_ID AND t.ENTITY_ID = h.ENTITY_ID
  AND t.DEPARTMENT_ID = h.DEPARTMENT_ID
WHERE h.ACTIVE_IND = 'Y' AND h.APP_ID IS NOT NULL AND h.ENTITY_ID IS NOT NULL
  AND h.MAX_SALARY IS DISTINCT FROM t.m"""

DEPARTMENT_CURRENT_INNER = """
SELECT APP_ID, ENTITY_ID, DEPARTMENT_ID, DEPARTMENT_NAME, MANAGER_ID, LOCATION_ID, LAST_UPDATED_DT FROM (
  SELECT *, row_number() OVER (PARTITION BY APP_ID, ENTITY_ID, DEPARTMENT_ID
      ORDER BY LAST_UPDATED_DT DESC, del DESC, DEPARTMENT_NAME DESC NULLS LAST) AS rn
  FROM (SELECT *, 0 AS del FROM department_feed UNION ALL SELECT *, 1 AS del FROM department_deletes)
  WHERE LAST_UPDATED_DT IS NOT NULL) WHERE rn = 1 AND del = 0"""

DEPARTMENT_NAME_DRIFT_SQL = f"""
WITH cur AS ({DEPARTMENT_CURRENT_INNER})
SELECT h.EMP_DEPT_ID, h.APP_ID, h.ENTITY_ID, h.EMPLOYEE_ID, h.DEPARTMENT_ID, h.DEPARTMENT_NAME AS stored_name,
  c.DEPARTMENT_NAME AS current_name
FROM emp_history h LEFT JOIN cur c ON c.APP_ID = h.APP_ID AND c.ENTITY_ID = h.ENTITY_ID
  AND c.DEPARTMENT_ID = h.DEPARTMENT_ID
WHERE h.ACTIVE_IND = 'Y' AND h.APP_ID IS NOT NULL AND h.ENTITY_ID IS NOT NULL
  AND h.DEPARTMENT_NAME IS DISTINCT FROM c.DEPARTMENT_NAME"""

SILVER_TENANT_MIGRATION_SQL = """
SELECT EMP_DEPT_ID, EMPLOYEE_ID, ACTIVE_IND,
  list_filter([CASE WHEN APP_ID IS NULL THEN 'APP_ID' END, CASE WHEN ENTITY_ID IS NULL THEN 'ENTITY_ID' END],
              lambda x: x IS NOT NULL) AS null_columns
FROM emp_history WHERE APP_ID IS NULL OR ENTITY_ID IS NULL"""

MANAGER_CHAIN_DEPTH_SQL = f"""
WITH RECURSIVE cur AS (
  SELECT APP_ID, ENTITY_ID, EMPLOYEE_ID, arg_max(MANAGER_ID, EMP_DEPT_ID) AS MANAGER_ID FROM emp_history
  WHERE ACTIVE_IND = 'Y' AND APP_ID IS NOT NULL AND ENTITY_ID IS NOT NULL AND EMPLOYEE_ID IS NOT NULL
  GROUP BY ALL),
node AS (SELECT c.APP_ID, c.ENTITY_ID, c.EMPLOYEE_ID, p.EMPLOYEE_ID AS parent
         FROM (SELECT *, {MANAGER} AS mid FROM cur) c
         LEFT JOIN cur p ON p.APP_ID = c.APP_ID AND p.ENTITY_ID = c.ENTITY_ID AND p.EMPLOYEE_ID = c.mid),
walk AS (
  SELECT APP_ID, ENTITY_ID, EMPLOYEE_ID AS start, EMPLOYEE_ID AS node_id, parent, 0 AS depth,
         [EMPLOYEE_ID] AS seen, false AS looped FROM node
  UNION ALL
  SELECT w.APP_ID, w.ENTITY_ID, w.start, n.EMPLOYEE_ID, n.parent, w.depth + 1,
         list_append(w.seen, n.EMPLOYEE_ID), list_contains(w.seen, n.EMPLOYEE_ID)
  FROM walk w JOIN node n ON n.APP_ID = w.APP_ID AND n.ENTITY_ID = w.ENTITY_ID AND n.EMPLOYEE_ID = w.parent
  WHERE NOT w.looped)
SELECT APP_ID, ENTITY_ID, start AS EMPLOYEE_ID,
  CASE WHEN bool_or(looped) THEN NULL ELSE CAST(max(depth) AS INTEGER) END AS depth,
  CASE WHEN bool_or(looped) THEN NULL ELSE CAST(arg_max(node_id, depth) AS INTEGER) END AS top_manager,
  bool_or(looped) AS in_cycle
FROM walk GROUP BY ALL"""
