"""Check SQL (DuckDB dialect) for the audit reports."""

from __future__ import annotations


def eastern_instant(text: str) -> str:
    """US/Eastern wall text as an instant; a repeated wall time means the earlier instant."""
    t = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    direct = f"timezone('US/Eastern', {t})"
    shifted = f"(timezone('US/Eastern', {t} - INTERVAL 1 HOUR) + INTERVAL 1 HOUR)"
    return (f"(CASE WHEN timezone('US/Eastern', {shifted}) = {t} THEN least({direct}, {shifted}) "
            f"ELSE {direct} END)")


def eastern_text(instant: str) -> str:
    return f"strftime(timezone('US/Eastern', {instant}), '%Y-%m-%d %H:%M:%S')"


RUN_SUMMARY_SQL = f"""
SELECT JOB_ID, JOB_NAME, TRGT_TABLE, CAST(sum(num_affected_rows) AS BIGINT) AS num_affected_rows,
  CAST(sum(num_updated_rows) AS BIGINT) AS num_updated_rows, CAST(sum(num_deleted_rows) AS BIGINT) AS num_deleted_rows,
  CAST(sum(num_inserted_rows) AS BIGINT) AS num_inserted_rows, CAST(sum(rejected_rows) AS BIGINT) AS rejected_rows,
  round(sum(duration), 6) AS duration,
  {eastern_text(f"min({eastern_instant('INCR_START_DATE')})")} AS INCR_START_DATE,
  {eastern_text(f"max({eastern_instant('INCR_END_DATE')})")} AS INCR_END_DATE
FROM step_runs GROUP BY ALL"""

LATEST_WRITE_SQL = """
SELECT TRGT_TABLE, JOB_RUN_ID, TASK_RUN_ID, TASK_NAME, END_DATE_TIME, INS_RECORD, STATUS, APP_ID, ENTITY_ID FROM (
  SELECT *, row_number() OVER (PARTITION BY TRGT_TABLE ORDER BY END_DATE_TIME DESC, START_DATE_TIME DESC,
      JOB_RUN_ID DESC, TASK_RUN_ID DESC, TASK_NAME DESC NULLS LAST, INS_RECORD DESC NULLS LAST,
      STATUS DESC NULLS LAST, APP_ID DESC, ENTITY_ID DESC) AS rn FROM load_stats) WHERE rn = 1"""

LOAD_STATS_VALIDATION_SQL = """
WITH r AS (SELECT JOB_RUN_ID, TASK_RUN_ID, count(*) AS n FROM load_stats GROUP BY ALL),
p AS (SELECT s.JOB_RUN_ID, s.TASK_RUN_ID, s.TASK_NAME, s.START_DATE_TIME, s.END_DATE_TIME, s.STATUS,
  list_filter([
    CASE WHEN length(TRGT_TABLE) > 100 OR length(STATUS) > 100 THEN 'too_long' END,
    CASE WHEN END_DATE_TIME < START_DATE_TIME THEN 'end_before_start' END,
    CASE WHEN INS_RECORD IS NULL OR UPD_RECORD IS NULL OR DEL_RECORD IS NULL OR REJ_RECORD IS NULL
         THEN 'null_counter' END,
    CASE WHEN INS_RECORD < 0 OR UPD_RECORD < 0 OR DEL_RECORD < 0 OR REJ_RECORD < 0 THEN 'negative_counter' END,
    CASE WHEN STATUS IS NULL OR STATUS NOT IN ('SUCCEEDED', 'FAILED') THEN 'bad_status' END,
    CASE WHEN r.n > 1 THEN 'repeated_run' END], lambda x: x IS NOT NULL) AS problems
  FROM load_stats s LEFT JOIN r ON r.JOB_RUN_ID = s.JOB_RUN_ID AND r.TASK_RUN_ID = s.TASK_RUN_ID)
SELECT * FROM p WHERE len(problems) > 0"""

LOAD_THROUGHPUT_DAILY_SQL = """
SELECT TRGT_TABLE, CAST(timezone('US/Eastern', START_DATE_TIME) AS DATE) AS day, CAST(count(*) AS BIGINT) AS loads,
  CAST(coalesce(sum(INS_RECORD), 0) AS BIGINT) AS rows_inserted,
  CAST(count(*) FILTER (WHERE STATUS IS DISTINCT FROM 'SUCCEEDED') AS BIGINT) AS failed
FROM (SELECT DISTINCT * FROM load_stats) GROUP BY ALL"""

LOAD_DURATION_PERCENTILES_SQL = """
WITH d AS (SELECT TASK_NAME, (epoch_us(END_DATE_TIME) - epoch_us(START_DATE_TIME)) / 1e6 AS s
           FROM (SELECT DISTINCT * FROM load_stats) WHERE END_DATE_TIME >= START_DATE_TIME),
r AS (SELECT *, row_number() OVER (PARTITION BY TASK_NAME ORDER BY s) AS k, count(*) OVER (PARTITION BY TASK_NAME) AS n FROM d)
SELECT TASK_NAME, CAST(max(n) AS BIGINT) AS n,
  max(s) FILTER (WHERE k = (50 * n + 99) // 100) AS p50,
  max(s) FILTER (WHERE k = (95 * n + 99) // 100) AS p95, max(s) AS max_seconds
FROM r GROUP BY ALL"""

ERROR_SUMMARY_BY_CODE_SQL = """
SELECT TASK_NAME, code, CAST(count(*) AS BIGINT) AS errors, min(UPDATED_TIME) AS first_seen,
  max(UPDATED_TIME) AS last_seen, arg_max(ERROR_DESC, (UPDATED_TIME, JOB_RUN_ID, TASK_RUN_ID, ERROR_DESC)) AS latest_desc
FROM (SELECT *, CASE WHEN ERROR_CODE = 'None' THEN NULL ELSE ERROR_CODE END AS code FROM load_errors)
GROUP BY ALL"""

TASK_FAILURE_RATE_SQL = """
WITH s AS (SELECT TASK_NAME, count(*) FILTER (WHERE STATUS = 'SUCCEEDED') AS ok FROM (SELECT DISTINCT * FROM load_stats) GROUP BY ALL),
e AS (SELECT TASK_NAME, count(*) AS bad FROM (SELECT DISTINCT * FROM load_errors) GROUP BY ALL)
SELECT coalesce(s.TASK_NAME, e.TASK_NAME) AS TASK_NAME, CAST(coalesce(ok, 0) AS BIGINT) AS successes,
  CAST(coalesce(bad, 0) AS BIGINT) AS failures,
  CASE WHEN coalesce(ok, 0) + coalesce(bad, 0) > 0 THEN coalesce(bad, 0) / (coalesce(ok, 0) + coalesce(bad, 0)) END
    AS failure_rate
FROM s FULL JOIN e ON s.TASK_NAME = e.TASK_NAME"""

OVERLAPPING_RUNS_SQL = """
WITH r AS (SELECT DISTINCT TASK_NAME, APP_ID, ENTITY_ID, JOB_RUN_ID, TASK_RUN_ID, START_DATE_TIME, END_DATE_TIME
      FROM load_stats WHERE END_DATE_TIME >= START_DATE_TIME),
p AS (SELECT a.TASK_NAME, a.APP_ID, a.ENTITY_ID, a.JOB_RUN_ID AS ja, a.TASK_RUN_ID AS ta, c.JOB_RUN_ID AS jc,
        c.TASK_RUN_ID AS tc, greatest(a.START_DATE_TIME, c.START_DATE_TIME) AS lo,
        least(a.END_DATE_TIME, c.END_DATE_TIME) AS hi
      FROM r a JOIN r c ON a.TASK_NAME = c.TASK_NAME AND a.APP_ID = c.APP_ID AND a.ENTITY_ID = c.ENTITY_ID
        AND (a.JOB_RUN_ID, a.TASK_RUN_ID, a.START_DATE_TIME, a.END_DATE_TIME)
          < (c.JOB_RUN_ID, c.TASK_RUN_ID, c.START_DATE_TIME, c.END_DATE_TIME)
        AND greatest(a.START_DATE_TIME, c.START_DATE_TIME) <= least(a.END_DATE_TIME, c.END_DATE_TIME))
SELECT TASK_NAME, APP_ID, ENTITY_ID,
  CASE WHEN (ja, ta) <= (jc, tc) THEN ja ELSE jc END AS run_a,
  CASE WHEN (ja, ta) <= (jc, tc) THEN jc ELSE ja END AS run_b,
  (epoch_us(hi) - epoch_us(lo)) / 1e6 AS overlap_seconds
FROM p"""
