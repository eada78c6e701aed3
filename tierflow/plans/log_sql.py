"""Check SQL (DuckDB dialect) for the run-log jobs."""

from __future__ import annotations

# One JSON object per line with string fields timestamp, level and message.
VALID = ("json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.timestamp') = 'VARCHAR' "
         "AND json_type(line, '$.level') = 'VARCHAR' AND json_type(line, '$.message') = 'VARCHAR'")
PATTERN = r"^(.*?)__(.*)_[0-9]{4}_[0-9]{2}_[0-9]{2}T[0-9]{2}_[0-9]{2}_[0-9]{2}\.log$"

RECORDS = f"""
SELECT log_file, line_no,
  CASE WHEN regexp_matches(log_file, '{PATTERN}') THEN regexp_extract(log_file, '{PATTERN}', 1) END AS job_name,
  CASE WHEN regexp_matches(log_file, '{PATTERN}') THEN regexp_extract(log_file, '{PATTERN}', 2) END AS task_name,
  CAST(try_strptime(line ->> '$.timestamp', '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS logged_at,
  line ->> '$.level' AS level, line ->> '$.message' AS message
FROM (SELECT log_file, line_no, min(line) AS line FROM (SELECT DISTINCT log_file, line_no, line FROM log_lines)
      WHERE {VALID} GROUP BY ALL)"""

LOG_INGEST_SQL = RECORDS

LOG_ERROR_MESSAGES_SQL = f"""
SELECT log_file, line_no, job_name, task_name, logged_at, message FROM ({RECORDS}) WHERE level = 'ERROR'"""

_PARAMS = ["job_id", "job_run_id", "task_run_id", "app_id", "entity_id", "source_table", "target_table",
           "is_delschema"]
LOG_RUN_PARAMETERS_SQL = f"""
WITH r AS ({RECORDS}),
p AS (SELECT *, regexp_extract(message, '^param key ([^:]*?): ', 1) AS pname,
        CASE WHEN starts_with(message, 'param key ') AND contains(message, ': ')
             THEN substr(message, instr(message, ': ') + 2) END AS pval FROM r)
SELECT log_file, {", ".join(f"arg_max(pval, line_no) FILTER (WHERE pval IS NOT NULL AND pname = '{n}') AS {n}" for n in _PARAMS)},
  arg_max(regexp_extract(message, '^Setting job status as (SUCCEEDED|FAILED)$', 1), line_no)
    FILTER (WHERE regexp_matches(message, '^Setting job status as (SUCCEEDED|FAILED)$')) AS outcome,
  TRY_CAST(arg_max(substr(message, 26), line_no) FILTER (WHERE starts_with(message, 'Number of rows inserted: '))
    AS BIGINT) AS rows_inserted
FROM p GROUP BY log_file"""
