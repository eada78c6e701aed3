"""Declared schemas of the source, staging, dimension, control and audit tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.TimestampType(), T.DateType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TENANT = ["APP_ID", "ENTITY_ID"]
EMPLOYEE_KEY = ["APP_ID", "ENTITY_ID", "EMPLOYEE_ID"]
DEPARTMENT_KEY = ["APP_ID", "ENTITY_ID", "DEPARTMENT_ID"]

# Live and delete feeds of employees: the 14 source columns in table order.
EMPLOYEE_SOURCE = _struct(
    ("EMPLOYEE_ID", I), ("FIRST_NAME", S), ("LAST_NAME", S), ("EMAIL", S), ("PHONE_NUMBER", S),
    ("HIRE_DATE", S), ("JOB_ID", S), ("SALARY", I), ("COMMISSION_PCT", S), ("MANAGER_ID", S),
    ("DEPARTMENT_ID", I), ("LAST_UPDATED_DT", TS), ("APP_ID", I), ("ENTITY_ID", I),
)
EMPLOYEE_COLUMNS = EMPLOYEE_SOURCE.fieldNames()

DEPARTMENT_SOURCE = _struct(
    ("DEPARTMENT_ID", I), ("DEPARTMENT_NAME", S), ("MANAGER_ID", S), ("LOCATION_ID", I),
    ("LAST_UPDATED_DT", TS), ("APP_ID", I), ("ENTITY_ID", I),
)
DEPARTMENT_COLUMNS = DEPARTMENT_SOURCE.fieldNames()

# Audit columns that the bronze loader adds to every staged row.
INGESTION_FIELDS = [("IS_DELETED", S), ("INGESTION_TIME", TS), ("INGESTION_ID", S)]
BRONZE_EMPLOYEE = _struct(*[(f.name, f.dataType) for f in EMPLOYEE_SOURCE.fields], *INGESTION_FIELDS)
BRONZE_DEPARTMENT = _struct(*[(f.name, f.dataType) for f in DEPARTMENT_SOURCE.fields], *INGESTION_FIELDS)

# The 13 business columns of a dimension version, in dimension order.
BUSINESS_COLUMNS = [
    "EMPLOYEE_ID", "FIRST_NAME", "LAST_NAME", "EMAIL", "PHONE_NUMBER", "HIRE_DATE", "JOB_ID",
    "SALARY", "MAX_SALARY", "COMMISSION_PCT", "MANAGER_ID", "DEPARTMENT_ID", "DEPARTMENT_NAME",
]
# Business columns compared to decide whether a version changed (all but the key column).
COMPARED_COLUMNS = BUSINESS_COLUMNS[1:]

EMP_DIMENSION = _struct(
    ("EMP_DEPT_ID", L), ("EMPLOYEE_ID", I), ("FIRST_NAME", S), ("LAST_NAME", S), ("EMAIL", S),
    ("PHONE_NUMBER", S), ("HIRE_DATE", S), ("JOB_ID", S), ("SALARY", I), ("MAX_SALARY", I),
    ("COMMISSION_PCT", S), ("MANAGER_ID", S), ("DEPARTMENT_ID", I), ("DEPARTMENT_NAME", S),
    ("ACTIVE_IND", S), ("EFFECT_START_DT", TS), ("EFFECT_END_DT", TS), ("LAST_CREATED_DT", TS),
    ("CREATED_BY", S), ("LAST_UPDATED_DT", TS), ("UPDATED_BY", S), ("APP_ID", I), ("ENTITY_ID", I),
)
DIMENSION_COLUMNS = EMP_DIMENSION.fieldNames()

LOAD_CONTROL = _struct(
    ("JOB_NAME", S), ("LAST_JOB_STATUS", S), ("INCR_START_DATE", TS), ("INCR_END_DATE", TS),
    ("CREATED_DATE_TIME", DT), ("CREATED_BY", S), ("UPDATED_DATE_TIME", DT), ("UPDATED_BY", S),
    ("APP_ID", I), ("ENTITY_ID", I),
)
CONTROL_COLUMNS = LOAD_CONTROL.fieldNames()

# Load statistics as written by the loaders; the four counters are BIGINT so that a tenant batch
# of more than 2^31 rows is recorded rather than failing the load.
LOAD_STATS = _struct(
    ("JOB_ID", S), ("JOB_RUN_ID", S), ("TASK_RUN_ID", S), ("JOB_NAME", S), ("TASK_NAME", S),
    ("TRGT_TABLE", S), ("START_DATE_TIME", TS), ("END_DATE_TIME", TS), ("INS_RECORD", L),
    ("UPD_RECORD", L), ("DEL_RECORD", L), ("REJ_RECORD", L), ("STATUS", S), ("APP_ID", I),
    ("ENTITY_ID", I),
)

LOAD_ERRORS = _struct(
    ("JOB_ID", S), ("JOB_RUN_ID", S), ("TASK_RUN_ID", S), ("JOB_NAME", S), ("TASK_NAME", S),
    ("SRC_TABLE_NAME", S), ("UPDATED_TIME", TS), ("ERROR_CODE", S), ("ERROR_DESC", S),
    ("ERROR_SEVERITY", S), ("ERROR_TYPE", S), ("APP_ID", I), ("ENTITY_ID", I),
)

# Batches staged by bronze loads, one row per run and tenant; history loads apply those that they have not yet.
STAGED_BATCHES = _struct(
    ("BATCH", L), ("KIND", S), ("APP_ID", I), ("ENTITY_ID", I), ("FOLDER", S), ("STAGED_ROWS", L), ("STAGED_AT", TS),
)
# Dimension versions: noted before they are published, confirmed afterwards.
HISTORY_COMMITS = _struct(("LAST_BATCH", L), ("LOCATION", S), ("CONFIRMED", T.BooleanType()))

# Columns declared VARCHAR(100) in the control and audit tables.
VARCHAR_100 = {
    "load_control": ["JOB_NAME", "LAST_JOB_STATUS", "CREATED_BY", "UPDATED_BY"],
    "load_stats": ["TRGT_TABLE", "STATUS"],
    "load_errors": ["SRC_TABLE_NAME", "ERROR_CODE", "ERROR_SEVERITY", "ERROR_TYPE"],
}

STEP_METRICS = _struct(
    ("num_affected_rows", L), ("num_updated_rows", L), ("num_deleted_rows", L),
    ("num_inserted_rows", L), ("rejected_rows", L), ("JOB_ID", S), ("JOB_NAME", S),
    ("TRGT_TABLE", S), ("INCR_START_DATE", S), ("INCR_END_DATE", S), ("duration", D),
)

LOG_LINES = _struct(("log_file", S), ("line_no", I), ("line", S))

LOG_RECORD = _struct(
    ("log_file", S), ("line_no", I), ("job_name", S), ("task_name", S),
    ("logged_at", T.TimestampNTZType()), ("level", S), ("message", S),
)
