"""Run-log jobs: ingest raw JSON-lines logs, error triage, recovered run parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.logs import log_records, run_parameters
from tierflow.schemas import LOG_RECORD
from tierflow.session import use_utc, workspace
from tierflow.sources.tables import read_table


def ingest_logs(spark: SparkSession, lines: DataFrame, records_path: str, quarantine_path: str) -> None:
    """Write parsed records as JSON lines partitioned by job and task, and bad lines aside."""
    records, bad = log_records(lines)
    (records.write.mode("append").partitionBy("job_name", "task_name")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(records_path))
    bad.write.mode("append").json(quarantine_path)


def read_records(spark: SparkSession, records_path: str) -> DataFrame:
    """Read ingested records back with their declared schema."""
    return (spark.read.schema(LOG_RECORD).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
            .json(records_path).select(*LOG_RECORD.fieldNames()))


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the run logs into the record dataset; return the records as stored."""
    use_utc(spark)
    ws = workspace(spark)
    ingest_logs(spark, read_table(spark, data_dir, "log_lines"), ws.path("log_records"),
                ws.path("log_quarantine"))
    return read_records(spark, ws.path("log_records"))


def log_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records of the run logs, for triage."""
    use_utc(spark)
    records, _ = log_records(read_table(spark, data_dir, "log_lines"))
    return records.where(F.col("level") == "ERROR").select(
        "log_file", "line_no", "job_name", "task_name", "logged_at", "message")


def log_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged parameters, outcome and row count per run log."""
    use_utc(spark)
    records, _ = log_records(read_table(spark, data_dir, "log_lines"))
    return run_parameters(records)
