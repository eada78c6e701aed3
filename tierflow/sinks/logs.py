"""Run logs as a JSON-lines dataset that Spark writes and reads.

Each record is ``{"timestamp", "level", "message"}`` with the time as
US/Eastern wall-clock text, stored per job and task. Records of one run are
collected on the driver while the run progresses (a few dozen lines) and
written once at its end, appended to the dataset.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierflow.functions.timecols import LOCAL_ZONE

RECORD = T.StructType([*[T.StructField(n, T.StringType()) for n in ("timestamp", "level", "message")],
                       T.StructField("line_no", T.IntegerType()),
                       *[T.StructField(n, T.StringType()) for n in ("log_file", "job_name", "task_name")]])


class RunLog:
    """Collects the log records of one job run."""

    def __init__(self, job_name: str, task_name: str, started: _dt.datetime | None = None):
        self.job_name = job_name
        self.task_name = task_name
        start = started or _dt.datetime.now(_dt.timezone.utc)
        stamp = start.astimezone(ZoneInfo(LOCAL_ZONE)).strftime("%Y_%m_%dT%H_%M_%S")
        self.log_file = f"{job_name}__{task_name}_{stamp}.log"
        self.records: list[tuple[str, str, str]] = []

    def _add(self, level: str, message: str) -> None:
        now = _dt.datetime.now(ZoneInfo(LOCAL_ZONE)).strftime("%Y-%m-%d %H:%M:%S")
        self.records.append((now, level, message))

    def info(self, message: str) -> None:
        self._add("INFO", message)

    def error(self, message: str) -> None:
        self._add("ERROR", message)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t, lvl, m, i, self.log_file, self.job_name, self.task_name)
                for i, (t, lvl, m) in enumerate(self.records, start=1)]
        return spark.createDataFrame(rows, RECORD)


def write_log(spark: SparkSession, log: RunLog, path: str) -> None:
    """Append a run's records under ``path``, partitioned by job and task."""
    (log.to_frame(spark).coalesce(1).write.mode("append")
     .partitionBy("job_name", "task_name").json(path))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log dataset with its fixed schema."""
    return spark.read.schema(RECORD).json(path)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """The log dataset as raw lines ``(log_file, line_no, line)``, one JSON object per line.

    This is the shape shipped log files have, so the log reports read a
    loader's own logs exactly as they read shipped ones.
    """
    from pyspark.sql import functions as F
    return read_log(spark, path).select(
        "log_file", "line_no", F.to_json(F.struct("timestamp", "level", "message")).alias("line"))
