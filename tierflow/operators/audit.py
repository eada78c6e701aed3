"""Step metrics and run summaries of history loads; load-statistics reports."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.timecols import LOCAL_ZONE, from_local_text, local_text
from tierflow.schemas import STEP_METRICS

COUNTERS = ["num_affected_rows", "num_updated_rows", "num_deleted_rows", "num_inserted_rows",
            "rejected_rows"]


def step_metrics(spark: SparkSession, steps: Sequence[dict], job_id: str, job_name: str,
                 target: str) -> DataFrame:
    """One row per history step with its counters, wall-clock times and duration.

    Each step is a dict with the five counters and ``start``/``end`` aware
    datetimes; times are rendered as US/Eastern wall-clock text.
    """
    rows = []
    for s in steps:
        start, end = s["start"], s["end"]
        rows.append((*(int(s.get(c, 0)) for c in COUNTERS), job_id, job_name, target,
                     _wall(start), _wall(end), (end - start).total_seconds(), start, end))
    schema = T.StructType([*STEP_METRICS.fields, T.StructField("_start", T.TimestampType()),
                           T.StructField("_end", T.TimestampType())])
    return spark.createDataFrame(rows, schema)


def _wall(t: _dt.datetime) -> str:
    from zoneinfo import ZoneInfo
    return t.astimezone(ZoneInfo(LOCAL_ZONE)).strftime("%Y-%m-%d %H:%M:%S")


def run_summary(steps: DataFrame) -> DataFrame:
    """Per job and target: summed counters and duration, first start, last end.

    Start and end texts are US/Eastern wall times; they are compared as
    instants (a repeated wall time when clocks go back means the earlier
    instant) and rendered back as wall-clock text. Step metrics made by
    ``step_metrics`` also carry the exact instants, which are used instead,
    so even steps on either side of a repeated hour keep their order.
    """
    exact = "_start" in steps.columns
    start = F.col("_start") if exact else from_local_text(F.col("INCR_START_DATE"))
    end = F.col("_end") if exact else from_local_text(F.col("INCR_END_DATE"))
    agg = steps.groupBy("JOB_ID", "JOB_NAME", "TRGT_TABLE").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS],
        # Durations carry microseconds; rounding the sum to them removes summation-order noise.
        F.round(F.sum("duration"), 6).alias("duration"),
        F.min(start).alias("_start"),
        F.max(end).alias("_end"),
    )
    return agg.select("JOB_ID", "JOB_NAME", "TRGT_TABLE", *COUNTERS, "duration",
                      local_text(F.col("_start")).alias("INCR_START_DATE"),
                      local_text(F.col("_end")).alias("INCR_END_DATE"))


def latest_write(stats: DataFrame) -> DataFrame:
    """Newest recorded load per target table.

    Order: ``END_DATE_TIME``, ``START_DATE_TIME``, ``JOB_RUN_ID``,
    ``TASK_RUN_ID``, all descending; times as stored. Taken with a
    map-side-combinable ``max`` of a struct, so one busy table is no hot task.
    """
    order = F.struct("END_DATE_TIME", "START_DATE_TIME", "JOB_RUN_ID", "TASK_RUN_ID",
                     "TASK_NAME", "INS_RECORD", "STATUS", "APP_ID", "ENTITY_ID")
    picked = stats.groupBy("TRGT_TABLE").agg(F.max(order).alias("w"))
    return picked.select("TRGT_TABLE", "w.JOB_RUN_ID", "w.TASK_RUN_ID", "w.TASK_NAME",
                         "w.END_DATE_TIME", "w.INS_RECORD", "w.STATUS", "w.APP_ID", "w.ENTITY_ID")
