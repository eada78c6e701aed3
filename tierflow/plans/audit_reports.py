"""Reports over load statistics, load errors and history step metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.timecols import local_date, seconds_between
from tierflow.operators.audit import latest_write, run_summary
from tierflow.session import use_utc
from tierflow.sources.tables import read_table

COUNTERS = ["INS_RECORD", "UPD_RECORD", "DEL_RECORD", "REJ_RECORD"]
# Exact statuses a load-statistics row may carry.
STATUSES = ["SUCCEEDED", "FAILED"]
# Width of the time buckets that pair candidate runs in the overlap search.
OVERLAP_BUCKET_SECONDS = 3600


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "load_stats")


def run_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed counters and duration, first start and last end per job and target."""
    use_utc(spark)
    return run_summary(read_table(spark, data_dir, "step_runs"))


def latest_write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest recorded load per target table, with its run identity and row count."""
    return latest_write(_stats(spark, data_dir))


def load_stats_validation(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Load-statistics rows that break a declared rule, each with its problems in order."""
    stats = _stats(spark, data_dir)
    runs = stats.groupBy("JOB_RUN_ID", "TASK_RUN_ID").agg(F.count(F.lit(1)).alias("_rows"))
    marked = stats.join(runs, ["JOB_RUN_ID", "TASK_RUN_ID"], "left")
    checks = [
        ("too_long", (F.length("TRGT_TABLE") > limit) | (F.length("STATUS") > limit)),
        ("end_before_start", F.col("END_DATE_TIME") < F.col("START_DATE_TIME")),
        ("null_counter", F.greatest(*[F.col(c).isNull() for c in COUNTERS])),
        ("negative_counter", F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in COUNTERS])),
        ("bad_status", ~F.coalesce(F.col("STATUS").isin(STATUSES), F.lit(False))),
        ("repeated_run", F.coalesce(F.col("_rows") > 1, F.lit(False))),
    ]
    problems = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]),
                        lambda x: x.isNotNull())
    return (marked.select("JOB_RUN_ID", "TASK_RUN_ID", "TASK_NAME", "START_DATE_TIME", "END_DATE_TIME",
                          "STATUS", problems.alias("problems"))
            .where(F.size("problems") > 0))


def load_throughput_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads, rows staged and failures per target table and US/Eastern day (distinct rows)."""
    stats = _stats(spark, data_dir).distinct()
    return stats.groupBy("TRGT_TABLE", local_date(F.col("START_DATE_TIME")).alias("day")).agg(
        F.count(F.lit(1)).alias("loads"),
        F.coalesce(F.sum(F.col("INS_RECORD").cast("long")), F.lit(0)).alias("rows_inserted"),
        F.count_if(~F.coalesce(F.col("STATUS") == "SUCCEEDED", F.lit(False))).alias("failed"))


def load_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank p50 and p95 and the maximum of load durations per task.

    ``percentile_disc`` returns the smallest duration whose cumulative share
    reaches the percentile, which is the nearest rank; it aggregates
    partially, so a busy task is combined before its shuffle.
    """
    stats = _stats(spark, data_dir).distinct().where(F.col("END_DATE_TIME") >= F.col("START_DATE_TIME"))
    d = stats.select("TASK_NAME", seconds_between(F.col("START_DATE_TIME"), F.col("END_DATE_TIME")).alias("d"))
    return d.groupBy("TASK_NAME").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").alias("p50"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY d)").alias("p95"),
        F.max("d").alias("max_seconds"))


def error_code(col: str = "ERROR_CODE"):
    """SQLSTATE of an error row; NULL and the text 'None' both mean unknown."""
    return F.when(F.col(col) == "None", F.lit(None).cast("string")).otherwise(F.col(col))


def error_summary_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load errors per task and SQLSTATE with first and last occurrence and the latest message."""
    use_utc(spark)
    errors = read_table(spark, data_dir, "load_errors").withColumn("code", error_code())
    return errors.groupBy("TASK_NAME", "code").agg(
        F.count(F.lit(1)).alias("errors"), F.min("UPDATED_TIME").alias("first_seen"),
        F.max("UPDATED_TIME").alias("last_seen"),
        F.max(F.struct("UPDATED_TIME", "JOB_RUN_ID", "TASK_RUN_ID", "ERROR_DESC")).alias("_w")
    ).select("TASK_NAME", "code", "errors", "first_seen", "last_seen", F.col("_w.ERROR_DESC").alias("latest_desc"))


def task_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of failed loads per task from distinct statistics and error rows."""
    stats = _stats(spark, data_dir).distinct()
    errors = read_table(spark, data_dir, "load_errors").distinct()
    ok = stats.groupBy("TASK_NAME").agg(F.count_if(F.col("STATUS") == "SUCCEEDED").alias("successes"))
    bad = errors.groupBy("TASK_NAME").agg(F.count(F.lit(1)).alias("failures"))
    out = ok.join(bad, "TASK_NAME", "full")
    s = F.coalesce(F.col("successes"), F.lit(0)).cast("long")
    f = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    return out.select("TASK_NAME", s.alias("successes"), f.alias("failures"),
                      F.when(s + f > 0, f / (s + f)).alias("failure_rate"))


def overlapping_runs(spark: SparkSession, data_dir: str,
                     bucket_seconds: int = OVERLAP_BUCKET_SECONDS) -> DataFrame:
    """Pairs of runs of one task and tenant whose closed run intervals intersect.

    A range join by time buckets: each run is listed under every bucket its
    interval touches, runs are joined on task, tenant and bucket, and a pair
    is kept only in the bucket holding the start of its intersection, so it
    comes out once. Only runs sharing a bucket are ever compared.
    """
    identity = ["JOB_RUN_ID", "TASK_RUN_ID", "START_DATE_TIME", "END_DATE_TIME"]
    runs = (_stats(spark, data_dir).select("TASK_NAME", "APP_ID", "ENTITY_ID", *identity).distinct()
            .where(F.col("END_DATE_TIME") >= F.col("START_DATE_TIME")))
    ident = F.struct(*identity)
    b = F.lit(bucket_seconds)
    first = F.floor(F.unix_seconds("START_DATE_TIME") / b)
    last = F.floor(F.unix_seconds("END_DATE_TIME") / b)
    listed = runs.select("TASK_NAME", "APP_ID", "ENTITY_ID", "START_DATE_TIME", "END_DATE_TIME",
                         ident.alias("id"), F.explode(F.sequence(first, last)).alias("bucket"))
    a, c = listed.alias("a"), listed.alias("c")
    keys = ["TASK_NAME", "APP_ID", "ENTITY_ID", "bucket"]
    pairs = a.join(c, [F.col(f"a.{k}") == F.col(f"c.{k}") for k in keys]).where(F.col("a.id") < F.col("c.id"))
    lo = F.greatest(F.col("a.START_DATE_TIME"), F.col("c.START_DATE_TIME"))
    hi = F.least(F.col("a.END_DATE_TIME"), F.col("c.END_DATE_TIME"))
    pairs = pairs.where((lo <= hi) & (F.floor(F.unix_seconds(lo) / b) == F.col("a.bucket")))
    first_run = F.struct(F.col("a.id.JOB_RUN_ID"), F.col("a.id.TASK_RUN_ID")) <= \
        F.struct(F.col("c.id.JOB_RUN_ID"), F.col("c.id.TASK_RUN_ID"))
    return pairs.select(
        F.col("a.TASK_NAME").alias("TASK_NAME"), F.col("a.APP_ID").alias("APP_ID"),
        F.col("a.ENTITY_ID").alias("ENTITY_ID"),
        F.when(first_run, F.col("a.id.JOB_RUN_ID")).otherwise(F.col("c.id.JOB_RUN_ID")).alias("run_a"),
        F.when(first_run, F.col("c.id.JOB_RUN_ID")).otherwise(F.col("a.id.JOB_RUN_ID")).alias("run_b"),
        seconds_between(lo, hi).alias("overlap_seconds"))
