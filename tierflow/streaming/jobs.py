"""Streaming loads over the change feeds and run logs.

Sources are the feed folders read as file streams; progress lives in a
checkpoint folder per query, so a restarted query resumes at the first
unprocessed file. File sinks commit through their metadata log (exactly
once); ``foreachBatch`` sinks are written so that re-running a batch after a
failure gives the same table.
"""

from __future__ import annotations

import datetime as _dt
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.changes import employee_change_order
from tierflow.operators.enrich import department_top_salary, enrich, latest_department_names
from tierflow.operators.extract import stamp_ingestion
from tierflow.operators.history import apply_history
from tierflow.operators.latest import first_per_key
from tierflow.operators.logs import log_records, parse_lines
from tierflow.plans.silver import DIMENSION
from tierflow.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_KEY, EMPLOYEE_SOURCE, LOG_LINES, TENANT
from tierflow.session import Workspace, cut_lineage, use_disk_state, use_utc, workspace
from tierflow.sinks.tables import replace_bucketed
from tierflow.sources.tables import read_table, stream_table

# Hash buckets of the current-state table; an upsert rewrites only the
# buckets its batch touches.


def flagged_change_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Live rows ('N') and tombstones ('Y') of both feeds as one stream."""
    live = stream_table(spark, data_dir, "employee_feed", EMPLOYEE_SOURCE, max_files)
    dels = stream_table(spark, data_dir, "employee_deletes", EMPLOYEE_SOURCE, max_files)
    return (live.select(*EMPLOYEE_COLUMNS, F.lit("N").alias("IS_DELETED"))
            .unionByName(dels.select(*EMPLOYEE_COLUMNS, F.lit("Y").alias("IS_DELETED"))))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_bronze_changes(spark: SparkSession, data_dir: str, bronze_path: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None):
    """Append distinct flagged rows to a tenant-partitioned bronze folder.

    Rows equal in the 14 source columns and the flag are kept once however
    late they arrive, so the de-duplication state holds every distinct row
    ever seen; it is kept in the RocksDB state store unless the session chose
    another one.
    """
    use_disk_state(spark)
    rows = flagged_change_stream(spark, data_dir, max_files).dropDuplicates([*EMPLOYEE_COLUMNS, "IS_DELETED"])
    out = stamp_ingestion(rows, None, F.current_timestamp())
    writer = (out.writeStream.format("parquet").option("path", bronze_path)
              .option("checkpointLocation", checkpoint).partitionBy(*TENANT).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_bronze_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both employee feeds into bronze as a stream; return bronze after all files."""
    use_utc(spark)
    ws = workspace(spark)
    _run(start_bronze_changes(spark, data_dir, ws.path("bronze_stream"), ws.path("_checkpoints", "bronze")))
    return spark.read.parquet(ws.path("bronze_stream")).select(
        *EMPLOYEE_COLUMNS, "IS_DELETED", "INGESTION_TIME", "INGESTION_ID")


def _winners(rows: DataFrame) -> DataFrame:
    payload = ["LAST_UPDATED_DT", "IS_DELETED", "SALARY",
               *[c for c in EMPLOYEE_COLUMNS if c not in ("LAST_UPDATED_DT", "SALARY")]]
    return first_per_key(rows, EMPLOYEE_KEY, employee_change_order(), payload).select(
        *EMPLOYEE_COLUMNS, "IS_DELETED")


def upsert_latest(batch: DataFrame, state_path: str) -> None:
    """Add one batch's winning row per key to the current-state folder.

    Files already there are never rewritten, so a stop at any moment loses
    nothing. Tombstones are kept too: an older change that arrives late never
    resurrects a deleted key. A batch that is applied twice leaves the same
    state, since readers take the winner of all rows of a key.
    """
    usable = batch.where(F.col("EMPLOYEE_ID").isNotNull() & F.col("LAST_UPDATED_DT").isNotNull())
    _winners(usable).write.mode("append").parquet(state_path)


def compact_latest(spark: SparkSession, state_path: str, new_path: str) -> None:
    """Write one row per key to a new folder, for a stream to go on with once it is stopped."""
    _winners(spark.read.parquet(state_path)).write.mode("errorifexists").parquet(new_path)


def start_latest_per_key(spark: SparkSession, data_dir: str, state_path: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None):
    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, state_path)

    writer = (flagged_change_stream(spark, data_dir, max_files).writeStream.foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Current employee rows: state winners that are not tombstones (none before the first batch)."""
    from tierflow.sources.tables import is_directory
    if not is_directory(spark, state_path):
        return spark.createDataFrame([], EMPLOYEE_SOURCE)
    return _winners(spark.read.parquet(state_path)).where(F.col("IS_DELETED") == "N").select(*EMPLOYEE_COLUMNS)


def stream_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current-state employee table from both change streams."""
    use_utc(spark)
    ws = workspace(spark)
    _run(start_latest_per_key(spark, data_dir, ws.path("employee_current"), ws.path("_checkpoints", "current")))
    return current_state(spark, ws.path("employee_current"))


def start_log_ingest(spark: SparkSession, data_dir: str, lines_path: str, quarantine_path: str,
                     checkpoint: str, available_now: bool = True, max_files: int | None = None) -> list:
    """Two queries over the log stream: distinct valid lines, and distinct quarantined lines.

    Each removes repeats among its own lines only, so that it does not move and remember those of the other.
    """
    use_disk_state(spark)
    columns = ["log_file", "line_no", "line"]
    parsed = parse_lines(stream_table(spark, data_dir, "log_lines", LOG_LINES, max_files))
    good = parsed.where("_ok").select(*columns).dropDuplicates(columns)
    bad = parsed.where(~F.col("_ok")).select(*columns).dropDuplicates(columns)
    queries = []
    for df, path, name in ((good, lines_path, "records"), (bad, quarantine_path, "quarantine")):
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint + "/" + name))
        queries.append((w.trigger(availableNow=True) if available_now else w).start())
    return queries


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse shipped run-log lines continuously; return the log records after all files."""
    use_utc(spark)
    ws = workspace(spark)
    for q in start_log_ingest(spark, data_dir, ws.path("log_lines_valid"), ws.path("log_quarantine"),
                              ws.path("_checkpoints", "logs")):
        _run(q)
    records, _ = log_records(spark.read.parquet(ws.path("log_lines_valid")))
    return records


def apply_history_batch(spark: SparkSession, ws: Workspace, batch: DataFrame, batch_id: int,
                        live: DataFrame, departments: DataFrame, actor: str,
                        now: _dt.datetime | None = None, stream: str = "") -> None:
    """One micro-batch as one incremental history load.

    The dimension's folder name carries the stream and the batch that wrote
    it, so a batch re-run after a failure that already committed is skipped.
    ``stream`` tells streams apart (their checkpoint folder does): each counts
    its batches from zero.
    """
    from tierflow.operators.changes import latest_change_per_key
    table = ws.table(DIMENSION)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    own = f"v_batch_{zlib.crc32(stream.encode()):08x}_"
    marker = f"{own}{batch_id:012d}"
    written = location.rstrip("/").split("/")[-1]
    if written.startswith(own) and written >= marker:
        return
    usable = batch.where(F.col("EMPLOYEE_ID").isNotNull())
    if usable.limit(1).count() == 0:
        return
    now = now or _dt.datetime.now(_dt.timezone.utc)
    enriched = enrich(latest_change_per_key(usable), department_top_salary(live),
                      latest_department_names(departments))
    change = apply_history(spark.table(table), enriched, now, actor)
    # Each attempt writes a fresh folder; only the repoint commits it, and it names the batch.
    replace_bucketed(spark, ws, table, DIMENSION, [change.kept, change.opened], EMPLOYEE_KEY,
                     path=ws.path("_data", DIMENSION, marker + "_" + uuid.uuid4().hex[:8]))


def stream_scd2_history(spark: SparkSession, data_dir: str, actor: str = "stream_scd2_history") -> DataFrame:
    """Apply type-2 history per micro-batch of the change streams to the stored dimension."""
    use_utc(spark)
    ws = workspace(spark)
    replace_bucketed(spark, ws, ws.table(DIMENSION), DIMENSION, [read_table(spark, data_dir, "emp_history")],
                     EMPLOYEE_KEY)
    live = read_table(spark, data_dir, "employee_feed")
    departments = read_table(spark, data_dir, "department_feed")

    checkpoint = ws.path("_checkpoints", "scd2")

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_history_batch(batch.sparkSession, ws, batch, batch_id, live, departments, actor, stream=checkpoint)

    q = (flagged_change_stream(spark, data_dir).writeStream.foreachBatch(each)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return spark.table(ws.table(DIMENSION))
