"""Parsing raw JSON-lines run logs into records.

A line is a record when it is one JSON object whose ``timestamp``,
``level`` and ``message`` fields are all JSON strings. Lines are parsed to
VARIANT (strict JSON, escapes decoded) and the field types are checked on
the parsed value, so a number in ``level`` or a cut-off line is rejected
rather than coerced. File names are ``{job}__{task}_{yyyy_MM_ddTHH_mm_ss}.log``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.latest import first_per_key

# Log file names: job, then '__', then task, then the start time and '.log'.
FILE_PATTERN = r"^(.*?)__(.*)_[0-9]{4}_[0-9]{2}_[0-9]{2}T[0-9]{2}_[0-9]{2}_[0-9]{2}\.log$"
FIELDS = ["timestamp", "level", "message"]


def job_name(log_file: Column) -> Column:
    return F.when(log_file.rlike(FILE_PATTERN), F.regexp_extract(log_file, FILE_PATTERN, 1))


def task_name(log_file: Column) -> Column:
    return F.when(log_file.rlike(FILE_PATTERN), F.regexp_extract(log_file, FILE_PATTERN, 2))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``_ok`` (a valid record) and the decoded fields."""
    parsed = lines.withColumn("_v", F.expr("try_parse_json(line)"))
    # The parser stops after the first value. Only a line that is a single value also parses inside brackets and as a field.
    ok = (F.col("_v").isNotNull()
          & F.expr("schema_of_variant(_v)").startswith("OBJECT<")
          & F.expr("try_parse_json('[' || line || ']')").isNotNull()
          & F.expr("try_parse_json('{\"x\":' || line || '}')").isNotNull())
    for f in FIELDS:
        ok = ok & (F.expr(f"schema_of_variant(variant_get(_v, '$.{f}'))") == "STRING")
    out = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    for f in FIELDS:
        out = out.withColumn("_" + f, F.when(F.col("_ok"), F.expr(f"variant_get(_v, '$.{f}', 'string')")))
    return out.drop("_v")


def log_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct log lines into records and quarantined lines.

    Identical repeated lines (files shipped twice) count once. Should one
    file and line number carry different valid lines, the smallest line text
    is kept, so each (file, line) yields one record.
    """
    parsed = parse_lines(lines.select("log_file", "line_no", "line"))
    # Only the line itself is moved between tasks; its fields are read once it is chosen.
    chosen = first_per_key(parsed.where("_ok"), ["log_file", "line_no"], [], ["line"]).withColumn("_v", F.expr("try_parse_json(line)"))
    records = chosen.withColumns({"_" + f: F.expr(f"variant_get(_v, '$.{f}', 'string')") for f in FIELDS}).select(
        "log_file", "line_no", job_name(F.col("log_file")).alias("job_name"),
        task_name(F.col("log_file")).alias("task_name"),
        F.try_to_timestamp(F.col("_timestamp"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("logged_at"),
        F.col("_level").alias("level"), F.col("_message").alias("message"))
    bad = parsed.where(~F.col("_ok")).select("log_file", "line_no", "line").distinct()
    return records, bad


def run_parameters(records: DataFrame) -> DataFrame:
    """One row per log file with its logged parameters, outcome and row count."""
    names = ["job_id", "job_run_id", "task_run_id", "app_id", "entity_id", "source_table",
             "target_table", "is_delschema"]
    msg = F.col("message")
    param = F.regexp_extract(msg, r"^param key ([^:]*?): ", 1)
    after_first = F.expr("substr(message, instr(message, ': ') + 2)")
    is_param = msg.startswith("param key ") & msg.contains(": ")
    outcome = F.regexp_extract(msg, r"^Setting job status as (SUCCEEDED|FAILED)$", 1)
    inserted = F.regexp_extract(msg, r"^Number of rows inserted: (.*)$", 1)
    aggs = []
    for n in names:
        aggs.append(F.max(F.when(is_param & (param == n), F.struct(F.col("line_no"), after_first.alias("v"))))
                    .alias("p_" + n))
    aggs.append(F.max(F.when(outcome != "", F.struct(F.col("line_no"), outcome.alias("v")))).alias("p_outcome"))
    aggs.append(F.max(F.when(msg.startswith("Number of rows inserted: "),
                             F.struct(F.col("line_no"), inserted.alias("v")))).alias("p_rows"))
    per_file = records.groupBy("log_file").agg(*aggs)
    return per_file.select("log_file", *[F.col(f"p_{n}.v").alias(n) for n in names],
                           F.col("p_outcome.v").alias("outcome"),
                           F.col("p_rows.v").try_cast("bigint").alias("rows_inserted"))
