"""Reports over the source feeds: validation, duplicates, overlaps, profiles, volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.timecols import ts_lit, utc_month
from tierflow.operators.changes import flag_changes, latest_change_per_key, window_changes
from tierflow.operators.enrich import department_top_salary, enrich, latest_department_names
from tierflow.operators.latest import first_per_key
from tierflow.schemas import DEPARTMENT_COLUMNS, DEPARTMENT_KEY, EMPLOYEE_COLUMNS, EMPLOYEE_KEY, TENANT
from tierflow.session import use_utc, workspace
from tierflow.sinks.tables import replace_contents
from tierflow.sources.tables import read_table

WINDOW = ("2024-01-01 00:00:00", "2024-07-01 00:00:00")


def _feeds(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return read_table(spark, data_dir, "employee_feed"), read_table(spark, data_dir, "employee_deletes")


def latest_change_per_key_report(spark: SparkSession, data_dir: str, start: str = WINDOW[0],
                                 end: str = WINDOW[1]) -> DataFrame:
    """Latest flagged change per employee key in the window, with its candidate count."""
    live, dels = _feeds(spark, data_dir)
    rows = window_changes(live, dels, ts_lit(start), ts_lit(end)).where(F.col("EMPLOYEE_ID").isNotNull())
    return latest_change_per_key(rows, count_as="candidates")


def enrich_batch(spark: SparkSession, data_dir: str, start: str = WINDOW[0], end: str = WINDOW[1]) -> DataFrame:
    """Latest change per key with department top salary and department name."""
    live, dels = _feeds(spark, data_dir)
    rows = window_changes(live, dels, ts_lit(start), ts_lit(end)).where(F.col("EMPLOYEE_ID").isNotNull())
    names = latest_department_names(read_table(spark, data_dir, "department_feed"))
    return enrich(latest_change_per_key(rows), department_top_salary(live), names)


def current_departments(feed: DataFrame, deletes: DataFrame) -> DataFrame:
    """Latest dated row per department key; keys whose latest row is a deletion are left out.

    Order: latest ``LAST_UPDATED_DT``; at equal times the delete row, then
    the larger name with NULL last (all via a map-side ``max`` of a struct).
    """
    rows = flag_changes(feed, deletes, DEPARTMENT_COLUMNS).where(F.col("LAST_UPDATED_DT").isNotNull())
    picked = first_per_key(rows, DEPARTMENT_KEY,
                           [F.col("LAST_UPDATED_DT"), F.col("IS_DELETED"), F.col("DEPARTMENT_NAME")],
                           ["IS_DELETED", "DEPARTMENT_NAME", "MANAGER_ID", "LOCATION_ID", "LAST_UPDATED_DT"],
                           largest=True)
    return picked.where(F.col("IS_DELETED") == "N").select(
        *DEPARTMENT_KEY, "DEPARTMENT_NAME", "MANAGER_ID", "LOCATION_ID", "LAST_UPDATED_DT")


def department_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department lookup as of now: latest version per tenant department, deleted ones left out."""
    use_utc(spark)
    return current_departments(read_table(spark, data_dir, "department_feed"),
                               read_table(spark, data_dir, "department_deletes"))


def validation_reasons(feed: DataFrame, departments: DataFrame, now) -> DataFrame:
    """Each feed row with the ordered list of rules it breaks (empty when none)."""
    known = departments.select(*DEPARTMENT_KEY).distinct().withColumn("_known", F.lit(True))
    marked = feed.join(known, DEPARTMENT_KEY, "left")
    checks = [
        ("null_employee_id", F.col("EMPLOYEE_ID").isNull()),
        ("null_updated_dt", F.col("LAST_UPDATED_DT").isNull()),
        ("updated_after_now", F.coalesce(F.col("LAST_UPDATED_DT") > now, F.lit(False))),
        ("unknown_department", F.col("DEPARTMENT_ID").isNotNull() & F.col("_known").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return marked.select(*EMPLOYEE_COLUMNS, reasons.alias("reasons"))


def validate_feed(feed: DataFrame, departments: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into (accepted rows, unchanged; quarantined rows with reasons)."""
    checked = validation_reasons(feed, departments, now)
    return (checked.where(F.size("reasons") == 0).drop("reasons"), checked.where(F.size("reasons") > 0))


def feed_validation(spark: SparkSession, data_dir: str, now: str = "2025-01-01 00:00:00") -> DataFrame:
    """Quarantine feed rows that a history load cannot use or place, with reasons.

    The quarantined rows are written to the quarantine table and returned;
    accepted rows go on unchanged to the table ``employee_accepted``.
    """
    live, _ = _feeds(spark, data_dir)
    ws = workspace(spark)
    good, bad = validate_feed(live, read_table(spark, data_dir, "department_feed"), ts_lit(now))
    replace_contents(spark, ws, ws.table("employee_accepted"), "employee_accepted", good)
    replace_contents(spark, ws, ws.table("employee_quarantine"), "employee_quarantine", bad)
    return spark.table(ws.table("employee_quarantine"))


def feed_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that occur more than once, identical in every column, with their copies."""
    live, _ = _feeds(spark, data_dir)
    return (live.groupBy(*EMPLOYEE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def live_delete_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows present in both feeds, with their copies in each.

    Grouping keys treat NULL as equal, so rows compare null-safely.
    """
    live, dels = _feeds(spark, data_dir)
    both = flag_changes(live, dels, EMPLOYEE_COLUMNS)
    return (both.groupBy(*EMPLOYEE_COLUMNS).agg(
        F.count_if(F.col("IS_DELETED") == "N").cast("long").alias("live_copies"),
        F.count_if(F.col("IS_DELETED") == "Y").cast("long").alias("delete_copies"))
        .where((F.col("live_copies") > 0) & (F.col("delete_copies") > 0)))


def orphan_department_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department ids used by employee changes that the tenant's department feed never defines."""
    live, _ = _feeds(spark, data_dir)
    known = read_table(spark, data_dir, "department_feed").select(*DEPARTMENT_KEY).distinct()
    refs = live.where(F.col("DEPARTMENT_ID").isNotNull()).groupBy(*DEPARTMENT_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("EMPLOYEE_ID").alias("employees"))
    return refs.join(known, DEPARTMENT_KEY, "left_anti")


def tombstone_without_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee keys deleted in the delete feed that never appear in the live feed."""
    live, dels = _feeds(spark, data_dir)
    t = dels.where(F.col("EMPLOYEE_ID").isNotNull()).groupBy(*EMPLOYEE_KEY).agg(
        F.count(F.lit(1)).alias("tombstones"), F.min("LAST_UPDATED_DT").alias("first_deleted"),
        F.max("LAST_UPDATED_DT").alias("last_deleted"))
    return t.join(live.select(*EMPLOYEE_KEY).distinct(), EMPLOYEE_KEY, "left_anti")


def cross_entity_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids used in several entities of one application.

    Pre-aggregated per entity first, so a hot employee key shuffles one row
    per map partition and entity.
    """
    live, _ = _feeds(spark, data_dir)
    rows = live.where(F.col("EMPLOYEE_ID").isNotNull())
    per_entity = rows.groupBy("APP_ID", "EMPLOYEE_ID", "ENTITY_ID").agg(F.count(F.lit(1)).alias("_n"))
    ids = per_entity.groupBy("APP_ID", "EMPLOYEE_ID").agg(
        F.sort_array(F.collect_list("ENTITY_ID")).alias("entities"), F.sum("_n").alias("rows")) \
        .where(F.size("entities") >= 2)
    names = (rows.select("APP_ID", "EMPLOYEE_ID", "FIRST_NAME", "LAST_NAME").distinct()
             .groupBy("APP_ID", "EMPLOYEE_ID").agg(F.count(F.lit(1)).alias("names")))
    return ids.join(names, ["APP_ID", "EMPLOYEE_ID"]).select(
        "APP_ID", "EMPLOYEE_ID", "entities", F.col("rows").cast("long").alias("rows"), "names")


PROFILE_COLUMNS = [c for c in EMPLOYEE_COLUMNS if c not in TENANT]


def feed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and blank values per tenant and column, in one pass over the feed."""
    live, _ = _feeds(spark, data_dir)
    types = dict(live.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in PROFILE_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if types[c] == "string":
            aggs.append(F.count_if(F.col(c).isNotNull() & (F.trim(F.col(c)) == "")).alias(f"b_{c}"))
    per_tenant = live.groupBy(*TENANT).agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"),
                        (F.col(f"b_{c}") if types[c] == "string" else F.lit(None).cast("long")).alias("blanks"))
               for c in PROFILE_COLUMNS]
    return per_tenant.select(*TENANT, "rows", F.explode(F.array(*entries)).alias("e")).select(
        *TENANT, "e.column_name", F.col("rows").cast("long").alias("rows"),
        F.col("e.nulls").cast("long").alias("nulls"), F.col("e.blanks").cast("long").alias("blanks"))


def tenant_change_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly live and deleted change rows and changed keys per tenant, whatever the stamp."""
    live, dels = _feeds(spark, data_dir)
    rows = flag_changes(live, dels, EMPLOYEE_COLUMNS).where(F.col("LAST_UPDATED_DT").isNotNull())
    return rows.groupBy(*TENANT, utc_month(F.col("LAST_UPDATED_DT")).alias("month")).agg(
        F.count_if(F.col("IS_DELETED") == "N").cast("long").alias("live_rows"),
        F.count_if(F.col("IS_DELETED") == "Y").cast("long").alias("deleted_rows"),
        F.countDistinct("EMPLOYEE_ID").alias("changed_keys"))


def approx_distinct_employees(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employees per tenant and month."""
    live, _ = _feeds(spark, data_dir)
    rows = live.where(F.col("LAST_UPDATED_DT").isNotNull() & F.col("EMPLOYEE_ID").isNotNull())
    return rows.groupBy(*TENANT, utc_month(F.col("LAST_UPDATED_DT")).alias("month")).agg(
        F.approx_count_distinct("EMPLOYEE_ID", rsd).cast("double").alias("approx_employees"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of salary per tenant and department (rank error 1/accuracy)."""
    live, _ = _feeds(spark, data_dir)
    rows = live.where(F.col("SALARY").isNotNull())
    q = F.percentile_approx("SALARY", [0.5, 0.9], accuracy)
    return rows.groupBy(*DEPARTMENT_KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *DEPARTMENT_KEY, "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


def approx_frequent_changers(spark: SparkSession, data_dir: str, share: float = 0.0075) -> DataFrame:
    """Employee keys holding at least ``share`` of all keyed change rows.

    Counts are exact: the per-key count is combined map-side, so even a key
    with a third of all rows shuffles one row per map partition. The
    threshold lies between the 0.5% that must not be reported and the 1%
    that must be.
    """
    live, _ = _feeds(spark, data_dir)
    rows = live.where(F.col("EMPLOYEE_ID").isNotNull())
    counts = rows.groupBy(*EMPLOYEE_KEY).agg(F.count(F.lit(1)).alias("c"))
    total = rows.count()
    return counts.where(F.col("c") >= F.lit(share * total)).select(
        *EMPLOYEE_KEY, F.col("c").cast("double").alias("approx_rows"))
