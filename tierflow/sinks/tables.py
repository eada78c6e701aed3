"""Table writes on plain Parquet catalog tables.

Parquet tables have no row-level update, so a table that depends on its own
previous contents (control table, dimension) is rewritten: the new contents
go to a fresh folder and the catalog entry is repointed to it with
``ALTER TABLE ... SET LOCATION``. Readers see either the old or the new
version, and a failed write leaves the old data in place. Partitions of staging
tables are repointed in the same way, tenant by tenant; audit tables are appended to.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.predicates import require_not_null
from tierflow.session import Workspace, new_version_path

NOT_NULL_PROPERTY = "tierflow.not_null"


def ddl(schema: T.StructType, varchar: Iterable[str] = ()) -> str:
    """Column list of a ``CREATE TABLE``; ``varchar`` columns get ``VARCHAR(100)``."""
    limited = set(varchar)
    parts = []
    for f in schema.fields:
        typ = "VARCHAR(100)" if f.name in limited else f.dataType.simpleString().upper()
        parts.append(f"`{f.name}` {typ}")
    return ", ".join(parts)


def create_table(spark: SparkSession, table: str, schema: T.StructType,
                 partition_by: Sequence[str] = (), varchar: Iterable[str] = (),
                 replace: bool = False, bucket_by: Sequence[str] = (), buckets: int | None = None) -> None:
    """Create a Parquet table, dropping an earlier one (schema and rows) if ``replace``.

    ``bucket_by`` stores rows in hash buckets of those columns, so joins on
    them read the table without a shuffle.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    if bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        part += f" CLUSTERED BY ({', '.join(bucket_by)}) INTO {n} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema, varchar)}) USING parquet{part}")


def conform(df: DataFrame, schema: T.StructType, varchar: Iterable[str] = (),
            limit: int = 100) -> DataFrame:
    """Cast to the declared types in declared order and enforce text limits."""
    limited = set(varchar)
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in limited:
            c = F.when(F.length(c) > limit,
                       F.raise_error(F.lit(f"value of {f.name} longer than {limit} characters"))
                       ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


def not_null_columns(spark: SparkSession, table: str) -> list[str]:
    """Columns declared never NULL through the table property."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    value = props.get(NOT_NULL_PROPERTY, "")
    return [c for c in value.split(",") if c]


def set_not_null(spark: SparkSession, table: str, columns: Sequence[str]) -> None:
    """Declare ``columns`` never NULL; refused while a stored row has NULL in one of them.

    The declaration is a table property that every later write through this
    module checks inside its own plan.
    """
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    if spark.table(table).where(cond).limit(1).count() > 0:
        raise ValueError(f"{table} has rows with NULL in {', '.join(columns)}; constraint not set")
    current = not_null_columns(spark, table)
    merged = ",".join(dict.fromkeys([*current, *columns]))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{NOT_NULL_PROPERTY}' = '{merged}')")


def guarded(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """``df`` with the table's NOT NULL constraints checked while it is written."""
    cols = not_null_columns(spark, table) if spark.catalog.tableExists(table) else []
    return require_not_null(df, cols, table) if cols else df


def replace_contents(spark: SparkSession, ws: Workspace, table: str, name: str,
                     df: DataFrame) -> str:
    """Replace all rows of ``table`` in one commit; return the new folder.

    The rows are written to a new folder, then the table is repointed to it.
    A bucketed table keeps its layout: its rows are written into its buckets.
    """
    spec = bucket_spec(spark, table)
    if spec is not None:
        return replace_bucketed(spark, ws, table, name, [df], spec[1], spec[0])
    path = new_version_path(ws, name)
    guarded(spark, table, df).write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return path


def append_rows(spark: SparkSession, table: str, rows: Sequence[tuple], columns: Sequence[str] | None = None) -> None:
    """Append literal rows, by position or for the named ``columns`` (others NULL)."""
    target = spark.table(table).schema
    names = list(columns) if columns is not None else target.fieldNames()
    schema = T.StructType([target[n] for n in names])
    df = spark.createDataFrame(list(rows), schema)
    missing = [f for f in target.fields if f.name not in names]
    df = df.select(*names, *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    append(spark, table, df)


def add_columns(spark: SparkSession, table: str, fields: Sequence[T.StructField]) -> list[str]:
    """Add nullable columns that are absent; existing rows read NULL there. Returns the added names."""
    present = {c.lower() for c in spark.table(table).columns}
    new = [f for f in fields if f.name.lower() not in present]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    return [f.name for f in new]


def observed(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """``df`` with metrics collected by the job that writes it, at no extra pass.

    ``observation.get`` returns them once the write has run, also for zero rows.
    """
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def truncate(spark: SparkSession, table: str) -> None:
    """Remove all rows, keeping the schema."""
    spark.sql(f"TRUNCATE TABLE {table}")


def append(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append rows by column name to an existing table."""
    cols = spark.table(table).columns
    guarded(spark, table, df.select(*cols)).write.insertInto(table)


def overwrite_partitions(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Replace exactly the partitions that ``df`` has rows for; writing the same rows again changes nothing."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    # insertInto takes the overwrite mode from the session, not from writer options.
    spark.conf.set(key, "dynamic")
    try:
        guarded(spark, table, df.select(*spark.table(table).columns)).write.insertInto(table, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def write_tenants(spark: SparkSession, table: str, df: DataFrame, folder: str) -> None:
    """Write rows for ``table`` to a new folder, one subfolder per tenant; the table does not show them yet."""
    # Rebalance by tenant: adaptive execution merges small tenants and splits a hot
    # one, so each partition gets few, well-sized files and no task takes a third.
    rows = guarded(spark, table, df.select(*spark.table(table).columns)).hint("rebalance", "APP_ID", "ENTITY_ID")
    rows.write.mode("errorifexists").partitionBy("APP_ID", "ENTITY_ID").parquet(folder)


def point_tenants(spark: SparkSession, table: str, folder: str, tenants: Sequence[tuple[int, int]]) -> None:
    """Let ``table`` show what ``write_tenants`` wrote for the given tenants, in place of their earlier rows.

    A tenant without rows there becomes empty. Partitions of other tenants
    and the files of earlier batches are untouched.
    """
    present = {row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    new = []
    for app_id, entity_id in tenants:
        name = f"APP_ID={app_id}/ENTITY_ID={entity_id}"
        place = f"PARTITION (APP_ID={app_id}, ENTITY_ID={entity_id})"
        if name in present:
            spark.sql(f"ALTER TABLE {table} {place} SET LOCATION '{folder}/{name}'")
        else:
            new.append(f"{place} LOCATION '{folder}/{name}'")
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
    spark.catalog.refreshTable(table)


def location(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's current rows."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"].rstrip("/")


def bucket_spec(spark: SparkSession, table: str) -> tuple[int, list[str]] | None:
    """(number of buckets, bucket columns) of a bucketed table, or None."""
    if not spark.catalog.tableExists(table):
        return None
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if "Num Buckets" not in info:
        return None
    cols = [c.strip().strip("`") for c in info.get("Bucket Columns", "").strip("[]").split(",") if c.strip()]
    return int(info["Num Buckets"]), cols


def bucket_count(spark: SparkSession, table: str) -> int | None:
    """Number of buckets of a bucketed table, or None."""
    spec = bucket_spec(spark, table)
    return spec[0] if spec else None


def replace_bucketed(spark: SparkSession, ws: Workspace, table: str, name: str,
                     parts: Sequence[DataFrame], keys: Sequence[str], buckets: int | None = None,
                     path: str | None = None, after_part: Callable[[], None] = lambda: None) -> str:
    """Replace all rows of ``table`` with ``parts``, stored in hash buckets of ``keys``.

    Every part is hash-partitioned by ``keys`` into the bucket count and
    written as one file per bucket into one new folder; the table is then
    repointed to it, so the parts become visible together in one commit.
    A part that already comes out of a scan bucketed the same way needs no
    shuffle (Spark drops the redundant repartition), so joins with the stored
    table and its rewrite leave the large side in place. ``after_part`` is
    called when a part has been written.
    """
    n = bucket_count(spark, table) or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = path or new_version_path(ws, name)
    staging = ws.table(f"_staging_{uuid.uuid4().hex[:12]}")
    try:
        for i, part in enumerate(parts):
            data = guarded(spark, table, part).repartition(n, *keys)
            if i == 0:
                data.write.bucketBy(n, *keys).option("path", path).saveAsTable(staging)
            else:
                data.write.insertInto(staging)
            after_part()
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(staging).schema.fields)
            spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet "
                      f"CLUSTERED BY ({', '.join(keys)}) INTO {n} BUCKETS LOCATION '{path}'")
    finally:
        # The staging entry is external: dropping it removes the name, not the files.
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
    return path
