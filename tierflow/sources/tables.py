"""Reading tables by name, path or JDBC connection, in batch or as a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system (False if absent).

    A failed check raises: taken for "absent", it would make a caller start afresh over existing data.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of table ``name`` in ``data_dir`` as a stream.

    A table stored as the folder ``{name}.parquet`` is streamed file by file
    as files land in it. A table stored as single files beside others is
    streamed from ``data_dir``, picking up every file named
    ``{name}.parquet`` or ``{name}-*.parquet`` once. The schema is fixed up
    front, as streams need.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}{{.parquet,-*.parquet}}").parquet(data_dir)


def read_source(spark: SparkSession, source: str, jdbc: dict | None = None) -> DataFrame:
    """Read a source-system table.

    ``source`` is a catalog name (``catalog.schema.table``) or, with ``jdbc``
    options, the table of a database connection. JDBC reads should carry
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` so
    that the scan is split over executors.
    """
    if jdbc is not None:
        return spark.read.format("jdbc").options(dbtable=source, **jdbc).load()
    if "/" in source:
        return spark.read.parquet(source)
    return spark.table(source)


def delete_table_name(source: str, live_schema: str = "dbo", delete_schema: str = "del") -> str:
    """Name of the sibling delete table: the schema part ``dbo`` becomes ``del``.

    Only the schema part is replaced. A name without that schema part raises,
    so a live table is never read as its own delete feed.
    """
    parts = source.split(".")
    if len(parts) < 2 or parts[-2] != live_schema:
        raise ValueError(f"source {source!r} has no schema part {live_schema!r}")
    parts[-2] = delete_schema
    return ".".join(parts)


@dataclass(frozen=True)
class Namespace:
    """Where an environment's tables live: ``{catalog}.{layer}[_{region}].{name}``.

    One setting names the catalog for every layer, so control, audit, bronze
    and silver tables of one environment never point into another's.
    """

    catalog: str

    def table(self, layer: str, name: str, region: str | None = None) -> str:
        schema = f"{layer}_{region}" if region else layer
        return f"{self.catalog}.{schema}.{name}"


def read_deletes(spark: SparkSession, source: str, jdbc: dict | None = None) -> DataFrame:
    """Read the delete feed that sits beside ``source`` (schema ``dbo`` becomes ``del``)."""
    return read_source(spark, delete_table_name(source), jdbc)
