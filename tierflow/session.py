"""Session settings and the run workspace.

Jobs run on a session supplied by the caller. They pin the session time zone
to UTC (all stored instants are UTC) and resolve two shared locations from the
session: the checkpoint folder named by ``spark.checkpoint.dir`` and the
warehouse root where tables are written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "tierflow.warehouse.dir"


def use_utc(spark: SparkSession) -> None:
    """All stored instants are UTC; calendar functions must see UTC too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def session_warehouse(spark: SparkSession) -> str:
    """The session's warehouse folder, which Spark needs to be shared by all machines whatever its path looks like."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir``. Where the setting is unset, a folder
    under the session's warehouse directory is used and recorded in the
    setting, so every later checkpoint of the session lands in the same place.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured is None:
        configured = session_warehouse(spark) + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", configured)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session checkpoints on the server, which reads the setting.
        return configured
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used where a plan must not be recomputed differently (sampled range
    boundaries, positions within partitions) or would otherwise grow with
    every iteration. Reliable checkpoints survive the loss of executors.
    Writing a checkpoint runs the plan a second time unless it is cached, so
    the rows are persisted (spilling to disk) for the duration of the write.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> str:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the session chose a store.

    De-duplication state that must remember every distinct row outgrows
    executor memory; RocksDB keeps it on disk. A restarted query keeps the
    provider recorded in its checkpoint.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
            return ROCKSDB_PROVIDER
        except Exception:
            return current or ""
    return current


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables: ``tierflow.warehouse.dir`` or the session warehouse."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root is None:
        root = session_warehouse(spark) + "/tierflow"
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A catalog database with its own folder, holding one layer set of tables."""

    database: str
    location: str

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, *parts: str) -> str:
        return "/".join([self.location, *parts])


def workspace(spark: SparkSession, database: str | None = None, location: str | None = None) -> Workspace:
    """Open (creating if needed) the database that holds a job's tables.

    Without a name a fresh, uniquely named database is made under the
    warehouse root, so repeated runs over the same inputs never collide.
    """
    if database is None:
        database = "tierflow_" + uuid.uuid4().hex[:12]
    if location is None:
        location = warehouse_root(spark) + "/" + database
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return Workspace(database=database, location=location)


def new_version_path(ws: Workspace, table: str) -> str:
    """A fresh folder for the next full version of a table's contents."""
    return ws.path("_data", table, "v_" + uuid.uuid4().hex)
