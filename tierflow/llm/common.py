"""Helpers shared by the corpus operators: reading text columns in bounded pieces and staging tables.

Executors and the machine that submits the job share no local disk. Whatever
one step leaves for a later one is written below the cluster's checkpoint
folder (``spark.checkpoint.dir``), so it survives the loss of executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.session import checkpoint_dir

SLICE_BYTES = 1 << 20
BATCH_ROWS = 500

_staged: list[str] = []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> F.Column:
    """The text of a row, a missing one read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def small_batches() -> None:
    """Hand texts to Python in batches of some hundred rows, so that workers need little memory."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder once and return it read back.

    Cuts the plan: later steps read the rows instead of computing them again,
    and see the same rows even where a plan could give them in another order.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/staged/{label}-{uuid.uuid4().hex}"
    _staged.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_staged(spark: SparkSession) -> int:
    """Remove the tables that ``stage`` wrote in this process; call it once their results are stored."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    count = len(_staged)
    while _staged:
        path = jvm.org.apache.hadoop.fs.Path(_staged.pop())
        path.getFileSystem(conf).delete(path, True)
    return count


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], members: str = "members") -> DataFrame:
    """Join rows with the one row of their group, without all rows of a large group meeting in one task.

    ``members`` is the column of ``groups`` that has each group's number of
    rows. A group with over a thousandth of all rows is joined where its rows
    are; there are fewer than a thousand of these.
    """
    total = groups.agg(F.sum(members)).first()[0] or 0
    large = F.col(members) * 1000 > total
    hot = F.broadcast(groups.where(large).drop(members))
    cold = rows.join(F.broadcast(groups.where(large).select(*keys)), keys, "left_anti").join(groups.where(~large).drop(members), keys)
    return rows.join(hot, keys).unionByName(cold)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of text; a longer text is alone in its piece."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and the offset where each row's bytes begin (and the last end)."""
    array = pa.array(array.cast(pa.large_binary()).fill_null(b"")) if array.null_count else array.cast(pa.large_binary())
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset: array.offset + len(array) + 1]
    data = array.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]
