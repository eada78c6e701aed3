"""Contiguous surrogate keys without a single-task window.

``row_number()`` over an unpartitioned window runs in one task. Instead the
rows are range-partitioned and sorted by the ordering columns and
materialised in the shared checkpoint folder, which freezes the sampled range
boundaries and the order inside each partition. Each row's position inside
its partition then comes from ``monotonically_increasing_id`` (its low 33
bits), and per-partition offsets from a count per partition: one row per
partition, a size bounded by the partition count, so it is broadcast.

The result equals ``after + row_number() OVER (ORDER BY order_by)`` when
``order_by`` is unique, and is reproducible after executor loss because every
input of the numbering is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.session import cut_lineage


def assign_keys(df: DataFrame, column: str, after: int, order_by: list[str],
                num_partitions: int | None = None) -> DataFrame:
    """Number rows ``after + 1, after + 2, ...`` in ``order_by`` order into ``column``."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by))
    pos = (ranged.withColumn("_part", F.spark_partition_id())
           .withColumn("_pos", F.monotonically_increasing_id()
                       - F.shiftleft(F.col("_part").cast("long"), 33)))
    counts = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = pos.join(F.broadcast(offsets), "_part")
    return keyed.withColumn(column, F.lit(after).cast("long") + F.col("_offset") + F.col("_pos") + 1) \
        .drop("_part", "_pos", "_offset")
