"""Divide rows into shards of bounded size by extendible hashing.

A shard is a prefix of the bits of a row's hash. A bucket that holds too many
bytes is split on its next bit, and only such a bucket, so shards differ in
depth but none exceeds the limit, and adding rows later splits few of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import stage, whole_text

SHARD_BYTES = 64 << 20
DEEPEST = 63
SLACK = 4


def _prefix(value: str, bits: int | str) -> Column:
    """The first ``bits`` bits of a 64-bit hash, for 0 to 63 bits."""
    return F.expr(f"shiftrightunsigned(shiftrightunsigned({value}, 1), 63 - {bits})")


def _depths(rows: DataFrame, bits: int, limit: int) -> DataFrame:
    """For every prefix of ``bits`` bits in use, the depth of the first bucket on its path that fits, if any."""
    fine = rows.groupBy(_prefix("_hash", bits).alias("_fine")).agg(F.sum("_size").alias("size"), F.count("*").alias("n"))
    path = fine.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    path = path.withColumn("bucket", F.expr(f"shiftrightunsigned(_fine, {bits} - depth)"))
    fits = path.groupBy("depth", "bucket").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).where(f"size <= {limit} or n = 1")
    return (path.select("_fine", "depth", "bucket").join(fits.select("depth", "bucket", F.lit(True).alias("fits")), ["depth", "bucket"], "left")
            .groupBy("_fine").agg(F.min(F.when(F.col("fits"), F.col("depth"))).alias("_depth")))


def assign_shards(rows: DataFrame, size: Column, limit: int = SHARD_BYTES, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, the bits of the row's bucket as text, to every row.

    ``size`` gives a row's bytes; a missing size counts as 0. The bytes of a
    shard never exceed ``limit``, unless a single row does, which then stands
    alone. Rows with the same key share a shard as long as they fit in one
    together; the rows of a larger key are spread. One shard for everything
    has the empty name. A column named ``shard`` is replaced; an empty table
    stays empty.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    left = stage(rows.drop("shard").withColumns({"_size": F.coalesce(size.cast("bigint"), F.lit(0)), "_row": F.monotonically_increasing_id()}),
                 "shard-rows")
    columns = [c for c in left.columns if not c.startswith("_")]
    large = (left.groupBy(F.col(key).alias("_key")).agg(F.sum("_size").alias("_all"), F.count("*").alias("_n"))
             .where((F.col("_all") > limit) & (F.col("_n") > 1)).select("_key", F.lit(True).alias("_spread")))
    left = left.join(large, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn(
        "_hash", F.when(F.col("_spread"), F.xxhash64(key, "_row")).otherwise(F.xxhash64(key))).drop("_key", "_spread")
    total = left.agg(F.sum("_size")).first()[0] or 0
    bits = min(DEEPEST, max(0, math.ceil(math.log2(max(1, total / limit)))) + SLACK)
    done = []
    while True:
        placed = left.withColumn("_fine", _prefix("_hash", bits)).join(_depths(left, bits, limit), "_fine")
        placed = placed.withColumn("_depth", F.coalesce("_depth", F.lit(DEEPEST if bits == DEEPEST else None).cast("int")))
        path = F.lpad(F.bin(_prefix("_hash", "_depth")), F.col("_depth"), "0")
        done.append(placed.where("_depth is not null").select(*columns, path.alias("shard")))
        if bits == DEEPEST:
            break
        left = stage(placed.where("_depth is null").drop("_fine", "_depth"), "shard-rows")
        if left.isEmpty():
            break
        bits = min(DEEPEST, bits + 2 * SLACK)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def document_shards(spark, folder: str) -> DataFrame:
    """Every document with its size in bytes and the shard that it belongs to, of 64 MiB at most."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return assign_shards(docs.select("doc_id", F.octet_length(whole_text()).alias("bytes")), F.col("bytes"))
