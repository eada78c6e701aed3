"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits; two texts are linked when theirs differ in at most
``distance`` bits. Candidates come from ``2^(distance+1) - 1`` hash tables,
each of which looks at about half of the bits. The bit masks are built so that
any set of up to ``distance`` bits is left out entirely by at least one mask:
every linked pair therefore meets in some table, without exception.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.common import slices, small_batches, stage
from tierflow.llm.components import connected_components

BITS = 64
BUCKET_LIMIT = 512


def simhash(text: bytes, words: int = 4) -> int:
    """64-bit fingerprint of a UTF-8 text: the majority of its word shingles' hashes, bit by bit.

    Shingles are runs of ``words`` words joined by a blank, repeats counted,
    A-Z lower-cased; a shorter text is one shingle, an empty one gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    count = max(1, len(tokens) - words + 1)
    starts = [0, *ends[:count - 1].tolist()]
    stops = (ends[-count:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint_column(text: F.Column, words: int = 4) -> F.Column:
    """The fingerprint of a text column as a signed 64-bit number; a missing text counts as empty."""
    small_batches()

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = []
        for piece in slices(pa.record_batch([texts], ["text"])):
            found += [simhash(x.as_buffer().to_pybytes() if x.is_valid else b"", words)
                      for x in piece.column(0).cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))
    return fingerprints(text)


def covering_masks(distance: int) -> list[int]:
    """Bit masks such that any ``distance`` bits are all outside at least one of them, as signed numbers.

    Each bit position gets a non-zero vector of ``distance + 1`` bits. Mask v
    holds the positions whose vector has an odd number of ones in common with
    v. Any ``distance`` vectors leave room for a v that has an even number in
    common with all of them.
    """
    vectors = (1 << (distance + 1)) - 1
    masks = [sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & v).bit_count() % 2)
             for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _links_within(distance: int):
    """For the fingerprints of one bucket, links that join exactly those within ``distance`` of each other, at most one each."""
    small_batches()

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def links(buckets: pa.Array) -> pa.Array:
        rows = []
        for members in buckets:
            rest = np.unique(members.values.to_numpy(zero_copy_only=False))
            found, reached = [], []
            while len(rest):
                here, rest = (reached.pop(), rest) if reached else (rest[0], rest[1:])
                near = np.bitwise_count(rest.view(np.uint64) ^ np.int64(here).view(np.uint64)) <= distance
                found += [{"a": int(here), "b": int(x)} for x in rest[near]]
                reached += rest[near].tolist()
                rest = rest[~near]
            rows.append(found)
        return pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))
    return links


def _links_by_flips(members: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints of crowded buckets, without comparing them with each other.

    Two fingerprints are at most ``distance`` bits apart exactly when some
    value lies within half that distance of both. Each one is therefore listed
    under all values that up to half the bits lead to, and linked to the
    smallest one listed there: work in proportion to the members.
    """
    flips = members.select("fingerprint", F.col("fingerprint").alias("meet"), F.lit(-1).alias("bit"))
    for _ in range((distance + 1) // 2):
        # bit 64 stands for "no further bit"
        flips = (flips.withColumn("bit", F.explode(F.expr(f"sequence(least(bit + 1, {BITS}), {BITS})")))
                 .withColumn("meet", F.expr(f"if(bit < {BITS}, meet ^ shiftleft(1L, bit), meet)")))
    # Only so many fingerprints as there are flips of one value can be listed under it, so no window is large.
    first = F.min("fingerprint").over(Window.partitionBy("meet"))
    pairs = flips.select("fingerprint", first.alias("first")).where("fingerprint <> first").distinct()
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first"))) <= distance
    return pairs.where(near).select(F.col("fingerprint").alias("a"), F.col("first").alias("b"))


def near_links(fingerprints: DataFrame, distance: int = 4, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) whose components are those of all pairs at most ``distance`` bits apart.

    ``fingerprints`` holds distinct values in column ``fingerprint``. Buckets
    of up to ``bucket_limit`` members are compared in place; larger ones are
    linked exactly by another way that does not compare members, for an even
    ``distance``.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in covering_masks(distance)])
    listed = fingerprints.select("fingerprint", F.posexplode(keys).alias("mask", "key"))
    sizes = listed.groupBy("mask", "key").agg(F.count("*").alias("members")).where("members > 1")
    # Spark judges these rows by the few fingerprints they come from, and would send all of them through its driver.
    shared = stage(listed.join(sizes.hint("merge"), ["mask", "key"]), "buckets")
    small = (shared.where(F.col("members") <= bucket_limit).groupBy("mask", "key")
             .agg(F.collect_list("fingerprint").alias("bucket"))
             .select(F.explode(_links_within(distance)("bucket")).alias("link")).select("link.a", "link.b"))
    crowded = shared.where(F.col("members") > bucket_limit).select("fingerprint").distinct()
    return small.unionByName(_links_by_flips(crowded, distance))


def group_fingerprints(rows: DataFrame, distance: int = 4, key: str = "doc_id", bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Add ``component_id`` and ``is_kept`` to every row of a table with a ``fingerprint`` column.

    ``component_id`` is the smallest key reachable over links, the row's own
    included; ``is_kept`` marks exactly one row of each component, the one
    with that key. Repeated rows are linked like any others. Rows without a
    key take part and are kept only where their component has no key at all.
    Columns with the names of the added ones are replaced; an empty table
    gives an empty result.
    """
    rows = stage(rows.withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.col("_row").alias("row")))
    classes = stage(rows.groupBy("fingerprint").agg(first.alias("first")), "fingerprint-classes")
    roots = connected_components(near_links(classes.select("fingerprint"), distance, bucket_limit))
    rooted = (classes.join(roots, classes["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("lowest"))
    named = rooted.join(lowest, "root").select("fingerprint", "lowest")
    return (rows.join(named, "fingerprint")
            .select(*[rows[c] for c in rows.columns if c not in ("_row", "component_id", "is_kept")],
                    F.col("lowest.key").alias("component_id"), (F.col("lowest.row") == F.col("_row")).alias("is_kept")))


def group_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``is_kept`` to every document.

    A missing text counts as empty, and empty texts are linked with each other.
    """
    return group_fingerprints(docs.withColumn("fingerprint", fingerprint_column(F.col(text), words)), distance, key)


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each component of near-duplicates, with the columns of ``docs`` unchanged."""
    own = {c: f"_own_{c}" for c in docs.columns if c in ("fingerprint", "component_id", "is_kept")}
    found = group_near_duplicates(docs.withColumnsRenamed(own), words, distance, text, key).where("is_kept")
    return found.drop("fingerprint", "component_id", "is_kept").withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns)


def near_duplicate_components(spark, folder: str) -> DataFrame:
    """Every document with its fingerprint and the component of near-duplicates it belongs to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = group_fingerprints(docs.select("doc_id", fingerprint_column(F.col("text")).alias("fingerprint")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
