"""Connected components of a link table, computed by repeated joins and group minima."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import join_groups, stage


def _lowest(pairs: DataFrame) -> DataFrame:
    return stage(pairs.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("members")), "lowest")


# So many links, some megabytes, are joined in one task; more are joined in rounds over the cluster.
FEW_LINKS = 1 << 18


def _join_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of all links that a task is given."""
    pairs = [np.stack([batch.column(name).to_numpy() for name in ("a", "b")]) for batch in batches]
    if not pairs:
        return
    nodes, ends = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    ends, roots, before = ends.reshape(2, -1), np.arange(len(nodes)), None
    while before is None or (roots != before).any():
        before = roots.copy()
        here = before[ends]
        np.minimum.at(roots, here, np.broadcast_to(here.min(0), here.shape))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch([pa.array(nodes), pa.array(nodes[roots])], ["node", "root"])


def connected_components(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """Map every node of ``links`` (columns a, b) to the smallest node it can reach.

    Returns (node, root), one row per node; a node without links does not
    appear. Up to ``few`` links are
    joined in one task. Otherwise, each round hangs a node's larger neighbours on its smallest one,
    then links its smaller neighbours with each other through the smallest
    (the "star" method), so chains halve and a few rounds suffice. Minima are
    combined before the shuffle, and the links of a node with very many stay
    spread over the tasks; every round is written to the shared folder.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    if edges.count() <= few:
        return stage(edges.coalesce(1).mapInArrow(_join_here, "node bigint, root bigint"), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = stage(join_groups(both, _lowest(both), ["a"]).where("b > a")
                     .select(F.col("b").alias("a"), F.least("a", "low").alias("b")), "hung-links")
        low = _lowest(hung)
        joined = join_groups(hung, low, ["a"]).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stage(joined.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(hash(a, b) as bigint))")).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
