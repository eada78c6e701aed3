"""Near-duplicate documents by the share of word shingles they have in common.

SuperMinHash signatures find candidates: every shingle walks through the
places of the signature in an order of its own, and its rank at a place grows
with the steps taken. Once all places of a document hold ranks of earlier
steps, later steps can change nothing and are left out. Documents whose
signatures agree in a whole band are candidates. Links are confirmed on the
full shingle sets, and linked documents form groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import join_groups, read_table, slices, small_batches, stage, whole_text
from tierflow.llm.components import connected_components

WORDS = 3
PERCENT = 85
# Two sets at the least similarity miss each other in all 24 bands of 5 places about once in a million.
BANDS, ROWS = 24, 5
PLACES = BANDS * ROWS
GROUP_SETS = 256          # candidates that are compared in one task; larger groups are spread
GROUP_SHINGLES = 1 << 22
FIRST_LEADERS = 64        # sets that find the core of large groups, and
LEADERS = 4096            # that are then sent to all tasks at once, with at most so many shingles together:
LEADER_SHINGLES = 1 << 22


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_sets(texts: list[bytes], words: int = WORDS, known: dict | None = None) -> list[np.ndarray]:
    """The distinct shingles of each text as ascending 64-bit hashes.

    A shingle is a run of ``words`` words, A-Z lower-cased. A shorter text is
    one shingle, a text without words has none.
    """
    known = _WordHashes() if known is None else known
    found = [text.lower().split() for text in texts]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    hashes = np.fromiter(map(known.__getitem__, chain.from_iterable(found)), np.uint64, int(lengths.sum()))
    ends = np.repeat(np.cumsum(lengths), lengths)
    at, mixed = np.arange(len(hashes)), np.zeros(len(hashes), np.uint64)
    for step in range(words):
        inside = at + step < ends
        mixed = _mix(mixed + np.where(inside, hashes[np.minimum(at + step, len(hashes) - 1)], np.uint64(step)) + np.uint64(1)) if len(at) else mixed
    starts = np.cumsum(lengths) - lengths
    counts = np.where(lengths, np.maximum(lengths - words + 1, 1), 0)
    return [np.unique(mixed[start: start + count]) for start, count in zip(starts.tolist(), counts.tolist())]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``PLACES`` ranks for each set; the ranks of empty sets mean nothing."""
    lengths = [len(x) for x in sets]
    owner, left = np.repeat(np.arange(len(sets)), lengths), np.concatenate([*sets, np.empty(0, np.uint64)])
    least = np.full(len(sets) * PLACES, 1 << 63, np.uint64)
    order = None  # for each shingle, the places still ahead of it (Fisher-Yates)
    for step in range(PLACES):
        if not len(left):
            break
        draw = _mix(left + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        pick = step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(PLACES - step) >> np.uint64(32)).astype(np.int64)
        row = np.arange(len(left))
        place = pick if order is None else order[row, pick].astype(np.int64)
        np.minimum.at(least, owner * PLACES + place, np.uint64(step << 32) | draw >> np.uint64(32))
        open_sets = least.reshape(-1, PLACES).max(1) >= np.uint64((step + 1) << 32)
        keep = open_sets[owner]
        if order is None:
            order = np.tile(np.arange(PLACES, dtype=np.uint8), (int(keep.sum()), 1))
            order[np.arange(len(order)), pick[keep]] = 0
        else:
            order[row, pick] = order[:, step]
            order = order if keep.all() else order[keep]
        left, owner = (left, owner) if keep.all() else (left[keep], owner[keep])
    return least.reshape(-1, PLACES)


def _texts(column: pa.Array) -> list[bytes]:
    return [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in column.cast(pa.large_binary())]


def sketch_column(text: F.Column, words: int = WORDS) -> F.Column:
    """Of each text: how many distinct shingles it has, a 128-bit digest of their set, and the hashes of its signature's bands."""
    kind = pa.struct([("n", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("bands", pa.list_(pa.int64()))])
    small_batches()
    known = _WordHashes()

    @F.arrow_udf("struct<n:bigint,low:bigint,high:bigint,bands:array<bigint>>")
    def sketches(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in slices(pa.record_batch([texts], ["text"])):
            sets = shingle_sets(_texts(piece.column(0)), words, known)
            if len(known) > 300_000:
                known.clear()
            ranks = signatures(sets).reshape(-1, BANDS, ROWS)
            keys = np.zeros(ranks.shape[:2], np.uint64)
            for row in range(ROWS):
                keys = _mix(keys + ranks[:, :, row])
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(x.tobytes()) for x in sets), np.int64).reshape(-1, 2)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel().view(np.int64)))
            parts.append(pa.StructArray.from_arrays([pa.array([len(x) for x in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                                                     bands], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)
    return sketches(text)


def _set_column(text: F.Column, words: int) -> F.Column:
    small_batches()

    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        found = [x.view(np.int64) for piece in slices(pa.record_batch([texts], ["text"])) for x in shingle_sets(_texts(piece.column(0)), words)]
        return pa.array(found, pa.list_(pa.int64()))
    return sets(text)


def _alike(shared: np.ndarray, one: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (one + sizes - shared)


def _group_sets(percent: int) -> Callable:
    """Of the sets of one group, those that links lead to get the same label: the smallest node among them."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        nodes, lists = rows.column("node").to_numpy(), rows.column("shingles").combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        values, places = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        labels = np.full(len(nodes), -1)
        for first in range(len(nodes)):
            reached = [first] if labels[first] < 0 else []
            labels[reached] = first
            while reached and (labels < 0).any():
                at = reached.pop()
                marked = np.zeros(len(values), np.int32)
                marked[places[starts[at]: starts[at] + sizes[at]]] = 1
                near = _alike(np.add.reduceat(marked[places], starts), sizes[at], sizes, percent) & (labels < 0)
                labels[near] = first
                reached += np.flatnonzero(near).tolist()
        return pa.table({"node": nodes, "label": nodes[labels]})
    return run


def _links_to(leaders: Broadcast, percent: int) -> Callable:
    """Links that join the sets of a table with all given leaders (group, node, shingles) that they are alike to.

    Each set is linked to one leader, and leaders that sets have in common are
    linked with each other: no more links than sets and leaders.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.unique(np.concatenate([x[2] for x in leaders.value]))
        placed = [(group, node, np.searchsorted(values, held)) for group, node, held in leaders.value]
        names = np.array([node for _, node, _ in placed])
        marked, joined = np.zeros(len(values) + 1, np.int32), np.arange(len(placed))
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, nodes, lists = batch.column("root").to_numpy(), batch.column("node").to_numpy(), batch.column("shingles")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            starts, flat = np.cumsum(sizes) - sizes, lists.flatten().to_numpy()
            places = np.minimum(np.searchsorted(values, flat), len(values) - 1)
            places[values[places] != flat] = len(values)
            own = np.full(len(nodes), -1)
            for number, (group, _, held) in enumerate(placed):
                if not (groups == group).any():
                    continue
                marked[held] = 1
                near = _alike(np.add.reduceat(marked[places], starts), len(held), sizes, percent) & (groups == group)
                marked[held] = 0
                met = np.unique(np.append(joined[own[near & (own >= 0)]], joined[number]))
                joined[np.isin(joined, met)] = met[0]
                own[near & (own < 0)] = number
            yield pa.record_batch([pa.array(nodes[own >= 0]), pa.array(names[own[own >= 0]])], ["a", "b"])
        yield pa.record_batch([pa.array(names), pa.array(names[joined])], ["a", "b"])
    return run


def _group_spread_sets(sets: DataFrame, percent: int, leaders: int, shingles: int) -> DataFrame:
    """Labels as those of ``_group_sets``, for groups too large for one task.

    Leaders are compared with all sets of their group, which stay where they
    are, in rounds. After the first round the largest part found in each group
    is its core. Every set that is still outside the core becomes a leader in
    its turn; a link between two sets outside is then found by either, and one
    into the core by the set outside.
    """
    spark = sets.sparkSession
    turn = F.xxhash64("node")
    links = spark.createDataFrame([], "a bigint, b bigint")
    labels, core, last = sets.select("root", "node", F.col("node").alias("label")), None, -(1 << 63)
    while True:
        outside = labels
        if core is not None:
            outside = labels.join(core, "root").where("label <> core")
        next_ones = (outside.select("node").withColumn("turn", turn).where(F.col("turn") > last).join(sets, "node")
                     .orderBy("turn").select("root", "node", "turn", "n").limit(min(leaders, FIRST_LEADERS) if core is None else leaders).collect())
        if not next_ones:
            return labels.select("node", "label")
        fit = np.searchsorted(np.cumsum([row["n"] for row in next_ones]), shingles)
        chosen = next_ones[:max(1, int(fit))]
        last = chosen[-1]["turn"]
        held = sets.where(F.col("node").isin([row["node"] for row in chosen])).select("root", "node", "shingles").toArrow()
        sent = spark.sparkContext.broadcast([(root, node, values.values.to_numpy()) for root, node, values in
                                             zip(held["root"].to_pylist(), held["node"].to_pylist(), held["shingles"])])
        links = stage(links.unionByName(sets.select("root", "node", "shingles").mapInArrow(_links_to(sent, percent), "a bigint, b bigint")), "set-links")
        sent.unpersist()
        joined = connected_components(links)
        labels = stage(sets.select("root", "node").join(joined, "node", "left").select(sets["root"], "node", F.coalesce(joined["root"], "node").alias("label")), "set-labels")
        if core is None:
            parts = labels.groupBy("root", "label").count()
            core = stage(parts.groupBy("root").agg(F.max_by("label", "count").alias("core")), "set-cores")
        else:  # a core's label can change as it grows
            core = stage(core.join(labels.select(F.col("node").alias("core"), "label"), "core").select("root", F.col("label").alias("core")), "set-cores")


def group_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, text: str = "text", key: str = "doc_id",
                  group_sets: int = GROUP_SETS, leaders: int = LEADERS) -> DataFrame:
    """The group of every document: doc, n_shingles, component_id and kept, one row for each row of ``docs``.

    Documents are linked when their distinct shingles have at least
    ``percent`` % of their union in common; ``component_id`` is the smallest
    key that links lead to, the document's own included, and ``kept`` tells
    that it is the document's own. Texts without words, and missing ones, are
    linked with nothing. Repeated rows are linked like any others. A row
    without a key takes part; it is kept only where no linked row has a key.
    An empty table gives an empty result.
    """
    content = F.xxhash64(whole_text(text))
    sketches = stage(docs.select(F.col(key).alias("doc"), content.alias("content"), sketch_column(F.col(text), words).alias("s")).select("doc", "content", "s.*"), "sketches")
    # Equal sets are one node. Numbers are given while the nodes are written, and stay.
    nodes = stage(sketches.where("n > 0").groupBy("low", "high").agg(
        F.min("doc").alias("first"), F.min(F.struct("doc", "content")).alias("sample"), F.max("bands").alias("bands"), F.max("n").alias("n"),
        F.count("*").alias("members")).withColumn("node", F.monotonically_increasing_id()), "sets")

    listed = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    buckets = stage(listed.groupBy("band", "hash").agg(F.min("node").alias("b"), F.count("*").alias("members")).where("members > 1"), "bands")
    candidates = connected_components(join_groups(listed, buckets, ["band", "hash"]).select(F.col("node").alias("a"), "b").distinct())
    candidates = stage(candidates.join(nodes.select("node", "sample", "n"), "node"), "candidates")
    sizes = candidates.groupBy("root").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"))
    large = stage(sizes.where((F.col("sets") > group_sets) | (F.col("shingles") > GROUP_SHINGLES)).select("root"), "large-groups")

    wanted = candidates.select("node", "root", "n", F.col("sample.doc").alias("doc"), F.col("sample.content").alias("content"))
    texts = docs.select(F.col(key).alias("own"), content.alias("own_content"), F.col(text).alias("text"))
    # Candidates grow with the corpus: their texts come by a shuffle at every size.
    found = texts.hint("merge").join(wanted, F.col("own").eqNullSafe(F.col("doc")) & (F.col("own_content") == F.col("content")))
    sets = stage(found.select("root", "node", "n", _set_column(F.col("text"), words).alias("shingles")), "shingle-sets")
    labels = (sets.join(large, "root", "left_anti").select("root", "node", "shingles").groupBy("root")
              .applyInArrow(_group_sets(percent), "node bigint, label bigint"))
    if not large.isEmpty():
        labels = labels.unionByName(_group_spread_sets(stage(sets.join(large, "root", "left_semi"), "large-sets"), percent, leaders, LEADER_SHINGLES))

    # A document that is listed twice has its set twice.
    labels = stage(labels.groupBy("node").agg(F.min("label").alias("label")), "set-labels")
    labelled = nodes.select("node", "low", "high", "first", "members").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    lowest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    named = stage(labelled.join(lowest, "label").select("low", "high", "component_id", "members"), "named-sets")
    grouped = join_groups(sketches.where("n > 0").drop("bands"), named, ["low", "high"]).select("doc", "n", "component_id")
    alone = sketches.where("n = 0").select("doc", "n", F.col("doc").alias("component_id"))
    return grouped.unionByName(alone).select("doc", F.col("n").alias("n_shingles"), "component_id", F.col("doc").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_documents(spark, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return group_similar(read_table(spark, folder, "documents")).withColumnRenamed("doc", "doc_id")
