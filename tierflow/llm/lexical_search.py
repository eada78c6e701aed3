"""Ranked lexical search: the best documents of a corpus for every item of a query set.

A document scores the sum over the item's terms of weight times saturation,
where rare terms weigh more, repeats add less and less, and long documents
need more repeats. Only the terms of the items matter, so each document is
reduced to how often it holds them and to how its length counts. Documents
equal in both form a class: each class is scored once, and its members are
expanded in ascending order of their keys. No document is left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.common import read_table, slices, small_batches, stage
from tierflow.llm.terms import DIGITS, LETTERS, term_table

# Items are searched in blocks of about so much text and so many rows: a block's terms go to every task.
BLOCK_BYTES = 8 << 20
BLOCK_ITEMS = 20_000
POSTINGS = 1 << 21

TERMS = term_table(LETTERS + DIGITS)
CLASS = ["hash", "m", "terms", "counts"]


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included; a missing text has none."""
    return (text or "").encode().translate(TERMS).split()


def vector_column(text: F.Column, vocabulary: dict[bytes, int]) -> F.Column:
    """Number of all terms of a text, and those of the vocabulary it holds, in ascending order, with their counts."""
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
    size = len(vocabulary) + 1
    small_batches()

    @F.arrow_udf("struct<n:bigint,terms:array<int>,counts:array<int>>")
    def vectors(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in slices(pa.record_batch([texts], ["text"])):
            found = [x.as_buffer().to_pybytes().translate(TERMS).split() if x.is_valid else [] for x in piece.column(0).cast(pa.large_binary())]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(map(vocabulary.get, chain.from_iterable(found), repeat(-1)), np.int64, int(lengths.sum()))
            places = np.repeat(np.arange(len(found)) * size, lengths)[ids >= 0] + ids[ids >= 0]
            places, counts = np.unique(places, return_counts=True)
            starts = pa.array(np.searchsorted(places, np.arange(len(found) + 1) * size).astype(np.int32))
            lists = [pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32))) for x in (places % size, counts)]
            parts.append(pa.StructArray.from_arrays([pa.array(lengths), *lists], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)
    return vectors(text)


def _best_classes(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, k: int) -> Callable:
    """Score classes against all queries; for each query, emit the ``k`` best of every few million postings."""

    def best(table: pa.Table) -> Iterator[pa.RecordBatch]:
        lists = table.column("terms").combine_chunks()
        counts = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        first, m = (table.column(name).to_numpy() for name in ("first", "m"))
        terms = lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy(zero_copy_only=False))
        parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * m[owner]))
        order = np.argsort(terms, kind="stable")
        owner, parts = owner[order], parts[order]
        edges = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        for number, (held, times) in enumerate(queries):
            scores = np.zeros(len(table), np.int64)
            for term, repeats in zip(held.tolist(), times.tolist()):
                here = slice(edges[term], edges[term + 1])
                scores[owner[here]] += repeats * parts[here]  # a class holds a term once
            least = max(1, np.partition(scores, -k)[-k]) if len(scores) > k else 1
            good = np.flatnonzero(scores >= least)
            good = good[np.lexsort((first[good], -scores[good]))[:k]]
            if len(good):
                yield from (table.take(pa.array(good)).append_column("score", pa.array(scores[good]))
                            .append_column("query", pa.array(np.full(len(good), number, np.int32))).to_batches())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, postings = [], 0
        for batch in batches:
            waiting.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= POSTINGS:
                yield from best(pa.Table.from_batches(waiting))
                waiting, postings = [], 0
        if waiting:
            yield from best(pa.Table.from_batches(waiting))
    return run


def _search_block(docs: DataFrame, items: list, item_type: str, k: int, text: str, key: str) -> DataFrame | None:
    """The ranking of one block of items, given as (item, text) rows; None where nothing can match."""
    spark = docs.sparkSession
    bags = [Counter(terms_of(row[1])) for row in items]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*bags)))}
    if not vocabulary:
        return None
    vectors = stage(docs.select(F.col(key).cast("bigint").alias("doc"), vector_column(F.col(text), vocabulary).alias("v"))
                    .select("doc", "v.*").where("n > 0"), "term-vectors")
    documents, length = vectors.agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = floor(1000 * log((2 * documents + 2) / (2 * df + 1)))
    queries = [(np.array([vocabulary[t] for t in bag], np.int64), np.array(list(bag.values()), np.int64)) for bag in bags]

    members = (vectors.where("size(terms) > 0 and doc is not null")
               .withColumn("m", F.expr(f"25 + (75 * n * {documents}L) div {length}L")).withColumn("hash", F.xxhash64("m", "terms", "counts")))
    # Rows meet by their hash, and form a class only if equal in all that it was made of.
    classes = members.groupBy(*CLASS).agg(F.min("doc").alias("first"))
    schema = "hash bigint, m bigint, terms array<int>, counts array<int>, first bigint, score bigint, query int"
    scored = classes.mapInArrow(_best_classes(queries, weights, k), schema)
    # A class that is not among the k best has k better documents before its first one.
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first", "hash"))
    winners = stage(scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "score", *CLASS), "best-classes")
    # At most k hashes for each item of the block.
    hashes = F.broadcast(winners.select("hash").distinct())
    place = F.row_number().over(Window.partitionBy(*CLASS).orderBy("doc"))
    listed = members.join(hashes, "hash", "left_semi").select("doc", *CLASS).withColumn("place", place).where(F.col("place") <= k)
    final = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    names = spark.createDataFrame([(number, row[0]) for number, row in enumerate(items)], f"query int, item {item_type}")
    return (winners.join(listed, CLASS).withColumn("rank", final).where(F.col("rank") <= k)
            .join(names, "query").select("item", "rank", F.col("doc"), "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id", item: str = "item_id",
                   block_bytes: int = BLOCK_BYTES, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``k`` best documents for every item: (item, rank, doc, score), equal scores by ascending key.

    Only scores above 0 are listed. Items without terms, and missing texts on
    either side, match nothing. A repeated item row is searched once; repeated
    document rows are documents of their own. Documents without a key count
    in the statistics but are not listed. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = items.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    size, count = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    blocks = 1 + max(size // block_bytes, count // block_items)
    kind = dict(rows.dtypes)["item"]
    result = spark.createDataFrame([], f"item {kind}, rank int, doc bigint, score bigint")
    for number in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        found = _search_block(docs, block, kind, k, text, key)
        result = result if found is None else result.unionByName(found)
    return result


def benchmark_matches(spark, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
