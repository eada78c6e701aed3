"""How far the word use of each source departs from other sources and from its language as a whole.

The corpus is read twice. The first pass counts exactly in how many documents
of a language each term occurs, and keeps the terms that are frequent enough.
These get dense slots from minimal perfect hashes, built in shards and sent to
all tasks. The second pass counts occurrences by slot for every source.
Shares of terms are then compared with whole-number arithmetic only.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.common import read_table, slices, small_batches, stage, whole_text
from tierflow.llm.perfect_hash import PerfectHash, hash_terms
from tierflow.llm.terms import LETTERS, term_table

TERMS = term_table(LETTERS)
SCALE_STEPS = 3          # shares are in billionths: three decimal steps of 1,000
WAITING_TERMS = 200_000  # different terms that a task counts before it passes them on
SHARD_TERMS = 1 << 16
PASS_TERMS = 1 << 21     # terms whose hashes are sent to the tasks at once; more take further passes
DENSE_SLOTS = 1 << 25    # slots that a task holds before it passes their counts on
BLOCK_CELLS = 1 << 18    # slots times sources that are compared in one piece


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The columns before the text of each row, and the terms of its text."""
    for batch in batches:
        for piece in slices(batch):
            *names, texts = piece.columns
            texts = texts.cast(pa.large_binary())
            for name, text in zip(zip(*[x.to_pylist() for x in names]), texts):
                yield name, text.as_buffer().to_pybytes().translate(TERMS).split()


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each term of a language occurs."""
    counts: dict[tuple, Counter] = defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang,), found in counts.items():
            yield pa.record_batch([pa.repeat(lang, len(found)), pa.array(list(found), pa.binary()).cast(pa.string()),
                                   pa.array(list(found.values()), pa.int64())], ["lang", "term", "documents"])
        counts.clear()

    for number, (name, terms) in enumerate(_texts(batches)):
        counts[name].update(set(terms))
        if number % 64 == 0 and sum(map(len, counts.values())) > WAITING_TERMS:
            yield from passed_on()
    yield from passed_on()


def _build_shard(terms: pa.Table) -> pa.Table:
    """The perfect hash of one shard of a language's terms."""
    table = PerfectHash(terms.column("term").cast(pa.binary()).to_pylist())
    return pa.table({"lang": terms.column("lang")[:1], "shard": terms.column("shard")[:1], "size": pa.array([len(table)], pa.int64()),
                     "table": pa.array([pickle.dumps(table)], pa.binary())})


def _slot_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The term of every slot, from shards with the slots where they begin."""
    for batch in batches:
        for lang, begin, table in zip(*[batch.column(name).to_pylist() for name in ("lang", "begin", "table")]):
            keys = pickle.loads(table).keys
            yield pa.record_batch([pa.repeat(lang, len(keys)), pa.array(np.arange(len(keys)) + begin), keys.cast(pa.string())], ["lang", "slot", "item"])


def _slot_counts(shards: Broadcast) -> Callable:
    """Count terms by slot for every source; a shard has its language, number, how many the language has, first slot, and hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = defaultdict(list)
        for lang, shard, total, begin, table in sorted(shards.value, key=lambda x: x[:2]):
            parts[lang].append((shard, total, begin, pickle.loads(table)))
        waiting: dict[tuple, Counter] = defaultdict(Counter)
        dense: dict[tuple, np.ndarray] = {}

        def emptied() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in dense.items():
                used = np.flatnonzero(counts)
                yield pa.record_batch([pa.repeat(lang, len(used)), pa.repeat(source, len(used)), pa.array(used + parts[lang][0][2]),
                                       pa.array(counts[used])], ["lang", "source", "slot", "n"])
            dense.clear()

        def placed() -> Iterator[pa.RecordBatch]:
            for name, found in waiting.items():
                here = parts[name[0]]
                first = here[0][2]
                if name not in dense:
                    if sum(map(len, dense.values())) > DENSE_SLOTS:
                        yield from emptied()
                    dense[name] = np.zeros(here[-1][2] + len(here[-1][3]) - first, np.int64)
                terms, times, hashes = pa.array(list(found), pa.binary()), np.fromiter(found.values(), np.int64, len(found)), hash_terms(list(found))
                home = np.mod(hashes.view(np.int64), here[0][1])
                for shard, _, begin, table in here:
                    mine = np.flatnonzero(home == shard)
                    slots = table.slots(terms.take(pa.array(mine)), hashes[mine])
                    dense[name][slots[slots >= 0] + begin - first] += times[mine[slots >= 0]]
            waiting.clear()

        for number, (name, terms) in enumerate(_texts(batches)):
            if name[0] in parts:
                waiting[name].update(terms)
            if number % 64 == 0 and sum(map(len, waiting.values())) > WAITING_TERMS:
                yield from placed()
        yield from placed()
        yield from emptied()
    return run


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total), exact for totals below 9 * 10^15."""
    rest, result = counts + 1, np.zeros(np.broadcast(counts, total).shape, np.int64)
    for _ in range(SCALE_STEPS):
        whole, rest = np.divmod(rest, total)
        result, rest = (result + whole) * 1000, rest * 1000
    return result + rest // total + 1


def _compare(top: int) -> Callable:
    """Compare all sources of a language over one block of slots."""

    def run(counted: pa.Table, groups: pa.Table) -> pa.Table:
        lang, start, stop, kept = (groups.column(name)[0].as_py() for name in ("lang", "start", "stop", "kept"))
        groups = groups.sort_by("source")
        names = groups.column("source").combine_chunks()
        sizes = groups.column("size").to_numpy()
        counts = np.zeros((len(names), stop - start), np.int64)
        if len(counted):
            rows = pc.index_in(counted.column("source"), names).to_numpy()
            counts[rows, counted.column("slot").to_numpy() - start] = counted.column("n").to_numpy()
        own = shares(counts, (sizes + kept)[:, None]) if kept else counts
        whole = shares(counts.sum(0), np.int64(sizes.sum() + kept)) if kept else counts.sum(0)
        found = []
        for other in range(len(names)):
            sums = ((own - own[other]) ** 2 // own[other]).sum(1)
            rows = np.flatnonzero(np.arange(len(names)) != other)
            found.append((rows, np.full(len(rows), other), np.full(len(rows), -1), sums[rows]))
        gains = np.where((counts > 0) & (own > whole), (own - whole) ** 2 // np.maximum(whole, 1), -1)
        for row, gain in enumerate(gains):
            least = max(0, np.partition(gain, -top)[-top]) if len(gain) > top else 0
            best = np.flatnonzero(gain >= least)
            found.append((np.full(len(best), row), np.full(len(best), -1), best + start, gain[best]))
        source, other, slot, value = (np.concatenate(x).astype(np.int64) for x in zip(*found))
        return pa.table({"lang": pa.repeat(lang, len(source)), "source": names.take(pa.array(source)),
                         "other": names.take(pa.array(other, mask=other < 0)), "slot": pa.array(slot, mask=slot < 0), "value": pa.array(value)})
    return run


def compare_sources(docs: DataFrame, least_documents: int = 3, top: int = 200, text: str = "text", lang: str = "lang", source: str = "source",
                    pass_terms: int = PASS_TERMS, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """Divergence of every (lang, source) from each other source of the language, and the terms it uses more than the language does.

    Returns lang, source, part ('pair' or 'term'), item, value and rank (by
    value, then item, ascending). Only terms in at least ``least_documents``
    documents of the language count; ``top`` bounds the listed terms. Missing
    texts, languages and sources are read as empty. Repeated rows count as
    often as they occur. A source without terms is compared like any other;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    small_batches()
    rows = docs.select(whole_text(lang).alias("lang"), whole_text(source).alias("source"), whole_text(text).alias("text"))
    counted = rows.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, documents bigint")
    kept = stage(counted.groupBy("lang", "term").agg(F.sum("documents").alias("n")).where(F.col("n") >= least_documents).select("lang", "term"), "kept-terms")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept")).withColumn("shards", F.expr(f"1 + kept div {shard_terms}"))
    shard = F.pmod(F.xxhash64("term"), F.col("shards")).cast("int")
    built = stage(kept.join(sizes, "lang").select("lang", "term", shard.alias("shard")).groupBy("lang", "shard")
                  .applyInArrow(_build_shard, "lang string, shard int, size bigint, table binary"), "shards")

    # Slots run through all shards of a language. One short row for each shard comes here, and the hashes pass by pass.
    places, ends, total = [], defaultdict(int), 0
    for name, number, size in built.select("lang", "shard", "size").orderBy("lang", "shard").collect():
        places.append((name, number, ends[name], total // pass_terms))
        ends[name], total = ends[name] + size, total + size
    begins = spark.createDataFrame(places, "lang string, shard int, begin bigint, turn bigint")
    shards = built.join(begins, ["lang", "shard"]).join(sizes, "lang")
    counts = []
    for turn in sorted({place[3] for place in places}):
        tables = shards.where(F.col("turn") == turn).select("lang", "shard", "shards", "begin", "table").collect()
        sent = spark.sparkContext.broadcast([tuple(row) for row in tables])
        found = rows.mapInArrow(_slot_counts(sent), "lang string, source string, slot bigint, n bigint")
        counts.append(stage(found.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n")), "slot-counts"))
        sent.unpersist()
    counts = reduce(DataFrame.unionByName, counts, spark.createDataFrame([], "lang string, source string, slot bigint, n bigint"))

    groups = (rows.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
              .join(sizes.select("lang", "kept"), "lang", "left").fillna(0, ["size", "kept"]))
    spans = groups.groupBy("lang").agg(F.expr(f"greatest(1, {BLOCK_CELLS} div count(*))").alias("span"))
    blocks = stage(groups.join(spans, "lang").withColumn("block", F.explode(F.expr("sequence(0L, greatest(kept - 1, 0) div span)")))
              .withColumn("start", F.expr("block * span")).withColumn("stop", F.expr("least(kept, start + span)")), "blocks")
    compared = stage(counts.join(spans, "lang").withColumn("block", F.expr("slot div span")).groupBy("lang", "block")
                     .cogroup(blocks.groupBy("lang", "block"))
                     .applyInArrow(_compare(top), "lang string, source string, other string, slot bigint, value bigint"), "compared")
    pairs = (compared.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
             .withColumn("part", F.lit("pair")))
    names = shards.select("lang", "begin", "table").mapInArrow(_slot_names, "lang string, slot bigint, item string")
    terms = compared.where("slot is not null").join(names, ["lang", "slot"]).select("lang", "source", "item", "value", F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.unionByName(terms).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))


def source_divergence(spark, folder: str) -> DataFrame:
    """Each source's divergence from the others of its language, and the 200 terms that set it apart most."""
    return compare_sources(read_table(spark, folder, "documents"))
