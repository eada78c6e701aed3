"""Repeated passages across documents, found with content-defined cuts.

Texts are cut where a gear rolling hash over the last 16 bytes is the smallest
nearby, so the cuts depend on nothing but nearby content: text inserted further
up moves no cut, and a passage is cut alike wherever it stands. From every cut,
the text up to the first cut that makes it long enough is compared by digest.
The first place of such a span in the corpus keeps it; the others are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import slices, small_batches, stage, utf8, whole_text

WINDOW = 16
REACH = 64
MIN_REPEAT = 80

# One random 16-bit value for each byte.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([value])) & 0xFFFF for value in range(256)], np.uint16)


def cut_text(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of all chunks of the texts that lie end to end in ``data``; each text starts a chunk.

    A cut follows the last of the smallest hashes among any ``REACH`` in a row,
    so none of them is without a cut; where content repeats itself, each round has one.
    """
    rolled = GEAR[data]
    for step in (1, 2, 4, 8):
        rolled[step:] += rolled[:-step] << np.uint16(step)
    starts = offsets[:-1][np.diff(offsets) > 0]
    if len(data) < REACH:
        return starts
    least = (rolled.astype(np.int64) << 40) + np.arange(len(data), 0, -1)
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    begins, ends = (np.repeat(x, np.diff(offsets))[:len(least)] for x in (offsets[:-1], offsets[1:]))
    at = np.arange(len(least))
    inside = (at >= begins + WINDOW - 1) & (at + REACH <= ends)  # neither hashes nor neighbours of another text
    places = len(data) - (least[inside] & ((1 << 40) - 1)) + 1
    places = places[np.diff(places, prepend=-1) != 0]
    for _ in range(3):  # to where a character begins
        places = places + ((data[np.minimum(places, len(data) - 1)] & 0xC0) == 0x80)
    return np.union1d(places[places < len(data)], starts)


def span_column(text: F.Column, shortest: int) -> F.Column:
    """Spans of at least ``shortest`` characters from every cut of a text: start and length in characters, and a 128-bit digest.

    Equal spans in a row, as in a word said over and over, are one; ``more``
    tells how many characters the last ends after the first.
    """
    kind = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("more", pa.int32()), ("low", pa.int64()), ("high", pa.int64())])
    small_batches()

    @F.arrow_udf("array<struct<start:int,length:int,more:int,low:bigint,high:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in slices(pa.record_batch([texts], ["text"])):
            data, offsets = utf8(piece.column(0))
            starts = cut_text(data, offsets) if len(data) else np.empty(0, np.int64)
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            owner = np.searchsorted(offsets, starts, side="right") - 1
            ends = np.append(starts, len(data))[np.searchsorted(chars[starts], chars[starts] + shortest)]
            ends = np.minimum(ends, offsets[owner + 1])
            long = chars[ends] - chars[starts] >= shortest
            starts, ends, owner = starts[long], ends[long], owner[long]
            raw, digest = data.tobytes(), xxhash.xxh3_128_digest
            values = np.frombuffer(b"".join([digest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]), np.int64).reshape(-1, 2)
            new = np.append(True, (values[1:] != values[:-1]).any(1) | (owner[1:] != owner[:-1]) | (starts[1:] > ends[:-1]))[:len(starts)]
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(starts))[:len(heads)] - 1
            begins = chars[offsets[owner[heads]]]
            fields = [pa.array(x.astype(np.int32)) for x in (
                chars[starts[heads]] - begins, chars[ends[heads]] - chars[starts[heads]], chars[ends[tails]] - chars[ends[heads]])]
            first = np.searchsorted(owner[heads], np.arange(len(offsets)))
            parts.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.StructArray.from_arrays(
                [*fields, pa.array(values[heads, 0]), pa.array(values[heads, 1])], fields=list(kind))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(kind))
    return spans(text)


def _stretches(shortest: int):
    """Join overlapping and neighbouring repeats of one text; keep stretches of at least ``shortest`` characters."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("first", pa.int64())]))
    small_batches()

    @F.arrow_udf("array<struct<start:int,length:int,first:bigint>>")
    def stretches(rows: pa.Array) -> pa.Array:
        result = []
        for row in rows:
            found: list[dict] = []
            for start, end, first in sorted(((x["start"], x["stop"], x["first"]) for x in row.as_py()), key=lambda x: x[:2]):
                if found and start <= found[-1]["start"] + found[-1]["length"]:
                    found[-1]["length"] = max(found[-1]["length"], end - found[-1]["start"])
                else:
                    found.append({"start": start, "length": end - start, "first": first})
            result.append([x for x in found if x["length"] >= shortest])
        return pa.array(result, kind)
    return stretches


def _identity(key: str, text: str) -> list[F.Column]:
    return [F.col(key).alias("doc"), F.xxhash64(whole_text(text)).alias("content")]


def repeated_stretches(docs: DataFrame, shortest: int = MIN_REPEAT, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Stretches of text that stand earlier in the corpus, per document.

    Returns (doc, content, stretches): the document's key, a hash of its text,
    and an array of start, length (in characters) and ``first``, the key of
    the document that keeps the stretch's beginning. "Earlier" is by key, then
    by place in the text. Documents without repeats do not appear. Rows with
    the same key and text count as one document; a missing text is empty; rows
    without a key come first.
    """
    texts = stage(docs.select(*_identity(key, text), F.monotonically_increasing_id().alias("id"), span_column(F.col(text), shortest).alias("spans")), "spans")
    listed = texts.select("id", F.explode("spans").alias("span")).select("id", "span.*")
    # Most spans stand in one place only. They are told by half of their digest, before places are compared.
    known = listed.groupBy("low").agg(F.count("*").alias("places"), F.max("more").alias("more")).where("places > 1 or more > 0").select("low")
    spans = stage(listed.join(known.hint("shuffle_hash"), "low").join(texts.select("id", "doc", "content"), "id").drop("id"), "repeated-spans")
    place, digest = F.struct("doc", "content", "start"), ["low", "high"]
    first = spans.groupBy(*digest).agg(F.min(place).alias("kept"), F.max(place).alias("last"), F.max("more").alias("most"))
    first = first.where("kept <> last or most > 0").select(*digest, "kept")
    # Where a text repeats itself, the kept span stays whole.
    own = F.col("doc").eqNullSafe(F.col("kept.doc")) & (F.col("content") == F.col("kept.content"))
    start = F.when(own, F.greatest("start", F.col("kept.start") + F.col("length"))).otherwise(F.col("start"))
    stop = F.col("start") + F.col("length") + F.col("more")
    repeats = spans.join(first, digest).where(start < stop).select(
        "doc", "content", F.struct(start.alias("start"), stop.alias("stop"), F.col("kept.doc").cast("bigint").alias("first")).alias("chunk"))
    found = repeats.groupBy("doc", "content").agg(F.collect_set("chunk").alias("chunks"))
    return (found.select("doc", "content", _stretches(shortest)("chunks").alias("stretches"))
            .where(F.size("stretches") > 0))


def _without(text: F.Column, stretches: F.Column) -> F.Column:
    """The text without its repeated stretches; a word that is only partly repeated stays whole."""
    small_batches()

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        result = []
        for value, found in zip(texts, spans):
            value, found = value.as_py(), found.as_py()
            if not found:
                result.append(value)
                continue
            kept, at = [], 0
            for start, end in sorted((x["start"], x["start"] + x["length"]) for x in found):
                while start < end and start and not value[start - 1].isspace():
                    start += 1
                while end > start and end < len(value) and not value[end - 1].isspace():
                    end -= 1
                kept.append(value[at:start])
                at = end
            result.append("".join([*kept, value[at:]]))
        return pa.array(result, pa.string())
    return cut(text, stretches)


def remove_repeats(docs: DataFrame, shortest: int = MIN_REPEAT, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove every repeated stretch from the texts, keeping its first place in the corpus.

    All rows and columns stay; a text that only repeats others becomes empty.
    Tables without rows, missing texts and repeated rows behave as in
    ``repeated_stretches``.
    """
    found = repeated_stretches(docs, shortest, text, key).withColumnRenamed("doc", "_doc").withColumnRenamed("content", "_content")
    same = docs[key].eqNullSafe(found["_doc"]) & (F.xxhash64(F.coalesce(docs[text], F.lit(""))) == found["_content"])
    joined = docs.join(found, same, "left")
    cut = F.when(found["stretches"].isNull(), docs[text]).otherwise(_without(docs[text], found["stretches"]))
    return joined.select(*[cut.alias(c) if c == text else docs[c] for c in docs.columns])


def repeated_passages(spark, folder: str) -> DataFrame:
    """Every stretch of a document that an earlier document already holds, with the document that keeps it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return (repeated_stretches(docs).select(F.col("doc").alias("doc_id"), F.explode("stretches").alias("stretch"))
            .select("doc_id", "stretch.start", "stretch.length", F.col("stretch.first").alias("kept_doc_id")))
