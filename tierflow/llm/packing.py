"""Tokenize documents and pack them into training sequences of a fixed length.

The packing is planned on counts of piece lengths, of which there are at most
as many as a sequence has tokens. The plan therefore stays small however large
the corpus is, and Spark places every piece by its rank among those of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierflow.llm.common import small_batches, stage

SEQUENCE = 1024
END_OF_DOCUMENT = 2
VOCABULARY = "byte_bpe_50k"
# The vocabulary's one special token; it follows the ordinary ones.
END_OF_TEXT = "<|endoftext|>"
# The fast encoder's pattern search gives up on runs of about a million blanks.
BLANKS = re.compile(r"\s{400000}")
# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoder(folder: str | None = None) -> tiktoken.Encoding:
    """Byte-level BPE from the rank file in ``folder``, by default the one that TOKENIZER_DIR names on each machine."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY + ".tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str, folder: str | None = None) -> list[int]:
    """Token ids of a text; the name of the special token in it is that token."""
    if len(text) >= 400_000 and BLANKS.search(text):
        slow = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY + ".json"))
        return slow.encode(text, add_special_tokens=False).ids
    return encoder(folder).encode(text, allowed_special="all")


def _pieces(capacity: int, vocabulary: str | None, with_ids: bool):
    kinds = {"piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint"}
    kinds |= {"ids": "array<int>"} if with_ids else {}
    small_batches()

    @F.arrow_udf(f"array<struct<{','.join(f'{k}:{v}' for k, v in kinds.items())}>>")
    def pieces(texts: pa.Array) -> pa.Array:
        found, counts = {k: [] for k in kinds}, [0]
        for text in texts:
            ids = np.array([*token_ids(text.as_py() or "", vocabulary), END_OF_DOCUMENT], "<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
            for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                found["piece"].append(number)
                found["start"].append(a)
                found["length"].append(b - a)
                found["ids_crc32"].append(zlib.crc32(ids[a:b]))
                if with_ids:
                    found["ids"].append(ids[a:b].astype(np.int32))
            counts.append(len(found["piece"]))
        types = {"piece": pa.int32(), "ids": pa.list_(pa.int32())}
        fields = [pa.array(v, types.get(k, pa.int64())) for k, v in found.items()]
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(fields, list(found)))
    return pieces


def tokenize(docs: DataFrame, capacity: int = SEQUENCE, text: str = "text", key: str = "doc_id",
             vocabulary: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: key, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is its tokens and an end token, so an empty or missing text is
    one token. Only longer documents are cut; the first piece is the short one.
    """
    cut = _pieces(capacity, vocabulary, with_ids)(F.col(text))
    return docs.select(F.col(key), F.explode(cut).alias("_cut")).select(key, "_cut.*")


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """Best-two-fit on counts of lengths: the lengths in a sequence, and how many sequences are filled so.

    A sequence is filled greedily, longest piece first. Then its smallest
    piece gives way to two unpacked ones if these fill the room better. The
    same filling repeats until one of its lengths runs out.
    """
    stock = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        stock[length] = count
    sizes, plan = np.arange(capacity + 1), []
    while stock.any():
        left, filling, room = stock.copy(), [], capacity
        while room and (fits := np.flatnonzero(left[:room + 1])).size:
            filling.append(int(fits[-1]))
            left[fits[-1]] -= 1
            room -= filling[-1]
        if room:
            smallest = filling[-1]
            room += smallest
            longest_within = np.maximum.accumulate(np.where(left > 0, sizes, 0))
            first = np.flatnonzero(left[:room + 1])
            second = np.minimum(longest_within[room - first], first)
            second = np.where((second == first) & (left[first] < 2), longest_within[np.maximum(first - 1, 0)], second)
            second = np.where(left[second] > 0, second, longest_within[second])
            sums = np.where(second > 0, first + second, 0)
            if sums.size and sums.max() > smallest:
                best = int(sums.argmax())
                filling[-1:] = [int(first[best]), int(second[best])]
        lengths, uses = np.unique(filling, return_counts=True)
        copies = int((stock[lengths] // uses).min())
        stock[lengths] -= uses * copies
        plan.append((filling, copies))
    return plan


def _places(plan: list[tuple[list[int], int]]):
    """Sequence and offset of the piece that is number ``rank`` among those of its length."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, copies in plan:
        offset = 0
        for length in filling:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + copies
            offset += length
        sequence += copies
    length, first, base, offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    slots = (length << 48) + first
    small_batches()

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def places(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        wanted = (lengths.to_numpy().astype(np.int64) << 48) + ranks.to_numpy()
        slot = np.searchsorted(slots, wanted, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(base[slot] + wanted - slots[slot]), pa.array(offset[slot])],
                                          ["sequence_id", "offset"])
    return places


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Every row gets a place of its own, repeated rows too; a sequence has no
    gaps, and only its end may be unused. An empty table stays empty.
    """
    rows = stage(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    counts = rows.groupBy("length", "_part").agg(F.count("*").alias("n"))
    totals = {x["length"]: x["n"] for x in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    ranked = rows.withColumn("_within", within).join(before, ["length", "_part"])
    place = _places(plan_sequences(totals, capacity))(F.col("length"), F.col("_before") + F.col("_within"))
    return (ranked.withColumn("_place", place)
            .select(*[c for c in rows.columns if c not in ("_row", "_part")], "_place.*"))


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents as token pieces, each with its place in a sequence of 1024 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(tokenize(docs)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
