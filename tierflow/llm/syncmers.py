"""Text fingerprints made of closed syncmers, and how alike two of them are.

A syncmer is a stretch of 11 bytes whose smallest inner stretch of 4 (by hash)
stands at its beginning or end. Whether a stretch is one depends on nothing
around it, so the same passage yields the same anchors in any text. A
fingerprint keeps, in each of 64 slots, the anchor with the smallest hash and
where in the text it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.llm.common import slices, small_batches, utf8, whole_text

INNER = 4
PLACES = 8
LENGTH = INNER + PLACES - 1
SLOTS = 64
DIGITS = 5
# Texts shorter than this use each of their inner stretches as an anchor.
SHORT = 64
# Matching anchors may be off from the common shift by so many 256ths of the text.
TOLERANCE = 16

EMPTY = (1 << 4 * DIGITS) - 1
BYTE_HASH = np.array([xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32)
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _inner_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed 32-bit hash of the ``INNER`` bytes from each place on; the last places are padded."""
    hashes = np.append(BYTE_HASH[data], np.zeros(LENGTH, np.uint32))
    for step, factor in ((1, 0x9E3779B1), (2, 0x85EBCA77)):
        hashes[:-step] += hashes[step:] * np.uint32(factor)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0xC2B2AE3D)
    hashes ^= hashes >> np.uint32(13)
    return hashes


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, text number and 64-bit hash of every anchor of the texts that lie end to end in ``data``."""
    inner = _inner_hashes(data)
    smallest = inner
    for step in (1, 2, 4):
        smallest = np.minimum(smallest[:-step], smallest[step:])
    count = len(data)
    edge = (inner[:count] == smallest[:count]) | (inner[PLACES - 1:PLACES - 1 + count] == smallest[:count])
    sizes = np.diff(offsets)
    short = np.repeat(sizes < SHORT, sizes)
    at = np.flatnonzero(edge | short)
    text = np.searchsorted(offsets, at, side="right") - 1
    need = np.where(short[at], np.minimum(INNER, sizes[text]), LENGTH)
    inside = at + need <= offsets[text + 1]
    at, text = at[inside], text[inside]
    parts = np.where(short[at], 0, inner[at + INNER].astype(np.uint64) << np.uint64(32) | inner[at + PLACES - 1])
    whole = inner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ parts.astype(np.uint64)
    for i in np.flatnonzero(sizes[text] < INNER):  # the padded hash would depend on the text that follows
        whole[i] = xxhash.xxh64_intdigest(data[offsets[text[i]]:offsets[text[i] + 1]].tobytes())
    whole = (whole ^ whole >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return at, text, whole ^ whole >> np.uint64(30)


def sketch(texts: pa.Array) -> np.ndarray:
    """The slots of each text: 12 bits of the smallest anchor's hash and 8 bits of its relative place."""
    data, offsets = utf8(texts)
    slots = np.full(len(texts) * SLOTS, np.iinfo(np.uint64).max)
    if len(data):
        at, text, hashes = anchors(data, offsets)
        place = (at - offsets[text]) * 256 // np.diff(offsets)[text]
        value = (hashes & np.uint64((1 << 52) - 1)) << np.uint64(8) | place.astype(np.uint64)
        np.minimum.at(slots, text * SLOTS + (hashes >> np.uint64(58)).astype(np.int64), value)
    used = slots != np.iinfo(np.uint64).max
    tags = (slots >> np.uint64(8)) % np.uint64(4095)
    return np.where(used, tags << np.uint64(8) | slots & np.uint64(255), EMPTY).astype(np.int64).reshape(-1, SLOTS)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text as 320 hexadecimal digits; equal texts have equal ones, a missing text counts as empty."""
    small_batches()

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = []
        for piece in slices(pa.record_batch([texts], ["text"]), limit=1 << 20):
            slots = sketch(piece.column(0))
            digits = HEX[slots[..., None] >> np.arange(4 * DIGITS - 4, -1, -4) & 15].reshape(len(slots), -1)
            found += [row.tobytes().decode() for row in digits]
        return pa.array(found, pa.string())
    return fingerprints(text)


def alike(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Estimated share of anchors that two texts have in common, in corresponding places; 1 for two without any."""
    used = (first != EMPTY) | (second != EMPTY)
    match = (first >> 8 == second >> 8) & (first != EMPTY) & (second != EMPTY)
    shift = np.where(match, (first & 255) - (second & 255), 1 << 20)
    middle = np.take_along_axis(np.sort(shift, 1), np.minimum(match.sum(1) // 2, SLOTS - 1)[:, None], 1)
    common = (match & (np.abs(shift - middle) <= TOLERANCE)).sum(1) / np.maximum(used.sum(1), 1)
    return np.where(used.any(1), 2 * common / (1 + common), 1.0)


def likeness(first: Column, second: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; NULL if one is missing."""
    def slots(prints: pa.Array) -> np.ndarray:
        digits = np.frombuffer("".join(prints.to_pylist()).encode(), np.uint8).reshape(-1, SLOTS, DIGITS).astype(np.int64)
        return (np.where(digits > 57, digits - 87, digits - 48) << np.arange(4 * DIGITS - 4, -1, -4)).sum(2)
    small_batches()

    @F.arrow_udf("double")
    def values(first: pa.Array, second: pa.Array) -> pa.Array:
        blank = "f" * SLOTS * DIGITS
        missing = np.array(first.is_null()) | np.array(second.is_null())
        return pa.array(alike(slots(first.fill_null(blank)), slots(second.fill_null(blank))), mask=missing)
    return values(first, second)


def compare_versions(docs, text: str = "text", others: tuple[str, ...] = ()):
    """Add ``<column>_fingerprint`` for the text and each of the ``others``, and ``near_<column>`` for each of the others.

    All are columns of the same row, such as an edited version of the text.
    Every row stays; a missing text counts as empty; columns with the added
    names are replaced.
    """
    prints = docs.withColumns({f"{c}_fingerprint": fingerprint(whole_text(c)) for c in (text, *others)})
    return prints.withColumns({f"near_{c}": likeness(F.col(f"{text}_fingerprint"), F.col(f"{c}_fingerprint")) for c in others})
