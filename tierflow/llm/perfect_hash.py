"""A minimal perfect hash over a fixed set of terms, with the terms stored to tell members from strangers.

Each level is a bit array a little larger than the number of terms left. A
term that is alone at its place there gets the next free slot; the others try
the next level. Every term ends with a slot of its own, and no slot is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

LEVELS = 40
SPARE = 1.5


def hash_terms(terms: Sequence[bytes]) -> np.ndarray:
    """64-bit hashes of terms, equal to those of Spark's ``xxhash64`` on the same text."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(term, 42) for term in terms), np.uint64, len(terms))


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * level)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots 0 to n - 1 for n different terms; ``keys`` holds the terms by slot."""

    def __init__(self, terms: Sequence[bytes]):
        self.levels: list[np.ndarray] = []
        left, hashes, slots, used = np.arange(len(terms)), hash_terms(terms), np.empty(len(terms), np.int64), 0
        while len(left) and len(self.levels) < LEVELS:
            size = int(SPARE * len(left)) + 1
            places = _places(hashes[left], len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            ranks = np.where(alone, used + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append(ranks)
            placed = ranks[places] >= 0
            slots[left[placed]] = ranks[places[placed]]
            used, left = used + int(placed.sum()), left[~placed]
        slots[left] = np.arange(used, len(terms))
        self.rest = {terms[at]: int(slots[at]) for at in left}  # terms with equal hashes
        order = np.argsort(slots)
        self.keys = pa.array([terms[at] for at in order], pa.binary())

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of each term, -1 for one that is not a member."""
        found = np.full(len(terms), -1, np.int64)
        left = np.arange(len(terms))
        for level, ranks in enumerate(self.levels):
            here = ranks[_places(hashes[left], level, len(ranks))]
            found[left[here >= 0]] = here[here >= 0]
            left = left[here < 0]
        for at in left if self.rest else ():
            found[at] = self.rest.get(terms[int(at)].as_py(), -1)
        known = np.flatnonzero(found >= 0)
        same = pc.equal(self.keys.take(pa.array(found[known])), terms.take(pa.array(known)))
        found[known[~same.to_numpy(zero_copy_only=False)]] = -1
        return found
