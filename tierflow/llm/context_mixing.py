"""How predictable a text is: a context-mixing model of its bits, and a word-count model beside it.

A text is its lower-cased words, each ended by a blank, and an empty word as
its end. Each byte is a path of yes/no decisions in a code tree, one tree for
each letter before, so common letters take few. Every decision is predicted from four hashed contexts: the
word's last three and last five letters, the word so far, and the word so far
with the one before. A gated mixer weighs the first three by how often and how
clearly their contexts were answered. A final table joins the mixture with the
fourth: it has counted the answers for each range of the mixture and each state
of the fourth context.

All contexts depend on a word and the one before it only. Equal pairs of
neighbouring words therefore cost the same, and each is worked out once for
many texts at a time, then counted as often as it occurs. What depends on a
word alone is looked up and mixed once for all pairs that end in it.

Every training text is counted and teaches the mixer. A task reads its texts in
blocks of different words, each with all pairs that end in it. It predicts each
block from those before it, moves the mixer towards the answers, and counts the
block.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import slices, small_batches, stage, whole_text

# The letters before, of the same word, that each context of letters holds.
LETTERS = (3, 5)
CONTEXTS = len(LETTERS) + 2
SLOT_BITS = 22
PART_SLOTS = 1 << 13
LEVELS = 6
# The levels of the contexts of words, but for the shortest, choose the mixer's weights.
GATES = LEVELS ** (CONTEXTS - 2)
GATE_STEPS = (0, *(LEVELS ** i for i in range(CONTEXTS - 2)))
# The final table has a row for each level of the word so far and range of the mixture, and a column for each state of the pair.
BINS, PAIR_BINS = 65, 33
ROWS, COLUMNS = LEVELS * BINS, LEVELS * PAIR_BINS
# Added to each answer's count.
PRIOR = np.float32(0.4)
# Decisions between two steps of the mixer.
STEP = 1 << 14
# The weights correct the same errors together, so each takes such a part of the step that would suit it alone.
SHARE = 0.1
# Bytes of words whose decisions are worked out together, so that they fit the processor's cache.
BLOCK = 1 << 14
# Decisions of pairs that are worked out together.
PAIR_BLOCK = 1 << 16
# Bytes of text whose equal pairs of words are found together.
FIRST_PORTION, PORTION = 1 << 18, 1 << 23
# Longer words are read in parts of so many bytes.
LONGEST = 1 << 12
# So many of the most frequent words are sent to every task; the others are looked up by a join.
COMMON_WORDS = 200_000
# The part that carries what the mixer has learnt, beside the numbered parts of the tables.
MIXER = -1

_POWERS = np.cumprod(np.full(LONGEST, 0x9E3779B97F4A7C15, np.uint64))
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def code_tree(counts: list[int]) -> tuple[np.ndarray, ...]:
    """Huffman codes for bytes: each one's number of decisions, where its path begins, and all paths' nodes, places and answers.

    ``counts`` holds 256 numbers for one code, or 256 times as many for a code
    after each byte. Four decisions in a row share a node and have places
    beside each other, so that one access to memory serves them all.
    """
    codes: dict[tuple[int, ...], np.ndarray] = {}
    sizes, begins, steps, total = [], [], [], 0
    for at in range(0, len(counts), 256):
        own = tuple(counts[at:at + 256])
        if own not in codes:
            paths = _paths(own)
            size = np.array([len(path) for path in paths])
            codes[own] = size, total + np.cumsum(size) - size
            steps += [step for path in paths for step in path]
            total = len(steps)
        size, begin = codes[own]
        sizes.append(size)
        begins.append(begin)
    nodes, places, answers = np.array(steps).T
    return (np.concatenate(sizes).astype(np.int32), np.concatenate(begins).astype(np.int32), nodes.astype(np.uint32) * np.uint32(0x9E3779B1), places.astype(np.uint32),
            answers.astype(np.uint8))


def _paths(counts: tuple[int, ...]) -> list[list[tuple[int, int, int]]]:
    """The path of each byte in the Huffman code for such counts: node, place and answer of every decision."""
    heap = [(count + 1, value, value) for value, count in enumerate(counts)]
    heapq.heapify(heap)
    above, node = {}, 256
    while len(heap) > 1:
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left], above[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node, node))
        node += 1
    paths = []
    for value in range(256):
        upwards, at = [], value
        while at in above:
            upwards.append(above[at])
            at = above[at][0]
        path = []
        for depth, (node, answer) in enumerate(reversed(upwards)):
            path.append((path[-1][0], 2 * path[-1][1] + 1 + path[-1][2], answer) if depth % 4 else (node, 0, answer))
        paths.append(path)
    return paths


def _blocks(sizes: np.ndarray, limit: int = BLOCK) -> Iterator[slice]:
    """Neighbouring items of about ``limit`` bytes together."""
    ends = np.cumsum(sizes)
    cuts = np.unique(np.searchsorted(ends, np.arange(limit, ends[-1] + limit, limit), side="left") + 1).clip(max=len(sizes))
    yield from (slice(a, b) for a, b in zip([0, *cuts], cuts) if a < b)


class Spelling:
    """Some texts as the model reads them.

    ``data`` has all bytes end to end. Parts are words with their blank, or
    pieces of very long words: ``start``, ``size``, and ``before``, a hash of
    the part before it in the same text. ``parts`` and ``pairs`` have a hash of
    each part alone and with the one before. ``words`` has a hash of each word, and
    ``first_word`` and ``first_part`` tell where each text begins.
    """

    def __init__(self, texts: list[bytes]) -> None:
        spelled = [b" ".join((*text.lower().split(), b"", b"")) for text in texts]
        self.data = np.frombuffer(b"".join(spelled), np.uint8)
        self.n_words = np.array([text.count(b" ") for text in spelled])
        self.first_word = np.cumsum(self.n_words) - self.n_words
        blanks = np.flatnonzero(self.data == 32)
        begin = np.concatenate(([0], blanks[:-1] + 1))
        parts = (blanks - begin) // LONGEST + 1
        first = np.cumsum(parts) - parts
        self.start = np.repeat(begin, parts) + (np.arange(parts.sum()) - np.repeat(first, parts)) * LONGEST
        self.size = np.diff(self.start, append=len(self.data))
        self.first_part = first[self.first_word]
        hashes = np.concatenate([self._hashes(some) for some in _blocks(self.size)])
        self.before = np.concatenate((np.zeros(1, np.uint64), hashes[:-1]))
        self.before[self.first_part] = 0
        self.parts, self.pairs = hashes, hashes * _PAIR + self.before
        self.words = hashes[first].view(np.int64)
        for long in np.flatnonzero(parts > 1):
            self.words[long] = xxhash.xxh3_64_intdigest(self.data[begin[long]:blanks[long]]) - (1 << 63)

    def letters(self) -> np.ndarray:
        """How often each byte comes after each byte, a blank standing before the first."""
        counts, before = np.zeros(1 << 16, np.int64), 32
        for at in range(0, len(self.data), PAIR_BLOCK):
            some = self.data[at:at + PAIR_BLOCK].astype(np.int64)
            counts += np.bincount(some + 256 * np.append(before, some[:-1]), minlength=1 << 16)
            before = some[-1]
        return counts

    def _hashes(self, some: slice) -> np.ndarray:
        begin, size = self.start[some], self.size[some]
        within = np.arange(size.sum()) - np.repeat(begin - begin[0], size)
        letters = self.data[begin[0]:begin[0] + len(within)]
        hashes = np.add.reduceat((letters + np.uint64(1)) * _POWERS[within], begin - begin[0])
        return (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)

    def decisions(self, parts: np.ndarray, tree: tuple) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """For all decisions of some parts: the slot in each context's table, the answer, and where each part's begin."""
        slots, found = self.word_decisions(parts, tree)
        (_, _, pair_slots, begins), = found.after(np.arange(len(parts)), self.before[parts], len(found.answer) + 1)
        return [*slots, pair_slots], found.answer, begins

    def word_decisions(self, parts: np.ndarray, tree: tuple) -> tuple[list[np.ndarray], Decisions]:
        """The decisions of some parts, and their slots in the tables of the contexts that depend on a word alone."""
        sizes, path, nodes, places, answers = tree
        size = self.size[parts].astype(np.int32)
        first = np.cumsum(size, dtype=np.int32) - size
        place = np.arange(size.sum(), dtype=np.int32)
        within = place - np.repeat(first, size)
        data = self.data[np.repeat(self.start[parts] - first, size) + place]

        last, letters = np.zeros(len(data), np.uint64), []
        for back in range(1, LETTERS[-1] + 1):
            last[back:] |= np.where(within[back:] >= back, data[:-back], 0).astype(np.uint64) << np.uint64(8 * back - 8)
            if back in LETTERS:
                letters.append(last * _PAIR + np.uint64(back))
        sums = np.cumsum((data + np.uint64(1)) * _POWERS[within])
        sums = np.concatenate((np.zeros(1, np.uint64), sums[:-1]))
        word = sums - np.repeat(sums[first], size)
        contexts = [((x ^ x >> np.uint64(31)) * _POWERS[0] >> np.uint64(32)).astype(np.uint32) for x in (*letters, word)]

        letter = data.astype(np.int32)
        if len(sizes) > 256:
            letter[1:] += 256 * data[:-1].astype(np.int32)
            letter[first] = data[first] + np.int32(256 * 32)
        steps = sizes[letter]
        ends = np.cumsum(steps, dtype=np.int32)
        place = np.repeat(place, steps)
        step = np.arange(len(place), dtype=np.int32) + np.repeat(path[letter] - ends + steps, steps)
        node = np.take(nodes, step, mode="clip")
        beside = np.take(places, step, mode="clip")
        hashes = [np.take(context, place, mode="clip") + node for context in contexts]
        return [_slots(x, beside) for x in hashes], Decisions(hashes[-1], beside, np.take(answers, step, mode="clip"), (ends - steps)[first])

    def by_word(self, pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of different words: a part for each, the places in ``pairs`` of all that end in them, and the word of each of these."""
        numbers, words = distinct(self.parts[pairs])
        order, ends = np.argsort(numbers, kind="stable"), np.append(0, np.cumsum(np.bincount(numbers)))
        for some in _blocks(self.size[pairs[words]]):
            own = order[ends[some.start]:ends[some.stop]]
            yield pairs[words[some]], own, numbers[own] - some.start


def _slots(hashes: np.ndarray, beside: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint32(0x85EBCA77) >> np.uint32(32 - SLOT_BITS)) + beside) & np.uint32((1 << SLOT_BITS) - 1)


@dataclass
class Decisions:
    """Decisions of some words: a hash of the word so far and the node, the place at the node, the answer, and where each word's begin."""

    hashes: np.ndarray
    beside: np.ndarray
    answer: np.ndarray
    begins: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.begins, append=len(self.answer)).astype(np.int32)

    def after(self, words: np.ndarray, before: np.ndarray, limit: int = PAIR_BLOCK) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """The decisions of words after others, in blocks of about ``limit``.

        For each block: which of the pairs, the places of their decisions here,
        the slots in the table of pairs, and where each pair's begin.
        """
        sizes, before = self.sizes()[words], (before >> np.uint64(32)).astype(np.uint32)
        for some in _blocks(sizes, limit):
            size = sizes[some]
            begins = np.cumsum(size, dtype=np.int32) - size
            places = np.arange(size.sum(), dtype=np.int32) + np.repeat(self.begins[words[some]] - begins, size)
            hashes = np.take(self.hashes, places, mode="clip") + np.repeat(before[some], size)
            yield some, places, _slots(hashes, np.take(self.beside, places, mode="clip")), begins


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal values get equal numbers from 0: each value's number, and the first place of each number."""
    numbers, found = pd.factorize(hashes)
    first = np.empty(len(found), np.int64)
    first[numbers[::-1]] = np.arange(len(numbers))[::-1]
    return numbers, first


def _portions(batches: Iterable[pa.RecordBatch], first: int = PORTION) -> Iterator[tuple[pa.Table, Spelling]]:
    """The rows in portions of about ``first`` bytes of text, each twice the one before, up to ``PORTION``."""
    rows, size, limit = [], 0, first
    for batch in batches:
        for piece in slices(batch, "text", FIRST_PORTION):
            rows.append(piece)
            size += piece["text"].nbytes
            if size >= limit:
                yield _spelled(rows)
                rows, size, limit = [], 0, min(2 * limit, PORTION)
    if rows:
        yield _spelled(rows)


def _spelled(rows: list[pa.RecordBatch]) -> tuple[pa.Table, Spelling]:
    table = pa.Table.from_batches(rows)
    return table.drop_columns("text"), Spelling(table["text"].to_pylist())


def _as_bytes(docs: DataFrame, *columns: Column) -> DataFrame:
    return docs.select(*columns, whole_text().cast("binary").alias("text"))


def _log_odds(no: np.ndarray, yes: np.ndarray) -> np.ndarray:
    return np.log((yes + PRIOR) / (no + PRIOR), dtype=np.float32).clip(-12, 12)


def _level(no: np.ndarray, yes: np.ndarray) -> np.ndarray:
    """0 for a context never seen; with one answer only: 1 up to twice, 2 up to 15 times, 3 beyond; with both: 4, or 5 beyond 15 times."""
    n = no + yes
    both = np.minimum(no, yes) > 0
    return np.where(both, np.int16(4), (n > 0).astype(np.int16) + (n > 2)) + (n > 15)


def _states(no: np.ndarray, yes: np.ndarray) -> np.ndarray:
    """The log odds of answers (times 256) with their level in the three lowest bits."""
    return (np.rint(_log_odds(no, yes) * 256).astype(np.int16) * 8 + _level(no, yes)).astype(np.int16)


# The states of all counts below 256.
_OF_SMALL = _states(np.tile(np.arange(256, dtype=np.float32), 256), np.repeat(np.arange(256, dtype=np.float32), 256))


def _counted(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The states of some slots in a table of counts, each slot's no before its yes."""
    counts = np.take(table.view("<u8"), slots, mode="clip")
    states = np.take(_OF_SMALL, ((counts >> np.uint64(24) | counts) & np.uint64(0xFFFF)).view(np.int64), mode="clip")
    large = np.flatnonzero(counts & np.uint64(0xFFFFFF00FFFFFF00))
    states[large] = _states(*counts[large].view("<u4").reshape(-1, 2).T.astype(np.float32))
    return states


def _ranges(odds: np.ndarray, bins: int) -> np.ndarray:
    """The number of the range that some log odds are in, of so many between -8 and 8."""
    return np.rint((odds.clip(-8, 8) + np.float32(8)) * np.float32((bins - 1) / 16)).astype(np.int32)


_ALL_STATES = np.arange(1 << 16, dtype=np.uint16).view(np.int16)
# Where a row of the final table has the two answers for each state of a pair's context.
_COLUMN_OF = 2 * ((_ALL_STATES & 7).clip(max=LEVELS - 1).astype(np.int32) * PAIR_BINS + _ranges((_ALL_STATES >> 3) / np.float32(256), PAIR_BINS))


def _columns(states: np.ndarray) -> np.ndarray:
    return np.take(_COLUMN_OF, states.view(np.uint16), mode="clip")


@dataclass
class Mixer:
    """Weights of the words' predictions for each gate, and what each answer costs for each mixture of them and state of the pair."""

    weights: np.ndarray
    final: np.ndarray

    @classmethod
    def new(cls) -> Mixer:
        return cls(np.full((CONTEXTS - 1, GATES), 0.4, np.float32), cls.costs_of(np.zeros(ROWS * COLUMNS * 2)))

    @classmethod
    def average(cls, learnt: np.ndarray) -> Mixer:
        """One mixer of those that learnt side by side, from the sum of their ``state``; each counts by how much it has read."""
        mixer = cls.new()
        if learnt[0]:
            size = mixer.weights.size
            mixer.weights = (learnt[1:size + 1] / learnt[0]).astype(np.float32).reshape(mixer.weights.shape)
            mixer.final = cls.costs_of(learnt[size + 1:])
        return mixer

    @staticmethod
    def costs_of(seen: np.ndarray) -> np.ndarray:
        """Natural logarithm of the improbability of a no and a yes in each cell, as if each had confirmed its predictions twice before."""
        of_words, of_pair = np.linspace(-8, 8, BINS), np.linspace(-8, 8, PAIR_BINS)
        odds = np.tile(of_words, LEVELS)[:, None] + 0.4 * np.tile(of_pair, LEVELS) * (np.arange(COLUMNS) >= PAIR_BINS)
        yes = 1 / (1 + np.exp(-odds.ravel()))
        counts = seen.reshape(-1, 2) + 2 * np.stack((1 - yes, yes), 1)
        return -np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32).ravel()

    def state(self, seen: np.ndarray) -> np.ndarray:
        return np.concatenate(([seen.sum()], self.weights.ravel() * seen.sum(), seen))

    def inputs(self, table: np.ndarray, slots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Where the final table's rows begin for some decisions, and the places within the rows."""
        return self.rows(table, slots[:-1]), _columns(np.take(table[-1], slots[-1], mode="clip"))

    def rows(self, table: np.ndarray, slots: list[np.ndarray]) -> np.ndarray:
        inputs, gate = self.read([np.take(odds, slot, mode="clip") for odds, slot in zip(table, slots)])
        return self.row(self.mix(inputs, gate), gate)

    @staticmethod
    def read(states: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """The log odds of the contexts of words, and the number of the gate."""
        gate = sum((x & 7) * np.int16(step) for step, x in zip(GATE_STEPS, states))
        return [(x >> 3).astype(np.float32) * np.float32(1 / 256) for x in states], gate.astype(np.intp)

    def mix(self, inputs: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        """Log odds of a yes by the words alone."""
        return sum(np.take(weight, gate, mode="clip") * x for weight, x in zip(self.weights, inputs)).clip(-12, 12)

    @staticmethod
    def row(mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return ((gate // GATE_STEPS[-1]).astype(np.int32) * np.int32(BINS) + _ranges(mixed, BINS)) * np.int32(2 * COLUMNS)

    def learn(self, inputs: list[np.ndarray], gate: np.ndarray, answer: np.ndarray, times: np.ndarray, curve: np.ndarray) -> np.ndarray:
        """Predict decisions that occur some times each, then move the weights towards the answers; returns the final table's rows.

        ``curve`` gathers how sharply each weight's cost bends, which sets its step.
        """
        rows = np.empty(len(gate), np.int32)
        for at in range(0, len(gate), STEP):
            own, some, truth, n = gate[at:at + STEP], [x[at:at + STEP] for x in inputs], answer[at:at + STEP], times[at:at + STEP].astype(np.float32)
            mixed = self.mix(some, own)
            rows[at:at + STEP] = self.row(mixed, own)
            chance = 1 / (1 + np.exp(-mixed))
            error, bend = (truth - chance) * n, chance * (1 - chance) * n
            for weight, total, x in zip(self.weights, curve, some):
                total += np.bincount(own, bend * x * x, GATES)
                weight += (SHARE * np.bincount(own, error * x, GATES) / total).astype(np.float32)
        return rows

    def costs(self, rows: np.ndarray, columns: np.ndarray, answer: np.ndarray) -> np.ndarray:
        """Natural logarithm of each answer's improbability."""
        return np.take(self.final, rows + answer + columns, mode="clip")


def _pair_costs(texts: Spelling, pairs: np.ndarray, tree: tuple, table: np.ndarray, mixer: Mixer) -> np.ndarray:
    """Natural logarithm of the improbability of some parts, each after the one before it."""
    costs = np.empty(len(pairs))
    for parts, own, words in texts.by_word(pairs):
        slots, found = texts.word_decisions(parts, tree)
        cells = mixer.rows(table, slots) + found.answer
        for some, places, slot, begins in found.after(words, texts.before[pairs[own]]):
            columns = _columns(np.take(table[-1], slot, mode="clip"))
            each = np.take(mixer.final, np.take(cells, places, mode="clip") + columns, mode="clip")
            costs[own[some]] = np.add.reduceat(each, begins, dtype=np.float64)
    return costs


def _learn_contexts(docs: DataFrame, tree: tuple) -> tuple[np.ndarray, Mixer]:
    """The mixer and, for every slot, the log odds of its answers (times 256) with its level in the three lowest bits.

    Each task counts into tables of a fixed size and passes on their used
    parts; the sums of a part are made in one place, one part after the other.
    """
    def count(batches):
        tables = np.zeros((CONTEXTS, 2 << SLOT_BITS), np.uint32)
        mixer, seen, curve = Mixer.new(), np.zeros(ROWS * COLUMNS * 2), np.full((CONTEXTS - 1, GATES), 20.0)
        for _, texts in _portions(batches, FIRST_PORTION):
            numbers, pairs = distinct(texts.pairs)
            times = np.bincount(numbers).astype(np.uint32)
            for parts, own, words in texts.by_word(pairs):
                slots, found = texts.word_decisions(parts, tree)
                uses = np.repeat(np.bincount(words, times[own]).astype(np.uint32), found.sizes())
                cells = mixer.learn(*mixer.read([*map(_counted, tables, slots)]), found.answer, uses, curve) + found.answer
                for table, slot in zip(tables, slots):
                    np.add.at(table, slot * np.uint32(2) + found.answer, uses)  # equal types take the fast way
                for some, places, slot, begins in found.after(words, texts.before[pairs[own]]):
                    cell = np.take(cells, places, mode="clip")
                    uses = np.repeat(times[own[some]], np.diff(begins, append=len(places)))
                    seen += np.bincount(cell + _columns(_counted(tables[-1], slot)), uses, seen.size)
                    np.add.at(tables[-1], slot * np.uint32(2) + (cell & 1).view(np.uint32), uses)  # the lowest bit is the answer
        parts = tables.reshape(-1, 2 * PART_SLOTS)
        for at in range(0, len(parts), 64):
            used = [i for i in range(at, at + 64) if parts[i].any()]
            yield pa.record_batch([pa.array(used, pa.int32()), pa.array([zlib.compress(parts[i].tobytes(), 1) for i in used], pa.binary())], ["part", "counts"])
        yield pa.record_batch([pa.array([MIXER], pa.int32()), pa.array([zlib.compress(mixer.state(seen).tobytes())], pa.binary())], ["part", "counts"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                kind = np.float64 if part == MIXER else np.uint32
                total[part] = total.get(part, 0) + np.frombuffer(zlib.decompress(counts.as_py()), kind).astype(np.float64)
        for part, counts in total.items():
            if part != MIXER:
                counts = _states(*counts.reshape(-1, 2).T)
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["part", "odds"])

    summed = (_as_bytes(docs).mapInArrow(count, "part int, counts binary").repartition(F.col("part"))
              .mapInArrow(add, "part int, odds binary"))
    table, mixer = np.zeros((CONTEXTS << SLOT_BITS) // PART_SLOTS * PART_SLOTS, np.int16).reshape(-1, PART_SLOTS), Mixer.new()
    for row in summed.collect():
        if row["part"] == MIXER:
            mixer = Mixer.average(np.frombuffer(row["odds"], np.float64))
        else:
            table[row["part"]] = np.frombuffer(row["odds"], np.int16)
    return table.reshape(CONTEXTS, -1), mixer


def _word_counts(docs: DataFrame) -> tuple[DataFrame, list[int]]:
    """(word, n) over all texts, a 64-bit hash of each word and its count, and how often each byte is spelled after each byte.

    Every text has one end, which counts as a word.
    """
    def count(batches):
        for _, texts in _portions(batches):
            numbers, words = pd.factorize(texts.words)
            spelled = texts.letters()
            after = np.flatnonzero(spelled)
            yield pa.record_batch([pa.array(np.arange(len(words) + len(after)) >= len(words)), pa.array(np.concatenate((words, after))),
                                   pa.array(np.concatenate((np.bincount(numbers), spelled[after])))], ["is_byte", "word", "n"])
    counted = _as_bytes(docs).mapInArrow(count, "is_byte boolean, word bigint, n bigint")
    counted = stage(counted.groupBy("is_byte", "word").agg(F.sum("n").alias("n")), "words")
    found = {x["word"]: x["n"] for x in counted.where("is_byte").collect()}
    return counted.where("not is_byte").drop("is_byte"), [found.get(value, 0) for value in range(1 << 16)]


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id") -> DataFrame:
    """Score every text of column ``text`` by models learnt from the rows that are not held out.

    Returns (key, held_out, n_tokens, n_known, train_tokens, base_score, score).
    Scores are base-10 logarithms of the text's probability: ``score`` under
    context mixing, ``base_score`` under word counts with one added to each.
    ``bits_per_byte`` is the first per byte of the spelled text. Every row
    stays, repeated ones too; a missing text counts as empty; without training
    rows all predictions are even.
    """
    small_batches()
    rows = docs.select(F.col(key), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text"))
    learnt = rows.where("not held_out")
    words, spelled = _word_counts(learnt)
    tree = code_tree(spelled)
    context = docs.sparkSession.sparkContext
    odds, mixer = _learn_contexts(learnt, tree)
    model = context.broadcast((odds, mixer))

    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas().sort_values("word")
    logs = context.broadcast((common["word"].to_numpy(np.int64), np.log10(common["n"].to_numpy(np.float64) + 1)))

    def score(batches):
        known, known_logs = logs.value
        for rest, texts in _portions(batches):
            numbers, chosen = distinct(texts.pairs)
            total = np.add.reduceat(_pair_costs(texts, chosen, tree, *model.value)[numbers], texts.first_part)
            sizes = np.diff(texts.start[texts.first_part], append=len(texts.data))

            numbers, own = pd.factorize(texts.words)
            at = np.searchsorted(known, own)
            is_known = np.append(known, 0)[at] == own if len(known) else np.zeros(len(own), bool)
            log = np.where(is_known, np.append(known_logs, 0)[at], 0)[numbers]
            other = ~is_known[numbers]
            others = np.add.reduceat(other, texts.first_word, dtype=np.int64)
            found = {"score": -total / np.log(10), "bits_per_byte": total / np.log(2) / sizes, "n_tokens": texts.n_words,
                     "seen": texts.n_words - others, "base": np.add.reduceat(log, texts.first_word),
                     "others": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(others)), pa.int32()), pa.array(texts.words[other]))}
            for name, values in found.items():
                rest = rest.append_column(name, pa.array(values) if isinstance(values, np.ndarray) else values)
            yield from rest.combine_chunks().to_batches()

    kind = dict(docs.dtypes)[key]
    scored = stage(_as_bytes(rows, F.col(key), F.col("held_out")).mapInArrow(
        score, f"`{key}` {kind}, held_out boolean, score double, bits_per_byte double, n_tokens bigint, seen bigint, base double,"
               " others array<bigint>").withColumn("_row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("_row", F.explode("others").alias("word")).join(words, "word")
            .groupBy("_row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest")))
    return (scored.drop("others").join(rare, "_row", "left").select(
        key, "held_out", "n_tokens", (F.col("seen") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(np.log10(n + v + 1)))).alias("base_score"), "score", "bits_per_byte"))


def document_scores(spark, folder: str) -> DataFrame:
    """Every document's log probability; one document in seven is held out of the learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
