"""Lexical search, near-duplicate groups and the source audit against brute-force versions, on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tierflow.llm import lexical_search, minhash, perfect_hash, source_audit
from tierflow.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, hash string, members string, n string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["Ta", "ré", "mo", "lin", "7", "ÖL", "o"], k=draw.randint(1, 2))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents: repeated rows, near copies of one text, missing values, empty, short and long texts."""
    near = prose(1, 60).split()
    found = [(i, prose(i, 5 + i % 40), "en" if i % 3 else "de", f"s{i % 4}") for i in range(60)]
    for i in range(40):
        words = list(near)
        for at in random.Random(i).sample(range(60), i % 4):
            words[at] = f"new{i}"
        found.append((100 + i, " ".join(words), "en", "s1"))
    found += [(200, None, "en", "s2"), (201, "", None, "s2"), (202, " \n-", "en", None), (203, "Ta", "fr", "only"), (204, "ta ré", None, None),
              (205, prose(9, 30_000), "en", "s3"), (7, prose(7, 12), "en", "s3"), (7, prose(7, 12), "en", "s3"), (None, prose(7, 12), "en", "s3")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "own", "own", "own") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def slow_search(rows, items, k=10):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    bags = [(row[0], terms(row[1])) for row in rows]
    count, length = sum(1 for _, bag in bags if bag), sum(bag.total() for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    found = []
    for item, text in items:
        scores = []
        for key, bag in bags:
            m = 25 + 75 * bag.total() * count // length
            score = sum(n * floor(1000 * log((2 * count + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t, n in terms(text).items() if bag[t])
            if score > 0 and key is not None:
                scores.append((-score, key))
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_ranking_equals_brute_force(spark, docs, rows):
    items = [(1, prose(3, 9)), (2, "ta ta TA mo"), (3, None), (4, ""), (5, "nowhere"), (6, prose(1, 60)), (6, prose(1, 60))]
    table = spark.createDataFrame([(*item, "x") for item in items], "item_id int, text string, rank string")
    expected = slow_search(rows, items[:-1])
    assert sorted(map(tuple, lexical_search.rank_documents(docs, table).collect())) == expected
    assert sorted(map(tuple, lexical_search.rank_documents(docs, table, block_items=2).collect())) == expected


def slow_groups(rows, percent=85):
    words = [(text or "").encode().lower().split() for _, text, *_ in rows]
    sets = [{b" ".join(x[i:i + 3]) for i in range(max(1, len(x) - 2))} if x else set() for x in words]
    roots = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and roots[a] != roots[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                roots = [min(roots[a], roots[b]) if root in (roots[a], roots[b]) else root for root in roots]
    keys = defaultdict(list)
    for row, root in zip(rows, roots):
        keys[root] += [row[0]] if row[0] is not None else []
    lowest = [min(keys[root], default=None) for root in roots]
    return sorted(((row[0], len(x), low, row[0] == low) for row, x, low in zip(rows, sets, lowest)), key=str)


@pytest.mark.parametrize("sizes", [(256, 512), (2, 5)])
def test_groups_equal_all_pairs(docs, rows, sizes):
    found = minhash.group_similar(docs, group_sets=sizes[0], leaders=sizes[1]).collect()
    assert sorted(map(tuple, found), key=str) == slow_groups(rows)


@pytest.mark.parametrize("few", [0, 1000])
def test_components_of_hubs_chains_and_rings(spark, few):
    chain, hub, ring = [(i, i + 1) for i in range(40)], [(100, 101 + i) for i in range(50)], [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    links = spark.createDataFrame([*chain, *hub, *ring, (300, 300), (7, 3)], "a bigint, b bigint")
    found = {tuple(row) for row in connected_components(links, few).collect()}
    assert found == {*((i, 0) for i in range(41)), *((i, 100) for i in range(100, 151)), *((i, 200) for i in range(200, 209))}


def test_signatures_estimate_the_common_share():
    draw = np.random.default_rng(1)
    values = np.sort(draw.integers(0, 1 << 63, 3000).astype(np.uint64))
    for size, shared in ((1000, 500), (40, 20), (3, 0)):
        one, other = minhash.signatures([values[:size], values[size - shared: 2 * size - shared]])
        assert (one == other).mean() == pytest.approx(shared / (2 * size - shared), abs=0.15)
    alone = minhash.signatures([values[:7]])
    assert (minhash.signatures([values, values[:7], values[:0]])[1] == alone[0]).all()
    assert (alone >> np.uint64(32)).max() < minhash.PLACES


def slow_audit(rows, least, top):
    counts, df = defaultdict(Counter), Counter()
    for _, text, lang, source in rows:
        bag = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
        counts[lang or "", source or ""].update(bag)
        df.update((lang or "", term) for term in bag)
    found = []
    for lang in {lang for lang, _ in counts}:
        kept = [term for (own, term), n in df.items() if own == lang and n >= least]
        sources = {source: bag for (own, source), bag in counts.items() if own == lang}

        def share(bag):
            total = sum(bag[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (bag[t] + 1) // total for t in kept}
        part = {source: share(bag) for source, bag in sources.items()}
        whole = share(sum(sources.values(), Counter()))
        for source, own in part.items():
            pairs = [(-sum((own[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in part.items() if other != source]
            terms = [(-((own[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if sources[source][t] and own[t] > whole[t]]
            for name, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, name, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(found)


@pytest.mark.parametrize("sizes", [{}, {"pass_terms": 10, "shard_terms": 4}])
def test_audit_equals_exact_counts(docs, rows, sizes):
    found = source_audit.compare_sources(docs, least_documents=3, top=5, **sizes).collect()
    assert sorted(map(tuple, found)) == slow_audit(rows, 3, 5)


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 10 ** 14, 8 * 10 ** 15 - 1]), np.int64(8 * 10 ** 15)
    assert source_audit.shares(counts, total).tolist() == [1 + 10 ** 9 * (int(c) + 1) // int(total) for c in counts]


def test_perfect_hash_knows_its_terms(monkeypatch):
    terms = [f"term{i}".encode() for i in range(5000)]
    for levels in (40, 2):  # with two levels many terms are left over
        monkeypatch.setattr(perfect_hash, "LEVELS", levels)
        table = perfect_hash.PerfectHash(terms)
        asked = terms + [b"stranger", b""]
        slots = table.slots(pa.array(asked, pa.binary()), perfect_hash.hash_terms(asked))
        assert sorted(slots[:-2]) == list(range(5000)) and slots[-2:].tolist() == [-1, -1]
        assert [table.keys[int(slot)].as_py() for slot in slots[:20]] == terms[:20]


def test_empty_tables_and_tables_without_terms(spark, empty, docs):
    items = spark.createDataFrame([(1, "ta")], "item_id int, text string")
    blank = docs.withColumn("text", F.lit(None).cast("string"))
    assert lexical_search.rank_documents(empty, items).isEmpty() and lexical_search.rank_documents(docs, items.limit(0)).isEmpty()
    assert lexical_search.rank_documents(blank, items).isEmpty()
    assert minhash.group_similar(empty).isEmpty() and source_audit.compare_sources(empty).isEmpty()
    assert {row["component_id"] == row["doc"] and row["kept"] for row in minhash.group_similar(blank).collect()} == {True}
    assert {row["value"] for row in source_audit.compare_sources(blank).collect()} == {0}
