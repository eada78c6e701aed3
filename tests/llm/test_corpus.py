"""Corpus operators against brute-force versions, on small made-up tables with missing, empty and repeated rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierflow.llm import (chat, chunks, context_mixing, decontaminate, html_text, packing, sharding, simhash, syncmers, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, fingerprint string, shard string, score string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ta", "ré", "mo", "lin", "sk", "o"], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented documents: near copies, shared passages, repeated rows, missing and empty texts, one long text."""
    shared = prose(1, 80)
    rows = [(i, prose(i, 30 + i % 50)) for i in range(10, 60)]
    rows += [(100 + i, f"{prose(200 + i, 40)} {shared} {prose(300 + i, 40)}") for i in range(6)]
    rows += [(120 + i, prose(10, 40) + (" more" if i % 2 else "")) for i in range(6)]
    rows += [(130, None), (131, ""), (132, " \n"), (133, "x"), (134, "a" * 30_000), (135, prose(5, 20_000)), (10, prose(10, 40)), (None, "no key")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(key, text, "en", "own", "own", "own") for key, text in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def slow_simhash(text: str) -> int:
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: list[int], distance: int) -> list[int]:
    roots = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance and roots[a] != roots[b]:
                old, new = max(roots[a], roots[b]), min(roots[a], roots[b])
                roots = [new if root == old else root for root in roots]
    return roots


def test_simhash_groups_equal_all_pairs(docs, texts):
    rows = simhash.group_near_duplicates(docs).select("doc_id", "text", "fingerprint", "component_id", "is_kept").collect()
    prints = [slow_simhash(row["text"] or "") for row in rows]
    assert [row["fingerprint"] % 2 ** 64 for row in rows] == prints
    groups = defaultdict(list)
    for row, root in zip(rows, components(prints, 4)):
        groups[root].append(row)
    for group in groups.values():
        keys = [row["doc_id"] for row in group if row["doc_id"] is not None]
        assert {row["component_id"] for row in group} == {min(keys, default=None)}
        assert sum(row["is_kept"] for row in group) == 1
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups) and {row["fingerprint"] for row in kept.collect()} == {"own"}


@pytest.mark.parametrize("limit", [1, 512])
def test_links_join_what_all_pairs_join(spark, limit):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(4)]
    prints = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for c in centres for _ in range(12)})
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), 4, limit).collect()
    roots = list(range(len(signed)))
    for a, b in links:
        assert ((a ^ b) % 2 ** 64).bit_count() <= 4
        pair = roots[signed.index(a)], roots[signed.index(b)]
        roots = [min(pair) if root in pair else root for root in roots]
    assert roots == components(prints, 4)


def test_listed_fingerprints_are_never_broadcast(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(simhash, "stage", lambda df, label: staged.append(df) or df)
    links = simhash.near_links(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")), 4, 8)
    for df in (*staged, links):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_every_training_text_teaches_the_mixer(spark, monkeypatch):
    # Made-up words, all different, in one task.
    docs = spark.range(0, 180, 1, 1).selectExpr("id as doc_id", "array_join(transform(sequence(1, 1000), x -> hex(xxhash64(id, x))), ' ') as text")
    learnt = []
    monkeypatch.setattr(context_mixing.Mixer, "average", classmethod(lambda cls, state: learnt.append(state[0]) or cls.new()))
    spelled = context_mixing._word_counts(docs)[1]
    tree = context_mixing.code_tree(spelled)
    context_mixing._learn_contexts(docs, tree)
    assert learnt == [sum(n * int(size) for n, size in zip(spelled, tree[0]))]


def test_masks_leave_out_any_four_bits():
    masks = simhash.covering_masks(4)
    draw = random.Random(1)
    for _ in range(2000):
        bits = sum(1 << bit for bit in draw.sample(range(64), 4))
        assert any(not mask & bits for mask in masks)


def test_shared_passages_stay_once(docs, texts):
    result = {(row["doc_id"], row["fingerprint"]): row["text"] for row in chunks.remove_repeats(docs).collect()}
    middle = " ".join(prose(1, 80).split()[20:60])
    assert [key for (key, _), text in sorted(result.items(), key=str) if middle in (text or "")] == [100]
    for key in range(100, 106):
        assert prose(100 + key, 40)[:-60] in result[key, "own"]
    assert result[11, "own"] == prose(11, 41) and result[130, "own"] is None and result[131, "own"] == ""


def test_every_longer_repeat_is_found(spark):
    passages = [prose(seed, 80)[:230] for seed in range(40)] + ["again " * 50, "ab" * 120, "-" * 240]
    rows = [(100 * copy + i, f"{prose(500 + 100 * copy + i, 30)} {passage} {prose(900 + 100 * copy + i, 30)}")
            for copy in (1, 2) for i, passage in enumerate(passages)]
    found = chunks.repeated_stretches(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {row["doc"] for row in found} >= {200 + i for i in range(len(passages))}
    text = dict(rows)
    for row in found:
        for x in row["stretches"]:
            assert row["doc"] == x["first"] or text[row["doc"]][x["start"]:x["start"] + 80] in text[x["first"]]


def test_cuts_do_not_move_with_text_before():
    text = prose(4, 300).encode()
    cuts = lambda data: {data[i:i + 40] for i in chunks.cut_text(np.frombuffer(data, np.uint8), np.array([0, len(data)])).tolist()}
    assert len(cuts(text) - cuts(b"something new " + text)) <= 2


def test_leaks_with_other_values_are_found(spark):
    item = "Yesterday the baker Alice sold 12 loaves to Bob and then Alice kept 3 loaves for her own family at home"
    changed = item.replace("Alice", "Carol").replace("Bob", "Dan").replace("12", "40").replace("3", "7")
    mixed = item.replace("Alice", "Carol", 1)
    rows = [(1, f"{prose(1, 30)} {item} {prose(2, 9)}"), (2, f"{prose(3, 31)}, {changed}."), (3, f"{prose(3, 31)} {mixed}"), (4, prose(4, 99)),
            (5, None), (6, ""), (1, f"{prose(1, 30)} {item} {prose(2, 9)}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    found = {(row["doc"], row["item"]): row["changed"] for row in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 7): 0, (2, 7): 4, (3, 7): 1}
    assert sorted(row["doc_id"] for row in decontaminate.remove_leaks(docs, benchmark).collect()) == [4, 5, 6]


def test_values_decide_only_weak_matches(spark):
    item = "the shop sells 2 apples at 2 dollars each and then gives every single customer a paper bag for free today"
    weak = " ".join(item.split()[:13]) + " " + prose(5, 7)
    rows = [(1, item.replace("2", "3", 1).replace("at 2", "at 5")), (2, weak.replace("2", "3", 1).replace("at 2", "at 5")), (3, weak.replace("2", "3"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert sorted(row["doc"] for row in decontaminate.find_leaks(docs, benchmark).collect()) == [1, 3]


def test_short_items_and_names_at_sentence_starts_are_found(spark):
    items = ["Anna has 3 apples and buys 4 more. Anna eats 2", "which planet has the largest known moon", "the old clock strikes again at the ninth hour today"]
    changed = ["Tom has 5 apples and buys 8 more. Tom eats 6", items[1], items[2].replace("again", "twice")]
    rows = [(10 * number + ahead, f"{prose(ahead, 20 + ahead)} {text}. {prose(99, 9)}") for number, text in enumerate(changed) for ahead in range(6)]
    docs = spark.createDataFrame([*rows, (90, "which planet has the largest rings")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    found = {(row["doc"], row["item"]) for row in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(key, key // 10) for key, _ in rows}


def test_packing_places_every_token_once(docs, texts):
    rows = packing.pack(packing.tokenize(docs, with_ids=True)).collect()
    slow = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = Counter((key, tuple(slow.encode(text or "", add_special_tokens=False).ids + [2])) for key, text in texts)
    single = [row for row in rows if row["doc_id"] == 135]
    joined = sum((row["ids"] for row in sorted(single, key=lambda row: row["piece"])), [])
    assert (135, tuple(joined)) in whole and all(row["length"] == 1024 for row in single if row["piece"])
    assert sum(row["length"] for row in rows) == sum(len(ids) * n for (_, ids), n in whole.items())
    ends = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 1024 and len(ends) <= sum(ends.values()) / 1024 * 1.05 + 1


def test_two_pieces_replace_the_smallest():
    plan = packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert plan[0] == ([6, 2, 2], 1) and sum(copies for _, copies in plan) == 2


def test_scores_of_word_counts(docs, texts):
    found = context_mixing.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    words = [(key is not None and key % 5 == 0, (text or "").encode().lower().split()) for key, text in texts]
    counts = Counter(w for held, text in words if not held for w in [*text, None])
    expected = sorted(round(sum(log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in [*text, None]), 6) for _, text in words)
    assert sorted(round(row["base_score"], 6) for row in found) == pytest.approx(expected)
    assert all(row["score"] < 0 and row["train_tokens"] == counts.total() for row in found)


def test_probabilities_of_next_letters_add_up():
    tree = context_mixing.code_tree([0] * 97 + [50, 20, 10] + [0] * 156)
    mixer = context_mixing.Mixer.new()
    draw = np.random.default_rng(1)
    shape = context_mixing.CONTEXTS, 1 << context_mixing.SLOT_BITS
    odds = (draw.integers(-500, 500, shape) * 8 + draw.integers(0, context_mixing.LEVELS, shape)).astype(np.int16)
    total = 0.0
    for value in range(256):
        text = context_mixing.Spelling([b"one ab"])
        text.data = text.data.copy()
        text.data[6] = value
        slots, answer, _ = text.decisions(np.array([1]), tree)
        costs = mixer.costs(*mixer.inputs(odds, slots), answer)
        total += np.exp(-costs[len(costs) - tree[0][value]:].sum(dtype=np.float64))
    assert total == pytest.approx(1, abs=1e-4)


def test_equal_pairs_of_words_are_worked_out_once():
    long = b"x" * (2 * context_mixing.LONGEST + 5)
    text = context_mixing.Spelling([b"a B a b", b"", b"\t" + long, long + b" a b"])
    assert text.n_words.tolist() == [5, 1, 2, 4]
    assert bytes(text.data) == b"a b a b   " + long + b"  " + long + b" a b  "
    numbers, chosen = context_mixing.distinct(text.pairs)
    assert numbers[chosen].tolist() == [*range(len(chosen))]
    before = [None, b"a", b"b", b"a", b"b", None, None, 1, 2, long, None, 1, 2, long, b"a", b"b"]
    after = [b"a", b"b", b"a", b"b", b"", b"", 1, 2, long, b"", 1, 2, long, b"a", b"b", b""]
    same = {pair: number for pair, number in zip(zip(before, after), numbers)}
    assert [same[pair] for pair in zip(before, after)] == numbers.tolist() and len(same) == len(chosen)


def test_words_are_looked_up_once_for_all_words_before(monkeypatch):
    text = context_mixing.Spelling([b"one two one one", b"two two three", b"three " + b"x" * (context_mixing.LONGEST + 9)] * 2)
    tree = context_mixing.code_tree(text.letters().tolist())
    draw = np.random.default_rng(2)
    shape = context_mixing.CONTEXTS, 1 << context_mixing.SLOT_BITS
    odds = (draw.integers(-500, 500, shape) * 8 + draw.integers(0, context_mixing.LEVELS, shape)).astype(np.int16)
    mixer, pairs = context_mixing.Mixer.new(), context_mixing.distinct(text.pairs)[1]
    alone = []
    for pair in pairs:
        slots, answer, _ = text.decisions(np.array([pair]), tree)
        alone.append(mixer.costs(*mixer.inputs(odds, slots), answer).sum(dtype=np.float64))
    looked_up, look_up = [], context_mixing.Spelling.word_decisions
    monkeypatch.setattr(context_mixing, "PAIR_BLOCK", 8)
    monkeypatch.setattr(context_mixing.Spelling, "word_decisions", lambda self, parts, tree: looked_up.extend(self.parts[parts]) or look_up(self, parts, tree))
    assert context_mixing._pair_costs(text, pairs, tree, odds, mixer) == pytest.approx(alone)
    assert len(looked_up) == len(set(looked_up)) == len(set(text.parts)) < len(pairs)


def test_predictions_of_a_word_are_mixed_once_for_all_words_before(monkeypatch):
    text = context_mixing.Spelling([b"one two one one two two three two"] * 2)
    tree = context_mixing.code_tree(text.letters().tolist())
    odds = np.zeros((context_mixing.CONTEXTS, 1 << context_mixing.SLOT_BITS), np.int16)
    mixed, mix = [], context_mixing.Mixer.mix
    monkeypatch.setattr(context_mixing.Mixer, "mix", lambda self, inputs, gate: mixed.append(len(gate)) or mix(self, inputs, gate))
    context_mixing._pair_costs(text, context_mixing.distinct(text.pairs)[1], tree, odds, context_mixing.Mixer.new())
    assert sum(mixed) == len(text.word_decisions(context_mixing.distinct(text.parts)[1], tree)[1].answer)


def test_the_final_table_tells_how_often_each_answer_came():
    cells = np.zeros((context_mixing.ROWS, context_mixing.COLUMNS, 2))
    cells[7, 9] = 30_000, 10_000
    mixer = context_mixing.Mixer.average(context_mixing.Mixer.new().state(cells.ravel()))
    costs = mixer.costs(np.full(2, 7 * 2 * context_mixing.COLUMNS), np.full(2, 2 * 9), np.array([0, 1]))
    assert np.exp(-costs) == pytest.approx([0.75, 0.25], abs=1e-3)


@pytest.mark.parametrize("text, ids", [("a <|endoftext|> b", [64, 220, 50256, 275]), ("<|endoftext|>" * 2, [50256] * 2),
                                       ("x<|endoftext|", [87, 27, 91, 437, 1659, 5239, 91])])
def test_the_special_token_in_a_text_is_one_token(text, ids):
    assert packing.token_ids(text) == ids


def test_toxic_words_are_learnt(spark):
    # Made-up insults in made-up prose.
    rows = [(i, prose(i, 40) + (f" grumpf{i % 7} " if i % 4 == 0 else " ") + prose(i + 900, 20), "en", int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame([*rows, (2000, None, None, None)], "doc_id bigint, text string, lang string, toxic int")
    model, thresholds = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 700").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, model, thresholds).where("doc_id >= 700").collect()
    assert sum(row["predicted"] != row["toxic"] for row in scored if row["toxic"] is not None) <= 4
    assert all(0 <= row["score"] <= 1 for row in scored) and set(thresholds) == {"en"}


def test_rare_languages_get_thresholds_from_rows_outside_the_sample(spark):
    # Made-up insults in made-up prose.
    rows = [(i, prose(i, 20) + (" grumpf" if i % 3 == 0 else ""), "en" if i % 8 else "es", int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    assert set(toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"), sample=300)[1]) == {"en", "es"}


def test_fingerprints_of_edited_texts(docs):
    edited = docs.withColumn("edited", F.concat(F.expr("left(text, length(text) - 30)"), F.lit(prose(77, 6))))
    rows = syncmers.compare_versions(edited.withColumn("same", F.col("text")), "text", ("edited", "same")).collect()
    assert all(row["near_same"] == 1 and row["text_fingerprint"] == row["same_fingerprint"] for row in rows)
    assert np.median([row["near_edited"] for row in rows if len(row["text"] or "") > 200]) > 0.6


def test_fingerprints_do_not_depend_on_neighbours():
    values = ["", "ab", "abcdef", prose(1, 9), prose(2, 200), "x"]
    together = syncmers.sketch(pa.array(values))
    assert all((together[i] == syncmers.sketch(pa.array([value]))[0]).all() for i, value in enumerate(values))


def test_shards_fit_their_limit(docs, texts):
    rows = sharding.assign_shards(docs, F.octet_length("text"), 20_000).collect()
    sizes, members = defaultdict(int), Counter(row["shard"] for row in rows)
    for row in rows:
        sizes[row["shard"]] += len((row["text"] or "").encode())
    assert len(rows) == len(texts) and all(size <= 20_000 or members[shard] == 1 for shard, size in sizes.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_shards_of_one_hot_key(spark):
    rows = sharding.assign_shards(spark.range(500).select(F.lit(1).alias("doc_id"), F.lit(10).alias("size")), F.col("size"), 400)
    assert rows.groupBy("shard").agg(F.sum("size").alias("size")).agg(F.max("size")).first()[0] <= 400


def test_views_of_a_conversation(spark):
    # An invented exchange between three people.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bo", "Hello"), (1, 2, "bo", "Hello"), (1, 3, "cy", None), (2, None, None, "lost")]
    rows = chat.rotate_views(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert sorted(row["speaker"] for row in rows) == ["ann", "bo", "cy"]
    view = next(row for row in rows if row["speaker"] == "bo")
    assert view["text"] == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n"
                            "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n")
    assert [view["text"][span["start"]:span["stop"]] for span in view["learn_spans"]] == ["Hello<|im_end|>"]


@pytest.mark.parametrize("source, text", [
    ("<p>a<p>b <b>c</b>\n d", "a\n\nb c d"), ("x<script>if (a<b) '</p>'</script>y<!-- z", "xy"), (None, ""), ("1 < 2 &amp; 3", "1 < 2 & 3"),
    ("<ol start=2><li>a<li>b<ul><li>c</ul></ol>", "2. a\n3. b\n  - c".replace("  -", "   -")), ("<div hidden>a<p>b</div>c", "c"),
    ("<table><tr><th>Name<th>n<tr><td>pear tree<td>1</table>", "Name       n\npear tree  1"), ("<pre>a\n  b</pre>", "a\n  b"),
])
def test_visible_text(source, text):
    assert html_text.visible_text(source or "") == text


@pytest.mark.parametrize("source, text", [
    ('<p title="A hidden gem">Ruby</p>', "Ruby"), ('<p class="nav hidden wide">Home</p>', "Home"), ("<p data-style='display:none'>a</p>", "a"),
    ("a<p hidden>b</p><p style='color:red; Display : none'>c</p><p style=visibility:hidden>d</p>", "a"),
    ("Sum <math><mi>x</mi><mo>+</mo><mn>1</mn><annotation>plus</annotation></math>", "Sum x+1"),
    ("<svg><title/><defs><text>no</text></defs><path d='M0'/><text>label</text></svg>", "label"),
    ("<p>Pick <select><option>one<option>two</select> now</p>", "Pick\none\ntwo\nnow"), ("<textarea>\nx &amp; <b>y\nz</textarea> end", "x & <b>y\nz end")])
def test_only_hidden_elements_are_left_out(source, text):
    assert html_text.visible_text(source) == text


def test_empty_tables(spark, empty):
    nothing = [simhash.group_near_duplicates(empty), chunks.remove_repeats(empty), packing.pack(packing.tokenize(empty)),
               sharding.assign_shards(empty, F.octet_length("text")), syncmers.compare_versions(empty, "text", ("lang",)),
               context_mixing.score_texts(empty, F.lit(False)), html_text.render_pages(empty, "text"),
               decontaminate.find_leaks(empty, empty, item="doc_id"),
               toxicity.score_toxicity(empty, *toxicity.fit(empty, empty.select("doc_id", F.lit(1).alias("toxic"))))]
    assert [df.count() for df in nothing] == [0] * len(nothing)
