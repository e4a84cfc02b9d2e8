"""Operators on documents against brute force, over small rows made up for these tests."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlens.llm import class_model, hash_tree, near_copies, phrase_index, quality, repeated_lines, similarity
from loanlens.llm.components import components

SCHEMA = "doc_id long, text string, set_id string, n_lines string, shard string"


def frame(spark, texts):
    """Documents numbered from 1, with further columns whose names operators also use."""
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in enumerate(texts, 1)], SCHEMA)


def lowered(text):
    return (text or "").encode().lower()


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "of", "and", "to", "in", "is", "house", "river", "stone", "light", f"w{pick.randrange(40)}"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    family = [prose(1, 80).split() for _ in range(14)]
    for i, words in enumerate(family):
        words[i * 5 % 80] = f"edit{i}"
    odd = [None, "", " \n\t ", "one", "One", "two words", "ÉTÉ été", "a b c d e", "\n\n", prose(3), prose(3), prose(3).upper(), "same " * 3000]
    return odd + [" ".join(x) for x in family] + [prose(i) for i in range(20, 40)]


def expected_classes(texts, size=5, percent=80):
    sets = {}
    for i, text in enumerate(texts, 1):
        words = lowered(text).split()
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    first = {i: i for i in sets}
    for a in sets:
        for b in range(1, a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]:
                low, high = sorted((first[a], first[b]))
                first = {i: low if x == high else x for i, x in first.items()}
    return {i: (len(sets[i]), first[i]) for i in sets}


@pytest.mark.parametrize("task_size", [similarity.SHINGLES_A_TASK, 200])
def test_similar_documents(spark, texts, monkeypatch, task_size):
    monkeypatch.setattr(similarity, "SHINGLES_A_TASK", task_size)  # 200 cuts the family into blocks
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(frame(spark, texts)).collect()}
    assert found == expected_classes(texts)


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("task_size", [near_copies.SHINGLES_A_TASK, 300])
def test_near_copies(spark, texts, monkeypatch, task_size, percent):
    monkeypatch.setattr(near_copies, "SHINGLES_A_TASK", task_size)  # 300 deals the family to many tasks
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(frame(spark, texts), percent=percent).collect()}
    assert found == {i: (n, first, i == first) for i, (n, first) in expected_classes(texts, percent=percent).items()}


def test_near_copies_of_repeated_and_missing_ids(spark):
    rows = [(5, prose(1)), (5, prose(1)), (5, prose(2)), (7, prose(2)), (None, prose(1)), (8, None), (9, prose(1))]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=key) == sorted(
        [(5, 5, True)] * 3 + [(7, 5, False), (None, None, None), (8, 8, True), (9, 5, False)], key=key)


def test_both_ends_of_an_order_find_pairs_at_the_threshold():
    pick = np.random.default_rng(1)
    shingles = pick.integers(0, 2**63, (3000, 40)).astype(np.uint64)
    agree = near_copies.bands(list(shingles[:, :37])) == near_copies.bands(list(shingles[:, 3:]))  # 34 of 40 in common
    assert abs(agree.mean() - 0.85**4) < 0.01 and agree.any(axis=1).all()


def test_components_of_a_long_chain(spark):
    order = [1, *range(40, 1, -1)]
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (51, 50)}


def test_lines_stay_in_their_first_document(spark):
    texts = ["Shared line here\nown words of one", " shared LINE here\t\nshort\nown words of two", None, "", "short\nshared line here\nshared line here",
             "own words of three\n\n", "Shared line here\nown words of one"]
    rows = repeated_lines.without_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines, r.n_dropped) for r in rows] == [
        (texts[0], 2, 0), ("short\nown words of two", 3, 1), (None, 1, 0), ("", 1, 0), ("short", 3, 2), (texts[5], 3, 0), ("", 2, 2)]
    assert rows[0].shard == "z"


def test_very_many_shared_lines(spark):
    lines = [f"shared line number {i}" for i in range(200_000)]
    texts = ["\n".join(lines), "own line of two\n" + "\n".join(reversed(lines)) + "\n"]
    rows = repeated_lines.without_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0]
    assert (rows[1].text, rows[1].n_lines, rows[1].n_dropped) == ("own line of two\n", 200_002, 200_000)


def expected_lines(texts, least=10, documents=2):
    """Each text without the lines that an earlier one has, by a dictionary of all lines."""
    strip = " \t\n\v\f\r"
    key = lambda line: line.strip(strip).encode().lower().decode()
    holders = collections.defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= least and len(holders[key(line)]) >= documents and min(holders[key(line)]) != i
    return [None if t is None else "\n".join(x for x in t.split("\n") if not gone(i, x)) for i, t in enumerate(texts)]


def test_lines_of_random_documents(spark):
    pick = random.Random(8)
    line = lambda: pick.choice(["", " ", "\t", "\xa0", "\x1c"]) + pick.choice(["Été à la plage", "short", "A LINE of some length", f"line {pick.randrange(30)} of many"]) + pick.choice(["", " \r", "\v"])
    texts = [None, "", *("\n".join(line() for _ in range(pick.randrange(1, 12))) for _ in range(120))]
    rows = repeated_lines.without_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected_lines(texts)


def test_rare_lines_go_through_their_shards(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "COMMON_SHARE", 1)  # no line is common enough for the shard at hand
    monkeypatch.setattr(repeated_lines, "LINES_A_SHARD", 5)
    texts = [f"line number {i % 7} of many\nline of document {i}" for i in range(30)]
    dropped = {r.doc_id: r.lines for r in repeated_lines.repeated_lines(frame(spark, texts)).collect()}
    assert dropped == {i: [0] for i in range(8, 31)}


def test_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "PHRASES_AT_ONCE", 5)
    passage = "Alpha beta gamma, delta 12 épsilon zeta eta theta iota kappa lambda"
    texts = [f"before {passage.upper().replace('É', 'é')} after", "alpha beta gamma delta", "alpha beta", "gamma delta", None, "", "short item!", passage[:40]]
    items = spark.createDataFrame([("b", passage), ("a", passage), ("c", "Short, item"), ("d", None), ("e", "...")], "item_id string, text string")
    rows = phrase_index.contamination(frame(spark, texts), items).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == [
        (14, 12, ["a", "b"]), (4, 0, []), (2, 0, []), (2, 0, []), (0, 0, []), (0, 0, []), (2, 2, ["c"]), (7, 0, [])]


@pytest.mark.parametrize("at_once", [phrase_index.PHRASES_AT_ONCE, 20])
def test_passages_of_random_documents(spark, monkeypatch, at_once):
    monkeypatch.setattr(phrase_index, "PHRASES_AT_ONCE", at_once)
    pick, length = random.Random(9), 4
    text = lambda n: "".join(pick.choice(["a", "B", "c1", "é"]) + pick.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    docs, items = [text(pick.randrange(40)) for _ in range(60)] + [None], [text(pick.randrange(1, 9)) for _ in range(25)]
    words = lambda x: re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lowered(x).decode())
    expected = []
    for own in map(words, docs):
        hit, having = set(), set()
        for i, item in enumerate(map(words, items)):
            for window in [item[j:j + length] for j in range(max(1, len(item) - length + 1))]:
                for start in range(len(own) - len(window) + 1):
                    if own[start:start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        having.add(f"i{i}")
        expected.append((len(own), len(hit), sorted(having)))
    # All rows share a doc_id: each keeps a row of its own.
    rows = spark.createDataFrame([(1, x) for x in docs], "doc_id long, text string")
    found = phrase_index.contamination(rows, spark.createDataFrame([(f"i{i}", x) for i, x in enumerate(items)], "item_id string, text string"), length)
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in found.collect()) == sorted(expected)


def test_index_rows_stay_small_however_much_text_a_task_gets(spark):
    texts = spark.range(40).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 10000), x -> x % (id + 7)), ' ') AS text")
    rows = phrase_index.build_index(texts.coalesce(1)).selectExpr("lengths", "octet_length(positions) AS bytes").collect()
    assert sum(len(r.lengths) for r in rows) == 40 and sum(sum(r.lengths) for r in rows) == 400_000
    assert max(r.bytes for r in rows) < 600_000


def test_phrases_nearby(spark):
    index = phrase_index.build_index(frame(spark, ["one x two three", "one two", "three", "one x x x two three"]))
    phrases = spark.createDataFrame([("p", ["one", "two", "three"])], "item_id string, words array<string>")
    near = {r.doc_id for r in phrase_index.search(index, phrases, slop=1).collect() if r.matches}
    assert near == {1}


def test_quality(spark):
    pick, shares = random.Random(5), quality.word_references()["en"]
    rare = lambda: "".join(pick.choices("abdefghiklmnoprstu", k=5)) + pick.choice(["", "", "", "", ".", ","])
    good = [pick.choices([*shares, rare()], [*shares.values(), 1 - sum(shares.values())])[0] for _ in range(300)]
    good[::12] = [x.capitalize() for x in good[::12]]
    texts = [" ".join(good), " ".join(good).upper(), " ".join(x + "###" for x in good), "a b c " * 40, None, "", "x\nx\n\n\ny", " ".join(good[:30])]
    rows = quality.quality(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, *[False] * 7]
    assert [r.base_failed for r in rows] == [False, False, False, *[True] * 5]
    assert (rows[3].n_words, rows[3].n_repeat_words, rows[3].word_chars) == (120, 120, 120)
    assert (rows[6].n_dup_lines, rows[4].n_words, rows[4].word_distance) == (1, 0, None)
    assert quality.quality(frame(spark, texts)).where("kept").count() == 1


def test_measures_of_random_documents(spark):
    pick = random.Random(10)
    texts = [None, "", "a b c a b c", *("".join(pick.choice(["ab", "É$", "x|y", "##"]) + pick.choice([" ", "  ", "\n", "\t", "\xa0"]) for _ in range(pick.randrange(90))) for _ in range(80))]
    for text, row in zip(texts, quality.quality(frame(spark, texts)).orderBy("doc_id").collect()):
        words = re.findall("[^\\x20\\x09-\\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\\x20\\x09-\\x0D]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def test_base_scores_are_word_frequencies(spark):
    texts = [prose(i, 20) for i in range(30)] + [None, "new words here"]
    tokens = lambda text: [*lowered(text).split(), None]
    counts = collections.Counter(x for text in texts[:20] for x in tokens(text))
    share = lambda x: math.log10((counts[x] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
    for text, row in zip(texts, class_model.score(frame(spark, texts), class_model.train(frame(spark, texts[:20]))).orderBy("doc_id").collect()):
        assert (row.n_tokens, row.n_known) == (len(tokens(text)), sum(x in counts for x in tokens(text)))
        assert abs(row.base_score - sum(map(share, tokens(text)))) < 1e-9


def test_class_model_beats_word_frequencies(spark):
    words = {"l": "la le de un que est".split(), "e": "the of and to is was".split()}
    texts = [" ".join(random.Random(i).choices(words["le"[i % 2]], k=40)) for i in range(200)]
    model = class_model.train(frame(spark, texts[:150]))
    rows = class_model.score(frame(spark, [*texts[150:], None, "", "unknown"]), model).orderBy("doc_id").collect()
    assert sum(r.score for r in rows[:50]) > sum(r.base_score for r in rows[:50])
    assert [(r.n_tokens, r.n_known) for r in rows[49:]] == [(41, 41), (1, 1), (1, 1), (2, 1)]
    follow = 10 ** model.follow
    assert abs(follow.sum(axis=1) - 1).max() < 1e-6


def test_neighbours_decide_the_classes_of_less_common_words(spark):
    common = " ".join(f"common{i}" for i in range(class_model.OWN_ITEMS))
    texts = [common] * 10 + [f"the n{i}ing runs to v{i}ing it" for i in range(20) for _ in range(6)]
    texts += [f"the {noun} runs to {verb} it" for noun, verb in [("house", "build"), ("river", "cross")] for _ in range(200)]
    classes = class_model.train(frame(spark, texts)).classes
    nouns, verbs = (set(classes.of(pa.array([f"{x}{i}ing" for i in range(20)], pa.large_string())).tolist()) for x in "nv")
    assert not nouns & verbs


def test_one_more_shard_takes_rows_only_into_itself(spark, monkeypatch):
    monkeypatch.setattr(hash_tree, "ROWS_A_BUCKET", 100)
    ids = spark.range(3000).select(F.col("id").alias("doc_id"))
    rows = hash_tree.with_slots(ids.select(
        "doc_id", hash_tree.shard_of(F.col("doc_id"), hash_tree.even_tree(24)).alias("shard"),
        hash_tree.shard_of(F.col("doc_id"), hash_tree.even_tree(25)).alias("grown")), "shard", "doc_id").collect()
    assert {r.grown for r in rows if r.grown != r.shard} == {24}
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == 24 and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    assert similarity.similar_documents(none).count() == 0
    assert near_copies.near_copies(none).count() == 0
    assert repeated_lines.without_repeated_lines(none).count() == 0
    assert phrase_index.contamination(none, items).count() == 0
    assert quality.quality(none).count() == 0
    assert class_model.score(none, class_model.train(none)).count() == 0
    assert hash_tree.with_slots(none, "shard", "doc_id").count() == 0
