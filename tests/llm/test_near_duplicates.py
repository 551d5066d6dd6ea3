import random
import re

import pytest

from regstack.llm.components import components
from regstack.llm.near_duplicates import keep_one_of_each, near_duplicates, prefix_depth
from tests.llm import texts


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def by_hand(rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    near = {a: [b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in sets}
    group = {a: a for a in sets}
    for _ in sets:
        group = {a: min([group[a], *(group[b] for b in near[a])]) for a in sets}
    return {a: (group[a], len(near[a])) for a in sets}


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(99)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [256, 4])
def test_equals_brute_force(spark, block):
    rng = random.Random(1)
    rows = texts.documents(count=50)
    bases = [r[1] for r in rows if r[1] and len(r[1].split(" ")) > 100][:6]
    rows += [(1000 + i, edited(rng, rng.choice(bases), rng.randint(0, 5)), None, None, 0) for i in range(60)]
    docs = spark.createDataFrame(rows, texts.SCHEMA).repartition(4)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs, block=block).collect()}
    assert got == by_hand(rows)
    assert len({g for g, n in got.values() if n}) > 4


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "A b c, d e f"), (3, "A b c, d e f"), (5, None), (6, ""), (7, "a b")], "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS node")
    got = sorted(((r.doc_id or 0, r.class_id or 0, r.n_links) for r in near_duplicates(docs).collect()))
    assert got == [(0, 0, 2), (3, 0, 2), (3, 0, 2), (5, 5, 0), (6, 6, 0), (7, 7, 0)]
    assert sorted((r.doc_id or 0, r.key, r.node) for r in keep_one_of_each(docs).collect()) == [(0, 1, 2), (5, 1, 2), (6, 1, 2), (7, 1, 2)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_without_an_own_id_stay_apart(spark):
    rows = [(None, "a b c d e f"), (None, "quite other words stand here"), (3, "Quite other words stand here!"), (3, "u v w x y z"), (4, "U v w x y z"), (None, None)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, 0), (0, 0, 0), (0, 0, 1), (3, 0, 1), (3, 3, 1), (4, 3, 1)]
    assert {tuple(r) for r in keep_one_of_each(docs).collect()} == {rows[0], rows[1], rows[3], rows[5]}


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 105), (105, 103), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {105: 100, 103: 100}


def test_depth_reaches_recall():
    depth = prefix_depth(0.8, 0.99, trees=25)
    assert 1 - (1 - 0.8**depth) ** 25 >= 0.99 > 1 - (1 - 0.8 ** (depth + 1)) ** 25
