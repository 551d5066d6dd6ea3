import re
from collections import defaultdict

import numpy as np
import pytest

from regstack.llm import mixing
from tests.llm import texts


def test_targets_fill_up():
    out = {s.source: s.target for s in mixing.targets({"a": 100, "b": 1000, "c": 1000, None: 10})}
    assert out["a"] == 200 and out[None] == 20
    assert out["b"] == pytest.approx((1.5 * 2110 - 220) / 3) and out["c"] == pytest.approx(2000 * (1.5 * 2110 - 220) / 3000)
    assert mixing.targets({}) == [] and mixing.targets({"a": 0})[0].target == 0


def test_permutation_is_one():
    for n in (1, 2, 7, 1000):
        out = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 5))
        assert sorted(out) == list(range(n))
    assert list(out) != sorted(out)


def test_shards_share_out_every_slot():
    slots = np.array([1000, 3, 0, 377])
    found = [mixing.draw(shard, slots, 64, 5) for shard in range(22)]
    assert [int(n.sum()) for _, n in found] == [64] * 21 + [36]
    begin = np.cumsum([np.zeros(4, int), *(n for _, n in found)], axis=0)
    assert (begin[-1] == slots).all() and all((first == b).all() for (first, _), b in zip(found, begin))
    large = mixing.draw(12345, np.array([10**13, 10**12]), 1 << 14, 0)[1]
    assert large.sum() == 1 << 14 and abs(large[0] / large.sum() - 10 / 11) < 0.02


def test_slots_are_not_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 1)], "doc_id long, text string, source string, slot int")
    _, taken = mixing.plan_mix(docs)
    plan = taken._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert taken.agg({"words": "sum"}).first()[0] == 4


def test_mix_keeps_targets_and_texts(spark):
    rows = texts.documents(count=120)
    rows += [rows[5], (None, "x y z", None, None, 5)]
    docs = spark.createDataFrame(rows, texts.SCHEMA).repartition(4)
    parts = mixing.mixed_documents(docs, block=50, shard_slots=16).collect()
    sizes, taken, per_doc = defaultdict(int), defaultdict(int), defaultdict(int)
    words = {}
    for r in rows:
        words[r[0]] = re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")
        sizes[r[3]] += len(words[r[0]])
    for p in parts:
        taken[p.source] += p.words
        per_doc[p.doc_id] += p.words
        assert p.text.split() == words[p.doc_id][p.at : p.at + p.words]
    assert taken == {s.source: round(s.target) for s in mixing.targets(sizes) if s.target}
    assert all(n <= 2 * len(words[d]) * (2 if d == rows[5][0] else 1) for d, n in per_doc.items())
    slots = defaultdict(int)
    for p in parts:
        slots[p.source, p.slot] += p.words
    assert max(slots.values()) == 50
    again = mixing.mixed_documents(docs.repartition(2), block=50, shard_slots=16).collect()
    assert sorted(map(str, again)) == sorted(map(str, parts))


def test_empty(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")
    assert mixing.mixed_documents(docs).count() == 0
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
