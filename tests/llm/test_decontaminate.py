import re

import pytest

from regstack.llm.decontaminate import find_benchmark_passages, remove_contaminated
from tests.llm import texts


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_hand(docs, items, size):
    out = []
    for doc in docs:
        words = words_of(doc[1])
        hit, found = [False] * len(words), set()
        for item in items:
            own = words_of(item[1])
            n = min(size, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            for at in range(len(words) - n + 1):
                if tuple(words[at : at + n]) in windows:
                    hit[at : at + n] = [True] * n
                    found.add("" if item[0] is None else str(item[0]))
        out.append((doc[0], len(words), sum(hit), sorted(found)))
    return sorted(out)


@pytest.mark.parametrize("item_bytes", [1 << 20, 900])
def test_equals_brute_force(spark, item_bytes):
    docs = texts.documents(seed=11)
    long = [d[1] for d in docs if d[1] and len(d[1]) > 400]
    items = [(1, long[0][100:300].upper()), (2, long[1][50:400]), (2, long[2][:200]), (3, "one"), (4, None), (5, "?!"), (None, long[3][10:200]), (10, "same same same"), (11, "never seen words of an item at all in any of these")]
    rows = spark.createDataFrame(items, "item_id int, text string")
    frame = spark.createDataFrame(docs, texts.SCHEMA).repartition(3)
    got = sorted((r.row.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_benchmark_passages(frame, rows, ["doc_id"], item_bytes=item_bytes).collect())
    assert got == by_hand(docs, items, 10)
    assert sum(bool(g[2]) for g in got) > 5


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "a b c d e f g h i j k")], "item_id int, text string")
    docs = spark.createDataFrame([(None, "x A B-c d e f g h i J y"), (1, "a b c d e f g h i"), (1, None)], "doc_id long, text string").selectExpr("*", "7 AS n_hit", "8 AS row")
    assert sorted((r.doc_id, r.n_hit, r.row) for r in remove_contaminated(docs, items).collect()) == [(1, 7, 8)] * 2
    assert remove_contaminated(docs, items.limit(0)).count() == 3
    assert remove_contaminated(docs.limit(0), items).count() == 0
