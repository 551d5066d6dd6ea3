import re

from regstack.llm.window_dedup import remove_repeated_passages
from tests.llm import texts


def kept_words(rows, size):
    items = [(r[0], re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]
    gone = texts.repeated_places(items, size)
    return {d: (len(w), sum(gone[d]), " ".join(x for x, g in zip(w, gone[d]) if not g)) for d, w in items}


def test_equals_brute_force(spark):
    rows = texts.documents()
    docs = spark.createDataFrame(rows, texts.SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs, bits=16).collect()}
    assert got == kept_words(rows, 20)
    assert sum(r[1] for r in got.values()) > 500


def test_full_sketch_loses_nothing(spark):
    rows = texts.documents(seed=3)
    docs = spark.createDataFrame(rows, texts.SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs, size=5, bits=4).collect()}
    assert got == kept_words(rows, 5)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (5, None)], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 AS n_words", "2 AS found", "3 AS doc")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, bits=16).collect())
    assert got == [(0, 30, 0), (4, 30, 30), (4, 30, 30), (5, 0, 0)]
    assert remove_repeated_passages(docs.limit(0), bits=16).count() == 0


def test_texts_without_an_own_id_stay_apart(spark):
    shared, own = (" ".join(f"{c}{i}" for i in range(30)) for c in "st")  # made up for the test
    other = " ".join(f"u{i}" for i in range(70))
    rows = [(None, shared), (None, own + " " + shared), (None, other), (7, "own words " + shared), (7, other + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.n_words: (r.n_removed, r.kept) for r in remove_repeated_passages(docs, bits=16).collect()}
    assert got[70] == (0, other)
    assert sorted([got[30], got[60]]) in ([(0, shared), (30, own)], [(0, own + " " + shared), (30, "")])
    assert got[32] == (30, "own words") and got[71] == (70, "end")
