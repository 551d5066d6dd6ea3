import random

import numpy as np
import pytest

from regstack.llm import suffixes
from regstack.llm.suffix_dedup import remove_repeated_strings
from tests.llm import texts


def kept_bytes(rows, size):
    items = [(r[0], list((r[1] or "").encode())) for r in rows]
    gone = texts.repeated_places(items, size)
    out = {}
    for doc, body in items:
        mask = gone[doc]
        runs = sum(g and not (i and mask[i - 1]) for i, g in enumerate(mask))
        out[doc] = (len(body), sum(mask), runs, bytes(b for b, g in zip(body, mask) if not g))
    return out


def test_equals_brute_force(spark):
    rows = texts.documents()
    docs = spark.createDataFrame(rows, texts.SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs, bits=16).collect()}
    assert got == kept_bytes(rows, 100)
    assert sum(r[1] for r in got.values()) > 2000


def test_short_strings_and_full_sketch(spark):
    rows = texts.documents(seed=5)
    docs = spark.createDataFrame(rows, texts.SCHEMA)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs, size=24, bits=4).collect()}
    assert got == kept_bytes(rows, 24)


def test_odd_rows(spark):
    text = "".join(chr(200 + i) for i in range(150))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (5, None), (6, "")], "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS found")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_strings(docs, bits=16).collect())
    assert got == [(0, 300, 0, 0), (4, 300, 300, 1), (4, 300, 300, 1), (5, 0, 0, 0), (6, 0, 0, 0)]
    assert remove_repeated_strings(docs.limit(0), bits=16).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_strings(docs, size=200)


@pytest.mark.parametrize("bucket", [1 << 20, 300])
def test_suffix_order(monkeypatch, bucket):
    monkeypatch.setattr(suffixes, "_BUCKET", bucket)
    rng = random.Random(bucket)
    base = bytes(rng.choice(b"abc ") for _ in range(500))
    body = b"".join([base, b"a" * 300, base[100:400], b"ab" * 200, bytes(rng.choice(b"ab") for _ in range(300)), base[50:450]])
    places = np.arange(len(body) - 99)
    order = np.concatenate(list(suffixes.suffix_buckets(np.frombuffer(body, np.uint8), places)))
    assert sorted(order) == list(places)
    heads = [body[i : i + 100] for i in order]
    assert heads == sorted(heads)


def test_texts_without_an_own_id_stay_apart(spark):
    shared, own, other = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("s", 40), ("t", 50), ("u", 90)))  # made up for the test
    docs = spark.createDataFrame([(None, shared), (None, own + shared), (None, other)], "doc_id long, text string")
    got = {r.n_bytes: (r.n_removed, bytes(r.kept).decode()) for r in remove_repeated_strings(docs, bits=16).collect()}
    assert got[len(other)] == (0, other)
    assert sorted([got[len(shared)], got[len(own + shared)]]) in ([(0, shared), (len(shared), own)], [(0, own + shared), (len(shared), "")])
