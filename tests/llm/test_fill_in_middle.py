import hashlib
import re

import numpy as np

from regstack.llm.fill_in_middle import fill_in_middle, fill_in_middle_digest, restored, unit_lists
from tests.llm import texts

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]")


def expected(doc_id, text):
    """The rule, spelled out for one document."""
    text = text or ""
    units = UNITS.findall(text)
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[i : i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_documents():
    rows = [(r[0], r[1]) for r in texts.documents(count=80)]
    rows += [(1000 + i, t) for i, t in enumerate(["a <P> b", "<M>", "<", "x<", "M> y", "é" * 300, "a" * 5000, "ab\n\r\n c\x00d", "日本語 text 🎉🎉", "word " * 30000])]
    return rows + [(None, "no id here"), (None, None), rows[3], rows[3]]


def test_equals_brute_force(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = fill_in_middle(docs).withColumn("back", restored()).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((expected(*r) for r in rows), key=str)
    assert sorted(r.back for r in got) == sorted(t or "" for _, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_every_rank_is_found():
    data = [t or "" for _, t in odd_documents()[:60]] + ["a1b22" * 2000, "é,a" * 999]
    joined = np.frombuffer("".join(data).encode(), np.uint8)
    offsets = np.r_[0, np.cumsum([len(t.encode()) for t in data])]
    lists = unit_lists(joined, offsets)
    units = [UNITS.findall(t) for t in data]
    assert lists.units().tolist() == [len(u) for u in units]
    for share in (0, 0.1, 0.5, 0.77, 1):
        rank = np.array([int(len(u) * share) for u in units])
        place = lists.find(rank)
        before = ["".join(u[:r]) for u, r in zip(units, rank, strict=True)]
        assert place.point.tolist() == [len(b) for b in before]
        assert place.byte.tolist() == [len(b.encode()) for b in before]


def test_digests(spark, tmp_path):
    rows = odd_documents()[:40]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(*e[:5], sha(e[5]), sha(t or "")) for e, (_, t) in ((expected(*r), r) for r in rows)]
    assert sorted((tuple(r) for r in fill_in_middle_digest(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 3)], "doc_id long, text string, form string, n int")
    assert fill_in_middle(docs).first().n == 3
    assert fill_in_middle(docs.limit(0)).count() == 0
