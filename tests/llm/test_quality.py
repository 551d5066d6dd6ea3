import re
from collections import Counter

from regstack.llm import quality
from regstack.sources.tables import read_table
from tests.llm import texts


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts, covered = Counter(triples), set()
    for i, triple in enumerate(triples):
        if counts[triple] > 1:
            covered |= {i, i + 1, i + 2}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_statistics_equal_brute_force(spark):
    rows = texts.documents() + [(900, "a\na\n\n \n \r\nb #é\na\n\r\nb #é [x]", "en", "a", 1)]
    got = {r.row.doc_id: tuple(r)[1:6] + (r.base_failed,) for r in quality.judge(spark.createDataFrame(rows, texts.SCHEMA).repartition(3), None, ["doc_id"]).collect()}
    assert got == {r[0]: by_hand(r[1]) for r in rows}


def test_held_out_accuracy(spark, small):
    docs, labels = read_table(spark, small, "documents"), read_table(spark, small, "labels")
    unseen = labels.filter("doc_id % 3 = 0").select("doc_id", "quality")
    model = quality.train(docs, labels.filter("doc_id % 3 <> 0"))
    found = quality.judge(docs.join(unseen, "doc_id"), model, ["quality"]).filter("NOT base_failed")
    counts = {(r.quality, r.kept): r["count"] for r in found.groupBy("row.quality", "kept").count().collect()}
    assert sum(n for (q, kept), n in counts.items() if q == kept) >= 0.95 * sum(counts.values())


def test_odd_rows(spark):
    body = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(None, body), (1, body), (1, body), (2, None), (3, "")], "doc_id long, text string").selectExpr("*", "5 AS kept", "6 AS row")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    assert sorted((r.doc_id or 0, r.kept, r.row) for r in quality.keep_good(docs, labels).collect()) == [(0, 5, 6), (1, 5, 6), (1, 5, 6)]
    assert quality.keep_good(docs.limit(0), labels.limit(0)).count() == 0
