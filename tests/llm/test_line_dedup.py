import random
from difflib import SequenceMatcher

from regstack.llm.line_dedup import aligned, remove_shared_lines, without_shared_lines

# Every text here is made up for the test.


def test_aligned_lines_are_common_and_in_order():
    rng = random.Random(4)
    for _ in range(300):
        first = [rng.randrange(12) for _ in range(rng.randrange(12))]
        second = [rng.randrange(12) for _ in range(rng.randrange(12))]
        if rng.random() < 0.5:
            second[rng.randrange(len(second) + 1) :] = first[rng.randrange(len(first) + 1) :]
        at = sorted(aligned(first, second))
        assert len(set(at)) == len(at)
        rest = iter(first)
        assert all(second[i] in rest for i in at)
    moved = list(range(50))
    assert sorted(aligned(moved, moved[:20] + [99] + moved[25:])) == [*range(20), *range(21, 46)]
    assert SequenceMatcher(None, moved, moved[:20] + [99] + moved[25:]).ratio() > 0.9


def test_blocks_go_from_the_later_document(spark):
    rows = [
        (1, "alpha one\nbeta two\ngamma three\n\ndelta"),
        (2, "new line\n  beta two\t\ngamma three\nown end"),
        (3, "gamma three\nbeta two"),
        (4, "own end\nalpha one"),
        (5, "same\nsame\nsame"),
        (6, "same\nother"),
        (7, "alpha one\nbeta two\ngamma three\n\ndelta"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.row.doc_id: (r.n_lines, r.n_removed, r.kept) for r in remove_shared_lines(docs, ["doc_id"]).collect()}
    assert got[1] == (4, 0, rows[0][1])
    assert got[2] == (4, 2, "new line\nown end")
    assert got[3][:2] == (2, 1)
    assert got[4] == (2, 2, "")
    assert got[5] == (3, 0, "same\nsame\nsame") and got[6] == (2, 0, "same\nother")
    assert got[7] == (4, 4, "")


def test_copies_go_whatever_the_first_holders_of_their_lines_have(spark):
    rows = [(1, "beta\nalpha"), (2, "alpha\nbeta\nown"), (3, "new\nalpha\nbeta"), (4, "twice\ntwice\nmore\nmore"), (5, "twice\ntwice\nmore\nmore")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.row.doc_id: (r.n_removed, r.kept) for r in remove_shared_lines(docs, ["doc_id"]).collect()}
    assert got[1] == (0, rows[0][1]) and got[4] == (0, rows[3][1])
    assert got[3] == (2, "new")
    assert got[5] == (4, "")


def test_texts_without_an_own_id_are_compared(spark):
    docs = spark.createDataFrame([(None, "alpha\nbeta"), (None, "alpha\nbeta\nown"), (None, "other\ntext"), (5, "a\nb"), (5, "c\nd\na\nb")], "doc_id long, text string")
    got = [(r.n_lines, r.n_removed) for r in remove_shared_lines(docs, ["doc_id"]).collect()]
    assert sorted(n for _, n in got) == [0, 0, 0, 2, 2]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b\nc"), (4, "a b\nd"), (4, "a b\nd"), (5, None), (6, ""), (7, "c")], "doc_id long, text string")
    docs = docs.selectExpr("*", "CAST(9 AS BIGINT) AS n_chars", "3 AS kept", "4 AS doc")
    got = sorted((r.doc_id or 0, r.text, r.n_chars, r.kept, r.doc) for r in without_shared_lines(docs).collect())
    assert got == [(0, "a b\nc", 5, 3, 4), (4, "d", 1, 3, 4), (4, "d", 1, 3, 4), (5, "", 0, 3, 4), (6, "", 0, 3, 4)]
    assert without_shared_lines(docs.limit(0)).count() == 0
