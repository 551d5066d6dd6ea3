import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from regstack.llm import spelling
from regstack.llm.position_index import PositionIndex
from regstack.llm.spelling import spelling_variants
from tests.llm import texts

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a, b):
    """Whether one letter more, fewer or other makes a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def expected(rows, shortest=7, least=2, ratio=10, slips=31):
    counts = Counter()
    for doc_id, body in rows:
        for run in RUN.findall(body or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % slips == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


def corpus(seed=2, count=150):
    """Made-up texts in which frequent words are often misspelt, some twice over."""
    rng = random.Random(seed)
    letters = "abcdeéÀÿ"
    usual = ["".join(rng.choices(letters, k=rng.randint(7, 11))) for _ in range(30)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "Größenordnung"]

    def slip(word):
        at = rng.randrange(len(word))
        return word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1 :]

    rows = []
    for i in range(count):
        words = rng.choices(usual, weights=[1 / (r + 1) ** 2 for r in range(len(usual))], k=300)
        words = [slip(w) if rng.random() < 0.08 else w for w in words]
        words = [slip(w) if rng.random() < 0.02 else w for w in words]
        rows.append((i * 7 - 30, "".join(w + rng.choice([" ", ", ", "\n", "ā", "1", "日本", "-"]) for w in words)))
    return rows + [(None, "missing identifiers missing identifiers"), (5, None), (6, ""), (9, "ab" * 3000), (10, "ab" * 3000), (11, "ab" * 3000 + "c"), (12, "ab" * 3000 + "c")]


@pytest.mark.parametrize("part", [8192, 40])
def test_equals_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    monkeypatch.setattr(spelling, "QUERIES", 100)
    rows = corpus()
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string").repartition(5)
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    want = expected(rows + rows[:3])
    assert len(got) == len(want) and set(got) == want
    assert any(r[1] and r[2] != r[1] for r in want) and len(want) > 300


def test_index_finds_every_edit():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(4, 8))) for _ in range(300)}, key=len)
    length = np.array([len(w) for w in words])
    letters = np.array([list(w.encode().ljust(8, b"\0")) for w in words], np.uint8)
    index = PositionIndex(letters, length)
    got = set()
    for size in set(length.tolist()):
        query, word = index.one_edit_away(np.flatnonzero(length == size))
        got |= {(words[q], words[w]) for q, w in zip(query.tolist(), word.tolist(), strict=True)}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_empty_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "Morning morning mornings", "x", 3)], "doc_id long, text string, word string, n int")
    assert {r.word for r in spelling_variants(docs, slips=1 << 33).collect()} == {"morning"}
    assert spelling_variants(docs.limit(0)).count() == 0
    assert spelling_variants(spark.createDataFrame(texts.documents(count=10)[:1], texts.SCHEMA)).count() == 0
