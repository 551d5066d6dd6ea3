"""Small made-up documents with the shapes that break text operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(seed: int = 7, count: int = 60) -> list[tuple]:
    """Documents with copies, shared passages, runs of one word, odd blanks, nulls and empty texts."""
    rng = random.Random(seed)
    vocabulary = [rng.choice("abcdefghé") * rng.randint(1, 3) + rng.choice("xyzü") for _ in range(400)]

    def prose(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\n", ". "]) for _ in range(n))

    shared = [prose(60) for _ in range(4)]
    texts = [None, "", " \t\n ", "one", "same " * 300, "ab" * 500, "same " * 40]
    while len(texts) < count:
        kind = rng.random()
        if kind < 0.25 and len(texts) > 12:
            texts.append(rng.choice(texts))
        elif kind < 0.6:
            texts.append(prose(rng.randint(5, 80)) + rng.choice(shared) + prose(rng.randint(0, 80)))
        else:
            texts.append(prose(rng.randint(1, 200)))
    rng.shuffle(texts)
    return [(i * 3 - 20, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), None if t is None else len(t)) for i, t in enumerate(texts)]


def first_starts(items: list[tuple[int, list]], size: int) -> dict[tuple, tuple[int, int]]:
    """For each window of ``size``, the smallest (document, start) at which it begins."""
    seen = {}
    for doc, units in items:
        for at in range(len(units) - size + 1):
            key = tuple(units[at : at + size])
            seen[key] = min(seen.get(key, (doc, at)), (doc, at))
    return seen


def repeated_places(items: list[tuple[int, list]], size: int) -> dict[int, list[bool]]:
    """By brute force: which units lie in a window that also starts earlier."""
    seen = first_starts(items, size)
    gone = {doc: [False] * len(units) for doc, units in items}
    for doc, units in items:
        for at in range(len(units) - size + 1):
            if seen[tuple(units[at : at + size])] < (doc, at):
                gone[doc][at : at + size] = [True] * size
    return gone
