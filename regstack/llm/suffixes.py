"""Blockwise suffix sorting with a difference cover.

Suffixes are sorted in buckets by their leading bytes, one bucket at a time, so
that only one bucket's keys are in memory.  Suffixes that agree for longer than
the cover's period are compared by ranks instead of bytes: for any two places
there is a shift, below the period, at which both fall on the cover sample, and
the sample has been ranked beforehand.  The order looks at no more than
``DEPTH`` bytes or a little beyond, which is all that windows of up to that
length need.
"""

from __future__ import annotations

import numpy as np

PERIOD = 21
#: Every difference modulo 21 occurs between two of these.
COVER = (3, 6, 7, 12, 14)
DEPTH = 105
_BUCKET = 1 << 20

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_SHIFT = np.array([[next(d for d in range(PERIOD) if _IN_COVER[(i + d) % PERIOD] and _IN_COVER[(j + d) % PERIOD]) for j in range(PERIOD)] for i in range(PERIOD)], np.int64)


def leading(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place, as one number that sorts like them; zeros follow the end."""
    out = np.concatenate([data, np.zeros(PERIOD * 8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        out = out[:-step] << np.uint64(8 * step) | out[step:]
    return out


def _numbered(*keys: np.ndarray) -> np.ndarray:
    """Rank of each row in the order of the keys; equal rows share a rank."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def sample_ranks(words: np.ndarray) -> np.ndarray:
    """Ranks of the cover sample by DEPTH bytes, standing at the sampled places."""
    places = np.flatnonzero(np.tile(_IN_COVER, len(words) // PERIOD + 1)[: len(words) - 13])
    ranks = np.zeros(len(words) + DEPTH, np.int64)
    ranks[places] = _numbered(words[places], words[places + 8], words[places + 13])
    for further in (PERIOD, 2 * PERIOD, PERIOD):
        ranks[places] = _numbered(ranks[places] << 32 | ranks[places + further])
    return ranks


def _by_ranks(places: np.ndarray, group: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Order of places whose groups agree over the period: all groups are split at a pivot at once."""
    out = np.arange(len(places))
    open_at = out.copy()
    while len(open_at):
        own, at = group[open_at], places[open_at]
        begin = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        size = np.diff(np.r_[begin, len(own)])
        pivot = np.repeat(at[begin + size // 2], size)
        shift = _SHIFT[at % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[at + shift] - ranks[pivot + shift])
        part = np.repeat(np.arange(len(begin)), size) * 3 + side + 1
        order = np.argsort(part, kind="stable")
        places[open_at], out[open_at] = at[order], out[open_at][order]
        part, side = part[order], side[order]
        group[open_at] = part
        count = np.diff(np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]))
        open_at = open_at[(side != 0) & (np.repeat(count, count) > 1)]
    return out


def suffix_buckets(data: np.ndarray, places: np.ndarray):
    """Yield the places in suffix order, one bucket after another, each with its leading words."""
    words = leading(data)
    ranks = sample_ranks(words)
    keys = words[places]
    count = len(places) // _BUCKET + 1
    borders = np.unique(np.partition(keys, [len(keys) * i // count for i in range(1, count)])[[len(keys) * i // count for i in range(1, count)]]) if count > 1 else keys[:0]
    bucket = np.searchsorted(borders, keys, "right")
    for i in range(len(borders) + 1):
        own = places[bucket == i]
        group = np.zeros(len(own), np.int64)
        for further in (0, 8, 13):
            tied = np.flatnonzero(np.r_[False, group[1:] == group[:-1]] | np.r_[group[1:] == group[:-1], False]) if len(own) > 1 else group[:0]
            key = words[own[tied] + further]
            order = np.lexsort((key, group[tied])) if further else np.argsort(key, kind="stable")
            own[tied], key, old = own[tied][order], key[order], group[tied][order]
            new = np.ones(len(own), bool)
            new[1:] = group[1:] != group[:-1]
            new[tied[1:]] |= (key[1:] != key[:-1]) | (old[1:] != old[:-1])
            group = np.cumsum(new)
        tied = np.flatnonzero(np.r_[False, group[1:] == group[:-1]] | np.r_[group[1:] == group[:-1], False]) if len(own) > 1 else group[:0]
        part = own[tied]
        own[tied] = part[_by_ranks(part.copy(), group[tied], ranks)]
        yield own


def shared_prefix(data_words: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` bytes from each place in a equal those from b; size is 8 at least."""
    same = np.arange(len(a))
    for further in [*range(0, size - 8, 8), size - 8]:
        same = same[data_words[a[same] + further] == data_words[b[same] + further]]
    out = np.zeros(len(a), bool)
    out[same] = True
    return out


def repeats(data: np.ndarray, places: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` bytes from each place also stand at a place that is smaller by ``order``."""
    words = leading(data)
    rank = np.zeros(len(data) + 1, np.int64)
    rank[places] = order
    gone = np.zeros(len(data) + 1, bool)
    for own in suffix_buckets(data, places):
        if len(own):
            new = np.r_[True, ~shared_prefix(words, own[:-1], own[1:], size)]
            least = np.minimum.reduceat(rank[own], np.flatnonzero(new))
            gone[own] = rank[own] > least[np.cumsum(new) - 1]
    return gone[places]
