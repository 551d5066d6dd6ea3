"""Indexable skip lists over texts: from the rank of a unit to its place.

The lowest lane links pieces of a few bytes; every lane above links runs of
links of the lane below.  Each link carries two widths, the units and the code
points that begin under it.  A descent adds up widths from the top lane down,
steps along a lane as long as the rank lies beyond the next link, and so
reaches any rank in a number of steps that grows with the logarithm of the text.
The lists of all texts of a batch are built and searched together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PIECE = 64
FAN = 8


class Lane(NamedTuple):
    """Links of one height: where each text's begin (and the end), and their widths."""

    first: np.ndarray
    units: np.ndarray
    points: np.ndarray


class Place(NamedTuple):
    """Where a unit begins: bytes and code points from the beginning of its text."""

    byte: np.ndarray
    point: np.ndarray


def _sums(flags: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Sum of the values from each beginning to the next."""
    return np.add.reduceat(flags, begin, dtype=np.int64) if len(begin) else np.zeros(0, np.int64)


def _cuts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's run of places into groups of ``size``: each text's first group, and where groups begin."""
    groups = -(-np.diff(first) // size)
    lane = np.r_[0, np.cumsum(groups)]
    begin = np.repeat(first[:-1] - lane[:-1] * size, groups) + np.arange(lane[-1]) * size
    return lane, begin


class SkipLists:
    """One skip list for each text of a batch.

    ``unit`` and ``point`` flag the bytes at which units and code points begin;
    ``offsets`` says where each text begins, and the end.
    """

    def __init__(self, unit: np.ndarray, point: np.ndarray, offsets: np.ndarray) -> None:
        self._unit, self._point, self._offsets = unit, point, offsets
        first, begin = _cuts(offsets, PIECE)
        self._lanes = [Lane(first, _sums(unit, begin), _sums(point, begin))]
        while np.diff(first).max(initial=0) > FAN:
            below = self._lanes[-1]
            first, begin = _cuts(below.first, FAN)
            self._lanes.append(Lane(first, _sums(below.units, begin), _sums(below.points, begin)))

    def units(self) -> np.ndarray:
        """The number of units of each text."""
        return np.diff(np.r_[0, np.cumsum(self._lanes[-1].units)][self._lanes[-1].first])

    def find(self, rank: np.ndarray) -> Place:
        """The place of unit ``rank`` (from 0) of each text; the number of units gives the end."""
        at, units, points = (np.zeros(len(rank), np.int64) for _ in range(3))
        for lane in reversed(self._lanes):
            links = np.diff(lane.first)
            at = np.minimum(at * FAN, links)
            moving = np.flatnonzero(at < links)
            while len(moving):
                link = lane.first[moving] + at[moving]
                on = units[moving] + lane.units[link] <= rank[moving]
                moving, link = moving[on], link[on]
                units[moving] += lane.units[link]
                points[moving] += lane.points[link]
                at[moving] += 1
                moving = moving[at[moving] < links[moving]]
        return self._inside(np.minimum(at * PIECE, np.diff(self._offsets)), rank - units, points)

    def _inside(self, byte: np.ndarray, rest: np.ndarray, points: np.ndarray) -> Place:
        """Step over the last few bytes, inside the piece where the unit begins."""
        open_ = np.flatnonzero(byte < np.diff(self._offsets))
        window = np.minimum((self._offsets[open_] + byte[open_])[:, None] + np.arange(PIECE), max(len(self._unit) - 1, 0))
        step = np.argmax(np.cumsum(self._unit[window], axis=1) > rest[open_, None], axis=1)
        passed = np.cumsum(self._point[window], axis=1) - self._point[window]
        points[open_] += np.take_along_axis(passed, step[:, None], axis=1)[:, 0]
        byte[open_] += step
        return Place(byte, points)
