"""Count-min sketch of repeated windows, built in partitions and merged.

A window of ``size`` consecutive values is counted through its anchor, the
smallest hash among the shorter grams inside it.  Equal windows have equal
anchors, so an anchor's count is never below its windows' counts, and
neighbouring windows mostly share one anchor, which leaves few keys to count.
The sketch has two rows of ``2 ** bits`` counters that stop at two.  It
overestimates where keys collide and never underestimates, so no repeated
window is lost; a sketch that is full only lets more windows pass to the exact
step behind it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from regstack.llm import text

#: Counters in each row; the merged sketch takes 2 * 2 ** 27 bits, or 32 MB, whatever the input.
BITS = 27
_PART_BITS = 22
_ROWS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_FLUSH = 2_000_000


def window_anchors(h: np.ndarray, first: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor, 0 where a window would cross into the next text, and all grams.

    ``first`` has the place at which each text begins, and the end.
    """
    if len(h) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = text.rolling(h, gram) | np.uint64(1)
    anchors = text.sliding_min(grams, size - gram + 1).copy()
    for at in first[1:-1]:
        anchors[max(0, at - size + 1) : at] = 0
    return anchors, grams


def occurrences(anchors: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where grams stand that are the anchor of a window around them."""
    span = len(grams) - len(anchors) + 1
    none = np.zeros(span - 1, np.uint64)
    largest = ~text.sliding_min(~np.concatenate([none, anchors, none]), span) if len(anchors) else grams
    return np.flatnonzero(largest == grams)


def _cells(anchors: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for row, factor in enumerate(_ROWS):
        yield (anchors * np.uint64(factor) >> np.uint64(64 - bits)) + np.uint64(row << bits)


def repeated_anchors(docs: DataFrame, anchors_of: Callable[[pa.RecordBatch], np.ndarray], bits: int = BITS) -> Broadcast:
    """Sketch the anchors of all texts; broadcast one bit per counter, set if it reached two."""
    part_bits = min(_PART_BITS, bits)

    def emit(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        cells = np.sort(np.concatenate([c for a in held for c in _cells(a, bits)]))
        keep = np.ones(len(cells), bool)
        keep[2:] = cells[2:] != cells[:-2]
        cells = cells[keep]
        part = (cells >> np.uint64(part_bits)).astype(np.int32)
        named, begin = np.unique(part, return_index=True)
        cut = np.split((cells & np.uint64((1 << part_bits) - 1)).astype(np.uint32), begin[1:])
        yield pa.record_batch({"part": named, "cells": pa.array([text.packed(c) for c in cut], pa.binary())})

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text.slices(batches):
            held.append(anchors_of(batch))
            size += len(held[-1])
            if size >= _FLUSH:
                yield from emit(held)
                held, size = [], 0
        if size:
            yield from emit(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << part_bits, np.uint8)
        part = None
        for batch in batches:
            part = batch["part"][:1]
            for cells in batch["cells"]:
                values = np.frombuffer(cells.as_buffer(), np.uint32)
                again = values[1:][values[1:] == values[:-1]]
                once = np.unique(values)
                counts[once] = np.minimum(counts[once] + 1, 2)
                counts[again] = 2
        yield pa.record_batch({"part": part, "bits": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})

    parts = docs.select("text").mapInArrow(sketch, "part int, cells binary").groupBy("part").applyInArrow(merge, "part int, bits binary")
    merged = np.zeros(len(_ROWS) << bits >> 3, np.uint8)
    width = 1 << part_bits >> 3
    for row in parts.toLocalIterator():
        merged[row.part * width : (row.part + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return docs.sparkSession.sparkContext.broadcast((bits, merged))


def is_repeated(sketch: tuple[int, np.ndarray], anchors: np.ndarray) -> np.ndarray:
    """Whether the sketch has seen each anchor twice, or may have."""
    bits, merged = sketch
    out = anchors != 0
    for cells in _cells(anchors, bits):
        cells = cells.astype(np.int64)
        out &= (merged[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return out
