"""Vectorised splitting and hashing of UTF-8 text in Arrow batches.

A batch of texts is one run of bytes with document offsets.  Every function
here works on such a run with numpy, so that a word costs nanoseconds instead
of a Python object.  Hashes are 64-bit polynomials over randomly mapped bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_MAPPED = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_BYTES = np.arange(256)
_BLANK = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))


class Alphabet(NamedTuple):
    """Which bytes make words, and the value each byte is hashed as."""

    in_word: np.ndarray
    value: np.ndarray


def _lower(values: np.ndarray) -> np.ndarray:
    folded = values.copy()
    folded[0x41:0x5B] = values[0x61:0x7B]
    return folded


#: Runs of anything but blanks, unchanged.
PLAIN = Alphabet(~_BLANK, _MAPPED)
#: Letters, digits and everything beyond ASCII, with A-Z in lower case.
FOLDED = Alphabet(
    (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20 >= 0x61) & (_BYTES | 0x20 <= 0x7A) & (_BYTES < 0x80)),
    _lower(_MAPPED),
)
#: Lines: everything but the line feed.
LINES = Alphabet(_BYTES != 0x0A, _MAPPED)


class Words(NamedTuple):
    """Words of a run of texts: byte spans, hashes, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def as_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets at which each begins; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one long text."""
    for batch in batches:
        _, offsets = as_bytes(batch[column])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


def powers(size: int, base: int = BASE) -> np.ndarray:
    """base ** 0, 1, ..., size - 1, modulo 2 ** 64."""
    return _powers(max(SLICE_BYTES * 2, 1 << int(size).bit_length()), base)[:size]


def running_sums(data: np.ndarray, value: np.ndarray = _MAPPED) -> np.ndarray:
    """Sums from which span_hash() takes the hash of any span of the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from start to end; equal bytes give equal hashes anywhere."""
    return mix((sums[end] - sums[start]) * powers(len(sums), _INVERSE)[start])


def split(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Words:
    """All maximal runs of the alphabet's bytes; no word crosses two texts."""
    inside = alphabet.in_word[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    before[edge] = False
    after[edge - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, span_hash(running_sums(data, alphabet.value), start, end), np.searchsorted(start, offsets))


def rolling(h: np.ndarray, size: int, base: int = BASE) -> np.ndarray:
    """Hash of each ``size`` consecutive values, by doubling; mixed."""
    if len(h) < size:
        return np.zeros(0, np.uint64)
    out, length, block, step = None, 0, h, 1
    while True:
        if size & step:
            if out is None:
                out = block
            else:
                n = len(h) - length - step + 1
                out = out[:n] * np.uint64(pow(base, step, 1 << 64)) + block[length : length + n]
            length += step
        if length == size:
            return mix(out)
        block = block[:-step] * np.uint64(pow(base, step, 1 << 64)) + block[step:]
        step *= 2


def sliding_min(h: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    length = 1
    while length * 2 <= size:
        h = np.minimum(h[:-length], h[length:])
        length *= 2
    rest = size - length
    return np.minimum(h[: len(h) - rest], h[rest:]) if rest else h


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to, from each text's first word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that a binary column holds, and where each row's begin."""
    data, offsets = as_bytes(column)
    return data.view(kind), offsets // np.dtype(kind).itemsize


def lists(rows: np.ndarray, size: int, values: np.ndarray) -> pa.Array:
    """Binary column with the packed values of each of ``size`` rows; ``rows`` is sorted.  A value may be a row of numbers."""
    offsets = np.searchsorted(rows, np.arange(size + 1)) * values.dtype.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(packed(values))])


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags are set in each text; ``first`` has where each text begins, and the end."""
    return np.diff(np.r_[0, np.cumsum(flags)][first])


def as_long_rows(column: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` long numbers each, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
