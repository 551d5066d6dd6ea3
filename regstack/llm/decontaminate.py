"""Find documents that contain passages of benchmark items.

A document contains a window of an item only if it contains all shingles of
that window, and so its rarest one.  The item shingles are counted over the
corpus; the rarest of each window is its prefix, and only prefixes are looked up
in the documents.  A match must leave room for the whole window at the right
place in the document, and is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DataType, StructType

from regstack.llm import text
from regstack.sources.tables import read_table

WINDOW = 10
_SHINGLE = 3
#: Item text that is broadcast at once, in bytes; more items are matched part by part.
ITEM_BYTES = 2 << 20
_FILTER_BITS = 22


class Windows(NamedTuple):
    """Item windows with their words, padded by zeros, and each one's prefix shingle."""

    item: np.ndarray
    size: np.ndarray
    words: np.ndarray
    offset: np.ndarray
    key: np.ndarray


def _words(column: pa.Array) -> text.Words:
    return text.split(*text.as_bytes(column), text.FOLDED)


def _item_windows(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, length and words of all windows; an item of fewer words than ``size`` is one window."""
    words = _words(pa.array(texts, pa.string()))
    counts = np.diff(words.first)
    windows = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    item = np.repeat(np.arange(len(counts)), windows)
    start = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    length = np.minimum(counts[item], size)
    at = start[:, None] + np.arange(size)
    inside = np.arange(size) < length[:, None]
    return item, length, np.where(inside, np.r_[words.hash, np.zeros(size, np.uint64)][at], np.uint64(0))


def _shingles(words: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Shingles of each window, 0 where there is none; a window of one or two words is its own shingle."""
    out = np.zeros_like(words)
    for n in range(1, _SHINGLE + 1):
        rows = np.flatnonzero(np.minimum(length, _SHINGLE) == n)
        for at in range(words.shape[1] - n + 1):
            own = rows[length[rows] >= at + n]
            out[own, at] = _rows_rolled(words[own, at : at + n])
    return out


def _rows_rolled(words: np.ndarray) -> np.ndarray:
    """The same hash of each row as text.rolling() gives for these words in a text."""
    n = words.shape[1]
    return text.rolling(words.ravel(), n)[::n] if len(words) else np.zeros(0, np.uint64)


class _Lookup:
    """Finds which of many hashes are among a few; most are turned away by a bit table."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that are keys, and the numbers of those keys."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


def _counted(docs: DataFrame, shingles: np.ndarray, lengths: list[int]) -> dict[int, int]:
    """How often each item shingle occurs in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(shingles)
        total = np.zeros(len(lookup.keys), np.int64)
        for batch in text.slices(batches):
            words = _words(batch["text"])
            for n in lengths:
                total += np.bincount(lookup.find(text.rolling(words.hash, n))[1], minlength=len(total))
        yield pa.record_batch({"key": lookup.keys.view(np.int64)[total > 0], "n": total[total > 0]})

    rows = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return {row.key: row.n for row in rows.collect()}


def _prefixed(docs: DataFrame, texts: list[str | None], size: int) -> Windows:
    item, length, words = _item_windows(texts, size)
    shingles = _shingles(words, length)
    if not len(item):
        return Windows(item, length, words, item, np.zeros(0, np.uint64))
    known = np.unique(shingles[shingles != 0])
    counts = _counted(docs, known, sorted(set(np.minimum(length, _SHINGLE).tolist())))
    frequency = np.array([counts.get(k, 0) for k in known.view(np.int64).tolist()])
    rarity = np.where(shingles == 0, np.iinfo(np.int64).max, frequency[np.minimum(np.searchsorted(known, shingles), len(known) - 1)])
    offset = rarity.argmin(1)
    key = shingles[np.arange(len(item)), offset]
    found = np.flatnonzero(rarity.min(1) > 0)  # a window with a shingle that no document has is in none
    found = found[np.argsort(key[found], kind="stable")]
    return Windows(item[found], length[found], words[found], offset[found], key[found])


def _match(words: text.Words, windows: Windows, lookup: _Lookup, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and window of every occurrence; ``begin`` has each key's first window."""
    owner = text.owners(words.first)
    found = []
    for n in sorted(set(np.minimum(windows.size, _SHINGLE).tolist())):
        at, key = lookup.find(text.rolling(words.hash, n))
        count = begin[key + 1] - begin[key]
        window = np.repeat(begin[key] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        at = np.repeat(at, count)
        start, doc = at - windows.offset[window], owner[at]
        room = (start >= words.first[doc]) & (start + windows.size[window] <= words.first[doc + 1]) & (np.minimum(windows.size[window], _SHINGLE) == n)
        start, window, doc = start[room], window[room], doc[room]
        for i in range(windows.words.shape[1]):
            longer = i < windows.size[window]
            same = ~longer | (words.hash[np.minimum(start + i, len(words.hash) - 1)] == windows.words[window, i])
            start, window, doc = start[same], window[same], doc[same]
        found.append((doc, start, window))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (owner[:0],) * 3


def _marked(batch: pa.RecordBatch, windows: Windows, names: list[str], last: bool) -> pa.RecordBatch:
    """Add the hits of these windows to what earlier ones have found in the same texts."""
    words = _words(batch["text"])
    doc = start = window = np.zeros(0, np.int64)
    if len(windows.key):
        lookup = _Lookup(windows.key)
        doc, start, window = _match(words, windows, lookup, np.r_[np.searchsorted(windows.key, lookup.keys), len(windows.key)])
    end = start + windows.size[window]
    old, first = text.unpacked(batch["hits"], np.int32)
    if len(old):
        owner = np.repeat(np.arange(batch.num_rows), np.diff(first))[::2]
        begin = words.first[owner]
        doc, start, end = np.r_[doc, owner], np.r_[start, begin + old[::2]], np.r_[end, begin + old[1::2]]
    edges = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, end, -1)
    pairs = {*zip(text.owners(words.first)[start[: len(window)]].tolist(), (names[i] for i in windows.item[window]), strict=True)}
    pairs |= {(i, name) for i, found in enumerate(batch["items"].to_pylist()) for name in found} if len(old) else set()
    pairs = sorted(pairs)
    order = np.argsort(doc, kind="stable")
    places = np.stack([start - words.first[doc], end - words.first[doc]], 1)[order].astype(np.int32).ravel()
    return pa.record_batch({
        "row": batch["row"], "text": pa.nulls(batch.num_rows, pa.string()) if last else batch["text"],
        "hits": text.lists(np.repeat(doc[order], 2), batch.num_rows, places),
        "items": pa.ListArray.from_arrays(np.searchsorted([i for i, _ in pairs], np.arange(batch.num_rows + 1)).astype(np.int32), pa.array([name for _, name in pairs], pa.string())),
        "n_words": np.diff(words.first), "n_hit": text.per_text(np.cumsum(edges[:-1]) > 0, words.first),
    })


def find_benchmark_passages(docs: DataFrame, items: DataFrame, keep: list[str], size: int = WINDOW, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Which words of each document lie in a window of ``size`` consecutive words of an item.

    ``docs`` needs ``text``, ``items`` needs ``item_id`` and ``text``.  Words are
    runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    Returns ``row`` (a struct of the columns in ``keep``), ``n_words``, ``n_hit``
    (words in an occurrence of a window) and ``items`` (ids of the items found,
    sorted).  Items are broadcast in parts of about ``item_bytes`` of text.

    An item of fewer words is one window.  A null or empty text has no words,
    finds nothing and is found nowhere.  Repeated rows each get their own
    result; a repeated ``item_id`` counts once, and a null one as "".
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes + 1
    source = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), "text")
    schema = StructType([*source.schema.fields, *DataType.fromDDL("hits binary, items array<string>, n_words long, n_hit long").fields])
    found = source.select("*", F.lit(b"").alias("hits"), F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast((_prefixed(docs, [r.text for r in own], size), [r.item_id for r in own]))

        def mark(batches: Iterator[pa.RecordBatch], shared=shared, last=part == parts - 1) -> Iterator[pa.RecordBatch]:
            for batch in text.slices(batches):
                yield _marked(batch, *shared.value, last)

        found = found.mapInArrow(mark, schema)
    return found.select("row", "n_words", "n_hit", "items")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns."""
    return find_benchmark_passages(docs, items, docs.columns).filter("n_hit = 0").select("row.*")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words come from benchmark items, and a digest of which items."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
