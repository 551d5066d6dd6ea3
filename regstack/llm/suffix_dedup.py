"""Remove byte strings that repeat an earlier string anywhere in the corpus.

The texts are cut into chunks of windows that share an anchor, so equal windows
always meet under one anchor (:mod:`regstack.llm.count_min`).  Chunks whose
anchor occurs once are dropped.  Whole chunks that repeat are settled at once,
first inside each task, so that a text with millions of copies sends one chunk
a task.  What is left is sorted by suffix, blockwise, with a difference cover
(:mod:`regstack.llm.suffixes`): equal windows stand side by side in that order,
and all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from regstack.llm import count_min, spans, suffixes, text
from regstack.sources.tables import read_table

SIZE = 100
_GRAM = 32
_FLUSH = 12 << 20
_SORTED_AT_ONCE = 4 << 20
_LONGEST = 1 << 16
_KINDS = {"anchor": np.uint64, "hash": np.uint64, "doc": np.int64, "start": np.int32, "size": np.int32, "again": np.uint8, "body": np.uint8}


def _places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the spans, one span after another."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _chunks(batch: pa.RecordBatch, sketch: tuple, size: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of windows under one anchor that may repeat, with their bytes."""
    data, offsets = text.as_bytes(batch["text"])
    anchors, grams = count_min.window_anchors(text.PLAIN.value[data], offsets, size, gram)
    begin = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(anchors) else np.zeros(0, np.int64)
    end = np.r_[begin[1:], len(anchors)]
    kept = count_min.is_repeated(sketch, anchors[begin])
    begin, end = begin[kept], end[kept]
    pieces = -(-(end - begin) // _LONGEST)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    end = np.minimum(np.repeat(end, pieces), np.repeat(begin, pieces) + (part + 1) * _LONGEST)
    begin = np.repeat(begin, pieces) + part * _LONGEST
    anchor = anchors[begin]
    found = count_min.occurrences(anchors, grams)
    low, high = np.searchsorted(found, begin), np.searchsorted(found, end - 1 + size - gram + 1)
    count = np.zeros(len(begin), np.int64)
    for i in range(8):
        at = np.minimum(low + i, len(found) - 1)
        count += (low + i < high) & (grams[found[at]] == anchor)
    length = end - begin + size - 1
    doc = np.searchsorted(offsets, begin, "right") - 1
    return {
        "anchor": anchor, "hash": text.span_hash(text.running_sums(data), begin, begin + length), "doc": spans.named(batch)[doc],
        "start": begin - offsets[doc], "size": length, "again": (count > 1) | (high - low > 8), "body": data[_places(begin, length)],
    }


def _chosen(chunks: dict[str, np.ndarray], rows: np.ndarray) -> dict[str, np.ndarray]:
    begin = np.cumsum(chunks["size"]) - chunks["size"]
    return {k: v[rows] for k, v in chunks.items() if k != "body"} | {"body": chunks["body"][_places(begin[rows], chunks["size"][rows])]}


def _sort_suffixes(chunks: dict[str, np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, begin and end of each run of bytes that repeats an earlier window."""
    chunks = _chosen(chunks, np.lexsort((chunks["start"], chunks["doc"][:, 1], chunks["doc"][:, 0])))
    begin, windows = np.cumsum(chunks["size"]) - chunks["size"], chunks["size"] - size + 1
    places = _places(begin, windows)
    gone = np.zeros(len(chunks["body"]) + 1, np.int8)
    gone[places] = suffixes.repeats(chunks["body"], places, places, size)
    edges = np.diff(gone, prepend=0)
    at, to = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    row = np.searchsorted(begin, at, "right") - 1
    start = chunks["start"][row] + at - begin[row]
    return chunks["doc"][row], start, start + (to - at) + size - 1


def repeated_strings(docs: DataFrame, size: int = SIZE, bits: int = count_min.BITS) -> DataFrame:
    """Spans of bytes covered by strings of ``size`` that also start earlier, packed by group of documents."""
    gram = max(1, min(_GRAM, size // 2))
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def anchors_of(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = text.as_bytes(batch["text"])
        anchors, grams = count_min.window_anchors(text.PLAIN.value[data], offsets, size, gram)
        return grams[count_min.occurrences(anchors, grams)]

    sketch = count_min.repeated_anchors(docs.select("text"), anchors_of, bits)

    def whole(chunks: dict[str, np.ndarray]) -> tuple[pa.RecordBatch, dict[str, np.ndarray]]:
        """Settle chunks that repeat from end to end; the others go on."""
        later = spans.later(chunks["hash"], chunks["size"], chunks["doc"], chunks["start"])
        known = spans.by_group(chunks["doc"][later], chunks["start"][later], chunks["start"][later] + chunks["size"][later], buckets)
        return known, _chosen(chunks, np.flatnonzero(~later))

    def emit(held: list[dict]) -> Iterator[pa.RecordBatch]:
        known, chunks = whole({k: np.concatenate([h[k] for h in held]) for k in _KINDS})
        yield pa.record_batch({"bucket": known["bucket"]} | dict.fromkeys(_KINDS, pa.nulls(len(known), pa.binary())) | {"doc": known["doc"], "start": known["start"]})
        bucket = (text.mix(chunks["anchor"]) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        chunks = _chosen(chunks, order)
        full, rows = np.unique(bucket[order], return_inverse=True)
        columns = {k: text.lists(np.repeat(rows, chunks["size"]) if k == "body" else rows, len(full), chunks[k].astype(kind)) for k, kind in _KINDS.items()}
        yield pa.record_batch({"bucket": full} | columns)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in text.slices(batches):
            held.append(_chunks(batch, sketch.value, size, gram))
            count += len(held[-1]["body"])
            if count >= _FLUSH:
                yield from emit(held)
                held, count = [], 0
        if count:
            yield from emit(held)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            known = batch.filter(batch["anchor"].is_null())
            if len(known):
                yield known.select(["bucket", "doc", "start"])
            rest = batch.filter(batch["anchor"].is_valid())
            held.append({k: text.unpacked(rest[k], kind)[0] for k, kind in _KINDS.items()} | {"doc": spans.unpacked(rest["doc"])})
        known, chunks = whole({k: np.concatenate([h[k] for h in held]) for k in _KINDS})
        yield known
        _, single = np.unique(np.stack([chunks["hash"], chunks["size"].astype(np.uint64)]), axis=1, return_index=True) if len(chunks["hash"]) else (0, np.zeros(0, np.int64))
        _, own, count = np.unique(chunks["anchor"][single], return_inverse=True, return_counts=True)
        rows = single[(count[own] > 1) | (chunks["again"][single] > 0)]
        rows = rows[np.argsort(chunks["anchor"][rows], kind="stable")]
        anchor, total = chunks["anchor"][rows], np.cumsum(chunks["size"][rows])
        at = 0
        while at < len(rows):
            to = int(np.searchsorted(total, total[at] + _SORTED_AT_ONCE, "right"))
            to = int(np.searchsorted(anchor, anchor[max(to - 1, at)], "right"))
            yield spans.by_group(*_sort_suffixes(_chosen(chunks, rows[at:to]), size), buckets)
            at = to

    schema = "bucket int, " + ", ".join(f"{k} binary" for k in _KINDS)
    return spans.keyed(docs, "text").mapInArrow(candidates, schema).groupBy("bucket").applyInArrow(resolve, "bucket int, doc binary, start binary")


def remove_repeated_strings(docs: DataFrame, size: int = SIZE, bits: int = count_min.BITS) -> DataFrame:
    """Remove each byte that lies in a string of ``size`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    document; strings are judged on the input and never cross documents.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes, which may cut characters).

    A null text is empty; a text shorter than ``size`` stays.  A null ``doc_id``
    comes before all others.  Different texts without an id, or under the same
    one, are documents of their own, in the order of a hash of their text.  Rows
    with equal id and text are copies of one document and do not remove each
    other's bytes.  Other columns are ignored.
    ``size`` must be 16 or more, and no more than ``suffixes.DEPTH``.
    """
    if not 16 <= size <= suffixes.DEPTH:
        raise ValueError(f"size must be from 16 to {suffixes.DEPTH}, not {size}")

    def cut(body: bytes, found: np.ndarray) -> tuple:
        if not len(found):
            return len(body), 0, 0, body
        gone = spans.covered(found, len(body))
        return len(body), int(gone.sum()), int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1)), np.frombuffer(body, np.uint8)[~gone].tobytes()

    out = spans.rewrite(docs, repeated_strings(docs, size, bits), ["doc_id"], "n_bytes long, n_removed long, n_spans long, kept binary", cut)
    return out.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def string_dedup_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes repeat an earlier string, and a digest of the rest."""
    out = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
