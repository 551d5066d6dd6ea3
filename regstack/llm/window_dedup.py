"""Remove passages of words that repeat an earlier passage anywhere in the corpus.

Two passes over the texts.  The first builds a count-min sketch of windows in
every partition and merges the sketches (:mod:`regstack.llm.count_min`).  The
second groups exactly only the windows that the sketch holds for repeated, and
keeps the first occurrence of each.  A task sends at most one row of each
distinct window into the shuffle, so a passage with millions of copies does
not load one reducer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from regstack.llm import count_min, spans, text
from regstack.sources.tables import read_table

WINDOW = 20
_GRAM = 10
_SECOND = 0xD6E8FEB86659FD93
_FLUSH = 3_000_000


def repeated_windows(docs: DataFrame, size: int = WINDOW, bits: int = count_min.BITS) -> DataFrame:
    """Spans of words covered by windows of ``size`` that also start earlier, packed by group of documents."""
    gram = max(1, min(_GRAM, size // 2))

    def split(batch: pa.RecordBatch) -> text.Words:
        return text.split(*text.as_bytes(batch["text"]), text.PLAIN)

    def anchors_of(batch: pa.RecordBatch) -> np.ndarray:
        words = split(batch)
        anchors, grams = count_min.window_anchors(words.hash, words.first, size, gram)
        return grams[count_min.occurrences(anchors, grams)]

    sketch = count_min.repeated_anchors(docs.select("text"), anchors_of, bits)
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def emit(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        anchor, a, b, doc, start = map(np.concatenate, zip(*held, strict=True))
        later = spans.later(a, b, doc, start)
        known = spans.by_group(*spans.runs(doc[later], start[later], size), buckets)
        none = pa.nulls(len(known), pa.binary())
        yield pa.record_batch({"bucket": known["bucket"], "a": none, "b": none, "doc": known["doc"], "start": known["start"]})
        anchor, a, b, doc, start = (x[~later] for x in (anchor, a, b, doc, start))
        bucket = (text.mix(anchor) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        rows = bucket[order]
        columns = {"a": a, "b": b, "doc": doc, "start": start.astype(np.int32)}
        full = np.unique(rows)
        at = np.searchsorted(full, rows)
        yield pa.record_batch({"bucket": full} | {k: text.lists(at, len(full), v[order]) for k, v in columns.items()})

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in text.slices(batches):
            words = split(batch)
            anchors, _ = count_min.window_anchors(words.hash, words.first, size, gram)
            at = np.flatnonzero(count_min.is_repeated(sketch.value, anchors))
            if not len(at):
                continue
            doc = text.owners(words.first)[at]
            held.append((anchors[at], text.rolling(words.hash, size)[at], text.rolling(words.hash, size, _SECOND)[at], spans.named(batch)[doc], at - words.first[doc]))
            count += len(at)
            if count >= _FLUSH:
                yield from emit(held)
                held, count = [], 0
        if held:
            yield from emit(held)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            known = batch.filter(batch["a"].is_null())
            if len(known):
                yield known.select(["bucket", "doc", "start"])
            rest = batch.filter(batch["a"].is_valid())
            held.append([text.unpacked(rest[k], kind)[0] for k, kind in (("a", np.uint64), ("b", np.uint64), ("start", np.int32))] + [spans.unpacked(rest["doc"])])
        a, b, start, doc = map(np.concatenate, zip(*held, strict=True))
        later = spans.later(a, b, doc, start)
        yield spans.by_group(*spans.runs(doc[later], start[later], size), buckets)

    return spans.keyed(docs, "text").mapInArrow(candidates, "bucket int, a binary, b binary, doc binary, start binary").groupBy("bucket").applyInArrow(resolve, "bucket int, doc binary, start binary")


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, bits: int = count_min.BITS) -> DataFrame:
    """Remove each word that lies in a window whose words also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    document; windows are judged on the input.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept`` (the remaining words joined by one space).

    A null or empty text has no words.  A text shorter than ``size`` words stays.
    A null ``doc_id`` comes before all others.  Different texts without an id, or
    under the same one, are documents of their own, in the order of a hash of
    their text.  Rows with equal id and text are copies of one document and do
    not remove each other's words.  Other columns are ignored.
    """

    def cut(body: bytes, found: np.ndarray) -> tuple:
        words = body.split()
        if not len(found):
            return len(words), 0, b" ".join(words)
        gone = spans.covered(found, len(words))
        return len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])

    out = spans.rewrite(docs, repeated_windows(docs, size, bits), ["doc_id"], "n_words long, n_removed long, kept binary", cut)
    return out.select("row.doc_id", "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))


def passage_dedup_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier passage, and a digest of the rest."""
    out = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
