"""Removal of repeated spans from the texts that hold them.

A document is named by two numbers, its id and a hash of its text, so that
different texts without an id, or under the same one, stay apart.  Arrays of
documents have a row of both for each; documents are ordered by them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, StructType

from regstack.llm import text

NULL_ID = -(1 << 63)
KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """The columns, behind ``key`` and ``content``, which name a document together."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("key"), F.xxhash64("text").alias("content"), *columns)


def named(batch: pa.RecordBatch | pa.StructArray) -> np.ndarray:
    """The documents of a batch with the columns of keyed()."""
    column = batch.field if isinstance(batch, pa.StructArray) else batch.column
    return np.stack([column("key").to_numpy(), column("content").to_numpy()], 1)


def unpacked(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The documents that a binary column holds."""
    return text.unpacked(column, np.int64)[0].reshape(-1, 2)


def _differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, 0] != b[:, 0]) | (a[:, 1] != b[:, 1])


def later(first_key: np.ndarray, second_key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each item has an equal that is earlier: in a smaller document, or before in the same."""
    order = np.argsort(first_key)
    same = first_key[order][1:] == first_key[order][:-1]
    several = np.zeros(len(order), bool)
    several[1:] |= same
    several[:-1] |= same
    order = order[several]
    order = order[np.lexsort((start[order], doc[order, 1], doc[order, 0], second_key[order], first_key[order]))]
    a, b, d, s = first_key[order], second_key[order], doc[order], start[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    earliest = np.flatnonzero(new)[np.cumsum(new) - 1]
    out = np.zeros(len(first_key), bool)
    out[order] = _differ(d, d[earliest]) | (s != s[earliest])
    return out


def runs(doc: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, begin and end of what the windows cover, joined where they meet."""
    order = np.lexsort((start, doc[:, 1], doc[:, 0]))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = _differ(doc[1:], doc[:-1]) | (start[1:] > start[:-1] + size)
    first = np.flatnonzero(new)
    return doc[first], start[first], start[np.r_[first[1:], len(doc)] - 1] + size if len(doc) else start


def by_group(doc: np.ndarray, begin: np.ndarray, end: np.ndarray, groups: int) -> pa.RecordBatch:
    """Pack spans into one row for each group of documents."""
    group = (doc[:, 0] + doc[:, 1]) % groups
    order = np.argsort(group, kind="stable")
    full, rows = np.unique(group[order], return_inverse=True)
    places = np.stack([begin, end], 1)[order].astype(np.int32).ravel()
    return pa.record_batch({"bucket": full.astype(np.int32), "doc": text.lists(rows, len(full), doc[order]), "start": text.lists(np.repeat(rows, 2), len(full), places)})


def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All spans of each document of a group, in one row."""
    held = [(unpacked(b["doc"]), text.unpacked(b["start"], np.int32)[0].reshape(-1, 2)) for b in batches]
    doc, places = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.lexsort((doc[:, 1], doc[:, 0]))
    doc = doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = _differ(doc[1:], doc[:-1])
    first = doc[new]
    yield pa.record_batch({"key": first[:, 0].copy(), "content": first[:, 1].copy(), "found": text.lists(np.cumsum(new) - 1, len(first), places[order])})


def covered(found: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places the packed pairs of begin and end cover."""
    edges = np.zeros(length + 1, np.int64)
    begin, end = np.minimum(found.reshape(-1, 2), length).T
    np.add.at(edges, begin, 1)
    np.add.at(edges, end, -1)
    return np.cumsum(edges[:-1]) > 0


def rewrite(docs: DataFrame, removed: DataFrame, keep: list[str], fields: str, cut: Callable[[bytes, np.ndarray], tuple]) -> DataFrame:
    """Apply ``cut(text, packed pairs of begin and end)`` to every text.

    ``removed`` has rows as by_group() makes them.  Returns ``row`` (the columns
    in ``keep``) and ``fields``, whose values ``cut`` returns.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            rows = []
            for body, found in zip(batch["text"], batch["found"], strict=True):
                body = body.as_buffer().to_pybytes() if body.is_valid else b""
                rows.append(cut(body, np.frombuffer(found.as_buffer(), np.int32) if found.is_valid else np.zeros(0, np.int32)))
            names = schema.fieldNames()[1:]
            types = [KINDS[f.dataType.typeName()] for f in schema.fields[1:]]
            yield pa.record_batch({"row": batch["row"]} | {n: pa.array(v, t) for n, v, t in zip(names, zip(*rows), types, strict=True)})

    found = removed.groupBy("bucket").applyInArrow(by_document, "key long, content long, found binary")
    source = keyed(docs, F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col("text").cast("binary").alias("text"))
    schema = StructType([source.schema["row"], *DataType.fromDDL(fields).fields])
    joined = source.join(found, ["key", "content"], "left").select("row", "text", "found")
    return joined.mapInArrow(apply, schema)
