"""Delete blocks of lines that a later document shares with an earlier one.

Three things tie a document to the first one that has them as well: a line that
stands once in it, the second and each further occurrence of a line, and two
neighbouring lines.  The last find documents that agree in the order of lines
which the first holder of each line has in another order.  So a document has at
most twice as many partners as lines, however many copies of them there are.
Every linked pair is aligned by patience diff, and what both have in common in
the same order is deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from regstack.llm import spans, text
from regstack.llm.annotate import annotate
from regstack.session import cut_lineage
from regstack.sources.tables import read_table


def _numbered(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, how often it stands in its text before, and in all."""
    order = np.lexsort((hashes, rows))
    new = np.r_[True, (np.diff(rows[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])][: len(rows)]
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    before, count = np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.int64)
    before[order] = np.arange(len(rows)) - first[group]
    count[order] = np.diff(np.r_[first, len(rows)])[group]
    return before, count


def _links(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of all that ties a text to others; none comes twice in a text."""
    before, count = _numbered(rows, hashes)
    tied = (count == 1) | (before > 0)
    beside = np.flatnonzero(rows[1:] == rows[:-1])
    pairs = text.rolling(hashes, 2)[beside]
    again, _ = _numbered(rows[beside], pairs)
    owner = np.r_[rows[tied], rows[beside]]
    links = text.mix(np.r_[hashes[tied], pairs] + np.r_[before[tied], again] * np.uint64(text.BASE))
    order = np.argsort(owner, kind="stable")
    return owner[order], links[order]


def _lines(batch: pa.RecordBatch) -> dict:
    """Hashes of each text's lines, without the blanks around them, and its links; lines without a word are left out."""
    data, offsets = text.as_bytes(batch["text"])
    words, lines = text.split(data, offsets, text.PLAIN), text.split(data, offsets, text.LINES)
    low, high = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    filled = low < high
    hashes = text.span_hash(text.running_sums(data), words.start[low[filled]], words.end[high[filled] - 1])
    rows = text.owners(lines.first)[filled]
    listed = lambda rows, values: pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32), pa.array(values.view(np.int64)))
    return {"lines": listed(rows, hashes), "links": listed(*_links(rows, hashes))}


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs that rises on both sides; pairs are sorted by their first."""
    tops, last, before = [], [], []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tops, b)
        before.append(last[at - 1] if at else -1)
        tops[at : at + 1], last[at : at + 1] = [b], [i]
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def aligned(first: list[int], second: list[int]) -> list[int]:
    """Places in ``second`` of the lines that patience diff matches with ``first``."""
    if first == second:
        return list(range(len(second)))
    out, todo = [], [(0, len(first), 0, len(second))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and first[a] == second[b]:
            out.append(b)
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and first[a_end - 1] == second[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append(b_end)
        if a == a_end or b == b_end:
            continue
        once_a, once_b = Counter(first[a:a_end]), Counter(second[b:b_end])
        at = {line: b + i for i, line in enumerate(second[b:b_end]) if once_b[line] == 1}
        anchors = _increasing([(a + i, at[line]) for i, line in enumerate(first[a:a_end]) if once_a[line] == 1 and line in at])
        for x, y in anchors:
            todo.append((a, x, b, y))
            out.append(y)
            a, b = x + 1, y + 1
        if anchors:
            todo.append((a, a_end, b, b_end))
    return out


def shared_lines(docs: DataFrame) -> DataFrame:
    """Numbers of the lines that each document shares with earlier ones, packed by group of documents."""
    groups = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = spans.keyed(docs, "text").select(F.struct("key", "content").alias("doc"), "text")
    rows = annotate(keyed, ["doc"], _lines, "lines array<long>, links array<long>").select("row.doc", "lines", "links").filter("size(lines) > 0")
    rows = cut_lineage(rows.distinct())

    links = rows.select("doc", F.explode("links").alias("link"))
    first = cut_lineage(links.groupBy("link").agg(F.min("doc").alias("earlier"), F.count("*").alias("n")).filter("n > 1"))  # its own exchange lets Spark split a common line
    pairs = links.join(first, "link").filter("doc > earlier").select("doc", "earlier").distinct()
    rows = rows.select("doc", "lines")
    earlier = rows.select(F.col("doc").alias("earlier"), F.col("lines").alias("earlier_lines"))
    pairs = pairs.join(earlier, "earlier").join(rows, "doc")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, line = [], []
            for d, (first, second) in enumerate(zip(batch["earlier_lines"].to_pylist(), batch["lines"].to_pylist(), strict=True)):
                found = aligned(first, second)
                doc += [d] * len(found)
                line += found
            if doc:
                yield spans.by_group(*spans.runs(spans.named(batch["doc"])[doc], np.array(line, np.int64), 1), groups)

    return pairs.mapInArrow(align, "bucket int, doc binary, start binary")


def remove_shared_lines(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Delete from each text the blocks of lines that an earlier document has as well.

    Earlier means a smaller ``doc_id``.  Lines are equal if they are without the
    blanks around them; lines without a word are never deleted.  Returns ``row``
    (a struct of the columns in ``keep``), ``n_lines`` (lines with a word),
    ``n_removed`` and ``kept`` (the rest of the text, unchanged).

    A null text has no lines and becomes empty.  A null ``doc_id`` comes before
    all others.  Different texts without an id, or under the same one, are
    documents of their own, in the order of a hash of their text.  Rows with equal
    id and text are copies of one document and do not empty each other.
    """

    def cut(body: bytes, found: np.ndarray) -> tuple:
        lines = body.split(b"\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        if not len(found):
            return len(filled), 0, body
        gone = {i for i, g in zip(filled, spans.covered(found, len(filled)), strict=True) if g}
        return len(filled), len(gone), b"\n".join([line for i, line in enumerate(lines) if i not in gone])

    out = spans.rewrite(docs, shared_lines(docs), keep, "n_lines long, n_removed long, kept binary", cut)
    return out.withColumn("kept", F.col("kept").cast("string"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines they share with earlier ones; those with nothing left go.

    All columns stay; ``text`` is replaced, and ``n_chars`` if there is one.
    """
    found = remove_shared_lines(docs, docs.columns).filter("n_lines > n_removed OR n_lines = 0")
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return found.select(*(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it shares with earlier ones, and a digest of the rest."""
    found = remove_shared_lines(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select("row.doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
