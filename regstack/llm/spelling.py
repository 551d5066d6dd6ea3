"""Group spelling variants of words: each rare word with a much more frequent one that is one edit away.

Two words of seven or more letters that are one edit apart share their first or
their last three letters.  The vocabulary is therefore dealt into buckets twice,
by either end, and each bucket is searched with a PositionIndex.  A bucket with
too many words is cut into parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from regstack.llm import text
from regstack.llm.position_index import PositionIndex
from regstack.session import cut_lineage
from regstack.sources.tables import read_table

SHORTEST, LEAST, RATIO = 7, 2, 10
#: One in so many occurrences loses a letter, so that the corpus has slips whose right form is known.
SLIPS = 31
#: Words of a bucket in one part, and queries at a time.
PART, QUERIES = 8192, 2048
_END = 3
_SLICE = 1 << 21

_BYTES = np.arange(256)
_ASCII = ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A) & (_BYTES < 0x80)
_LOWER = np.where(_ASCII, _BYTES | 0x20, _BYTES).astype(np.uint8)
_LEAD = 0xC3  # the first of the two bytes of U+00C0 to U+00FF
_RUNS = text.Alphabet(_ASCII | (_BYTES == _LEAD) | ((_BYTES >= 0x80) & (_BYTES < 0xC0)), text.PLAIN.value)
_CRC = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)


def _checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each span, carried on from the checksum ``before`` it."""
    out = before.astype(np.uint32) ^ np.uint32(0xFFFFFFFF)
    long = np.flatnonzero(end - start > 64)
    at, open_ = start.copy(), np.flatnonzero(end - start <= 64)
    while len(open_):
        out[open_] = _CRC[(out[open_] ^ data[at[open_]]) & 0xFF] ^ (out[open_] >> np.uint32(8))
        at[open_] += 1
        open_ = open_[at[open_] < end[open_]]
    out ^= np.uint32(0xFFFFFFFF)
    for i in long.tolist():
        out[i] = zlib.crc32(data[start[i] : end[i]], int(before[i]))
    return out


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans of the bytes as strings."""
    offsets = np.r_[0, np.cumsum(end - start)]
    picked = data[np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(picked))


def count_words(docs: DataFrame, shortest: int = SHORTEST, slips: int = SLIPS) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, with the planted slips."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, size=_SLICE):
            data, offsets = text.as_bytes(batch["text"])
            after_lead = np.zeros(len(data), bool)
            after_lead[1:] = data[:-1] == _LEAD
            data = _LOWER[np.where((data >= 0x80) & (data < 0xC0) & ~after_lead, 0, data)]
            runs = text.split(data, offsets, _RUNS)
            length = runs.end - runs.start - np.diff(np.r_[0, np.cumsum(data == _LEAD)][np.c_[runs.start, runs.end]], axis=1)[:, 0]
            chosen = np.flatnonzero(length >= shortest)
            start, end, length = runs.start[chosen], runs.end[chosen], length[chosen]
            own = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in batch["doc_id"].to_pylist()], np.uint32)
            draw = _checksums(data, start, end, own[text.owners(runs.first)[chosen]]).astype(np.int64)
            slip = draw % slips == 0
            _, one, n = np.unique(runs.hash[chosen][~slip], return_index=True, return_counts=True)
            yield pa.record_batch({"word": _strings(data, start[~slip][one], end[~slip][one]), "n": n})
            short = []
            for i in np.flatnonzero(slip & (length > shortest)).tolist():
                run, gone = data[start[i] : end[i]].tobytes().decode(), int(draw[i] % length[i])
                short.append(run[:gone] + run[gone + 1 :])
            yield pa.record_batch({"word": pa.array(short, pa.string()), "n": np.ones(len(short), np.int64)})

    found = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words, one byte each, and where each word's begin."""
    data, offsets = text.as_bytes(words)
    lead = data == _LEAD
    letters = data.copy()
    letters[1:][lead[:-1]] += 0x40
    return letters[~lead], np.r_[0, np.cumsum(~lead)][offsets]


def _search(table: pa.Table) -> pa.Table:
    """For each word of two parts of a bucket: how many of the other words are one edit away, and the most frequent."""
    table = table.append_column("length", pc.utf8_length(table["word"])).sort_by("length").combine_chunks()
    length, own = table["length"].to_numpy(), table["own"].to_numpy()
    by_first, one_part = table["side"][0].as_py() == 0, table["a"][0].as_py() == table["b"][0].as_py()
    order = pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    letters, first = _letters(table["word"])
    pairs = []
    for size in np.unique(length).tolist():
        low, here, end, high = np.searchsorted(length, [size - 1, size, size + 1, size + 2])
        if high - low < 2:
            continue
        window = np.zeros((high - low, length[high - 1]), np.uint8)
        window[np.arange(window.shape[1]) < length[low:high, None]] = letters[first[low] : first[high]]
        index = PositionIndex(window, length[low:high])
        ends = window[:, :_END].astype(np.int64) @ (1 << np.arange(0, 8 * _END, 8))
        for at in range(here, end, QUERIES):
            query, word = index.one_edit_away(np.arange(at, min(at + QUERIES, end)) - low)
            # Words that share both ends meet in two buckets and count in the first.
            keep = ((ends[query] == ends[word]) == by_first) & (one_part | (own[query + low] != own[word + low]))
            pairs.append(np.stack([query[keep], word[keep]]) + low)
    query, word = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    sorted_ = np.lexsort((place[word], query))
    query, begin, near = np.unique(query[sorted_], return_index=True, return_counts=True)
    best = word[sorted_][begin]
    return pa.table({"word": table["word"].take(query), "near": near, "best_n": table["n"].take(best), "best": table["word"].take(best)})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (words one edit away, none without a row), and the most frequent of them with its count."""
    buckets = words.count() * 2 // PART + 1
    ends = F.array(F.left("word", F.lit(_END)), F.right("word", F.lit(_END)))
    dealt = words.select("word", "n", F.posexplode(ends).alias("side", "end")).withColumn("bucket", F.pmod(F.xxhash64("end"), F.lit(buckets)))
    parts = dealt.groupBy("side", "bucket").agg(F.ceil(F.sum(F.ceil(F.length("word") / 16)) / PART).cast("int").alias("parts"))
    dealt = dealt.join(parts, ["side", "bucket"]).withColumn("own", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("side", "bucket", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "word", "n")
    # Words are small but searching them is not, so tasks are dealt by buckets, not by bytes.
    dealt = dealt.repartition(buckets // 2 + 1, "side", "bucket", "a", "b")
    found = dealt.groupBy("side", "bucket", "a", "b").applyInArrow(_search, "word string, near long, best_n long, best string")
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("most"))
    return found.select("word", "n_near", (-F.col("most.n")).alias("best_n"), "most.best")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word; each round doubles the steps taken."""
    chain = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if chain.join(further, "root", "left_semi").isEmpty():
            return chain
        chain = cut_lineage(chain.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO, slips: int = SLIPS) -> DataFrame:
    """Words of the texts with the usual form of each spelling variant.

    A word is a run of letters (ASCII or U+00C0 to U+00FF, with A-Z in lower case) of
    at least ``shortest`` letters that occurs ``least`` times.  One in ``slips``
    occurrences, chosen by a checksum of the document's id and the run, first
    loses a letter: slips whose right form is known.

    Returns ``word``, ``form`` (of the words one edit away the most frequent, if it
    occurs ``ratio`` times as often; ties go to the first in code-point order),
    ``root`` (where the forms of forms end, or the word itself), ``n``, ``n_near``
    (words one edit away) and ``form_n``.

    Null and empty texts have no words.  A null ``doc_id`` counts as an empty one in
    the checksum.  Repeated rows count repeatedly.  Other columns are ignored.
    """
    if shortest <= 2 * _END:
        raise ValueError(f"words need more than {2 * _END} letters, or both ends could differ")
    words = cut_lineage(count_words(docs, shortest, slips).filter(F.col("n") >= least))
    found = words.join(near_words(words), "word", "left")
    usual = F.col("best_n") >= F.col("n") * ratio
    formed = cut_lineage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n")))
    rooted = formed.join(_roots(formed.filter("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with their usual spelling."""
    return spelling_variants(read_table(spark, tables_dir, "documents"))
