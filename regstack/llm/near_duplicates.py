"""Link documents whose sets of word n-grams are similar, and group them.

Documents with the same words are one class, and only one of each goes on.  Its
MinHash signature consists of bands of one fixed length, the longest with which
pairs at the threshold are found with the target recall.  Documents that agree in
a whole band are candidates; all pairs among connected candidates are then compared
exactly, in blocks of bounded size, so that a group of any size is spread over
many tasks and its pairs are counted but never written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from regstack.llm import text
from regstack.llm.annotate import annotate
from regstack.llm.components import components
from regstack.llm.spans import NULL_ID, keyed
from regstack.session import cut_lineage
from regstack.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.9999
BANDS = 25
FULL_DEPTH = 10
BLOCK = 256
_TILE = 4096


def prefix_depth(similarity: float, recall: float, trees: int = BANDS, full: int = FULL_DEPTH) -> int:
    """The longest bands of which pairs of this similarity share at least one with the target recall."""
    depth = full
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _shingles(words: text.Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each run of SHINGLE words; fewer words are one shingle."""
    owner, count = text.owners(words.first), np.diff(words.first)
    long = text.rolling(words.hash, SHINGLE)
    at = np.flatnonzero(owner[: len(long)] == owner[SHINGLE - 1 :]) if len(long) else np.zeros(0, np.int64)
    rows, hashes = [owner[at]], [long[at]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(count == n)
        rows.append(short)
        hashes.append(text.rolling(words.hash, n)[words.first[short]] if len(short) else long[:0])
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(rows, kind="stable")
    return rows[order], hashes[order]


def _class(words: text.Words) -> np.ndarray:
    """A hash of each text's sequence of words."""
    sums = np.r_[np.uint64(0), np.cumsum(words.hash * text.powers(len(words.hash)))]
    return text.span_hash(sums, words.first[:-1], words.first[1:]).view(np.int64)


def _signature(depth: int):
    """The bands of each text's signature: one number for a band and what it holds."""
    rng = np.random.default_rng(5)
    factors = rng.integers(1, 1 << 31, (BANDS, depth), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, (BANDS, depth), dtype=np.uint32)

    def sign(batch: pa.RecordBatch) -> dict:
        words = text.split(*text.as_bytes(batch["text"]), text.FOLDED)
        rows, hashes = _shingles(words)
        named, begin = np.unique(rows, return_index=True)
        nodes = np.zeros((batch.num_rows, BANDS), np.uint64)
        small = (hashes >> np.uint64(32)).astype(np.uint32)
        for band in range(BANDS if len(named) else 0):
            node = np.full(len(named), band + 1, np.uint64)
            for factor, shift in zip(factors[band], shifts[band], strict=True):
                node = text.mix(node * np.uint64(text.BASE) + np.minimum.reduceat(small * factor + shift, begin))
            nodes[named, band] = node
        at = np.r_[0, np.cumsum(np.where(np.diff(words.first) > 0, BANDS, 0))].astype(np.int32)
        return {"class": _class(words), "n_words": np.diff(words.first), "nodes": pa.ListArray.from_arrays(at, pa.array(nodes[named].ravel().view(np.int64)))}

    return sign


def _sets(batch: pa.RecordBatch) -> dict:
    words = text.split(*text.as_bytes(batch["text"]), text.FOLDED)
    rows, hashes = _shingles(words)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])][: len(rows)]
    return {"class": _class(words), "shingles": text.lists(rows[new], batch.num_rows, hashes[new])}


def _compare(similarity: float):
    """Exact links among the documents of a block, or between two blocks."""

    def compare(table: pa.Table) -> pa.Table:
        node, first = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(first)
        hashes, begin = text.unpacked(table["shingles"], np.uint64)
        size = np.diff(begin)
        _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = count[column] > 1
        row, column = np.repeat(np.arange(len(node)), size)[shared], column[shared]
        column = np.unique(column, return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(node), len(node)), np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, _TILE):
            low, high = np.searchsorted(column, [at, at + _TILE])
            tile = np.zeros((len(node), _TILE), np.float32)
            tile[row[low:high], column[low:high] - at] = 1
            common += tile @ tile.T
        linked = common >= similarity * (size[:, None] + size - common) - 1e-6
        np.fill_diagonal(linked, False)
        block = table["block"].to_numpy()
        if len(np.unique(block)) > 1 or table["i"][0].as_py() != table["j"][0].as_py():
            linked &= block[:, None] != block
        label = np.arange(len(node))
        while True:
            lower = np.minimum(label, np.where(linked, label, len(node)).min(1))
            if (lower == label).all():
                break
            label = lower
        return pa.table({"node": node, "root": node[label], "links": linked @ table["copies"].to_numpy()})

    return compare


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """Group documents by the Jaccard similarity of their sets of five consecutive words.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case; a text of fewer than five is one shingle.  Returns a row for each
    document: ``doc_id``, ``copy_of`` (smallest id of the documents with the same
    words), ``class_id`` (smallest id that it is linked with, over any number of
    links) and ``n_links`` (other documents of at least this similarity).

    Null texts and texts without words have no links and are classes of their
    own.  Repeated rows are copies of each other.  A null ``doc_id`` comes before
    all others.  Different texts without an id, or under the same one, are
    documents of their own.  Other columns are ignored.
    """
    shown = lambda c: F.when(c != NULL_ID, c)
    return _grouped(docs, similarity, recall, block).select(shown(F.col("key")).alias("doc_id"), shown(F.col("least.key")).alias("copy_of"), shown(F.col("top.key")).alias("class_id"), "n_links")


def _grouped(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """``key`` and ``content`` of each document, the same of its first copy (``least``) and of its class (``top``), and ``n_links``."""
    texts = keyed(docs, "text")
    signed = annotate(texts, ["key", "content"], _signature(prefix_depth(similarity, recall)), "class long, n_words long, nodes array<long>")
    signed = cut_lineage(signed.select("row.key", "row.content", "class", "n_words", "nodes"))
    classes = signed.filter("n_words > 0").groupBy("class", "n_words").agg(F.min(F.struct("key", "content")).alias("least"), F.count("*").alias("copies"), F.first("nodes").alias("nodes"))
    classes = cut_lineage(classes.orderBy("least").withColumn("node", F.monotonically_increasing_id()))  # numbers in the order of the documents

    placed = classes.select("node", F.explode("nodes").alias("at"))
    met = placed.groupBy("at").agg(F.min("node").alias("least"), F.count("*").alias("n")).filter("n > 1")
    groups = components(placed.join(met, "at").select(F.col("node").alias("u"), F.col("least").alias("v")))
    groups = groups.union(groups.select("root", "root").distinct())
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = groups.join(blocks, "root").join(classes.select("node", "least.*", F.col("class").alias("expected"), "copies"), "node")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    chosen = texts.join(members, ["key", "content"])
    sets = annotate(chosen, ["node", "root", "copies", "block", "blocks", "expected"], _sets, "class long, shingles binary").filter("class = row.expected")
    other = F.explode(F.expr("sequence(0, row.blocks - 1)"))
    paired = sets.select("row.node", "row.root", "row.copies", "row.block", "shingles", other.alias("other"))
    paired = paired.select("node", "copies", "block", "shingles", F.col("root").alias("of"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    linked = cut_lineage(paired.groupBy("of", "i", "j").applyInArrow(_compare(similarity), "node long, root long, links long"))

    roots = components(linked.select(F.col("node").alias("u"), F.col("root").alias("v")))
    links = linked.groupBy("node").agg(F.sum("links").cast("long").alias("links"))
    tops = roots.join(classes.select(F.col("node").alias("root"), F.col("least").alias("top")), "root").select("node", "top")
    found = classes.select("class", "n_words", "node", "least", "copies").join(links, "node", "left").join(tops, "node", "left")
    out = signed.select("key", "content", "class", "n_words").join(found, ["class", "n_words"], "left")
    own = F.struct("key", "content")
    return out.select(
        "key", "content", F.coalesce("least", own).alias("least"), F.coalesce("top", "least", own).alias("top"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id, with all its columns."""
    kept = _grouped(docs).filter("key = top.key AND content = top.content").select("key", "content").distinct()
    rows = keyed(docs, F.struct("*").alias("row")).join(kept, ["key", "content"])
    first = Window.partitionBy("key", "content").orderBy(F.col("row.text").asc_nulls_last())
    return rows.withColumn("copy", F.row_number().over(first)).filter("copy = 1").select("row.*")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its class of near duplicates and how many documents it is linked with."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
