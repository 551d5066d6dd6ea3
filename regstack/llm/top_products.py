"""Exact search for the vectors of largest inner product with each query.

Vectors are turned into whole numbers and kept in slabs by descending length, so
a slab can only hold a better score for a query if the product of both lengths
reaches what the query has found so far.  The first slabs give every query its
first scores.  Later slabs are visited only where that bound allows it.

Inside a slab, vectors are rotated by singular vectors, which moves most of their
length into the first coordinates.  Products are summed over a few coordinates at
a time; what is left of a sum is at most the product of the remaining lengths
(Cauchy-Schwarz), and pairs that cannot reach a query's score are given up.  The
others get their exact whole-number product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from regstack.llm import text
from regstack.llm.spans import NULL_ID
from regstack.session import cut_lineage
from regstack.sources.tables import read_table

SCALE = 1024
#: Vectors in a packed block, queries in one, and most slabs (the driver knows the top length of each).
BLOCK, QUERIES, MOST_SLABS = 4096, 1024, 4096
#: About so many vectors choose the rotation.  Any rotation gives the same results; a good one prunes earlier.
ROTATION_ROWS = 4096
#: One part in so many of all vectors, the longest, gives each query its first scores.
FIRST_SHARE = 64
_NOTHING_YET = -(1 << 63)


def whole_vectors(table: DataFrame, is_query: Column, vector: str, scale: int) -> DataFrame:
    """Rows of ``id``, ``v`` (each component times ``scale``, rounded down), ``length`` and ``is_query``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale)).cast("double"))
    rows = table.filter(finite).select(F.coalesce(F.col("vec_id").cast("long"), F.lit(NULL_ID)).alias("id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return rows.select("id", "v", length.alias("length"), "is_query").filter(F.col("length") < float(1 << 31)).withColumn("v", F.col("v").cast("array<int>"))


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a partition, ``size`` at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - sum(b.num_rows for b in held))
            batch = batch.slice(part.num_rows)
            held.append(part)
            if sum(b.num_rows for b in held) == size:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix, filled with zeros to ``width``."""
    lists = vectors.combine_chunks()
    out = np.zeros((len(lists), width), np.int32)
    out[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return out


def _blocks(vectors: DataFrame, slabs: int, size: int, width: int) -> DataFrame:
    """Packed vectors by descending length; a slab is a range of lengths, in blocks of ``size`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, size):
            chunk = chunk.sort_by("id")
            yield pa.record_batch({
                "slab": chunk["slab"].combine_chunks()[:1],
                "n": pa.array([chunk.num_rows], pa.int64()),
                "top": [pc.max(chunk["length"]).as_py()],
                "ids": [text.packed(chunk["id"].to_numpy())],
                "vectors": [text.packed(_matrix(chunk["v"], width))],
            })

    ordered = vectors.repartitionByRange(slabs, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    return ordered.select(F.spark_partition_id().alias("slab"), "id", "v", "length").mapInArrow(pack, "slab int, n long, top double, ids binary, vectors binary")


def _meeting(queries: DataFrame, blocks: DataFrame, slabs: dict[int, float], width: int) -> DataFrame:
    """Pairs of packed queries and packed vectors, for the slabs whose top length can reach a query's floor."""
    number, top = np.array(list(slabs), np.int32), np.array(list(slabs.values()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, QUERIES):
            floor, length = chunk["floor"].to_numpy(), chunk["length"].to_numpy()
            reach = (np.multiply.outer(top, length) * (1 + 1e-9) + 1 >= floor).any(axis=1)
            yield pa.record_batch({
                "slab": pa.array([number[reach].tolist()], pa.list_(pa.int32())),
                "query_ids": [text.packed(chunk["id"].to_numpy())],
                "queries": [text.packed(_matrix(chunk["v"], width))],
                "floors": [text.packed(floor)],
            })

    packed = queries.select("id", "v", "length", "floor").mapInArrow(pack, "slab array<int>, query_ids binary, queries binary, floors binary")
    return packed.withColumn("slab", F.explode("slab")).join(blocks.hint("merge"), "slab").select("query_ids", "queries", "floors", "ids", "vectors")


class Vectors:
    """Some vectors, rotated, with the length that is left of each after every step of a sum."""

    def __init__(self, ids: bytes, vectors: bytes, turn: np.ndarray, steps: list[int]) -> None:
        self.ids = np.frombuffer(ids, np.int64)
        self.whole = np.frombuffer(vectors, np.int32).reshape(len(self.ids), -1)
        self.turned = self.whole @ turn
        self.rest = np.sqrt(np.stack([np.square(self.turned[:, s:]).sum(axis=1) for s in steps], axis=1))
        self.length = np.sqrt(np.square(self.turned).sum(axis=1))


def best_pairs(queries: Vectors, block: Vectors, floor: np.ndarray, k: int, steps: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and exact score of each query's ``k`` best in a block; those below its ``floor`` may be missing."""
    rows, columns = np.arange(len(queries.ids)), np.arange(len(block.ids))
    total = np.zeros((len(rows), len(columns)))
    for step, (begin, end) in enumerate(zip([0, *steps[:-1]], steps, strict=True)):
        total += queries.turned[rows, begin:end] @ block.turned[columns, begin:end].T
        slack = 1e-9 * np.multiply.outer(queries.length[rows], block.length[columns]) + 1e-3
        alive = total + np.multiply.outer(queries.rest[rows, step], block.rest[columns, step]) + slack >= floor[rows, None]
        some = np.ix_(alive.any(axis=1), alive.any(axis=0))
        rows, columns = rows[some[0].ravel()], columns[some[1].ravel()]
        total, alive, slack = total[some], alive[some], slack[some]
    alive &= queries.ids[rows, None] != block.ids[columns]
    total[~alive] = -np.inf
    if len(columns) > k:
        # Rounded sums can put close scores in the wrong order, so all that may be among the best stay for now.
        alive &= total + 2 * slack >= np.partition(total, len(columns) - k, axis=1)[:, len(columns) - k, None]
    at, to = np.nonzero(alive)
    row, column = rows[at], columns[to]
    score = np.zeros(len(row), np.int64)
    for i in range(0, len(row), 1 << 16):
        part = slice(i, i + (1 << 16))
        score[part] = np.einsum("ij,ij->i", queries.whole[row[part]], block.whole[column[part]], dtype=np.int64)
    order = np.lexsort((block.ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best], score[best]


def _scores(pairs: DataFrame, turn: np.ndarray, k: int) -> DataFrame:
    steps = sorted({-(-len(turn) * part // 4) for part in (1, 2, 3, 4)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                queries, block = Vectors(pair["query_ids"], pair["queries"], turn, steps), Vectors(pair["ids"], pair["vectors"], turn, steps)
                row, column, score = best_pairs(queries, block, np.frombuffer(pair["floors"], np.int64), k, steps)
                yield pa.record_batch({"query_id": queries.ids[row], "vec_id": block.ids[column], "score": score})

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _rotation(vectors: DataFrame, rows: int, width: int) -> np.ndarray:
    """Singular vectors of a sample that an id's hash draws; they put most of the length first."""
    sample = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(rows // ROTATION_ROWS + 1)) == 0).select("v").limit(4 * ROTATION_ROWS).toArrow()
    drawn = _matrix(sample["v"], width).astype(float)
    return np.linalg.svd(drawn.T @ drawn)[0]


def top_products(table: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding", scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, among all other rows.

    ``table`` needs ``vec_id`` and the vector column; ``is_query`` says which rows are
    queries.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    Equal scores go to the smaller ``vec_id``.  A query has fewer rows only if
    there are fewer vectors.

    Vectors that are null or hold a null or non-finite component take no part, nor
    do those of length 2 ** 31 and more after scaling, whose scores would not fit
    a long.  A shorter vector counts as filled with zeros.  Rows that share an id
    are vectors of their own, but not candidates of each other; as queries they
    share one list.  A null id comes before all others.  Other columns are ignored.
    """
    vectors = cut_lineage(whole_vectors(table, is_query, vector, scale))
    rows, asked, width = vectors.agg(F.count("*"), F.count_if("is_query"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, 1)
    turn = _rotation(vectors, rows, width)
    blocks = cut_lineage(_blocks(vectors, min(rows // block + 1, MOST_SLABS), block, width))
    slabs = blocks.groupBy("slab").agg(F.sum("n").alias("n"), F.max("top").alias("top")).orderBy("slab").collect()
    before = np.cumsum([0, *(s.n for s in slabs)])[:-1]
    early, late = ({s.slab: s.top for s, b in zip(slabs, before, strict=True) if (b < rows / FIRST_SHARE) == first} for first in (True, False))

    queries = vectors.filter("is_query").drop("is_query").repartition(asked // QUERIES + 1, "id")
    nothing = F.lit(_NOTHING_YET)
    first = cut_lineage(_scores(_meeting(queries.withColumn("floor", nothing), blocks, early, width), turn, k))
    floors = first.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    known = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", nothing)).repartition(asked // QUERIES + 1, "id")
    more = _scores(_meeting(known, blocks, late, width), turn, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = first.drop("rank").union(more.drop("rank")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select(_id("query_id"), "rank", _id("vec_id"), "score")


def _id(column: str) -> Column:
    return F.when(F.col(column) != NULL_ID, F.col(column)).alias(column)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others of largest inner product."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
