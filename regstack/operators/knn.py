"""Exact k-nearest-neighbour regression without a cross join.

A tree over all features cuts the training rows into blocks: each cut halves
a block at the median of the feature that varies most in it.  Blocks keep the
smallest and largest value of every feature, and a block that still exceeds
``BLOCK_ROWS`` rows, as equal rows can, is cut again by a hash of the key.

1. Each test row takes the k nearest rows of one sub-block of its home
   block; the k-th distance rho bounds its answer.
2. It is then sent only to the blocks whose box lies within rho of it;
   inside each (block, sub-block, test chunk) group the distances are
   computed with numpy and only the k best leave the task.
3. A window over each test row's few candidates keeps the k best, ties to
   the smaller key.

Groups are bounded on both sides (test rows are chunked per block as well),
so a value shared by a third of all rows only adds groups, not group size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regstack.functions.core import seeded_key, uniform_hash
from regstack.operators.extra_trees import Nodes, leaves, new_nodes
from regstack.session import cut_lineage

BLOCK_ROWS = 2048
TEST_CHUNK = 1024
# Blocks of the tree at most, which bounds what is sent to every task.
MOST_BLOCKS = 4096
# Training rows drawn for each block to place the cuts.
SAMPLED_ROWS = 64
PAIR_SCHEMA = "test_id BIGINT, train_id BIGINT, dist DOUBLE, y DOUBLE"


def _distances(a: np.ndarray, b: np.ndarray, p: float) -> np.ndarray:
    acc = np.zeros((len(a), len(b)))
    for j in range(a.shape[1]):
        diff = np.abs(a[:, j][:, None] - b[:, j][None, :])
        acc += diff if p == 1 else diff**p
    return acc if p == 1 else acc ** (1.0 / p)


def _box_distances(x: np.ndarray, low: np.ndarray, high: np.ndarray, p: float) -> np.ndarray:
    """Distance of each row (down) to the nearest point of each box (across)."""
    total = np.zeros((len(x), len(low)))
    for j in range(x.shape[1]):
        total += np.maximum(np.maximum(low[:, j] - x[:, j, None], x[:, j, None] - high[:, j]), 0.0) ** p
    return total ** (1.0 / p)


def _halved(sample: np.ndarray, blocks: int) -> Nodes:
    """A tree of about so many leaves, cut at medians, level by level."""
    depth = math.ceil(math.log2(blocks))
    nodes, used, open_nodes = new_nodes(2 << depth), 1, [(0, sample)]
    for _ in range(depth):
        below = []
        for at, rows in open_nodes:
            if len(rows) < 2:
                continue
            feature = rows.var(axis=0).argmax()
            x = rows[:, feature]
            if x.min() == x.max():
                continue
            cut = np.partition(x, (len(x) - 1) // 2)[(len(x) - 1) // 2]
            if cut == x.max():
                cut = x[x < cut].max()
            nodes["feature"][at], nodes["threshold"][at], nodes["child"][at] = feature, cut, used
            below += [(used, rows[x <= cut]), (used + 1, rows[x > cut])]
            used += 2
        open_nodes = below
    return {k: v[:used] for k, v in nodes.items()}


def _near(a: np.ndarray, b: np.ndarray, k: int, rho: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that hold every Euclidean neighbour within ``rho`` or, where that is infinite, the k nearest.

    Squared distances come from one matrix product.  It rounds, so a margin lets some further pairs in.
    """
    centre = b.mean(axis=0)
    a, b = a - centre, b - centre
    aa, bb = (a * a).sum(axis=1), (b * b).sum(axis=1)
    square = a @ b.T
    square *= -2.0
    square += bb
    bound = rho * rho - aa
    open_rows = np.flatnonzero(np.isinf(rho))
    if len(open_rows):
        bound[open_rows] = np.partition(square[open_rows], k - 1, axis=1)[:, k - 1] if k < len(b) else np.inf
    margin = 1e-9 * np.where(np.isinf(rho), 0.0, rho * rho) + 1e-12 * (aa + bb.max())
    return np.nonzero(square <= (bound + margin)[:, None])


def _topk_fn(features: Sequence[str], k: int, p: float):
    feats = list(features)

    def topk(test: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        if test.empty or train.empty:
            return pd.DataFrame({"test_id": [], "train_id": [], "dist": [], "y": []})
        a = test[feats].to_numpy(float)
        b = train[feats].to_numpy(float)
        if p == 2:
            rows_t, rows_r = _near(a, b, k, test["rho"].to_numpy(float))
            dist = np.zeros(len(rows_t))
            for j in range(a.shape[1]):
                diff = a[rows_t, j] - b[rows_r, j]
                dist += diff * diff
            dist = np.sqrt(dist)
        else:
            d = _distances(a, b, p)
            # every row tied with the k-th distance, so that key order decides
            kth = np.partition(d, k - 1, axis=1)[:, k - 1] if k < len(b) else np.full(len(a), np.inf)
            rows_t, rows_r = np.nonzero(d <= kth[:, None])
            dist = d[rows_t, rows_r]
        tid = train["id"].to_numpy()[rows_r]
        order = np.lexsort((tid, dist, rows_t))
        begin = np.searchsorted(rows_t, np.arange(len(a)))
        best = order[np.arange(len(order)) - begin[rows_t] < k]
        return pd.DataFrame({"test_id": test["id"].to_numpy()[rows_t[best]], "train_id": tid[best], "dist": dist[best],
                             "y": train["y"].to_numpy(float)[rows_r[best]]})

    return topk


class ExactKNN:
    """Fitted KNN: the training rows laid out in blocks, kept as a DataFrame."""

    def __init__(self, train: DataFrame, key: str, features, label, k=5, weights="uniform", p=2):
        self.key, self.features, self.label = key, list(features), label
        self.k, self.weights, self.p = int(k), weights, float(p)
        rows = train.select(F.col(key).alias("id"), *self.features, F.col(label).alias("y"))
        n = rows.count()
        if n == 0:
            raise ValueError("cannot fit a model on zero rows")
        blocks = min(math.ceil(n / BLOCK_ROWS), MOST_BLOCKS)
        drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n // (blocks * SAMPLED_ROWS)))) == 0)
        sample = drawn.select(*[F.col(c).cast("double") for c in self.features]).toPandas().to_numpy()
        self.tree = {k: v.tolist() for k, v in _halved(sample, blocks).items()}
        rows = cut_lineage(self._located(rows))
        counts = rows.groupBy("block").agg(
            F.count(F.lit(1)).alias("cnt"),
            F.array(*[F.min(c).cast("double") for c in self.features]).alias("low"),
            F.array(*[F.max(c).cast("double") for c in self.features]).alias("high"))
        self.blocks = cut_lineage(counts.withColumn("subs", F.ceil(F.col("cnt") / F.lit(BLOCK_ROWS)).cast("int")))
        sub = F.floor(uniform_hash(seeded_key("knn:", "id")) * F.col("subs")).cast("int")
        self.train = cut_lineage(rows.join(self.blocks.select("block", "subs"), "block").withColumn("sub", sub))

    def _located(self, df: DataFrame) -> DataFrame:
        """The rows with the tree's leaf that each falls into, as ``block``."""
        nodes = {k: np.array(v) for k, v in self.tree.items()}

        @F.pandas_udf("int")
        def leaf(x: pd.DataFrame) -> pd.Series:
            return pd.Series(leaves(x.to_numpy(float), nodes, np.zeros(1, np.int64))[:, 0])

        return df.withColumn("block", leaf(F.struct(*[F.col(c).cast("double") for c in self.features])))

    def _pairs(self, tests: DataFrame) -> DataFrame:
        """Top-k candidates of test rows already tagged with (block, sub), none farther than ``rho`` if that is finite."""
        counts = tests.groupBy("block").agg(F.count(F.lit(1)).alias("tcnt")).withColumn(
            "chunks", F.greatest(F.lit(1), F.ceil(F.col("tcnt") / F.lit(TEST_CHUNK))).cast("int"))
        cols = ["id", *self.features]
        c = counts.select(F.col("block").alias("_cb"), "chunks").alias("c")
        tests = tests.alias("t").join(c, F.col("t.block") == F.col("c._cb")).select(
            *[F.col(f"t.{x}") for x in ("block", "sub", "rho", *cols)],
            F.floor(uniform_hash(seeded_key("knn-chunk:", F.col("t.id"))) * F.col("c.chunks"))
            .cast("int").alias("chunk"))
        c2 = counts.select(F.col("block").alias("_cb2"), F.col("chunks").alias("_ch2")).alias("c2")
        train = self.train.alias("r").join(c2, F.col("r.block") == F.col("c2._cb2")).select(
            *[F.col(f"r.{x}").alias(x) for x in ("block", "sub", *cols, "y")],
            F.explode(F.sequence(F.lit(0), F.col("c2._ch2") - 1)).alias("chunk"))
        return (
            tests.select("block", "sub", "chunk", "rho", *cols)
            .groupBy("block", "sub", "chunk")
            .cogroup(train.select("block", "sub", "chunk", *cols, "y").groupBy("block", "sub", "chunk"))
            .applyInPandas(_topk_fn(self.features, self.k, self.p), PAIR_SCHEMA)
        )

    def _within_reach(self, tests: DataFrame) -> DataFrame:
        """Each test row once for every sub-block with a box within ``rho`` of it."""
        boxes = self.blocks.select("block", "subs", "low", "high").toPandas()
        low, high = np.stack(boxes["low"].to_list()), np.stack(boxes["high"].to_list())
        features, p = self.features, self.p

        def reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.iloc[at : at + 256]
                    gap = _box_distances(part[features].to_numpy(float), low, high, p)
                    # The margin covers rounding, so that no tie is missed.
                    row, box = np.nonzero(gap <= part["rho"].to_numpy(float)[:, None] * (1 + 1e-9))
                    yield part.iloc[row].assign(block=boxes["block"].to_numpy()[box], subs=boxes["subs"].to_numpy()[box])

        schema = StructType(list(tests.schema.fields)).add("block", "integer").add("subs", "integer")
        return tests.mapInPandas(reached, schema).select(
            "block", F.explode(F.sequence(F.lit(0), F.col("subs") - 1)).alias("sub"), "id", "rho", *self.features)

    def _bounded(self, test: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The best of each test row's home block, and the test rows with the bound ``rho`` that follows."""
        t = cut_lineage(self._located(test.select(F.col(key).alias("id"), *self.features)))
        first = self._pairs(t.select("block", F.lit(0).alias("sub"), F.lit(math.inf).alias("rho"), "id", *self.features))
        rho = first.groupBy("test_id").agg(F.when(F.count(F.lit(1)) >= self.k, F.max("dist")).alias("rho"))
        tests = t.join(rho, t["id"] == rho["test_id"], "left")
        return first, tests.select("id", *self.features, F.coalesce("rho", F.lit(math.inf)).alias("rho"))

    def visits(self, test: DataFrame, key: str | None = None) -> DataFrame:
        """The blocks that an exact search compares each test row with: ``id``, ``block``, ``sub``."""
        return self._within_reach(self._bounded(test, key or self.key)[1]).select("id", "block", "sub")

    def neighbours(self, test: DataFrame, key: str | None = None, exact: bool = True) -> DataFrame:
        first, tests = self._bounded(test, key or self.key)
        cand = self._pairs(cut_lineage(self._within_reach(tests))) if exact else first
        w = Window.partitionBy("test_id").orderBy("dist", "train_id")
        return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= self.k)

    def predict(self, test: DataFrame, key: str | None = None, exact: bool = True,
                out: str = "predicted") -> DataFrame:
        nb = self.neighbours(test, key, exact)
        if self.weights == "distance":
            zero = F.col("dist") == 0
            agg = nb.groupBy("test_id").agg(
                F.count_if(zero).alias("z"),
                F.avg(F.when(zero, F.col("y"))).alias("zmean"),
                (F.sum(F.when(~zero, F.col("y") / F.col("dist"))) /
                 F.sum(F.when(~zero, 1.0 / F.col("dist")))).alias("wmean"),
            )
            pred = F.when(F.col("z") > 0, F.col("zmean")).otherwise(F.col("wmean"))
            res = agg.select(F.col("test_id").alias(key or self.key), pred.alias(out))
        else:
            res = nb.groupBy("test_id").agg(F.avg("y").alias(out)).withColumnRenamed(
                "test_id", key or self.key)
        return res

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        preds = self.predict(df, self.key, True, out)
        return df.join(preds, self.key, "left")
