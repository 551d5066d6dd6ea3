"""Extremely randomized trees (Geurts, Ernst and Wehenkel 2006) grown by level.

All trees grow together over one written table of the training rows; nothing
is copied per tree.  Each level takes two passes.  Tasks send every row down
the trees grown so far, sort the rows by node and add up per open node

1. the row count, the label sum and the range of every feature, from which
   one threshold per feature is drawn at random;
2. the count and the label sum left of each threshold, from which the best
   split follows.

Spark merges the partial sums of the tasks.  Labels are summed as whole
numbers of a small unit, so sums are exact and a seed gives the same trees
however the rows are partitioned.

The driver holds the trees.  They are grown in groups, so that one level has about ``OPEN_NODES`` nodes at
most, or those of a single tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.operators.prep import all_finite
from regstack.session import cut_lineage

OPEN_NODES = 250_000
# Rows that a task sends down the trees at once.
CHUNK_ROWS = 50_000
# Depth of trees that grow until their leaves cannot be split.
NO_LIMIT = 1 << 30

# Node columns: split feature (-1 in a leaf), threshold, left child (the right one follows), mean label.
Nodes = dict[str, np.ndarray]


def new_nodes(n: int) -> Nodes:
    return {"feature": np.full(n, -1), "threshold": np.zeros(n), "child": np.zeros(n, np.int64),
            "value": np.zeros(n)}


def joined(parts: Sequence[Nodes]) -> Nodes:
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def leaf_of(x: np.ndarray, nodes: Nodes, root: int) -> np.ndarray:
    """The node that each row reaches in one tree; ``x`` has a line per feature."""
    n, values = x.shape[1], x.reshape(-1)
    found, rows, at = np.full(n, root), np.arange(n), np.full(n, root)
    while len(rows):
        feature = nodes["feature"].take(at)
        inner = feature >= 0
        if not inner.all():
            found[rows[~inner]] = at[~inner]
            rows, at, feature = rows[inner], at[inner], feature[inner]
        at = nodes["child"].take(at) + (values.take(feature * n + rows) > nodes["threshold"].take(at))
    return found


def leaves(x: np.ndarray, nodes: Nodes, roots: np.ndarray) -> np.ndarray:
    """The node that each row (down) reaches in each tree (across)."""
    lines = np.ascontiguousarray(x.T)
    return np.stack([leaf_of(lines, nodes, root) for root in roots], axis=1)


class NodeTrees:
    """Trees kept as one table of nodes and the place of each root."""

    nodes: Nodes
    roots: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    @property
    def n_leaves(self) -> int:
        return int((self.nodes["feature"] < 0).sum())

    @property
    def depth(self) -> int:
        """Levels of splits in the deepest tree."""
        at, levels = self.roots, -1
        while len(at):
            inner = at[self.nodes["feature"][at] >= 0]
            at, levels = np.r_[self.nodes["child"][inner], self.nodes["child"][inner] + 1], levels + 1
        return levels


class ExtraTreesModel(NodeTrees):
    def __init__(self, features: Sequence[str], nodes: Nodes, roots: Sequence[int],
                 importances: list[float] | None = None):
        self.features = list(features)
        self.nodes = nodes
        self.roots = np.asarray(roots, np.int64)
        self.importances = importances

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Mean of the trees' leaf values, in one pass."""
        nodes, roots = self.nodes, self.roots

        @F.pandas_udf("double")
        def mean(x: pd.Series) -> pd.Series:
            found = pd.Series(np.nan, index=x.index, dtype=object).where(x.notna(), None)
            known = x[x.notna()]
            if len(known):
                found[known.index] = nodes["value"][leaves(np.stack(known.to_list()), nodes, roots)].mean(axis=1)
            return found

        x = F.array(*[F.col(c).cast("double") for c in self.features])
        return df.withColumn(out, mean(F.when(all_finite(self.features), x)))


@dataclass
class Sorted:
    """Some rows in the order of the open nodes that they reach in one tree."""

    x: np.ndarray  # a line per feature
    y: np.ndarray
    rows: np.ndarray
    node: np.ndarray  # each node once
    begin: np.ndarray  # where its rows begin

    @property
    def counts(self) -> np.ndarray:
        return np.diff(np.r_[self.begin, len(self.rows)])


def _by_node(x: np.ndarray, y: np.ndarray, nodes: Nodes, root: int, start: int) -> Sorted | None:
    at = leaf_of(x, nodes, root)
    rows = np.flatnonzero(at >= start)
    if not len(rows):
        return None
    at = at[rows] - start
    first = at.min()
    # Short numbers are sorted much faster.
    order = np.argsort((at - first).astype(np.uint16 if at.max() - first < 1 << 16 else np.int64), kind="stable")
    rows, at = rows[order], at[order]
    begin = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return Sorted(x, y[rows], rows, at[begin], begin)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features (a line for each) and labels of about ``CHUNK_ROWS`` rows at a time."""
    held = []
    for batch in chain(batches, [None]):
        if held and (batch is None or sum(len(y) for _, y in held) >= CHUNK_ROWS):
            x, y = (np.concatenate(part, axis=-1) for part in zip(*held, strict=True))
            yield np.ascontiguousarray(x), y
            held = []
        if batch is not None and batch.num_rows:
            held.append((batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1).T, batch["y"].to_numpy()))


def _per_node(rows: DataFrame, nodes: Nodes, n_trees: int, start: int, columns: dict[str, tuple[str, float]],
              add: Callable[[dict[str, np.ndarray], Sorted], None]) -> dict[str, np.ndarray]:
    """Totals of the open nodes, which are those from ``start`` on.

    ``columns`` names each total's aggregate (sum, min or max) and its first value;
    ``add`` adds some rows, sorted by their nodes in one tree.
    """
    size = len(nodes["feature"]) - start

    def empty() -> dict[str, np.ndarray]:
        return {c: np.full(size, first, np.int64 if kind == "sum" else float) for c, (kind, first) in columns.items()}

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = empty(), np.zeros(size, bool)
        for x, y in _chunks(batches):
            for tree in range(n_trees):
                part = _by_node(x, y, nodes, tree, start)
                if part is not None:
                    seen[part.node] = True
                    add(totals, part)
        node = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"node": node} | {c: v[node] for c, v in totals.items()})

    schema = ", ".join(["node long", *(f"{c} {'long' if kind == 'sum' else 'double'}" for c, (kind, _) in columns.items())])
    merged = rows.mapInArrow(partial, schema).groupBy("node").agg(
        *[getattr(F, kind)(c).alias(c) for c, (kind, _) in columns.items()]).toArrow()
    totals, node = empty(), merged["node"].to_numpy()
    for c in columns:
        totals[c][node] = merged[c].to_numpy()
    return totals


def _ranges(rows: DataFrame, nodes: Nodes, n_trees: int, start: int, d: int) -> dict[str, np.ndarray]:
    """Count, label sum and the least and largest value of each feature and, last, the label."""
    def add(totals, part):
        node, begin = part.node, part.begin
        totals["n"][node] += part.counts
        totals["s"][node] += np.add.reduceat(part.y, begin)
        for j in range(d + 1):
            v = part.x[j].take(part.rows) if j < d else part.y
            totals[f"lo{j}"][node] = np.minimum(totals[f"lo{j}"][node], np.minimum.reduceat(v, begin))
            totals[f"hi{j}"][node] = np.maximum(totals[f"hi{j}"][node], np.maximum.reduceat(v, begin))

    bounds = {f"lo{j}": ("min", np.inf) for j in range(d + 1)} | {f"hi{j}": ("max", -np.inf) for j in range(d + 1)}
    return _per_node(rows, nodes, n_trees, start, {"n": ("sum", 0), "s": ("sum", 0)} | bounds, add)


def _left_sums(rows: DataFrame, nodes: Nodes, n_trees: int, start: int, thresholds: np.ndarray):
    """Count and label sum of the rows at or below each feature's threshold."""
    d = len(thresholds)

    def add(totals, part):
        node, begin, counts = part.node, part.begin, part.counts
        for j in range(d):
            left = part.x[j].take(part.rows) <= np.repeat(thresholds[j][node], counts)
            totals[f"n{j}"][node] += np.add.reduceat(left, begin, dtype=np.int64)
            totals[f"s{j}"][node] += np.add.reduceat(part.y * left, begin)

    totals = _per_node(rows, nodes, n_trees, start, {f"{c}{j}": ("sum", 0) for c in "ns" for j in range(d)}, add)
    return (np.stack([totals[f"{c}{j}"] for j in range(d)]) for c in "ns")


def _grow(rows: DataFrame, d: int, n_trees: int, depth: int, leaf_min: int, split_min: int,
          rng: np.random.Generator) -> tuple[Nodes, np.ndarray]:
    """The trees' nodes, roots first, and the gain of each feature in each tree."""
    nodes, start, tree = new_nodes(n_trees), 0, np.arange(n_trees)
    gains = np.zeros((n_trees, d))
    for _ in range(depth):
        t = _ranges(rows, nodes, n_trees, start, d)
        n, s = t["n"].astype(float), t["s"].astype(float)
        nodes["value"][start:] = s / n
        can = (n >= split_min) & (t[f"lo{d}"] < t[f"hi{d}"])
        if not can.any():
            break
        low, high = (np.stack([t[f"{c}{j}"] for j in range(d)]) for c in ("lo", "hi"))
        drawn = low + rng.random(low.shape) * (high - low)
        counts, sums = _left_sums(rows, nodes, n_trees, start, np.where(can & (low < high), drawn, np.nan))
        ln, ls = counts.astype(float), sums.astype(float)
        rn, rs = n - ln, s - ls
        fits = (ln >= leaf_min) & (rn >= leaf_min)
        gain = np.where(fits, ls**2 / np.maximum(ln, 1) + rs**2 / np.maximum(rn, 1) - s**2 / n, -np.inf)
        best = gain.argmax(axis=0)
        split = np.flatnonzero(fits.any(axis=0))
        if not len(split):
            break
        best = best[split]
        np.add.at(gains, (tree[split], best), np.maximum(gain[best, split], 0))
        nodes["feature"][start + split] = best
        nodes["threshold"][start + split] = drawn[best, split]
        end = len(nodes["feature"])
        nodes["child"][start + split] = end + 2 * np.arange(len(split))
        children, n, s = new_nodes(2 * len(split)), counts[best, split], sums[best, split]
        children["value"] = np.stack([s / n, (t["s"][split] - s) / (t["n"][split] - n)], axis=1).ravel()
        nodes, start, tree = joined([nodes, children]), end, np.repeat(tree[split], 2)
    return nodes, gains


def fit_extra_trees(
    train: DataFrame, features: Sequence[str], label: str, n_estimators: int = 100,
    max_depth=10, min_samples_leaf: int = 1, min_samples_split: int = 2, seed: int = 42,
) -> ExtraTreesModel:
    """Fit on rows without nulls or NaN; every tree sees every row."""
    depth = int(max_depth or NO_LIMIT)
    rows = train.select(F.array(*[F.col(c).cast("double") for c in features]).alias("x"), F.col(label).cast("double").alias("y"))
    cores = train.sparkSession.sparkContext.defaultParallelism
    # A small table can come in a single partition.
    rows = cut_lineage(rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores))
    n, low, high = rows.agg(F.count("*"), F.min("y"), F.max("y")).first()
    if not n:
        raise ValueError("cannot fit a model on zero rows")
    # The sum of all labels stays below 2^62 units.
    unit = (high - low) / 2.0 ** min(40, 61 - math.ceil(math.log2(n))) or 1.0
    rows = rows.select("x", F.rint((F.col("y") - low) / unit).cast("long").alias("y"))
    group = max(1, int(OPEN_NODES // min(2.0**min(depth, 60), n)))
    parts, roots, gains, offset = [], [], [], 0
    for first in range(0, int(n_estimators), group):
        n_trees = min(group, int(n_estimators) - first)
        nodes, gain = _grow(rows, len(features), n_trees, depth, int(min_samples_leaf),
                            max(int(min_samples_split), 2 * int(min_samples_leaf)), np.random.default_rng([seed, first]))
        nodes["child"] += offset
        nodes["value"] = low + unit * nodes["value"]
        parts.append(nodes)
        roots.extend(range(offset, offset + n_trees))
        gains.append(gain)
        offset += len(nodes["feature"])
    gain = np.concatenate(gains)
    shares = (gain / np.maximum(gain.sum(axis=1, keepdims=True), 1e-300)).mean(axis=0)
    return ExtraTreesModel(features, joined(parts), roots, list(shares / (shares.sum() or 1.0)))
