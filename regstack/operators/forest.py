"""Decision trees, random forests and bagged trees of any depth.

Rows are laid out once as small bin numbers.  While a node holds many rows, tasks add up its histograms
and Spark merges them, one job for a level of many trees.  As soon as a node is small enough for
``subtree_rows``, its rows go to one task, which grows everything below it.  So a deep tree takes a few
jobs instead of one for every few thousand nodes, and the driver receives finished nodes only.

Row samples follow from a hash of the row key, and labels are summed as whole numbers of a small unit:
a seed gives the same trees however the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.operators.boosting import candidate_thresholds, reached
from regstack.operators.extra_trees import NO_LIMIT, ExtraTreesModel, Nodes, fit_extra_trees, joined, new_nodes
from regstack.operators.trees import BINS, training_layout
from regstack.session import cut_lineage

# Nodes of at most so many rows are finished by one task.
SUBTREE_ROWS = 60_000
# The same for forests that fall into at least ``PIECES`` such nodes.
LARGE_SUBTREE_ROWS = 1_000_000
PIECES = 64
# Nodes whose histograms one job adds up.
MOST_NODES = 8192
# Rows of all trees that grow in the same jobs.
GROUP_ROWS = 200_000_000
# Nodes whose histograms a task holds at once below that.
CHUNK = 256
# Levels of at most so many nodes keep their histograms for the next one.
KEPT = 2048


class Forest(ExtraTreesModel):
    """The mean of some trees."""

    def __init__(self, features: Sequence[str], nodes: Nodes, roots: Sequence[int], gains: np.ndarray, apart: bool = False):
        shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
        mean = shares.mean(axis=0)
        super().__init__(features, nodes, roots, list(mean / (mean.sum() or 1.0)))
        self.gains, self.apart = gains, apart

    @property
    def trees(self) -> list[Forest]:
        return [Forest(self.features, self.nodes, [root], self.gains[[t]]) for t, root in enumerate(self.roots)]

    @property
    def members(self) -> list[Forest]:
        """The trees of a bagged model, or a forest as a whole."""
        return self.trees if self.apart else [self]

    @property
    def totalNumNodes(self) -> int:
        return len(self.nodes["value"])

    @property
    def featureImportances(self):
        return Vectors.dense(self.importances)


@dataclass
class Rules:
    """What a tree may do: its sample of the rows, and the splits that are allowed."""

    seed: int
    depth: int
    leaf_min: int
    split_min: int
    bootstrap: bool
    rate: float
    drawn: int  # features to choose from in each node
    seen: np.ndarray  # features of each tree
    unit: float = 1.0  # of the labels

    @cached_property
    def poisson(self) -> np.ndarray:
        return np.cumsum([math.exp(-self.rate) * self.rate**k / math.factorial(k) for k in range(16)])

    def copies(self, row: np.ndarray, tree: int) -> np.ndarray:
        """How often each row is in a tree's sample."""
        if not self.bootstrap and self.rate >= 1:
            return np.ones(len(row), np.uint8)
        u = _mixed(row + np.uint64(_mixed(np.array([self.seed, tree], np.uint64)) @ np.array([3, 1], np.uint64))) / 2.0**64
        return (np.searchsorted(self.poisson, u, "right") if self.bootstrap else u < self.rate).astype(np.uint8)

    def allowed(self, tree: np.ndarray, path: np.ndarray) -> np.ndarray:
        """The features that each node may split on, drawn by its tree and its place there."""
        seen = self.seen[tree]
        if self.drawn >= seen.shape[1]:
            return seen
        node = _mixed(path + _mixed(tree.astype(np.uint64) + np.uint64(self.seed)))
        lot = _mixed(node[:, None] + np.arange(1, seen.shape[1] + 1, dtype=np.uint64))
        return seen & (lot.argsort(axis=1).argsort(axis=1) < self.drawn)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers (the finalizer of splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Training rows: bin numbers (a line per feature), labels in small units, hashes of the keys."""

    x: np.ndarray
    y: np.ndarray
    row: np.ndarray


@dataclass
class Splits:
    """The best split of some nodes; feature -1 where none is worth it."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    count: np.ndarray
    mean: np.ndarray
    counts: np.ndarray
    means: np.ndarray


def _histograms(x: np.ndarray, y: np.ndarray, w: np.ndarray, node: np.ndarray, size: int) -> np.ndarray:
    """Row count and label sum in every bin of every feature, per node."""
    out, at, wy = np.empty((2, size, len(x), BINS)), node * BINS, w * y
    for j, bins in enumerate(x):
        cell = at + bins
        for k, v in enumerate((w, wy)):
            out[k, :, j] = np.bincount(cell, v, size * BINS).reshape(size, BINS)
    return out


def _best(sums: np.ndarray, allowed: np.ndarray, rules: Rules) -> Splits:
    n, s = sums[0], sums[1] * rules.unit
    count, total = n[:, 0].sum(axis=1), s[:, 0].sum(axis=1)
    ln, ls = np.cumsum(n, axis=2), np.cumsum(s, axis=2)
    rn, rs = count[:, None, None] - ln, total[:, None, None] - ls
    least = max(rules.leaf_min, 1)
    gain = ls**2 / np.maximum(ln, 1) + rs**2 / np.maximum(rn, 1) - (total**2 / np.maximum(count, 1))[:, None, None]
    gain[(ln < least) | (rn < least) | ~allowed[:, :, None]] = -np.inf
    flat, rows = gain.reshape(len(gain), -1), np.arange(len(gain))
    best = flat.argmax(axis=1)
    worth = flat[rows, best]
    feature, cut = np.divmod(best, BINS)
    counts = np.stack([m[rows, feature, cut] for m in (ln, rn)], axis=1)
    means = np.stack([m[rows, feature, cut] for m in (ls, rs)], axis=1) / np.maximum(counts, 1)
    found = (worth > 16 * rules.unit**2 * count) & (count >= rules.split_min)
    return Splits(np.where(found, feature, -1), cut, np.where(found, worth, 0.0), count, total / np.maximum(count, 1), counts, means)


def subtree_rows(n: int, n_trees: int) -> int:
    """The most rows of a node that one task finishes: bounded, and never most of a large table."""
    return max(SUBTREE_ROWS, min(n * n_trees // PIECES, n // 2, LARGE_SUBTREE_ROWS))


def _level_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray, here: np.ndarray, counts: np.ndarray, above: np.ndarray | None) -> np.ndarray:
    """Histograms of a level.  Of two siblings only the smaller is added up; the other has the rest of their parent."""
    local = np.repeat(np.arange(len(here)), counts)
    if above is None:
        return _histograms(x, y, w, local, len(here))
    pair = np.flatnonzero((here[:-1] % 2 == 0) & (here[1:] == here[:-1] + 1))
    large = pair + (counts[pair] < counts[pair + 1])
    small, added = 2 * pair + 1 - large, np.ones(len(here), bool)
    added[large] = False
    rows = np.flatnonzero(np.repeat(added, counts))
    sums = _histograms(x.take(rows, axis=1), y[rows], w[rows], local[rows], len(here))
    sums[:, large] = above[:, here[large] // 2] - sums[:, small]
    return sums


def _subtree(x: np.ndarray, y: np.ndarray, w: np.ndarray, tree: int, path: int, level: int, rules: Rules) -> tuple[Nodes, np.ndarray]:
    """Everything below a node whose rows are all here, with the gain of each feature.

    Rows stay sorted by node, so that a level is worked off in slices.
    """
    gains, node, paths = np.zeros(len(x)), np.zeros(len(y), np.int64), np.array([path], np.uint64)
    parts, first, above = [new_nodes(1)], 0, None
    parts[0]["value"][0] = w @ y / w.sum() * rules.unit
    if y.min() == y.max():
        return parts[0], gains
    while len(y) and level < rules.depth:
        begin = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        here, counts = node[begin], np.diff(np.r_[begin, len(y)])
        local, end = np.repeat(np.arange(len(here)), counts), begin + counts
        level_sums = _level_sums(x, y, w, here, counts, above) if len(here) <= KEPT else None
        child, feature, cut = np.full(len(here), -1), np.zeros(len(here), np.int64), np.zeros(len(here), np.int64)
        children, below, sizes, size = [], [], [], 0
        for a in range(0, len(here), CHUNK):
            slot = here[a : a + CHUNK]
            if level_sums is None:
                lo, hi = begin[a], end[a + len(slot) - 1]
                sums = _histograms(x[:, lo:hi], y[lo:hi], w[lo:hi], local[lo:hi] - a, len(slot))
            else:
                sums = level_sums[:, a : a + CHUNK]
            found = _best(sums, rules.allowed(np.full(len(slot), tree), paths[slot]), rules)
            split = np.flatnonzero(found.feature >= 0)
            np.add.at(gains, found.feature[split], found.gain[split])
            child[a + split] = size + 2 * np.arange(len(split))
            feature[a + split], cut[a + split] = found.feature[split], found.cut[split]
            new = new_nodes(2 * len(split))
            new["value"] = found.means[split].ravel()
            children.append(new)
            sizes.append(found.counts[split].ravel())
            below.append((paths[slot[split]][:, None] * np.uint64(2) + np.arange(2, dtype=np.uint64)).ravel())
            size += 2 * len(split)
        if not size:
            break
        inner, offset = child >= 0, first + len(parts[-1]["value"])
        nodes = parts[-1]
        nodes["feature"][here[inner]], nodes["threshold"][here[inner]] = feature[inner], cut[inner]
        nodes["child"][here[inner]] = offset + child[inner]
        parts.append(joined(children))
        paths, first, level = np.concatenate(below), offset, level + 1
        if level == rules.depth:
            break
        above = None if level_sums is None else level_sums[:, inner]
        # Rows move on to the children that may be split.
        right = x.reshape(-1).take((feature * len(y))[local] + np.arange(len(y))) > cut[local]
        node = child[local] + right
        order = np.flatnonzero(inner[local] & (np.concatenate(sizes) >= rules.split_min)[node])
        order = order[np.argsort(node[order].astype(np.uint16 if size <= 1 << 16 else np.int64), kind="stable")]
        y, node = y[order], node[order]
        if len(y):
            begin = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            mixed = np.minimum.reduceat(y, begin) < np.maximum.reduceat(y, begin)
            keep = np.repeat(mixed, np.diff(np.r_[begin, len(y)]))
            order, y, node = order[keep], y[keep], node[keep]
        x, w = x.take(order, axis=1), w[order]
    return joined(parts), gains


def _blocks(laid: DataFrame, cuts: list[np.ndarray], middle: float, unit: float) -> RDD:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            parts.append((np.stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)]).astype(np.uint8),
                          np.rint((batch["y"].to_numpy() - middle) / unit), batch["row"].to_numpy()))
        if parts:
            x, y, row = (np.concatenate(p, axis=-1) for p in zip(*parts, strict=True))
            yield pa.record_batch({"x": [x.tobytes()], "y": [y.tobytes()], "row": [row.tobytes()]})

    packed = laid.select("x", "y", "row").mapInArrow(pack, "x binary, y binary, row binary")
    return packed.rdd.map(lambda r: Block(np.frombuffer(r.x, np.uint8).reshape(len(cuts), -1), np.frombuffer(r.y), np.frombuffer(r.row, np.uint64)))


def _rows_by_node(block: Block, nodes: Nodes, roots: np.ndarray, trees: Sequence[int], slot: np.ndarray, rules: Rules):
    """For each tree, the sampled rows in the nodes that have a slot: their places in the block, copies and slots."""
    for tree, root in zip(trees, roots, strict=True):
        at = slot[reached(block.x, nodes, root)]
        copies = rules.copies(block.row, tree)
        rows = np.flatnonzero((at >= 0) & (copies > 0))
        if len(rows):
            yield tree, rows, copies[rows], at[rows]


def _top_splits(blocks: RDD, nodes: Nodes, roots, trees, tree, path, wanted: np.ndarray, rules: Rules) -> list[tuple[int, Splits]]:
    """The best splits of the ``wanted`` nodes, found where their histograms are merged."""
    slot = np.full(len(nodes["value"]), -1)
    slot[wanted] = np.arange(len(wanted))
    of, place = tree[wanted], path[wanted]

    def sums(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for _, rows, copies, at in _rows_by_node(block, nodes, roots, trees, slot, rules):
            # The nodes of a tree have neighbouring slots.
            first, last = int(at.min()), int(at.max())
            # Whole numbers, so that sums do not depend on the order in which Spark merges them.
            found = _histograms(block.x.take(rows, axis=1), block.y[rows], copies.astype(float), at - first, last - first + 1).astype(np.int64)
            yield from ((first + i, found[:, i]) for i in np.flatnonzero(found[0, :, 0].any(axis=1)).tolist())

    def best(item: tuple[int, np.ndarray]) -> tuple[int, Splits]:
        k, found = item
        return k, _best(found[:, None], rules.allowed(of[[k]], place[[k]]), rules)

    parts = min(len(wanted), max(blocks.getNumPartitions(), blocks.context.defaultParallelism))
    return blocks.flatMap(sums).reduceByKey(np.add, parts).map(best).collect()


def _grow(blocks: RDD, trees: Sequence[int], n: int, most: int, rules: Rules) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """Some trees: nodes with roots first, and the gain of each feature in each tree.  Tasks finish nodes of at most ``most`` rows."""
    nodes, roots = new_nodes(len(trees)), np.arange(len(trees))
    tree, path, gains = np.array(trees), np.ones(len(trees), np.uint64), np.zeros((len(trees), rules.seen.shape[1]))
    count, level, start, waiting = np.full(len(trees), float(n)), 0, 0, []
    while level < rules.depth:
        new = np.arange(start, len(count))
        new = new[count[new] >= rules.split_min]
        waiting += [(int(i), level) for i in new[count[new] <= most]]
        large = new[count[new] > most]
        if not len(large):
            break
        start, added = len(count), []
        for k, s in sorted(_top_splits(blocks, nodes, roots, trees, tree, path, large, rules), key=lambda r: r[0]):
            i = large[k]
            nodes["value"][i] = s.mean[0]
            if s.feature[0] >= 0:
                nodes["feature"][i], nodes["threshold"][i], nodes["child"][i] = s.feature[0], s.cut[0], start + 2 * len(added)
                gains[tree[i] - trees[0], s.feature[0]] += s.gain[0]
                added.append((i, s))
        if not added:
            break
        children = new_nodes(2 * len(added))
        children["value"] = np.concatenate([s.means[0] for _, s in added])
        parents = np.repeat([i for i, _ in added], 2)
        nodes, tree = joined([nodes, children]), np.r_[tree, tree[parents]]
        path = np.r_[path, path[parents] * np.uint64(2) + np.arange(len(parents), dtype=np.uint64) % np.uint64(2)]
        count, level = np.r_[count, np.concatenate([s.counts[0] for _, s in added])], level + 1
    if waiting:
        waiting.sort(key=lambda w: -count[w[0]])
        nodes = _with_subtrees(blocks, nodes, roots, trees, tree, path, waiting, count, gains, rules)
    return nodes, roots, gains


def _with_subtrees(blocks: RDD, nodes: Nodes, roots, trees, tree, path, waiting, count, gains, rules: Rules) -> Nodes:
    """The nodes with everything below the waiting ones, each grown by the task that gets its rows."""
    slot = np.full(len(nodes["value"]), -1)
    slot[[i for i, _ in waiting]] = np.arange(len(waiting))
    about = [(int(tree[i]), int(path[i]), level) for i, level in waiting]

    def send(block: Block) -> Iterator[tuple[int, tuple]]:
        for _, rows, copies, at in _rows_by_node(block, nodes, roots, trees, slot, rules):
            # Short numbers are sorted much faster.
            order = np.argsort((at - at.min()).astype(np.uint16), kind="stable")
            rows, copies, at = rows[order], copies[order], at[order]
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at)) + 1):
                yield int(at[part[0]]), (block.x.take(rows[part], axis=1), block.y[rows[part]], copies[part])

    def grow(item: tuple[int, Iterator[tuple]]) -> tuple:
        k, sent = item
        x, y, w = (np.concatenate(p, axis=-1) for p in zip(*sent, strict=True))
        below, gain = _subtree(x, y, w.astype(float), *about[k], rules)
        small = {"feature": np.int16, "threshold": np.uint8, "child": np.int32, "value": np.float64}
        return k, {c: below[c].astype(t) for c, t in small.items()}, gain

    # The largest nodes come first and are dealt out in turn.
    tasks = min(len(waiting), max(blocks.context.defaultParallelism * 2, math.ceil(count[[i for i, _ in waiting]].sum() / 2_000_000)))
    parts, end = [nodes], len(nodes["value"])
    grown = blocks.flatMap(send).groupByKey(tasks, int).map(grow)
    found = grown.collect()
    grown.cleanShuffleDependencies()
    for k, below, gain in found:
        i = waiting[k][0]
        child = np.where(below["feature"] >= 0, below["child"].astype(np.int64) + end - 1, 0)
        for c in nodes:
            nodes[c][i] = child[0] if c == "child" else below[c][0]
        parts.append({c: child[1:] if c == "child" else below[c][1:] for c in nodes})
        gains[tree[i] - trees[0]] += gain
        end += len(child) - 1
    return joined(parts)


def fit_trees(train: DataFrame, features: Sequence[str], label: str, key: str, n: int, rules: Rules, apart: bool = False) -> Forest:
    """One tree for each line of ``rules.seen``, on rows without nulls or NaN."""
    width, n_trees = len(features), len(rules.seen)
    laid = cut_lineage(training_layout(train.select(
        key, F.array(*[F.col(c).cast("double") for c in features]).alias("x"), F.col(label).cast("double").alias("y"),
        F.xxhash64(key).alias("row")), key, n))
    low, high, middle = laid.agg(F.min("y"), F.max("y"), F.avg("y")).first()
    cuts = candidate_thresholds(laid, key, n, width)
    most = subtree_rows(n, n_trees)
    # Sums stay exact, as floats in one task and as 64-bit numbers over all rows.
    unit = (high - low or 1.0) / 2.0 ** min(36, 52 - math.ceil(math.log2(most)), 61 - math.ceil(math.log2(n + 1)))
    rules = replace(rules, unit=unit)
    blocks = _blocks(laid, cuts, middle, unit).persist(StorageLevel.MEMORY_AND_DISK)
    group = max(1, min(MOST_NODES // math.ceil(2 * n / most), GROUP_ROWS // n))
    parts, roots, gains, end = [], [], [], 0
    for first in range(0, n_trees, group):
        nodes, root, gain = _grow(blocks, range(first, min(first + group, n_trees)), n, most, rules)
        nodes["child"] = nodes["child"] + end
        parts.append(nodes)
        roots.extend(root + end)
        gains.append(gain)
        end += len(nodes["value"])
    blocks.unpersist()
    nodes, table = joined(parts), np.zeros((width, BINS))
    for j, c in enumerate(cuts):
        table[j, : len(c)] = c
    nodes["threshold"] = np.where(nodes["feature"] >= 0, table[nodes["feature"], nodes["threshold"].astype(np.uint8)], 0.0)
    nodes["value"] = middle + nodes["value"]
    return Forest(features, nodes, roots, np.concatenate(gains), apart)


def features_per_node(max_features, width: int) -> int:
    """How many features a node of a forest chooses from: all, a count, a share or the root or logarithm of all."""
    if max_features is None:
        return width
    if isinstance(max_features, str):
        named = {"sqrt": math.sqrt(width), "log2": math.log2(width), "auto": width / 3}
        if max_features not in named:
            raise ValueError(f"max_features={max_features!r} is not valid")
        return max(1, math.ceil(named[max_features]))
    share = float(max_features)
    return width if share == 1.0 else max(1, min(width, int(share) if share > 1 else math.ceil(share * width)))


def _rules(params: dict, seen: np.ndarray, drawn: int, depth, bootstrap: bool, rate: float = 1.0) -> Rules:
    leaf = int(params.get("min_samples_leaf", 1))
    return Rules(int(params.get("random_state", 42)), int(depth or NO_LIMIT), leaf,
                 max(int(params.get("min_samples_split", 2)), 2 * leaf), bootstrap, rate, drawn, seen)


def fit_decision_tree(train, features, label, params, key, n):
    """One tree on all rows, with the best thresholds or with random ones."""
    if params["splitter"] == "random":
        return fit_extra_trees(train, features, label, 1, int(params["max_depth"] or NO_LIMIT), params["min_samples_leaf"],
                               params["min_samples_split"], params["random_state"])
    width = len(features)
    return fit_trees(train, features, label, key, n, _rules(params, np.ones((1, width), bool), width, params["max_depth"], False))


def fit_random_forest(train, features, label, params, key, n) -> Forest:
    width = len(features)
    seen = np.ones((int(params["n_estimators"]), width), bool)
    return fit_trees(train, features, label, key, n, _rules(
        params, seen, features_per_node(params.get("max_features"), width), params.get("max_depth"), bool(params.get("bootstrap", True))))


def fit_bagging(train, features, label, params, key, n) -> Forest:
    """Trees of full depth, each on its own sample of the rows and, if asked, of the features."""
    width, rng = len(features), np.random.default_rng(int(params.get("random_state", 42)))
    drawn, repeated = max(1, round(float(params.get("max_features", 1.0)) * width)), bool(params.get("bootstrap_features", False))
    seen = np.zeros((int(params["n_estimators"]), width), bool)
    for line in seen:
        line[rng.choice(width, drawn, replace=repeated)] = True
    return fit_trees(train, features, label, key, n, _rules(
        params, seen, width, None, bool(params.get("bootstrap", True)), float(params.get("max_samples", 1.0))), apart=True)
