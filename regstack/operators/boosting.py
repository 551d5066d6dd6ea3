"""Boosted regression trees, many models grown together.

Rows are laid out once, in blocks of small bin numbers.  A model is a program
that asks for passes over the blocks: the histograms of its open nodes, the
errors of its last tree, or how residuals spread inside its leaves.  Each job
answers the next question of every model, so a sweep takes as many jobs as its
longest model alone, and a level of a tree takes one.

Blocks hold every model's state per row.  It is brought up to date about once a
tree, so a pass never walks through earlier trees.  Totals are whole numbers of a small
unit, so they are exact and a seed gives the same trees on every cluster.
The jobs are short and come by the hundred, hence plain ones without a query plan.
"""

from __future__ import annotations

import math
import time
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.operators.extra_trees import Nodes, NodeTrees, joined, leaves, new_nodes
from regstack.operators.prep import all_finite
from regstack.operators.trees import BINS, training_layout
from regstack.session import checkpoint_root, cut_lineage

MODELS = ("gradient_boosting", "adaboost")
# About so many rows, drawn by a hash of the key, place the candidate thresholds.
SAMPLED_ROWS = 20_000
# Nodes whose histograms one job adds up for a model.
MOST_NODES = 2048
# About so many trees of a model are grown between two writes of the states to reliable storage.
TREES_PER_CHECKPOINT = 16
# Part of the label's range to which quantiles are narrowed down.
PRECISION = 2.0**-22

Totals = dict[str, np.ndarray]
Program = Generator["Histogram | Spread | Errors", Totals, "BoostedModel"]


class BoostedModel(NodeTrees):
    """Trees in one table of nodes; predicts their weighted sum or weighted median."""

    def __init__(self, features: Sequence[str], nodes: Nodes, roots: Sequence[int], weights: Sequence[float],
                 init: float, combine: str, importances: list[float] | None = None):
        self.features = list(features)
        self.nodes = nodes
        self.roots = np.asarray(roots, np.int64)
        self.weights = np.asarray(weights, float)
        self.init, self.combine, self.importances = init, combine, importances

    def first_members(self, n: int) -> BoostedModel:
        """The model that a fit of only ``n`` rounds would have given."""
        return BoostedModel(self.features, self.nodes, self.roots[:n], self.weights[:n], self.init, self.combine)

    def predict(self, x: np.ndarray) -> np.ndarray:
        values = self.nodes["value"][leaves(x, self.nodes, self.roots)]
        if self.combine == "sum":
            return self.init + values @ self.weights
        order = np.argsort(values, axis=1, kind="stable")
        half = np.cumsum(self.weights[order], axis=1) >= 0.5 * self.weights.sum()
        return np.take_along_axis(values, np.take_along_axis(order, half.argmax(axis=1)[:, None], axis=1), axis=1)[:, 0]

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        predict = self.predict

        @F.pandas_udf("double")
        def scored(x: pd.Series) -> pd.Series:
            found = pd.Series(np.nan, index=x.index, dtype=object).where(x.notna(), None)
            known = x[x.notna()]
            if len(known):
                found[known.index] = predict(np.stack(known.to_list()))
            return found

        x = F.array(*[F.col(c).cast("double") for c in self.features])
        return df.withColumn(out, scored(F.when(all_finite(self.features), x)))


@dataclass
class Block:
    """Some training rows: bin numbers (a line per feature), labels, and each model's state."""

    number: tuple[int, int]
    x: np.ndarray
    y: np.ndarray
    states: list


def reached(x: np.ndarray, nodes: Nodes, root: int = 0) -> np.ndarray:
    """The node that each row reaches in one tree over bin numbers; leaves lead to themselves."""
    inner, rows = nodes["feature"] >= 0, np.arange(x.shape[1])
    line = np.where(inner, nodes["feature"], 0) * len(rows)
    cut = np.where(inner, nodes["threshold"], BINS).astype(np.uint8)
    child = np.where(inner, nodes["child"], np.arange(len(inner)))
    at, bins = np.full(len(rows), root), x.reshape(-1)
    while inner.take(at).any():
        at = child.take(at) + (bins.take(line.take(at) + rows) > cut.take(at))
    return at


@dataclass
class Residuals:
    """State of a gradient boosting model: each row's prediction so far."""

    init: float
    rate: float
    loss: str
    alpha: float
    subsample: float
    seed: int
    size: float  # the largest gradient
    bits: int
    delta: float = 0.0
    turn: int = 0
    trees: list[Nodes] = field(default_factory=list)

    def state(self, block: Block, before: np.ndarray | None) -> np.ndarray:
        out = np.full(len(block.y), self.init) if before is None else before
        for nodes in self.trees:
            out = out + self.rate * nodes["value"][reached(block.x, nodes)]
        return out

    def targets(self, block: Block, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's weight and gradient."""
        r = block.y - state
        if self.loss == "quantile":
            r = np.where(r > 0, self.alpha, self.alpha - 1.0)
        elif self.loss == "absolute_error":
            r = np.sign(r)
        elif self.loss == "huber":
            r = np.clip(r, -self.delta, self.delta)
        drawn = np.random.default_rng([self.seed, self.turn, *block.number]).random(len(r)) < self.subsample if self.subsample < 1 else np.ones(len(r), bool)
        return drawn.astype(np.int64), np.rint(r * drawn * (2.0**self.bits / self.size))


@dataclass
class Reweighted:
    """State of an AdaBoost model: each row's weight; the mean weight stays near 1."""

    rate: float
    loss: str
    centre: float
    size: float
    bits: int
    rows: int
    trees: list[tuple[Nodes, float, float, float]] = field(default_factory=list)  # nodes, largest error, beta, mean weight

    def losses(self, error: np.ndarray, largest: float) -> np.ndarray:
        share = error / largest
        return {"linear": share, "square": share**2}[self.loss] if self.loss != "exponential" else 1 - np.exp(-share)

    def errors(self, block: Block, nodes: Nodes) -> np.ndarray:
        return np.abs(block.y - self.centre - nodes["value"][reached(block.x, nodes)])

    def state(self, block: Block, before: np.ndarray | None) -> np.ndarray:
        out = np.ones(len(block.y)) if before is None else before
        for nodes, largest, beta, mean in self.trees:
            out = out / mean * beta ** ((1 - self.losses(self.errors(block, nodes), largest)) * self.rate)
        return out

    def targets(self, block: Block, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = 2.0**self.bits
        return np.rint(state * unit), np.rint(state * (block.y - self.centre) * (unit / self.size))


@dataclass
class Histogram:
    """Weight and gradient sum in every bin of every feature, for the ``wanted`` nodes."""

    nodes: Nodes
    wanted: np.ndarray

    def totals(self, block: Block, model, state: np.ndarray) -> Totals:
        slot, slots = np.full(len(self.nodes["feature"]), -1), len(self.wanted)
        slot[self.wanted] = np.arange(slots)
        at, x = slot.take(reached(block.x, self.nodes)), block.x
        weight, gradient = model.targets(block, state)
        if (at < 0).any():
            here = np.flatnonzero(at >= 0)
            at, x, weight, gradient = at[here], x.take(here, axis=1), weight[here], gradient[here]
        at = at * BINS
        out = {k: np.zeros((slots, len(x), BINS), np.int64) for k in ("n", "s")}
        for j, bins in enumerate(x):
            cell = at + bins
            for k, v in (("n", weight), ("s", gradient)):
                out[k][:, j] = np.bincount(cell, v, slots * BINS).reshape(slots, BINS)
        return out


@dataclass
class Spread:
    """How residuals lie between two bounds in every leaf: counts in equal parts, and below all of them.

    ``clip`` gives the sum of residuals around ``low``, cut off at that distance, instead.
    """

    nodes: Nodes
    low: np.ndarray
    high: np.ndarray
    parts: int
    absolute: bool = False
    clip: float | None = None

    def totals(self, block: Block, model, state: np.ndarray) -> Totals:
        node = reached(block.x, self.nodes)
        drawn = model.targets(block, state)[0] > 0
        node, r = node[drawn], (block.y - state)[drawn]
        size = len(self.low)
        if self.clip is not None:
            cut = np.clip(r - self.low[node], -self.clip, self.clip) * (2.0**model.bits / model.size)
            return {"n": np.bincount(node, minlength=size), "s": np.bincount(node, np.rint(cut), size).astype(np.int64)}
        r = np.abs(r) if self.absolute else r
        share = (r - self.low[node]) * (self.parts / (self.high - self.low))[node]
        part = np.clip(np.ceil(share), 0, self.parts + 1).astype(np.int64)  # 0: at or below the lower bound
        inside = part <= self.parts
        cells = np.bincount(node[inside] * (self.parts + 1) + part[inside], minlength=size * (self.parts + 1))
        return {"cells": cells.reshape(size, -1), "n": np.bincount(node, minlength=size)}


@dataclass
class Errors:
    """The largest error of a tree, and the weighted sum of losses once that is known."""

    nodes: Nodes
    largest: float | None = None

    def totals(self, block: Block, model: Reweighted, state: np.ndarray) -> Totals:
        error = model.errors(block, self.nodes)
        if self.largest is None:
            return {"largest": np.array([error.max(initial=0.0)])}
        sums = np.array([state.sum(), (state * model.losses(error, self.largest)).sum()])
        return {"sums": np.rint(sums * 2.0**model.bits).astype(np.int64)}


def _blocks(laid: DataFrame, cuts: list[np.ndarray]) -> RDD:
    """Rows of ``x`` and ``y`` as blocks; a value's bin is the number of thresholds below it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            bins = np.stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)], axis=1).T.astype(np.uint8)
            yield pa.record_batch({"part": [part], "number": [number], "x": [bins.tobytes()], "y": [batch["y"].to_numpy().tobytes()]})
            number += 1

    packed = laid.mapInArrow(pack, "part long, number long, x binary, y binary")
    return packed.rdd.map(lambda r: Block((r.part, r.number), np.frombuffer(r.x, np.uint8).reshape(len(cuts), -1), np.frombuffer(r.y), []))


def _updated(blocks: RDD, models: list) -> RDD:
    """The blocks with every model's state up to date; the next job fills them in."""

    def update(block: Block) -> Block:
        before = block.states or [None] * len(models)
        return Block(block.number, block.x, block.y, [m.state(block, b) for m, b in zip(models, before, strict=True)])

    out = blocks.map(update).persist(StorageLevel.MEMORY_AND_DISK)
    for model in models:
        model.trees = []
    return out


def _answers(blocks: RDD, models: list, questions: dict[int, Histogram | Spread | Errors]) -> list[Totals]:
    """One job for the open question of every model."""
    asked = [(i, models[i], question) for i, question in questions.items()]

    def totals(part: Iterator[Block]) -> Iterator[list[Totals]]:
        out = None
        for block in part:
            found = [question.totals(block, model, model.state(block, block.states[i])) for i, model, question in asked]
            out = found if out is None else _merged(out, found)
        if out is not None:
            yield out

    return blocks.mapPartitions(totals).treeReduce(_merged, depth=1 if blocks.getNumPartitions() <= 16 else 2)


def _merged(a: list[Totals], b: list[Totals]) -> list[Totals]:
    return [{k: np.maximum(x[k], y[k]) if k == "largest" else x[k] + y[k] for k in x} for x, y in zip(a, b, strict=True)]


def _grow(width: int, depth: int, leaf_min: float, split_min: float, units: tuple[float, float]) -> Generator[Histogram, Totals, tuple[Nodes, np.ndarray]]:
    """One tree on the gradients, breadth first, with the gain of each feature."""
    nodes, start = new_nodes(1), 0
    level, size, gains, parents = np.zeros(1, int), np.full(1, np.inf), np.zeros(width), None
    while start < len(level):
        if not ((level[start:] < depth) & (size[start:] >= split_min)).any():
            break
        stop = min(len(level), start + MOST_NODES)
        if parents is not None and 2 * len(parents["n"]) == stop - start:
            # Only the smaller child of each pair is looked at; the other has the rest.
            smaller = size[start:stop].reshape(-1, 2).argmin(axis=1)
            part = yield Histogram(nodes, start + 2 * np.arange(len(smaller)) + smaller)
            found = {k: np.where((smaller == 0)[:, None, None, None], np.stack([v, parents[k] - v], axis=1), np.stack([parents[k] - v, v], axis=1)).reshape(-1, *v.shape[1:])
                     for k, v in part.items()}
        else:
            found = yield Histogram(nodes, np.arange(start, stop))
        n, s = found["n"] * units[0], found["s"] * units[1]
        count, total = n[:, :1].sum(axis=2, keepdims=True), s[:, :1].sum(axis=2, keepdims=True)
        if start == 0:
            nodes["value"][0], size[0] = total[0, 0, 0] / count[0, 0, 0] if count[0, 0, 0] else 0.0, count[0, 0, 0]
        ln, ls = np.cumsum(n, axis=2), np.cumsum(s, axis=2)
        rn, rs = count - ln, total - ls
        allowed = (ln > 0) & (rn > 0) & (ln >= leaf_min) & (rn >= leaf_min)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(allowed, ls**2 / ln + rs**2 / rn - total**2 / count, -np.inf).reshape(stop - start, -1)
        best = gain.argmax(axis=1)
        worth = gain[np.arange(len(best)), best]
        split = np.flatnonzero((worth > 16 * units[1] ** 2 * np.maximum(count[:, 0, 0], 1)) & (level[start:stop] < depth) & (size[start:stop] >= split_min))
        parents = {k: v[split] for k, v in found.items()} if stop == len(level) else None
        feature, cut = np.divmod(best[split], BINS)
        np.add.at(gains, feature, worth[split])
        nodes["feature"][start + split], nodes["threshold"][start + split] = feature, cut
        nodes["child"][start + split] = len(level) + 2 * np.arange(len(split))
        children = new_nodes(2 * len(split))
        counts = np.stack([m[split, feature, cut] for m in (ln, rn)], axis=1).ravel()
        children["value"] = np.stack([m[split, feature, cut] for m in (ls, rs)], axis=1).ravel() / np.where(counts > 0, counts, 1)
        nodes, size = joined([nodes, children]), np.r_[size, counts]
        level = np.r_[level, np.repeat(level[start + split] + 1, 2)]
        start = stop
    return nodes, gains


def _leaf_quantiles(nodes: Nodes, q: float, span: float, absolute: bool = False) -> Generator[Spread, Totals, np.ndarray]:
    """The ``q``-quantile of the residuals in every leaf: the smallest that has a share of ``q`` at or below it."""
    size = len(nodes["value"])
    low, high = np.full(size, 0.0 if absolute else -span) - span * PRECISION, np.full(size, span * (1 + PRECISION))
    parts = int(np.clip((1 << 18) // size, 16, 4096))
    while (high - low).max() > span * PRECISION:
        found = yield Spread(nodes, low, high, parts, absolute)
        at = np.argmax(np.cumsum(found["cells"], axis=1) >= np.maximum(np.ceil(q * found["n"] - 1e-9), 1)[:, None], axis=1)
        step = (high - low) / parts
        low, high = low + np.maximum(at - 1, 0) * step, low + np.maximum(at, 1) * step
    return np.where(found["n"] > 0, (low + high) / 2, 0.0)


def _gradient_rounds(state: Residuals, params: dict, width: int, span: float, finish) -> Program:
    """Fit each tree to the gradient of the loss; other than squared losses then set the leaves themselves."""
    leaf_min, everything = int(params.get("min_samples_leaf", 1)), new_nodes(1)
    split_min = max(int(params.get("min_samples_split", 2)), 2 * leaf_min)
    q = {"absolute_error": 0.5, "huber": 0.5, "quantile": state.alpha}.get(state.loss)
    trees, gains = [], np.zeros(width)
    for turn in range(int(params["n_estimators"])):
        state.turn = turn
        if state.loss == "huber":
            state.delta = float((yield from _leaf_quantiles(everything, state.alpha, span, absolute=True))[0])
        nodes, gain = yield from _grow(width, int(params["max_depth"]), leaf_min, split_min, (1.0, state.size / 2.0**state.bits))
        if q is not None:
            value = yield from _leaf_quantiles(nodes, q, span)
            if state.loss == "huber":
                rest = yield Spread(nodes, value, value, 1, clip=state.delta)
                value = value + rest["s"] * (state.size / 2.0**state.bits) / np.maximum(rest["n"], 1)
            nodes["value"] = value
        state.trees.append(nodes)
        trees.append(nodes)
        gains += gain
    return finish(trees, [state.rate] * len(trees), state.init, "sum", gains)


def _adaboost_rounds(state: Reweighted, params: dict, width: int, finish) -> Program:
    """AdaBoost.R2 (Drucker 1997) over trees of depth 3; stops when the mean loss reaches one half."""
    trees, weights, gains = [], [], np.zeros(width)
    for _ in range(int(params["n_estimators"])):
        nodes, gain = yield from _grow(width, 3, 0.0, 0.0, (2.0**-state.bits, state.size / 2.0**state.bits))
        largest = float((yield Errors(nodes))["largest"][0])
        total, lost = (yield Errors(nodes, largest))["sums"] if largest > 0 else (1, 0)
        mean_loss = lost / total
        if mean_loss >= 0.5 and trees:
            break
        beta = max(mean_loss / (1 - mean_loss), 1e-300) if mean_loss < 0.5 else 1.0
        trees.append(nodes)
        weights.append(state.rate * math.log(1 / beta) if 0 < mean_loss < 0.5 else 1.0)
        gains += weights[-1] * gain / (gain.sum() or 1.0)
        if largest <= 0 or mean_loss >= 0.5:
            break
        state.trees.append((nodes, largest, beta, total / 2.0**state.bits / state.rows))
    return finish([n | {"value": n["value"] + state.centre} for n in trees], weights, 0.0, "median", gains)


def _thresholds(sample: np.ndarray) -> np.ndarray:
    """Candidate thresholds of a feature: between its values, or at its quantiles if there are many."""
    values = np.unique(sample)
    if len(values) <= BINS:
        return (values[:-1] + values[1:]) / 2
    return np.unique(np.quantile(sample, np.arange(1, BINS) / BINS, method="inverted_cdf"))


def candidate_thresholds(laid: DataFrame, key: str, n: int, width: int) -> list[np.ndarray]:
    """Where each feature of ``x`` may be split, judged by a sample of the rows."""
    drawn = laid.where(F.pmod(F.xxhash64(key), F.lit(n // SAMPLED_ROWS + 1)) == 0).select("x").toArrow()["x"]
    sample = drawn.combine_chunks().flatten().to_numpy().reshape(-1, width)
    return [_thresholds(sample[:, j]) if len(sample) else np.zeros(0) for j in range(width)]


def fit_boosted(specs: Sequence[tuple[str, dict]], train: DataFrame, features: Sequence[str], label: str, key: str,
                n: int) -> list[tuple[BoostedModel, float]]:
    """Fit gradient boosting and AdaBoost models together; a model and its seconds for each (name, typed params)."""
    width = len(features)
    laid = cut_lineage(training_layout(train.select(key, F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
                                                    F.col(label).cast("double").alias("y")), key, n, rows=25_000))
    quantiles = sorted({p["alpha"] if p["loss"] == "quantile" else 0.5 for name, p in specs if name == "gradient_boosting" and p["loss"] != "squared_error"})
    about = laid.agg(F.min("y"), F.max("y"), F.avg("y"), *[F.percentile_approx("y", q, 100_000) for q in quantiles]).first()
    low, high, mean = about[:3]
    at = dict(zip(quantiles, about[3:], strict=True))
    span = high - low or 1.0
    cuts = candidate_thresholds(laid, key, n, width)
    bits = min(36, 61 - math.ceil(math.log2(n + 1)))

    def finish(trees: list[Nodes], weights: list[float], init: float, combine: str, gains: np.ndarray) -> BoostedModel:
        roots = np.cumsum([0, *(len(t["value"]) for t in trees)])[:-1]
        nodes = joined([t | {"child": t["child"] + root} for t, root in zip(trees, roots, strict=True)])
        split = nodes["feature"] >= 0
        table = np.zeros((width, BINS))
        for j, c in enumerate(cuts):
            table[j, : len(c)] = c
        nodes["threshold"] = np.where(split, table[nodes["feature"], nodes["threshold"].astype(int)], 0.0)
        return BoostedModel(features, nodes, roots, weights, init, combine, list(gains / (gains.sum() or 1.0)))

    models, programs = [], []
    for name, p in specs:
        if name == "adaboost":
            models.append(Reweighted(float(p["learning_rate"]), p["loss"], mean, span, min(bits, 30), n))
            programs.append(_adaboost_rounds(models[-1], p, width, finish))
        else:
            init = mean if p["loss"] == "squared_error" else at[p["alpha"] if p["loss"] == "quantile" else 0.5]
            size = span if p["loss"] in ("squared_error", "huber") else 1.0
            models.append(Residuals(float(init), float(p["learning_rate"]), p["loss"], float(p["alpha"]), float(p["subsample"]), int(p["random_state"]), size, bits))
            programs.append(_gradient_rounds(models[-1], p, width, span, finish))

    began = time.perf_counter()
    checkpoint_root(train.sparkSession)
    blocks, old, updates = _updated(_blocks(laid.select("x", "y"), cuts), models), None, 0
    questions, found = {i: next(p) for i, p in enumerate(programs)}, {}
    while questions:
        answers = _answers(blocks, models, questions)
        if old is not None:
            old.unpersist()
            old = None
        for i, answer in zip(list(questions), answers, strict=True):
            try:
                questions[i] = programs[i].send(answer)
            except StopIteration as end:
                found[i] = end.value, time.perf_counter() - began
                del questions[i]
        if questions and sum(len(models[i].trees) for i in questions) >= len(questions):
            old, blocks, updates = blocks, _updated(blocks, models), updates + 1
            if updates % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
    blocks.unpersist()
    return [found[i] for i in range(len(models))]
