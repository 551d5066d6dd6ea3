"""Boosted trees against a brute-force version, and settings that must change the model."""

import numpy as np
import pytest

from regstack.operators import boosting
from regstack.operators.models import fit_model
from regstack.operators.specs import DEFAULTS, SpecError

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    x = np.round(rng.random((500, 3)) * [6, 4, 1], 1)
    return x, np.round(3 * x[:, 0] + np.sin(x[:, 1]) * 4 + rng.exponential(1.5, 500), 2)


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame([(i, *map(float, x), float(y)) for i, (x, y) in enumerate(zip(*table))],
                                 "k LONG, a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE").repartition(3).cache()


def fit(rows, *specs):
    typed = [(name, DEFAULTS[name] | params) for name, params in specs]
    return [model for model, _ in boosting.fit_boosted(typed, rows, FEATURES, "y", "k", 500)]


def best_stump(x, target):
    """Try every split of every feature."""
    found = (-1.0, None, None)
    for j in range(x.shape[1]):
        values = np.unique(x[:, j])
        for cut in (values[:-1] + values[1:]) / 2:
            left = x[:, j] <= cut
            gain = target[left].sum() ** 2 / left.sum() + target[~left].sum() ** 2 / (~left).sum()
            if gain > found[0] + 1e-9:
                found = gain, j, cut
    return found[1:]


def gradient(loss, r, alpha):
    return {"squared_error": r, "absolute_error": np.sign(r), "quantile": np.where(r > 0, alpha, alpha - 1)}[loss]


@pytest.mark.parametrize("loss", ["squared_error", "absolute_error", "quantile"])
def test_rounds_equal_brute_force(rows, table, loss):
    x, y = table
    [model] = fit(rows, ("gradient_boosting", {"loss": loss, "alpha": 0.8, "n_estimators": 6, "max_depth": 1, "learning_rate": 0.5}))
    q = {"absolute_error": 0.5, "quantile": 0.8}.get(loss)
    assert model.init == pytest.approx(y.mean() if q is None else np.quantile(y, q, method="inverted_cdf"))
    state = np.full(len(y), model.init)
    for root in model.roots:
        feature, cut = best_stump(x, gradient(loss, y - state, 0.8))
        assert model.nodes["feature"][root] == feature and model.nodes["threshold"][root] == pytest.approx(cut)
        left, child = x[:, feature] <= cut, model.nodes["child"][root]
        for side, leaf in ((left, child), (~left, child + 1)):
            r = (y - state)[side]
            want = r.mean() if q is None else np.quantile(r, q, method="inverted_cdf")
            assert model.nodes["value"][leaf] == pytest.approx(want, abs=1e-4)
            state[side] += 0.5 * model.nodes["value"][leaf]
    assert np.allclose(model.predict(x), state)


def adaboost(x, y, rounds, loss):
    """AdaBoost.R2 with weighted stumps grown to depth 3, row by row."""

    def tree(rows, weight, depth):
        w = weight[rows]
        value = (w * y[rows]).sum() / w.sum()
        best = (1e-9, None)
        for j in range(x.shape[1]) if depth < 3 else ():
            values = np.unique(x[rows, j])
            for cut in (values[:-1] + values[1:]) / 2:
                left = x[rows, j] <= cut
                gain = sum((w[s] * (y[rows][s] - value)).sum() ** 2 / w[s].sum() for s in (left, ~left))
                if gain > best[0] * (1 + 1e-9):
                    best = gain, left
        if best[1] is None:
            return [(rows, value)]
        return tree(rows[best[1]], weight, depth + 1) + tree(rows[~best[1]], weight, depth + 1)

    weight, out = np.full(len(y), 1.0), []
    for _ in range(rounds):
        p = np.empty(len(y))
        for rows, value in tree(np.arange(len(y)), weight, 0):
            p[rows] = value
        share = np.abs(y - p) / np.abs(y - p).max()
        lost = {"linear": share, "square": share**2, "exponential": 1 - np.exp(-share)}[loss]
        mean = (weight * lost).sum() / weight.sum()
        beta = mean / (1 - mean)
        out.append((np.log(1 / beta), p))
        weight = weight * beta ** (1 - lost)
        weight /= weight.mean()
    return out


@pytest.mark.parametrize("loss", ["linear", "square", "exponential"])
def test_adaboost_equals_brute_force(rows, table, loss):
    x, y = table[0][:, :3], table[1]
    [model] = fit(rows, ("adaboost", {"loss": loss, "n_estimators": 4}))
    want = adaboost(x, y, 4, loss)
    assert model.weights == pytest.approx([w for w, _ in want], rel=1e-4)
    values = np.stack([p for _, p in want], axis=1)
    order = np.argsort(values, axis=1)
    half = np.cumsum(model.weights[order], axis=1) >= model.weights.sum() / 2
    median = values[np.arange(len(y)), order[np.arange(len(y)), half.argmax(axis=1)]]
    assert np.allclose(model.predict(x), median, atol=1e-3)


def test_models_of_one_sweep_do_not_touch_each_other(rows, table, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 3)
    wanted = [("gradient_boosting", {"n_estimators": 8, "max_depth": 4}), ("adaboost", {"n_estimators": 5}),
              ("gradient_boosting", {"n_estimators": 4, "loss": "huber", "subsample": 0.5})]
    together, alone = fit(rows, *wanted), [fit(rows, spec)[0] for spec in wanted]
    for a, b in zip(together, alone, strict=True):
        assert np.allclose(a.predict(table[0]), b.predict(table[0])) and a.n_trees == b.n_trees


def test_few_nodes_a_job_grow_the_same_tree(rows, table, monkeypatch):
    spec = ("gradient_boosting", {"n_estimators": 2, "max_depth": 6})
    [whole] = fit(rows, spec)
    monkeypatch.setattr(boosting, "MOST_NODES", 5)
    assert np.allclose(fit(rows, spec)[0].predict(table[0]), whole.predict(table[0]))


@pytest.mark.parametrize(("model", "setting"), [
    ("gradient_boosting", {"min_samples_split": 80}), ("gradient_boosting", {"min_samples_leaf": 40}),
    ("gradient_boosting", {"subsample": 0.5}), ("decision_tree", {"splitter": "random"}), ("decision_tree", {"max_depth": 2})])
def test_settings_change_the_model(rows, table, model, setting):
    base = {"n_estimators": 10} if model == "gradient_boosting" else {}
    one, other = (fit_model(model, base | more, rows, "k", FEATURES, "y").scorer for more in ({}, setting))
    assert one.nodes["value"].shape != other.nodes["value"].shape or not np.allclose(one.nodes["value"], other.nodes["value"])
    assert other.n_leaves > one.n_trees


def test_deep_trees_go_beyond_thirty_levels(spark):
    # Made up so that a random threshold takes off only the few largest values.
    rows = spark.createDataFrame([(i, 2.0**i, 0.0, 0.0, float(i % 7)) for i in range(120)], "k LONG, a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE")
    assert fit_model("decision_tree", {"max_depth": 40, "splitter": "random"}, rows, "k", FEATURES, "y").info["depth"] == 40


def test_unknown_settings_are_refused(rows):
    with pytest.raises(SpecError, match="nonsense"):
        fit_model("gradient_boosting", {"nonsense": 1}, rows, "k", FEATURES, "y")


def test_passes_do_not_walk_through_earlier_trees(rows, monkeypatch):
    waiting, answers = [], boosting._answers

    def watched(blocks, models, questions):
        waiting.append(max(len(m.trees) for m in models))
        return answers(blocks, models, questions)

    monkeypatch.setattr(boosting, "_answers", watched)
    fit_model("gradient_boosting", {"n_estimators": 12, "max_depth": 2}, rows, "k", FEATURES, "y")
    assert len(waiting) >= 12 and max(waiting) <= 1
