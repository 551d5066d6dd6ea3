"""Tree parameters that MLlib lacks: the least size of a split node, features drawn per tree."""

import numpy as np
import pytest

from regstack.operators.models import fit_model


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.random((400, 3))
    y = 10 * x[:, 0] + 5 * x[:, 1] + x[:, 2]
    return spark.createDataFrame([(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))],
                                 "k LONG, a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE").cache()


def _fit(rows, model, **params):
    return fit_model(model, params, rows, "k", ["a", "b", "c"], "y")


def test_small_nodes_are_not_split(rows):
    whole = _fit(rows, "decision_tree", max_depth=10)
    cut = _fit(rows, "decision_tree", max_depth=10, min_samples_split=60)
    assert cut.info["n_leaves"] < whole.info["n_leaves"]
    sizes = {p: n for p, n in cut.transform(rows, "p").groupBy("p").count().collect()}
    assert len(sizes) == cut.info["n_leaves"] and sum(sizes.values()) == 400
    means = {r.p: r.m for r in cut.transform(rows, "p").groupBy("p").agg({"y": "avg"}).toDF("p", "m").collect()}
    assert all(m == pytest.approx(p) for p, m in means.items())
    forest = _fit(rows, "random_forest", n_estimators=10, min_samples_split=60).scorer.members[0]
    assert len(forest.trees) == 10
    assert forest.totalNumNodes < _fit(rows, "random_forest", n_estimators=10).scorer.members[0].totalNumNodes


def test_bagging_draws_features_per_tree(rows):
    fitted = _fit(rows, "bagging", n_estimators=6, max_features=0.34)
    used = [set(np.flatnonzero(m.featureImportances.toArray())) for m in fitted.scorer.members]
    assert fitted.info["n_trees"] == 6 and all(len(u) == 1 for u in used) and len(set(map(tuple, used))) > 1
    repeated = _fit(rows, "bagging", n_estimators=6, bootstrap_features=True)
    assert min(len(np.flatnonzero(m.featureImportances.toArray())) for m in repeated.scorer.members) < 3
    assert fitted.transform(rows, "p").where("p IS NULL").isEmpty()


def test_boosting_importances_follow_the_error_removed(rows):
    shares = _fit(rows, "gradient_boosting", n_estimators=12, max_depth=3).importances
    assert sum(shares) == pytest.approx(1) and shares[0] > 0.6 and shares[0] > shares[1] > shares[2]
