"""Trees grown by levels at the top and by single tasks below."""

import numpy as np
import pandas as pd
import pytest

from regstack.operators import forest
from regstack.operators.models import fit_model


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows with some noise, so that trees grow deep."""
    rng = np.random.default_rng(8)
    x = rng.random((5000, 3)).round(2)
    table = pd.DataFrame(x, columns=["a", "b", "c"]).assign(k=range(5000), y=10 * x[:, 0] + 5 * x[:, 1] ** 2 + rng.normal(size=5000))
    return spark.createDataFrame(table).cache()


def _fit(rows, model, **params):
    return fit_model(model, params, rows, "k", ["a", "b", "c"], "y", 5000)


def _jobs(spark, name, fit):
    spark.sparkContext.setJobGroup(name, name)
    fitted = fit()
    spark.sparkContext.setJobGroup("other", "other jobs")
    return fitted, len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_a_deep_tree_takes_few_jobs(spark, rows):
    deep, jobs = _jobs(spark, "deep", lambda: _fit(rows, "decision_tree", max_depth=25))
    assert deep.info["depth"] > 15 and deep.info["n_leaves"] > 1500
    assert jobs <= 15


def test_bagged_trees_of_full_depth_take_few_jobs(spark, rows):
    fitted, jobs = _jobs(spark, "bag", lambda: _fit(rows, "bagging", n_estimators=5))
    assert fitted.info["n_trees"] == 5 and fitted.info["depth"] > 15
    assert jobs <= 15


def test_tasks_and_levels_grow_the_same_forest(spark, rows, monkeypatch):
    """Where a node's rows are worked on does not change the trees, nor does the number of trees grown at once."""
    params = {"n_estimators": 10, "max_depth": 8, "max_features": "sqrt", "min_samples_leaf": 3}
    whole = _fit(rows, "random_forest", **params).transform(rows, "p").orderBy("k").toPandas().p
    monkeypatch.setattr(forest, "SUBTREE_ROWS", 300)
    monkeypatch.setattr(forest, "MOST_NODES", 150)
    parts = _fit(rows.repartition(5), "random_forest", **params).transform(rows, "p").orderBy("k").toPandas().p
    assert np.allclose(whole, parts, rtol=1e-9)


def test_large_forests_leave_larger_nodes_to_tasks(spark, rows, monkeypatch):
    """With many trees there is work for all tasks early, so few levels take a job of their own."""
    monkeypatch.setattr(forest, "SUBTREE_ROWS", 100)
    _, jobs = _jobs(spark, "forest", lambda: _fit(rows, "random_forest", n_estimators=40, max_depth=10))
    assert jobs <= 12


def test_sums_left_over_from_the_parent_give_the_same_trees(rows, monkeypatch):
    params = {"n_estimators": 10, "max_depth": 9}
    one = _fit(rows, "random_forest", **params).scorer.nodes
    monkeypatch.setattr(forest, "KEPT", 0)
    all_added = _fit(rows, "random_forest", **params).scorer.nodes
    assert all(np.array_equal(one[c], all_added[c]) for c in ("feature", "threshold", "child"))
